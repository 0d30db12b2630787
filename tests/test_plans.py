"""Physical plans: pruned scans, pushed filters, no Python evaluation, zone-free results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from custlake.operators import current, lookups, marketing, profiles, summary
from custlake.plans import incremental
from custlake.sources import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_order_load_pushes_its_time_range_to_the_scan(spark, sf001):
    orders = inputs.orders(spark, sf001)
    start = incremental.F.lit("2024-01-01").cast("timestamp_ntz")
    rows = orders.where(incremental.F.col("updated_at") >= start)
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in _plan(rows)


def test_day_ranges_ignore_the_session_time_zone(spark, sf001, scratch):
    previous = spark.conf.get("spark.sql.session.timeZone")
    counts = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Taipei"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            table = f"{scratch}/{zone.replace('/', '_')}"
            incremental.load_order_day(inputs.orders(spark, sf001), table, dt.date(2024, 1, 1))
            counts.append(incremental.read_orders(spark, table).count())
            counts.append(marketing.click_bursts_from_tables(spark, sf001).count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert counts[0::2] == [counts[0]] * 3 and counts[1::2] == [counts[1]] * 3


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(profiles.transform_ad_clicks_from_tables(spark, sf001))
    assert "ReadSchema: struct<click_id:bigint,customer_id:bigint,clicked_at:timestamp_ntz>" in plan
    plan = _plan(summary.order_count_from_tables(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint>" in plan


def test_no_query_runs_python_per_row(spark, sf001):
    frames = [
        summary.customer_summary_from_tables(spark, sf001),
        current.apply_customer_changes(inputs.customers(spark, sf001), inputs.changes(spark, sf001)),
        profiles.unified_customer_view_from_tables(spark, sf001),
        marketing.last_touch_attribution_from_tables(spark, sf001),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summary_aggregates_before_the_join(spark, sf001):
    plan = _plan(summary.customer_summary_from_tables(spark, sf001))
    join_at = min(i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin"))
                  if i >= 0)
    # Both join inputs are aggregates (orders per customer, customers per (id, name)).
    assert plan.count("HashAggregate") >= 4
    assert "HashAggregate" in plan[join_at:]


def test_click_jobs_never_carry_long_texts_they_do_not_use(spark, sf001):
    from custlake.operators import analytics

    for df in (analytics.click_sessions_from_tables(spark, sf001),
               marketing.last_touch_attribution_from_tables(spark, sf001),
               marketing.channel_rollup_from_tables(spark, sf001)):
        plan = _plan(df)
        assert "landing_url" not in plan and "user_agent" not in plan


def test_campaign_performance_reads_the_click_log_once(spark, sf001):
    df = marketing.campaign_performance_from_tables(spark, sf001)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("ad_clicks.parquet") == 1 and "ReusedExchange" in final


def test_a_customer_with_most_orders_is_joined_in_several_tasks(spark):
    # Made-up orders: four in five belong to one customer.
    orders = spark.range(5000).select("id", F.when(F.col("id") % 5 > 0, 7).otherwise(F.col("id")).alias("customer_id"))
    names = spark.range(5000).select(F.col("id").alias("customer_id"), F.lit("x").alias("name"))
    joined = lookups.join_spread(orders, names.hint("shuffle_merge"), "customer_id", ["id"])
    assert joined.count() == 5000 and joined.where("name is null").count() == 0
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = joined.where("customer_id = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert len(tasks) >= 3 and max(r["count"] for r in tasks) < 3000
