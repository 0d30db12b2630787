"""Incremental merges, the click archive, partition replacement and the daily job rerun."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from custlake.plans import daily, incremental
from custlake.sources.inputs import AD_CLICKS_SCHEMA, CRM_CUSTOMERS_SCHEMA, SHOP_ORDERS_SCHEMA
from custlake.sources.tables import read_path


def _orders(spark, rows):
    # Made-up order versions: (order_id, status, updated_at)
    return spark.createDataFrame(
        [(o, 7, "2024-01-01", 10.0, s, "web", None, "addr", dt.datetime.fromisoformat(u))
         for o, s, u in rows], SHOP_ORDERS_SCHEMA)


def test_merge_keeps_latest_version_and_reruns_change_nothing(spark, scratch):
    table = f"{scratch}/orders"
    day1 = _orders(spark, [(1, "placed", "2024-01-01 10:00:00"), (2, "placed", "2024-01-01 11:00:00")])
    day2 = _orders(spark, [(1, "paid", "2024-01-02 09:00:00")])
    late_old = _orders(spark, [(2, "placed", "2023-12-31 23:00:00")])
    for batch in (day1, day2, day2, late_old):
        incremental.merge_latest(batch, table, "order_id", ["updated_at"])
    got = sorted((r.order_id, r.status) for r in incremental.read_orders(spark, table).collect())
    assert got == [(1, "paid"), (2, "placed")]


def test_daily_load_only_takes_that_day(spark, scratch):
    table = f"{scratch}/orders"
    orders = _orders(spark, [(1, "placed", "2024-01-01 10:00:00"),
                             (1, "paid", "2024-01-03 10:00:00")])
    incremental.load_order_day(orders, table, dt.date(2024, 1, 1))
    incremental.load_order_day(orders, table, dt.date(2024, 1, 2))
    assert [r.status for r in incremental.read_orders(spark, table).collect()] == ["placed"]
    incremental.load_order_day(orders, table, dt.date(2024, 1, 3))
    incremental.load_order_day(orders, table, dt.date(2024, 1, 3))
    assert [r.status for r in incremental.read_orders(spark, table).collect()] == ["paid"]


def test_archive_replaces_only_written_dates(spark, scratch, tiny):
    from custlake.sources import inputs

    clicks = inputs.clicks(spark, tiny)
    path = f"{scratch}/archive"
    incremental.archive_clicks_by_day(clicks, path)
    before = incremental.read_archive(spark, path).groupBy("click_date").count().collect()
    one_day = clicks.select(F.to_date("clicked_at")).first()[0]
    incremental.archive_clicks_by_day(clicks.where(F.to_date("clicked_at") == one_day), path)
    after = incremental.read_archive(spark, path).groupBy("click_date").count().collect()
    assert sorted(before) == sorted(after)


def test_replace_partition_empties_a_month_and_keeps_others(spark, scratch):
    table = f"{scratch}/report"
    rows = spark.createDataFrame([("A", 1, 2.5, "202401"), ("B", 2, 1.0, "202402")],
                                 "segment string, order_count bigint, total_value double, "
                                 "yyyymm string").withColumn(
        "total_value", F.col("total_value").cast("decimal(28,2)"))
    for month in ("202401", "202402"):
        daily.replace_partition(rows.where(F.col("yyyymm") == month), table, "yyyymm", month)
    daily.replace_partition(rows.where("false"), table, "yyyymm", "202401")
    got = [(r.yyyymm, r.segment) for r in daily.read_report(spark, table).collect()]
    assert got == [("202402", "B")]


def test_interrupted_daily_job_rerun_equals_one_clean_run(spark, scratch, tiny):
    specs = daily.source_specs(tiny)
    clean_root, rerun_root = f"{scratch}/clean", f"{scratch}/rerun"
    daily.run_daily_job(spark, specs, clean_root, "202406")
    for stage in daily.STAGES:
        daily.run_daily_job(spark, specs, rerun_root, "202406", stop_after=stage)
    daily.run_daily_job(spark, specs, rerun_root, "202406")
    for name, path in daily.warehouse_tables(clean_root).items():
        other = daily.warehouse_tables(rerun_root)[name]
        a, b = read_path(spark, path), read_path(spark, other)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    rejected = read_path(spark, daily.warehouse_tables(clean_root)["quarantine_orders"])
    assert rejected.where(F.size("failed_rules") == 0).count() == 0


def test_daily_job_reads_each_source_once(spark, scratch, tiny, monkeypatch):
    taken = {}

    def counted(name, rows):
        taken[name] = spark.sparkContext.accumulator(0)

        def count(batches, total=taken[name]):
            for batch in batches:
                total.add(batch.num_rows)
                yield batch

        return rows.mapInArrow(count, rows.schema)

    extract = daily.extract
    monkeypatch.setattr(daily, "extract", lambda *args: {
        name: counted(name, rows) for name, rows in extract(*args).items()})
    specs = daily.source_specs(tiny)
    daily.run_daily_job(spark, specs, scratch, "202406")
    assert {name: total.value for name, total in taken.items()} == {
        spec.name: spark.read.parquet(spec.location).count() for spec in specs}


def test_daily_job_on_repeated_and_missing_values(spark, scratch):
    # Made-up extracts: copied rows, missing ids and texts, an order version that was overtaken.
    at = dt.datetime.fromisoformat
    customer = (7, " Ann ", "Oslo", "gold", 5.0, None, None, "2024-01-01", at("2024-01-01 00:00:00"), None)
    customers = [customer, customer, (None, *customer[1:]), (8, None, *customer[2:]), (9, "Bo", None, None, *customer[4:])]
    order = (1, 7, "2024-06-01", 10.0, "placed", "web", None, "addr", at("2024-06-01 10:00:00"))
    orders = [order, order, (1, 7, "2024-06-01", 12.0, "paid", "web", None, "addr", at("2024-06-02 10:00:00")),
              (2, None, "2024-06-03", 1.0, *order[4:]), (3, 8, "2024-06-03", 2.0, *order[4:]),
              (4, 9, "2024-06-03", None, None, *order[5:]), (None, 7, "2024-06-04", 4.0, *order[4:]), (5, 7, None, 8.0, *order[4:])]
    for rows, schema, name in ((customers, CRM_CUSTOMERS_SCHEMA, "crm_customers"), (orders, SHOP_ORDERS_SCHEMA, "shop_orders"),
                               ([], AD_CLICKS_SCHEMA, "ad_clicks")):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    unified = daily.run_daily_job(spark, daily.source_specs(f"{scratch}/in"), f"{scratch}/out", "202406")
    assert sorted((r.customer_id, r.name, r.order_count, float(r.total_value)) for r in unified.collect()) == [
        (7, "Ann", 3, 24.0), (9, "Bo", 1, 0.0)]
    paths = daily.warehouse_tables(f"{scratch}/out")
    report = daily.read_report(spark, paths["monthly_report"]).collect()
    assert sorted((r.segment or "", r.order_count, float(r.total_value)) for r in report) == [("", 3, 3.0), ("GOLD", 2, 16.0)]
    assert {name: read_path(spark, path).count() for name, path in paths.items() if "clean" in name or "quarantine" in name} == {
        "clean_customers": 2, "quarantine_customers": 2, "clean_orders": 4, "quarantine_orders": 3}
