"""Ad-click analytics: attribution, campaign reporting, bursts, lateness, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlake.functions.dates import iso_date_text
from custlake.functions.text import normalise_status
from custlake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    day_number,
    epoch_micros,
    micros_between,
)
from custlake.operators.current import DEDUP_AD_CLICKS_SQL, dedup_ad_clicks, first_deliveries
from custlake.operators.ordered import running_aggregate
from custlake.operators.profiles import transform_customers, transform_orders
from custlake.operators.quality import clean_validate
from custlake.operators.ranking import stratified_sample
from custlake.sources import inputs

ATTRIBUTION_DAYS = 7
BURST_SECONDS = 60
BURST_MIN_CLICKS = 5
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def attributable_orders(orders: DataFrame) -> DataFrame:
    """Per order with a customer: first time seen, current status and amount."""
    per_order = orders.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "customer_id", "status", "amount")).alias("_cur"),
        F.min("updated_at").alias("placed_at"),
    )
    return per_order.select(
        "order_id",
        F.col("_cur.customer_id").alias("customer_id"),
        "placed_at",
        normalise_status("_cur.status").alias("status"),
        F.col("_cur.amount").alias("amount"),
    ).where(F.col("customer_id").isNotNull())


def last_touch_attribution(orders: DataFrame, clicks: DataFrame,
                           window_days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Each order credited to the customer's latest click in the days before it.

    An as-of join without pairing rows: orders and clicks of a customer
    form one time-ordered stream (a click at the same instant comes before
    the order), and a running maximum of ``(clicked_at, click_id,
    campaign_id)`` gives, at each order, the latest click so far. The scan
    runs in day chunks, so a customer with a huge share of clicks is spread
    over many tasks and no order is ever paired with more than one click.
    """
    return _attribute(orders, first_deliveries(clicks, "customer_id", "campaign_id", "clicked_at"), window_days).drop("amount")


def _attribute(orders: DataFrame, first: DataFrame,
               window_days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Attribution rows that also carry the order's current amount; ``first`` holds first deliveries."""
    placed = attributable_orders(orders)
    click_rows = first.where(F.col("customer_id").isNotNull())
    click_struct = "struct<clicked_at:timestamp_ntz,click_id:bigint,campaign_id:bigint>"
    order_events = placed.select(
        "customer_id", F.col("placed_at").alias("_ts"), F.lit(1).alias("_kind"),
        "order_id", "placed_at", "status", "amount",
        F.lit(None).cast(click_struct).alias("_click"))
    click_events = click_rows.select(
        "customer_id", F.col("clicked_at").alias("_ts"), F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("timestamp_ntz").alias("placed_at"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("double").alias("amount"),
        F.struct("clicked_at", "click_id", "campaign_id").alias("_click"))
    events = order_events.unionByName(click_events).withColumn("_day", day_number("_ts"))
    scanned = running_aggregate(events, "customer_id", ["_ts", "_kind"], "_day", "_click",
                                "_latest", how="max")
    lower = F.col("placed_at") - F.expr(f"INTERVAL {int(window_days)} DAYS")
    ok = F.col("_latest").isNotNull() & (F.col("_latest.clicked_at") >= lower)
    return scanned.where(F.col("_kind") == 1).select(
        "order_id", "customer_id", "placed_at", "status",
        F.when(ok, F.col("_latest.click_id")).alias("click_id"),
        F.when(ok, F.col("_latest.campaign_id")).alias("campaign_id"),
        F.when(ok, F.col("_latest.clicked_at")).alias("clicked_at"),
        "amount",
    )


def campaign_performance(campaigns: DataFrame, clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Per campaign: clicks, clickers, cost, attributed orders and revenue, ROAS.

    Clicks and attributed orders are reduced to one row per campaign before
    they meet the campaign list. Both use the same de-duplicated clicks, which
    are read and shuffled once.
    """
    first = first_deliveries(clicks, "customer_id", "campaign_id", "clicked_at", "cost")
    click_stats = first.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("customer_id").alias("clickers"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"),
    )
    attributed = _attribute(orders, first).where(
        F.col("campaign_id").isNotNull() & ~F.col("status").isin("cancelled", "refunded"))
    revenue = attributed.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("attributed_orders"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("attributed_revenue"),
    )
    joined = campaigns.select("campaign_id", "title").join(click_stats, "campaign_id", "left") \
        .join(revenue, "campaign_id", "left")
    cost = F.coalesce("cost", F.lit(0.0))
    rev = F.coalesce("attributed_revenue", F.lit(0.0))
    return joined.select(
        "campaign_id", "title",
        F.coalesce("clicks", F.lit(0).cast("bigint")).alias("clicks"),
        F.coalesce("clickers", F.lit(0).cast("bigint")).alias("clickers"),
        cost.alias("cost"),
        F.coalesce("attributed_orders", F.lit(0).cast("bigint")).alias("attributed_orders"),
        rev.alias("attributed_revenue"),
        F.when(cost != 0, rev / cost).alias("roas"),
    )


def _daily_campaign_clicks(clicks: DataFrame) -> DataFrame:
    return first_deliveries(clicks, "campaign_id", "clicked_at", "cost") \
        .where(F.col("campaign_id").isNotNull()).groupBy(
        "campaign_id", F.to_date("clicked_at").alias("click_date")).agg(
        F.count(F.lit(1)).alias("_clicks"), F.sum("cost").alias("_cost"))


def campaign_active_clicks(campaigns: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per campaign with clicks: clicks inside and outside its active dates."""
    daily = _daily_campaign_clicks(clicks)
    cal = campaigns.select("campaign_id", iso_date_text("start_date").alias("_start"),
                           iso_date_text("end_date").alias("_end"))
    joined = daily.join(cal, "campaign_id")
    inside = (F.col("click_date") >= F.col("_start")) & (
        F.col("_end").isNull() | (F.col("click_date") <= F.col("_end")))
    inside = F.coalesce(inside, F.lit(False))
    return joined.groupBy("campaign_id").agg(
        F.coalesce(F.sum(F.when(inside, F.col("_clicks"))), F.lit(0)).cast("bigint")
        .alias("in_period"),
        F.coalesce(F.sum(F.when(~inside, F.col("_clicks"))), F.lit(0)).cast("bigint")
        .alias("out_of_period"),
    )


def campaign_budget_pacing(campaigns: DataFrame, clicks: DataFrame) -> DataFrame:
    """Daily and cumulative spend per campaign against its budget.

    Clicks are first reduced to one row per campaign and day, so the
    cumulative window runs over calendar days, never over raw clicks.
    """
    daily = _daily_campaign_clicks(clicks).join(
        campaigns.select("campaign_id", "budget"), "campaign_id")
    running = Window.partitionBy("campaign_id").orderBy("click_date") \
        .rowsBetween(Window.unboundedPreceding, 0)
    daily_cost = F.coalesce("_cost", F.lit(0.0))
    return daily.select(
        "campaign_id", "click_date", daily_cost.alias("daily_cost"),
        F.sum(daily_cost).over(running).alias("cumulative_cost"), "budget",
    ).withColumn("budget_used", F.col("cumulative_cost") / F.col("budget"))


def channel_rollup(clicks: DataFrame) -> DataFrame:
    """Clicks and cost per (channel, device), per channel and in total, in one pass."""
    rolled = first_deliveries(clicks, "channel", "device", "cost").rollup("channel", "device").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, F.lit("channel_device"))
             .when(F.col("_gid") == 1, F.lit("channel")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "channel", "device", "clicks", "cost")


def click_bursts(clicks: DataFrame, seconds: int = BURST_SECONDS,
                 min_clicks: int = BURST_MIN_CLICKS) -> DataFrame:
    """Customers with at least ``min_clicks`` clicks within ``seconds`` of one click.

    A click's burst is the customer's clicks in ``[t, t + seconds)``. Clicks
    fall into buckets of ``seconds`` length; each bucket also receives the
    next bucket's clicks as look-ahead rows, which is all a burst can reach.
    The range window then runs per (customer, bucket), so one customer's
    clicks are spread over as many tasks as it has busy minutes.
    """
    span = seconds * MICROS_PER_SECOND
    rows = first_deliveries(clicks, "customer_id", "clicked_at") \
        .where(F.col("customer_id").isNotNull()).select(
        "customer_id", "clicked_at", epoch_micros("clicked_at").alias("_t"))
    rows = rows.withColumn("_bucket", F.floor(F.col("_t") / F.lit(span)).cast("bigint"))
    own = rows.withColumn("_own", F.lit(True))
    ahead = rows.withColumn("_bucket", F.col("_bucket") - 1).withColumn("_own", F.lit(False))
    window = Window.partitionBy("customer_id", "_bucket").orderBy("_t").rangeBetween(0, span - 1)
    counted = own.unionByName(ahead).withColumn("_burst", F.count(F.lit(1)).over(window)) \
        .where(F.col("_own"))
    hit = F.col("_burst") >= min_clicks
    per_customer = counted.groupBy("customer_id").agg(
        F.max("_burst").alias("max_clicks_60s"),
        F.min(F.when(hit, F.col("clicked_at"))).alias("first_burst_at"),
        F.count_if(hit).alias("burst_windows"),
    )
    return per_customer.where(F.col("max_clicks_60s") >= min_clicks)


def campaign_overlap(campaigns: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per campaign and week: its clickers, and those who also clicked another campaign of its channel.

    A customer's campaigns of one channel and week form one small set (at most
    all campaigns); its size tells whether they share. Customers are never paired.
    """
    rows = first_deliveries(clicks, "customer_id", "campaign_id", "clicked_at").where("customer_id is not null").join(
        campaigns.select("campaign_id", F.col("channel").alias("_channel")), "campaign_id")
    week = F.to_date(F.date_trunc("week", "clicked_at")).alias("week_start")
    sets = rows.groupBy("customer_id", "_channel", week).agg(F.collect_set("campaign_id").alias("_campaigns"))
    counted = sets.select("week_start", F.size("_campaigns").alias("_size"), F.explode("_campaigns").alias("campaign_id")) \
        .groupBy("campaign_id", "week_start").agg(
            F.count(F.lit(1)).alias("clickers"), F.count_if(F.col("_size") > 1).alias("shared_clickers"))
    return counted.withColumn("shared_ratio", F.col("shared_clickers") / F.col("clickers"))


def late_arrival_report(clicks: DataFrame) -> DataFrame:
    """Per click date: deliveries, clicks, redeliveries, late and very late clicks."""
    per_click = clicks.groupBy("click_id", F.to_date("clicked_at").alias("click_date")).agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.min("ingested_at").alias("_first_ingested"),
        F.min("clicked_at").alias("_clicked_at"),
    ).withColumn("_delay", micros_between("_clicked_at", "_first_ingested"))
    return per_click.groupBy("click_date").agg(
        F.sum("_deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("clicks"),
        (F.sum("_deliveries") - F.count(F.lit(1))).alias("redelivered"),
        F.count_if(F.col("_delay") > MICROS_PER_HOUR).alias("late_clicks"),
        F.count_if(F.col("_delay") > MICROS_PER_DAY).alias("very_late_clicks"),
        F.floor(F.max("_delay") / F.lit(MICROS_PER_SECOND)).cast("bigint")
        .alias("max_delay_seconds"),
    )


def customer_nested_profile(current_customers: DataFrame, current_orders: DataFrame,
                            clicks: DataFrame) -> DataFrame:
    """One nested record per customer: its orders and the campaigns it clicked.

    Campaign ids are de-duplicated per customer before they are collected,
    so that list is bounded by the number of campaigns.
    """
    order_item = "struct<order_id:bigint,order_date:date,amount:decimal(18,2),status:string>"
    orders = current_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("order_date").isNull().alias("_no_date"), "order_date", "order_id",
            "amount", "status"))).alias("_orders"))
    orders = orders.select("customer_id", F.transform("_orders", lambda o: F.struct(
        o["order_id"].alias("order_id"), o["order_date"].alias("order_date"),
        o["amount"].alias("amount"), o["status"].alias("status"))).alias("orders"))
    campaigns = clicks.where(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull()) \
        .select("customer_id", "campaign_id").distinct() \
        .groupBy("customer_id").agg(F.array_sort(F.collect_list("campaign_id")).alias("campaign_ids"))
    joined = current_customers.select("customer_id", "name") \
        .join(orders, "customer_id", "left").join(campaigns, "customer_id", "left")
    return joined.select(
        "customer_id", "name",
        F.coalesce("orders", F.array().cast(f"array<{order_item}>")).alias("orders"),
        F.coalesce("campaign_ids", F.array().cast("array<bigint>")).alias("campaign_ids"),
    )


def campaign_click_sample(clicks: DataFrame, fraction: float = SAMPLE_FRACTION,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """A fixed share of each campaign's first-delivery clicks, reproducible from ``seed``.

    Clicks are chosen among narrow rows; only the chosen ones carry all columns.
    """
    chosen = stratified_sample(first_deliveries(clicks, "campaign_id"), "campaign_id", fraction, seed, "click_id")
    return dedup_ad_clicks(clicks.join(chosen.select("click_id"), "click_id", "left_semi"))


# Runners over a folder of raw extracts -------------------------------------------------


def last_touch_attribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_touch_attribution(inputs.orders(spark, tables_dir), inputs.clicks(spark, tables_dir))


def campaign_performance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_performance(inputs.campaigns(spark, tables_dir),
                                inputs.clicks(spark, tables_dir),
                                inputs.orders(spark, tables_dir))


def campaign_active_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_active_clicks(inputs.campaigns(spark, tables_dir),
                                  inputs.clicks(spark, tables_dir))


def campaign_budget_pacing_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_budget_pacing(inputs.campaigns(spark, tables_dir),
                                  inputs.clicks(spark, tables_dir))


def channel_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_rollup(inputs.clicks(spark, tables_dir))


def click_bursts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_bursts(inputs.clicks(spark, tables_dir))


def campaign_overlap_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_overlap(inputs.campaigns(spark, tables_dir), inputs.clicks(spark, tables_dir))


def late_arrival_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(inputs.clicks(spark, tables_dir))


def customer_nested_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = transform_customers(clean_validate(inputs.customers(spark, tables_dir)))
    return customer_nested_profile(current, transform_orders(inputs.orders(spark, tables_dir)),
                                   inputs.clicks(spark, tables_dir))


def campaign_click_sample_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_click_sample(inputs.clicks(spark, tables_dir))


# The same results stated in DuckDB SQL, for the tests ---------------------------------

# First delivery of every click.
_FIRST_CLICKS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY ingested_at) AS rn FROM ad_clicks)
WHERE rn = 1
"""

_PLACED_ORDERS = """
SELECT order_id, customer_id, placed_at, lower(trim(status)) AS status, amount FROM (
  SELECT *, min(updated_at) OVER (PARTITION BY order_id) AS placed_at,
         row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
           customer_id DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM shop_orders)
WHERE rn = 1
"""

LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH o AS (SELECT * FROM ({_PLACED_ORDERS}) WHERE customer_id IS NOT NULL),
c AS (SELECT * FROM ({_FIRST_CLICKS}) WHERE customer_id IS NOT NULL),
m AS (
  SELECT o.order_id, c.click_id, c.campaign_id, c.clicked_at,
         row_number() OVER (PARTITION BY o.order_id ORDER BY c.clicked_at DESC, c.click_id DESC) AS rn
  FROM o JOIN c ON c.customer_id = o.customer_id
   AND c.clicked_at <= o.placed_at AND c.clicked_at >= o.placed_at - INTERVAL 7 DAY)
SELECT o.order_id, o.customer_id, o.placed_at, o.status, m.click_id, m.campaign_id, m.clicked_at
FROM o LEFT JOIN m ON m.order_id = o.order_id AND m.rn = 1
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH f AS ({_FIRST_CLICKS}),
k AS (SELECT campaign_id, COUNT(*) AS clicks, COUNT(DISTINCT customer_id) AS clickers,
             coalesce(sum(cost), 0.0) AS cost FROM f GROUP BY campaign_id),
a AS (SELECT * FROM ({LAST_TOUCH_ATTRIBUTION_SQL})
      WHERE campaign_id IS NOT NULL AND status NOT IN ('cancelled', 'refunded')),
r AS (SELECT a.campaign_id, COUNT(*) AS attributed_orders,
             coalesce(sum(p.amount), 0.0) AS attributed_revenue
      FROM a JOIN ({_PLACED_ORDERS}) p USING (order_id) GROUP BY a.campaign_id)
SELECT c.campaign_id, c.title, coalesce(k.clicks, 0) AS clicks, coalesce(k.clickers, 0) AS clickers,
       coalesce(k.cost, 0.0) AS cost, coalesce(r.attributed_orders, 0) AS attributed_orders,
       coalesce(r.attributed_revenue, 0.0) AS attributed_revenue,
       CASE WHEN coalesce(k.cost, 0.0) <> 0
            THEN coalesce(r.attributed_revenue, 0.0) / k.cost END AS roas
FROM campaigns c LEFT JOIN k USING (campaign_id) LEFT JOIN r USING (campaign_id)
"""

CAMPAIGN_ACTIVE_CLICKS_SQL = f"""
SELECT f.campaign_id,
  COUNT(*) FILTER (WHERE CAST(f.clicked_at AS DATE) >= CAST(c.start_date AS DATE)
    AND (c.end_date IS NULL OR CAST(f.clicked_at AS DATE) <= CAST(c.end_date AS DATE))) AS in_period,
  COUNT(*) FILTER (WHERE NOT (CAST(f.clicked_at AS DATE) >= CAST(c.start_date AS DATE)
    AND (c.end_date IS NULL OR CAST(f.clicked_at AS DATE) <= CAST(c.end_date AS DATE)))) AS out_of_period
FROM ({_FIRST_CLICKS}) f JOIN campaigns c USING (campaign_id)
GROUP BY f.campaign_id
"""

CAMPAIGN_BUDGET_PACING_SQL = f"""
SELECT campaign_id, click_date, daily_cost,
       sum(daily_cost) OVER (PARTITION BY campaign_id ORDER BY click_date) AS cumulative_cost,
       budget, sum(daily_cost) OVER (PARTITION BY campaign_id ORDER BY click_date) / budget AS budget_used
FROM (SELECT f.campaign_id, CAST(f.clicked_at AS DATE) AS click_date,
             coalesce(sum(f.cost), 0.0) AS daily_cost, any_value(c.budget) AS budget
      FROM ({_FIRST_CLICKS}) f JOIN campaigns c USING (campaign_id)
      GROUP BY f.campaign_id, CAST(f.clicked_at AS DATE))
"""

CHANNEL_ROLLUP_SQL = f"""
SELECT CASE grouping(channel, device) WHEN 0 THEN 'channel_device' WHEN 1 THEN 'channel'
            ELSE 'total' END AS level,
       channel, device, COUNT(*) AS clicks, coalesce(sum(cost), 0.0) AS cost
FROM ({_FIRST_CLICKS}) f GROUP BY ROLLUP (channel, device)
"""

CLICK_BURSTS_SQL = f"""
WITH c AS (SELECT * FROM ({_FIRST_CLICKS}) WHERE customer_id IS NOT NULL),
b AS (SELECT c1.customer_id, c1.clicked_at,
             (SELECT COUNT(*) FROM c c2 WHERE c2.customer_id = c1.customer_id
                AND c2.clicked_at >= c1.clicked_at
                AND c2.clicked_at < c1.clicked_at + INTERVAL 60 SECOND) AS n
      FROM c c1)
SELECT customer_id, max(n) AS max_clicks_60s,
       min(clicked_at) FILTER (WHERE n >= 5) AS first_burst_at,
       COUNT(*) FILTER (WHERE n >= 5) AS burst_windows
FROM b GROUP BY customer_id HAVING max(n) >= 5
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH k AS (SELECT click_id, CAST(clicked_at AS DATE) AS click_date, COUNT(*) AS d,
                  min(ingested_at) AS fi, min(clicked_at) AS ca
           FROM ad_clicks GROUP BY click_id, CAST(clicked_at AS DATE))
SELECT click_date, sum(d) AS deliveries, COUNT(*) AS clicks, sum(d) - COUNT(*) AS redelivered,
       COUNT(*) FILTER (WHERE fi - ca > INTERVAL 1 HOUR) AS late_clicks,
       COUNT(*) FILTER (WHERE fi - ca > INTERVAL 24 HOUR) AS very_late_clicks,
       CAST(floor(max(epoch_us(fi) - epoch_us(ca)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM k GROUP BY click_date
"""

CAMPAIGN_OVERLAP_SQL = f"""
WITH c AS (
  SELECT DISTINCT k.campaign_id, a.channel, customer_id, CAST(date_trunc('week', clicked_at) AS DATE) AS week_start
  FROM ({DEDUP_AD_CLICKS_SQL}) k JOIN campaigns a ON a.campaign_id = k.campaign_id WHERE customer_id IS NOT NULL),
f AS (
  SELECT *, EXISTS (SELECT 1 FROM c o WHERE o.customer_id = c.customer_id AND o.channel = c.channel
                    AND o.week_start = c.week_start AND o.campaign_id <> c.campaign_id) AS shared FROM c)
SELECT campaign_id, week_start, count(*) AS clickers, count(*) FILTER (shared) AS shared_clickers,
       count(*) FILTER (shared) / count(*) AS shared_ratio
FROM f GROUP BY campaign_id, week_start
"""
