"""Approximate counts and quantiles with bounded memory per group.

Sketches merge: each task builds a small summary of its rows and only the
summaries are shuffled, so memory per group stays fixed however many rows
the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlake.operators.current import first_deliveries
from custlake.operators.lookups import join_spread
from custlake.operators.profiles import transform_customers, transform_orders
from custlake.operators.quality import clean_validate
from custlake.sources import inputs

# log2 of HLL buckets for per-day distinct clickers (about 0.8 % error on large groups;
# small groups stay in the sketch's exact list mode).
CLICKERS_LG_K = 14
# log2 of HLL buckets for the cross-source distinct count (about 0.4 % error).
HLL_LG_K = 16
# percentile_approx accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTERS = 20


def approx_distinct_clickers(clicks: DataFrame, lg_k: int = CLICKERS_LG_K) -> DataFrame:
    """Per (campaign, click date): exact distinct clicks, approximate distinct clickers.

    The clicker sketch grows with a group's distinct customers only up to a
    fixed size, so the many small campaign-days cost a few bytes each. The
    exact count runs apart: together, Spark would build a sketch for each click.
    """
    day = F.to_date("clicked_at").alias("click_date")
    known = clicks.where(F.col("customer_id").isNotNull())
    exact = known.groupBy("campaign_id", day).agg(F.count_distinct("click_id").alias("clicks"))
    sketched = known.groupBy(F.col("campaign_id").alias("_campaign"), day.alias("_day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("bigint").alias("clickers_estimate"))
    same = F.col("campaign_id").eqNullSafe(F.col("_campaign")) & (F.col("click_date") == F.col("_day"))
    return exact.join(sketched, same).select("campaign_id", "click_date", "clicks", "clickers_estimate")


def approx_distinct_customers_total(clicks: DataFrame, orders: DataFrame, customers: DataFrame,
                                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct customers per source and across all sources, from merged HLL sketches.

    One sketch is built per source; the ``all`` row merges those three
    sketches instead of re-reading the rows.
    """
    ids = (
        clicks.select(F.lit("clicks").alias("source"), F.col("customer_id").alias("cid"))
        .unionByName(orders.select(F.lit("orders").alias("source"),
                                   F.col("customer_id").alias("cid")))
        .unionByName(customers.select(F.lit("crm").alias("source"), F.col("id").alias("cid")))
        .where(F.col("cid").isNotNull())
    )
    per_source = ids.groupBy("source").agg(F.hll_sketch_agg("cid", lg_k).alias("sketch"))
    merged = per_source.agg(F.hll_union_agg("sketch").alias("sketch")) \
        .select(F.lit("all").alias("source"), "sketch")
    return per_source.unionByName(merged).select(
        "source", F.hll_sketch_estimate("sketch").cast("bigint").alias("distinct_estimate"))


def approx_order_amount_quantiles(current_orders: DataFrame, current_customers: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per customer segment: exact order count and approximate p50, p90, p99 of amounts."""
    priced = current_orders.where(F.col("amount").isNotNull()).select("order_id", "customer_id", "amount")
    joined = join_spread(priced, current_customers.select("customer_id", "segment"), "customer_id", ["order_id"])
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
        .alias("_q"),
    ).select("segment", "orders",
             F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def click_heavy_hitters(clicks: DataFrame, k: int = HEAVY_HITTERS) -> DataFrame:
    """The ``k`` customers with most first-delivery clicks.

    Counts are exact: the aggregate combines partially in every task, so
    even a customer holding a tenth of all clicks costs one counter per
    task, and the top ``k`` is taken per task before the final merge; no
    step holds more than one counter per customer per task or ``k`` rows.
    """
    counts = first_deliveries(clicks, "customer_id").where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("clicks_estimate"))
    top = counts.orderBy(F.col("clicks_estimate").desc(), F.col("customer_id").asc()).limit(k)
    # At most k rows remain, so one ranking window over them is cheap.
    return top.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("clicks_estimate").desc())).cast("int"))


# Runners over a folder of raw extracts -------------------------------------------------


def approx_distinct_clickers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_clickers(inputs.clicks(spark, tables_dir))


def approx_distinct_customers_total_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers_total(inputs.clicks(spark, tables_dir),
                                           inputs.orders(spark, tables_dir),
                                           inputs.customers(spark, tables_dir))


def approx_order_amount_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = transform_customers(clean_validate(inputs.customers(spark, tables_dir)))
    return approx_order_amount_quantiles(transform_orders(inputs.orders(spark, tables_dir)), current)


def click_heavy_hitters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_heavy_hitters(inputs.clicks(spark, tables_dir))
