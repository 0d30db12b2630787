"""Incremental loads: keyed merges into stored tables and date-partitioned archives.

A keyed merge keeps, per key, the row with the latest ordering values. It only
adds files: each run appends its own latest rows, and reading picks the latest
row of each key. A small batch therefore writes little, whatever the table's
size, a stopped run loses nothing that was stored, and a repeated run changes
no result. :func:`compact` writes the current rows to a new table once many
runs have piled up.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from custlake.operators.current import dedup_ad_clicks, pick_per_key
from custlake.sources import inputs
from custlake.sources.tables import read_path

ARCHIVE_PARTITION = "click_date"


def merge_latest(updates: DataFrame, table: str, key: str, order: Sequence[str]) -> None:
    """Merge ``updates`` into the table at ``table``: per key the latest row wins."""
    pick_per_key(updates, key, list(order), latest=True).write.mode("append").parquet(table)


def read_merged(spark: SparkSession, table: str, key: str, order: Sequence[str]) -> DataFrame:
    """The latest row of each key."""
    return pick_per_key(read_path(spark, table), key, list(order), latest=True)


def compact(spark: SparkSession, table: str, target: str, key: str, order: Sequence[str]) -> None:
    """Write the table's current rows to ``target``, a new table to go on with."""
    read_merged(spark, table, key, order).write.mode("errorifexists").parquet(target)


def load_order_days(orders: DataFrame, table: str, first_day: date, last_day: date) -> None:
    """Merge order versions whose ``updated_at`` falls on ``first_day`` .. ``last_day``.

    The days become a half-open range on the raw timestamp, which Parquet
    uses to skip row groups.
    """
    # Text literals cast to timestamp_ntz keep the bounds free of any time zone.
    start = F.lit(first_day.isoformat()).cast("timestamp_ntz")
    end = F.lit((last_day + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    rows = orders.where((F.col("updated_at") >= start) & (F.col("updated_at") < end))
    merge_latest(rows, table, "order_id", ["updated_at"])


def load_order_day(orders: DataFrame, table: str, day: date) -> None:
    """The daily run: merge the order versions recorded on ``day``."""
    load_order_days(orders, table, day, day)


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    """The current version of each loaded order."""
    return read_merged(spark, table, "order_id", ["updated_at"])


def archive_clicks_by_day(clicks: DataFrame, path: str, files_per_day: int = 4) -> None:
    """Write first-delivery clicks partitioned by click date, replacing only those dates.

    Spark's dynamic partition overwrite stages the new files and swaps in
    exactly the dates present in ``clicks``; other dates stay untouched.
    """
    rows = dedup_ad_clicks(clicks).withColumn(ARCHIVE_PARTITION, F.to_date("clicked_at"))
    # Each date is written by `files_per_day` tasks, so a busy day is never one task.
    spread = F.pmod(F.xxhash64("click_id"), F.lit(files_per_day))
    (rows.repartition(ARCHIVE_PARTITION, spread).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(ARCHIVE_PARTITION).parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*inputs.AD_CLICKS_SCHEMA.fields,
                         StructField(ARCHIVE_PARTITION, DateType(), True)])
    return read_path(spark, path, schema=schema)


# Runners over a folder of raw extracts -------------------------------------------------

LOAD_END_DATE = date(2025, 6, 30)
DAILY_RUNS = 3


def incremental_order_load_from_tables(spark: SparkSession, tables_dir: str,
                                       end_date: date = LOAD_END_DATE) -> DataFrame:
    """Catch up to ``end_date - 3`` in one run, then run the last days daily, one twice."""
    from custlake.sources.storage import new_workspace

    orders = inputs.orders(spark, tables_dir)
    table = f"{new_workspace(spark, 'order-load')}/dw/warehouse/orders"
    first = orders.agg(F.to_date(F.min("updated_at"))).first()[0]
    catch_up_end = end_date - timedelta(days=DAILY_RUNS)
    if first is not None and first <= catch_up_end:
        load_order_days(orders, table, first, catch_up_end)
    for offset in range(DAILY_RUNS - 1, -1, -1):
        load_order_day(orders, table, end_date - timedelta(days=offset))
    load_order_day(orders, table, end_date)  # a rerun of the last day changes nothing
    return read_orders(spark, table)


def archive_clicks_by_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all clicks, then rewrite the last month's dates as a later run would."""
    from custlake.sources.storage import new_workspace

    clicks = inputs.clicks(spark, tables_dir)
    path = f"{new_workspace(spark, 'click-archive')}/dw/archive/clicks"
    archive_clicks_by_day(clicks, path)
    last = clicks.agg(F.to_date(F.max("clicked_at"))).first()[0]
    if last is not None:
        recent = clicks.where(F.to_date("clicked_at") > F.lit(last - timedelta(days=30)))
        archive_clicks_by_day(recent, path)
    return read_archive(spark, path)


# The same results stated in DuckDB SQL, for the tests ---------------------------------

INCREMENTAL_ORDER_LOAD_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
  FROM shop_orders WHERE CAST(updated_at AS DATE) <= DATE '2025-06-30') WHERE rn = 1
"""

ARCHIVE_CLICKS_BY_DAY_SQL = """
SELECT * EXCLUDE (rn), CAST(clicked_at AS DATE) AS click_date FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY ingested_at) AS rn
  FROM ad_clicks) WHERE rn = 1
"""
