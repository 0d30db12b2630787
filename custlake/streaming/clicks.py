"""Structured Streaming over the click log: clean ingest and hourly campaign counts.

The click log arrives as files in ``ingested_at`` order. Progress is kept
in each query's checkpoint folder, so a stopped query resumes where it
stopped and every micro-batch is applied exactly once in effect.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from custlake.functions.times import as_instant, as_local
from custlake.operators.current import pick_per_key
from custlake.sources import inputs
from custlake.sources.storage import list_children, path_exists

CLICK_DATE = "click_date"
LATENESS_HOURS = 2
WRITERS_PER_DATE = 2
HOURLY_COLUMNS = ("campaign_id", "window_start", "window_end", "clicks", "cost")


def click_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The click log under ``landing`` as a stream with the declared click schema."""
    return (spark.readStream.schema(inputs.AD_CLICKS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _clicks_table_schema() -> StructType:
    return StructType([*inputs.AD_CLICKS_SCHEMA.fields, StructField(CLICK_DATE, DateType(), True)])


def read_clicks_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean clicks table, one row per click id."""
    return spark.read.schema(_clicks_table_schema()).parquet(table)


def not_stored(clicks: DataFrame, stored: DataFrame) -> DataFrame:
    """The clicks whose id ``stored`` does not hold on the same date.

    Only the id is a join key: a batch that was grouped by click id stays where
    it is, and of the stored clicks two narrow columns are shuffled to it.
    """
    held = stored.select(F.col("click_id").alias("_id"), F.col(CLICK_DATE).alias("_date"))
    same = (F.col("click_id") == F.col("_id")) & (F.date_diff(CLICK_DATE, "_date") == 0)
    return clicks.join(held, same, "left_anti")


def _append_new_clicks(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = pick_per_key(batch, "click_id", ["ingested_at"], latest=False) \
            .withColumn(CLICK_DATE, F.to_date("clicked_at")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Only the stored dates this batch touches are read (a micro-batch
            # spans a few days of click time), never a listing of the whole table.
            dates = [r[0] for r in first.select(CLICK_DATE).distinct().collect()]
            present = {name for name, is_dir in list_children(spark, table) if is_dir}
            stored = [f"{table}/{CLICK_DATE}={d.isoformat()}" for d in dates
                      if d is not None and f"{CLICK_DATE}={d.isoformat()}" in present]
            fresh = first
            if stored:
                seen = spark.read.schema(_clicks_table_schema()).option("basePath", table) \
                    .parquet(*stored)
                fresh = not_stored(first, seen)
            # A few writers per date: one file set per date instead of one per task,
            # and the busiest date of a batch is still split.
            spread = F.pmod(F.xxhash64("click_id"), F.lit(WRITERS_PER_DATE))
            fresh.repartition(CLICK_DATE, spread).write.mode("append") \
                .partitionBy(CLICK_DATE).parquet(table)
        finally:
            first.unpersist()
    return write


def start_click_ingest(clicks: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each click once, at its first delivery, to the table at ``table``.

    Each micro-batch keeps the earliest delivery per click id and drops ids
    already stored. Replaying a batch after a failure finds its rows stored
    and writes nothing again, so restarts neither lose nor repeat clicks.
    """
    spark = clicks.sparkSession
    if not path_exists(spark, table):
        spark.createDataFrame([], _clicks_table_schema()).write.partitionBy(CLICK_DATE) \
            .mode("errorifexists").parquet(table)
    writer = clicks.writeStream.foreachBatch(_append_new_clicks(table)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_campaign_clicks(clicks: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Streaming clicks and cost per campaign and clock hour of ``clicked_at``.

    A click counts when its first delivery arrives at most ``lateness_hours``
    after its hour ends. Rows with a NULL click id are heartbeats: they only
    move event time forward (an end-of-input marker closes every window)
    and are never counted. The watermark trails the latest click time by the
    hour plus the allowance, so no countable click is ever dropped by it,
    and state is released once a window can no longer change.
    """
    delay = f"{lateness_hours + 1} hours"
    hour = F.date_trunc("hour", "clicked_at")
    counted = (clicks.withColumn("_event", as_instant("clicked_at"))
               .withWatermark("_event", delay)
               # Referencing the event time keeps this filter above the
               # watermark, so heartbeats still move event time forward.
               .where(F.when(F.col("_event").isNotNull(), F.col("click_id").isNotNull())
                      .otherwise(F.lit(False)))
               .where(F.col("ingested_at") <= hour + F.expr(f"INTERVAL {lateness_hours + 1} HOURS")))
    # Deliveries may reach the stream in any order, so the earliest is picked when the hour closes.
    first = counted.groupBy("click_id", F.window("_event", "1 hour").alias("w")).agg(
        F.min(F.struct("ingested_at", "campaign_id", "cost")).alias("first"))
    grouped = first.select(F.window_time("w").alias("_hour"), "first.campaign_id", "first.cost") \
        .groupBy("campaign_id", F.window("_hour", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("clicks"), F.sum("cost").alias("cost"))
    return grouped.select("campaign_id", as_local("w.start").alias("window_start"),
                          as_local("w.end").alias("window_end"), "clicks", "cost")


def start_hourly_campaign_clicks(clicks: DataFrame, output: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Append each finished window once to a Parquet folder (exactly once via the file sink)."""
    writer = hourly_campaign_clicks(clicks).writeStream.outputMode("append").format("parquet") \
        .option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_campaign_clicks(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*HOURLY_COLUMNS)


# The same results stated in DuckDB SQL, for the tests ---------------------------------

STREAM_CLICK_INGEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY ingested_at) AS rn FROM ad_clicks)
WHERE rn = 1
"""

STREAM_CAMPAIGN_HOURLY_CLICKS_SQL = """
WITH f AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY ingested_at) AS rn FROM ad_clicks)
  WHERE rn = 1)
SELECT campaign_id, date_trunc('hour', clicked_at) AS window_start,
       date_trunc('hour', clicked_at) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS clicks, sum(cost) AS cost
FROM f WHERE ingested_at <= date_trunc('hour', clicked_at) + INTERVAL 3 HOUR
GROUP BY campaign_id, date_trunc('hour', clicked_at)
"""
