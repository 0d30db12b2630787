"""The CRM change feed applied as a stream to a customer table.

Each micro-batch is reduced to the winning event per customer (latest
``changed_at``, then larger ``change_id``) and merged into a table keyed by
customer id by appending the batch's own rows.
Deletes are kept in the table as tombstones, so an older event arriving
later can never bring a deleted customer back; readers see only live rows.
The merge is idempotent, so a replayed batch after a restart changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custlake.operators.current import pick_per_key
from custlake.plans.incremental import merge_latest, read_merged
from custlake.sources import inputs

CUSTOMER_COLUMNS = ("customer_id", "name", "city", "segment", "balance", "email",
                    "changed_at", "change_id")
EVENT_ORDER = ("changed_at", "change_id")


def change_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The change feed under ``landing`` as a stream with its declared schema."""
    return (spark.readStream.schema(inputs.CRM_CHANGES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per customer, the event with the latest ``changed_at``, ties to the larger id."""
    rows = changes.select("customer_id", "changed_at", "change_id", "op",
                          "name", "city", "segment", "balance", "email")
    return pick_per_key(rows, "customer_id", ["changed_at", "change_id"], latest=True)


def _merge_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_latest(winning_changes(batch), table, "customer_id", EVENT_ORDER)
    return write


def start_customer_upsert(changes: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    writer = changes.writeStream.foreachBatch(_merge_batch(table)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_customer_table(spark: SparkSession, table: str) -> DataFrame:
    """Live customers: rows whose winning event is an insert or update."""
    return read_merged(spark, table, "customer_id", EVENT_ORDER).where(F.col("op") != "D").select(*CUSTOMER_COLUMNS)


# The same results stated in DuckDB SQL, for the tests ---------------------------------

STREAM_CUSTOMER_CHANGES_UPSERT_SQL = """
SELECT customer_id, name, city, segment, balance, email, changed_at, change_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM crm_changes))
WHERE rn = 1 AND op <> 'D'
"""
