"""The daily unified-customer job and the monthly segment report.

Stages, in order: extract the CRM, order and click sources with declared
schemas; clean and validate customers and orders, writing valid rows to
clean tables and rejected rows, with the names of the rules they fail, to
quarantine tables; build current customers and orders; tag and value
customers; combine tags, order value and click activity into the unified
customer table; and replace the run month's partition of the monthly
segment report.

Every write replaces exactly what the run owns by a staged swap, so a run
stopped at any point can simply be started again: the rerun leaves the same
tables as one clean run, and other months of the report are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from custlake.functions.dates import check_month
from custlake.operators.profiles import (
    TRANSFORM_CUSTOMERS_SQL,
    TRANSFORM_ORDERS_SQL,
    customer_value,
    exact_total,
    kept_amount,
    transform_ad_clicks,
    transform_customers,
    transform_orders,
    unified_customer_view,
)
from custlake.operators.quality import clean_validate, validate_orders, write_checked
from custlake.operators.summary import REPORT_MONTH
from custlake.sources import inputs
from custlake.sources.extract import SourceSpec, extract
from custlake.sources.storage import checkpoint_root, delete_own_folder, make_dirs, staging_path, swap_into_place
from custlake.sources.tables import TableNotFoundError, read_path, table_path, write_path

REPORT_SCHEMA = StructType([
    StructField("segment", StringType(), True),
    StructField("order_count", LongType(), True),
    StructField("total_value", DecimalType(28, 2), True),
    StructField("yyyymm", StringType(), True),
])

STAGES = ("extract", "validate", "publish_unified", "publish_report")


def warehouse_tables(root: str) -> dict[str, str]:
    """Where the job writes, as ``root/db/schema/table`` paths."""
    return {
        "clean_customers": table_path(root, "dw", "clean", "customers"),
        "quarantine_customers": table_path(root, "dw", "quarantine", "customers"),
        "clean_orders": table_path(root, "dw", "clean", "orders"),
        "quarantine_orders": table_path(root, "dw", "quarantine", "orders"),
        "unified_customers": table_path(root, "dw", "mart", "unified_customers"),
        "monthly_report": table_path(root, "report", "staging", "monthly_segment_report"),
    }


def source_specs(tables_dir: str) -> list[SourceSpec]:
    """The three source systems of the daily job, read from a folder of extracts."""
    return [
        SourceSpec("customers", inputs.input_path(tables_dir, "crm_customers"),
                   inputs.CRM_CUSTOMERS_SCHEMA),
        SourceSpec("orders", inputs.input_path(tables_dir, "shop_orders"),
                   inputs.SHOP_ORDERS_SCHEMA),
        SourceSpec("ad_clicks", inputs.input_path(tables_dir, "ad_clicks"),
                   inputs.AD_CLICKS_SCHEMA),
    ]


def segment_report(current_orders: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Per month and segment: orders and the exact value of kept ones.

    Orders of unknown customers, or of customers without a segment, fall in
    the NULL segment; orders without a date fall in no month. Orders are totalled
    per customer and month before they are joined, so a customer with very many
    orders is one row a month by then.
    """
    per_customer = current_orders.where(F.col("yyyymm").isNotNull()).groupBy("yyyymm", "customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), exact_total(kept_amount()).alias("total_value"))
    joined = per_customer.join(current_customers.select("customer_id", "segment"), "customer_id", "left")
    return joined.groupBy("yyyymm", "segment").agg(
        F.sum("order_count").alias("order_count"), exact_total(F.col("total_value")).alias("total_value"),
    ).select("segment", "order_count", "total_value", "yyyymm")


def monthly_segment_report(current_orders: DataFrame, current_customers: DataFrame,
                           run_month: str) -> DataFrame:
    """The segment report of one month."""
    return segment_report(current_orders.where(F.col("yyyymm") == F.lit(run_month)), current_customers)


def replace_partition(rows: DataFrame, table: str, column: str, value: str) -> None:
    """Replace the ``column=value`` partition of a partitioned table with ``rows``.

    The rows are written completely beside the table and then swapped in;
    an empty ``rows`` leaves an empty partition. Other partitions are not
    touched.
    """
    make_dirs(rows.sparkSession, table)
    target = f"{table}/{column}={value}"
    staged = staging_path(f"{table}/_{column}_{value}")
    rows.drop(column).write.mode("errorifexists").parquet(staged)
    swap_into_place(rows.sparkSession, staged, target)


def replace_partitions(rows: DataFrame, table: str, column: str, values: Sequence[str]) -> None:
    """Replace the partitions of all ``values``; those without ``rows`` become empty.

    All new partitions are written beside the table first and then swapped in
    one by one. A stopped run leaves each partition either old or new.
    """
    spark = rows.sparkSession
    staged = staging_path(f"{table}/_{column}")
    rows.where(F.col(column).isin(*values)).repartition(column).write.partitionBy(column).parquet(staged)
    for value in values:
        make_dirs(spark, f"{staged}/{column}={value}")
        swap_into_place(spark, f"{staged}/{column}={value}", f"{table}/{column}={value}")
    delete_own_folder(spark, staged)


def refresh_stale_months(report: DataFrame, table: str) -> list[str]:
    """Replace the months of the stored report that differ from ``report``; return them.

    A month differs if a segment appears or disappears or a figure changes.
    All other partitions stay untouched, so a second run replaces nothing.
    """
    spark = report.sparkSession
    checkpoint_root(spark)
    fresh = report.select(*REPORT_SCHEMA.fieldNames()).checkpoint()
    stored = read_path(spark, table, schema=REPORT_SCHEMA)
    # Rows that only one side has; one row a month and segment on each.
    sides = fresh.withColumn("_side", F.lit(1)).unionByName(stored.withColumn("_side", F.lit(-1)))
    changed = sides.groupBy(*REPORT_SCHEMA.fieldNames()).agg(F.sum("_side").alias("_side")).where("_side != 0")
    months = [row.yyyymm for row in changed.select("yyyymm").distinct().orderBy("yyyymm").collect()]
    if months:
        replace_partitions(fresh, table, "yyyymm", months)
    return months


def read_report(spark: SparkSession, table: str) -> DataFrame:
    return read_path(spark, table, schema=REPORT_SCHEMA).select(
        "yyyymm", "segment", "order_count", "total_value")


def publish_report(unified: DataFrame, current_orders: DataFrame, current_customers: DataFrame,
                   root: str, run_month: str) -> DataFrame:
    """Overwrite the unified table and replace ``run_month`` in the monthly report.

    Returns the report partition of ``run_month`` read back.
    """
    run_month = check_month(run_month)
    paths = warehouse_tables(root)
    write_path(unified, paths["unified_customers"])
    report = monthly_segment_report(current_orders, current_customers, run_month)
    replace_partition(report, paths["monthly_report"], "yyyymm", run_month)
    spark = unified.sparkSession
    return read_report(spark, paths["monthly_report"]).where(F.col("yyyymm") == run_month)


def _published(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return read_path(spark, table)
    except TableNotFoundError:
        return None


def run_daily_job(spark: SparkSession, specs: Sequence[SourceSpec], root: str, run_month: str,
                  stop_after: str | None = None) -> DataFrame | None:
    """Run the daily job into warehouse ``root``; return the unified table read back.

    ``stop_after`` ends the run after the named stage (one of ``STAGES``),
    which is how a run interrupted midway is reproduced. The result is None if
    the run stops before any run has published the unified table.
    """
    run_month = check_month(run_month)
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; stages are {STAGES}")
    paths = warehouse_tables(root)

    frames = extract(spark, specs)
    if stop_after == "extract":
        return _published(spark, paths["unified_customers"])

    # Customers and orders are read and checked once. The checked rows, and the current
    # orders made of them, are kept (memory, then disk) for all writes that need them.
    customers = clean_validate(frames["customers"]).persist(StorageLevel.MEMORY_AND_DISK)
    orders = validate_orders(frames["orders"], customers).persist(StorageLevel.MEMORY_AND_DISK)
    current_orders = transform_orders(orders)
    try:
        write_checked(customers, paths["clean_customers"], paths["quarantine_customers"])
        write_checked(orders, paths["clean_orders"], paths["quarantine_orders"])
        if stop_after == "validate":
            return _published(spark, paths["unified_customers"])

        current_orders.persist(StorageLevel.MEMORY_AND_DISK)
        unified = unified_customer_view(transform_customers(customers), customer_value(current_orders),
                                        transform_ad_clicks(frames["ad_clicks"]))
        write_path(unified, paths["unified_customers"])
        published = read_path(spark, paths["unified_customers"])
        if stop_after != "publish_unified":
            # The unified table has every current customer with its segment.
            report = monthly_segment_report(current_orders, published, run_month)
            replace_partition(report, paths["monthly_report"], "yyyymm", run_month)
    finally:
        for kept in (current_orders, orders, customers):
            kept.unpersist()
    return published


# Runners over a folder of raw extracts -------------------------------------------------


def daily_unified_customer_job_from_tables(spark: SparkSession, tables_dir: str,
                                           run_month: str = REPORT_MONTH) -> DataFrame:
    from custlake.sources.storage import new_workspace

    root = new_workspace(spark, "daily-job")
    return run_daily_job(spark, source_specs(tables_dir), root, run_month)


def extract_sources_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from custlake.sources.extract import extract_summary

    return extract_summary(extract(spark, source_specs(tables_dir)))


def publish_report_from_tables(spark: SparkSession, tables_dir: str,
                               run_month: str = REPORT_MONTH) -> DataFrame:
    from custlake.operators.profiles import unified_from_sources
    from custlake.sources.storage import new_workspace

    customers = inputs.customers(spark, tables_dir)
    orders = inputs.orders(spark, tables_dir)
    clicks = inputs.clicks(spark, tables_dir)
    current_customers = transform_customers(clean_validate(customers))
    root = new_workspace(spark, "publish-report")
    return publish_report(unified_from_sources(customers, orders, clicks),
                          transform_orders(orders), current_customers, root, run_month)


# The same results stated in DuckDB SQL, for the tests ---------------------------------

EXTRACT_SOURCES_SQL = """
SELECT 'customers' AS source, COUNT(*) AS row_count, 10 AS column_count FROM crm_customers
UNION ALL SELECT 'orders', COUNT(*), 9 FROM shop_orders
UNION ALL SELECT 'ad_clicks', COUNT(*), 10 FROM ad_clicks
"""

# Every month of the segment report.
SEGMENT_REPORT_SQL = f"""
SELECT yyyymm, segment, count(*) AS order_count, CAST(coalesce(sum(amount) FILTER (
  status NOT IN ('cancelled', 'refunded')), 0) AS DECIMAL(28,2)) AS total_value
FROM ({TRANSFORM_ORDERS_SQL}) o LEFT JOIN ({TRANSFORM_CUSTOMERS_SQL}) c USING (customer_id)
WHERE yyyymm IS NOT NULL GROUP BY yyyymm, segment
"""

PUBLISH_REPORT_SQL = f"SELECT * FROM ({SEGMENT_REPORT_SQL}) WHERE yyyymm = '{REPORT_MONTH}'"
