"""The sales fact table (order lines with their buyer as of the order), and whether lines and orders agree.

The buyer's version is looked up as of the order's time, without pairing
orders with versions: both form one time-ordered stream per customer, and a
running maximum gives each order the latest version so far. The scan runs in
day chunks, so a customer with very many orders is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.times import day_number
from custlake.operators.current import CUSTOMER_HISTORY_SCD2_SQL, customer_history_scd2, orders_current_state
from custlake.operators.ordered import running_aggregate
from custlake.operators.profiles import AMOUNT_TYPE, TOTAL_TYPE, TRANSFORM_ORDERS_SQL, transform_orders
from custlake.sources import inputs
from custlake.sources.storage import new_workspace
from custlake.sources.tables import read_path, table_path, write_path

_VERSION = "struct<valid_from:timestamp_ntz,version_no:int,valid_to:timestamp_ntz,segment:string,city:string>"


def buyers_as_of(placed: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``version_no``, ``segment`` and ``city`` of the buyer at ``placed_at``.

    ``placed`` has ``order_id``, ``customer_id`` and ``placed_at``. The three
    are NULL if the customer is unknown, not yet recorded or deleted at that time.
    """
    orders = placed.select("customer_id", F.col("placed_at").alias("_at"), F.lit(1).alias("_kind"), "order_id",
                           F.lit(None).cast(_VERSION).alias("_version"))
    versions = history.select(
        "customer_id", F.col("valid_from").alias("_at"), F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("order_id"),
        F.struct("valid_from", "version_no", "valid_to", "segment", "city").alias("_version"))
    events = orders.where("customer_id is not null").unionByName(versions).withColumn("_day", day_number("_at"))
    latest = running_aggregate(events, "customer_id", ["_at", "_kind"], "_day", "_version", "_latest", how="max") \
        .where("_kind = 1")
    # Between a deletion and a new version the latest one has ended.
    valid = F.col("_latest.valid_to").isNull() | (F.col("_at") < F.col("_latest.valid_to"))
    return placed.join(latest.select("order_id", *[
        F.when(valid, F.col(f"_latest.{c}")).alias(c) for c in ("version_no", "segment", "city")]), "order_id", "left")


def sales_fact_table(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame,
                     changes: DataFrame) -> DataFrame:
    """One row per order line: product category, order, amount, and the buyer as of the order."""
    first_seen = orders.groupBy("order_id").agg(F.min("updated_at").alias("placed_at"))
    placed = transform_orders(orders).select("order_id", "customer_id", "status").join(first_seen, "order_id")
    sold = buyers_as_of(placed, customer_history_scd2(customers, changes))
    once = lines.dropDuplicates(["line_id"])
    return once.join(products.select("product_id", "category"), "product_id", "left").join(sold, "order_id", "left").select(
        "line_id", "order_id", "product_id", "category", "customer_id", "status", "placed_at", "quantity",
        F.col("amount").try_cast(AMOUNT_TYPE).alias("amount"), "version_no", "segment", "city")


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose current amount does not equal the exact sum of their lines, with the first issue that applies.

    Issues, in order: ``unknown_order``, ``no_lines``, ``missing_amount`` and ``difference``.
    """
    cents = F.col("amount").try_cast(AMOUNT_TYPE)
    totals = orders_current_state(orders.select("order_id", "updated_at", "amount")).select(
        "order_id", cents.alias("order_amount"), F.lit(True).alias("_known"))
    summed = lines.select("line_id", "order_id", "amount").dropDuplicates(["line_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(cents).cast(TOTAL_TYPE).alias("lines_amount"),
        F.count_if(F.col("amount").isNull()).alias("_missing"))
    issue = (F.when(F.col("_known").isNull(), "unknown_order").when(F.col("lines").isNull(), "no_lines")
             .when(F.col("order_amount").isNull() | (F.col("_missing") > 0), "missing_amount")
             .when(F.col("order_amount") != F.col("lines_amount"), "difference"))
    return totals.join(summed, "order_id", "full_outer").select(
        "order_id", issue.alias("issue"), F.coalesce("lines", F.lit(0)).alias("lines"), "order_amount", "lines_amount",
        (F.col("lines_amount") - F.col("order_amount")).cast(TOTAL_TYPE).alias("difference")).where("issue is not null")


def reconcile_order_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_order_totals(inputs.orders(spark, tables_dir), inputs.order_lines(spark, tables_dir))


def sales_fact_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the fact table and returns it read back."""
    facts = sales_fact_table(
        inputs.order_lines(spark, tables_dir), inputs.orders(spark, tables_dir), inputs.products(spark, tables_dir),
        inputs.customers(spark, tables_dir), inputs.changes(spark, tables_dir))
    return read_path(spark, write_path(facts, table_path(new_workspace(spark, "sales"), "dw", "mart", "sales_facts")))


# The same result stated in DuckDB SQL, for the tests -----------------------------------

SALES_FACT_TABLE_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_SCD2_SQL}), current_orders AS ({TRANSFORM_ORDERS_SQL}),
placed AS (SELECT order_id, min(updated_at) AS placed_at FROM shop_orders GROUP BY order_id),
lines AS (SELECT line_id, any_value(order_id) AS order_id, any_value(product_id) AS product_id,
                 any_value(quantity) AS quantity, any_value(amount) AS amount FROM shop_order_lines GROUP BY line_id)
SELECT line_id, l.order_id, l.product_id, category, o.customer_id, o.status, placed_at, quantity,
       CAST(l.amount AS DECIMAL(18,2)) AS amount, version_no, h.segment, h.city
FROM lines l LEFT JOIN shop_products p ON p.product_id = l.product_id
LEFT JOIN current_orders o ON o.order_id = l.order_id LEFT JOIN placed d ON d.order_id = l.order_id
LEFT JOIN history h ON h.customer_id = o.customer_id AND valid_from <= placed_at
                       AND (placed_at < valid_to OR valid_to IS NULL)
"""

RECONCILE_ORDER_TOTALS_SQL = f"""
WITH l AS (SELECT line_id, any_value(order_id) AS order_id, any_value(amount) AS amount FROM shop_order_lines GROUP BY line_id),
s AS (SELECT order_id, count(*) AS lines, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS lines_amount,
             count(*) - count(amount) AS missing FROM l GROUP BY order_id),
o AS (SELECT order_id, amount AS order_amount, true AS known FROM ({TRANSFORM_ORDERS_SQL}))
SELECT order_id, issue, coalesce(lines, 0) AS lines, order_amount, lines_amount, lines_amount - order_amount AS difference
FROM (SELECT *, CASE WHEN known IS NULL THEN 'unknown_order' WHEN lines IS NULL THEN 'no_lines'
                     WHEN order_amount IS NULL OR missing > 0 THEN 'missing_amount'
                     WHEN order_amount <> lines_amount THEN 'difference' END AS issue
      FROM o FULL JOIN s USING (order_id)) WHERE issue IS NOT NULL
"""
