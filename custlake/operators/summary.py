"""Customer-order summary: loading, joining, date parsing and per-customer counts.

The summary answers, per customer id and name, how many order rows join to
the customer and when the first parseable order date was. Rows keep bag
semantics throughout: duplicate customer rows and order versions multiply,
exactly as an inner join of the two extracts would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.dates import check_month, month_bounds, parse_date_text
from custlake.sources import inputs


def load_customers(customers: DataFrame) -> DataFrame:
    """Customers as ``(id, name)``; every row kept, values unchanged."""
    return customers.select("id", "name")


def load_orders(orders: DataFrame) -> DataFrame:
    """Orders as ``(order_id, order_date, customer_id)``; every row kept."""
    return orders.select("order_id", "order_date", "customer_id")


def derive_columns(orders: DataFrame, date_column: str = "order_date") -> DataFrame:
    """All columns plus ``order_date_cast`` (parsed date) and ``order_year``."""
    parsed = parse_date_text(date_column)
    return orders.withColumns({"order_date_cast": parsed, "order_year": F.year(parsed)})


def cast_date(orders: DataFrame) -> DataFrame:
    """``(order_id, order_date, order_date_cast)``; unparseable text gives NULL."""
    return orders.select("order_id", "order_date",
                         parse_date_text("order_date").alias("order_date_cast"))


def order_year(orders: DataFrame) -> DataFrame:
    """``(order_id, order_date, order_year)``; NULL year when the text does not parse."""
    return orders.select("order_id", "order_date",
                         F.year(parse_date_text("order_date")).alias("order_year"))


def join_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner equi-join on ``id = customer_id``; one row per matching pair.

    Spark picks the join strategy from measured sizes; a customer with far
    more orders than others is split across tasks by adaptive skew handling.
    """
    c = load_customers(customers).alias("c")
    o = load_orders(orders).alias("o")
    return c.join(o, F.col("c.id") == F.col("o.customer_id"), "inner").select(
        F.col("c.id").alias("customer_id"),
        F.col("c.name"),
        F.col("o.order_id"),
        F.col("o.order_date"),
    )


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Joined rows enriched with the parsed order date and its year."""
    return derive_columns(join_customer_orders(customers, orders))


def order_count(orders: DataFrame) -> DataFrame:
    """Order rows with a non-NULL order id per customer id (NULL id is one group)."""
    return orders.groupBy("customer_id").agg(F.count("order_id").alias("order_count"))


def first_order(orders: DataFrame) -> DataFrame:
    """Earliest parseable order date per customer id."""
    return orders.groupBy("customer_id").agg(
        F.min(parse_date_text("order_date")).alias("first_order")
    )


def customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per ``(customer_id, name)``: joined order rows and earliest parsed order date.

    Equal to grouping the inner join of the two extracts, but computed
    without materialising the join: orders are first reduced to one row per
    customer id (partial aggregation on the map side absorbs a customer with
    a huge share of orders), customers to one row per ``(id, name)`` with its
    multiplicity, and only those small sides are joined. The joined-row
    count of a pair is its multiplicity times the customer's order count.
    """
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("order_id").alias("orders_with_id"),
        F.min(parse_date_text("order_date")).alias("first_order"),
    )
    per_name = (
        customers.where(F.col("id").isNotNull())
        .groupBy("id", "name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return per_name.join(per_customer, per_name.id == per_customer.customer_id, "inner").select(
        per_customer.customer_id,
        per_name.name,
        (per_name.copies * per_customer.orders_with_id).alias("order_count"),
        per_customer.first_order,
    )


def summarize_joined(joined: DataFrame) -> DataFrame:
    """Summary from already joined and enriched rows (``customer_orders`` output)."""
    return joined.groupBy("customer_id", "name").agg(
        F.count("order_id").alias("order_count"),
        F.min("order_date_cast").alias("first_order"),
    )


def customer_summary_for_month(customers: DataFrame, orders: DataFrame, yyyymm: str) -> DataFrame:
    """The summary restricted to orders whose parsed date falls in month ``yyyymm``."""
    start, end = month_bounds(check_month(yyyymm))
    parsed = parse_date_text("order_date")
    in_month = orders.where((parsed >= F.lit(start)) & (parsed < F.lit(end)))
    return customer_summary(customers, in_month)


def preview(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``(customer_id, name)``, NULL first.

    ``orderBy`` followed by ``limit`` plans as a distributed top-k: each task
    keeps only ``n`` rows, so nothing unbounded reaches one task.
    """
    return summary.orderBy(F.col("customer_id").asc_nulls_first(),
                           F.col("name").asc_nulls_first()).limit(n)


# Month used by the month-filtered summary when none is given.
REPORT_MONTH = "202506"


# Runners over a folder of raw extracts -------------------------------------------------


def load_customers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_customers(inputs.customers(spark, tables_dir))


def load_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_orders(inputs.orders(spark, tables_dir))


def derive_columns_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive_columns(inputs.orders(spark, tables_dir))


def customer_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_orders(inputs.customers(spark, tables_dir), inputs.orders(spark, tables_dir))


def join_customer_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_customer_orders(inputs.customers(spark, tables_dir),
                                inputs.orders(spark, tables_dir))


def order_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_count(inputs.orders(spark, tables_dir))


def first_order_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_order(inputs.orders(spark, tables_dir))


def customer_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_summary(inputs.customers(spark, tables_dir), inputs.orders(spark, tables_dir))


def cast_date_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_date(inputs.orders(spark, tables_dir))


def order_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_year(inputs.orders(spark, tables_dir))


def preview_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(customer_summary_from_tables(spark, tables_dir))


# The same results stated in DuckDB SQL, for the tests ---------------------------------stating what the queries above return ----------------------------

# Date text rule in DuckDB: trimmed year-month-day, optional time, real date.
DUCKDB_PARSE_DATE = (
    "CASE WHEN regexp_full_match(trim({col}), "
    "'[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?)?') "
    "THEN CAST(try_strptime(regexp_extract(trim({col}), '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), "
    "'%Y-%m-%d') AS DATE) END"
)

LOAD_CUSTOMERS_SQL = "SELECT id, name FROM crm_customers"

LOAD_ORDERS_SQL = "SELECT order_id, order_date, customer_id FROM shop_orders"

DERIVE_COLUMNS_SQL = f"""
SELECT *, {DUCKDB_PARSE_DATE.format(col='order_date')} AS order_date_cast,
       CAST(year({DUCKDB_PARSE_DATE.format(col='order_date')}) AS INTEGER) AS order_year
FROM shop_orders
"""

CAST_DATE_SQL = f"""
SELECT order_id, order_date, {DUCKDB_PARSE_DATE.format(col='order_date')} AS order_date_cast
FROM shop_orders
"""

ORDER_YEAR_SQL = f"""
SELECT order_id, order_date,
       CAST(year({DUCKDB_PARSE_DATE.format(col='order_date')}) AS INTEGER) AS order_year
FROM shop_orders
"""

JOIN_CUSTOMER_ORDERS_SQL = """
SELECT c.id AS customer_id, c.name, o.order_id, o.order_date
FROM crm_customers c JOIN shop_orders o ON c.id = o.customer_id
"""

CUSTOMER_ORDERS_SQL = f"""
SELECT c.id AS customer_id, c.name, o.order_id, o.order_date,
       {DUCKDB_PARSE_DATE.format(col='o.order_date')} AS order_date_cast,
       CAST(year({DUCKDB_PARSE_DATE.format(col='o.order_date')}) AS INTEGER) AS order_year
FROM crm_customers c JOIN shop_orders o ON c.id = o.customer_id
"""

ORDER_COUNT_SQL = """
SELECT customer_id, COUNT(order_id) AS order_count FROM shop_orders GROUP BY customer_id
"""

FIRST_ORDER_SQL = f"""
SELECT customer_id, MIN({DUCKDB_PARSE_DATE.format(col='order_date')}) AS first_order
FROM shop_orders GROUP BY customer_id
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT c.id AS customer_id, c.name, COUNT(o.order_id) AS order_count,
       MIN({DUCKDB_PARSE_DATE.format(col='o.order_date')}) AS first_order
FROM crm_customers c JOIN shop_orders o ON c.id = o.customer_id
GROUP BY c.id, c.name
"""

PREVIEW_SQL = f"""
SELECT * FROM ({CUSTOMER_SUMMARY_SQL}) s
ORDER BY customer_id ASC NULLS FIRST, name COLLATE C ASC NULLS FIRST
LIMIT 20
"""

CUSTOMER_SUMMARY_FOR_MONTH_SQL = f"""
SELECT c.id AS customer_id, c.name, COUNT(o.order_id) AS order_count,
       MIN(o.d) AS first_order
FROM crm_customers c
JOIN (SELECT *, {DUCKDB_PARSE_DATE.format(col='order_date')} AS d FROM shop_orders) o
  ON c.id = o.customer_id
WHERE strftime(o.d, '%Y%m') = '{REPORT_MONTH}'
GROUP BY c.id, c.name
"""
