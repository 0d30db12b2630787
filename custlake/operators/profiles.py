"""Customer profile stages: current customers, current orders, click activity,
tags, order value, and the unified one-row-per-customer view.

Every stage reduces its input to one row per customer (or per order) with
aggregates before anything is joined, so orders and clicks never multiply
each other and each join sees at most one row per key on either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.dates import month_key, parse_date_text
from custlake.functions.text import normalise_status
from custlake.operators.current import orders_current_state, pick_per_key
from custlake.operators.quality import clean_validate, split_valid
from custlake.sources import inputs

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
NOT_KEPT_STATUSES = ("cancelled", "refunded")

TagRule = tuple[str, Column]


def demo_tag_rules() -> list[TagRule]:
    """Tags on balance: below zero, and 5,000 or more."""
    return [
        ("negative_balance", F.col("balance") < 0),
        ("high_balance", F.col("balance") >= 5000),
    ]


def transform_customers(validated: DataFrame) -> DataFrame:
    """One current record per customer from ``clean_validate`` output.

    Only rows passing every rule are used. Per id the latest ``updated_at``
    wins; ties go to the greatest ``(name, city, segment, balance, email)``.
    """
    valid, _ = split_valid(validated)
    current = pick_per_key(
        valid.select("id", "updated_at", "name", "city", "segment", "balance", "email"),
        "id", ["updated_at", "name", "city", "segment", "balance", "email"], latest=True)
    return current.select(
        F.col("id").alias("customer_id"),
        "name",
        "city",
        F.upper("segment").alias("segment"),
        "balance",
        F.lower("email").alias("email"),
    )


def transform_orders(orders: DataFrame) -> DataFrame:
    """One current record per order: parsed date, year, month key, exact amount, status."""
    current = orders_current_state(
        orders.select("order_id", "customer_id", "order_date", "amount", "status", "updated_at"))
    parsed = parse_date_text("order_date")
    return current.select(
        "order_id",
        "customer_id",
        parsed.alias("order_date"),
        F.year(parsed).alias("order_year"),
        month_key(parsed).alias("yyyymm"),
        F.col("amount").try_cast(AMOUNT_TYPE).alias("amount"),
        normalise_status("status").alias("status"),
    )


def kept_amount(status: str = "status", amount: str = "amount") -> Column:
    """The amount of an order that counts towards value (not cancelled or refunded)."""
    return F.when(~F.col(status).isin(*NOT_KEPT_STATUSES), F.col(amount))


def exact_total(amount: Column) -> Column:
    """Exact decimal sum, 0 when nothing is summed."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(TOTAL_TYPE)).cast(TOTAL_TYPE)


def transform_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Per customer: distinct clicks and the date of the latest click."""
    return clicks.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("click_id").alias("click_count"),
        F.to_date(F.max("clicked_at")).alias("last_click_date"),
    )


def customer_tags(current_customers: DataFrame,
                  rules: Sequence[TagRule] | None = None) -> DataFrame:
    """Per customer: the names of the applying tag rules, ascending."""
    return current_customers.select("customer_id", tags_column(rules).alias("tags"))


def tags_column(rules: Sequence[TagRule] | None = None) -> Column:
    rules = demo_tag_rules() if rules is None else list(rules)
    if not rules:
        return F.array().cast("array<string>")
    flags = [F.when(F.coalesce(pred, F.lit(False)), F.lit(tag)) for tag, pred in rules]
    return F.array_sort(F.array_compact(F.array(*flags)))


def customer_value(current_orders: DataFrame) -> DataFrame:
    """Per customer: orders, exact value of kept orders, first and last order dates."""
    return current_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        exact_total(kept_amount()).alias("total_value"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def unified_customer_view(current_customers: DataFrame, value: DataFrame,
                          click_activity: DataFrame,
                          rules: Sequence[TagRule] | None = None) -> DataFrame:
    """One row per current customer with tags, order value and click activity.

    Both right sides are already one row per customer, so the left joins
    cannot multiply rows. All three inputs are shuffled on ``customer_id``
    once and both joins reuse that partitioning.
    """
    base = current_customers.select(
        "customer_id", "name", "city", "segment", "balance", tags_column(rules).alias("tags"))
    joined = base.join(value, "customer_id", "left").join(click_activity, "customer_id", "left")
    return joined.select(
        "customer_id", "name", "city", "segment", "balance", "tags",
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
        F.coalesce("total_value", F.lit(0).cast(TOTAL_TYPE)).alias("total_value"),
        "first_order", "last_order",
        F.coalesce("click_count", F.lit(0).cast("bigint")).alias("click_count"),
        "last_click_date",
    )


def unified_from_sources(customers: DataFrame, orders: DataFrame, clicks: DataFrame,
                         rules: Sequence[TagRule] | None = None) -> DataFrame:
    """The unified customer view computed from the three raw extracts."""
    current = transform_customers(clean_validate(customers))
    value = customer_value(transform_orders(orders))
    activity = transform_ad_clicks(clicks)
    return unified_customer_view(current, value, activity, rules)


# Runners over a folder of raw extracts -------------------------------------------------


def transform_customers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform_customers(clean_validate(inputs.customers(spark, tables_dir)))


def transform_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform_orders(inputs.orders(spark, tables_dir))


def transform_ad_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform_ad_clicks(inputs.clicks(spark, tables_dir))


def customer_tags_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_tags(transform_customers_from_tables(spark, tables_dir))


def customer_value_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_value(transform_orders_from_tables(spark, tables_dir))


def unified_customer_view_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unified_from_sources(inputs.customers(spark, tables_dir),
                                inputs.orders(spark, tables_dir),
                                inputs.clicks(spark, tables_dir))


# The same results stated in DuckDB SQL, for the tests ---------------------------------

_DUCK_DATE = (
    "CASE WHEN regexp_full_match(trim({c}), "
    "'[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?)?') "
    "THEN CAST(try_strptime(regexp_extract(trim({c}), '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), "
    "'%Y-%m-%d') AS DATE) END"
)

TRANSFORM_CUSTOMERS_SQL = """
WITH c AS (
  SELECT DISTINCT id, NULLIF(trim(name), '') AS name, NULLIF(trim(city), '') AS city,
         NULLIF(trim(segment), '') AS segment, balance, lower(NULLIF(trim(email), '')) AS email,
         NULLIF(trim(phone), '') AS phone, NULLIF(trim(signup_date), '') AS signup_date,
         updated_at, NULLIF(trim(notes), '') AS notes
  FROM crm_customers),
v AS (
  SELECT * FROM c WHERE id IS NOT NULL AND name IS NOT NULL AND (signup_date IS NULL OR
    (CASE WHEN regexp_full_match(signup_date,
       '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?')
     THEN CAST(try_strptime(regexp_extract(signup_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1),
       '%Y-%m-%d') AS DATE) END) IS NOT NULL))
SELECT id AS customer_id, name, city, upper(segment) AS segment, balance, email
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC,
        name COLLATE C DESC NULLS LAST, city COLLATE C DESC NULLS LAST,
        segment COLLATE C DESC NULLS LAST, balance DESC NULLS LAST,
        email COLLATE C DESC NULLS LAST) AS rn FROM v)
WHERE rn = 1
"""

TRANSFORM_ORDERS_SQL = f"""
SELECT order_id, customer_id, d AS order_date, CAST(year(d) AS INTEGER) AS order_year,
       strftime(d, '%Y%m') AS yyyymm, CAST(amount AS DECIMAL(18,2)) AS amount,
       lower(trim(status)) AS status
FROM (SELECT *, {_DUCK_DATE.format(c='order_date')} AS d,
             row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
      FROM shop_orders)
WHERE rn = 1
"""

TRANSFORM_AD_CLICKS_SQL = """
SELECT customer_id, COUNT(DISTINCT click_id) AS click_count,
       CAST(max(clicked_at) AS DATE) AS last_click_date
FROM ad_clicks WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_TAGS_SQL = f"""
SELECT customer_id, list_sort(list_filter([
  CASE WHEN balance < 0 THEN 'negative_balance' END,
  CASE WHEN balance >= 5000 THEN 'high_balance' END], lambda x: x IS NOT NULL)) AS tags
FROM ({TRANSFORM_CUSTOMERS_SQL}) t
"""

CUSTOMER_VALUE_SQL = f"""
SELECT customer_id, COUNT(*) AS order_count,
  CAST(coalesce(sum(CASE WHEN status NOT IN ('cancelled', 'refunded') THEN amount END), 0)
       AS DECIMAL(28,2)) AS total_value,
  min(order_date) AS first_order, max(order_date) AS last_order
FROM ({TRANSFORM_ORDERS_SQL}) o WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

UNIFIED_CUSTOMER_VIEW_SQL = f"""
SELECT t.customer_id, t.name, t.city, t.segment, t.balance,
  list_sort(list_filter([
    CASE WHEN t.balance < 0 THEN 'negative_balance' END,
    CASE WHEN t.balance >= 5000 THEN 'high_balance' END], lambda x: x IS NOT NULL)) AS tags,
  coalesce(v.order_count, 0) AS order_count,
  coalesce(v.total_value, CAST(0 AS DECIMAL(28,2))) AS total_value,
  v.first_order, v.last_order,
  coalesce(k.click_count, 0) AS click_count, k.last_click_date
FROM ({TRANSFORM_CUSTOMERS_SQL}) t
LEFT JOIN ({CUSTOMER_VALUE_SQL}) v ON t.customer_id = v.customer_id
LEFT JOIN ({TRANSFORM_AD_CLICKS_SQL}) k ON t.customer_id = k.customer_id
"""
