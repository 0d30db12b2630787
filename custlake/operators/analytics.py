"""Customer and order analytics over the current orders and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.dates import month_key, parse_date_text
from custlake.functions.text import normalise_status
from custlake.functions.times import MICROS_PER_MINUTE, day_number, epoch_micros
from custlake.operators.current import first_deliveries, orders_current_state
from custlake.operators.ordered import gap_sessions, previous_row, running_aggregate
from custlake.operators.profiles import (
    CUSTOMER_VALUE_SQL,
    TOTAL_TYPE,
    TRANSFORM_CUSTOMERS_SQL,
    customer_value,
    exact_total,
    transform_customers,
    transform_orders,
)
from custlake.operators.quality import clean_validate
from custlake.operators.ranking import beyond_table, range_bounds, top_k_with_ties
from custlake.sources.storage import checkpoint_root
from custlake.sources import inputs

RFM_REFERENCE_DATE = "2025-06-30"
SESSION_GAP_MINUTES = 30


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders whose non-NULL customer id names no CRM customer."""
    current = orders_current_state(orders).where(F.col("customer_id").isNotNull())
    # Repeated ids do no harm here; without an aggregate before the join, a hot customer can be split.
    known = customers.where(F.col("id").isNotNull()).select("id")
    return current.join(known, current.customer_id == known.id, "left_anti").select(
        "order_id", "customer_id", "order_date", "amount", "status")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct CRM ids that no order names."""
    ids = customers.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id")) \
        .distinct()
    buyers = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ids.join(buyers, "customer_id", "left_anti")


def monthly_active_customers(current_orders: DataFrame) -> DataFrame:
    """Per month: orders placed and distinct ordering customers."""
    return current_orders.where(F.col("yyyymm").isNotNull()).groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"),
    )


def cohort_retention(current_orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering again k months later."""
    active = current_orders.where(
        F.col("customer_id").isNotNull() & F.col("yyyymm").isNotNull()
        & (F.col("status") != "cancelled"))
    months = active.select(
        "customer_id",
        F.to_date(F.concat(F.col("yyyymm"), F.lit("01")), "yyyyMMdd").alias("month")).distinct()
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = months.join(firsts, "customer_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("customers"))
    return counts.join(sizes, "cohort_month").select(
        F.date_format("cohort_month", "yyyyMM").alias("cohort"),
        "month_offset", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


def rfm_scores(current_orders: DataFrame, reference_date: str = RFM_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by share of customers beyond each one."""
    kept = current_orders.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
        & ~F.col("status").isin("cancelled", "refunded"))
    per_customer = kept.groupBy("customer_id").agg(
        F.datediff(F.lit(reference_date).cast("date"), F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        exact_total(F.col("amount")).alias("monetary"),
    )
    # Written once to the checkpoint folder: the quantile pass and the three
    # rank tables all read it instead of recomputing it from the orders.
    checkpoint_root(per_customer.sparkSession)
    per_customer = per_customer.checkpoint()
    columns = ["recency_days", "frequency", "monetary"]
    bounds = range_bounds(per_customer, columns, negate=[True, False, False])
    ranked = per_customer \
        .join(beyond_table(per_customer, "recency_days", "_r_beyond", larger=True,
                           bounds=bounds[0], total_col="_n"), "recency_days") \
        .join(beyond_table(per_customer, "frequency", "_f_beyond", bounds=bounds[1]),
              "frequency") \
        .join(beyond_table(per_customer, "monetary", "_m_beyond", bounds=bounds[2]),
              "monetary")

    def score(col: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(col) / F.col("_n"))).cast("int")

    return ranked.select(
        "customer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency",
        F.col("monetary").cast(TOTAL_TYPE).alias("monetary"),
        score("_r_beyond").alias("r_score"), score("_f_beyond").alias("f_score"),
        score("_m_beyond").alias("m_score"))


def top_customers_by_city(current_customers: DataFrame, value: DataFrame, k: int = 3) -> DataFrame:
    """In each city, customers ranked within the top ``k`` by order value, ties included."""
    joined = current_customers.select("customer_id", "city").join(
        value.select("customer_id", "total_value"), "customer_id")
    top = top_k_with_ties(joined, ["city"], "total_value", k, salt_column="customer_id")
    return top.select("city", "customer_id", "total_value", "rank")


def order_intervals(current_orders: DataFrame) -> DataFrame:
    """Days since the same customer's previous order, in (date, order id) order."""
    rows = current_orders.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("order_id", "customer_id", "order_date", day_number("order_date").alias("_day"))
    prev = previous_row(rows, "customer_id", ["order_date", "order_id"], "_day", ["order_date"])
    return prev.select(
        "order_id", "customer_id", "order_date",
        F.datediff("order_date", "prev_order_date").cast("int").alias("days_since_previous"))


def running_customer_spend(current_orders: DataFrame) -> DataFrame:
    """Each customer's cumulative kept spend after every order, exact to the cent."""
    rows = current_orders.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
        & ~F.col("status").isin("cancelled", "refunded")
    ).select("order_id", "customer_id", "order_date", "amount",
             day_number("order_date").alias("_day"))
    running = running_aggregate(rows, "customer_id", ["order_date", "order_id"], "_day",
                                "amount", "_running", how="sum")
    return running.select(
        "order_id", "customer_id", "order_date", "amount",
        F.coalesce(F.col("_running"), F.lit(0)).cast(TOTAL_TYPE).alias("running_total"))


def click_sessions(clicks: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each customer's first-delivery clicks split by gaps over ``gap_minutes``."""
    rows = first_deliveries(clicks, "customer_id", "campaign_id", "clicked_at") \
        .where(F.col("customer_id").isNotNull()).select(
        "customer_id", "click_id", "campaign_id", "clicked_at",
        epoch_micros("clicked_at").alias("_t"), day_number("clicked_at").alias("_day"))
    numbered = gap_sessions(rows, "customer_id", "_t", ["_t", "click_id"], "_day",
                            gap_minutes * MICROS_PER_MINUTE, out="_session")
    return numbered.groupBy("customer_id", "_session").agg(
        F.min("clicked_at").alias("session_start"),
        F.max("clicked_at").alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("campaign_id").alias("campaigns"),
    ).drop("_session")


FUNNEL_STATUSES = ("placed", "paid", "shipped", "cancelled", "refunded")


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per order month: orders that ever reached each status, and step-to-step shares.

    Every version of an order counts towards the statuses it reached; the
    month is that of the current version's parsed order date. Orders are
    first reduced to one row of status flags each, then counted per month.
    """
    status = normalise_status("status")
    per_order = orders.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "order_date")).alias("_cur"),
        *[F.max((status == s).cast("int")).alias(s) for s in FUNNEL_STATUSES],
    )
    month = month_key(parse_date_text("_cur.order_date"))
    per_month = per_order.where(month.isNotNull()).groupBy(month.alias("yyyymm")).agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(s).alias(s) for s in FUNNEL_STATUSES])
    return per_month.select(
        "yyyymm", "orders", *FUNNEL_STATUSES,
        F.when(F.col("placed") > 0, F.col("paid") / F.col("placed")).alias("paid_share"),
        F.when(F.col("paid") > 0, F.col("shipped") / F.col("paid")).alias("shipped_share"),
    )


# Runners over a folder of raw extracts -------------------------------------------------


def _current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform_orders(inputs.orders(spark, tables_dir))


def orphan_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_orders(inputs.orders(spark, tables_dir), inputs.customers(spark, tables_dir))


def customers_without_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_without_orders(inputs.customers(spark, tables_dir),
                                    inputs.orders(spark, tables_dir))


def monthly_active_customers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_active_customers(_current_orders(spark, tables_dir))


def cohort_retention_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(_current_orders(spark, tables_dir))


def rfm_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_scores(_current_orders(spark, tables_dir))


def top_customers_by_city_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = transform_customers(clean_validate(inputs.customers(spark, tables_dir)))
    return top_customers_by_city(current, customer_value(_current_orders(spark, tables_dir)))


def order_intervals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_intervals(_current_orders(spark, tables_dir))


def running_customer_spend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_customer_spend(_current_orders(spark, tables_dir))


def order_status_funnel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_funnel(inputs.orders(spark, tables_dir))


def click_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_sessions(inputs.clicks(spark, tables_dir))


# The same results stated in DuckDB SQL, for the tests ---------------------------------

_DUCK_DATE = (
    "CASE WHEN regexp_full_match(trim({c}), "
    "'[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?)?') "
    "THEN CAST(try_strptime(regexp_extract(trim({c}), '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), "
    "'%Y-%m-%d') AS DATE) END"
)

# Current orders with parsed date, month key, exact amount and normalised status.
_CURRENT_ORDERS = f"""
SELECT order_id, customer_id, d AS order_date, strftime(d, '%Y%m') AS yyyymm,
       CAST(amount AS DECIMAL(18,2)) AS amount, lower(trim(status)) AS status
FROM (SELECT *, {_DUCK_DATE.format(c='order_date')} AS d,
             row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
      FROM shop_orders)
WHERE rn = 1
"""

ORPHAN_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, amount, status FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
  FROM shop_orders) o
WHERE rn = 1 AND customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crm_customers c WHERE c.id = o.customer_id)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT id AS customer_id FROM crm_customers c
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.id)
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT yyyymm, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS active_customers
FROM ({_CURRENT_ORDERS}) o WHERE yyyymm IS NOT NULL GROUP BY yyyymm
"""

COHORT_RETENTION_SQL = f"""
WITH m AS (
  SELECT DISTINCT customer_id, yyyymm FROM ({_CURRENT_ORDERS}) o
  WHERE customer_id IS NOT NULL AND yyyymm IS NOT NULL AND status <> 'cancelled'),
f AS (SELECT customer_id, min(yyyymm) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort)
SELECT f.cohort,
  CAST((CAST(substr(m.yyyymm, 1, 4) AS INTEGER) * 12 + CAST(substr(m.yyyymm, 5, 2) AS INTEGER))
     - (CAST(substr(f.cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(f.cohort, 5, 2) AS INTEGER))
     AS INTEGER) AS month_offset,
  COUNT(*) AS customers, s.cohort_size, COUNT(*) / s.cohort_size AS retention
FROM m JOIN f USING (customer_id) JOIN s ON s.cohort = f.cohort
GROUP BY f.cohort, month_offset, s.cohort_size
"""

RFM_SCORES_SQL = f"""
WITH p AS (
  SELECT customer_id, CAST(DATE '2025-06-30' - max(order_date) AS INTEGER) AS recency_days,
         COUNT(*) AS frequency,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS monetary
  FROM ({_CURRENT_ORDERS}) o
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    AND status NOT IN ('cancelled', 'refunded')
  GROUP BY customer_id),
n AS (SELECT COUNT(*) AS n FROM p)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM p, n
"""

ORDER_INTERVALS_SQL = f"""
SELECT order_id, customer_id, order_date,
  CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)
       AS INTEGER) AS days_since_previous
FROM ({_CURRENT_ORDERS}) o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""

RUNNING_CUSTOMER_SPEND_SQL = f"""
SELECT order_id, customer_id, order_date, amount,
  CAST(coalesce(sum(amount) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(28,2)) AS running_total
FROM ({_CURRENT_ORDERS}) o
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  AND status NOT IN ('cancelled', 'refunded')
"""

CLICK_SESSIONS_SQL = """
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY ingested_at) AS rn
                 FROM ad_clicks) WHERE rn = 1 AND customer_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(clicked_at) OVER w IS NULL
                   OR clicked_at - lag(clicked_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY clicked_at, click_id)),
n AS (
  SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY clicked_at, click_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, min(clicked_at) AS session_start, max(clicked_at) AS session_end,
       COUNT(*) AS clicks, COUNT(DISTINCT campaign_id) AS campaigns
FROM n GROUP BY customer_id, sid
"""

TOP_CUSTOMERS_BY_CITY_SQL = f"""
SELECT city, customer_id, total_value, rank FROM (
  SELECT t.city, t.customer_id, v.total_value,
         CAST(rank() OVER (PARTITION BY t.city ORDER BY v.total_value DESC) AS INTEGER) AS rank
  FROM ({TRANSFORM_CUSTOMERS_SQL}) t JOIN ({CUSTOMER_VALUE_SQL}) v USING (customer_id))
WHERE rank <= 3
"""

ORDER_STATUS_FUNNEL_SQL = f"""
WITH cur AS (
  SELECT order_id, strftime(d, '%Y%m') AS yyyymm FROM (
    SELECT order_id, {_DUCK_DATE.format(c='order_date')} AS d,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY updated_at DESC, order_date DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1),
o AS (
  SELECT order_id,
         max(CASE WHEN lower(trim(status)) = 'placed' THEN 1 ELSE 0 END) AS placed,
         max(CASE WHEN lower(trim(status)) = 'paid' THEN 1 ELSE 0 END) AS paid,
         max(CASE WHEN lower(trim(status)) = 'shipped' THEN 1 ELSE 0 END) AS shipped,
         max(CASE WHEN lower(trim(status)) = 'cancelled' THEN 1 ELSE 0 END) AS cancelled,
         max(CASE WHEN lower(trim(status)) = 'refunded' THEN 1 ELSE 0 END) AS refunded
  FROM shop_orders GROUP BY order_id)
SELECT yyyymm, COUNT(*) AS orders, sum(placed) AS placed, sum(paid) AS paid,
       sum(shipped) AS shipped, sum(cancelled) AS cancelled, sum(refunded) AS refunded,
       CASE WHEN sum(placed) > 0 THEN sum(paid) / sum(placed) END AS paid_share,
       CASE WHEN sum(paid) > 0 THEN sum(shipped) / sum(paid) END AS shipped_share
FROM o JOIN cur USING (order_id) WHERE yyyymm IS NOT NULL GROUP BY yyyymm
"""
