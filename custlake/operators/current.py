"""Current state from versioned extracts and the CRM change feed.

Every "latest row per key" here is an aggregate, ``max`` (or ``min``) of a
struct whose leading fields are the ordering columns. Unlike a ranking
window, an aggregate combines partially on the map side before the shuffle,
so a key with a huge number of versions never lands whole in one task, and
the choice among ties is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.times import day_number, epoch_micros, from_epoch_micros
from custlake.operators.ordered import count_and_next
from custlake.sources import inputs

CUSTOMER_FIELDS = ("name", "city", "segment", "balance", "email")


def pick_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[str],
                 latest: bool = True) -> DataFrame:
    """One row per ``key``: the row with the largest (or smallest) ``order`` values.

    Remaining columns break ties in column order, so identical orderings
    still give one deterministic row. Columns keep their original order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_pick.{c}").alias(c) for c in (*order, *rest)]
                         ).select(*df.columns)


def dedup_ad_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click id: its first delivery (earliest ``ingested_at``)."""
    return pick_per_key(clicks, "click_id", ["ingested_at"], latest=False)


def first_deliveries(clicks: DataFrame, *columns: str) -> DataFrame:
    """First delivery per click id, carrying only ``columns``.

    Deliveries tied on ``(click_id, ingested_at)`` are identical copies, so
    narrowing the columns before picking never changes the values kept, and
    long texts that a job does not use never enter the shuffle.
    """
    wanted = ["click_id", "ingested_at", *[c for c in columns
                                            if c not in ("click_id", "ingested_at")]]
    return dedup_ad_clicks(clicks.select(*wanted))


def orders_current_state(orders: DataFrame) -> DataFrame:
    """One row per order id: the version with the latest ``updated_at``, as stored."""
    return pick_per_key(orders, "order_id", ["updated_at"], latest=True)


def customer_events(customers: DataFrame, changes: DataFrame,
                    distinct: bool = True) -> DataFrame:
    """Snapshot rows and change events as one event stream per customer.

    Columns: ``customer_id, event_time, source_rank (0 snapshot, 1 change),
    change_id, name, city, segment, balance, email, is_delete, row_hash``. Events sort
    by ``(event_time, source_rank, change_id, name, city, segment, balance,
    email)``: at equal times snapshot rows come first, ordered by their
    values with NULL first, then changes by change id.
    """
    snap = customers.where(F.col("id").isNotNull())
    chg = changes
    if distinct:
        snap = snap.dropDuplicates()
        chg = chg.dropDuplicates()
    snap_events = snap.select(
        F.col("id").alias("customer_id"),
        F.col("updated_at").alias("event_time"),
        F.lit(0).alias("source_rank"),
        F.lit(None).cast("bigint").alias("change_id"),
        *[F.col(c) for c in CUSTOMER_FIELDS],
        F.lit(False).alias("is_delete"),
        # Distinct snapshot rows can agree on every event field; the row hash
        # gives them a fixed order among themselves.
        F.xxhash64(*[F.col(c) for c in customers.columns]).alias("row_hash"),
    )
    change_events = chg.select(
        F.col("customer_id"),
        F.col("changed_at").alias("event_time"),
        F.lit(1).alias("source_rank"),
        F.col("change_id"),
        *[F.col(c) for c in CUSTOMER_FIELDS],
        (F.col("op") == F.lit("D")).alias("is_delete"),
        F.lit(0).cast("bigint").alias("row_hash"),
    )
    return snap_events.unionByName(change_events)


EVENT_ORDER = ("event_time", "source_rank", "change_id", *CUSTOMER_FIELDS)


def last_customer_events(customers: DataFrame, changes: DataFrame, as_of: str | None = None) -> DataFrame:
    """The last event of each customer, deletions included.

    ``as_of`` keeps only events at or before that time (a timestamp text).
    Copies do not change which event is last, so no de-duplication pass is
    needed here.
    """
    events = customer_events(customers, changes, distinct=False)
    if as_of is not None:
        events = events.where(F.col("event_time") <= F.lit(as_of).cast("timestamp_ntz"))
    return pick_per_key(events, "customer_id", list(EVENT_ORDER), latest=True)


def apply_customer_changes(customers: DataFrame, changes: DataFrame,
                           as_of: str | None = None) -> DataFrame:
    """Merged customer table: the last event per id (up to ``as_of``) wins; deletes remove the id."""
    last = last_customer_events(customers, changes, as_of)
    return last.where(~F.col("is_delete")).select(
        "customer_id", *CUSTOMER_FIELDS,
        F.col("event_time").alias("updated_at"), "change_id",
    )


def customer_history_scd2(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Dated history: one row per upsert event, valid until the customer's next event.

    Versions are numbered by a running count of upserts in event order, and
    each version ends at the time of the following event. One pass in day
    chunks finds both, so a customer with a huge number of events is spread
    over many tasks.
    """
    events = customer_events(customers, changes, distinct=True).withColumns({
        "_t": epoch_micros("event_time"),
        "_day": day_number("event_time"),
        "_upsert": (~F.col("is_delete")).cast("int"),
    })
    order = [F.col(c).asc_nulls_first() for c in (*EVENT_ORDER, "row_hash")]
    ended = count_and_next(events, "customer_id", order, "_day", "_upsert", "_t",
                           "version", "_next_t")
    valid_to = F.when(F.col("_next_t").isNotNull(), from_epoch_micros("_next_t"))
    return ended.where(~F.col("is_delete")).select(
        "customer_id",
        F.col("version").cast("int").alias("version_no"),
        *CUSTOMER_FIELDS,
        "change_id",
        F.col("event_time").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def customer_view_changes(customers: DataFrame, changes: DataFrame,
                          t1: str, t2: str) -> DataFrame:
    """Customers added, removed or changed between the merged states at ``t1`` and ``t2``.

    One aggregation finds each customer's last event up to either time.
    """
    events = customer_events(customers, changes, distinct=False)
    event = F.struct(*EVENT_ORDER, "is_delete")

    def state(at: str) -> Column:
        return F.max(F.when(F.col("event_time") <= F.lit(at).cast("timestamp_ntz"), event))

    states = events.groupBy("customer_id").agg(state(t1).alias("a"), state(t2).alias("b"))
    in_a, in_b = (F.coalesce(~F.col(f"{side}.is_delete"), F.lit(False)) for side in "ab")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in CUSTOMER_FIELDS]))
    result = states.where(in_a | in_b).select(
        "customer_id",
        F.when(in_a & in_b, F.lit("changed")).when(in_b, F.lit("added")).otherwise(F.lit("removed")).alias("change_type"),
        F.when(in_a & in_b, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return result.where((F.col("change_type") != "changed") | (F.size("changed_columns") > 0))


# Runners over a folder of raw extracts -------------------------------------------------

VIEW_CHANGES_T1 = "2024-07-01 00:00:00"
VIEW_CHANGES_T2 = "2025-06-30 23:59:59"


def dedup_ad_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_ad_clicks(inputs.clicks(spark, tables_dir))


def orders_current_state_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_current_state(inputs.orders(spark, tables_dir))


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in a fresh workspace and read back."""
    from custlake.sources.storage import new_workspace
    from custlake.sources.tables import read_path, write_path

    path = f"{new_workspace(df.sparkSession, name)}/dw/crm/{name}"
    return read_path(df.sparkSession, write_path(df, path))


def apply_customer_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = apply_customer_changes(inputs.customers(spark, tables_dir),
                                    inputs.changes(spark, tables_dir))
    return _written(merged, "customers")


def customer_history_scd2_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = customer_history_scd2(inputs.customers(spark, tables_dir),
                                    inputs.changes(spark, tables_dir))
    return _written(history, "customer_history")


def customer_view_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_view_changes(inputs.customers(spark, tables_dir),
                                 inputs.changes(spark, tables_dir),
                                 VIEW_CHANGES_T1, VIEW_CHANGES_T2)


# The same results stated in DuckDB SQL, for the tests ---------------------------------

DEDUP_AD_CLICKS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY ingested_at) AS rn
  FROM ad_clicks) WHERE rn = 1
"""

ORDERS_CURRENT_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
  FROM shop_orders) WHERE rn = 1
"""

# Events of the CRM snapshot and change feed in DuckDB, ordered as the merge orders them.
CUSTOMER_EVENTS_SQL = """
SELECT id AS customer_id, updated_at AS event_time, 0 AS source_rank,
       CAST(NULL AS BIGINT) AS change_id, name, city, segment, balance, email,
       false AS is_delete
FROM (SELECT DISTINCT * FROM crm_customers WHERE id IS NOT NULL)
UNION ALL
SELECT customer_id, changed_at, 1, change_id, name, city, segment, balance, email, op = 'D'
FROM (SELECT DISTINCT * FROM crm_changes)
"""

EVENT_ORDER_SQL = ("event_time, source_rank, change_id NULLS FIRST, name COLLATE C NULLS FIRST, "
                    "city COLLATE C NULLS FIRST, segment COLLATE C NULLS FIRST, "
                    "balance NULLS FIRST, email COLLATE C NULLS FIRST")

APPLY_CUSTOMER_CHANGES_SQL = f"""
SELECT customer_id, name, city, segment, balance, email, event_time AS updated_at, change_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY event_time DESC, source_rank DESC, change_id DESC NULLS LAST,
             name COLLATE C DESC NULLS LAST, city COLLATE C DESC NULLS LAST,
             segment COLLATE C DESC NULLS LAST, balance DESC NULLS LAST,
             email COLLATE C DESC NULLS LAST) AS rn
  FROM ({CUSTOMER_EVENTS_SQL}) e)
WHERE rn = 1 AND NOT is_delete
"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
SELECT customer_id, CAST(version AS INTEGER) AS version_no, name, city, segment, balance, email,
       change_id, event_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
  SELECT *,
    lead(event_time) OVER w AS valid_to,
    sum(CASE WHEN is_delete THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM ({CUSTOMER_EVENTS_SQL}) e
  WINDOW w AS (PARTITION BY customer_id ORDER BY {EVENT_ORDER_SQL}))
WHERE NOT is_delete
"""
