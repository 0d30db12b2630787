"""Cleaning, named validation rules, quarantine and data-quality profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from custlake.functions.dates import parse_date_text
from custlake.functions.text import clean_text_columns, normalise_status
from custlake.operators.lookups import join_spread
from custlake.sources import inputs

Rule = tuple[str, Column]

ORDER_STATUSES = ("placed", "paid", "cancelled", "shipped", "refunded")


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a row fails, ascending; a rule that is NULL fails."""
    if not rules:
        return F.array().cast("array<string>")
    flags = [F.when(F.coalesce(pred, F.lit(False)), F.lit(None).cast("string"))
             .otherwise(F.lit(name)) for name, pred in rules]
    return F.array_sort(F.array_compact(F.array(*flags)))


def split_valid(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid rows without the rule column, rejected rows with it)``."""
    ok = F.size("failed_rules") == 0
    return marked.where(ok).drop("failed_rules"), marked.where(~ok)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trim every text column, empty text to NULL, lower-case e-mail; drop exact copies."""
    return clean_text_columns(customers, lower=("email",)).dropDuplicates()


def customer_rules() -> list[Rule]:
    signup = F.col("signup_date")
    return [
        ("id_present", F.col("id").isNotNull()),
        ("name_present", F.col("name").isNotNull()),
        ("signup_date_valid", signup.isNull() | parse_date_text(signup).isNotNull()),
    ]


def clean_validate(customers: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Distinct cleaned customer rows with the names of the rules each fails."""
    cleaned = clean_customers(customers)
    return cleaned.withColumn("failed_rules", failed_rules(rules or customer_rules()))


def order_rules(known_flag: str = "_customer_known") -> list[Rule]:
    return [
        ("amount_valid", F.col("amount").isNotNull() & (F.col("amount") >= 0)),
        ("customer_known", F.col(known_flag)),
        ("customer_present", F.col("customer_id").isNotNull()),
        ("order_date_valid", parse_date_text("order_date").isNotNull()),
        ("status_known", normalise_status("status").isin(*ORDER_STATUSES)),
    ]


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct order rows, each with the names of the rules it fails.

    ``customer_known`` needs a lookup of the customer id; the ids are
    reduced to distinct values first and joined to the orders, of which a
    customer with very many is spread over several tasks.
    """
    ids = customers.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id")).distinct() \
        .withColumn("_known", F.lit(True))
    joined = join_spread(orders.dropDuplicates(), ids, "customer_id", ["order_id", "updated_at"])
    marked = joined.withColumn("_customer_known", F.col("_known").isNotNull())
    marked = marked.withColumn("failed_rules", failed_rules(order_rules()))
    return marked.select(*orders.columns, "failed_rules")


def validate_orders_quarantine(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct order rows that fail any rule, with the failing rule names."""
    return split_valid(validate_orders(orders, customers))[1]


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, NULLs, blank texts and exact distinct values.

    All counts come from one aggregation over the table; the single result
    row is then turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(c.isNotNull() & (F.trim(c) == F.lit(""))).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
        aggs.append(F.count_distinct(c).alias(f"d{i}"))
    totals = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"n{i}").alias("nulls"),
            F.col(f"b{i}").alias("blanks"),
            F.col(f"d{i}").alias("distinct_values"),
        )
        for i, field in enumerate(df.schema.fields)
    ])
    return totals.select(F.inline(per_column))


def duplicate_customer_report(customers: DataFrame) -> DataFrame:
    """Ids with two or more CRM rows: row count, distinct versions, names used.

    Rows first collapse to distinct versions with their copy counts, so the
    per-id step only sees versions, never every raw copy.
    """
    versions = (customers.where(F.col("id").isNotNull())
                .groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("_copies")))
    per_id = versions.groupBy("id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set("name")).alias("names"),
    )
    return per_id.where(F.col("rows") >= 2).select(
        F.col("id").alias("customer_id"), "rows", "versions", "names")


def contact_quality(customers: DataFrame) -> DataFrame:
    """Per contact kind (email, phone): how usable and how shared contacts are.

    Columns: ``contact_kind``, ``ids`` (distinct non-NULL customer ids),
    ``ids_with_contact`` (ids with at least one usable contact of that kind,
    normalised as for identity matching), ``share`` of such ids,
    ``distinct_contacts``, ``shared_contacts`` (used by two or more ids) and
    ``max_ids_per_contact``. Every step is a grouped aggregation.
    """
    from custlake.functions.text import normalise_email, normalise_phone

    rows = customers.where(F.col("id").isNotNull())
    links = rows.select("id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), normalise_email("email").alias("contact")),
        F.struct(F.lit("phone").alias("kind"), normalise_phone("phone").alias("contact")),
    )).alias("c")).select("id", "c.kind", "c.contact")
    usable = links.where(F.col("contact").isNotNull()).distinct()
    per_contact = usable.groupBy("kind", "contact").agg(F.count(F.lit(1)).alias("_ids"))
    sharing = per_contact.groupBy("kind").agg(
        F.count(F.lit(1)).alias("distinct_contacts"),
        F.count_if(F.col("_ids") >= 2).alias("shared_contacts"),
        F.max("_ids").alias("max_ids_per_contact"))
    covered = usable.select("kind", "id").distinct().groupBy("kind") \
        .agg(F.count(F.lit(1)).alias("ids_with_contact"))
    totals = links.select("kind", "id").distinct().groupBy("kind") \
        .agg(F.count(F.lit(1)).alias("ids"))
    joined = totals.join(covered, "kind", "left").join(sharing, "kind", "left")
    return joined.select(
        F.col("kind").alias("contact_kind"), "ids",
        F.coalesce("ids_with_contact", F.lit(0).cast("bigint")).alias("ids_with_contact"),
        (F.coalesce("ids_with_contact", F.lit(0)) / F.col("ids")).alias("share"),
        F.coalesce("distinct_contacts", F.lit(0).cast("bigint")).alias("distinct_contacts"),
        F.coalesce("shared_contacts", F.lit(0).cast("bigint")).alias("shared_contacts"),
        "max_ids_per_contact")


# Runners over a folder of raw extracts -------------------------------------------------


def write_checked(checked: DataFrame, clean_table: str, quarantine_table: str) -> None:
    """Write rows passing every rule to ``clean_table`` and the rest, with rule names,
    to ``quarantine_table``.

    The checked rows are kept (memory, then disk) for the two writes, so the
    checks and their de-duplication run once; lost blocks are recomputed. Rows
    that the caller has persisted stay so, for its later steps.
    """
    from pyspark import StorageLevel

    from custlake.sources.tables import write_path

    callers = checked.is_cached
    if not callers:
        checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, rejected = split_valid(checked)
        write_path(valid, clean_table)
        write_path(rejected, quarantine_table)
    finally:
        if not callers:
            checked.unpersist()


def _checked_tables(spark: SparkSession, checked: DataFrame, name: str) -> tuple[str, str]:
    from custlake.sources.storage import new_workspace
    from custlake.sources.tables import table_path

    root = new_workspace(spark, f"{name}-checks")
    clean = table_path(root, "dw", "clean", name)
    quarantine = table_path(root, "dw", "quarantine", name)
    write_checked(checked, clean, quarantine)
    return clean, quarantine


def clean_validate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean and quarantine customer tables; returns both read back."""
    from custlake.sources.tables import read_path

    clean, quarantine = _checked_tables(
        spark, clean_validate(inputs.customers(spark, tables_dir)), "customers")
    passed = read_path(spark, clean).withColumn("failed_rules", F.array().cast("array<string>"))
    return passed.unionByName(read_path(spark, quarantine))


def validate_orders_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the clean and quarantine order tables; returns the quarantine read back."""
    from custlake.sources.tables import read_path

    checked = validate_orders(inputs.orders(spark, tables_dir), inputs.customers(spark, tables_dir))
    _, quarantine = _checked_tables(spark, checked, "orders")
    return read_path(spark, quarantine)


def column_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(inputs.customers(spark, tables_dir))


def contact_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contact_quality(inputs.customers(spark, tables_dir))


def duplicate_customer_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_customer_report(inputs.customers(spark, tables_dir))


# The same results stated in DuckDB SQL, for the tests ---------------------------------

# Date text rule in DuckDB (the same rule as the Spark column expression).
_DUCK_DATE = (
    "CASE WHEN regexp_full_match(trim({c}), "
    "'[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?)?') "
    "THEN CAST(try_strptime(regexp_extract(trim({c}), '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), "
    "'%Y-%m-%d') AS DATE) END"
)

CLEAN_CUSTOMERS_SQL = """
SELECT DISTINCT id, NULLIF(trim(name), '') AS name, NULLIF(trim(city), '') AS city,
       NULLIF(trim(segment), '') AS segment, balance, lower(NULLIF(trim(email), '')) AS email,
       NULLIF(trim(phone), '') AS phone, NULLIF(trim(signup_date), '') AS signup_date,
       updated_at, NULLIF(trim(notes), '') AS notes
FROM crm_customers
"""

CLEAN_VALIDATE_SQL = f"""
SELECT *, list_sort(list_filter([
    CASE WHEN id IS NULL THEN 'id_present' END,
    CASE WHEN name IS NULL THEN 'name_present' END,
    CASE WHEN signup_date IS NOT NULL AND ({_DUCK_DATE.format(c='signup_date')}) IS NULL
         THEN 'signup_date_valid' END], lambda x: x IS NOT NULL)) AS failed_rules
FROM ({CLEAN_CUSTOMERS_SQL}) c
"""

VALIDATE_ORDERS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT o.*, list_sort(list_filter([
      CASE WHEN NOT coalesce(amount >= 0, false) THEN 'amount_valid' END,
      CASE WHEN customer_id IS NULL OR customer_id NOT IN
           (SELECT id FROM crm_customers WHERE id IS NOT NULL) THEN 'customer_known' END,
      CASE WHEN customer_id IS NULL THEN 'customer_present' END,
      CASE WHEN ({_DUCK_DATE.format(c='order_date')}) IS NULL THEN 'order_date_valid' END,
      CASE WHEN NOT coalesce(lower(trim(status)) IN
           ('placed', 'paid', 'cancelled', 'shipped', 'refunded'), false)
           THEN 'status_known' END], lambda x: x IS NOT NULL)) AS failed_rules
  FROM (SELECT DISTINCT * FROM shop_orders) o)
WHERE len(failed_rules) > 0
"""

DUPLICATE_CUSTOMER_REPORT_SQL = """
SELECT id AS customer_id, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM crm_customers x WHERE x.id = c.id)) AS versions,
       list_sort(list_distinct(list(name))) AS names
FROM crm_customers c WHERE id IS NOT NULL
GROUP BY id HAVING COUNT(*) >= 2
"""

CONTACT_QUALITY_SQL = """
WITH ids AS (SELECT DISTINCT id FROM crm_customers WHERE id IS NOT NULL),
links AS (
  SELECT DISTINCT id, 'email' AS kind, NULLIF(lower(trim(email)), '') AS contact
  FROM crm_customers WHERE id IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, 'phone', CASE WHEN length(p) >= 7 THEN p END FROM (
    SELECT id, CASE WHEN length(d) = 12 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS p
    FROM (SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS d
          FROM crm_customers WHERE id IS NOT NULL))),
usable AS (SELECT DISTINCT id, kind, contact FROM links WHERE contact IS NOT NULL),
per_contact AS (SELECT kind, contact, COUNT(*) AS n FROM usable GROUP BY kind, contact),
kinds AS (SELECT 'email' AS kind UNION ALL SELECT 'phone')
SELECT k.kind AS contact_kind, (SELECT COUNT(*) FROM ids) AS ids,
       (SELECT COUNT(DISTINCT id) FROM usable u WHERE u.kind = k.kind) AS ids_with_contact,
       (SELECT COUNT(DISTINCT id) FROM usable u WHERE u.kind = k.kind)
         / (SELECT COUNT(*) FROM ids) AS share,
       (SELECT COUNT(*) FROM per_contact p WHERE p.kind = k.kind) AS distinct_contacts,
       (SELECT COUNT(*) FROM per_contact p WHERE p.kind = k.kind AND n >= 2) AS shared_contacts,
       (SELECT max(n) FROM per_contact p WHERE p.kind = k.kind) AS max_ids_per_contact
FROM kinds k
"""
