"""Erasure of deleted customers' personal data from all tables that name them.

A customer is erased once the last event of the CRM is a deletion. The job
writes new versions of the customer, change, order and click tables, records
what it removed from each, and checks the new tables before it returns. The
source tables are only read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.operators.current import CUSTOMER_EVENTS_SQL, EVENT_ORDER_SQL, last_customer_events
from custlake.sources import inputs
from custlake.sources.storage import new_workspace
from custlake.sources.tables import read_path, table_path, write_path

#: Per table: the column naming the customer and the personal columns to clear; none means that rows go as a whole.
PERSONAL_DATA = {
    "crm_customers": ("id", ()),
    "crm_changes": ("customer_id", ()),
    "shop_orders": ("customer_id", ("customer_id", "ship_address")),
    "ad_clicks": ("customer_id", ("customer_id", "landing_url", "user_agent")),
}
COUNTS = {"crm_customers": "customer_rows", "crm_changes": "change_rows", "shop_orders": "order_rows", "ad_clicks": "click_rows"}


class ErasureError(RuntimeError):
    """A new table still names an erased customer."""


def deleted_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """The ``customer_id`` of each customer whose last event is a deletion."""
    return last_customer_events(customers, changes).where("is_delete").select("customer_id")


def without_personal_data(rows: DataFrame, erased: DataFrame, key: str, cleared: tuple[str, ...]) -> DataFrame:
    """``rows`` without those of erased customers, or with their ``cleared`` columns NULL."""
    ids = erased.select(F.col("customer_id").alias("_erased"))
    if not cleared:
        return rows.join(ids, F.col(key) == F.col("_erased"), "left_anti")
    return rows.join(ids, F.col(key) == F.col("_erased"), "left").select(*[
        F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in cleared else F.col(c) for c in rows.columns])


def erase_deleted_customers(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write the four tables without deleted customers' data below ``root``; return the record of erasures.

    The record has one row per erased customer and counts the stored rows that
    were removed or cleared in each table. Run again over the new tables, the job
    finds nobody to erase. Raises :class:`ErasureError` if a new table still
    names an erased customer.
    """
    erased = read_path(spark, write_path(
        deleted_customers(tables["crm_customers"], tables["crm_changes"]), table_path(root, "dw", "audit", "erased_ids")))
    record = erased
    for name, (key, cleared) in PERSONAL_DATA.items():
        new = read_path(spark, write_path(without_personal_data(tables[name], erased, key, cleared), erased_table(root, name)))
        if new.join(erased, new[key] == erased["customer_id"], "left_semi").limit(1).count():
            raise ErasureError(f"{name} still names an erased customer")
        # Rows are counted per customer before they meet the list of erased ones.
        found = tables[name].groupBy(F.col(key).alias("customer_id")).agg(F.count(F.lit(1)).alias(COUNTS[name]))
        record = record.join(found, "customer_id", "left")
    return read_path(spark, write_path(record.na.fill(0, list(COUNTS.values())), table_path(root, "dw", "audit", "erasures")))


def erased_table(root: str, name: str) -> str:
    """Where the new version of a table is written."""
    return table_path(root, "dw", "erased", name)


def erase_deleted_customers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: inputs.read_input(spark, tables_dir, name) for name in PERSONAL_DATA}
    return erase_deleted_customers(spark, tables, new_workspace(spark, "erasure"))


# The same result stated in DuckDB SQL, for the tests -----------------------------------

ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH erased AS (
  SELECT customer_id FROM (
    SELECT customer_id, is_delete, row_number() OVER (PARTITION BY customer_id ORDER BY {EVENT_ORDER_SQL}) AS n,
           count(*) OVER (PARTITION BY customer_id) AS events
    FROM ({CUSTOMER_EVENTS_SQL})) WHERE n = events AND is_delete)
SELECT customer_id,
  (SELECT count(*) FROM crm_customers t WHERE t.id = e.customer_id) AS customer_rows,
  (SELECT count(*) FROM crm_changes t WHERE t.customer_id = e.customer_id) AS change_rows,
  (SELECT count(*) FROM shop_orders t WHERE t.customer_id = e.customer_id) AS order_rows,
  (SELECT count(*) FROM ad_clicks t WHERE t.customer_id = e.customer_id) AS click_rows
FROM erased e
"""
