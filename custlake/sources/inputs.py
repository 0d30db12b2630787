"""Reading the raw extracts that the jobs start from.

A folder holds one Parquet file (or folder) per extract, named
``<table>.parquet``: ``crm_customers``, ``crm_changes``, ``shop_orders``,
``ad_clicks``, ``campaigns``, ``shop_order_lines`` and ``shop_products``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "string": StringType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(*fields: str) -> StructType:
    """A schema from ``"name type"`` pairs, built without a running session."""
    return StructType([StructField(f.split()[0], _TYPES[f.split()[1]], True) for f in fields])


CRM_CUSTOMERS_SCHEMA = _schema(
    "id bigint", "name string", "city string", "segment string", "balance double",
    "email string", "phone string", "signup_date string", "updated_at timestamp_ntz",
    "notes string")
CRM_CHANGES_SCHEMA = _schema(
    "change_id bigint", "customer_id bigint", "op string", "name string", "city string",
    "segment string", "email string", "balance double", "changed_at timestamp_ntz",
    "source_system string")
SHOP_ORDERS_SCHEMA = _schema(
    "order_id bigint", "customer_id bigint", "order_date string", "amount double",
    "status string", "channel string", "coupon_code string", "ship_address string",
    "updated_at timestamp_ntz")
AD_CLICKS_SCHEMA = _schema(
    "click_id bigint", "customer_id bigint", "campaign_id bigint", "clicked_at timestamp_ntz",
    "ingested_at timestamp_ntz", "channel string", "device string", "cost double",
    "landing_url string", "user_agent string")
CAMPAIGNS_SCHEMA = _schema(
    "campaign_id bigint", "title string", "channel string", "start_date string",
    "end_date string", "budget double", "owner_team string")

SCHEMAS = {
    "crm_customers": CRM_CUSTOMERS_SCHEMA,
    "crm_changes": CRM_CHANGES_SCHEMA,
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "ad_clicks": AD_CLICKS_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
}


def input_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw extract as stored (Spark reads only the columns a job uses)."""
    return spark.read.parquet(input_path(tables_dir, name))


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "crm_customers")


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "crm_changes")


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "shop_orders")


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "ad_clicks")


def campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "campaigns")


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "shop_order_lines")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "shop_products")
