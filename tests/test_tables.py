"""Stored tables: create, scan, overwrite from itself, append by session name, inventory."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from custlake.sources import tables
from custlake.sources.extract import SourceSchemaError, SourceSpec, extract, extract_summary
from custlake.sources.inputs import CAMPAIGNS_SCHEMA, input_path
from pyspark.sql.types import StructType


def test_create_infers_types_and_makes_parents(spark, scratch):
    rows = [(201, "Summer Sale", 1.5), (202, None, 2.0)]
    df = tables.create_table(spark, scratch, "test", "marketing", "campaigns", rows,
                             ["campaign_id", "title", "budget"])
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string", "double"]
    assert sorted(tuple(r) for r in df.collect()) == rows
    assert not spark.catalog.tableExists("campaigns")


def test_create_needs_a_schema_for_empty_or_all_null_input(spark, scratch):
    with pytest.raises(ValueError):
        tables.create_table(spark, scratch, "a", "b", "c", [], ["x"])
    with pytest.raises(ValueError):
        tables.create_table(spark, scratch, "a", "b", "c", [(1, None)], ["x", "y"])
    df = tables.create_table(spark, scratch, "a", "b", "c", [], None,
                             declared_schema="x bigint, y string")
    assert df.count() == 0 and df.columns == ["x", "y"]


def test_scan_missing_table_names_the_path(spark, scratch):
    with pytest.raises(tables.TableNotFoundError, match="nope"):
        tables.scan_table(spark, scratch, "db", "schema", "nope")


def test_overwrite_from_itself_twice_replaces_schema(spark, scratch, sf001):
    source = spark.read.parquet(input_path(sf001, "crm_customers"))
    path = tables.table_path(scratch, "crm", "crm_db", "customers")
    source.write.parquet(path)
    expected = source.where("id IS NOT NULL").count()
    for _ in range(2):
        current = tables.read_path(spark, path)
        out = tables.overwrite_table(current.where("id IS NOT NULL").select("id", "name"),
                                     scratch, "crm", "crm_db", "customers")
    assert out.columns == ["id", "name"]
    assert out.count() == expected


def test_failed_overwrite_keeps_previous_contents(spark, scratch):
    path = tables.table_path(scratch, "a", "b", "t")
    spark.range(5).write.parquet(path)
    # A row that fails while the new contents are written.
    broken = spark.range(3).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        tables.overwrite_table(broken, scratch, "a", "b", "t")
    assert tables.read_path(spark, path).count() == 5


def test_insert_rows_appends_to_files_behind_the_session_name(spark, scratch):
    session = spark.newSession()
    path = f"{scratch}/crm/crm_db/customers"
    session.createDataFrame([(1, "Ann", "Paris")], "id bigint, name string, city string") \
        .write.parquet(path)
    tables.bind_table(session, "customers", path)
    tables.insert_rows(session, "customers", ["id", "name"], [(1, "Ann"), (1, "Ann")])
    assert session.table("customers").count() == 3
    stored = sorted((tuple(r) for r in tables.read_path(session, path).collect()),
                    key=lambda r: r[2] or "")
    assert stored == [(1, "Ann", None), (1, "Ann", None), (1, "Ann", "Paris")]


def test_inventory_lists_data_folders_only(spark, scratch):
    spark.range(3).write.parquet(tables.table_path(scratch, "d1", "s1", "t1"))
    spark.createDataFrame([], "x int").write.parquet(tables.table_path(scratch, "d1", "s1", "Empty"))
    os.makedirs(f"{scratch}/d2/s2/no_data")
    with open(f"{scratch}/d1/s1/stray.txt", "w") as handle:
        handle.write("not a table")  # made-up stray file for the test
    got = sorted(tuple(r) for r in tables.table_inventory(spark, scratch).collect())
    assert got == [("d1", "s1", "Empty", 1, 0), ("d1", "s1", "t1", 1, 3)]


def test_extract_checks_declared_schema(spark, sf001):
    spec = SourceSpec("campaigns", input_path(sf001, "campaigns"), CAMPAIGNS_SCHEMA)
    summary = extract_summary(extract(spark, [spec])).collect()
    assert [tuple(r) for r in summary] == [("campaigns", 300, 7)]
    missing = SourceSpec("campaigns", input_path(sf001, "campaigns"),
                         StructType.fromDDL("campaign_id bigint, nothere string"))
    with pytest.raises(SourceSchemaError, match="nothere"):
        extract(spark, [missing])
    mistyped = SourceSpec("campaigns", input_path(sf001, "campaigns"),
                          StructType.fromDDL("campaign_id string"))
    with pytest.raises(SourceSchemaError, match="campaign_id"):
        extract(spark, [mistyped])
    renamed = SourceSpec("campaigns", input_path(sf001, "campaigns"),
                         StructType.fromDDL("id bigint"), mapping={"id": "campaign_id"})
    assert extract(spark, [renamed])["campaigns"].columns == ["id"]


def test_a_swap_stopped_between_renames_is_restored_by_the_next_write(spark, scratch):
    from custlake.sources.storage import rename, staging_path

    path = tables.table_path(scratch, "a", "b", "t")
    spark.range(4).write.parquet(path)
    # The state a writer leaves when it stops after moving the old table aside.
    rename(spark, path, staging_path(path, "replaced"))
    current = tables.read_path(spark, path) if os.path.exists(path) else None
    assert current is None
    tables.write_path(spark.range(2), path)
    assert tables.read_path(spark, path).count() == 2
    leftovers = [n for n in os.listdir(os.path.dirname(path)) if ".replaced-" in n]
    assert leftovers == []
