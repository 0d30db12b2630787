"""CSV exports: columns by name, exact values, and lines that do not fit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from custlake.sources import exports
from custlake.sources.extract import SourceSpec, read_source
from custlake.sources.tables import read_path

SCHEMA = StructType([StructField("id", LongType()), StructField("note", StringType()),
                     StructField("amount", DoubleType()), StructField("at", TimestampNTZType())])


def _write(folder, name, text):
    (folder / name).write_bytes(text.encode())


def test_columns_match_by_name_and_values_are_exact(spark, tmp_path):
    # Made-up lines: quotes, commas, backslashes, line breaks, NULL and empty text.
    folder = tmp_path / "some exports"
    folder.mkdir()
    _write(folder, "a.csv", 'id,note,amount,at\n1," a ""b"", \\",0.1,2024-03-10T02:30:00.123456\n2,"",,\n3,,1e-300,\n')
    _write(folder, "b.csv", '\ufeffat,extra,amount,extra,note,id\n,x,2.5,y,"two\r\nlines\n",4\n,,n/a,,"bad\nline",5\n,,1\n')
    exports.load_exports(spark, str(folder), SCHEMA, f"{tmp_path}/t/orders", f"{tmp_path}/t/bad")
    rows = {r.id: (r.note, r.amount, r.at and r.at.isoformat()) for r in read_path(spark, f"{tmp_path}/t/orders").collect()}
    assert rows == {1: (' a "b", \\', 0.1, "2024-03-10T02:30:00.123456"), 2: ("", None, None), 3: (None, 1e-300, None),
                    4: ("two\r\nlines\n", 2.5, None)}
    bad = read_path(spark, f"{tmp_path}/t/bad").collect()
    assert sorted(r.unreadable_line for r in bad) == [",,1", ',,n/a,,"bad\nline",5']
    assert all(r.source_file.endswith("b.csv") for r in bad)


def test_a_file_without_a_declared_column_is_named(spark, tmp_path):
    _write(tmp_path, "good.csv", "id,note,amount,at\n")
    _write(tmp_path, "short.csv", "id,note,at\n1,x,\n")
    with pytest.raises(exports.SourceSchemaError, match="short.csv: column amount is missing"):
        exports.read_exports(spark, str(tmp_path), SCHEMA)


def test_extraction_reads_csv_with_declared_types(spark, tmp_path):
    _write(tmp_path, "a.csv", "number,note\n7,x\n")
    schema = StructType([StructField("id", LongType()), StructField("note", StringType())])
    spec = SourceSpec("shop", str(tmp_path), schema, format="csv", mapping={"id": "number"})
    df = read_source(spark, spec)
    assert df.schema == schema and df.collect() == [(7, "x")]
    _write(tmp_path, "b.csv", "number,note\nseven,x\n")
    with pytest.raises(Exception, match="source shop: unreadable line in .*b.csv"):
        read_source(spark, spec).agg(F.max("id")).collect()
