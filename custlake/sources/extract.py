"""Extraction of source systems with declared schemas and column mappings.

Each source names its location, format, reader options, the schema it must
deliver and, optionally, a mapping from delivered column names to stored
ones. The stored schema is checked first (a file footer or catalog read,
not a data scan): a missing or differently typed column is an error that
names the source and the column, and extra stored columns are ignored. The
data is then read with the declared schema, never an inferred one. CSV
files have no stored types: their headers are checked, and a line that does
not fit the declared types fails the extraction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from custlake.sources.exports import SOURCE_FILE, UNREADABLE_LINE, SourceSchemaError, read_exports


@dataclass(frozen=True)
class SourceSpec:
    name: str
    location: str
    schema: StructType
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    # delivered column name -> stored column name, where they differ
    mapping: Mapping[str, str] = field(default_factory=dict)


def _stored_schema(spark: SparkSession, spec: SourceSpec) -> StructType:
    return spark.read.format(spec.format).options(**spec.options).load(spec.location).schema


def check_source(spark: SparkSession, spec: SourceSpec) -> None:
    """Raise :class:`SourceSchemaError` unless every declared column is stored as declared."""
    stored = {f.name: f.dataType for f in _stored_schema(spark, spec).fields}
    for declared in spec.schema.fields:
        stored_name = spec.mapping.get(declared.name, declared.name)
        if stored_name not in stored:
            raise SourceSchemaError(spec.name, stored_name, "is missing")
        if stored[stored_name] != declared.dataType:
            raise SourceSchemaError(
                spec.name, stored_name,
                f"is {stored[stored_name].simpleString()}, "
                f"declared {declared.dataType.simpleString()}")


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Read one source with its declared schema and column mapping."""
    if spec.format == "csv":
        lines = read_exports(spark, spec.location, spec.schema, spec.mapping)
        problem = F.concat(F.lit(f"source {spec.name}: unreadable line in "), F.col(SOURCE_FILE))
        fits = F.when(F.col(UNREADABLE_LINE).isNull(), F.lit(True)).otherwise(F.raise_error(problem).cast("boolean"))
        return lines.where(fits).select(*spec.schema.fieldNames())
    check_source(spark, spec)
    read_schema = StructType([
        StructField(spec.mapping.get(f.name, f.name), f.dataType, True) for f in spec.schema.fields
    ])
    df = spark.read.format(spec.format).options(**spec.options).schema(read_schema) \
        .load(spec.location)
    return df.select(*[F.col(spec.mapping.get(f.name, f.name)).alias(f.name)
                       for f in spec.schema.fields])


def extract(spark: SparkSession, specs: Sequence[SourceSpec]) -> dict[str, DataFrame]:
    """Every source read and checked, by name."""
    return {spec.name: read_source(spark, spec) for spec in specs}


def extract_summary(frames: Mapping[str, DataFrame]) -> DataFrame:
    """``(source, row_count, column_count)`` for extracted sources, in one combined plan."""
    result = None
    for name, df in frames.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        result = one if result is None else result.unionByName(one)
    if result is None:
        raise ValueError("no sources to extract")
    return result
