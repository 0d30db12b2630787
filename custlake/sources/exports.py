"""Loading of CSV exports whose column order differs between files.

Columns are matched by header name, never by position. Files with the same
header are read together with the declared types; a line with a field that
does not fit its type, or with too many or too few fields, is set aside whole
with its text and the file it came from.

Exports quote texts with ``"`` and write a quote inside as two. An empty field
is NULL and ``""`` is empty text. Quoted texts may hold line breaks, so one
task reads a file from start to end: exports should come in many files.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from custlake.sources.storage import first_line
from custlake.sources.tables import write_path

#: The text and file of a line that could not be read; the text is NULL for readable lines.
UNREADABLE_LINE, SOURCE_FILE = "unreadable_line", "source_file"


class SourceSchemaError(ValueError):
    """A source does not deliver a declared column with the declared type."""

    def __init__(self, source: str, column: str, problem: str):
        super().__init__(f"source {source}: column {column} {problem}")
        self.source = source
        self.column = column


def _files_by_header(spark: SparkSession, folder: str, needed: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files below ``folder`` for each header; only their first lines are read here."""
    listing = spark.read.option("recursiveFileLookup", True).text(folder)
    files: dict[tuple[str, ...], list[str]] = {}
    for path in map(unquote, listing.inputFiles()):
        header = tuple(next(csv.reader([first_line(spark, path).removeprefix("\ufeff")]), []))
        for name in needed:
            if header.count(name) != 1:
                raise SourceSchemaError(path, name, "is missing" if name not in header else "appears more than once")
        files.setdefault(header, []).append(path)
    return files


def read_exports(spark: SparkSession, folder: str, schema: StructType,
                 mapping: Mapping[str, str] | None = None) -> DataFrame:
    """All lines of the CSV files below ``folder``: the declared columns, text if unreadable, and file.

    ``mapping`` gives the header name of a declared column where they differ.
    Other columns of a file are ignored. A file that lacks a declared column
    raises :class:`SourceSchemaError`, which names both.
    """
    stored = {field.name: (mapping or {}).get(field.name, field.name) for field in schema.fields}
    types = {stored[field.name]: field.dataType for field in schema.fields}
    # An empty field is read as this text, which no export can hold, and then as NULL.
    nothing = f"null-{uuid.uuid4()}"
    parts = []
    for header, files in _files_by_header(spark, folder, list(types)).items():
        # Columns are named by place, since ignored ones may repeat a name.
        names = {name: f"c{place}" for place, name in enumerate(header)}
        fields = [StructField(f"c{place}", types.get(name, StringType())) for place, name in enumerate(header)]
        lines = spark.read.schema(StructType([*fields, StructField(UNREADABLE_LINE, StringType())])).options(
            header=True, enforceSchema=True, multiLine=True, escape='"', nullValue=nothing, emptyValue="",
            mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE_LINE).csv(files)
        parts.append(lines.select(*[F.col(names[stored[field.name]]).alias(field.name) for field in schema.fields],
                                  UNREADABLE_LINE, F.col("_metadata.file_path").alias(SOURCE_FILE)))
    if not parts:
        return spark.createDataFrame([], StructType([
            *schema.fields, StructField(UNREADABLE_LINE, StringType()), StructField(SOURCE_FILE, StringType())]))
    return reduce(DataFrame.unionAll, parts)


def load_exports(spark: SparkSession, folder: str, schema: StructType, table: str, quarantine: str) -> None:
    """Replace ``table`` with all readable lines and ``quarantine`` with the others."""
    # Parsed once for both writes; lost blocks are parsed again.
    lines = read_exports(spark, folder, schema).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_path(lines.where(F.col(UNREADABLE_LINE).isNull()).select(*schema.fieldNames()), table)
        write_path(lines.where(F.col(UNREADABLE_LINE).isNotNull()).select(SOURCE_FILE, UNREADABLE_LINE), quarantine)
    finally:
        lines.unpersist()
