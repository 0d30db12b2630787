"""Stored tables laid out as ``root/<db>/<schema>/<table>``.

A table is a folder of data files (Parquet unless another format is given);
the three-part name is only a path convention, so nothing depends on a
metastore. Reads always list the folder again, so a read after a write sees
that write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custlake.sources.storage import (
    make_dirs,
    path_exists,
    qualify,
    restore_interrupted_swap,
    staging_path,
    swap_into_place,
)

DEFAULT_FORMAT = "parquet"


class TableNotFoundError(FileNotFoundError):
    """Raised when a table folder does not exist."""


@dataclass(frozen=True)
class TableName:
    db: str
    schema: str
    table: str

    @classmethod
    def parse(cls, dotted: str) -> "TableName":
        parts = dotted.split(".")
        if len(parts) != 3 or not all(parts):
            raise ValueError(f"table names are database.schema.table, got {dotted!r}")
        return cls(*parts)

    def path(self, root: str) -> str:
        return table_path(root, self.db, self.schema, self.table)


def table_path(root: str, db: str, schema: str, table: str) -> str:
    for part in (db, schema, table):
        if not part or "/" in part:
            raise ValueError(f"invalid table name part {part!r}")
    return f"{root.rstrip('/')}/{db}/{schema}/{table}"


def read_path(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT,
              schema: StructType | None = None) -> DataFrame:
    """Read a table folder; a missing folder raises :class:`TableNotFoundError`."""
    if not path_exists(spark, path):
        raise TableNotFoundError(f"no table at {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        raise TableNotFoundError(f"cannot read table at {path}: {err}") from err


def scan_table(spark: SparkSession, root: str, db: str, schema: str, table: str,
               fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Current contents of ``root/db/schema/table``, with its stored schema."""
    return read_path(spark, table_path(root, db, schema, table), fmt)


def write_path(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT,
               partition_by: Sequence[str] = ()) -> str:
    """Replace the folder at ``path`` with ``df`` by a staged swap; return ``path``.

    The new rows are computed and written in full before the old folder is
    touched, so ``df`` may read from ``path`` itself, and a failure leaves
    the previous contents in place. The schema is replaced, never merged.
    """
    spark = df.sparkSession
    restore_interrupted_swap(spark, path)
    staged = staging_path(path)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staged)
    swap_into_place(spark, staged, path)
    return path


def overwrite_table(df: DataFrame, root: str, db: str, schema: str, table: str,
                    fmt: str = DEFAULT_FORMAT, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table's rows and schema; return the table read back."""
    path = table_path(root, db, schema, table)
    write_path(df, path, fmt, partition_by)
    return read_path(df.sparkSession, path, fmt)


def create_table(spark: SparkSession, root: str, db: str, schema: str, table: str,
                 rows: Sequence[Sequence] | DataFrame, columns: Sequence[str] | None = None,
                 declared_schema: StructType | str | None = None,
                 fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Create a table from value tuples and column names (or from a DataFrame).

    Types are inferred from the values unless ``declared_schema`` is given;
    a declared schema is required when there are no rows or a column holds
    only NULLs. Missing parent folders are created and no session view is
    registered. Creating over an existing table replaces it.
    """
    if isinstance(rows, DataFrame):
        df = rows
        if declared_schema is not None:
            target = (declared_schema if isinstance(declared_schema, StructType)
                      else StructType.fromDDL(declared_schema))
            df = rows.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
    elif declared_schema is not None:
        df = spark.createDataFrame(list(rows), declared_schema)
    else:
        rows = list(rows)
        if not rows:
            raise ValueError("a declared schema is required to create a table without rows")
        if columns is None:
            raise ValueError("column names are required when types are inferred")
        width = len(columns)
        for index in range(width):
            if all(row[index] is None for row in rows):
                raise ValueError(
                    f"column {columns[index]!r} holds only NULLs; declare the schema"
                )
        df = spark.createDataFrame(rows, list(columns))
    path = table_path(root, db, schema, table)
    make_dirs(spark, path.rpartition("/")[0])
    write_path(df, path, fmt)
    return read_path(spark, path, fmt)


def bind_table(spark: SparkSession, view_name: str, path: str,
               fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Expose a stored table to SQL under a short session name."""
    df = read_path(spark, path, fmt)
    df.createOrReplaceTempView(view_name)
    return df


def insert_rows(spark: SparkSession, view_name: str, columns: Sequence[str],
                rows: Sequence[Sequence]) -> None:
    """Append literal rows naming only ``columns`` to the table behind a session name.

    Columns left out become NULL. There is no key check: repeating a row
    stores it again. Values are bound as parameters, never pasted into text.
    The rows land in the stored files, and readers through the session name
    (and caches over it) see them at once.
    """
    if not rows:
        return
    args: dict[str, object] = {}
    tuples = []
    for r, row in enumerate(rows):
        if len(row) != len(columns):
            raise ValueError(f"row {r} has {len(row)} values for {len(columns)} columns")
        markers = []
        for c, value in enumerate(row):
            key = f"v{r}_{c}"
            args[key] = value
            markers.append(f":{key}")
        tuples.append("(" + ", ".join(markers) + ")")
    column_list = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"INSERT INTO `{view_name}` ({column_list}) VALUES " + ", ".join(tuples), args=args
    )


def table_inventory(spark: SparkSession, root: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Every table folder three levels below ``root`` that holds data files.

    Returns ``(db, schema, table, column_count, row_count)``. Files are
    listed by Spark in parallel (only their paths are read), stray files at
    table depth and folders without data are skipped, and each table's rows
    are counted by its own scan; the per-table counts are combined into one
    DataFrame.
    """
    root = root.rstrip("/")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    # Paths come back fully qualified; cut the qualified root prefix off.
    prefix = qualify(spark, root).rstrip("/") + "/"
    rel = F.substring("path", len(prefix) + 1, 1 << 20)
    parts = F.split(rel, "/")
    tables = (
        listing.select(parts.alias("parts"))
        .where(F.size("parts") >= 4)
        .select(
            F.element_at("parts", 1).alias("db"),
            F.element_at("parts", 2).alias("schema"),
            F.element_at("parts", 3).alias("table"),
        )
        .distinct()
        .orderBy("db", "schema", "table")
        .collect()  # one row per table folder: metadata, not data rows
    )
    frames = []
    for row in tables:
        df = read_path(spark, table_path(root, row.db, row.schema, row.table), fmt)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(row.db).alias("db"),
                F.lit(row.schema).alias("schema"),
                F.lit(row.table).alias("table"),
                F.lit(len(df.schema.fields)).cast("int").alias("column_count"),
                F.col("row_count"),
            )
        )
    if not frames:
        return spark.createDataFrame(
            [], "db string, schema string, table string, column_count int, row_count bigint"
        )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
