"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.sources.inputs import read_input
from custlake.sources.storage import checkpoint_root, new_workspace

#: Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
BREAKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
BREAK = r"[\x20\x09-\x0D]+"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Lookup tables of at most this many narrow rows (or array elements) are sent to every executor.
BROADCAST_ROWS = 500_000
#: A key with more rows than this is frequent: its rows are dealt out to several tasks.
FREQUENT_ROWS = 100_000

#: With this setting, Spark deletes the shuffle files of a query as soon as the query has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "documents")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "pages")


def words(text: str | Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    col = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    for other in BREAKS[1:]:  # splitting at one plain character is several times faster than at a pattern
        col = F.replace(col, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(col, " "), "")


def lower_ascii(text: str | Column) -> Column:
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_others_aside(rows: DataFrame, used: Sequence[str], added: Sequence[str],
                      work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on the ``used`` columns of ``rows``, with all other columns next to its ``added`` ones.

    The others travel in one struct, so none can clash with a name that ``work`` uses inside.
    """
    others = [c for c in rows.columns if c not in (*used, *added)]
    held = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")] if others else []
    done = work(rows.select(*[c for c in rows.columns if c in used], *held))
    return done.select(*[F.col("_others")[c].alias(c) if c in others else F.col(c)
                         for c in rows.columns if c not in added], *added)


@contextmanager
def _freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """For steps whose result is stored: their shuffle files would otherwise stay beside those of all later steps."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    with _freeing_shuffles(df.sparkSession):
        return df.select("*").checkpoint()  # a query of its own, as its shuffle files go


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a Parquet table: much smaller than a checkpoint for long tables."""
    folder = f"{new_workspace(df.sparkSession, 'table')}/rows"
    with _freeing_shuffles(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], spread: list[str],
                how: str = "left", elements: Column | None = None, salts: int = 8, counted: str | None = None) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one narrow row per key.

    ``lookup`` is counted first (by its ``elements`` where rows hold arrays).
    Up to ``BROADCAST_ROWS`` it goes to every executor and ``rows`` stay where
    they are. A larger one is repeated
    for each salt, and ``rows`` are dealt out by key and salt (a hash of the
    ``spread`` columns), so that a key with very many rows fills several tasks.
    If the column ``counted`` of ``lookup`` tells how many ``rows`` a key has, only
    frequent keys are repeated. That column is not in the result.
    """
    lookup = saved(lookup)
    size = lookup.agg(F.sum(F.lit(1) if elements is None else elements)).first()[0] or 0
    narrow = lookup.drop(counted) if counted else lookup
    if size <= BROADCAST_ROWS:
        return rows.join(F.broadcast(narrow), keys, how)
    if salts == 1:
        return rows.join(narrow, keys, how)
    salt = F.pmod(F.hash(*spread), F.lit(salts))
    copies = F.sequence(F.lit(0), F.lit(salts - 1))
    if counted:
        is_frequent = F.col(counted) > FREQUENT_ROWS
        frequent = lookup.where(is_frequent).select(*keys, F.lit(True).alias("_frequent"))
        rows = rows.join(F.broadcast(frequent), keys, "left")
        salt, copies = F.when(F.col("_frequent"), salt).otherwise(0), F.when(is_frequent, copies).otherwise(F.array(F.lit(0)))
    salted = lookup.withColumn("_salt", F.explode(copies)).select(*narrow.columns, "_salt")
    return rows.withColumn("_salt", salt).drop("_frequent").join(salted, [*keys, "_salt"], how).drop("_salt")


def join_by_id(docs: DataFrame, lists: DataFrame, elements: Column, how: str = "left") -> DataFrame:
    """Join documents to ``lists``, which has one row with an array for some of their ids.

    Ids hardly repeat, so larger lists need no salt.
    """
    return join_lookup(docs, lists, ["doc_id"], ["doc_id"], how, elements, salts=1)
