"""Turn raw documents into a training mix, one operator a stage.

Quality rules drop poor documents and strip boilerplate lines, repeated lines
go, one document of each near-duplicate group stays, documents that quote the
benchmark go, and the rest is mixed to the sources' target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import benchmark_leaks, common, line_dedup, mixing, near_duplicates, quality_rules
from custlake.sources.inputs import read_input
from custlake.sources.storage import new_workspace


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` matching the text again."""
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return _with_length(quality_rules.judge_documents(docs, clean=True).where("kept"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier one; those with nothing else go."""
    left = line_dedup.remove_repeated_lines(docs).where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return _with_length(left, docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    others = near_duplicates.find_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return common.join_lookup(docs, others, ["doc_id"], ["doc_id"], "left_anti").select(*docs.columns)


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return benchmark_leaks.remove_leaking_documents(docs, read_input(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in training order, with what the mix takes of each."""
    return mixing.mix_sources(docs, mixing.cycle_weights(docs))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaking_documents),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = common.documents(spark, tables_dir)
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
