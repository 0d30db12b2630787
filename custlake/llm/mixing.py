"""Mix document sources to target weights along a training run.

Each source has a weight that changes linearly from the start of training to
its end. The integral of the weight over the run gives the source's share of
all words, limited to a number of passes over the source; what a limit cuts
off is shared again by weight. Within a source, documents stand in a fixed
pseudo-random order. A document's place in that order is an amount of words
the run must have drawn from the source before it; inverting the cumulative
demand of the source's schedule turns that amount into a position in
training (0 to 1), and the mix is range-sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlake.llm import common

#: Start and end weights given in turn to the sources in code-point order. Their
#: means are 5, 2 and 1: the first kind fades out, the last kind comes in late.
WEIGHT_CYCLE = ((7.5, 2.5), (2.0, 2.0), (0.5, 1.5))
MAX_PASSES = 3
#: Each source's order is cut into this many slices, so that no task sorts a whole source.
SLICES = 4096
ADDED = ("size", "source_size", "target", "taken", "position", "positions")


def _source_key(source: str | Column) -> Column:
    """The source as a key that is never NULL and keeps NULL apart from every text."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def cycle_weights(docs: DataFrame, cycle: tuple[tuple[float, float], ...] = WEIGHT_CYCLE) -> DataFrame:
    """``(source, start_weight, end_weight)``: the cycle dealt to the sources in order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(cycle)
    pair = F.get(F.array(*[F.array(F.lit(float(a)), F.lit(float(b))) for a, b in cycle]), place)
    return docs.select("source").distinct().withColumn("_pair", pair).select(
        "source", F.get("_pair", F.lit(0)).alias("start_weight"),
        F.get("_pair", F.lit(1)).alias("end_weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_passes: int) -> DataFrame:
    """Words to draw from each source: its weight's share of all words, within the limit.

    Targets are ``min(limit, level * weight)`` for the one level at which they
    add up to all words. With sources sorted by limit per weight, that level
    is the largest of "words left after the sources before, per weight left".
    One row per source, so one task can hold the table.
    """
    keyed = weights.select(
        _source_key("source").alias("_key"), "start_weight", "end_weight",
        ((F.col("start_weight") + F.col("end_weight")) / 2).alias("_weight"))
    table = sizes.join(keyed, "_key", "left").fillna(
        0.0, ["start_weight", "end_weight", "_weight"]).withColumn(
        "_limit", F.col("source_size") * F.lit(float(max_passes)))
    everything = Window.partitionBy()
    order = everything.orderBy(F.try_divide("_limit", "_weight").asc_nulls_first(), "_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.when(F.col("_weight") > 0, F.col("_limit"))).over(before), F.lit(0.0))
    level = F.when(F.col("_weight") > 0, F.try_divide(left, F.sum("_weight").over(onwards)))
    return table.withColumn("_level", level).withColumn(
        "target", F.coalesce(F.least("_limit", F.max("_level").over(everything) * F.col("_weight")),
                             F.lit(0.0))).drop("_level", "_limit", "_weight")


def mix_sources(docs: DataFrame, weights: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """All documents with what the mix takes of them, sorted by training position.

    Adds ``size`` (words), ``source_size``, ``target`` (words to draw from the
    source), ``taken`` (words drawn from the document, repeats counted),
    ``positions`` (one per repeat, 0 to 1) and ``position`` (the first one).
    A source is read in full passes; the last pass ends exactly at the target,
    inside the document that crosses it. A source's ``taken`` therefore adds
    up to its rounded target, and no document exceeds ``max_passes`` times
    its size.

    NULL or empty texts have size 0 and are taken 0 times (``position`` NULL,
    sorted last). A NULL source is a source of its own; one without a weight
    gets nothing. Repeated rows count as documents of their own. Columns of
    the input with an added name are replaced; other columns stay.
    """
    order = F.xxhash64(F.lit("mix"), "doc_id")
    sized = docs.drop(*ADDED).withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(common.WORD)), F.lit(0)).cast("long"),
        "_key": _source_key("source"),
        "_order": order,
        "_slice": F.shiftrightunsigned(order, 64 - SLICES.bit_length() + 1),
    })
    slices = common.saved(sized.groupBy("_key", "_slice").agg(F.sum("size").alias("_words")))
    targets = source_targets(
        slices.groupBy("_key").agg(F.sum("_words").alias("source_size")), weights, max_passes)
    in_source = Window.partitionBy("_key").orderBy("_slice")
    offsets = slices.withColumn("_before", F.sum("_words").over(in_source) - F.col("_words")) \
        .drop("_words").join(targets, "_key")
    # By rows, so that repeated rows follow each other instead of sharing a place.
    in_slice = Window.partitionBy("_key", "_slice").orderBy("_order", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.join(offsets, ["_key", "_slice"]).withColumn(
        "_offset", F.col("_before") + F.sum("size").over(in_slice) - F.col("size"))
    goal = F.round("target").cast("long")
    passes = F.coalesce(F.try_divide(goal - F.pmod(goal, F.nullif("source_size", F.lit(0))),
                                     "source_size"), F.lit(0)).cast("long")
    rest = goal - passes * F.col("source_size")
    last = F.greatest(F.lit(0), F.least("size", rest - F.col("_offset")))
    repeats = F.when(F.col("size") > 0, passes + (last > 0).cast("long")).otherwise(F.lit(0))
    start, end = F.col("start_weight"), F.col("end_weight")

    def position(repeat: Column) -> Column:
        drawn = (repeat * F.col("source_size") + F.col("_offset")) / F.col("target")
        root = F.sqrt(start * start + (end * end - start * start) * drawn)
        return F.coalesce(F.try_divide(drawn * (start + end), start + root), F.lit(0.0))

    positions = F.when(repeats > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(repeats, F.lit(1)) - 1), position)) \
        .otherwise(F.array().cast("array<double>"))
    mixed = placed.withColumn("taken", passes * F.col("size") + last) \
        .withColumn("positions", positions) \
        .withColumn("position", F.get("positions", F.lit(0)))
    kept = [c for c in docs.columns if c not in ADDED]
    return mixed.select(*kept, *ADDED).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix with the default weight cycle takes of every document."""
    docs = common.documents(spark, tables_dir)
    mixed = mix_sources(docs, cycle_weights(docs))
    return mixed.select("doc_id", *ADDED)
