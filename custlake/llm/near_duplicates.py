"""Near-duplicate documents by HyperMinHash signatures.

A document is the set of its distinct five-word shingles. Its signature has
128 buckets; each keeps the smallest hash that fell into it, shortened to the
count of leading zeros and ten bits after them (two bytes). Empty buckets
borrow from filled ones, chosen alike for all documents.

Documents with equal sets form a class, and one row stands for it. Classes
that agree on four neighbouring registers meet in a bucket. Candidates come in
two steps: first each member against the bucket's smallest id, which settles
groups of copies with one comparison a member; then, in buckets that still
hold several groups, the members outside the first one against the others.
There, similar documents must share one of their rarest shingles, so texts that
merely have a common template do not meet in pairs. Signatures drop hopeless
candidates and whole texts confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType

from custlake.llm import common
from custlake.llm.components import connected_components
from custlake.llm.word_hashes import mix, sequence_key, shingle_sets

SHINGLE_WORDS = 5
#: Linked if the sets share at least this percentage of their union.
MIN_SIMILARITY = 75
BUCKET_BITS = 7
MANTISSA_BITS = 10
#: 32 bands of four registers: a pair at the minimum similarity is missed with probability 0.00001.
BAND_REGISTERS = 4
#: Signatures rule a pair out this far below the minimum (four standard deviations), and
#: only if both sets have enough shingles for so many independent registers.
SIGNATURE_MARGIN = 0.25
ENOUGH_SHINGLES = 64

_LENDING_ORDER = mix(np.arange(1, 1 + (1 << 2 * BUCKET_BITS), dtype=np.uint64)).reshape(1 << BUCKET_BITS, -1)
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"


def hyper_min_hash(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty sorted set of hashes."""
    buckets = 1 << BUCKET_BITS
    rest_bits = 64 - BUCKET_BITS
    numbers = np.arange(buckets, dtype=np.uint64)
    firsts = np.searchsorted(hashes, numbers << np.uint64(rest_bits))
    ends = np.append(firsts[1:], len(hashes))
    filled = firsts < ends
    values = hashes[np.minimum(firsts, len(hashes) - 1)] << np.uint64(BUCKET_BITS) >> np.uint64(11)
    # 53 bits are left, which floats hold exactly.
    fraction, exponent = np.frexp(values.astype(np.float64))
    zeros = 53 - exponent
    mantissa = np.where(values > 0, (fraction * 2 - 1) * (1 << MANTISSA_BITS), 0)
    registers = (zeros.astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa.astype(np.uint16)
    # An empty bucket borrows from the filled one that comes first in its own fixed order.
    lenders, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
    registers[empty] = registers[lenders[_LENDING_ORDER[np.ix_(empty, lenders)].argmin(axis=1)]]
    return registers


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, hashes in zip(batch["doc_id"], shingle_sets(batch["text"], SHINGLE_WORDS)):
            registers = hyper_min_hash(hashes) if len(hashes) else np.zeros(1 << BUCKET_BITS, dtype=np.uint16)
            rows.append((doc_id, len(hashes), *sequence_key(hashes), registers.astype(">u2").tobytes()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "registers"])


def _bands(classes: DataFrame) -> DataFrame:
    """``(bucket, id)`` for each band of each class."""
    width = 2 * BAND_REGISTERS
    count = (2 << BUCKET_BITS) // width
    keys = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda n: F.xxhash64(
        n, F.substr("registers", n * width + 1, F.lit(width))))
    return classes.select(F.explode(keys).alias("bucket"), "id")


@F.pandas_udf(ArrayType(LongType()))
def shingle_hashes(texts: pd.Series) -> pd.Series:
    """The hashes of each text's distinct shingles."""
    return pd.Series([hashes.view(np.int64) for hashes in shingle_sets(texts, SHINGLE_WORDS)], dtype="object")


def _rarest_shingles(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``members(id, ...)`` once for each of their rarest shingles that another member has too.

    ``n`` is the size of the full set and ``place`` the shingle's place in it, with
    rare shingles first. Two sets whose first common shingle comes later than the
    first quarter of either cannot reach the minimum similarity.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(members.select("id"), "id").dropDuplicates(["id"])
    sets = common.written(texts.select("id", shingle_hashes("text").alias("set")).select(
        "id", F.size("set").alias("n"), F.explode("set").alias("shingle")))
    shared = sets.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1") \
        .withColumn("rows", F.col("holders"))
    ordered = common.join_lookup(sets, shared, ["shingle"], ["id"], "inner", counted="rows") \
        .groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    placed = ordered.select("id", "n", (F.col("n") - F.size("shared")).alias("unique"), F.posexplode("shared").alias("i", "entry")) \
        .select("id", "n", (F.col("unique") + F.col("i")).alias("place"), "entry.shingle")
    return placed.where(100 * (F.col("n") - F.col("place")) >= MIN_SIMILARITY * F.col("n")).join(members, "id")


@F.pandas_udf(DoubleType())
def estimated_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of equal registers, less the share expected to be equal by chance."""
    chance = 0.17 / (1 << MANTISSA_BITS)
    same = [np.mean(np.frombuffer(a, ">u2") == np.frombuffer(b, ">u2")) for a, b in zip(left, right)]
    return pd.Series([(s - chance) / (1 - chance) for s in same], dtype="float64")


@F.pandas_udf(BooleanType())
def are_similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two texts' full shingle sets reach the minimum similarity."""
    found = []
    for a, b in zip(shingle_sets(left, SHINGLE_WORDS), shingle_sets(right, SHINGLE_WORDS)):
        shared = len(np.intersect1d(a, b, assume_unique=True))
        found.append(100 * shared >= MIN_SIMILARITY * (len(a) + len(b) - shared))
    return pd.Series(found, dtype="bool")


def confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of class ids whose whole texts are similar enough."""
    side = lambda name: classes.select(
        F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}"))
    sized = pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(
        100 * F.least("n_a", "n_b") >= MIN_SIMILARITY * F.greatest("n_a", "n_b"))
    likely = common.saved(sized.where(
        (F.least("n_a", "n_b") < ENOUGH_SHINGLES)
        | (estimated_similarity("r_a", "r_b") >= MIN_SIMILARITY / 100 - SIGNATURE_MARGIN)).select("a", "b"))
    needed = likely.select("a").union(likely.select("b")).distinct().withColumnRenamed("a", "id")
    texts = common.saved(
        docs.select(F.col("doc_id").alias("id"), "text").join(needed, "id").dropDuplicates(["id"]))
    return likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b") \
        .where(are_similar("text_a", "text_b")).select("a", "b")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included; ``kept`` marks the document with that id. NULL
    texts and texts without words have no shingles and no links. Rows without
    a ``doc_id`` are kept, with a NULL ``component_id``. Ids are expected to be
    unique; rows that repeat one are one document, seen with its first text.
    """
    signed = common.written(docs.select("doc_id", "text").mapInPandas(_signatures, SIGNATURE_SCHEMA))
    named = signed.where("doc_id is not null and n_shingles > 0")
    same_set = named.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("_copies"))
    classes = common.written(
        named.join(common.saved(same_set).select("id", "set_a", "set_b"), ["set_a", "set_b"])
        .where("doc_id = id").select("id", "n_shingles", "registers").dropDuplicates(["id"]))

    bands = _bands(classes)
    hubs = bands.groupBy("bucket").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("members")) \
        .where("members > 1")
    met = common.written(bands.join(hubs, "bucket"))
    links = common.saved(confirm(
        met.where("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")), classes, docs))
    groups = connected_components(links)

    # Buckets of two are settled. In larger ones, compare what the first step left apart.
    large = met.where("members > 2").join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    hub_group = groups.select(F.col("id").alias("hub"), F.col("component").alias("hub_component"))
    grouped = common.written(large.join(hub_group, "hub", "left").where("id != hub").select(
        "bucket", "id", "component", (F.col("component") != F.coalesce("hub_component", "hub")).alias("apart")))
    members = common.saved(grouped.join(grouped.where("apart").select("bucket").distinct(), "bucket")
                           .groupBy("id", "component").agg(F.max("apart").alias("apart")))
    entries = common.written(_rarest_shingles(members, docs))
    x, y = entries.alias("x"), entries.where("apart").alias("y")
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    rest = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                  & (~F.col("x.apart") | (F.col("x.id") < F.col("y.id")))
                  & ((100 + MIN_SIMILARITY) * left >= MIN_SIMILARITY * (F.col("x.n") + F.col("y.n")))) \
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    more = confirm(rest, classes, docs)
    joined = connected_components(common.saved(links.union(more)))

    firsts = same_set.join(joined, "id", "left").select(
        "set_a", "set_b", "_copies", F.coalesce("component", "id").alias("_component")) \
        .where("_copies > 1 or _component != id")
    labelled = common.join_lookup(signed, firsts.drop("_copies"), ["set_a", "set_b"], ["doc_id"])
    component = F.when(F.col("n_shingles") > 0, F.coalesce("_component", "doc_id")).otherwise(F.col("doc_id"))
    return labelled.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return find_near_duplicates(common.documents(spark, tables_dir))
