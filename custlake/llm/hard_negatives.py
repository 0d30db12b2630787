"""Hard negatives for training embedding models.

For an anchor and one of its positives, a hard negative is a row of another
label that scores high, but clearly below the positive. Rows are compared with
anchors in cells of bounded size. Each cell first keeps an anchor's best rows of
its own label: its positives. Every positive sets a highest score for its
negatives, and these limits split the scores into disjoint slots. Each cell
keeps only the best few negatives of every slot. An anchor's slots from a
positive's own one downwards then hold that positive's answer, so overlapping
ranges are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlake.llm import common
from custlake.sources.inputs import read_input

POSITIVES = 5
NEGATIVES = 3
#: A negative's score, in percent of the positive's.
MIN_SHARE, MAX_SHARE = 50, 95
#: Vector components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256
#: A cell compares about so many rows with so many anchors, a tile of rows at a time.
CELL_ROWS = 32_768
CELL_ANCHORS = 16_384
TILE_SCORES = 1 << 21

BEST_SCHEMA = "anchor_id long, slot int, vec_id long, score long"


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` with whole-number components; incomplete rows are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"))


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order, labels and vectors; of rows that repeat an id, the smallest counts."""
    ids, labels = (table.column(name).to_numpy() for name in ("vec_id", "label"))
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(len(ids), len(flat) // len(ids))
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[order], labels[order], vectors[order]


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also where doubles would round."""
    most = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    if most < 2 ** 53:
        return anchors @ rows.T
    whole = lambda values: np.array([[int(x) for x in row] for row in values], dtype=object)
    return np.clip(whole(anchors) @ whole(rows).T, -2 ** 62, 2 ** 62).astype(np.int64)


def _lowest(scores: np.ndarray) -> float | int:
    """A value below every score."""
    return np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines, places and values of each line's ``count`` highest scores, equal ones by place.

    Places to leave out hold the lowest value. As ``count`` is small, one look for the
    highest score per answer costs far less than putting whole lines in order.
    """
    lines, found = np.arange(len(scores)), []
    for _ in range(count):
        places = scores.argmax(axis=1)
        found.append((lines, places, scores[lines, places]))
        scores[lines, places] = _lowest(scores)
    line, place, score = (np.concatenate(column) for column in zip(*found))
    there = score > _lowest(scores)
    line, place, score = line[there], place[there], score[there]
    scores[line, place] = score  # as before the search
    return line, place, score


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
    """Scores of a cell's rows, all of them for a few anchors at a time."""
    anchor_ids, anchor_labels, anchor_vectors = _vectors(anchors)
    ids, labels, vectors = _vectors(rows)
    step = max(1, TILE_SCORES // max(1, len(ids)))
    for start in range(0, len(anchor_ids), step):
        part = slice(start, start + step)
        same = anchor_labels[part, None] == labels[None, :]
        yield anchor_ids[part], ids, same, _scores(anchor_vectors[part], vectors)


def _found(parts: list[tuple]) -> pa.Table:
    names = [field.split()[0] for field in BEST_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    columns = zip(*parts) if parts else [[np.empty(0)]] * 4
    return pa.table([pa.array(np.concatenate(column).astype(kind.to_pandas_dtype()), kind)
                     for column, kind in zip(columns, types)], names=names)


def _cell_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    parts = []
    if anchors.num_rows and rows.num_rows:
        for anchor_ids, ids, same, scores in _tiles(anchors, rows):
            others = same & (anchor_ids[:, None] != ids[None, :])
            line, place, score = _best(np.where(others, scores, _lowest(scores)), POSITIVES)
            parts.append((anchor_ids[line], np.zeros(len(line)), ids[place], score))
    return _found(parts)


def _cell_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    parts = []
    if anchors.num_rows and rows.num_rows:
        # Limits of an anchor, highest first; rows that repeat an id hold the same ones.
        limits = dict(zip(anchors.column("vec_id").to_pylist(), anchors.column("limits").to_pylist()))
        for anchor_ids, ids, same, scores in _tiles(anchors, rows):
            tops = np.full((len(anchor_ids), POSITIVES + 1), -2 ** 63, dtype=np.int64)
            for line, anchor_id in enumerate(anchor_ids.tolist()):
                tops[line, :len(limits[anchor_id])] = limits[anchor_id]
            np.putmask(scores, same, _lowest(scores))
            for slot in range(POSITIVES):
                # Slots come from the highest down, so scores above this one are done with.
                np.putmask(scores, scores > tops[:, slot, None], _lowest(scores))
                line, place, score = _best(scores, NEGATIVES)
                inside = score > tops[line, slot + 1]
                line, place, score = line[inside], place[inside], score[inside]
                parts.append((anchor_ids[line], np.full(len(line), slot), ids[place], score))
    return _found(parts)


def _compare(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, cell) -> DataFrame:
    """Run ``cell`` on every block of anchors with every block of rows."""
    keys = ["_dims", "_anchors", "_rows"]
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dims = F.size("vector").alias("_dims")
    left = anchors.select("*", dims, block(anchor_blocks).alias("_anchors"), every(row_blocks).alias("_rows"))
    right = rows.toDF(*rows.columns).select("*", dims, block(row_blocks).alias("_rows"), every(anchor_blocks).alias("_anchors"))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(cell, BEST_SCHEMA)


def _top(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """One array per key: its ``count`` best ``(rest, vec_id, slot)``, ``rest`` being the negated score."""
    first = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    entry = F.struct((-F.col("score")).alias("rest"), "vec_id", "slot")
    return found.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= count) \
        .groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("best"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Per anchor and positive, its highest-scoring negatives.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are not
    read. ``is_anchor`` tells which rows are anchors. An anchor's positives are
    the best other rows of its label; negatives have another label and score
    between ``MIN_SHARE`` and ``MAX_SHARE`` percent of the positive. Equal scores
    go by ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. Rows without id or
    label, and vectors that are missing or hold a component that is missing or
    not finite, take no part. Rows that repeat an id count once, with the
    smallest label and vector. Vectors are compared with those of their length.
    Scores beyond 2 ** 62 count as that.
    """
    vectors = common.written(usable_vectors(rows))
    anchors = vectors.where(is_anchor)
    n_rows, n_anchors = vectors.count(), anchors.count()
    row_blocks = max(-(-n_rows // CELL_ROWS), min(n_rows // 1024, 2 * rows.sparkSession.sparkContext.defaultParallelism), 1)
    anchor_blocks = max(1, -(-n_anchors // CELL_ANCHORS))

    near = _compare(anchors, vectors, anchor_blocks, row_blocks, _cell_positives)
    positives = common.saved(_top(near, ["anchor_id"], POSITIVES).withColumnRenamed("best", "positives"))
    # Rounded to whole scores: the highest and lowest that a positive's negative may have.
    wide = lambda score: score.cast("decimal(20,0)")
    limits = F.transform("positives", lambda p: F.floor(wide(-p["rest"]) * MAX_SHARE / 100).cast("long"))
    limited = anchors.join(positives.select(F.col("anchor_id").alias("vec_id"), limits.alias("limits")), "vec_id")
    slots = _top(_compare(limited, vectors, anchor_blocks, row_blocks, _cell_negatives), ["anchor_id", "slot"], NEGATIVES)

    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.flatten(F.collect_list("best"))).alias("negatives"))
    each = merged.join(positives, "anchor_id").select(
        "anchor_id", "negatives", F.posexplode("positives").alias("_slot", "positive"))
    below = F.slice(F.filter("negatives", lambda n: n["slot"] >= F.col("_slot")), 1, NEGATIVES)
    score = -F.col("positive.rest")
    return each.select("anchor_id", F.col("positive.vec_id").alias("positive_id"), score.alias("positive_score"),
                       F.posexplode(below).alias("_place", "negative")) \
        .where(wide(-F.col("negative.rest")) * 100 >= wide(F.col("positive_score")) * MIN_SHARE) \
        .select("anchor_id", "positive_id", (F.col("_place") + 1).alias("rank"),
                F.col("negative.vec_id").alias("negative_id"), "positive_score",
                (-F.col("negative.rest")).alias("negative_score"))


def hard_negatives_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector against all of ``embeddings``.

    Every seventh vector moves to the next of ten labels, which stands for the
    wrong labels that mining has to live with.
    """
    rows = read_input(spark, tables_dir, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        "embedding")
    return mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)
