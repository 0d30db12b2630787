"""Hard negatives, ranked search and toxicity on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from custlake.llm import hard_negatives, lexical_search, toxicity

VECTORS = "vec_id long, label int, embedding array<float>, vector string, score long"


def _vectors() -> list[tuple]:
    draw = random.Random(4)
    rows = [(i, draw.randrange(3), [draw.uniform(-0.2, 1) for _ in range(8)], "other", 1) for i in range(400)]
    rows += [(1000 + i, 1, rows[0][2], None, None) for i in range(60)]  # equal vectors, so equal scores
    odd = [[None] * 8, [math.nan] * 8, [math.inf] * 8, [0.0] * 8, [-1.0] * 8]
    return rows + [(2000 + i, i % 3, v, None, None) for i, v in enumerate(odd)] + [
        (3000, None, [1.0] * 8, None, None), (3050, 1, None, None, None), (None, 1, [1.0] * 8, None, None), rows[50], rows[7]]


def test_hard_negatives_equal_a_full_comparison(spark):
    frame = spark.createDataFrame(_vectors(), VECTORS).repartition(3)
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in _vectors()
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    # Vectors are stored as 32-bit numbers.
    stored = {r.vec_id: r.embedding for r in frame.collect() if r.vec_id in rows}
    rows = {i: (label, [math.floor(256 * x) for x in stored[i]]) for i, (label, _) in rows.items()}
    expected = set()
    for anchor in (i for i in rows if i % 50 == 0):
        score = lambda i: sum(x * y for x, y in zip(rows[anchor][1], rows[i][1]))
        best = sorted(rows, key=lambda i: (-score(i), i))
        own = rows[anchor][0]
        for positive in [i for i in best if rows[i][0] == own and i != anchor][:5]:
            fits = [i for i in best if rows[i][0] != own and 50 * score(positive) <= 100 * score(i) <= 95 * score(positive)]
            expected |= {(anchor, positive, n + 1, i, score(positive), score(i)) for n, i in enumerate(fits[:3])}
    assert len(got) == len(expected) > 100
    assert {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in got} == expected


def test_hard_negatives_of_nothing_and_of_other_lengths(spark):
    anchor = F.col("vec_id") == 1
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), anchor).count() == 0
    rows = [(1, 0, [1.0, 1.0]), (2, 0, [1.0, 1.0]), (3, 1, [1.0, 0.5]), (4, 1, [1.0, 0.5, 1.0]), (5, 1, [])]
    got = hard_negatives.mine_hard_negatives(
        spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), anchor).collect()
    assert [(r.positive_id, r.negative_id) for r in got] == [(2, 3)]


def test_large_scores_stay_exact(spark):
    big = float(2 ** 21)
    rows = [(1, 0, [big, 1.0]), (2, 0, [big, 1.0]), (3, 1, [big * 0.75, 0.5]), (4, 1, [big * 0.75, 1.0])]
    got = hard_negatives.mine_hard_negatives(
        spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") == 1).collect()
    assert [(r.negative_id, r.negative_score) for r in got] == [
        (4, 3 * 2 ** 56 + 2 ** 16), (3, 3 * 2 ** 56 + 2 ** 15)]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")))


@pytest.mark.parametrize("shard", [7, 4096])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", shard)
    draw = random.Random(9)
    word = lambda: draw.choice(("the", "É", "x_y", "Of", "a1")) if draw.random() < 0.5 else f"w{int(draw.paretovariate(0.4)) % 900}"
    text = lambda n: draw.choice((" ", "\n", "-")).join(word() for _ in range(n))
    texts = [text(draw.randint(1, 60)) for _ in range(150)]
    docs = [(10 ** 16 + i, t, "x") for i, t in enumerate(
        texts + texts[:20] + [None, "", " -- ", "the " * 5000, "İ\x00É Ünï"])] + [(None, texts[0], "x")]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, "nowhere at-all"), (22, texts[3] + " " + texts[3]), (None, "the")]
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string, term string").repartition(3),
                                spark.createDataFrame(items, "item_id long, text string")).collect()

    held = {i: _terms(t) for i, t, _ in docs if i is not None and _terms(t)}
    n, size = len(held), {i: sum(c.values()) for i, c in held.items()}
    df = Counter(t for c in held.values() for t in c)
    expected = set()
    for item, asked in items:
        found = []
        for i, c in held.items():
            m = 25 + 75 * size[i] * n // sum(size.values())
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in _terms(asked).items() if t in c)
            found += [(-score, i)] if score > 0 else []
        expected |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:10], 1) if item is not None}
    assert {(r.item_id, r["rank"], r.doc_id, r.score) for r in got} == expected and len(got) == len(expected)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(2)
    # Made-up insults among made-up words.
    insults = ["blarghead", "snivelwart", "crudmonger"]
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(draw.randint(2, 6)))
    texts, toxic = [], []
    for i in range(600):
        words = [word() for _ in range(draw.randint(20, 80))]
        toxic.append(int(i % 4 == 0))
        for _ in range(3 * toxic[-1]):
            words.insert(draw.randrange(len(words)), draw.choice(insults))
        texts.append(" ".join(words))
    docs = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x"), (9000, None, "x"), (9001, "", "x"), (9002, "a " * 200_000, "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, features string")
    labels = spark.createDataFrame([*enumerate(toxic), (9000, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == 604 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held_out = [i for i in range(600) if got[i].held_out]
    assert 80 < len(held_out) < 160 and got[None].held_out
    assert sum(got[i].predicted == toxic[i] for i in held_out) >= 0.95 * len(held_out)
    assert not any(got[i].predicted for i in (9000, 9001, 9002))
    one_label = labels.withColumn("toxic", F.lit(0))
    assert {r.score for r in toxicity.score_toxicity(docs.limit(5), one_label).collect()} == {0.0}


def test_disguised_words_match_their_plain_form():
    marks = toxicity._Marks({"idio*": True})
    strong = {w for w in ("1diot", "i.d.i.o.t", "IDIOT!!", "idiots,", "video", "4711") if marks[w] & marks.strong}
    assert strong == {"1diot", "i.d.i.o.t", "IDIOT!!", "idiots,"}


@pytest.mark.parametrize("lowest, kind", [(-np.inf, np.float64), (np.iinfo(np.int64).min, np.int64)])
def test_best_scores_are_found_by_place_and_left_as_they_were(lowest, kind):
    scores = np.array([[5, 7, 7, 5, 7], [lowest, -3, lowest, lowest, -4], [lowest] * 5], dtype=kind)
    before = scores.copy()
    found = sorted(zip(*(column.tolist() for column in hard_negatives._best(scores, 4))))
    assert found == [(0, 0, 5), (0, 1, 7), (0, 2, 7), (0, 4, 7), (1, 1, -3), (1, 4, -4)]
    assert (scores == before).all()


@pytest.mark.parametrize("size", [1, 2 ** 27])  # the larger one needs whole-number scores beyond doubles
def test_negatives_of_every_slot_match_a_plain_search(size):
    rng = np.random.default_rng(5)
    vectors, labels = rng.integers(-3, 4, (60, 3)) * size, rng.integers(0, 3, 60)
    table = pa.table({"vec_id": range(60), "label": labels, "vector": pa.array((vectors * 1.0).tolist())})
    limits = [sorted((rng.integers(-9, 20, n) * size ** 2).tolist(), reverse=True) for n in rng.integers(0, 6, 60)]
    found = hard_negatives._cell_negatives(table.append_column("limits", pa.array(limits, pa.list_(pa.int64()))), table)
    expected = []
    for anchor, tops in enumerate(limits):
        scores = [int(sum(int(a) * int(b) for a, b in zip(vectors[anchor], row))) for row in vectors]
        for slot, (top, below) in enumerate(zip(tops, [*tops[1:], -2 ** 63])):
            inside = [(-score, row) for row, score in enumerate(scores) if labels[row] != labels[anchor] and below < score <= top]
            expected += [(anchor, slot, row, -rest) for rest, row in sorted(inside)[:hard_negatives.NEGATIVES]]
    assert sorted(zip(*found.to_pydict().values())) == sorted(expected)
