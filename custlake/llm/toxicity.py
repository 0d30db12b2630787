"""Score texts for toxicity with gradient-boosted trees over a few dense features.

A lexicon of word beginnings is learned from labelled texts: those found far more
often in toxic ones, in strong and weaker entries. Each text then gets the share of
its words in the lexicon, near a word that addresses the reader, in capitals or
disguised by signs and digits, and its share of punctuation. The trees' output is
calibrated on labelled texts that they have not seen, so that scores are
probabilities. Language, source and id of a text play no part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from custlake.llm import common
from custlake.sources.inputs import read_input

#: At most so many labelled texts teach lexicon, trees and calibration, chosen by hash.
TRAINING_ROWS = 20_000
#: Ids are dealt to so many folds; the first is never learned from, the second calibrates.
FOLDS = 5
#: Letters of a word's beginning that may make a lexicon entry; whole words count too.
BEGINNINGS = range(4, 9)
#: Entries stand in at least so many toxic texts.
MIN_TEXTS = 4
#: How many times as frequent in toxic texts: weaker and strong entries.
WEAK, STRONG = 8, 40
MAX_ENTRIES = 2_000
#: Words around a lexicon word in which the reader may be addressed.
NEAR_WORDS = 3
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset((
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes", "vosotros"))
#: Signs and digits that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "l"}
FEATURES = ("strong", "weak", "different", "addressed", "disguised", "capitals", "exclaimed", "punctuation", "length")

_EDGES = " .,;:!?\"'()[]{}<>|-_*/\\«»¿¡…“”‘’"
_UNDISGUISE = str.maketrans(DISGUISES | dict.fromkeys("*.-_+~'", ""))
_KNOWN_WORDS = 500_000


def _plain(word: str) -> tuple[str, bool]:
    """A word in lower case without edges and disguise, and whether it had any."""
    core = word.strip(_EDGES).lower()
    if core.isalpha() or not any(c.isalpha() for c in core):
        return core, False
    plain = core.translate(_UNDISGUISE)
    return plain, plain.isalpha()


def _entries(word: str) -> set[str]:
    """The lexicon entries that a word can match; a star marks a beginning."""
    return {word} | {f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n}


class _Marks(dict):
    """What is known of each word, as bits; worked out when first seen."""

    strong, weak, address, disguised, capitals = 1, 2, 4, 8, 16

    def __init__(self, lexicon: dict[str, bool]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        plain, disguised = _plain(word)
        found = [self.lexicon[entry] for entry in _entries(plain) if entry in self.lexicon]
        marks = (self.strong if any(found) else self.weak) if found else 0
        marks |= self.address * (plain in SECOND_PERSON) | self.disguised * disguised
        marks |= self.capitals * (len(word) > 1 and word.isupper())
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = marks
        return marks


def _measure(text: str | None, marks: _Marks) -> list[float]:
    """The ``FEATURES`` of one text; all zero without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    found = np.fromiter(map(marks.__getitem__, words), dtype=np.uint8, count=len(words))
    has = lambda bit: (found & bit) > 0
    listed = has(marks.strong | marks.weak)
    spread = np.convolve(has(marks.address), np.ones(2 * NEAR_WORDS + 1), "same")[:len(words)] if listed.any() else listed
    if len(words) < 2 * NEAR_WORDS + 1:
        spread = np.full(len(words), has(marks.address).any())
    share = lambda hits: 100.0 * np.count_nonzero(hits) / len(words)
    signs = sum(map(text.count, ".,;:?!"))
    return [share(has(marks.strong)), share(has(marks.weak)), float(len({words[i].lower() for i in np.flatnonzero(listed)})),
            share(listed & (spread > 0)), share(has(marks.disguised)), share(has(marks.capitals)),
            100.0 * text.count("!") / len(words), 100.0 * signs / len(text), float(np.log1p(len(words)))]


def _count_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each label that hold an entry, counted per batch."""
    for batch in batches:
        counts: Counter = Counter()
        for text, label in zip(batch["text"], batch["label"]):
            plain = {_plain(word)[0] for word in set((text or "").split())}
            counts.update((entry, label) for entry in set().union(*map(_entries, plain)) if len(entry) > 2)
        yield pd.DataFrame([(entry, label, n) for (entry, label), n in counts.items()], columns=["entry", "label", "texts"])


def learn_lexicon(labelled: DataFrame) -> dict[str, bool]:
    """Entries that mark toxic texts, and whether they do so strongly; at most ``MAX_ENTRIES``.

    ``labelled`` has ``text`` and ``label`` (1.0 for toxic).
    """
    totals = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    toxic = F.sum(F.when(F.col("label") == 1, F.col("texts")).otherwise(0))
    counts = labelled.select("text", "label").mapInPandas(_count_entries, "entry string, label double, texts long") \
        .groupBy("entry").agg(toxic.alias("toxic"), (F.sum("texts") - toxic).alias("clean"))
    times = F.col("toxic") * totals.get(0.0, 0) / ((F.col("clean") + 0.5) * max(1, totals.get(1.0, 0)))
    best = counts.withColumn("times", times).where((F.col("toxic") >= MIN_TEXTS) & (F.col("times") >= WEAK)) \
        .orderBy(F.desc(F.col("toxic") * F.log("times")), "entry").limit(MAX_ENTRIES)
    return {row["entry"]: row["times"] >= STRONG for row in best.collect()}


def add_features(texts: DataFrame, lexicon: dict[str, bool]) -> DataFrame:
    """Add the trees' input as the vector ``features``."""
    @F.pandas_udf(ArrayType(DoubleType()))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        marks = _Marks(lexicon)
        for batch in batches:
            yield pd.Series([_measure(text, marks) for text in batch])

    each = texts.withColumn("_measured", measured("text")).select(
        "*", *[F.get("_measured", F.lit(i)).alias(f"_{name}") for i, name in enumerate(FEATURES)])
    return VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="features").transform(each) \
        .drop("_measured", *[f"_{name}" for name in FEATURES])


def training_sample(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(text, label, fold)`` of at most ``TRAINING_ROWS`` labelled texts.

    They are chosen among the narrow rows ``(doc_id, label, fold)`` of ``known``, so
    that texts stay where they are.
    """
    known = common.saved(known)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    # A little more than the wanted share first: the exact cut then sorts a bounded number of rows.
    share = min(1.0, 1.2 * TRAINING_ROWS / max(1, known.count()))
    chosen = known.where(draw <= int(share * (1 << 40))).orderBy(draw, "doc_id").limit(TRAINING_ROWS)
    return common.written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "fold"))


def train(labelled: DataFrame, seed: int = 11) -> tuple[dict[str, bool], PipelineModel | None]:
    """Lexicon and calibrated trees from ``(text, label, fold)``; no model unless both labels occur."""
    taught, others = labelled.where("fold != 1"), labelled.where("fold = 1")
    if taught.select("label").distinct().count() < 2:
        return {}, None
    lexicon = learn_lexicon(taught)
    trees = GBTClassifier(maxIter=20, maxDepth=4, minInstancesPerNode=5, seed=seed)
    fitted = trees.fit(common.saved(add_features(taught, lexicon).select("features", "label")))
    raw = fitted.transform(add_features(others, lexicon)).select(_trees_say().alias("trees"), "label")
    if others.select("label").distinct().count() < 2:
        return lexicon, PipelineModel([fitted])
    # Trees give few different values; one weighted row for each says the same.
    levels = common.saved(raw.groupBy("trees").agg(F.avg("label").alias("label"), F.count("label").cast("double").alias("texts")))
    calibrated = IsotonicRegression(featuresCol="trees", labelCol="label", weightCol="texts", predictionCol="score").fit(levels)
    return lexicon, PipelineModel([fitted, calibrated])


def _trees_say():
    return F.get(vector_to_array("probability"), F.lit(1))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted``.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or NULL). A document is held out if
    ``crc32`` of its id as text is divisible by ``FOLDS``; its label is never read.
    NULL and empty texts are scored as texts without words. Rows without an id are
    scored and held out; repeated rows are scored each time. If the labels hold one
    value only, every score is 0.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(0))
    known = labels.select("doc_id", F.col("toxic").cast("double").alias("label"), fold.alias("fold")) \
        .where("fold != 0 and label in (0, 1)").groupBy("doc_id", "fold").agg(F.max("label").alias("label"))
    lexicon, model = train(training_sample(docs, known))
    rows = docs.select("doc_id", (fold == 0).alias("held_out"), "text")
    if model is None:
        scored = rows.withColumn("score", F.lit(0.0))
    else:
        fitted, *calibrated = model.stages
        scored = fitted.transform(add_features(rows, lexicon)).withColumn("trees", _trees_say())
        scored = calibrated[0].transform(scored) if calibrated else scored.withColumn("score", F.col("trees"))
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from ``labels``."""
    return score_toxicity(common.documents(spark, tables_dir), read_input(spark, tables_dir, "labels"))
