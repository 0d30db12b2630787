"""Remove passages that an earlier document already has.

Documents are factored against the collection of all documents with smaller
ids, as in relative Lempel-Ziv parsing: a document becomes a sequence of
factors, each a run of words copied from one earlier document, and words of
its own in between. The reference collection is indexed by windows of 13
words, spread over the cluster by hash, and each window names the first
document that has it. A factor grows while the next window comes from the
same document; where it ends, the windows across the boundary are looked up as
well, so that factors may overlap and no copied window is missed.

Few windows are ever sent anywhere. Each window has an anchor, its smallest
six-word hash, and about nine neighbouring words share one. Windows are looked
up only if their anchor occurs in another document too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import common
from custlake.llm.word_hashes import hashed_texts, sequence_key, window_hashes

WINDOW = 13
ANCHOR_WORDS = 6
SPANS = "array<struct<start:int,length:int,source:long>>"


def _windows(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts: each window's text number, first word, hash and anchor."""
    seen = 0
    for words, firsts in hashed_texts(texts):
        owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        if len(words) >= WINDOW:
            smallest = window_hashes(words, ANCHOR_WORDS)
            width, needed = 1, WINDOW - ANCHOR_WORDS + 1
            while width < needed:
                step = min(width, needed - width)
                smallest, width = np.minimum(smallest[:-step], smallest[step:]), width + step
            places = np.flatnonzero(owner[:1 - WINDOW] == owner[WINDOW - 1:])
            owner = owner[places]
            yield (owner + seen, (places - firsts[owner]).astype(np.int32),
                   window_hashes(words, WINDOW)[places].view(np.int64), smallest[places].view(np.int64))
        seen += len(firsts) - 1


def _sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(end - start, *sequence_key(words[start:end]))
                for words, firsts in hashed_texts(batch["text"]) for start, end in zip(firsts[:-1], firsts[1:])]
        found = pd.DataFrame(rows, columns=["n_words", "words_a", "words_b"])
        found.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield found


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for owner, _, _, anchors in _windows(batch["text"]):
            # Neighbouring windows mostly share their anchor.
            first = np.append(True, (np.diff(anchors) != 0) | (np.diff(owner) != 0))[:len(anchors)]
            yield pd.DataFrame({"doc_id": ids[owner[first]], "anchor": anchors[first]})


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows whose anchor is listed with the document."""
    for batch in batches:
        ids, listed = batch["doc_id"].to_numpy(), batch["anchors"].to_numpy()
        for owner, starts, windows, anchors in _windows(batch["text"]):
            if len(owner):
                # Listed with any text of the group: a superset, which finds the same repeats.
                wanted = np.isin(anchors, np.concatenate(listed[owner[0]:owner[-1] + 1]))
                yield pd.DataFrame({"doc_id": ids[owner[wanted]], "start": starts[wanted],
                                    "window": windows[wanted]})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for each document that repeats an earlier one.

    A span is a factor: ``length`` words from word ``start`` that also stand in
    document ``source``, which has a smaller id. Spans are at least 13 words
    long, sorted, and may overlap. ``doc_id`` is expected to be unique; rows
    without one are neither searched nor searched in, and rows that repeat one
    are taken as one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sequences = common.saved(docs.mapInPandas(
        _sequences, "doc_id long, n_words int, words_a long, words_b long").where(F.col("n_words") >= WINDOW))
    firsts = sequences.groupBy("words_a", "words_b").agg(
        F.min("doc_id").alias("source"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    # A later copy of a whole document is one factor and needs no search.
    copies = common.saved(
        common.join_lookup(sequences, firsts, ["words_a", "words_b"], ["doc_id"], "inner", counted="_copies")
        .where("doc_id > source").groupBy("doc_id").agg(F.max("n_words").alias("length"), F.min("source").alias("source")))
    originals = common.join_lookup(docs, copies.select("doc_id"), ["doc_id"], ["doc_id"], "left_anti", salts=1)

    anchors = originals.mapInPandas(_anchor_rows, "doc_id long, anchor long")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("places")) \
        .where("low < high").select("anchor", "places")
    listed = common.join_lookup(anchors, shared, ["anchor"], ["doc_id"], "inner", counted="places") \
        .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    listed = common.saved(listed)
    # Most documents share nothing; only the others are moved to their anchors.
    searched = common.join_lookup(originals, listed.select("doc_id"), ["doc_id"], ["doc_id"], "left_semi", salts=1) \
        .join(listed, "doc_id")
    windows = common.written(searched.mapInPandas(_window_rows, "doc_id long, start int, window long"))
    index = windows.groupBy("window").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("places")) \
        .where("source < last").drop("last")
    hits = common.join_lookup(windows, index, ["window"], ["doc_id"], "inner", counted="places").where("source < doc_id")

    hit = F.struct("start", "source")
    places = hits.groupBy("doc_id").agg(F.array_sort(F.collect_set(hit)).alias("hits"))
    parsed = places.select("doc_id", _factors("hits").alias("spans"))
    whole = copies.select("doc_id", F.array(F.struct(
        F.lit(0).alias("start"), F.col("length"), F.col("source"))).cast(SPANS).alias("spans"))
    return parsed.union(whole)


def _parse(hits: np.ndarray) -> list[dict]:
    starts = np.array([h["start"] for h in hits], dtype=np.int64)
    sources = np.array([h["source"] for h in hits], dtype=np.int64)
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(sources) != 0)) + 1
    firsts = np.concatenate([[0], breaks])
    lasts = np.concatenate([breaks, [len(starts)]]) - 1
    return [{"start": int(starts[a]), "length": int(starts[b] - starts[a]) + WINDOW, "source": int(sources[a])}
            for a, b in zip(firsts, lasts)]


def _factors(hits: str):
    @F.pandas_udf(SPANS)
    def factors(column: pd.Series) -> pd.Series:
        return pd.Series([_parse(hits) for hits in column], dtype=object)
    return factors(hits)


def _cut(text: str | None, spans: np.ndarray | None) -> tuple[int, int, str]:
    found = (text or "").encode("utf-8", "surrogatepass").split()
    if spans is None or not len(spans):
        return len(found), 0, b" ".join(found).decode("utf-8", "surrogatepass")
    keep = np.ones(len(found), dtype=bool)
    for span in spans:
        keep[span["start"]:span["start"] + span["length"]] = False
    kept = [found[i] for i in np.flatnonzero(keep)]
    return len(found), len(found) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All documents with ``n_words``, ``n_removed`` and ``kept_text``.

    Every word inside a 13-word window that also stands in a document with a
    smaller id is removed; windows are judged on the texts as given. The kept
    words are joined by single spaces. NULL texts count as empty. Rows without
    a ``doc_id`` stay whole. Columns with these names are replaced; other
    columns stay.
    """
    return common.with_others_aside(docs, ("doc_id", "text"), ("n_words", "n_removed", "kept_text"), _without_repeats)


def _without_repeats(docs: DataFrame) -> DataFrame:
    spanned = common.join_by_id(docs, repeated_spans(docs), F.size("spans"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [_cut(text, found) for text, found in zip(texts, spans)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return spanned.withColumn("_cut", cut("text", "spans")).select(*docs.columns, "_cut.*")


def repeats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, removed words and the SHA-256 of the kept text."""
    return remove_repeats(common.documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
