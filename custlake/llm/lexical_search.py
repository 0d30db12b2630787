"""Ranked full-text search: the best documents for each of many items.

The index is divided by term, from rare to frequent terms, among a few owners.
Items travel in bundles from owner to owner. A bundle carries what its documents
have scored so far, each owner adds its terms' shares, and the last one leaves the
final scores. All shares are whole numbers, so the order of adding cannot change
a score.

Rare terms weigh most. After each owner, the score of an item's last wanted
document is a lower bound for its results; documents that cannot reach it even
with all terms still to come are dropped from the bundle. This loses no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlake.llm import common
from custlake.llm.word_hashes import hashed_texts
from custlake.sources.inputs import read_input

RESULTS = 10
#: Owners by the share of documents that hold a term: up to these shares, then the rest.
OWNER_SHARES = (0.001, 0.02)
#: How much a document's length counts, in percent.
LENGTH_PERCENT = 75
#: Documents and items that meet in one task at a time.
SHARD_DOCUMENTS = 4096
BUNDLE_ITEMS = 256
#: Shares added at a time.
CHUNK = 1 << 21
#: A term's share is below its weight times this.
FULL_SHARE = 1_000_000

#: Stands for the document itself among its terms; counts all of them.
LENGTH_TERM = 0
TERMS_SCHEMA = "id long, n long, term long, tf long"
SCORES_SCHEMA = "bundle int, shard int, item_id long, doc_id long, score long"

# Letters and digits stay, and so does everything outside ASCII. The rest ends a term.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _plain(text: str | None) -> str:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).decode("utf-8", "surrogatepass")


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, at = batch["id"].to_numpy(), 0
        for terms, firsts in hashed_texts(map(_plain, batch["text"])):
            sizes = np.diff(firsts)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            terms = terms.astype(np.int64)
            order = np.lexsort((terms, owner))
            terms, owner = terms[order], owner[order]
            new = np.flatnonzero(np.concatenate(
                ([True], (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])))[:len(terms)])
            some = np.flatnonzero(sizes)
            of = np.concatenate((some, owner[new]))
            yield pd.DataFrame({
                "id": ids[at + of], "n": sizes[of],
                "term": np.concatenate((np.full(len(some), LENGTH_TERM), terms[new])),
                "tf": np.concatenate((sizes[some], np.diff(np.append(new, len(terms)))))})
            at += len(sizes)


def term_counts(texts: DataFrame, id_column: str) -> DataFrame:
    """``(id, n, term, tf)`` for each different term of each text, as a 64-bit hash.

    ``n`` is the number of the text's terms. One more row per text with any
    terms has the term ``LENGTH_TERM``. Rows without an id are left out.
    """
    return texts.select(F.col(id_column).cast("long").alias("id"), "text").where("id is not null") \
        .mapInPandas(_count_terms, TERMS_SCHEMA)


def _add_shares(key: tuple, bundle: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
    """One owner's work on a bundle and a shard of documents.

    ``bundle`` holds the scores so far, and a row for each term of an item.
    """
    is_term = bundle["is_term"].to_numpy(bool)
    asked, carried = bundle[is_term].sort_values("term"), bundle[~is_term]
    carried_ids = carried["doc_id"].to_numpy(np.int64)
    ids = postings["id"].to_numpy(np.int64)
    docs = np.union1d(carried_ids, ids)
    items, item_of = np.unique(bundle["item_id"].to_numpy(np.int64), return_inverse=True)
    board = np.zeros(len(docs) * len(items), dtype=np.int64)
    lowest = np.ones(len(items), dtype=np.int64)
    lowest[np.searchsorted(items, asked["item_id"])] = np.maximum(1, asked["lowest"].to_numpy(np.int64))
    np.add.at(board, np.searchsorted(docs, carried_ids) * len(items) + item_of[~is_term], carried["score"].to_numpy(np.int64))

    def add(some: pd.DataFrame, terms: pd.DataFrame) -> None:
        """Add the shares of ``some`` postings to the items that ask for these ``terms``."""
        known, times = terms["term"].to_numpy(np.int64), terms["score"].to_numpy(np.int64)
        column = np.searchsorted(items, terms["item_id"])
        found, share = some["term"].to_numpy(np.int64), some["share"].to_numpy(np.int64)
        line = np.searchsorted(docs, some["id"]) * len(items)
        first = np.searchsorted(known, found)
        counts = np.searchsorted(known, found, side="right") - first
        ends, start = np.cumsum(counts), 0
        while start < len(found):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK, side="right")))
            of = np.repeat(np.arange(start, stop), counts[start:stop])
            entry = np.arange(len(of)) + done - ends[of] + counts[of] + first[of]
            np.add.at(board, line[of] + column[entry], share[of] * times[entry])
            start = stop

    seen = np.isin(ids, carried_ids)
    add(postings[seen], asked)
    add(postings[~seen], asked[asked["open"].to_numpy(bool)])
    filled = np.flatnonzero(board.reshape(len(docs), len(items)) >= lowest)
    return pd.DataFrame({"bundle": key[0], "shard": key[1], "item_id": items[filled % len(items)],
                         "doc_id": docs[filled // len(items)], "score": board[filled]})


def _best(scores: DataFrame) -> DataFrame:
    """The first ``RESULTS`` documents of each item, with their ``rank``."""
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RESULTS)


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``RESULTS`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are not read. Terms are runs of ASCII letters and digits and of all
    characters outside ASCII, with A-Z in lower case. A repeated term of an item
    counts each time. Only documents that share a term are listed, equal scores by
    ``doc_id``. NULL and empty texts have no terms. Rows without an id take no part;
    rows that repeat an id are searched as one text, their scores added up.
    """
    asked = common.saved(term_counts(items, "item_id").where(F.col("term") != LENGTH_TERM)
                         .groupBy(F.col("id").alias("item_id"), "term").agg(F.sum("tf").alias("times")))
    length_term = docs.sparkSession.range(1).select(F.lit(LENGTH_TERM).cast("long").alias("term"))
    wanted = asked.select("term").distinct().union(length_term)
    postings = common.written(common.join_lookup(term_counts(docs, "doc_id"), wanted, ["term"], ["id"], "inner"))

    total = postings.where(F.col("term") == LENGTH_TERM).agg(F.count(F.lit(1)), F.sum("tf")).first()
    n_docs, n_terms = total[0], total[1] or 1
    holders = postings.where(F.col("term") != LENGTH_TERM).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNER_SHARES)
    terms = common.saved(holders.select("term", owner.alias("owner"), F.floor(
        1000 * F.log((2 * F.lit(n_docs) + 2).cast("double") / (2 * F.col("df") + 1))).alias("weight")))

    # What a document can still gain for an item from an owner's terms.
    n_items = items.select("item_id").distinct().count()
    bundles = max(1, -(-n_items // BUNDLE_ITEMS))
    shards = max(1, -(-n_docs // SHARD_DOCUMENTS))
    asked = common.saved(asked.join(terms, "term").withColumn(
        "bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int")))
    routes = asked.select("term", "bundle").distinct()

    share = F.expr(f"""weight * ((1000000000 * tf) div
        (1000 * tf + 8 * (100 - {LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {n_docs}) div {n_terms})))""")
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    weighed = common.join_lookup(postings, terms, ["term"], ["id"], "inner") \
        .select("owner", "id", "term", share.alias("share"), shard.alias("shard"))

    scores = docs.sparkSession.createDataFrame([], SCORES_SCHEMA)
    bars = docs.sparkSession.createDataFrame([], "item_id long, bar long")
    gain = F.col("times") * F.col("weight") * FULL_SHARE
    for number in range(len(OWNER_SHARES) + 1):
        # A score below the bar, even with all that later owners can add, is out.
        left = asked.groupBy("item_id").agg(
            F.sum(F.when(F.col("owner") > number, gain).otherwise(0)).alias("later"),
            F.sum(F.when(F.col("owner") >= number, gain).otherwise(0)).alias("now"))
        limits = common.saved(left.join(bars, "item_id", "left").select(
            "item_id", (F.coalesce("bar", F.lit(0)) - F.col("later")).alias("lowest"),
            (F.col("now") >= F.coalesce("bar", F.lit(0))).alias("open"),
            (F.coalesce("bar", F.lit(0)) - F.col("now")).alias("needed")))
        own = asked.where(F.col("owner") == number).join(limits, "item_id").select(
            "bundle", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "item_id",
            F.lit(0).cast("long").alias("doc_id"), F.col("times").alias("score"), F.lit(True).alias("is_term"),
            "term", "lowest", "open")
        carried = common.join_lookup(scores, limits, ["item_id"], ["doc_id"], "inner") \
            .where(F.col("score") >= F.col("needed")).select(
                *scores.columns, F.lit(False).alias("is_term"), F.lit(0).cast("long").alias("term"), "lowest", "open")
        sent = common.join_lookup(weighed.where(F.col("owner") == number), routes, ["term"], ["id"], "inner")
        scores = own.union(carried).groupBy("bundle", "shard") \
            .cogroup(sent.toDF(*sent.columns).groupBy("bundle", "shard")).applyInPandas(_add_shares, SCORES_SCHEMA)
        if number < len(OWNER_SHARES):
            scores = common.written(scores)
            bars = _best(scores).where(F.col("rank") == RESULTS).select("item_id", F.col("score").alias("bar"))
    return _best(scores).select("item_id", "rank", "doc_id", "score")


def search_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return search(common.documents(spark, tables_dir), read_input(spark, tables_dir, "benchmark"))
