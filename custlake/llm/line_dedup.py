"""Remove lines that repeat an earlier line, exactly or nearly.

Lines are compared as sets of words; two lines match at a Jaccard similarity
of 0.75. The search is an exact set-similarity join. The words of every line are
put in one order, rare ones first. Matching lines differ in so few words that two
words next to each other in one line are also next to each other in the other one,
and the first such pair starts in the first half of both. Lines are indexed by the
pairs of that half, which few other lines share even in a large corpus. Words that are
rare enough alone are indexed one by one, from the first quarter only. Set sizes
and a small bit signature of the set rule out most of those before the full sets
are compared.

Groups of near copies are settled first: a line is compared with the earliest of
those that share its smallest or largest hash. Only lines that this does not
remove look for other earlier lines, so groups do not cost all their pairs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import common

MIN_SIMILARITY = 75
#: Rarity is counted in this many groups of words, so the table of counts has a fixed size.
RARITY_GROUPS = 1 << 16
#: Words of groups with more words than this are common: they are indexed in pairs.
COMMON_WORDS = 200
#: The index is searched in this many parts, one after the other, as it takes more disk than the lines.
INDEX_PARTS = 2
#: Lines of up to this many words have a signature of 64 places instead of 128.
FOLDED_WORDS = 56
ADDED = ("n_lines", "n_removed_lines")

#: A word is a number: its group's level, then this many bits of its hash.
_HASH_BITS = 56


def _line_texts(text: str) -> Column:
    """The lines of a text, in lower case and with spaces for all other white space."""
    plain = F.lower(text)
    for other in common.BREAKS.replace("\n", "")[1:]:
        plain = F.replace(plain, F.lit(other), F.lit(" "))
    return F.split(plain, "\n")


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _tokens(line: Column) -> Column:
    """The hashes of the line's distinct words, in order."""
    return F.sort_array(F.array_distinct(F.transform(_words(line), lambda word: F.xxhash64(word))))


def _group(token: Column) -> Column:
    return token.bitwiseAND(F.lit(RARITY_GROUPS - 1)).cast("int")


def _level(words: int) -> int:
    """Four levels for each doubling."""
    return min(127, round(4 * math.log2(1 + words)))


def _rarity(docs: DataFrame) -> Column:
    """The level of each group by its words in all documents: an array of fixed size."""
    words = docs.select(F.explode(_line_texts("text")).alias("line")).select(F.explode(_words(F.col("line"))).alias("word"))
    counts = dict(words.groupBy(_group(F.xxhash64("word")).alias("g")).count().collect())
    levels = ",".join(str(_level(counts.get(group, 0))) for group in range(RARITY_GROUPS))
    return F.split(F.lit(levels), ",").cast("array<tinyint>")


def _described(docs: DataFrame) -> DataFrame:
    """One row for each line with words: what names it (``a``, ``b``) and what finds its repeats.

    ``n`` is the number of its distinct words, ``keys`` what it is indexed by. ``s`` and
    ``t`` are the parities of its words at 128 places; short lines fold them into ``s``.
    ``low`` and ``high`` are the smallest and the largest hash, which similar lines mostly
    share.
    """
    levels = _rarity(docs)
    ranked = lambda token: F.shiftleft(F.get(levels, _group(token)).cast("long"), _HASH_BITS) \
        + token.bitwiseAND(F.lit((1 << _HASH_BITS) - 1))
    # Bit 6 of a shifted hash chooses the half, the six bits below it the place.
    half = lambda token: F.shiftright(token, 46).bitwiseAND(F.lit(1))
    place = lambda token: F.shiftright(token, 40).bitwiseAND(F.lit(63)).cast("int")
    parities = lambda chosen: F.aggregate("set", F.lit(0).cast("long"), lambda bits, token: bits.bitwiseXOR(
        F.call_function("shiftleft", chosen(half(token)), place(token))))
    sets = docs.select("doc_id", F.posexplode(_line_texts("text")).alias("line_no", "line")) \
        .select("doc_id", "line_no", _tokens(F.col("line")).alias("set"))
    one, short = F.lit(1).cast("long"), F.size("set") <= FOLDED_WORDS
    sized = sets.where(F.size("set") > 0).select(
        "doc_id", "line_no", F.xxhash64("set").alias("a"), F.xxhash64(F.lit(1), "set").alias("b"), F.size("set").alias("n"),
        F.when(short, parities(lambda upper: one)).otherwise(parities(lambda upper: upper.bitwiseXOR(one))).alias("s"),
        F.when(short, F.lit(0).cast("long")).otherwise(parities(lambda upper: upper)).alias("t"),
        F.get("set", F.lit(0)).alias("low"), F.element_at("set", -1).alias("high"),
        # Of n and m words, s = n + m, matching lines share at least 3s/7. Those form at most s/7 + 1 runs, so at
        # least 2s/7 - 1 of the n - 1 pairs are shared, and one of them is among the first n/2 + 1.
        F.slice(F.sort_array(F.transform("set", ranked)), F.lit(1), F.floor(F.size("set") / 2).cast("int") + 2).alias("_rarer"))
    common_from = (_level(COMMON_WORDS) + 1) << _HASH_BITS if _level(COMMON_WORDS) < 127 else (1 << 63) - 1
    return sized.withColumn("_rare", F.size(F.filter("_rarer", lambda word: word < common_from))).select(
        "doc_id", "line_no", "a", "b", "n", "s", "t", "low", "high", _keys().alias("keys"))


def _keys() -> Column:
    """If the first shared word of two lines is rare, it is found alone; otherwise all are common, and a pair is found."""
    alone = F.slice("_rarer", F.lit(1), F.least(F.col("_rare"), F.floor(F.col("n") * (100 - MIN_SIMILARITY) / 100).cast("int") + 1))
    pairs = F.greatest(F.size("_rarer") - F.col("_rare") - 1, F.lit(0))
    return F.concat(F.transform(alone, lambda word: F.hash(word)), F.zip_with(
        F.slice("_rarer", F.col("_rare") + 1, pairs), F.slice("_rarer", F.col("_rare") + 2, pairs), lambda one, other: F.hash(one, other)))


def _packed() -> list[Column]:
    """An index entry in few numbers, as there are many: the key goes with ``n``, ``line_no`` with ``copy``."""
    wide = lambda column: F.shiftleft(F.col(column).cast("long"), 32)
    return ["doc_id", wide("key").bitwiseOR(F.col("n").cast("long")).alias("a"), wide("line_no").bitwiseOR(F.col("copy").cast("long")).alias("b"), "s", "t"]


def _unpacked(side: str) -> dict[str, Column]:
    a, b = F.col(f"{side}.a"), F.col(f"{side}.b")
    low = lambda column: column.bitwiseAND(F.lit((1 << 32) - 1))
    return {"key": F.shiftright(a, 32), "n": low(a), "doc_id": F.col(f"{side}.doc_id"), "s": F.col(f"{side}.s"),
            "t": F.col(f"{side}.t"), "line_no": F.shiftright(b, 32).cast("int"), "copy": low(b)}


def _possible(x: dict[str, Column], y: dict[str, Column]) -> Column:
    """Whether two lines can match, given their sizes ``n`` and signatures."""
    # Matching sets differ in so many words at most, and each changes one place.
    few = lambda places: (100 + MIN_SIMILARITY) * places <= (100 - MIN_SIMILARITY) * (x["n"] + y["n"])
    s, t = x["s"].bitwiseXOR(y["s"]), x["t"].bitwiseXOR(y["t"])
    smaller = F.least(x["n"], y["n"])
    return (100 * smaller >= MIN_SIMILARITY * F.greatest(x["n"], y["n"])) & few(F.bit_count(s.bitwiseXOR(t))) & (
        (smaller <= FOLDED_WORDS) | few(F.bit_count(s) + F.bit_count(t)))


def _earlier(y: dict[str, Column], x: dict[str, Column]) -> Column:
    return (y["doc_id"] < x["doc_id"]) | ((y["doc_id"] == x["doc_id"]) & (y["line_no"] < x["line_no"]))


def _sets(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``(place, set)`` for each of the lines ``places(doc_id, line_no)``: all its words."""
    needed = places.groupBy("doc_id").agg(F.collect_set("line_no").alias("_needed"))
    holders = common.join_by_id(docs.select("doc_id", "text"), needed, F.size("_needed"), "inner")
    lines = common.let(_line_texts("text"), lambda texts: F.transform(
        "_needed", lambda i: F.struct(i.alias("line_no"), F.get(texts, i).alias("line"))))
    return common.saved(holders.select("doc_id", F.inline(lines)).dropDuplicates(["doc_id", "line_no"])
                        .select(F.struct("doc_id", "line_no").alias("place"), _tokens(F.col("line")).alias("set")))


def _similar(x: str, y: str) -> Column:
    """Whether two full sets reach the similarity."""
    shared = F.size(F.array_intersect(x, y))
    return 100 * shared >= MIN_SIMILARITY * (F.size(x) + F.size(y) - shared)


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The places ``x`` of ``pairs(x, y)`` whose full sets reach the similarity."""
    pairs = common.saved(pairs.distinct())
    sets = _sets(pairs.select("x.*").union(pairs.select("y.*")), docs)
    return pairs.join(sets.toDF("x", "set_x"), "x").join(sets.toDF("y", "set_y"), "y") \
        .where(_similar("set_x", "set_y")).select("x.*").distinct()


def _place(line: dict[str, Column]) -> Column:
    return F.struct(line["doc_id"].alias("doc_id"), line["line_no"].alias("line_no"))


def near_repeats(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no)`` of each line that is similar to a different, earlier line.

    Lines stand in order of document id and line number. ``firsts`` describes the
    first of equal lines. The earlier line need not be kept itself.
    """
    fields = ("doc_id", "line_no", "n", "s", "t")
    met = firsts.select(F.struct(*fields).alias("line"), F.posexplode(F.array("low", "high")).alias("which", "end"))
    earliest = met.groupBy("which", "end").agg(F.min("line").alias("earliest"), F.count(F.lit(1)).alias("lines")) \
        .where("lines > 1")
    line, first = ({name: F.col(f"{side}.{name}") for name in fields} for side in ("line", "earliest"))
    grouped = common.join_lookup(met, earliest, ["which", "end"], ["line"], "inner", counted="lines") \
        .where(_earlier(first, line) & _possible(line, first))
    copies = common.saved(_confirmed(grouped.select(_place(line).alias("x"), _place(first).alias("y")), docs))

    marked = common.join_lookup(firsts, copies.withColumn("copy", F.lit(1)), ["doc_id", "line_no"], ["doc_id", "line_no"], salts=1)
    entries = marked.select("doc_id", "line_no", "n", "s", "t", F.coalesce("copy", F.lit(0)).alias("copy"), F.explode("keys").alias("key"))
    parts = [_met(entries.where(F.pmod("key", F.lit(INDEX_PARTS)) == part).select(*_packed())) for part in range(INDEX_PARTS)]
    return copies.union(_with_earlier(reduce(DataFrame.union, parts), docs))


def _met(entries: DataFrame) -> DataFrame:
    """The entries that can match another one with their key, of which the later line is no copy yet."""
    x, y = _unpacked("x"), _unpacked("y")
    other = (_earlier(y, x) & (x["copy"] == 0)) | (_earlier(x, y) & (y["copy"] == 0))
    return common.saved(entries.alias("x").join(entries.alias("y"), (x["key"] == y["key"]) & _possible(x, y) & other, "left_semi"))


def _with_earlier(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """The places of lines that are no copies yet and similar to an earlier line that shares a key.

    A line only asks whether there is such a line, so large groups of similar lines
    are never listed as pairs. Sizes and signatures leave few entries on both sides.
    Of those, a line is compared with the earliest one of each of its keys, and only
    lines without success there with all others.
    """
    x, y = _unpacked("x"), _unpacked("y")
    # Only lines that are no copies look for others. Said of both sides, so that all read the same shuffled rows.
    looks = (2 * x["copy"] + y["copy"]) < 2
    meets = (x["key"] == y["key"]) & looks & _earlier(y, x) & _possible(x, y)
    met = common.saved(entries.alias("x").join(entries.alias("y"), meets, "left_semi").withColumn("later", F.lit(True)).union(
        entries.alias("y").join(entries.alias("x"), meets, "left_semi").withColumn("later", F.lit(False))))
    line = _unpacked("line")
    placed = met.alias("line").select("line.*", line["key"].alias("key"), _place(line).alias("place"))
    later, earlier = placed.where("later"), placed.where("not later")

    firsts = earlier.groupBy("key").agg(F.min("place").alias("first"))
    tried = later.join(firsts, "key").where("first < place").select(F.col("place").alias("x"), F.col("first").alias("y"))
    near = common.saved(_confirmed(tried, docs))

    left = common.saved(later.join(near.select(F.struct("doc_id", "line_no").alias("place")), "place", "left_anti"))
    others = common.saved(earlier.alias("y").join(left.alias("x"), meets, "left_semi"))
    sets = _sets(left.select("place.*").union(others.select("place.*")), docs)
    rest = left.join(sets, "place").alias("x").join(
        others.join(sets, "place").alias("y"), meets & _similar("x.set", "y.set"), "left_semi")
    return near.union(rest.select("place.*").distinct())


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents without the lines that repeat an earlier line; adds ``n_lines`` and ``n_removed_lines``.

    Case, white space, order and repetition of words do not distinguish lines. Lines
    without a word stay. Of equal lines the first one stays, in order of ``doc_id`` and
    line number, unless it is similar to an earlier one. NULL texts stay NULL;
    a document that loses all lines keeps an empty text. Rows without a
    ``doc_id`` are neither changed nor compared; rows that repeat one count as
    one document. Columns with added names are replaced; other columns stay.
    """
    docs = docs.drop(*ADDED)
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = common.written(_described(known))
    place = F.struct("doc_id", "line_no")
    repeated = common.saved(lines.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
                            .where("copies > 1"))
    ruled = common.join_lookup(lines, repeated, ["a", "b"], ["doc_id", "line_no"], counted="copies")
    is_first = F.col("first").isNull() | (F.col("first") == place)
    near = common.saved(near_repeats(ruled.where(is_first), known))
    removed = ruled.where(~is_first).select("doc_id", "line_no").union(near) \
        .groupBy("doc_id").agg(F.collect_set("line_no").alias("_removed"))
    marked = common.join_by_id(docs, removed, F.size("_removed"))

    def left(split: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_removed"))
        return F.array_join(F.transform(places, lambda i: F.get(split, i)), "\n")

    return marked.select(
        *[F.when(F.col("_removed").isNull(), F.col("text")).otherwise(common.let(F.split("text", "\n"), left)).alias("text")
          if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed_lines"))


def line_dedup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    docs = common.documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed_lines", "text")
