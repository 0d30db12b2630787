"""Allow and block URLs by host and path rules, without joining them to the rules.

Rules such as ``example.net/en/`` are kept in a cascade of Bloom filters. The
universe is every key that the corpus can ask for: each URL's host suffixes
with each path prefix of a rule's length. The first filter holds the listed
keys. Keys of the universe that pass it without being listed go into a second
filter, listed keys that pass the second go into a third, and so on until no
key is left over. The number of filters a key passes then tells exactly
whether it is listed, for every key of the universe. The first filter is as
strict as the universe is larger than the list, so the whole cascade takes
about ``1.44 * log2(universe / list) + 4`` bits per listed key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import common

#: The longest matching rule decides; URLs without a rule are allowed.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"),
         ("org/fr/", "allow"))
DEFAULT_VERDICT = "allow"
BLOOM_TYPE = "struct<bits:array<bigint>,size:bigint,hashes:int>"


def url_host(url: str | Column) -> Column:
    """Text between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return common.lower_ascii(_part(url, r"^[^/?#]*", 0))


def url_path(url: str | Column) -> Column:
    """Text from the host's end to ``?`` or ``#``; empty without ``://``."""
    return _part(url, r"^[^/?#]*([^?#]*)", 1)


def _part(url: str | Column, pattern: str, group: int) -> Column:
    col = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    start = F.instr(col, "://")
    return F.when(start > 0, F.regexp_extract(F.substr(col, start + 3), pattern, group)).otherwise("")


def _positions(key: Column, level: Column, size: Column, hashes: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), hashes),
                       lambda n: F.pmod(F.xxhash64(key, level, n), size))


def _passes(bloom: Column, level: Column, key: Column) -> Column:
    """Whether all of the key's bits are set in one filter of the cascade."""
    def is_set(bit: Column) -> Column:
        word = F.get(bloom["bits"], F.floor(bit / 64).cast("int"))
        return F.getbit(word, F.pmod(bit, F.lit(64)).cast("int")) == 1
    return F.forall(_positions(key, level, bloom["size"], bloom["hashes"]), is_set)


def is_listed(cascade: Column, key: Column) -> Column:
    """Whether the cascade lists ``key``, exact for keys of the universe it was built over.

    A key passes some filters and then fails one, or passes all; it is listed
    if it passed an odd number.
    """
    def step(state: Column, bloom: Column) -> Column:
        passed = state["open"] & _passes(bloom, state["level"], key)
        return F.struct((state["level"] + passed.cast("int")).alias("level"), passed.alias("open"))
    start = F.struct(F.lit(0).alias("level"), F.lit(True).alias("open"))
    return F.aggregate(cascade, start, step, lambda state: state["level"] % 2 == 1)


def _bloom_filter(keys: DataFrame, level: int, size: int, hashes: int) -> DataFrame:
    """One row ``(level, bloom)``: the keys' bits packed into longs."""
    bits = keys.select(F.explode(_positions(
        F.col("key"), F.lit(level), F.lit(size), F.lit(hashes))).alias("bit"))
    masks = bits.select(F.floor(F.col("bit") / 64).alias("word"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int")).alias("mask"))
    empty = keys.sparkSession.range(size // 64).select(
        F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
    packed = masks.union(empty).groupBy("word").agg(F.bit_or("mask").alias("mask"))
    ordered = F.array_sort(F.collect_list(F.struct("word", "mask")))
    return packed.agg(F.transform(ordered, lambda w: w["mask"]).alias("bits")).select(
        F.lit(level).alias("level"),
        F.struct("bits", F.lit(size).cast("long").alias("size"), F.lit(hashes).alias("hashes"))
        .alias("bloom"))


def bloom_cascade(universe: DataFrame) -> DataFrame:
    """One row with the column ``cascade`` for ``universe(key, listed)``, each key once.

    Without listed keys the cascade is empty and lists nothing. Its size
    follows the list and only the logarithm of the universe.
    """
    universe = common.saved(universe)
    counts = {row["listed"]: row["count"] for row in universe.groupBy("listed").count().collect()}
    to_encode, encoded = universe.where("listed"), counts.get(True, 0)
    to_test = universe.where(~F.col("listed"))
    # So many bits a key that about as many other keys pass the first filter as are listed.
    hashes = max(1, round(math.log2(max(2.0, counts.get(False, 0) / max(1, encoded)))))
    filters = universe.sparkSession.createDataFrame([], f"level int, bloom {BLOOM_TYPE}")
    level = 0
    while encoded:
        size = 64 * (1 + math.ceil(encoded * hashes / math.log(2) / 64))
        made = common.saved(_bloom_filter(to_encode, level, size, hashes))
        filters = filters.union(made)
        tested = to_test.withColumn("_bloom", made.select("bloom").scalar())
        passed = common.let(F.col("_bloom"), lambda b: _passes(b, F.lit(level), F.col("key")))
        to_encode, to_test = common.saved(tested.where(passed).select("key")), to_encode
        encoded, hashes, level = to_encode.count(), 1, level + 1
    ordered = F.array_sort(F.collect_list(F.struct("level", "bloom")))
    return common.saved(filters.agg(F.transform(ordered, lambda f: f["bloom"]).alias("cascade")))


def rule_keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Every rule that could fit a URL, longest first.

    These are the host's last 1 to ``labels`` labels, each with the first
    characters of the path for every length that a rule's path has.
    """
    parts = F.split(host, r"\.")
    suffixes = common.let(parts, lambda p: F.transform(
        F.sequence(F.lit(1), F.least(F.size(p), F.lit(labels))),
        lambda n: F.array_join(F.slice(p, -n, n), ".")))
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length(path)),
        lambda n: F.substr(path, F.lit(1), n))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    ranked = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.transform(ranked, lambda r: r["key"]))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` (or NULL) and the ``verdict``.

    ``rules`` holds ``rule`` (host, then path) and ``verdict`` (``allow`` or
    ``block``). A rule fits its host and all subdomains if the URL's path
    starts with the rule's path; the longest fitting rule decides. A rule
    given as both counts as ``block``; NULL rules are left out. A NULL URL, or
    one without ``://``, has an empty host and path and gets ``default``.
    Columns of ``urls`` with these names are replaced; other columns stay.
    """
    rules = common.saved(rules.where(F.col("rule").isNotNull() & F.col("verdict").isNotNull())
                         .groupBy("rule").agg((F.max("verdict") == "block").alias("blocks")))
    host_part = F.regexp_extract("rule", r"^[^/]*", 0)
    shape = rules.agg(
        F.max(F.size(F.split(host_part, r"\."))).alias("labels"),
        F.collect_set(F.length("rule") - F.length(host_part)).alias("lengths")).first()
    parsed = urls.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host("url"), "path": url_path("url")})
    keys = rule_keys(F.col("host"), F.col("path"), shape["labels"] or 1, sorted(shape["lengths"]))
    asked = parsed.select("host", "path").distinct().select(F.explode(keys).alias("key"))
    universe = common.saved(
        asked.select("key", F.lit(0).alias("kind"))
        .union(rules.select(F.col("rule"), F.when(F.col("blocks"), 2).otherwise(1)))
        .groupBy("key").agg(F.max("kind").alias("kind")))
    block = bloom_cascade(universe.select("key", (F.col("kind") == 2).alias("listed")))
    allow = bloom_cascade(universe.select("key", (F.col("kind") == 1).alias("listed")))

    def verdicts(lists: Column) -> Column:
        found = F.transform(keys, lambda k: F.struct(
            k.alias("rule"),
            F.when(is_listed(lists["block"], k), "block").when(is_listed(lists["allow"], k), "allow")
            .alias("verdict")))
        return F.get(F.filter(found, lambda f: f["verdict"].isNotNull()), F.lit(0))

    judged = parsed.withColumns({"_block": block.scalar(), "_allow": allow.scalar()}).withColumn(
        "_found", common.let(F.struct(F.col("_block").alias("block"), F.col("_allow").alias("allow")),
                             verdicts))
    return judged.withColumns({
        "rule": F.col("_found.rule"),
        "verdict": F.coalesce("_found.verdict", F.lit(default)),
    }).drop("_block", "_allow", "_found")


def judge_pages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the default rules."""
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    return judge_urls(common.pages(spark, tables_dir).select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
