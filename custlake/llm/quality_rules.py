"""Quality rules for documents, with boilerplate lines found across documents.

Two rules look at a document alone: too few words, or too many words in
repeated three-word runs. The third looks across documents: a line that many
documents of a host carry (a menu, a notice, a licence) is boilerplate. Its
words are taken out, and a document of which little is left is rejected.

Copies of one document must not turn its own lines into boilerplate. Documents
of a host with the same lines therefore count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import common

MIN_WORDS = 50
#: Highest share (percent) of words that stand in repeated three-word runs.
MAX_REPEATED = 50
#: A line is boilerplate above this many different documents of its host, however large the host is.
MIN_LINE_DOCUMENTS = 20
#: A document is rejected if less than this share of its words is left.
MIN_WORDS_LEFT = 0.2
SYMBOL = "[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED = (*MEASURES, "n_boilerplate_words", "base_failed", "kept")


def repeated_run_words(words: Column) -> Column:
    """How many words stand in a three-word run that occurs at least twice.

    Sorting the runs' hashes puts equal ones side by side. Positions of
    repeated runs then cover three words each, less overlaps.
    """
    def hashed(w: Column) -> Column:
        firsts = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        return F.transform(firsts, lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)))

    def repeats(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda run, i: run == F.get(ordered, i - 1)))

    def by_lookup(runs: Column, found: Column) -> Column:
        return F.transform(runs, lambda run, i: F.when(F.array_contains(found, run), i))

    def by_sorting(ordered: Column) -> Column:
        return F.transform(ordered, lambda r, i: F.when(
            r["run"].eqNullSafe(F.get(ordered, i - 1)["run"])
            | r["run"].eqNullSafe(F.get(ordered, i + 1)["run"]), r["at"]))

    def places(runs: Column) -> Column:
        # Looking up a few repeated runs is quicker; sorting with positions bounds the time for many.
        return common.let(common.let(F.sort_array(runs), repeats), lambda found: F.when(
            F.size(found) <= 64, by_lookup(runs, found)).otherwise(common.let(F.sort_array(
                F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))), by_sorting)))

    def covered(p: Column) -> Column:
        widths = F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3))))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    found = common.let(common.let(words, hashed), places)
    return common.let(F.sort_array(F.filter(found, lambda at: at.isNotNull())), covered).cast("long")


def plain_lines(text: Column) -> Column:
    """The lines without differences in case, digits and white space."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    for other in "\t\x0b\f\r":
        plain = F.replace(plain, F.lit(other), F.lit(" "))
    plain = F.regexp_replace(F.regexp_replace(plain, "[0-9]+", "0"), "  +", " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def _n_words(plain_line: Column) -> Column:
    return F.length(plain_line) - F.length(F.replace(plain_line, F.lit(" "))) + 1


def _line_hashes(text: str) -> Column:
    """The hashes of the plain lines that are not empty."""
    return F.transform(F.array_remove(plain_lines(F.col(text)), ""), lambda line: F.xxhash64(line))


def boilerplate_lines(hosted: DataFrame) -> DataFrame:
    """``(_host, _whole, _boilerplate)``: the hashes of the boilerplate lines in documents that have any.

    ``hosted`` has ``_host`` and ``text``. Documents of a host with the same
    lines share one row, named by the hash ``_whole`` of all line hashes.
    """
    lined = hosted.select("_host", _line_hashes("text").alias("hashes"))
    seen = common.written(lined.select(
        "_host", F.xxhash64("hashes").alias("_whole"), F.explode("hashes").alias("line")).distinct())
    spread = seen.groupBy("_host", "line").agg(F.count(F.lit(1)).alias("different")) \
        .where(F.col("different") > MIN_LINE_DOCUMENTS).select("_host", "line")
    return common.join_lookup(seen, spread, ["_host", "line"], ["_whole"], "inner") \
        .groupBy("_host", "_whole").agg(F.collect_list("line").alias("_boilerplate"))


def judge_documents(docs: DataFrame, host: str = "source", clean: bool = False) -> DataFrame:
    """All documents with their measures, ``base_failed`` and ``kept``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` and ``n_boilerplate_words`` describe the text;
    ``base_failed`` tells whether a rule on the document alone failed. With
    ``clean``, boilerplate lines are removed from ``text``. NULL texts count as
    empty and fail; documents with a NULL host are judged together. Columns
    with added names are replaced; other columns stay.
    """
    docs = docs.drop(*ADDED)
    hosted = docs.withColumn("_host", F.coalesce(F.concat(F.lit("="), host), F.lit("")))
    known = common.join_lookup(hosted.withColumn("_whole", F.xxhash64(_line_hashes("text"))), boilerplate_lines(hosted),
                               ["_host", "_whole"], ["text"], elements=F.size("_boilerplate"))
    text = F.coalesce("text", F.lit(""))
    written = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(common.BREAKS)) != "")
    common_lines = F.coalesce("_boilerplate", F.array().cast("array<bigint>"))
    removed = F.when(F.size(common_lines) > 0, common.let(common_lines, lambda known_lines: F.aggregate(
        plain_lines(F.col("text")), F.lit(0), lambda total, line: total + F.when(
            F.array_contains(known_lines, F.xxhash64(line)), _n_words(line)).otherwise(0)))).otherwise(F.lit(0))
    measured = known.withColumns({
        "_words": common.let(common.words("text"), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_run_words(w).alias("n_repeat_words"))),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": common.let(written, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long"),
        "n_boilerplate_words": removed.cast("long"),
    }).withColumns({name: F.col(f"_words.{name}") for name in ("n_words", "word_chars", "n_repeat_words")})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed")
        & (F.col("n_words") - F.col("n_boilerplate_words") >= MIN_WORDS_LEFT * F.col("n_words")))
    if clean:
        lines = F.struct(common_lines.alias("known"), plain_lines(F.col("text")).alias("plain"))
        own = common.let(lines, lambda all_lines: F.array_join(F.filter(
            F.split("text", "\n"),
            lambda _, i: ~F.array_contains(all_lines["known"], F.xxhash64(F.get(all_lines["plain"], i)))), "\n"))
        judged = judged.withColumn("text", F.when(F.col("n_boilerplate_words") > 0, own).otherwise(F.col("text")))
    return judged.select(*docs.columns, *ADDED)


def quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = common.documents(spark, tables_dir).select("doc_id", "text", "source")
    return judge_documents(docs).select("doc_id", *ADDED)
