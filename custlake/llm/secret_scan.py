"""Find passwords, tokens and keys in texts, with a random forest against false alarms.

Candidates are long runs of letters and digits, keys of known formats, and
whatever is assigned to a password or token. A word may hold several, as in
JSON without spaces, query strings and connection URLs. Each gets features of
the value (length, changes between kinds of characters, variety, how much of
it common words cover), of the document's path and of the words around it. A
random forest learns from labelled findings which candidates are secrets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import common

MIN_LENGTH = 12
#: At most this many labelled findings train the forest, chosen by hash.
TRAINING_ROWS = 20_000
#: The most frequent words of at least four letters serve as the dictionary.
DICTIONARY_WORDS = 300
KEY_FORMATS = r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,})"
#: A name such as db_password with the sign that assigns a value to it.
ASSIGNED = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api.?key)[\w.\-]{0,40}[\"'\]]{0,3}\s*(?:=>|:=|[=:])\s*[\"']?"
#: What stands before a value in the same word: a name and sign, or the user in a URL.
LEAD = rf"^(?:[\w.\-]{{0,60}}?{ASSIGNED}|://[^\s:/@]*:)"
_RUN = r"[A-Za-z0-9+/_.\-]"
CANDIDATE = "|".join((
    rf"[\w.\-]{{0,60}}?{ASSIGNED}[^\s\"'&]+?(?=[.,;)\]}}>]*(?:[\s\"'&]|$)|[,;][\w.\-]+[:=])",
    r"://[^\s:/@]*:[^\s/]+(?=@)",
    rf"(?<![A-Za-z0-9]){KEY_FORMATS}(?![A-Za-z0-9])",
    # A run from its start, unless it is a name that gets a value or holds a key of a known format.
    rf"(?:(?<=//)|(?<!{_RUN}))(?!//|[A-Za-z_.\-]++[\"']?[:=]|{_RUN}*?(?<![A-Za-z0-9]){KEY_FORMATS}(?![A-Za-z0-9]))"
    rf"{_RUN}{{11,}}[A-Za-z0-9+/_\-](?:={{1,2}}(?![A-Za-z0-9]))?"))
SECRET_WORDS = r"(?i)pass(word|wd)?|pwd|secret|token|api.?key|auth|credential|private"
HARMLESS_WORDS = r"(?i)sha\d*|md5|commit|checksum|uuid|isbn|phone|card|version|example"
SAMPLE_PATHS = r"(?i)test|example|sample|fixture|docs?/"
#: Keys of these formats are secrets whatever the model says.
KNOWN_SECRET = f"^{KEY_FORMATS}$"
KNOWN_HARMLESS = r"^[0-9.\-]+$|^[A-Za-z]+$|^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$|^(www\.|[a-z0-9.\-]+\.(com|org|net)\b)"
FEATURES = ("length", "changes", "variety", "digits", "upper", "covered", "is_hex", "sample_path",
            "secret_near", "harmless_near")


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``(doc_id, path, word_no, before, value, after)`` for each value that could be a secret.

    A value has no white space; of a quoted passphrase the first word is found.
    """
    def around(words: Column) -> Column:
        def possible(word: Column, i: Column) -> Column:
            long = (F.length(word) >= MIN_LENGTH) & word.rlike("[0-9]|[A-Z]{8}")
            sign = F.contains(word, F.lit("=")) | F.contains(word, F.lit(":")) \
                | F.coalesce(F.right(F.get(words, i - 1), F.lit(1)).isin("=", ":", ">"), F.lit(False))
            return long | (sign & F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1), word).rlike(f"{ASSIGNED}|://.*:.*@"))

        placed = F.transform(words, lambda word, i: F.when(possible(word, i), F.struct(
            i.alias("word_no"), word.alias("word"),
            F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1)).alias("before"),
            F.coalesce(F.get(words, i + 1), F.lit("")).alias("after"))))
        return F.filter(placed, lambda p: p.isNotNull())

    found = docs.select("doc_id", F.col(path).alias("path"),
                        F.inline(common.let(common.words("text"), around)))
    # A value may follow its name and sign as a word of its own; it is then read as if they stood in one word.
    sign = F.regexp_extract("word", "^(?:=>|:=|[=:])?[\"']?", 0)
    follows = F.concat_ws(" ", "before", sign).rlike(f"{ASSIGNED}$") & (F.length("word") > F.length(sign))
    read = found.withColumn("_name", F.when(follows, F.lit("token=")).otherwise("")) \
        .withColumn("_read", F.when(follows, F.concat(F.lit("token="), F.substr("word", F.length(sign) + 1))).otherwise(F.col("word"))) \
        .withColumn("_sign", F.when(follows, sign).otherwise(""))
    each = read.withColumn("_match", F.explode(F.array_distinct(F.regexp_extract_all("_read", F.lit(CANDIDATE), F.lit(0)))))
    value = F.regexp_replace("_match", LEAD, "")
    start = F.instr("_read", F.col("_match")) + F.length("_match") - F.length("value") - 1
    left = F.concat("_sign", F.substr("_read", F.length("_name") + 1, F.greatest(F.lit(0), start - F.length("_name"))))
    return each.withColumn("value", value).where("value != ''").select(
        "doc_id", "path", "word_no", F.concat_ws(" ", "before", left).alias("before"), "value", "after")


def frequent_words(docs: DataFrame) -> list[str]:
    """The corpus's most frequent plain words of four letters or more; a bounded list."""
    words = docs.select(F.explode(F.filter(common.words(F.lower("text")), lambda w: F.length(w) >= 4)).alias("word"))
    counts = words.groupBy("word").count().where(F.col("word").rlike("^[a-z]+$"))
    top = counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [row["word"] for row in top.collect()]


def add_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the model's numeric features to candidates."""
    value, length = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    names = "|".join(sorted(dictionary, key=len, reverse=True)) or "(?!)"
    near = F.concat_ws(" ", "before", "after")
    return found.withColumns({
        "length": length.cast("double"),
        "changes": share("[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), names, "")) / length,
        "is_hex": value.rlike("^[0-9a-f]+$").cast("double"),
        "sample_path": F.coalesce(F.col("path").rlike(SAMPLE_PATHS), F.lit(False)).cast("double"),
        "secret_near": near.rlike(SECRET_WORDS).cast("double"),
        "harmless_near": near.rlike(HARMLESS_WORDS).cast("double"),
    })


def label_known(found: DataFrame) -> DataFrame:
    """Findings of known formats with ``label`` 1.0 or 0.0; others are left out."""
    # A plain word after "password:" may be prose, so it teaches nothing.
    assigned, plain = F.col("before").rlike(f"{ASSIGNED}$"), F.col("value").rlike("^[A-Za-z]+$")
    label = F.when(F.col("value").rlike(KNOWN_SECRET) | (assigned & ~plain), 1.0) \
        .when(F.col("value").rlike(KNOWN_HARMLESS) & ~assigned, 0.0)
    return found.withColumn("label", label).where("label is not null")


def train(labelled: DataFrame, seed: int = 7) -> PipelineModel | None:
    """A forest from findings with features and ``label``; None unless both labels occur."""
    sample = common.saved(labelled.select(*FEATURES, "label", F.xxhash64("doc_id", "word_no", "value").alias("_h"))
                          .orderBy("_h").limit(TRAINING_ROWS).drop("_h"))
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(sample)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """Every candidate with its probability and ``is_secret``.

    ``labelled`` holds earlier findings ``(doc_id, path, word_no, before, value,
    after, label)``; without it, candidates of known formats teach the forest.
    If only one label occurs there is nothing to learn, and known formats
    decide. NULL texts have no candidates. Repeated rows give repeated findings.
    """
    found = common.saved(add_features(candidates(docs, path), frequent_words(docs)))
    taught = label_known(found) if labelled is None else add_features(labelled, frequent_words(docs))
    model = train(taught)
    if model is None:
        known = F.col("value").rlike(KNOWN_SECRET).cast("double")
        scored = found.withColumn("probability", known)
    else:
        scored = model.transform(found).withColumn("probability", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("doc_id", "path", "word_no", "before", "value", "after", "probability",
                         ((F.col("probability") >= 0.5) | F.col("value").rlike(KNOWN_SECRET)).alias("is_secret"))


def secrets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets left after the forest has removed false alarms, as digests of their values."""
    docs = common.documents(spark, tables_dir)
    return scan_secrets(docs).where("is_secret").select(
        "doc_id", "word_no", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        F.round("probability", 6).alias("probability"))
