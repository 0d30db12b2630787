"""Each text operator on small rows made up for the test, against a plain-Python version."""

from __future__ import annotations

import base64
import hashlib
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from custlake.llm import (
    benchmark_leaks,
    common,
    html_text,
    line_dedup,
    mixing,
    near_duplicates,
    quality_rules,
    repeated_passages,
    secret_scan,
    url_filter,
    warc,
)

SCHEMA = "doc_id long, text string, source string, size string, _extra string"


def _documents() -> list[tuple]:
    """Invented texts with copies, near copies, shared passages and odd rows."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7)))
    text = lambda n: "\n".join(" ".join(word() for _ in range(40)) for _ in range(n))
    texts = [text(4) for _ in range(6)]
    near = texts[0].split(" ")
    near[30] = "changed"
    passage = " ".join(word() for _ in range(30))
    texts += [texts[0], " ".join(near), texts[1] + " " + passage, passage + "\n" + texts[2][:300], passage.upper(),
              None, "", " \t\n", "one two", "one  two", "tab\tand\x0bfeed " * 20, text(900)]
    return [(i, t, (None, "a", "b", "é")[i % 4], "old", "kept") for i, t in enumerate(texts)] + [
        (None, texts[0], "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_mix_meets_each_target_and_keeps_other_columns(docs, no_docs):
    rows = mixing.mix_sources(docs, mixing.cycle_weights(docs)).collect()
    assert len(rows) == len(_documents()) and {r._extra for r in rows} == {"kept", None}
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == round(target)
        assert target <= 3 * own[0].source_size and all(r.taken <= 3 * r["size"] for r in own)
    places = [r.position for r in rows if r.position is not None]
    assert places == sorted(places) and all(0 <= p <= 1 for p in places)
    assert mixing.mix_sources(no_docs, mixing.cycle_weights(no_docs)).count() == 0


def test_near_duplicates_join_all_linked_documents(docs, no_docs):
    got = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs).collect()}
    texts = {i: t for i, t, *_ in _documents() if i is not None}
    sets = {}
    for i, t in texts.items():
        w = _words((t or "").lower())
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    assert {i: (got[i].n_shingles, got[i].component_id, got[i].kept) for i in texts} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in texts}
    assert got[None].kept and got[None].component_id is None
    assert near_duplicates.find_near_duplicates(no_docs).count() == 0


def test_texts_with_a_common_template_are_not_compared_in_pairs(spark, monkeypatch):
    draw = random.Random(5)
    template = [f"word{n}" for n in range(150)]

    def filled(changes: int) -> str:
        words = list(template)
        for place in draw.sample(range(150), changes):
            words[place] = f"own{draw.random()}"
        return " ".join(words)

    texts = [" ".join(template)] + [filled(9) for _ in range(150)]
    twins = [text + " end" for text in texts[-2:]]
    compared, confirm = [], near_duplicates.confirm
    monkeypatch.setattr(near_duplicates, "confirm", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    rows = spark.createDataFrame(list(enumerate(texts + twins)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(rows).collect()}
    assert groups == {i: i for i in range(151)} | {151: 149, 152: 150}
    assert compared[1] < len(groups)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_only_frequent_keys_of_a_large_lookup_are_repeated(spark, monkeypatch, how):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(["often"] * 9 + ["once", "other", None])], "k string, i int")
    lookup = spark.createDataFrame([("often", 9, "a"), ("once", 1, "b"), ("absent", 1, "c")], "k string, n int, v string")
    want = rows.join(lookup.drop("n"), "k", how)
    monkeypatch.setattr(common, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(common, "FREQUENT_ROWS", 5)
    got = common.join_lookup(rows, lookup, ["k"], ["i"], how, counted="n")
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_repeated_passages_leave_the_first_document_whole(docs, no_docs):
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    words = {i: _words(t) for i, t, *_ in _documents() if i is not None}
    seen: set[tuple] = set()
    for i, w in words.items():
        windows = [tuple(w[j:j + 13]) for j in range(len(w) - 12)]
        keep = [True] * len(w)
        for j, window in enumerate(windows):
            if window in seen:
                keep[j:j + 13] = [False] * 13
        seen |= set(windows)
        kept = b" ".join(x for x, k in zip(w, keep) if k).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(w), keep.count(False), kept)
    assert got[None].n_removed == 0 and repeated_passages.remove_repeats(no_docs).count() == 0


def test_repeated_lines_go_whatever_their_length(spark, no_docs):
    long_line = " ".join(f"w{n}" for n in range(60))
    changed = long_line.replace("w30", "other")
    rows = [(1, f"{long_line}\nshort line"), (2, f"{changed}\nshort line\na b c d e"), (3, "A  b c d e"), (4, None), (None, long_line)]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {
        1: f"{long_line}\nshort line", 2: "a b c d e", 3: "", 4: None, None: long_line}
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("common_words", [3, 100_000])
def test_repeated_lines_match_by_their_words(spark, monkeypatch, common_words):
    monkeypatch.setattr(line_dedup, "COMMON_WORDS", common_words)
    draw = random.Random(11)
    lines = [[f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(draw.choice((1, 2, 4, 8, 20, 33, 45, 70)))] for _ in range(150)]
    for _ in range(250):
        copy = list(draw.choice(lines))
        for _ in range(draw.randrange(1 + len(copy) // 5)):
            copy[draw.randrange(len(copy))] = f"x{draw.randrange(99)}"
        lines.append(copy)
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    sets = [set(line) for line in lines]
    repeats = {i for i, a in enumerate(sets) if any(4 * len(a & b) >= 3 * len(a | b) for b in sets[:i])}
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in out if r.n_removed_lines} == repeats


def test_lines_that_only_share_single_words_rarely_share_an_index_key(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "COMMON_WORDS", 0)
    # Made-up lines of 30 words; each word stands in about 7 lines.
    draw = random.Random(5)
    lines = [(i, " ".join(f"w{n}" for n in draw.sample(range(4000), 30))) for i in range(1000)]
    keys = line_dedup._described(spark.createDataFrame(lines, "doc_id long, text string")).select(F.explode("keys").alias("key"))
    met = keys.groupBy("key").count().agg(F.sum(F.col("count") * (F.col("count") - 1))).first()[0]
    assert met < len(lines)


def test_groups_of_similar_lines_are_not_listed_as_pairs(spark, monkeypatch):
    # Made-up lines: each word of the template first stands in a line that is not similar to it.
    template = [f"t{n}" for n in range(20)]
    first = [" ".join([word, *(f"{word}own{n}" for n in range(20))]) for word in template]
    group = [" ".join([*template, f"only{n}"]) for n in range(60)]
    compared, confirmed = [], line_dedup._confirmed

    def counted(pairs, docs):
        compared.append(pairs.distinct().count())
        return confirmed(pairs, docs)

    monkeypatch.setattr(line_dedup, "_confirmed", counted)
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(first + group)), "doc_id long, text string"))
    assert {r.doc_id for r in out.collect() if r.n_removed_lines} == set(range(21, 80))
    assert sum(compared) <= 2 * len(group)


@pytest.mark.parametrize("store", [common.saved, common.written])
def test_stored_steps_leave_no_shuffle_files(spark, store):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {path for folder in folders for path in Path(str(folder)).rglob("shuffle_*.data")}
    before = files()
    rows = spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count()
    assert store(rows).count() == 100
    # Counting the stored rows shuffles one number a task; the 100 groups take more.
    large = lambda: {path for path in files() - before if path.stat().st_size > 300}
    until = time.time() + 10
    while large() and time.time() < until:
        time.sleep(0.1)
    assert not large()
    assert spark.conf.get(common._FREE_SHUFFLES) == "false"


def test_boilerplate_lines_need_different_documents(spark, no_docs):
    body = lambda n: " ".join(f"d{n}x{k}" for k in range(60)).translate(str.maketrans("0123456789", "abcdefghij"))
    menu = "home about contact"
    copies = [(i, f"{body(0)}\n{body(1)}", "h") for i in range(40)]
    pages = [(100 + i, f"{menu}\n{body(i + 5)}", "h") for i in range(40)]
    rows = [*copies, *pages, (900, None, None), (901, "# a\n# a", "h")]
    out = {r.doc_id: r for r in quality_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), clean=True).collect()}
    assert all(out[i].kept and out[i].n_boilerplate_words == 0 for i in range(40))
    assert all(out[100 + i].kept and out[100 + i].text == body(i + 5) for i in range(40))
    assert not out[900].kept and (out[901].n_symbols, out[901].n_dup_lines, out[901].n_repeat_words) == (2, 1, 0)
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_pages_of_shared_lines_are_rejected(spark):
    # Made-up pages: ten lines of a template and three of their own.
    shared = [f"template line {chr(97 + k)} with some words for all pages" for k in range(10)]
    own = lambda n: [f"own {chr(97 + n % 26)}{chr(97 + n // 26)} {chr(97 + k)}" for k in range(3)]
    rows = [(n, "\n".join(shared + own(n)), "h") for n in range(200)]
    out = quality_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), clean=True).collect()
    assert {r.doc_id: r.text for r in out} == {n: "\n".join(own(n)) for n in range(200)}
    assert all(not r.kept and r.n_words - r.n_boilerplate_words == 9 for r in out)


def test_boilerplate_limit_does_not_grow_with_the_host(spark):
    # Made-up texts: a notice on 30 of 4,000 documents.
    rows = [(n, f"text {chr(97 + n % 26)} {chr(97 + n // 26 % 26)} {chr(97 + n // 676)}" + "\nall rights reserved" * (n < 30), "h")
            for n in range(4000)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert judged.where("n_boilerplate_words = 3").count() == 30 == judged.where("n_boilerplate_words > 0").count()


def test_leaks_are_found_with_and_without_edits(spark, docs):
    item = "which of these invented planets has the longest day and why does it turn so slowly"
    rows = [(1, f"before {item} after"), (2, item.replace("longest", "longst").upper()), (3, item[:40]), (4, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "tiny")], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = texts.select("doc_id", F.inline(benchmark_leaks.leaks(F.col("text"), benchmark))).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 7, 0), (2, 7, 1)}
    assert benchmark_leaks.remove_leaking_documents(docs, benchmark.limit(0)).count() == len(_documents())


def test_url_rules_take_the_longest_match(spark):
    urls = ["http://a.net/x", "https://B.Example.NET/en/1?q", "http://example.com/de/", "http://notexample.com/de/",
            "http://x.org/fr/a#b", "http://x.org", None, "no scheme", "http://net/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(list(url_filter.RULES), "rule string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(rows, rules).collect()}
    assert got == {0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: ("example.com/de/", "block"),
                   3: (None, "allow"), 4: ("org/fr/", "allow"), 5: (None, "allow"), 6: (None, "allow"),
                   7: (None, "allow"), 8: ("net/", "block")}
    assert {r.verdict for r in url_filter.judge_urls(rows, rules.limit(0)).collect()} == {"allow"}


def test_archives_read_back_what_was_written(spark, scratch):
    rows = [(3, "http://a/\n1", "<p>same\r\n\r\ntext é</p>"), (1, None, "<p>same\r\n\r\ntext é</p>"), (2, "u", None), (4, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(pages), f"{scratch}/archives", records_per_file=1)
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page_id].payload_bytes == len(payload)
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2)}
    assert got[1].html == rows[0][2]


def test_main_text_follows_the_host(spark):
    page = lambda n: (f"<html><nav><a>Menu</a></nav><div class='post-{n}'><h1>T&amp;{n}</h1><p>Some  long <b>text</b>"
                      f"<br>of page {n}<p>More text here</div><div class=comments><p>me too</div><footer>end</footer>")
    rows = [(i, f"http://h/{i}", page(i)) for i in range(3)] + [(9, None, None)]
    out = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in out} == {
        **{i: f"T&{i}\n\nSome long text of page {i}\n\nMore text here" for i in range(3)}, 9: ""}


def test_only_the_hidden_attribute_hides():
    page = "<div {}><p>Some text</p></div>"
    for shown in ('style="overflow:hidden"', 'aria-hidden="false"', "title='hidden places'", "data-hidden", "alt=a/hidden",
                  'title="x class=menu"'):
        assert html_text.extract(page.format(shown), None) == "Some text"
    for left_out in ("hidden", 'id="a" HIDDEN=""', "class=menu", "data-x='1' role = 'navigation'"):
        around = f"<article>Other words</article>{page.format(left_out)}"
        assert html_text.extract(around, None) == "Other words"


def test_wrappers_that_hold_the_article_stay():
    # Made-up pages in the manner of common blog software.
    body = "<h1>Title</h1><p>Some text of the article</p><p>and some more</p>"
    for page in (f'<article class="post category-social tag-cookies">{body}</article>',
                 f"<div class=layout-sidebar-left><article>{body}</article><div class=sidebar>Side</div></div>",
                 f"<form><nav><a>Menu</a></nav><article>{body}</article><input></form>",
                 f"<form id=page-widget><div>{body}</div></form><div class=footer>End</div>",
                 f"<article>{body.replace('<h1>', '<div class=entry-header><h1>').replace('</h1>', '</h1></div>')}</article>",
                 f"<article>{body}</article><div class=comments><article class=comment>{'a long reply ' * 40}</article></div>",
                 f"<div class=notice>{'all of our rules changed ' * 40}</div><article>{body}</article>"):
        assert html_text.extract(f"<body>{page}</body>", None) == "Title\n\nSome text of the article\n\nand some more"


def test_main_text_keeps_title_and_lead_outside_the_longest_part():
    long = "<p>" + "made up text " * 40 + "</p>"
    start = "<h1>Title</h1><p>lead</p>"
    for page in (f"<article>{start}<div class=content>{long}</div></article>",
                 f"<main>{start}<article>{long}</article></main>",
                 f"<main><div class=top>{start}</div><div class=w-1/2>{long}</div></main>",
                 f"<article>{start}<section class=s>{long}</section><section class=s>{long}</section></article>",
                 f"<div class=post>{start}<blockquote>{long}</blockquote></div>",
                 f"<div class=post>{start}<table><tr><td>{long}</table></div>"):
        text = html_text.extract(f"<body><div class=side><p>Elsewhere</p></div>{page}</body>", None)
        assert text.startswith("Title\n\nlead\n\nmade up text") and "Elsewhere" not in text


def test_forest_finds_held_out_secrets(spark, no_docs):
    draw = random.Random(5)
    # Made-up credentials and card numbers.
    code = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"see the note password={code(18)} for more" if i % 2 else
             f"see the note {draw.randrange(10**15, 10**16)} for more", "src") for i in range(200)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 200 and sum(r.is_secret == bool(r.doc_id % 2) for r in found) >= 190
    assert secret_scan.scan_secrets(no_docs).count() == 0


def test_every_value_in_a_word_is_a_candidate(spark):
    # Made-up credentials.
    key, code = "AKIA" + "ABCD1234" * 2, "0a1b2c3d" * 5
    texts = {
        f'{{"key":"{key}","region":"eu-west-1","password":"p!1"}}': {key, "p!1"},
        f"see http://h/x?token={code}&v=1 there": {code},
        "postgres://user:s3c@ret!@host/db": {"s3c@ret!"},
        f"https://{key}@host/": {key},
        'db_password = "a@b!c" and': {"a@b!c"},
        '"api_key": "x9", next': {"x9"},
        f'token = "{code}"': {code},
        f"id {code}.": {code},
        "no secret here": set(),
    }
    found = secret_scan.candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
                                   .withColumn("source", F.lit("s"))).collect()
    assert {i: {r.value for r in found if r.doc_id == i} for i in range(len(texts))} == dict(enumerate(texts.values()))


def test_repeated_rows_are_drawn_one_by_one(spark):
    # Made-up rows: fifty equal ones in a source of their own.
    docs = spark.createDataFrame([(1, "a b c d", "x")] * 50 + [(i, "e f", "y") for i in range(2, 80)],
                                 "doc_id long, text string, source string")
    drawn = {r.source: r for r in mixing.mix_sources(docs, mixing.cycle_weights(docs)).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("taken").alias("most")).collect()}
    assert all(r.taken == round(r.target) > 0 for r in drawn.values()) and drawn["x"].most <= 12


def test_columns_named_like_internal_ones_stay(spark):
    names = ["_host", "_path", "spans", "_cut", "_others", "a.b", "hits", "key"]
    extra = [F.lit(name).alias(name) for name in names]
    pages = spark.createDataFrame([(1, "http://h/1", "<p>Some text</p>")], "page_id long, url string, html string")
    docs = spark.createDataFrame([(1, "p q " * 20), (2, "p q " * 20)], "doc_id long, text string")
    for out in (html_text.extract_text(pages.select("*", *extra)).collect(),
                repeated_passages.remove_repeats(docs.select("*", *extra)).collect()):
        assert all(row[name] == name for row in out for name in names)
