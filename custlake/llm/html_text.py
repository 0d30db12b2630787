"""Main text of web pages, found by agreement among the pages of a host.

Each page scores its containers (article, main, section, div, ...) by the
text they hold outside links. The best one may be only a part of the text, so
the article around it votes for its generalised path: tags and classes from
the root, with digits replaced, so that pages made from one template vote for
the same path. Spark adds up the votes per
host, and every page is then read again at its host's winning path. A page
without that path uses its own best container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import common
from custlake.llm.url_filter import url_host

# Markup that is not text, then tags with quoted attributes, then any other tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>", re.S)
# A whole attribute, so that words inside values or longer names are not taken for names.
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>][^\s>]*)))?")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening element of the same group ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements in which an open paragraph or list item is not ended from inside.
SCOPES = frozenset("article aside body blockquote div footer header main nav ol section table td th ul".split())
CONTAINERS = frozenset("article blockquote body div main section table td".split())
#: Containers that are a part of the text around them.
PARTS = frozenset(("section", "blockquote"))
#: Elements that never belong to the article.
LEFT_OUT = frozenset(
    "nav footer aside button select dialog menu svg object canvas audio video fieldset head".split())
LEFT_OUT_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert alertdialog menu".split())
#: Parts of class names and ids that mark reader comments.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
#: Parts of names that mark the top of a page or, inside an article, its title.
TITLE_NAMES = frozenset("header masthead".split())
#: Parts of names that mark menus, footers, sidebars, notices and adverts, or just a page that has some.
LEFT_OUT_NAMES = TITLE_NAMES | frozenset(
    "ad ads adv advert adverts advertisement advertising banner banners breadcrumb breadcrumbs "
    "consent cookie cookies disclaimer footer gdpr login menu modal nav "
    "navbar navigation newsletter notice notices pagination pager popup promo promoted promotion "
    "recommendations recommended related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
_QUALIFIED = frozenset("has no with without".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

Block = tuple[tuple[str, ...], str, int]


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(text)} if text else {}


#: Whether an element belongs to the article: it may, it does not, or only if it holds the article.
SHOWN, LEFT, WRAPPER = range(3)


def _standing(tag: str, attributes: dict[str, str], inside_article: bool) -> int:
    """``SHOWN``, ``LEFT`` or ``WRAPPER`` by the element's tag, role and names."""
    if tag in LEFT_OUT or tag == "header" and not inside_article or "hidden" in attributes:
        return LEFT
    if tag in ("html", "body", "main"):
        return SHOWN
    if attributes.get("role", "").lower() in LEFT_OUT_ROLES:
        return LEFT
    standing = WRAPPER if tag == "form" else SHOWN
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = {part.lower() for part in _NAME_PARTS.findall(name)}
        if _QUALIFIED & parts:
            continue
        if tag == "article":
            # Its categories and settings are often written into its class.
            if name.lower() in COMMENT_NAMES:
                return LEFT
        elif COMMENT_NAMES & parts:
            return LEFT
        elif (LEFT_OUT_NAMES - TITLE_NAMES if inside_article else LEFT_OUT_NAMES) & parts:
            standing = WRAPPER
    return standing


def _label(tag: str, attributes: dict[str, str]) -> str:
    classes = sorted(re.sub(r"\d+", "#", name) for name in set(attributes.get("class", "").split()))
    return ".".join([tag, *classes])


def blocks(page: str) -> Iterator[Block]:
    """Each text block outside left-out elements: its container paths, text and link characters.

    An element with the name of a menu, sidebar or notice, and a form, is left out
    unless it holds the article or, on a page without one, most of the text outside links.
    """
    kept: set[int] = set()
    found = list(_marked_blocks(page, kept))
    if not kept:
        own = [max(0, len(text) - links) for _, text, links, _ in found]
        held: dict[int, int] = {}
        for size, (*_, wrappers) in zip(own, found):
            for wrapper in wrappers:
                held[wrapper] = held.get(wrapper, 0) + size
        kept = {wrapper for wrapper, size in held.items() if 2 * size > sum(own)}
    return ((paths, text, links) for paths, text, links, wrappers in found if kept.issuperset(wrappers))


def _marked_blocks(page: str, holding: set[int]) -> Iterator[tuple]:
    """Each block that may be shown, with the wrappers around it.

    Fills ``holding`` with the wrappers that hold an article, and 0, which stands for the page.

    Paths run from the outermost container inwards. Broken markup is read as
    browsers do where it matters: open paragraphs, list items and cells end
    with the next one, and end tags without a start are ignored.
    """
    # Open elements: tag, generalised path, whether left out, wrappers around and including it.
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []
    parts: list[str] = []
    links = at = 0
    article_depth = 0

    def flush() -> Iterator[tuple]:
        nonlocal links
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield tuple(path for tag, path, *_ in stack if tag in CONTAINERS), text, links, stack[-1][3] if stack else ()
        links = 0

    def close(depth: int) -> None:
        nonlocal article_depth
        article_depth -= sum(tag in ("article", "main") for tag, *_ in stack[depth:])
        del stack[depth:]

    def add(text: str) -> None:
        nonlocal links
        if text and not (stack and stack[-1][2]):
            parts.append(html.unescape(text))
            if any(tag == "a" for tag, *_ in reversed(stack[-4:])):
                links += len(text)

    while match := _MARKUP.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        slash, tag, rest = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            yield from flush()
        elif tag == "br":
            add(" ")
        if slash:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        ended = SIBLINGS.get(tag, set()) | (set() if tag in INLINE else {"p"})
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in ended:
                close(i)
                break
            if stack[i][0] in SCOPES:
                break
        attributes = _attributes(rest)
        above = stack[-1] if stack else ("", "", False, ())
        standing = _standing(tag, attributes, article_depth > 0)
        is_article = tag in ("article", "main")
        if is_article and not above[2] and standing == SHOWN:
            holding.update((0, *above[3]))
        stack.append((tag, f"{above[1]}/{_label(tag, attributes)}" if tag in CONTAINERS else above[1],
                      above[2] or standing == LEFT, (*above[3], at) if standing == WRAPPER else above[3]))
        article_depth += is_article
    add(page[at:])
    yield from flush()


def _tags(paths: tuple[str, ...]) -> list[str]:
    return [path[len(outer) + 1:].split(".")[0] for outer, path in zip(("", *paths), paths)]


def _whole_text(path: str, found: list[Block]) -> str:
    """The path of the whole text that the container at ``path`` belongs to.

    This is the outermost article, or the main element if it has text of its
    own or no article. Without either, it is the outermost container that has
    text of its own. Text in sections and quotes belongs to what is around them.
    """
    around = next(paths[:paths.index(path) + 1] for paths, _, _ in found if path in paths)
    holders = {next((p for p, tag in zip(reversed(paths), reversed(_tags(paths))) if tag not in PARTS), "")
               for paths in {paths for paths, text, links in found if len(text) > 2 * links}}
    articles = [(p, tag) for p, tag in zip(around, _tags(around)) if tag in ("article", "main")]
    if articles:
        return next((p for p, tag in articles if tag == "article" or p in holders), articles[0][0])
    return next((p for p in around if p in holders), path)


def best_container(found: list[Block]) -> tuple[str, int]:
    """The path of the text around the container with the highest score, and the score.

    A block gives its characters outside links to its innermost container and
    half of them to the next one, so that a container of many sections wins
    over each section. Ties go to the outermost, then the first by name.
    """
    scores: dict[str, float] = {}
    for paths, text, links in found:
        own = max(0, len(text) - 2 * links)
        for weight, path in zip((1, 0.5), reversed(paths)):
            scores[path] = scores.get(path, 0) + weight * own
    if not scores:
        return "", 0
    path = min(scores, key=lambda p: (-scores[p], p.count("/"), p))
    return _whole_text(path, found), int(scores[path])


def extract(page: str | None, path: str | None) -> str:
    """The blocks inside ``path`` (else inside the page's best container), two line feeds between them."""
    found = list(blocks(page or ""))
    if not any(path in paths for paths, _, _ in found):
        path = best_container(found)[0]
    return "\n\n".join(text for paths, text, _ in found if path in paths or not path)


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        best = [best_container(list(blocks(page or ""))) for page in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "path": [b[0] for b in best], "votes": [b[1] for b in best]})


def winning_paths(pages: DataFrame) -> DataFrame:
    """``(_host, _path)``: each host's path with the most votes, ties by name."""
    cast = pages.select(url_host("url").alias("host"), "html") \
        .mapInPandas(_votes, "host string, path string, votes long").where("votes > 0")
    totals = cast.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return totals.groupBy("host").agg(
        F.min(F.struct(-F.col("votes"), "path"))["path"].alias("_path")).withColumnRenamed("host", "_host")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, each page's main text, and ``n_chars``, its length in code points.

    Character references are decoded, white space inside a block becomes one
    space, blocks are joined by two line feeds. A NULL page or one without
    text gives an empty text. A NULL URL has an empty host, and such pages
    vote together. Columns with these names are replaced; other columns stay.
    """
    return common.with_others_aside(pages, ("page_id", "url", "html"), ("text", "n_chars"), _with_text)


def _with_text(pages: DataFrame) -> DataFrame:
    hosted = pages.withColumn("_host", url_host("url"))
    placed = common.join_lookup(hosted, winning_paths(pages), ["_host"], ["page_id", "url"])

    @F.pandas_udf("string")
    def main_text(html_pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([extract(page, path) for page, path in zip(html_pages, paths)], dtype=object)

    return placed.withColumn("text", main_text("html", "_path")).withColumn(
        "n_chars", F.length("text").cast("long")).select(*pages.columns, "text", "n_chars")


def extract_pages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(common.pages(spark, tables_dir)).select("page_id", "url", "text", "n_chars")
