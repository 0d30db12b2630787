"""Find benchmark items that documents quote, with small changes or without.

A document that quotes an item of ``m`` characters with at most ``k`` edits
shares at least ``m - 7 - 8k`` of its eight-character grams, all near one
diagonal (text position minus item position). Shared grams are counted in
overlapping diagonal bands; bands that reach the bound are aligned with the
item, and an alignment within ``k`` edits is a leak.

Items go to the documents in blocks of bounded size, so no document moves. A
benchmark beyond ``MAX_BENCHMARK_CHARS`` is refused; search it in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm import common
from custlake.sources.inputs import read_input

GRAM = 8
#: Edits allowed for each character of an item.
EDIT_RATE = 0.08
#: Characters of benchmark items sent to the executors at a time.
BLOCK_CHARS = 2_000_000
#: All blocks pass through the driver, so a benchmark may have so many characters.
MAX_BENCHMARK_CHARS = 50_000_000
#: Long texts are searched in pieces that overlap by more than the longest item.
PIECE = 1 << 16
LEAKS = "array<struct<item_id:long,start:int,edits:int>>"
#: Bits of the filter for each gram of a block's items.
_FILTER_BITS_EACH = 32


def plain_characters(text: str | None) -> np.ndarray:
    """Code points of the text in lower case with single spaces."""
    plain = " ".join((text or "").lower().split())
    return np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _grams(characters: np.ndarray) -> np.ndarray:
    """A hash for each run of ``GRAM`` characters, put together from runs of half the length."""
    total, length, factor = characters.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while length < GRAM:
        if len(total) <= length:
            return np.empty(0, dtype=np.uint64)
        longer = total[:-length] * np.uint64(factor)
        longer += total[length:]
        total, length, factor = longer, 2 * length, factor * factor % (1 << 64)
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total


class ItemIndex:
    """The grams of a block of items, sorted by hash."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        found = [(item_id, characters) for item_id, characters in zip(item_ids, map(plain_characters, texts))
                 if len(characters) >= GRAM]
        self.ids = [item_id for item_id, _ in found]
        self.items = [characters for _, characters in found]
        lengths = np.array([len(c) for c in self.items], dtype=np.int64)
        # Never so many edits that the bound falls below one shared gram.
        self.edits = np.minimum((lengths * EDIT_RATE).astype(np.int64), (lengths - GRAM) // GRAM)
        self.bound = lengths - GRAM + 1 - GRAM * self.edits
        hashes = np.concatenate([np.empty(0, np.uint64), *map(_grams, self.items)])
        order = np.argsort(hashes, kind="stable")
        counts = lengths - GRAM + 1
        self.owner = np.repeat(np.arange(len(counts)), counts)[order]
        self.place = (np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts))[order]
        self.hashes, self.first = np.unique(hashes[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(hashes)))
        bits = max(10, (_FILTER_BITS_EACH * len(hashes)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.present = np.zeros(1 << bits, dtype=bool)
        self.present[hashes >> self.shift] = True
        self.longest = int(lengths.max(initial=0) + self.edits.max(initial=0))

    def search(self, text: str | None) -> list[dict]:
        """The leaks in one text, the best place for each item."""
        characters = plain_characters(text)
        best: dict[int, tuple[int, int]] = {}
        step = max(PIECE, 4 * self.longest)
        for start in range(0, max(1, len(characters) - self.longest), step):
            for item, place, edits in self._search_piece(characters[start:start + step + self.longest]):
                best[item] = min(best.get(item, (edits, start + place)), (edits, start + place))
        return [{"item_id": self.ids[item], "start": place, "edits": edits}
                for item, (edits, place) in sorted(best.items())]

    def _search_piece(self, characters: np.ndarray) -> Iterator[tuple[int, int, int]]:
        grams = _grams(characters)
        at = np.flatnonzero(self.present[grams >> self.shift])
        if not len(at) or not len(self.hashes):
            return
        entry = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        same = self.hashes[entry] == grams[at]
        at, entry = at[same], entry[same]
        counts = self.count[entry]
        rank = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        row = np.repeat(self.first[entry], counts) + rank
        item, place = self.owner[row], self.place[row]
        diagonal = np.repeat(at, counts) - place + self.longest
        width = 2 * (self.edits[item] + 1)
        for shift in (0, 1):
            band = (diagonal + shift * width // 2) // width
            # Each gram of an item counts once in a band.
            bands = len(characters) + 2 * self.longest
            key = np.unique((item * bands + band) * self.longest + place)
            regions, shared = np.unique(key // self.longest, return_counts=True)
            for region in regions[shared >= self.bound[regions // bands]]:
                which, number = divmod(int(region), bands)
                low = number * int(2 * (self.edits[which] + 1)) - shift * int(self.edits[which] + 1) - self.longest
                found = align(self.items[which], characters, low, int(self.edits[which]))
                if found:
                    yield which, *found


def align(item: np.ndarray, text: np.ndarray, low: int, most: int) -> tuple[int, int] | None:
    """Start and edits of the item's best alignment near a band, or None beyond ``most`` edits.

    ``low`` is the band's first diagonal. Only diagonals from ``most`` below the
    band to ``most`` above it are computed, one row for each item character. An
    unchanged quote needs no alignment.
    """
    for start in range(max(0, low), max(0, low + 2 * most + 2)):
        if np.array_equal(text[start:start + len(item)], item):
            return start, 0
    offsets = np.arange(low - most, low + 3 * most + 3)
    padded = np.concatenate([text, np.zeros(1, dtype=text.dtype)])
    far = len(item) + 1
    edits = np.where((offsets >= 0) & (offsets <= len(text)), 0, far)
    starts = offsets.copy()
    steps = np.arange(len(offsets))
    for i, character in enumerate(item):
        place = i + offsets
        inside = (place >= 0) & (place < len(text))
        kept = edits + np.where(inside, padded[np.where(inside, place, -1)] != character, far)
        skipped = np.append(edits[1:], far) + 1
        take = skipped < kept
        best = np.where(take, skipped, kept)
        starts = np.where(take, np.append(starts[1:], 0), starts)
        # Extra text characters: the cheapest cell to the left, one edit a step.
        reach = np.minimum.accumulate(best - steps) + steps
        source = np.maximum.accumulate(np.where(best - steps == reach - steps, steps, 0))
        edits, starts = reach, starts[source]
    end = int(edits.argmin())
    return (max(0, int(starts[end])), int(edits[end])) if edits[end] <= most else None


def leaks(text: Column, benchmark: DataFrame) -> Column:
    """A text's leaks of ``benchmark(item_id, text)`` as an array of item, start and edits.

    ``start`` counts characters of the text with single spaces. Items of fewer
    than eight characters and NULL items are never found; NULL texts have no
    leaks.
    """
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {total} characters; search at most {MAX_BENCHMARK_CHARS} at a time")
    blocks = 1 + total // BLOCK_CHARS
    found = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        found.append(_search(ItemIndex([row["item_id"] for row in block], [row["text"] for row in block]))(text))
    return F.concat(*found)


def _search(index: ItemIndex):
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([index.search(text) for text in texts], dtype=object)
    # Spark would search a text again for each use of the result.
    return search.asNondeterministic()


def remove_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that quote no benchmark item, with their columns as they are."""
    return docs.where(F.size(leaks(F.col("text"), benchmark)) == 0)


def leaks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each benchmark item that a document quotes."""
    docs = common.documents(spark, tables_dir)
    found = docs.select("doc_id", leaks(F.col("text"), read_input(spark, tables_dir, "benchmark")).alias("leaks"))
    return found.select("doc_id", F.inline("leaks"))
