"""64-bit hashes of words and word windows, computed with numpy over whole texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A text is hashed in pieces cut between words, so
memory stays small however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

_BREAK = re.compile(rb"[ \t-\r]")
_PIECE = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_IS_BREAK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_BASE = 0xD1342543DE82EF95
_UP = _powers(_BASE, 1 << 19)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 1 << 19)


def _hash_piece(piece: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte of each word."""
    data = np.frombuffer(piece, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_BREAK[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (
        _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data)))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    # The sum over a word, moved to the text's start: the same for the word anywhere.
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def _hash_long_text(text: bytes) -> np.ndarray:
    pieces, start = [], 0
    while start < len(text):
        cut = _BREAK.search(text, min(start + _PIECE, len(text)))
        end = cut.end() if cut else len(text)
        pieces.append(_hash_piece(text[start:end])[0])
        start = end
    return np.concatenate(pieces)


def hashed_texts(texts: Iterable[str | None], lower: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of many texts, a group of neighbouring texts at a time.

    Yields the words of a group and where each text starts among them, with
    the number of words at the end. ``lower`` puts A-Z in lower case.
    """
    held, size = [], 0

    def group() -> tuple[np.ndarray, np.ndarray]:
        if len(held) == 1:
            words = _hash_long_text(held[0]) if held[0] else np.empty(0, dtype=np.uint64)
            return words, np.array([0, len(words)])
        words, starts = _hash_piece(b"\n".join(held))
        firsts = np.cumsum([0, *(len(text) + 1 for text in held)])
        return words, np.searchsorted(starts, firsts)

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > _PIECE:
            yield group()
            held, size = [], 0
        held.append(data.lower() if lower else data)
        size += len(data) + 1
    if held:
        yield group()


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; empty if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for offset in range(size):
        total = total * _ODD + hashes[offset:offset + count]
    return mix(total)


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct window hashes, A-Z in lower case.

    A text of fewer words is one window; one without words has none.
    """
    for words, firsts in hashed_texts(texts, lower=True):
        windows = window_hashes(words, size)
        for start, end in zip(firsts[:-1], firsts[1:]):
            if end - start >= size:
                found = np.sort(windows[start:end - size + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield window_hashes(words[start:end], end - start) if end > start else words[:0]


def sequence_key(hashes: np.ndarray) -> tuple[int, int]:
    """Two signed 64-bit numbers that stand for a whole sequence (or a sorted set) of hashes."""
    if not len(hashes):
        return 0, 0
    places = mix(np.arange(1, len(hashes) + 1, dtype=np.uint64) * _ODD)
    first = mix(hashes + places).sum(dtype=np.uint64)
    second = mix(hashes * np.uint64(3) ^ places).sum(dtype=np.uint64)
    return int(first.astype(np.int64)), int(second.astype(np.int64))
