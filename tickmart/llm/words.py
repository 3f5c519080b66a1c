"""Hashing the words and word shingles of many texts at once.

Words are runs of characters other than ASCII white space, with A-Z taken as
a-z.  Each is a 64-bit hash of its UTF-8 bytes, computed with array operations
over whole blocks of texts, so no text is ever split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACES = b" \t\n\x0b\x0c\r"
_BLOCK_BYTES = 1 << 18
_IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(_SPACES, np.uint8))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every bit of the input reaches every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class StretchHashes:
    """64-bit hashes of any stretches of some bytes; equal stretches have equal ones, wherever they lie."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=self._sums[1:])
        self._shifts = _powers(_INVERSE, len(data))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and how many each text has."""
    joined = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    space = _IS_SPACE[joined]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    hashes = StretchHashes(joined).of(starts, ends)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return hashes, counts


def blocks(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about 256 kB together, each with the index of its first."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        text = text or b""
        if block and size + len(text) > _BLOCK_BYTES:
            yield first, block
            first, size, block = i, 0, []
        block.append(text)
        size += len(text)
    if block:
        yield first, block


def words_by_text(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for _, block in blocks(texts):
        hashes, counts = word_hashes(block)
        yield from np.split(hashes, np.cumsum(counts)[:-1])


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of ``size`` words in a row.

    Fewer words count as one shingle; no words have none.
    """
    if not len(words):
        return words
    size_used = min(size, len(words))
    count = len(words) - size_used + 1
    total = np.full(count, size_used, np.uint64)
    for i in range(size_used):
        total = mix(total * np.uint64(_BASE) + words[i : i + count])
    return np.unique(total)
