"""Finding stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a period: every word is the same as the one so
many words before it.  It counts if it holds its period at least four times (and
has six words at least), so each of its words occurs four times within it.  That
rules out most of a text without looking at any period: words that are rarer
split the text, words that are too rare within a part split the part, and so on
until nothing changes.

Within what is left, every possible period is tried at places one period apart:
a run has two such blocks in a row that equal the next one.  Blocks are compared
by hashes of whole stretches, which then also tell how far the run reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmart.llm.words import mix

TIMES, LEAST_WORDS = 4, 6
_BASE = 0x9E3779B97F4A7C15
_BLOCKS_AT_ONCE = 1 << 20
# The scan is exact on any part, so a text made to split very slowly may go there early.
_MOST_SPLITS = 100

FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _parts(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the parts in which every word occurs often enough for a run."""
    at = np.flatnonzero(np.bincount(codes)[codes] >= TIMES)
    for _ in range(_MOST_SPLITS):
        if len(at) < LEAST_WORDS:
            return
        part = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        _, word, times = np.unique(part * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        often = times[word] >= TIMES
        if often.all():
            break
        at = at[often]
    if len(at):
        edges = np.flatnonzero(np.diff(at) > 1) + 1
        for part in np.split(at, edges):
            if len(part) >= LEAST_WORDS:
                yield int(part[0]), int(part[-1]) + 1


def _stretches(codes: np.ndarray, period: int) -> list[tuple[int, int]]:
    """(start, end) of all stretches with this period, compared word by word."""
    same = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
    edges = np.flatnonzero(np.diff(same))
    return [(int(s), int(e) + period) for s, e in zip(edges[::2], edges[1::2])]


class _Scan:
    """All runs of one part, given as numbers that stand for its words."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        powers = np.full(len(codes) + 1, _BASE, np.uint64)
        powers[0] = 1
        self._powers = np.multiply.accumulate(powers)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * self._powers[:-1], out=self._sums[1:])

    def _same(self, start: np.ndarray, size: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether so many words from ``start`` on equal those one period later."""
        sums = self._sums
        here, later = sums[start + size] - sums[start], sums[start + period + size] - sums[start + period]
        return here * self._powers[period] == later

    def _seeds(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(place, period) where two blocks equal the ones after them, once for each row of such blocks."""
        periods = np.arange(1, len(self._codes) // TIMES + 1)
        blocks = len(self._codes) // periods - 1
        for group in np.split(periods, np.flatnonzero(np.diff(np.cumsum(blocks) // _BLOCKS_AT_ONCE)) + 1):
            counts = blocks[group - 1]
            firsts = np.cumsum(counts) - counts
            period = np.repeat(group, counts)
            number = np.arange(len(period)) - np.repeat(firsts, counts)
            same = self._same(number * period, period, period)
            after, before = np.append(same[1:], False), np.insert(same[:-1], 0, False)
            after[firsts[1:] - 1] = before[firsts] = False
            found = same & after & ~before
            yield number[found] * period[found], period[found]

    def _reach(self, place: np.ndarray, period: np.ndarray, forwards: bool) -> np.ndarray:
        """How many words from ``place`` on, or before it, equal those one period later."""
        low = np.zeros(len(place), np.int64)
        high = len(self._codes) - period - place if forwards else place.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._same(place if forwards else place - middle, middle, period)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, end, period), the smallest period of each stretch."""
        found: dict[tuple[int, int], int] = {}
        for place, period in self._seeds():
            starts = place - self._reach(place, period, False)
            ends = place + self._reach(place, period, True) + period
            long = ends - starts >= np.maximum(LEAST_WORDS, TIMES * period)
            for start, end, p in zip(starts[long].tolist(), ends[long].tolist(), period[long].tolist()):
                found.setdefault((start, end), p)
        codes = self._codes
        wrong = {p for (s, e), p in found.items() if not np.array_equal(codes[s : e - p], codes[s + p : e])}
        if wrong:
            # Hashes of different stretches were equal: go by the words themselves.
            found = {}
            for period in range(1, len(codes) // TIMES + 1):
                for start, end in _stretches(codes, period):
                    if end - start >= max(LEAST_WORDS, TIMES * period):
                        found.setdefault((start, end), period)
        return [(start, end, period) for (start, end), period in found.items()]


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    if len(words) - len(numbers) < TIMES - 1:
        return []
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    found = [
        (first + start, end - start, period)
        for first, last in _parts(codes)
        for start, end, period in _Scan(codes[first:last]).runs()
    ]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that repeat a run's first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def collapse_runs(text: Column) -> Column:
    """A struct of n_words, runs (start, length, period) and collapsed for every ``text``.

    Words are what stands between ASCII white space, and are compared as they
    are.  ``collapsed`` has the words left, with one space between them, where
    each run keeps only its first period.  A NULL or empty text has no words.
    """

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = (text.as_py() or b"").split()
            runs = find_runs(words)
            rows.append({
                "n_words": len(words),
                "runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
                "collapsed": b" ".join(collapse(words, runs)),
            })
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])
        return pa.array(rows, kind)

    return found(text.cast("binary"))
