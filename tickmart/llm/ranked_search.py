"""Ranked search over bit-sliced signatures.

Every document has a signature: a row of bits in which each of its terms sets a
few.  The signatures of a block of documents are stored by bit position, as
slices: one slice holds that bit of every document.  Where the slices of a term
are all set, the document may have the term; where one isn't, it surely has not.
Terms that occur several times set further bits, so their number has a limit too.

For a query, adding up the weights of the terms that may be there gives at least
the score of each document.  The documents with the highest limits are scored
from their texts; the k-th best of these scores is a bar, and only documents
whose limit reaches it can be among the k best.  All of those are scored from
their texts, whatever their number, so the result is exact.

Scores are those of BM25 in whole numbers: a term's weight falls with the number
of documents that have it, and further occurrences count less and less, the more
so in short documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.llm.words import mix, words_by_text
from tickmart.sinks.stage import StagedTables

# Terms are runs of ASCII letters, digits and all other characters beyond ASCII; A-Z count as a-z.
_FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

_TIMES = (1, 2, 4, 8)  # numbers of occurrences that set bits of their own
_BITS = 4  # that a term sets for each of them
_DOCS_IN_BLOCK, _ENTRIES_IN_BLOCK = 1024, 1 << 19
_QUERIES_AT_ONCE = 256
_MOST_BROADCAST = 1_000_000  # candidate documents, at some 100 bytes each

INDEX = "doc_ids array<long>, lengths array<long>, width int, slices binary"


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def _entries(hashes: np.ndarray, times: int) -> np.ndarray:
    """What stands in a signature for terms that occur so often."""
    return mix(hashes + np.uint64(times))


def _places(entries: np.ndarray, width: int) -> np.ndarray:
    """The bits, one column for each, that entries set among ``width``, a power of two."""
    halves = [entries, mix(entries + np.uint64(1))]
    found = [half >> np.uint64(32 * i) & np.uint64(width - 1) for half in halves for i in range(2)]
    return np.stack(found[:_BITS], 1).astype(np.int64)


def _block(docs: list[tuple[int, int, np.ndarray]], width: int) -> tuple:
    bits = np.zeros((width, len(docs)), np.uint8)
    for i, (_, _, entries) in enumerate(docs):
        bits[_places(entries, width).reshape(-1), i] = 1
    return [d[0] for d in docs], [d[1] for d in docs], width, np.packbits(bits, axis=1).tobytes()


def build_index(docs: DataFrame) -> DataFrame:
    """Blocks of documents with their lengths in terms and their sliced signatures.

    Documents of ``docs`` (doc_id, text) without terms or an id are left out.
    Each block holds documents of about the same size, with 8 to 16 bits for
    each entry.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary())
        waiting: dict[int, list] = defaultdict(list)

        def flush(width: int) -> pa.RecordBatch:
            row = _block(waiting.pop(width), width)
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], names=["doc_ids", "lengths", "width", "slices"])

        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            texts = [(text.as_py() or b"").translate(_FOLD) for text in batch.column("text")]
            for doc_id, words in zip(ids, words_by_text(texts)):
                if not len(words):
                    continue
                hashes, times = np.unique(words, return_counts=True)
                entries = np.concatenate([_entries(hashes[times >= t], t) for t in _TIMES])
                width = 64 << max(0, math.ceil(math.log2(len(entries) / 8)))
                waiting[width].append((doc_id, len(words), entries))
                if len(waiting[width]) >= min(_DOCS_IN_BLOCK, 8 * _ENTRIES_IN_BLOCK // width):
                    yield flush(width)
        for width in list(waiting):
            yield flush(width)

    return docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(index, INDEX)


def _term_counts(docs: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """How many documents have terms, how many terms they have, and how many have each wanted one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes | None] = Counter()
        with_terms = 0
        for batch in batches:
            for text in batch.column("text"):
                own = terms(text.as_py())
                with_terms += bool(own)
                found[None] += len(own)
                found.update(wanted.intersection(own))
        columns = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
        columns.append(pa.array([0 if term else with_terms for term in found], pa.int64()))
        yield pa.record_batch(columns, names=["term", "n", "docs"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    rows = texts.mapInArrow(count, "term binary, n long, docs long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    total, size, having = 0, 0, {}
    for row in rows.collect():  # one row for each wanted term, and one for all documents
        if row.term is None:
            total, size = row.docs, row.n
        else:
            having[bytes(row.term)] = row.n
    return total, size, having


@dataclass
class Scorer:
    """Weights of the terms of some queries, and the score of a document."""

    docs: int
    size: int
    queries: dict[int, Counter]
    weights: dict[bytes, int]

    @classmethod
    def of(cls, docs: DataFrame, queries: dict[int, Counter]) -> Scorer:
        total, size, having = _term_counts(docs, set().union(*queries.values()))
        weights = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in having.items()}
        return cls(total, size, queries, weights)

    def damping(self, length):
        """What a document's length adds below the line; arrays of lengths work too."""
        return 8 * (25 + 75 * length * self.docs // self.size)

    def score(self, query: int, times: Counter, length: int) -> int:
        damping = self.damping(length)
        return sum(
            repeats * self.weights[term] * (1_000_000_000 * times[term] // (1000 * times[term] + damping))
            for term, repeats in self.queries[query].items()
            if times[term]
        )


class _Limits:
    """The highest scores that documents can have, by their signatures."""

    def __init__(self, scorer: Scorer):
        self.scorer = scorer
        self.queries = list(scorer.queries)
        known = sorted(scorer.weights)
        place = {term: i for i, term in enumerate(known)}
        self._hashes = np.array([h[0] for h in words_by_text(known)], np.uint64)
        self._weights = np.zeros((len(self.queries), len(known)))
        for row, query in enumerate(self.queries):
            for term, repeats in scorer.queries[query].items():
                if term in place:
                    self._weights[row, place[term]] = repeats * scorer.weights[term]
        if self._weights.sum(1).max(initial=0) < 1 << 24:
            self._weights = self._weights.astype(np.float32)  # whole numbers up to there are exact

    def of(self, lengths: np.ndarray, width: int, slices: bytes) -> np.ndarray:
        """A row for each query, a column for each document."""
        rows = np.frombuffer(slices, np.uint8).reshape(width, -1)
        damping = self.scorer.damping(lengths)
        limits = np.zeros((len(self.queries), len(lengths)))
        reached = np.zeros(len(lengths), np.int64)
        terms_left, having = np.arange(len(self._hashes)), None
        for times, more in zip(_TIMES, (*_TIMES[1:], None)):
            places = _places(_entries(self._hashes[terms_left], times), width)
            found = np.bitwise_and.reduce(rows[places], axis=1)
            having = found if having is None else having & found
            some = having.any(1)
            terms_left, having = terms_left[some], having[some]
            if not len(terms_left):
                break
            may_have = np.unpackbits(having, axis=1, count=len(lengths)).astype(self._weights.dtype)
            most = lengths if more is None else np.minimum(lengths, more - 1)
            value = 1_000_000_000 * most // (1000 * most + damping)
            limits += (self._weights[:, terms_left] @ may_have) * (value - reached)
            reached = value
        return limits


def _scan(index: DataFrame, limits: _Limits, k: int, bars: dict[int, int] | None) -> DataFrame:
    """(query, doc_id, most): documents whose limit reaches the query's bar.

    Without bars, the ``k`` documents with the highest limits that each task has seen.
    """
    kinds = (pa.int64(), pa.int64(), pa.float64())

    def rows(*columns) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["query", "doc_id", "most"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = np.array(limits.queries)
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, lengths = (np.array(batch.column(c)[i].as_py()) for c in ("doc_ids", "lengths"))
                most = limits.of(lengths, batch.column("width")[i].as_py(), batch.column("slices")[i].as_py())
                if bars is not None:
                    query, doc = np.nonzero(most >= np.array([bars[q] for q in limits.queries])[:, None])
                    yield rows(queries[query], ids[doc], most[query, doc])
                    continue
                for at, own in enumerate(most):
                    limit, doc = np.append(best[at][0], own), np.append(best[at][1], ids)
                    top = np.argsort(-limit)[:k]
                    best[at] = limit[top], doc[top]
        if bars is None:
            sizes = [len(b[0]) for b in best]
            yield rows(np.repeat(queries, sizes), np.concatenate([b[1] for b in best]), np.concatenate([b[0] for b in best]))

    return index.mapInArrow(scan, "query long, doc_id long, most double").where("most > 0")


def _scores(docs: DataFrame, candidates: DataFrame, scorer: Scorer) -> DataFrame:
    """(query, doc_id, score) of the candidates, from the texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, queries in zip(*(batch.column(c) for c in ("doc_id", "text", "queries"))):
                own = terms(text.as_py())
                times = Counter(own)
                found += [(q, doc_id.as_py(), scorer.score(q, times, len(own))) for q in queries.as_py()]
            columns = zip(*found) if found else ([], [], [])
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    by_doc = candidates.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
    if candidates.select("doc_id").distinct().count() <= _MOST_BROADCAST:
        by_doc = F.broadcast(by_doc)  # so no text is shuffled
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.join(by_doc, "doc_id").mapInArrow(score, "query long, doc_id long, score long").where("score > 0")


def _best(rows: DataFrame, k: int, *order) -> DataFrame:
    ranked = Window.partitionBy("query").orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def search(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that match each of ``queries`` (item_id, text) best.

    Returns item_id, rank (from 1), doc_id and score, best first, equal scores by
    ``doc_id``; only scores above 0 count.  Different texts of one item are one
    query, repeated rows count once, and items without an id or terms find
    nothing.  Documents without an id count for the weights but aren't found;
    rows that repeat a ``doc_id`` are documents of their own.
    """
    staged = StagedTables(spark, "ranked-search")
    index = staged.put(build_index(docs), "index")
    items = staged.put(queries.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct(), "items")
    last, found = None, None
    while True:
        # Queries are taken in blocks, so what a task holds doesn't grow with their number.
        ahead = items if last is None else items.where(F.col("item_id") > last)
        ids = [r.item_id for r in ahead.select("item_id").distinct().orderBy("item_id").limit(_QUERIES_AT_ONCE).collect()]
        if not ids:
            break
        last = ids[-1]
        block: dict[int, Counter] = defaultdict(Counter)
        for row in items.where(F.col("item_id").between(ids[0], last)).collect():
            block[row.item_id].update(terms(bytes(row.text)))
        best = staged.put(_search_block(docs, index, dict(block), k, staged), "best")
        found = best if found is None else found.union(best)
    staged.drop("index", "items", "likely", "candidates")
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def _search_block(docs: DataFrame, index: DataFrame, queries: dict[int, Counter], k: int, staged: StagedTables) -> DataFrame:
    scorer = Scorer.of(docs, queries)
    limits = _Limits(scorer)
    likely = staged.put(_best(_scan(index, limits, 2 * k, None), 2 * k, F.desc("most"), "doc_id"), "likely")
    bars = dict.fromkeys(queries, 1)
    scored = _best(_scores(docs, likely, scorer), k, F.desc("score"), "doc_id")
    bars |= {row["query"]: row.score for row in scored.where(F.col("rank") == k).collect()}
    candidates = staged.put(_scan(index, limits, k, bars), "candidates")
    return _best(_scores(docs, candidates, scorer), k, F.desc("score"), "doc_id").select(
        F.col("query").alias("item_id"), "rank", "doc_id", "score"
    )
