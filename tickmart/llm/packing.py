"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces only where they exceed the sequence length.  The
pieces are then packed by their lengths alone: the table of how many pieces
have which length has at most as many rows as a sequence has tokens, so the
whole plan is made on it, whatever the number of documents.  For each length,
longest first, a hash index of the lengths still available finds one, two or
three that fill the rest of a sequence exactly, and as many sequences are
planned at once as the counts allow.  What is left goes, longest first, into
the fullest sequence that has room.

A plan names, for each length, which of its pieces (by a running number) go
where.  Numbering and placing the pieces are distributed joins.
"""

from __future__ import annotations

import bisect
import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.llm.worker_memory import keep
from tickmart.sinks.stage import StagedTables

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


# Runs of letters and of other characters, where both are plain ones.  A word is left whole
# from where it has an apostrophe (as in "don't"), a combining mark or a letter beyond Latin-1.
_LETTER, _OTHER = "A-Za-zÀ-ÖØ-öø-ÿ", r"\t\n\r!-&(-@\[-`{-~"
_RUNS = re.compile(f"[{_LETTER}]++(?![^{_OTHER} ])|[{_OTHER}]++(?![^{_LETTER} ])|[^ ]+")
_WORDS = re.compile("[^ ]+")


class _WordIds:
    """Ids of texts under a tokenizer that never joins characters across a space.

    If it doesn't join letters with punctuation or digits either, a word is looked
    up without those around it, as there are far fewer such words.
    """

    most_words = 800_000

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        splitter = self._tokenizer.pre_tokenizer
        apart = splitter and [span for _, span in splitter.pre_tokenize_str("a,b1c")] == [(i, i + 1) for i in range(5)]
        self._split = (_RUNS if apart else _WORDS).findall
        self._words: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [self._split(text or "") for text in texts]
        new = list({word for words in split for word in words if word not in self._words})
        for i in range(0, len(new), 5_000):
            part = new[i : i + 5_000]
            found = self._tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self._words |= {w: struct.pack(f"<{len(e)}I", *e.ids) for w, e in zip(part, found)}
        encoded = [b"".join(map(self._words.__getitem__, words)) for words in split]
        if len(self._words) > self.most_words:
            # The frequent words have been seen by now, so later ones aren't kept.
            for word in new:
                del self._words[word]
        return encoded


def _word_ids(tokenizer_json: str) -> _WordIds:
    return keep(("words", hash(tokenizer_json)), lambda: _WordIds(tokenizer_json))


def token_pieces(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, limit: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut each into pieces of at most ``limit`` tokens.

    ``end_id`` closes every document, so an empty or NULL text is one piece of
    one token.  Each piece carries the CRC-32 of its ids as little-endian
    unsigned 32-bit integers, to check the written sequences against.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_ids(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                out = []
                encoded = tokenizer.encode(rows.column("text").to_pylist())
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoded):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * limit)):
                        part = ids[start : start + 4 * limit]
                        out.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ("doc_id", "piece", "start", "length", "ids_crc32")
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def _exact_fills(counts: dict[int, int], limit: int) -> Iterator[tuple[list[int], int]]:
    """Take full sequences out of ``counts``: (lengths in the sequence, how many such)."""

    def available(*lengths: int) -> int:
        return min(counts.get(n, 0) // times for n, times in Counter(lengths).items())

    def fill(longest: int) -> list[int] | None:
        gap = limit - longest
        if not gap:
            return [longest]
        if available(longest, gap):
            return [longest, gap]
        present = sorted((n for n, count in counts.items() if count and n < gap), reverse=True)
        for first in present:
            if 2 * first < gap:
                break
            if available(longest, first, gap - first):
                return [longest, first, gap - first]
        for first in present:
            if 3 * first < gap:
                break
            rest = gap - first
            for second in present[bisect.bisect_left(present, -min(first, rest - 1), key=lambda n: -n) :]:
                if 2 * second < rest:
                    break
                if available(longest, first, second, rest - second):
                    return [longest, first, second, rest - second]
        return None

    for longest in sorted(counts, reverse=True):
        while counts[longest] and (lengths := fill(longest)):
            times = available(*lengths)
            for length in lengths:
                counts[length] -= times
            yield lengths, times


def _best_fit(counts: dict[int, int], limit: int) -> Iterator[tuple[list[int], int]]:
    """Pack what is left, longest first, each into the fullest sequence with room."""
    open_by_gap: dict[int, list[tuple[list[int], int]]] = {}
    gaps: list[int] = []

    def put(lengths: list[int], times: int) -> None:
        gap = limit - sum(lengths)
        if gap not in open_by_gap:
            bisect.insort(gaps, gap)
            open_by_gap[gap] = []
        open_by_gap[gap].append((lengths, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                copies = min(limit // length, left)
                put([length] * copies, left // copies)
                left -= left // copies * copies
                continue
            gap = gaps[at]
            lengths, times = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                del open_by_gap[gap], gaps[at]
            copies = min(gap // length, left)
            used = min(times, left // copies)
            if times > used:
                put(lengths, times - used)
            put(lengths + [length] * copies, used)
            left -= used * copies
    for groups in open_by_gap.values():
        yield from groups


def plan_sequences(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Rows of (length, first piece number, end of numbers, copies per sequence,
    first sequence number, offset): the pieces numbered in that range fill
    consecutive sequences, so many copies in each, from that offset on.
    """
    left = {length: count for length, count in counts.items() if count}
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for fills in (_exact_fills(left, limit), _best_fit(left, limit)):
        for lengths, times in fills:
            offset = 0
            for length, copies in Counter(lengths).items():
                first = taken[length]
                taken[length] += times * copies
                rows.append((length, first, taken[length], copies, sequence, offset))
                offset += length * copies
            sequence += times
    return rows


def pack(spark: SparkSession, pieces: DataFrame, limit: int = 2048, blocks: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to ``limit``.

    ``pieces`` must be stored, so that every reading of it gives the same rows.
    Pieces are numbered within (length, block), a block being a hash part of
    the documents, so a length that many pieces share is spread over tasks.
    """
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    sizes = blocked.groupBy("length", "_block").agg(F.count("*").alias("_size"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "length", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    numbered = (
        blocked.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, ["length", "_block"])
        .withColumn("_number", F.col("_start") + F.col("_row"))
    )
    # At most a few rows for each of the possible lengths; as Arrow data they need no Python workers.
    columns = ("_length", "_first", "_end", "_copies", "_sequence", "_offset")
    rows = [dict(zip(columns, row)) for row in plan_sequences(counts, limit)]
    plan = spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema([(c, pa.int64()) for c in columns])))
    nth = F.col("_number") - F.col("_first")
    return (
        numbered.join(
            F.broadcast(plan),
            (F.col("length") == F.col("_length"))
            & (F.col("_number") >= F.col("_first"))
            & (F.col("_number") < F.col("_end")),
        )
        .withColumn("sequence_id", (F.col("_sequence") + F.floor(nth / F.col("_copies"))).cast("long"))
        .withColumn("offset", (F.col("_offset") + nth % F.col("_copies") * F.col("length")).cast("long"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, limit: int = 2048
) -> DataFrame:
    """Tokenise, cut and pack ``docs`` (doc_id, text): one row per piece with its place."""
    staged = StagedTables(spark, "packing")
    return pack(spark, staged.put(token_pieces(spark, docs, tokenizer_path, limit), "pieces"), limit)
