"""Deleting passages of whole lines that repeat an earlier passage.

Every text is a row of line hashes.  From each line a window reaches forwards,
and another one backwards, just as far as it takes to hold a passage worth
deleting.  The smallest line hash of each window is its fingerprint, and
neighbouring windows mostly share theirs.  Equal windows have equal
fingerprints, so wherever one comes up only once, no window around it repeats.

The positions of all other fingerprints are compared further: the windows that
reach from there to both sides are hashed as wholes, and those that came up
before are deleted.  Overlapping windows add up to the longest match.  As each
window is compared with all earlier ones and not only with those around the
first occurrence of its fingerprint, a line that is frequent hides no match.

Texts come in the order of their ``doc_id``.  The first occurrence of a line is
never deleted, so every line of the corpus survives somewhere.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickmart.llm.worker_memory import release
from tickmart.sinks.stage import StagedTables

_WINDOW = pa.struct([("hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_MINIMUM = pa.struct([("fingerprint", pa.int64()), ("windows", pa.list_(_WINDOW))])
_MINIMA = "array<struct<fingerprint:long,windows:array<struct<hash:long,start:int,end:int>>>>"
_HIGHEST = (1 << 63) - 1
# Windows are hashed as polynomials of their line hashes, modulo the largest prime of 64 bits.
_PRIME, _BASE = (1 << 64) - 59, 0x9E3779B97F4A7C15
# Bits that tell which texts may have deletions, 8 MB in all, and how many of them a row holds.
_BITS, _BITS_A_ROW = 1 << 26, 1 << 15


def _windows(hashes: list[int], lengths: list[int], least: int) -> list[tuple[int, int, int]]:
    """(hash, start, end) of the shortest windows of ``least`` characters from and up to each line."""
    count = len(hashes)
    sums, powers, sizes = [0], [1], [0]
    for value, length in zip(hashes, lengths):
        sums.append((sums[-1] * _BASE + value) % _PRIME)
        powers.append(powers[-1] * _BASE % _PRIME)
        sizes.append(sizes[-1] + length)
    places, start, end = set(), 0, 0
    for line in range(count):
        while end < count and sizes[end] - sizes[line] < least:
            end += 1
        if sizes[end] - sizes[line] >= least:
            places.add((line, end))
        while sizes[line + 1] - sizes[start + 1] >= least:
            start += 1
        if sizes[line + 1] - sizes[start] >= least:
            places.add((start, line + 1))
    return [((sums[e] - sums[s] * powers[e - s]) % _PRIME - (1 << 63), s, e) for s, e in sorted(places)]


def _minima(hashes: list[int], lengths: list[int], least: int) -> list[dict]:
    """The window minima of a text, each with the windows that it is the smallest line hash of.

    Empty lines are the most frequent ones and no window has nothing else, so they come last.
    """
    order = [value if length else _HIGHEST for value, length in zip(hashes, lengths)]
    smallest: deque[int] = deque()  # lines that may be the minimum of a window to come
    windows_of: dict[int, list[dict]] = {}
    seen = 0
    # Windows that start later never end earlier.
    for value, start, end in _windows(hashes, lengths, least):
        for line in range(seen, end):
            while smallest and order[smallest[-1]] >= order[line]:
                smallest.pop()
            smallest.append(line)
        seen = end
        while smallest[0] < start:
            smallest.popleft()
        windows_of.setdefault(smallest[0], []).append({"hash": value, "start": start, "end": end})
    return [{"fingerprint": order[line], "windows": windows} for line, windows in windows_of.items()]


@F.arrow_udf(StringType())
def _without(texts: pa.Array, deleted: pa.Array) -> pa.Array:
    def rest(text: str | None, gone: list[dict] | None) -> str | None:
        if text is None or not gone:
            return text
        lines, left, at = text.split("\n"), [], 0
        for start, end in sorted((span["start"], span["end"]) for span in gone):
            left += lines[at:start]
            at = max(at, end)
        return "\n".join(left + lines[at:])

    return pa.array((rest(t.as_py(), d.as_py()) for t, d in zip(texts, deleted)), pa.string())


# Spark would shorten each text again for a condition on what is left, in a further Python worker.
_without = _without.asNondeterministic()


def _with_mark(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``marked`` to ``docs``: true wherever ``doc`` is in ``members``, and by chance for a few others.

    The bits are a table of fixed size, so it can go to every task at any scale.
    With over some ten million members more and more other rows are marked too.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(_BITS))
    row, bit = F.floor(slot / _BITS_A_ROW).alias("bits_row"), F.pmod(slot, F.lit(_BITS_A_ROW))
    bits = members.select(row, bit.alias("bit")).groupBy("bits_row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    return docs.withColumn("bits_row", row).join(F.broadcast(bits), "bits_row", "left").select(*docs.columns, marked.alias("marked"))


def delete_repeated_passages(
    spark: SparkSession, docs: DataFrame, least_characters: int = 120
) -> DataFrame:
    """``docs`` (doc_id, text, any others) with later copies of passages taken out of ``text``.

    A passage is a run of whole lines with at least ``least_characters`` in
    total; shorter repeated lines stay.  Every row stays, with an empty text if
    all of it repeats.  A NULL or empty text stays as it is.  Rows without a
    doc_id count as the last ones, and rows equal in doc_id and text as one.
    """
    staged = StagedTables(spark, "line-dedup")
    key: Column = F.struct(
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("digest")
    )
    each = lambda change: F.transform(F.split("text", "\n"), change)

    @F.arrow_udf(_MINIMA)
    def minima(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
        release()
        rows = zip(hashes.to_pylist(), lengths.to_pylist())
        return pa.array((_minima(*row, least_characters) for row in rows), pa.list_(_MINIMUM))

    hashes, lengths = each(lambda line: F.xxhash64(line)), each(lambda line: F.length(line))
    lined = docs.where(F.length("text") >= least_characters).select(
        key.alias("doc"), minima(hashes, lengths).alias("minima")
    )
    fingerprints = staged.put(lined, "minima").select("doc", F.inline("minima"))
    repeated = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1")
    around = fingerprints.join(repeated, "fingerprint", "left_semi").select("doc", F.inline("windows"))
    marks = staged.put(around, "windows")
    staged.drop("minima")
    place = F.struct("doc", "start")
    firsts = marks.groupBy("hash").agg(
        F.min(place).alias("first"), (F.min(place) < F.max(place)).alias("repeated")
    )
    deleted = (
        marks.join(firsts.where("repeated").select("hash", "first"), "hash")
        .where(place > F.col("first"))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "end")).alias("gone"))
    )
    deleted = staged.put(deleted, "deleted")
    # Only texts that may lose something travel to their deletions; the others stay where they are.
    keyed = _with_mark(docs.select(F.struct("*").alias("row"), key.alias("doc")), deleted)
    joined = keyed.where("marked").join(deleted, "doc", "left")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        _without(F.when(F.col("gone").isNotNull(), F.col("row.text")), F.col("gone"))
    )
    shortened = joined.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
    return shortened.unionAll(keyed.where("not marked").select("row.*"))
