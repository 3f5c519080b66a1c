"""Document fingerprints from terms of middling rarity.

Terms that are in many documents say little about one, and extremely rare ones
are often typing errors.  A fingerprint hashes the distinct terms, in sorted
order, whose inverse document frequency lies within a band.  One hash of them
all would change with the first edit, so the lexicon is cut down at random in
many ways, each keeping about one of the document's terms, and each cut is
hashed on its own: the share of equal hashes tells how alike two texts are.

Document frequencies are counted over all documents in a fixed number of hashed
slots, so the lexicon that goes to every task is a bit map of that size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.words import mix, words_by_text

_SLOT_BITS = 18
_CUTS = 24
_EMPTY = "-" * 6
_SEEDS = mix(np.arange(1, _CUTS + 1, dtype=np.uint64))


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def lexicon(docs: DataFrame, least_idf: float = 4.0, most_idf: float = 12.0) -> np.ndarray:
    """Which term slots have an inverse document frequency within the band.

    ``docs`` has a ``text``; the frequency is ln(documents / documents with the term).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            for words in words_by_text(batch.column("text").to_pylist()):
                found[np.unique(_slots(words))] += 1
        slots = np.flatnonzero(found)
        yield pa.record_batch([pa.array(slots), pa.array(found[slots])], names=["slot", "n"])

    n_docs = docs.count()
    frequencies = (
        docs.select(F.col("text").cast("binary").alias("text"))
        .mapInArrow(count, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n").between(n_docs * math.exp(-most_idf), n_docs * math.exp(-least_idf)))
    )
    # Eight bit maps of four kilobytes each, whatever the corpus.
    maps = (
        frequencies.groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))
        .collect()
    )
    kept = np.zeros((1 << _SLOT_BITS) + 1, bool)
    for row in maps:
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        # Buckets count from one; the first also holds slot 0.
        slots = np.flatnonzero(bits) + (row.bucket - 1) * len(bits) + 1
        kept[np.where(slots > 1 << _SLOT_BITS, 0, slots)] = True
    return kept[: 1 << _SLOT_BITS]


def fingerprint(words: np.ndarray, kept: np.ndarray) -> str:
    """The fingerprint of a text's word hashes under a lexicon.

    A text without terms in the band is fingerprinted by all its terms; one
    without any terms has the fingerprint ``0``.  The cuts keep each term with
    a chance of 1/2, 1/4, ...: of these scales, the two are used that leave
    about one term, so texts of similar length have one in common.
    """
    terms = np.unique(words)
    band = terms[kept[_slots(terms)]]
    terms = band if len(band) else terms
    if not len(terms):
        return "0"
    scale = int(len(terms)).bit_length()
    chances = mix(terms[None, :] ^ _SEEDS[:, None])
    parts = []
    for level in (scale, scale + 1):
        chosen = chances < np.uint64((1 << 64) // 2**level)
        hashes = [
            hashlib.blake2b(terms[cut].tobytes(), digest_size=3).hexdigest() if cut.any() else _EMPTY
            for cut in chosen
        ]
        parts.append(f"{level}:{''.join(hashes)}")
    return " ".join(parts)


def likeness(a: str, b: str) -> float:
    """From 0 to 1: the share of cuts with equal hashes, of those in which either has terms."""
    if a == b:
        return 1.0
    if "0" in (a, b):
        return 0.0
    ones, others = (dict(part.split(":") for part in x.split(" ")) for x in (a, b))
    equal = used = 0
    for level in ones.keys() & others.keys():
        for i in range(0, 6 * _CUTS, 6):
            x, y = ones[level][i : i + 6], others[level][i : i + 6]
            used += x != _EMPTY or y != _EMPTY
            equal += x == y != _EMPTY
    return equal / used if used else 0.0


def _in_order(docs: DataFrame, blocks: int) -> DataFrame:
    """Documents by descending ``doc_id`` in blocks, each block followed by the next one's first.

    Blocks are ranges of ids of about equal size.  The last block is followed
    by the very first document.  Documents without an id come last.
    """
    shares = [i / blocks for i in range(1, blocks)]
    borders = docs.approxQuantile("doc_id", shares, 0.2 / blocks) if blocks > 1 else []
    limits = np.unique(np.array(borders, np.int64))

    @F.arrow_udf("long")
    def block_of(ids: pa.Array) -> pa.Array:
        block = len(limits) - np.searchsorted(limits, ids.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), len(limits) + 1, block))

    parted = docs.select("doc_id", "text").withColumn("block", block_of("doc_id"))
    # One row a block.
    heads = sorted(parted.groupBy("block").agg(F.max("doc_id").alias("head")).collect())
    if not heads:
        return parted.withColumn("guest", F.lit(False))
    followed = [(head.head, heads[i - 1].block) for i, head in enumerate(heads)]
    after = docs.sparkSession.createDataFrame(followed, "head long, block long")
    guests = (
        docs.select("doc_id", "text")
        .join(F.broadcast(after), F.col("doc_id").eqNullSafe(F.col("head")))
        .select("doc_id", "text", "block", F.lit(True).alias("guest"))
    )
    return (
        parted.withColumn("guest", F.lit(False))
        .union(guests)
        .repartition(blocks, "block")
        .sortWithinPartitions("block", "guest", F.desc_nulls_last("doc_id"), "text")
    )


OUT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
    " edited_fingerprint string, near_edited double, near_next double"
)


def compare_with_edits(spark: SparkSession, docs: DataFrame, kept: np.ndarray) -> DataFrame:
    """How well fingerprints recognise edited texts.

    Each text (NULL: empty) is compared with itself after its last third was
    replaced by the beginning of the next document, by descending ``doc_id``,
    and with that next document.
    """
    shared = spark.sparkContext.broadcast(np.packbits(kept))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.unpackbits(shared.value).astype(bool)
        before = None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500).to_pydict()
                texts = [text or "" for text in rows["text"]]
                prints = [fingerprint(w, kept) for w in words_by_text([t.encode() for t in texts])]
                pairs = []
                for row in zip(rows["block"], rows["guest"], rows["doc_id"], texts, prints):
                    if before and before[0] == row[0]:
                        pairs.append((before, row))
                    before = None if row[1] else row
                edited = []
                for (_, _, _, text, _), (_, _, _, following, _) in pairs:
                    third = len(text) // 3
                    edited.append((text[: len(text) - third] + following[:third]).encode())
                out = [
                    (
                        mine[2], len(mine[3]), hashlib.sha256(data).hexdigest(), mine[4],
                        (new := fingerprint(words, kept)), likeness(mine[4], new), likeness(mine[4], other[4]),
                    )
                    for (mine, other), data, words in zip(pairs, edited, words_by_text(edited))
                ]
                if out:
                    kinds = (pa.int64(), pa.int64(), *(pa.string(),) * 3, pa.float64(), pa.float64())
                    names = [part.strip().split(" ")[0] for part in OUT.split(",")]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _in_order(docs, blocks).mapInArrow(compare, OUT)
