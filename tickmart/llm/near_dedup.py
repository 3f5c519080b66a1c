"""Near-duplicate texts: MinHash candidates from tensored banding, verified on full sets.

Two texts are linked if the sets of their word shingles have a Jaccard
similarity of at least 0.75; linked texts form components.  Texts without words
are linked with nothing.

Classic banding hashes every text into many tables, each with fresh MinHash
values.  Here each text has two collections of 20 short keys, and a table
belongs to each pair of one key from either collection: 400 tables from 40
keys.  A key that no other text has cannot lead anywhere in any of its 20
tables, so only shared ones are paired, which leaves most texts with no rows.

Texts with equal sets are one class from the start.  Groups of similar texts
are joined in rounds that only try a few partners for each text; after that,
all pairs that share a table are tried, but only those between groups that are
still apart.  A pair of similarity 0.75 shares a table with a chance of 99.9 %,
one of 0.8 with 99.99 %.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.worker_memory import release
from tickmart.llm.words import mix, shingles, words_by_text
from tickmart.sinks.stage import StagedTables

_KEYS, _VALUES = 20, 4  # keys in a collection, MinHash values in a key
_SEEDS = mix(np.arange(1, 2 * _KEYS * _VALUES + 1, dtype=np.uint64))
_STAR_ROUNDS = 2
# Of the lowest three bits of all 160 MinHash values, so many differ at most
# between texts that are similar enough: 35 are expected at a similarity of 0.75,
# and 52 lie 3.3 standard deviations above.
_MOST_DIFFERENT = 52

SKETCH = (
    "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, low_bits array<long>"
)


def _sketch(words: np.ndarray) -> tuple:
    found = shingles(words)
    if not len(found):
        return 0, None, None, None, None
    values = np.full(len(_SEEDS), np.iinfo(np.uint64).max)
    for at in range(0, len(found), 1024):
        part = (found[at : at + 1024] ^ _SEEDS[:, None]) * np.uint64(0xD6E8FEB86659FD93)
        part ^= part >> np.uint64(32)
        np.minimum(values, (part * np.uint64(0xD6E8FEB86659FD93)).min(axis=1), out=values)
    key = np.arange(2 * _KEYS, dtype=np.uint64)
    for value in values.reshape(2 * _KEYS, _VALUES).T:
        key = mix(key * np.uint64(31) + value)
    planes = np.zeros((3, 192), np.uint8)  # the first, second and third bits, in three words each
    planes[:, : len(values)] = mix(values) >> np.arange(3, dtype=np.uint64)[:, None] & np.uint64(1)
    low_bits = np.packbits(planes, axis=1).reshape(-1).view(np.int64)
    with_place = mix(found + np.arange(len(found), dtype=np.uint64))
    equal = np.array([with_place.sum(), np.bitwise_xor.reduce(mix(found))]).view(np.int64)
    return len(found), *equal.tolist(), key.view(np.int64).tolist(), low_bits.tolist()


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: set size, a 128-bit key of the set, MinHash keys and low bits."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        kinds = (*(pa.int64(),) * 4, *(pa.list_(pa.int64()),) * 2)
        names = [field.split()[0] for field in SKETCH.split(",")]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = words_by_text(rows.column("text").to_pylist())
                columns = [rows.column("doc_id").to_pylist(), *zip(*map(_sketch, texts))]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(sketch, SKETCH)


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """(rep, shingles): the sorted shingle hashes of each document."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = words_by_text(rows.column("text").to_pylist())
                sets = pa.array([shingles(words).view(np.int64) for words in texts], pa.list_(pa.int64()))
                yield pa.record_batch([rows.column("rep"), sets], names=["rep", "shingles"])

    return docs.mapInArrow(gather, "rep long, shingles array<long>")


def _similar(one: str, other: str) -> Column:
    """Whether two full shingle sets have a similarity of at least 0.75."""
    # Both / (one + other - both) >= 0.75, with the costly intersection only once.
    return 175 * F.size(F.array_intersect(one, other)) >= 75 * (F.size(one) + F.size(other))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the (a, b) pairs whose full sets are similar enough."""
    one = sets.select(F.col("rep").alias("a"), F.col("shingles").alias("_a"))
    other = sets.select(F.col("rep").alias("b"), F.col("shingles").alias("_b"))
    return pairs.join(one, "a").join(other, "b").where(_similar("_a", "_b")).select("a", "b")


def components(edges: DataFrame, staged: StagedTables) -> DataFrame:
    """(node, component): each node of the (a, b) edges with the smallest one it reaches.

    Every round maps each node to its smallest neighbour's smallest neighbour
    and contracts the edges, until none is left.
    """
    edges = staged.put(edges.where("a <> b"), "edges")
    found = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("to"))
        near = staged.put(near, "near")
        further = near.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = staged.put(near.join(further, "to").select("node", F.col("next").alias("to")), "step")
        a, b = (step.select(F.col("node").alias(n), F.col("to").alias(f"_{n}")) for n in "ab")
        edges = staged.put(
            edges.join(a, "a").join(b, "b").where("_a <> _b")
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(),
            "edges",
        )
        if found is None:
            found = step
        else:
            onward = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
            found = found.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
        found = staged.put(found, "found")
        staged.drop("near", "step")
        staged.drop("edges", "found", keep_newest=True)
    staged.drop("edges")
    if found is None:
        return edges.sparkSession.createDataFrame([], "node long, component long")
    return found.select("node", F.col("to").alias("component"))


def _table_rows(classes: DataFrame) -> DataFrame:
    """(table, rep) for every table in which a class may meet another one."""
    keys = classes.select("rep", F.posexplode("keys").alias("at", "key"))
    shared = keys.groupBy("at", "key").agg(F.count("*").alias("n")).where("n > 1").select("at", "key")
    by_class = (
        keys.join(shared, ["at", "key"])
        .groupBy("rep")
        .agg(F.collect_list(F.struct("at", "key")).alias("keys"))  # at most 40
    )
    collection = lambda first: F.filter("keys", lambda k: (k.at < _KEYS) == first)
    pairs = by_class.select("rep", F.explode(collection(True)).alias("x"), collection(False).alias("others"))
    return pairs.select("rep", "x", F.explode("others").alias("y")).select(
        F.xxhash64("x.at", "x.key", "y.at", "y.key").alias("table"), "rep"
    )


def _links_between_groups(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): all similar classes in different components that share a table.

    ``classes`` has rep, component, n_shingles, keys and low_bits.  Classes meet
    by their first common key of the first collection, so each pair comes up
    once, and must have a key of the second collection in common.  Sizes and
    MinHash values rule out most pairs; the full sets decide the others within
    the join, which gives out links only.
    """
    keys = classes.select("rep", "component", F.posexplode(F.slice("keys", 1, _KEYS)).alias("at", "key"))
    mixed = (
        keys.groupBy("at", "key")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least < most")
        .select("at", "key")
    )
    met = keys.join(mixed, ["at", "key"]).select("rep", "at", "key")
    rows = met.join(classes.join(sets, "rep"), "rep")
    x, y = rows.alias("x"), rows.alias("y")
    bits = lambda side, i: F.col(f"{side}.low_bits")[i]
    differ = [[bits("x", i + 3 * p).bitwiseXOR(bits("y", i + 3 * p)) for p in range(3)] for i in range(3)]
    different = sum(F.bit_count(a.bitwiseOR(b).bitwiseOR(c)) for a, b, c in differ)
    common = lambda i: F.col("x.keys")[i] == F.col("y.keys")[i]
    sequence = lambda first, count: F.slice(F.array(*map(F.lit, range(2 * _KEYS))), first, count)
    return x.join(
        y,
        (F.col("x.at") == F.col("y.at"))
        & (F.col("x.key") == F.col("y.key"))
        & (F.col("x.rep") < F.col("y.rep"))
        & (F.col("x.component") != F.col("y.component"))
        & F.expr("100 * least(x.n_shingles, y.n_shingles) >= 75 * greatest(x.n_shingles, y.n_shingles)")
        & (different <= _MOST_DIFFERENT)
        & F.exists(sequence(_KEYS + 1, _KEYS), common)
        & ~F.exists(sequence(1, F.col("x.at")), common)
        & _similar("x.shingles", "y.shingles"),
    ).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))


def group_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks that document.  A document without an id is linked with
    nothing and kept, with a NULL component; rows that repeat an id count as one
    document if they repeat its text.
    """
    staged = StagedTables(spark, "near-dedup")
    sketched = staged.put(sketches(docs), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    with_words = sketched.where("n_shingles > 0 and doc_id is not null")
    reps = with_words.groupBy(*same_set).agg(F.min("doc_id").alias("rep"))
    first = F.struct("keys", "low_bits")
    classes = staged.put(
        with_words.groupBy(*same_set)
        .agg(F.min("doc_id").alias("rep"), F.min_by(first, "doc_id").alias("first"))
        .select("rep", "n_shingles", "first.*"),
        "classes",
    )
    tables = staged.put(_table_rows(classes), "tables")
    meeting = tables.select("rep").distinct()
    texts = docs.select(F.col("doc_id").alias("rep"), F.col("text").cast("binary").alias("text"))
    sets = staged.put(_shingle_sets(texts.join(meeting, "rep", "left_semi")).dropDuplicates(["rep"]), "sets")
    links = None
    grouped = staged.put(meeting.select("rep", F.col("rep").alias("component")), "grouped")
    for star in range(_STAR_ROUNDS + 1):
        if star < _STAR_ROUNDS:
            # One partner for each class: the one it meets most among the tables' leaders.
            rows = tables.join(grouped, "rep")
            leaders = rows.groupBy("table").agg(
                F.min_by(F.struct("rep", "component"), F.xxhash64("rep", F.lit(star))).alias("leader"),
                (F.min("component") < F.max("component")).alias("mixed"),
            )
            pairs = (
                rows.join(leaders.where("mixed"), "table")
                .where("component <> leader.component")
                .groupBy("rep", F.col("leader.rep").alias("leader"))
                .agg(F.count("*").alias("n"))
                .groupBy(F.col("rep").alias("a"))
                .agg(F.max_by("leader", F.struct("n", "leader")).alias("b"))
            )
            new = _confirmed(pairs, sets)
        else:
            new = _links_between_groups(classes.join(grouped, "rep"), sets)
        new = staged.put(new, "links")
        links = new if links is None else links.union(new)
        found = components(links, staged).withColumnRenamed("node", "rep")
        grouped = staged.put(
            meeting.join(found, "rep", "left").select("rep", F.coalesce("component", "rep").alias("component")),
            "grouped",
        )
    staged.drop("tables", "sets", "links")
    final = reps.join(grouped, "rep", "left").select(
        *same_set, F.coalesce("component", "rep").alias("component")
    )
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketched.select("doc_id", *same_set)
        .join(final, same_set, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
