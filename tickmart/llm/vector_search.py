"""Nearest neighbours by inner product, in lists of an inverted file.

Vectors are dealt to lists by the nearest of some centres, and a query looks at
the lists whose centres are nearest to it.  Within a list, a candidate's
distance is added up over blocks of columns.  A random rotation spreads every
difference evenly over the columns, so the part seen so far tells the rest
within narrow bounds, and a candidate is given up as soon as a test says that
it is further than the best ones found.  The survivors are ranked by their
exact inner products in double precision.

One more column makes all vectors equally long, by which the largest inner
product becomes the smallest distance.  The centres are fitted on a bounded
sample; every vector is dealt to a list.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.sinks.stage import StagedTables

_COLUMNS = 16  # in a block
_CONFIDENCE = 2.1  # of the test, in its paper's units
_GROUP_ROWS = 4096  # vectors, and queries, that a task holds at once


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components, not all zero, and the usual length."""
    finite = vectors.where("vec_id is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0)
    )
    sizes = finite.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").head()
    return finite.where(F.size("embedding") == (sizes.n if sizes else 0)).select("vec_id", "embedding")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_lists(
    vectors: DataFrame, lists: int, k: int, recall: float, sample: int = 8192, rounds: int = 8
) -> tuple[np.ndarray, int]:
    """Centres of ``lists`` lists, and how many of them a query must look at.

    Both are fitted on at most ``sample`` vectors, picked by a hash of their
    ids.  So many of the nearest lists are needed as hold the share ``recall``
    of some sampled vectors' neighbours within the sample, which lie further
    away than those among all vectors.
    """
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    points = _matrix(picked.column("embedding"))
    centres = points[: min(lists, len(points))].copy()
    for _ in range(rounds):
        nearest = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        for i in range(len(centres)):
            if (members := nearest == i).any():
                centres[i] = points[members].mean(0)
    nearest = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
    asked = points[:256]
    products = asked @ points.T
    np.fill_diagonal(products, -np.inf)
    neighbours = np.argsort(-products, axis=1)[:, :k]
    place = np.argsort(np.argsort((centres**2).sum(1) - 2 * asked @ centres.T, axis=1), axis=1)
    needed = np.take_along_axis(place, nearest[neighbours], axis=1)
    return centres, int(np.quantile(needed, recall, method="higher")) + 1


def _scan(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float, k: int
) -> list[tuple[int, int, float]]:
    """The best ``k`` of ``vectors`` for each query."""
    width = vectors.shape[1] + 1
    rotation = np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))[0]
    filler = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    turned = np.column_stack([vectors, filler]) @ rotation
    turned_queries = np.column_stack([queries, np.zeros(len(queries))]) @ rotation
    columns = [slice(at, at + _COLUMNS) for at in range(0, width, _COLUMNS)]
    found = []
    for query_id, query, goal in zip(query_ids, queries, turned_queries):
        alive = np.flatnonzero(ids != query_id)
        if len(alive) > 4 * k:
            seen = ((turned[alive, columns[0]] - goal[columns[0]]) ** 2).sum(1)
            best = alive[np.argpartition(seen, k)[:k]]
            limit = ((turned[best] - goal) ** 2).sum(1).max() * (1 + 1e-9)
            for block, following in zip(columns, columns[1:]):
                slack = (1 + _CONFIDENCE / math.sqrt(block.stop)) ** 2
                near = seen * width / block.stop <= limit * slack
                alive, seen = alive[near], seen[near]
                seen = seen + ((turned[alive, following] - goal[following]) ** 2).sum(1)
            alive = alive[seen <= limit]
        scores = (vectors[alive] * query).sum(1)
        order = np.lexsort((ids[alive], -scores))[:k]
        found += [(query_id, ids[alive[i]], scores[i]) for i in order]
    return found


def nearest(
    spark: SparkSession,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    lists: int | None = None,
    recall: float = 0.97,
) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the largest inner products.

    Both have vec_id and embedding; a vector is never its own neighbour.  Ties
    go to the smaller vec_id.  ``lists`` defaults to half the square root of the
    number of vectors, at most 1024; a query looks at as many of them as the
    wanted ``recall`` takes.  NULL, zero and non-finite vectors take no part.
    """
    staged = StagedTables(spark, "vector-search")
    vectors, queries = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2))
    size = vectors.agg(F.count("*").alias("n"), F.max(norm).alias("longest")).head()
    schema = "query_id long, vec_id long, score double"
    if not size.n:
        empty = spark.createDataFrame([], schema)
        return empty.select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    lists = lists or max(1, min(1024, int(math.sqrt(size.n) / 2)))
    centres, probes = fit_lists(vectors, lists, k, recall)

    @F.arrow_udf("array<int>")
    def lists_of(embeddings: pa.Array, n: pa.Array) -> pa.Array:
        distance = (centres**2).sum(1) - 2 * _matrix(embeddings) @ centres.T
        near = np.argsort(distance, axis=1, kind="stable")[:, : n[0].as_py()] if len(n) else distance
        return pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))

    dealt = staged.put(vectors.withColumn("list", lists_of("embedding", F.lit(1))[0]), "dealt")
    asked = staged.put(queries.withColumn("list", F.explode(lists_of("embedding", F.lit(probes)))), "asked")
    # A row for each list: into how many parts its vectors and its queries are split.
    parts = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / _GROUP_ROWS).cast("int").alias(name))
    plan = F.broadcast(parts(dealt, "chunks").join(parts(asked, "rounds"), "list"))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = dealt.join(plan, "list").select("*", part("chunks").alias("chunk"), every("rounds").alias("round"))
    asked = asked.join(plan, "list").select("*", part("rounds").alias("round"), every("chunks").alias("chunk"))
    longest = size.longest

    def scan(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        rows = []
        if candidates.num_rows and asking.num_rows:
            arguments = []
            for table in (candidates, asking):
                arguments += [table.column("vec_id").to_numpy(), _matrix(table.column("embedding"))]
            rows = _scan(*arguments, longest, k)
        columns = list(zip(*rows)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        names = ["query_id", "vec_id", "score"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    keys, columns = ("list", "chunk", "round"), ("list", "chunk", "round", "vec_id", "embedding")
    found = (
        dealt.select(*columns).groupBy(*keys).cogroup(asked.select(*columns).groupBy(*keys))
        .applyInArrow(scan, schema)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
