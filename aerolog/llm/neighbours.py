"""Nearest vectors through low-dimensional stable projections and a kd-tree.

After Y. Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index" (2014). Vectors are projected to
``AXES`` dimensions by a Gaussian matrix. The squared projected distance of two
vectors, divided by their true one, then follows a chi-square distribution, so
small projected distances point to near vectors. A query takes its neighbours in
the projection one after another, measures their true distance, and stops when
a vector nearer than its k-th best would lie this far away in the projection with
a chance of ``1 - CERTAINTY`` at most.

The kd-tree over the projections (:class:`Tree`) is split at medians of a sample
of ``SAMPLE_ROWS`` vectors; every vector is then put into its leaf. Leaves are
groups of a Spark job: a query first searches its own leaf, then all leaves that
reach into the distance at which it would stop.

Vectors that are null, empty, zero or hold a null or non-finite component take no
part, nor do vectors shorter or longer than most, or without a vec_id. Repeated
rows count once. Of vectors that are equal, those with the k + 1 smallest ids can
be results; the others are never among the k nearest. Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.llm.store import map_arrow, settle, table

AXES = 8
CERTAINTY = 0.99
SAMPLE_ROWS = 50_000
# A leaf holds a 64th of all vectors, but no more than fits a task with ease.
LEAVES, LEAF_ROWS = 64, 200_000
# Queries of one leaf that one task searches at most, on average.
BLOCK_QUERIES = 50_000
FIRST_STEP = 256
FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, degrees: int = AXES) -> float:
    """Quantile of the chi-square distribution with an even number of degrees."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < share else (low, x)
    return high


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Equally long lists as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)


class Tree:
    """A full kd-tree: the axis and cut of each inner node, and the box of each leaf."""

    def __init__(self, points: np.ndarray, leaves: int) -> None:
        self.depth = math.ceil(math.log2(leaves))
        self.axis = np.zeros(2 ** self.depth - 1, np.int64)
        self.cut = np.zeros(len(self.axis))
        boxes = [(np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf), points)]
        for node in range(len(self.axis)):
            low, high, inside = boxes[node]
            if len(inside):
                self.axis[node] = axis = np.ptp(inside, axis=0).argmax()
                self.cut[node] = np.median(inside[:, axis])
            axis, cut = self.axis[node], self.cut[node]
            left_high, right_low = high.copy(), low.copy()
            left_high[axis], right_low[axis] = min(high[axis], cut), max(low[axis], cut)
            right = inside[:, axis] > cut
            boxes += [(low, left_high, inside[~right]), (right_low, high, inside[right])]
        self.low, self.high = (np.array([b[i] for b in boxes[len(self.axis):]]) for i in (0, 1))

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            right = points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            node = 2 * node + 1 + right
        return node - len(self.axis)

    def within(self, point: np.ndarray, squared: float) -> np.ndarray:
        """The leaves whose box is at most this far from the point."""
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        return np.flatnonzero((gap ** 2).sum(axis=1) <= squared)


def nearest(query: np.ndarray, place: np.ndarray, vectors: np.ndarray, places: np.ndarray,
            ids: np.ndarray, k: int, bound: float, stop: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the k nearest vectors found, given a k-th distance known before.

    ``place`` and ``places`` are the projections.
    """
    away = ((places - place) ** 2).sum(axis=1)
    order = np.flatnonzero(away <= stop * bound ** 2)
    order = order[np.argsort(away[order], kind="stable")]
    best_ids, best, at, step = ids[:0], np.zeros(0), 0, FIRST_STEP
    while at < len(order) and away[order[at]] <= stop * bound ** 2:
        some = order[at:at + step]
        distance = np.sqrt(((vectors[some] - query) ** 2).sum(axis=1))
        best_ids, best = np.append(best_ids, ids[some]), np.append(best, distance)
        keep = np.lexsort((best_ids, best))[:k]
        best_ids, best = best_ids[keep], best[keep]
        if len(best) == k:
            bound = min(bound, best[-1])
        at, step = at + step, 2 * step
    return best_ids, best


def search(indexed: DataFrame, visits: DataFrame, projection: np.ndarray, k: int,
           blocks: int) -> DataFrame:
    """The k nearest found for each visit of a query to a leaf."""
    size, stop = len(projection), chi_square_quantile(CERTAINTY)

    def in_leaf(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and queries.num_rows:
            ids, vectors = rows.column("vec_id").to_numpy(), matrix(rows.column("vector"), size)
            asked = matrix(queries.column("vector"), size)
            places = vectors @ projection
            for query, own, place, bound in zip(
                    queries.column("query_id").to_pylist(), asked, asked @ projection,
                    queries.column("bound").to_pylist(), strict=True):
                other = ids != query
                some = (vectors, places, ids) if other.all() else (
                    vectors[other], places[other], ids[other])
                found, distance = nearest(own, place, *some, k, bound, stop)
                out.append((np.full(len(found), query), found, distance))
        columns = zip(*out, strict=True) if out else [[np.zeros(0)]] * 3
        return pa.table([pa.array(np.concatenate(list(c)).astype(t)) for c, t in zip(
            columns, (np.int64, np.int64, float), strict=True)], ["query_id", "vec_id", "score"])

    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return (indexed.withColumn("block", every).groupBy("leaf", "block")
            .cogroup(visits.withColumn("block", block).groupBy("leaf", "block"))
            .applyInArrow(in_leaf, FOUND))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and Euclidean distance of each query's k nearest vectors.

    Both tables have vec_id and embedding; a row is never its own neighbour.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).where(
            "vec_id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> "
            "x is not null and not isnan(x) and abs(x) < double('infinity'))")

    known = usable(vectors)
    common = known.groupBy(F.size("vector").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    size = common["size"] if common else 1
    copies = Window.partitionBy("vector").orderBy("vec_id")
    known = settle(known.where(F.size("vector") == size).distinct().withColumn(
        "copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    rows = known.count()

    projection = np.random.default_rng(42).standard_normal((size, AXES))
    share = min(1.0, SAMPLE_ROWS / max(1, rows))
    sample = known.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = np.array([r["vector"] for r in sample.select("vector").toLocalIterator()], float)
    tree = Tree(sample.reshape(-1, size) @ projection, max(LEAVES, rows // LEAF_ROWS))

    def in_leaves(df: DataFrame, name: str) -> DataFrame:
        return map_arrow(df, f"{name} long, vector {known.schema['vector'].dataType.simpleString()}, "
                         "leaf long", lambda b: [b.column(0), b.column(1), tree.leaf(
                             matrix(b.column(1), size) @ projection)])

    indexed = settle(in_leaves(known, "vec_id"), "leaves")
    asked = settle(in_leaves(usable(queries).where(F.size("vector") == size).groupBy("vec_id").agg(
        F.min("vector").alias("vector")), "query_id"), "queries")
    blocks = 1 + asked.count() // BLOCK_QUERIES
    home = settle(search(indexed, asked.withColumn("bound", F.lit(math.inf)), projection, k, blocks),
                  "home-neighbours")

    stop = chi_square_quantile(CERTAINTY)
    bounds = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("score")).alias("bound"))
    reach = map_arrow(
        asked.join(bounds, "query_id", "left").select(
            "query_id", "vector", "leaf", F.coalesce("bound", F.lit(math.inf)).alias("bound")),
        f"query_id long, vector {known.schema['vector'].dataType.simpleString()}, bound double, "
        "leaves array<long>",
        lambda b: [b.column(0), b.column(1), b.column(3), [
            leaves[leaves != own] for leaves, own in (
                (tree.within(place, stop * bound ** 2), own) for place, bound, own in zip(
                    matrix(b.column(1), size) @ projection, b.column(3).to_pylist(),
                    b.column(2).to_pylist(), strict=True))]])
    visits = reach.select("query_id", "vector", "bound", F.explode("leaves").alias("leaf"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (home.unionByName(search(indexed, visits, projection, k, blocks))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_neighbours(spark, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
