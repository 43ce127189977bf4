"""Clusters around centroids, with compressed vectors deciding most assignments.

K-means on whole numbers over a VA-file (R. Weber et al., "A Quantitative Analysis and
Performance Study for Similarity-Search Methods in High-Dimensional Spaces", 1998).
Each component is kept twice: whole, and as one of ``CELLS`` cells, whose borders are
quantiles over all vectors. For the centroid that a vector's cells make likely, a
table tells per dimension and cell by how much any other centroid is farther at
least. If the sum is positive for all others, the likely one is nearest. Only vectors
whose intervals overlap are compared with the centroids themselves.

A component x becomes ``floor(STEPS * x)``, so sums, means and distances are exact and do
not depend on how rows are spread over tasks. Ties go to the smaller cluster number.
A mean is rounded down; a cluster without vectors keeps its centroid.

Vectors take no part if they are null, hold null or non-finite components or components
whose squares would exceed a long, or have another length. Repeated rows count each
time. With fewer vectors than clusters each starts one; without any the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.store import map_arrow, settle, table

STEPS, CELLS = 1024, 64
# Squared distances of vectors with up to 128 such components fit a long.
LARGEST = 2 ** 27


def on_grid(vectors: DataFrame, size: int) -> DataFrame:
    """vec_id and the whole-number ``vector`` of every row that takes part."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x.cast("double")) < LARGEST / STEPS))
    return vectors.where((F.size("embedding") == size) & fits).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(STEPS * x.cast("double")).cast("int")).alias(
            "vector"))


class Cells:
    """The lowest and highest component of every cell, as (dimension, cell)."""

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        self.low, self.high = low, high

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Each component's cell."""
        return np.stack([np.searchsorted(low[1:], x, "right") for low, x in zip(
            self.low, vectors.T, strict=True)], axis=1).astype(np.uint8)


def fit_cells(grid: DataFrame, size: int) -> Cells:
    """Cells that hold about equally many of all vectors' components."""
    shares = [i / CELLS for i in range(1, CELLS)]
    rows = grid.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis").agg(
        F.min("x").alias("least"), F.max("x").alias("most"),
        F.percentile_approx("x", shares).alias("cuts")).collect()
    low = np.zeros((size, CELLS), np.int64)
    high = np.zeros((size, CELLS), np.int64)
    for row in rows:
        low[row["axis"]] = [row["least"], *row["cuts"]]
        high[row["axis"]] = [*(np.array(row["cuts"]) - 1), row["most"]]
    return Cells(low, high)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Nearest:
    """Finds nearest centroids, from cells alone where their intervals do not overlap."""

    def __init__(self, cells: Cells, centroids: np.ndarray) -> None:
        self.centroids = centroids
        # Squared distance to each centroid at a cell's borders: (dimension, cell, centroid).
        self.at_low, self.at_high = ((border[:, :, None] - centroids.T[:, None, :]) ** 2
                                     for border in (cells.low, cells.high))

    def decided(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likely centroid of each row of cells, and whether it is surely the nearest."""
        def total(by_cell: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return sum(values[cell] for values, cell in zip(by_cell, rows.T, strict=True))

        likely = total(self.at_low + self.at_high, cells).argmin(axis=1)
        sure = np.zeros(len(cells), bool)
        for number in np.unique(likely):
            own = slice(number, number + 1)
            # The difference of two squared distances is linear, so least at a border.
            farther = np.minimum(self.at_low - self.at_low[:, :, own],
                                 self.at_high - self.at_high[:, :, own])
            rows = np.flatnonzero(likely == number)
            sure[rows] = (total(farther, cells[rows]) <= 0).sum(axis=1) == 1
        return likely, sure

    def assign(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        nearest, sure = self.decided(cells)
        nearest[~sure] = squared_distances(vectors[~sure], self.centroids).argmin(axis=1)
        return nearest


def _arrays(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells and vectors of a batch with these columns."""
    cells = b"".join(batch.column("cells").to_pylist())
    vectors = batch.column("vector").flatten().to_numpy().astype(np.int64)
    return np.frombuffer(cells, np.uint8).reshape(-1, size), vectors.reshape(-1, size)


def next_centroids(indexed: DataFrame, nearest: Nearest) -> np.ndarray:
    """The mean of each centroid's vectors."""
    count, size = nearest.centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, size + 1), np.int64)
        for batch in batches:
            cells, vectors = _arrays(batch, size)
            own = nearest.assign(cells, vectors)
            for number in np.unique(own):
                members = vectors[own == number]
                total[number] += [*members.sum(axis=0), len(members)]
        yield pa.RecordBatch.from_pydict({"total": list(total), "cluster": range(count)}, pa.schema(
            {"total": pa.list_(pa.int64()), "cluster": pa.int32()}))

    per_task = indexed.select("cells", "vector").mapInArrow(sums, "total array<long>, cluster int")
    total = np.zeros((count, size + 1), np.int64)
    for row in per_task.select("cluster", F.posexplode("total").alias("axis", "x")).groupBy(
            "cluster", "axis").agg(F.sum("x").alias("x")).collect():
        total[row["cluster"], row["axis"]] = row["x"]
    members = total[:, -1:]
    return np.where(members > 0, total[:, :-1] // np.maximum(members, 1), nearest.centroids)


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64,
            seed: int = 3) -> DataFrame:
    """Every vector's cluster and squared distance, with the sums over its cluster and over all.

    ``vectors`` has vec_id and embedding. The clusters start at the vectors whose
    seeded, hashed ids are smallest. ``centroid`` is the cluster's final centroid.
    """
    grid = settle(on_grid(vectors, size), "grid-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = grid.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in starts], np.int64).reshape(-1, size)
    cells = fit_cells(grid, size)

    def compress(batch: pa.RecordBatch) -> list:
        whole = batch.column(1).flatten().to_numpy().reshape(-1, size)
        return [batch.column(0), [c.tobytes() for c in cells.of(whole)], batch.column(1)]

    indexed = settle(map_arrow(grid, "vec_id long, cells binary, vector array<int>", compress),
                     "vector-cells")
    for _ in range(rounds if starts else 0):
        centroids = next_centroids(indexed, Nearest(cells, centroids))
    nearest = Nearest(cells, centroids)

    def final(batch: pa.RecordBatch) -> list:
        own = nearest.assign(*_arrays(batch, size))
        away = ((_arrays(batch, size)[1] - centroids[own]) ** 2).sum(axis=1)
        return [batch.column(0), own, away]

    found = settle(map_arrow(indexed, "vec_id long, cluster int, distance long", final),
                   "vector-clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    about = grid.sparkSession.createDataFrame(
        [(i, c.tolist(), inertia.get(i, 0), sum(inertia.values())) for i, c in enumerate(centroids)],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return found.join(F.broadcast(about), "cluster")


def vector_clusters(spark, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with a digest of each centroid."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster(table(spark, tables_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        digest.alias("centroid_sha256"))
