"""Clustering integer vectors around centroids, which the threshold algorithm finds for each vector.

Each dimension keeps its centroids in order of value. From a vector's own value the lists are walked
outward, the nearer side first, and every centroid met is measured exactly. No centroid that has not
been met can be nearer than the sum of the squared distances at the ends of the walks, so a vector
is done once that sum exceeds its least distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Squared distances of vectors with larger components might not fit 64 bits.
LARGEST_COMPONENT = 1 << 27
#: Vectors handled at once.
GROUP_VECTORS = 4096

_END = np.int64(1 << 60)


class Centroids:
    """Centroids (one row each, int64) with a sorted list for each dimension."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        order = np.argsort(points, axis=0, kind="stable")
        self.order = order.T
        self.sorted = np.take_along_axis(points, order, axis=0).T

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, of several the first, and the squared distance."""
        rows, (count, size) = len(vectors), self.points.shape
        best, least = np.zeros(rows, np.int64), np.full(rows, np.iinfo(np.int64).max)
        met = np.zeros((rows, count), bool)
        dims = np.arange(size)
        # Places of the next centroid below and above each component.
        above = np.stack([np.searchsorted(self.sorted[d], vectors[:, d]) for d in dims], axis=1)
        below = above - 1
        active = np.arange(rows)
        for _ in range(count):
            own, low, high = vectors[active], below[active], above[active]
            down = np.where(low >= 0, own - self.sorted[dims, np.maximum(low, 0)], _END)
            up = np.where(high < count, self.sorted[dims, np.minimum(high, count - 1)] - own, _END)
            lower = down <= up
            place = np.where(lower, low, high)
            below[active], above[active] = low - lower, high + ~lower
            new = np.zeros((len(active), count), bool)
            new[np.arange(len(active))[:, None], self.order[dims, place]] = True
            row, centroid = np.nonzero(new & ~met[active])
            met[active] |= new
            distances = np.full((len(active), count), np.iinfo(np.int64).max)
            distances[row, centroid] = ((own[row] - self.points[centroid]) ** 2).sum(axis=1)
            first = distances.argmin(axis=1)
            found = distances[np.arange(len(active)), first]
            nearer = (found < least[active]) | ((found == least[active]) & (first < best[active]))
            best[active[nearer]], least[active[nearer]] = first[nearer], found[nearer]
            frontier = (np.minimum(down, up) ** 2).sum(axis=1)
            active = active[frontier <= least[active]]
            if not len(active):
                break
        return best, least


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    found = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    if len(found) and max(-int(found.min()), int(found.max())) > LARGEST_COMPONENT:
        raise ValueError(f"a vector has a component beyond {LARGEST_COMPONENT}")
    return found


def _assigned(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[tuple]:
    """Groups of (id, vector) rows as ids, vectors, clusters and squared distances."""
    for batch in batches:
        for start in range(0, batch.num_rows, GROUP_VECTORS):
            part = batch.slice(start, GROUP_VECTORS)
            vectors = _matrix(part.column(1), centroids.points.shape[1])
            yield part.column(0), vectors, *centroids.nearest(vectors)


def _complete(vectors: DataFrame, points: np.ndarray) -> DataFrame:
    whole = (F.size("vector") == points.shape[1]) & F.forall("vector", lambda x: x.isNotNull())
    return vectors.where(whole).select("id", F.col("vector").cast("array<long>").alias("vector"))


def assign(vectors: DataFrame, points: np.ndarray) -> DataFrame:
    """The nearest centroid of each (id, vector) row: columns id, cluster and distance (squared)."""
    centroids = Centroids(points)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, clusters, distances in _assigned(batches, centroids):
            columns = [ids, pa.array(clusters, pa.int32()), pa.array(distances)]
            yield pa.record_batch(columns, ["id", "cluster", "distance"])

    return _complete(vectors, points).mapInArrow(rows, "id long, cluster int, distance long")


def _totals(vectors: DataFrame, points: np.ndarray) -> list[tuple[int, list[int]]]:
    """Per cluster with vectors: its number, and the sums of its components, vectors and distances.

    Each task adds up its own vectors; one row for each cluster and column comes to the driver.
    """
    centroids, size = Centroids(points), points.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(points), size + 2), object)  # Python's integers do not overflow
        for _, found, clusters, distances in _assigned(batches, centroids):
            rows = np.column_stack([found, np.ones(len(found), np.int64), distances])
            for cluster in np.unique(clusters):
                total[cluster] += rows[clusters == cluster].sum(axis=0).astype(object)
        used = np.flatnonzero(total[:, size])
        cells = [(int(c), i, str(total[c, i])) for c in used for i in range(size + 2)]
        yield pa.record_batch([list(column) for column in zip(*cells)] or [[], [], []], schema=schema)

    schema = pa.schema([("cluster", pa.int32()), ("place", pa.int32()), ("total", pa.string())])
    parts = _complete(vectors, points).mapInArrow(sums, "cluster int, place int, total string")
    found: dict[int, list[int]] = {}
    added = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    for row in added.collect():
        found.setdefault(row.cluster, [0] * (size + 2))[row.place] = int(row.total)
    return sorted(found.items())


def cluster(vectors: DataFrame, points: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray, dict[int, int]]:
    """Move centroids to the middle of their vectors a number of times, then assign every vector.

    `vectors` has id (long) and vector (integers). Vectors that are null, hold nulls or are longer or
    shorter than the centroids take no part; further columns are ignored and repeated rows count
    each. `points` has one starting centroid in each
    row. The new place of a centroid is the mean of its vectors, each component rounded down; one
    without vectors stays. Ties go to the smaller number.

    Returns the assignment (see `assign`), the final centroids and the sum of the distances in each
    cluster that has vectors.
    """
    points = np.array(points, np.int64)
    for _ in range(rounds):
        for number, totals in _totals(vectors, points):
            points[number] = [total // totals[-2] for total in totals[:-2]]
    inertia = {number: totals[-1] for number, totals in _totals(vectors, points)}
    return assign(vectors, points), points, inertia
