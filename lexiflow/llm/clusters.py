"""Centroid clustering of integer vectors; distances to a few fixed pivots rule out far centroids (LAESA)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.tables import written

LARGEST = 1 << 27  # squared distances of up to 64 components below this fit into 64 bits
SLACK = 1e-9  # covers rounding in the distances to pivots


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between the rows of two integer arrays."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def choose_pivots(centroids: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the first centroids, each the farthest from those chosen before it."""
    chosen = [0]
    nearest = squared(centroids, centroids[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(centroids, centroids[chosen[-1]]))
    return centroids[chosen]


def to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(points, p) for p in pivots], axis=1).astype(float))


def nearest(points: np.ndarray, known: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point and its exact squared distance; ties go to the smaller number.

    ``known`` holds the points' distances to the pivots.  A point is at least as far from a
    centroid as their distances to any pivot differ, so only centroids that this bound leaves
    are compared with the point itself.
    """
    theirs = to_pivots(centroids, pivots)
    bound = np.zeros((len(points), len(centroids)))
    for p in range(len(pivots)):
        mine, other = known[:, p, None], theirs[None, :, p]
        np.maximum(bound, np.abs(mine - other) - SLACK * (mine + other), out=bound)
    bound = bound * bound * (1 - SLACK)
    label = bound.argmin(axis=1)
    best = squared(points, centroids[label])
    for c in range(len(centroids)):
        open_ = np.flatnonzero(bound[:, c] <= best)
        found = squared(points[open_], centroids[c])
        closer = (found < best[open_]) | ((found == best[open_]) & (c < label[open_]))
        label[open_[closer]], best[open_[closer]] = c, found[closer]
    return label, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """An Arrow column of equally long lists as a two-dimensional array."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def pivot_table(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``points`` (``id``, ``point``) with ``known``, the distance of each to every pivot; stored once for all rounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                known = to_pivots(_matrix(batch.column(1), np.int64), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(known))], ["id", "point", "known"])

    kind = points.schema["id"].dataType.simpleString()
    return written(points.mapInArrow(run, f"id {kind}, point array<int>, known array<double>"), "pivot-distances")


def moved(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floor of the mean of its points; empty ones stay.

    Tasks return sums, so the driver receives one number per centroid and component.
    """
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column(0), np.int64)
                label, _ = nearest(points, _matrix(batch.column(1), float), centroids, pivots)
                counts += np.bincount(label, minlength=k)
                np.add.at(sums, label, points)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(used, width), pa.int32()), pa.array(np.tile(np.arange(width), len(used)), pa.int32()),
            pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], ["cluster", "place", "total", "points"])

    parts = stored.select("point", "known").mapInArrow(run, "cluster int, place int, total bigint, points bigint")
    out = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("points").alias("points")).collect():
        out[row.cluster, row.place] = row.total // row.points
    return out


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, scale: int = 256, width: int = 64,
            pivots: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means in whole numbers.

    A component x becomes ``floor(scale * x)``.  The first centroids are the vectors whose id
    has the smallest SHA-256 together with ``seed``; fewer vectors give fewer centroids.

    Returns one row per vector: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and ``centroid``.

    Vectors that are null, of another width, or have a null or non-finite component are left
    out, as are those with a component of 2**27 or more after scaling, whose squares would not
    fit into 64 bits.  Rows without an id are assigned, but never start a centroid.  Repeated
    rows count as often as they occur.  A table without usable vectors gives no rows.
    """
    x = F.col(vector_column)
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double") * scale) < LARGEST - 1))  # false for NaN: it exceeds all numbers
    points = vectors.where((F.size(x) == width) & usable).select(F.col(id_column).alias("id"), scaled.cast("array<int>").alias("point"))
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    start = points.where("id is not null").orderBy(order, "point").limit(clusters).collect()
    names = f"{id_column} {vectors.schema[id_column].dataType.simpleString()}, cluster int, distance bigint"
    if not start:
        return vectors.sparkSession.createDataFrame([], f"{names}, cluster_inertia bigint, inertia bigint, centroid array<int>")
    centroids = np.array([r.point for r in start], np.int64)
    fixed = choose_pivots(centroids, pivots)
    stored = pivot_table(points, fixed)
    for _ in range(rounds):
        centroids = moved(stored, centroids, fixed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                label, best = nearest(_matrix(batch.column(1), np.int64), _matrix(batch.column(2), float), centroids, fixed)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(label, pa.int32()), pa.array(best)], [id_column, "cluster", "distance"])

    assigned = written(stored.mapInArrow(run, names), "assigned-vectors")
    sums = {r.cluster: r.distance for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    about = vectors.sparkSession.createDataFrame(  # one row per centroid
        [(c, d, sum(sums.values()), centroids[c].tolist()) for c, d in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<int>")
    return assigned.join(F.broadcast(about), "cluster").select(id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
