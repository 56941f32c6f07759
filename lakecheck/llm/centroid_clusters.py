"""Clusters of vectors around centroids, in exact integer arithmetic.

Which of two centroids is nearer depends on which side of their bisecting plane a vector
lies.  The planes of all pairs are computed once a round, as integer normals and
thresholds.  A vector then plays a tournament: the centroid that has won so far meets the
next one, and the sign of one linear form decides.  So k centroids take k - 1 tests, and a
distance is computed for the winner alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are held within this bound, so that squared distances and thresholds fit 64 bits.
LARGEST = 1 << 24


def integer_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return which rows hold ``size`` finite numbers, and those rows as floor(``scale`` * x)."""
    full = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    values = column.filter(full).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    finite = np.isfinite(values).all(1)
    usable = full.to_numpy(zero_copy_only=False).copy()
    usable[usable] = finite
    return usable, np.clip(np.floor(scale * values[finite]), -LARGEST, LARGEST).astype(np.int64)


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(1)
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; on a plane, the smaller number wins."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(1)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the id column, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Every component x becomes the integer floor(``scale`` * x).  The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<id>``.  Each round assigns all
    vectors to their nearest centroid (ties: the smaller number) and moves every centroid
    to the floor of the mean of its vectors; one without vectors stays.  ``distance`` is
    the squared distance to the final centroid, the inertias are its sums over the
    cluster and over all vectors, and the digest covers the centroid's components.

    A round is one scan that returns ``clusters`` sums from each task; no vector is
    shuffled, so clusters of any size are fine.  The planes take ``clusters`` squared times
    ``size`` integers, which suits up to some hundred clusters.

    Vectors that are null, have another length than ``size`` or hold a null or non-finite
    component take no part and give no row.  Components beyond 2**24 after scaling count as
    2**24.  With fewer vectors than clusters there are fewer clusters; an empty table gives
    no rows.  A null id is kept, but starts no cluster while others can.  Repeated rows count
    each time, and other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where((F.size("vector") == size) & usable).orderBy(order.asc_nulls_last(), "vector").limit(clusters)
    _, centroids = integer_vectors(pa.array([r.vector for r in first.collect()], pa.list_(pa.float64())), size, scale)

    def totals(planes: Bisectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors, sum of distances and sum of components of every cluster."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(planes.centroids), size + 2), np.int64)
            for batch in batches:
                _, values = integer_vectors(batch.column(0), size, scale)
                winner, distance = planes.nearest(values)
                np.add.at(sums, winner, np.column_stack([np.ones_like(distance), distance, values]))
            cluster, place = np.indices(sums.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, place, sums)], ["cluster", "place", "total"])

        parts = rows.select("vector").mapInArrow(add, "cluster int, place int, total long")
        sums = np.zeros((len(planes.centroids), size + 2), object)
        for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            sums[r.cluster, r.place] = int(r.total)
        return sums[:, 0], sums[:, 1], sums[:, 2:]

    for _ in range(rounds if len(centroids) else 0):
        counts, _, sums = totals(Bisectors(centroids))
        filled = counts > 0
        centroids[filled] = (sums[filled] // counts[filled, None]).astype(np.int64)
    planes = Bisectors(centroids)
    inertias = totals(planes)[1].astype(np.int64) if len(centroids) else np.zeros(0, np.int64)
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], object)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(centroids) else ():
            usable, values = integer_vectors(batch.column(1), size, scale)
            winner, distance = planes.nearest(values)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).filter(pa.array(usable)), "cluster": winner.astype(np.int32), "distance": distance,
                "cluster_inertia": inertias[winner], "inertia": np.full(len(winner), inertias.sum()),
                "centroid_sha256": pa.array(digests[winner], pa.string())})

    kind = rows.schema["id"].dataType.simpleString()
    columns = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    return rows.mapInArrow(assign, f"id {kind}, {columns}").withColumnRenamed("id", id_column)
