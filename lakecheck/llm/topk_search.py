"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more coordinate that makes all of them equally long; the largest inner
product with a query then belongs to the nearest vector, and the triangle inequality
holds.  Every vector is keyed by its nearest pivot and its distance from it, and the
distances of a pivot are cut into annuli.  A query first searches the annuli around its
own distance, which gives it a radius; it then visits just those further annuli that the
triangle inequality cannot rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.llm.tables import stored
from lakecheck.llm.vectors import dimension, matrix, sample_vectors, usable

_PACK = "pivot int, ring int, block int, ids binary, vectors binary, floors binary"


class PivotIndex:
    """Pivots and annuli: a fixed number of rows, whatever the size of the table."""

    def __init__(self, pivots: np.ndarray, length: float):
        self.length = length
        self.pivots = np.hstack([pivots, np.sqrt(np.maximum(length - (pivots**2).sum(1), 0))[:, None]])
        self.annuli = np.zeros((0, 6))  # pivot, ring, least and greatest distance, rows, blocks

    def distances(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Distance to every pivot; a query's own extra coordinate is 0."""
        squares = (vectors**2).sum(1)
        extra = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.length - squares, 0))
        product = np.hstack([vectors, extra[:, None]]) @ self.pivots.T
        return np.sqrt(np.maximum((squares + extra**2)[:, None] + self.length - 2 * product, 0))

    def first_annuli(self, distances: np.ndarray, wanted: int) -> np.ndarray:
        """For each query and annulus: is it among the closest of the nearest pivot that hold ``wanted`` rows?"""
        gaps = self.gaps(distances)
        away = self.annuli[:, 0] != distances.argmin(1)[:, None]
        order = np.argsort(gaps + away * 1e9, axis=1, kind="stable")
        held = np.cumsum(self.annuli[:, 4][order], axis=1)
        chosen = np.zeros(gaps.shape, bool)
        np.put_along_axis(chosen, order, held - self.annuli[:, 4][order] < wanted, 1)
        return chosen

    def gaps(self, distances: np.ndarray) -> np.ndarray:
        """Least possible distance between each query and the vectors of each annulus."""
        to_pivot = distances[:, self.annuli[:, 0].astype(int)]
        return np.maximum(np.maximum(self.annuli[:, 2] - to_pivot, to_pivot - self.annuli[:, 3]), 0)


def _best(scores: np.ndarray, floors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each query's k best scores not below its floor; ties go to smaller ids."""
    scores[own[:, None] == ids] = -np.inf
    if len(ids) > k:
        floors = np.maximum(floors, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
    row, column = np.nonzero((scores >= floors[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int = 16,
    rings: int = 4,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (from 1), the id column and ``score`` (double) for each query's k best vectors.

    ``queries`` has the same two columns as ``vectors``; ids are integers.  The score is
    the inner product, ties go to the smaller id, and rows with the query's own id are
    left out.  A query with fewer than k candidates gets them all.

    The index samples ``pivots`` vectors and keeps ``pivots * rings`` annuli on the
    driver; every vector is indexed.  An annulus is searched in blocks of about
    ``block_rows`` vectors, each by all queries that need it at once, so neither a dense
    annulus nor many equal vectors end in one task.

    Vectors that are null, empty or hold null or non-finite components take no part, nor
    do rows with a null id.  Shorter vectors count as ending in zeros.  Repeated rows
    are candidates of their own; a query id that occurs several times is one query, with the
    smallest of its vectors.  Empty tables give no rows; other columns are ignored.
    """

    def clean(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector")))

    data, asked = clean(vectors), clean(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    size = max(dimension(data, "vector"), dimension(asked, "vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    length = data.agg(F.max(square)).first()[0] or 0.0
    index = PivotIndex(sample_vectors(data, "vector", pivots, size), length)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(1), size)
            distances = index.distances(values)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "vector": [v.tobytes() for v in values],
                "pivot": distances.argmin(1).astype(np.int32), "distance": distances.min(1),
            })

    schema = "query_id long, id long, score double"
    if not len(index.pivots):
        found = data.sparkSession.createDataFrame([], schema)
        return _ranked(found, k, id_column)
    keyed = stored(data.mapInArrow(key, "id long, vector binary, pivot int, distance double"), "vectors")
    shares = [i / rings for i in range(1, rings)]
    bounds = {r.pivot: r.b for r in keyed.groupBy("pivot").agg(F.percentile_approx("distance", shares, 1000).alias("b")).collect()}
    limits = F.array(*(F.array(*map(F.lit, bounds.get(p, [0.0] * len(shares)))) for p in range(len(index.pivots))))
    ring = F.size(F.filter(F.element_at(limits, F.col("pivot") + 1), lambda b: b < F.col("distance")))
    keyed = keyed.withColumn("ring", ring)
    annuli = keyed.groupBy("pivot", "ring").agg(F.min("distance"), F.max("distance"), F.count("*")).orderBy("pivot", "ring").collect()
    index.annuli = np.array([[*a, -(-a[4] // block_rows)] for a in annuli], float)
    blocks = F.create_map(*(F.lit(int(x)) for a in index.annuli for x in (a[0] * rings + a[1], a[5])))
    block = F.pmod(F.xxhash64("id"), F.element_at(blocks, F.col("pivot") * rings + F.col("ring"))).cast("int")
    keyed = keyed.withColumn("block", block).select("pivot", "ring", "block", "id", "vector")

    def visits(first: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, values = batch.column(0).to_numpy(), matrix(batch.column(1), size)
                floors = np.full(len(ids), -np.inf) if first else batch.column(2).fill_null(-np.inf).to_numpy(zero_copy_only=False)
                distances = index.distances(values, queries=True)
                needed = index.first_annuli(distances, k + 1)
                if not first:
                    radius = np.sqrt(np.maximum((values**2).sum(1) + length - 2 * floors, 0))
                    needed = ~needed & (index.gaps(distances) <= (radius * (1 + 1e-9) + 1e-6)[:, None])
                for annulus, some in zip(index.annuli, needed.T):
                    if some.any():
                        for number in range(int(annulus[5])):
                            yield pa.RecordBatch.from_pydict({
                                "pivot": pa.array([int(annulus[0])], pa.int32()), "ring": pa.array([int(annulus[1])], pa.int32()),
                                "block": pa.array([number], pa.int32()), "ids": [ids[some].tobytes()],
                                "vectors": [values[some].tobytes()], "floors": [floors[some].tobytes()],
                            })

        return pack

    def search(block: pa.Table, packs: pa.Table) -> pa.Table:
        out = []
        if block.num_rows:
            ids = block["id"].to_numpy()
            values = np.frombuffer(b"".join(block["vector"].to_pylist())).reshape(-1, size)
            for own, asking, floors in zip(*(packs[c].to_pylist() for c in ("ids", "vectors", "floors"))):
                own, asking, floors = np.frombuffer(own, np.int64), np.frombuffer(asking).reshape(-1, size), np.frombuffer(floors)
                for a in range(0, len(own), 512):
                    scores = asking[a : a + 512] @ values.T
                    row, column = _best(scores, floors[a : a + 512], ids, own[a : a + 512], k)
                    out.append((own[a : a + 512][row], ids[column], scores[row, column]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    def searched(packs: DataFrame) -> DataFrame:
        place = ["pivot", "ring", "block"]
        found = keyed.groupBy(place).cogroup(packs.groupBy(place)).applyInArrow(search, schema)
        return _top(found, k)

    nearby = stored(searched(asked.mapInArrow(visits(first=True), _PACK)), "nearest")
    floors = nearby.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor")).dropDuplicates(["id"])
    bounded = asked.join(floors, "id", "left").select("id", "vector", "floor")
    further = searched(bounded.mapInArrow(visits(first=False), _PACK))
    return _ranked(nearby.drop("rank").unionByName(further.drop("rank")), k, id_column)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked(found: DataFrame, k: int, id_column: str) -> DataFrame:
    return _top(found, k).select("query_id", "rank", F.col("id").alias(id_column), "score")
