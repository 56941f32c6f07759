"""Exact near-duplicate join of embeddings within a cosine distance.

Vectors are scaled to length one, where a cosine is a Euclidean distance.  Pivots divide
them into cells.  A vector is copied into every other cell whose boundary is closer than
the distance sought, so each cell finds all links of its own vectors by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.components import connected_components
from lakecheck.llm.tables import stored
from lakecheck.llm.vectors import dimension, matrix, sample_vectors, usable


def unit(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to length one, without overflow."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def cell_places(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a matrix of all cells that need it.

    If x in cell i and y in cell j are at most ``reach`` apart, the triangle inequality
    puts y at most twice that further from pivot i than from pivot j, and the line from
    x to y crosses the plane between both pivots, so y is within ``reach`` of the plane.
    """
    squares = np.maximum((vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T, 0)
    home = squares.argmin(1)
    nearest = squares[np.arange(len(home)), home][:, None]
    between = np.sqrt(np.maximum(((pivots[:, None] - pivots) ** 2).sum(2), 1e-300))[home]
    needed = (np.sqrt(squares) - np.sqrt(nearest) <= 2 * reach) & ((squares - nearest) / (2 * between) <= reach)
    needed[np.arange(len(home)), home] = True
    return home, needed


def local_roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column of a link matrix reaches inside the matrix."""
    largest = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, largest).min(1, initial=largest))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], largest).min(0, initial=largest))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def link_similar_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str = "label",
    cell_rows: int = 2048,
    most_pivots: int = 1024,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors of the same group link when their cosine, in double precision, is at least
    ``least_cosine``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the row
    with that id.  Ids are integers.

    Equal vectors of a group are compared once and counted as often as they occur.
    Cells hold about ``cell_rows`` vectors of a group; a larger cell is joined in blocks
    of that size.  A block reports link counts and one link per vector to the smallest
    id it reaches, never all pairs.

    Rows whose group is null, or whose vector is null, empty, zero or holds null or
    non-finite components, link with nothing.  A null id stays null in ``component_id``
    and its row links with nothing.  Shorter vectors count as ending in zeros.  An
    empty table gives no rows and other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(group_column).alias("group"), F.col(vector_column).alias("vector"))
    usual = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    able = rows.where(F.col("id").isNotNull() & F.col("group").isNotNull() & usual)
    distinct = stored(able.groupBy("group", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vectors")
    size = dimension(distinct, "vector")
    largest = distinct.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    pivots = sample_vectors(distinct, "vector", min(most_pivots, max(1, math.ceil(largest / cell_rows))), size)
    pivots = unit(pivots) if len(pivots) else pivots
    reach = math.sqrt(2 - 2 * least_cosine) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = unit(matrix(batch.column(3), size))
            home, needed = cell_places(values, pivots, reach)
            row, cell = np.nonzero(needed)
            packed = pa.array([v.tobytes() for v in values])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in range(3)), pa.array(cell.astype(np.int32)), pa.array(home[row] == cell), packed.take(pa.array(row))],
                ["group", "rep", "copies", "cell", "home", "vector"],
            )

    kind = distinct.schema["group"].dataType.simpleString()
    placed = stored(
        distinct.select("group", "rep", "copies", "vector").mapInArrow(
            assign, f"group {kind}, rep long, copies long, cell int, home boolean, vector binary"), "cells")
    parts = placed.groupBy("group", "cell").agg(
        F.ceil(F.count_if("home") / cell_rows).cast("int").alias("left_parts"), F.ceil(F.count("*") / cell_rows).cast("int").alias("right_parts"))
    cut = placed.join(parts, ["group", "cell"]).where("left_parts > 0")
    own_left = F.when(F.col("home"), F.pmod(F.xxhash64("rep"), F.col("left_parts"))).cast("int")
    own_right = F.pmod(F.xxhash64("rep", F.lit(1)), F.col("right_parts")).cast("int")
    blocks = F.array_union(
        F.when(F.col("home"), F.transform(F.sequence(F.lit(0), F.col("right_parts") - 1), lambda r: F.struct(F.col("own_left").alias("l"), r.alias("r")))
               ).otherwise(F.array().cast("array<struct<l:int,r:int>>")),
        F.transform(F.sequence(F.lit(0), F.col("left_parts") - 1), lambda left: F.struct(left.alias("l"), F.col("own_right").alias("r"))),
    )
    cut = cut.withColumn("own_left", own_left).withColumn("own_right", own_right).withColumn("block", F.explode(blocks)).select(
        "group", "cell", F.col("block.l").alias("l"), F.col("block.r").alias("r"), "rep", "copies", "vector",
        F.coalesce(F.col("own_left") == F.col("block.l"), F.lit(False)).alias("is_left"), (F.col("own_right") == F.col("block.r")).alias("is_right"))

    def join_block(block: pa.Table) -> pa.Table:
        ids, copies = block["rep"].to_numpy(), block["copies"].to_numpy()
        values = np.frombuffer(b"".join(block["vector"].to_pylist())).reshape(-1, size)
        left, right = np.flatnonzero(block["is_left"].to_numpy()), np.flatnonzero(block["is_right"].to_numpy())
        linked = (values[left] @ values[right].T >= least_cosine) & (ids[left][:, None] != ids[right])
        links = linked @ copies[right]
        some_left, some_right = linked.any(1), linked.any(0)
        roots = local_roots(linked[some_left][:, some_right], ids[left][some_left], ids[right][some_right])
        return pa.table({
            "rep": np.concatenate([ids[left][some_left], ids[right][some_right]]),
            "links": np.concatenate([links[some_left], np.zeros(int(some_right.sum()), np.int64)]),
            "root": np.concatenate(roots),
        })

    found = stored(cut.groupBy("group", "cell", "l", "r").applyInArrow(join_block, "rep long, links long, root long"), "links")
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = distinct.join(counts, "rep", "left").join(components, F.col("rep") == F.col("node"), "left").select(
        F.col("group").alias("of_group"), F.col("vector").alias("of_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    same = F.col("id").isNotNull() & (F.col("group") == F.col("of_group")) & (F.col("vector") == F.col("of_vector"))
    return rows.join(classes, same, "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))
