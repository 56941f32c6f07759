"""Mixing of sources to target weights by exact word budgets."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.llm.arrow_text import WORD_PATTERN


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    totals: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2.0
) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times all sizes.  No target exceeds ``most_epochs`` times its source's size; what is
    cut off goes to the others by weight until none is above.  The final level is found
    directly: in order of ceiling per weight, a source is below its ceiling if the budget
    left for it and all later ones does not lift it there, and the first such source,
    which has the highest of these levels, sets the level of all others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    ceiling = F.col("source_size") * F.lit(float(most_epochs))
    filled = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = totals.withColumn("weight", weight).withColumn("ceiling", ceiling).select(
        "*",
        (F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy())
         - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))).alias("left"),
        F.sum("weight").over(after).alias("open_weight"),
    )
    level = F.when(F.col("left") / F.col("open_weight") * F.col("weight") < F.col("ceiling"), F.col("left") / F.col("open_weight"))
    levels = levels.withColumn("level", F.max(level).over(Window.partitionBy()))
    target = F.least("ceiling", F.coalesce(F.col("level") * F.col("weight"), F.col("ceiling")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 17,
    rows_per_range: int = 20_000,
) -> DataFrame:
    """Say how many words of each document a weighted mix of the sources takes.

    Returns the id, ``source``, ``size``, ``source_size``, the source's ``target`` and
    ``taken``.  Every document gets a random key from a hash of its id.  A source is
    repeated whole as often as its target allows; the rest of the budget goes to its
    documents in key order, and the document at which it ends is taken in part, so that
    the taken words of a source are its target rounded to a whole word.

    The order inside a source is computed as distributed prefix sums: keys fall into
    ranges of about ``rows_per_range`` rows, sums of whole ranges are accumulated per
    source, and only rows of one range are sorted together, so a source that holds a
    third of all rows is spread over many tasks.

    Null sources are one source, ordered last.  Documents without words take nothing.
    Equal ids get equal keys; ties are ordered by size.  The result depends on ids,
    sources and sizes alone, so reruns agree.  An empty table gives no rows and other
    columns are ignored.
    """
    sized = documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 1).alias("key"),
    )
    rows = documents.count()
    bits = max(0, math.ceil(math.log2(max(1, rows / rows_per_range))))
    sized = sized.withColumn("range", F.shiftright("key", 63 - bits) if bits else F.lit(0).cast("long"))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    totals = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(totals, weights, share, most_epochs)
    plan = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("of_source"), F.col("range").alias("of_range"), "range_start", "source_size", "target"
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range"))
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", taken.alias("taken"))
