"""Exact and approximate quantiles of numeric columns, computed on executors.

Spark's exact ``percentile`` merges every distinct value of a column into one
task, which does not survive a large table.  :func:`exact_quantiles` instead:

1. takes a quantile sketch (``percentile_approx``) at ``p ± margin`` for each
   wanted fraction, bracketing the wanted ranks;
2. in one grouped aggregate, folds the values below each bracket into a single
   counted group and groups the values inside it (duplicates collapse into one
   row with a count, so a hot value costs one row);
3. ranks only the bracketed values to find the two neighbours of each wanted
   position and interpolates between them.

The brackets hold a small, bounded share of the rows (``2 * margin``).  If a
bracket ever misses its rank, that column is recomputed with Spark's exact
``percentile``, so the answer is exact in every case.

Quantile ``p`` of sorted ``v0..v(n-1)`` is ``v(k) + f * (v(k+1) - v(k))`` with
``k + f = p * (n - 1)`` (linear interpolation).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.checks import qcol

DEFAULT_ACCURACY = 100_000


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL values of the columns as ``(column_name, value double)`` rows."""
    pairs = [F.struct(F.lit(c).alias("column_name"), qcol(c).cast("double").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY) -> dict[str, dict]:
    """Exact interpolated quantiles per column.

    Returns ``{column: {"n", "min", "max", "mean", "quantiles": [...]}}`` (the
    quantiles are None for a column without values).
    """
    spark = df.sparkSession
    values = long_values(df, columns)
    margin = 4.0 / accuracy
    edges = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    stats = {
        r["column_name"]: r
        for r in values.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
            F.avg("value").alias("mean"), F.percentile_approx("value", edges, accuracy).alias("edges"),
        ).collect()
    }
    brackets = []
    for c in columns:
        s = stats.get(c)
        if s is None:
            continue
        n = s["n"]
        for qi, p in enumerate(probs):
            pos = p * (n - 1)
            k = int(math.floor(pos))
            lo = s["min"] if p - margin <= 0 else s["edges"][qi]
            hi = s["max"] if p + margin >= 1 else s["edges"][len(probs) + qi]
            brackets.append((c, qi, k, min(k + 1, n - 1), lo, hi))
    found: dict[tuple[str, int], tuple] = {}
    if brackets:
        br = literal_rows(spark, brackets, "column_name string, qi int, k long, k1 long, lo double, hi double")
        # Values below a bracket fold into one group (key -inf) per bracket, so one
        # grouped aggregate yields both the count below and the bracketed values,
        # and a running sum over the group keys gives absolute ranks.
        floor = F.lit(float("-inf"))
        counted = (values.join(F.broadcast(br), "column_name")
                   .where(F.col("value") <= F.col("hi"))
                   .withColumn("v", F.when(F.col("value") < F.col("lo"), floor).otherwise(F.col("value")))
                   .groupBy("column_name", "qi", "v").agg(F.count(F.lit(1)).alias("cnt")))
        w = Window.partitionBy("column_name", "qi").orderBy("v")
        ranked = (counted.withColumn("end", F.sum("cnt").over(w))
                  .withColumn("start", F.col("end") - F.col("cnt"))
                  .join(F.broadcast(br.select("column_name", "qi", "k", "k1")), ["column_name", "qi"]))
        inside = F.col("v") > floor
        picks = ranked.groupBy("column_name", "qi").agg(
            F.max(F.when(inside & (F.col("start") <= F.col("k")) & (F.col("k") < F.col("end")), F.col("v")))
            .alias("vk"),
            F.max(F.when(inside & (F.col("start") <= F.col("k1")) & (F.col("k1") < F.col("end")), F.col("v")))
            .alias("vk1"),
        )
        for r in picks.collect():
            found[(r["column_name"], r["qi"])] = (r["vk"], r["vk1"])
    out: dict[str, dict] = {}
    for c in columns:
        s = stats.get(c)
        if s is None:
            out[c] = {"n": 0, "min": None, "max": None, "mean": None, "quantiles": [None] * len(probs)}
            continue
        n = s["n"]
        qs = []
        missed = False
        for qi, p in enumerate(probs):
            vk, vk1 = found.get((c, qi), (None, None))
            if vk is None or vk1 is None:
                missed = True
                break
            f = p * (n - 1) - math.floor(p * (n - 1))
            qs.append(vk + f * (vk1 - vk) if f else vk)
        if missed:
            qs = _central_percentiles(df, c, probs)
        out[c] = {"n": n, "min": s["min"], "max": s["max"], "mean": s["mean"], "quantiles": qs}
    return out


def _central_percentiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float]:
    """Spark's exact percentile of one column (fallback when a bracket missed)."""
    row = df.agg(F.percentile(qcol(column).cast("double"), list(probs)).alias("q")).first()
    return list(row["q"])


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quantiles: each value is an actual column value whose
    rank is within ``n / accuracy`` of the wanted rank; ``n`` is exact."""
    values = long_values(df, columns)
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", list(probs), accuracy).alias("q"))
