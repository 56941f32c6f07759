"""Small summaries of deliveries that merge into the profile of the whole table.

A summary holds, for one period and column, the exact number of values, a sketch of the
distinct values and a sketch of their ranks.  It is made from that period's rows alone, in one
scan with map-side combining, and takes some kilobytes whatever the number of rows.  The
profile of all periods so far comes from merging summaries: no stored row is read again.

Errors: distinct counts lie within about 1% (standard error), ranks within about 0.5% of the
number of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.operators.checks import qcol
from lakecheck.sinks.writers import write_partitioned

SUMMARY_SCHEMA = "column_name string, non_null bigint, nans bigint, distinct_sketch binary, rank_sketch binary, period string"
DISTINCT_SIZE = 14  # log2 of the registers of a distinct sketch: 0.8% standard error
RANK_SIZE = 800  # values kept per level of a rank sketch
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _summary(name: str) -> Column:
    """One column's summary.  Sketches pass over NaN, so it enters the rank sketch as the largest number."""
    value = qcol(name).cast("double")
    is_nan = F.isnan(value)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(value).alias("non_null"),
        F.count_if(is_nan).alias("nans"),
        F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(qcol(name))), F.lit(DISTINCT_SIZE)).alias("distinct_sketch"),
        F.kll_sketch_agg_double(F.when(is_nan, F.lit(float("inf"))).otherwise(value), F.lit(RANK_SIZE)).alias("rank_sketch"))


def store_summaries(rows: DataFrame, period: Column, columns: Sequence[str], path: str) -> None:
    """Summarise numeric columns per period; only the periods found in ``rows`` are written.

    A period that is summarised again replaces its own summary, so ``rows`` must hold all of it.
    """
    summaries = rows.groupBy(period.alias("period")).agg(F.array(*map(_summary, columns)).alias("summaries"))
    write_partitioned(summaries.select(F.inline("summaries"), "period"), path, ("period",), dynamic=True)


def _quantile(p: float) -> Column:
    """The value at fraction ``p`` of all values; NULL without values."""
    is_nan = F.lit(p) * F.col("non_null") > F.col("non_null") - F.col("nans")
    return (F.when(F.col("non_null") == 0, F.lit(None)).when(is_nan, F.lit(float("nan")))
            .otherwise(F.kll_sketch_get_quantile_double("rank_sketch", F.lit(p))))


def running_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per period and column: the profile of all rows up to and including that period.

    The window holds one summary per period, so its size follows the calendar, not the data.
    """
    so_far = Window.partitionBy("column_name").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(
        "period", "column_name",
        F.sum("non_null").over(so_far).alias("non_null"),
        F.sum("nans").over(so_far).alias("nans"),
        F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct_sketch"),
        F.kll_merge_agg_double("rank_sketch").over(so_far).alias("rank_sketch"))
    return merged.select(
        "period", "column_name", "non_null", F.hll_sketch_estimate("distinct_sketch").alias("approx_distinct"),
        *[_quantile(p).alias(name) for name, p in QUARTILES.items()])
