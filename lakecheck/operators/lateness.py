"""How late deliveries complete the figures of a month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.operators.layers import RUN_COLUMN

RUN_DAY = "yyyy/MM/dd"


def completeness_by_month(df: DataFrame, key: str, date: str, ages: Sequence[int], run: str = RUN_COLUMN) -> DataFrame:
    """Per month of ``date`` and age in days: lines, how many had arrived at that age, and their share.

    A line is one ``key`` with its earliest date; it arrived on the day of its first run.  Later
    deliveries of the same line don't count, and a run whose name begins with no date never
    arrived.
    """
    first = df.groupBy(key).agg(F.min(date).alias("dated"), F.min(run).alias("run"))
    delay = F.date_diff(F.to_date(F.try_to_timestamp(F.substring("run", 1, len(RUN_DAY)), F.lit(RUN_DAY))), F.col("dated"))
    months = first.groupBy(F.trunc("dated", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(delay <= age).alias(f"arrived_{age}") for age in ages])
    by_age = F.array(*[F.struct(F.lit(age).alias("age_days"), F.col(f"arrived_{age}").alias("arrived")) for age in ages])
    return months.select("month", "lines", F.inline(by_age)).select(
        "month", "age_days", "lines", "arrived", (F.col("arrived") / F.col("lines")).alias("share"))
