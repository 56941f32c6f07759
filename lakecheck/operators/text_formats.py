"""Learn the usual formats of text columns, and a pattern for their checks.

The format of a value keeps its punctuation and white space, and writes each unbroken run of
letters as ``A`` and each digit as ``9``: ``123-45-6789`` has the format ``999-99-9999``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.operators.checks import qcol
from lakecheck.operators.profile import string_columns

USUAL_SHARE = 0.01


def text_format(value: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "A"), "[0-9]", "9")


def format_pattern(text: Column) -> Column:
    """A regular expression that matches exactly the texts of a format."""
    escaped = F.regexp_replace(text, r"([\\^$.|?*+()\[\]{}])", r"\\$1")
    return F.replace(F.replace(escaped, F.lit("9"), F.lit("[0-9]")), F.lit("A"), F.lit(r"\p{L}+"))


def learn_formats(df: DataFrame, usual_share: float = USUAL_SHARE) -> DataFrame | None:
    """One row per string column and format: its rows, their share, and the column's pattern.

    ``usual`` formats hold at least ``usual_share`` of a column's values, so there are at most
    ``1 / usual_share`` of them.  ``pattern``, matched against the whole text, accepts the usual
    formats and nothing else; it is NULL for columns without any.  Columns that hold only NULLs
    give no row, and tables without string columns give None.
    """
    columns = string_columns(df)
    if not columns:
        return None
    pairs = [F.struct(F.lit(c).alias("column_name"), text_format(qcol(c)).alias("format")) for c in columns]
    counted = df.select(F.inline(F.array(*pairs))).where("format is not null").groupBy("column_name", "format").agg(
        F.count("*").alias("value_count"))
    totals = counted.groupBy("column_name").agg(F.sum("value_count").alias("total"))
    shares = counted.join(totals, "column_name").withColumn("share", F.col("value_count") / F.col("total"))
    shares = shares.withColumn("usual", F.col("share") >= usual_share)
    patterns = shares.where("usual").groupBy("column_name").agg(
        F.array_join(F.array_sort(F.collect_list(format_pattern(F.col("format")))), "|").alias("pattern"))
    return shares.join(patterns, "column_name", "left").select("column_name", "format", "value_count", "share", "usual", "pattern")
