"""Key columns: how often each key occurs, and whether child keys find exactly one parent.

Both reports start from the rows per (column, value) of all key columns of a
table: one scan, combined before a narrow shuffle, so that a key holding a
large share of the rows costs one row per task.  Keys compare as text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.checks import qcol


def exact_text(field: T.StructField) -> Column:
    """A column's values as text, such that two texts are equal just when the values are."""
    value = qcol(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(value == 0, F.lit("0.0")).otherwise(value.cast("string"))  # -0.0 equals 0.0
    if isinstance(field.dataType, T.BinaryType):
        return F.hex(value)
    if isinstance(field.dataType, (T.StructType, T.ArrayType)):
        return F.when(value.isNotNull(), F.to_json(F.struct(value), {"ignoreNullFields": "false"}))
    return value.cast("string")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per column and value: ``column_name, value, rows``."""
    pairs = [F.struct(F.lit(c).alias("column_name"), exact_text(df.schema[c]).alias("value")) for c in columns]
    return df.select(F.inline(F.array(*pairs))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def _one_row_per_column(df: DataFrame, columns: Sequence[str], counted: DataFrame) -> DataFrame:
    """``counted`` with a row for every column, also when the table is empty."""
    return literal_rows(df.sparkSession, [(c,) for c in columns], "column_name string").join(
        counted, "column_name", "left").fillna(0)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, exactly: ``row_count, null_count`` and ``distinct_count`` (of non-NULL values)."""
    counted = value_counts(df, columns).groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"))
    return _one_row_per_column(df, columns, counted)


def key_skew(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, distinct values, and the count and share of the most frequent value."""
    known = F.col("value").isNotNull()
    counted = value_counts(df, columns).groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(~known, F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"), F.max(F.when(known, F.col("rows"))).alias("top_count"))
    return _one_row_per_column(df, columns, counted).withColumn(
        "top_share", F.try_divide(F.col("top_count"), F.col("row_count") - F.col("null_count")))


def relationship_report(child: DataFrame, parents: Mapping[str, tuple[str, DataFrame, Column]]) -> DataFrame:
    """Check each child column against its parent: ``{child column: (parent name, parent, parent key)}``.

    Orphans are rows whose key no parent row has (NULL keys are none); repeated
    keys match several parent rows and would multiply rows in a join.
    """
    matches = None
    for column, (_, parent, key) in parents.items():
        counted = parent.groupBy(F.lit(column).alias("column_name"), key.cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("matches"))
        matches = counted if matches is None else matches.unionByName(counted)
    columns = list(parents)
    orphan = F.col("value").isNotNull() & F.col("matches").isNull()
    counted = value_counts(child, columns).join(matches, ["column_name", "value"], "left").groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_rows"),
        F.sum(F.when(orphan, F.col("rows"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"),
        F.count_if(F.col("matches") > 1).alias("repeated_keys"))
    names = F.create_map(*[F.lit(x) for column, (name, _, _) in parents.items() for x in (column, name)])
    return _one_row_per_column(child, columns, counted).select(
        F.col("column_name").alias("child_column"), names[F.col("column_name")].alias("parent_table"), "row_count",
        "null_rows", "orphan_rows", "orphan_keys", "repeated_keys",
        ((F.col("orphan_rows") == 0) & (F.col("repeated_keys") == 0)).alias("success"))
