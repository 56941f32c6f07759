"""Checks of a table's schema.  They read only the schema, never the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows


def spark_type_name(df: DataFrame, column: str) -> str | None:
    """Spark type class name of a top-level column (``IntegerType``), or None."""
    for f in df.schema.fields:
        if f.name == column:
            return type(f.dataType).__name__
    return None


def column_exists_report(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per name: whether a top-level column has exactly that name."""
    present = set(df.columns)
    rows = [(n, n in present) for n in names]
    return literal_rows(df.sparkSession, rows, "column_name string, success boolean")


def column_type_report(df: DataFrame, expected: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per (column, expected type class name) with the observed type."""
    rows = []
    for column, type_name in expected:
        observed = spark_type_name(df, column)
        rows.append((column, type_name, observed, observed is not None and observed == type_name))
    return literal_rows(
        df.sparkSession, rows, "column_name string, expected_type string, observed_type string, success boolean"
    )


def column_set_report(df: DataFrame, columns: Iterable[str], exact_modes=(False, True)) -> DataFrame:
    """Compare the column names with a set, once per ``exact`` mode.

    ``missing`` lists wanted names absent from the table, ``extra`` the table's
    columns outside the set, both sorted.  Without ``exact`` only missing names
    fail the check.
    """
    wanted = set(columns)
    present = set(df.columns)
    missing = sorted(wanted - present)
    extra = sorted(present - wanted)
    rows = [(exact, not missing and (not exact or not extra), missing, extra) for exact in exact_modes]
    return literal_rows(
        df.sparkSession, rows, "exact boolean, success boolean, missing array<string>, extra array<string>"
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (one scan, no columns read) and the column list in table order."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("columns")
    )
