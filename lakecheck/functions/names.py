"""Safe column names for raw CSV and ERP headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecheck.functions.literal import literal_rows


class ColumnNameCollision(ValueError):
    """Two source columns map to the same normalised name."""


def normalize_name(name: str) -> str:
    """Normalise one header, keeping case.

    In order: each space and ``-`` becomes ``_``; ``#`` and ``&`` are dropped;
    then each ``__`` becomes ``_`` in a single left-to-right pass, so
    ``A - B`` gives ``A__B``.
    """
    out = name.replace(" ", "_").replace("-", "_")
    out = out.replace("#", "").replace("&", "")
    return out.replace("__", "_")


def normalized_names(columns: list[str]) -> list[str]:
    """Normalised names for a column list; raises on collisions."""
    names = [normalize_name(c) for c in columns]
    seen: dict[str, str] = {}
    for original, new in zip(columns, names):
        if new in seen:
            raise ColumnNameCollision(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its normalised name; data unchanged."""
    return df.toDF(*normalized_names(df.columns))


def column_name_mapping(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rename each table's columns and report, per column, table_name, position, original and new name.

    Only schemas are involved (the renamed tables are projections of the
    originals), so this runs no job over the data; colliding names raise
    :class:`ColumnNameCollision`.
    """
    rows = []
    for table_name, df in tables.items():
        renamed = normalize_column_names(df)
        for position, (original, new) in enumerate(zip(df.columns, renamed.columns), start=1):
            rows.append((table_name, position, original, new))
    return literal_rows(
        spark, rows, "table_name string, position int, original_name string, normalized_name string"
    )
