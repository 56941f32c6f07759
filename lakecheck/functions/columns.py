"""Column functions shared by loads and streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.literal import ntz_literal


def format_utc_offset(seconds: Column) -> Column:
    """UTC offset in hours as text: ``+`` only when positive, at least one fraction digit.

    3600 gives ``+1.0``, 0 gives ``0.0``, -18000 gives ``-5.0``, 20700 gives
    ``+5.75``.
    """
    hours = (seconds / F.lit(3600.0)).cast("string")
    return F.when(seconds.isNull(), None).when(seconds > 0, F.concat(F.lit("+"), hours)).otherwise(hours)


def first_element(array: Column, field: str | None = None) -> Column:
    """The first element of an array (or one of its fields); NULL when the array is empty."""
    head = F.get(array, 0)
    return head.getField(field) if field else head


def stamp_load_time(df: DataFrame, at: dt.datetime | None = None, column: str = "load_time") -> DataFrame:
    """Add the processing time, fixed by the caller or taken when the query runs."""
    value = ntz_literal(at) if at is not None else F.localtimestamp()
    return df.withColumn(column, value)


def restamp_dates(df: DataFrame, as_of: dt.date | None = None,
                  invoice: str = "InvoiceDateKey", delivery: str = "DeliveryDateKey") -> DataFrame:
    """Set the invoice date to the processing date and the delivery date to the day after.

    Pass ``as_of`` so that a replayed micro-batch stamps the same date.
    """
    day = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return df.withColumns({invoice: day, delivery: F.date_add(day, 1)})


def filter_in_set(df: DataFrame, column: str, values) -> DataFrame:
    """Keep rows whose ``column`` is in a set: a list of literals, or a DataFrame of values.

    A DataFrame of values is applied as a left-semi join (its size decides
    between broadcast and shuffle at run time).
    """
    if isinstance(values, DataFrame):
        key = values.columns[0]
        return df.join(values.select(F.col(key).alias(column)).distinct(), column, "left_semi")
    return df.where(F.col(column).isin(list(values)))


def flatten_paths(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Project nested fields (``a.b.c``) to flat, renamed columns: ``{new_name: path}``."""
    return df.select(*[F.col(path).alias(name) for name, path in mapping.items()])


def explode_with_position(df: DataFrame, array_column: str, position: str = "pos", element: str = "element",
                          keep: list[str] | None = None) -> DataFrame:
    """One row per array element, numbered from 0, with the parent columns repeated.

    An empty or NULL array gives no rows.
    """
    parents = keep if keep is not None else [c for c in df.columns if c != array_column]
    return df.select(*parents, F.posexplode(F.col(array_column)).alias(position, element))


def limit_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable top-``n`` (planned as a top-k, not a full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def sort_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort ascending on several keys (text sorts by code point: month names sort Apr, Aug, Dec...)."""
    return df.orderBy(*keys)
