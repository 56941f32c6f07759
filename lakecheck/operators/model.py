"""Star-schema queries: attach dimensions, summarise measures, pick latest runs.

Joins are plain equi-joins on surrogate keys.  Catalyst broadcasts a dimension
when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
AQE re-checks the real size at run time; above it the join shuffles, and AQE's
skew handling splits hot fact keys (such as the "Unknown" customer 0) across
several tasks.  No dimension is broadcast without that size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimension:
    """A dimension to attach: its table, the fact key, its own key and the columns to take."""

    table: DataFrame
    fact_key: str
    dim_key: str
    columns: Sequence[str]


def star_join(fact: DataFrame, dimensions: Sequence[Dimension], how: str = "left") -> DataFrame:
    """Attach dimension attributes to every fact row.

    With ``how="left"`` a fact row whose key has no dimension row keeps NULL
    attributes.  Dimension keys are expected unique, so no fact row is
    multiplied.  Only the named dimension columns are read.
    """
    out = fact
    for i, d in enumerate(dimensions):
        key = f"__dim{i}_key"
        dim = d.table.select(F.col(d.dim_key).alias(key), *d.columns)
        out = out.join(dim, out[d.fact_key] == dim[key], how).drop(key)
    return out


def year_range(column: str, year: int) -> Column:
    """Dates of one calendar year as a range, which Parquet statistics can prune.

    (``year(c) = y`` would not be pushed down to the scan.)
    """
    start = dt.date(year, 1, 1)
    end = dt.date(year + 1, 1, 1)
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))


def orders_by_month(lines: DataFrame, dates: DataFrame, year: int, *, date_column: str = "Order_Date",
                    order_column: str = "Sales_Order_Document_Number") -> DataFrame:
    """Distinct orders per month name of one year, through the date dimension.

    Output columns follow the BI model's naming: ``Date[Year]``,
    ``Date[MonthNameShort]`` and the measure ``[# Orders]``; months without
    orders are omitted.  Rows are sorted by year then month name (``Apr``
    first), as the model's query orders them.
    """
    in_year = lines.where(year_range(date_column, year)).select(date_column, order_column)
    days = dates.where(F.col("Year") == year).select("Date", "Year", "MonthNameShort")
    joined = in_year.join(days, in_year[date_column] == days["Date"], "inner")
    return (
        joined.groupBy("Year", "MonthNameShort")
        .agg(F.count_distinct(order_column).cast("bigint").alias("[# Orders]"))
        .select(F.col("Year").cast("bigint").alias("Date[Year]"),
                F.col("MonthNameShort").alias("Date[MonthNameShort]"), "[# Orders]")
        .orderBy("Date[Year]", "Date[MonthNameShort]")
    )


def orders_by_product_type(lines: DataFrame, products: DataFrame, *, order_column: str = "Sales_Order_Document_Number",
                           product_key: str = "Product_Key", type_column: str = "Product_Type") -> DataFrame:
    """Distinct orders per product type (NULL type included).

    Product keys in the product master are text that may carry stray white
    space; a line matches a product whose key, trimmed, equals the line's key
    written in decimal.
    """
    keyed_products = products.select(
        F.regexp_replace(F.col(product_key), r"^\s+|\s+$", "").alias("__key"), F.col(type_column)
    )
    keyed_lines = lines.select(F.col(product_key).cast("string").alias("__key"), order_column)
    return (
        keyed_lines.join(keyed_products, "__key", "inner")
        .groupBy(type_column)
        .agg(F.count_distinct(order_column).cast("bigint").alias("[# Orders]"))
    )


def summarize(fact: DataFrame, by: Sequence[str], measures: Mapping[str, Column],
              filters: Sequence[Column] = ()) -> DataFrame:
    """Named measures per combination of attributes; groups without facts are omitted."""
    for f in filters:
        fact = fact.where(f)
    return fact.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])


def latest_per_key(history: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The latest row of each key by the given ordering (first in ``order`` wins)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return history.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def merge_deliveries(current: DataFrame | None, deliveries: DataFrame, key: str, version: str) -> DataFrame:
    """Merge deliveries into a current table: the rows of each key's greatest ``version``, equal rows once.

    The order in which deliveries are merged does not matter, and merging one
    again changes nothing.
    """
    rows = deliveries if current is None else current.unionByName(deliveries)
    newest = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return rows.withColumn("__place", F.rank().over(newest)).where("__place = 1").drop("__place").distinct()


def valid_versions(facts: DataFrame, versions: DataFrame, key: str, entity: str, on: str,
                   keep: Sequence[str]) -> DataFrame:
    """Add ``valid_version``: the dimension row of the fact's entity that was valid on the date ``on``.

    ``key`` names one version and ``entity`` what it is a version of.  A version
    is valid from ValidFrom up to, not including, ValidTo; of several the one
    with the latest start, then the greatest key, counts.  The history of one
    entity travels as one array, so facts are never multiplied.
    """
    history = versions.groupBy(entity).agg(F.sort_array(
        F.collect_list(F.struct("ValidFrom", key, "ValidTo", *keep)), asc=False).alias("__history"))
    day = F.col(on).cast("timestamp_ntz")
    valid = F.filter("__history", lambda v: (v["ValidFrom"] <= day) & (day < v["ValidTo"]))
    return (facts.join(versions.select(key, entity), key, "left").join(history, entity, "left")
            .withColumn("valid_version", F.get(valid, F.lit(0))).drop("__history", entity))
