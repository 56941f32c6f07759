"""JSON response bodies held in a column: typed parsing and BI result envelopes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _variant_schema_to_ddl(text: str) -> str:
    """Turn a variant schema (``OBJECT<a: BIGINT, ...>``) into a from_json DDL type.

    Objects become structs and the narrow decimals variant inference picks
    become doubles.
    """
    ddl = text.replace("OBJECT<", "STRUCT<")
    return re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)


def infer_json_schema(df: DataFrame, column: str) -> str:
    """The merged schema of every JSON document in ``column``, as a DDL type string.

    One aggregate (``schema_of_variant_agg``) over the column; only the schema
    text comes back to the driver.
    """
    row = df.select(F.expr(f"schema_of_variant_agg(try_parse_json(`{column}`))").alias("s")).first()
    return _variant_schema_to_ddl(row["s"]) if row and row["s"] else "STRUCT<>"


def parse_json_payloads(df: DataFrame, column: str, schema: StructType | DataType | str | None = None,
                        into: str = "parsed") -> DataFrame:
    """Add ``into``: the JSON text of ``column`` as a typed value.

    With no schema it is inferred from all documents first.  Invalid JSON and
    missing fields give NULL.
    """
    target = schema if schema is not None else infer_json_schema(df, column)
    return df.withColumn(into, F.from_json(F.col(f"`{column}`"), target))


def unnest_result_rows(df: DataFrame, column: str = "parsed") -> DataFrame:
    """Rows of a BI query result envelope ``results[].tables[].rows[]``, one DataFrame row each.

    The row objects' fields become columns (their names as in the service's
    reply, such as ``Date[Year]``).
    """
    results = df.select(F.explode(F.col(column).getField("results")).alias("r"))
    tables = results.select(F.explode(F.col("r").getField("tables")).alias("t"))
    rows = tables.select(F.explode(F.col("t").getField("rows")).alias("row"))
    return rows.select("row.*")
