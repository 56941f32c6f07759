"""Small DataFrames of known rows, built from literals on the JVM.

Results, suites, profiles and brackets are a handful of rows computed on the
driver.  ``spark.createDataFrame`` of a Python list would ship them through
Python workers; these frames are literal projections instead, so every plan
of the library stays on the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(schema: str | T.StructType) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)


def literal(value, dtype: T.DataType) -> Column:
    """A literal of the given Spark type."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.array(*[literal(v, dtype.elementType) for v in value]).cast(dtype)
    if isinstance(dtype, T.StructType):
        return F.struct(*[literal(v, f.dataType).alias(f.name) for v, f in zip(value, dtype.fields)])
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)) and isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    if isinstance(dtype, T.DateType) and isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: str | T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples in schema order) with the given schema."""
    struct_type = _schema(schema)
    names = [f.name for f in struct_type.fields]

    def row_struct(row) -> Column:
        return F.struct(*[literal(v, f.dataType).alias(f.name) for v, f in zip(row, struct_type.fields)])

    one = spark.range(1)
    if not rows:
        return one.select(F.inline(F.array(row_struct([None] * len(names))))).where(F.lit(False))
    return one.select(F.inline(F.array(*[row_struct(r) for r in rows]))).select(*names)


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal with the same wall-clock time, whatever the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
