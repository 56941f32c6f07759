"""Rewrite a table that many small appends have scattered into few sorted files.

A table is a folder of versions with a log that names the complete ones; the latest is the
table.  Compaction writes the next version in full before it logs it, so readers see the old
table until then, and a run that breaks off changes nothing.  Old versions stay for queries
that still read them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.literal import literal_rows
from lakecheck.sinks.writers import write_append

LOG_SCHEMA = "version int, folder string"
FILE_BYTES = 256 * 1024 * 1024
SORT_BYTES = 512 * 1024 * 1024


def _latest(spark: SparkSession, root: str) -> tuple[int, str]:
    try:
        last = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/versions").orderBy(F.desc("version")).first()
    except AnalysisException:
        last = None
    return (last.version, last.folder) if last else (0, "first")


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    """The table as its latest complete version holds it."""
    return spark.read.parquet(f"{root}/{_latest(spark, root)[1]}")


def append_versioned(df: DataFrame, root: str) -> None:
    """Append rows to the latest version; not while a compaction runs."""
    write_append(df, f"{root}/{_latest(df.sparkSession, root)[1]}")


def unpacked_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes in memory: eight per column, and the text of columns without a fixed width."""
    fixed = (T.NumericType, T.BooleanType, T.DatetimeType)
    texts = [f.name for f in df.schema if not isinstance(f.dataType, fixed)]
    return sum((F.coalesce(F.octet_length(df[c].cast("string")), F.lit(0)) for c in texts), F.lit(8 * len(df.columns)).cast("long"))


def compact(spark: SparkSession, root: str, keys: Sequence[str], file_bytes: int = FILE_BYTES, sort_bytes: int = SORT_BYTES) -> DataFrame:
    """Rewrite the table in ascending order of ``keys`` across all files, and return it.

    Range partitioning gives every file a key range of its own; rows with equal keys share a
    file.  There are about as many files as ``file_bytes`` asks for, and never more than before.
    One task sorts the rows of a file, which take many times their stored size in memory, so
    files also hold no more than about ``sort_bytes`` of unpacked rows.
    """
    version, folder = _latest(spark, root)
    old = spark.read.parquet(f"{root}/{folder}")
    sizes = old.groupBy("_metadata.file_path", "_metadata.file_size").agg(F.sum(unpacked_bytes(old)).alias("unpacked"))
    files, stored, unpacked = sizes.agg(F.count("*"), F.sum("file_size"), F.sum("unpacked")).first()
    count = max(1, min(files, max(math.ceil((stored or 0) / file_bytes), math.ceil((unpacked or 0) / sort_bytes))))
    new = f"sorted-{uuid.uuid4().hex}"
    (old.repartitionByRange(count, *keys).sortWithinPartitions(*keys)
     .write.option("maxRecordsPerFile", 0).parquet(f"{root}/{new}"))
    literal_rows(spark, [(version + 1, new)], LOG_SCHEMA).write.mode("append").parquet(f"{root}/versions")
    return read_versioned(spark, root)


def row_positions(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row's place in a sorted table: ``position`` over all files and ``file_no``, both from 1.

    Only one row per file is ordered centrally and sent to every task; a row's place inside its
    file comes with the scan, so no rows are shuffled.  A file starts with its smallest keys.
    """
    placed = table.select(*keys, F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    start = F.collect_list(F.when(F.col("__row") == 0, F.struct(*keys)))[0]
    in_order = Window.orderBy("__start")
    files = placed.groupBy("__file").agg(F.count("*").alias("__rows"), start.alias("__start")).select(
        "__file", F.row_number().over(in_order).alias("file_no"), (F.sum("__rows").over(in_order) - F.col("__rows")).alias("__before"))
    return placed.join(F.broadcast(files), "__file").select((F.col("__before") + F.col("__row") + 1).alias("position"), "file_no", *keys)
