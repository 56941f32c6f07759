"""Loads of many tables that can break off anywhere and be retried.

Every attempt writes a table into a folder of its own, and a log names the folders that are
complete.  Readers follow the log, so rows that a broken attempt left behind are never seen,
whatever the file system keeps of them.  One loader at a time is assumed for each load id.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.layers import Lakehouse
from lakecheck.sinks.writers import check_schema_compatible, stored_schema

# A row without a table marks the start of an attempt.
LOG_SCHEMA = "load_id string, attempt int, table_name string, folder string"


def _log_path(lake: Lakehouse) -> str:
    return f"{lake.root.rstrip('/')}/load_log"


def load_log(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The log of all loads: ``load_id, attempt, table_name, folder``; empty before the first load."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(lake))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return literal_rows(spark, [], LOG_SCHEMA)


def _append_log(spark: SparkSession, lake: Lakehouse, *entry) -> None:
    literal_rows(spark, [entry], LOG_SCHEMA).write.mode("append").parquet(_log_path(lake))


def _completed(spark: SparkSession, lake: Lakehouse, table: str) -> list[Row]:
    return load_log(spark, lake).where(F.col("table_name") == table).collect()


def resume_load(spark: SparkSession, bronze: Mapping[str, DataFrame], lake: Lakehouse, load_id: str) -> None:
    """Append each bronze table whole to its silver table, in order, once per ``load_id``.

    After an error, call it again with the same id: tables that are complete stay as they are
    and the others are loaded.  Once all are complete, further calls change nothing.  Another
    id appends again.
    """
    entries = load_log(spark, lake).where(F.col("load_id") == load_id).collect()
    complete = {e.table_name for e in entries}
    todo = {name: df for name, df in bronze.items() if name not in complete}
    if not todo:
        return
    for name, df in todo.items():
        for earlier in _completed(spark, lake, name)[:1]:
            check_schema_compatible(df, stored_schema(spark, earlier.folder, fmt=lake.fmt), allow_new_columns=False)
    attempt = 1 + max((e.attempt for e in entries), default=0)
    _append_log(spark, lake, load_id, attempt, None, None)
    for name, df in todo.items():
        folder = f"{lake.silver(name)}/{uuid.uuid4().hex}"
        df.write.format(lake.fmt).save(folder)
        _append_log(spark, lake, load_id, attempt, name, folder)


def read_loaded(spark: SparkSession, lake: Lakehouse, table: str) -> DataFrame:
    """A silver table: the rows of every completed load of it."""
    folders = [e.folder for e in _completed(spark, lake, table)]
    if not folders:
        raise LookupError(f"no load of {table!r} is complete")
    return spark.read.format(lake.fmt).load(folders)


def load_report(spark: SparkSession, lake: Lakehouse, load_id: str) -> DataFrame:
    """Per table that the load completed: its rows in silver and the attempt that loaded it."""
    report = literal_rows(spark, [], "table_name string, row_count bigint, attempt int")
    for e in load_log(spark, lake).where((F.col("load_id") == load_id) & F.col("table_name").isNotNull()).collect():
        counted = read_loaded(spark, lake, e.table_name).agg(F.count(F.lit(1)).alias("row_count"))
        report = report.unionByName(counted.select(F.lit(e.table_name).alias("table_name"), "row_count", F.lit(e.attempt).alias("attempt")))
    return report
