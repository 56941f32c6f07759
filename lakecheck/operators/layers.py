"""Bronze → silver → gold loads of a star schema.

Bronze tables carry the run folder name (``yyyy/MM/dd/HH_mm_ss``) of the
delivery each row arrived in.  A *run's delivery* of such a table is its rows
with that run; a table without the run column is a snapshot table, delivered
whole.

* Incremental loads append deliveries to silver, never de-duplicating.
* Full loads replace each silver table, rows and schema, with one delivery.
* Publishing copies silver to gold under business names, with the sales fact
  partitioned by invoice date.

Gold tables that streams also write carry a last partition column
``load_id``: batch loads use a constant, each micro-batch its own id, and
micro-batches are written with dynamic partition overwrite, so a replayed
batch replaces its own files instead of adding rows twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows
from lakecheck.sources.files import run_filter
from lakecheck.sinks.writers import (
    check_schema_compatible,
    store_small,
    stored_schema,
    write_append,
    write_overwrite,
    write_partitioned,
    write_snapshot,
)

RUN_COLUMN = "run_path"
LOAD_ID = "load_id"
BATCH_LOAD_ID = "batch"
INCREMENTAL = "incremental_load"
FULL = "full_load"

# Silver to gold table names of the wholesale model: dimensions drop their
# prefix, the sales fact becomes Sales.
GOLD_NAMES = {
    "dim_city": "City",
    "dim_customer": "Customer",
    "dim_date": "Date",
    "dim_stock_item": "StockItem",
    "fact_sale": "Sales",
}
GOLD_PARTITIONS = {"Sales": ("InvoiceDateKey",)}


@dataclass(frozen=True)
class Lakehouse:
    """Folder layout of one lake: ``<root>/<layer>/<table>``."""

    root: str
    gold_partitions: Mapping[str, Sequence[str]] = field(default_factory=lambda: dict(GOLD_PARTITIONS))
    fmt: str = "parquet"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def silver(self, table: str) -> str:
        return self.path("silver", table)

    def gold(self, table: str) -> str:
        return self.path("gold", table)


def delivery(bronze: DataFrame, runs: Sequence[str] | DataFrame) -> DataFrame:
    """Rows of the listed runs, once per listing (a run listed twice comes twice).

    A literal list becomes a run filter that reaches the Parquet scan (row
    groups of other runs are skipped); a run listed more than once is then
    joined with its listing count.  A listing given as a DataFrame (one row
    per listing in ``run_path``) is joined; read from a stored table, its size
    is known at planning time, so a small one is broadcast and bronze rows are
    not shuffled.
    Tables without a run column are snapshot tables, delivered whole.
    """
    if RUN_COLUMN not in bronze.columns:
        return bronze
    if isinstance(runs, DataFrame):
        return bronze.join(runs.select(RUN_COLUMN), RUN_COLUMN, "inner").select(*bronze.columns)
    counts = Counter(runs)
    selected = bronze.where(run_filter(sorted(counts), RUN_COLUMN))
    repeated = {run: n for run, n in counts.items() if n > 1}
    if not repeated:
        return selected
    extra = [run for run, n in repeated.items() for _ in range(n - 1)]
    again = bronze.where(run_filter(sorted(repeated), RUN_COLUMN)).join(
        F.broadcast(literal_rows(bronze.sparkSession, [(r,) for r in extra], f"{RUN_COLUMN} string")),
        RUN_COLUMN).select(*bronze.columns)
    return selected.unionByName(again)


def load_incremental(spark: SparkSession, bronze: Mapping[str, DataFrame], lake: Lakehouse,
                     runs: Sequence[str] | DataFrame) -> None:
    """Append the deliveries of ``runs`` of every bronze table to silver.

    No de-duplication: repeats inside a delivery, re-deliveries in later runs
    and runs listed twice are all stored.  Snapshot tables (without a run
    column) are appended once per call.  Every table's schema is checked
    against silver before anything is written.  A listing given as a DataFrame
    is stored in the lake first.
    """
    if isinstance(runs, DataFrame):
        runs = store_small(runs.select(RUN_COLUMN), lake.path("load_listings", uuid.uuid4().hex))
    deliveries = {name: delivery(df, runs) for name, df in bronze.items()}
    for name, df in deliveries.items():
        check_schema_compatible(df, stored_schema(spark, lake.silver(name), fmt=lake.fmt), allow_new_columns=False)
    for name, df in deliveries.items():
        write_append(df, lake.silver(name), fmt=lake.fmt)


def load_full(spark: SparkSession, bronze: Mapping[str, DataFrame], lake: Lakehouse, run: str) -> None:
    """Replace every silver table, rows and schema, with the delivery of one run."""
    for name, df in bronze.items():
        write_overwrite(delivery(df, [run]), lake.silver(name), fmt=lake.fmt)


def load(spark: SparkSession, bronze: Mapping[str, DataFrame], lake: Lakehouse, runs: Sequence[str],
         load_type: str) -> None:
    """Run a load of the given type over the listed runs.

    ``incremental_load`` appends all runs in one load, so snapshot tables come
    once; ``full_load`` replaces, one run after another.  Any other type is an
    error rather than a silent overwrite.
    """
    if load_type == INCREMENTAL:
        load_incremental(spark, bronze, lake, runs)
    elif load_type == FULL:
        for run in runs:
            load_full(spark, bronze, lake, run)
    else:
        raise ValueError(f"unknown load type {load_type!r}; use {INCREMENTAL!r} or {FULL!r}")


def read_silver(spark: SparkSession, lake: Lakehouse, table: str) -> DataFrame:
    return spark.read.format(lake.fmt).load(lake.silver(table))


def read_gold(spark: SparkSession, lake: Lakehouse, table: str) -> DataFrame:
    """A gold table's rows, without the ``load_id`` bookkeeping column."""
    df = spark.read.format(lake.fmt).load(lake.gold(table))
    return df.drop(LOAD_ID) if LOAD_ID in df.columns else df


def write_gold(df: DataFrame, lake: Lakehouse, table: str) -> None:
    """Overwrite a gold table; partitioned tables get the batch ``load_id``."""
    keys = tuple(lake.gold_partitions.get(table, ()))
    if keys:
        write_partitioned(df.withColumn(LOAD_ID, F.lit(BATCH_LOAD_ID)), lake.gold(table), (*keys, LOAD_ID),
                          fmt=lake.fmt)
    else:
        write_overwrite(df, lake.gold(table), fmt=lake.fmt)


def publish_gold(spark: SparkSession, lake: Lakehouse, mapping: Mapping[str, str] = GOLD_NAMES) -> DataFrame:
    """Copy silver tables to gold under business names, columns unchanged.

    Returns one row per gold table read back: gold_table, silver_table,
    row_count, partition_column (NULL when unpartitioned) and partitions
    (distinct partition values, 0 when unpartitioned).
    """
    for silver_name, gold_name in mapping.items():
        write_gold(read_silver(spark, lake, silver_name), lake, gold_name)
    reports = []
    for silver_name, gold_name in mapping.items():
        gold = read_gold(spark, lake, gold_name)
        keys = tuple(lake.gold_partitions.get(gold_name, ()))
        if keys:
            counted = gold.agg(F.count(F.lit(1)).alias("row_count"),
                               F.count_distinct(*[F.col(k) for k in keys]).alias("partitions"))
            part_col = ",".join(keys)
        else:
            counted = gold.agg(F.count(F.lit(1)).alias("row_count"), F.lit(0).cast("bigint").alias("partitions"))
            part_col = None
        reports.append(counted.select(
            F.lit(gold_name).alias("gold_table"), F.lit(silver_name).alias("silver_table"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.lit(part_col).cast("string").alias("partition_column"),
            F.col("partitions").cast("bigint").alias("partitions")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def snapshot_name(at: dt.datetime, name: str, table: str) -> str:
    """``yyyyMMdd-HHmmss_<name>_<table>``."""
    return f"{at:%Y%m%d-%H%M%S}_{name}_{table}"


def snapshot_tables(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, name: str,
                    at: dt.datetime) -> DataFrame:
    """Compressed point-in-time copies that never overwrite an earlier snapshot.

    Returns one row per copy: snapshot_name, source_table and the row count
    read back from the copy.
    """
    written = []
    for table_name, df in tables.items():
        snap = snapshot_name(at, name, table_name)
        write_snapshot(df, f"{folder.rstrip('/')}/{snap}")
        written.append((snap, table_name))
    counts = []
    for snap, table_name in written:
        counts.append(spark.read.parquet(f"{folder.rstrip('/')}/{snap}").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(snap).alias("snapshot_name"), F.lit(table_name).alias("source_table"),
                              F.col("row_count").cast("bigint").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_tables(spark: SparkSession, definitions: Mapping[str, DataFrame], folder: str, log_path: str,
                   only: Sequence[str] | None = None, refresh_id: str | None = None,
                   at: dt.datetime | None = None) -> DataFrame:
    """Fully recompute the selected model tables and append one log row per table.

    Each definition is a DataFrame over gold; it is evaluated and written over
    the model table.  The log row records the refresh id, table, row count,
    status and time; a failing table is logged as failed and the others still
    refresh.
    """
    refresh_id = refresh_id or uuid.uuid4().hex
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    selected = [n for n in definitions if only is None or n in only]
    log_rows = []
    for table_name in selected:
        path = f"{folder.rstrip('/')}/{table_name}"
        try:
            write_overwrite(definitions[table_name], path)
            status, error = "completed", None
        except Exception as exc:  # a failed table is logged; the others still refresh
            status, error = "failed", f"{type(exc).__name__}: {exc}"
        log_rows.append((refresh_id, table_name, path, status, error, at))
    log = literal_rows(
        spark, log_rows, "refresh_id string, table_name string, path string, status string, error string, "
                  "refreshed_at timestamp_ntz")
    log.coalesce(1).write.mode("append").parquet(log_path)
    return log
