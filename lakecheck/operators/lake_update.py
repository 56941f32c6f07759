"""Bring an existing lake up to date with the deliveries that it lacks.

Silver gets the runs it never loaded.  Gold is then made equal to silver again by
rewriting only the partitions in which the two differ.  Both steps look at what is
stored, not at what an earlier call planned, so a call that broke off is completed by the
next one, and a call without new deliveries writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.layers import BATCH_LOAD_ID, LOAD_ID, RUN_COLUMN, Lakehouse, delivery, read_silver
from lakecheck.session import new_run_folder
from lakecheck.sinks.writers import store_small, write_append, write_partitioned


def missing_runs(spark: SparkSession, bronze: DataFrame, lake: Lakehouse, table: str) -> DataFrame:
    """Runs of a bronze table of which silver holds no row, as a small stored table."""
    known = read_silver(spark, lake, table).select(RUN_COLUMN).distinct()
    runs = bronze.select(RUN_COLUMN).distinct().join(known, RUN_COLUMN, "left_anti")
    return store_small(runs, new_run_folder(spark, "missing-runs"))


def append_runs(bronze: DataFrame, runs: DataFrame, lake: Lakehouse, table: str) -> None:
    """Append the deliveries of ``runs`` to silver unchanged; nothing is written without runs."""
    if not runs.isEmpty():
        write_append(delivery(bronze, runs), lake.silver(table), fmt=lake.fmt)


def _same(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    same = F.lit(True)
    for k in keys:
        same = same & left[k].eqNullSafe(right[k])
    return same


def republish_changed(spark: SparkSession, lake: Lakehouse, silver_table: str, gold_table: str) -> DataFrame:
    """Rewrite the gold partitions that hold another number of rows than silver, and return their keys.

    Silver only ever grows, so equal numbers mean equal rows.  Counting reads nothing but the
    partition columns of silver and the file footers of gold.
    """
    keys = tuple(lake.gold_partitions[gold_table])
    silver = read_silver(spark, lake, silver_table)
    gold = spark.read.format(lake.fmt).load(lake.gold(gold_table)).where(F.col(LOAD_ID) == BATCH_LOAD_ID)
    wanted = silver.groupBy(*keys).agg(F.count("*").alias("wanted"))
    held = gold.groupBy(*keys).agg(F.count("*").alias("held"))
    changed = wanted.join(held, _same(wanted, held, keys), "left").where("held is null or held != wanted")
    changed = store_small(changed.select(*(wanted[k] for k in keys)), new_run_folder(spark, "changed-partitions"))
    if not changed.isEmpty():
        rows = silver.join(changed, _same(silver, changed, keys), "left_semi").withColumn(LOAD_ID, F.lit(BATCH_LOAD_ID))
        write_partitioned(rows, lake.gold(gold_table), (*keys, LOAD_ID), dynamic=True, fmt=lake.fmt)
    return changed


def update_sales(spark: SparkSession, bronze: DataFrame, lake: Lakehouse, silver_table: str = "fact_sale",
                 gold_table: str = "Sales") -> DataFrame:
    """Load the missing sales runs, republish the invoice dates they touch and report on gold.

    Returns one row per invoice date: ``row_count`` and ``amount`` over all its rows,
    ``new_rows`` of the runs that this call loaded, and whether the partition was rewritten.
    """
    runs = missing_runs(spark, bronze, lake, silver_table)
    append_runs(bronze, runs, lake, silver_table)
    changed = republish_changed(spark, lake, silver_table, gold_table)
    gold = spark.read.format(lake.fmt).load(lake.gold(gold_table))
    marked = gold.join(runs.withColumn("loaded", F.lit(True)), RUN_COLUMN, "left")
    dates = marked.groupBy("InvoiceDateKey").agg(
        F.count("*").alias("row_count"), F.count("loaded").alias("new_rows"), F.sum("TotalIncludingTax").alias("amount"))
    changed = changed.withColumn("rewritten", F.lit(True))
    return dates.join(changed, _same(dates, changed, ("InvoiceDateKey",)), "left").select(
        dates["InvoiceDateKey"].alias("invoice_date"), "row_count", "new_rows", "amount",
        F.coalesce("rewritten", F.lit(False)).alias("rewritten"))
