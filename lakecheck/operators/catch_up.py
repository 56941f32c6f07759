"""Load the delivery folders that silver never got.

Bronze keeps each run's files in a folder of its own, ``run_path=<run>``; the files themselves
do not name their run.  Only the folders of missing runs are read, and their rows are labelled
with the folder's run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.lake_update import missing_runs
from lakecheck.operators.layers import RUN_COLUMN, Lakehouse, read_silver
from lakecheck.sinks.writers import write_append
from lakecheck.sources.files import scan_run


FILE_LISTING = f"path string, modificationTime timestamp, length bigint, content binary, {RUN_COLUMN} string"


def run_folders(spark: SparkSession, bronze: str) -> DataFrame:
    """The run of every file under ``bronze``, told by its folder; no file is opened."""
    return spark.read.format("binaryFile").schema(FILE_LISTING).load(bronze).select(RUN_COLUMN)


def catch_up(spark: SparkSession, bronze: str, lake: Lakehouse, table: str) -> DataFrame:
    """Append the missing runs' deliveries to an existing silver table and return those runs.

    Without missing runs nothing is written.  The runs become a literal filter, so that the
    scan opens files of no other folder; there are as many as folders to open.
    """
    silver = read_silver(spark, lake, table)
    missing = missing_runs(spark, run_folders(spark, bronze), lake, table)
    runs = [r[RUN_COLUMN] for r in missing.collect()]
    if runs:
        deliveries = spark.read.schema(silver.schema).parquet(bronze)
        write_append(scan_run(deliveries, runs).select(*silver.columns), lake.silver(table), fmt=lake.fmt)
    return missing


def loaded_runs(spark: SparkSession, lake: Lakehouse, table: str, new: DataFrame, amount: str) -> DataFrame:
    """Rows and summed ``amount`` of each run in silver, and whether it is one of the ``new`` runs."""
    runs = read_silver(spark, lake, table).groupBy(RUN_COLUMN).agg(F.count("*").alias("row_count"), F.sum(amount).alias("amount"))
    return runs.join(new.select(RUN_COLUMN, F.lit(True).alias("caught_up")), RUN_COLUMN, "left").fillna(False, ["caught_up"])
