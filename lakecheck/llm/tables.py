"""Intermediate tables in the workspace that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lakecheck.session import new_run_folder

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def bound_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """Send texts to Python in batches of at most ``size`` bytes, unless the session sets its own limit.

    Each task holds a batch several times over, outside Spark's own memory.  The setting
    stays in the session, because a plan takes it up when its result is read.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, size)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet into a new shared folder and read it back.

    Later steps then start from files that survive the loss of an executor instead of
    repeating the work before them.  The shuffle files of that work are freed at once.
    """
    spark, path = frame.sparkSession, new_run_folder(frame.sparkSession, label)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def remove(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and nothing reads any more; other DataFrames are left alone."""
    for table in tables:
        folder = _folders.pop(table, None)
        if folder:
            spark = table.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
