"""Writers for lake tables (Parquet folders).

* :func:`write_append` adds rows, never de-duplicating, and refuses a frame
  whose column types conflict with the stored table *before* writing (Parquet
  would accept the files and fail later reads).
* :func:`write_merge_schema` appends and admits new columns; readers merge the
  schemas, so older rows read NULL there.
* :func:`write_overwrite` replaces rows and schema.
* :func:`write_partitioned` lays a table out by partition keys; a rebalance
  before the write lets AQE split hot partition values over several tasks and
  merge small ones, so one hot date does not land in a single task.
* :func:`land_text` stores raw response bodies untransformed, one text record
  each, foldered by partition columns.
* :func:`store_small` stores a small table whose size later joins should know.
* :func:`write_snapshot` writes a compressed copy that never replaces an
  existing one.

Every writer takes ``fmt`` (``parquet`` by default; ``delta`` where the Delta
Lake package is installed, which makes overwrites atomic).  Overwrites are not
atomic on plain Parquet: one writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.literal import literal_rows

MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Holds for local and mounted disks only: no hidden checksum file is created beside every text file.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a session setting while a block runs."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def all_cores(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep a rebalanced write of little data in one task per core.

    Rebalancing merges partitions up to 1 MB whatever the number of cores.  A
    write into many folders costs time per folder, not per byte, so merging
    stops at 16 KB while it runs.
    """
    return setting(spark, MIN_PARTITION_SIZE, "16k")


def many_folders_a_task(spark: SparkSession) -> AbstractContextManager[None]:
    """List thousands of folders in at most 200 tasks; by default each task lists one folder, up to 10,000 tasks."""
    return setting(spark, LISTING_TASKS, "200")


class SchemaConflict(ValueError):
    """A frame's column types do not match the stored table's."""


def stored_schema(spark: SparkSession, path: str, merged: bool = False, fmt: str = "parquet") -> T.StructType | None:
    """The schema of a stored table, or None when there is none yet.

    ``merged`` unions the schemas of all Parquet files (needed only for tables
    written with schema merges; it reads every file footer).
    """
    try:
        return spark.read.format(fmt).option("mergeSchema", merged).load(path).schema
    except AnalysisException:
        return None


def check_schema_compatible(df: DataFrame, existing: T.StructType | None, allow_new_columns: bool) -> None:
    """Raise :class:`SchemaConflict` when ``df`` cannot be appended to ``existing``."""
    if existing is None:
        return
    stored = {f.name: f.dataType for f in existing.fields}
    for f in df.schema.fields:
        if f.name in stored and stored[f.name] != f.dataType:
            raise SchemaConflict(
                f"column {f.name!r} is {f.dataType.simpleString()} but the table stores "
                f"{stored[f.name].simpleString()}")
        if f.name not in stored and not allow_new_columns:
            raise SchemaConflict(f"column {f.name!r} is not in the table; append with schema merge")


def write_append(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Append rows; repeated input is stored again."""
    check_schema_compatible(df, stored_schema(df.sparkSession, path, fmt=fmt), allow_new_columns=False)
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_merge_schema(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Append rows, admitting new columns; conflicting types are refused."""
    check_schema_compatible(df, stored_schema(df.sparkSession, path, merged=True, fmt=fmt), allow_new_columns=True)
    writer = df.write.format(fmt).mode("append").option("mergeSchema", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_merged(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written with schema merges."""
    return spark.read.format(fmt).option("mergeSchema", True).load(path)


def write_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Replace the table's rows and schema."""
    if partition_by:
        write_partitioned(df, path, partition_by, mode="overwrite", fmt=fmt)
    else:
        df.write.format(fmt).mode("overwrite").option("overwriteSchema", True).save(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False, fmt: str = "parquet") -> None:
    """Write partitioned by ``partition_by``.

    ``dynamic`` replaces only the partitions present in ``df`` (used for
    idempotent micro-batch writes).
    """
    rebalanced = df.hint("rebalance", *partition_by)
    writer = rebalanced.write.format(fmt).mode(mode).partitionBy(*partition_by)
    if mode == "overwrite" and not dynamic:
        writer = writer.option("overwriteSchema", True)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with all_cores(df.sparkSession):
        writer.save(path)


def store_small(df: DataFrame, path: str) -> DataFrame:
    """Store a small table and read it back, so that planning knows its size and can broadcast it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def record_marker(spark: SparkSession, path: str) -> str:
    """The text between landed records of ``path``: random, chosen at the first landing and stored beside it.

    No body can hold it by accident, whatever characters bodies contain.
    """
    stored = f"{path.rstrip('/')}_marker"
    try:
        return "\x1e" + spark.read.text(stored).first()["value"]
    except AnalysisException:
        marker = uuid.uuid4().hex
        literal_rows(spark, [(marker,)], "value string").write.text(stored)
        return "\x1e" + marker


def land_text(df: DataFrame, path: str, body: str, key: str, partition_by: Sequence[str]) -> None:
    """Store text bodies unchanged, one record each, foldered by ``partition_by``.

    A record is the row's ``key``, a line break and the body, so a body's own
    first characters (a byte-order mark, say) never begin a file.  Landing
    again adds new records and leaves earlier ones as they are.  With thousands
    of folders, creating them takes most of the time: name the column with the
    fewest values first.
    """
    spark = df.sparkSession
    record = F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit("\n"), F.col(body))
    writer = (df.select(record.alias("value"), *partition_by)
              .hint("rebalance", *partition_by)
              .write.mode("append")
              .option("lineSep", record_marker(spark, path))
              .options(**NO_CHECKSUM_FILES)
              .partitionBy(*partition_by))
    with all_cores(spark), many_folders_a_task(spark):
        writer.text(path)


def read_landed_text(spark: SparkSession, path: str, body: str, key: str, partition_by: Sequence[str]) -> DataFrame:
    """Read landed bodies back with their key and folder columns, all as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("value", *partition_by)])
    reader = spark.read.schema(schema).option("lineSep", record_marker(spark, path))
    with many_folders_a_task(spark):
        records = reader.text(path)
    return records.select(
        *partition_by,
        F.nullif(F.substring_index("value", "\n", 1), F.lit("")).alias(key),
        F.substr(F.col("value"), F.locate("\n", "value") + 1).alias(body))


class SnapshotExists(FileExistsError):
    """A snapshot of that name was taken before."""


def write_snapshot(df: DataFrame, path: str, compression: str = "zstd", fmt: str = "parquet") -> None:
    """Write a compressed copy; fail, leaving the earlier copy intact, if ``path`` exists."""
    try:
        df.write.format(fmt).mode("errorifexists").option("compression", compression).save(path)
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" in str(exc) or "already exists" in str(exc):
            raise SnapshotExists(path) from exc
        raise
