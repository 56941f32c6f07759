"""Keep a table free of repeated keys while its rows stream in.

The keys seen so far are streaming state, kept on local disk by RocksDB and saved with the
checkpoint, so a repeat is found however late it comes and no stored row is read again.  Only
keys pass through that state.  Each micro-batch then picks the first arrival of every new key
and writes two tables: first arrivals, and repeats.

The choice depends on nothing but the files and the saved state, and each write replaces what
the same micro-batch wrote before, so a replayed micro-batch changes neither table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakecheck.operators.checks import qcol
from lakecheck.operators.layers import LOAD_ID
from lakecheck.sinks.writers import write_partitioned
from lakecheck.streaming.sales import read_stream

ARRIVAL = "__arrival"
NEW_KEY = "__new_key"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def with_new_keys(stream: DataFrame, key: str) -> DataFrame:
    """The stream's rows with their place of arrival, and one marked row per key never seen before."""
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    rows = stream.select("*", place.alias(ARRIVAL), F.lit(False).alias(NEW_KEY))
    new = stream.where(qcol(key).isNotNull()).select(qcol(key)).dropDuplicates([key]).withColumn(NEW_KEY, F.lit(True))
    return rows.unionByName(new, allowMissingColumns=True)


def split_repeats(batch: DataFrame, batch_id: int, key: str, silver: str, repeats: str, stream_name: str) -> None:
    """Write one micro-batch's first arrivals and repeats, replacing those of an earlier attempt at it.

    First arrivals are matched by their place, which no two rows share, so a key that holds
    many rows is spread over all tasks.
    """
    first = batch.groupBy(qcol(key)).agg(F.min(ARRIVAL).alias(ARRIVAL), F.bool_or(NEW_KEY).alias("__first"))
    marked = (batch.where(~F.col(NEW_KEY)).drop(NEW_KEY)
              .join(first.where("__first").select(ARRIVAL, "__first"), ARRIVAL, "left")
              .withColumn(LOAD_ID, F.lit(f"{stream_name}-{batch_id}"))
              .persist())
    is_first = F.col("__first").isNotNull() | qcol(key).isNull()
    try:
        for rows, path in ((marked.where(is_first), silver), (marked.where(~is_first), repeats)):
            write_partitioned(rows.drop(ARRIVAL, "__first"), path, (LOAD_ID,), dynamic=True)
    finally:
        marked.unpersist()


def start_unique_stream(spark: SparkSession, bronze: str, schema: StructType, key: str, silver: str, repeats: str,
                        checkpoint: str, stream_name: str = "unique", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process all rows that have arrived in ``bronze`` since the last call, then stop.

    The first row of each ``key`` goes to ``silver``, every later one to ``repeats``, identical
    or not.  Rows without a key are no repeats of each other and all go to ``silver``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        split_repeats(batch, batch_id, key, silver, repeats, stream_name)

    stream = with_new_keys(read_stream(spark, bronze, schema, max_files_per_trigger), key)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the query keeps the setting that it starts with
    try:
        return (stream.writeStream.queryName(stream_name).option("checkpointLocation", checkpoint)
                .foreachBatch(write).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
