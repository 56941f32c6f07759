"""Stream appended sales rows into the partitioned gold sales table.

The source is an append-only bronze folder of Parquet files read with
``readStream`` from its first file.  Each micro-batch gets its invoice date set
to the processing date and its delivery date to the day after, and is written
through ``foreachBatch`` into the **same** gold table that batch publishing
writes, partitioned by ``InvoiceDateKey``.

Exactly-once output: every micro-batch is written under its own last
partition value ``load_id = <stream name>-<batch id>`` with dynamic partition
overwrite.  The processing date is the micro-batch's own, which Spark keeps in
the checkpoint folder with the batch's offsets: a batch replayed after a
failure, even days later, stamps the same date and replaces its own files
instead of adding its rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakecheck.functions.columns import restamp_dates
from lakecheck.operators.layers import LOAD_ID, Lakehouse
from lakecheck.sinks.writers import write_partitioned


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A bronze Parquet folder as a stream: existing files first, then each new append."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def gold_batch_writer(lake: Lakehouse, table: str, stream_name: str, partition_by: tuple[str, ...]):
    """A ``foreachBatch`` function writing each micro-batch idempotently into a gold table."""
    path = lake.gold(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(LOAD_ID, F.lit(f"{stream_name}-{batch_id}"))
        write_partitioned(tagged, path, (*partition_by, LOAD_ID), mode="overwrite", dynamic=True, fmt=lake.fmt)

    return write


def start_sales_stream(spark: SparkSession, bronze_path: str, schema: StructType, lake: Lakehouse,
                       checkpoint: str, as_of: dt.date | None = None, stream_name: str = "sales_to_gold",
                       available_now: bool = False, processing_time: str = "2 seconds",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start streaming bronze sales appends into gold ``Sales``.

    Rows get the date on which their micro-batch started; ``as_of`` fixes
    another one for backfills and must then stay the same across restarts.
    ``available_now`` processes what is there and stops; otherwise the query
    keeps running on a processing-time trigger.
    """
    stream = restamp_dates(read_stream(spark, bronze_path, schema, max_files_per_trigger), as_of)
    writer = (stream.writeStream.queryName(stream_name)
              .outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(gold_batch_writer(lake, "Sales", stream_name,
                                              tuple(lake.gold_partitions.get("Sales", ("InvoiceDateKey",))))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
