"""Check rows while they stream in and set the bad ones aside.

Every micro-batch is written to two tables: rows that pass all checks, and rows that fail
some, with the names of those checks.  Both writes replace what the same micro-batch wrote
before (its own ``load_id`` partition), so a batch that is replayed after a failure between
the two changes neither table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakecheck.operators.checks import Check, row_predicates
from lakecheck.operators.layers import LOAD_ID
from lakecheck.sinks.writers import write_partitioned
from lakecheck.streaming.sales import read_stream

FAILED = "failed_checks"


def failed_checks(df: DataFrame, checks: Sequence[Check]) -> Column:
    """Names of the row checks that a row fails, in ascending order."""
    names = [F.when(row_predicates(df, c).unexpected, F.lit(c.name)) for c in checks]
    return F.array_sort(F.filter(F.array(*names), lambda name: name.isNotNull()))


def split_batch(batch: DataFrame, batch_id: int, checks: Sequence[Check], silver: str, quarantine: str, stream_name: str) -> None:
    """Write one micro-batch's good and bad rows, replacing those of an earlier attempt at it."""
    judged = batch.withColumn(FAILED, failed_checks(batch, checks)).withColumn(LOAD_ID, F.lit(f"{stream_name}-{batch_id}"))
    good = F.size(FAILED) == 0
    for rows, path in ((judged.where(good).drop(FAILED), silver), (judged.where(~good), quarantine)):
        write_partitioned(rows, path, (LOAD_ID,), dynamic=True)


def read_split(spark: SparkSession, path: str, schema: StructType, quarantine: bool = False) -> DataFrame:
    """The rows of one of the two tables; the quarantine has the failed checks in a last column."""
    extra = f"{FAILED} array<string>, {LOAD_ID} string" if quarantine else f"{LOAD_ID} string"
    return spark.read.schema(StructType(schema.fields + StructType.fromDDL(extra).fields)).parquet(path).drop(LOAD_ID)


def start_checked_stream(spark: SparkSession, bronze: str, schema: StructType, checks: Sequence[Check], silver: str,
                         quarantine: str, checkpoint: str, stream_name: str = "checked",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Check all rows that have arrived in ``bronze`` since the last call, then stop.

    Every check needs a name.  NULLs follow each check's own rule, as in batch validation.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        split_batch(batch, batch_id, checks, silver, quarantine, stream_name)

    stream = read_stream(spark, bronze, schema, max_files_per_trigger)
    return (stream.writeStream.queryName(stream_name).option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())
