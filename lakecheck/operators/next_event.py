"""Find what happened next to the same entity, over tables laid out by that entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_by_entity(df: DataFrame, name: str, entity: str, path: str) -> DataFrame:
    """Store ``df`` under ``path`` as catalog table ``name``, bucketed by ``entity``, and read it by name.

    Grouping such a table by ``entity``, or joining two of them on it, needs no shuffle.
    Rebalancing before the write gives a usual bucket one file and a hot one several.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.hint("rebalance", entity).write.bucketBy(buckets, entity).option("path", path).saveAsTable(name)
    return spark.table(name)


def next_events(asked: DataFrame, events: DataFrame, entity: str) -> DataFrame:
    """For each ``entity`` and ``day`` of ``asked``: the first of ``events`` on or after that day.

    ``events`` has ``entity, day, event_id``; on one day the smallest id counts.  Returns
    ``entity, day, next`` with ``next`` a struct of ``day`` and ``event_id``, or NULL.  Both sides
    shrink to one row per entity and day before they are sorted, so an entity with very many
    rows leaves as many as there are days.  Rows without an entity are left out.
    """
    days = asked.select(entity, "day", F.lit(None).cast(events.schema["event_id"].dataType).alias("event_id"), F.lit(True).alias("asked"))
    both = days.unionAll(events.select(entity, "day", "event_id", F.lit(False).alias("asked"))).where(F.col(entity).isNotNull())
    daily = both.groupBy(entity, "day").agg(F.min("event_id").alias("event_id"), F.bool_or("asked").alias("asked"))
    event = F.when(F.col("event_id").isNotNull(), F.struct("day", "event_id"))
    latest_first = Window.partitionBy(entity).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(entity, "day", "asked", F.last(event, ignorenulls=True).over(latest_first).alias("next")).where("asked").drop("asked")
