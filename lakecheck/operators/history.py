"""Result history and metric store.

Validation results are appended to a history table partitioned by run date,
tagged with asset, suite, pipeline stage, run id, run name and run time.
Observed metrics go to a metric table keyed by asset, column and metric, so
that a later run can take its bounds from the latest stored values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions.literal import ntz_literal

HISTORY_TAGS = "asset string, suite string, pipeline_stage string, run_id string, run_name string, run_time timestamp_ntz"


def tag_results(results: DataFrame, *, asset: str, suite: str, run_id: str, run_time: dt.datetime,
                pipeline_stage: str = "validation", run_name: str | None = None) -> DataFrame:
    """Add the run's tags to validation results."""
    name = run_name or f"{run_time:%Y%m%dT%H%M%S}-{suite}"
    return results.select(
        F.lit(asset).alias("asset"),
        F.lit(suite).alias("suite"),
        F.lit(pipeline_stage).alias("pipeline_stage"),
        F.lit(run_id).alias("run_id"),
        F.lit(name).alias("run_name"),
        ntz_literal(run_time).alias("run_time"),
        "*",
    )


def append_history(tagged: DataFrame, path: str) -> None:
    """Append tagged results to the history table (partitioned by run date)."""
    (tagged.withColumn("run_date", F.to_date("run_time"))
     .coalesce(1)
     .write.mode("append").partitionBy("run_date").parquet(path))


def read_run(spark: SparkSession, path: str, run_id: str, run_time: dt.datetime) -> DataFrame:
    """One run's rows of the history, reading only the folder of its run date."""
    day = f"{path.rstrip('/')}/run_date={run_time.date().isoformat()}"
    return (spark.read.option("basePath", path).option("mergeSchema", True).parquet(day)
            .where(F.col("run_id") == run_id))


METRICS_SCHEMA = "asset string, column_name string, metric string, value double, run_id string, run_time timestamp_ntz"
# Metrics that are no numbers, such as the earliest date of a column, are stored as text.
TEXT_METRIC = "value_text string"


def append_metrics(metrics: DataFrame, path: str) -> None:
    """Append metric rows ``(asset, column_name, metric, value, run_id, run_time)``."""
    metrics.select(*[c.split()[0] for c in METRICS_SCHEMA.split(", ")]).coalesce(1).write.mode("append").parquet(path)


def latest_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The latest stored value of each (asset, column_name, metric)."""
    metrics = spark.read.schema(f"{METRICS_SCHEMA}, {TEXT_METRIC}").parquet(path)
    w = Window.partitionBy("asset", "column_name", "metric").orderBy(F.desc("run_time"), F.desc("run_id"))
    return metrics.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")
