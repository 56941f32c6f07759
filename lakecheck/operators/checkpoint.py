"""Checkpoints: validate several (asset, suite) pairs as one tagged run.

A checkpoint evaluates each pair's latest suite, appends one history row per
check (tagged with asset, suite, version, pipeline stage, run id, run name and
run time), keeps each check's observed metric, and reduces the run to one
verdict per pair.  The whole checkpoint is retried a few times on failure;
history rows of a run are replaced, not duplicated, by a retry.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.checks import Check, CheckDefinitionError, with_parameters
from lakecheck.operators.suites import load_suite
from lakecheck.operators.validate import RESULT_SCHEMA, evaluate, validation_verdict


@dataclass(frozen=True)
class Pair:
    """One asset to validate with one stored suite."""

    asset: str
    table: DataFrame
    suite_name: str


def _filled(check: Check, parameters: dict) -> Check:
    """The check with run-time parameters in its bounds; an unfilled one is left to fail as broken."""
    try:
        return with_parameters(check, **parameters)
    except CheckDefinitionError as exc:
        return replace(check, name=f"unreadable kwargs: {exc}")


HISTORY_SCHEMA = ("asset string, suite string, suite_version int, pipeline_stage string, run_id string, "
                  "run_name string, run_time timestamp_ntz, " + RESULT_SCHEMA)


def run_checkpoint(spark: SparkSession, pairs: Sequence[Pair], suites: DataFrame, history_path: str,
                   metrics_path: str, run_id: str, run_time: dt.datetime, pipeline_stage: str = "validation",
                   attempts: int = 3, pause_seconds: float = 5.0,
                   run_name_template: str = "%Y%m%d-%H%M%S-{run_id}",
                   parameters: dict | None = None) -> DataFrame:
    """Validate every pair, store tagged results and metrics, return a verdict per pair.

    The verdict of the whole run is stored beside the history; see :func:`read_run_verdict`.

    ``run_name_template`` is a ``strftime`` pattern of the run time that may
    name ``{run_id}``; ``parameters`` fill bounds stored as
    ``{"$PARAMETER": name}``.
    """
    run_name = run_time.strftime(run_name_template).format(run_id=run_id)
    last_error: Exception | None = None
    for attempt in range(1, attempts + 1):
        try:
            return _run_once(spark, pairs, suites, history_path, metrics_path, run_id, run_time, pipeline_stage,
                             run_name, parameters or {})
        except Exception as exc:  # retry the whole checkpoint, as configured
            last_error = exc
            if attempt < attempts:
                time.sleep(pause_seconds)
    raise RuntimeError(f"checkpoint failed after {attempts} attempts") from last_error


def _run_once(spark, pairs, suites, history_path, metrics_path, run_id, run_time, pipeline_stage, run_name,
              parameters) -> DataFrame:
    rows = []
    for pair in pairs:
        version, checks = load_suite(suites, pair.suite_name)
        checks = [_filled(c, parameters) for c in checks]
        for r in evaluate(pair.table, checks):
            rows.append((pair.asset, pair.suite_name, version, pipeline_stage, run_id, run_name, run_time, *r))
    history = literal_rows(spark, rows, HISTORY_SCHEMA).withColumn("run_date", F.to_date("run_time"))
    (history.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date", "run_id").parquet(history_path))
    stored = read_history(spark, history_path, run_time.date()).where(F.col("run_id") == run_id)
    metrics = stored.select(
        "asset", "column_name", F.concat_ws(".", "suite", F.col("check_no").cast("string"), "check_type").alias("metric"),
        F.coalesce("observed_value", F.col("unexpected_count").cast("double")).alias("value"),
        F.col("observed_text").alias("value_text"), "run_id", "run_time")
    (metrics.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(metrics_path))
    (run_verdict(stored).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(_verdict_path(history_path)))
    return verdicts(stored)


def _verdict_path(history_path: str) -> str:
    return f"{history_path.rstrip('/')}_verdicts"


def read_run_verdict(spark: SparkSession, history_path: str, run_id: str) -> bool:
    """Whether all checks of a finished run passed; a pipeline can stop on it."""
    stored = spark.read.schema("checks long, failed long, success boolean, run_id string").parquet(_verdict_path(history_path))
    return stored.where(F.col("run_id") == run_id).first()["success"]


def read_history(spark: SparkSession, path: str, day: dt.date | None = None) -> DataFrame:
    """The stored history, or one day's part of it without listing the others; run ids stay text."""
    reader = spark.read.schema(HISTORY_SCHEMA + ", run_date date").option("basePath", path)
    return reader.parquet(path if day is None else f"{path.rstrip('/')}/run_date={day.isoformat()}")


def verdicts(history: DataFrame) -> DataFrame:
    """One pass/fail verdict per run, asset and suite."""
    return validation_verdict(history.withColumnRenamed("suite", "suite_name"),
                              ["run_id", "asset", "suite_name", "suite_version"])


def run_verdict(history: DataFrame) -> DataFrame:
    """One pass/fail verdict per run over all its pairs, on which a pipeline can stop."""
    return validation_verdict(history, ["run_id"])


def quality_report(history: DataFrame) -> DataFrame:
    """Per asset, suite and run: checks, passed, failed, success percent and a summary line."""
    agg = history.groupBy("asset", F.col("suite").alias("suite_name"), "run_id").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("success")).alias("passed"))
    return agg.select(
        "asset", "suite_name", "run_id", "checks", "passed", (F.col("checks") - F.col("passed")).alias("failed"),
        (F.lit(100.0) * F.col("passed") / F.col("checks")).alias("success_percent"),
        F.format_string("%d of %d checks passed", F.col("passed"), F.col("checks")).alias("summary"))
