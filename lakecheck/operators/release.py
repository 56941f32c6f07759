"""Audited releases of a gold table: stage a candidate, check it, and publish it only on a pass.

Each release is a folder of its own.  The release log names the verdicts; the
latest passing release is the gold table, so a failed candidate changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.checks import Check
from lakecheck.operators.history import append_history, tag_results
from lakecheck.operators.validate import RESULT_SCHEMA, evaluate

LOG_SCHEMA = ("release_no int, candidate string, row_count bigint, failed_checks array<string>, success boolean, "
              "gold_rows bigint")


def releases(spark: SparkSession, folder: str) -> DataFrame:
    """The log of all releases, failed ones included; empty before the first."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log")
    except AnalysisException:
        return literal_rows(spark, [], LOG_SCHEMA)


def current_release(spark: SparkSession, folder: str) -> DataFrame | None:
    """The gold table: the latest release that passed its checks, or None."""
    last = releases(spark, folder).where("success").agg(F.max("release_no")).first()[0]
    return None if last is None else spark.read.parquet(f"{folder}/release={last}")


def release(candidate: DataFrame, name: str, checks: Mapping[str, Check], folder: str, at: dt.datetime) -> bool:
    """Stage and check a candidate; it becomes the gold table only if every check passes.

    Returns the verdict, on which a caller can stop.
    """
    spark = candidate.sparkSession
    number = (releases(spark, folder).agg(F.max("release_no")).first()[0] or 0) + 1
    staged = f"{folder}/release={number}"
    candidate.write.parquet(staged)
    table = spark.read.parquet(staged)
    results = evaluate(table, list(checks.values()))
    append_history(tag_results(literal_rows(spark, results, RESULT_SCHEMA), asset=name, suite="release",
                               run_id=str(number), run_time=at), f"{folder}/history")
    names = list(checks)
    failed = sorted(names[r[0] - 1] for r in results if not r[3])
    rows = table.count()
    gold = None if not failed else current_release(spark, folder)
    gold_rows = rows if not failed else gold.count() if gold is not None else 0
    literal_rows(spark, [(number, name, rows, failed, not failed, gold_rows)], LOG_SCHEMA).write.mode(
        "append").parquet(f"{folder}/log")
    return not failed
