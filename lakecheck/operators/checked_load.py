"""Load tables and measure their checks in the same pass.

The counts of the checks are observed while the rows flow into silver, so no table is read
a second time to validate it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.checks import Check
from lakecheck.operators.history import append_history, read_run, tag_results
from lakecheck.operators.layers import Lakehouse
from lakecheck.operators.validate import observe_checks
from lakecheck.sinks.writers import write_overwrite


def load_with_checks(spark: SparkSession, bronze: Mapping[str, DataFrame], lake: Lakehouse,
                     suites: Mapping[str, Sequence[Check]], history_path: str, run_id: str,
                     run_time: dt.datetime) -> DataFrame:
    """Replace every silver table with its bronze table and return this run's rows of the check history.

    ``suites`` holds named row checks by table.  A failing check doesn't stop the load; a
    broken one is reported with its error.
    """
    for name, df in bronze.items():
        checks = suites.get(name, ())
        measured, results = observe_checks(df, checks)
        write_overwrite(measured, lake.silver(name), fmt=lake.fmt)
        if checks:
            names = F.array(*(F.lit(c.name) for c in checks))
            tagged = tag_results(results(), asset=name, suite="load", run_id=run_id, run_time=run_time, pipeline_stage="load")
            append_history(tagged.withColumn("check_name", F.get(names, F.col("check_no") - 1)), history_path)
    return read_run(spark, history_path, run_id, run_time)
