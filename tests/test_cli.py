"""The command-line runner lists jobs and runs one into a Parquet folder."""

import subprocess
import sys

from lakecheck.__main__ import jobs
from lakecheck.session import new_run_folder


def test_jobs_are_discovered():
    found = jobs()
    assert "fare_in_range" in found and "checkpoint_run" in found
    assert "bronze_star" not in found


def test_runs_a_job_to_parquet(spark, sf_small):
    out = new_run_folder(spark, "cli") + "/out"
    done = subprocess.run([sys.executable, "-m", "lakecheck", "fare_in_range", sf_small, "--out", out],
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() == 1
