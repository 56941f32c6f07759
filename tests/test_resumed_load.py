"""A load that breaks off anywhere ends up, once retried, as if it had run once."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.layers import Lakehouse
from lakecheck.operators.resumed_load import load_log, load_report, read_loaded, resume_load
from lakecheck.sinks.writers import SchemaConflict

NAMES = ("first", "second", "third")


def _bronze(spark):
    return {name: literal_rows(spark, [(1, name), (1, name), (2, None)], "id int, text string") for name in NAMES}


def _contents(spark, lake):
    return {name: sorted(read_loaded(spark, lake, name).collect(), key=str) for name in NAMES}


@pytest.mark.parametrize("broken", NAMES)
def test_retry_completes_the_load(spark, tmp_path, broken):
    bronze, lake = _bronze(spark), Lakehouse(str(tmp_path))
    fails = bronze[broken].withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("stop")).cast("int")).otherwise(F.col("id")))
    with pytest.raises(PySparkException, match="stop"):
        resume_load(spark, bronze | {broken: fails}, lake, "a")
    bronze[broken].limit(1).write.parquet(f"{lake.silver(broken)}/left-behind")  # as a broken writer might leave
    resume_load(spark, bronze, lake, "a")
    once = {name: sorted(df.collect(), key=str) for name, df in bronze.items()}
    assert _contents(spark, lake) == once
    attempts = {r.table_name: (r.row_count, r.attempt) for r in load_report(spark, lake, "a").collect()}
    assert attempts == {name: (3, 1 if NAMES.index(name) < NAMES.index(broken) else 2) for name in NAMES}

    entries = load_log(spark, lake).count()
    resume_load(spark, bronze, lake, "a")
    assert load_log(spark, lake).count() == entries and _contents(spark, lake) == once
    resume_load(spark, bronze, lake, "b")
    assert {name: len(rows) for name, rows in _contents(spark, lake).items()} == dict.fromkeys(NAMES, 6)


def test_conflicting_types_are_refused_before_anything_is_written(spark, tmp_path):
    bronze, lake = _bronze(spark), Lakehouse(str(tmp_path))
    resume_load(spark, bronze, lake, "a")
    with pytest.raises(SchemaConflict):
        resume_load(spark, bronze | {"third": bronze["third"].withColumn("id", F.lit("1"))}, lake, "b")
    assert load_log(spark, lake).where("load_id = 'b'").count() == 0


def test_nothing_loaded_yet(spark, tmp_path):
    lake = Lakehouse(str(tmp_path))
    assert load_log(spark, lake).count() == 0 and load_report(spark, lake, "a").count() == 0
    with pytest.raises(LookupError):
        read_loaded(spark, lake, "first")
