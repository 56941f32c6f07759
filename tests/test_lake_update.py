"""Updating a lake that exists, splitting a stream by its checks, and checks measured during a load."""

import datetime as dt
from dataclasses import replace
from pathlib import Path

from lakecheck.operators import checks as C
from lakecheck.operators import layers as L
from lakecheck.operators.checked_load import load_with_checks
from lakecheck.operators.lake_update import append_runs, missing_runs, update_sales
from lakecheck.operators.validate import RESULT_COLUMNS, observe_checks, validate
from lakecheck.session import new_run_folder
from lakecheck.sinks.writers import write_append
from lakecheck.streaming.quarantine import read_split, split_batch, start_checked_stream

SCHEMA = "run_path string, SaleKey long, InvoiceDateKey date, Quantity int, TotalIncludingTax double"
CHECKS = [C.between("Quantity", 1, 10), C.expression(["SaleKey"], "SaleKey % 2 = 0")]
CHECKS = [replace(c, name=n) for c, n in zip(CHECKS, ("small", "even"))]


def sales(spark, *rows):
    """Made-up sales: (run, key, day of May, quantity)."""
    return spark.createDataFrame([(run, key, day and dt.date(2021, 5, day), n, 1.5) for run, key, day, n in rows], SCHEMA)


def files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def existing_lake(spark):
    lake = L.Lakehouse(new_run_folder(spark, "update-test"))
    old = sales(spark, ("r1", 1, 1, 1), ("r1", 2, 2, 1), ("r1", 2, 2, 1), ("r1", 3, None, 1))
    write_append(old, lake.silver("fact_sale"))
    L.write_gold(old, lake, "Sales")
    return lake, old.unionByName(sales(spark, ("r2", 4, 2, 1), ("r2", 4, 2, 1), ("r2", 5, 3, 1)))


def same_rows(a, b):
    columns = sorted(a.columns)
    return sorted(map(str, a.select(columns).collect())) == sorted(map(str, b.select(columns).collect()))


def test_only_touched_partitions_are_rewritten(spark):
    lake, bronze = existing_lake(spark)
    before = files(lake.gold("Sales"))
    report = {(r.invoice_date and r.invoice_date.day): (r.row_count, r.new_rows, r.rewritten) for r in update_sales(spark, bronze, lake).collect()}
    assert report == {None: (1, 0, False), 1: (1, 0, False), 2: (4, 2, True), 3: (1, 1, True)}
    after = files(lake.gold("Sales"))
    kept = {p: t for p, t in before.items() if "2021-05-02" not in str(p)}
    assert len(kept) == 2 and kept.items() <= after.items()
    assert same_rows(L.read_gold(spark, lake, "Sales"), bronze) and same_rows(L.read_silver(spark, lake, "fact_sale"), bronze)

    silver = files(lake.silver("fact_sale"))
    assert not any(r.rewritten or r.new_rows for r in update_sales(spark, bronze, lake).collect())
    assert files(lake.gold("Sales")) == after and files(lake.silver("fact_sale")) == silver


def test_update_completes_one_that_broke_off(spark):
    lake, bronze = existing_lake(spark)
    append_runs(bronze, missing_runs(spark, bronze, lake, "fact_sale"), lake, "fact_sale")
    update_sales(spark, bronze, lake)
    assert same_rows(L.read_gold(spark, lake, "Sales"), bronze)


def test_stream_splits_rows_by_checks_once(spark):
    folder = new_run_folder(spark, "split-test")
    bronze, silver, quarantine = (f"{folder}/{n}" for n in ("bronze", "silver", "quarantine"))
    first = sales(spark, ("r1", 2, 1, 5), ("r1", 2, 1, 5), ("r1", 3, 1, 50), ("r1", 3, 1, 50), ("r1", 4, 1, None))
    second = sales(spark, ("r2", 5, 1, 5), ("r2", 6, 1, 6))

    def run():
        start_checked_stream(spark, bronze, first.schema, CHECKS, silver, quarantine, f"{folder}/_checkpoint").awaitTermination()

    def stored():
        good, bad = read_split(spark, silver, first.schema), read_split(spark, quarantine, first.schema, quarantine=True)
        return sorted(r.SaleKey for r in good.collect()), sorted((r.SaleKey, r.failed_checks) for r in bad.collect())

    first.write.parquet(bronze)
    run()
    assert stored() == ([2, 2, 4], [(3, ["even", "small"])] * 2)
    second.write.mode("append").parquet(bronze)
    run()
    run()
    wanted = [2, 2, 4, 6], [(3, ["even", "small"])] * 2 + [(5, ["even"])]
    assert stored() == wanted
    split_batch(second, 1, CHECKS, silver, quarantine, "checked")  # as if the batch had failed between the writes
    assert stored() == wanted


def test_observed_checks_agree_with_validation(spark):
    frame = sales(spark, ("r1", 2, 1, 5), ("r1", 3, 1, 50), ("r1", 4, 1, None), (None, 5, 1, 1))
    suite = [*CHECKS, C.not_null("run_path").with_tolerance(0.7), C.in_set("run_path", ["r1"]).where("SaleKey > 2"), C.not_null("absent")]
    for rows in (frame, frame.limit(0)):
        measured, results = observe_checks(rows, suite)
        measured.write.format("noop").mode("overwrite").save()
        by_number = sorted(map(tuple, results().select(RESULT_COLUMNS).collect()))
        assert [r[:8] for r in by_number] == [tuple(r)[:8] for r in validate(rows, suite).collect()]


def test_failing_checks_do_not_stop_a_load(spark):
    folder = new_run_folder(spark, "checked-test")
    lake, at = L.Lakehouse(folder), dt.datetime(2024, 1, 1)
    frame = sales(spark, ("r1", 3, 1, 50), ("r1", 3, 1, 50))
    for run in ("a", "b"):
        results = load_with_checks(spark, {"t": frame, "u": frame}, lake, {"t": CHECKS}, f"{folder}/history", run, at)
    assert sorted((r.asset, r.check_name, r.element_count, r.unexpected_count, r.success) for r in results.collect()) == [
        ("t", "even", 2, 2, False), ("t", "small", 2, 2, False)]
    assert same_rows(L.read_silver(spark, lake, "t"), frame) and same_rows(L.read_silver(spark, lake, "u"), frame)
    assert spark.read.parquet(f"{folder}/history").count() == 4
