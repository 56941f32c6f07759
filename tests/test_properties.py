"""Jobs whose results are not stated in SQL, tested against brute force or by their properties."""

import json
import re

import numpy as np
import pandas as pd
import pytest

from lakecheck.operators import checks as C
from lakecheck.operators.profile import CANDIDATE_PATTERNS, suggest_suite
from lakecheck.operators.validate import validate
from lakecheck.plans import profile_jobs as P
from lakecheck.plans import validation_jobs as V


def _pandas(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_patterns_match_python_regex(spark, request, which):
    root = request.getfixturevalue(which)
    people = _pandas(root, "people")
    got = {r.column_name: r for r in P.people_patterns(spark, root).collect()}
    for column in ["firstName", "middleName", "lastName", "gender", "ssn"]:
        values = [v for v in people[column] if v is not None and v == v]
        ratios = [sum(1 for v in values if re.search(p, v, re.ASCII)) / len(values) if values else None
                  for _, p in CANDIDATE_PATTERNS]
        best = max(range(len(ratios)), key=lambda j: (ratios[j] or 0, -j)) if values else None
        row = got[column]
        if not values or not ratios[best]:
            assert row.best_pattern is None
        else:
            assert row.best_pattern == CANDIDATE_PATTERNS[best][0]
            assert row.ratio == pytest.approx(ratios[best])
            assert row.suggest == (ratios[best] == 1.0)


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_value_sets_match_pandas(spark, request, which):
    root = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): r.value_set for r in P.low_cardinality_value_sets(spark, root).collect()}
    for table in ("people", "order_documents"):
        df = _pandas(root, table)
        for column in df.columns:
            present = [v for v in df[column] if v is not None and v == v]
            if df[column].dtype != object or not all(isinstance(v, str) for v in present):
                continue
            values = sorted(set(present))
            if len(values) <= 10:
                assert got[(table, column)] == values
            else:
                assert (table, column) not in got


def test_distinct_screen_within_bounds(spark, sf_mid):
    sales = _pandas(sf_mid, "fact_sale")
    for r in P.sale_distinct_screen(spark, sf_mid).collect():
        exact = sales[r.column_name].dropna().nunique()
        assert r.non_null == sales[r.column_name].notna().sum()
        if exact <= 10:
            assert r.approx_distinct == exact
        else:
            assert abs(r.approx_distinct - exact) <= 0.05 * exact
        assert r.candidate == (r.approx_distinct <= 20)


def test_approx_quartiles_rank_bound(spark, sf_mid):
    sales = _pandas(sf_mid, "fact_sale")
    for r in P.sale_approx_quartiles(spark, sf_mid).collect():
        values = np.sort(sales[r.column_name].dropna().to_numpy(dtype=float))
        n = len(values)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            assert hi >= lo, "not an actual value"
            assert lo - 0.01 * n <= p * n + 1 and hi + 0.01 * n >= p * n - 1


def test_suggested_suite_passes_on_its_input(spark, sf_mid):
    people = spark.read.parquet(f"{sf_mid}/people.parquet")
    suite_rows = suggest_suite(people, ["lastName", "gender", "birthDate", "ssn"]).collect()
    checks = [C.from_stored(r.check_no, r.check_type, r.column_name, r.kwargs) for r in suite_rows]
    results = validate(people, checks).collect()
    failing = [(r.check_type, r.column_name, r.error) for r in results if not r.success]
    assert not failing
    assert {r.check_type for r in suite_rows} >= {"row_count", "column_set", "not_null", "length", "in_set"}


def test_configured_taxi_suite_passes_on_its_input(spark, sf_mid):
    taxi = spark.read.parquet(f"{sf_mid}/taxi_trips.parquet")
    suite_rows = suggest_suite(taxi, ["passenger_count", "fare_amount", "tip_amount", "payment_type"],
                               cardinality_limit=12, exclude_checks=["distinct_ratio"], not_null_only=False,
                               estimation="approximate").collect()
    checks = [C.from_stored(r.check_no, r.check_type, r.column_name, r.kwargs) for r in suite_rows]
    failing = [(r.check_type, r.column_name, r.error) for r in validate(taxi, checks).collect() if not r.success]
    assert not failing
    assert "in_set" in {r.check_type for r in suite_rows}


def test_kept_suite_holds_only_passing_checks(spark, sf_mid):
    kept = V.people_suite_without_failures(spark, sf_mid).collect()
    people = spark.read.parquet(f"{sf_mid}/people.parquet")
    for r in kept:
        check = C.from_stored(r.check_no, r.check_type, r.column_name, r.kwargs)
        assert validate(people, [check]).first().success
    assert all(r.suite_name == "people_manual_kept" for r in kept)
    assert all(json.loads(r.kwargs) is not None for r in kept)


def test_quality_report_arithmetic(spark, sf_small):
    rows = V.quality_summary(spark, sf_small).collect()
    assert {r.run_id for r in rows} == {"r1", "r2"}
    by_run = {}
    for r in rows:
        assert r.passed + r.failed == r.checks
        assert r.summary == f"{r.passed} of {r.checks} checks passed"
        assert r.success_percent == pytest.approx(100.0 * r.passed / r.checks)
        by_run.setdefault((r.asset, r.suite_name), {})[r.run_id] = (r.checks, r.passed)
    assert all(v["r1"] == v["r2"] for v in by_run.values())


def test_checkpoint_verdicts(spark, sf_small):
    rows = {r.asset: r for r in V.checkpoint_run(spark, sf_small).collect()}
    assert rows["product_master"].suite_version == 2 and rows["product_master"].checks == 4
    assert rows["people"].checks == 5 and rows["order_documents"].checks == 2
    assert all(r.success == (r.failed == 0) for r in rows.values())


def test_detail_levels_return_every_offending_row(spark, sf_small):
    rows = V.results_at_each_detail_level(spark, sf_small).collect()
    complete = [r for r in rows if r.detail_level == "COMPLETE"]
    assert complete and all(r.unexpected_rows_returned == r.unexpected_count for r in complete)
    assert all(r.element_count is None for r in rows if r.detail_level == "BOOLEAN_ONLY")
    for r in rows:
        if r.detail_level in ("BASIC", "SUMMARY", "COMPLETE") and r.unexpected_count:
            assert 0 < len(r.partial_unexpected_list) <= 5


def test_stored_suite_reports_broken_checks(spark, sf_mid):
    rows = {r.check_no: r for r in V.stored_sale_suite(spark, sf_mid).collect()}
    assert rows[7].error and not rows[7].success and rows[7].unexpected_count is None
    assert rows[8].error and not rows[8].success
    assert rows[4].success and rows[4].element_count is None
    assert rows[5].success
    sales = _pandas(sf_mid, "fact_sale")
    repeated = sales["SaleKey"].map(sales["SaleKey"].value_counts()) > 1
    assert rows[3].unexpected_count == int(repeated.sum())


ARROW_TO_SPARK = {"string": "string", "large_string": "string", "int64": "bigint", "int32": "int",
                  "double": "double", "date32[day]": "date", "timestamp[us]": "timestamp_ntz", "bool": "boolean"}


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_retail_profiles_match_arrow(spark, request, which):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    root = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): r for r in P.retail_profiles(spark, root).collect()}
    for name in P.RETAIL_TABLES:
        t = pq.read_table(f"{root}/{name}.parquet")
        for position, field in enumerate(t.schema, start=1):
            column = t.column(field.name)
            r = got[(name, field.name)]
            assert r.position == position
            assert r.data_type == ARROW_TO_SPARK[str(field.type)]
            assert r.row_count == t.num_rows
            assert r.null_count == column.null_count
            assert r.distinct_count == pc.count_distinct(column, mode="only_valid").as_py()


def test_refresh_recomputes_only_selected_tables(spark, sf_mid):
    from lakecheck.plans import load_jobs as LJ
    from oracle import duck

    rows = {r.table_name: r for r in LJ.refresh_model(spark, sf_mid).collect()}
    assert set(rows) == set(LJ.REFRESHED_MODEL_TABLES)
    assert all(r.status == "completed" for r in rows.values())
    con = duck(sf_mid)
    territory_months = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT c.SalesTerritory, date_trunc('month', f.InvoiceDateKey) "
        "FROM fact_sale f LEFT JOIN dim_city c USING (CityKey))").fetchall()[0][0]
    category_months = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT c.Category, date_trunc('month', f.InvoiceDateKey) "
        "FROM fact_sale f LEFT JOIN dim_customer c USING (CustomerKey))").fetchall()[0][0]
    assert rows["SalesByTerritoryMonth"].row_count == territory_months
    assert rows["SalesByCategoryMonth"].row_count == category_months


def test_profile_drift_matches_arrow(spark, sf_mid):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    t = pq.read_table(f"{sf_mid}/fact_sale.parquet")
    early = t.filter(pc.less(t["run_path"], P.DRIFT_SPLIT_RUN))
    late = t.filter(pc.greater_equal(t["run_path"], P.DRIFT_SPLIT_RUN))
    rows = {r.column_name: r for r in P.sale_profile_drift(spark, sf_mid).collect()}
    assert set(rows) == set(t.column_names)
    for name in t.column_names:
        r = rows[name]
        assert (r.rows_before, r.rows_after) == (early.num_rows, late.num_rows)
        assert r.distinct_before == pc.count_distinct(early[name], mode="only_valid").as_py()
        assert r.distinct_after == pc.count_distinct(late[name], mode="only_valid").as_py()
        assert r.null_share_before == pytest.approx(early[name].null_count / early.num_rows)
        share_moved = abs(late[name].null_count / late.num_rows - early[name].null_count / early.num_rows) > 0.05
        a, b = r.distinct_before, r.distinct_after
        count_moved = (b / a > 2 or b / a < 0.5) if a else a != b
        assert r.drifted == (share_moved or count_moved)
