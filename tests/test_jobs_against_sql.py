"""Every job whose result is also stated in SQL matches DuckDB on sf0.01 and on the odd tables."""

import pytest

from lakecheck.plans import load_jobs as L
from lakecheck.plans import model_jobs as M
from lakecheck.plans import profile_jobs as P
from lakecheck.plans import validation_jobs as V
from oracle import assert_same_rows, duck

ORACLES = [
    (M.sales_star_join, M.SALES_STAR_JOIN_SQL),
    (M.sales_by_territory_month, M.SALES_BY_TERRITORY_MONTH_SQL),
    (M.orders_by_month_check, M.ORDERS_BY_MONTH_CHECK_SQL),
    (M.orders_by_product_type_check, M.ORDERS_BY_PRODUCT_TYPE_CHECK_SQL),
    (L.incremental_load_of_all_runs, L.INCREMENTAL_LOAD_OF_ALL_RUNS_SQL),
    (L.full_load_of_latest_run, L.FULL_LOAD_OF_LATEST_RUN_SQL),
    (L.nightly_snapshot, L.NIGHTLY_SNAPSHOT_SQL),
    (L.audited_release, L.AUDITED_RELEASE_SQL),
    (L.checked_star_load, L.CHECKED_STAR_LOAD_SQL),
    (P.people_shape, P.PEOPLE_SHAPE_SQL),
    (P.people_nulls, P.PEOPLE_NULLS_SQL),
    (P.people_lengths, P.PEOPLE_LENGTHS_SQL),
    (P.people_cardinality, P.PEOPLE_CARDINALITY_SQL),
    (P.timestamp_bounds, P.TIMESTAMP_BOUNDS_SQL),
    (P.taxi_numeric_profile, P.TAXI_NUMERIC_PROFILE_SQL),
    (P.taxi_robust_ranges, P.TAXI_ROBUST_RANGES_SQL),
    (V.people_suite, V.PEOPLE_SUITE_SQL),
    (V.products_suite, V.PRODUCTS_SUITE_SQL),
    (V.sale_suite_with_broken_checks, V.SALE_SUITE_WITH_BROKEN_CHECKS_SQL),
    (V.suite_versions, V.SUITE_VERSIONS_SQL),
    (V.non_standard_order_lines, V.NON_STANDARD_ORDER_LINES_SQL),
    (V.malformed_ssn_sample, V.MALFORMED_SSN_SAMPLE_SQL),
    (V.gender_offender_counts, V.GENDER_OFFENDER_COUNTS_SQL),
    (V.gated_incremental_load, V.GATED_INCREMENTAL_LOAD_SQL),
    (V.people_drift, V.PEOPLE_DRIFT_SQL),
    (V.delivery_checks_by_run, V.DELIVERY_CHECKS_BY_RUN_SQL),
    (V.bounds_from_previous_run, V.BOUNDS_FROM_PREVIOUS_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_publish_star_matches_sql(spark, sf_small):
    assert_same_rows(L.publish_star(spark, sf_small), duck(sf_small), L.PUBLISH_STAR_SQL)
