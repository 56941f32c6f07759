import pytest

from lakecheck.plans import check_jobs as J
from oracle import assert_same_rows, duck

ORACLES = [
    (J.fare_in_range, J.FARE_IN_RANGE_SQL),
    (J.paid_trip_fare_in_range, J.PAID_TRIP_FARE_IN_RANGE_SQL),
    (J.middle_name_present, J.MIDDLE_NAME_PRESENT_SQL),
    (J.product_group_present_with_tolerance, J.PRODUCT_GROUP_PRESENT_WITH_TOLERANCE_SQL),
    (J.person_id_unique, J.PERSON_ID_UNIQUE_SQL),
    (J.currency_in_set, J.CURRENCY_IN_SET_SQL),
    (J.ssn_has_digits, J.SSN_HAS_DIGITS_SQL),
    (J.last_name_length, J.LAST_NAME_LENGTH_SQL),
    (J.paid_passenger_trips, J.PAID_PASSENGER_TRIPS_SQL),
    (J.standard_invoiced_by_missing_policy, J.STANDARD_INVOICED_BY_MISSING_POLICY_SQL),
    (J.dropoff_not_before_pickup, J.DROPOFF_NOT_BEFORE_PICKUP_SQL),
    (J.earliest_birth_date, J.EARLIEST_BIRTH_DATE_SQL),
    (J.highest_fare, J.HIGHEST_FARE_SQL),
    (J.currency_distinct_count, J.CURRENCY_DISTINCT_COUNT_SQL),
    (J.gender_distinct_ratio, J.GENDER_DISTINCT_RATIO_SQL),
    (J.people_row_count, J.PEOPLE_ROW_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_check_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_schema_reports(spark, sf_small):
    exists = {r.column_name: r.success for r in J.sale_columns_exist(spark, sf_small).collect()}
    assert exists == {"DeliveryDateKey": True, "deliverydatekey": False, "InvoiceNumber": False}
    types = {r.column_name: (r.observed_type, r.success) for r in J.sale_column_types(spark, sf_small).collect()}
    assert types["InvoiceDateKey"] == ("DateType", True)
    assert types["Quantity"] == ("IntegerType", False)
    assert types["run_path"] == ("StringType", True)
    assert types["Missing"] == (None, False)
    sets = {r.exact: r for r in J.taxi_column_set(spark, sf_small).collect()}
    assert sets[False].success and sets[False].missing == []
    assert not sets[True].success and "trip_distance" in sets[True].extra
    assert sets[True].extra == sorted(sets[True].extra)
