"""Single-check jobs over the raw tables.

Each job takes a session and the folder holding the tables, and returns the
result of one check (or one check in several variants) as a DataFrame with
the standard counts: ``element_count`` (rows in scope), ``missing_count``
(skipped as NULL), ``unexpected_count`` (evaluated rows failing),
``unexpected_percent`` and ``success``.

The ``*_SQL`` constants state the same results in plain SQL over the tables
registered as views; the test suite runs them in DuckDB as an independent
oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators import checks as C
from lakecheck.operators.schema_checks import column_exists_report, column_set_report, column_type_report
from lakecheck.operators.validate import validate
from lakecheck.plans.tables import table

ROW_RESULT = ["success", "element_count", "missing_count", "unexpected_count", "unexpected_percent"]


def _row_result(df: DataFrame, check: C.Check, *leading) -> DataFrame:
    return validate(df, [check]).select(*leading, *ROW_RESULT)


def _counts_sql(from_sql: str, element: str, missing: str, unexpected: str, success: str | None = None) -> str:
    """SQL shape shared by the row-check oracles."""
    ok = success or "unexpected_count = 0"
    return f"""
SELECT {ok} AS success, element_count, missing_count, unexpected_count,
       CASE WHEN element_count - missing_count > 0
            THEN 100.0 * unexpected_count / (element_count - missing_count) END AS unexpected_percent
FROM (SELECT CAST({element} AS BIGINT) AS element_count,
             CAST({missing} AS BIGINT) AS missing_count,
             CAST({unexpected} AS BIGINT) AS unexpected_count
      FROM {from_sql}) t"""


# -- range --------------------------------------------------------------------

def fare_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Taxi fares lie between 0 and 200 inclusive; NULLs skipped, NaN unexpected."""
    return _row_result(table(spark, root, "taxi_trips"), C.between("fare_amount", 0, 200))


FARE_IN_RANGE_SQL = _counts_sql(
    "taxi_trips", "count(*)", "count_if(fare_amount IS NULL)",
    "count_if(fare_amount IS NOT NULL AND NOT (fare_amount >= 0 AND fare_amount <= 200 AND NOT isnan(fare_amount)))",
)


def paid_trip_fare_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Fares between 0 and 500, checked only on card trips (payment_type = 1)."""
    check = C.between("fare_amount", 0, 500).where("payment_type = 1")
    return _row_result(table(spark, root, "taxi_trips"), check)


PAID_TRIP_FARE_IN_RANGE_SQL = _counts_sql(
    "taxi_trips WHERE payment_type = 1", "count(*)", "count_if(fare_amount IS NULL)",
    "count_if(fare_amount IS NOT NULL AND NOT (fare_amount >= 0 AND fare_amount <= 500 AND NOT isnan(fare_amount)))",
)

# -- not null -----------------------------------------------------------------


def middle_name_present(spark: SparkSession, root: str) -> DataFrame:
    """people.middleName is never NULL (the empty string counts as present)."""
    return _row_result(table(spark, root, "people"), C.not_null("middleName"))


MIDDLE_NAME_PRESENT_SQL = _counts_sql("people", "count(*)", "0", "count_if(middleName IS NULL)")


def product_group_present_with_tolerance(spark: SparkSession, root: str) -> DataFrame:
    """Product_Group not NULL, strictly and with a 95% tolerance, side by side."""
    df = table(spark, root, "product_master")
    strict = C.not_null("Product_Group").numbered(1)
    tolerant = C.not_null("Product_Group", mostly=0.95).numbered(2)
    return validate(df, [strict, tolerant]).select(
        F.when(F.col("check_no") == 1, "strict").otherwise("tolerant").alias("mode"),
        F.when(F.col("check_no") == 2, F.lit(0.95)).cast("double").alias("mostly"),
        *ROW_RESULT,
    )


PRODUCT_GROUP_PRESENT_WITH_TOLERANCE_SQL = """
WITH c AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(count_if(Product_Group IS NULL) AS BIGINT) AS u
           FROM product_master)
SELECT 'strict' AS mode, CAST(NULL AS DOUBLE) AS mostly, u = 0 AS success, n AS element_count,
       CAST(0 AS BIGINT) AS missing_count, u AS unexpected_count,
       CASE WHEN n > 0 THEN 100.0 * u / n END AS unexpected_percent FROM c
UNION ALL
SELECT 'tolerant', 0.95, n = 0 OR (n - u) * 1.0 / n >= 0.95, n, 0, u,
       CASE WHEN n > 0 THEN 100.0 * u / n END FROM c"""

# -- uniqueness, sets, patterns, lengths -------------------------------------


def person_id_unique(spark: SparkSession, root: str) -> DataFrame:
    """people.id never repeats; every row of a repeated id is unexpected."""
    return _row_result(table(spark, root, "people"), C.unique("id"))


PERSON_ID_UNIQUE_SQL = _counts_sql(
    "(SELECT id, count(*) OVER (PARTITION BY id) AS k FROM people) p",
    "count(*)", "count_if(id IS NULL)", "count_if(id IS NOT NULL AND k > 1)",
)


def currency_in_set(spark: SparkSession, root: str) -> DataFrame:
    """order_documents.Currency is one of EUR, USD, GBP, compared exactly."""
    return _row_result(table(spark, root, "order_documents"), C.in_set("Currency", ["EUR", "USD", "GBP"]))


CURRENCY_IN_SET_SQL = _counts_sql(
    "order_documents", "count(*)", "count_if(Currency IS NULL)",
    "count_if(Currency IS NOT NULL AND Currency NOT IN ('EUR', 'USD', 'GBP'))",
)


def ssn_has_digits(spark: SparkSession, root: str) -> DataFrame:
    """people.ssn contains a (signed) integer somewhere."""
    return _row_result(table(spark, root, "people"), C.regex("ssn", r"-?\d+"))


SSN_HAS_DIGITS_SQL = _counts_sql(
    "people", "count(*)", "count_if(ssn IS NULL)",
    "count_if(ssn IS NOT NULL AND NOT regexp_matches(ssn, '-?[0-9]+'))",
)


def last_name_length(spark: SparkSession, root: str) -> DataFrame:
    """people.lastName has 2 to 21 characters, white space included."""
    return _row_result(table(spark, root, "people"), C.length("lastName", 2, 21))


LAST_NAME_LENGTH_SQL = _counts_sql(
    "people", "count(*)", "count_if(lastName IS NULL)",
    "count_if(lastName IS NOT NULL AND NOT (length(lastName) BETWEEN 2 AND 21))",
)

# -- multi-column expressions -------------------------------------------------

PAID_PASSENGER_TRIP = "passenger_count > 0 AND payment_type IN (1, 2)"


def paid_passenger_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every trip carries passengers and is paid by card or cash.

    Rows where both passenger_count and payment_type are NULL are skipped.
    """
    check = C.expression(["passenger_count", "payment_type"], PAID_PASSENGER_TRIP)
    return _row_result(table(spark, root, "taxi_trips"), check)


PAID_PASSENGER_TRIPS_SQL = _counts_sql(
    "taxi_trips", "count(*)", "count_if(passenger_count IS NULL AND payment_type IS NULL)",
    "count_if(NOT (passenger_count IS NULL AND payment_type IS NULL) "
    "AND NOT coalesce(passenger_count > 0 AND payment_type IN (1, 2), false))",
)

STANDARD_INVOICED = (
    "Sales_Order_Document_Line_Item_Category = 'standard' AND "
    "Sales_Order_Document_Line_Item_Status = 'Invoiced'"
)
STANDARD_INVOICED_COLUMNS = ["Sales_Order_Document_Line_Item_Category", "Sales_Order_Document_Line_Item_Status"]


def standard_invoiced_by_missing_policy(spark: SparkSession, root: str) -> DataFrame:
    """The standard-and-invoiced rule under each missing-value policy."""
    df = table(spark, root, "order_documents")
    policies = ["all", "any", "never"]
    suite = [C.expression(STANDARD_INVOICED_COLUMNS, STANDARD_INVOICED, p).numbered(i)
             for i, p in enumerate(policies, start=1)]
    policy = F.element_at(F.array(*[F.lit(p) for p in policies]), F.col("check_no"))
    return validate(df, suite).select(policy.alias("policy"), *ROW_RESULT)


_CAT, _STATUS = STANDARD_INVOICED_COLUMNS
_E = f"coalesce({_CAT} = 'standard' AND {_STATUS} = 'Invoiced', false)"
STANDARD_INVOICED_BY_MISSING_POLICY_SQL = f"""
WITH c AS (SELECT * FROM order_documents)
SELECT 'all' AS policy, * FROM ({_counts_sql("c", "count(*)", f"count_if({_CAT} IS NULL AND {_STATUS} IS NULL)",
                                              f"count_if(NOT ({_CAT} IS NULL AND {_STATUS} IS NULL) AND NOT {_E})")})
UNION ALL
SELECT 'any', * FROM ({_counts_sql("c", "count(*)", f"count_if({_CAT} IS NULL OR {_STATUS} IS NULL)",
                                    f"count_if({_CAT} IS NOT NULL AND {_STATUS} IS NOT NULL AND NOT {_E})")})
UNION ALL
SELECT 'never', * FROM ({_counts_sql("c", "count(*)", "0", f"count_if(NOT {_E})")})"""


def dropoff_not_before_pickup(spark: SparkSession, root: str) -> DataFrame:
    """A user-defined row check with 99% tolerance: drop-off is not before pick-up."""
    check = C.custom(
        "dropoff_not_before_pickup",
        ["tpep_pickup_datetime", "tpep_dropoff_datetime"],
        lambda pickup, dropoff: dropoff >= pickup,
        mostly=0.99,
    )
    return _row_result(table(spark, root, "taxi_trips"), check, F.lit(check.name).alias("check_name"))


DROPOFF_NOT_BEFORE_PICKUP_SQL = "SELECT 'dropoff_not_before_pickup' AS check_name, * FROM (" + _counts_sql(
    "taxi_trips", "count(*)",
    "count_if(tpep_pickup_datetime IS NULL AND tpep_dropoff_datetime IS NULL)",
    "count_if(NOT (tpep_pickup_datetime IS NULL AND tpep_dropoff_datetime IS NULL) "
    "AND NOT coalesce(tpep_dropoff_datetime >= tpep_pickup_datetime, false))",
    success="element_count - missing_count = 0 OR "
            "(element_count - missing_count - unexpected_count) * 1.0 / (element_count - missing_count) >= 0.99",
) + ")"

# -- table statistics ---------------------------------------------------------


def earliest_birth_date(spark: SparkSession, root: str) -> DataFrame:
    """The earliest people.birthDate falls within 1952."""
    check = C.min_between("birthDate", "1952-01-01 00:00:00", "1952-12-31 23:59:59")
    return validate(table(spark, root, "people"), [check]).select("observed_text", "success")


EARLIEST_BIRTH_DATE_SQL = """
SELECT strftime(m, '%Y-%m-%dT%H:%M:%S') AS observed_text,
       coalesce(m BETWEEN TIMESTAMP '1952-01-01 00:00:00' AND TIMESTAMP '1952-12-31 23:59:59', false) AS success
FROM (SELECT min(birthDate) AS m FROM people) t"""


def highest_fare(spark: SparkSession, root: str) -> DataFrame:
    """The largest taxi fare is at most 500."""
    check = C.max_between("fare_amount", max=500)
    return validate(table(spark, root, "taxi_trips"), [check]).select("observed_value", "success")


HIGHEST_FARE_SQL = """
SELECT m AS observed_value, coalesce(m <= 500 AND NOT isnan(m), false) AS success
FROM (SELECT max(fare_amount) AS m FROM taxi_trips) t"""


def currency_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """order_documents.Currency has 1 to 3 distinct values (exact text)."""
    check = C.distinct_count("Currency", 1, 3)
    return validate(table(spark, root, "order_documents"), [check]).select(
        F.col("observed_value").cast("bigint").alias("observed_value"), "success")


CURRENCY_DISTINCT_COUNT_SQL = """
SELECT d AS observed_value, d BETWEEN 1 AND 3 AS success
FROM (SELECT CAST(count(DISTINCT Currency) AS BIGINT) AS d FROM order_documents) t"""


def gender_distinct_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genders per non-NULL row stay at or below 0.001."""
    check = C.distinct_ratio("gender", 0, 0.001)
    return validate(table(spark, root, "people"), [check]).select("observed_value", "success")


GENDER_DISTINCT_RATIO_SQL = """
SELECT r AS observed_value, coalesce(r BETWEEN 0 AND 0.001, false) AS success
FROM (SELECT CASE WHEN count(gender) > 0 THEN count(DISTINCT gender) * 1.0 / count(gender) END AS r
      FROM people) t"""


def people_row_count(spark: SparkSession, root: str) -> DataFrame:
    """people holds at least 100,000 rows (no upper bound)."""
    check = C.row_count(min=100_000)
    return validate(table(spark, root, "people"), [check]).select(
        F.col("observed_value").cast("bigint").alias("observed_value"), "success")


PEOPLE_ROW_COUNT_SQL = """
SELECT n AS observed_value, n >= 100000 AS success
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM people) t"""

# -- schema -------------------------------------------------------------------


def sale_columns_exist(spark: SparkSession, root: str) -> DataFrame:
    """Which of three names are columns of fact_sale (exact, case-sensitive)."""
    return column_exists_report(table(spark, root, "fact_sale"),
                                ["DeliveryDateKey", "deliverydatekey", "InvoiceNumber"])


def sale_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Expected Spark types of fact_sale columns against the stored ones."""
    expected = [("InvoiceDateKey", "DateType"), ("Quantity", "LongType"),
                ("run_path", "StringType"), ("Missing", "StringType")]
    return column_type_report(table(spark, root, "fact_sale"), expected)


TAXI_PROFILED_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                         "passenger_count", "fare_amount", "tip_amount"]


def taxi_column_set(spark: SparkSession, root: str) -> DataFrame:
    """taxi_trips columns against a six-name set, allowing extras and exactly."""
    return column_set_report(table(spark, root, "taxi_trips"), TAXI_PROFILED_COLUMNS)
