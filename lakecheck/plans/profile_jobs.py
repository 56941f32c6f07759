"""Profiling jobs: measure tables and propose checks from what they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.names import normalize_column_names
from lakecheck.operators import profile as P
from lakecheck.operators.key_search import smallest_keys
from lakecheck.operators.quantiles import approx_quantiles
from lakecheck.operators.schema_checks import table_shape
from lakecheck.operators.suites import store_suite
from lakecheck.operators.summaries import running_profile, store_summaries
from lakecheck.operators.text_formats import learn_formats
from lakecheck.plans.tables import table
from lakecheck.session import new_run_folder

PEOPLE_PROFILED = ["lastName", "gender", "birthDate", "ssn"]
TAXI_NUMERIC = ["passenger_count", "fare_amount", "tip_amount"]
TAXI_ROBUST = ["fare_amount", "tip_amount", "trip_distance"]
SALE_MEASURES = ["Quantity", "UnitPrice", "TotalIncludingTax"]
RETAIL_TABLES = ["product_master", "order_documents", "people", "taxi_trips", "dim_customer"]


def people_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count and column list of people."""
    return table_shape(table(spark, root, "people"))


PEOPLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       ['id', 'firstName', 'middleName', 'lastName', 'gender', 'birthDate', 'ssn', 'salary'] AS columns
FROM people"""


def people_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every people column, with a not-null proposal where there are none."""
    return P.profile_nulls(table(spark, root, "people"))


PEOPLE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, count_if({c} IS NULL) = 0 AS suggest_not_null FROM people"
    for c in ["id", "firstName", "middleName", "lastName", "gender", "birthDate", "ssn", "salary"])


def people_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Shortest and longest value of each people text column."""
    return P.profile_lengths(table(spark, root, "people"))


PEOPLE_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min(length({c})) AS INT) AS min_length, "
    f"CAST(max(length({c})) AS INT) AS max_length FROM people"
    for c in ["firstName", "middleName", "lastName", "gender", "ssn"])


def people_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Best candidate pattern of each people text column."""
    return P.profile_patterns(table(spark, root, "people"))


def people_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct counts, ratios and cardinality classes of people columns."""
    return P.profile_cardinality(table(spark, root, "people"))


PEOPLE_CARDINALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, d AS distinct_count,
       CASE WHEN v > 0 THEN d * 1.0 / v END AS distinct_ratio,
       CASE WHEN d = 0 THEN 'none' WHEN d = 1 THEN 'one' WHEN d = 2 THEN 'two' WHEN d <= 10 THEN 'very_few'
            WHEN d <= 100 THEN 'few' WHEN d <= 1000 THEN 'some' ELSE 'many' END AS class
FROM (SELECT CAST(count(DISTINCT {c}) AS BIGINT) AS d, count({c}) AS v FROM people) t"""
    for c in ["id", "firstName", "middleName", "lastName", "gender", "birthDate", "ssn", "salary"])


def low_cardinality_value_sets(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Value sets of people and order_documents columns with at most ``limit`` distinct values."""
    frames = []
    for name in ("people", "order_documents"):
        frames.append(P.profile_value_sets(table(spark, root, name), limit)
                      .select(F.lit(name).alias("table_name"), "column_name", "value_set"))
    return frames[0].unionByName(frames[1])


def timestamp_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest value of each timestamp column of people and taxi_trips."""
    frames = [P.profile_temporal(table(spark, root, name)).select(F.lit(name).alias("table_name"), "*")
              for name in ("people", "taxi_trips")]
    return frames[0].unionByName(frames[1])


TIMESTAMP_BOUNDS_SQL = """
SELECT 'people' AS table_name, 'birthDate' AS column_name, min(birthDate) AS min_value, max(birthDate) AS max_value,
       CAST(count(birthDate) AS BIGINT) AS non_null FROM people
UNION ALL SELECT 'taxi_trips', 'tpep_pickup_datetime', min(tpep_pickup_datetime), max(tpep_pickup_datetime),
       count(tpep_pickup_datetime) FROM taxi_trips
UNION ALL SELECT 'taxi_trips', 'tpep_dropoff_datetime', min(tpep_dropoff_datetime), max(tpep_dropoff_datetime),
       count(tpep_dropoff_datetime) FROM taxi_trips"""


def taxi_numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Bounds, mean and exact quartiles of passenger count, fare and tip."""
    return P.profile_numeric(table(spark, root, "taxi_trips"), TAXI_NUMERIC)


TAXI_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, CAST(min({c}) AS DOUBLE) AS min_value,
       CAST(max({c}) AS DOUBLE) AS max_value, avg({c}) AS mean,
       quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3
FROM taxi_trips""" for c in TAXI_NUMERIC)


def taxi_robust_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile fences for fare, tip and distance, clipped to the observed range."""
    return P.profile_robust_ranges(table(spark, root, "taxi_trips"), TAXI_ROBUST)


TAXI_ROBUST_RANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q1, q3, lo AS lower, hi AS upper,
       (SELECT CAST(count_if({c} < lo OR {c} > hi) AS BIGINT) FROM taxi_trips) AS outliers
FROM (SELECT q1, q3, greatest(mn, q1 - 1.5 * (q3 - q1)) AS lo, least(mx, q3 + 1.5 * (q3 - q1)) AS hi
      FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3,
                   CAST(min({c}) AS DOUBLE) AS mn, CAST(max({c}) AS DOUBLE) AS mx FROM taxi_trips) s) f"""
    for c in TAXI_ROBUST)


def sale_approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """One-pass approximate quartiles of sales measures (rank error at most 0.01% of n)."""
    q = approx_quantiles(table(spark, root, "fact_sale"), SALE_MEASURES, (0.25, 0.5, 0.75))
    return q.select("column_name", F.col("n").cast("bigint").alias("n"), F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def sale_distinct_screen(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct counts of every fact_sale column, exact where small."""
    return P.approx_distinct_screen(table(spark, root, "fact_sale"))


def onboard_people(spark: SparkSession, root: str) -> DataFrame:
    """A complete suite for people, profiled on the whole table, with the metric behind each check."""
    return P.suggest_suite(table(spark, root, "people"), PEOPLE_PROFILED)


def taxi_configured_suite(spark: SparkSession, root: str) -> DataFrame:
    """A taxi suite under user options.

    Profiles passenger count, fare and tip; ignores the surcharge columns;
    excludes distinct-ratio checks; adds a compound trip key; keeps value sets
    up to 12 values; emits ``IS NULL`` rules for all-NULL columns.
    """
    chosen = ["passenger_count", "fare_amount", "tip_amount", "improvement_surcharge", "congestion_surcharge"]
    ignored = {"improvement_surcharge", "congestion_surcharge"}
    return P.suggest_suite(
        table(spark, root, "taxi_trips"),
        [c for c in chosen if c not in ignored],
        cardinality_limit=12,
        exclude_checks=["distinct_ratio"],
        key=["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID"],
        not_null_only=False,
    )


def retail_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The same basic profile over five raw tables after name normalisation.

    One generated suite per table is stored in a suite table in the workspace.
    """
    tables = {name: normalize_column_names(table(spark, root, name)) for name in RETAIL_TABLES}
    overview, suites = P.profile_tables(tables)
    stored = suites.select("suite_name", F.lit(1).alias("version"), F.localtimestamp().alias("saved_at"),
                           "check_no", "check_type", "column_name", "kwargs",
                           F.lit(None).cast("string").alias("meta"))
    store_suite(stored, new_run_folder(spark, "suites") + "/check_suites")
    return overview


def product_csv_types(spark: SparkSession, root: str) -> DataFrame:
    """Types inferred from the values of the all-text product CSV."""
    from lakecheck.functions.infer import infer_types

    return infer_types(table(spark, root, "product_master"))


DRIFT_SPLIT_RUN = "2022/01/01/00_00_00"


def sale_profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries before 2022 against deliveries from 2022 on: per column NULL share and distinct count."""
    sales = table(spark, root, "fact_sale")
    return P.profile_drift(sales.where(F.col("run_path") < DRIFT_SPLIT_RUN),
                           sales.where(F.col("run_path") >= DRIFT_SPLIT_RUN))


SUMMARISED = ["Quantity", "Profit", "TotalIncludingTax"]


def sales_profile_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Summarise each month's sales deliveries, then profile the table month after month from the summaries."""
    path = new_run_folder(spark, "summaries")
    store_summaries(table(spark, root, "fact_sale"), F.substring("run_path", 1, 7), SUMMARISED, path)
    return running_profile(spark, path).withColumnRenamed("period", "month")


def _per_table(spark: SparkSession, root: str, names: list[str], report) -> DataFrame:
    """The rows of a report on each table, led by the table's name."""
    reports = [report(table(spark, root, name)).select(F.lit(name).alias("table_name"), "*") for name in names]
    return reduce(DataFrame.unionByName, reports)


def text_formats(spark: SparkSession, root: str) -> DataFrame:
    """The formats of every text column of people, orders and products, with the pattern of the usual ones."""
    return _per_table(spark, root, ["people", "order_documents", "product_master"], learn_formats)


KEYED_TABLES = ["fact_sale", "order_documents", "people", "dim_customer", "product_master", "taxi_trips"]


def proposed_keys(spark: SparkSession, root: str) -> DataFrame:
    """The smallest keys of six tables, as proposals for their suites."""
    return _per_table(spark, root, KEYED_TABLES, smallest_keys)
