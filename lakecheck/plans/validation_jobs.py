"""Validation jobs: suites, checkpoints, diagnostics, stored metrics and gated loads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows, ntz_literal
from lakecheck.functions.names import column_name_mapping, normalize_column_names
from lakecheck.operators import checks as C
from lakecheck.operators.checkpoint import Pair, quality_report, read_history, run_checkpoint
from lakecheck.operators.diagnostics import (
    offending_row_counts,
    unexpected_rows,
    unexpected_sample,
    unexpected_value_counts,
    validate_with_detail,
)
from lakecheck.operators.history import append_history, append_metrics, latest_metrics, read_run, tag_results
from lakecheck.operators.suites import latest_suite_versions, load_suite, read_suite_table, store_suite, suite_frame
from lakecheck.operators.validate import validate, validate_by_group, validate_catching_errors
from lakecheck.plans.check_jobs import STANDARD_INVOICED, STANDARD_INVOICED_COLUMNS
from lakecheck.plans.tables import table
from lakecheck.session import new_run_folder, workspace
from lakecheck.sinks.writers import store_small

RESULT = ["check_no", "check_type", "column_name", "success", "element_count", "missing_count",
          "unexpected_count", "unexpected_percent"]
TABLE_CHECK_TYPES = ["row_count", "column_exists", "column_type", "column_set", "distinct_count"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _kept(spark: SparkSession, results: DataFrame, asset: str, suite: str, stage: str = "validation") -> DataFrame:
    """Append results to the workspace history under a new run id and read this run back."""
    run_id, run_time = uuid.uuid4().hex, _now()
    path = f"{workspace(spark)}/history/results"
    append_history(tag_results(results, asset=asset, suite=suite, run_id=run_id, run_time=run_time,
                               pipeline_stage=stage), path)
    return read_run(spark, path, run_id, run_time)


# -- hand-written suites ------------------------------------------------------

PEOPLE_SUITE = [C.not_null("id"), C.between("salary", min=0), C.row_count(min=100_000)]


def people_suite(spark: SparkSession, root: str) -> DataFrame:
    """people against its hand-written suite; results kept with run id and time."""
    results = validate(table(spark, root, "people"), PEOPLE_SUITE)
    return _kept(spark, results, "people", "people_manual").select(*RESULT)


PEOPLE_SUITE_SQL = """
WITH c AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(count_if(id IS NULL) AS BIGINT) AS id_null,
                  CAST(count_if(salary IS NULL) AS BIGINT) AS sal_null,
                  CAST(count_if(salary IS NOT NULL AND salary < 0) AS BIGINT) AS sal_bad FROM people)
SELECT 1 AS check_no, 'not_null' AS check_type, 'id' AS column_name, id_null = 0 AS success, n AS element_count,
       CAST(0 AS BIGINT) AS missing_count, id_null AS unexpected_count,
       CASE WHEN n > 0 THEN 100.0 * id_null / n END AS unexpected_percent FROM c
UNION ALL SELECT 2, 'between', 'salary', sal_bad = 0, n, sal_null, sal_bad,
       CASE WHEN n - sal_null > 0 THEN 100.0 * sal_bad / (n - sal_null) END FROM c
UNION ALL SELECT 3, 'row_count', NULL, n >= 100000, n, 0, 0, NULL FROM c"""

PRODUCT_SUITE = [C.between("Product_Key", min=0), C.not_null("Brand_Class"), C.not_null("Product_Group"),
                 C.not_null("Product_Group", mostly=0.95)]


def products_suite(spark: SparkSession, root: str) -> DataFrame:
    """Normalised product CSV against key-range and required-class checks, with and without tolerance.

    The suite is stored under its name; results are kept with run id and time.
    """
    df = normalize_column_names(table(spark, root, "product_master"))
    store_suite(suite_frame(spark, "products_manual", PRODUCT_SUITE), new_run_folder(spark, "suites") + "/check_suites")
    return _kept(spark, validate(df, PRODUCT_SUITE), "product_master", "products_manual").select(*RESULT)


_KEY_NUM = "CASE WHEN regexp_matches(trim(Product_Key), '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST(trim(Product_Key) AS DOUBLE) END"
PRODUCTS_SUITE_SQL = f"""
WITH c AS (SELECT CAST(count(*) AS BIGINT) AS n,
                  CAST(count_if(Product_Key IS NULL) AS BIGINT) AS key_null,
                  CAST(count_if(Product_Key IS NOT NULL AND NOT coalesce({_KEY_NUM} >= 0, false)) AS BIGINT) AS key_bad,
                  CAST(count_if(Brand_Class IS NULL) AS BIGINT) AS brand_null,
                  CAST(count_if(Product_Group IS NULL) AS BIGINT) AS group_null FROM product_master)
SELECT 1 AS check_no, 'between' AS check_type, 'Product_Key' AS column_name, key_bad = 0 AS success,
       n AS element_count, key_null AS missing_count, key_bad AS unexpected_count,
       CASE WHEN n - key_null > 0 THEN 100.0 * key_bad / (n - key_null) END AS unexpected_percent FROM c
UNION ALL SELECT 2, 'not_null', 'Brand_Class', brand_null = 0, n, 0, brand_null,
       CASE WHEN n > 0 THEN 100.0 * brand_null / n END FROM c
UNION ALL SELECT 3, 'not_null', 'Product_Group', group_null = 0, n, 0, group_null,
       CASE WHEN n > 0 THEN 100.0 * group_null / n END FROM c
UNION ALL SELECT 4, 'not_null', 'Product_Group', n = 0 OR (n - group_null) * 1.0 / n >= 0.95, n, 0, group_null,
       CASE WHEN n > 0 THEN 100.0 * group_null / n END FROM c"""


def orders_expression(spark: SparkSession, root: str) -> DataFrame:
    """Normalised order lines must be standard and invoiced; results tagged and kept."""
    df = normalize_column_names(table(spark, root, "order_documents"))
    check = C.expression(STANDARD_INVOICED_COLUMNS, STANDARD_INVOICED)
    kept = _kept(spark, validate(df, [check]), "order_documents", "orders_custom", stage="silver")
    return kept.select("success", "element_count", "missing_count", "unexpected_count", "unexpected_percent")


def sale_suite_with_broken_checks(spark: SparkSession, root: str) -> DataFrame:
    """A suite with a malformed expression and an unknown check type; the others still run."""
    suite = [
        C.not_null("InvoiceDateKey"),
        C.expression(["Quantity"], "(Quantity > 0"),
        C.Check("values_be_odd", column="Quantity"),
        C.between("Quantity", min=1),
    ]
    return validate_catching_errors(table(spark, root, "fact_sale"), suite).select(
        "check_no", "success", "unexpected_count", F.col("error").isNotNull().alias("has_error"))


SALE_SUITE_WITH_BROKEN_CHECKS_SQL = """
SELECT 1 AS check_no, count_if(InvoiceDateKey IS NULL) = 0 AS success,
       CAST(count_if(InvoiceDateKey IS NULL) AS BIGINT) AS unexpected_count, false AS has_error FROM fact_sale
UNION ALL SELECT 2, false, NULL, true
UNION ALL SELECT 3, false, NULL, true
UNION ALL SELECT 4, count_if(Quantity IS NOT NULL AND Quantity < 1) = 0,
       count_if(Quantity IS NOT NULL AND Quantity < 1), false FROM fact_sale"""


# -- stored suites --------------------------------------------------------------


def suite_versions(spark: SparkSession, root: str) -> DataFrame:
    """Latest version, save time and distinct check count of every stored suite."""
    return latest_suite_versions(table(spark, root, "check_suites"))


SUITE_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM check_suites),
     top AS (SELECT suite_name, max(version) AS version FROM d GROUP BY 1)
SELECT d.suite_name, d.version, max(d.saved_at) AS saved_at, CAST(count(*) AS BIGINT) AS checks
FROM d JOIN top USING (suite_name, version) GROUP BY 1, 2"""


def stored_sale_suite(spark: SparkSession, root: str, suite_name: str = "sale_gold") -> DataFrame:
    """fact_sale against the latest stored version of a suite; broken checks reported, not fatal."""
    _, checks = load_suite(table(spark, root, "check_suites"), suite_name)
    results = validate_catching_errors(table(spark, root, "fact_sale"), checks)
    table_check = F.col("check_type").isin(TABLE_CHECK_TYPES)
    return results.select(
        "check_no", "check_type", "column_name", "success",
        *[F.when(~table_check, F.col(c)).alias(c) for c in
          ("element_count", "missing_count", "unexpected_count", "unexpected_percent")],
        "error")


def people_suite_without_failures(spark: SparkSession, root: str) -> DataFrame:
    """Store people_manual as 'people_manual_kept' without the checks failing on people; read it back."""
    suites = table(spark, root, "check_suites")
    version, checks = load_suite(suites, "people_manual")
    results = {r["check_no"]: r["success"] for r in validate_catching_errors(table(spark, root, "people"), checks).collect()}
    kept = [c for c in checks if results.get(c.check_no)]
    path = new_run_folder(spark, "suites") + "/check_suites"
    store_suite(suite_frame(spark, "people_manual_kept", kept, version=version), path)
    return read_suite_table(spark, path).where(F.col("suite_name") == "people_manual_kept").select(
        "suite_name", "check_no", "check_type", "column_name", "kwargs")


# -- diagnostics ----------------------------------------------------------------


def non_standard_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every order line failing the standard-and-invoiced rule, as complete rows."""
    df = table(spark, root, "order_documents")
    return unexpected_rows(df, C.expression(STANDARD_INVOICED_COLUMNS, STANDARD_INVOICED))


NON_STANDARD_ORDER_LINES_SQL = """
SELECT * FROM order_documents
WHERE NOT (Sales_Order_Document_Line_Item_Category IS NULL AND Sales_Order_Document_Line_Item_Status IS NULL)
  AND NOT coalesce(Sales_Order_Document_Line_Item_Category = 'standard'
                   AND Sales_Order_Document_Line_Item_Status = 'Invoiced', false)"""

SSN_FORMAT = r"^\d{3}-\d{2}-\d{4}$"


def malformed_ssn_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first five people (by id, then ssn) whose SSN is not ddd-dd-dddd."""
    return unexpected_sample(table(spark, root, "people"), C.regex("ssn", SSN_FORMAT), ["id", "ssn"], 5).select(
        F.col("rank").cast("int"), "id", "ssn")


MALFORMED_SSN_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id, ssn) AS INT) AS rank, id, ssn FROM people
WHERE ssn IS NOT NULL AND NOT regexp_matches(ssn, '^[0-9]{3}-[0-9]{2}-[0-9]{4}$')
ORDER BY id, ssn LIMIT 5"""


def gender_offender_counts(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent genders outside {F, M}, and whether they cover all offenders."""
    counts = unexpected_value_counts(table(spark, root, "people"), C.in_set("gender", ["F", "M"]), 5)
    return counts.select(F.col("rank").cast("int"), "value", F.col("count").cast("bigint"), "is_sample")


GENDER_OFFENDER_COUNTS_SQL = """
WITH bad AS (SELECT CASE WHEN gender = '' THEN 'EMPTY' ELSE gender END AS value FROM people
             WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')),
     g AS (SELECT value, CAST(count(*) AS BIGINT) AS count FROM bad GROUP BY 1),
     top AS (SELECT * FROM g ORDER BY count DESC, value LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INT) AS rank, value, count,
       (SELECT sum(count) FROM top) < (SELECT count(*) FROM bad) AS is_sample FROM top"""


DETAIL_SUITES = {
    "people": [C.in_set("gender", ["F", "M"]), C.regex("ssn", SSN_FORMAT), C.not_null("middleName"),
               C.between("salary", min=0)],
    "order_documents": [C.expression(STANDARD_INVOICED_COLUMNS, STANDARD_INVOICED),
                        C.in_set("Currency", ["EUR", "USD", "GBP"])],
}


DETAIL_COLUMNS = {
    "BOOLEAN_ONLY": ["check_no", "check_type", "column_name", "success"],
    "BASIC": ["element_count", "missing_count", "unexpected_count", "unexpected_percent", "partial_unexpected_list"],
    "SUMMARY": ["partial_unexpected_counts"],
    "COMPLETE": ["unexpected_rows_returned"],
}


def results_at_each_detail_level(spark: SparkSession, root: str) -> DataFrame:
    """Validation results of people and order_documents at every detail level.

    One row per (table, level, check): the flag; counts and up to five
    offending values from BASIC on; the most frequent offending values from
    SUMMARY on; and at COMPLETE the number of offending rows returned in the
    separate offending-row tables (equal to unexpected_count).  The fullest
    level is computed once per table; lighter levels are its projections.
    """
    frames = []
    for name, suite in DETAIL_SUITES.items():
        df = table(spark, root, name)
        results, complete = validate_with_detail(df, suite, "COMPLETE")
        counted = offending_row_counts(df, suite)
        full = results.join(counted, "check_no", "left").withColumn(
            "unexpected_rows_returned",
            F.when(F.col("unexpected_count").isNotNull(), F.coalesce("unexpected_rows_returned", F.lit(0))))
        shown: list[str] = []
        for level, added in DETAIL_COLUMNS.items():
            shown += added
            frames.append(full.select(
                F.lit(name).alias("table_name"), F.lit(level).alias("detail_level"),
                *[F.col(c) if c in shown else F.lit(None).cast(full.schema[c].dataType).alias(c)
                  for c in DETAIL_COLUMNS["BOOLEAN_ONLY"] + [x for k in list(DETAIL_COLUMNS)[1:]
                                                             for x in DETAIL_COLUMNS[k]]]))
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f)
    return merged


# -- metrics across runs, gated loads and drift --------------------------------


def bounds_from_previous_run(spark: SparkSession, root: str, lo: float = 0.5, hi: float = 2.0) -> DataFrame:
    """Validate the second delivery with bounds from metrics the first delivery's validation stored."""
    sales = table(spark, root, "fact_sale")
    first_two = [r["run_path"] for r in sales.select("run_path").distinct().orderBy("run_path").limit(2).collect()]
    r1, r2 = (first_two + first_two)[:2]
    path = new_run_folder(spark, "metrics") + "/metrics"

    def measure(run: str) -> DataFrame:
        return sales.where(F.col("run_path") == run).agg(
            F.count(F.lit(1)).cast("double").alias("row_count"), F.avg("Quantity").alias("mean_quantity"))

    def as_rows(m: DataFrame, run: str) -> DataFrame:
        return m.select(F.inline(F.array(
            F.struct(F.lit("row_count").alias("metric"), F.col("row_count").alias("value")),
            F.struct(F.lit("mean_quantity").alias("metric"), F.col("mean_quantity").alias("value"))))).select(
            F.lit("fact_sale").alias("asset"), F.lit(None).cast("string").alias("column_name"), "metric", "value",
            F.lit(run).alias("run_id"), ntz_literal(_now()).alias("run_time"))

    append_metrics(as_rows(measure(r1), r1), path)
    previous = latest_metrics(spark, path).select("metric", F.col("value").alias("previous_value"))
    observed = as_rows(measure(r2), r2).select("metric", F.col("value").alias("observed_value"))
    out = observed.join(previous, "metric", "left").select(
        "metric", "previous_value", "observed_value",
        (F.col("previous_value") * lo).alias("min_bound"), (F.col("previous_value") * hi).alias("max_bound"))
    out = out.withColumn("success", F.coalesce(
        (F.col("observed_value") >= F.col("min_bound")) & (F.col("observed_value") <= F.col("max_bound")),
        F.lit(False)))
    append_metrics(as_rows(measure(r2), r2), path)
    return out


BOUNDS_FROM_PREVIOUS_RUN_SQL = """
WITH runs AS (SELECT DISTINCT run_path FROM fact_sale ORDER BY 1 LIMIT 2),
     r AS (SELECT min(run_path) AS r1, max(run_path) AS r2 FROM runs),
     m1 AS (SELECT CAST(count(*) AS DOUBLE) AS rc, avg(Quantity) AS mq FROM fact_sale WHERE run_path = (SELECT r1 FROM r)),
     m2 AS (SELECT CAST(count(*) AS DOUBLE) AS rc, avg(Quantity) AS mq FROM fact_sale WHERE run_path = (SELECT r2 FROM r))
SELECT 'row_count' AS metric, m1.rc AS previous_value, m2.rc AS observed_value, m1.rc * 0.5 AS min_bound,
       m1.rc * 2 AS max_bound, coalesce(m2.rc BETWEEN m1.rc * 0.5 AND m1.rc * 2, false) AS success FROM m1, m2
UNION ALL
SELECT 'mean_quantity', m1.mq, m2.mq, m1.mq * 0.5, m1.mq * 2,
       coalesce(m2.mq BETWEEN m1.mq * 0.5 AND m1.mq * 2, false) FROM m1, m2"""


DELIVERY_CHECKS = [C.not_null("UnitPrice"), C.between("Quantity", 1, 1000, mostly=0.99)]


def gated_incremental_load(spark: SparkSession, root: str, runs: list[str] | None = None) -> DataFrame:
    """Validate each listed delivery (default: every run present) before loading; quarantine failures whole.

    All deliveries are validated in one grouped aggregate; passing runs are
    appended to silver unchanged, failing runs go to quarantine, and every
    per-check result is appended to the history.  A listed run without rows
    passes with a row count of 0.
    """
    sales = table(spark, root, "fact_sale")
    listing = sales.select("run_path").distinct() if runs is None else literal_rows(
        spark, [(r,) for r in dict.fromkeys(runs)], "run_path string")
    scoped = sales if runs is None else sales.where(F.col("run_path").isin(list(dict.fromkeys(runs))))
    lake = new_run_folder(spark, "gated")
    results = validate_by_group(scoped, DELIVERY_CHECKS, ["run_path"])
    results.write.mode("append").parquet(f"{lake}/history/delivery_checks")
    stored = spark.read.parquet(f"{lake}/history/delivery_checks")
    per_run = stored.groupBy("run_path").agg(F.max("__rows").alias("row_count"),
                                             F.bool_and("success").alias("success"))
    verdict = store_small(listing.join(per_run, "run_path", "left").select(
        "run_path", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("success", F.lit(True)).alias("success")), f"{lake}/history/delivery_verdicts")
    passing = verdict.where("success").select("run_path")
    scoped.join(passing, "run_path", "left_semi").write.mode("append").parquet(f"{lake}/silver/fact_sale")
    failing = verdict.where(~F.col("success")).select("run_path")
    scoped.join(failing, "run_path", "left_semi").write.mode("append").parquet(f"{lake}/quarantine/fact_sale")
    return verdict.withColumn("loaded", F.col("success"))


GATED_INCREMENTAL_LOAD_SQL = """
WITH runs AS (SELECT DISTINCT run_path FROM fact_sale),
     s AS (SELECT run_path, count(*) AS n, count_if(UnitPrice IS NULL) AS price_null,
                  count_if(Quantity IS NOT NULL AND NOT (Quantity BETWEEN 1 AND 1000)) AS qty_bad,
                  count(Quantity) AS qty_n FROM fact_sale GROUP BY 1),
     v AS (SELECT r.run_path, CAST(coalesce(s.n, 0) AS BIGINT) AS row_count,
                  coalesce(s.price_null = 0 AND (s.qty_n = 0 OR (s.qty_n - s.qty_bad) * 1.0 / s.qty_n >= 0.99), true)
                      AS success
           FROM runs r LEFT JOIN s USING (run_path))
SELECT run_path, row_count, success, success AS loaded FROM v"""

SAMPLE_SIZE = 10_000


def people_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fit four checks to the first 10,000 people by id, then validate the whole table with them.

    The sample is found without moving whole rows to one task: a top-k over the
    id column alone gives the 10,000th id, and the sample's metrics are
    aggregated over the rows with an id up to it (a filter that reaches the
    scan).  Rows repeating an id are identical, so the extra copies of the last
    id change no minimum, maximum or value set; the sample's size is
    ``min(10,000, rows up to the cut)``.
    """
    people = table(spark, root, "people")
    cut = (people.select("id").where(F.col("id").isNotNull()).orderBy("id").limit(SAMPLE_SIZE)
           .agg(F.max("id").alias("cut")).first()["cut"])
    sample = people.where(F.col("id") <= F.lit(cut)) if cut is not None else people.where(F.lit(False))
    fit = sample.agg(
        F.count(F.lit(1)).alias("n"), F.min("birthDate").alias("lo"), F.max("birthDate").alias("hi"),
        F.sort_array(F.collect_set("gender")).alias("genders"),
        F.min(F.char_length("lastName")).alias("len_lo"), F.max(F.char_length("lastName")).alias("len_hi")).first()
    size = min(SAMPLE_SIZE, fit["n"])
    # A column without values in the sample admits none in the table: its range is the empty set.
    suite = [
        C.row_count(size, size),
        C.between("birthDate", fit["lo"], fit["hi"]) if fit["lo"] is not None else C.in_set("birthDate", []),
        C.in_set("gender", fit["genders"]),
        C.length("lastName", fit["len_lo"], fit["len_hi"]) if fit["len_lo"] is not None else C.in_set("lastName", []),
    ]
    results = validate(people, suite)
    kinds = F.array(*[F.lit(kind) for kind in ("row_count", "between", "in_set", "length")])
    return results.select("check_no", kinds[F.col("check_no") - 1].alias("check_type"), "column_name", "success",
                          F.coalesce("unexpected_count", F.lit(0)).cast("bigint").alias("unexpected_count"))


PEOPLE_DRIFT_SQL = """
WITH s AS (SELECT * FROM people ORDER BY id LIMIT 10000),
     f AS (SELECT count(*) AS n, min(birthDate) AS lo, max(birthDate) AS hi,
                  min(length(lastName)) AS len_lo, max(length(lastName)) AS len_hi FROM s),
     g AS (SELECT DISTINCT gender FROM s WHERE gender IS NOT NULL)
SELECT 1 AS check_no, 'row_count' AS check_type, CAST(NULL AS VARCHAR) AS column_name,
       (SELECT count(*) FROM people) = (SELECT n FROM f) AS success, CAST(0 AS BIGINT) AS unexpected_count
UNION ALL
SELECT 2, 'between', 'birthDate', count_if(birthDate IS NOT NULL AND NOT (birthDate BETWEEN f.lo AND f.hi)) = 0,
       count_if(birthDate IS NOT NULL AND NOT (birthDate BETWEEN f.lo AND f.hi)) FROM people, f
UNION ALL
SELECT 3, 'in_set', 'gender', count_if(gender IS NOT NULL AND gender NOT IN (SELECT gender FROM g)) = 0,
       count_if(gender IS NOT NULL AND gender NOT IN (SELECT gender FROM g)) FROM people
UNION ALL
SELECT 4, 'length', 'lastName',
       count_if(lastName IS NOT NULL AND NOT (length(lastName) BETWEEN f.len_lo AND f.len_hi)) = 0,
       count_if(lastName IS NOT NULL AND NOT (length(lastName) BETWEEN f.len_lo AND f.len_hi)) FROM people, f"""


# -- checkpoints ----------------------------------------------------------------

CHECKPOINT_PAIRS = [("product_master", "products_manual"), ("order_documents", "orders_custom"),
                    ("people", "people_manual")]


def _pairs(spark: SparkSession, root: str) -> list[Pair]:
    return [Pair(asset, normalize_column_names(table(spark, root, asset)), suite) for asset, suite in CHECKPOINT_PAIRS]


def checkpoint_run(spark: SparkSession, root: str, run_id: str = "nightly-001",
                   run_time: dt.datetime = dt.datetime(2024, 1, 31, 2, 0, 0)) -> DataFrame:
    """Run the retail checkpoint once; tagged results go to the history; one verdict per pair."""
    folder = new_run_folder(spark, "checkpoint")
    verdict = run_checkpoint(spark, _pairs(spark, root), table(spark, root, "check_suites"),
                             f"{folder}/history", f"{folder}/metrics", run_id, run_time)
    return verdict.select("run_id", "asset", "suite_name", F.col("suite_version").cast("int"),
                          F.col("checks").cast("bigint"), F.col("failed").cast("bigint"), "success")


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run the retail checkpoint twice (r1, r2) and summarise the history per asset, suite and run."""
    folder = new_run_folder(spark, "checkpoint")
    suites = table(spark, root, "check_suites")
    for run_id, hour in (("r1", 1), ("r2", 2)):
        run_checkpoint(spark, _pairs(spark, root), suites, f"{folder}/history", f"{folder}/metrics",
                       run_id, dt.datetime(2024, 1, 31, hour, 0, 0))
    return quality_report(read_history(spark, f"{folder}/history"))


def header_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Normalised column names of the product CSV and the ERP order table."""
    return column_name_mapping(spark, {n: table(spark, root, n) for n in ("product_master", "order_documents")})


def delivery_checks_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze sales delivery validated in one grouped pass, one row per run and check."""
    results = validate_by_group(table(spark, root, "fact_sale"), DELIVERY_CHECKS, ["run_path"])
    return results.select("run_path", "check_no", "check_type", "column_name", "success", "element_count",
                          "missing_count", "unexpected_count", "unexpected_percent")


DELIVERY_CHECKS_BY_RUN_SQL = """
WITH s AS (SELECT run_path, CAST(count(*) AS BIGINT) AS n, CAST(count_if(UnitPrice IS NULL) AS BIGINT) AS price_null,
                  CAST(count_if(Quantity IS NULL) AS BIGINT) AS qty_null,
                  CAST(count_if(Quantity IS NOT NULL AND NOT (Quantity BETWEEN 1 AND 1000)) AS BIGINT) AS qty_bad
           FROM fact_sale GROUP BY 1)
SELECT run_path, 1 AS check_no, 'not_null' AS check_type, 'UnitPrice' AS column_name, price_null = 0 AS success,
       n AS element_count, CAST(0 AS BIGINT) AS missing_count, price_null AS unexpected_count,
       CASE WHEN n > 0 THEN 100.0 * price_null / n END AS unexpected_percent FROM s
UNION ALL
SELECT run_path, 2, 'between', 'Quantity', n - qty_null = 0 OR (n - qty_null - qty_bad) * 1.0 / (n - qty_null) >= 0.99,
       n, qty_null, qty_bad, CASE WHEN n - qty_null > 0 THEN 100.0 * qty_bad / (n - qty_null) END FROM s"""
