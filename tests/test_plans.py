"""Plan shapes: one scan for a suite of counters, no Python evaluation in job plans."""

from lakecheck.operators import checks as C
from lakecheck.operators.validate import validate
from lakecheck.plans import check_jobs, model_jobs, validation_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counter_suite_scans_once(spark, sf_small):
    people = spark.read.parquet(f"{sf_small}/people.parquet")
    suite = [C.not_null("id"), C.between("salary", min=0), C.row_count(min=1), C.regex("ssn", r"\d"),
             C.length("lastName", 1, 40), C.in_set("gender", ["F", "M"]), C.min_between("birthDate", "1900-01-01"),
             C.expression(["firstName", "lastName"], "firstName <> lastName")]
    plan = _plan(validate(people, suite))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange SinglePartition") == 1


def test_counter_suite_reads_only_checked_columns(spark, sf_small):
    people = spark.read.parquet(f"{sf_small}/people.parquet")
    plan = _plan(validate(people, [C.not_null("id"), C.between("salary", min=0)]))
    assert "ReadSchema: struct<id:bigint,salary:int>" in plan


def test_no_python_evaluation_in_job_plans(spark, sf_small):
    for job in (check_jobs.dropoff_not_before_pickup, check_jobs.paid_passenger_trips,
                check_jobs.sale_column_types, check_jobs.taxi_column_set,
                model_jobs.sales_by_territory_month, validation_jobs.non_standard_order_lines,
                validation_jobs.gender_offender_counts, validation_jobs.checkpoint_run,
                validation_jobs.gated_incremental_load):
        plan = _plan(job(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "ExistingRDD" not in plan, "rows shipped through Python workers"


def test_year_filter_reaches_the_scan(spark, sf_small):
    from lakecheck.operators.model import orders_by_month

    plan = _plan(orders_by_month(spark.read.parquet(f"{sf_small}/order_documents.parquet"),
                                 spark.read.parquet(f"{sf_small}/dim_date.parquet"), 2021))
    assert "GreaterThanOrEqual(Order_Date,2021-01-01)" in plan and "LessThan(Order_Date,2022-01-01)" in plan
