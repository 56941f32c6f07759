"""Checks on inputs at the edge of their rules."""

import datetime as dt

import pytest

from lakecheck.functions.infer import infer_types
from lakecheck.operators import checks as C
from lakecheck.operators.diagnostics import unexpected_rows
from lakecheck.operators.validate import validate


@pytest.mark.parametrize(
    "bounds, unexpected",
    [({"min": 0.5}, 1), ({"max": 9.5, "strict_max": True}, 0), ({"max": 3_000_000_000}, 0), ({"max": 8.5}, 1)],
)
def test_bounds_keep_their_value_on_integer_columns(spark, bounds, unexpected):
    frame = spark.createDataFrame([(0,), (5,), (9,)], "v int")
    assert validate(frame, [C.between("v", **bounds)]).first()["unexpected_count"] == unexpected


def test_unique_key_named_like_a_count(spark):
    frame = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "n int, missing int")
    assert [r["unexpected_count"] for r in validate(frame, [C.unique("n"), C.unique("missing")]).orderBy("check_no").collect()] == [2, 0]


def test_repeated_compound_key_with_a_null_is_listed(spark):
    frame = spark.createDataFrame([(1, None), (1, None), (2, None)], "a int, b int")
    check = C.unique(["a", "b"])
    assert validate(frame, [check]).first()["unexpected_count"] == unexpected_rows(frame, check).count() == 2


def test_codes_are_inferred_as_text(spark):
    frame = spark.createDataFrame([("12D", "00123", "-7", "1.50"), ("7F", "00456", "0", ".5")], "a string, b string, c string, d string")
    found = [r[2] for r in infer_types(frame).orderBy("position").collect()]
    assert found == ["string", "string", "int", "double"]


def test_a_check_failing_on_the_data_leaves_the_others(spark):
    from lakecheck.operators.validate import validate_catching_errors

    # Made-up text for the test that one check's cast cannot read.
    df = spark.createDataFrame([("1",), ("x",)], "v string")
    suite = [C.not_null("v"), C.expression(["v"], "CAST(v AS INT) > 0"), C.in_set("v", ["1"])]
    rows = validate_catching_errors(df, suite).orderBy("check_no").collect()
    assert [(r.success, r.unexpected_count, r.error is None) for r in rows] == \
        [(True, 0, True), (False, None, False), (False, 1, True)]


def test_empty_text_and_its_label_are_counted_apart(spark):
    from lakecheck.operators.diagnostics import unexpected_value_counts

    df = spark.createDataFrame([("",), ("EMPTY",), ("EMPTY",)], "v string")
    assert [(r["value"], r["count"]) for r in unexpected_value_counts(df, C.in_set("v", ["a"])).orderBy("rank").collect()] == \
        [("EMPTY", 2), ("EMPTY", 1)]


def test_loads_do_not_shuffle_the_fact(spark):
    from lakecheck.operators.layers import delivery
    from lakecheck.session import new_run_folder
    from lakecheck.sinks.writers import store_small

    folder = new_run_folder(spark, "plan")
    spark.range(1000).selectExpr("'r1' AS run_path", "id").write.parquet(f"{folder}/fact")
    fact = spark.read.parquet(f"{folder}/fact")
    runs = store_small(fact.select("run_path").distinct(), f"{folder}/runs")
    plan = delivery(fact, runs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_broken_definitions_leave_the_other_checks_alone(spark):
    from lakecheck.operators.validate import validate_catching_errors

    frame = spark.createDataFrame([(1, "a"), (2, None)], "n int, t string")
    stored = [("regex", "t", '{"pattern": "("}'), ("not_null", "n", '{"mostly": "most"}'), ("between", "n", '{"min": "abc"}'),
              ("in_set", "n", '{"values": 5}'), ("expression", "n", '{"expression": "1 / (n - n) > 0"}'), ("not_null", "n", "{}")]
    suite = [C.from_stored(i, *row) for i, row in enumerate(stored, start=1)]
    results = {r.check_no: (r.success, r.error is None) for r in validate_catching_errors(frame, suite).collect()}
    assert results == {**{i: (False, False) for i in range(1, 6)}, 6: (True, True)}
