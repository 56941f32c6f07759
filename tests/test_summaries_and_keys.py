"""Mergeable summaries, learned text formats and key search, against brute force on small rows."""

import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakecheck.operators import key_search
from lakecheck.operators.key_search import smallest_keys
from lakecheck.operators.keys import distinct_values
from lakecheck.operators.summaries import running_profile, store_summaries
from lakecheck.operators.text_formats import learn_formats
from lakecheck.plans import profile_jobs as P
from lakecheck.plans.tables import table
from lakecheck.session import new_run_folder
from lakecheck.sinks.writers import setting

NAN = float("nan")


def check_profile(profile, rows):
    """``rows``: (period, value) in any order; quantiles must lie within the allowed ranks."""
    periods = np.array([p for p, _ in rows])
    numbers = np.array([NAN if v is None else v for _, v in rows], dtype=float)
    known = np.array([v is not None for _, v in rows])
    for r in profile:
        values = np.sort(numbers[known & (periods <= r.period)])
        n, distinct = len(values), len(np.unique(values))
        assert r.non_null == n and abs(r.approx_distinct - distinct) <= max(1, 0.05 * distinct)
        for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            if not n:
                assert got is None
                continue
            first, last = np.searchsorted(values, got, "left") + 1, np.searchsorted(values, got, "right")
            assert first <= last and first <= p * n + 1 + 0.02 * n and last >= p * n - 1 - 0.02 * n


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_monthly_profiles_stay_within_their_errors(spark, request, which):
    root = request.getfixturevalue(which)
    profile = P.sales_profile_by_month(spark, root).withColumnRenamed("month", "period").collect()
    sales = table(spark, root, "fact_sale").select(F.substring("run_path", 1, 7), *P.SUMMARISED).collect()
    for i, column in enumerate(P.SUMMARISED, 1):
        check_profile([r for r in profile if r.column_name == column], [(r[0], None if r[i] is None else float(r[i])) for r in sales])


def test_summaries_of_odd_values_and_of_a_later_period(spark):
    path = new_run_folder(spark, "summaries-test")
    first = [("a", None), ("b", 1.0), ("b", NAN), ("b", NAN), ("b", float("inf"))]
    store_summaries(spark.createDataFrame(first, "p string, v double"), F.col("p"), ["v"], path)
    before = spark.read.parquet(path).orderBy("period").collect()
    later = [("c", 2.0), ("c", 3.0), ("c", -5.0)]
    store_summaries(spark.createDataFrame(later, "p string, v double"), F.col("p"), ["v"], path)
    assert spark.read.parquet(path).where("period < 'c'").orderBy("period").collect() == before
    profile = running_profile(spark, path).collect()
    assert [r.period for r in sorted(profile)] == ["a", "b", "c"]
    check_profile(profile, first + later)


def test_pattern_accepts_the_usual_formats_only(spark):
    # Made-up texts: punctuation that means something in patterns, letters beyond ASCII, line breaks.
    texts = ["ab-12", "Éß-99", "(a)[1]*", "a.b", "a\\b", "x+y?", "", " a", "a\n", "{9}|^$", None]
    df = spark.createDataFrame([(t, None) for t in texts], "t string, empty string")
    rows = learn_formats(df, usual_share=0.1).collect()
    assert {r.column_name for r in rows} == {"t"} and sum(r.value_count for r in rows) == 10
    assert {r.format: r.value_count for r in rows}["A-99"] == 2

    odd = spark.createDataFrame([("ab",)] * 150 + [("a.b",)] * 5 + [("a-b",)], "t string")
    pattern = {r.pattern for r in learn_formats(odd).collect()}
    assert len(pattern) == 1
    for df_, p in ((df.where("t is not null"), rows[0].pattern), (odd, pattern.pop())):
        whole = F.col("t").rlike(rf"\A(?:{p})\z")
        assert [r.t for r in df_.where(~whole).collect()] == ([] if df_ is not odd else ["a-b"])


def test_formats_follow_their_definition(spark, odd):
    expected = {}
    for name in ("people", "order_documents", "product_master"):
        df = table(spark, odd, name)
        columns = [c for c, kind in df.dtypes if kind == "string"]
        for row in df.select(columns).collect():
            for column, text in zip(columns, row):
                if text is not None:
                    key = (name, column, re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "A", text)))
                    expected[key] = expected.get(key, 0) + 1
    assert {(r.table_name, r.column_name, r.format): r.value_count for r in P.text_formats(spark, odd).collect()} == expected


def brute_force_keys(rows, columns, allowed):
    distinct = pd.DataFrame([tuple(map(str, r)) for r in rows], columns=range(len(columns))).drop_duplicates()
    if distinct.duplicated(list(allowed)).any():
        return set()
    for size in range(1, len(allowed) + 1):
        keys = [c for c in combinations(allowed, size) if not distinct.duplicated(list(c)).any()]
        if keys and len(distinct):
            return {tuple(columns[i] for i in c) for c in keys}
    return set()


@pytest.mark.parametrize("values", [2, 3, 5])
def test_smallest_keys_match_brute_force(spark, values):
    columns = ["a", "b.c", "d", "e", "f", "with_null", "number"]
    rows = [(i * 7 % values, i // values % values, i * i % values, i // 3 % values, i % 2, None if i == 1 else i, float(i)) for i in range(18)]
    df = spark.createDataFrame(rows + rows[:3], ", ".join(f"`{c}` {'double' if c == 'number' else 'int'}" for c in columns))
    assert {tuple(r.key_columns) for r in smallest_keys(df).collect()} == brute_force_keys(rows, columns, range(5))


def test_one_file_rules_out_what_is_no_key_and_all_rows_decide_the_rest(spark, monkeypatch):
    searched = []
    failures = key_search._failures

    def counted(rows, columns, combination):
        searched.append(rows.count())
        return failures(rows, columns, combination)

    monkeypatch.setattr(key_search, "_failures", counted)
    df = spark.range(4000).select((F.col("id") % 40).alias("a"), (F.col("id") / 40).cast("int").alias("b"), (F.col("id") % 7).alias("c"), F.lit(0.5).alias("x"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):  # several stored files
        assert {tuple(r.key_columns) for r in smallest_keys(df).collect()} == {("a", "b")}
        assert searched and max(searched) < 4000
        # Two rows, most likely in different files, agree in all columns that could be part of a key.
        repeated = df.union(df.limit(1).withColumn("x", F.lit(1.5)))
        assert smallest_keys(repeated).collect() == []


def test_long_combinations_are_not_searched_without_any_key(spark, monkeypatch):
    sizes = set()
    failures = key_search._failures
    monkeypatch.setattr(key_search, "_failures", lambda rows, columns, c: sizes.add(len(c)) or failures(rows, columns, c))
    digits = [(F.floor(F.col("id") / 3**i) % 3).alias(f"d{i}") for i in range(8)]
    df = spark.range(3**8).select(*digits, F.lit(0.5).alias("x"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):  # several stored files
        assert smallest_keys(df.union(df.limit(1).withColumn("x", F.lit(1.5)))).collect() == []
    assert sizes <= {1, 2, 8}


def test_tables_without_keys_give_no_rows(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0)], "a int, x double")
    assert smallest_keys(df).collect() == [] and smallest_keys(df.where("a > 1")).collect() == []
    assert smallest_keys(df.select("x")).collect() == []


@pytest.mark.parametrize("name", P.KEYED_TABLES)
def test_proposed_keys_of_odd_tables(spark, odd, name):
    df = table(spark, odd, name)
    rows = df.collect()
    allowed = [i for i, (_, kind) in enumerate(df.dtypes) if kind != "double" and all(r[i] is not None for r in rows)]
    assert {tuple(r.key_columns) for r in smallest_keys(df).collect()} == brute_force_keys(rows, df.columns, allowed)


def test_distinct_values_of_every_type(spark):
    rows = [(0.0, b"\xff", [1, None], "a"), (-0.0, b"\xfe", [1], "a"), (None, None, None, None), (float("nan"), b"\xff", [1], "")]
    df = spark.createDataFrame(rows, "number double, bytes binary, list array<int>, `a text` string")
    found = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in distinct_values(df, df.columns).collect()}
    assert found == {"number": (4, 1, 2), "bytes": (4, 1, 2), "list": (4, 1, 2), "a text": (4, 1, 2)}
    assert {r.distinct_count for r in distinct_values(df.limit(0), df.columns).collect()} == {0}
