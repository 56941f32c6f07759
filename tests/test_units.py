"""Edge-case semantics of checks, names, quantiles and writers on small built tables."""

import datetime as dt

import numpy as np
import pytest

from lakecheck.functions.names import ColumnNameCollision, normalize_name, normalized_names
from lakecheck.operators import checks as C
from lakecheck.operators import layers as L
from lakecheck.operators.diagnostics import unexpected_rows, unexpected_value_counts
from lakecheck.operators.quantiles import exact_quantiles
from lakecheck.operators.validate import validate, validate_by_group
from lakecheck.session import new_run_folder
from lakecheck.sinks.writers import SchemaConflict, SnapshotExists, read_merged, write_append, \
    write_merge_schema, write_snapshot

E = "category = 'standard' AND status = 'Invoiced'"


@pytest.fixture(scope="module")
def edge(spark):
    # Made-up order lines for the test: NULLs, an empty string, a repeated id and non-numeric text.
    return spark.createDataFrame(
        [(1, "standard", "Invoiced", "10"), (2, "standard", "Open", "0"), (3, "return", "Invoiced", "-1"),
         (3, "standard", None, "1.5"), (5, None, None, None), (6, "", "Open", "x")],
        "id int, category string, status string, qty string")


def _counts(df, check):
    r = validate(df, [check]).first()
    return r.element_count - r.missing_count, r.unexpected_count


def test_edge_case_counts(edge):
    assert _counts(edge, C.not_null("qty")) == (6, 1)
    assert _counts(edge, C.between("qty", min=0)) == (5, 2)
    assert _counts(edge, C.unique("id")) == (6, 2)
    assert _counts(edge, C.in_set("category", ["standard", "return"])) == (5, 1)
    assert _counts(edge, C.regex("qty", r"-?\d+")) == (5, 1)
    assert _counts(edge, C.length("category", 1, 8)) == (5, 1)
    assert _counts(edge, C.expression(["category", "status"], E)) == (5, 4)
    assert _counts(edge, C.expression(["category", "status"], E, "any")) == (4, 3)
    assert _counts(edge, C.expression(["category", "status"], E, "never")) == (6, 5)
    assert _counts(edge, C.expression(["category", "status"], E).where("category = 'standard'")) == (3, 2)


def test_distinct_checks(edge):
    rows = {r.check_type: r for r in validate(edge, [C.distinct_count("status", 2, 2),
                                                     C.distinct_ratio("status", 0.5, 0.5)]).collect()}
    assert rows["distinct_count"].observed_value == 2 and rows["distinct_count"].success
    assert rows["distinct_ratio"].observed_value == 0.5 and rows["distinct_ratio"].success


def test_fused_equals_single(edge):
    suite = [C.not_null("qty"), C.between("qty", min=0), C.unique("id"), C.length("category", 1, 8),
             C.expression(["category", "status"], E), C.distinct_count("status", 1, 3), C.row_count(min=1)]
    fused = [tuple(r) for r in validate(edge, suite).collect()]
    single = [tuple(validate(edge, [c.numbered(i)]).first()) for i, c in enumerate(suite, start=1)]
    assert fused == single


def test_repartitioning_changes_nothing(edge):
    suite = [C.unique("id"), C.between("qty", min=0), C.distinct_count("category", 0, 9)]
    assert validate(edge, suite).collect() == validate(edge.repartition(5), suite).collect()


def test_offending_rows_equal_unexpected_count(edge):
    for check in [C.unique("id"), C.between("qty", min=0), C.expression(["category", "status"], E, "any")]:
        assert unexpected_rows(edge, check).count() == validate(edge, [check]).first().unexpected_count


def test_value_counts_label_empty_and_mark_samples(edge):
    rows = unexpected_value_counts(edge, C.in_set("category", ["standard"]), n=1).collect()
    assert [(r["rank"], r["count"], r["is_sample"]) for r in rows] == [(1, 1, True)]
    rows = unexpected_value_counts(edge, C.in_set("category", ["standard"]), n=5).collect()
    assert sorted(r.value for r in rows) == ["EMPTY", "return"] and not any(r.is_sample for r in rows)


def test_nothing_evaluated(spark):
    empty = spark.createDataFrame([(None,)], "v double")
    rows = {r.check_type: r for r in validate(empty, [C.between("v", 0, 1), C.min_between("v", 0, 1),
                                                      C.distinct_ratio("v", 0, 1),
                                                      C.distinct_count("v", 0, 0)]).collect()}
    assert rows["between"].success and rows["between"].unexpected_percent is None
    assert not rows["min"].success and not rows["distinct_ratio"].success
    assert rows["distinct_count"].success


def test_nan_is_unexpected_in_ranges(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "v double")
    assert validate(df, [C.between("v", min=0)]).first().unexpected_count == 1


def test_broken_checks_are_reported(edge):
    rows = validate(edge, [C.expression(["qty"], "(qty > 0"), C.Check("values_be_odd", column="id"),
                           C.not_null("nope"), C.expression(["qty"], "qty || 'x'")]).collect()
    assert all(not r.success and r.error for r in rows)


def test_bounds_are_validated():
    with pytest.raises(ValueError):
        C.between("x")
    with pytest.raises(ValueError):
        C.between("x", 5, 1)


def test_grouped_validation(spark):
    # Made-up deliveries for the test.
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 5)], "g string, v int")
    rows = {(r.g, r.check_no): r for r in validate_by_group(df, [C.not_null("v"), C.between("v", 0, 3)], ["g"]).collect()}
    assert not rows[("a", 1)].success and rows[("b", 1)].success
    assert rows[("a", 2)].success and not rows[("b", 2)].success


def test_name_normalisation():
    assert normalize_name("Brand Class") == "Brand_Class"
    assert normalize_name("Ship-To") == "Ship_To"
    assert normalize_name("# Orders") == "_Orders"
    assert normalize_name("R & D") == "R_D"
    assert normalize_name("A - B") == "A__B"
    assert normalize_name("Ship-To Party") == "Ship_To_Party"
    assert normalize_name("R&D Owner") == "RD_Owner"
    with pytest.raises(ColumnNameCollision):
        normalized_names(["A B", "A-B"])


def test_exact_quantiles_match_numpy(spark, monkeypatch):
    import lakecheck.operators.quantiles as Q

    def no_fallback(*args):
        raise AssertionError("a bracket missed its rank")

    monkeypatch.setattr(Q, "_central_percentiles", no_fallback)
    # Made-up values for the test: random, with a heavy repeated value and small integers.
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.full(2000, 1.5), rng.integers(0, 5, 500)])
    df = spark.createDataFrame([(float(v), float(v) * 2 if i % 3 else None) for i, v in enumerate(values)],
                               "a double, b double")
    got = exact_quantiles(df, ["a", "b"], (0.0, 0.1, 0.25, 0.5, 0.75, 1.0), accuracy=1000)
    for c, col in (("a", values), ("b", np.array([v * 2 for i, v in enumerate(values) if i % 3]))):
        want = np.quantile(col, [0.0, 0.1, 0.25, 0.5, 0.75, 1.0])
        assert np.allclose(got[c]["quantiles"], want)
        assert got[c]["n"] == len(col)


def test_append_refuses_conflicting_types(spark):
    path = new_run_folder(spark, "t") + "/t"
    write_append(spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(SchemaConflict):
        write_append(spark.createDataFrame([("x",)], "a string"), path)
    with pytest.raises(SchemaConflict):
        write_append(spark.createDataFrame([(1, 2)], "a int, b int"), path)
    write_merge_schema(spark.createDataFrame([(2, 3)], "a int, b int"), path)
    rows = sorted(read_merged(spark, path).collect(), key=lambda r: r.a)
    assert [(r.a, r.b) for r in rows] == [(1, None), (2, 3)]


def test_snapshot_never_overwrites(spark):
    path = new_run_folder(spark, "snap") + "/s"
    write_snapshot(spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(SnapshotExists):
        write_snapshot(spark.createDataFrame([(2,), (3,)], "a int"), path)
    assert spark.read.parquet(path).count() == 1


def test_loads_append_repeats_and_reject_unknown_type(spark):
    bronze = {"fact": spark.createDataFrame([("r1", 1), ("r1", 1), ("r2", 2)], "run_path string, k int"),
              "dim": spark.createDataFrame([(1, "x")], "k int, name string")}
    lake = L.Lakehouse(new_run_folder(spark, "lake"))
    L.load(spark, bronze, lake, ["r1", "r1", "r2"], L.INCREMENTAL)
    assert L.read_silver(spark, lake, "fact").count() == 5
    L.load(spark, bronze, lake, ["r2"], L.FULL)
    assert [tuple(r) for r in L.read_silver(spark, lake, "fact").collect()] == [("r2", 2)]
    with pytest.raises(ValueError):
        L.load(spark, bronze, lake, ["r1"], "incremental")


def test_snapshot_names():
    assert L.snapshot_name(dt.datetime(2024, 1, 31, 23, 59, 59), "nightly", "fact_sale") == \
        "20240131-235959_nightly_fact_sale"


def test_json_payloads_and_bi_envelope(spark):
    from lakecheck.sources.payloads import infer_json_schema, parse_json_payloads, unnest_result_rows

    # Made-up BI service reply for the test: two month rows of an order-count measure.
    body = ('{"results": [{"tables": [{"rows": ['
            '{"Date[Year]": 2021, "Date[MonthNameShort]": "Apr", "[# Orders]": 12},'
            '{"Date[Year]": 2021, "Date[MonthNameShort]": "Aug", "[# Orders]": 7}]}]}]}')
    df = spark.createDataFrame([(body,), ("{bad",)], "payload string")
    assert "STRUCT<" in infer_json_schema(df, "payload")
    rows = unnest_result_rows(parse_json_payloads(df, "payload")).collect()
    assert sorted((r["Date[MonthNameShort]"], r["[# Orders]"]) for r in rows) == [("Apr", 12), ("Aug", 7)]


def test_small_operators(spark):
    from lakecheck.functions.columns import explode_with_position, filter_in_set, flatten_paths, limit_rows

    df = spark.createDataFrame([(1, [10, 20], (1.5, "x")), (2, [], (2.5, "y")), (3, [30], (3.5, "z"))],
                               "k int, a array<int>, s struct<lat:double, name:string>")
    assert [tuple(r) for r in explode_with_position(df.select("k", "a"), "a").orderBy("k", "pos").collect()] == \
        [(1, 0, 10), (1, 1, 20), (3, 0, 30)]
    assert [r.k for r in filter_in_set(df, "k", [1, 3]).orderBy("k").collect()] == [1, 3]
    keys = spark.createDataFrame([(2,), (2,)], "v int")
    assert [r.k for r in filter_in_set(df, "k", keys).collect()] == [2]
    assert flatten_paths(df, {"lat": "s.lat", "name": "s.name"}).columns == ["lat", "name"]
    assert [r.k for r in limit_rows(df, 2, ["k"]).collect()] == [1, 2]


def test_parameters_and_column_selection():
    from lakecheck.operators.profile import select_columns

    check = C.Check("between", column="q", min={"$PARAMETER": "lo"}, max={"$PARAMETER": "hi"})
    filled = C.with_parameters(check, lo=1, hi=5)
    assert (filled.min, filled.max) == (1, 5)
    with pytest.raises(C.CheckDefinitionError):
        C.with_parameters(check, lo=1)
    cols = ["id", "fare_amount", "tip_amount", "store_and_fwd_flag"]
    assert select_columns(cols, include_suffixes=["_amount"]) == ["fare_amount", "tip_amount"]
    assert select_columns(cols, exclude=["id"], exclude_suffixes=["_flag"]) == ["fare_amount", "tip_amount"]


def test_replayed_micro_batch_adds_nothing(spark):
    from lakecheck.streaming.sales import gold_batch_writer

    lake = L.Lakehouse(new_run_folder(spark, "stream"))
    L.write_gold(spark.createDataFrame([("r0", dt.date(2020, 1, 1))], "run_path string, InvoiceDateKey date"),
                 lake, "Sales")
    write = gold_batch_writer(lake, "Sales", "test_stream", ("InvoiceDateKey",))
    batch = spark.createDataFrame([("r1", dt.date(2024, 1, 15)), ("r1", dt.date(2024, 1, 15))],
                                  "run_path string, InvoiceDateKey date")
    write(batch, 0)
    write(batch, 0)
    write(batch.limit(1), 1)
    rows = sorted(tuple(r) for r in L.read_gold(spark, lake, "Sales").collect())
    assert rows == [("r0", dt.date(2020, 1, 1)), ("r1", dt.date(2024, 1, 15)), ("r1", dt.date(2024, 1, 15)),
                    ("r1", dt.date(2024, 1, 15))]


def test_empty_suite_gives_no_rows(edge):
    assert validate(edge, []).count() == 0


def test_file_readers(spark):
    import os

    from lakecheck.sources.files import scan_csv, scan_csv_inferred, scan_json_documents, scan_lake_table

    folder = new_run_folder(spark, "files")
    os.makedirs(f"{folder}/csv dir", exist_ok=True)
    # Made-up product rows for the test, with a header holding spaces and a leading-space key.
    with open(f"{folder}/csv dir/products.csv", "w", encoding="utf-8") as fh:
        fh.write("Product Key,Unit Cost,Launch Date\n 10001,1.5,2021-01-02\n10002,2.25,2021-03-04\n")
    text = scan_csv(spark, f"{folder}/csv dir/products.csv")
    assert [f.dataType.simpleString() for f in text.schema.fields] == ["string"] * 3
    assert text.first()["Product Key"] == " 10001"
    typed = scan_csv_inferred(spark, f"{folder}/csv dir/products.csv")
    assert dict(typed.dtypes)["Unit Cost"] == "double"
    os.makedirs(f"{folder}/json", exist_ok=True)
    with open(f"{folder}/json/doc.json", "w", encoding="utf-8") as fh:
        fh.write('{\n  "id": 7,\n  "city": {"name": "Zürich", "coord": {"lat": 47.4}},\n  "list": [1, 2]\n}\n')
    doc = scan_json_documents(spark, f"{folder}/json").first()
    assert (doc["id"], doc["city"]["name"], doc["city"]["coord"]["lat"], list(doc["list"])) == (7, "Zürich", 47.4, [1, 2])
    typed.write.parquet(f"{folder}/lake/products")
    assert scan_lake_table(spark, f"{folder}/lake/products").count() == 2


def test_gated_load_passes_an_empty_delivery(spark, sf_small):
    from lakecheck.plans.validation_jobs import gated_incremental_load

    first = spark.read.parquet(f"{sf_small}/fact_sale.parquet").agg({"run_path": "min"}).first()[0]
    # A run name made up for the test, with no delivery behind it.
    absent = "2099/12/31/00_00_00"
    rows = {r.run_path: r for r in gated_incremental_load(spark, sf_small, [first, absent, first]).collect()}
    assert set(rows) == {first, absent}
    assert rows[absent].row_count == 0 and rows[absent].success and rows[absent].loaded
    assert rows[first].row_count > 0


def test_inferred_types_apply(spark):
    from lakecheck.functions.infer import apply_types, infer_types

    # Made-up all-text product rows for the test, with a stray space and one unparseable cost.
    df = spark.createDataFrame([(" 10001", "1.5", "2021-01-02", "Y"), ("10002", "2,5", "2021-03-04", "N"),
                                ("10003", "3.0", "2021-05-06", "")], "k string, cost string, day string, flag string")
    inferred = {r.column_name: r for r in infer_types(df, share=0.6).collect()}
    assert inferred["k"].inferred_type == "int" and inferred["day"].inferred_type == "date"
    assert inferred["cost"].inferred_type == "string" and inferred["cost"].best_type == "double"
    typed = apply_types(df, {c: r.best_type for c, r in inferred.items()})
    rows = typed.orderBy("k").collect()
    assert dict(typed.dtypes) == {"k": "int", "cost": "double", "day": "date", "flag": "string"}
    assert [r.k for r in rows] == [10001, 10002, 10003] and rows[1].cost is None
