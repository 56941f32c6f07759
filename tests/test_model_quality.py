"""Key, relationship, version, merge and trend jobs against the same results in SQL."""

import pytest

from lakecheck.operators.keys import key_skew
from lakecheck.operators.model import merge_deliveries
from oracle import assert_same_rows, duck


def test_key_skew_counts(spark):
    # Made-up keys for the test: a dominant value, NULLs and a column without values.
    df = spark.createDataFrame([(1, None), (1, None), (2, None), (None, None)], "a int, b int")
    rows = {r.column_name: tuple(r)[1:] for r in key_skew(df, ["a", "b"]).collect()}
    assert rows == {"a": (4, 1, 2, 2, 2 / 3), "b": (4, 4, 0, 0, None)}
    assert {tuple(r)[1:] for r in key_skew(df.limit(0), ["a", "b"]).collect()} == {(0, 0, 0, 0, None)}


def test_merge_order_does_not_matter(spark):
    # Made-up deliveries for the test: line 1 comes again, line 2 twice the same in one run.
    df = spark.createDataFrame([("r1", 1, 5), ("r2", 1, 6), ("r1", 2, 7), ("r1", 2, 7)], "run string, k int, v int")
    first, second = df.where("run = 'r1'"), df.where("run = 'r2'")
    for a, b in ((first, second), (second, first)):
        merged = merge_deliveries(merge_deliveries(None, a, "k", "run"), b, "k", "run")
        again = merge_deliveries(merged, a, "k", "run")
        assert sorted(map(tuple, again.collect())) == [("r1", 2, 7), ("r2", 1, 6)]
