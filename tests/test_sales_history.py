"""Releases compared, months filling up and waits for an invoice, against SQL and on small odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.lateness import completeness_by_month
from lakecheck.operators.next_event import next_events
from lakecheck.operators.releases_compared import compare_releases
from lakecheck.plans import sales_history_jobs as S
from oracle import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    (S.compared_sales_releases, S.COMPARED_SALES_RELEASES_SQL),
    (S.invoice_completeness, S.INVOICE_COMPLETENESS_SQL),
    (S.order_invoice_wait, S.ORDER_INVOICE_WAIT_SQL),
])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)


RELEASE_ROWS = [
    ("old", 1, "a", 1.0), ("new", 1, "a", 1.0), ("new", 1, "a", 1.0),  # a repeat is no difference
    ("old", 2, "a", 1.0), ("new", 2, "A", 1.0),                        # text compares exactly
    ("old", 3, None, 0.0), ("new", 3, None, -0.0),                     # NULL equals NULL, zero has no sign
    ("old", 4, None, 1.0), ("new", 4, "", 2.0),
    ("old", 5, "a", 1.0), ("new", 6, "a", 1.0), ("neither", 7, "a", 1.0),
    ("old", 8, "a", 1.0), ("old", 8, "b", 2.0), ("new", 8, "a", 2.0), ("new", 8, "b", 1.0),  # same sets per column
]


def _compared(spark, old, new):
    rows = literal_rows(spark, RELEASE_ROWS, "release string, id int, `a name` string, price double")
    found = compare_releases(rows, "id", F.col("release") == old, F.col("release") == new, ignore=["release"])
    return {r.id: (r.change, r.changed_columns) for r in found.collect()}


def test_releases_differ_by_sets_of_values(spark):
    assert _compared(spark, "old", "new") == {
        2: ("changed", ["a name"]), 4: ("changed", ["a name", "price"]), 5: ("removed", []), 6: ("added", [])}


def test_swapped_releases_swap_added_and_removed(spark):
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert _compared(spark, "new", "old") == {k: (swapped[c], names) for k, (c, names) in _compared(spark, "old", "new").items()}
    assert _compared(spark, "old", "old") == {}


def test_lines_arrive_with_their_first_run(spark):
    day = dt.date(2024, 2, 1)
    rows = [(1, day, "2024/02/02/00"), (1, day, "2024/03/02/00"), (2, day, "2024/02/09/00"), (3, day, "2024/02/31/00"), (4, day, None)]
    found = completeness_by_month(literal_rows(spark, rows, "id int, day date, run_path string"), "id", "day", [1, 7, 30])
    assert sorted((r.age_days, r.lines, r.arrived, r.share) for r in found.collect()) == [(1, 4, 1, 0.25), (7, 4, 1, 0.25), (30, 4, 2, 0.5)]


def test_next_event_on_or_after_the_day(spark):
    day = [dt.date(2024, 1, n) for n in range(1, 6)]
    asked = literal_rows(spark, [(1, day[0]), (1, day[1]), (1, day[1]), (1, day[4]), (2, day[0]), (None, day[0])], "who int, day date")
    events = literal_rows(spark, [(1, day[1], 9), (1, day[1], 8), (1, day[3], 1), (None, day[0], 5)], "who int, day date, event_id int")
    found = {(r.who, r.day): r.next and tuple(r.next) for r in next_events(asked, events, "who").collect()}
    assert found == {(1, day[0]): (day[1], 8), (1, day[1]): (day[1], 8), (1, day[4]): None, (2, day[0]): None}


def test_empty_tables(spark):
    rows = literal_rows(spark, [], "id int, day date, run_path string")
    assert compare_releases(rows, "id", F.lit(True), F.lit(False)).count() == 0
    assert completeness_by_month(rows, "id", "day", [1]).count() == 0
    assert next_events(rows, rows.withColumn("event_id", F.lit(1)), "id").count() == 0
