"""Validation of stored BI replies; the replies are made up for the test."""

import json

from lakecheck.plans.model_jobs import validate_order_replies


def test_rows_of_all_replies_are_numbered_and_validated(spark, tmp_path):
    def row(year, month, orders):
        return {"Date[Year]": year, "Date[MonthNameShort]": month, "[# Orders]": orders}

    replies = [[row(2021, "Jan", 5), row(2021, "Apr", 2_500_001)], [], [row(2020, "Feb", 0), {"Date[Year]": 2020, "Date[MonthNameShort]": "Dec"}]]
    for i, rows in enumerate(replies):
        (tmp_path / f"{i}.json").write_text(json.dumps({"results": [{"tables": [{"rows": rows}]}]}, indent=1))
    found = validate_order_replies(spark, str(tmp_path)).orderBy("position").collect()
    assert [tuple(r) for r in found] == [
        (1, 2020, "Dec", None, False), (2, 2020, "Feb", 0, True), (3, 2021, "Apr", 2_500_001, False), (4, 2021, "Jan", 5, True)]
