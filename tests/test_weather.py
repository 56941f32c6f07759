"""Weather flattening against a plain-Python reading of the same payloads."""

import json
import os

from lakecheck.functions.columns import format_utc_offset
from lakecheck.operators.weather import classify_payloads, split_current, split_forecast


def _rows(spark, root):
    return spark.read.parquet(f"{root}/weather_payloads.parquet").collect()


def _parse(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v


def _status(text):
    if text is None:
        return "null"
    v = _parse(text)
    if v is None and text.strip() != "null":
        return "invalid"
    if isinstance(v, dict) and str(v.get("cod")) != "200":
        return "error"
    return "ok"


def test_utc_offset_text(spark):
    df = spark.createDataFrame([(s,) for s in [3600, 0, -18000, 19800, 20700, -12600]], "s long")
    got = [r[0] for r in df.select(format_utc_offset(df.s)).collect()]
    assert got == ["+1.0", "0.0", "-5.0", "+5.5", "+5.75", "-3.5"]


def test_missing_fields_and_arrays_give_null(spark):
    # Made-up payloads for the test: zero, one and two weather entries, a missing field, an empty forecast.
    rows = [
        ("r1", "current", 1, None, '{"cod": 200, "id": 1, "weather": [], "main": {"temp": 280.0}}'),
        ("r1", "current", 2, None, '{"cod": 200, "id": 2, "weather": [{"main": "Rain", "description": "d"}, '
                                  '{"main": "Mist"}], "timezone": 19800}'),
        ("r1", "forecast", 3, None, '{"cod": "200", "city": {"id": 3, "timezone": -12600}, "list": []}'),
        ("r1", "forecast", 4, None, '{"cod": "200", "city": {"id": 4}, "list": [{"dt_txt": "x", "main": {}}]}'),
        ("r1", "current", 5, None, '{"cod": "404", "message": "city not found"}'),
        ("r1", "current", 6, None, '{"cod": 200, "id": 6, "main": {"te'),
    ]
    df = spark.createDataFrame(rows, "run_path string, feed string, city_id long, fetched_at timestamp_ntz, "
                                     "payload string")
    current, quarantine = split_current(df, __import__("datetime").datetime(2024, 1, 1))
    got = {r.city_id: r for r in current.collect()}
    assert got[1].main is None and got[1].temperature == 280.0 and got[1].wind_degree is None
    assert got[2].main == "Rain" and got[2].timezone == "+5.5"
    assert sorted(r.status for r in quarantine.collect()) == ["error", "invalid"]
    forecast, _ = split_forecast(df)
    steps = forecast.collect()
    assert [(s.city_id, s.prediction_num, s.temp_prediction) for s in steps] == [(4, 0, None)]


def test_landed_bodies_come_back_unchanged(spark):
    from lakecheck.session import new_run_folder
    from lakecheck.sinks.writers import land_text, read_landed_text

    # Made-up bodies for the test: byte-order mark, record separators, line breaks, blanks and an empty text.
    bodies = ['﻿{"id": 1}', 'a\x1eb', "x\r\ny\n", "  z ", "", "Zürich 雨"]
    rows = [("001", "current", i if i else None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "run string, feed string, city long, body string")
    path = new_run_folder(spark, "landing") + "/weather"
    for times in (1, 2):
        land_text(df, path, "body", "city", ["run", "feed"])
        landed = read_landed_text(spark, path, "body", "city", ["run", "feed"]).collect()
        got = [(r.run, r.feed, int(r.city) if r.city else None, r.body) for r in landed]
        assert sorted(got, key=str) == sorted(rows * times, key=str)


def test_many_landed_folders_take_one_file_each_and_few_listing_tasks(spark):
    from lakecheck.session import new_run_folder
    from lakecheck.sinks.writers import LISTING_TASKS, land_text, read_landed_text

    df = spark.range(250).selectExpr("id city", "'current' feed", "format_string('%03d', id) run", "concat('body ', id) body")
    path = new_run_folder(spark, "landing") + "/weather"
    before = spark.conf.get(LISTING_TASKS)
    land_text(df, path, "body", "city", ["feed", "run"])
    files = [name for _, _, names in os.walk(path + "/feed=current") for name in names]
    assert len(files) == 250
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", path)
    try:
        landed = read_landed_text(spark, path, "body", "city", ["feed", "run"])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(path) for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) == 200
    assert spark.conf.get(LISTING_TASKS) == before
    assert {(r.feed, r.run, r.city, r.body) for r in landed.collect()} == {
        ("current", f"{i:03d}", str(i), f"body {i}") for i in range(250)}


def test_only_one_complete_json_value_is_valid(spark):
    # Made-up bodies for the test: run-together values, trailing text, repeated fields.
    wanted = {'{"cod": 200, "id": 1}{"cod": 200}': "invalid", "200 abc": "invalid", "1,2": "invalid", "": "invalid",
              '{"cod": 200, "id": 1}]': "invalid", '{"cod": 200, "id": 1, "id": 2}': "ok", " [1] ": "ok",
              '{"cod": "404"}': "error", "null": "ok"}
    df = spark.createDataFrame([("current", b) for b in wanted], "feed string, payload string")
    rows = {r.payload: r for r in classify_payloads(df).collect()}
    assert {b: r.status for b, r in rows.items()} == wanted
    assert rows['{"cod": 200, "id": 1, "id": 2}'].body_city_id == 2
