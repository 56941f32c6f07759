"""Monthly weather and the fields of replies, against a plain-Python reading of the same bodies."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from lakecheck.functions.literal import literal_rows
from lakecheck.operators.weather_summary import monthly_summary

SCHEMA = "run_path string, feed string, city_id bigint, fetched_at timestamp_ntz, payload string"


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _expected_months(rows):
    months = defaultdict(list)
    for r in {tuple(r) for r in rows}:
        try:
            v = json.loads(r[4]) if r[1] == "current" and r[4] is not None else None
        except ValueError:
            continue
        main = v.get("main") if isinstance(v, dict) else None
        if isinstance(main, dict) and all(map(_number, (v.get("id"), v.get("dt"), v.get("timezone"), main.get("temp")))):
            day = dt.date(1970, 1, 1) + dt.timedelta(days=(v["dt"] + v["timezone"]) // 86400)
            months[v["id"], day.replace(day=1)].append(v)
    out = {}
    for key, seen in months.items():
        temps = [v["main"]["temp"] for v in seen]
        usual = Counter(v["weather"][0]["main"] for v in seen if v.get("weather"))
        out[key] = (len(seen), min(temps), max(temps), pytest.approx(sum(temps) / len(temps)),
                    min(usual, key=lambda m: (-usual[m], m), default=None), {v.get("name") for v in seen})
    return out


def _assert_months(found, rows):
    expected = _expected_months(rows)
    found = {(r.city_id, r.month): r for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, (*numbers, names) in expected.items():
        r = found[key]
        assert [r.observations, r.temp_min, r.temp_max, r.temp_mean, r.main_weather] == numbers
        assert r.city in names


def test_months_of_odd_bodies(spark):
    def body(at, temp, main="Rain", **other):
        weather = [{"main": main}] if main else []
        return json.dumps({"id": 1, "dt": at, "timezone": 3600, "main": {"temp": temp}, "weather": weather, "name": "A", **other})

    new_year = 1704067200
    bodies = [body(new_year - 3601, 280), body(new_year - 3600, 281.5), body(new_year, 282, "Clear"), body(new_year, 283, None),
              body(new_year, 283, None), body(new_year, "284"), body(new_year, 285, timezone=None), body(new_year, 286, id="1"),
              body(new_year, 287) + " {}", "[]", "5", "", None]
    rows = [("r", "current", 1, None, b) for b in bodies] + [("r", "forecast", 1, None, bodies[0])]
    found = monthly_summary(literal_rows(spark, rows, SCHEMA))
    _assert_months(found, rows)
    assert {(r.month, r.observations, r.main_weather) for r in found.collect()} == {
        (dt.date(2023, 12, 1), 1, "Rain"), (dt.date(2024, 1, 1), 3, "Clear")}
