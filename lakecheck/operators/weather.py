"""Weather API responses: classify, flatten current observations, explode forecasts.

Each response text is parsed once per row with ``try_parse_json`` into a
variant; fields are then read with ``try_variant_get``, so a missing field, an
empty ``weather`` array or a value of the wrong type gives NULL instead of an
error.  Everything runs on executors inside whole-stage code generation; no
document passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.columns import format_utc_offset
from lakecheck.functions.literal import ntz_literal

STATUS_OK = "ok"
# Session setting under which the JSON parser accepts objects that repeat a field.
REPEATED_FIELDS = "spark.sql.variant.allowDuplicateKeys"


def _get(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, kind)


def with_parsed(df: DataFrame, payload: str = "payload", into: str = "__v") -> DataFrame:
    """Add the payload parsed once into a variant column.

    The variant is NULL unless the text is exactly one JSON value; of a
    repeated field the last occurrence counts.  The parser ignores text after
    a complete value, so the payload is parsed as the first element of an array
    that ends with the payload's hash: only a single complete value leaves the
    hash in second place.

    The variant is produced by a one-row generator, so the optimizer cannot
    copy the parse into later filters and projections: each text is parsed
    exactly once however many fields are read from it.
    """
    df.sparkSession.conf.set(REPEATED_FIELDS, "true")
    seal = F.xxhash64(payload).cast("string")
    sealed = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(","), seal, F.lit("]")))
    single = F.transform(F.array(sealed), lambda v: F.struct(
        F.when(_get(v, "$[1]", "string") == seal, _get(v, "$[0]", "variant")).alias(into)))
    return df.select("*", F.inline(single))


def payload_status(payload: Column, parsed: Column) -> Column:
    """``null``, ``invalid`` (not one complete JSON value), ``error`` or ``ok``.

    An error body is a JSON object whose ``cod`` is neither the number 200 nor
    the string "200".
    """
    is_object = payload.rlike(r"^\s*\{")
    cod = _get(parsed, "$.cod", "string")
    return (
        F.when(payload.isNull(), "null")
        .when(parsed.isNull(), "invalid")
        .when(is_object & ~F.coalesce(cod == "200", F.lit(False)), "error")
        .otherwise(STATUS_OK)
    )


def classify_payloads(df: DataFrame, payload: str = "payload", feed: str = "feed") -> DataFrame:
    """Add ``status`` and ``body_city_id`` (the body's own station id for ok rows)."""
    parsed = F.col("__v")
    body_id = F.when(F.col(feed) == "forecast", _get(parsed, "$.city.id", "bigint")).otherwise(
        _get(parsed, "$.id", "bigint"))
    return (
        with_parsed(df, payload)
        .withColumn("status", payload_status(F.col(payload), F.col("__v")))
        .withColumn("body_city_id", F.when(F.col("status") == STATUS_OK, body_id.cast("bigint")))
        .drop("__v")
    )


# Silver columns of a current-weather body: column, JSON path and type.
CURRENT_FIELDS = [
    ("city_id", "$.id", "bigint"),
    ("city", "$.name", "string"),
    ("latitude", "$.coord.lat", "double"),
    ("longitude", "$.coord.lon", "double"),
    ("country", "$.sys.country", "string"),
    ("timezone", "$.timezone", "bigint"),
    ("sunrise", "$.sys.sunrise", "bigint"),
    ("sunset", "$.sys.sunset", "bigint"),
    ("temperature", "$.main.temp", "double"),
    ("temperature_feel", "$.main.feels_like", "double"),
    ("temperature_min", "$.main.temp_min", "double"),
    ("temperature_max", "$.main.temp_max", "double"),
    ("pressure", "$.main.pressure", "bigint"),
    ("humidity", "$.main.humidity", "bigint"),
    ("main", "$.weather[0].main", "string"),
    ("main_description", "$.weather[0].description", "string"),
    ("clouds", "$.clouds.all", "bigint"),
    ("wind_speed", "$.wind.speed", "double"),
    ("wind_degree", "$.wind.deg", "bigint"),
    ("visibility", "$.visibility", "bigint"),
    ("rain_1h", "$.rain['1h']", "double"),
]
CURRENT_COLUMNS = ["run_path", "load_time", *[name for name, _, _ in CURRENT_FIELDS]]


def _weather_fields(v: Column) -> dict[str, Column]:
    out = {name: _get(v, path, kind) for name, path, kind in CURRENT_FIELDS}
    out["timezone"] = format_utc_offset(out["timezone"])
    return out


def split_current(df: DataFrame, load_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Current-weather rows as (silver rows, quarantined rows).

    Valid rows are JSON objects with an ``id``; each becomes one typed row.
    NULL, invalid and error bodies are quarantined with their run and status.
    """
    parsed = with_parsed(df.where(F.col("feed") == "current"))
    status = payload_status(F.col("payload"), F.col("__v"))
    valid = (status == STATUS_OK) & _get(F.col("__v"), "$.id", "bigint").isNotNull()
    marked = parsed.withColumn("__ok", F.coalesce(valid, F.lit(False))).withColumn("status", status)
    fields = _weather_fields(F.col("__v"))
    silver = marked.where("__ok").select(
        "run_path", ntz_literal(load_time).alias("load_time"),
        *[c.alias(name) for name, c in fields.items()])
    quarantine = marked.where(~F.col("__ok")).select("run_path", "feed", "city_id", "fetched_at", "status", "payload")
    return silver, quarantine


def _forecast_city(v: Column) -> dict[str, Column]:
    return {
        "city_id": _get(v, "$.city.id", "bigint"),
        "city_name": _get(v, "$.city.name", "string"),
        "latitude": _get(v, "$.city.coord.lat", "double"),
        "longitude": _get(v, "$.city.coord.lon", "double"),
        "country_name": _get(v, "$.city.country", "string"),
        "population": _get(v, "$.city.population", "bigint"),
        "timezone": format_utc_offset(_get(v, "$.city.timezone", "bigint")),
        "sunrise": _get(v, "$.city.sunrise", "bigint"),
        "sunset": _get(v, "$.city.sunset", "bigint"),
    }


# The nine fields of a forecast step's ``main`` object, in order: JSON field,
# silver column and type.
FORECAST_MAIN_FIELDS = [
    ("temp", "temp_prediction", "double"),
    ("feels_like", "temp_feels_like_prediction", "double"),
    ("temp_min", "temp_min_prediction", "double"),
    ("temp_max", "temp_max_prediction", "double"),
    ("pressure", "pressure_prediction", "bigint"),
    ("sea_level", "sea_level_prediction", "bigint"),
    ("grnd_level", "grnd_level_prediction", "bigint"),
    ("humidity", "humidity_prediction", "bigint"),
    ("temp_kf", "temp_kf_prediction", "double"),
]


def _forecast_step(e: Column) -> dict[str, Column]:
    out = {column: _get(e, f"$.main.{field}", kind) for field, column, kind in FORECAST_MAIN_FIELDS}
    out["main_weather_prediction"] = _get(e, "$.weather[0].main", "string")
    out["main_weather_description_prediction"] = _get(e, "$.weather[0].description", "string")
    out["clouds_prediction"] = _get(e, "$.clouds.all", "bigint")
    out["wind_speed_prediction"] = _get(e, "$.wind.speed", "double")
    out["wind_degree_prediction"] = _get(e, "$.wind.deg", "bigint")
    return out


def split_forecast(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecast rows as (one silver row per forecast step, quarantined responses).

    Valid responses are JSON objects with a ``city`` object; an empty or
    missing step list gives no rows.  Steps are numbered from 0.
    """
    parsed = with_parsed(df.where(F.col("feed") == "forecast"))
    status = payload_status(F.col("payload"), F.col("__v"))
    has_city = _get(F.col("__v"), "$.city", "map<string,variant>").isNotNull()
    marked = parsed.withColumn("__ok", F.coalesce((status == STATUS_OK) & has_city, F.lit(False))).withColumn(
        "status", status)
    city = _forecast_city(F.col("__v"))
    steps = marked.where("__ok").select(
        "run_path", *[c.alias(n) for n, c in city.items()],
        F.posexplode(_get(F.col("__v"), "$.list", "array<variant>")).alias("prediction_num", "__e"),
    )
    step = _forecast_step(F.col("__e"))
    silver = steps.select(
        "run_path", F.col("prediction_num").cast("int").alias("prediction_num"),
        _get(F.col("__e"), "$.dt_txt", "string").alias("date_time_prediction"),
        *city.keys(), *[c.alias(n) for n, c in step.items()])
    quarantine = marked.where(~F.col("__ok")).select("run_path", "feed", "city_id", "fetched_at", "status", "payload")
    return silver, quarantine


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Why each response cannot reach silver: ``null``, ``invalid``, ``error``, ``no_id`` or ``no_city``.

    Responses that can reach silver get no reason (NULL).  One parse per row.
    """
    parsed = with_parsed(df)
    status = payload_status(F.col("payload"), F.col("__v"))
    reason = (
        F.when(status != STATUS_OK, status)
        .when((F.col("feed") == "current") & _get(F.col("__v"), "$.id", "bigint").isNull(), F.lit("no_id"))
        .when((F.col("feed") == "forecast") & _get(F.col("__v"), "$.city", "map<string,variant>").isNull(),
              F.lit("no_city"))
    )
    return parsed.withColumn("reason", reason).drop("__v")


def quarantine_report(df: DataFrame) -> DataFrame:
    """Quarantined responses per run, feed and reason, with the stations concerned."""
    return (quarantine_reasons(df).where(F.col("reason").isNotNull())
            .groupBy("run_path", "feed", "reason")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("city_id").alias("stations")))


def forecast_accuracy(df: DataFrame, tolerance: int = 5400) -> DataFrame:
    """Forecast temperatures against those observed within ``tolerance`` seconds, per forecast step.

    Equal responses count once.  Equal steps and equal observations are counted
    before they meet, and stations join by time slot, so that no station's whole
    history meets itself.
    """
    parsed = with_parsed(df.distinct())
    v, e = F.col("__v"), F.col("__e")
    steps = parsed.where("feed = 'forecast'").select(
        _get(v, "$.city.id", "bigint").alias("station"),
        F.posexplode(_get(v, "$.list", "array<variant>")).alias("step", "__e"))
    steps = steps.select("station", "step", _get(e, "$.dt", "bigint").alias("at"),
                         _get(e, "$.main.temp", "double").alias("forecast")).dropna()
    steps = steps.groupBy(*steps.columns).agg(F.count(F.lit(1)).alias("n"))
    seen = parsed.where("feed = 'current'").select(
        _get(v, "$.id", "bigint").alias("station"), _get(v, "$.dt", "bigint").alias("seen_at"),
        _get(v, "$.main.temp", "double").alias("seen")).dropna()
    seen = seen.groupBy(*seen.columns).agg(F.count(F.lit(1)).alias("m"))
    slot = F.floor(F.col("seen_at") / tolerance)
    seen = seen.withColumn("slot", F.explode(F.sequence(slot - 1, slot + 1)))
    steps = steps.withColumn("slot", F.floor(F.col("at") / tolerance))
    near = (steps["station"] == seen["station"]) & (steps["slot"] == seen["slot"]) & (
        F.abs(F.col("at") - F.col("seen_at")) <= tolerance)
    error = F.col("forecast") - F.col("seen")
    per_step = steps.join(seen, near, "left").groupBy(steps["station"], "step", "at", "forecast", "n").agg(
        F.coalesce(F.sum("m"), F.lit(0)).alias("pairs"), F.sum(error * F.col("m")).alias("error"),
        F.sum(F.abs(error) * F.col("m")).alias("abs_error"))
    pairs = F.sum(F.col("n") * F.col("pairs"))
    return per_step.groupBy("step").agg(
        F.sum("n").alias("forecasts"), F.sum(F.when(F.col("pairs") > 0, F.col("n")).otherwise(0)).alias("observed"),
        pairs.alias("pairs"), F.try_divide(F.sum(F.col("n") * F.col("error")), pairs).alias("bias"),
        F.try_divide(F.sum(F.col("n") * F.col("abs_error")), pairs).alias("mean_abs_error"))
