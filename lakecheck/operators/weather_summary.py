"""Monthly weather per station from landed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.operators.weather import with_parsed

NUMBER_TYPES = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
SECONDS_A_DAY = 86400


def monthly_summary(df: DataFrame) -> DataFrame:
    """One row per station and local month: observations, temperatures in kelvin and the usual weather.

    Observations are current-weather bodies with numeric ``id``, ``dt``, ``timezone`` and
    ``main.temp``; equal rows count once.  The usual weather is the most frequent ``main`` of
    the first weather entry, on a tie the first in code-point order.  Rows are compared by a
    SHA-256 of the body, so that bodies themselves are not shuffled.
    """
    def number(path: str, kind: str):
        value = F.try_variant_get("__v", path, "variant")
        return F.when(F.schema_of_variant(value).rlike(NUMBER_TYPES), F.try_variant_get("__v", path, kind))

    seen = with_parsed(df.where("feed = 'current'")).select(
        *[c for c in df.columns if c != "payload"], F.sha2("payload", 256).alias("__body"),
        number("$.id", "bigint").alias("station"), number("$.dt", "double").alias("__at"),
        number("$.timezone", "double").alias("__offset"), number("$.main.temp", "double").alias("__temp"),
        F.try_variant_get("__v", "$.name", "string").alias("__name"),
        F.try_variant_get("__v", "$.weather[0].main", "string").alias("__main"))
    observed = seen.dropna(subset=["station", "__at", "__offset", "__temp"]).distinct()
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor((F.col("__at") + F.col("__offset")) / SECONDS_A_DAY).cast("int"))
    by_weather = observed.groupBy("station", F.trunc(day, "month").alias("month"), "__main").agg(
        F.count(F.lit(1)).alias("n"), F.min("__name").alias("name"), F.min("__temp").alias("low"),
        F.max("__temp").alias("high"), F.sum("__temp").alias("total"))
    usual = F.min(F.when(F.col("__main").isNotNull(), F.struct(-F.col("n"), F.col("__main").alias("main"))))
    return by_weather.groupBy(F.col("station").alias("city_id"), "month").agg(
        F.min("name").alias("city"), F.sum("n").alias("observations"), F.min("low").alias("temp_min"),
        F.max("high").alias("temp_max"), (F.sum("total") / F.sum("n")).alias("temp_mean"), usual["main"].alias("main_weather"))
