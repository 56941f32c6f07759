"""Access to the named tables of a lake folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecheck.sources.files import scan_table

# The star schema of the wholesale sales model: the fact and its dimensions.
STAR_TABLES = ("fact_sale", "dim_customer", "dim_stock_item", "dim_city", "dim_date")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)
