"""Layered load jobs over the wholesale star schema.

Each job works in a fresh folder under the session's workspace, treats the
given tables as bronze deliveries, and returns what it reads back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators import checks as C
from lakecheck.operators import layers as L
from lakecheck.operators.checked_load import load_with_checks
from lakecheck.operators.release import release, releases
from lakecheck.plans.tables import STAR_TABLES, table
from lakecheck.session import new_run_folder

FACT_COLUMNS = [
    "run_path", "SaleKey", "CityKey", "CustomerKey", "BillToCustomerKey", "StockItemKey", "InvoiceDateKey",
    "DeliveryDateKey", "SalespersonKey", "InvoiceId", "Description", "Package", "Quantity", "UnitPrice",
    "TaxRate", "TotalExcludingTax", "TaxAmount", "Profit", "TotalIncludingTax", "TotalDryItems",
    "TotalChillerItems", "LineageKey",
]


def bronze_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star tables under ``root``, read as bronze deliveries."""
    return {name: table(spark, root, name) for name in STAR_TABLES}


def incremental_load_of_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """Append every bronze sales run to an empty silver layer, the earliest run twice.

    Listing a run twice stores its delivery twice: loads never de-duplicate.
    Returns the silver sales fact read back.
    """
    bronze = bronze_star(spark, root)
    runs = bronze["fact_sale"].select("run_path").distinct()
    earliest = bronze["fact_sale"].agg(F.min("run_path").alias("run_path"))
    lake = L.Lakehouse(new_run_folder(spark, "incremental"))
    L.load_incremental(spark, bronze, lake, runs.unionByName(earliest))
    return L.read_silver(spark, lake, "fact_sale").select(*FACT_COLUMNS)


INCREMENTAL_LOAD_OF_ALL_RUNS_SQL = """
SELECT * FROM fact_sale
UNION ALL
SELECT * FROM fact_sale WHERE run_path = (SELECT min(run_path) FROM fact_sale)"""


def full_load_of_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Full-load the earliest run, then the latest one; silver ends holding only the latest."""
    bronze = bronze_star(spark, root)
    bounds = bronze["fact_sale"].agg(F.min("run_path"), F.max("run_path")).first()
    lake = L.Lakehouse(new_run_folder(spark, "full"))
    L.load(spark, bronze, lake, [r for r in bounds if r is not None], L.FULL)
    return L.read_silver(spark, lake, "fact_sale").select(*FACT_COLUMNS)


FULL_LOAD_OF_LATEST_RUN_SQL = """
SELECT * FROM fact_sale WHERE run_path = (SELECT max(run_path) FROM fact_sale)"""


def publish_star(spark: SparkSession, root: str) -> DataFrame:
    """Load every run to silver, then publish the star schema to gold and report it."""
    bronze = bronze_star(spark, root)
    lake = L.Lakehouse(new_run_folder(spark, "publish"))
    L.load_incremental(spark, bronze, lake, bronze["fact_sale"].select("run_path").distinct())
    return L.publish_gold(spark, lake)


PUBLISH_STAR_SQL = """
SELECT 'City' AS gold_table, 'dim_city' AS silver_table, CAST(count(*) AS BIGINT) AS row_count,
       CAST(NULL AS VARCHAR) AS partition_column, CAST(0 AS BIGINT) AS partitions FROM dim_city
UNION ALL SELECT 'Customer', 'dim_customer', count(*), NULL, 0 FROM dim_customer
UNION ALL SELECT 'Date', 'dim_date', count(*), NULL, 0 FROM dim_date
UNION ALL SELECT 'StockItem', 'dim_stock_item', count(*), NULL, 0 FROM dim_stock_item
UNION ALL SELECT 'Sales', 'fact_sale', count(*), 'InvoiceDateKey', count(DISTINCT InvoiceDateKey) FROM fact_sale"""

SNAPSHOT_TABLES = ("fact_sale", "dim_customer", "dim_city")


def nightly_snapshot(spark: SparkSession, root: str, name: str = "nightly",
                     at: dt.datetime = dt.datetime(2024, 1, 31, 23, 59, 59)) -> DataFrame:
    """Take named, zstd-compressed copies of the sales fact, customers and cities."""
    folder = new_run_folder(spark, "snapshots")
    tables = {t: table(spark, root, t) for t in SNAPSHOT_TABLES}
    return L.snapshot_tables(spark, tables, folder, name, at)


NIGHTLY_SNAPSHOT_SQL = """
SELECT '20240131-235959_nightly_fact_sale' AS snapshot_name, 'fact_sale' AS source_table,
       CAST(count(*) AS BIGINT) AS row_count FROM fact_sale
UNION ALL SELECT '20240131-235959_nightly_dim_customer', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT '20240131-235959_nightly_dim_city', 'dim_city', count(*) FROM dim_city"""


def model_definitions(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Model tables computed from gold: monthly sales by territory and by customer category."""
    sales = gold["Sales"]
    city = gold["City"].select("CityKey", "SalesTerritory")
    customer = gold["Customer"].select("CustomerKey", "Category")
    month = F.date_trunc("month", F.col("InvoiceDateKey")).cast("date").alias("Month")
    stock = gold["StockItem"].select("StockItemKey", "StockItem")
    return {
        "SalesByTerritoryMonth": sales.join(city, "CityKey", "left").groupBy("SalesTerritory", month).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("TotalIncludingTax").alias("amount")),
        "SalesByCategoryMonth": sales.join(customer, "CustomerKey", "left").groupBy("Category", month).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity")),
        "SalesByStockItemMonth": sales.join(stock, "StockItemKey", "left").groupBy("StockItem", month).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity")),
    }


REFRESHED_MODEL_TABLES = ("SalesByTerritoryMonth", "SalesByCategoryMonth")


def refresh_model(spark: SparkSession, root: str) -> DataFrame:
    """Fully recompute the selected model tables from the gold star tables and log each refresh.

    The tables under ``root`` are read as the published gold layer; only the
    selected tables are recomputed.  Returns the refresh log rows with the row
    count read back from each refreshed table.
    """
    gold = {L.GOLD_NAMES[name]: table(spark, root, name) for name in STAR_TABLES}
    definitions = model_definitions(gold)
    folder = new_run_folder(spark, "model")
    log = L.refresh_tables(spark, definitions, f"{folder}/tables", f"{folder}/refresh_log",
                           only=REFRESHED_MODEL_TABLES)
    counts = None
    for name in REFRESHED_MODEL_TABLES:
        c = spark.read.parquet(f"{folder}/tables/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return log.join(counts, "table_name", "left").select("table_name", "status", "row_count", "refresh_id",
                                                         "refreshed_at")


RELEASE_CHECKS = {
    "quantity": C.between("Quantity", 1, 1000),
    "sale_key": C.unique("SaleKey"),
    "unit_price": C.not_null("UnitPrice"),
}


def audited_release(spark: SparkSession, root: str, at: dt.datetime = dt.datetime(2024, 1, 31, 4, 0, 0)) -> DataFrame:
    """Release the repaired sales, then the raw ones; gold keeps the last release that passed."""
    sales = table(spark, root, "fact_sale")
    repaired = sales.where("UnitPrice IS NOT NULL AND Quantity BETWEEN 1 AND 1000").dropDuplicates(["SaleKey"])
    folder = new_run_folder(spark, "releases")
    for name, candidate in (("repaired", repaired), ("raw", sales)):
        release(candidate, name, RELEASE_CHECKS, folder, at)
    return releases(spark, folder)


AUDITED_RELEASE_SQL = """
WITH good AS (SELECT count(DISTINCT SaleKey) AS n FROM fact_sale WHERE UnitPrice IS NOT NULL AND Quantity BETWEEN 1 AND 1000),
     raw AS (SELECT count(*) AS n, list_filter([
                 CASE WHEN count_if(NOT (Quantity BETWEEN 1 AND 1000)) > 0 THEN 'quantity' END,
                 CASE WHEN count(DISTINCT SaleKey) < count(*) THEN 'sale_key' END,
                 CASE WHEN count(UnitPrice) < count(*) THEN 'unit_price' END], lambda x: x IS NOT NULL) AS failed
             FROM fact_sale)
SELECT 1 AS release_no, 'repaired' AS candidate, n AS row_count, CAST([] AS VARCHAR[]) AS failed_checks,
       true AS success, n AS gold_rows FROM good
UNION ALL
SELECT 2, 'raw', raw.n, failed, len(failed) = 0, CASE WHEN len(failed) = 0 THEN raw.n ELSE good.n END FROM raw, good"""


def _named(check: C.Check, name: str) -> C.Check:
    return replace(check, name=name, mostly=0.95)


#: Checks of the star schema's bronze tables; each may fail on 5% of the rows.
STAR_CHECKS = {
    "fact_sale": [_named(C.between("Quantity", 1, 1000), "quantity"), _named(C.not_null("UnitPrice"), "unit_price")],
    "dim_customer": [_named(C.not_null("PostalCode"), "postal_code")],
    "dim_stock_item": [_named(C.not_null("Barcode"), "barcode")],
    "dim_city": [_named(C.not_null("LatestRecordedPopulation"), "population")],
    "dim_date": [_named(C.expression(["FiscalYear", "Year", "MonthNumber"], "FiscalYear = Year + IF(MonthNumber <= 6, 0, 1)"), "fiscal_year")],
}


def checked_star_load(spark: SparkSession, root: str, run_id: str = "star-load",
                      run_time: dt.datetime = dt.datetime(2024, 1, 31, 3, 0, 0)) -> DataFrame:
    """Replace the silver star with bronze, its checks measured in the same pass; one row per check."""
    folder = new_run_folder(spark, "checked-load")
    results = load_with_checks(spark, bronze_star(spark, root), L.Lakehouse(folder), STAR_CHECKS, f"{folder}/history", run_id, run_time)
    return results.select(F.col("asset").alias("table_name"), "check_name", F.col("element_count").alias("row_count"), "unexpected_count", "success")


CHECKED_STAR_LOAD_SQL = """
WITH c AS (
  SELECT 'fact_sale' AS table_name, 'quantity' AS check_name, count(*) AS n, count_if(NOT (Quantity BETWEEN 1 AND 1000)) AS u FROM fact_sale
  UNION ALL SELECT 'fact_sale', 'unit_price', count(*), count_if(UnitPrice IS NULL) FROM fact_sale
  UNION ALL SELECT 'dim_customer', 'postal_code', count(*), count_if(PostalCode IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_stock_item', 'barcode', count(*), count_if(Barcode IS NULL) FROM dim_stock_item
  UNION ALL SELECT 'dim_city', 'population', count(*), count_if(LatestRecordedPopulation IS NULL) FROM dim_city
  UNION ALL SELECT 'dim_date', 'fiscal_year', count(*), count_if(FiscalYear != Year + CASE WHEN MonthNumber <= 6 THEN 0 ELSE 1 END) FROM dim_date)
SELECT table_name, check_name, n AS row_count, CAST(u AS BIGINT) AS unexpected_count, n = 0 OR (n - u) / n >= 0.95 AS success FROM c"""
