"""Jobs over the wholesale star schema and the retail order aggregates."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecheck.operators import checks as C
from lakecheck.operators.history import append_history, read_run, tag_results
from lakecheck.operators.model import Dimension, orders_by_month, orders_by_product_type, star_join
from lakecheck.operators.validate import validate
from lakecheck.plans.tables import table
from lakecheck.session import workspace
from lakecheck.sources.files import scan_json_documents
from lakecheck.sources.payloads import unnest_result_rows

AGGREGATE_RESULT = ["check_no", "check_type", "column_name", "success", "element_count",
                    "missing_count", "unexpected_count", "unexpected_percent"]
ORDERS_MEASURE = "[# Orders]"


def sales_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Every sales fact row with its customer, city and stock item attributes."""
    fact = table(spark, root, "fact_sale").select(
        "run_path", "SaleKey", "InvoiceDateKey", "Quantity", "TotalIncludingTax",
        "CustomerKey", "CityKey", "StockItemKey")
    dims = [
        Dimension(table(spark, root, "dim_customer"), "CustomerKey", "CustomerKey", ["Customer", "Category"]),
        Dimension(table(spark, root, "dim_city"), "CityKey", "CityKey", ["City", "StateProvince", "SalesTerritory"]),
        Dimension(table(spark, root, "dim_stock_item"), "StockItemKey", "StockItemKey", ["StockItem"]),
    ]
    return star_join(fact, dims).select(
        "run_path", "SaleKey", "InvoiceDateKey", "Quantity", "TotalIncludingTax",
        "Customer", "Category", "City", "StateProvince", "SalesTerritory", "StockItem")


SALES_STAR_JOIN_SQL = """
SELECT f.run_path, f.SaleKey, f.InvoiceDateKey, f.Quantity, f.TotalIncludingTax,
       c.Customer, c.Category, ci.City, ci.StateProvince, ci.SalesTerritory, s.StockItem
FROM fact_sale f
LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
LEFT JOIN dim_city ci ON f.CityKey = ci.CityKey
LEFT JOIN dim_stock_item s ON f.StockItemKey = s.StockItemKey"""

CUSTOMER_CATEGORIES = ("Novelty Shop", "Supermarket")


def sales_by_territory_month(spark: SparkSession, root: str,
                             categories: tuple[str, ...] = CUSTOMER_CATEGORIES) -> DataFrame:
    """Lines, invoices, quantity and amount per sales territory and calendar month.

    Only sales to customers of the chosen categories count; repeats and
    re-deliveries count as stored.
    """
    fact = table(spark, root, "fact_sale").select(
        "CustomerKey", "CityKey", "InvoiceDateKey", "InvoiceId", "Quantity", "TotalIncludingTax")
    customers = table(spark, root, "dim_customer").where(F.col("Category").isin(list(categories)))
    kept = fact.join(customers.select("CustomerKey"), "CustomerKey", "left_semi")
    joined = star_join(kept, [
        Dimension(table(spark, root, "dim_city"), "CityKey", "CityKey", ["SalesTerritory"]),
        Dimension(table(spark, root, "dim_date"), "InvoiceDateKey", "Date", ["Year", "MonthNumber"]),
    ])
    return joined.groupBy("SalesTerritory", "Year", "MonthNumber").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceId").alias("invoices"),
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.sum("TotalIncludingTax").alias("amount"),
    )


SALES_BY_TERRITORY_MONTH_SQL = """
SELECT ci.SalesTerritory, d.Year, d.MonthNumber, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT f.InvoiceId) AS BIGINT) AS invoices,
       CAST(sum(f.Quantity) AS BIGINT) AS quantity, sum(f.TotalIncludingTax) AS amount
FROM fact_sale f
LEFT JOIN dim_city ci ON f.CityKey = ci.CityKey
LEFT JOIN dim_date d ON f.InvoiceDateKey = d.Date
WHERE f.CustomerKey IN (SELECT CustomerKey FROM dim_customer
                        WHERE Category IN ('Novelty Shop', 'Supermarket'))
GROUP BY 1, 2, 3"""

ORDER_COUNT_RANGE = (0, 2_500_000)


def _keep_with_run_id(spark: SparkSession, results: DataFrame, asset: str, suite: str) -> DataFrame:
    """Append results to the workspace history under a new run id; return this run's rows."""
    run_id, run_time = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    path = f"{workspace(spark)}/history/results"
    append_history(tag_results(results, asset=asset, suite=suite, run_id=run_id, run_time=run_time), path)
    return read_run(spark, path, run_id, run_time).select(*AGGREGATE_RESULT)


def orders_by_month_check(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Validate the orders-by-month aggregate: order count present and within 0 to 2,500,000.

    The aggregate and both checks form one Spark plan; results are kept in the
    history with a run id.
    """
    agg = orders_by_month(table(spark, root, "order_documents"), table(spark, root, "dim_date"), year)
    suite = [C.not_null(ORDERS_MEASURE), C.between(ORDERS_MEASURE, *ORDER_COUNT_RANGE)]
    return _keep_with_run_id(spark, validate(agg, suite), "orders_by_month", "orders_by_month")


ORDERS_BY_MONTH_CHECK_SQL = """
WITH agg AS (
  SELECT d.Year, d.MonthNameShort, CAST(count(DISTINCT o.Sales_Order_Document_Number) AS BIGINT) AS n
  FROM order_documents o JOIN dim_date d ON o.Order_Date = d.Date
  WHERE d.Year = 2021 GROUP BY 1, 2)
SELECT 1 AS check_no, 'not_null' AS check_type, '[# Orders]' AS column_name, count_if(n IS NULL) = 0 AS success,
       CAST(count(*) AS BIGINT) AS element_count, CAST(0 AS BIGINT) AS missing_count,
       CAST(count_if(n IS NULL) AS BIGINT) AS unexpected_count,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(n IS NULL) / count(*) END AS unexpected_percent FROM agg
UNION ALL
SELECT 2, 'between', '[# Orders]', count_if(n IS NOT NULL AND NOT n BETWEEN 0 AND 2500000) = 0,
       count(*), count_if(n IS NULL), count_if(n IS NOT NULL AND NOT n BETWEEN 0 AND 2500000),
       CASE WHEN count(n) > 0 THEN 100.0 * count_if(n IS NOT NULL AND NOT n BETWEEN 0 AND 2500000) / count(n) END
FROM agg"""


def orders_by_product_type_check(spark: SparkSession, root: str) -> DataFrame:
    """Validate the orders-by-product-type aggregate: nine rows, count present and in range."""
    agg = orders_by_product_type(table(spark, root, "order_documents"), table(spark, root, "product_master"))
    suite = [C.row_count(9, 9), C.not_null(ORDERS_MEASURE), C.between(ORDERS_MEASURE, *ORDER_COUNT_RANGE)]
    return validate(agg, suite).select(*AGGREGATE_RESULT)


ORDERS_BY_PRODUCT_TYPE_CHECK_SQL = """
WITH agg AS (
  SELECT p.Product_Type, CAST(count(DISTINCT o.Sales_Order_Document_Number) AS BIGINT) AS n
  FROM order_documents o
  JOIN product_master p ON regexp_replace(p.Product_Key, '^\\s+|\\s+$', '', 'g') = CAST(o.Product_Key AS VARCHAR)
  GROUP BY 1)
SELECT 1 AS check_no, 'row_count' AS check_type, CAST(NULL AS VARCHAR) AS column_name, count(*) = 9 AS success,
       CAST(count(*) AS BIGINT) AS element_count, CAST(0 AS BIGINT) AS missing_count,
       CAST(0 AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent FROM agg
UNION ALL
SELECT 2, 'not_null', '[# Orders]', count_if(n IS NULL) = 0, count(*), 0, count_if(n IS NULL),
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(n IS NULL) / count(*) END FROM agg
UNION ALL
SELECT 3, 'between', '[# Orders]', count_if(n IS NOT NULL AND NOT n BETWEEN 0 AND 2500000) = 0,
       count(*), count_if(n IS NULL), count_if(n IS NOT NULL AND NOT n BETWEEN 0 AND 2500000),
       CASE WHEN count(n) > 0 THEN 100.0 * count_if(n IS NOT NULL AND NOT n BETWEEN 0 AND 2500000) / count(n) END
FROM agg"""


ORDER_REPLY = (
    "results array<struct<tables: array<struct<rows: array<struct<"
    "`Date[Year]`: int, `Date[MonthNameShort]`: string, `[# Orders]`: bigint>>>>>>")


def validate_order_replies(spark: SparkSession, replies: str) -> DataFrame:
    """Number and validate the rows of stored BI replies to the query for orders by month.

    ``replies`` is a folder of JSON documents.  Rows are numbered over all documents by
    year, then by month name as text; ``valid`` says whether the order count is present
    and within 0 to 2,500,000.  A field that a row lacks is NULL.  The results of both
    checks are kept in the history with a run id.
    """
    documents = scan_json_documents(spark, replies, StructType.fromDDL(ORDER_REPLY))
    rows = unnest_result_rows(documents.select(F.struct("results").alias("parsed")))
    suite = [C.not_null(ORDERS_MEASURE), C.between(ORDERS_MEASURE, *ORDER_COUNT_RANGE)]
    _keep_with_run_id(spark, validate(rows, suite), "order_replies", "orders_by_month")
    rows = rows.toDF("year", "month", "orders")
    # Only the rows of one year are sorted together; each year starts where the earlier ones end.
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = rows.groupBy("year").agg(F.count("*").alias("n"))
    years = years.select(F.col("year").alias("of_year"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = rows.withColumn("place", F.row_number().over(Window.partitionBy("year").orderBy("month", "orders")))
    return numbered.join(years, F.col("year").eqNullSafe(F.col("of_year"))).select(
        (F.col("start") + F.col("place")).cast("int").alias("position"), "year", "month", "orders",
        F.coalesce(F.col("orders").between(*ORDER_COUNT_RANGE), F.lit(False)).alias("valid"))
