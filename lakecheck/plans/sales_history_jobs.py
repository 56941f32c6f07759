"""Sales over time: releases compared, months filling up, and the wait from order to invoice."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.operators.lateness import completeness_by_month
from lakecheck.operators.next_event import keep_by_entity, next_events
from lakecheck.operators.releases_compared import compare_releases
from lakecheck.plans.load_jobs import FACT_COLUMNS
from lakecheck.plans.tables import table
from lakecheck.session import new_run_folder


def compared_sales_releases(spark: SparkSession, root: str, cut: str = "2023/01/01") -> DataFrame:
    """Sales lines that differ between their first delivery, if before ``cut``, and their last one.

    The new release leaves out rows without a unit price.
    """
    line = Window.partitionBy("SaleKey")
    sales = table(spark, root, "fact_sale").select(
        "*", F.min("run_path").over(line).alias("first_run"), F.max("run_path").over(line).alias("last_run"))
    in_old = (F.col("run_path") == F.col("first_run")) & (F.col("run_path") < cut)
    in_new = (F.col("run_path") == F.col("last_run")) & F.col("UnitPrice").isNotNull()
    return compare_releases(sales, "SaleKey", in_old, in_new, ignore=["run_path", "first_run", "last_run"])


COMPARED_SALES_RELEASES_SQL = """
WITH r AS (SELECT *, run_path = min(run_path) OVER line AND run_path < '2023/01/01' AS old,
                  run_path = max(run_path) OVER line AND UnitPrice IS NOT NULL AS new
           FROM fact_sale WINDOW line AS (PARTITION BY SaleKey)),
     k AS (SELECT SaleKey, bool_or(old) AS had, bool_or(new) AS has FROM r GROUP BY 1),
     c AS (""" + "\n UNION ALL ".join(
    f"SELECT SaleKey, '{c}' AS name FROM (SELECT SaleKey, {c}, bool_or(old) AS o, bool_or(new) AS n FROM r GROUP BY ALL)"
    " GROUP BY 1 HAVING bool_or(o <> n)" for c in FACT_COLUMNS if c not in ("run_path", "SaleKey")) + """),
     d AS (SELECT SaleKey, list_sort(list(name)) AS names FROM c GROUP BY 1)
SELECT SaleKey, CASE WHEN NOT had THEN 'added' WHEN NOT has THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN had AND has THEN names ELSE [] END AS changed_columns
FROM k LEFT JOIN d USING (SaleKey) WHERE had <> has OR (had AND names IS NOT NULL)"""

AGES = (1, 7, 30, 90)


def invoice_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How complete each invoice month was 1, 7, 30 and 90 days after its invoices."""
    return completeness_by_month(table(spark, root, "fact_sale"), "SaleKey", "InvoiceDateKey", AGES)


INVOICE_COMPLETENESS_SQL = """
WITH s AS (SELECT min(InvoiceDateKey) AS dated, CAST(try_strptime(left(min(run_path), 10), '%Y/%m/%d') AS DATE) AS arrived_on
           FROM fact_sale GROUP BY SaleKey)
SELECT CAST(date_trunc('month', dated) AS DATE) AS month, age AS age_days, count(*) AS lines,
       CAST(count_if(arrived_on - dated <= age) AS BIGINT) AS arrived, count_if(arrived_on - dated <= age) / count(*) AS share
FROM s, (VALUES (1), (7), (30), (90)) a(age) GROUP BY 1, 2"""


def order_invoice_wait(spark: SparkSession, root: str) -> DataFrame:
    """The customer's next invoice after each order document, and the days until it.

    Both fact tables are kept in the catalog, laid out by customer.  Different versions of a
    customer are the same customer; customer 0 is unknown.
    """
    customers = table(spark, root, "dim_customer").where("CustomerKey != 0").groupBy("CustomerKey").agg(
        F.min("CustomerId").alias("customer_id"))
    folder, run = new_run_folder(spark, "by-customer"), uuid.uuid4().hex[:12]

    def by_customer(name: str, key: str) -> DataFrame:
        facts = table(spark, root, name)
        known = facts.join(customers.withColumnRenamed("CustomerKey", "known_key"), F.col(key) == F.col("known_key"), "left")
        return keep_by_entity(known.drop("known_key"), f"{name}_by_customer_{run}", "customer_id", f"{folder}/{name}")

    orders = by_customer("order_documents", "Customer_Key")
    sales = by_customer("fact_sale", "CustomerKey")
    found = next_events(orders.select("customer_id", F.col("Order_Date").alias("day")),
                        sales.select("customer_id", F.col("InvoiceDateKey").alias("day"), F.col("InvoiceId").alias("event_id")),
                        "customer_id").withColumnRenamed("day", "Order_Date")
    documents = orders.select("Sales_Order_Document_Number", "Customer_Key", "Order_Date", "customer_id").distinct()
    return documents.join(found, ["customer_id", "Order_Date"], "left").select(
        "Sales_Order_Document_Number", "Customer_Key", "Order_Date", "customer_id", F.col("next.event_id").alias("next_invoice_id"),
        F.col("next.day").alias("next_invoice_date"), F.date_diff("next.day", "Order_Date").alias("wait_days"))


ORDER_INVOICE_WAIT_SQL = """
WITH c AS (SELECT CustomerKey, min(CustomerId) AS customer_id FROM dim_customer WHERE CustomerKey <> 0 GROUP BY 1),
     o AS (SELECT DISTINCT Sales_Order_Document_Number, Customer_Key, Order_Date, customer_id
           FROM order_documents LEFT JOIN c ON Customer_Key = CustomerKey),
     s AS (SELECT customer_id, InvoiceDateKey, min(InvoiceId) AS InvoiceId FROM fact_sale JOIN c USING (CustomerKey) GROUP BY 1, 2)
SELECT o.*, s.InvoiceId AS next_invoice_id, s.InvoiceDateKey AS next_invoice_date,
       CAST(s.InvoiceDateKey - o.Order_Date AS INTEGER) AS wait_days
FROM o ASOF LEFT JOIN s ON o.customer_id = s.customer_id AND o.Order_Date <= s.InvoiceDateKey"""
