"""The sales stream: resumes from its checkpoint, adds nothing on an idle restart, keeps batch rows."""

import datetime as dt

from lakecheck.operators import layers as L
from lakecheck.session import new_run_folder
from lakecheck.streaming.sales import start_sales_stream

SCHEMA = "run_path string, SaleKey long, InvoiceDateKey date, DeliveryDateKey date, Quantity int"


def _rows(run, keys):
    return [(run, k, dt.date(2021, 5, 1), None, k % 7) for k in keys]


def test_stream_restarts_without_loss_or_doubles(spark):
    folder = new_run_folder(spark, "stream-test")
    lake = L.Lakehouse(folder)
    bronze, checkpoint = f"{folder}/bronze", f"{folder}/_checkpoint"
    # Made-up sales rows for the test; key 3 repeats exactly inside the first delivery.
    L.write_gold(spark.createDataFrame(_rows("2021/05/01/02_00_00", [1, 2]), SCHEMA), lake, "Sales")
    spark.createDataFrame(_rows("2021/05/02/02_00_00", [3, 3, 4]), SCHEMA).write.parquet(bronze)
    schema = spark.read.parquet(bronze).schema
    day = dt.date(2024, 1, 15)

    def run():
        start_sales_stream(spark, bronze, schema, lake, checkpoint, day, available_now=True).awaitTermination()

    run()
    spark.createDataFrame(_rows("2021/05/03/02_00_00", [5]), SCHEMA).write.mode("append").parquet(bronze)
    run()
    run()
    rows = sorted((r.SaleKey, r.InvoiceDateKey, r.DeliveryDateKey) for r in L.read_gold(spark, lake, "Sales").collect())
    batch = [(1, dt.date(2021, 5, 1), None), (2, dt.date(2021, 5, 1), None)]
    streamed = [(k, day, day + dt.timedelta(days=1)) for k in (3, 3, 4, 5)]
    assert rows == sorted(batch + streamed)
