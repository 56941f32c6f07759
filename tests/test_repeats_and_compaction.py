"""Streams without repeats, catching up on missed runs, and compaction."""

from pathlib import Path

from pyspark.sql import functions as F

from lakecheck.operators.catch_up import catch_up, loaded_runs
from lakecheck.operators.compaction import append_versioned, compact, read_versioned, row_positions
from lakecheck.operators.layers import Lakehouse, read_silver
from lakecheck.session import new_run_folder
from lakecheck.sinks.writers import setting, write_append, write_partitioned
from lakecheck.streaming.quarantine import read_split
from lakecheck.streaming.repeats import start_unique_stream

SCHEMA = "key long, value string"


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_repeats_are_found_across_batches_restarts_and_replays(spark):
    folder = new_run_folder(spark, "repeats-test")
    bronze, silver, repeats, checkpoint = (f"{folder}/{n}" for n in ("bronze", "silver", "repeats", "checkpoint"))
    # Made-up rows: exact copies, changed copies and rows without a key.
    deliveries = [[(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "x"), (None, "x")], [(3, "a")], [(1, "a"), (2, "c"), (4, "a"), (None, "x")]]
    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        start_unique_stream(spark, bronze, schema, "key", silver, repeats, checkpoint, max_files_per_trigger=1).awaitTermination()
        return rows_of(read_split(spark, silver, schema)), rows_of(read_split(spark, repeats, schema))

    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(bronze)
        result = run()
    assert run() == result
    keys = [r.key for r in read_split(spark, silver, schema).collect()]
    assert sorted(k for k in keys if k) == [1, 2, 3, 4] and keys.count(None) == 3
    assert sorted(r.key for r in read_split(spark, repeats, schema).collect()) == [1, 1, 1, 2]
    assert sorted(result[0] + result[1]) == rows_of(spark.read.parquet(bronze))

    last = max((p for p in Path(checkpoint, "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()  # as if the stream had stopped before it noted its last micro-batch
    Path(checkpoint, "commits", f".{last.name}.crc").unlink(missing_ok=True)
    assert run() == result


def test_only_missing_runs_are_read_and_loaded(spark):
    folder = new_run_folder(spark, "catch-up-test")
    lake, bronze = Lakehouse(folder), f"{folder}/bronze"
    fact = spark.createDataFrame([("2021/01/01", 1, 2.0), ("2021/01/02", 2, 3.0), ("2021/01/02", 2, 3.0), ("2021/01/03", 3, None)],
                                 "run_path string, k int, amount double")
    write_partitioned(fact, bronze, ("run_path",))
    write_append(fact.where("k = 1"), lake.silver("t"))
    for broken in Path(bronze).glob("run_path=*01/*.parquet"):
        broken.write_bytes(b"made up for the test: a file of a loaded run that would fail to open")
    new = catch_up(spark, bronze, lake, "t")
    assert rows_of(read_silver(spark, lake, "t")) == rows_of(fact)
    report = {r.run_path: (r.row_count, r.amount, r.caught_up) for r in loaded_runs(spark, lake, "t", new, "amount").collect()}
    assert report == {"2021/01/01": (1, 2.0, False), "2021/01/02": (2, 6.0, True), "2021/01/03": (1, None, True)}
    files = set(Path(lake.silver("t")).iterdir())
    assert catch_up(spark, bronze, lake, "t").isEmpty() and set(Path(lake.silver("t")).iterdir()) == files


def test_compaction_sorts_across_files_and_keeps_every_row(spark):
    root = new_run_folder(spark, "compaction-test")
    for i in range(6):
        part = spark.range(i, 3000, 6).select((F.col("id") * 37 % 500).alias("a"), F.when(F.col("id") % 7 > 0, F.col("id") % 3).alias("b"), F.lit("x").alias("c"))
        append_versioned(part, root)
    old = read_versioned(spark, root)
    before, files = rows_of(old), len(old.inputFiles())
    table = compact(spark, root, ["a", "b"], file_bytes=4000)
    assert rows_of(table) == before == rows_of(old) and 1 < len(table.inputFiles()) <= files
    rows = row_positions(table, ["a", "b"]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 3001))
    order = [(r.a, r.b is not None, r.b or 0) for r in rows]
    assert order == sorted(order) and [r.file_no for r in rows] == sorted(r.file_no for r in rows)
    assert len({(r.a, r.b) for r in rows}) == len({(r.a, r.b, r.file_no) for r in rows})
    append_versioned(part, root)
    assert read_versioned(spark, root).count() == 3500


def test_a_file_holds_no_more_rows_than_one_task_can_sort(spark):
    root = new_run_folder(spark, "compaction-test")
    for i in range(6):
        append_versioned(spark.range(i, 3000, 6).select("id", F.lit("x" * 984).alias("text")).coalesce(1), root)
    before = rows_of(read_versioned(spark, root))
    table = compact(spark, root, ["id"], sort_bytes=1_000_000)  # 3 MB of rows that Parquet stores in a few KB
    assert rows_of(table) == before and len(table.inputFiles()) == 3


def test_positions_need_no_shuffle_or_sort_of_the_rows(spark):
    root = new_run_folder(spark, "compaction-test")
    for i in range(3):  # keys that are NULL come first, and some rows come twice
        append_versioned(spark.range(i, 300, 3).select(F.when(F.col("id") > 20, F.col("id") % 50).alias("a"), F.lit("x").alias("b")), root)
    table = compact(spark, root, ["a", "b"], file_bytes=500)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as if the table were large
        placed = row_positions(table, ["a", "b"])
        plan = placed._jdf.queryExecution().executedPlan().toString()
        rows = placed.orderBy("position").collect()
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan
    assert [r.position for r in rows] == list(range(1, 301)) and rows[-1].file_no > 1
    assert [r.a for r in rows] == sorted((r.a for r in table.collect()), key=lambda a: -1 if a is None else a)
