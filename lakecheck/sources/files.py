"""Readers for raw and lake tables.

All readers are lazy: filters and projections applied afterwards reach the
file scan (Parquet predicate pushdown, column pruning, partition pruning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet with its stored schema, or with an explicit one."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current contents of the table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_lake_table(spark: SparkSession, path_or_name: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of a lake table, by path or by catalog name.

    A name without a path separator is looked up in the session catalog.
    """
    if "/" not in path_or_name and ":" not in path_or_name:
        return spark.table(path_or_name)
    return spark.read.format(fmt).load(path_or_name)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header line.  Without a schema every column is a string."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header line and let Spark infer column types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def scan_json_documents(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON files whose documents may span lines; one nested row per document."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def run_filter(run: str | list[str], run_column: str = "run_path") -> Column:
    """Predicate selecting one delivery (or several) by its run folder name."""
    if isinstance(run, str):
        return F.col(run_column) == F.lit(run)
    return F.col(run_column).isin(list(run))


def scan_run(bronze: DataFrame, run: str, run_column: str = "run_path") -> DataFrame:
    """The delivery of one run: the rows a bronze table received in that run.

    Works for bronze tables partitioned by the run column (partition pruning)
    and for flat tables carrying it as a column (pushed-down filter; bronze rows
    are written in run order, so row-group statistics skip most of the file).
    """
    return bronze.where(run_filter(run, run_column))
