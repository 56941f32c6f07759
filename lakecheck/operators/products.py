"""Product master data: from the delivered CSV to a typed silver table and a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.sinks.writers import write_overwrite

USABLE_KEY = r"\A[0-9]{1,18}\z"


def _field(name: str) -> Column:
    """A delivered field without the spaces around it; an empty one is NULL."""
    return F.nullif(F.trim(F.col(name)), F.lit(""))


def _amount(name: str) -> Column:
    """A number with an optional sign and an optional fraction after a point or a comma."""
    text = _field(name)
    return F.when(text.rlike(r"\A[+-]?[0-9]+([.,][0-9]+)?\z"), F.translate(text, ",", ".").try_cast("double"))


def _day(name: str) -> Column:
    """A date written as yyyy-MM-dd or dd/MM/yyyy."""
    text = _field(name)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd")).when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(text, "dd/MM/yyyy"))


def type_products(delivered: DataFrame) -> DataFrame:
    """Clean and type the delivered text fields; a value that does not fit its column is NULL."""
    discontinued, variants = _field("Discontinued"), _field("Variants")
    return delivered.select(
        _field("Product_Key").try_cast("bigint").alias("product_key"),
        _field("Product_Name").alias("product_name"),
        F.lower(_field("Brand_Class")).alias("brand_class"),
        _field("Product_Group").alias("product_group"),
        F.lower(_field("Product_Type")).alias("product_type"),
        _amount("Unit_Cost").alias("unit_cost"),
        _amount("List_Price").alias("list_price"),
        _day("Launch_Date").alias("launch_date"),
        F.when(discontinued == "Y", True).when(discontinued == "N", False).alias("discontinued"),
        F.when(variants.rlike(r"\A[0-9]+\z"), variants.try_cast("int")).alias("variants"),
        _field("RD_Owner").alias("rd_owner"),
    )


def load_products(spark: SparkSession, csv_path: str, silver_path: str, quarantine_path: str) -> DataFrame:
    """Load a product CSV into silver and return the silver table.

    Rows whose key is not a number of 1 to 18 digits go to quarantine with their fields
    as delivered.  Equal rows are stored once; different rows that share a key all stay.
    Fields may hold commas, line breaks and doubled quotes.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
    delivered = reader.csv(csv_path)
    usable = F.coalesce(_field("Product_Key").rlike(USABLE_KEY), F.lit(False))
    write_overwrite(delivered.where(~usable), quarantine_path)
    write_overwrite(type_products(delivered.where(usable)).distinct(), silver_path)
    return spark.read.parquet(silver_path)
