"""Loading the product CSV; the deliveries are made up for the test."""

import datetime as dt

from lakecheck.operators.products import load_products

HEADER = "Product_Key,Product_Name,Brand_Class,Product_Group,Product_Type,Unit_Cost,List_Price,Launch_Date,Discontinued,Variants,RD_Owner\n"


def load(spark, tmp_path, lines):
    (tmp_path / "products.csv").write_text(HEADER + lines, encoding="utf-8")
    silver = load_products(spark, str(tmp_path / "products.csv"), str(tmp_path / "silver"), str(tmp_path / "quarantine"))
    return [tuple(r) for r in silver.orderBy("product_key", "product_name").collect()], spark.read.parquet(str(tmp_path / "quarantine"))


def test_fields_are_cleaned_and_typed(spark, tmp_path):
    rows, _ = load(spark, tmp_path, (
        ' 007 ,"Cup, ""large""\nblue",PREMIUM,Toys,Mug,"1,50",-2.5,31/12/2020,Y,3,Ann\n'
        '8,Cup,,  ,Mug,1.,abc,2021-02-30,y,-1,\n'
        '8,Cup,,  ,Mug,1.,abc,2021-02-30,y,-1,\n'
        '8,Dish,,,,+4,1e3,2021-02-03,N,99999999999,\n'))
    assert rows == [
        (7, 'Cup, "large"\nblue', "premium", "Toys", "mug", 1.5, -2.5, dt.date(2020, 12, 31), True, 3, "Ann"),
        (8, "Cup", None, None, "mug", None, None, None, None, None, None),
        (8, "Dish", None, None, None, 4.0, None, dt.date(2021, 2, 3), False, None, None)]


def test_rows_without_a_usable_key_are_quarantined_as_delivered(spark, tmp_path):
    rows, quarantine = load(spark, tmp_path, "".join(f"{k}, Cup ,A,,,,,,,,\n" for k in ("N/A", "-1", "", "1" * 19, "9" * 18)))
    assert [r[0] for r in rows] == [int("9" * 18)]
    found = quarantine.select("Product_Key", "Product_Name").collect()
    assert {(r[0], r[1]) for r in found} == {(k, " Cup ") for k in ("N/A", "-1", None, "1" * 19)}
