"""Hand-built inputs for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.functions import parse_day_first, parse_drop_folder, parse_int, surrogate_key
from larder.operators.dimensions import build_dimension
from larder.operators.facts import build_fact, unresolved_rows
from larder.operators.gate import error_gate
from larder.operators.standardize import to_silver
from larder.operators.validate import clean_feed
from larder.plans.star import StarRefresh, ingest
from larder.sources.landing import landed_lines, read_landing_files
from larder.sources.tables import read_table, write_table
from larder.specs import INVENTORY, SALES

LINE_SCHEMA = "drop_folder string, file_name string, sale_date string, product_name string, store_id string, quantity_sold string"
STOCK_SCHEMA = "drop_folder string, file_name string, inventory_date string, product_name string, store_id string, inventory_qty string"


def test_strict_day_first_dates(spark):
    texts = ["04-03-2021", "31-02-2021", "2021-04-03", "3-4-2021", "03-04-21", " 04-03-2021", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [dt.date(2021, 3, 4)] + [None] * 7


def test_fail_mode_raises_on_bad_date(spark):
    df = spark.createDataFrame([("31-02-2021",)], "t string")
    with pytest.raises(PySparkException):
        df.select(parse_day_first("t", on_error="fail")).collect()


def test_strict_whole_numbers(spark):
    texts = ["007", "-4", " 12 ", "abc", "12.7", "1e2", "3000000000", "\t5", None, "+3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int("t")).collect()]
    assert got == [7, -4, 12, None, None, None, None, None, None, None]
    with pytest.raises(PySparkException):
        df.select(parse_int("t", on_error="fail")).collect()


def test_drop_folder_dates(spark):
    df = spark.createDataFrame([("20250228",), ("20250230",), ("2025022",)], "t string")
    assert [r[0] for r in df.select(parse_drop_folder("t")).collect()] == [dt.date(2025, 2, 28), None, None]


def test_surrogate_keys_are_stable_and_null_is_minus_one(spark):
    df = spark.createDataFrame([("small ring",), (None,)], "k string")
    keys = [r[0] for r in df.select(surrogate_key("k")).collect()]
    assert keys == [1057058498409699624, -1]
    again = df.repartition(3).select("k", surrogate_key("k").alias("s")).where("k is not null").first()["s"]
    assert again == keys[0]


def test_sales_keys_untouched_inventory_keys_trimmed(spark):
    sales = spark.createDataFrame(
        [("01", "f", "01-01-2024", " Tea ", "S1", "007")], LINE_SCHEMA
    )
    stock = spark.createDataFrame(
        [("01", "f", "01-01-2024", " Tea ", "S1  ", "5"), ("01", "f", "01-01-2024", "\tTea", "S1", "6")], STOCK_SCHEMA
    )
    s = to_silver(landed_lines(sales, SALES, False), SALES).first()
    assert (s["product_name"], s["qty_sold"]) == (" Tea ", "007")
    inv = [r["product_name"] for r in to_silver(landed_lines(stock, INVENTORY, False), INVENTORY).collect()]
    assert inv == ["Tea", "\tTea"]


def test_facts_drop_unsold_and_null_keys_and_keep_duplicates(spark):
    sales = spark.createDataFrame(
        [
            ("01", "f", "01-01-2024", "Tea", "S1", "1"),
            ("01", "f", "01-01-2024", "Tea", "S1", "1"),
            ("01", "f", "01-01-2024", "Salt", None, "2"),
            ("01", "f", "01-01-2024", "Salt", "S2", "3"),
        ],
        LINE_SCHEMA,
    )
    stock = spark.createDataFrame(
        [
            ("01", "f", "01-01-2024", "Coffee", "S1", "4"),  # product never sold
            ("01", "f", "01-01-2024", "Tea", "S2", "5"),  # both sold, never together: kept
            ("01", "f", "01-01-2024", "Tea", None, "6"),
        ],
        STOCK_SCHEMA,
    )
    silver_sales = to_silver(landed_lines(sales, SALES, False), SALES)
    silver_stock = to_silver(landed_lines(stock, INVENTORY, False), INVENTORY)
    dp = build_dimension(silver_sales, "product_name", "product_id")
    ds = build_dimension(silver_sales, "store_id", "store_key")
    assert ds.where(F.col("store_id").isNull()).first()["store_key"] == -1
    fact_sales = build_fact(silver_sales, dp, ds, "sale_date", ["qty_sold"])
    assert fact_sales.count() == 3
    fact_stock = build_fact(silver_stock, dp, ds, "inventory_date", ["qty_on_hand"])
    assert [r["qty_on_hand"] for r in fact_stock.collect()] == [5]
    reasons = sorted(r["drop_reason"] for r in unresolved_rows(silver_stock, dp, ds).collect())
    assert reasons == ["null_store", "product_not_sold"]


def test_bronze_overwrite_and_empty_guard(spark, scratch):
    lines = spark.createDataFrame([("01", "f", "01-01-2024", "Tea", "S1", "1")], LINE_SCHEMA)
    path = os.path.join(scratch, "bronze_sales")
    assert ingest(lines, SALES, path, dt.date(2024, 1, 1)) == 1
    assert ingest(lines, SALES, path, dt.date(2024, 1, 2)) == 1
    dates = {r[0] for r in read_table(spark, path, SALES.bronze_schema).select("load_date").collect()}
    assert dates == {dt.date(2024, 1, 2)}
    empty = spark.createDataFrame([], LINE_SCHEMA)
    assert ingest(empty, SALES, path, dt.date(2024, 1, 3)) is None
    assert read_table(spark, path, SALES.bronze_schema).first()["load_date"] == dt.date(2024, 1, 2)


def test_null_dates_survive_partitioned_write(spark, scratch):
    lines = spark.createDataFrame([("01", "f", "", "Tea", "S1", "1"), ("01", "f", "02-01-2024", "Tea", "S1", "1")], LINE_SCHEMA)
    silver = to_silver(landed_lines(lines, SALES, False), SALES)
    path = os.path.join(scratch, "silver")
    write_table(silver, path, ["sale_date"])
    back = read_table(spark, path, SALES.silver_schema)
    assert sorted((r["sale_date"] is None) for r in back.collect()) == [False, True]


def test_schema_drift_passes_through(spark):
    bronze = spark.createDataFrame([("01-01-2024", "Tea", "S1", "9", dt.date(2024, 1, 1))],
                                   "inventory_date string, product_name string, store_id string, qty string, load_date date")
    assert to_silver(bronze, INVENTORY).columns == bronze.columns
    sales = spark.createDataFrame([("01-01-2024", "Tea", "S1", "9")], "sale_date string, product_name string, store_id string, qty_sold string")
    assert to_silver(sales, SALES).columns == ["sale_date", "product_name", "store_id", "qty_sold"]


def test_cleaning_reasons_in_order(spark):
    rows = [
        ("20240105", "f", "31-02-2024", None, "S1", "abc"),  # bad date wins
        ("20240105", "f", "01-01-2024", "  ", "S1", "abc"),  # blank key
        ("20240105", "f", "01-01-2024", "Tea", "S1", "1.5"),
        ("20240105", "f", "06-01-2024", "Tea", "S1", "2"),  # after its drop
        ("20240105", "f", " 01-01-2024 ", " Tea ", "S1", " -3 "),  # valid return, padding trimmed
    ]
    cleaned = clean_feed(landed_lines(spark.createDataFrame(rows, LINE_SCHEMA), SALES), SALES).collect()
    assert [r["reject_reason"] for r in cleaned] == ["bad_date", "missing_key", "bad_quantity", "date_mismatch", None]
    assert (cleaned[-1]["product_name"], cleaned[-1]["qty_sold"]) == ("Tea", -3)


@pytest.mark.parametrize("bad,total,passed", [(10, 100, True), (11, 100, False), (0, 0, True)])
def test_error_gate_boundary(spark, bad, total, passed):
    rows = [("bad",)] * bad + [(None,)] * (total - bad)
    df = spark.createDataFrame(rows, "reject_reason string")
    assert error_gate(df, 0.1).first()["passed"] is passed


def test_csv_landing_binds_by_position(spark, scratch):
    drop = os.path.join(scratch, "sales", "20240101")
    os.makedirs(drop)
    with open(os.path.join(drop, "a.csv"), "w") as f:
        f.write("sale_date,product_name,store_id,quantity_sold\n01-01-2024, Tea ,S1,5\n02-01-2024,Salt\n")
    with open(os.path.join(scratch, "sales", "stray.csv"), "w") as f:
        f.write("sale_date,product_name,store_id,quantity_sold\n09-09-2024,X,S9,1\n")
    df = read_landing_files(spark, os.path.join(scratch, "sales"), SALES.landing_schema)
    rows = sorted(df.collect(), key=lambda r: r["sale_date"])
    assert [(r["drop_folder"], r["file_name"]) for r in rows] == [("20240101", "a.csv")] * 2
    assert rows[0]["product_name"] == " Tea "
    assert rows[1]["store_id"] is None


def test_second_delivery_doubles_facts_not_dimensions(spark, scratch):
    rows = [(folder, "same.csv", "01-01-2024", "Tea", "S1", "1") for folder in ("20240101", "20240102")]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    stock = spark.createDataFrame([], STOCK_SCHEMA)
    run = StarRefresh(spark, lines, stock, scratch, dt.date(2024, 1, 3))
    assert run.fact("fact_sales").count() == 2
    assert run.dimension("dim_product").count() == 1
