"""Loads that meet empty, malformed or shrinking input, and jobs with open answers."""

from __future__ import annotations

import datetime as dt

import pytest

from larder.plans import cleaning, star
from larder.sources.tables import write_table
from larder.specs import SALES

LINES = "drop_folder string, file_name string, sale_date string, product_name string, store_id string, quantity_sold string"


def sales_line(folder, date="01-03-2025", qty="2", file="a.csv"):
    return (folder, file, date, "Tea", "ST01-0001", qty)


def test_a_partitioned_write_without_rows_counts_none(spark, scratch):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert write_table(df.where("a > 5"), f"{scratch}/t", ["a"]) == 0
    assert write_table(df, f"{scratch}/t", ["a"]) == 1


def test_backfill_empties_a_date_that_lost_its_rows_and_no_other(spark, scratch):
    columns = ["sale_date", "product_name", "store_id", "qty_sold", "drop_date"]
    spark.createDataFrame([sales_line("20250310", "02-03-2025")], LINES).write.parquet(f"{scratch}/sales_drops.parquet")
    day = lambda d: (dt.date(2025, *d), "Tea", "ST01-0001", 9, dt.date(2025, 3, 10))
    old = spark.createDataFrame([day((3, 1)), day((3, 2)), day((4, 1))], "sale_date date, product_name string, store_id string, qty_sold int, drop_date date")
    write_table(old.select(*columns), f"{scratch}/table", ["sale_date"])
    got = cleaning.sales_backfill_range(spark, scratch, table_path=f"{scratch}/table")
    assert [(r.sale_date.day, r.qty_sold) for r in got.collect()] == [(2, 2)]
    stored = spark.read.schema(old.schema).parquet(f"{scratch}/table")
    assert sorted((str(r.sale_date), r.qty_sold) for r in stored.collect()) == [("2025-03-02", 2), ("2025-04-01", 9)]


def test_a_stock_feed_without_quantities_reaches_silver_unchanged(spark, scratch):
    lines = spark.createDataFrame([("20250301", "a.csv", "1-3-2025", " Tea ", "S1")], "drop_folder string, file_name string, inventory_date string, product_name string, store_id string")
    lines.write.parquet(f"{scratch}/stock_drops.parquet")
    spark.createDataFrame([], LINES).write.parquet(f"{scratch}/sales_drops.parquet")
    silver = star.inventory_to_silver(spark, scratch, dt.date(2025, 3, 2))
    assert [r.asDict() for r in silver.collect()] == [
        {"inventory_date": "1-3-2025", "product_name": " Tea ", "store_id": "S1", "load_date": dt.date(2025, 3, 2)}
    ]
