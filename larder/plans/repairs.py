"""Mending what a feed delivered wrong: stock files whose dates are written month first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import parse_day_first, parse_drop_folder, parse_month_first
from larder.functions.text import trim_spaces
from larder.operators.validate import clean_feed, rejected_rows, valid_rows
from larder.session import new_run_dir
from larder.sources.landing import landed_lines
from larder.sources.tables import read_source, read_table, write_table
from larder.specs import INVENTORY

REPAIRED_SCHEMA = T.StructType(
    [
        T.StructField("inventory_date", T.DateType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("qty_on_hand", T.IntegerType()),
        T.StructField("drop_date", T.DateType()),
        T.StructField("original_date", T.DateType()),
        T.StructField("repaired", T.BooleanType()),
    ]
)


def month_first_names(lines: DataFrame, date_col: str) -> DataFrame:
    """Names of the files written month first: read so, more of their dates are the day of their drop."""
    text, drop = trim_spaces(date_col), parse_drop_folder("drop_folder")
    dated = lines.groupBy("file_name").agg(
        F.count_if(parse_month_first(text) == drop).alias("month_first"), F.count_if(parse_day_first(text) == drop).alias("day_first")
    )
    return dated.where("month_first > day_first").select(F.col("file_name").alias("name"), F.lit(True).alias("swapped"))


def repair_month_first(lines: DataFrame) -> DataFrame:
    """Landed stock lines cleaned, with month and day of month-first files swapped beforehand.

    ``original_date`` is the date as it reads day first; ``repaired`` marks
    every line of a month-first file.
    """
    text = trim_spaces("inventory_date")
    names = month_first_names(lines, "inventory_date")
    marked = lines.join(names, F.col("file_name").eqNullSafe(F.col("name")), "left").withColumns(
        {
            "original_date": parse_day_first(text),
            "repaired": F.col("swapped").isNotNull(),
            "inventory_date": F.when(F.col("swapped"), F.regexp_replace(text, "^([0-9]{2})-([0-9]{2})-", "$2-$1-")).otherwise(text),
        }
    )
    return clean_feed(marked, INVENTORY, carry=["original_date", "repaired"])


def month_first_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stock lines, with the dates of month-first files read as they were meant.

    Misdated lines get their true day, and lines rejected for their date may
    turn out valid. What stays invalid is quarantined with its reason.
    """
    root = new_run_dir(spark, "month_first_repair")
    cleaned = repair_month_first(landed_lines(read_source(spark, tables_dir, "stock_drops"), INVENTORY))
    write_table(valid_rows(cleaned).select(REPAIRED_SCHEMA.names), f"{root}/silver_inventory_repaired", ["inventory_date"])
    write_table(rejected_rows(cleaned), f"{root}/quarantine_inventory")
    return read_table(spark, f"{root}/silver_inventory_repaired", REPAIRED_SCHEMA)


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

MONTH_FIRST_REPAIR_SQL = """
WITH t AS (
  SELECT file_name, nullif(trim(product_name, ' '), '') AS product_name, nullif(trim(store_id, ' '), '') AS store_id,
         CASE WHEN regexp_full_match(trim(inventory_qty, ' '), '-?[0-9]+') THEN TRY_CAST(trim(inventory_qty, ' ') AS INTEGER) END AS qty_on_hand,
         CASE WHEN regexp_full_match(drop_folder, '[0-9]{8}') THEN try_strptime(drop_folder, '%Y%m%d')::DATE END AS drop_date,
         CASE WHEN regexp_full_match(trim(inventory_date, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN trim(inventory_date, ' ') END AS d
  FROM stock_drops
), r AS (
  SELECT *, try_strptime(d, '%d-%m-%Y')::DATE AS day_first, try_strptime(d, '%m-%d-%Y')::DATE AS month_first FROM t
), m AS (
  SELECT *, count(*) FILTER (WHERE month_first = drop_date) OVER f > count(*) FILTER (WHERE day_first = drop_date) OVER f AS repaired
  FROM r WINDOW f AS (PARTITION BY file_name)
)
SELECT CASE WHEN repaired THEN month_first ELSE day_first END AS inventory_date, product_name, store_id, qty_on_hand, drop_date,
       day_first AS original_date, repaired
FROM m
WHERE CASE WHEN repaired THEN month_first ELSE day_first END IS NOT NULL AND product_name IS NOT NULL AND store_id IS NOT NULL
  AND qty_on_hand IS NOT NULL AND NOT coalesce(CASE WHEN repaired THEN month_first ELSE day_first END > drop_date, false)
"""
