"""Physical plans: scans read only needed columns, no Python or cartesian steps."""

from __future__ import annotations

import datetime as dt

from larder.plans import audits, cleaning, sales, star, stock


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_rollup_prunes_columns_and_stays_in_the_jvm(spark, small_tables):
    plan = _plan(sales.weekly_sales_rollup(spark, small_tables))
    assert "ReadSchema: struct<drop_folder:string,sale_date:string,product_name:string,store_id:string,quantity_sold:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_dimension_scan_reads_one_column(spark, small_tables):
    run = star.refresh(spark, small_tables, None, "null", "plan_test")
    silver = run.silver(star.SALES)
    plan = _plan(silver.select("product_name").distinct())
    assert "ReadSchema: struct<product_name:string>" in plan


def test_silver_date_filter_prunes_partitions(spark, small_tables):
    run = star.refresh(spark, small_tables, None, "null", "plan_test")
    silver = run.silver(star.SALES)
    plan = _plan(silver.where("sale_date = date'2024-03-01'"))
    assert "PartitionFilters: [isnotnull(sale_date" in plan


def test_cleaning_is_one_projection_without_shuffle(spark, small_tables):
    plan = _plan(cleaning.valid_sales(spark, small_tables))
    assert "Exchange" not in plan


def test_repeated_lines_are_spread_before_they_are_counted(spark, small_tables):
    steps = _plan(audits.repeated_sales_lines(spark, small_tables))
    assert steps.count("Exchange") == 1 and steps.rindex("HashAggregate") < steps.index("Exchange")


def test_latest_levels_need_no_shuffle_per_day(spark):
    day = lambda n: dt.date(2025, 1, n)  # made-up lines: the newest drop counts on the latest day, then the largest level
    rows = [("S1", "tea", day(1), day(9), 50), ("S1", "tea", day(2), day(3), 40), ("S1", "tea", day(2), day(4), 5), ("S1", "tea", day(2), day(4), 7)]
    levels = stock.latest_levels(spark.createDataFrame(rows, "store_id string, product_name string, inventory_date date, drop_date date, qty_on_hand int"))
    assert _plan(levels).count("Exchange") == 1
    assert [tuple(r) for r in levels.collect()] == [("S1", "tea", day(2), 7)]
