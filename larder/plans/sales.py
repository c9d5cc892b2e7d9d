"""Sales analytics over the valid rows of the cleaned sales feed.

Every report aggregates first, at the grain it needs, and only then ranks,
joins or windows. Partial aggregation collapses a hot product or store
inside each map task, so what is shuffled is bounded by the number of groups,
not by the number of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import month_start, week_start
from larder.operators.asof import asof_join
from larder.operators.windows import ranks_within, running_total, share_before, top_k_per_group, trailing_days_sum
from larder.plans.cleaning import VALID_SALES_SQL, valid_sales
from larder.plans.products import _HISTORY_SQL, PRODUCTS_MASTER_SQL, latest_products, product_history
from larder.sources.tables import read_source


def _units() -> F.Column:
    return F.sum(F.col("qty_sold").cast("bigint"))


def region_of(store_id: str = "store_id") -> F.Column:
    """Characters 3 and 4 of a store id: 'ST03-0042' is region '03'."""
    return F.substring(F.col(store_id), 3, 2)


def weekly_units(sales: DataFrame) -> DataFrame:
    return sales.groupBy(week_start("sale_date").alias("week_start"), "product_name").agg(
        _units().alias("units"), F.count(F.lit(1)).alias("lines"), F.count_distinct("store_id").alias("stores")
    )


def weekly_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, lines and distinct stores per product per Monday-started week."""
    return weekly_units(valid_sales(spark, tables_dir))


def monthly_store_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, lines and distinct products per store per calendar month."""
    return valid_sales(spark, tables_dir).groupBy(month_start("sale_date").alias("month_start"), "store_id").agg(
        _units().alias("units"), F.count(F.lit(1)).alias("lines"), F.count_distinct("product_name").alias("products")
    )


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and lines by month and region with subtotals and the grand total.

    ``level`` is the grouping id: 2 when the month is rolled up, plus 1 when
    the region is.
    """
    sales = valid_sales(spark, tables_dir).select(
        month_start("sale_date").alias("month_start"), region_of().alias("region"), "qty_sold"
    )
    return sales.cube("month_start", "region").agg(
        F.grouping_id("month_start", "region").cast("int").alias("level"),
        _units().alias("units"),
        F.count(F.lit(1)).alias("lines"),
    ).select("month_start", "region", "level", "units", "lines")


def _store_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_sales(spark, tables_dir).groupBy("store_id", "product_name").agg(_units().alias("units"))


def top_products_per_store(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` products with most units in each store (ties by name)."""
    ranked = top_k_per_group(
        _store_product_units(spark, tables_dir), ["store_id"], [F.col("units").desc(), F.col("product_name")], k
    )
    return ranked.select("store_id", "rank", "product_name", "units")


def top_stores_per_product(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` stores with most units of each product, and their share."""
    units = _store_product_units(spark, tables_dir)
    totals = units.groupBy("product_name").agg(F.sum("units").alias("_total"))
    ranked = top_k_per_group(units, ["product_name"], [F.col("units").desc(), F.col("store_id")], k)
    share = F.try_divide(F.col("units").cast("double"), F.nullif(F.col("_total"), F.lit(0)).cast("double"))
    return ranked.join(totals, "product_name").select("product_name", "rank", "store_id", "units", share.alias("share"))


def _daily_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_sales(spark, tables_dir).groupBy("sale_date", "product_name").agg(_units().alias("units"))


def product_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product ranked by units on each sale date (rank and dense rank)."""
    ranked = ranks_within(_daily_product_units(spark, tables_dir), ["sale_date"], "units")
    return ranked.select("sale_date", "product_name", "units", "rank", "dense_rank")


def running_units_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units per product and their running total over time."""
    daily = _daily_product_units(spark, tables_dir)
    return running_total(daily, ["product_name"], "sale_date", "units", "cumulative_units").select(
        "product_name", "sale_date", "units", "cumulative_units"
    )


def moving_average_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-calendar-day moving average of daily units per store and product."""
    daily = valid_sales(spark, tables_dir).groupBy("store_id", "product_name", "sale_date").agg(_units().alias("units"))
    avg = trailing_days_sum(daily, ["store_id", "product_name"], "sale_date", "units", 7) / F.lit(7.0)
    return daily.select("store_id", "product_name", "sale_date", "units", avg.alias("avg_units_7d"))


def week_over_week_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's weekly units against the week before (0 when it had none)."""
    weekly = weekly_units(valid_sales(spark, tables_dir)).select("product_name", "week_start", "units")
    prev = weekly.select(
        "product_name", F.date_add("week_start", 7).alias("week_start"), F.col("units").alias("prev_units")
    )
    joined = weekly.join(prev, ["product_name", "week_start"], "left")
    prev_units = F.coalesce(F.col("prev_units"), F.lit(0)).cast("bigint")
    growth = F.try_divide((F.col("units") - prev_units).cast("double"), F.nullif(prev_units, F.lit(0)).cast("double"))
    return joined.select("product_name", "week_start", "units", prev_units.alias("prev_units"), growth.alias("growth"))


def store_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: first and last sale date, active days, units, products."""
    return valid_sales(spark, tables_dir).groupBy("store_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count_distinct("sale_date").alias("active_days"),
        _units().alias("units"),
        F.count_distinct("product_name").alias("products"),
    )


def abc_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class A, B or C by the share of all units sold by earlier-ranked products."""
    units = valid_sales(spark, tables_dir).groupBy("product_name").agg(_units().alias("units"))
    shared = share_before(units, [F.col("units").desc(), F.col("product_name").asc()], "units")
    cls = F.when(F.col("share_before") < 0.8, "A").when(F.col("share_before") < 0.95, "B").otherwise("C")
    return shared.select("product_name", "units", "share_before", cls.alias("class"))


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units, lines and products per category of the current product master.

    Sales are aggregated per month and product before the master is joined,
    so the join sees one row per product and month however hot a product is.
    """
    monthly = valid_sales(spark, tables_dir).groupBy(month_start("sale_date").alias("month_start"), "product_name").agg(
        _units().alias("units"), F.count(F.lit(1)).alias("lines")
    )
    master = latest_products(read_source(spark, tables_dir, "product_drops")).select("product_name", "category")
    joined = monthly.join(master, "product_name", "left")
    return joined.groupBy("month_start", "category").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct("product_name").alias("products"),
    )


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per category at the price valid on each sale date.

    Sales are reduced to units per product and day, then matched as of the
    sale day to the product's latest version that started before the day
    ended. Unmatched or NULL-priced days are unpriced and fall in category NULL.
    """
    daily = valid_sales(spark, tables_dir).groupBy("product_name", "sale_date").agg(_units().alias("units"))
    history = product_history(spark, tables_dir).select("product_name", "valid_from", "retail_price", "category")
    day_end = F.to_timestamp_ntz(F.date_add("sale_date", 1))
    matched = asof_join(
        daily.withColumn("_day_end", day_end),
        history,
        by=["product_name"],
        left_time="_day_end",
        right_time="valid_from",
        strict=True,
    )
    priced = F.col("retail_price").isNotNull()
    category = F.when(priced, F.col("category"))
    return (
        matched.select(
            month_start("sale_date").alias("month_start"),
            category.alias("category"),
            F.when(priced, F.col("units") * F.col("retail_price")).alias("revenue"),
            F.when(priced, F.col("units")).alias("priced"),
            F.when(~priced, F.col("units")).alias("unpriced"),
        )
        .groupBy("month_start", "category")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.coalesce(F.sum("priced"), F.lit(0)).cast("bigint").alias("priced_units"),
            F.coalesce(F.sum("unpriced"), F.lit(0)).cast("bigint").alias("unpriced_units"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

_V = f"({VALID_SALES_SQL})"

WEEKLY_SALES_ROLLUP_SQL = f"""
SELECT date_trunc('week', sale_date)::DATE AS week_start, product_name, sum(qty_sold)::BIGINT AS units,
       count(*)::BIGINT AS lines, count(DISTINCT store_id)::BIGINT AS stores
FROM {_V} GROUP BY ALL
"""

MONTHLY_STORE_ROLLUP_SQL = f"""
SELECT date_trunc('month', sale_date)::DATE AS month_start, store_id, sum(qty_sold)::BIGINT AS units,
       count(*)::BIGINT AS lines, count(DISTINCT product_name)::BIGINT AS products
FROM {_V} GROUP BY ALL
"""

SALES_CUBE_SQL = f"""
SELECT month_start, region, grouping(month_start, region)::INTEGER AS level, sum(qty_sold)::BIGINT AS units,
       count(*)::BIGINT AS lines
FROM (SELECT date_trunc('month', sale_date)::DATE AS month_start, substr(store_id, 3, 2) AS region, qty_sold
      FROM {_V})
GROUP BY CUBE (month_start, region)
"""

_SP_UNITS = f"(SELECT store_id, product_name, sum(qty_sold)::BIGINT AS units FROM {_V} GROUP BY ALL)"

TOP_PRODUCTS_PER_STORE_SQL = f"""
SELECT store_id, rank::INTEGER AS rank, product_name, units FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY units DESC, product_name) AS rank FROM {_SP_UNITS})
WHERE rank <= 3
"""

TOP_STORES_PER_PRODUCT_SQL = f"""
SELECT product_name, rank::INTEGER AS rank, store_id, units,
       CASE WHEN total <> 0 THEN units::DOUBLE / total END AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY units DESC, store_id) AS rank,
         sum(units) OVER (PARTITION BY product_name) AS total FROM {_SP_UNITS})
WHERE rank <= 5
"""

_DP_UNITS = f"(SELECT sale_date, product_name, sum(qty_sold)::BIGINT AS units FROM {_V} GROUP BY ALL)"

PRODUCT_DAILY_RANK_SQL = f"""
SELECT sale_date, product_name, units,
       rank() OVER (PARTITION BY sale_date ORDER BY units DESC)::INTEGER AS rank,
       dense_rank() OVER (PARTITION BY sale_date ORDER BY units DESC)::INTEGER AS dense_rank
FROM {_DP_UNITS}
"""

RUNNING_UNITS_PER_PRODUCT_SQL = f"""
SELECT product_name, sale_date, units,
       sum(units) OVER (PARTITION BY product_name ORDER BY sale_date)::BIGINT AS cumulative_units
FROM {_DP_UNITS}
"""

MOVING_AVERAGE_7D_SQL = f"""
SELECT store_id, product_name, sale_date, units,
       sum(units) OVER (PARTITION BY store_id, product_name ORDER BY sale_date
                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS avg_units_7d
FROM (SELECT store_id, product_name, sale_date, sum(qty_sold)::BIGINT AS units FROM {_V} GROUP BY ALL)
"""

_WEEKLY = f"""(SELECT date_trunc('week', sale_date)::DATE AS week_start, product_name, sum(qty_sold)::BIGINT AS units
FROM {_V} GROUP BY ALL)"""

WEEK_OVER_WEEK_GROWTH_SQL = f"""
SELECT w.product_name, w.week_start, w.units, coalesce(p.units, 0)::BIGINT AS prev_units,
       CASE WHEN coalesce(p.units, 0) <> 0 THEN (w.units - p.units)::DOUBLE / p.units END AS growth
FROM {_WEEKLY} w LEFT JOIN {_WEEKLY} p
  ON p.product_name = w.product_name AND p.week_start + INTERVAL 7 DAYS = w.week_start
"""

STORE_ACTIVITY_SUMMARY_SQL = f"""
SELECT store_id, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       count(DISTINCT sale_date)::BIGINT AS active_days, sum(qty_sold)::BIGINT AS units,
       count(DISTINCT product_name)::BIGINT AS products
FROM {_V} GROUP BY store_id
"""

ABC_CLASSIFICATION_SQL = f"""
SELECT product_name, units, share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS class
FROM (
  SELECT product_name, units,
         coalesce(sum(units) OVER (ORDER BY units DESC, product_name
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE
           / sum(units) OVER () AS share_before
  FROM (SELECT product_name, sum(qty_sold)::BIGINT AS units FROM {_V} GROUP BY ALL))
"""

CATEGORY_SALES_SQL = f"""
SELECT date_trunc('month', s.sale_date)::DATE AS month_start, m.category, sum(s.qty_sold)::BIGINT AS units,
       count(*)::BIGINT AS lines, count(DISTINCT s.product_name)::BIGINT AS products
FROM {_V} s LEFT JOIN ({PRODUCTS_MASTER_SQL}) m USING (product_name)
GROUP BY ALL
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH h AS ({_HISTORY_SQL}),
priced AS (
  SELECT s.sale_date, s.qty_sold,
         (SELECT h.retail_price FROM h WHERE h.product_name = s.product_name
            AND h.valid_from < s.sale_date + INTERVAL 1 DAY ORDER BY h.valid_from DESC LIMIT 1) AS price,
         (SELECT h.category FROM h WHERE h.product_name = s.product_name
            AND h.valid_from < s.sale_date + INTERVAL 1 DAY ORDER BY h.valid_from DESC LIMIT 1) AS cat
  FROM {_V} s
)
SELECT date_trunc('month', sale_date)::DATE AS month_start,
       CASE WHEN price IS NOT NULL THEN cat END AS category,
       sum(CASE WHEN price IS NOT NULL THEN qty_sold * price END) AS revenue,
       coalesce(sum(CASE WHEN price IS NOT NULL THEN qty_sold END), 0)::BIGINT AS priced_units,
       coalesce(sum(CASE WHEN price IS NULL THEN qty_sold END), 0)::BIGINT AS unpriced_units
FROM priced GROUP BY ALL
"""
