"""Stock analytics: daily levels, snapshots, cover, stock-outs, turnover.

Inventory lines are reduced to one level per day, store and product first
(newest drop wins, then the largest value), by aggregation. Everything else
works on that bounded daily grain or on sales pre-aggregated to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import month_start
from larder.operators.asof import asof_join
from larder.plans.cleaning import VALID_INVENTORY_SQL, VALID_SALES_SQL, valid_inventory, valid_sales

COVER_DAYS = 28


def daily_levels(inventory: DataFrame) -> DataFrame:
    """One level per (inventory_date, store_id, product_name): the newest drop's
    value, the largest if that drop gave several, with that drop's date."""
    best = F.max(F.struct(F.col("drop_date"), F.col("qty_on_hand")))
    return inventory.groupBy("inventory_date", "store_id", "product_name").agg(best.alias("_b")).select(
        "inventory_date",
        "store_id",
        "product_name",
        F.col("_b.qty_on_hand").alias("qty_on_hand"),
        F.col("_b.drop_date").alias("source_drop"),
    )


def daily_stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock per day, store and product from the inventory feed, newest drop winning."""
    return daily_levels(valid_inventory(spark, tables_dir))


def latest_levels(inventory: DataFrame) -> DataFrame:
    """The level of each store and product on its latest day, chosen as in :func:`daily_levels`.

    It comes straight from the inventory lines, so nothing is shuffled per day.
    """
    latest = F.max(F.struct("inventory_date", "drop_date", "qty_on_hand"))
    return inventory.groupBy("store_id", "product_name").agg(latest.alias("_l")).select(
        "store_id",
        "product_name",
        F.col("_l.inventory_date").alias("as_of_date"),
        F.col("_l.qty_on_hand").alias("qty_on_hand"),
    )


def latest_stock_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent known level of every product in every store."""
    return latest_levels(valid_inventory(spark, tables_dir))


def _daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_sales(spark, tables_dir).groupBy("store_id", "product_name", "sale_date").agg(
        F.sum(F.col("qty_sold").cast("bigint")).alias("units")
    )


def days_of_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days the latest stock lasts at the average daily units of the 28 days to it."""
    snap = latest_stock_snapshot(spark, tables_dir)
    sales = _daily_sales(spark, tables_dir)
    window = (
        (sales["sale_date"] <= snap["as_of_date"])
        & (sales["sale_date"] > F.date_sub(snap["as_of_date"], COVER_DAYS))
    )
    cond = [snap["store_id"] == sales["store_id"], snap["product_name"] == sales["product_name"], window]
    summed = snap.join(sales, cond, "left").groupBy(
        snap["store_id"], snap["product_name"], snap["as_of_date"], snap["qty_on_hand"]
    ).agg(F.coalesce(F.sum(sales["units"]), F.lit(0)).alias("_units"))
    avg = F.col("_units").cast("double") / F.lit(float(COVER_DAYS))
    cover = F.when(avg > 0, F.col("qty_on_hand").cast("double") / avg)
    return summed.select(
        "store_id", "product_name", "as_of_date", "qty_on_hand", avg.alias("avg_daily_units"), cover.alias("days_of_cover")
    )


def stockout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days each store and product showed no stock, and how many still sold."""
    out_days = daily_stock_levels(spark, tables_dir).where(F.col("qty_on_hand") <= 0).select(
        "store_id", "product_name", F.col("inventory_date").alias("day")
    )
    sold = _daily_sales(spark, tables_dir).where(F.col("units") > 0).select(
        "store_id", "product_name", F.col("sale_date").alias("day"), F.lit(True).alias("_sold")
    )
    joined = out_days.join(sold, ["store_id", "product_name", "day"], "left")
    return joined.groupBy("store_id", "product_name").agg(
        F.count(F.lit(1)).alias("stockout_days"),
        F.count("_sold").alias("stockout_days_with_sales"),
    )


def inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units sold per product against its average total stock held."""
    sold = valid_sales(spark, tables_dir).groupBy(month_start("sale_date").alias("month_start"), "product_name").agg(
        F.sum(F.col("qty_sold").cast("bigint")).alias("units_sold")
    )
    per_day = daily_stock_levels(spark, tables_dir).groupBy("inventory_date", "product_name").agg(
        F.sum(F.col("qty_on_hand").cast("bigint")).alias("_stock")
    )
    held = per_day.groupBy(month_start("inventory_date").alias("month_start"), "product_name").agg(
        F.avg("_stock").alias("avg_stock")
    )
    joined = sold.join(held, ["month_start", "product_name"], "full")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    turnover = F.when(F.col("avg_stock") > 0, units.cast("double") / F.col("avg_stock"))
    return joined.select("month_start", "product_name", units.alias("units_sold"), "avg_stock", turnover.alias("turnover"))


def stock_asof_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid sale with the last stock level known on or before its date."""
    sales = valid_sales(spark, tables_dir).select("sale_date", "store_id", "product_name", "qty_sold")
    levels = daily_stock_levels(spark, tables_dir).select(
        "store_id", "product_name", F.col("inventory_date").alias("stock_date"), F.col("qty_on_hand").alias("stock_qty")
    )
    joined = asof_join(sales, levels, ["store_id", "product_name"], "sale_date", "stock_date")
    return joined.select("sale_date", "store_id", "product_name", "qty_sold", "stock_date", "stock_qty")


def sold_stocked_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and product pairs seen only in sales, or only in stock reports."""
    sold = valid_sales(spark, tables_dir).groupBy("store_id", "product_name").agg(F.count(F.lit(1)).alias("_s"))
    stocked = valid_inventory(spark, tables_dir).groupBy("store_id", "product_name").agg(F.count(F.lit(1)).alias("_i"))
    joined = sold.join(stocked, ["store_id", "product_name"], "full")
    status = F.when(F.col("_i").isNull(), "sold_never_stocked").when(F.col("_s").isNull(), "stocked_never_sold")
    lines = F.coalesce(F.col("_s"), F.col("_i"))
    return joined.select("store_id", "product_name", status.alias("status"), lines.alias("lines")).where(
        F.col("status").isNotNull()
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

_LEVELS_SQL = f"""
SELECT inventory_date, store_id, product_name,
       arg_max(qty_on_hand, (drop_date, qty_on_hand)) AS qty_on_hand, max(drop_date) AS source_drop
FROM ({VALID_INVENTORY_SQL}) GROUP BY inventory_date, store_id, product_name
"""

DAILY_STOCK_LEVELS_SQL = _LEVELS_SQL

_SNAPSHOT_SQL = f"""
SELECT store_id, product_name, max(inventory_date) AS as_of_date,
       arg_max(qty_on_hand, inventory_date) AS qty_on_hand
FROM ({_LEVELS_SQL}) GROUP BY store_id, product_name
"""

LATEST_STOCK_SNAPSHOT_SQL = _SNAPSHOT_SQL

DAYS_OF_COVER_SQL = f"""
SELECT n.store_id, n.product_name, n.as_of_date, n.qty_on_hand,
       coalesce(sum(s.qty_sold), 0) / 28.0 AS avg_daily_units,
       CASE WHEN coalesce(sum(s.qty_sold), 0) > 0 THEN n.qty_on_hand / (coalesce(sum(s.qty_sold), 0) / 28.0) END
         AS days_of_cover
FROM ({_SNAPSHOT_SQL}) n
LEFT JOIN ({VALID_SALES_SQL}) s
  ON s.store_id = n.store_id AND s.product_name = n.product_name
 AND s.sale_date <= n.as_of_date AND s.sale_date > n.as_of_date - INTERVAL 28 DAYS
GROUP BY n.store_id, n.product_name, n.as_of_date, n.qty_on_hand
"""

STOCKOUT_DAYS_SQL = f"""
WITH o AS (SELECT store_id, product_name, inventory_date AS day FROM ({_LEVELS_SQL}) WHERE qty_on_hand <= 0),
s AS (SELECT store_id, product_name, sale_date AS day FROM ({VALID_SALES_SQL})
      GROUP BY ALL HAVING sum(qty_sold) > 0)
SELECT o.store_id, o.product_name, count(*)::BIGINT AS stockout_days, count(s.day)::BIGINT AS stockout_days_with_sales
FROM o LEFT JOIN s USING (store_id, product_name, day)
GROUP BY o.store_id, o.product_name
"""

INVENTORY_TURNOVER_SQL = f"""
WITH sold AS (
  SELECT date_trunc('month', sale_date)::DATE AS month_start, product_name, sum(qty_sold)::BIGINT AS units_sold
  FROM ({VALID_SALES_SQL}) GROUP BY ALL
), held AS (
  SELECT date_trunc('month', inventory_date)::DATE AS month_start, product_name, avg(stock) AS avg_stock
  FROM (SELECT inventory_date, product_name, sum(qty_on_hand) AS stock FROM ({_LEVELS_SQL}) GROUP BY ALL)
  GROUP BY ALL
)
SELECT month_start, product_name, coalesce(units_sold, 0)::BIGINT AS units_sold, avg_stock,
       CASE WHEN avg_stock > 0 THEN coalesce(units_sold, 0) / avg_stock END AS turnover
FROM sold FULL JOIN held USING (month_start, product_name)
"""

STOCK_ASOF_SALE_SQL = f"""
SELECT s.sale_date, s.store_id, s.product_name, s.qty_sold, l.inventory_date AS stock_date, l.qty_on_hand AS stock_qty
FROM ({VALID_SALES_SQL}) s
ASOF LEFT JOIN ({_LEVELS_SQL}) l
  ON s.store_id = l.store_id AND s.product_name = l.product_name AND s.sale_date >= l.inventory_date
"""

SOLD_STOCKED_GAPS_SQL = f"""
WITH s AS (SELECT store_id, product_name, count(*)::BIGINT AS n FROM ({VALID_SALES_SQL}) GROUP BY ALL),
i AS (SELECT store_id, product_name, count(*)::BIGINT AS n FROM ({VALID_INVENTORY_SQL}) GROUP BY ALL)
SELECT store_id, product_name,
       CASE WHEN i.n IS NULL THEN 'sold_never_stocked' ELSE 'stocked_never_sold' END AS status,
       coalesce(s.n, i.n) AS lines
FROM s FULL JOIN i USING (store_id, product_name)
WHERE s.n IS NULL OR i.n IS NULL
"""
