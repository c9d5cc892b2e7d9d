"""Where stock should be: a daily table of units and stock, orders, transfers between stores, ageing, and two views of stock compared.

Sales and stock lines are reduced to one row per day, store and product, or
per store and product, before anything is joined or put in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.asof import asof_join
from larder.operators.validate import valid_rows
from larder.plans.cleaning import UNIFIED_SALES_SQL, VALID_SALES_SQL, cleaned_api_orders, valid_inventory, valid_sales
from larder.plans.events import UNIQUE_EVENTS_SQL, unique_events
from larder.plans.insights import demand_forecast
from larder.plans.ledger import STOCK_LEDGER_DAILY_SQL, shelf_events, stock_ledger_daily
from larder.plans.products import PRODUCT_HISTORY_SCD2_SQL, product_history
from larder.plans.sales import region_of
from larder.plans.stock import DAILY_STOCK_LEVELS_SQL, LATEST_STOCK_SNAPSHOT_SQL, daily_stock_levels, latest_levels, latest_stock_snapshot
from larder.session import new_run_dir
from larder.sources.tables import read_table, write_table

PAIR = ["store_id", "product_name"]

MART_SCHEMA = T.StructType(
    [
        T.StructField("business_date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("store_units", T.LongType()),
        T.StructField("online_units", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("stock_on_hand", T.IntegerType()),
    ]
)


def store_product_daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units by channel, revenue and stock per day, store and product, written by day.

    Store sales, orders and stock lines are stacked and reduced together, so a
    busy product is summed up before it is shuffled. Units sell at the price
    valid on their day; revenue is NULL where no sale has a price.
    """
    none = F.lit(None)

    def lines(rows: DataFrame, date: str, store: F.Column = none, online: F.Column = none, stock: F.Column = none) -> DataFrame:
        return rows.select(
            F.col(date).alias("business_date"), *PAIR, store.cast("bigint").alias("store"), online.cast("bigint").alias("online"),
            stock.cast("struct<drop_date: date, qty: int>").alias("stock"),
        )

    sold = F.col("qty_sold")
    stacked = (
        lines(valid_sales(spark, tables_dir), "sale_date", store=sold)
        .unionByName(lines(valid_rows(cleaned_api_orders(spark, tables_dir)), "sale_date", online=sold))
        .unionByName(lines(valid_inventory(spark, tables_dir), "inventory_date", stock=F.struct("drop_date", "qty_on_hand")))
    )
    daily = stacked.groupBy("business_date", *PAIR).agg(
        F.coalesce(F.sum("store"), F.lit(0)).alias("store_units"),
        F.coalesce(F.sum("online"), F.lit(0)).alias("online_units"),
        F.count(F.coalesce("store", "online")).alias("sales"),
        F.max("stock").alias("stock"),  # the newest drop's level, the largest if it gave several
    )
    prices = product_history(spark, tables_dir).select("product_name", "valid_from", "retail_price")
    day_end = F.to_timestamp_ntz(F.date_add("business_date", 1))
    priced = asof_join(daily.withColumn("day_end", day_end), prices, ["product_name"], "day_end", "valid_from", strict=True)
    revenue = F.when(F.col("sales") > 0, (F.col("store_units") + F.col("online_units")) * F.col("retail_price"))
    mart = priced.select("business_date", *PAIR, "store_units", "online_units", revenue.alias("revenue"), F.col("stock.qty").alias("stock_on_hand"))
    path = f"{new_run_dir(spark, 'store_product_daily_mart')}/gold_store_product_daily"
    write_table(mart, path, ["business_date"])
    return read_table(spark, path, MART_SCHEMA)


def replenishment_plan(spark: SparkSession, tables_dir: str, cutoff: str = "2025-12-04", caution: float = 0.75) -> DataFrame:
    """Units each store should order per product to last through the 28 days from ``cutoff``.

    That is the forecast demand less the last stock reported before the cutoff,
    in whole units. ``caution`` is passed to the forecast: 1 orders for the
    mean demand, less for the demand of a typical shelf.
    """
    demand = demand_forecast(spark, tables_dir, cutoff, caution=caution).groupBy(*PAIR).agg(F.sum("forecast_units").alias("expected_units"))
    earlier = valid_inventory(spark, tables_dir).where(F.col("inventory_date") < F.lit(dt.date.fromisoformat(cutoff)))
    stock = latest_levels(earlier).select(*PAIR, F.col("as_of_date").alias("stock_date"), F.col("qty_on_hand").alias("stock_on_hand"))
    missing = F.col("expected_units") - F.greatest(F.coalesce("stock_on_hand", F.lit(0)), F.lit(0))
    order = F.greatest(F.ceil(missing), F.lit(0)).cast("bigint")
    return demand.join(stock, PAIR, "left").select(*PAIR, "expected_units", "stock_date", "stock_on_hand", order.alias("order_units"))


def stock_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported stock level against the shelf level that store events last gave by that day."""
    reported = daily_stock_levels(spark, tables_dir).select("inventory_date", *PAIR, "qty_on_hand")
    ledger = stock_ledger_daily(spark, tables_dir).select(*PAIR, F.col("stock_date").alias("ledger_date"), F.col("closing_level").alias("ledger_level"))
    matched = asof_join(reported, ledger, PAIR, "inventory_date", "ledger_date")
    difference = (F.col("qty_on_hand") - F.col("ledger_level")).alias("difference")
    return matched.select("inventory_date", *PAIR, "qty_on_hand", "ledger_date", "ledger_level", difference)


def stock_transfer_plan(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Which stores send how many surplus units of a product to stores of their region that would run short.

    A store needs what it sold in the ``days`` up to its latest stock report.
    Surplus units and missing units are each lined up, largest store first,
    and the lines are laid side by side. Between two neighbouring ends of a
    store's stretch, on either line, units go from one store to one other: no
    store is ever compared with another.
    """
    latest = latest_stock_snapshot(spark, tables_dir)
    sold = valid_sales(spark, tables_dir).groupBy(*PAIR, "sale_date").agg(F.sum(F.col("qty_sold").cast("bigint")).alias("units"))
    lately = (F.col("sale_date") <= F.col("as_of_date")) & (F.col("sale_date") > F.date_sub("as_of_date", days))
    needs = latest.join(sold, PAIR, "left").groupBy(*PAIR, "qty_on_hand").agg(F.greatest(F.coalesce(F.sum(F.when(lately, F.col("units"))), F.lit(0)), F.lit(0)).alias("need"))
    spare = F.greatest("qty_on_hand", F.lit(0)) - F.col("need")
    group = ["region", "product_name"]
    stores = needs.select(region_of().alias("region"), *PAIR, (spare > 0).alias("sends"), F.abs(spare).alias("units")).where("units > 0")
    line = Window.partitionBy(*group, "sends").orderBy(F.desc("units"), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = stores.withColumn("end", F.sum("units").over(line))
    order = Window.partitionBy(*group).orderBy("end", "sends")
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    return (
        ends.select(
            *group,
            F.first(F.when(F.col("sends"), F.col("store_id")), ignorenulls=True).over(onwards).alias("from_store"),
            F.first(F.when(~F.col("sends"), F.col("store_id")), ignorenulls=True).over(onwards).alias("to_store"),
            (F.col("end") - F.lag("end", 1, 0).over(order)).alias("units"),
        )
        .where("units > 0 and from_store is not null and to_store is not null")
        .select(*group, "from_store", "to_store", "units")
    )


def shelf_stock_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old the units on each shelf are, if the oldest sell first.

    What is left are then the last units restocked: those younger than 30 days
    first, older ones up to the shelf's level, and units that no restock
    explains. Sums per age are all it takes, so no shelf's history is sorted.
    Ages run to the latest event of all stores.
    """
    events = shelf_events(spark, tables_dir)
    at = F.struct("event_ts", "event_id")
    counts = events.where("event_type = 'count'").groupBy(*PAIR).agg(F.max(F.struct(at.alias("at"), "qty")).alias("counted"))
    now = unique_events(spark, tables_dir).agg(F.max("event_ts").alias("now"))
    restocked = (F.col("event_type") == "restock") & (F.col("qty") > 0)

    def restocks(low: int, high: int | None) -> F.Column:
        old = F.col("event_ts") <= F.col("now") - F.make_dt_interval(F.lit(low))
        young = F.lit(True) if high is None else F.col("event_ts") > F.col("now") - F.make_dt_interval(F.lit(high))
        return F.coalesce(F.sum(F.when(restocked & old & young, F.col("qty"))), F.lit(0))

    since_count = F.col("counted").isNull() | (at > F.col("counted.at"))
    shelves = events.join(counts, PAIR, "left").join(F.broadcast(now)).groupBy(*PAIR).agg(
        (F.coalesce(F.max("counted.qty"), F.lit(0)) + F.coalesce(F.sum(F.when(since_count, F.col("moved"))), F.lit(0))).alias("level"),
        restocks(0, 30).alias("young"),
        restocks(30, 90).alias("middle"),
        restocks(90, None).alias("old"),
    )
    upto = {"young": F.col("young"), "middle": F.col("young") + F.col("middle"), "old": F.col("young") + F.col("middle") + F.col("old")}
    covered = {name: F.least("level", total) for name, total in upto.items()}
    return shelves.where("level > 0").select(
        *PAIR,
        "level",
        covered["young"].alias("units_under_30d"),
        (covered["middle"] - covered["young"]).alias("units_30_to_90d"),
        (covered["old"] - covered["middle"]).alias("units_from_90d"),
        (F.col("level") - covered["old"]).alias("units_unknown"),
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

STORE_PRODUCT_DAILY_MART_SQL = f"""
WITH sold AS (
  SELECT s.sale_date AS business_date, s.store_id, s.product_name, s.qty_sold, s.order_ref,
         (SELECT h.retail_price FROM ({PRODUCT_HISTORY_SCD2_SQL}) h WHERE h.product_name = s.product_name
            AND h.valid_from < s.sale_date + INTERVAL 1 DAY ORDER BY h.valid_from DESC LIMIT 1) AS price
  FROM ({UNIFIED_SALES_SQL}) s
), units AS (
  SELECT business_date, store_id, product_name, coalesce(sum(qty_sold) FILTER (WHERE order_ref IS NULL), 0)::BIGINT AS store_units,
         coalesce(sum(qty_sold) FILTER (WHERE order_ref IS NOT NULL), 0)::BIGINT AS online_units, sum(qty_sold * price) AS revenue
  FROM sold GROUP BY ALL
), held AS (
  SELECT inventory_date AS business_date, store_id, product_name, qty_on_hand AS stock_on_hand FROM ({DAILY_STOCK_LEVELS_SQL})
)
SELECT business_date, store_id, product_name, coalesce(store_units, 0) AS store_units, coalesce(online_units, 0) AS online_units,
       revenue, stock_on_hand
FROM units FULL JOIN held USING (business_date, store_id, product_name)
"""

STOCK_FEED_RECONCILIATION_SQL = f"""
SELECT s.inventory_date, s.store_id, s.product_name, s.qty_on_hand, l.stock_date AS ledger_date, l.closing_level AS ledger_level,
       s.qty_on_hand - l.closing_level AS difference
FROM ({DAILY_STOCK_LEVELS_SQL}) s ASOF LEFT JOIN ({STOCK_LEDGER_DAILY_SQL}) l
  ON s.store_id = l.store_id AND s.product_name = l.product_name AND s.inventory_date >= l.stock_date
"""

STOCK_TRANSFER_PLAN_SQL = f"""
WITH spare AS (
  SELECT substr(n.store_id, 3, 2) AS region, n.product_name, n.store_id,
         greatest(n.qty_on_hand, 0) - greatest(coalesce(sum(s.qty_sold), 0), 0) AS units
  FROM ({LATEST_STOCK_SNAPSHOT_SQL}) n LEFT JOIN ({VALID_SALES_SQL}) s
    ON s.store_id = n.store_id AND s.product_name = n.product_name
   AND s.sale_date <= n.as_of_date AND s.sale_date > n.as_of_date - INTERVAL 28 DAYS
  GROUP BY n.product_name, n.store_id, n.qty_on_hand
), ends AS (
  SELECT *, sum(abs(units)) OVER (PARTITION BY region, product_name, units > 0 ORDER BY abs(units) DESC, store_id) AS e
  FROM spare WHERE units <> 0
)
SELECT a.region, a.product_name, a.store_id AS from_store, b.store_id AS to_store,
       (least(a.e, b.e) - greatest(a.e - a.units, b.e + b.units))::BIGINT AS units
FROM ends a JOIN ends b ON a.region = b.region AND a.product_name = b.product_name AND a.units > 0 AND b.units < 0
WHERE least(a.e, b.e) > greatest(a.e - a.units, b.e + b.units)
"""

SHELF_STOCK_AGEING_SQL = f"""
WITH level AS (
  SELECT store_id, product_name, arg_max(closing_level, stock_date) AS level FROM ({STOCK_LEDGER_DAILY_SQL}) GROUP BY ALL
), u AS (FROM ({UNIQUE_EVENTS_SQL})), restock AS (
  SELECT store_id, trim(product_name, ' ') AS product_name, qty, (SELECT max(event_ts) FROM u) - event_ts AS age,
         sum(qty) OVER (PARTITION BY store_id, trim(product_name, ' ') ORDER BY event_ts DESC, event_id DESC) AS upto
  FROM u WHERE event_type = 'restock' AND qty > 0
), used AS (
  SELECT l.store_id, l.product_name, l.level, r.age, greatest(least(r.qty, l.level - (r.upto - r.qty)), 0) AS units
  FROM level l LEFT JOIN restock r USING (store_id, product_name) WHERE l.level > 0
)
SELECT store_id, product_name, level,
       coalesce(sum(units) FILTER (WHERE age < INTERVAL 30 DAYS), 0)::BIGINT AS units_under_30d,
       coalesce(sum(units) FILTER (WHERE age >= INTERVAL 30 DAYS AND age < INTERVAL 90 DAYS), 0)::BIGINT AS units_30_to_90d,
       coalesce(sum(units) FILTER (WHERE age >= INTERVAL 90 DAYS), 0)::BIGINT AS units_from_90d,
       (level - coalesce(sum(units), 0))::BIGINT AS units_unknown
FROM used GROUP BY store_id, product_name, level
"""
