"""Shelf stock by the event ledger: levels per day, and what each count found.

Per store and product, events apply in event order from level 0: a count sets
the level, restocks and returns add to it, sales take from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import trim_spaces
from larder.plans.events import UNIQUE_EVENTS_SQL, unique_events

PAIR = ["store_id", "product_name"]
_ORDER = ["event_ts", "event_id"]


def shelf_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that move or count stock, with the units that each moved."""
    qty = F.col("qty").cast("bigint")
    moved = F.when(F.col("event_type") == "sale", -qty).when(F.col("event_type") == "count", 0).otherwise(qty)
    return (
        unique_events(spark, tables_dir)
        .where(F.col("event_type").isin("sale", "return", "restock", "count"))
        .where("store_id is not null and product_name is not null and qty is not null")
        .select(*_ORDER, "store_id", trim_spaces("product_name").alias("product_name"), "event_type", "qty", moved.alias("moved"))
    )


def ledger_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that move or count stock, with ``moved`` units and the level before and after each.

    The level after an event is the last counted quantity plus what moved
    since. Both come from running values over one sort per store and product.
    """
    events = shelf_events(spark, tables_dir)
    until_now = Window.partitionBy(*PAIR).orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    before = until_now.rowsBetween(Window.unboundedPreceding, -1)
    is_count = F.col("event_type") == "count"
    counted = F.when(is_count, F.struct("event_ts", (F.col("qty") - F.col("total")).alias("base")))
    return (
        events.withColumn("total", F.sum("moved").over(until_now))
        .withColumn("count_now", F.last(counted, ignorenulls=True).over(until_now))
        .withColumn("count_before", F.last(counted, ignorenulls=True).over(before))
        .withColumn("level", F.col("total") + F.coalesce(F.col("count_now.base"), F.lit(0)))
        .withColumn("level_before", F.col("total") - F.col("moved") + F.coalesce(F.col("count_before.base"), F.lit(0)))
    )


def stock_ledger_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level after each day's last event, and whether the shelf was counted that day."""
    return ledger_events(spark, tables_dir).groupBy(*PAIR, F.to_date("event_ts").alias("stock_date")).agg(
        F.max_by("level", F.struct(*_ORDER)).alias("closing_level"),
        F.bool_or(F.col("event_type") == "count").alias("counted"),
    )


def shelf_count_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count after a pair's first one, against the level expected just before it."""
    return (
        ledger_events(spark, tables_dir)
        .where((F.col("event_type") == "count") & F.col("count_before").isNotNull())
        .select(
            "event_id",
            *PAIR,
            F.col("event_ts").alias("count_ts"),
            F.col("count_before.event_ts").alias("previous_count_ts"),
            F.col("level_before").alias("expected_level"),
            F.col("qty").alias("counted_qty"),
            (F.col("qty") - F.col("level_before")).alias("variance"),
        )
    )


def restock_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restock between two counts with nothing but sales around it: booked against counted units.

    Sales, by far most events, are only summed: within each day, and over days
    from one row a day. The few other events of a shelf are then lined up, and
    a count, a restock and a count in a row are one check.
    """
    day = [*PAIR, "day"]
    events = shelf_events(spark, tables_dir).withColumn("day", F.to_date("event_ts")).withColumn("sold", F.expr("if(event_type = 'sale', -moved, 0)"))
    earlier = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*day).agg(F.sum("sold").alias("sold_today")).select(*day, F.coalesce(F.sum("sold_today").over(earlier), F.lit(0)).alias("sold_before"))
    today = Window.partitionBy(*day).orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    others = events.withColumn("sold", F.sum("sold").over(today)).where("event_type != 'sale'").join(days, day)
    line = Window.partitionBy(*PAIR).orderBy(*_ORDER)
    event = F.struct("event_type", "event_id", "qty", (F.col("sold") + F.col("sold_before")).alias("sold"))
    found = others.select(*PAIR, event.alias("last"), F.lag(event, 1).over(line).alias("restock"), F.lag(event, 2).over(line).alias("first"))
    sold = F.col("last.sold") - F.col("first.sold")
    counted = F.col("last.qty") - F.col("first.qty") + sold
    return found.where("last.event_type = 'count' and restock.event_type = 'restock' and first.event_type = 'count'").select(
        F.col("first.event_id").alias("first_count_id"),
        F.col("restock.event_id").alias("restock_id"),
        F.col("last.event_id").alias("last_count_id"),
        *PAIR,
        sold.alias("sold_units"),
        F.col("restock.qty").alias("booked_units"),
        counted.alias("counted_units"),
        (counted - F.col("restock.qty")).alias("difference"),
    )


# Reference SQL (DuckDB dialect) over the raw tables: each event looks up the last count itself.

_LEDGER_SQL = f"""
WITH e AS (
  SELECT event_id, event_ts, store_id, trim(product_name, ' ') AS product_name, event_type, qty,
         CASE event_type WHEN 'sale' THEN -qty WHEN 'count' THEN 0 ELSE qty END AS moved
  FROM ({UNIQUE_EVENTS_SQL})
  WHERE event_type IN ('sale', 'return', 'restock', 'count')
    AND store_id IS NOT NULL AND product_name IS NOT NULL AND qty IS NOT NULL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_name ORDER BY event_ts, event_id) AS n FROM e
), c AS (
  SELECT a.store_id, a.product_name, a.n, max(b.n) AS last_count,
         max(b.n) FILTER (WHERE b.n < a.n) AS earlier_count
  FROM n a LEFT JOIN n b ON a.store_id = b.store_id AND a.product_name = b.product_name AND b.n <= a.n AND b.event_type = 'count'
  GROUP BY ALL
)
"""

STOCK_LEDGER_DAILY_SQL = f"""
{_LEDGER_SQL}, levels AS (
  SELECT a.store_id, a.product_name, a.event_ts::DATE AS stock_date, a.n, any_value(a.event_type) AS event_type,
         (coalesce(max(b.qty) FILTER (WHERE b.n = c.last_count), 0)
          + coalesce(sum(b.moved) FILTER (WHERE b.n > coalesce(c.last_count, 0)), 0))::BIGINT AS level
  FROM n a JOIN c USING (store_id, product_name, n)
  JOIN n b ON a.store_id = b.store_id AND a.product_name = b.product_name AND b.n <= a.n
  GROUP BY ALL
)
SELECT store_id, product_name, stock_date, arg_max(level, n) AS closing_level, bool_or(event_type = 'count') AS counted
FROM levels GROUP BY ALL
"""

SHELF_COUNT_VARIANCE_SQL = f"""
{_LEDGER_SQL}, found AS (
  SELECT a.event_id, a.store_id, a.product_name, a.event_ts AS count_ts, p.event_ts AS previous_count_ts,
         (p.qty + coalesce(sum(b.moved), 0))::BIGINT AS expected_level, a.qty AS counted_qty
  FROM n a JOIN c USING (store_id, product_name, n)
  JOIN n p ON a.store_id = p.store_id AND a.product_name = p.product_name AND p.n = c.earlier_count
  LEFT JOIN n b ON a.store_id = b.store_id AND a.product_name = b.product_name AND b.n > p.n AND b.n < a.n
  WHERE a.event_type = 'count' GROUP BY a.event_id, a.store_id, a.product_name, a.event_ts, p.event_ts, p.qty, a.qty
)
SELECT *, (counted_qty - expected_level)::BIGINT AS variance FROM found
"""

RESTOCK_CHECKS_SQL = f"""
{_LEDGER_SQL}
SELECT a.event_id AS first_count_id, r.event_id AS restock_id, b.event_id AS last_count_id, a.store_id, a.product_name,
       coalesce(sum(m.qty) FILTER (WHERE m.event_type = 'sale'), 0)::BIGINT AS sold_units, r.qty AS booked_units,
       (b.qty - a.qty + coalesce(sum(m.qty) FILTER (WHERE m.event_type = 'sale'), 0))::BIGINT AS counted_units,
       (counted_units - r.qty)::BIGINT AS difference
FROM n a JOIN n r ON r.store_id = a.store_id AND r.product_name = a.product_name AND r.n > a.n AND r.event_type = 'restock'
JOIN n b ON b.store_id = a.store_id AND b.product_name = a.product_name AND b.n > r.n AND b.event_type = 'count'
JOIN n m ON m.store_id = a.store_id AND m.product_name = a.product_name AND m.n > a.n AND m.n < b.n
WHERE a.event_type = 'count' GROUP BY a.event_id, r.event_id, b.event_id, a.store_id, a.product_name, r.qty, a.qty, b.qty
HAVING count(*) FILTER (WHERE m.event_type <> 'sale') = 1
"""
