"""Batch reports over store events, each event counted once.

Events are first reduced to one row per event id (the earliest delivery),
which is what the streaming de-duplication publishes to silver; the reports
then aggregate, sessionise, parse payloads or reconcile against sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import trim_spaces
from larder.operators.events import first_delivery, flatten_payload, micros_between, sessionize
from larder.plans.cleaning import VALID_SALES_SQL, valid_sales
from larder.plans.products import PRODUCTS_MASTER_SQL, latest_products
from larder.sources.tables import read_source

SESSION_GAP_SECONDS = 30 * 60
LATE_AFTER_SECONDS = 3600


def unique_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store events with every redelivery and repeat reduced to its first copy."""
    return first_delivery(read_source(spark, tables_dir, "store_events"))


def delay_seconds() -> F.Column:
    """Arrival minus event time in whole seconds, rounded down."""
    return F.floor(micros_between(F.col("event_ts"), F.col("arrival_ts")) / F.lit(1_000_000)).cast("bigint")


def late_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and event day: events, late events (over an hour) and the longest delay."""
    delay = delay_seconds()
    return unique_events(spark, tables_dir).groupBy("store_id", F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > LATE_AFTER_SECONDS).alias("late_events"),
        F.max(delay).alias("max_delay_seconds"),
    )


def store_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's events grouped into sessions split by 30 quiet minutes."""
    events = unique_events(spark, tables_dir).where(F.col("store_id").isNotNull())
    labelled = sessionize(events, "store_id", "event_ts", SESSION_GAP_SECONDS)
    sale_qty = F.when(F.col("event_type") == "sale", F.col("qty").cast("bigint"))
    return labelled.groupBy("store_id", "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(sale_qty), F.lit(0)).cast("bigint").alias("sale_units"),
    )


def event_payload_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's JSON payload as typed columns, with a validity flag."""
    return flatten_payload(unique_events(spark, tables_dir))


def price_check_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose scanned price is more than 1% away from the master list price."""
    events = unique_events(spark, tables_dir)
    prices = flatten_payload(events).select("event_id", "price").where(F.col("price").isNotNull())
    master = latest_products(read_source(spark, tables_dir, "product_drops")).select("product_name", "retail_price")
    scanned = events.select("event_id", "store_id", trim_spaces("product_name").alias("product_name"), "event_ts")
    joined = scanned.join(prices, "event_id").join(master, "product_name").where(F.col("retail_price").isNotNull())
    diff = F.col("price") - F.col("retail_price")
    return joined.where(F.abs(diff) > F.lit(0.01) * F.col("retail_price")).select(
        "event_id",
        "store_id",
        "product_name",
        "event_ts",
        "price",
        "retail_price",
        F.try_divide(diff, "retail_price").alias("rel_diff"),
    )


def till_units(events: DataFrame, keys: list[F.Column]) -> DataFrame:
    """Sold, returned and net units of sale and return events per ``keys``."""
    tills = events.where(F.col("event_type").isin("sale", "return") & F.col("qty").isNotNull())
    qty = F.col("qty").cast("bigint")
    return tills.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("event_type") == "sale", qty)), F.lit(0)).alias("sold"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "return", qty)), F.lit(0)).alias("returned"),
        F.count_distinct("store_id").alias("stores"),
    )


def daily_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net till units per product and event day (batch form of the stream)."""
    units = till_units(
        unique_events(spark, tables_dir),
        [F.to_date("event_ts").alias("event_date"), trim_spaces("product_name").alias("product_name")],
    )
    return units.select(
        "event_date", "product_name", "sold", "returned", (F.col("sold") - F.col("returned")).alias("net_units"), "stores"
    )


def events_sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net till units against sales-feed units per store, product and day."""
    events = till_units(
        unique_events(spark, tables_dir),
        ["store_id", trim_spaces("product_name").alias("product_name"), F.to_date("event_ts").alias("business_date")],
    ).select("store_id", "product_name", "business_date", (F.col("sold") - F.col("returned")).alias("event_units"))
    feed = valid_sales(spark, tables_dir).groupBy(
        "store_id", "product_name", F.col("sale_date").alias("business_date")
    ).agg(F.sum(F.col("qty_sold").cast("bigint")).alias("feed_units"))
    keys = ["store_id", "product_name", "business_date"]
    joined = events.join(feed, [events[k] == feed[k] for k in keys], "full")
    key_cols = [F.coalesce(events[k], feed[k]).alias(k) for k in keys]
    ev = F.coalesce(events["event_units"], F.lit(0)).cast("bigint")
    fd = F.coalesce(feed["feed_units"], F.lit(0)).cast("bigint")
    return joined.select(*key_cols, ev.alias("event_units"), fd.alias("feed_units"), (fd - ev).alias("difference"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

UNIQUE_EVENTS_SQL = """
SELECT event_id, event_ts, arrival_ts, file_name, store_id, product_name, lower(event_type) AS event_type, qty, payload
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, file_name, event_ts NULLS FIRST, store_id NULLS FIRST,
                                     product_name NULLS FIRST, event_type NULLS FIRST, qty NULLS FIRST, payload NULLS FIRST) AS rn FROM store_events)
WHERE rn = 1
"""

LATE_EVENTS_REPORT_SQL = f"""
SELECT store_id, event_ts::DATE AS event_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE floor((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6) > 3600)::BIGINT
         AS late_events,
       max(floor((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6))::BIGINT AS max_delay_seconds
FROM ({UNIQUE_EVENTS_SQL}) GROUP BY ALL
"""

STORE_ACTIVITY_SESSIONS_SQL = f"""
WITH e AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY store_id ORDER BY event_ts) AS prev
  FROM ({UNIQUE_EVENTS_SQL}) WHERE store_id IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev >= INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
              OVER (PARTITION BY store_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM e
)
SELECT store_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*)::BIGINT AS events,
       coalesce(sum(qty) FILTER (WHERE event_type = 'sale'), 0)::BIGINT AS sale_units
FROM s GROUP BY store_id, sid
"""

_PAYLOAD_SQL = """
SELECT event_id, payload,
       coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS ok
FROM ({events})
"""

EVENT_PAYLOAD_FLATTEN_SQL = f"""
SELECT event_id,
       CASE WHEN ok AND json_type(payload, '$.pos') = 'VARCHAR' THEN json_extract_string(payload, '$.pos') END AS pos,
       CASE WHEN ok AND json_type(payload, '$.lane') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(payload, '$.lane') AS INTEGER) END AS lane,
       CASE WHEN ok AND json_type(payload, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(payload, '$.price') AS DOUBLE) END AS price,
       CASE WHEN ok AND json_type(payload, '$.note') = 'VARCHAR' THEN json_extract_string(payload, '$.note') END
         AS note,
       ok AS payload_ok
FROM ({_PAYLOAD_SQL.format(events=UNIQUE_EVENTS_SQL)})
"""

PRICE_CHECK_MISMATCH_SQL = f"""
SELECT e.event_id, e.store_id, trim(e.product_name, ' ') AS product_name, e.event_ts, f.price, m.retail_price,
       (f.price - m.retail_price) / m.retail_price AS rel_diff
FROM ({UNIQUE_EVENTS_SQL}) e
JOIN ({EVENT_PAYLOAD_FLATTEN_SQL}) f USING (event_id)
JOIN ({PRODUCTS_MASTER_SQL}) m ON m.product_name = trim(e.product_name, ' ')
WHERE f.price IS NOT NULL AND m.retail_price IS NOT NULL AND abs(f.price - m.retail_price) > 0.01 * m.retail_price
"""

EVENTS_SALES_RECONCILIATION_SQL = f"""
WITH ev AS (
  SELECT store_id, trim(product_name, ' ') AS product_name, event_ts::DATE AS business_date,
         (coalesce(sum(qty) FILTER (WHERE event_type = 'sale'), 0)
          - coalesce(sum(qty) FILTER (WHERE event_type = 'return'), 0))::BIGINT AS event_units
  FROM ({UNIQUE_EVENTS_SQL}) WHERE event_type IN ('sale', 'return') AND qty IS NOT NULL GROUP BY ALL
), fd AS (
  SELECT store_id, product_name, sale_date AS business_date, sum(qty_sold)::BIGINT AS feed_units
  FROM ({VALID_SALES_SQL}) GROUP BY ALL
)
SELECT coalesce(ev.store_id, fd.store_id) AS store_id, coalesce(ev.product_name, fd.product_name) AS product_name,
       coalesce(ev.business_date, fd.business_date) AS business_date,
       coalesce(event_units, 0)::BIGINT AS event_units, coalesce(feed_units, 0)::BIGINT AS feed_units,
       (coalesce(feed_units, 0) - coalesce(event_units, 0))::BIGINT AS difference
FROM ev FULL JOIN fd
  ON ev.store_id = fd.store_id AND ev.product_name = fd.product_name AND ev.business_date = fd.business_date
"""

DAILY_PRODUCT_UNITS_SQL = f"""
SELECT event_ts::DATE AS event_date, trim(product_name, ' ') AS product_name,
       coalesce(sum(qty) FILTER (WHERE event_type = 'sale'), 0)::BIGINT AS sold,
       coalesce(sum(qty) FILTER (WHERE event_type = 'return'), 0)::BIGINT AS returned,
       (coalesce(sum(qty) FILTER (WHERE event_type = 'sale'), 0)
        - coalesce(sum(qty) FILTER (WHERE event_type = 'return'), 0))::BIGINT AS net_units,
       count(DISTINCT store_id)::BIGINT AS stores
FROM ({UNIQUE_EVENTS_SQL}) WHERE event_type IN ('sale', 'return') AND qty IS NOT NULL GROUP BY ALL
"""
