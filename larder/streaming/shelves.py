"""Follow shelves and tills as events stream in: returns without a sale, shelves that stay empty.

Both jobs read landed event files in the order of their arrival, replay the
events of each store and product in event order, and append finished rows to a
table. A row is final once events can no longer land before it, four days after
it happened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import trim_spaces
from larder.plans.events import UNIQUE_EVENTS_SQL
from larder.sources.tables import read_table, table_exists
from larder.specs import EVENT_SCHEMA
from larder.streaming.files import read_file_stream, write_batch_once
from larder.streaming.replay import at_time, replay_in_order

PAIR = ["store_id", "product_name"]
RETURN_WITHIN = dt.timedelta(days=14)
EMPTY_FOR = dt.timedelta(days=1)


def _pair_events(events: DataFrame, types: list[str]) -> DataFrame:
    known = F.col("event_type").isin(types) & F.col("store_id").isNotNull() & F.col("product_name").isNotNull()
    return events.where(known).select("event_id", "event_ts", "store_id", trim_spaces("product_name").alias("product_name"), "event_type", "qty")


def _table(**columns: type[T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind()) for name, kind in columns.items()])


def _result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, path, schema) if table_exists(spark, path) else spark.createDataFrame([], schema)


_MATCHES = _table(
    return_id=T.LongType,
    return_ts=T.TimestampNTZType,
    store_id=T.StringType,
    product_name=T.StringType,
    return_qty=T.IntegerType,
    sale_id=T.LongType,
    sale_ts=T.TimestampNTZType,
)


def match_returns(events: DataFrame) -> DataFrame:
    """Each return with the latest sale of its store and product up to its own time."""
    is_sale = F.col("event_type") == "sale"
    # Sales at the very time of a return count, whatever their ids.
    so_far = Window.partitionBy(*PAIR).orderBy("event_ts", ~is_sale, "event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sale = F.last(F.when(is_sale, F.struct("event_ts", "event_id")), ignorenulls=True).over(so_far)
    in_time = F.col("sale.event_ts") >= F.col("event_ts") - F.lit(RETURN_WITHIN)
    return events.withColumn("sale", sale).where(~is_sale).select(
        F.col("event_id").alias("return_id"),
        F.col("event_ts").alias("return_ts"),
        *PAIR,
        F.col("qty").alias("return_qty"),
        F.when(in_time, F.col("sale.event_id")).alias("sale_id"),
        F.when(in_time, F.col("sale.event_ts")).alias("sale_ts"),
    )


def returns_matched_to_sales(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each till return with the latest sale of its store and product in the 14 days before it.

    ``source_dir`` holds landed event files; progress, events and the result are
    kept below ``root``. Returns without such a sale have a null ``sale_id``.
    """
    path = f"{root}/returns_matched_to_sales"

    def step(events: DataFrame, start: dt.datetime, end: dt.datetime, batch_id: int) -> None:
        sales_from = start - RETURN_WITHIN if start - dt.datetime.min > RETURN_WITHIN else start
        needed = F.col("event_ts") >= F.when(F.col("event_type") == "sale", at_time(sales_from)).otherwise(at_time(start))
        write_batch_once(match_returns(events.where(F.col("event_ts") >= at_time(sales_from)).where(needed)), batch_id, path)

    stream = read_file_stream(spark, source_dir, EVENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    replay_in_order(stream, f"{root}/_returns_matched_to_sales", lambda events: _pair_events(events, ["sale", "return"]), step)
    return _result(spark, path, _MATCHES)


_ALERTS = _table(store_id=T.StringType, product_name=T.StringType, empty_since=T.TimestampNTZType, alert_ts=T.TimestampNTZType, level=T.LongType)


def shelf_spells(events: DataFrame, before: DataFrame | None) -> DataFrame:
    """The spells in which a shelf was empty or not, from its first count on.

    ``since`` and ``until`` (null if it lasts) bound a spell; ``level`` is the
    level at its end and ``alert_level`` the one after 24 hours. ``before`` has
    the spells that lasted when ``events`` began.
    """
    is_count = F.col("event_type") == "count"
    moved = F.when(is_count, 0).when(F.col("event_type") == "sale", -F.col("qty")).otherwise(F.col("qty")).cast("bigint")
    rows = events.select(*PAIR, F.lit(True).alias("is_new"), "event_ts", "event_id", F.when(is_count, F.col("qty").cast("bigint")).alias("counted"), moved.alias("moved"))
    if before is not None:
        # A lasting spell acts as a count that comes before all events.
        lasting = before.where("until is null").select(
            *PAIR, F.lit(False).alias("is_new"), F.col("since").alias("event_ts"), F.lit(None).cast("bigint").alias("event_id"), F.col("level").alias("counted"), F.lit(0).cast("bigint").alias("moved")
        )
        rows = rows.unionByName(lasting)
    place = ["is_new", "event_ts", "event_id"]
    in_order = Window.partitionBy(*PAIR).orderBy(*place)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("total", F.sum("moved").over(so_far))
    rows = rows.withColumn("level", F.col("total") + F.last(F.col("counted") - F.col("total"), ignorenulls=True).over(so_far))
    rows = rows.withColumn("empty", F.col("level") <= 0)
    rows = rows.withColumn("turns", ~F.col("empty").eqNullSafe(F.lag("empty").over(in_order)))
    rows = rows.withColumn("spell", F.count_if("turns").over(so_far)).withColumn("since", F.last(F.when(F.col("turns"), F.col("event_ts")), ignorenulls=True).over(so_far))
    latest = F.struct(*place)
    in_a_day = F.when(F.col("event_ts") < F.col("since") + F.lit(EMPTY_FOR), latest)
    spells = rows.where("level is not null").groupBy(*PAIR, "spell", "since", "empty").agg(
        F.max_by("level", latest).alias("level"), F.max_by("level", in_a_day).alias("alert_level")
    )
    return spells.withColumn("until", F.lead("since").over(Window.partitionBy(*PAIR).orderBy("spell"))).drop("spell")


def shelf_empty_alerts(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert for each shelf that stayed at or below zero for 24 hours, none if it was refilled earlier.

    A shelf's level is known from its first count on. ``source_dir`` and
    ``root`` are as for :func:`returns_matched_to_sales`.
    """
    path, spells = f"{root}/shelf_empty_alerts", f"{root}/_shelf_empty_alerts/spells"

    def step(events: DataFrame, start: dt.datetime, end: dt.datetime, batch_id: int) -> None:
        before = spark.read.parquet(f"{spells}/batch_id={batch_id - 1}") if batch_id else None
        write_batch_once(shelf_spells(events.where(F.col("event_ts") >= at_time(start)), before), batch_id, spells)
        alert = F.col("since") + F.lit(EMPTY_FOR)
        # Spells whose alert was due before this stretch were reported then.
        due = F.col("empty") & (alert > at_time(start)) & (alert <= at_time(end)) & (F.col("until").isNull() | (F.col("until") >= alert))
        found = spark.read.parquet(f"{spells}/batch_id={batch_id}").where(due)
        write_batch_once(found.select(*PAIR, F.col("since").alias("empty_since"), alert.alias("alert_ts"), F.col("alert_level").alias("level")), batch_id, path)

    stream = read_file_stream(spark, source_dir, EVENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    kinds = ["sale", "return", "restock", "count"]
    replay_in_order(stream, f"{root}/_shelf_empty_alerts", lambda events: _pair_events(events, kinds).where("qty is not null"), step)
    return _result(spark, path, _ALERTS)


# Reference SQL (DuckDB dialect) over the raw tables: what is final when the last event has landed.

RETURNS_MATCHED_TO_SALES_SQL = f"""
WITH e AS (
  SELECT event_id, event_ts, store_id, trim(product_name, ' ') AS product_name, event_type, qty FROM ({UNIQUE_EVENTS_SQL})
  WHERE event_type IN ('sale', 'return') AND store_id IS NOT NULL AND product_name IS NOT NULL
)
SELECT r.event_id AS return_id, r.event_ts AS return_ts, r.store_id, r.product_name, r.qty AS return_qty,
       arg_max(s.event_id, (s.event_ts, s.event_id)) AS sale_id, max(s.event_ts) AS sale_ts
FROM e r LEFT JOIN e s ON s.event_type = 'sale' AND s.store_id = r.store_id AND s.product_name = r.product_name
                      AND s.event_ts <= r.event_ts AND s.event_ts >= r.event_ts - INTERVAL 14 DAY
WHERE r.event_type = 'return' AND r.event_ts < (SELECT date_trunc('milliseconds', max(event_ts)) - INTERVAL 4 DAY FROM e)
GROUP BY ALL
"""

SHELF_EMPTY_ALERTS_SQL = f"""
WITH e AS (
  SELECT event_id, event_ts, store_id, trim(product_name, ' ') AS product_name, event_type, qty,
         CASE event_type WHEN 'sale' THEN -qty WHEN 'count' THEN 0 ELSE qty END AS moved
  FROM ({UNIQUE_EVENTS_SQL})
  WHERE event_type IN ('sale', 'return', 'restock', 'count') AND store_id IS NOT NULL AND product_name IS NOT NULL AND qty IS NOT NULL
), last AS (SELECT date_trunc('milliseconds', max(event_ts)) - INTERVAL 4 DAY AS final FROM e),
n AS (SELECT *, row_number() OVER (PARTITION BY store_id, product_name ORDER BY event_ts, event_id) AS n FROM e),
c AS (
  SELECT a.store_id, a.product_name, a.n, a.event_ts, max(b.n) AS counted_n
  FROM n a JOIN n b ON a.store_id = b.store_id AND a.product_name = b.product_name AND b.n <= a.n AND b.event_type = 'count' GROUP BY ALL
), levels AS (
  SELECT c.store_id, c.product_name, c.n, c.event_ts, any_value(k.qty) + coalesce(sum(m.moved), 0) AS level
  FROM c JOIN n k ON k.store_id = c.store_id AND k.product_name = c.product_name AND k.n = c.counted_n
  LEFT JOIN n m ON m.store_id = c.store_id AND m.product_name = c.product_name AND m.n > c.counted_n AND m.n <= c.n GROUP BY ALL
), starts AS (
  SELECT * FROM (SELECT *, lag(level) OVER (PARTITION BY store_id, product_name ORDER BY n) AS before FROM levels)
  WHERE level <= 0 AND (before IS NULL OR before > 0)
)
SELECT s.store_id, s.product_name, s.event_ts AS empty_since, s.event_ts + INTERVAL 24 HOUR AS alert_ts,
       arg_max(l.level, l.n) FILTER (WHERE l.event_ts < s.event_ts + INTERVAL 24 HOUR)::BIGINT AS level
FROM starts s JOIN levels l ON l.store_id = s.store_id AND l.product_name = s.product_name AND l.n >= s.n
WHERE s.event_ts + INTERVAL 24 HOUR <= (SELECT final FROM last)
GROUP BY ALL
HAVING coalesce(min(l.event_ts) FILTER (WHERE l.level > 0), 'infinity') >= s.event_ts + INTERVAL 24 HOUR
"""
