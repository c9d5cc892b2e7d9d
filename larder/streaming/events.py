"""Streaming store events: land, de-duplicate, count per hour, roll up, keep a ledger.

The event files land in arrival order. Bronze keeps every row as delivered;
silver keeps each event id once (its first delivery), looking back only as far
as copies can be apart; the hourly counts close each clock hour once the
event-time watermark passes it; the daily product units and the stock ledger
are kept up to date as late events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import trim_spaces
from larder.operators.events import EVENT_COLUMNS, first_delivery
from larder.operators.latest import latest_per_key
from larder.sources.tables import read_table, table_exists
from larder.specs import EVENT_SCHEMA
from larder.streaming.files import append_parquet, ntz_as_utc, read_file_stream, run_available, utc_as_ntz, write_batch_once

# Events may land up to three days after they happened, and a redelivery some
# hours after that; the watermark keeps a day of margin beyond it.
#
# Jobs on de-duplicated events take no limit of files per trigger: one batch of
# that table spans many days, spread over all its files, so a part of it would
# move the watermark past events in the rest.
DEDUP_HORIZON = "4 days"
HOURLY_DELAY = "2 hours"


def events_stream_to_bronze(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each newly landed event file to bronze, every row unchanged."""
    stream = read_file_stream(spark, source_dir, EVENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    path = f"{root}/bronze_events"
    append_parquet(stream.select(*EVENT_COLUMNS), path, f"{root}/_checkpoints/bronze_events")
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def append_new_events(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append the first copy of each event id that earlier batches did not hold.

    Only ids that arrived within the horizon before this batch are looked up,
    so the cost of a batch does not grow with the table's age.
    """
    spark = batch.sparkSession
    new = first_delivery(batch)
    if table_exists(spark, path):
        since = batch.agg(F.min("arrival_ts") - F.expr(f"INTERVAL {DEDUP_HORIZON}")).first()[0]
        written = spark.read.parquet(path).where((F.col("batch_id") != batch_id) & (F.col("arrival_ts") >= F.lit(since).cast("timestamp_ntz")))
        seen = written.select(F.col("event_id").alias("seen_id"))
        new = new.join(seen, F.col("event_id").eqNullSafe(F.col("seen_id")), "left_anti")
    write_batch_once(new, batch_id, path)


def events_dedup_stream(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Silver events: each event id once, the copy that arrived first, event type lower-cased."""
    stream = read_file_stream(spark, source_dir, EVENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    path = f"{root}/silver_events"
    writer = stream.select(*EVENT_COLUMNS).writeStream.foreachBatch(lambda batch, batch_id: append_new_events(batch, batch_id, path))
    run_available(writer, f"{root}/_checkpoints/silver_events")
    return read_table(spark, path, EVENT_SCHEMA)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events and units per store, type and clock hour, emitted once the hour closes."""
    return (
        events.withColumn("_event_time", ntz_as_utc(F.col("event_ts")))
        .withWatermark("_event_time", HOURLY_DELAY)
        .groupBy(F.window("_event_time", "1 hour").alias("w"), "store_id", "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("qty").cast("bigint")).alias("units"))
        .select("store_id", "event_type", utc_as_ntz(F.col("w.start")).alias("window_start"), "events", "units")
    )


def events_hourly_counts_watermarked(spark: SparkSession, silver_events: str, root: str) -> DataFrame:
    """Hourly counts over the de-duplicated event stream, closed two hours after the hour."""
    stream = read_file_stream(spark, silver_events, EVENT_SCHEMA)
    path = f"{root}/gold_hourly_event_counts"
    append_parquet(hourly_counts(stream), path, f"{root}/_checkpoints/gold_hourly_event_counts")
    return spark.read.parquet(path).select("store_id", "event_type", "window_start", "events", "units")


def _upsert_log(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch of updated rows under its batch id; a replayed
    batch overwrites its own partition, so the log stays exactly-once."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def daily_units_updates(events: DataFrame) -> DataFrame:
    """Running sold, returned and distinct-store sets per product and event day."""
    tills = events.where(F.col("event_type").isin("sale", "return") & F.col("qty").isNotNull())
    qty = F.col("qty").cast("bigint")
    return (
        tills.withColumn("_event_time", ntz_as_utc(F.col("event_ts")))
        .withWatermark("_event_time", DEDUP_HORIZON)
        .groupBy(F.window("_event_time", "1 day").alias("d"), trim_spaces("product_name").alias("product_name"))
        .agg(
            F.sum(F.when(F.col("event_type") == "sale", qty).otherwise(F.lit(0))).alias("sold"),
            F.sum(F.when(F.col("event_type") == "return", qty).otherwise(F.lit(0))).alias("returned"),
            F.collect_set("store_id").alias("_stores"),
        )
        .select(
            F.to_date(utc_as_ntz(F.col("d.start"))).alias("event_date"),
            "product_name",
            "sold",
            "returned",
            (F.col("sold") - F.col("returned")).alias("net_units"),
            F.size("_stores").cast("bigint").alias("stores"),
        )
    )


def stream_daily_product_units(spark: SparkSession, silver_events: str, root: str) -> DataFrame:
    """Net till units per product and day, updated as late events arrive.

    The streaming aggregation emits changed rows (update mode); each batch is
    appended to an update log keyed by batch id, and the current result is
    the latest update of each (event_date, product_name).
    """
    stream = read_file_stream(spark, silver_events, EVENT_SCHEMA)
    log = f"{root}/daily_product_units_updates"
    writer = (
        daily_units_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: _upsert_log(batch, batch_id, log))
    )
    run_available(writer, f"{root}/_checkpoints/daily_product_units")
    latest = latest_per_key(spark.read.parquet(log), ["event_date", "product_name"], ["batch_id"])
    return latest.select("event_date", "product_name", "sold", "returned", "net_units", "stores")


def ledger_entries(events: DataFrame) -> DataFrame:
    """Events as entries of the shelf ledger: a count sets a level, any other entry changes it by ``units``."""
    known = F.col("store_id").isNotNull() & F.col("product_name").isNotNull() & F.col("qty").isNotNull()
    is_count, qty = F.col("event_type") == "count", F.col("qty").cast("bigint")
    change = F.when(F.col("event_type").isin("restock", "return"), qty).when(F.col("event_type") == "sale", -qty).otherwise(0)
    return events.where(known).select(
        "store_id",
        trim_spaces("product_name").alias("product_name"),
        "event_ts",
        "event_id",
        is_count.alias("is_count"),
        F.when(is_count, qty).otherwise(change).alias("units"),
        F.when(is_count, 0).otherwise(1).cast("bigint").alias("events"),
    )


def sum_up_ledger(entries: DataFrame) -> DataFrame:
    """One entry per store and product that stands for all of its entries, in whatever order they came.

    It is the last count, with later changes added to its level and counted in
    ``events``; without a count it has no time and comes before all others.
    """
    pair = ["store_id", "product_name"]
    place = F.struct("event_ts", "event_id")
    last = F.max(F.when(F.col("is_count"), F.struct("event_ts", "event_id", "units", "events"))).over(Window.partitionBy(*pair))
    later = ~F.col("is_count") & (F.col("last").isNull() | (place > F.struct("last.event_ts", "last.event_id")))
    added = lambda name: F.coalesce(F.first(f"last.{name}"), F.lit(0)) + F.coalesce(F.sum(F.when(later, F.col(name))), F.lit(0))
    return entries.withColumn("last", last).groupBy(*pair).agg(
        F.first("last.event_ts").alias("event_ts"),
        F.first("last.event_id").alias("event_id"),
        F.first("last").isNotNull().alias("is_count"),
        added("units").alias("units"),
        added("events").alias("events"),
    )


def _update_ledger(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the ledger after a batch: sums of what is settled, and single entries that a late count may still cut off."""
    entries = ledger_entries(batch)
    newest = entries.agg(F.max("event_ts")).first()[0]
    if batch_id:
        entries = entries.unionByName(batch.sparkSession.read.parquet(f"{path}/batch_id={batch_id - 1}"))
    if newest is not None:
        recent = F.coalesce(F.col("event_ts") >= F.lit(str(newest)).cast("timestamp_ntz") - F.expr(f"INTERVAL {DEDUP_HORIZON}"), F.lit(False))
        entries = sum_up_ledger(entries.where(~recent)).unionByName(entries.where(recent))
    write_batch_once(entries, batch_id, path)


def stream_stock_ledger(spark: SparkSession, silver_events: str, root: str) -> DataFrame:
    """Running shelf stock per store and product from sale, return, restock and count events.

    Each batch merges its events with the ledger that the batch before left.
    """
    stream = read_file_stream(spark, silver_events, EVENT_SCHEMA)
    path = f"{root}/stock_ledger"
    run_available(stream.writeStream.foreachBatch(lambda batch, batch_id: _update_ledger(batch, batch_id, path)), f"{root}/_checkpoints/stock_ledger")
    ledger = spark.read.parquet(path)
    newest = ledger.agg(F.max("batch_id")).first()[0]
    return sum_up_ledger(ledger.where(F.col("batch_id") == F.lit(newest))).select(
        "store_id", "product_name", F.col("units").alias("level"), F.col("event_ts").alias("last_count_ts"), F.col("events").alias("events_after_count")
    )


# Reference SQL (DuckDB dialect) for the final state of each stream, over the
# raw tables registered as views.

BRONZE_EVENTS_SQL = """
SELECT event_id, event_ts, arrival_ts, file_name, store_id, product_name, event_type, qty, payload
FROM store_events
"""

_UNIQUE_EVENTS_SQL = """
SELECT event_id, event_ts, arrival_ts, file_name, store_id, product_name, lower(event_type) AS event_type, qty, payload
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, file_name, event_ts NULLS FIRST, store_id NULLS FIRST,
                                     product_name NULLS FIRST, event_type NULLS FIRST, qty NULLS FIRST, payload NULLS FIRST) AS rn FROM store_events)
WHERE rn = 1
"""

SILVER_EVENTS_SQL = _UNIQUE_EVENTS_SQL

DAILY_PRODUCT_UNITS_SQL = f"""
SELECT event_ts::DATE AS event_date, trim(product_name, ' ') AS product_name,
       coalesce(sum(qty) FILTER (WHERE event_type = 'sale'), 0)::BIGINT AS sold,
       coalesce(sum(qty) FILTER (WHERE event_type = 'return'), 0)::BIGINT AS returned,
       (coalesce(sum(qty) FILTER (WHERE event_type = 'sale'), 0)
        - coalesce(sum(qty) FILTER (WHERE event_type = 'return'), 0))::BIGINT AS net_units,
       count(DISTINCT store_id)::BIGINT AS stores
FROM ({_UNIQUE_EVENTS_SQL}) WHERE event_type IN ('sale', 'return') AND qty IS NOT NULL GROUP BY ALL
"""

STOCK_LEDGER_SQL = f"""
WITH e AS (
  SELECT store_id, trim(product_name, ' ') AS product_name, event_ts, event_id, event_type, qty
  FROM ({_UNIQUE_EVENTS_SQL})
  WHERE store_id IS NOT NULL AND product_name IS NOT NULL AND qty IS NOT NULL
), c AS (
  SELECT store_id, product_name, arg_max(event_ts, (event_ts, event_id)) AS cts,
         arg_max(event_id, (event_ts, event_id)) AS cid, arg_max(qty, (event_ts, event_id)) AS cq
  FROM e WHERE event_type = 'count' GROUP BY ALL
)
SELECT e.store_id, e.product_name,
       (coalesce(max(c.cq), 0)
        + coalesce(sum(CASE WHEN c.cts IS NULL OR (e.event_ts, e.event_id) > (c.cts, c.cid) THEN
                       CASE e.event_type WHEN 'restock' THEN e.qty WHEN 'return' THEN e.qty
                                         WHEN 'sale' THEN -e.qty ELSE 0 END END), 0))::BIGINT AS level,
       max(c.cts) AS last_count_ts,
       count(*) FILTER (WHERE c.cts IS NULL OR (e.event_ts, e.event_id) > (c.cts, c.cid))::BIGINT
         AS events_after_count
FROM e LEFT JOIN c USING (store_id, product_name)
GROUP BY e.store_id, e.product_name
"""
