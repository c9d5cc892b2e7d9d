"""Store events: de-duplication, sessions, payload parsing and the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.json import parse_object

EVENT_COLUMNS = [
    "event_id",
    "event_ts",
    "arrival_ts",
    "file_name",
    "store_id",
    "product_name",
    "event_type",
    "qty",
    "payload",
]


def first_delivery(events: DataFrame) -> DataFrame:
    """One row per event id: the copy that arrived first (then smallest file).

    Picked by ``min_by`` in an aggregation, so every map task keeps one copy
    per event id before the shuffle; the event type is lower-cased.
    """
    rest = [c for c in EVENT_COLUMNS if c != "event_id"]
    # Earliest arrival, then smallest file; copies tied on both are ordered by
    # their remaining columns so the pick is repeatable.
    tie_break = ["arrival_ts", "file_name"] + [c for c in rest if c not in ("arrival_ts", "file_name")]
    pick = F.min_by(F.struct(*rest), F.struct(*tie_break))
    return events.groupBy("event_id").agg(pick.alias("_e")).select(
        "event_id", *[(F.lower(F.col(f"_e.{c}")) if c == "event_type" else F.col(f"_e.{c}")).alias(c) for c in rest]
    )


def micros_between(start: F.Column, end: F.Column) -> F.Column:
    """Microseconds from ``start`` to ``end``, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start, end)


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Label each key's events with the start of their activity session.

    A session starts at a key's first event and whenever the time since the
    previous event is at least ``gap_seconds``. Adds ``session_start``.

    Windows run per (key, day), so a busy key's whole timeline is never
    sorted in one task. What crosses midnight — the previous event before a
    day's first event, and a session still open from earlier days — comes
    from a small per-(key, day) table of day boundaries, windowed per key.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    day_ev = events.withColumn("_day", F.to_date(F.col(ts)))
    in_day = Window.partitionBy(key, "_day").orderBy(ts)
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = day_ev.withColumn("_prev", F.lag(ts).over(in_day))
    days = local.groupBy(key, "_day").agg(F.max(ts).alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_day")
    days = days.withColumn("_prev_day_last", F.lag("_last").over(by_day))

    joined = local.join(days.select(key, "_day", "_prev_day_last"), [key, "_day"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    is_start = prev.isNull() | (micros_between(prev, F.col(ts)) >= gap)
    flagged = joined.withColumn("_start", F.when(is_start, F.col(ts)))

    day_starts = flagged.groupBy(key, "_day").agg(F.max("_start").alias("_day_last_start"))
    carry_w = by_day.rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("_carry", F.last("_day_last_start", ignorenulls=True).over(carry_w))

    with_carry = flagged.join(day_starts.select(key, "_day", "_carry"), [key, "_day"], "left")
    start = F.coalesce(F.last("_start", ignorenulls=True).over(running), F.col("_carry"))
    return with_carry.withColumn("session_start", start).drop("_day", "_prev", "_prev_day_last", "_start", "_carry")


_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INT_TYPES + ["FLOAT", "DOUBLE"]


def flatten_payload(events: DataFrame) -> DataFrame:
    """Typed payload fields: pos (text), lane (INT), price (DOUBLE), note (text).

    A field is NULL when absent, JSON null, or of another JSON type. The
    payload must be one valid JSON object (``payload_ok``); otherwise every
    field is NULL.
    """
    doc = F.col("_doc")

    def typed(name: str, allowed: list[str], target: str) -> F.Column:
        kind = F.schema_of_variant(doc[name])
        allowed_kind = kind.isin(*allowed) | (kind.startswith("DECIMAL") if "DECIMAL" in allowed else F.lit(False))
        return F.when(allowed_kind, F.try_variant_get(doc[name], "$", target))

    events = events.withColumn("_doc", parse_object("payload", "pos variant, lane variant, price variant, note variant"))
    return events.select(
        "event_id",
        typed("pos", ["STRING"], "string").alias("pos"),
        typed("lane", _INT_TYPES, "int").alias("lane"),
        typed("price", _NUMBER_TYPES + ["DECIMAL"], "double").alias("price"),
        typed("note", ["STRING"], "string").alias("note"),
        doc.isNotNull().alias("payload_ok"),
    )
