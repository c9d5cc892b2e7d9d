"""Follow a late and repetitive event stream in event order.

Events land late and more than once. Each is kept once, in a table, until no
event can come before it any more. Then the stretch of time that has become
final is handed on as a whole, exactly once. What a stretch needs is read by
event time, so a batch costs no more as the stream grows older, and neither
restarts nor the size of batches change the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.events import EVENT_COLUMNS
from larder.sources.tables import read_table
from larder.specs import EVENT_SCHEMA
from larder.streaming.events import append_new_events
from larder.streaming.files import run_available, write_batch_once

#: Events land up to three days after they happened, and again some hours later.
HORIZON = dt.timedelta(days=4)
BEGINNING = dt.datetime(1, 1, 1)


def at_time(time: dt.datetime) -> F.Column:
    """A wall-clock time as a column, whatever the session's time zone is."""
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def replay_in_order(
    stream: DataFrame,
    root: str,
    relevant: Callable[[DataFrame], DataFrame],
    step: Callable[[DataFrame, dt.datetime, dt.datetime, int], None],
) -> None:
    """Call ``step`` for each stretch of event time that becomes final.

    ``stream`` has the columns of landed events; of several copies the one that
    arrived first counts. ``relevant`` picks those that matter. ``step`` gets
    all of them that happened before the stretch's end, its start, its end,
    which is not part of it, and the number of the batch. A repeated batch calls it again.
    Payloads, by far the longest column, are neither read nor kept: they are null.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_new_events(batch, batch_id, f"{root}/events")
        events = relevant(read_table(spark, f"{root}/events", EVENT_SCHEMA))
        new = relevant(spark.read.schema(EVENT_SCHEMA).parquet(f"{root}/events/batch_id={batch_id}"))
        start = spark.read.parquet(f"{root}/final/batch_id={batch_id - 1}").first()[0] if batch_id else BEGINNING
        newest, end = new.agg(F.max("event_ts")).first()[0], start
        if newest is not None:
            end = max(start, newest.replace(microsecond=newest.microsecond // 1000 * 1000) - HORIZON)
        step(events.where(F.col("event_ts") < at_time(end)), start, end, batch_id)
        write_batch_once(spark.createDataFrame([(end,)], "final timestamp_ntz"), batch_id, f"{root}/final")

    # Copies of an event are told apart by their payloads last, so the other columns stay the same.
    narrow = stream.withColumn("payload", F.lit(None).cast("string")).select(*EVENT_COLUMNS)
    run_available(narrow.writeStream.foreachBatch(run), f"{root}/_checkpoint")
