"""File-stream plumbing shared by the streaming jobs.

Every job reads a landing folder as a file stream with a declared schema,
keeps its progress in a checkpoint folder, and writes through a sink that
commits each micro-batch exactly once. ``run_available`` processes what has
landed so far and stops, so a job can be scheduled like a batch job yet
resume where it stopped; a rerun with no new files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from larder.sources.tables import is_complete


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files under ``source_dir`` (oldest first), read with ``schema``.

    Partition folders named ``key=value`` are listed recursively; their values
    fill schema columns of the same name.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file available now, in as many batches as needed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_parquet(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Append a stream to a Parquet table; the sink's log commits each batch once."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer, checkpoint)


def write_batch_once(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch to its own ``batch_id=`` folder of the table ``path``.

    A batch that a restart repeats after it was written is left as it is, so
    streams that read the table see its files once.
    """
    folder = f"{path}/batch_id={batch_id}"
    if not is_complete(rows.sparkSession, folder):
        rows.write.mode("overwrite").parquet(folder)


_EPOCH = "1970-01-01 00:00:00"


def ntz_as_utc(c: F.Column) -> F.Column:
    """A wall-clock timestamp (no time zone) as the instant it names in UTC.

    Event-time watermarks and windows need zone-aware timestamps; reading the
    wall clock as UTC keeps hour and day windows on calendar boundaries
    whatever the session's time zone is.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c))


def utc_as_ntz(c: F.Column) -> F.Column:
    """The inverse of :func:`ntz_as_utc`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH).cast("timestamp_ntz"))
