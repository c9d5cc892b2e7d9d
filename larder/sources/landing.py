"""Landed feed lines.

A landing zone holds one folder per drop (``<feed>/<yyyyMMdd>/<file>``). Every
reader here returns the same shape: the drop folder and file name of each
line, then the feed's columns as delivered text. Feeds are never inferred or
typed on the way in; an empty field is NULL, as a CSV reader gives it.

Two ways in:
  * :func:`read_landing_files` scans CSV files exactly one folder below the
    feed root, and :func:`read_landing_text` the lines of any text files there.
  * :func:`landed_lines` accepts a table of lines that already carries
    ``drop_folder`` and ``file_name`` (for example a landing inventory kept
    as Parquet), so the same jobs run over either.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import blank_to_null, is_blank
from larder.specs import FeedSpec

LINEAGE = ["drop_folder", "file_name"]


def landed_lines(lines: DataFrame, spec: FeedSpec, keep_lineage: bool = True) -> DataFrame:
    """Project a landed-lines table onto the feed's text columns.

    Columns bind by name. A feed column missing from the table is NULL, so a
    drifted feed still lands and later layers decide what to do with it.
    """
    present = set(lines.columns)
    cols = []
    for name in spec.landing_columns:
        value = F.col(name).cast("string") if name in present else F.lit(None).cast("string")
        cols.append(blank_to_null(value).alias(name))
    lineage = [F.col(c) for c in LINEAGE] if keep_lineage else []
    return lines.select(*lineage, *cols)


def _bare_path(root: str) -> str:
    """The path without its scheme and host, as it occurs in every form of the path."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root.rstrip("/"))


def _landed(read: DataFrame, root: str, *columns: F.Column) -> DataFrame:
    """``columns`` of the files exactly one folder below ``root``, with folder and file name."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    below = F.split(F.substring_index(path, f"{_bare_path(root)}/", -1), "/")
    names = [F.get(below, F.lit(0)).alias("drop_folder"), F.get(below, F.lit(1)).alias("file_name")]
    return read.where(F.size(below) == 2).select(*names, *columns)


def read_landing_files(
    spark: SparkSession, root: str, schema: T.StructType, pattern: str = "*.csv", check_header: bool = False
) -> DataFrame:
    """Read every CSV file one folder below ``root`` with a declared all-text schema.

    Columns bind by position: a file's first line that is not blank is its
    header and only skipped, missing fields are NULL and further ones ignored.
    With ``check_header=True`` a file whose header names differ from the schema
    makes the read fail instead of being silently misread. Files directly in
    ``root`` or deeper than one folder are not read.
    """
    files = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(root)
    )
    return _landed(files, root, *[blank_to_null(F.col(f.name)).alias(f.name) for f in schema.fields])


def read_landing_text(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Every line that is not blank of the files one folder below ``root``.

    ``position`` orders the lines of a file, also of one read by several tasks.
    """
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(root)
    position = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    return _landed(files, root, F.col("value").alias("line"), position.alias("position")).where(~is_blank("line"))


def list_landing_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Folder and name of every file one folder below ``root``.

    Spark's scans pass over empty files, so the names come from its file index.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(root)
    below = [unquote(path).rpartition(f"{_bare_path(root)}/")[2].split("/") for path in files.inputFiles()]
    return spark.createDataFrame([names for names in below if len(names) == 2], "drop_folder string, file_name string")
