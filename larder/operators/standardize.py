"""Bronze stamping and silver standardisation of the text feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import parse_day_first, parse_drop_folder
from larder.functions.numbers import parse_int
from larder.functions.text import trim_spaces
from larder.specs import FeedSpec


def stamp_load_date(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Every row gets the run's load date, one literal for the whole run."""
    return df.withColumn("load_date", F.lit(as_of).cast("date"))


def source_file(feed: str) -> F.Column:
    """``<feed>/<drop_folder>/<file_name>``: where a line was landed."""
    return F.concat_ws("/", F.lit(feed), F.col("drop_folder"), F.col("file_name"))


def add_audit_columns(
    lines: DataFrame,
    spec: FeedSpec,
    as_of: dt.date,
    processing_ts: dt.datetime,
) -> DataFrame:
    """Feed columns plus lineage: source file, drop date, processing time, load date.

    ``processing_ts`` is taken once when the run starts, so every row of a
    run carries the same instant.
    """
    return lines.select(
        *spec.landing_columns,
        source_file(spec.name).alias("source_file"),
        parse_drop_folder("drop_folder").alias("drop_date"),
        F.lit(processing_ts).cast("timestamp").alias("processing_timestamp"),
        F.lit(as_of).cast("date").alias("load_date"),
    )


def to_silver(bronze: DataFrame, spec: FeedSpec, on_error: str = "null") -> DataFrame:
    """Standardise one bronze feed into its silver columns in one projection.

    * The business date is read strictly as ``dd-MM-yyyy``.
    * Keys are space-trimmed only for feeds that ask for it (inventory);
      sales keys stay exactly as delivered.
    * The quantity is renamed, and typed to INT only for feeds that ask for
      it; sales quantities stay text.
    * ``load_date`` is dropped. Rows with a NULL date are kept.

    A typed feed whose quantity column is missing is passed through as it is
    (schema drift is not hidden). Renaming a missing column does nothing, so
    a sales feed that already carries ``qty_sold`` is accepted.
    """
    if spec.type_qty and spec.qty_col not in bronze.columns:
        return bronze
    keys = [spec.product_col, spec.store_col]
    key_cols = [trim_spaces(k).alias(k) if spec.trim_keys else F.col(k) for k in keys]
    qty_source = spec.qty_col if spec.qty_col in bronze.columns else spec.silver_qty
    qty = parse_int(qty_source, on_error) if spec.type_qty else F.col(qty_source)
    return bronze.select(
        parse_day_first(spec.date_col, on_error).alias(spec.date_col),
        *key_cols,
        qty.alias(spec.silver_qty),
    )
