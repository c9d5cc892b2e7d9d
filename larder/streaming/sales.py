"""Streaming sales cleaning: valid lines to silver, bad lines to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.validate import clean_feed
from larder.specs import SALES
from larder.streaming.files import append_parquet, read_file_stream

SALES_FILE_SCHEMA = T.StructType(
    [T.StructField("drop_folder", T.StringType()), T.StructField("file_name", T.StringType())]
    + SALES.landing_schema.fields
)

CLEANED_COLUMNS = ["sale_date", "product_name", "store_id", "qty_sold", "drop_date", "reject_reason"]


def sales_stream_to_silver(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean sales files as they land, with the same rules as the batch cleaning.

    Two checkpointed queries share the source: valid lines are appended to
    silver partitioned by sale date, rejected lines (with reason and source
    file) to the quarantine table. Each file sink commits a batch once, so a
    restart or a rerun with no new files leaves both tables as they were.
    Returns silver and quarantine rows together.
    """
    def lines() -> DataFrame:
        raw = read_file_stream(spark, source_dir, SALES_FILE_SCHEMA, max_files_per_trigger=max_files_per_trigger)
        blanked = raw.select(
            "drop_folder", "file_name", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in SALES.landing_columns]
        )
        return clean_feed(blanked, SALES)

    silver = f"{root}/silver_sales_stream"
    quarantine = f"{root}/quarantine_sales_stream"
    valid = lines().where(F.col("reject_reason").isNull()).select(*CLEANED_COLUMNS)
    append_parquet(valid, silver, f"{root}/_checkpoints/silver_sales_stream", ["sale_date"])
    bad = lines().where(F.col("reject_reason").isNotNull()).select(*CLEANED_COLUMNS, "source_file")
    append_parquet(bad, quarantine, f"{root}/_checkpoints/quarantine_sales_stream")
    out = spark.read.parquet(silver).select(*CLEANED_COLUMNS)
    return out.unionByName(spark.read.parquet(quarantine).select(*CLEANED_COLUMNS))


# Reference SQL (DuckDB dialect): the final state equals the batch cleaning.
SALES_STREAM_SQL = """
WITH t AS (
  SELECT trim(sale_date, ' ') AS d, nullif(trim(product_name, ' '), '') AS p,
         nullif(trim(store_id, ' '), '') AS s, trim(quantity_sold, ' ') AS q, drop_folder
  FROM sales_drops
), typed AS (
  SELECT CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(d, '%d-%m-%Y')::DATE END
           AS sale_date,
         p AS product_name, s AS store_id,
         CASE WHEN regexp_full_match(q, '-?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS qty_sold,
         CASE WHEN regexp_full_match(drop_folder, '[0-9]{8}') THEN try_strptime(drop_folder, '%Y%m%d')::DATE END
           AS drop_date
  FROM t
)
SELECT sale_date, product_name, store_id, qty_sold, drop_date,
       CASE WHEN sale_date IS NULL THEN 'bad_date'
            WHEN product_name IS NULL OR store_id IS NULL THEN 'missing_key'
            WHEN qty_sold IS NULL THEN 'bad_quantity'
            WHEN sale_date > drop_date THEN 'date_mismatch' END AS reject_reason
FROM typed
"""
