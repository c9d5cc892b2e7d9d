"""Product master: latest attributes, type-2 history and list-price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import clean_key
from larder.operators.latest import history_intervals, latest_per_key
from larder.session import new_run_dir
from larder.sources.tables import read_source, read_table, write_table
from larder.specs import PRODUCT_SCHEMA

ATTRIBUTES = ["brand", "category", "pack_size", "retail_price"]

MASTER_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("pack_size", T.StringType()),
        T.StructField("retail_price", T.DoubleType()),
        T.StructField("version", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

HISTORY_COLUMNS = [
    "product_name",
    "version",
    "brand",
    "category",
    "pack_size",
    "retail_price",
    "valid_from",
    "valid_to",
    "is_current",
]


def keyed_product_rows(drops: DataFrame) -> DataFrame:
    """Master rows keyed by the space-trimmed name (case kept); blank names left out."""
    return drops.select(
        clean_key("product_name").alias("product_name"),
        *ATTRIBUTES,
        "version",
        "updated_at",
    ).where(F.col("product_name").isNotNull())


def latest_products(drops: DataFrame) -> DataFrame:
    """One row per product: highest version, then latest update."""
    return latest_per_key(keyed_product_rows(drops), ["product_name"], ["version", "updated_at"]).select(
        *[f.name for f in MASTER_SCHEMA.fields]
    )


def merge_history(history: DataFrame | None, drops: DataFrame) -> DataFrame:
    """Merge newly dropped versions into a type-2 history.

    Per product and version one row survives (latest ``updated_at``); every
    product's intervals are then recomputed, which closes the previous
    current interval when a new version arrives. Re-merging the same drop
    changes nothing.
    """
    incoming = keyed_product_rows(drops).select(
        "product_name", "version", *ATTRIBUTES, F.col("updated_at").alias("valid_from")
    )
    if history is not None:
        incoming = incoming.unionByName(history.select("product_name", "version", *ATTRIBUTES, "valid_from"))
    per_version = latest_per_key(incoming, ["product_name", "version"], ["valid_from"])
    return history_intervals(per_version, "product_name", "version", "valid_from").select(*HISTORY_COLUMNS)


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type-2 history built from every master drop (not written)."""
    return merge_history(None, read_source(spark, tables_dir, "product_drops"))


def products_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attributes per product, written to silver as a snapshot."""
    path = f"{new_run_dir(spark, 'products_master')}/silver_products_master"
    write_table(latest_products(read_source(spark, tables_dir, "product_drops")), path)
    return read_table(spark, path, MASTER_SCHEMA)


def product_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 product history, merged drop folder by drop folder in two passes.

    The first half of the drop folders builds the history, the rest is merged
    into it, so the stored result exercises closing intervals on merge.
    """
    drops = read_source(spark, tables_dir, "product_drops")
    root = new_run_dir(spark, "product_history_scd2")
    folders = drops.select(F.col("drop_folder").alias("f"))
    cut = folders.agg(F.median(F.unix_date(F.to_date("f", "yyyyMMdd")))).first()[0]
    first_half = F.unix_date(F.to_date("drop_folder", "yyyyMMdd")) <= F.lit(cut)
    first_path = f"{root}/history_v1"
    write_table(merge_history(None, drops.where(first_half)), first_path)
    schema = T.StructType(
        [
            T.StructField("product_name", T.StringType()),
            T.StructField("version", T.LongType()),
            T.StructField("brand", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("pack_size", T.StringType()),
            T.StructField("retail_price", T.DoubleType()),
            T.StructField("valid_from", T.TimestampNTZType()),
            T.StructField("valid_to", T.TimestampNTZType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    )
    first = read_table(spark, first_path, schema)
    final_path = f"{root}/history_v2"
    write_table(merge_history(first, drops.where(~first_half | first_half.isNull())), final_path)
    return read_table(spark, final_path, schema)


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list-price change between consecutive kept versions of a product."""
    history = product_history(spark, tables_dir)
    w = Window.partitionBy("product_name").orderBy("version")
    prev = F.lag("retail_price").over(w)
    with_prev = history.select(
        "product_name", "version", prev.alias("old_price"), F.col("retail_price").alias("new_price"), "valid_from"
    )
    return with_prev.where(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price"))
    ).select(
        "product_name",
        "version",
        "old_price",
        "new_price",
        F.try_divide(F.col("new_price") - F.col("old_price"), "old_price").alias("pct_change"),
        F.col("valid_from").alias("changed_at"),
    )


# Reference SQL (DuckDB dialect) over the raw tables.

_KEYED_PRODUCTS_SQL = """
SELECT nullif(trim(product_name, ' '), '') AS product_name, brand, category, pack_size, retail_price,
       version, updated_at
FROM product_drops WHERE nullif(trim(product_name, ' '), '') IS NOT NULL
"""

PRODUCTS_MASTER_SQL = f"""
SELECT product_name, brand, category, pack_size, retail_price, version, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_name
                                    ORDER BY version DESC, updated_at DESC, brand DESC, category DESC,
                                             pack_size DESC, retail_price DESC) AS rn
      FROM ({_KEYED_PRODUCTS_SQL}))
WHERE rn = 1
"""

_HISTORY_SQL = f"""
SELECT product_name, version, brand, category, pack_size, retail_price, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_name ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY product_name ORDER BY version) IS NULL AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY product_name, version
                                    ORDER BY updated_at DESC, brand DESC, category DESC,
                                             pack_size DESC, retail_price DESC) AS rn
      FROM ({_KEYED_PRODUCTS_SQL}))
WHERE rn = 1
"""

PRODUCT_HISTORY_SCD2_SQL = _HISTORY_SQL

PRICE_CHANGES_SQL = f"""
SELECT product_name, version, old_price, new_price, (new_price - old_price) / old_price AS pct_change,
       valid_from AS changed_at
FROM (SELECT product_name, version, retail_price AS new_price, valid_from,
             lag(retail_price) OVER (PARTITION BY product_name ORDER BY version) AS old_price
      FROM ({_HISTORY_SQL}))
WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND old_price <> new_price
"""
