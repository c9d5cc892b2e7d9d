"""Validated silver feeds: lineage, cleaning with quarantine, gating, unions.

Sales and inventory lines are trimmed, typed and tagged with the first rule
they break; API orders are parsed from JSON Lines and deduplicated by order
reference; the product master is landed as delivered. Valid rows go to
silver, rejected rows to a quarantine table that keeps the reason and the
source file, so valid plus rejected always equals what was landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.gate import error_gate
from larder.operators.standardize import add_audit_columns, stamp_load_date
from larder.operators.validate import clean_api_orders, clean_feed, parse_api_line, rejected_rows, valid_rows
from larder.session import new_run_dir, run_date
from larder.sources.landing import landed_lines
from larder.sources.tables import read_source, read_table, write_table
from larder.specs import API_FIELDS, INVENTORY, PRODUCT_SCHEMA, SALES, FeedSpec

CLEAN_COLUMNS = {
    "sales": ["sale_date", "product_name", "store_id", "qty_sold", "drop_date", "reject_reason"],
    "inventory": ["inventory_date", "product_name", "store_id", "qty_on_hand", "drop_date", "reject_reason"],
}

API_CLEAN_COLUMNS = [
    "order_ref",
    "sale_date",
    "product_name",
    "store_id",
    "qty_sold",
    "channel",
    "drop_date",
    "reject_reason",
]


def cleaned_lines(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """Every landed line of a feed, trimmed, typed and tagged (not written)."""
    table = "sales_drops" if spec is SALES else "stock_drops"
    return clean_feed(landed_lines(read_source(spark, tables_dir, table), spec), spec)


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the cleaned sales feed, with their lineage columns."""
    return valid_rows(cleaned_lines(spark, tables_dir, SALES))


def valid_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the cleaned inventory feed, with their lineage columns."""
    return valid_rows(cleaned_lines(spark, tables_dir, INVENTORY))


def publish_cleaned(cleaned: DataFrame, spec: FeedSpec, root: str) -> tuple[str, str]:
    """Write valid rows to silver (by business date) and rejects to quarantine."""
    cols = CLEAN_COLUMNS[spec.name]
    silver_path = f"{root}/silver_{spec.name}_cleaned"
    quarantine_path = f"{root}/quarantine_{spec.name}"
    write_table(valid_rows(cleaned).select(*cols), silver_path, [spec.date_col])
    write_table(rejected_rows(cleaned).select(*cols, "source_file"), quarantine_path)
    return silver_path, quarantine_path


def _clean_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType(
        [
            T.StructField(spec.date_col, T.DateType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("store_id", T.StringType()),
            T.StructField(spec.silver_qty, T.IntegerType()),
            T.StructField("drop_date", T.DateType()),
            T.StructField("reject_reason", T.StringType()),
        ]
    )


def _clean_job(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    root = new_run_dir(spark, f"{spec.name}_cleaned")
    silver_path, quarantine_path = publish_cleaned(cleaned_lines(spark, tables_dir, spec), spec, root)
    schema = _clean_schema(spec)
    valid = read_table(spark, silver_path, schema)
    rejected = read_table(spark, quarantine_path, schema)
    return valid.unionByName(rejected)


def sales_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line trimmed, typed and tagged; valid to silver, bad to quarantine."""
    return _clean_job(spark, tables_dir, SALES)


def inventory_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inventory line trimmed, typed and tagged; valid to silver, bad to quarantine."""
    return _clean_job(spark, tables_dir, INVENTORY)


def audit_columns(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Landed sales lines with source file, drop date, processing time, load date."""
    lines = landed_lines(read_source(spark, tables_dir, "sales_drops"), SALES)
    started = dt.datetime.now()
    return add_audit_columns(lines, SALES, run_date(as_of), started)


def error_threshold_gate(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Gate each cleaned feed on its rejected share; publish only feeds that pass.

    The gate is one aggregate per feed. A passing feed's valid rows are then
    written to silver; a failing feed writes nothing. The gate result itself
    is recorded as a table and returned.
    """
    root = new_run_dir(spark, "error_threshold_gate")
    results = []
    for spec in (SALES, INVENTORY):
        cleaned = cleaned_lines(spark, tables_dir, spec)
        gate = error_gate(cleaned, threshold).select(F.lit(spec.name).alias("feed"), "*")
        results.append(gate.first())
        if results[-1]["passed"]:
            write_table(valid_rows(cleaned).select(*CLEAN_COLUMNS[spec.name]), f"{root}/silver_{spec.name}_cleaned", [spec.date_col])
    path = f"{root}/gate_results"
    write_table(spark.createDataFrame(results, gate.schema), path)
    return read_table(spark, path).select("feed", "total_rows", "rejected_rows", "error_rate", "passed")


API_BRONZE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in API_FIELDS] + [T.StructField("load_date", T.DateType())]
)


def api_sales_to_bronze(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Land JSON Lines orders with a fixed text schema; quarantine broken lines."""
    root = new_run_dir(spark, "api_sales_to_bronze")
    parsed = parse_api_line(read_source(spark, tables_dir, "api_sales_lines"))
    good = stamp_load_date(parsed.where("is_object").select(*API_FIELDS), run_date(as_of))
    bad = parsed.where(~F.col("is_object")).select("drop_folder", "file_name", "line")
    write_table(good, f"{root}/bronze_api_sales", ["load_date"], cluster=False)
    write_table(bad, f"{root}/quarantine_api_sales")
    return read_table(spark, f"{root}/bronze_api_sales", API_BRONZE_SCHEMA)


def cleaned_api_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every API line validated and tagged (not written)."""
    return clean_api_orders(read_source(spark, tables_dir, "api_sales_lines"))


def api_sales_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API orders typed and deduplicated; valid to silver, the rest quarantined."""
    root = new_run_dir(spark, "api_sales_cleaned")
    cleaned = cleaned_api_orders(spark, tables_dir)
    write_table(valid_rows(cleaned).select(*API_CLEAN_COLUMNS), f"{root}/silver_api_sales", ["sale_date"])
    write_table(rejected_rows(cleaned).select(*API_CLEAN_COLUMNS, "drop_folder", "file_name", "line"), f"{root}/quarantine_api_sales")
    schema = T.StructType(
        [
            T.StructField("order_ref", T.StringType()),
            T.StructField("sale_date", T.DateType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("qty_sold", T.IntegerType()),
            T.StructField("channel", T.StringType()),
            T.StructField("drop_date", T.DateType()),
            T.StructField("reject_reason", T.StringType()),
        ]
    )
    valid = read_table(spark, f"{root}/silver_api_sales", schema)
    rejected = read_table(spark, f"{root}/quarantine_api_sales", schema)
    return valid.unionByName(rejected)


UNIFIED_COLUMNS = ["sale_date", "product_name", "store_id", "qty_sold", "channel", "order_ref", "drop_date"]


def unified_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid store-feed sales (channel 'store') and valid API orders, typed alike."""
    store = valid_sales(spark, tables_dir).select(
        "sale_date",
        "product_name",
        "store_id",
        "qty_sold",
        F.lit("store").alias("channel"),
        F.lit(None).cast("string").alias("order_ref"),
        "drop_date",
    )
    api = valid_rows(cleaned_api_orders(spark, tables_dir)).select(*UNIFIED_COLUMNS)
    return store.unionByName(api)


def unified_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and API sales in one silver table partitioned by sale date."""
    root = new_run_dir(spark, "unified_sales")
    path = f"{root}/silver_unified_sales"
    write_table(unified_sales_rows(spark, tables_dir), path, ["sale_date"])
    schema = T.StructType(
        [
            T.StructField("sale_date", T.DateType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("qty_sold", T.IntegerType()),
            T.StructField("channel", T.StringType()),
            T.StructField("order_ref", T.StringType()),
            T.StructField("drop_date", T.DateType()),
        ]
    )
    return read_table(spark, path, schema)


def products_to_bronze(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Land the product master drops unchanged, stamped with the load date."""
    root = new_run_dir(spark, "products_to_bronze")
    drops = read_source(spark, tables_dir, "product_drops").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRODUCT_SCHEMA.fields]
    )
    path = f"{root}/bronze_products"
    write_table(stamp_load_date(drops, run_date(as_of)), path, ["load_date"], cluster=False)
    schema = T.StructType(PRODUCT_SCHEMA.fields + [T.StructField("load_date", T.DateType())])
    return read_table(spark, path, schema)


def sales_delivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop second deliveries: keep each file's lines from its first drop folder.

    The first folder per file is found by aggregation, then lines are kept by
    a semi join on (file_name, drop_folder); no window has to hold a whole
    file's lines, however large one file is.
    """
    lines = read_source(spark, tables_dir, "sales_drops")
    first = lines.groupBy("file_name").agg(F.min("drop_folder").alias("drop_folder"))
    return lines.join(first, ["file_name", "drop_folder"], "left_semi").select(
        "drop_folder", "file_name", "sale_date", "product_name", "store_id", "quantity_sold"
    )


def sales_backfill_range(
    spark: SparkSession,
    tables_dir: str,
    from_date: str = "2025-03-01",
    to_date: str = "2025-03-31",
    table_path: str | None = None,
) -> DataFrame:
    """Rebuild cleaned sales for ``[from_date, to_date]``, replacing only those partitions.

    ``table_path`` is the silver table to backfill; without one, a fresh table
    is first built from every drop. The rebuild is written with dynamic
    partition overwrite; dates in the range that lost all their rows are then
    overwritten with nothing. Partitions outside the range are not touched. Returns the
    stored rows of the range (read with partition pruning).
    """
    cols = ["sale_date", "product_name", "store_id", "qty_sold", "drop_date"]
    if table_path is None:
        table_path = f"{new_run_dir(spark, 'sales_backfill_range')}/silver_sales_cleaned"
        write_table(valid_sales(spark, tables_dir).select(*cols), table_path, ["sale_date"])
    lo, hi = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    in_range = F.col("sale_date").between(F.lit(lo), F.lit(hi))
    rebuilt = valid_sales(spark, tables_dir).where(in_range).select(*cols)
    write_table(rebuilt, table_path, ["sale_date"], overwrite="dynamic")
    stored = spark.read.parquet(table_path).where(in_range).select("sale_date").distinct()
    empty = rebuilt.drop("sale_date").limit(0)
    for (day,) in stored.join(rebuilt.select("sale_date").distinct(), "sale_date", "left_anti").collect():  # one row a day at most
        empty.write.mode("overwrite").parquet(f"{table_path}/sale_date={day}")
    schema = T.StructType(
        [
            T.StructField("sale_date", T.DateType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("qty_sold", T.IntegerType()),
            T.StructField("drop_date", T.DateType()),
        ]
    )
    return read_table(spark, table_path, schema).where(in_range)


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

def _cleaned_feed_sql(table: str, date_col: str, qty_col: str, out_qty: str) -> str:
    return f"""
WITH t AS (
  SELECT trim({date_col}, ' ') AS d, nullif(trim(product_name, ' '), '') AS p,
         nullif(trim(store_id, ' '), '') AS s, trim({qty_col}, ' ') AS q, drop_folder, file_name
  FROM {table}
), typed AS (
  SELECT CASE WHEN regexp_full_match(d, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
              THEN try_strptime(d, '%d-%m-%Y')::DATE END AS {date_col},
         p AS product_name, s AS store_id,
         CASE WHEN regexp_full_match(q, '-?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS {out_qty},
         CASE WHEN regexp_full_match(drop_folder, '[0-9]{{8}}')
              THEN try_strptime(drop_folder, '%Y%m%d')::DATE END AS drop_date,
         drop_folder, file_name
  FROM t
)
SELECT {date_col}, product_name, store_id, {out_qty}, drop_date,
       CASE WHEN {date_col} IS NULL THEN 'bad_date'
            WHEN product_name IS NULL OR store_id IS NULL THEN 'missing_key'
            WHEN {out_qty} IS NULL THEN 'bad_quantity'
            WHEN {date_col} > drop_date THEN 'date_mismatch' END AS reject_reason,
       drop_folder, file_name
FROM typed
"""


CLEANED_SALES_SQL = _cleaned_feed_sql("sales_drops", "sale_date", "quantity_sold", "qty_sold")
CLEANED_INVENTORY_SQL = _cleaned_feed_sql("stock_drops", "inventory_date", "inventory_qty", "qty_on_hand")
VALID_SALES_SQL = f"SELECT * FROM ({CLEANED_SALES_SQL}) WHERE reject_reason IS NULL"
VALID_INVENTORY_SQL = f"SELECT * FROM ({CLEANED_INVENTORY_SQL}) WHERE reject_reason IS NULL"

SALES_CLEANED_SQL = f"""
SELECT sale_date, product_name, store_id, qty_sold, drop_date, reject_reason FROM ({CLEANED_SALES_SQL})
"""

INVENTORY_CLEANED_SQL = f"""
SELECT inventory_date, product_name, store_id, qty_on_hand, drop_date, reject_reason
FROM ({CLEANED_INVENTORY_SQL})
"""

ERROR_THRESHOLD_GATE_SQL = f"""
WITH c AS (
  SELECT 'sales' AS feed, reject_reason FROM ({CLEANED_SALES_SQL})
  UNION ALL SELECT 'inventory', reject_reason FROM ({CLEANED_INVENTORY_SQL})
), g AS (
  SELECT feed, count(*)::BIGINT AS total_rows, count(reject_reason)::BIGINT AS rejected_rows FROM c GROUP BY feed
)
SELECT feed, total_rows, rejected_rows,
       CASE WHEN total_rows > 0 THEN rejected_rows::DOUBLE / total_rows END AS error_rate,
       coalesce(rejected_rows::DOUBLE / nullif(total_rows, 0) <= 0.1, true) AS passed
FROM g
"""

_API_PARSED_SQL = """
SELECT drop_folder, file_name, line,
       coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false) AS is_object,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$.order_ref') END AS order_ref,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$.sale_date') END AS sale_date,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$.product_name') END AS product_name,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$.store_id') END AS store_id,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$.quantity_sold') END AS quantity_sold,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$.channel') END AS channel,
       CASE WHEN json_valid(line) THEN json_extract_string(line, '$.promo.code') END AS promo_code,
       CASE WHEN json_valid(line) THEN json_type(line, '$.quantity_sold') END AS qty_type
FROM api_sales_lines
"""

API_SALES_TO_BRONZE_SQL = f"""
SELECT order_ref, sale_date, product_name, store_id, quantity_sold, channel, promo_code,
       current_date AS load_date
FROM ({_API_PARSED_SQL}) WHERE is_object
"""

_API_TAGGED_SQL = f"""
WITH typed AS (
  SELECT drop_folder, file_name, line, is_object,
         CASE WHEN is_object THEN nullif(trim(order_ref, ' '), '') END AS order_ref,
         CASE WHEN is_object AND regexp_full_match(sale_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
              THEN try_strptime(sale_date, '%d-%m-%Y')::DATE END AS sale_date,
         CASE WHEN is_object THEN nullif(trim(product_name, ' '), '') END AS product_name,
         CASE WHEN is_object THEN nullif(trim(store_id, ' '), '') END AS store_id,
         CASE WHEN NOT is_object THEN NULL
              WHEN qty_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(quantity_sold AS INTEGER)
              WHEN qty_type = 'VARCHAR' AND regexp_full_match(quantity_sold, '[0-9]+')
              THEN TRY_CAST(quantity_sold AS INTEGER) END AS qty_sold,
         CASE WHEN is_object THEN lower(channel) END AS channel,
         try_strptime(drop_folder, '%Y%m%d')::DATE AS drop_date
  FROM ({_API_PARSED_SQL})
), early AS (
  SELECT *, CASE WHEN NOT is_object THEN 'corrupt_json'
                 WHEN order_ref IS NULL OR product_name IS NULL OR store_id IS NULL THEN 'missing_key'
                 WHEN sale_date IS NULL THEN 'bad_date'
                 WHEN qty_sold IS NULL THEN 'bad_quantity' END AS early_reason
  FROM typed
)
SELECT order_ref, sale_date, product_name, store_id, qty_sold, channel, drop_date,
       coalesce(early_reason,
                CASE WHEN row_number() OVER (PARTITION BY order_ref, early_reason IS NULL
                                             ORDER BY drop_folder, file_name, line) > 1
                     THEN 'duplicate_order' END) AS reject_reason
FROM early
"""

API_SALES_CLEANED_SQL = _API_TAGGED_SQL

PRODUCTS_TO_BRONZE_SQL = """
SELECT drop_folder, product_name, brand, category, pack_size, retail_price, version, updated_at,
       current_date AS load_date
FROM product_drops
"""

UNIFIED_SALES_SQL = f"""
SELECT sale_date, product_name, store_id, qty_sold, 'store' AS channel, NULL::VARCHAR AS order_ref, drop_date
FROM ({VALID_SALES_SQL})
UNION ALL
SELECT sale_date, product_name, store_id, qty_sold, channel, order_ref, drop_date
FROM ({_API_TAGGED_SQL}) WHERE reject_reason IS NULL
"""

SALES_DELIVERY_DEDUP_SQL = """
SELECT s.drop_folder, s.file_name, s.sale_date, s.product_name, s.store_id, s.quantity_sold
FROM sales_drops s
JOIN (SELECT file_name, min(drop_folder) AS drop_folder FROM sales_drops GROUP BY file_name) f
  USING (file_name, drop_folder)
"""

SALES_BACKFILL_RANGE_SQL = f"""
SELECT sale_date, product_name, store_id, qty_sold, drop_date FROM ({VALID_SALES_SQL})
WHERE sale_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
"""
