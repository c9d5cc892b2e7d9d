"""Landing to star schema: bronze, silver, dimensions and facts.

Eight jobs, four operations run for two feeds:

    landing lines --ingest--> bronze --standardise--> silver
    silver sales --distinct + key--> dim_product, dim_store
    silver (sales | inventory) --join both dimensions--> fact (sales | inventory)

Every run is a full refresh. Each table is written once and read back by the
next layer, so lineage is cut at every layer and a lost executor only costs
the stage it was running. Row counts come from observations taken while
writing, never from extra scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.dimensions import assert_unique_keys, build_dimension
from larder.operators.facts import build_fact, unresolved_rows
from larder.operators.inspect import profile
from larder.operators.inspect import sample_rows as ordered_sample
from larder.operators.reports import daily_product_report
from larder.operators.standardize import stamp_load_date, to_silver
from larder.session import new_run_dir, run_date
from larder.sources.landing import landed_lines
from larder.sources.tables import read_source, read_table, table_exists, write_table
from larder.specs import INVENTORY, SALES, FeedSpec

DIMENSIONS = {
    "dim_product": ("product_name", "product_id"),
    "dim_store": ("store_id", "store_key"),
}

FACTS = {"fact_sales": SALES, "fact_inventory": INVENTORY}

# Job names in the order a refresh runs them.
STAR_JOBS = [
    "inventory_to_bronze",
    "sales_to_bronze",
    "inventory_to_silver",
    "sales_to_silver",
    "dim_product",
    "dim_store",
    "fact_sales",
    "fact_inventory",
]

# Table each job writes.
STAR_TABLES = {
    "inventory_to_bronze": "bronze_inventory",
    "sales_to_bronze": "bronze_sales",
    "inventory_to_silver": "silver_inventory",
    "sales_to_silver": "silver_sales",
    "dim_product": "dim_product",
    "dim_store": "dim_store",
    "fact_sales": "fact_sales",
    "fact_inventory": "fact_inventory",
}


def dimension_schema(name: str) -> T.StructType:
    natural, surrogate = DIMENSIONS[name]
    return T.StructType([T.StructField(surrogate, T.LongType()), T.StructField(natural, T.StringType())])


def fact_schema(spec: FeedSpec) -> T.StructType:
    silver = spec.silver_schema
    return T.StructType(
        [
            silver[spec.date_col],
            T.StructField("product_id", T.LongType()),
            T.StructField("store_key", T.LongType()),
            silver[spec.silver_qty],
        ]
    )


def ingest(lines: DataFrame, spec: FeedSpec, bronze_path: str, as_of: dt.date) -> int | None:
    """Land every feed line in bronze, stamped with the load date.

    A full refresh: static overwrite leaves only this run's load date. Feeds
    that ask for it keep the old table when this run has no rows (returns
    None). Bronze holds one load date, so it is written without a shuffle.
    """
    stamped = stamp_load_date(landed_lines(lines, spec, keep_lineage=False), as_of)
    return write_table(stamped, bronze_path, ["load_date"], skip_if_empty=spec.skip_if_empty, cluster=False)


class StarRefresh:
    """One refresh of the star schema, run layer by layer on demand.

    Asking for a layer runs everything it depends on first, each job at most
    once. ``counts`` records ``job -> (rows_in, rows_out)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        sales_lines: DataFrame,
        stock_lines: DataFrame,
        root: str,
        as_of: dt.date,
        on_error: str = "null",
    ) -> None:
        self.spark = spark
        self.lines = {SALES.name: sales_lines, INVENTORY.name: stock_lines}
        self.root = root
        self.as_of = as_of
        self.on_error = on_error
        self.counts: dict[str, tuple[int, int]] = {}
        self.written: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _rows_out(self, job: str) -> int:
        return self.counts[job][1]

    def bronze(self, spec: FeedSpec) -> DataFrame:
        job = f"{spec.name}_to_bronze"
        path = self.path(STAR_TABLES[job])
        if job not in self.counts:
            written = ingest(self.lines[spec.name], spec, path, self.as_of)
            rows = written or 0
            self.counts[job] = (rows, rows)
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], spec.bronze_schema)
        return read_table(self.spark, path, spec.bronze_schema)

    def silver(self, spec: FeedSpec) -> DataFrame:
        job = f"{spec.name}_to_silver"
        path = self.path(STAR_TABLES[job])
        schema = spec.silver_schema
        drifted = spec.type_qty and spec.qty_col not in self.lines[spec.name].columns
        if drifted:  # a feed without quantities reaches silver as it is
            schema = T.StructType([field for field in spec.bronze_schema if field.name != spec.qty_col])
        if job not in self.counts:
            bronze = self.bronze(spec)
            if drifted:
                bronze = bronze.drop(spec.qty_col)
            rows_in = self._rows_out(f"{spec.name}_to_bronze")
            silver = to_silver(bronze, spec, self.on_error)
            rows_out = write_table(silver, path, [spec.date_col])
            self.counts[job] = (rows_in, rows_out)
        return read_table(self.spark, path, schema)

    def dimension(self, name: str) -> DataFrame:
        natural, surrogate = DIMENSIONS[name]
        path = self.path(name)
        if name not in self.counts:
            sales = self.silver(SALES)
            rows_in = self._rows_out("sales_to_silver")
            staged = f"{path}_staged"
            write_table(build_dimension(sales, natural, surrogate), staged)
            members = read_table(self.spark, staged, dimension_schema(name))
            assert_unique_keys(members, surrogate)
            rows_out = write_table(members, path)
            self.counts[name] = (rows_in, rows_out)
        return read_table(self.spark, path, dimension_schema(name))

    def fact(self, name: str) -> DataFrame:
        spec = FACTS[name]
        path = self.path(name)
        if name not in self.counts:
            silver = self.silver(spec)
            rows_in = self._rows_out(f"{spec.name}_to_silver")
            fact = build_fact(
                silver, self.dimension("dim_product"), self.dimension("dim_store"), spec.date_col, [spec.silver_qty]
            )
            rows_out = write_table(fact, path, [spec.date_col])
            self.counts[name] = (rows_in, rows_out)
        return read_table(self.spark, path, fact_schema(spec))

    def run_all(self) -> None:
        """Every job in dependency order; a failure stops the later layers."""
        self.bronze(INVENTORY)
        self.bronze(SALES)
        self.silver(INVENTORY)
        self.silver(SALES)
        self.dimension("dim_product")
        self.dimension("dim_store")
        self.fact("fact_sales")
        self.fact("fact_inventory")


def refresh(spark: SparkSession, tables_dir: str, as_of, on_error: str, label: str) -> StarRefresh:
    return StarRefresh(
        spark,
        read_source(spark, tables_dir, "sales_drops"),
        read_source(spark, tables_dir, "stock_drops"),
        new_run_dir(spark, label),
        run_date(as_of),
        on_error,
    )


# Jobs over the raw tables in ``tables_dir``. Each run writes its tables under
# a fresh folder in the shared checkpoint location and returns the table the
# job publishes, read back from storage.


def inventory_to_bronze(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Land every inventory line in bronze with the run's load date."""
    return refresh(spark, tables_dir, as_of, "null", "inventory_to_bronze").bronze(INVENTORY)


def sales_to_bronze(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Land every sales line in bronze, unless the feed has no rows."""
    return refresh(spark, tables_dir, as_of, "null", "sales_to_bronze").bronze(SALES)


def inventory_to_silver(spark: SparkSession, tables_dir: str, as_of=None, on_error: str = "null") -> DataFrame:
    """Bronze inventory with the date parsed, keys trimmed and quantity typed."""
    return refresh(spark, tables_dir, as_of, on_error, "inventory_to_silver").silver(INVENTORY)


def sales_to_silver(spark: SparkSession, tables_dir: str, as_of=None, on_error: str = "null") -> DataFrame:
    """Bronze sales with the date parsed and the quantity renamed, still text."""
    return refresh(spark, tables_dir, as_of, on_error, "sales_to_silver").silver(SALES)


def dim_product(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One keyed row per distinct product name in silver sales."""
    return refresh(spark, tables_dir, as_of, "null", "dim_product").dimension("dim_product")


def dim_store(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One keyed row per distinct store id in silver sales."""
    return refresh(spark, tables_dir, as_of, "null", "dim_store").dimension("dim_store")


def fact_sales(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every silver sale whose product and store are members, with their keys."""
    return refresh(spark, tables_dir, as_of, "null", "fact_sales").fact("fact_sales")


def fact_inventory(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every silver stock row whose trimmed keys are sales members, with keys."""
    return refresh(spark, tables_dir, as_of, "null", "fact_inventory").fact("fact_inventory")


def ingest_all_feeds(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Land inventory, then sales, with one load date; rows landed per feed."""
    run = refresh(spark, tables_dir, as_of, "null", "ingest_all_feeds")
    rows = []
    for spec in (INVENTORY, SALES):
        path = run.path(STAR_TABLES[f"{spec.name}_to_bronze"])
        written = ingest(run.lines[spec.name], spec, path, run.as_of)
        if written is not None:
            rows.append((spec.name, run.as_of, written))
    schema = "feed string, load_date date, row_count bigint"
    return spark.createDataFrame(rows, schema)


def star_schema_refresh(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Refresh every layer from landing to facts; one row count per table."""
    run = refresh(spark, tables_dir, as_of, "null", "star_schema_refresh")
    run.run_all()
    rows = [(STAR_TABLES[job], run.counts[job][1]) for job in STAR_JOBS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def layer_row_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows each star job reads and writes, so loss between layers is visible."""
    run = refresh(spark, tables_dir, as_of, "null", "layer_row_counts")
    run.run_all()
    rows = [(job, *run.counts[job]) for job in STAR_JOBS]
    return spark.createDataFrame(rows, "job_name string, rows_in bigint, rows_out bigint")


def dropped_stock_rows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Silver inventory rows the inventory fact drops, with the first reason."""
    run = refresh(spark, tables_dir, as_of, "null", "dropped_stock_rows")
    silver = run.silver(INVENTORY)
    dropped = unresolved_rows(silver, run.dimension("dim_product"), run.dimension("dim_store"))
    return dropped.select("inventory_date", "product_name", "store_id", "qty_on_hand", "drop_reason")


def daily_sales_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Gold report per sale date and product: units, lines and stores.

    Built from the sales fact and the product dimension; quantities are read
    as whole numbers here (other text counts as nothing). Written to gold
    partitioned by sale date.
    """
    run = refresh(spark, tables_dir, as_of, "null", "daily_sales_report")
    report = daily_product_report(run.fact("fact_sales"), run.dimension("dim_product"))
    path = run.path("gold_daily_sales_report")
    write_table(report, path, ["sale_date"])
    schema = T.StructType(
        [
            T.StructField("sale_date", T.DateType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("units_sold", T.LongType()),
            T.StructField("sale_count", T.LongType()),
            T.StructField("store_count", T.LongType()),
        ]
    )
    return read_table(spark, path, schema)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A repeatable preview: the first ``n`` silver sales in full column order."""
    lines = landed_lines(read_source(spark, tables_dir, "sales_drops"), SALES, keep_lineage=False)
    silver = to_silver(lines, SALES)
    return ordered_sample(silver, n, ["sale_date", "product_name", "store_id", "qty_sold"])


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema, row count and NULLs per column of each raw feed table."""
    names = ["sales_drops", "stock_drops", "api_sales_lines", "product_drops", "store_events"]
    out = None
    for name in names:
        one = profile(read_source(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names. Tests compare each job with its statement. Loads are
# stamped with the current date, as the jobs are when no as_of is given.

_SALES_SILVER_SQL = """
SELECT CASE WHEN regexp_full_match(nullif(sale_date, ''), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN try_strptime(sale_date, '%d-%m-%Y')::DATE END AS sale_date,
       nullif(product_name, '') AS product_name,
       nullif(store_id, '') AS store_id,
       nullif(quantity_sold, '') AS qty_sold
FROM sales_drops
"""

_INVENTORY_SILVER_SQL = """
SELECT CASE WHEN regexp_full_match(nullif(inventory_date, ''), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN try_strptime(inventory_date, '%d-%m-%Y')::DATE END AS inventory_date,
       trim(nullif(product_name, ''), ' ') AS product_name,
       trim(nullif(store_id, ''), ' ') AS store_id,
       CASE WHEN regexp_full_match(trim(inventory_qty, ' '), '-?[0-9]+')
            THEN TRY_CAST(trim(inventory_qty, ' ') AS INTEGER) END AS qty_on_hand
FROM stock_drops
"""

_DIM_PRODUCT_SQL = """
SELECT coalesce(('0x' || substr(md5(product_name), 1, 15))::BIGINT, -1) AS product_id, product_name
FROM (SELECT DISTINCT product_name FROM silver_sales)
"""

_DIM_STORE_SQL = """
SELECT coalesce(('0x' || substr(md5(store_id), 1, 15))::BIGINT, -1) AS store_key, store_id
FROM (SELECT DISTINCT store_id FROM silver_sales)
"""


def with_star(body: str) -> str:
    return f"""
WITH silver_sales AS ({_SALES_SILVER_SQL}),
silver_inventory AS ({_INVENTORY_SILVER_SQL}),
dim_product AS ({_DIM_PRODUCT_SQL}),
dim_store AS ({_DIM_STORE_SQL}),
fact_sales AS (
  SELECT s.sale_date, p.product_id, d.store_key, s.qty_sold
  FROM silver_sales s JOIN dim_product p USING (product_name) JOIN dim_store d USING (store_id)
),
fact_inventory AS (
  SELECT s.inventory_date, p.product_id, d.store_key, s.qty_on_hand
  FROM silver_inventory s JOIN dim_product p USING (product_name) JOIN dim_store d USING (store_id)
)
{body}
"""


SALES_TO_BRONZE_SQL = """
SELECT nullif(sale_date, '') AS sale_date, nullif(product_name, '') AS product_name,
       nullif(store_id, '') AS store_id, nullif(quantity_sold, '') AS quantity_sold,
       current_date AS load_date
FROM sales_drops
"""

INVENTORY_TO_BRONZE_SQL = """
SELECT nullif(inventory_date, '') AS inventory_date, nullif(product_name, '') AS product_name,
       nullif(store_id, '') AS store_id, nullif(inventory_qty, '') AS inventory_qty,
       current_date AS load_date
FROM stock_drops
"""

SALES_TO_SILVER_SQL = _SALES_SILVER_SQL
INVENTORY_TO_SILVER_SQL = _INVENTORY_SILVER_SQL
DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")
DIM_STORE_SQL = with_star("SELECT * FROM dim_store")
FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")
FACT_INVENTORY_SQL = with_star("SELECT * FROM fact_inventory")

INGEST_ALL_FEEDS_SQL = """
SELECT 'inventory' AS feed, current_date AS load_date, count(*)::BIGINT AS row_count FROM stock_drops
UNION ALL
SELECT 'sales', current_date, count(*)::BIGINT FROM sales_drops HAVING count(*) > 0
"""

STAR_SCHEMA_REFRESH_SQL = with_star("""
SELECT 'bronze_inventory' AS table_name, (SELECT count(*) FROM stock_drops)::BIGINT AS row_count
UNION ALL SELECT 'bronze_sales', (SELECT count(*) FROM sales_drops)
UNION ALL SELECT 'silver_inventory', (SELECT count(*) FROM silver_inventory)
UNION ALL SELECT 'silver_sales', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM dim_store)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'fact_inventory', (SELECT count(*) FROM fact_inventory)
""")

LAYER_ROW_COUNTS_SQL = with_star("""
SELECT 'inventory_to_bronze' AS job_name, (SELECT count(*) FROM stock_drops)::BIGINT AS rows_in,
       (SELECT count(*) FROM stock_drops)::BIGINT AS rows_out
UNION ALL SELECT 'sales_to_bronze', (SELECT count(*) FROM sales_drops), (SELECT count(*) FROM sales_drops)
UNION ALL SELECT 'inventory_to_silver', (SELECT count(*) FROM stock_drops), (SELECT count(*) FROM silver_inventory)
UNION ALL SELECT 'sales_to_silver', (SELECT count(*) FROM sales_drops), (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM silver_sales), (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM silver_sales), (SELECT count(*) FROM dim_store)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM silver_sales), (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'fact_inventory', (SELECT count(*) FROM silver_inventory), (SELECT count(*) FROM fact_inventory)
""")

DROPPED_STOCK_ROWS_SQL = with_star("""
SELECT s.inventory_date, s.product_name, s.store_id, s.qty_on_hand,
       CASE WHEN s.product_name IS NULL THEN 'null_product'
            WHEN s.store_id IS NULL THEN 'null_store'
            WHEN p.product_name IS NULL THEN 'product_not_sold'
            ELSE 'store_not_sold' END AS drop_reason
FROM silver_inventory s
LEFT JOIN dim_product p ON s.product_name = p.product_name
LEFT JOIN dim_store d ON s.store_id = d.store_id
WHERE p.product_name IS NULL OR d.store_id IS NULL
""")

DAILY_SALES_REPORT_SQL = with_star("""
SELECT f.sale_date, p.product_name,
       sum(CASE WHEN regexp_full_match(trim(f.qty_sold, ' '), '-?[0-9]+')
                THEN TRY_CAST(trim(f.qty_sold, ' ') AS INTEGER) END)::BIGINT AS units_sold,
       count(*)::BIGINT AS sale_count, count(DISTINCT f.store_key)::BIGINT AS store_count
FROM fact_sales f JOIN dim_product p USING (product_id)
WHERE f.sale_date IS NOT NULL
GROUP BY f.sale_date, p.product_name
""")

SAMPLE_ROWS_SQL = with_star("""
SELECT * FROM silver_sales
ORDER BY sale_date NULLS FIRST, product_name NULLS FIRST, store_id NULLS FIRST, qty_sold NULLS FIRST
LIMIT 5
""")
