"""Feed audits: deliveries, repeats, lateness, date formats, key hygiene, scores.

These reports read the landed lines as delivered and count what is wrong
with them, so the people who send the feeds can be told what to fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import DAY_FIRST_SHAPE, parse_month_first
from larder.functions.text import is_blank, normalize_name
from larder.operators.validate import parse_api_line
from larder.plans.cleaning import CLEANED_INVENTORY_SQL, CLEANED_SALES_SQL, cleaned_lines
from larder.sources.tables import read_source
from larder.specs import INVENTORY, REJECT_REASONS, SALES

FEED_TABLES = {"sales": ("sales_drops", SALES), "inventory": ("stock_drops", INVENTORY)}
#: The values of a delivered line, named alike for all feeds.
LINE = ["business_date", "product_name", "store_id", "quantity"]


def _feed_lines(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    table, _ = FEED_TABLES[feed]
    return read_source(spark, tables_dir, table)


def duplicate_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered under two or more drop folders, per feed."""
    out = None
    for feed in FEED_TABLES:
        per_file = (
            _feed_lines(spark, tables_dir, feed)
            .groupBy("file_name")
            .agg(
                F.count_distinct("drop_folder").alias("folder_count"),
                F.min("drop_folder").alias("first_folder"),
                F.max("drop_folder").alias("last_folder"),
                F.count(F.lit(1)).alias("line_count"),
            )
            .where(F.col("folder_count") >= 2)
            .select(F.lit(feed).alias("feed"), "*")
        )
        out = per_file if out is None else out.unionByName(per_file)
    return out


def load_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines added to or removed from a file when it was delivered again, with their number of copies.

    Every delivery is compared with the one before it. Copies of a line are
    counted per delivery; each count is set against the next delivery's with
    the opposite sign, so one sum per line shows the difference and no
    delivery is joined to another.
    """
    out = None
    for feed, (_, spec) in FEED_TABLES.items():
        line = [F.col(c).alias(name) for c, name in zip([spec.date_col, spec.product_col, spec.store_col, spec.qty_col], LINE)]
        lines = _feed_lines(spark, tables_dir, feed).select(F.lit(feed).alias("feed"), "file_name", "drop_folder", *line)
        out = lines if out is None else out.unionByName(lines)
    deliveries = Window.partitionBy("feed", "file_name").orderBy("drop_folder")
    folders = out.select("feed", "file_name", "drop_folder").distinct()
    folders = folders.withColumn("previous_folder", F.lag("drop_folder").over(deliveries)).withColumn("next_folder", F.lead("drop_folder").over(deliveries))
    again = folders.where("previous_folder is not null or next_folder is not null")
    counts = out.join(again, ["feed", "file_name", "drop_folder"]).groupBy("feed", "file_name", "previous_folder", "drop_folder", "next_folder", *LINE).agg(F.count("*").alias("n"))
    now = counts.where("previous_folder is not null").select("feed", "file_name", "previous_folder", "drop_folder", *LINE, "n")
    before = counts.where("next_folder is not null").select("feed", "file_name", F.col("drop_folder").alias("previous_folder"), F.col("next_folder").alias("drop_folder"), *LINE, (-F.col("n")).alias("n"))
    changes = now.unionByName(before).groupBy("feed", "file_name", "previous_folder", "drop_folder", *LINE).agg(F.sum("n").alias("n")).where("n != 0")
    return changes.withColumn("change", F.when(F.col("n") > 0, "added").otherwise("removed")).withColumn("copies", F.abs("n")).drop("n")


def repeated_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines repeated inside one delivered file, with their copy count.

    Grouping treats NULL as equal to NULL, as GROUP BY does. Hardly any line
    repeats, so lines are spread over tasks before any is counted: what a task
    holds then follows from the size of its share, not from that of a file split.
    """
    cols = ["drop_folder", "file_name", "sale_date", "product_name", "store_id", "quantity_sold"]
    return (
        read_source(spark, tables_dir, "sales_drops")
        .repartition(*cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop: lines, dated lines, late lines and how many days late."""
    cleaned = cleaned_lines(spark, tables_dir, SALES)
    lag = F.datediff("drop_date", "sale_date")
    late = F.col("sale_date") < F.col("drop_date")
    return cleaned.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("sale_date").alias("dated_count"),
        F.count_if(late).alias("late_count"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
        F.avg(F.when(late, lag)).alias("mean_lag_days"),
    )


def month_first_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose dates only make sense month first, with day-first counts."""
    out = None
    for feed, (table, spec) in FEED_TABLES.items():
        text = F.col(spec.date_col)
        shaped = text.rlike(DAY_FIRST_SHAPE)
        day_first = F.when(shaped, F.try_to_date(text, "dd-MM-yyyy"))
        month_first = parse_month_first(text)
        per_file = (
            read_source(spark, tables_dir, table)
            .groupBy("drop_folder", "file_name")
            .agg(
                F.count(F.lit(1)).alias("line_count"),
                F.count_if(month_first.isNotNull() & day_first.isNull()).alias("month_first_only"),
                F.count_if(day_first.isNotNull() & month_first.isNull()).alias("day_first_only"),
            )
            .where(F.col("month_first_only") > 0)
            .select(F.lit(feed).alias("feed"), "*")
        )
        out = per_file if out is None else out.unionByName(per_file)
    return out


def key_padding_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dirty forms of product and store keys per feed, and how many collapse.

    Each value falls in the first class that fits: NULL, blank, space-padded,
    containing a tab. Distinct counts are exact: raw values as delivered and
    values in matching form (NFC, white space trimmed and collapsed, lower
    case). All four key columns are unpivoted into one aggregate per feed.
    """
    out = None
    for feed, (table, _) in FEED_TABLES.items():
        lines = read_source(spark, tables_dir, table)
        long = lines.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                        for c in ("product_name", "store_id")
                    ]
                )
            )
        )
        value = F.col("value")
        blank = value.isNotNull() & is_blank(value)
        padded = value.isNotNull() & ~blank & (value.startswith(" ") | value.endswith(" "))
        tab = value.isNotNull() & ~blank & ~padded & value.contains("\t")
        classes = long.groupBy("column_name").agg(
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(blank).alias("blank_count"),
            F.count_if(padded).alias("space_padded_count"),
            F.count_if(tab).alias("tab_count"),
        )
        # Distinct values are few next to the lines; only they are normalised.
        distinct_values = long.where(value.isNotNull()).distinct()
        distincts = distinct_values.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct_raw"),
            F.count_distinct(normalize_name(value)).alias("distinct_normalized"),
        )
        per_col = classes.join(distincts, "column_name", "left").select(
            F.lit(feed).alias("feed"),
            "column_name",
            "null_count",
            "blank_count",
            "space_padded_count",
            "tab_count",
            F.coalesce("distinct_raw", F.lit(0)).cast("bigint").alias("distinct_raw"),
            F.coalesce("distinct_normalized", F.lit(0)).cast("bigint").alias("distinct_normalized"),
        )
        out = per_col if out is None else out.unionByName(per_col)
    return out


def drop_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and drop: lines, valid lines, lines per reject reason, error rate."""
    out = None
    for feed, (_, spec) in FEED_TABLES.items():
        cleaned = cleaned_lines(spark, tables_dir, spec)
        reason = F.col("reject_reason")
        scored = cleaned.groupBy("drop_date").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(reason.isNull()).alias("valid_count"),
            *[F.count_if(reason == r).alias(r) for r in REJECT_REASONS],
        )
        rate = (F.col("line_count") - F.col("valid_count")).cast("double") / F.col("line_count").cast("double")
        scored = scored.select(F.lit(feed).alias("feed"), "*", rate.alias("error_rate"))
        out = scored if out is None else out.unionByName(scored)
    return out


def raw_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``product_name`` of every row of every feed (API lines parsed first)."""
    names = [
        read_source(spark, tables_dir, t).select("product_name")
        for t in ("sales_drops", "stock_drops", "product_drops", "store_events")
    ]
    api = parse_api_line(read_source(spark, tables_dir, "api_sales_lines")).where("is_object").select("product_name")
    out = api
    for n in names:
        out = out.unionByName(n)
    return out


def product_name_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map every raw spelling of a product name to one canonical name.

    Raw names are counted first (partial aggregation), so the normalisation
    and the choice of canonical spelling run over distinct names only. The
    canonical name of a matching form is its most frequent spelling (ties to
    the smallest by code point) with outer white space removed.
    """
    counted = raw_product_names(spark, tables_dir).groupBy(F.col("product_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    keyed = counted.where(F.col("raw_name").isNotNull()).withColumn("normalized", normalize_name("raw_name"))
    keyed = keyed.where(F.col("normalized").isNotNull())
    pick = F.min_by("raw_name", F.struct((-F.col("occurrences")).alias("o"), F.col("raw_name").alias("r")))
    canonical = keyed.groupBy("normalized").agg(pick.alias("_best"))
    canonical = canonical.select("normalized", F.regexp_replace("_best", r"^\s+|\s+$", "").alias("canonical_name"))
    return keyed.join(canonical, "normalized").select("raw_name", "normalized", "canonical_name", "occurrences")


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

DUPLICATE_FILE_DELIVERIES_SQL = """
SELECT 'sales' AS feed, file_name, count(DISTINCT drop_folder)::BIGINT AS folder_count,
       min(drop_folder) AS first_folder, max(drop_folder) AS last_folder, count(*)::BIGINT AS line_count
FROM sales_drops GROUP BY file_name HAVING count(DISTINCT drop_folder) >= 2
UNION ALL
SELECT 'inventory', file_name, count(DISTINCT drop_folder), min(drop_folder), max(drop_folder), count(*)
FROM stock_drops GROUP BY file_name HAVING count(DISTINCT drop_folder) >= 2
"""

REPEATED_SALES_LINES_SQL = """
SELECT drop_folder, file_name, sale_date, product_name, store_id, quantity_sold, count(*)::BIGINT AS copies
FROM sales_drops GROUP BY ALL HAVING count(*) >= 2
"""

LATE_SALES_REPORT_SQL = f"""
SELECT drop_date, count(*)::BIGINT AS line_count, count(sale_date)::BIGINT AS dated_count,
       count(*) FILTER (WHERE sale_date < drop_date)::BIGINT AS late_count,
       max(CASE WHEN sale_date < drop_date THEN drop_date - sale_date END)::INTEGER AS max_lag_days,
       avg(CASE WHEN sale_date < drop_date THEN drop_date - sale_date END)::DOUBLE AS mean_lag_days
FROM ({CLEANED_SALES_SQL}) GROUP BY drop_date
"""


def _month_first_sql(feed: str, table: str, col: str) -> str:
    shaped = f"regexp_full_match({col}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')"
    dmy = f"CASE WHEN {shaped} THEN try_strptime({col}, '%d-%m-%Y') END"
    mdy = f"CASE WHEN {shaped} THEN try_strptime({col}, '%m-%d-%Y') END"
    return f"""
SELECT '{feed}' AS feed, drop_folder, file_name, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE {mdy} IS NOT NULL AND {dmy} IS NULL)::BIGINT AS month_first_only,
       count(*) FILTER (WHERE {dmy} IS NOT NULL AND {mdy} IS NULL)::BIGINT AS day_first_only
FROM {table} GROUP BY drop_folder, file_name
HAVING count(*) FILTER (WHERE {mdy} IS NOT NULL AND {dmy} IS NULL) > 0
"""


MONTH_FIRST_FILES_SQL = (
    _month_first_sql("sales", "sales_drops", "sale_date")
    + " UNION ALL "
    + _month_first_sql("inventory", "stock_drops", "inventory_date")
)

_NORMALIZED_SQL = "nullif(lower(trim(regexp_replace(nfc_normalize({v}), '\\s+', ' ', 'g'))), '')"


def _padding_sql(feed: str, table: str) -> str:
    blank = "(v IS NOT NULL AND regexp_full_match(v, '\\s*'))"
    padded = f"(v IS NOT NULL AND NOT {blank} AND (starts_with(v, ' ') OR ends_with(v, ' ')))"
    tab = f"(v IS NOT NULL AND NOT {blank} AND NOT {padded} AND contains(v, chr(9)))"
    norm = _NORMALIZED_SQL.format(v="v")
    return f"""
SELECT '{feed}' AS feed, column_name, count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE {blank})::BIGINT AS blank_count,
       count(*) FILTER (WHERE {padded})::BIGINT AS space_padded_count,
       count(*) FILTER (WHERE {tab})::BIGINT AS tab_count,
       count(DISTINCT v)::BIGINT AS distinct_raw, count(DISTINCT {norm})::BIGINT AS distinct_normalized
FROM (SELECT 'product_name' AS column_name, product_name AS v FROM {table}
      UNION ALL SELECT 'store_id', store_id FROM {table})
GROUP BY column_name
"""


KEY_PADDING_AUDIT_SQL = _padding_sql("sales", "sales_drops") + " UNION ALL " + _padding_sql("inventory", "stock_drops")


def _scorecard_sql(feed: str, cleaned: str) -> str:
    return f"""
SELECT '{feed}' AS feed, drop_date, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS valid_count,
       count(*) FILTER (WHERE reject_reason = 'bad_date')::BIGINT AS bad_date,
       count(*) FILTER (WHERE reject_reason = 'missing_key')::BIGINT AS missing_key,
       count(*) FILTER (WHERE reject_reason = 'bad_quantity')::BIGINT AS bad_quantity,
       count(*) FILTER (WHERE reject_reason = 'date_mismatch')::BIGINT AS date_mismatch,
       (count(*) - count(*) FILTER (WHERE reject_reason IS NULL))::DOUBLE / count(*) AS error_rate
FROM ({cleaned}) GROUP BY drop_date
"""


DROP_QUALITY_SCORECARD_SQL = (
    _scorecard_sql("sales", CLEANED_SALES_SQL) + " UNION ALL " + _scorecard_sql("inventory", CLEANED_INVENTORY_SQL)
)

PRODUCT_NAME_MATCHING_SQL = f"""
WITH raw AS (
  SELECT product_name FROM sales_drops UNION ALL SELECT product_name FROM stock_drops
  UNION ALL SELECT product_name FROM product_drops UNION ALL SELECT product_name FROM store_events
  UNION ALL SELECT CASE WHEN json_valid(line) THEN json_extract_string(line, '$.product_name') END
    FROM api_sales_lines
    WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false)
), counted AS (
  SELECT product_name AS raw_name, count(*)::BIGINT AS occurrences FROM raw
  WHERE product_name IS NOT NULL GROUP BY product_name
), keyed AS (
  SELECT *, {_NORMALIZED_SQL.format(v="raw_name")} AS normalized FROM counted
)
SELECT raw_name, normalized,
       regexp_replace(first(raw_name ORDER BY occurrences DESC, raw_name) OVER (PARTITION BY normalized),
                      '^\\s+|\\s+$', '', 'g') AS canonical_name,
       occurrences
FROM keyed WHERE normalized IS NOT NULL
"""

LOAD_DIFFERENCE_SQL = """
WITH l AS (
  SELECT 'sales' AS feed, file_name, drop_folder, sale_date AS business_date, product_name, store_id, quantity_sold AS quantity FROM sales_drops
  UNION ALL SELECT 'inventory', file_name, drop_folder, inventory_date, product_name, store_id, inventory_qty FROM stock_drops
), f AS (
  SELECT feed, file_name, drop_folder, lag(drop_folder) OVER (PARTITION BY feed, file_name ORDER BY drop_folder) AS previous_folder
  FROM (SELECT DISTINCT feed, file_name, drop_folder FROM l)
), pairs AS (SELECT * FROM f WHERE previous_folder IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY feed, file_name, drop_folder, business_date, product_name, store_id, quantity) AS copy FROM l),
later AS (SELECT p.feed, p.file_name, previous_folder, p.drop_folder, business_date, product_name, store_id, quantity, copy
          FROM pairs p JOIN numbered n ON n.feed = p.feed AND n.file_name = p.file_name AND n.drop_folder = p.drop_folder),
earlier AS (SELECT p.feed, p.file_name, previous_folder, p.drop_folder, business_date, product_name, store_id, quantity, copy
            FROM pairs p JOIN numbered n ON n.feed = p.feed AND n.file_name = p.file_name AND n.drop_folder = p.previous_folder)
SELECT * EXCLUDE (copy), 'added' AS change, count(*) AS copies FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) GROUP BY ALL
UNION ALL
SELECT * EXCLUDE (copy), 'removed' AS change, count(*) AS copies FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later) GROUP BY ALL
"""
