"""Follow-ups on the sales feed: late growth of a day's sales, silent stores, effects of price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.validate import clean_feed, valid_rows
from larder.plans.cleaning import SALES_DELIVERY_DEDUP_SQL, VALID_SALES_SQL, sales_delivery_dedup, valid_sales
from larder.plans.products import PRICE_CHANGES_SQL, price_changes
from larder.plans.stock import DAILY_STOCK_LEVELS_SQL, daily_stock_levels
from larder.sources.landing import landed_lines
from larder.specs import SALES


def sales_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each sale date's units grew drop by drop; second deliveries of a file do not count."""
    lines = valid_rows(clean_feed(landed_lines(sales_delivery_dedup(spark, tables_dir), SALES), SALES))
    drops = lines.where("drop_date is not null").groupBy("sale_date", "drop_date").agg(F.sum("qty_sold").alias("units_added"))
    all_drops = Window.partitionBy("sale_date")
    so_far = all_drops.orderBy("drop_date").rowsBetween(Window.unboundedPreceding, 0)
    return drops.select(
        "sale_date",
        "drop_date",
        "units_added",
        F.sum("units_added").over(so_far).alias("units_known"),
        F.sum("units_added").over(all_drops).alias("units_final"),
    ).withColumn("share_known", F.try_divide("units_known", "units_final"))


def _store_key(store: str) -> F.Column:
    """Store ids as the silence report tells them apart: without padding and case."""
    return F.upper(F.btrim(store, F.lit(" \t")))


def store_silence_report(spark: SparkSession, tables_dir: str, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` days without a line of a store, from its first sale to the feed's last day."""
    days = valid_sales(spark, tables_dir).select(_store_key("store_id").alias("store_id"), "sale_date").where("store_id != ''").distinct()
    last_day = days.agg(F.max("sale_date").alias("last_day"))
    next_day = F.lead("sale_date").over(Window.partitionBy("store_id").orderBy("sale_date"))
    gaps = days.withColumn("next_day", next_day).join(F.broadcast(last_day)).select(
        "store_id",
        F.date_add("sale_date", 1).alias("gap_start"),
        F.coalesce(F.date_sub("next_day", 1), "last_day").alias("gap_end"),
        F.col("next_day").isNull().alias("still_silent"),
    )
    length = F.datediff("gap_end", "gap_start") + 1
    return gaps.select("store_id", "gap_start", "gap_end", length.alias("gap_days"), "still_silent").where(F.col("gap_days") >= max(min_days, 1))


def price_change_impact(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Units sold in the ``days`` before and from every list-price change.

    Sales are summed per product and day first, so a hot product joins as at
    most one row for each day.
    """
    daily = valid_sales(spark, tables_dir).groupBy("product_name", "sale_date").agg(F.sum("qty_sold").alias("units"))
    changes = price_changes(spark, tables_dir).withColumn("change_date", F.to_date("changed_at"))
    key = ["product_name", "version", "change_date", "old_price", "new_price"]
    from_change = F.datediff("sale_date", "change_date")
    sold = changes.join(daily, "product_name", "left").withColumn("day", from_change)
    units = lambda first, last: F.coalesce(F.sum(F.when(F.col("day").between(first, last), F.col("units"))), F.lit(0))
    change = F.when(F.col("units_before") > 0, (F.col("units_after") - F.col("units_before")) / F.col("units_before"))
    return (
        sold.groupBy(*key)
        .agg(units(-days, -1).alias("units_before"), units(0, days - 1).alias("units_after"))
        .withColumn("unit_change", change)
    )


def stockouts(levels: DataFrame) -> DataFrame:
    """Periods without stock per store and product, from the first level at or below zero to the day before the next above."""
    pair = Window.partitionBy("store_id", "product_name").orderBy("inventory_date")
    last_day = levels.agg(F.max("inventory_date").alias("last_day"))
    is_out = F.col("qty_on_hand") <= 0
    turns = levels.withColumn("is_out", is_out).withColumn("was_out", F.coalesce(F.lag(is_out).over(pair), F.lit(False))).where("is_out != was_out")
    periods = turns.withColumn("refilled", F.lead("inventory_date").over(pair)).where("is_out").join(F.broadcast(last_day))
    return periods.select("store_id", "product_name", F.col("inventory_date").alias("stockout_start"), F.coalesce(F.date_sub("refilled", 1), "last_day").alias("stockout_end"))


def overlapping(left: DataFrame, right: DataFrame, key: str, left_days: tuple[str, str], right_days: tuple[str, str], bin_days: int = 32) -> DataFrame:
    """Pairs of periods with the same key that share a day, each pair once.

    Periods are listed under every stretch of ``bin_days`` days that they touch
    and joined by key and stretch, so long periods meet without comparing all
    with all. A pair is reported in the stretch where the later one begins.
    """
    number = lambda day: F.floor(F.unix_date(day) / bin_days)
    in_bins = lambda df, days: df.withColumn("bin", F.explode(F.sequence(number(days[0]), number(days[1]))))
    shared = (F.col(left_days[0]) <= F.col(right_days[1])) & (F.col(right_days[0]) <= F.col(left_days[1]))
    both = in_bins(left, left_days).join(in_bins(right, right_days), [key, "bin"]).where(shared)
    return both.where(F.col("bin") == number(F.greatest(left_days[0], right_days[0]))).drop("bin")


def silence_stockout_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stockouts during which their store sent no sales, so that lost sales can't be judged from them."""
    empty = stockouts(daily_stock_levels(spark, tables_dir)).withColumn("store", _store_key("store_id"))
    silent = store_silence_report(spark, tables_dir).select(F.col("store_id").alias("store"), "gap_start", "gap_end")
    found = overlapping(empty, silent, "store", ("stockout_start", "stockout_end"), ("gap_start", "gap_end"))
    days = F.datediff(F.least("stockout_end", "gap_end"), F.greatest("stockout_start", "gap_start")) + 1
    return found.select("store_id", "product_name", "stockout_start", "stockout_end", "gap_start", "gap_end", days.alias("overlap_days"))


# Reference SQL (DuckDB dialect) over the raw tables.

SALES_RESTATEMENT_SQL = f"""
WITH sales_drops AS ({SALES_DELIVERY_DEDUP_SQL}), v AS (SELECT * FROM ({VALID_SALES_SQL}) WHERE drop_date IS NOT NULL)
SELECT d.sale_date, d.drop_date, sum(v.qty_sold) FILTER (WHERE v.drop_date = d.drop_date)::BIGINT AS units_added,
       sum(v.qty_sold) FILTER (WHERE v.drop_date <= d.drop_date)::BIGINT AS units_known,
       sum(v.qty_sold)::BIGINT AS units_final, units_known / nullif(units_final, 0) AS share_known
FROM (SELECT DISTINCT sale_date, drop_date FROM v) d JOIN v USING (sale_date) GROUP BY d.sale_date, d.drop_date
"""

STORE_SILENCE_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT upper(trim(store_id, ' ' || chr(9))) AS store_id, sale_date FROM ({VALID_SALES_SQL}) WHERE trim(store_id, ' ' || chr(9)) <> ''),
silent AS (
  SELECT store_id, day FROM (
    SELECT store_id, unnest(generate_series(min(sale_date), (SELECT max(sale_date) FROM s), INTERVAL 1 DAY))::DATE AS day
    FROM s GROUP BY store_id)
  WHERE (store_id, day) NOT IN (SELECT (store_id, sale_date) FROM s)
), runs AS (SELECT *, day - row_number() OVER (PARTITION BY store_id ORDER BY day)::INT AS run FROM silent)
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days,
       max(day) = (SELECT max(sale_date) FROM s) AS still_silent
FROM runs GROUP BY store_id, run HAVING count(*) >= 3
"""

PRICE_CHANGE_IMPACT_SQL = f"""
WITH c AS (SELECT *, changed_at::DATE AS change_date FROM ({PRICE_CHANGES_SQL}))
SELECT c.product_name, c.version, change_date, old_price, new_price,
       coalesce(sum(qty_sold) FILTER (WHERE sale_date >= change_date - 28 AND sale_date < change_date), 0)::BIGINT AS units_before,
       coalesce(sum(qty_sold) FILTER (WHERE sale_date >= change_date AND sale_date < change_date + 28), 0)::BIGINT AS units_after,
       CASE WHEN units_before > 0 THEN (units_after - units_before) / units_before END AS unit_change
FROM c LEFT JOIN ({VALID_SALES_SQL}) s ON s.product_name = c.product_name GROUP BY ALL
"""

SILENCE_STOCKOUT_OVERLAP_SQL = f"""
WITH l AS (SELECT store_id, product_name, inventory_date AS day, qty_on_hand AS qty FROM ({DAILY_STOCK_LEVELS_SQL})),
starts AS (
  SELECT * FROM l WHERE qty <= 0 AND coalesce((SELECT arg_max(p.qty, p.day) FROM l p WHERE p.store_id = l.store_id
    AND p.product_name = l.product_name AND p.day < l.day), 1) > 0
), o AS (
  SELECT s.store_id, s.product_name, s.day AS stockout_start,
         coalesce((SELECT min(n.day) - 1 FROM l n WHERE n.store_id = s.store_id AND n.product_name = s.product_name
                   AND n.day > s.day AND n.qty > 0), (SELECT max(day) FROM l))::DATE AS stockout_end FROM starts s
)
SELECT o.*, g.gap_start, g.gap_end,
       (least(stockout_end, gap_end) - greatest(stockout_start, gap_start) + 1)::INT AS overlap_days
FROM o JOIN ({STORE_SILENCE_REPORT_SQL}) g ON upper(trim(o.store_id, ' ' || chr(9))) = g.store_id
 AND stockout_start <= gap_end AND gap_start <= stockout_end
"""
