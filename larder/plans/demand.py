"""What drives demand: how it reacts to prices, and which products sell together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.asof import asof_join
from larder.plans.cleaning import VALID_SALES_SQL, valid_sales
from larder.plans.products import PRODUCT_HISTORY_SCD2_SQL, product_history
from larder.plans.sales import weekly_sales_rollup
from larder.session import new_run_dir
from larder.sources.tables import read_table, write_table

#: Baskets that one task searches for frequent sets.
BASKETS_PER_TASK = 10_000


def price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each product's daily units follow its list price: a least-squares line over all days with a price.

    Days are never listed one by one. Each price contributes its number of
    days and the units sold on them, and the line follows from such sums.
    """
    daily = valid_sales(spark, tables_dir).groupBy("product_name", "sale_date").agg(F.sum(F.col("qty_sold").cast("bigint")).alias("units"))
    last_day = daily.agg(F.max("sale_date").alias("last_day"))
    versions = Window.partitionBy("product_name").orderBy("valid_from")
    # The last version that starts on a day is valid on that day.
    history = product_history(spark, tables_dir).select("product_name", "valid_from", "retail_price", F.to_date("valid_from").alias("first_day"))
    spans = history.withColumn("next_day", F.lead("first_day").over(versions)).join(F.broadcast(last_day))
    days = F.datediff(F.least(F.coalesce("next_day", F.date_add("last_day", 1)), F.date_add("last_day", 1)), "first_day")
    spans = spans.withColumn("days", days).where("days > 0 and retail_price is not null").select("product_name", "valid_from", "retail_price", "days")

    day_end = F.to_timestamp_ntz(F.date_add("sale_date", 1))
    sold = asof_join(daily.withColumn("day_end", day_end), history.select("product_name", "valid_from", F.col("valid_from").alias("since")), by=["product_name"], left_time="day_end", right_time="valid_from", strict=True)
    sold = sold.groupBy("product_name", F.col("since").alias("valid_from")).agg(F.sum("units").alias("units"))

    product = Window.partitionBy("product_name")
    mean = lambda total: F.sum(total).over(product) / F.sum("days").over(product)
    prices = spans.join(sold, ["product_name", "valid_from"], "left").fillna(0, ["units"])
    prices = prices.withColumn("avg_price", mean(F.col("retail_price") * F.col("days"))).withColumn("avg_units", mean("units"))
    off = F.col("retail_price") - F.col("avg_price")
    line = prices.groupBy("product_name", "avg_price", "avg_units").agg(
        F.sum("days").cast("bigint").alias("days"),
        (F.sum(off * F.col("units")) / F.nullif(F.sum(off * off * F.col("days")), F.lit(0.0))).alias("slope"),
        (F.min("retail_price") < F.max("retail_price")).alias("varied"),
    )
    elasticity = F.when(F.col("avg_units") > 0, F.col("slope") * F.col("avg_price") / F.col("avg_units"))
    return line.where("varied").select("product_name", "days", "avg_price", "avg_units", "slope", elasticity.alias("elasticity"))


def products_sold_together(spark: SparkSession, tables_dir: str, min_baskets: int = 20) -> DataFrame:
    """Products that a store often sells on the same day: every frequent set, split into one product and the others.

    A basket holds the distinct products that one store sold on one day. Sets
    in at least ``min_baskets`` of them are found by FP-growth, which spreads
    baskets by their products and never lists candidate sets. A task holds the
    search trees of its share of baskets in memory, so there are more shares,
    not larger ones, as sales grow. Baskets and sets are written, as each is
    read several times.
    """
    lines = valid_sales(spark, tables_dir).where("qty_sold > 0")
    folder = new_run_dir(spark, "products_sold_together")
    total = write_table(lines.groupBy("store_id", "sale_date").agg(F.collect_set("product_name").alias("items")), f"{folder}/baskets")
    shares = max(8, total // BASKETS_PER_TASK)
    baskets = read_table(spark, f"{folder}/baskets").repartition(shares).persist(StorageLevel.DISK_ONLY)
    # Half a basket less, so that rounding never asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_baskets - 0.5) / max(total, 1)), numPartitions=shares).fit(baskets)
    write_table(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")), f"{folder}/sets")
    baskets.unpersist()
    sets = read_table(spark, f"{folder}/sets")
    rules = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    others = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("with_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("with_consequent"))
    confidence = F.col("baskets") / F.col("with_antecedent")
    return rules.join(others, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / total).alias("support"), confidence.alias("confidence"), (confidence * total / F.col("with_consequent")).alias("lift")
    )


def level_stretches(units: np.ndarray, shortest: int = 4) -> list[int]:
    """Where to cut a series of weekly units into stretches of steady demand; the start of each stretch.

    The cuts have the least total cost: squared distances from each stretch's
    mean, plus 3 ln(n) times half the mean squared step between neighbouring
    weeks per cut. Of equally cheap ways the one with the fewest cuts is
    taken. Stretches have at least ``shortest`` weeks.
    """
    n = len(units)
    if n < 2 * shortest:
        return [0]
    off = units - np.round(np.mean(units))  # keeps the squares small
    sums, squares = np.concatenate([[0.0], np.cumsum(off)]), np.concatenate([[0.0], np.cumsum(off * off)])
    per_cut = 3 * np.log(n) * np.mean(np.diff(off) ** 2) / 2
    slack = 1e-9 * (squares[-1] + per_cut)
    best, cuts, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    best[0] = -per_cut  # the first stretch needs no cut
    cuts[0] = -1
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        total = best[begin] + per_cut + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        cheapest = begin[total <= total.min() + slack]
        start[end] = cheapest[np.argmin(cuts[cheapest])]
        best[end], cuts[end] = total[start[end]], cuts[start[end]] + 1
    found = [int(start[n])]
    while found[-1] > 0:
        found.append(int(start[found[-1]]))
    return found[::-1]


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _stretch_starts(series: pd.Series) -> pd.Series:
    return series.map(lambda units: level_stretches(np.asarray(units, dtype=float)))


def demand_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of weeks in which a product's demand kept its level, and the change from one to the next.

    A product's series has one number a week over the weeks of all products,
    so it stays short however much is sold.
    """
    weekly = weekly_sales_rollup(spark, tables_dir)
    span = weekly.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    weeks = F.expr("sequence(first, last, interval 7 days)")
    sold = weekly.groupBy("product_name").agg(F.map_from_entries(F.collect_list(F.struct("week_start", "units"))).alias("sold"))
    series = sold.join(F.broadcast(span)).select(
        "product_name", weeks.alias("weeks"), F.transform(weeks, lambda week: F.coalesce(F.try_element_at("sold", week), F.lit(0))).alias("units")
    )
    cut = series.withColumn("starts", _stretch_starts("units")).select("*", F.posexplode("starts").alias("place", "start"))
    end = F.coalesce(F.get("starts", F.col("place") + 1), F.size("weeks"))

    def mean(start: F.Column, end: F.Column) -> F.Column:
        total = F.aggregate(F.slice("units", start + 1, end - start), F.lit(0).cast("bigint"), lambda sum, units: sum + units)
        return total / (end - start)

    before = F.when(F.col("place") > 0, F.get("starts", F.col("place") - 1))
    return cut.select(
        "product_name",
        F.get("weeks", F.col("start")).alias("first_week"),
        F.get("weeks", end - 1).alias("last_week"),
        mean(F.col("start"), end).alias("avg_units"),
        F.when(F.col("place") > 0, mean(F.col("start"), end) - mean(before, F.col("start"))).alias("change"),
    )


# Reference SQL (DuckDB dialect) over the raw tables: one row per product and day.

PRICE_ELASTICITY_SQL = f"""
WITH h AS ({PRODUCT_HISTORY_SCD2_SQL}), s AS (SELECT product_name, sale_date, sum(qty_sold) AS units FROM ({VALID_SALES_SQL}) GROUP BY ALL),
days AS (
  SELECT DISTINCT h.product_name, unnest(generate_series(h.valid_from::DATE, (SELECT max(sale_date) FROM s), INTERVAL 1 DAY))::DATE AS day FROM h
), priced AS (
  SELECT d.product_name, d.day, arg_max(struct_pack(p := h.retail_price), h.valid_from).p AS price
  FROM days d JOIN h ON h.product_name = d.product_name AND h.valid_from < d.day + INTERVAL 1 DAY GROUP BY ALL
), o AS (
  SELECT p.product_name, p.price, coalesce(s.units, 0)::DOUBLE AS units
  FROM priced p LEFT JOIN s ON s.product_name = p.product_name AND s.sale_date = p.day WHERE p.price IS NOT NULL
)
SELECT product_name, count(*) AS days, avg(price) AS avg_price, avg(units) AS avg_units, regr_slope(units, price) AS slope,
       CASE WHEN avg(units) > 0 THEN regr_slope(units, price) * avg(price) / avg(units) END AS elasticity
FROM o GROUP BY product_name HAVING count(DISTINCT price) > 1
"""
