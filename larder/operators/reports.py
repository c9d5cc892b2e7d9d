"""Gold reports over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import parse_int


def daily_product_report(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per (sale_date, product_name): units, lines and distinct stores.

    The fact is aggregated on its surrogate key first (partial aggregation
    collapses hot products in each task); only then are product names
    attached, so the join sees one row per date and product.
    """
    daily = (
        fact_sales.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date", "product_id")
        .agg(
            F.sum(parse_int("qty_sold").cast("bigint")).alias("units_sold"),
            F.count(F.lit(1)).alias("sale_count"),
            F.count_distinct("store_key").alias("store_count"),
        )
    )
    return daily.join(dim_product, "product_id").select(
        "sale_date", "product_name", "units_sold", "sale_count", "store_count"
    )
