"""Facts: swap natural keys for surrogate keys by joining to the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_keys(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Inner-join ``df`` to each dimension on its natural key, in order.

    Matching is exact and case-sensitive; NULL never matches, so such rows
    are dropped. No join strategy is forced: the planner broadcasts a
    dimension only when its measured size is under the broadcast threshold
    and otherwise shuffles both sides, and adaptive execution splits a hot
    key's partition on the fact side.
    """
    out = df
    for natural, dim in lookups.items():
        out = out.join(dim, natural, "inner")
    return out


def build_fact(
    silver: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    date_col: str,
    measures: list[str],
) -> DataFrame:
    """Each silver row whose product and store are both members, with keys."""
    joined = resolve_keys(silver, {"product_name": dim_product, "store_id": dim_store})
    return joined.select(F.to_date(date_col).alias(date_col), "product_id", "store_key", *measures)


def unresolved_rows(silver: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Silver rows a fact drops, each with the first reason that applies.

    Reasons: ``null_product``, ``null_store``, ``product_not_sold``,
    ``store_not_sold``. Membership is tested with left joins against the
    distinct members (one row per member), so rows are never multiplied.
    """
    products = dim_product.select("product_name", F.lit(True).alias("_product_member"))
    stores = dim_store.select("store_id", F.lit(True).alias("_store_member"))
    joined = silver.join(products, "product_name", "left").join(stores, "store_id", "left")
    reason = (
        F.when(F.col("product_name").isNull(), "null_product")
        .when(F.col("store_id").isNull(), "null_store")
        .when(F.col("_product_member").isNull(), "product_not_sold")
        .when(F.col("_store_member").isNull(), "store_not_sold")
    )
    cols = [c for c in silver.columns]
    return joined.select(*cols, reason.alias("drop_reason")).where(F.col("drop_reason").isNotNull())
