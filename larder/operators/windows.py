"""Ranking, running totals and moving windows over pre-aggregated rows.

Each helper expects rows that were already aggregated to the grain it ranks
or accumulates over (one row per store and product, per product and day, ...),
so a window partition holds at most one row per member or day, never the raw
lines of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``; ties get distinct ranks."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ranks_within(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Competition rank and dense rank of ``value`` (largest first) per group."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn("rank", F.rank().over(w)).withColumn("dense_rank", F.dense_rank().over(w))


def running_total(df: DataFrame, group: list[str], order: str, value: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` per group up to and including each row's ``order``."""
    w = Window.partitionBy(*group).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def trailing_days_sum(df: DataFrame, group: list[str], day: str, value: str, days: int) -> F.Column:
    """Sum of ``value`` over the ``days`` calendar days ending on each row's day.

    A range frame over the day number, so missing days simply contribute
    nothing (count as zero).
    """
    w = Window.partitionBy(*group).orderBy(F.unix_date(F.col(day))).rangeBetween(-(days - 1), 0)
    return F.sum(value).over(w)


def share_before(df: DataFrame, order: list, value: str, out: str = "share_before", slices: int | None = None) -> DataFrame:
    """For rows in a global ``order``: the sum of ``value`` over all earlier rows
    divided by the grand total.

    A distributed prefix sum: rows are range-partitioned in ``order``, each
    slice sums its own rows, the small table of slice totals gives each slice
    its offset, and the offset is joined back. No single task ever sees more
    than its slice.
    """
    n = slices or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id())
    local = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_before_in_slice", F.coalesce(F.sum(value).over(local), F.lit(0)))
    totals = ranged.groupBy("_slice").agg(F.sum(value).alias("_slice_total"))
    offsets = totals.select(
        "_slice",
        F.coalesce(
            F.sum("_slice_total").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_slice_total").over(Window.partitionBy()).alias("_grand_total"),
    )
    # One row per slice: a bounded table, safe to broadcast.
    joined = with_local.join(F.broadcast(offsets), "_slice")
    share = F.try_divide(
        (F.col("_offset") + F.col("_before_in_slice")).cast("double"), F.col("_grand_total").cast("double")
    )
    return joined.withColumn(out, share).drop("_slice", "_before_in_slice", "_offset", "_grand_total")
