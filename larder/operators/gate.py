"""Error-rate gate: stop publishing a feed whose rejected share is too high."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.1


def error_gate(checked: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: total rows, rejected rows, error rate and whether it passes.

    A rejected row has a non-NULL ``reject_reason``. The rate is NULL for no
    rows; a feed passes at or below the threshold, and when it has no rows.
    """
    counted = checked.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
    )
    rate = F.try_divide(F.col("rejected_rows").cast("double"), F.nullif(F.col("total_rows"), F.lit(0)).cast("double"))
    return counted.select(
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
        rate.alias("error_rate"),
        F.coalesce(rate <= F.lit(threshold), F.lit(True)).alias("passed"),
    )
