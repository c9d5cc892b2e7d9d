"""As-of join: attach the latest right row at or before each left row's time.

Spark has no native as-of join. This one is a sort-based merge expressed with
DataFrame operations: the distinct left probe times and the right rows are
unioned, ordered per ``by`` key by time, and each probe takes the last right
row seen so far (``last(..., ignorenulls=True)`` over a running frame). A
window partition holds one row per distinct probe time plus one per right row
of that key, never the raw left rows, so duplicate or hot left rows cost
nothing extra. The matched values are joined back to the left rows on an
equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    strict: bool = False,
) -> DataFrame:
    """Every left row, with the columns of the right row of the same ``by``
    keys whose ``right_time`` is the largest at or before (``strict``: before)
    the left row's ``left_time``; NULL when there is none.
    """
    payload = [c for c in right.columns if c not in by]
    probes = left.select(*by, F.col(left_time).alias("_t")).distinct()
    # At equal times a right row is visible to the probe unless strict.
    probe_rank, right_rank = (0, 1) if strict else (1, 0)
    probe_rows = probes.select(
        *by, "_t", F.lit(probe_rank).alias("_side"), F.lit(None).cast(_payload_type(right, payload)).alias("_row")
    )
    right_rows = right.select(
        *by,
        F.col(right_time).cast(left.schema[left_time].dataType).alias("_t"),
        F.lit(right_rank).alias("_side"),
        F.struct(*payload).alias("_row"),
    )
    w = (
        Window.partitionBy(*by)
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = probe_rows.unionByName(right_rows).withColumn("_match", F.last("_row", ignorenulls=True).over(w))
    matched = merged.where(F.col("_side") == probe_rank).select(
        *by, F.col("_t").alias(left_time), *[F.col(f"_match.{c}").alias(c) for c in payload]
    )
    return left.join(matched, by + [left_time], "left")


def _payload_type(right: DataFrame, payload: list[str]) -> T.StructType:
    return T.StructType([right.schema[c] for c in payload])
