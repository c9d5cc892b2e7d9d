"""Latest-row-per-key and type-2 history.

"Latest" is picked by aggregation (``max_by`` over an ordering struct), not by
ranking inside a window, so each map task first reduces its own share of a
key to one row. A key that holds a third of all rows then costs one row per
task in the shuffle, not a third of the table in one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order_by`` values.

    Ties on every ``order_by`` column are broken by the remaining columns, so
    the choice is repeatable; in sound data such ties are exact repeats.
    """
    rest = [c for c in df.columns if c not in keys]
    others = [c for c in rest if c not in order_by]
    rank = F.struct(*[F.col(c) for c in order_by + others])
    payload = F.struct(*[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max_by(payload, rank).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def history_intervals(versions: DataFrame, key: str, version: str, valid_from: str) -> DataFrame:
    """Close each version's interval at the next version's start.

    ``versions`` holds one row per (key, version). Adds ``valid_to`` (NULL for
    the last version) and ``is_current``. A key has only a handful of
    versions, so the window partitions are small whatever the raw volume.
    """
    w = Window.partitionBy(key).orderBy(version)
    return versions.withColumn("valid_to", F.lead(valid_from).over(w)).withColumn(
        "is_current", F.lead(version).over(w).isNull()
    )
