"""Inspection: row counts, ordered previews and one-pass column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each DataFrame, one aggregate each."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def sample_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, NULLs first).

    Planned as a per-partition top-n followed by a merge of those small
    lists, so no full sort or shuffle of the table happens.
    """
    keys = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, rows and NULLs.

    All counts come from one aggregate over the table, then are unpivoted.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f.name).isNull()).alias(f"_nulls_{i}") for i, f in enumerate(fields)]
    counted = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").cast("bigint").alias("row_count"),
            F.col(f"_nulls_{i}").cast("bigint").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counted.select(F.inline(F.array(*entries)))
