"""Dimensions: distinct members of a natural key with a stable surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.keys import surrogate_key


class DuplicateKeyError(ValueError):
    """Two members of a dimension received the same surrogate key."""


def distinct_members(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key``, compared exactly; NULL is one member.

    Planned as a partial then a final hash aggregate, so a hot member is
    collapsed inside each map task before anything is shuffled.
    """
    return df.select(key).distinct()


def build_dimension(df: DataFrame, natural: str, surrogate: str) -> DataFrame:
    """One row per distinct ``natural`` value with its surrogate key first."""
    members = distinct_members(df, natural)
    return members.select(surrogate_key(natural).alias(surrogate), natural)


def assert_unique_keys(dim: DataFrame, surrogate: str) -> None:
    """Raise before publishing if two members share a surrogate key."""
    clash = dim.groupBy(surrogate).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"surrogate key {clash[0][0]} of {surrogate} is not unique")


def new_members(batch: DataFrame, existing: DataFrame | None, natural: str, surrogate: str, first_seen: str) -> DataFrame:
    """Members of ``batch`` not yet in ``existing``, keyed, with the day first seen.

    ``batch`` holds ``natural`` and ``first_seen`` columns. Existing members
    are never rekeyed: keys come from the member's own text, and members that
    are already present are left out, so merging the same batch twice adds
    nothing.
    """
    seen = batch.where(F.col(natural).isNotNull()).groupBy(natural).agg(F.min(first_seen).alias("first_seen_drop"))
    if existing is not None:
        seen = seen.join(existing.select(natural), natural, "left_anti")
    return seen.select(surrogate_key(natural).alias(surrogate), natural, "first_seen_drop")
