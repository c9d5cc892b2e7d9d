"""Surrogate keys that depend only on the natural key.

A key is the first 15 hex digits of the MD5 of the natural key's UTF-8 bytes,
read as a BIGINT (always non-negative); NULL gets -1. No global sort or
numbering is needed, a member keeps its key when others are added or data is
repartitioned, and reruns reproduce it. Collisions are possible in principle
(about n^2 / 2^61), so dimensions check uniqueness before they are published.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MEMBER_KEY = -1


def surrogate_key(c: Column | str) -> Column:
    natural = F.col(c) if isinstance(c, str) else c
    hashed = F.conv(F.substring(F.md5(natural), 1, 15), 16, 10).cast("bigint")
    return F.coalesce(hashed, F.lit(NULL_MEMBER_KEY).cast("bigint"))
