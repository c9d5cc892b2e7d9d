"""Error modes for parsing: turn bad text into NULL, or stop the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_MODES = ("null", "fail")


def check_parsed(parsed: Column, raw: Column, on_error: str, message: str) -> Column:
    """Return ``parsed``; under ``"fail"``, raise where non-NULL text gave NULL."""
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}, got {on_error!r}")
    if on_error == "null":
        return parsed
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(message + ": "), raw)),
    ).otherwise(parsed)
