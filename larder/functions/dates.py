"""Strict date parsing for feed text.

Dates in the feeds are meant as ``dd-MM-yyyy``. Anything else — ISO text,
unpadded days, two-digit years, padding, impossible days — is not guessed at:
it becomes NULL, or raises when the caller asks for ``on_error="fail"``.
All parsing goes through the ``try_`` functions so the result does not depend
on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.errors import check_parsed

# Exactly two digits, dash, two digits, dash, four digits.
DAY_FIRST_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
# A drop folder name: eight digits, yyyyMMdd.
FOLDER_SHAPE = r"^[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str, on_error: str = "null") -> Column:
    """``dd-MM-yyyy`` text to DATE; a real calendar day read day first, else NULL."""
    text = _col(c)
    parsed = F.when(text.rlike(DAY_FIRST_SHAPE), F.try_to_date(text, "dd-MM-yyyy"))
    return check_parsed(parsed, text, on_error, "date is not dd-MM-yyyy")


def parse_month_first(c: Column | str) -> Column:
    """``MM-dd-yyyy`` text to DATE, else NULL; used to spot month-first files."""
    text = _col(c)
    return F.when(text.rlike(DAY_FIRST_SHAPE), F.try_to_date(text, "MM-dd-yyyy"))


def parse_drop_folder(c: Column | str) -> Column:
    """A ``yyyyMMdd`` drop folder name to DATE, NULL when it is not a real day."""
    text = _col(c)
    return F.when(text.rlike(FOLDER_SHAPE), F.try_to_date(text, "yyyyMMdd"))


def coerce_date(c: Column | str) -> Column:
    """Patternless coercion to DATE; the identity on DATE input."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(c)).cast("date")
