"""Strict whole-number parsing for quantity text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.errors import check_parsed
from larder.functions.text import trim_spaces

# An optional minus sign followed by ASCII digits, nothing else.
WHOLE_NUMBER_SHAPE = r"\A-?[0-9]+\z"


def parse_int(c: Column | str, on_error: str = "null") -> Column:
    """Quantity text to INT.

    Outer spaces are removed; what is left must be an optional minus and
    digits whose value fits a 32-bit integer ('007' is 7). Decimals,
    exponents, words and overflowing values are NULL (or raise under
    ``on_error="fail"``). Tabs are not spaces and make the text invalid.
    """
    raw = F.col(c) if isinstance(c, str) else c
    text = trim_spaces(raw)
    parsed = F.when(text.rlike(WHOLE_NUMBER_SHAPE), text.try_cast("int"))
    return check_parsed(parsed, raw, on_error, "quantity is not a 32-bit whole number")
