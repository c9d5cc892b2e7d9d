"""Column expressions shared by every layer."""

from larder.functions.dates import (
    coerce_date,
    month_start,
    parse_day_first,
    parse_drop_folder,
    parse_month_first,
    week_start,
)
from larder.functions.errors import check_parsed
from larder.functions.keys import NULL_MEMBER_KEY, surrogate_key
from larder.functions.numbers import parse_int
from larder.functions.text import blank_to_null, clean_key, is_blank, nfc, normalize_name, trim_spaces

__all__ = [
    "NULL_MEMBER_KEY",
    "blank_to_null",
    "check_parsed",
    "clean_key",
    "coerce_date",
    "is_blank",
    "month_start",
    "nfc",
    "normalize_name",
    "parse_day_first",
    "parse_drop_folder",
    "parse_int",
    "parse_month_first",
    "surrogate_key",
    "trim_spaces",
    "week_start",
]
