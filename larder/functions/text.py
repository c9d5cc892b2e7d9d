"""Key text handling: trimming, blanks and the normal form used for matching."""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Functions here run inside Python workers; ship them by value so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters; tabs and case stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL, as a CSV reader delivers an empty field."""
    return F.nullif(_col(c), F.lit(""))


def clean_key(c: Column | str) -> Column:
    """A key as the validated layers keep it: space-trimmed, empty as NULL."""
    return blank_to_null(trim_spaces(c))


def is_blank(c: Column | str) -> Column:
    """Non-NULL text that is empty or only white space."""
    return _col(c).rlike(r"^\s*$")


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column | str) -> Column:
    """Unicode NFC normal form, so composed and decomposed letters compare equal.

    Spark has no built-in Unicode normaliser, so this is a small Arrow-batched
    helper; everything around it stays in Spark expressions.
    """
    return _nfc(_col(c))


def normalize_name(c: Column | str) -> Column:
    """Matching form of a name: NFC, outer white space removed, inner runs of
    white space made one space, lower case; blank becomes NULL."""
    text = F.regexp_replace(nfc(c), r"[\s]+", " ")
    text = F.lower(F.trim(text))
    return blank_to_null(text)
