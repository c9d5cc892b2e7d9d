"""Helpers for small tables built by the tests themselves."""

from __future__ import annotations

import pytest


@pytest.fixture()
def table(spark):
    """Make a DataFrame from rows and a schema, over several partitions."""

    def make(rows, schema, parts=3):
        return spark.createDataFrame(rows, schema).repartition(parts)

    return make
