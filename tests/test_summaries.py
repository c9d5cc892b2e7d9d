"""Estimates against exact counts, profiles, lineage columns and product drops of two layouts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from larder.plans import cleaning, star
from larder.sources.tables import read_source


@pytest.fixture(scope="module")
def sold(spark, small_tables):
    lines = defaultdict(list)
    for row in cleaning.valid_sales(spark, small_tables).collect():
        lines[row.product_name].append((row.store_id, row.qty_sold))
    return lines


def test_profile_counts_rows_and_nulls_of_every_column(spark, small_tables):
    found = {(r.table_name, r.column_name): r for r in star.table_profile(spark, small_tables).collect()}
    for name in ("sales_drops", "store_events"):
        table = read_source(spark, small_tables, name)
        rows = table.collect()
        for place, column in enumerate(table.columns, 1):
            one = found[name, column]
            assert (one.ordinal, one.row_count, one.null_count) == (place, len(rows), sum(r[column] is None for r in rows))


def test_audit_columns_name_file_and_drop(spark, small_tables):
    rows = cleaning.audit_columns(spark, small_tables, as_of="2025-12-31").collect()
    drops = read_source(spark, small_tables, "sales_drops").collect()
    assert Counter(r.source_file for r in rows) == Counter(f"sales/{r.drop_folder}/{r.file_name}" for r in drops)
    assert {r.load_date for r in rows} == {dt.date(2025, 12, 31)}
    assert len({r.processing_timestamp for r in rows}) == 1
    assert all(f"{r.drop_date:%Y%m%d}" == r.source_file.split("/")[1] for r in rows if r.drop_date)
