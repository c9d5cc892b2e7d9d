"""Planning jobs without reference SQL, and star tests on tables that break them."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from larder.plans.cleaning import valid_sales
from larder.plans.demand import demand_changepoints, level_stretches
from larder.plans.repairs import repair_month_first
from larder.plans.star_checks import check_star
from larder.plans.supply import replenishment_plan


def _cost(units: list[int], starts: tuple[int, ...]) -> float:
    step = sum((a - b) ** 2 for a, b in zip(units, units[1:])) / (len(units) - 1) / 2
    stretches = [units[a:b] for a, b in zip(starts, [*starts[1:], len(units)])]
    spread = sum(sum((u - sum(s) / len(s)) ** 2 for u in s) for s in stretches)
    return spread + 3 * math.log(len(units)) * step * (len(starts) - 1)


def test_stretches_cost_no_more_than_any_other_cuts():
    rng = np.random.default_rng(5)
    for _ in range(60):
        n = int(rng.integers(8, 19))
        units = [int(u) for u in rng.poisson(np.where(np.arange(n) < rng.integers(1, n), 3, 30))]
        ways = [(0, *cuts) for k in range(n // 4) for cuts in itertools.combinations(range(4, n - 3), k)]
        ways = [w for w in ways if all(b - a >= 4 for a, b in zip(w, [*w[1:], n]))]
        found = tuple(level_stretches(np.array(units, dtype=float)))
        assert found in ways
        assert _cost(units, found) == pytest.approx(min(_cost(units, w) for w in ways))


def test_steady_and_short_series_stay_whole():
    assert level_stretches(np.full(40, 7.0)) == [0]
    assert level_stretches(np.array([0, 0, 0, 90, 90, 90, 90.0])) == [0]


def test_stretches_cover_every_week_once(spark, small_tables):
    products = {}
    for row in demand_changepoints(spark, small_tables).orderBy("product_name", "first_week").collect():
        products.setdefault(row.product_name, []).append(row)
    assert len({(rows[0].first_week, rows[-1].last_week) for rows in products.values()}) == 1
    for rows in products.values():
        assert rows[0].change is None
        for a, b in zip(rows, rows[1:]):
            assert b.first_week - a.last_week == dt.timedelta(days=7)
            assert b.change == pytest.approx(b.avg_units - a.avg_units)


def test_orders_fill_up_to_the_expected_units(spark, small_tables):
    rows = replenishment_plan(spark, small_tables, caution=1.0).collect()
    assert rows
    for row in rows:
        assert row.order_units == max(0, math.ceil(row.expected_units - max(row.stock_on_hand or 0, 0)))
        assert row.stock_date is None or row.stock_date < dt.date(2025, 12, 4)


def test_month_first_files_are_read_as_meant(spark):
    rows = [
        ("20251006", "us.csv", "10-06-2025", "Tea", "ST00-0001", "5"),
        ("20251006", "us.csv", " 09-30-2025", "Tea", "ST00-0001", "6"),
        ("20251006", "us.csv", "30-09-2025", "Tea", "ST00-0001", "7"),
        ("20251006", "eu.csv", "06-10-2025", "Tea", "ST00-0001", "8"),
        ("20251006", None, "10-06-2025", "Tea", "ST00-0001", "9"),
    ]
    lines = spark.createDataFrame(rows, "drop_folder string, file_name string, inventory_date string, product_name string, store_id string, inventory_qty string")
    found = {r.qty_on_hand: (r.inventory_date, r.original_date, r.repaired, r.reject_reason) for r in repair_month_first(lines).collect()}
    drop = dt.date(2025, 10, 6)
    assert found == {
        5: (drop, dt.date(2025, 6, 10), True, None),
        6: (dt.date(2025, 9, 30), None, True, None),
        7: (None, dt.date(2025, 9, 30), True, "bad_date"),
        8: (drop, drop, False, None),
        9: (drop, dt.date(2025, 6, 10), True, None),
    }


def test_star_tests_count_every_failing_row(spark):
    products = spark.createDataFrame([(1, "Tea"), (2, "Tea"), (3, None)], "product_id long, product_name string")
    stores = spark.createDataFrame([], "store_key long, store_id string")
    facts = spark.createDataFrame([("d", 1, 9, 5), ("d", 1, 9, 6), ("d", 8, None, 5), (None, 8, None, None)], "sale_date string, product_id long, store_key long, qty_sold int")
    rows = check_star({"dim_product": products, "dim_store": stores}, {"fact_sales": facts}).collect()
    failing = {(r.table_name, r.column_name, r.test): r.failing_rows for r in rows if not r.passed}
    assert len(rows) == 8 + 4 + 3
    assert failing == {
        ("dim_product", "product_name", "not_null"): 1,
        ("dim_product", "product_name", "unique"): 2,
        ("fact_sales", "sale_date", "not_null"): 1,
        ("fact_sales", "store_key", "not_null"): 2,
        ("fact_sales", "qty_sold", "not_null"): 1,
        ("fact_sales", "product_id", "relationships"): 2,
        ("fact_sales", "store_key", "relationships"): 2,
        ("fact_sales", "sale_date,product_id,store_key", "unique_grain"): 2,
    }
