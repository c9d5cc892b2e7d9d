"""Event streams over files made here, frequent sets by brute force, and overlaps without all pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pytest
from oracle import assert_same_rows, duckdb_rows

from larder.plans.cleaning import valid_sales
from larder.plans.demand import products_sold_together
from larder.plans.followups import overlapping
from larder.specs import EVENT_SCHEMA
from larder.streaming import events as event_streams
from larder.streaming import shelves

START = dt.datetime(2024, 5, 1)


@pytest.fixture()
def landed(spark, scratch):
    """Made-up events of three shelves over 40 days: late, repeated, with ties and missing values; one file per arrival day."""
    rng = random.Random(11)
    rows = []
    for number in range(900):
        at = START + dt.timedelta(hours=rng.randrange(40 * 24)) + dt.timedelta(microseconds=rng.choice([0, 0, 1500]))
        arrival = at + dt.timedelta(minutes=rng.choice([1, 5, 60 * 70]))
        kind = rng.choice(["sale", "sale", "SALE", "return", "restock", "count", "price_check"])
        qty = None if rng.random() < 0.05 else rng.choice([0, 0, 1, 3]) if kind == "count" else rng.randrange(1, 5)
        row = [number, at, arrival, f"f{arrival:%d%H}", rng.choice(["S1", "S1", "S2", None]), rng.choice(["tea", " tea", "tea "]), kind, qty, None]
        rows += [row, row] if rng.random() < 0.05 else [row]
        if rng.random() < 0.1:
            rows.append([row[0], at, arrival + dt.timedelta(hours=2), "again", *row[4:]])
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{scratch}/store_events.parquet")
    folder = f"{scratch}/landing"
    for day, some in itertools.groupby(sorted(rows, key=lambda r: (r[2], r[0])), key=lambda r: r[2].date()):
        spark.createDataFrame(list(some), EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if os.path.getmtime(path) > dt.datetime(2025, 1, 1).timestamp():
                stamp = dt.datetime.combine(day, dt.time()).timestamp()
                os.utime(path, (stamp, stamp))
    return scratch


@pytest.mark.parametrize("files", [3, None])
def test_streams_equal_a_batch_answer(spark, landed, scratch, files):
    for job, sql in ((shelves.returns_matched_to_sales, shelves.RETURNS_MATCHED_TO_SALES_SQL), (shelves.shelf_empty_alerts, shelves.SHELF_EMPTY_ALERTS_SQL)):
        want = duckdb_rows(landed, sql)
        assert want[1]
        for _ in range(2):  # the second run is a restart without new files
            assert_same_rows(job(spark, f"{landed}/landing", f"{landed}/run-{files}", max_files_per_trigger=files), want)


def test_replayed_events_are_kept_without_payloads(spark, scratch):
    day = lambda n: START + dt.timedelta(days=n)  # made-up events; the sale landed twice at the same time
    rows = [(1, day(0), day(0), "f", "S1", "tea", "SALE", 1, "b" * 999), (1, day(0), day(0), "f", "S1", "tea", "SALE", 1, "a"), (2, day(1), day(1), "f", "S1", "tea", "return", 1, "c"), (3, day(9), day(9), "g", "S1", "tea", "sale", 1, "d")]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{scratch}/landing")
    found = shelves.returns_matched_to_sales(spark, f"{scratch}/landing", f"{scratch}/run").collect()
    assert [(r.return_id, r.sale_id) for r in found] == [(2, 1)]
    kept = spark.read.parquet(f"{scratch}/run/_returns_matched_to_sales/events").orderBy("event_id").collect()
    assert [(r.event_id, r.event_type, r.payload) for r in kept] == [(1, "sale", None), (2, "return", None), (3, "sale", None)]


def test_frequent_sets_equal_a_plain_count(spark, small_tables):
    baskets = {}
    for r in valid_sales(spark, small_tables).where("qty_sold > 0").select("store_id", "sale_date", "product_name").collect():
        baskets.setdefault(r[:2], set()).add(r.product_name)
    count = Counter(c for b in baskets.values() for k in range(1, len(b) + 1) for c in itertools.combinations(sorted(b), k))
    want = {}
    for items, n in count.items():
        for last in items if len(items) > 1 and n >= 5 else ():
            rest = tuple(i for i in items if i != last)
            want[rest, last] = (n, n / len(baskets), n / count[rest], n / count[rest] * len(baskets) / count[last,])
    got = {(tuple(r.antecedent), r.consequent): tuple(r[2:]) for r in products_sold_together(spark, small_tables, min_baskets=5).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_overlaps_are_found_once_and_without_comparing_all(spark):
    rng = random.Random(1)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    periods = lambda n: [(i, rng.choice("ab"), day(a := rng.randrange(300)), day(a + rng.choice([0, 3, 40, 200]))) for i in range(n)]
    left, right = periods(60), periods(50)
    schema = "{0} int, store string, {0}_start date, {0}_end date"
    found = overlapping(spark.createDataFrame(left, schema.format("l")), spark.createDataFrame(right, schema.format("r")), "store", ("l_start", "l_end"), ("r_start", "r_end"))
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    want = [(a[0], b[0]) for a in left for b in right if a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]]
    assert sorted((r.l, r.r) for r in found.collect()) == want


def test_the_ledger_sums_up_in_any_order(spark):
    kinds = ["sale", "count", "restock", "sale", "return", "sale"]  # made-up events of one shelf
    events = [(n, START + dt.timedelta(hours=n), "S1", "tea", kind, n + 1) for n, kind in enumerate(kinds)]
    entries = lambda rows: event_streams.ledger_entries(spark.createDataFrame(rows, "event_id long, event_ts timestamp_ntz, store_id string, product_name string, event_type string, qty int"))
    for first in ([1], [1, 3], [0, 1, 5], [1, 2, 3, 4]):  # the rest lands later
        settled = event_streams.sum_up_ledger(entries([events[n] for n in first]))
        rest = entries([e for n, e in enumerate(events) if n not in first])
        assert event_streams.sum_up_ledger(settled.unionByName(rest)).first()[2:] == (events[1][1], 1, True, 2 + 3 - 4 + 5 - 6, 4)


EVENTS = "event_id long, event_ts timestamp_ntz, store_id string, product_name string, event_type string, qty int"


def test_returns_of_all_shelves_are_matched_at_once(spark):
    at = lambda days: START + dt.timedelta(days=days)  # made-up events
    rows = [(1, at(0), "S1", "tea", "sale", 1), (2, at(14), "S1", "tea", "return", 1), (3, at(15), "S1", "tea", "return", 1), (4, at(1), "S2", "tea", "return", 1)]
    found = shelves.match_returns(spark.createDataFrame(rows, EVENTS)).collect()
    assert {r.return_id: r.sale_id for r in found} == {2: 1, 3: None, 4: None}


def test_spells_of_all_shelves_go_on_from_batch_to_batch(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)  # made-up events
    rows = [(1, at(0), "S1", "tea", "count", 2), (2, at(1), "S1", "tea", "sale", 2), (3, at(5), "S1", "tea", "sale", 1), (4, at(40), "S1", "tea", "restock", 9)]
    first = shelves.shelf_spells(spark.createDataFrame(rows[:2], EVENTS), None)
    found = shelves.shelf_spells(spark.createDataFrame(rows[2:], EVENTS), first).orderBy("since").collect()
    assert [(r.since, r.until, r.empty, r.level, r.alert_level) for r in found] == [(at(1), at(40), True, -1, -1), (at(40), None, False, 8, 8)]
