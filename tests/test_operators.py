"""Operators checked against brute-force answers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from larder.operators.asof import asof_join
from larder.operators.events import first_delivery, sessionize
from larder.operators.latest import latest_per_key
from larder.operators.windows import share_before


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(7)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    left = [(k, rnd.choice(days)) for k in ("a", "b", None) for _ in range(30)]
    right = [(k, d, i) for i, (k, d) in enumerate((rnd.choice("ab"), rnd.choice(days)) for _ in range(25))]
    right = list({(k, d): (k, d, v) for k, d, v in right}.values())
    ldf = spark.createDataFrame(left, "k string, t date")
    rdf = spark.createDataFrame(right, "k string, rt date, v int")
    for strict in (False, True):
        got = [(r["k"] or "", r["t"], r["rt"], r["v"]) for r in asof_join(ldf, rdf, ["k"], "t", "rt", strict=strict).collect()]
        want = []
        for k, t in left:
            cands = [(d, v) for rk, d, v in right if k is not None and rk == k and (d < t if strict else d <= t)]
            best = max(cands) if cands else (None, None)
            want.append((k or "", t, best[0], best[1]))
        assert sorted(got, key=str) == sorted(want, key=str)


def test_share_before_is_a_global_prefix_sum(spark):
    rows = [(f"p{i:03d}", random.Random(i).randint(0, 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, units long")
    got = {r["name"]: r["share_before"] for r in share_before(df, [F.col("units").desc(), F.col("name")], "units", slices=7).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    total, running = sum(u for _, u in rows), 0
    for name, units in order:
        assert abs(got[name] - running / total) < 1e-12
        running += units


def test_sessions_cross_midnight(spark):
    base = dt.datetime(2024, 1, 1, 23, 40)
    times = [base, base + dt.timedelta(minutes=25), base + dt.timedelta(minutes=50),  # one session over midnight
             base + dt.timedelta(minutes=90), base + dt.timedelta(days=2)]
    df = spark.createDataFrame([("S1", t) for t in times], "store string, ts timestamp_ntz")
    starts = [r["session_start"] for r in sessionize(df, "store", "ts", 1800).orderBy("ts").collect()]
    assert starts == [base, base, base, times[3], times[4]]


def test_first_delivery_and_latest_per_key(spark):
    t = dt.datetime(2024, 1, 1, 9)
    rows = [
        (1, t, t + dt.timedelta(hours=2), "b.json", "S1", "Tea", "SALE", 1, None),
        (1, t, t + dt.timedelta(hours=1), "c.json", "S1", "Tea", "sale", 1, None),
        (1, t, t + dt.timedelta(hours=1), "a.json", "S1", "Tea", "Sale", 1, None),
    ]
    schema = ("event_id long, event_ts timestamp_ntz, arrival_ts timestamp_ntz, file_name string, store_id string, "
              "product_name string, event_type string, qty int, payload string")
    first = first_delivery(spark.createDataFrame(rows, schema)).collect()
    assert len(first) == 1 and first[0]["file_name"] == "a.json" and first[0]["event_type"] == "sale"
    df = spark.createDataFrame([("x", 1, 5), ("x", 2, 3), ("x", 2, 4), ("y", 1, 1)], "k string, v int, w int")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["v"]).collect())
    assert got == [("x", 2, 4), ("y", 1, 1)]
