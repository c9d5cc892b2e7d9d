"""Landing jobs over small files written by the tests, odd ones included."""

from __future__ import annotations

import os

import pytest

from larder.operators.events import flatten_payload
from larder.operators.validate import parse_api_line

HEADER = "sale_date,product_name,store_id,quantity_sold"


@pytest.fixture()
def feed(scratch):
    files = {
        "20240101/a.csv": f'\n{HEADER}\r\n01-01-2024," Tea, green ",S1,5\r\n   \r\n02-01-2024,Salt\r\n02-01-2024,Salt',
        "re sent/b.csv": f"﻿{HEADER}\n01-01-2024,Tea,S1,5,extra\n",
        "20240102/good.csv": f"{HEADER}\n01-01-2024,,S1,5\n",
        "20240102/empty.csv": "",
        "20240102/c.jsonl": '{"store_id":"S1","quantity_sold":1.50,"product_name":""}\n\n{"quantity_sold":2} more\n{"a":\n',
        "20240102/d.csv.tmp": f"{HEADER}\n1,2,3,4\n",
        "20240102/deep/e.csv": f"{HEADER}\n1,2,3,4\n",
        "f.csv": f"{HEADER}\n1,2,3,4\n",
    }
    for name, text in files.items():
        path = os.path.join(scratch, "sales", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return os.path.join(scratch, "sales")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _write(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write(text)
    return root


@pytest.mark.parametrize(
    ("line", "whole", "text", "number"),
    [
        ('{"quantity_sold":1.50}', True, "1.50", None),
        ('{"note":"5 \\" 1.0","quantity_sold":1e2}', True, "1e2", None),
        ('{"quantity_sold":1.0}', True, "1.0", None),
        (' {"quantity_sold":-7} ', True, "-7", -7),
        ('{"quantity_sold":"08"}', True, "08", 8),
        ('{"quantity_sold":"-8"}', True, "-8", None),
        ('{"quantity_sold":1,"quantity_sold":2}', True, "2", 2),
        ('{"quantity_sold":7} xyz', False, None, None),
        ('{"quantity_sold":7}]', False, None, None),
        ('{"quantity_sold":7},{"a":1}', False, None, None),
        ('[{"quantity_sold":7}]', False, None, None),
        ("null", False, None, None),
        (None, False, None, None),
    ],
)
def test_api_lines_are_whole_objects_with_numbers_as_written(spark, line, whole, text, number):
    lines = spark.createDataFrame([("f", "n", line)], "drop_folder string, file_name string, line string")
    got = parse_api_line(lines).first()
    assert (got.is_object, got.quantity_sold, got.qty_int) == (whole, text, number)


def test_event_payload_is_one_whole_object(spark):
    payloads = ['{"pos":"a","lane":3,"price":1.5}', '{"pos":"a"} x', '{"pos":"a","pos":"b"}', '{"pos":1,"lane":"3"}']
    events = spark.createDataFrame(list(enumerate(payloads)), "event_id long, payload string")
    assert rows(flatten_payload(events)) == [
        (0, "a", 3, 1.5, None, True),
        (1, None, None, None, None, False),
        (2, "b", None, None, None, True),
        (3, None, None, None, None, True),
    ]
