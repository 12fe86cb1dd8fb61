"""Landed JSON files, the quote service and stacking frames, on small hand-written input.

All quotes and response bodies here are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import os

import pytest

from quotelake.operators.union import union_by_name, union_positional
from quotelake.sources import fetch

Q1 = {"ticker": "AAA", "price": 12.5, "market_cap": 1.2e3, "52_week_high": 20.0, "volume": 7}
Q2 = {"ticker": "BBB", "price": 0.5, "name": "Ünïcode"}


def land(folder, docs):
    os.makedirs(folder, exist_ok=True)
    for i, doc in docs.items():
        with open(os.path.join(folder, f"{i}.json"), "w") as fh:
            fh.write(doc)


def test_fetch_calls_the_transport_per_group(spark):
    def transport(symbols):
        return (429, '{"error":{}}') if "BAD" in symbols else (200, json.dumps({"data": [{"ticker": s} for s in symbols.split(",")]}))

    watch = spark.createDataFrame([(i, s) for i, s in enumerate(["A", "B", "C", "D", "BAD", "E", "F"])], "pos long, symbol string")
    groups = fetch.batch_symbols(watch, 3)
    got = fetch.fetch_quotes(groups, transport, parallelism=2).collect()
    assert sorted((r["batch_no"], r["symbols"], r["status"]) for r in got) == [(0, "A,B,C", 200), (1, "D,BAD,E", 429), (2, "F", 200)]
    with pytest.raises(RuntimeError):
        fetch.check_responses(spark.createDataFrame([(r["status"],) for r in got], "status int"))


def test_fetched_responses_are_stored_once(spark, scratch_dir):
    def transport(symbols):
        return 200, json.dumps({"data": []})

    watch = spark.createDataFrame([(0, "A"), (1, "B")], "pos long, symbol string")
    stored = fetch.fetch_and_store(fetch.batch_symbols(watch, 3), transport, os.path.join(scratch_dir, "responses"))
    assert stored.count() == 1 and stored.count() == 1
    assert set(stored.columns) == {"batch_no", "symbols", "status", "body", "observed_at"}


def test_unions(spark):
    a = spark.createDataFrame([(1, "x")], "n long, s string")
    b = spark.createDataFrame([(2.5, "y")], "n double, s string")
    assert dict(union_positional(a, b).dtypes)["n"] == "double"
    c = spark.createDataFrame([("z",)], "s string")
    rows = sorted(union_by_name(a, c).collect(), key=lambda r: r["s"])
    assert [(r["n"], r["s"]) for r in rows] == [(1, "x"), (None, "z")]
