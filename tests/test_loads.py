"""End-to-end loads into a catalog table seeded with the stored rows."""

from __future__ import annotations

import uuid

import pytest

from quotelake.operators.reload import upserted
from quotelake.plans import feed, loads, runs
from quotelake.plans.stored import stored
from quotelake.sinks import table
from tests.compare import _same, rows_of


def seeded(spark, folder):
    name = f"stock_{uuid.uuid4().hex[:10]}"
    table.ensure_table(spark, name)
    table.append(spark, stored(spark, folder), name, check=False)
    return name


def same(a, b):
    return _same(rows_of(a.toArrow(), a.columns), rows_of(b.select(*a.columns).toArrow(), a.columns))


def test_strict_response_load_writes_the_planned_table(spark, sf0001):
    target = seeded(spark, sf0001)
    rejects, statistics = loads.load_responses_strict(spark, sf0001, target, check=False)
    assert same(table.read_stored(spark, target), runs.strict_response_load(spark, sf0001))
    assert same(rejects, runs.strict_run_rejects(spark, sf0001)) and statistics.count() > 0


def test_lenient_response_load_writes_the_planned_table(spark, sf0001):
    target = seeded(spark, sf0001)
    failed = loads.load_responses_lenient(spark, sf0001, target, check=False)
    assert same(table.read_stored(spark, target), runs.lenient_response_load(spark, sf0001))
    assert failed.filter("key_error OR bad_status > 0 OR bad_body > 0").count() == failed.count()


def test_strict_feed_load_upserts(spark, sf0001):
    target = seeded(spark, sf0001)
    loads.load_feed_strict(spark, sf0001, target, check=False)
    want = upserted(stored(spark, sf0001), feed.strict_feed_load(spark, sf0001))
    assert same(table.read_stored(spark, target), want)


def test_feed_load_with_violations_is_refused_before_writing(spark, sf0001):
    if feed.constraint_violations(spark, sf0001).count() == 0:
        pytest.skip("no violating rows at this scale")
    target = seeded(spark, sf0001)
    before = table.read_stored(spark, target).count()
    with pytest.raises(ValueError):
        loads.load_feed_lenient(spark, sf0001, target)
    assert table.read_stored(spark, target).count() == before


def test_quarantine_is_written_to_its_own_table(spark, sf0001, scratch_dir):
    import os

    path = os.path.join(scratch_dir, "quarantine")
    loads.quarantine_responses(spark, sf0001, path)
    back = spark.read.parquet(path)
    assert back.count() == runs.bad_response_quarantine(spark, sf0001).count()
    assert {"response_id", "body", "bad_status", "bad_body"} <= set(back.columns)


def test_bucketed_table_takes_the_same_upsert(spark, sf0001):
    name = f"bucketed_{uuid.uuid4().hex[:10]}"
    table.ensure_table(spark, name, buckets=4)
    table.append(spark, stored(spark, sf0001), name, check=False)
    batch = feed.strict_feed_load(spark, sf0001)
    table.upsert(spark, batch, name, check=False)
    assert same(table.read_stored(spark, name), upserted(stored(spark, sf0001), batch))
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert "Num Buckets" in detail


def test_watchlist_load_stops_before_writing_on_a_bad_response(spark, sf0001):
    from quotelake.sources.http import http_transport

    target = seeded(spark, sf0001)
    for answer in ((500, "{}"), (200, "no JSON")):
        transport = http_transport("http://quotes.invalid/", "made-up", send=lambda url, timeout, answer=answer: answer)
        with pytest.raises(RuntimeError):
            loads.load_watchlist(spark, sf0001, target, transport, "2024-05-15 14:30:00", "a")
    assert same(table.read_stored(spark, target), stored(spark, sf0001))
