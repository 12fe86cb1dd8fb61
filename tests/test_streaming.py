"""Streams over small landed feeds equal their batch counterparts, across restarts."""

from __future__ import annotations

import datetime as dt
import json
import os


from quotelake.operators import alerts as alert_ops
from quotelake.operators.dedup import dedup_exact, keep_first
from quotelake.plans.feed import RUN_CLOCK, RUN_TOKEN, lenient_rows, strict_rows
from quotelake.schema import FEED_SCHEMA, TABLE_COLUMNS, TABLE_SCHEMA
from quotelake.sinks import table
from quotelake.streaming import alerts, feed_loads, ingest
from quotelake.functions.keys import hour_key
from tests.compare import _same, rows_of


def feed_row(seq, hour, ticker, price, **kw):
    r = {f: None for f in FEED_SCHEMA.fieldNames()}
    r.update(seq=seq, observed_at=dt.datetime(2024, 4, 1, hour, 5), ticker=ticker, name="N", exchange_short="X",
             exchange_long="XL", mic_code="M", currency="USD", price=price, day_high=1.0, day_low=1.0, day_open=1.0,
             week_52_high=1.0, week_52_low=1.0, market_cap="10", previous_close_price=1.0,
             previous_close_price_time="2024-03-29T20:00:00.000000", day_change=0.0, volume=1,
             is_extended_hours_price=False, last_trade_time="2024-04-01T10:00:00")
    r.update(kw)
    return tuple(r[f] for f in FEED_SCHEMA.fieldNames())


INSTALLMENTS = [
    [feed_row(1, 10, "A", 60.0), feed_row(2, 10, "B", 0.5), feed_row(3, 11, "A", 70.0), feed_row(4, 10, "A", 60.0)],
    [feed_row(5, 10, "C", 80.0), feed_row(6, 11, "A", 71.0, name=None), feed_row(7, 12, None, 0.2),
     feed_row(8, 10, "B", 0.5), feed_row(9, 12, "D", float("nan"))],
]


def land(spark, folder, part):
    spark.createDataFrame(INSTALLMENTS[part], FEED_SCHEMA).write.mode("append").parquet(folder)


def batch_feed(spark):
    rows = INSTALLMENTS[0] + INSTALLMENTS[1]
    return spark.createDataFrame(rows, FEED_SCHEMA).withColumn("hour_key", hour_key("observed_at"))


def same(a, b):
    return _same(rows_of(a.toArrow(), a.columns), rows_of(b.select(*a.columns).toArrow(), a.columns))


def run_twice(spark, tmp, run):
    src = os.path.join(tmp, "landing")
    for part in (0, 1):
        land(spark, src, part)
        run(src)
    run(src)


def test_alert_stream_equals_batch_alerts(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ckpt")
    run_twice(spark, scratch_dir, lambda src: alerts.run_hourly_alerts(spark, src, out, ckpt, max_files_per_trigger=1))
    got = alerts.read_hourly_alerts(spark, out)
    want = alert_ops.price_alerts(batch_feed(spark), 1, 50)
    assert same(got, want)
    sell_10 = got.filter("hour_key = '2024_04_01_10_00' AND side = 'SELL'").first()
    assert sell_10["ticker"] == "C" and sell_10["price"] == 80.0


def test_strict_stream_equals_batch_strict_load(spark, scratch_dir):
    out, aside, ckpt = (os.path.join(scratch_dir, name) for name in ("first", "rejects", "ckpt"))
    run_twice(spark, scratch_dir, lambda src: feed_loads.run_strict_feed_load(spark, src, out, aside, ckpt, max_files_per_trigger=1))
    got = feed_loads.read_strict_table(spark, out, RUN_CLOCK, RUN_TOKEN)
    want = strict_rows(keep_first(batch_feed(spark)))
    assert same(got, want)
    rejected = feed_loads.read_strict_rejects(spark, aside).collect()
    assert sorted((r["seq"], *r["missing"]) for r in rejected) == [(7, "ticker"), (9, "price")]


def test_dedup_append_stream_equals_batch_lenient_load(spark, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "rows"), os.path.join(scratch_dir, "ckpt")
    run_twice(
        spark,
        scratch_dir,
        lambda src: feed_loads.run_dedup_append(spark, src, out, ckpt, clock=RUN_CLOCK, token=RUN_TOKEN, max_files_per_trigger=1),
    )
    got = feed_loads.read_appended(spark, out)
    want = lenient_rows(dedup_exact(batch_feed(spark)))
    assert got.count() == 7 and same(got, want)


def _response(rid, run, batch_no, quotes, status=200, landed=0):
    body = json.dumps({"data": quotes}) if quotes is not None else "{oops"
    t = dt.datetime(2024, 4, 1, 10, 0)
    return (rid, run, batch_no, "A,B", status, body, t, t + dt.timedelta(minutes=landed))


def test_incremental_ingest_equals_strict_reload(spark, scratch_dir):
    from quotelake.operators.reload import without_keys
    from quotelake.plans.runs import resolve_runs, strict_latest_rows
    from quotelake.sources.responses import with_body_check

    def q(t, p):
        return {"ticker": t, "name": "N", "exchange_short": "X", "exchange_long": "XL", "mic_code": "M",
                      "currency": "USD", "price": p, "day_high": p, "day_low": p, "day_open": p, "52_week_high": p,
                      "52_week_low": p, "market_cap": 10, "previous_close_price": p,
                      "previous_close_price_time": "2024-03-29T20:00:00", "day_change": 0.0, "volume": 1,
                      "is_extended_hours_price": False, "last_trade_time": "2024-04-01T10:00:00"}

    runs = spark.createDataFrame(
        [(1, "scheduled", dt.datetime(2024, 4, 1, 10, 1), None, "a" * 32, 1.0, 50.0, 3),
         (2, "scheduled", dt.datetime(2024, 4, 1, 10, 30), None, "b" * 32, 1.0, 50.0, 3),
         (3, "scheduled", dt.datetime(2024, 4, 1, 11, 0), None, "c" * 32, 1.0, 50.0, 3)],
        "run_id long, trigger_kind string, started_at timestamp_ntz, process_date string, token string, "
        "band_low double, band_high double, batch_size int",
    )
    installments = [
        [_response(10, 1, 0, [q("A", 1.0), q("B", 2.0)], landed=1)],
        [_response(20, 2, 0, [q("A", 3.0)], landed=2), _response(30, 3, 0, [q("A", 4.0)], landed=3)],
        # run 2 gets a late bad body: it must stop loading, so A@10 falls back to run 1
        [_response(21, 2, 1, None, landed=4), _response(10, 1, 0, [q("A", 1.0), q("B", 2.0)], landed=5)],
    ]
    base = spark.createDataFrame(
        [tuple("Z" if c == "ticker" else "2024_04_01_10_00" if c == "hour_key" else None for c in TABLE_COLUMNS)],
        TABLE_SCHEMA,
    )
    src, state, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "state", "ckpt"))
    target = f"ingested_{os.path.basename(scratch_dir).replace('-', '_')}"
    table.ensure_table(spark, target)
    table.append(spark, base, target, check=False)
    all_rows = []
    for at, inst in enumerate(installments):
        all_rows += inst
        spark.createDataFrame(inst, ingest.RESPONSE_SCHEMA).write.mode("append").parquet(src)
        # Run 3 appears only after its response has landed.
        known = (lambda: runs) if at == 2 else runs.filter("run_id < 3")
        ingest.run_response_ingest(spark, src, known, base, state, ckpt, max_files_per_trigger=1, target=target)
    ingest.run_response_ingest(spark, src, runs, base, state, ckpt, target=target)
    got = ingest.read_ingested(spark, base, state)
    checked = with_body_check(spark.createDataFrame(all_rows, ingest.RESPONSE_SCHEMA).dropDuplicates(["response_id"]))
    latest = strict_latest_rows(checked, resolve_runs(runs))
    want = without_keys(base, latest).unionByName(latest)
    assert same(got, want)
    assert same(table.read_stored(spark, target), want)
    prices = {(r["ticker"], r["hour_key"]): r["price"] for r in got.collect()}
    assert prices == {("Z", "2024_04_01_10_00"): None, ("A", "2024_04_01_10_00"): 1.0, ("B", "2024_04_01_10_00"): 2.0,
                      ("A", "2024_04_01_11_00"): 4.0}


def test_strict_stream_keeps_no_rows_in_memory_and_stores_each_decision_once(spark, scratch_dir):
    src, out, aside, ckpt = (os.path.join(scratch_dir, name) for name in ("landing", "first", "rejects", "ckpt"))
    # Made-up quotes: B's older row and the one without a ticker arrive after newer ones.
    parts = [
        [feed_row(5, 10, "A", 60.0), feed_row(6, 10, "B", 2.0, name=None), feed_row(7, 10, None, 3.0)],
        [feed_row(8, 10, "A", 61.0, name=None), feed_row(4, 10, "B", 1.0), feed_row(3, 10, None, 4.0), feed_row(5, 10, "A", 9.0)],
    ]
    for part in parts:
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        query = feed_loads.start_strict_feed_load(spark, src, out, aside, ckpt)
        query.awaitTermination()
        assert query.exception() is None and not query.lastProgress["stateOperators"]
    stored = sorted((r["stream_batch"], r["seq"]) for r in spark.read.parquet(out).collect())
    assert stored == [(0, 5), (0, 6), (0, 7), (1, 3), (1, 4)]
    decided = feed_loads.decided_first_rows(spark, out).collect()
    assert sorted((r["seq"], r["price"]) for r in decided) == [(3, 4.0), (4, 1.0), (5, 60.0)]
