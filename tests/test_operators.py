"""Operators on small hand-built frames, including odd rows, and against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import types as T

from quotelake.operators import alerts, quality, stats
from quotelake.operators.dedup import dedup_exact, keep_first
from quotelake.operators.numbering import dense_index
from quotelake.schema import FEED_SCHEMA, QUOTE_FIELDS


def quote(seq, ticker="AAA", hour="2024_04_01_10_00", price=10.0, **kw):
    row = {f: None for f in FEED_SCHEMA.fieldNames()}
    row.update(
        seq=seq, ticker=ticker, name="Issuer", exchange_short="X", exchange_long="Exchange", mic_code="XM",
        currency="USD", price=price, day_high=11.0, day_low=9.0, day_open=10.0, week_52_high=20.0,
        week_52_low=5.0, market_cap="100", previous_close_price=10.0,
        previous_close_price_time="2024-04-01T00:00:00.000000", day_change=0.1, volume=5,
        is_extended_hours_price=False, last_trade_time="2024-04-01T10:00:00.000000",
    )
    row.update(kw)
    row["hour_key"] = hour
    return row


def frame(spark, rows):
    schema = T.StructType(list(FEED_SCHEMA.fields) + [T.StructField("hour_key", T.StringType())])
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema)


def test_dedup_keeps_different_quotes_and_counts_copies(spark):
    rows = [quote(1, price=10.0), quote(2, price=10.0), quote(3, price=11.0), quote(4, price=float("nan")),
            quote(5, price=float("nan")), quote(6, ticker=None), quote(7, ticker=None)]
    got = {(r["seq"], r["copies"]) for r in dedup_exact(frame(spark, rows)).collect()}
    assert got == {(1, 2), (3, 1), (4, 2), (6, 2)}


def test_keep_first_null_ticker_is_one_key(spark):
    rows = [quote(5, ticker=None), quote(3, ticker=None), quote(4, ticker="A"), quote(9, ticker="A "),
            quote(1, ticker="a")]
    got = {(r["ticker"], r["seq"], r["dropped"]) for r in keep_first(frame(spark, rows)).collect()}
    assert got == {(None, 3, 1), ("A", 4, 0), ("A ", 9, 0), ("a", 1, 0)}


def test_first_row_incomplete_loses_the_key(spark):
    rows = [quote(1, name=None), quote(2)]
    first = keep_first(frame(spark, rows))
    assert quality.drop_incomplete(first).count() == 0
    assert quality.incomplete_rows(first).first()["missing"] == ["name"]


def test_incomplete_and_complete_partition_the_rows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        kw = {}
        for f in rng.sample(QUOTE_FIELDS[1:], rng.randint(0, 2)):
            kw[f] = None
        if rng.random() < 0.1:
            kw["price"] = float("nan")
        if rng.random() < 0.1:
            kw["name"] = ""
        rows.append(quote(i, **kw))
    df = frame(spark, rows)
    bad = {r["seq"] for r in quality.incomplete_rows(df).collect()}
    good = {r["seq"] for r in quality.drop_incomplete(df).collect()}
    assert not bad & good and len(bad | good) == 300
    for r in rows:
        missing = any(r[f] is None for f in QUOTE_FIELDS) or (r["price"] is not None and math.isnan(r["price"]))
        assert (r["seq"] in bad) == missing


def test_constraint_violations_count_bytes(spark):
    rows = [quote(1, ticker=None), quote(2, ticker="ABCDEFGHIJK"), quote(3, ticker="éééééé"),
            quote(4, ticker="ABCDEFGHIJ"), quote(5, name="é" * 51), quote(6, name="e" * 100)]
    got = {r["seq"]: r["violations"] for r in quality.constraint_violations(frame(spark, rows)).collect()}
    assert got == {1: ["ticker"], 2: ["ticker"], 3: ["ticker"], 5: ["name"]}


def test_breach_bounds(spark):
    rows = [quote(1, price=50.0), quote(2, price=1.0), quote(3, price=None), quote(4, price=float("nan")),
            quote(5, price=50.01), quote(6, price=0.0)]
    got = {(r["seq"], r["side"]) for r in alerts.breaches(frame(spark, rows), 1, 50).collect()}
    assert got == {(5, "SELL"), (6, "BUY")}


def test_highest_breach_ties_go_to_smallest_ticker(spark):
    rows = [quote(1, ticker="B", price=60.0), quote(2, ticker="A", price=60.0), quote(3, ticker=None, price=60.0)]
    assert alerts.highest_breach(frame(spark, rows), 50).first()["ticker"] == "A"


def test_price_alerts_one_per_side(spark):
    rows = [quote(1, price=60.0), quote(2, price=20.0), quote(3, price=None), quote(4, ticker=None, price=0.5)]
    got = alerts.price_alerts(frame(spark, rows), 1, 50).collect()
    assert {(r["side"], r["ticker"], r["price"]) for r in got} == {("SELL", "AAA", 60.0), ("BUY", None, 0.5)}
    bodies = {r["side"]: r["body"] for r in got}
    assert bodies == {"SELL": "Ticker AAA tiene un valor de 60.0", "BUY": "Ticker None tiene un valor de 0.5"}


def test_quartiles_of_small_inputs(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = stats.describe(df, ["x"]).first()
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 3.25)
    assert r["std"] == pytest.approx(1.290994, abs=1e-6)
    one = stats.describe(spark.createDataFrame([(5.0,)], "x double"), ["x"]).first()
    assert one["std"] is None and one["p25"] == 5.0


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.lognormal(3, 2, 3000), -rng.exponential(5, 500), np.zeros(200), np.full(700, 42.0)])
    groups = rng.integers(0, 5, len(values))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)], "g int, x double")
    got = {r["g"]: r for r in stats.describe(df, ["x"], by=["g"]).collect()}
    for g in range(5):
        sub = values[groups == g]
        for name, p in (("p25", 25), ("p50", 50), ("p75", 75)):
            assert got[g][name] == pytest.approx(np.percentile(sub, p), rel=1e-12, abs=1e-12)
        assert got[g]["n"] == len(sub)
        assert got[g]["mean"] == pytest.approx(sub.mean(), rel=1e-9)


def test_empty_column_reports_zero_count(spark):
    df = spark.createDataFrame([("h", None), ("h", None)], "hour_key string, x double")
    r = stats.describe(df, ["x"], by=["hour_key"]).first()
    assert r["n"] == 0 and r["mean"] is None and r["p50"] is None


def test_approx_quartiles_are_values_of_the_column(spark):
    rng = np.random.default_rng(5)
    values = rng.lognormal(2, 1, 5000).round(2)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    r = stats.describe_approx(df, ["x"]).first()
    s = np.sort(values)
    for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        positions = np.where(s == r[name])[0]
        assert len(positions) > 0
        target = p * (len(s) - 1)
        assert min(abs(positions - target)) <= 0.01 * len(s)


def test_dense_index_matches_sorting(spark):
    keys = random.Random(1).sample(range(0, 10**7), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "pos long")
    got = {r["pos"]: r["index"] for r in dense_index(df, "pos", width=64).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_symbol_groups_of_three(spark, tmp_path):
    from quotelake.plans.runs import symbol_batches

    folder = tmp_path / "w"
    spark.createDataFrame([(i * 10, f"S{i}") for i in range(7)], "pos long, symbol string").write.parquet(
        str(folder / "watchlist.parquet")
    )
    got = sorted((r["batch_no"], r["symbols"], r["n_symbols"]) for r in symbol_batches(spark, str(folder)).collect())
    assert got == [(0, "S0,S1,S2", 3), (1, "S3,S4,S5", 3), (2, "S6", 1)]


def test_plans_stay_in_the_jvm(spark, sf0001):
    from quotelake.plans import feed, runs

    for job in (feed.lenient_feed_load, feed.strict_feed_load, feed.hourly_band_alerts, runs.strict_response_load):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_alert_scan_reads_only_needed_columns(spark, sf0001):
    from quotelake.plans import feed

    plan = feed.hourly_band_alerts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "price" in schema and "observed_at" in schema and "name" not in schema and "volume" not in schema


def test_aggregations_combine_before_the_shuffle(spark, sf0001):
    from quotelake.plans import feed

    for job in (feed.dedup_exact_quotes, feed.keep_first_quote_per_key, feed.hourly_band_alerts, feed.band_breach_counts):
        df = job(spark, sf0001)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan, job.__name__
