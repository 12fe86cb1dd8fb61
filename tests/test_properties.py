"""Properties: operators agree with pandas brute force and ignore partitioning."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.operators import quality
from quotelake.operators.dedup import dedup_exact, keep_first
from quotelake.plans import feed
from quotelake.schema import FEED_SCHEMA, QUOTE_FIELDS
from tests.compare import rows_of
from tests.conftest import data_root

TICKERS = st.sampled_from(["A", "B", "a", "A ", None])
PRICES = st.sampled_from([1.0, 2.5, 60.0, float("nan"), None])
NAMES = st.sampled_from(["N", "", None])


def _rows(draw_list):
    rows = []
    for i, (ticker, price, name, hour) in enumerate(draw_list):
        r = {f: None for f in FEED_SCHEMA.fieldNames()}
        r.update(seq=1000 - i, ticker=ticker, price=price, name=name, exchange_short="X", exchange_long="Y",
                 mic_code="M", currency="USD", day_high=1.0, day_low=1.0, day_open=1.0, week_52_high=1.0,
                 week_52_low=1.0, market_cap="1", previous_close_price=1.0, previous_close_price_time="t",
                 day_change=0.0, volume=1, is_extended_hours_price=True, last_trade_time="t", hour_key=f"h{hour}")
        rows.append(r)
    return rows


def _frame(spark, rows):
    from pyspark.sql import types as T

    schema = T.StructType(list(FEED_SCHEMA.fields) + [T.StructField("hour_key", T.StringType())])
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema)


def _key(v):
    if v is None:
        return ("null",)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return ("v", v)


QUOTES = st.lists(st.tuples(TICKERS, PRICES, NAMES, st.integers(0, 2)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(QUOTES)
def test_dedup_matches_brute_force(spark, draws):
    rows = _rows(draws)
    groups = {}
    for r in rows:
        k = tuple(_key(r[f]) for f in ("hour_key", *QUOTE_FIELDS))
        seq, n = groups.get(k, (None, 0))
        groups[k] = (r["seq"] if seq is None else min(seq, r["seq"]), n + 1)
    got = sorted((r["seq"], r["copies"]) for r in dedup_exact(_frame(spark, rows)).collect())
    assert got == sorted(groups.values())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(QUOTES)
def test_keep_first_then_drop_matches_brute_force(spark, draws):
    rows = _rows(draws)
    first = {}
    for r in rows:
        k = (r["ticker"], r["hour_key"])
        if k not in first or r["seq"] < first[k]["seq"]:
            first[k] = r
    complete = {
        r["seq"] for r in first.values()
        if not any(r[f] is None for f in QUOTE_FIELDS) and not (r["price"] is not None and math.isnan(r["price"]))
    }
    kept = quality.drop_incomplete(keep_first(_frame(spark, rows)))
    assert {r["seq"] for r in kept.collect()} == complete


def test_strict_rows_agree_with_pandas(spark):
    folder = os.path.join(data_root(), "sf0.001")
    raw = pd.read_parquet(os.path.join(folder, "quote_feed.parquet"))
    raw["hour_key"] = raw["observed_at"].dt.strftime("%Y_%m_%d_%H_00")
    first = raw.sort_values("seq").drop_duplicates(subset=["ticker", "hour_key"], keep="first")
    kept = first.dropna(subset=list(QUOTE_FIELDS))
    got = feed.strict_feed_load(spark, folder).toPandas()
    assert len(got) == len(kept)
    assert np.allclose(np.sort(got["price"].to_numpy()), np.sort(kept["price"].to_numpy()))
    stats = {r["column_name"]: r for r in feed.strict_feed_statistics(spark, folder).collect()}
    assert math.isclose(stats["price"]["p25"], float(np.percentile(kept["price"], 25)), rel_tol=1e-12)
    assert math.isclose(stats["price"]["std"], float(kept["price"].std()), rel_tol=1e-9)


def _rows_of(df):
    return rows_of(df.toArrow(), df.columns)


def test_results_ignore_partitioning(spark):
    folder = os.path.join(data_root(), "sf0.001")
    base = feed.feed(spark, folder)
    assert _rows_of(keep_first(base.repartition(1))) == _rows_of(keep_first(base.repartition(7, "price")))
    assert _rows_of(dedup_exact(base.repartition(5))) == _rows_of(dedup_exact(base.coalesce(1)))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_approximate_statistics_against_brute_force(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    raw = pd.read_parquet(os.path.join(folder, "quote_feed.parquet"))
    got = {r["column_name"]: r for r in feed.describe_numeric_approx(spark, folder).collect()}
    assert set(got) == {"price", "day_high", "day_low", "day_open", "week_52_high", "week_52_low",
                        "previous_close_price", "day_change", "volume"}
    for name, r in got.items():
        values = raw[name].astype("float64").to_numpy()
        values = np.sort(values[~np.isnan(values)])
        n = len(values)
        assert r["n"] == n
        assert math.isclose(r["mean"], values.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["std"], values.std(ddof=1), rel_tol=1e-9, abs_tol=1e-9)
        assert (r["min"], r["max"]) == (values[0], values[-1])
        for col, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            positions = np.where(values == r[col])[0]
            assert len(positions) > 0, (name, col)
            assert np.min(np.abs(positions - p * (n - 1))) <= 0.01 * n, (name, col)
