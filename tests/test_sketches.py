"""Stored summaries against the rows they stand for."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.operators import sketches
from quotelake.plans import trends
from quotelake.schema import FEED_NUMERIC_COLUMNS
from tests.conftest import data_root


def rank_error(values: np.ndarray, found: float, at: float) -> float:
    """How far the nearest position of ``found`` lies from the wanted one."""
    low, high = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right") - 1
    assert low <= high, f"{found} does not occur"
    return max(0.0, low - at * (len(values) - 1), at * (len(values) - 1) - high)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_quartiles_stay_within_their_rank_error(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    feed = duckdb.sql(f"SELECT CAST(observed_at AS DATE) AS day, {', '.join(FEED_NUMERIC_COLUMNS)} FROM '{path}/quote_feed.parquet'").df()
    days = feed["day"].dt.date
    rows = trends.trailing_week_quartiles(spark, path).collect()
    assert len({(row.day, row.column_name) for row in rows}) == len(rows) == days.nunique() * len(FEED_NUMERIC_COLUMNS)
    for row in rows:
        span = (days <= row.day) & (days > row.day - dt.timedelta(days=7))
        values = np.sort(feed.loc[span, row.column_name].dropna().to_numpy(float))
        assert (row.n, row.min, row.max) == (len(values), values[0], values[-1])
        for at, found in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert rank_error(values, found, at) <= 1 + 0.01 * len(values)


def test_merged_sketches_of_a_large_and_uneven_table(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(0, 1, 150_000), rng.exponential(50, 50_000)])
    parts = np.minimum(rng.geometric(0.3, len(values)), 24)
    df = spark.createDataFrame(list(zip(parts.tolist(), values.tolist())), "part int, value double").repartition(8)
    stored = sketches.column_summaries(df, ["part"], ["value"])
    row = sketches.quartiles(sketches.merged_summaries(stored.withColumn("all", F.lit(1)), ["all"])).first()
    ordered = np.sort(values)
    assert row.n == len(values)
    assert max(rank_error(ordered, found, at) for at, found in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75))) < 0.005 * len(values)


def test_columns_without_values_have_no_quartiles(spark):
    df = spark.createDataFrame([(1, None), (1, float("nan"))], "part int, value double")
    found = sketches.quartiles(sketches.column_summaries(df, ["part"], ["value"]))
    assert found.columns == ["part", "column_name", "n", "min", "p25", "p50", "p75", "max"]
    assert [tuple(row) for row in found.collect()] == [(1, "value", 0, None, None, None, None, None)]


def test_overlap_of_sets_beyond_the_exact_size(spark):
    rng = random.Random(2)
    first, second = set(range(120_000)), set(range(60_000, 150_000))
    rows = [(1, x) for x in first] + [(2, x) for x in second] + [(2, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "day int, value int")
    row = sketches.successive_overlap(sketches.distinct_summaries(df, "day", "value"), "day").first()
    allowed = 0.03 * len(first | second)
    assert (row.day, row.previous) == (2, 1)
    assert abs(row.distinct - len(second)) < allowed and abs(row.shared - len(first & second)) < allowed and abs(row.gone - len(first - second)) < allowed
