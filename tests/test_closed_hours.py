"""Closed hours are published once, alike for any grouping of the feed into triggers and across restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from quotelake.schema import FEED_SCHEMA
from quotelake.streaming import closed_hours
from tests.test_streaming import feed_row


def feed_rows() -> list[tuple]:
    """Quotes in arrival order over twelve hours, some of them hours late, with a gap and repeats."""
    rng = random.Random(4)
    rows = []
    for seq in range(240):
        hour = min(11, seq // 20) if seq // 20 != 6 else 5
        hour = max(0, hour - rng.choice([0] * 8 + [1, 2, 4]))
        price = rng.choice([None, float("nan"), 1.5, 2.5, 60.0])
        rows.append(feed_row(seq, hour, rng.choice(["A", "B", "b", None]), price, volume=rng.randint(1, 2)))
    return rows


def expected(rows: list[tuple]) -> tuple[dict, set]:
    names = FEED_SCHEMA.fieldNames()
    at, ticker, price = (names.index(name) for name in ("observed_at", "ticker", "price"))
    closed, quotes, late = set(), {}, set()
    for row in rows:
        hour = row[at].replace(minute=0)
        closed |= {other for other in quotes if row[at] >= other + dt.timedelta(hours=2)}
        # An hour without an earlier quote is closed as well where a later one has been seen.
        if hour in closed or any(other >= hour + dt.timedelta(hours=2) for other in quotes):
            late.add(row[0])
            quotes.setdefault(hour, {})
        else:
            quotes.setdefault(hour, {})[repr(row[2:])] = row
    figures = {}
    for hour in closed:
        if quotes[hour]:
            found = list(quotes[hour].values())
            prices = [row[price] for row in found if row[price] is not None and row[price] == row[price]]
            mean = sum(prices) / len(prices) if prices else None
            figures[hour.strftime("%Y_%m_%d_%H_00")] = (
                len(found), len({row[ticker] for row in found} - {None}), min(prices, default=None), max(prices, default=None), mean and pytest.approx(mean))
    return figures, late


@pytest.mark.parametrize("files", [[240], [70, 7, 1, 62, 100]])
def test_hours_are_published_once_for_any_grouping(spark, scratch_dir, files):
    rows = feed_rows()
    source, state, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "state", "checkpoint"))
    low, before = 0, {}
    for size in files:
        spark.createDataFrame(rows[low : low + size], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        low += size
        closed_hours.run_closed_hours(spark, source, state, checkpoint)
        found = closed_hours.read_closed_hours(spark, state).collect()
        now = {row.hour_key: tuple(row)[1:] for row in found}
        assert len(now) == len(found) and before.items() <= now.items()
        before = now
    figures, late = expected(rows)
    assert len(figures) > 7 and len(late) > 10
    assert now == figures
    assert {row.seq for row in closed_hours.read_late_quotes(spark, state).collect()} == late


def test_a_repeated_batch_replaces_its_own_rows(spark, scratch_dir):
    rows = feed_rows()
    for batch_id, (low, high) in enumerate([(0, 100), (100, 240)]):
        batch = spark.createDataFrame(rows[low:high], FEED_SCHEMA)
        for _ in range(2):
            closed_hours.close_batch(spark, batch, batch_id, scratch_dir)
    figures, late = expected(rows)
    found = closed_hours.read_closed_hours(spark, scratch_dir).collect()
    assert {row.hour_key: tuple(row)[1:] for row in found} == figures and len(found) == len(figures)
    assert closed_hours.read_late_quotes(spark, scratch_dir).count() == len(late)
