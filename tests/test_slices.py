"""Lookups and rolling measures over time slices equal plain loops over all rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from quotelake.operators import slices

START = dt.datetime(2024, 3, 9, 20)
QUOTE = "ticker string, at timestamp_ntz, seq bigint, price double"


def quotes(rng: random.Random, size: int) -> list[tuple]:
    """A hot ticker, a rare one and one without a name, with repeated times and long gaps."""
    rows = []
    for seq in range(size):
        minutes = rng.choice([0, 60, 1440, 1441, rng.randint(0, 20_000), rng.randint(0, 20_000)])
        rows.append((rng.choice(["HOT"] * 8 + ["A", None]), START + dt.timedelta(minutes=minutes), seq, rng.choice([1.0, 2.0, 50.0])))
    return rows


@pytest.mark.parametrize("hours", [1, 24, 10_000])
def test_latest_before_matches_a_loop(spark, hours):
    rng = random.Random(hours)
    right, left = quotes(rng, 150), quotes(rng, 80) + [("HOT", None, 900, 1.0), ("none", START, 901, None)]
    found = slices.latest_before(spark.createDataFrame(left, QUOTE), spark.createDataFrame(right, QUOTE), "ticker", "at", "seq", ["price"], slice_hours=hours)
    got = {row.seq: row.match and tuple(row.match) for row in found.collect()}
    want = {}
    for ticker, at, seq, _ in left:
        known = [(row[1], row[2], row[3]) for row in right if ticker and at and row[0] == ticker and row[1] <= at]
        want[seq] = max(known, default=None)
    assert got == want and found.columns == ["ticker", "at", "seq", "price", "match"]


@pytest.mark.parametrize("hours", [1, 24])
def test_rolling_deviation_of_moves_matches_a_loop(spark, hours):
    rows = [row for row in quotes(random.Random(hours), 300) if row[0]]
    moves = slices.log_moves(spark.createDataFrame(rows, QUOTE), "ticker", "at", "seq", slice_hours=hours)
    found = slices.rolling_deviation(moves, "ticker", "at", "move", "moves", "deviation", hours).collect()
    assert len(found) == len(rows)
    want = {}
    for ticker in ("HOT", "A"):
        own = sorted(row[1:] for row in rows if row[0] == ticker)
        moved = [(b[0], math.log(b[2] / a[2])) for a, b in zip(own, own[1:])]
        for at, seq, _ in own:
            span = [move for then, move in moved if at - dt.timedelta(hours=hours) < then <= at]
            want[seq] = (len(span), pytest.approx(statistics.stdev(span), abs=1e-12) if len(span) > 1 else None)
    assert {row.seq: (row.moves, row.deviation) for row in found} == want
