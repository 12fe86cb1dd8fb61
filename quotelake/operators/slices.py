"""Time-ordered lookups and rolling measures per key, one slice of time at a time.

A window over a whole key would put a hot ticker's entire history into one
task. Here each key's rows are cut into slices of time; what a slice needs from
earlier ones is found first, from one row per slice, and carried into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.keys import hour_number

SLICE_HOURS = 24


def _slice(at: str, hours: int) -> Column:
    return F.floor(hour_number(at) / hours)


def latest_before(
    left: DataFrame, right: DataFrame, key: str, at: str, order: str, carry: Sequence[str], match_as: str = "match", slice_hours: int = SLICE_HOURS
) -> DataFrame:
    """Give every row of ``left`` the latest row of ``right`` with its key that is not later (an as-of join).

    ``match_as`` becomes a struct of ``at``, ``order`` and the ``carry``
    columns, null where no row matches; of rows at the same time, that with the
    greatest ``order`` counts. A null key or time matches nothing.
    """
    found = F.struct(at, order, *carry)
    known = right.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).select(F.col(key).alias("_key"), F.col(at).alias("_at"), _slice(at, slice_hours).alias("_slice"), found.alias("_found"))
    asked = left.select(F.col(key).alias("_key"), F.col(at).alias("_at"), _slice(at, slice_hours).alias("_slice"), F.struct(*left.columns).alias("_row"))
    # The last row of each slice, and by one window over the slices, of all before it.
    heads = known.unionByName(asked.select("_key", "_slice"), allowMissingColumns=True).groupBy("_key", "_slice").agg(F.max("_found").alias("_found"))
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = heads.withColumn("_found", F.max("_found").over(before)).filter("_found IS NOT NULL").withColumn("_at", F.col(f"_found.{at}"))
    events = known.unionByName(carried).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_slice").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    match = F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.max("_found").over(so_far))
    return events.withColumn(match_as, match).filter("_row IS NOT NULL").select("_row.*", match_as)


def log_moves(quotes: DataFrame, key: str, at: str, order: str, price: str = "price", slice_hours: int = SLICE_HOURS) -> DataFrame:
    """Add ``move``, the natural logarithm of each price over the key's price before it, null for the first.

    Rows are ordered by ``at``, then ``order``; prices must be positive.
    """
    sliced = quotes.withColumn("_slice", _slice(at, slice_hours))
    heads = sliced.groupBy(key, "_slice").agg(F.max_by(price, F.struct(at, order)).alias("_last"))
    heads = heads.withColumn("_carried", F.lag("_last").over(Window.partitionBy(key).orderBy("_slice"))).drop("_last")
    before = F.lag(price).over(Window.partitionBy(key, "_slice").orderBy(at, order))
    moved = sliced.join(heads, [key, "_slice"]).withColumn("move", F.log(F.col(price) / F.coalesce(before, "_carried")))
    return moved.select(*quotes.columns, "move")


def _spread(value: str, window) -> Column:
    """Count, mean and variance so far; these combine without losing digits, unlike sums of squares."""
    return F.struct(F.count(value).over(window).alias("n"), F.avg(value).over(window).alias("mean"), F.var_pop(value).over(window).alias("var"))


def rolling_deviation(df: DataFrame, key: str, at: str, value: str, count_as: str, deviation_as: str, hours: int = 24) -> DataFrame:
    """Add the count and sample standard deviation of the key's values over the past ``hours``.

    The span excludes its beginning and includes the row's own instant; null
    values are skipped, and fewer than two give no deviation. Slices are as long
    as the span, so that a span is the end of one slice and the beginning of the
    next. Both are running aggregates, whose cost doesn't depend on the rows in a span.
    """
    sliced = df.withColumn("_slice", _slice(at, hours)).withColumn("_at", F.col(at))
    by_time = Window.partitionBy(key, "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    backwards = Window.partitionBy(key, "_slice").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sliced.select(key, "_slice", "_at", F.struct(*df.columns).alias("_row"), _spread(value, by_time).alias("_new"), _spread(value, backwards).alias("_rest"))
    # A slice's ends, moved on by the span, meet the rows for which they are the first value still inside.
    shifted = rows.select(key, (F.col("_slice") + 1).alias("_slice"), F.expr(f"_at + INTERVAL '{hours}' HOUR").alias("_at"), "_rest").distinct()
    events = rows.drop("_rest").unionByName(shifted, allowMissingColumns=True)
    later = Window.partitionBy(key, "_slice").orderBy(F.desc("_at"), F.col("_row").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = events.withColumn("_old", F.last("_rest", ignorenulls=True).over(later)).filter("_row IS NOT NULL")
    old, new = F.coalesce("_old.n", F.lit(0)), F.col("_new.n")
    gap = F.coalesce(F.col("_new.mean") - F.col("_old.mean"), F.lit(0.0))
    squares = F.coalesce(old * F.col("_old.var"), F.lit(0.0)) + F.coalesce(new * F.col("_new.var"), F.lit(0.0)) + F.when((old > 0) & (new > 0), gap * gap * old * new / (old + new)).otherwise(0.0)
    return both.select("_row.*", (old + new).alias(count_as), F.when(old + new > 1, F.sqrt(squares / (old + new - 1))).alias(deviation_as))
