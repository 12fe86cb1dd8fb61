"""Small stored summaries that answer questions about any span without the rows.

* Quantiles: a KLL sketch per period and column, merged on demand. Its size
  depends on the wanted accuracy, not on the number of rows.
* Overlap of sets: a theta sketch per period, intersected or subtracted on demand.

Summaries combine map-side, so a period that holds most rows reaches the shuffle
as one sketch per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: KLL size parameter: ranks are off by about 0.3 % of the rows.
QUANTILE_SIZE = 1024
#: Theta sketches are exact up to 2^16 values and off by about 0.4 % beyond.
DISTINCT_BITS = 16


def column_summaries(df: DataFrame, by: Sequence[str], columns: Sequence[str], size: int = QUANTILE_SIZE) -> DataFrame:
    """One row per group of ``by`` and numeric column: ``n``, ``min``, ``max`` and a quantile ``sketch``.

    Null and NaN values are skipped; a column without other values has ``n`` 0
    and null extremes.
    """
    def summary(name: str) -> Column:
        value = F.col(name).cast("double")
        value = F.when(~F.isnan(value), value)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.kll_sketch_agg_double(value, size).alias("sketch"),
        )

    return df.groupBy(*by).agg(F.array(*[summary(name) for name in columns]).alias("_summaries")).select(*by, F.inline("_summaries"))


def merged_summaries(summaries: DataFrame, by: Sequence[str], size: int = QUANTILE_SIZE) -> DataFrame:
    """The summaries of larger groups, from those of their parts alone."""
    return summaries.groupBy(*by, "column_name").agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch", size).alias("sketch")
    )


def quartiles(summaries: DataFrame) -> DataFrame:
    """Replace each sketch by the approximate quartiles, which are values that occur; null where ``n`` is 0."""
    quantile = lambda at: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(at)))
    named = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return summaries.select(*[name for name in summaries.columns if name not in ("sketch", "max")], *[quantile(at).alias(name) for name, at in named.items()], "max")


def trailing_summaries(daily: DataFrame, days: int, day: str = "day", size: int = QUANTILE_SIZE) -> DataFrame:
    """For each day that has a summary, that of the ``days`` calendar days up to it."""
    present = daily.select(day).distinct()
    spans = daily.withColumn(day, F.explode(F.expr(f"transform(sequence(0, {days - 1}), i -> date_add({day}, i))")))
    return merged_summaries(spans.join(present, day, "left_semi"), [day], size)


def distinct_summaries(df: DataFrame, by: str, value: str, bits: int = DISTINCT_BITS) -> DataFrame:
    """One row per ``by`` with a ``sketch`` of its distinct non-null values."""
    # Hashed first, because the sketch leaves out empty strings.
    return df.filter(F.col(value).isNotNull()).groupBy(by).agg(F.theta_sketch_agg(F.xxhash64(value), bits).alias("sketch"))


def successive_overlap(summaries: DataFrame, by: str) -> DataFrame:
    """Compare each period's set with that of the period before it, however long ago.

    Returns ``by``, ``previous``, and the approximate numbers of ``distinct``
    values, of those ``shared`` with the period before, and of those ``gone`` since.
    """
    # One row per period, so that a single window over all of them stays small.
    order = Window.orderBy(by)
    pairs = summaries.select(by, F.lag(by).over(order).alias("previous"), "sketch", F.lag("sketch").over(order).alias("_before")).filter("previous IS NOT NULL")
    return pairs.select(
        by,
        "previous",
        F.theta_sketch_estimate("sketch").alias("distinct"),
        F.theta_sketch_estimate(F.theta_intersection("sketch", "_before")).alias("shared"),
        F.theta_sketch_estimate(F.theta_difference("_before", "sketch")).alias("gone"),
    )
