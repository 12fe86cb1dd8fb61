"""Summary statistics of numeric columns: count, mean, sample deviation,
min, three quartiles and max, per group.

Moments come from one wide aggregation. Exact quartiles (linear interpolation
at rank p * (n - 1), as pandas and DuckDB compute them) avoid Spark's
``percentile``, whose buffer holds every distinct value of a group in one task:

1. values are counted per distinct value (combined map-side, so a hot value
   costs nothing);
2. distinct values are cut into buckets on a log scale,
   ``floor(64 * sign(v) * log1p(|v|))``, which preserves order (``log1p`` is
   semi-monotonic) and holds at most a few thousand buckets per column;
3. bucket counts give each bucket's rank offset (a window over the small bucket
   table);
4. the buckets that hold a target rank are cut again into equal ranges between
   their least and greatest value, counted the same way, so that a column whose
   values lie close together is spread as well;
5. only the ranges that hold a target rank are ranked value by value.

``describe_approx`` is the cheaper variant with ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.reuse import materialize

QUARTILES = (0.25, 0.5, 0.75)
_Q_NAMES = ("p25", "p50", "p75")
BUCKETS_PER_E = 64
RANGES_PER_BUCKET = 1024
STAT_COLUMNS = ("n", "mean", "std", "min", "p25", "p50", "p75", "max")


def _clean(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), accuracy: int | None = None) -> DataFrame:
    """Per group and column: n, mean, std (sample, null when n < 2), min and max.

    Null and NaN values are skipped. One aggregation computes every column;
    the result is stacked to one row per (group, column_name), including
    columns with no values (n = 0, the rest null). With ``accuracy``, the same
    aggregation adds approximate quartiles.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = _clean(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
        if accuracy:
            aggs.append(F.percentile_approx(v, F.array(*map(F.lit, QUARTILES)), accuracy).alias(f"q{i}"))
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("column_pos"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
                *[F.get(f"q{i}", F.lit(at)).alias(name) for at, name in enumerate(_Q_NAMES) if accuracy],
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(*by, F.inline(rows))


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per (group, column_name, value) for every non-null, non-NaN value."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _clean(c).alias("value")) for c in columns])
    return df.select(*by, F.inline(cells)).filter(F.col("value").isNotNull())


def _bucket(v: Column) -> Column:
    return F.floor(F.signum(v) * F.log1p(F.abs(v)) * F.lit(float(BUCKETS_PER_E)))


def _with_wanted_rank(ranges: DataFrame, within: Sequence[str], part: str, probs: Sequence[float]) -> DataFrame:
    """The ranges that hold a target rank; ``_start`` moves to the rank of each range's first value."""
    before = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("_start", F.col("_start") + F.coalesce(F.sum("_size").over(before), F.lit(0)))
    wanted = F.lit(False)
    for p in probs:
        r = F.lit(float(p)) * (F.col("_n") - 1)
        for rank in (F.floor(r), F.ceil(r)):
            wanted = wanted | ((rank >= F.col("_start")) & (rank < F.col("_start") + F.col("_size")))
    return placed.filter(wanted).drop("_size")


def exact_quantiles(
    values: DataFrame,
    by: Sequence[str] = (),
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] = _Q_NAMES,
    counted: bool = False,
) -> DataFrame:
    """Exact quantiles of ``value`` per (``by``, ``column_name``), interpolated linearly.

    ``values`` holds ``by`` columns, ``column_name`` and a non-null double
    ``value`` (and, when ``counted``, its row count ``_c``). See the module
    notes for the bucketed plan.
    """
    key = [*by, "column_name"]
    if not counted:
        values = values.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("_c"))
    counts = values.withColumn("_a", _bucket(F.col("value")))
    bounds = [F.min("value").alias("_low"), F.max("value").alias("_high")]
    buckets = counts.groupBy(*key, "_a").agg(F.sum("_c").alias("_size"), *bounds, F.lit(0).cast("bigint").alias("_start"))
    buckets = buckets.withColumn("_n", F.sum("_size").over(Window.partitionBy(*key)))
    within = [*key, "_a"]
    share = (F.col("value") - F.col("_low")) / (F.col("_high") - F.col("_low"))
    part = F.when(F.col("_high") > F.col("_low"), F.floor(share * RANGES_PER_BUCKET)).otherwise(0)
    inside = counts.join(_with_wanted_rank(buckets, key, "_a", probs), within).withColumn("_b", part)
    ranges = inside.groupBy(*within, "_b").agg(F.sum("_c").alias("_size"), F.min("_start").alias("_start"), F.min("_n").alias("_n"))
    cand = inside.select(*within, "_b", "value", "_c").join(_with_wanted_rank(ranges, within, "_b", probs), [*within, "_b"])
    w_val = Window.partitionBy(*within, "_b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_end", F.col("_start") + F.sum("_c").over(w_val)).withColumn("_start", F.col("_end") - F.col("_c"))
    aggs = [F.first("_n").alias("_n")]
    for i, p in enumerate(probs):
        r = F.lit(float(p)) * (F.col("_n") - 1)
        for j, rank in enumerate((F.floor(r), F.ceil(r))):
            hit = (rank >= F.col("_start")) & (rank < F.col("_end"))
            aggs.append(F.max(F.when(hit, F.col("value"))).alias(f"_q{i}_{j}"))
    picked = cand.groupBy(*key).agg(*aggs)
    out = [*[F.col(k) for k in key]]
    for i, p in enumerate(probs):
        r = F.lit(float(p)) * (F.col("_n") - 1)
        frac = r - F.floor(r)
        lo, hi = F.col(f"_q{i}_0"), F.col(f"_q{i}_1")
        out.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(names[i]))
    return picked.select(*out)


def describe(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Exact summary statistics, one row per (group, column).

    The numbers are stored once; one wide aggregation gives the moments, and the
    long form with its distinct-value counts serves the quartiles only.
    """
    key = [*by, "column_name"]
    numbers = materialize(df.select(*by, *[_clean(c).alias(c) for c in columns]))
    counts = materialize(long_values(numbers, columns, by).groupBy(*key, "value").agg(F.count(F.lit(1)).alias("_c")))
    out = moments(numbers, columns, by).join(exact_quantiles(counts, by, counted=True), key, "left")
    return out.select(*by, "column_name", "column_pos", *STAT_COLUMNS)


def describe_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact n, mean, std, min and max with approximate quartiles.

    ``percentile_approx`` returns values that occur in the column, within a rank
    error of n / ``accuracy``; its sketch has a fixed size however large the input.
    """
    return moments(df, columns, accuracy=accuracy).select("column_name", "column_pos", *STAT_COLUMNS)
