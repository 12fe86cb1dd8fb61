"""Dense row numbering by a unique key without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _offsets(counts: DataFrame, part: str, order: str, n: str) -> DataFrame:
    """Exclusive running sums of ``n`` in ``order`` within each ``part``."""
    w = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum(n).over(w), F.lit(0)))


def dense_index(df: DataFrame, key: str, index_as: str = "index", width: int = 4096) -> DataFrame:
    """Number rows 0, 1, 2, ... in order of a unique bigint ``key``.

    Keys are cut into value ranges of ``width``; since keys are unique a range
    holds at most ``width`` rows. Ranges are grouped ``width`` at a time, so
    offsets come from two small running sums: ranges within a group (at most
    ``width`` rows per window partition) and groups over the whole key space
    (one row per ``width * width`` keys). Each row's index is its group offset
    plus its range offset plus its position within the range. No task holds
    more than ``width`` rows except the group table, which is ``width`` times
    smaller again.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(key) / F.lit(width)))
    ranges = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_group", F.floor(F.col("_bucket") / F.lit(width))
    )
    groups = ranges.groupBy("_group").agg(F.sum("_n").alias("_gn")).withColumn("_all", F.lit(0))
    group_offsets = _offsets(groups, "_all", "_group", "_gn").select("_group", F.col("_offset").alias("_goff"))
    range_offsets = _offsets(ranges, "_group", "_bucket", "_n").join(group_offsets, "_group")
    range_offsets = range_offsets.select("_bucket", (F.col("_goff") + F.col("_offset")).alias("_start"))
    within = Window.partitionBy("_bucket").orderBy(key)
    numbered = bucketed.withColumn("_pos", F.row_number().over(within) - 1)
    return (
        numbered.join(range_offsets, "_bucket")
        .withColumn(index_as, (F.col("_start") + F.col("_pos")).cast("bigint"))
        .drop("_bucket", "_start", "_pos")
    )
