"""Deduplication of quotes.

All operators start with a hash aggregation, so Spark combines rows map-side
before the shuffle: a hot ticker or hour never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.schema import QUOTE_FIELDS


def dedup_exact(
    df: DataFrame,
    fields: Sequence[str] = QUOTE_FIELDS,
    scope: Sequence[str] = ("hour_key",),
    first: Sequence[str] = ("seq", "observed_at"),
    count_as: str | None = "copies",
) -> DataFrame:
    """Collapse rows equal in ``scope`` and every one of ``fields`` into one row.

    Nulls compare equal and so does NaN. Each column in ``first`` keeps its
    least value in the group; ``count_as`` names the group's row count.
    Different quotes of one ticker stay separate rows.
    """
    aggs = [F.min(c).alias(c) for c in first]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if not aggs:
        return df.select(*scope, *fields).distinct()
    return df.groupBy(*scope, *fields).agg(*aggs)


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = ("ticker", "hour_key"),
    order: Sequence[str] = ("seq",),
    dropped_as: str | None = "dropped",
) -> DataFrame:
    """Keep the row with the least ``order`` per key; a null key value is one key.

    ``order`` must identify a row. Both forms combine map-side, so a hot key
    costs one row per task before the shuffle. ``dropped_as`` names the count
    of the key's other rows.

    * One order column (an arrival number): a narrow aggregation finds each
      key's least value, then the chosen rows are fetched by a join on that
      unique, evenly spread column, so no wide rows are sorted and the
      full-row shuffle is never skewed.
    * Several order columns: ``min`` over a struct led by the order columns,
      in one aggregation. This suits rows built from large expressions (such
      as parsed JSON), where a self-join would make the optimizer copy them.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    if len(order) == 1:
        firsts = df.groupBy(*keys).agg(F.min(order[0]).alias(order[0]), (F.count(F.lit(1)) - 1).alias("_dropped"))
        out = df.join(firsts.select(order[0], "_dropped"), list(order))
        cols = [F.col(c) for c in (*keys, *order, *rest)]
    else:
        packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
        out = df.groupBy(*keys).agg(F.min(packed).alias("_first"), (F.count(F.lit(1)) - 1).alias("_dropped"))
        cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]
    if dropped_as:
        cols.append(F.col("_dropped").alias(dropped_as))
    return out.select(*cols)


def latest_loads(
    stored: DataFrame, keys: Sequence[str] = ("ticker", "hour_key"), loaded: str = "insertion_date"
) -> DataFrame:
    """Per key, the distinct stored rows of its latest load; a null load time is older than any other.

    Different rows that share the latest time all stay, because nothing says
    which of them is right.
    """
    latest = stored.groupBy(*keys).agg(F.max(loaded).alias("_latest")).withColumnsRenamed({key: f"_{key}" for key in keys})
    same = F.col(loaded).eqNullSafe(F.col("_latest"))
    for key in keys:
        same = same & (F.col(key) == F.col(f"_{key}"))
    return stored.distinct().join(latest, same, "left_semi")
