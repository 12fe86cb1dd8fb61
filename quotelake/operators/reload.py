"""Reload rules as set operations over the stored rows.

The lenient rule replaces every hour present in a batch; the strict rule
replaces only the batch's (ticker, hour_key) keys. Both are expressed as anti
joins, which Spark plans as shuffle or broadcast joins by their checked sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("ticker", "hour_key")


def without_keys(existing: DataFrame, incoming: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Stored rows whose key does not occur in ``incoming`` (plain SQL equality)."""
    return existing.join(incoming.select(*keys).distinct(), list(keys), "left_anti").select(existing.columns)


def without_hours(existing: DataFrame, incoming: DataFrame, hour: str = "hour_key") -> DataFrame:
    """Stored rows whose hour does not occur in ``incoming``."""
    return existing.join(incoming.select(hour).distinct(), [hour], "left_anti").select(existing.columns)


def replaced_hours(existing: DataFrame, incoming: DataFrame, hour: str = "hour_key") -> DataFrame:
    """The table after the lenient rule: untouched hours plus every incoming row."""
    return without_hours(existing, incoming, hour).unionByName(incoming)


def upserted(existing: DataFrame, incoming: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The table after the strict rule: stored rows of other keys plus every incoming row."""
    return without_keys(existing, incoming, keys).unionByName(incoming)


def reload_difference(existing: DataFrame, incoming: DataFrame, keys: Sequence[str] = KEYS, hour: str = "hour_key") -> DataFrame:
    """Stored rows the strict rule keeps but the lenient rule removes."""
    touched = existing.join(incoming.select(hour).distinct(), [hour], "left_semi")
    return without_keys(touched, incoming, keys).select(existing.columns)


def replacement_plan(existing: DataFrame, incoming: DataFrame, hour: str = "hour_key") -> DataFrame:
    """What the lenient rule would do, without doing it: a row with ``action``
    ``remove`` per stored row of an incoming hour and one with ``add`` per incoming row."""
    removed = existing.join(incoming.select(hour).distinct(), [hour], "left_semi").select(existing.columns)
    action = lambda name, rows: rows.select(F.lit(name).alias("action"), *existing.columns)
    return action("remove", removed).union(action("add", incoming))


def replacement_totals(plan: DataFrame, hour: str = "hour_key") -> DataFrame:
    """Per hour of a replacement plan, how many rows it removes and adds."""
    count = lambda name: F.count_if(F.col("action") == name)
    return plan.groupBy(hour).agg(count("remove").alias("removed"), count("add").alias("added"))


def duplicate_keys(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Keys that occur more than once; an upsert requires there are none."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")


def require_unique_keys(df: DataFrame, keys: Sequence[str] = KEYS) -> None:
    """Fail before writing when incoming keys repeat."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"incoming keys are not unique, e.g. {dup[0].asDict()}")
