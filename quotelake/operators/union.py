"""Stacking quote frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_positional(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column position; Spark widens the column types.

    Frames inferred separately line up only when they have the same columns in
    the same order, so prefer :func:`union_by_name` for data from outside.
    """
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(DataFrame.union, dfs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; a column one side lacks is null there."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
