"""Completeness and constraint checks of quote rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.convert import is_missing
from quotelake.schema import NOT_NULL_COLUMNS, QUOTE_FIELDS, STRING_LIMITS


def _is_double(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def any_missing(df: DataFrame, fields: Sequence[str] = QUOTE_FIELDS) -> Column:
    """True when any of ``fields`` is null, or NaN for a double."""
    cond = F.lit(False)
    for name in fields:
        cond = cond | is_missing(name, _is_double(df, name))
    return cond


def missing_fields(df: DataFrame, fields: Sequence[str] = QUOTE_FIELDS) -> Column:
    """Names of the null or NaN fields, in the order of ``fields``. Empty strings do not count."""
    flags = [F.when(is_missing(n, _is_double(df, n)), F.lit(n)) for n in fields]
    return F.array_compact(F.array(*flags))


def incomplete_rows(df: DataFrame, fields: Sequence[str] = QUOTE_FIELDS, missing_as: str = "missing") -> DataFrame:
    """Rows with a null or NaN in any of ``fields``, with the names of those fields."""
    return df.filter(any_missing(df, fields)).withColumn(missing_as, missing_fields(df, fields))


def drop_incomplete(df: DataFrame, fields: Sequence[str] = QUOTE_FIELDS) -> DataFrame:
    """The exact complement of :func:`incomplete_rows`; empty strings are kept."""
    return df.filter(~any_missing(df, fields))


def constraint_violations(
    df: DataFrame,
    limits: Mapping[str, int] = STRING_LIMITS,
    not_null: Sequence[str] = NOT_NULL_COLUMNS,
    order: Sequence[str] | None = None,
    violations_as: str = "violations",
) -> DataFrame:
    """Rows the stored table would refuse: a null key column or text over its byte limit.

    Bytes are counted in UTF-8, as the warehouse does. ``violations`` lists the
    offending columns once each, in ``order`` (table order by default).
    """
    cols = list(order or [c for c in limits if c in df.columns] + [c for c in not_null if c not in limits])
    flags = []
    for c in cols:
        bad = F.lit(False)
        if c in not_null:
            bad = bad | F.col(c).isNull()
        if c in limits:
            bad = bad | (F.octet_length(F.col(c)) > F.lit(limits[c]))
        flags.append(F.when(bad, F.lit(c)))
    flagged = df.withColumn(violations_as, F.array_compact(F.array(*flags)))
    return flagged.filter(F.size(violations_as) > 0)


def require_no_violations(df: DataFrame, **kwargs) -> None:
    """Refuse a load before any write when a row breaks a constraint of the stored table."""
    bad = constraint_violations(df, **kwargs).limit(1).collect()
    if bad:
        raise ValueError(f"load refused: a row breaks the stored table's constraints: {bad[0].asDict()}")
