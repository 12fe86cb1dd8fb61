"""Turn raw quote rows into rows of the stored table.

The lenient and strict loads share every step except the time parser: the
lenient load accepts only ``yyyy-MM-ddTHH:mm:ss.f``, the strict one any of the
tolerant ISO forms. Run constants (load time, lineage number) become literals
that Catalyst folds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.convert import (
    day_avg,
    lenient_bigint,
    parse_time_exact,
    parse_time_tolerant,
    price_percentage,
)
from quotelake.functions.keys import batch_id as batch_id_of
from quotelake.functions.keys import hour_key
from quotelake.schema import TABLE_SCHEMA

LENIENT = "lenient"
STRICT = "strict"


def clock_literal(at: datetime | str) -> Column:
    """A zone-free timestamp literal for a run clock."""
    text = at.isoformat(sep=" ") if isinstance(at, datetime) else str(at)
    return F.lit(text).cast("timestamp_ntz")


def with_hour_key(df: DataFrame, at: Column | str = "observed_at", name: str = "hour_key") -> DataFrame:
    """Tag each row with its snapshot hour, from a timestamp column or a run time literal."""
    return df.withColumn(name, hour_key(at))


def table_row_exprs(rule: str, insertion_date: Column, batch_id: Column) -> list[Column]:
    """The 24 stored columns, in table order, as expressions over raw quote rows with ``hour_key``.

    Derives ``price_percentage`` and ``day_avg``, converts ``market_cap`` to a
    bigint and parses both time fields with the rule's parser.
    """
    parse = parse_time_exact if rule == LENIENT else parse_time_tolerant
    derived = {
        "day_avg": day_avg("day_high", "day_low"),
        "market_cap": lenient_bigint("market_cap"),
        "previous_close_price_time": parse("previous_close_price_time"),
        "last_trade_time": parse("last_trade_time"),
        "insertion_date": insertion_date.cast("timestamp_ntz"),
        "batch_id": batch_id.cast("bigint"),
        "price_percentage": price_percentage("price"),
    }
    cols = []
    for field in TABLE_SCHEMA.fields:
        expr = derived.get(field.name, F.col(field.name))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return cols


def to_table_rows(df: DataFrame, rule: str, insertion_date: Column, batch_id: Column) -> DataFrame:
    """Select the 24 stored columns from raw quote rows with ``hour_key``; other columns are dropped."""
    return df.select(*table_row_exprs(rule, insertion_date, batch_id))


def with_batch_id(df: DataFrame, token: str, name: str = "batch_id") -> DataFrame:
    """Tag every row of a run with the run token's lineage number."""
    return df.withColumn(name, batch_id_of(F.lit(token)))


def with_insertion_date(df: DataFrame, at: datetime | str, name: str = "insertion_date") -> DataFrame:
    """Tag every row with the run's load time (one value per run, zone-free)."""
    return df.withColumn(name, clock_literal(at))


def to_table_rows_for_run(df: DataFrame, rule: str, clock: datetime | str, token: str) -> DataFrame:
    """:func:`to_table_rows` for one run given its clock and lineage token."""
    return to_table_rows(df, rule, clock_literal(clock), batch_id_of(F.lit(token)))


def conform(df: DataFrame) -> DataFrame:
    """Restore the 24-column table order and types (e.g. after reading a table partitioned by hour)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMA.fields])
