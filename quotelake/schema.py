"""Declared schemas and column lists shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 fields of a raw quote, in feed column order.
QUOTE_FIELDS: tuple[str, ...] = (
    "ticker",
    "name",
    "exchange_short",
    "exchange_long",
    "mic_code",
    "currency",
    "price",
    "day_high",
    "day_low",
    "day_open",
    "week_52_high",
    "week_52_low",
    "market_cap",
    "previous_close_price",
    "previous_close_price_time",
    "day_change",
    "volume",
    "is_extended_hours_price",
    "last_trade_time",
)

QUOTE_TYPES: dict[str, T.DataType] = {
    "ticker": T.StringType(),
    "name": T.StringType(),
    "exchange_short": T.StringType(),
    "exchange_long": T.StringType(),
    "mic_code": T.StringType(),
    "currency": T.StringType(),
    "price": T.DoubleType(),
    "day_high": T.DoubleType(),
    "day_low": T.DoubleType(),
    "day_open": T.DoubleType(),
    "week_52_high": T.DoubleType(),
    "week_52_low": T.DoubleType(),
    "market_cap": T.StringType(),
    "previous_close_price": T.DoubleType(),
    "previous_close_price_time": T.StringType(),
    "day_change": T.DoubleType(),
    "volume": T.LongType(),
    "is_extended_hours_price": T.BooleanType(),
    "last_trade_time": T.StringType(),
}

QUOTE_SCHEMA = T.StructType([T.StructField(n, QUOTE_TYPES[n], True) for n in QUOTE_FIELDS])

# JSON member names of the API where they differ from our column names.
JSON_NAMES: dict[str, str] = {"week_52_high": "52_week_high", "week_52_low": "52_week_low"}

# A raw feed row: arrival number, fetch time and the 19 quote fields.
FEED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), True), T.StructField("observed_at", T.TimestampNTZType(), True)]
    + list(QUOTE_SCHEMA.fields)
)

DOUBLE_FIELDS = tuple(n for n in QUOTE_FIELDS if isinstance(QUOTE_TYPES[n], T.DoubleType))
STRING_FIELDS = tuple(
    n for n in QUOTE_FIELDS if isinstance(QUOTE_TYPES[n], T.StringType) and n != "market_cap"
)

# The stored time series, in table order.
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("hour_key", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("exchange_short", T.StringType(), True),
        T.StructField("exchange_long", T.StringType(), True),
        T.StructField("mic_code", T.StringType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("day_high", T.DoubleType(), True),
        T.StructField("day_low", T.DoubleType(), True),
        T.StructField("day_avg", T.DoubleType(), True),
        T.StructField("day_open", T.DoubleType(), True),
        T.StructField("week_52_high", T.DoubleType(), True),
        T.StructField("week_52_low", T.DoubleType(), True),
        T.StructField("market_cap", T.LongType(), True),
        T.StructField("previous_close_price", T.DoubleType(), True),
        T.StructField("previous_close_price_time", T.TimestampNTZType(), True),
        T.StructField("day_change", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("is_extended_hours_price", T.BooleanType(), True),
        T.StructField("last_trade_time", T.TimestampNTZType(), True),
        T.StructField("insertion_date", T.TimestampNTZType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("price_percentage", T.DoubleType(), True),
    ]
)
TABLE_COLUMNS: tuple[str, ...] = tuple(f.name for f in TABLE_SCHEMA.fields)

# Byte limits of the stored text columns (VARCHAR lengths of the warehouse table).
STRING_LIMITS: dict[str, int] = {
    "ticker": 10,
    "hour_key": 17,
    "name": 100,
    "exchange_short": 20,
    "exchange_long": 100,
    "mic_code": 100,
    "currency": 10,
}

# Columns that may never be null in the stored table.
NOT_NULL_COLUMNS: tuple[str, ...] = ("ticker", "hour_key")

# Numeric columns described by the statistics reports of a load, in report order.
LOAD_NUMERIC_COLUMNS: tuple[str, ...] = (
    "price",
    "day_high",
    "day_low",
    "day_avg",
    "day_open",
    "week_52_high",
    "week_52_low",
    "previous_close_price",
    "day_change",
    "price_percentage",
    "volume",
    "market_cap",
)

# Numeric columns of the stored table, in table order (batch_id is lineage, not a measure).
STORED_NUMERIC_COLUMNS: tuple[str, ...] = (
    "price",
    "day_high",
    "day_low",
    "day_avg",
    "day_open",
    "week_52_high",
    "week_52_low",
    "market_cap",
    "previous_close_price",
    "day_change",
    "volume",
    "price_percentage",
)

# Numeric columns of the raw feed.
FEED_NUMERIC_COLUMNS: tuple[str, ...] = DOUBLE_FIELDS + ("volume",)

STATS_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("mean", T.DoubleType(), True),
        T.StructField("std", T.DoubleType(), True),
        T.StructField("min", T.DoubleType(), True),
        T.StructField("p25", T.DoubleType(), True),
        T.StructField("p50", T.DoubleType(), True),
        T.StructField("p75", T.DoubleType(), True),
        T.StructField("max", T.DoubleType(), True),
    ]
)
