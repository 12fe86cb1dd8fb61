"""Loads and reports over the flat quote feed (``quote_feed``).

The feed is a stream of raw quotes with an arrival number ``seq`` and a fetch
time ``observed_at``, whose hour is the snapshot hour. Two load rules exist:

* lenient: rows equal in every quote field within an hour are kept once;
  times must match ``yyyy-MM-ddTHH:mm:ss.f`` exactly;
* strict: the first-arriving row per (ticker, hour) is kept, and dropped when
  any field is null or NaN; times are parsed tolerantly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.convert import (
    day_avg,
    lenient_bigint,
    parse_time_exact,
    parse_time_tolerant,
    price_percentage,
)
from quotelake.functions.keys import hour_key
from quotelake.operators import alerts, quality, stats
from quotelake.operators.dedup import dedup_exact, keep_first
from quotelake.operators.enrich import LENIENT, STRICT, to_table_rows_for_run
from quotelake.plans import sql
from quotelake.schema import (
    FEED_NUMERIC_COLUMNS,
    LOAD_NUMERIC_COLUMNS,
    QUOTE_FIELDS,
    STRING_LIMITS,
    TABLE_COLUMNS,
)
from quotelake.sources.tables import QUOTE_FEED, read_table

# A fixed run context for the feed loads, so that repeated loads of the same
# feed produce identical rows: the load clock and the run's lineage token.
RUN_CLOCK = "2024-02-01 12:34:56"
RUN_TOKEN = "0123456789abcdef0123456789abcdef"

# The example price band of the alerts.
BAND_LOW = 1.0
BAND_HIGH = 50.0


# --------------------------------------------------------------------------- building blocks


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed with its snapshot ``hour_key``."""
    return read_table(spark, folder, QUOTE_FEED).withColumn("hour_key", hour_key("observed_at"))


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows collapsed per hour and quote (least seq and observed_at, copy count)."""
    return dedup_exact(feed(spark, folder))


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The least-seq row per (ticker, hour_key), with the count of the key's other rows."""
    return keep_first(feed(spark, folder))


def lenient_rows(df: DataFrame, clock: str = RUN_CLOCK, token: str = RUN_TOKEN) -> DataFrame:
    """Stored-table rows of the lenient rule from deduplicated feed rows."""
    return to_table_rows_for_run(df, LENIENT, clock, token)


def strict_rows(first: DataFrame, clock: str = RUN_CLOCK, token: str = RUN_TOKEN) -> DataFrame:
    """Stored-table rows of the strict rule from the first rows per key."""
    return to_table_rows_for_run(quality.drop_incomplete(first), STRICT, clock, token)


# --------------------------------------------------------------------------- per-row reports


def normalize_feed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed row: hour key, derived measures, market cap as bigint and both time
    fields parsed strictly and tolerantly, to compare the two rules row by row."""
    f = feed(spark, folder)
    return f.select(
        "seq",
        "hour_key",
        price_percentage("price").alias("price_percentage"),
        day_avg("day_high", "day_low").alias("day_avg"),
        lenient_bigint("market_cap").alias("market_cap_value"),
        parse_time_exact("last_trade_time").alias("last_trade_exact"),
        parse_time_exact("previous_close_price_time").alias("previous_close_exact"),
        parse_time_tolerant("last_trade_time").alias("last_trade_tolerant"),
        parse_time_tolerant("previous_close_price_time").alias("previous_close_tolerant"),
    )


def dedup_exact_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered quotes collapsed: one row per (hour, quote) with its copy count."""
    d = deduplicated(spark, folder)
    return d.select("seq", "observed_at", *QUOTE_FIELDS, "hour_key", "copies")


def keep_first_quote_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest-arriving quote per (ticker, hour), as the strict load keeps it."""
    first = first_per_key(spark, folder)
    rest = [c for c in QUOTE_FIELDS if c != "ticker"]
    return first.select("ticker", "hour_key", "seq", "observed_at", *rest, "dropped")


def incomplete_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with a null or NaN quote field, naming the missing fields."""
    bad = quality.incomplete_rows(feed(spark, folder))
    return bad.select("seq", "hour_key", "ticker", "missing", F.size("missing").alias("n_missing"))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows the stored table would refuse: null key or text over its byte limit."""
    bad = quality.constraint_violations(feed(spark, folder), order=list(STRING_LIMITS))
    return bad.select("seq", "ticker", "violations")


def unconvertible_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw texts the lenient conversions turn into null, with their frequency
    and whether the tolerant time parser would accept them."""
    raw = read_table(spark, folder, QUOTE_FEED)
    cells = F.array(
        F.struct(
            F.lit("market_cap").alias("column_name"),
            F.col("market_cap").alias("raw_value"),
            lenient_bigint("market_cap").isNull().alias("_lost"),
        ),
        F.struct(
            F.lit("last_trade_time").alias("column_name"),
            F.col("last_trade_time").alias("raw_value"),
            parse_time_exact("last_trade_time").isNull().alias("_lost"),
        ),
        F.struct(
            F.lit("previous_close_price_time").alias("column_name"),
            F.col("previous_close_price_time").alias("raw_value"),
            parse_time_exact("previous_close_price_time").isNull().alias("_lost"),
        ),
    )
    lost = raw.select(F.inline(cells)).filter(F.col("raw_value").isNotNull() & F.col("_lost"))
    counted = lost.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    tolerant_ok = F.when(F.col("column_name") != "market_cap", parse_time_tolerant("raw_value").isNotNull())
    return counted.select("column_name", "raw_value", "rows", tolerant_ok.alias("tolerant_ok"))


# A quote is stale when its last trade is more than this many hours older than its fetch time.
STALE_AFTER_HOURS = 24


def stale_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Feed quotes whose last trade (parsed tolerantly) is more than a day older
    than their fetch time: prices that alerts and loads should not trust as
    current. Quotes without a readable last trade are not judged."""
    f = feed(spark, folder).withColumn("last_trade", parse_time_tolerant("last_trade_time"))
    age_us = F.expr("timestampdiff(MICROSECOND, last_trade, observed_at)")
    stale = f.withColumn("stale_hours", age_us / F.lit(3.6e9)).filter(F.col("stale_hours") > STALE_AFTER_HOURS)
    return stale.select("seq", "hour_key", "ticker", "price", "observed_at", "last_trade", "stale_hours")


# --------------------------------------------------------------------------- band breaches


def band_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Every deduplicated quote outside the band, marked SELL (above) or BUY (below)."""
    d = deduplicated(spark, folder)
    return alerts.breaches(d, BAND_LOW, BAND_HIGH).select("seq", "hour_key", "ticker", "price", "side")


def band_breach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: deduplicated quotes, breaches on each side and the extreme prices."""
    d = deduplicated(spark, folder)
    p = F.col("price")
    up, down = alerts.above(p, BAND_HIGH), alerts.below(p, BAND_LOW)
    return d.groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(up).alias("above"),
        F.count_if(down).alias("below"),
        F.max(F.when(up, p)).alias("max_above"),
        F.min(F.when(down, p)).alias("min_below"),
    )


def highest_breach(spark: SparkSession, folder: str) -> DataFrame:
    """The single deduplicated quote with the highest price above the band, or no row."""
    d = deduplicated(spark, folder)
    return alerts.highest_breach(d, BAND_HIGH).select("seq", "hour_key", "ticker", "price")


def lowest_breach(spark: SparkSession, folder: str) -> DataFrame:
    """The single deduplicated quote with the lowest price below the band, or no row."""
    d = deduplicated(spark, folder)
    return alerts.lowest_breach(d, BAND_LOW).select("seq", "hour_key", "ticker", "price")


def highest_breach_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, its highest deduplicated quote above the band (earliest hour, then least seq, on ties)."""
    d = deduplicated(spark, folder).filter(F.col("ticker").isNotNull())
    best = alerts.extreme_breach_by(d, ["ticker"], alerts.SELL, BAND_HIGH, ["hour_key", "seq"], ["hour_key", "seq"])
    return best.select("ticker", "hour_key", "price", "seq")


def lowest_breach_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, its lowest deduplicated quote below the band (earliest hour, then least seq, on ties)."""
    d = deduplicated(spark, folder).filter(F.col("ticker").isNotNull())
    best = alerts.extreme_breach_by(d, ["ticker"], alerts.BUY, BAND_LOW, ["hour_key", "seq"], ["hour_key", "seq"])
    return best.select("ticker", "hour_key", "price", "seq")


def hourly_band_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot hour, the SELL and BUY alert rows of the lenient load.

    Deduplication cannot change which price or ticker wins, so the alerts are
    computed straight from the feed: one grouped pass, no whole-row shuffle.
    """
    return alerts.price_alerts(feed(spark, folder), BAND_LOW, BAND_HIGH)


# --------------------------------------------------------------------------- loads


def lenient_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the lenient rule stores: whole-row deduplication per hour, derived
    measures, lenient casts and lineage. Load them with ``sinks.replace_hours``
    after ``require_no_violations``; ``hourly_band_alerts`` is the side output."""
    return lenient_rows(deduplicated(spark, folder))


def strict_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the strict rule stores: first quote per (ticker, hour), incomplete rows
    dropped, tolerant time parsing and lineage. Load them with ``sinks.upsert``;
    ``strict_feed_rejects`` and ``strict_feed_statistics`` are the side outputs."""
    return strict_rows(first_per_key(spark, folder))


def strict_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """First rows per key that the strict load drops, with their missing fields."""
    bad = quality.incomplete_rows(first_per_key(spark, folder))
    return bad.select("seq", "observed_at", *QUOTE_FIELDS, "hour_key", "missing")


def strict_feed_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the strict load's numeric columns, one row per column."""
    rows = strict_feed_load(spark, folder)
    return stats.describe(rows, LOAD_NUMERIC_COLUMNS).drop("column_pos")


def describe_numeric_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot hour and numeric column, summary statistics of the strict load's rows."""
    rows = strict_feed_load(spark, folder)
    return stats.describe(rows, LOAD_NUMERIC_COLUMNS, by=["hour_key"]).drop("column_pos")


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts, means, deviations and extremes of the raw feed's numeric
    columns with approximate quartiles, for inputs too large for exact ones."""
    raw = read_table(spark, folder, QUOTE_FEED)
    return stats.describe_approx(raw, FEED_NUMERIC_COLUMNS).drop("column_pos")


# --------------------------------------------------------------------------- audits


def conflicting_quote_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(ticker, hour) keys with differing quotes after exact deduplication."""
    d = deduplicated(spark, folder).filter(F.col("ticker").isNotNull())
    p = F.when(~F.isnan("price"), F.col("price"))
    keys = d.groupBy("ticker", "hour_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("rows"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
    )
    return keys.filter(F.col("versions") > 1)


def hourly_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: rows arriving, surviving each cleaning step and stored by each rule."""
    rows = feed(spark, folder)
    # Only whether a key's first row is incomplete matters, not its fields.
    first = F.min(F.struct("seq", quality.any_missing(rows).alias("incomplete"))).alias("first")
    keys = rows.groupBy("ticker", "hour_key").agg(F.count(F.lit(1)).alias("rows"), first)
    per_key = keys.groupBy("hour_key").agg(
        F.sum("rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if("first.incomplete").alias("rejected"),
        F.count("ticker").alias("tickers"),
    )
    unique = deduplicated(spark, folder).groupBy("hour_key").agg(F.count(F.lit(1)).alias("unique_rows"))
    out = per_key.join(unique, "hour_key")
    return out.select(
        "hour_key",
        "raw_rows",
        "unique_rows",
        "keys",
        "rejected",
        (F.col("keys") - F.col("rejected")).alias("loaded"),
        "tickers",
    )


# --------------------------------------------------------------------------- expected-rows SQL (DuckDB)

_DOUBLE = set(FEED_NUMERIC_COLUMNS) - {"volume"}
_ANY_MISSING = " OR ".join(
    sql.MISSING["double" if f in _DOUBLE else "other"].format(x=f'"{f}"') for f in QUOTE_FIELDS
)
_MISSING_LIST = (
    "list_filter(["
    + ", ".join(f"CASE WHEN {sql.MISSING['double' if f in _DOUBLE else 'other'].format(x=chr(34) + f + chr(34))} THEN '{f}' END" for f in QUOTE_FIELDS)
    + "], lambda x: x IS NOT NULL)"
)
_FEED = f"feed AS (SELECT *, {sql.hour_key('observed_at')} AS hour_key FROM quote_feed)"
_DEDUP = (
    f"dedup AS (SELECT min(seq) AS seq, min(observed_at) AS observed_at, {sql.FIELDS}, hour_key, "
    f"count(*) AS copies FROM feed GROUP BY {sql.FIELDS}, hour_key)"
)
_FIRST = (
    "first_rows AS (SELECT * EXCLUDE (rn, cnt) , cnt - 1 AS dropped FROM ("
    "SELECT *, row_number() OVER (PARTITION BY ticker, hour_key ORDER BY seq) AS rn, "
    "count(*) OVER (PARTITION BY ticker, hour_key) AS cnt FROM feed) WHERE rn = 1)"
)


def _table_select(
    src: str, time_fn, clock: str = RUN_CLOCK, batch: int = 514927802, insertion: str | None = None, lineage: str | None = None, extra: str = ""
) -> str:
    exprs = {
        "day_avg": "(day_high + day_low) / 2",
        "market_cap": sql.bigint_of_text("market_cap"),
        "previous_close_price_time": time_fn("previous_close_price_time"),
        "last_trade_time": time_fn("last_trade_time"),
        "insertion_date": insertion or f"TIMESTAMP '{clock}'",
        "batch_id": lineage or f"CAST({batch} AS BIGINT)",
        "price_percentage": "price * 100",
    }
    return "SELECT " + extra + ", ".join(f"{exprs.get(c, c)} AS {c}" for c in TABLE_COLUMNS) + f" FROM {src}"


def _describe_sql(src: str, columns, by: str | None = None) -> str:
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        flt = f"FILTER (WHERE {v} IS NOT NULL AND NOT isnan({v}))"
        sel = [] if by is None else [by]
        sel += [
            f"'{c}' AS column_name",
            f"count({v}) {flt} AS n",
            f"avg({v}) {flt} AS mean",
            f"stddev_samp({v}) {flt} AS std",
            f"min({v}) {flt} AS min",
            f"quantile_cont({v}, 0.25) {flt} AS p25",
            f"quantile_cont({v}, 0.5) {flt} AS p50",
            f"quantile_cont({v}, 0.75) {flt} AS p75",
            f"max({v}) {flt} AS max",
        ]
        group = "" if by is None else f" GROUP BY {by}"
        parts.append(f"SELECT {', '.join(sel)} FROM {src}{group}")
    return "\nUNION ALL\n".join(parts)


NORMALIZE_FEED_QUOTES_SQL = f"""
WITH {_FEED}
SELECT seq, hour_key, price * 100 AS price_percentage, (day_high + day_low) / 2 AS day_avg,
  {sql.bigint_of_text('market_cap')} AS market_cap_value,
  {sql.exact_time('last_trade_time')} AS last_trade_exact,
  {sql.exact_time('previous_close_price_time')} AS previous_close_exact,
  {sql.tolerant_time('last_trade_time')} AS last_trade_tolerant,
  {sql.tolerant_time('previous_close_price_time')} AS previous_close_tolerant
FROM feed
"""

DEDUP_EXACT_QUOTES_SQL = f"""
WITH {_FEED}, {_DEDUP}
SELECT seq, observed_at, {sql.FIELDS}, hour_key, copies FROM dedup
"""

KEEP_FIRST_QUOTE_PER_KEY_SQL = f"""
WITH {_FEED}, {_FIRST}
SELECT ticker, hour_key, seq, observed_at, {', '.join(f for f in QUOTE_FIELDS if f != 'ticker')}, dropped
FROM first_rows
"""

STALE_QUOTES_SQL = f"""
WITH {_FEED}, t AS (SELECT *, {sql.tolerant_time('last_trade_time')} AS last_trade FROM feed)
SELECT seq, hour_key, ticker, price, observed_at, last_trade,
  (epoch_us(observed_at) - epoch_us(last_trade)) / 3.6e9 AS stale_hours
FROM t WHERE (epoch_us(observed_at) - epoch_us(last_trade)) / 3.6e9 > 24
"""

BAND_BREACHES_SQL = f"""
WITH {_FEED}, {_DEDUP}
SELECT seq, hour_key, ticker, price, CASE WHEN price > 50 THEN 'SELL' ELSE 'BUY' END AS side
FROM dedup WHERE NOT isnan(price) AND (price > 50 OR price < 1)
"""

BAND_BREACH_COUNTS_SQL = f"""
WITH {_FEED}, {_DEDUP}
SELECT hour_key, count(*) AS quotes,
  count(*) FILTER (WHERE price > 50 AND NOT isnan(price)) AS above,
  count(*) FILTER (WHERE price < 1 AND NOT isnan(price)) AS below,
  max(price) FILTER (WHERE price > 50 AND NOT isnan(price)) AS max_above,
  min(price) FILTER (WHERE price < 1 AND NOT isnan(price)) AS min_below
FROM dedup GROUP BY hour_key
"""

HIGHEST_BREACH_SQL = f"""
WITH {_FEED}, {_DEDUP}
SELECT seq, hour_key, ticker, price FROM dedup WHERE price > 50 AND NOT isnan(price)
ORDER BY price DESC, ticker ASC NULLS LAST, seq LIMIT 1
"""

LOWEST_BREACH_SQL = f"""
WITH {_FEED}, {_DEDUP}
SELECT seq, hour_key, ticker, price FROM dedup WHERE price < 1 AND NOT isnan(price)
ORDER BY price ASC, ticker ASC NULLS LAST, seq LIMIT 1
"""

HIGHEST_BREACH_PER_TICKER_SQL = f"""
WITH {_FEED}, {_DEDUP}
SELECT ticker, hour_key, price, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY price DESC, hour_key, seq) AS rn
  FROM dedup WHERE ticker IS NOT NULL AND price > 50 AND NOT isnan(price)) WHERE rn = 1
"""

LOWEST_BREACH_PER_TICKER_SQL = f"""
WITH {_FEED}, {_DEDUP}
SELECT ticker, hour_key, price, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY price ASC, hour_key, seq) AS rn
  FROM dedup WHERE ticker IS NOT NULL AND price < 1 AND NOT isnan(price)) WHERE rn = 1
"""

_ALERTS_FROM = """
SELECT hour_key, side, ticker, price, subject,
  'Ticker ' || coalesce(ticker, 'None') || ' tiene un valor de ' || CAST(price AS VARCHAR) AS body
FROM (
  SELECT hour_key, 'SELL' AS side, ticker, price, 'Alert: Precio Alto SELL SELL SELL' AS subject,
    row_number() OVER (PARTITION BY hour_key ORDER BY price DESC, ticker ASC NULLS LAST) AS rn
  FROM {src} WHERE price > 50 AND NOT isnan(price)
  UNION ALL
  SELECT hour_key, 'BUY' AS side, ticker, price, 'Alert: Precio Bajo BUY BUY BUY ' AS subject,
    row_number() OVER (PARTITION BY hour_key ORDER BY price ASC, ticker ASC NULLS LAST) AS rn
  FROM {src} WHERE price < 1 AND NOT isnan(price)
) WHERE rn = 1
"""

HOURLY_BAND_ALERTS_SQL = f"WITH {_FEED}, {_DEDUP}\n" + _ALERTS_FROM.format(src="dedup")

LENIENT_FEED_LOAD_SQL = f"WITH {_FEED}, {_DEDUP}\n" + _table_select("dedup", sql.exact_time)

STRICT_FEED_LOAD_SQL = (
    f"WITH {_FEED}, {_FIRST}, kept AS (SELECT * FROM first_rows WHERE NOT ({_ANY_MISSING}))\n"
    + _table_select("kept", sql.tolerant_time)
)

STRICT_FEED_REJECTS_SQL = f"""
WITH {_FEED}, {_FIRST}
SELECT seq, observed_at, {sql.FIELDS}, hour_key, {_MISSING_LIST} AS missing
FROM first_rows WHERE {_ANY_MISSING}
"""

_STRICT_ROWS = (
    f"{_FEED}, {_FIRST}, kept AS (SELECT * FROM first_rows WHERE NOT ({_ANY_MISSING})), "
    f"strict_rows AS ({_table_select('kept', sql.tolerant_time)})"
)

STRICT_FEED_STATISTICS_SQL = f"WITH {_STRICT_ROWS}\n" + _describe_sql("strict_rows", LOAD_NUMERIC_COLUMNS)

DESCRIBE_NUMERIC_BY_HOUR_SQL = f"WITH {_STRICT_ROWS}\n" + _describe_sql("strict_rows", LOAD_NUMERIC_COLUMNS, by="hour_key")

INCOMPLETE_QUOTES_SQL = f"""
WITH {_FEED}, m AS (SELECT seq, hour_key, ticker, {_MISSING_LIST} AS missing FROM feed)
SELECT seq, hour_key, ticker, missing, CAST(len(missing) AS INTEGER) AS n_missing FROM m WHERE len(missing) > 0
"""

_VIOLATION_LIST = (
    "list_filter(["
    + ", ".join(
        f"CASE WHEN {'ticker IS NULL OR ' if c == 'ticker' else ''}{'hour_key IS NULL OR ' if c == 'hour_key' else ''}strlen({c}) > {n} THEN '{c}' END"
        for c, n in STRING_LIMITS.items()
    )
    + "], lambda x: x IS NOT NULL)"
)

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH {_FEED}, v AS (SELECT seq, ticker, {_VIOLATION_LIST} AS violations FROM feed)
SELECT seq, ticker, violations FROM v WHERE len(violations) > 0
"""

CONFLICTING_QUOTE_KEYS_SQL = f"""
WITH {_FEED}, {_DEDUP}
SELECT ticker, hour_key, count(*) AS versions, sum(copies) AS rows,
  min(price) FILTER (WHERE NOT isnan(price)) AS min_price,
  max(price) FILTER (WHERE NOT isnan(price)) AS max_price
FROM dedup WHERE ticker IS NOT NULL GROUP BY ticker, hour_key HAVING count(*) > 1
"""

UNCONVERTIBLE_VALUES_SQL = f"""
SELECT column_name, raw_value, count(*) AS rows, tolerant_ok FROM (
  SELECT 'market_cap' AS column_name, market_cap AS raw_value, CAST(NULL AS BOOLEAN) AS tolerant_ok
  FROM quote_feed WHERE market_cap IS NOT NULL AND {sql.bigint_of_text('market_cap')} IS NULL
  UNION ALL
  SELECT 'last_trade_time', last_trade_time, {sql.tolerant_time('last_trade_time')} IS NOT NULL
  FROM quote_feed WHERE last_trade_time IS NOT NULL AND {sql.exact_time('last_trade_time')} IS NULL
  UNION ALL
  SELECT 'previous_close_price_time', previous_close_price_time, {sql.tolerant_time('previous_close_price_time')} IS NOT NULL
  FROM quote_feed WHERE previous_close_price_time IS NOT NULL AND {sql.exact_time('previous_close_price_time')} IS NULL
) GROUP BY column_name, raw_value, tolerant_ok
"""

HOURLY_LOAD_AUDIT_SQL = f"""
WITH {_FEED}, {_DEDUP}, {_FIRST},
a AS (SELECT hour_key, count(*) AS raw_rows FROM feed GROUP BY hour_key),
u AS (SELECT hour_key, count(*) AS unique_rows FROM dedup GROUP BY hour_key),
k AS (SELECT hour_key, count(*) AS keys, count(*) FILTER (WHERE {_ANY_MISSING}) AS rejected,
      count(ticker) AS tickers FROM first_rows GROUP BY hour_key)
SELECT hour_key, raw_rows, unique_rows, keys, rejected, keys - rejected AS loaded, tickers
FROM a JOIN u USING (hour_key) JOIN k USING (hour_key)
"""
