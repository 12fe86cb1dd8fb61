"""Reports on how quotes and issuers change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.keys import hour_key
from quotelake.operators import sketches, slices
from quotelake.operators.alerts import BUY, SELL, above, below
from quotelake.operators.dedup import latest_loads
from quotelake.operators.reuse import materialize
from quotelake.plans import feed, runs
from quotelake.plans.stored import REPAIRED_ROWS_SQL, stored
from quotelake.schema import FEED_NUMERIC_COLUMNS
from quotelake.sources.responses import OK_STATUS
from quotelake.sources.tables import QUOTE_FEED, read_table

WEEK_DAYS = 7
VOLATILITY_HOURS = 24
#: Deviations below this are rounding errors of equal moves.
LEAST_VOLATILITY = 1e-9
#: What a quote says about its issuer.
ISSUER_DETAILS = ("name", "exchange_short", "exchange_long", "mic_code", "currency")


def trailing_week_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the raw feed over the seven days up to each day.

    The feed is read once, to store a summary per hour and column; every span is
    answered from those.
    """
    rows = read_table(spark, folder, QUOTE_FEED).withColumn("hour_key", hour_key("observed_at"))
    hourly = materialize(sketches.column_summaries(rows, ["hour_key"], FEED_NUMERIC_COLUMNS))
    day = F.translate(F.substring("hour_key", 1, 10), "_", "-").cast("date")
    daily = sketches.merged_summaries(hourly.withColumn("day", day), ["day"])
    return sketches.quartiles(sketches.trailing_summaries(daily, WEEK_DAYS))


def daily_ticker_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many tickers each day of the feed shares with the day before, to notice when part of the market drops out.

    Days are compared by a stored summary each; the counts are approximate for
    more than some ten thousand tickers a day.
    """
    rows = read_table(spark, folder, QUOTE_FEED).select(F.col("observed_at").cast("date").alias("day"), "ticker")
    daily = materialize(sketches.distinct_summaries(rows, "day", "ticker"))
    return sketches.successive_overlap(daily, "day").select("day", F.col("previous").alias("previous_day"), F.col("distinct").alias("tickers"), "shared", "gone")


def response_feed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote the API returned beside the feed's latest quote for the ticker at that moment.

    ``price_gap`` shows where the two sources disagree.
    """
    returned = runs.parse_quote_responses(spark, folder).filter(F.col("status") == OK_STATUS).select("response_id", "position", "ticker", "observed_at", "price")
    matched = slices.latest_before(returned, read_table(spark, folder, QUOTE_FEED), "ticker", "observed_at", "seq", ["price"])
    return matched.select(
        *returned.columns,
        F.col("match.seq").alias("feed_seq"),
        F.col("match.observed_at").alias("feed_observed_at"),
        F.col("match.price").alias("feed_price"),
        (F.col("price") - F.col("match.price")).alias("price_gap"),
    )


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """For every different quote, the standard deviation of its ticker's price moves over the past 24 hours.

    A move is the logarithm of a price over the one before it; quotes without a
    positive, finite price are left out.
    """
    price = F.col("price")
    usable = F.col("ticker").isNotNull() & (price > 0) & (price < float("inf"))
    quotes = feed.deduplicated(spark, folder).filter(usable).select("seq", "ticker", "observed_at", "price")
    moves = slices.log_moves(quotes, "ticker", "observed_at", "seq")
    rolled = slices.rolling_deviation(moves, "ticker", "observed_at", "move", "moves", "volatility", VOLATILITY_HOURS)
    return rolled.drop("move").withColumn("volatility", F.when(F.col("volatility") < LEAST_VOLATILITY, 0.0).otherwise(F.col("volatility")))


def breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive stored snapshots of a ticker outside the price band, joined into episodes.

    Only the latest load of a key counts, and of several prices in one hour the
    highest. Hours without a price neither end an episode nor count in it.
    """
    priced = latest_loads(stored(spark, folder)).filter("price IS NOT NULL AND NOT isnan(price)")
    hours = priced.groupBy("ticker", "hour_key").agg(F.max("price").alias("price"))
    price = F.col("price")
    hours = hours.withColumn("side", F.when(above(price, feed.BAND_HIGH), SELL).when(below(price, feed.BAND_LOW), BUY))
    # A ticker has one row per hour here, so its window stays small.
    history = Window.partitionBy("ticker").orderBy("hour_key")
    begins = F.coalesce(~F.col("side").eqNullSafe(F.lag("side").over(history)), F.lit(True)).cast("int")
    marked = hours.withColumns({"begins": begins, "latest": F.lead("hour_key").over(history).isNull()})
    numbered = marked.withColumn("episode", F.sum("begins").over(history)).filter("side IS NOT NULL")
    peak = F.min(F.struct(F.when(F.col("side") == SELL, -price).otherwise(price).alias("rank"), "hour_key", "price"))
    found = numbered.groupBy("ticker", "side", "episode").agg(
        F.min("hour_key").alias("first_hour"), F.max("hour_key").alias("last_hour"), F.count(F.lit(1)).alias("snapshots"), peak.alias("peak"), F.bool_or("latest").alias("still_open")
    )
    return found.select("ticker", "side", "first_hour", "last_hour", "snapshots", F.col("peak.price").alias("peak_price"), F.col("peak.hour_key").alias("peak_hour"), "still_open")


def issuer_periods(first: DataFrame) -> DataFrame:
    """The periods in which a ticker's issuer details stayed the same, from one quote per ticker and hour.

    A null detail takes the ticker's last known value, or the first known one
    where none came before. The periods of a ticker leave no gap; the last has no end.
    """
    # A ticker has one row per hour here, so its windows stay small.
    history = Window.partitionBy("ticker").orderBy("hour_key")
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = lambda name: F.coalesce(F.last(name, ignorenulls=True).over(history), F.first(name, ignorenulls=True).over(whole))
    filled = first.filter("ticker IS NOT NULL").select("ticker", "hour_key", *[known(name).alias(name) for name in ISSUER_DETAILS])
    details = F.struct(*ISSUER_DETAILS)
    changed = F.coalesce(~details.eqNullSafe(F.lag(details).over(history)), F.lit(True)).cast("int")
    numbered = filled.withColumn("changed", changed).withColumn("period", F.sum("changed").over(history))
    periods = numbered.groupBy("ticker", "period", *ISSUER_DETAILS).agg(F.min("hour_key").alias("from_hour"), F.count(F.lit(1)).alias("snapshots"))
    until = F.lead("from_hour").over(Window.partitionBy("ticker").orderBy("from_hour"))
    return periods.select("ticker", *ISSUER_DETAILS, "from_hour", until.alias("to_hour"), "snapshots")


def issuer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Renamings and moves between exchanges: the periods of each ticker with the same issuer details."""
    return issuer_periods(feed.first_per_key(spark, folder))


# Expected rows (DuckDB). The overlap is exact at the tests' sizes.

DAILY_TICKER_OVERLAP_SQL = """
WITH days AS (SELECT DISTINCT CAST(observed_at AS DATE) AS day, ticker FROM quote_feed WHERE ticker IS NOT NULL),
pairs AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM (SELECT DISTINCT day FROM days))
SELECT day, previous_day,
  (SELECT count(*) FROM days d WHERE d.day = p.day) AS tickers,
  (SELECT count(*) FROM days d JOIN days b USING (ticker) WHERE d.day = p.day AND b.day = p.previous_day) AS shared,
  (SELECT count(*) FROM days b WHERE b.day = p.previous_day AND ticker NOT IN (SELECT ticker FROM days d WHERE d.day = p.day)) AS gone
FROM pairs p WHERE previous_day IS NOT NULL
"""

RESPONSE_FEED_COMPARISON_SQL = f"""
WITH returned AS (SELECT * FROM ({runs.PARSE_QUOTE_RESPONSES_SQL}) WHERE status = 200)
SELECT r.response_id, r.position, r.ticker, r.observed_at, r.price,
  f.seq AS feed_seq, f.observed_at AS feed_observed_at, f.price AS feed_price, r.price - f.price AS price_gap
FROM returned r ASOF LEFT JOIN (
  SELECT * FROM quote_feed QUALIFY row_number() OVER (PARTITION BY ticker, observed_at ORDER BY seq DESC) = 1
) f ON r.ticker = f.ticker AND r.observed_at >= f.observed_at
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {feed._FEED}, {feed._DEDUP},
moves AS (
  SELECT seq, ticker, observed_at, price, ln(price / lag(price) OVER (PARTITION BY ticker ORDER BY observed_at, seq)) AS move
  FROM dedup WHERE ticker IS NOT NULL AND price > 0 AND isfinite(price)),
rolled AS (
  SELECT *, count(move) OVER day AS moves, stddev_samp(move) OVER day AS deviation FROM moves
  WINDOW day AS (PARTITION BY ticker ORDER BY observed_at RANGE BETWEEN INTERVAL '23:59:59.999999' PRECEDING AND CURRENT ROW))
SELECT seq, ticker, observed_at, price, moves, CASE WHEN deviation < 1e-9 THEN 0 ELSE deviation END AS volatility FROM rolled
"""

BREACH_EPISODES_SQL = f"""
WITH hours AS (
  SELECT ticker, hour_key, max(price) AS price FROM ({REPAIRED_ROWS_SQL}) WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY ALL),
sides AS (
  SELECT *, CASE WHEN price > 50 THEN 'SELL' WHEN price < 1 THEN 'BUY' END AS side,
    row_number() OVER (PARTITION BY ticker ORDER BY hour_key) AS place, max(hour_key) OVER (PARTITION BY ticker) AS latest FROM hours),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY ticker, side ORDER BY hour_key) AS run FROM sides WHERE side IS NOT NULL)
SELECT ticker, side, min(hour_key) AS first_hour, max(hour_key) AS last_hour, count(*) AS snapshots,
  CASE side WHEN 'SELL' THEN max(price) ELSE min(price) END AS peak_price,
  first(hour_key ORDER BY CASE side WHEN 'SELL' THEN -price ELSE price END, hour_key) AS peak_hour,
  max(hour_key) = max(latest) AS still_open
FROM runs GROUP BY ticker, side, run
"""

_DETAILS = ", ".join(ISSUER_DETAILS)
_KNOWN = ", ".join(
    f"coalesce(last_value({name} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY hour_key), "
    f"first_value({name} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY hour_key ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {name}"
    for name in ISSUER_DETAILS
)
ISSUER_HISTORY_SQL = f"""
WITH {feed._FEED}, {feed._FIRST},
filled AS (SELECT ticker, hour_key, {_KNOWN} FROM first_rows WHERE ticker IS NOT NULL),
places AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY hour_key) - row_number() OVER (PARTITION BY ticker, {_DETAILS} ORDER BY hour_key) AS run FROM filled),
periods AS (SELECT ticker, {_DETAILS}, min(hour_key) AS from_hour, count(*) AS snapshots FROM places GROUP BY ticker, {_DETAILS}, run)
SELECT ticker, {_DETAILS}, from_hour, lead(from_hour) OVER (PARTITION BY ticker ORDER BY from_hour) AS to_hour, snapshots FROM periods
"""
