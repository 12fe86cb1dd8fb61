"""Reports over the stored time series (``stock_history``) as it stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators import stats
from quotelake.operators.dedup import latest_loads
from quotelake.plans.feed import _describe_sql
from quotelake.schema import STORED_NUMERIC_COLUMNS, TABLE_COLUMNS
from quotelake.sources.tables import STOCK_HISTORY, read_table


def stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STOCK_HISTORY).select(*TABLE_COLUMNS)


def distinct_stored_rows(df: DataFrame) -> DataFrame:
    """Distinct stored rows (null equals null) with their multiplicity ``_copies``.

    Collapsing exact repeats first means later per-key or per-batch counts of
    distinct rows need no further distinct aggregation over whole rows."""
    return df.groupBy(*TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def stored_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(ticker, hour_key) keys holding more than one stored row: their row count,
    distinct rows and distinct lineage numbers."""
    d = distinct_stored_rows(stored(spark, folder))
    keys = d.groupBy("ticker", "hour_key").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("batch_id").alias("batches"),
    )
    return keys.filter(F.col("rows") > 1)


def load_lineage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per lineage number: rows and distinct rows written, hours and tickers
    touched, and the first and last hour and insertion time."""
    d = distinct_stored_rows(stored(spark, folder)).filter(F.col("batch_id").isNotNull())
    return d.groupBy("batch_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("hour_key").alias("hours"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("hour_key").alias("first_hour"),
        F.max("hour_key").alias("last_hour"),
        F.min("insertion_date").alias("first_insert"),
        F.max("insertion_date").alias("last_insert"),
    )


def describe_stored_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric column of the stored table, repeats included."""
    return stats.describe(stored(spark, folder), STORED_NUMERIC_COLUMNS).drop("column_pos")


def daily_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and day, the first, highest, lowest and last price of the hourly
    series and the change since the ticker's previous day with a price.

    Only the latest load of a key counts. Of several prices in one hour, the
    higher one opens or closes the day. Null and NaN prices are skipped.
    """
    priced = latest_loads(stored(spark, folder)).filter("price IS NOT NULL AND NOT isnan(price)")
    hours = priced.groupBy("ticker", "hour_key").agg(F.max("price").alias("high"), F.min("price").alias("low"))
    days = hours.groupBy("ticker", F.substring("hour_key", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("high", "hour_key").alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        F.max_by("high", "hour_key").alias("close_price"),
    )
    # A ticker has one row per day here, so its window stays small.
    before = F.lag("close_price").over(Window.partitionBy("ticker").orderBy("day"))
    change = F.when(F.col("prev_close") != 0, F.col("close_price") / F.col("prev_close") - 1)
    return days.withColumn("prev_close", before).withColumn("change", change)


_DISTINCT = f"d AS (SELECT {', '.join(TABLE_COLUMNS)}, count(*) AS c FROM stock_history GROUP BY ALL)"

STORED_DUPLICATE_KEYS_SQL = f"""
WITH {_DISTINCT}
SELECT ticker, hour_key, sum(c) AS rows, count(*) AS distinct_rows, count(DISTINCT batch_id) AS batches
FROM d GROUP BY ticker, hour_key HAVING sum(c) > 1
"""

LOAD_LINEAGE_SUMMARY_SQL = f"""
WITH {_DISTINCT}
SELECT batch_id, sum(c) AS rows, count(*) AS distinct_rows, count(DISTINCT hour_key) AS hours,
  count(DISTINCT ticker) AS tickers, min(hour_key) AS first_hour, max(hour_key) AS last_hour,
  min(insertion_date) AS first_insert, max(insertion_date) AS last_insert
FROM d WHERE batch_id IS NOT NULL GROUP BY batch_id
"""

DESCRIBE_STORED_COLUMNS_SQL = _describe_sql("stock_history", STORED_NUMERIC_COLUMNS)

REPAIRED_ROWS_SQL = f"""
SELECT DISTINCT {', '.join(TABLE_COLUMNS)} FROM stock_history
QUALIFY rank() OVER (PARTITION BY ticker, hour_key ORDER BY insertion_date DESC NULLS LAST) = 1
"""

DAILY_PRICE_HISTORY_SQL = f"""
WITH priced AS (SELECT * FROM ({REPAIRED_ROWS_SQL}) WHERE price IS NOT NULL AND NOT isnan(price)),
days AS (
  SELECT ticker, hour_key[1:10] AS day, count(DISTINCT hour_key) AS snapshots,
    first(price ORDER BY hour_key, price DESC) AS open_price, max(price) AS high_price, min(price) AS low_price,
    first(price ORDER BY hour_key DESC, price DESC) AS close_price
  FROM priced GROUP BY ticker, hour_key[1:10]),
chained AS (SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY day) AS prev_close FROM days)
SELECT *, CASE WHEN prev_close <> 0 THEN close_price / prev_close - 1 END AS change FROM chained
"""
