"""Each snapshot hour's figures, published once when the hour closes in the streaming feed.

An hour closes with the first quote fetched an hour or more after its end.
Quotes that arrive later go to a side table and never change what is published.

A stream's watermark only moves between triggers, so that how rows happen to be
grouped would decide which of them are late. Here the closing quote itself
decides, by its arrival number: the result is the same for any grouping and
across restarts. It needs one number per hour, the least ``seq`` of its quotes.
Every trigger writes below ``state``:

* ``hours``: the hours seen so far, with their first and their closing ``seq``;
* ``waiting``: the different quotes that came on time, in a folder per hour, so
  that closing an hour reads that hour alone;
* ``late``: quotes that came after their hour had closed;
* ``published``: the figures of the hours it closed.

Each folder is named by the trigger's batch id and replaced when a trigger is
repeated. The files must arrive in ``seq`` order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.keys import hour_number
from quotelake.schema import FEED_SCHEMA, QUOTE_FIELDS, QUOTE_SCHEMA
from quotelake.streaming.common import BATCH_COLUMN, batch_dir, read_batches, read_feed_stream, run_available, with_hour, write_batch

_KEY = T.StructField("hour_key", T.StringType())
_HOURS_SCHEMA = T.StructType([_KEY, T.StructField("hour", T.LongType()), T.StructField("first_seq", T.LongType()), T.StructField("closing_seq", T.LongType())])
_WAITING_SCHEMA = T.StructType([*QUOTE_SCHEMA.fields, _KEY, T.StructField(BATCH_COLUMN, T.LongType())])
_LATE_SCHEMA = T.StructType([*FEED_SCHEMA.fields, _KEY])
FIGURES_SCHEMA = T.StructType(
    [_KEY, T.StructField("quotes", T.LongType()), T.StructField("tickers", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in ("min_price", "max_price", "mean_price")]
)
#: An hour closes with a quote of an hour this many hours later.
CLOSES_AFTER = 2


def _paths(state: str) -> tuple[str, ...]:
    return tuple(os.path.join(state, name) for name in ("hours", "waiting", "late", "published"))


def closing_hours(firsts: DataFrame) -> DataFrame:
    """Add to each hour's first ``seq`` the ``closing_seq`` of the quote that closes the hour, null while it is open."""
    # One row per hour, so that a single window over all of them stays small.
    later = Window.orderBy("hour").rangeBetween(CLOSES_AFTER, Window.unboundedFollowing)
    return firsts.withColumn("closing_seq", F.min("first_seq").over(later))


def hour_figures(quotes: DataFrame) -> DataFrame:
    """Per hour, the number of different quotes and tickers and the extreme and mean prices."""
    price = F.when(~F.isnan("price"), F.col("price"))
    return quotes.select("hour_key", *QUOTE_FIELDS).distinct().groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("ticker").alias("tickers"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(price).alias("mean_price"),
    )


def close_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    """Apply one micro-batch of the feed (see the module notes)."""
    hours_path, waiting_path, late_path, published_path = _paths(state)
    rows = with_hour(batch)
    empty = spark.createDataFrame([], _HOURS_SCHEMA)
    before = spark.read.schema(_HOURS_SCHEMA).parquet(batch_dir(hours_path, batch_id - 1)) if batch_id else empty
    seen = rows.select("hour_key", hour_number("observed_at").alias("hour"), F.col("seq").alias("first_seq"))
    firsts = seen.union(before.drop("closing_seq")).groupBy("hour_key", "hour").agg(F.min("first_seq").alias("first_seq"))
    write_batch(closing_hours(firsts), hours_path, batch_id)
    hours = spark.read.schema(_HOURS_SCHEMA).parquet(batch_dir(hours_path, batch_id))

    judged = rows.join(hours.select("hour_key", "closing_seq"), "hour_key")
    late = F.coalesce(F.col("seq") > F.col("closing_seq"), F.lit(False))
    write_batch(judged.filter(late).select(*_LATE_SCHEMA.fieldNames()), late_path, batch_id)
    on_time = judged.filter(~late).select(*QUOTE_FIELDS, "hour_key").distinct().withColumn(BATCH_COLUMN, F.lit(batch_id))
    # An hour's quotes go to one task, else every task writes a small file for every hour.
    # Replaces only this batch's folder within each hour.
    on_time.repartition("hour_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour_key", BATCH_COLUMN).parquet(waiting_path)

    closed = hours.filter("first_seq < closing_seq").join(before.filter("closing_seq IS NOT NULL"), "hour_key", "left_anti")
    folders = [os.path.join(waiting_path, f"hour_key={row.hour_key}") for row in closed.select("hour_key").collect()]
    waited = spark.read.schema(_WAITING_SCHEMA).option("basePath", waiting_path).parquet(*folders) if folders else spark.createDataFrame([], _WAITING_SCHEMA)
    write_batch(hour_figures(waited), published_path, batch_id)


def start_closed_hours(spark: SparkSession, source: str, state: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) publishing closed hours from landed feed files."""
    feed = read_feed_stream(spark, source, max_files_per_trigger)
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda df, batch_id: close_batch(spark, df, batch_id, state))
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def run_closed_hours(spark: SparkSession, source: str, state: str, checkpoint: str, **kwargs) -> None:
    """Process every landed file not yet consumed, then stop."""
    run_available(start_closed_hours(spark, source, state, checkpoint, **kwargs))


def read_closed_hours(spark: SparkSession, state: str) -> DataFrame:
    """The figures of all hours closed so far."""
    return read_batches(spark, _paths(state)[3], FIGURES_SCHEMA).drop(BATCH_COLUMN)


def read_late_quotes(spark: SparkSession, state: str) -> DataFrame:
    """The quotes that arrived after their hour had closed, with their ``hour_key``."""
    return read_batches(spark, _paths(state)[2], _LATE_SCHEMA).drop(BATCH_COLUMN)
