"""Hourly band alerts maintained while the raw feed streams in.

Per hour, the state holds the best SELL and BUY candidates so far (a
streaming aggregation of ``min`` over ranked structs, kept in the checkpoint).
In update mode each trigger emits the hours whose candidates it touched, and
the sink stores them as a new version; the alert table is each hour's latest
version. A late quote that beats the stored alert of an old hour replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.text import BUY_SUBJECT, SELL_SUBJECT, alert_body
from quotelake.operators.alerts import BUY, SELL, above, below
from quotelake.streaming.common import BATCH_COLUMN, read_batches, read_feed_stream, run_available, with_hour, write_batch

_CANDIDATE = T.StructType(
    [
        T.StructField("_lead", T.DoubleType()),
        T.StructField("_tnull", T.BooleanType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [T.StructField("hour_key", T.StringType()), T.StructField("sell", _CANDIDATE), T.StructField("buy", _CANDIDATE)]
)


def best_candidates(feed: DataFrame, low: float, high: float) -> DataFrame:
    """Per hour, the SELL and BUY candidates (null when none qualifies)."""
    p, t = F.col("price"), F.col("ticker")
    sell = F.struct((-p).alias("_lead"), t.isNull().alias("_tnull"), t.alias("ticker"), p.alias("price"))
    buy = F.struct(p.alias("_lead"), t.isNull().alias("_tnull"), t.alias("ticker"), p.alias("price"))
    return feed.groupBy("hour_key").agg(
        F.min(F.when(above(p, high), sell)).alias("sell"), F.min(F.when(below(p, low), buy)).alias("buy")
    )


def start_hourly_alerts(
    spark: SparkSession,
    source: str,
    alerts_path: str,
    checkpoint: str,
    low: float = 1.0,
    high: float = 50.0,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the alert stream over landed feed files."""
    feed = with_hour(read_feed_stream(spark, source, max_files_per_trigger)).select("hour_key", "ticker", "price")
    best = best_candidates(feed, low, high)
    writer = (
        best.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, alerts_path, batch_id))
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def run_hourly_alerts(spark: SparkSession, source: str, alerts_path: str, checkpoint: str, **kwargs) -> None:
    """Process every landed file not yet consumed, then stop."""
    run_available(start_hourly_alerts(spark, source, alerts_path, checkpoint, **kwargs))


def read_hourly_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The current alert rows: each hour's latest stored candidates, as SELL and BUY rows."""
    versions = read_batches(spark, alerts_path, STATE_SCHEMA)
    latest = versions.groupBy("hour_key").agg(F.max_by(F.struct("sell", "buy"), BATCH_COLUMN).alias("_v"))
    sides = F.array(
        F.struct(F.lit(SELL).alias("side"), F.col("_v.sell.ticker").alias("ticker"), F.col("_v.sell.price").alias("price"), F.lit(SELL_SUBJECT).alias("subject")),
        F.struct(F.lit(BUY).alias("side"), F.col("_v.buy.ticker").alias("ticker"), F.col("_v.buy.price").alias("price"), F.lit(BUY_SUBJECT).alias("subject")),
    )
    rows = latest.select("hour_key", F.inline(sides)).filter(F.col("price").isNotNull())
    return rows.select("hour_key", "side", "ticker", "price", "subject", alert_body(F.col("ticker"), F.col("price")).alias("body"))
