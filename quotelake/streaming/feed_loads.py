"""Loading the raw feed into the stored table continuously.

* Strict: the first-arriving row per (ticker, hour_key) decides the key for
  good. The checkpoint folder remembers the decided keys with their ``seq`` in
  files, so no executor holds them in memory; a trigger reads those of the hours
  it touches and stores only rows that decide a key. Because the feed arrives in
  ``seq`` order, a decided key never changes; should an older row arrive after
  all, it is stored too and readers keep the key's latest decision. Deciding
  rows with a missing field never load; each batch writes its own to a side table.
* Lenient: streaming deduplication on the hour and all 19 quote fields drops
  re-deliveries, in the same trigger or later; the sink only appends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.enrich import LENIENT, STRICT, clock_literal, table_row_exprs
from quotelake.functions.keys import batch_id as batch_id_of
from quotelake.operators.quality import any_missing, incomplete_rows
from quotelake.operators.reuse import materialize
from quotelake.schema import FEED_SCHEMA, QUOTE_FIELDS, TABLE_SCHEMA
from quotelake.streaming.common import BATCH_COLUMN, batch_dir, read_batches, read_feed_stream, run_available, with_hour, write_batch

_KEYS = ("ticker", "hour_key")
_FIRST_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("hour_key", T.StringType())]
    + [f for f in FEED_SCHEMA.fields if f.name != "ticker"]
)
_DECIDED_SCHEMA = T.StructType([_FIRST_SCHEMA[name] for name in (*_KEYS, "seq")])


def deciding_rows(feed: DataFrame, decided: DataFrame) -> DataFrame:
    """Per key, the least-``seq`` row of ``feed``, unless ``decided`` holds the key with no greater ``seq``."""
    rest = [c for c in FEED_SCHEMA.fieldNames() if c not in ("ticker", "seq")]
    # The decided keys compete with the new rows in one aggregation; at the same seq they win.
    rows = feed.withColumn("_new", F.lit(True)).unionByName(decided.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    first = rows.groupBy(*_KEYS).agg(F.min(F.struct("seq", "_new", *rest)).alias("_f")).filter("_f._new")
    return first.select(*_KEYS, *[F.col(f"_f.{c}").alias(c) for c in ("seq", *rest)])


def start_strict_feed_load(
    spark: SparkSession,
    source: str,
    first_path: str,
    rejects_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the strict stream: the rows that decide a key, and the rejected ones aside."""
    feed = with_hour(read_feed_stream(spark, source, max_files_per_trigger))
    decided_path = os.path.join(checkpoint, "decided_keys")

    def store(df: DataFrame, batch_id: int) -> None:
        hours = [row.hour_key for row in df.select("hour_key").distinct().collect()]
        # A batch that runs again must not meet its own keys.
        decided = read_batches(df.sparkSession, decided_path, _DECIDED_SCHEMA).filter(F.col(BATCH_COLUMN) < batch_id)
        touched = decided.filter(F.col("hour_key").isin([h for h in hours if h is not None]) | F.col("hour_key").isNull())
        write_batch(deciding_rows(df, touched.drop(BATCH_COLUMN)), first_path, batch_id)
        written = spark.read.schema(_FIRST_SCHEMA).parquet(batch_dir(first_path, batch_id))
        write_batch(written.select(*_DECIDED_SCHEMA.fieldNames()), decided_path, batch_id)
        write_batch(incomplete_rows(written), rejects_path, batch_id)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def run_strict_feed_load(spark: SparkSession, source: str, first_path: str, rejects_path: str, checkpoint: str, **kwargs) -> None:
    run_available(start_strict_feed_load(spark, source, first_path, rejects_path, checkpoint, **kwargs))


def decided_first_rows(spark: SparkSession, first_path: str) -> DataFrame:
    """Each key's deciding row: the one of the latest batch that decided it."""
    rows = read_batches(spark, first_path, _FIRST_SCHEMA)
    batches = rows.groupBy(*_KEYS).agg(F.min(BATCH_COLUMN).alias("_first"), F.max(BATCH_COLUMN).alias("_last"))
    # Stored first, so that Spark knows how few keys were decided anew and need not shuffle all rows.
    anew = materialize(batches.filter("_first < _last").select(*[F.col(k).alias(f"_{k}") for k in _KEYS], "_last"))
    same_key = F.col("ticker").eqNullSafe(F.col("_ticker")) & F.col("hour_key").eqNullSafe(F.col("_hour_key"))
    return rows.join(anew, same_key & (F.col(BATCH_COLUMN) < F.col("_last")), "left_anti").drop(BATCH_COLUMN)


def read_strict_table(spark: SparkSession, first_path: str, clock: str, token: str) -> DataFrame:
    """The stored rows: deciding rows without null or NaN fields, converted by the strict rule."""
    first = decided_first_rows(spark, first_path)
    kept = first.filter(~any_missing(first))
    return kept.select(*table_row_exprs(STRICT, clock_literal(clock), batch_id_of(F.lit(token))))


def read_strict_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The side table: deciding rows with a null or NaN field, naming the fields."""
    missing = T.StructField("missing", T.ArrayType(T.StringType()))
    return read_batches(spark, rejects_path, T.StructType([*_FIRST_SCHEMA.fields, missing])).drop(BATCH_COLUMN).distinct()


def start_dedup_append(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    clock: str,
    token: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the lenient stream: append rows not stored before for their hour."""
    feed = with_hour(read_feed_stream(spark, source, max_files_per_trigger))
    # Grouping treats 0.0 and -0.0 as equal, but stored state compares their bytes.
    doubles = [f for f in QUOTE_FIELDS if feed.schema[f].dataType == T.DoubleType()]
    feed = feed.withColumns({f: F.when(F.col(f) == 0, 0.0).otherwise(F.col(f)) for f in doubles})
    fresh = feed.dropDuplicates(["hour_key", *QUOTE_FIELDS])
    rows = fresh.select(*table_row_exprs(LENIENT, clock_literal(clock), batch_id_of(F.lit(token))))
    writer = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, table_path, batch_id))
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def run_dedup_append(spark: SparkSession, source: str, table_path: str, checkpoint: str, **kwargs) -> None:
    run_available(start_dedup_append(spark, source, table_path, checkpoint, **kwargs))


def read_appended(spark: SparkSession, table_path: str) -> DataFrame:
    """Every row the lenient stream appended, in table columns."""
    return read_batches(spark, table_path, T.StructType(list(TABLE_SCHEMA.fields))).drop("stream_batch")
