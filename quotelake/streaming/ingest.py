"""Incremental ingestion of landed API responses into the stored table.

Responses land over time, possibly late and possibly recorded twice. After
every landed response is consumed, the table must equal the strict multi-run
load over all of them, however arrivals were grouped, so each micro-batch:

1. stores its responses (the landed store, one folder per batch, partitioned
   by the hour of each response's run); responses whose run is not known yet
   wait, and every later batch looks for their runs again;
2. finds the hours of the runs it received responses for;
3. recomputes those hours from the starting table and every landed response
   of every run of those hours, reading only those hours' partitions (a run whose bad response lands late stops
   loading, and a late response cannot beat a run that started later);
4. writes the recomputed hours as a new version, with the list of hours it
   rewrote, so an hour that ends up empty is recorded too.

The table is, per hour, its latest version, else the starting table's rows.
Every folder is named by batch id, so replays overwrite their own output.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.reload import without_keys
from quotelake.operators.reuse import materialize
from quotelake.plans.runs import resolve_runs, strict_latest_rows
from quotelake.schema import TABLE_COLUMNS, TABLE_SCHEMA
from quotelake.sources import responses as rsp
from quotelake.sinks import table
from quotelake.sources.tables import distinct_responses
from quotelake.streaming.common import BATCH_COLUMN, batch_dir, read_batches, run_available, write_batch

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("symbols", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
_HOURS_SCHEMA = T.StructType([T.StructField("hour_key", T.StringType())])
_LANDED_SCHEMA = T.StructType(list(RESPONSE_SCHEMA.fields) + [T.StructField("hour_key", T.StringType())])


def _paths(state: str) -> tuple[str, str, str]:
    return os.path.join(state, "landed"), os.path.join(state, "rows"), os.path.join(state, "hours")


def _file_by_hour(spark: SparkSession, batch: DataFrame, batch_id: int, runs: DataFrame, state: str) -> None:
    """Store a batch's responses, and waiting ones whose run has appeared, under their run's hour."""
    landed_path, waiting_path = _paths(state)[0], os.path.join(state, "waiting")
    waiting = read_batches(spark, waiting_path, RESPONSE_SCHEMA).filter(F.col(BATCH_COLUMN) == batch_id - 1).drop(BATCH_COLUMN)
    known = runs.select("run_id", "hour_key", F.lit(True).alias("_known"))
    tagged = materialize(batch.select(*RESPONSE_SCHEMA.fieldNames()).union(waiting).join(known, "run_id", "left"))
    write_batch(tagged.filter("_known IS NULL").select(*RESPONSE_SCHEMA.fieldNames()), waiting_path, batch_id)
    tagged.filter("_known").drop("_known").write.mode("overwrite").partitionBy("hour_key").parquet(batch_dir(landed_path, batch_id))


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    load_runs: DataFrame,
    base: DataFrame,
    state: str,
    target: str | None = None,
) -> None:
    """Apply one micro-batch of landed responses (see the module notes).

    With a ``target`` catalog table (partitioned by hour), the recomputed hours
    also replace those hours there, and hours left empty are dropped, which
    upserts the batch into the stored table; replaying the batch writes the
    same hours again.
    """
    landed_path, rows_path, hours_path = _paths(state)
    runs = resolve_runs(load_runs)
    # The landed store is partitioned by hour, so a batch reads back only the hours it touches.
    _file_by_hour(spark, batch, batch_id, runs, state)
    hours = (
        spark.read.schema(_LANDED_SCHEMA)
        .parquet(batch_dir(landed_path, batch_id))
        .select("hour_key")
        .filter(F.col("hour_key").isNotNull())
        .distinct()
    )
    landed = read_batches(spark, landed_path, _LANDED_SCHEMA).filter(F.col(BATCH_COLUMN) <= batch_id)
    landed = distinct_responses(landed.join(hours, "hour_key", "left_semi").select(*RESPONSE_SCHEMA.fieldNames()))
    hour_runs = runs.join(hours, "hour_key", "left_semi")
    checked = rsp.with_body_check(landed)
    latest = strict_latest_rows(checked, hour_runs)
    base_hours = base.join(hours, "hour_key", "left_semi")
    content = without_keys(base_hours, latest).unionByName(latest)
    write_batch(hours, hours_path, batch_id)
    write_batch(content, rows_path, batch_id)
    if target:
        written = spark.read.schema(TABLE_SCHEMA).parquet(batch_dir(rows_path, batch_id))
        touched = [r[0] for r in spark.read.schema(_HOURS_SCHEMA).parquet(batch_dir(hours_path, batch_id)).collect()]
        table.replace_hours(spark, written, target, hours=touched, check=False)


def start_response_ingest(
    spark: SparkSession,
    source: str,
    load_runs: DataFrame | Callable[[], DataFrame],
    base: DataFrame,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    target: str | None = None,
):
    """Start (or resume) ingestion of landed response files (Parquet) from ``source``.

    A function for ``load_runs`` is called for every batch, so that a stream
    which runs for long sees the runs that start meanwhile.
    """
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda df, batch_id: ingest_batch(spark, df, batch_id, load_runs() if callable(load_runs) else load_runs, base, state, target)
        )
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def run_response_ingest(spark: SparkSession, source: str, load_runs: DataFrame | Callable[[], DataFrame], base: DataFrame, state: str, checkpoint: str, **kwargs) -> None:
    run_available(start_response_ingest(spark, source, load_runs, base, state, checkpoint, **kwargs))


def read_ingested(spark: SparkSession, base: DataFrame, state: str) -> DataFrame:
    """The current table: per hour, its latest recomputed version, else the starting rows."""
    _, rows_path, hours_path = _paths(state)
    marks = read_batches(spark, hours_path, _HOURS_SCHEMA)
    latest = marks.groupBy("hour_key").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    rows = read_batches(spark, rows_path, T.StructType(list(TABLE_SCHEMA.fields)))
    current = rows.join(latest, ["hour_key", BATCH_COLUMN], "left_semi").select(*TABLE_COLUMNS)
    untouched = base.select(*TABLE_COLUMNS).join(latest.select("hour_key"), "hour_key", "left_anti")
    return untouched.unionByName(current)
