"""End-to-end loads into the stored table, with their side outputs.

Each load validates everything before its first write: constraint violations
refuse the whole load, strict loads require unique keys, and runs that fail
their checks never touch the table. Side outputs are returned as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.keys import hour_key
from quotelake.operators import alerts, quality, stats
from quotelake.operators.dedup import dedup_exact
from quotelake.operators.enrich import clock_literal
from quotelake.operators.quality import require_no_violations
from quotelake.plans import feed as feed_jobs
from quotelake.plans import runs as run_jobs
from quotelake.schema import LOAD_NUMERIC_COLUMNS
from quotelake.sinks import table
from quotelake.sinks.storage import fresh_dir
from quotelake.sources import responses as rsp
from quotelake.sources.fetch import Transport, check_responses, fetch_and_store


def load_feed_lenient(
    spark: SparkSession,
    folder: str,
    target: str,
    clock: str = feed_jobs.RUN_CLOCK,
    token: str = feed_jobs.RUN_TOKEN,
    low: float = feed_jobs.BAND_LOW,
    high: float = feed_jobs.BAND_HIGH,
    check: bool = True,
) -> DataFrame:
    """Replace every hour of the feed in ``target`` with its deduplicated rows; return the price alerts."""
    alerts.validate_band(low, high)
    rows = feed_jobs.lenient_rows(feed_jobs.deduplicated(spark, folder), clock, token)
    if check:
        require_no_violations(rows)
    table.replace_hours(spark, rows, target, check=False)
    return alerts.price_alerts(feed_jobs.feed(spark, folder), low, high)


def load_feed_strict(
    spark: SparkSession,
    folder: str,
    target: str,
    clock: str = feed_jobs.RUN_CLOCK,
    token: str = feed_jobs.RUN_TOKEN,
    check: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Upsert the feed's first complete quote per key into ``target``; return (rejects, statistics)."""
    first = feed_jobs.first_per_key(spark, folder)
    rows = feed_jobs.strict_rows(first, clock, token)
    table.upsert(spark, rows, target, check=check)
    rejects = quality.incomplete_rows(first)
    return rejects, stats.describe(rows, LOAD_NUMERIC_COLUMNS).drop("column_pos")


def load_responses_lenient(spark: SparkSession, folder: str, target: str, check: bool = True) -> DataFrame:
    """Apply every good run's responses to ``target`` by the lenient rule; return the failed runs.

    Each hour loaded by a good run ends up holding exactly its latest good run's
    rows (possibly none); failed runs and other hours leave the table untouched.
    """
    checked = run_jobs.checked_responses(spark, folder)
    verdicts = run_jobs.run_verdicts(spark, folder, checked)
    good = verdicts.filter("lenient_ok")
    latest = good.groupBy("hour_key").agg(F.max(F.struct("started_at", "run_id")).alias("_w")).select(
        "hour_key", F.col("_w.run_id").alias("run_id")
    )
    winners = good.join(latest.select("run_id"), "run_id")
    rows = run_jobs.lenient_run_rows(checked, winners).drop("run_id", "started_at")
    if check:
        require_no_violations(rows)
    emptied = [r[0] for r in latest.join(rows.select("hour_key").distinct(), "hour_key", "left_anti").collect()]
    table.replace_hours(spark, rows, target, hours=emptied, check=False)
    return verdicts.filter(~F.col("lenient_ok")).select("run_id", "hour_key", "key_error", "bad_status", "bad_body")


def load_responses_strict(spark: SparkSession, folder: str, target: str, check: bool = True) -> tuple[DataFrame, DataFrame]:
    """Apply every strict-good run to ``target`` by key, in run order; return (rejects, statistics) per run."""
    checked = run_jobs.checked_responses(spark, folder)
    resolved = run_jobs.runs(spark, folder)
    latest = run_jobs.strict_latest_rows(checked, resolved)
    table.upsert(spark, latest, target, check=check)
    return run_jobs.strict_run_rejects(spark, folder), run_jobs.strict_run_statistics(spark, folder)


def quarantine_responses(spark: SparkSession, folder: str, path: str) -> None:
    """Write every response that cannot be loaded (status other than 200 or a bad
    body) to its own Parquet table at ``path``, with the reasons, replacing
    what is there. Loads skip these responses, or their whole run."""
    checked = run_jobs.checked_responses(spark, folder)
    bad = rsp.quarantine(checked).drop("_data", "good_body")
    bad.write.mode("overwrite").parquet(path)


def load_watchlist(
    spark: SparkSession,
    folder: str,
    target: str,
    transport: Transport,
    clock: str,
    token: str,
    low: float = feed_jobs.BAND_LOW,
    high: float = feed_jobs.BAND_HIGH,
    check: bool = True,
) -> DataFrame:
    """The hourly job: request every watchlist symbol and replace the clock's hour in
    ``target`` with the answers; return the snapshot's price alerts.

    Nothing is written when a response has another status than 200 or a bad
    body. If no symbol is answered, the hour ends up empty.
    """
    alerts.validate_band(low, high)
    responses = fetch_and_store(run_jobs.symbol_batches(spark, folder), transport, fresh_dir(spark, "responses"))
    check_responses(responses)
    checked = rsp.with_body_check(responses)
    if not checked.filter("NOT good_body").isEmpty():
        raise RuntimeError("a response is not a well-formed quote payload: the run must not load")
    quotes = rsp.explode_quotes(checked, ["batch_no"]).withColumn("hour_key", hour_key(clock_literal(clock)))
    quotes = dedup_exact(quotes, first=(), count_as=None)
    hour = spark.range(1).select(hour_key(clock_literal(clock))).first()[0]
    table.replace_hours(spark, feed_jobs.lenient_rows(quotes, clock, token), target, hours=[hour], check=check)
    return alerts.price_alerts(quotes, low, high)


def missed_hours(spark: SparkSession, folder: str, stored: DataFrame) -> DataFrame:
    """Hours that runs were meant to load, but none could, and that ``stored`` has no row for."""
    verdicts = run_jobs.run_verdicts(spark, folder).filter("hour_key IS NOT NULL")
    failed = verdicts.groupBy("hour_key").agg(F.bool_or("lenient_ok").alias("loaded")).filter("NOT loaded")
    return failed.select("hour_key").join(stored.select("hour_key").distinct(), "hour_key", "left_anti")


def backfill_missed_hours(
    spark: SparkSession,
    folder: str,
    target: str,
    clock: str = feed_jobs.RUN_CLOCK,
    token: str = feed_jobs.RUN_TOKEN,
    check: bool = True,
) -> None:
    """Fill the missed hours of ``target`` with the feed's quotes, by the lenient rule.

    A missed hour without feed quotes stays empty. Other hours are not written,
    so running it again changes nothing.
    """
    missed = missed_hours(spark, folder, spark.table(target))
    quotes = dedup_exact(feed_jobs.feed(spark, folder).join(missed, "hour_key", "left_semi"))
    table.replace_hours(spark, feed_jobs.lenient_rows(quotes, clock, token), target, check=check)
