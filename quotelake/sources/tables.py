"""Reading the quote tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

WATCHLIST = "watchlist"
LOAD_RUNS = "load_runs"
QUOTE_RESPONSES = "quote_responses"
QUOTE_FEED = "quote_feed"
STOCK_HISTORY = "stock_history"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; zone-free timestamps stay ``timestamp_ntz``."""
    return spark.read.parquet(table_path(folder, name))


def distinct_responses(responses: DataFrame, partitions: int | None = None) -> DataFrame:
    """Responses with repeated records (same ``response_id``) kept once.

    The deduplication shuffle is an explicit hash repartition by
    ``response_id`` into the session's shuffle partitions: parsing the bodies
    afterwards is CPU-heavy, and adaptive execution would otherwise merge the
    (small in bytes) partitions into very few tasks.
    """
    n = partitions or int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return responses.repartition(n, "response_id").dropDuplicates(["response_id"])
