"""Requesting quotes from the quote service, in groups of symbols.

Requests run on the executors: the groups are spread over tasks and each task
calls an injected transport for each of its groups. Fetching is a side effect
(a recomputed partition would call the service again and may get other
prices), so callers store the returned responses once and parse the stored
copy, never this DataFrame twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A transport takes the comma-joined symbols of one request and returns the
# HTTP status and the response body.
Transport = Callable[[str], tuple[int, str | None]]

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.LongType(), False),
        T.StructField("symbols", T.StringType(), False),
        T.StructField("status", T.IntegerType(), False),
        T.StructField("body", T.StringType(), True),
        T.StructField("observed_at", T.TimestampNTZType(), False),
    ]
)


def batch_symbols(watchlist: DataFrame, size: int = 3, pos: str = "pos", symbol: str = "symbol") -> DataFrame:
    """Cut an ordered symbol list into consecutive request groups of ``size``.

    Rows are numbered in ``pos`` order from 0 and row ``i`` joins group
    ``i // size``; symbols are comma-joined exactly as stored, so the last
    group may be short. Numbering uses value ranges of the unique ``pos``
    (no single-partition window), and each group is assembled from at most
    ``size`` rows.
    """
    from pyspark.sql import functions as F

    from quotelake.operators.numbering import dense_index

    if size < 1:
        raise ValueError("group size must be positive")
    numbered = dense_index(watchlist, pos, index_as="_i")
    grouped = numbered.groupBy(F.floor(F.col("_i") / size).cast("bigint").alias("batch_no")).agg(
        F.array_sort(F.collect_list(F.struct(pos, symbol))).alias("_members")
    )
    return grouped.select(
        "batch_no",
        F.array_join(F.transform("_members", lambda m: m[symbol]), ",").alias("symbols"),
        F.size("_members").cast("int").alias("n_symbols"),
    )


def fetch_quotes(batches: DataFrame, transport: Transport, parallelism: int | None = None) -> DataFrame:
    """One response row per request group: ``batch_no``, ``symbols``, ``status``,
    ``body`` and the zone-free UTC time the response was received.

    ``parallelism`` caps the number of concurrent request tasks (and so the
    request rate the service sees).
    """
    n = parallelism or batches.sparkSession.sparkContext.defaultParallelism

    def call(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for batch_no, symbols in zip(frame["batch_no"], frame["symbols"]):
                status, body = transport(symbols)
                received = datetime.now(timezone.utc).replace(tzinfo=None)
                out.append((int(batch_no), symbols, int(status), body, received))
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    return batches.select("batch_no", "symbols").repartition(n, "batch_no").mapInPandas(call, RESPONSE_SCHEMA)


def fetch_and_store(batches: DataFrame, transport: Transport, path: str, parallelism: int | None = None) -> DataFrame:
    """Fetch every request group once, store the responses as Parquet at ``path``
    (which must not exist yet), and return the stored copy.

    Everything downstream reads the stored responses, so recomputing a lost
    partition later never calls the service again.
    """
    fetch_quotes(batches, transport, parallelism).write.mode("errorifexists").parquet(path)
    return batches.sparkSession.read.parquet(path)


def check_responses(responses: DataFrame, ok_status: int = 200) -> None:
    """Fail the run when any response has another status, before anything is written."""
    bad = responses.filter(responses.status.isNull() | (responses.status != ok_status)).limit(1).collect()
    if bad:
        raise RuntimeError(f"request failed with status {bad[0]['status']}: the run must not load")
