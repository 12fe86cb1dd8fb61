"""Computing a frame once when several parts of a plan consume it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.sinks.storage import fresh_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once for several consumers.

    Branches of one plan rarely share work: joins add inferred filters that
    Catalyst pushes below aggregations, so identical-looking subtrees differ.
    The frame is written as Parquet to a new folder that all executors share
    and read back, so the plan runs once, the result survives the loss of any
    executor, and nothing stays in the session's cache: a later run over
    changed input computes everything anew.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
