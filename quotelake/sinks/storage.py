"""Shared folders for staged rows and stream state.

Staged data must survive the loss of any executor, so it lives under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) or, where none is
set, under the session's warehouse folder, which executors share as well. It
never lies on a machine-local temporary path.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: the checkpoint folder, else the warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return str(path or spark.conf.get("spark.sql.warehouse.dir"))


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), "quotelake", purpose, uuid.uuid4().hex)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created under the shared folder (and nothing else)."""
    root = os.path.join(shared_dir(spark), "quotelake")
    if not path.startswith(root + os.sep):
        raise ValueError(f"refusing to remove {path}: not a staging folder of this library")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
