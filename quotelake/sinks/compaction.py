"""Merging the many small files that hourly loads leave in the stored table."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.reuse import materialize
from quotelake.sinks.table import HOUR

TARGET_ROWS = 1_000_000
#: Compacted hours lie below the table's own folder; the leading underscore hides them from folder listings.
COMPACTED = "_compacted"
#: Hours that the catalog points to their new folders at the same time.
SWITCHES = 8


def table_location(spark: SparkSession, target: str) -> str:
    """The folder of a catalog table."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {target}")
    return described.filter("col_name = 'Location'").first()["data_type"]


def stored_files(spark: SparkSession, target: str) -> DataFrame:
    """The table's files: ``hour_key``, ``file`` and their ``rows``."""
    return spark.table(target).groupBy(HOUR, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def compaction_plan(files: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """The files of hours in which two files would fit into one of ``target_rows``.

    Each has ``start``, the hour's rows in the files before it, and the hour's
    ``total`` rows and ``parts``, its number of new files. As few as needed and
    equally large, no two new files fit into one.
    """
    smallest = F.aggregate(F.slice(F.array_sort(F.collect_list("rows")), 1, 2), F.lit(0).cast("bigint"), lambda total, rows: total + rows)
    hours = files.groupBy(HOUR).agg(F.count("file").alias("files"), smallest.alias("smallest"), F.sum("rows").alias("total"))
    small = hours.filter((F.col("files") > 1) & (F.col("smallest") <= target_rows))
    small = small.select(HOUR, "total", F.ceil(F.col("total") / target_rows).alias("parts"))
    # One row per hour, so that a single window over all of them stays small.
    numbered = small.withColumn("first_part", F.sum("parts").over(Window.orderBy(HOUR)) - F.col("parts"))
    before = Window.partitionBy(HOUR).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0))).join(numbered, HOUR)


def compact(spark: SparkSession, target: str, target_rows: int = TARGET_ROWS) -> list[str]:
    """Merge the files of every hour in which two of them fit into one of ``target_rows``; return those hours.

    No row changes, and other hours are neither read nor written. All new files
    are written beside the old ones; then the catalog points each hour to its
    new folder in one step. A failure before that leaves the hour as it was, so
    that no row is lost or repeated. The old files stay until the table is
    dropped. One writer at a time is assumed. Compacting again changes nothing.
    """
    plan = materialize(compaction_plan(stored_files(spark, target), target_rows))
    hours = [row[HOUR] for row in plan.select(HOUR).distinct().orderBy(HOUR).collect()]
    if not hours:
        return hours
    most = plan.agg(F.max("parts")).first()[0]
    tasks = max(int(most), int(spark.conf.get("spark.sql.shuffle.partitions")))
    table = spark.table(target)
    rows = table.filter(F.col(HOUR).isin(hours)).select(*table.columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    placed = rows.join(plan.select(F.col(HOUR).alias("_hour"), F.col("file").alias("_file"), "start", "total", "parts", "first_part"), "_file")
    part = F.expr("first_part + ((start + _at) * parts) div total")
    # The parts of an hour go to different tasks, each of which writes one file for it.
    spread = placed.repartitionById(tasks, (part % tasks).cast("int")).sortWithinPartitions(HOUR, "ticker").select(*table.columns)
    folder = os.path.join(table_location(spark, target), COMPACTED, uuid.uuid4().hex)
    spread.write.partitionBy(HOUR).parquet(folder)

    def switch(hour: str) -> None:
        spark.sql(f"ALTER TABLE {target} PARTITION ({HOUR} = '{hour}') SET LOCATION '{folder}/{HOUR}={hour}'")

    with ThreadPoolExecutor(SWITCHES) as pool:
        list(pool.map(switch, hours))
    spark.catalog.refreshTable(target)
    return hours
