"""The stored time series as a Parquet catalog table partitioned by ``hour_key``.

* :func:`ensure_table` creates it with dynamic partition overwrite as a table option;
* :func:`append` adds rows by column name with no key check;
* :func:`delete_hour` drops one hour's partition;
* :func:`replace_hours` (lenient reload) rewrites the hours a batch touches;
* :func:`upsert` (strict reload) rewrites touched hours keeping other tickers;
* :func:`repair_duplicates` keeps the latest load of every key.

Reloads compute the batch once and stage the rows to write under the shared
checkpoint folder before the commit, so the target is never read and overwritten
in the same job. A commit that fails names its staged folder, from which
:func:`replay` finishes it. Writes overwrite only the partitions present in the
staged rows; they refuse to run when the table could only be overwritten whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.dedup import latest_loads
from quotelake.operators.enrich import conform
from quotelake.operators.quality import require_no_violations
from quotelake.operators.reload import KEYS, duplicate_keys, require_unique_keys, without_keys
from quotelake.operators.reuse import materialize
from quotelake.schema import TABLE_SCHEMA
from quotelake.sinks.storage import fresh_dir, remove_own_dir

HOUR = "hour_key"
#: Parts of a staged reload: the rows to write, and hours that end up empty.
_ROWS, _EMPTIED = "rows", "emptied"


class CommitError(RuntimeError):
    """A reload that was staged whole but not, or only partly, committed."""

    def __init__(self, target: str, staged: str) -> None:
        super().__init__(f"the reload of {target} was not committed; replay it from {staged}")
        self.target, self.staged = target, staged


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMA.fields)


def ensure_table(spark: SparkSession, target: str, buckets: int | None = None) -> list[str]:
    """Create the 24-column table, partitioned by hour, unless it exists; return its columns.

    The table option ``partitionOverwriteMode=dynamic`` makes an overwriting
    insert replace only the hours it writes. With ``buckets``, each hour is
    also bucketed by ticker, so a ticker's rows share files and joins or
    aggregations by ticker on the table can skip their shuffle.
    """
    clustered = f" CLUSTERED BY (ticker) INTO {int(buckets)} BUCKETS" if buckets else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target} ({_ddl_columns()}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({HOUR}){clustered}"
    )
    return spark.table(target).columns


def cluster_for_write(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lay rows out by hour, then ticker: a ticker's rows of one hour end up
    together and storage is ordered by hour. Range partitioning on both columns
    lets one large hour spread over several tasks and files."""
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartitionByRange(int(n), HOUR, "ticker").sortWithinPartitions(HOUR, "ticker")


def write_clustered(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write rows to a folder with one partition folder per hour, clustered by ticker."""
    cluster_for_write(conform(df), partitions).write.mode("errorifexists").partitionBy(HOUR).parquet(path)


def read_stored(spark: SparkSession, path_or_table: str, is_table: bool = True) -> DataFrame:
    """Read the stored table back in its 24-column order."""
    df = spark.table(path_or_table) if is_table else spark.read.parquet(path_or_table)
    return conform(df)


def _by_name(spark: SparkSession, target: str, df: DataFrame) -> DataFrame:
    # insertInto matches by position and a partitioned table lists hour_key last.
    return conform(df).select(*spark.table(target).columns)


def _partitioned_by_hour(spark: SparkSession, target: str) -> bool:
    return any(c.name == HOUR and c.isPartition for c in spark.catalog.listColumns(target))


def append(spark: SparkSession, df: DataFrame, target: str, check: bool = True) -> None:
    """Append rows by column name; nothing stored changes and keys are not checked."""
    if check:
        require_no_violations(df)
    cluster_for_write(_by_name(spark, target, df)).write.insertInto(target)


def delete_hours(spark: SparkSession, target: str, hours: Sequence[str]) -> None:
    """Remove every row of the given hours, for all tickers; absent hours change nothing."""
    if hours:
        parts = ", ".join("PARTITION ({} = '{}')".format(HOUR, hour.replace("'", "''")) for hour in hours)
        spark.sql(f"ALTER TABLE {target} DROP IF EXISTS {parts}")


def delete_hour(spark: SparkSession, target: str, hour_key: str) -> None:
    """Remove every row of one hour, for all tickers; an absent hour changes nothing."""
    delete_hours(spark, target, [hour_key])


def replay(spark: SparkSession, target: str, staged: str) -> None:
    """Commit a staged reload: overwrite exactly the hours it holds and drop those it empties.

    Repeating it changes nothing. The staged folder is left as it is.
    """
    columns = spark.table(target).schema
    rows = spark.read.schema(columns).parquet(os.path.join(staged, _ROWS))
    emptied = [row[0] for row in spark.read.schema(f"{HOUR} string").parquet(os.path.join(staged, _EMPTIED)).collect()]
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode_key, "static")
    spark.conf.set(mode_key, "dynamic")
    try:
        cluster_for_write(rows).select(*columns.names).write.insertInto(target, overwrite=True)
    finally:
        spark.conf.set(mode_key, before)
    delete_hours(spark, target, emptied)


def _overwrite_hours(spark: SparkSession, target: str, rows: DataFrame, emptied: DataFrame | None = None) -> None:
    """Stage rows and emptied hours, commit them and remove the staged folder."""
    if not _partitioned_by_hour(spark, target):
        raise RuntimeError(f"{target} is not partitioned by {HOUR}: only a whole-table overwrite is possible")
    staged = fresh_dir(spark, "staged")
    _by_name(spark, target, rows).write.parquet(os.path.join(staged, _ROWS))
    emptied = spark.createDataFrame([], f"{HOUR} string") if emptied is None else emptied
    emptied.write.parquet(os.path.join(staged, _EMPTIED))
    try:
        replay(spark, target, staged)
    except Exception as err:
        raise CommitError(target, staged) from err
    remove_own_dir(spark, staged)


def replace_hours(
    spark: SparkSession, df: DataFrame, target: str, hours: Iterable[str] | None = None, check: bool = True
) -> None:
    """Lenient reload: every hour present in ``df`` (or listed in ``hours``) ends up
    holding exactly the batch's rows for it; other hours stay untouched. Hours
    listed but absent from the batch are emptied. Repeating it changes nothing."""
    batch = materialize(conform(df))
    if check:
        require_no_violations(batch)
    listed = spark.createDataFrame([(hour,) for hour in hours or ()], f"{HOUR} string")
    _overwrite_hours(spark, target, batch, listed.join(batch.select(HOUR).distinct(), HOUR, "left_anti"))


def touched_hours(spark: SparkSession, target: str, df: DataFrame) -> DataFrame:
    """The stored rows of the hours ``df`` touches, read with partition pruning.

    The batch's hours are a short list (bounded by the batch's time span), so
    they become a literal filter on the partition column, which prunes the
    scan to those hour folders whatever the sizes involved."""
    hours = [r[0] for r in df.select(HOUR).distinct().collect()]
    return conform(spark.table(target).filter(F.col(HOUR).isin(hours)))


def upsert(spark: SparkSession, df: DataFrame, target: str, keys: Sequence[str] = KEYS, check: bool = True) -> None:
    """Strict reload: stored rows whose key is in ``df`` are replaced by the batch's
    rows, the rest inserted; other tickers of touched hours keep their rows.

    Incoming keys must be unique. Only the touched hours are read (partition
    pruning) and rewritten."""
    batch = materialize(conform(df))
    require_unique_keys(batch, keys)
    if check:
        require_no_violations(batch)
    merged = without_keys(touched_hours(spark, target, batch), batch, keys).unionByName(batch)
    _overwrite_hours(spark, target, merged)


def repair_duplicates(spark: SparkSession, target: str) -> None:
    """Keep only the latest load of every key that repeated appends or retried writes stored more than once.

    Exact copies are kept once; see ``operators.dedup.latest_loads``. Only hours
    with a repeated key are rewritten, and repairing twice changes nothing.
    """
    repeated = materialize(duplicate_keys(spark.table(target).select(*KEYS)).select(HOUR).distinct())
    _overwrite_hours(spark, target, latest_loads(touched_hours(spark, target, repeated)))
