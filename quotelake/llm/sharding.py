"""Cutting a table into shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash key. Rather than sorting to find the cuts, each
round counts the exact bytes in equal key ranges, and only the ranges that hold
a cut are divided further, until every cut is as close to its target as asked.
The rows then cross the network once, in key order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.reuse import materialize
from quotelake.sources.tables import read_table

SHARDS = 24
KEY_BITS = 62
#: Ranges that a round divides each open range into, as a power of two.
ROUND_BITS = 11
#: Bytes by which a cut may miss its target, as a share of a shard.
TOLERANCE = 0.0005


@dataclass
class _Cut:
    """A cut between shards: its target in bytes, and the key range known to hold it."""

    target: float
    prefix: int = 0
    below: int = 0
    key: int | None = None


def sort_key(group: Column, row: Column) -> Column:
    """A non-negative key that keeps equal ``group`` values together, in the order of hashed rows."""
    half = KEY_BITS // 2
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 64 - half), half).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(row), 64 - half)
    )


def find_cuts(rows: DataFrame, shards: int, size: str, key: str, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin.

    Each round returns at most ``2 ** ROUND_BITS`` counts per cut to the driver,
    however large the table. A range that holds one row, or one key, is not
    divided further.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    cuts = [_Cut(total * at / shards) for at in range(1, shards)]
    left = KEY_BITS
    while left and any(cut.key is None for cut in cuts):
        open_ranges = sorted({cut.prefix for cut in cuts if cut.key is None})
        step = min(ROUND_BITS, left)
        inside = rows.filter(F.shiftright(key, left).isin(open_ranges))
        counted = inside.groupBy(F.shiftright(key, left - step).alias("range")).agg(F.sum(size), F.count(F.lit(1))).collect()
        left -= step
        ranges = sorted(map(tuple, counted))
        for cut in cuts:
            if cut.key is not None:
                continue
            below = cut.below
            own = [x for x in ranges if x[0] >> step == cut.prefix]
            for at, amount, count in own:
                if below + amount >= cut.target or (at, amount, count) == own[-1]:
                    break
                below += amount
            else:
                cut.key = 0
                continue
            early, late = cut.target - below, below + amount - cut.target
            if min(early, late) <= tolerance * total / shards or count == 1 or not left:
                cut.key = (at if early <= late else at + 1) << left
            cut.prefix, cut.below = at, below
    return [cut.key or 0 for cut in cuts]


def shard_by_bytes(rows: DataFrame, size: str, key: str, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, so that shards hold nearly equal bytes.

    ``size`` is a non-negative whole number and ``key`` one from 0 to
    2^62 - 1, such as ``sort_key``; neither may be null. A shard misses its
    equal share by at most ``tolerance`` of it, or by one row where rows are
    larger. Rows of one key stay together. An empty table gives an empty
    result, and fewer rows than shards leave some shards empty. The added
    columns replace any of the same name.
    """
    rows = materialize(rows.drop("shard", "slot"))
    cuts = find_cuts(rows, shards, size, key, tolerance)
    passed: Sequence[Column] = [(F.col(key) >= F.lit(cut).cast("bigint")).cast("int") for cut in cuts]
    shard = sum(passed, F.lit(0))
    ordered = rows.withColumn("shard", shard).repartitionByRange(key).sortWithinPartitions(key)
    ordered = materialize(ordered.withColumn("_at", F.monotonically_increasing_id()))
    # The id's upper bits number the partition; each holds a run of every shard it meets.
    part = F.shiftright("_at", 33)
    runs = ordered.groupBy("shard", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # At most one run per partition and cut, so the broadcast stays small at any size.
    placed = ordered.withColumn("_part", part).join(F.broadcast(runs), ["shard", "_part"])
    return placed.select(*rows.columns, "shard", (F.col("_at") - F.col("_first") + F.col("_before")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 24 shards of nearly equal bytes, equal texts next to each other.

    A document counts its UTF-8 bytes plus 8 for its id; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sort_key(text, F.col("doc_id")).alias("sort_key"),
    )
    return shard_by_bytes(rows, "size", "sort_key").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
