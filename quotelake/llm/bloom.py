"""A blocked Bloom filter as a table: one 64-bit word per block.

The filter is small enough to send everywhere and says which rows cannot have a
partner in a join, so that only the others cross the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filter bits per key; with 5 bits set per key about 1 in 100 others passes.
BITS_PER_KEY, BITS_SET = 16, 5
#: Blocks of 8 bytes at most (32 MB); more keys only let more rows pass.
MOST_BLOCKS = 1 << 22


def _mask(key: Column) -> Column:
    """The bits of a key within its block: six bits of a second hash choose each."""
    chosen = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    bits = [F.call_function("shiftleft", one, F.shiftright(chosen, 6 * at).bitwiseAND(F.lit(63)).cast("int")) for at in range(BITS_SET)]
    return reduce(Column.bitwiseOR, bits)


def mark_possible(rows: DataFrame, key: str, listed: DataFrame, name: str = "possible") -> DataFrame:
    """Add a boolean column: false only where no row of ``listed`` has this ``key``.

    ``listed`` holds distinct non-null keys in a column of the same name and
    type. Null keys are not possible.
    """
    wanted = listed.count() * BITS_PER_KEY // 64 + 1
    blocks = F.lit(min(MOST_BLOCKS, 1 << (wanted - 1).bit_length()))
    block = F.pmod(F.xxhash64(key), blocks).alias("_block")
    words = listed.select(block, _mask(F.col(key)).alias("_bits")).groupBy("_block").agg(F.bit_or("_bits").alias("_bits"))
    tested = rows.withColumn("_block", block).join(F.broadcast(words), "_block", "left")
    mask = _mask(F.col(key))
    found = F.col(key).isNotNull() & (F.col("_bits").bitwiseAND(mask) == mask)
    return tested.withColumn(name, F.coalesce(found, F.lit(False))).drop("_block", "_bits")
