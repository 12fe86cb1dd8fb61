"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.reuse import materialize


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, parent))")).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the least node that it reaches.

    ``links`` has columns ``a`` and ``b`` of one ordered type; self-links and
    repeated links change nothing. Returns ``node`` and ``parent`` for every
    node but the least of each component.

    Each round ties every node's larger neighbours to its least neighbour and
    then its smaller ones likewise, which ends in one star per component after
    few rounds even for long chains. A hub's links are combined before each
    shuffle, and the joins can be split by adaptive execution. Every round is
    stored, so a lost executor costs no more than one round.
    """
    a, b = F.col("a"), F.col("b")
    tree = materialize(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct())
    before = _state(tree)
    while True:
        both = tree.union(tree.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        roots = both.groupBy("node").agg(F.min("parent").alias("low")).select("node", F.least("node", "low").alias("root"))
        larger = both.join(roots, "node").filter(F.col("parent") > F.col("node"))
        tree = larger.select(F.col("parent").alias("node"), F.col("root").alias("parent")).distinct()
        roots = tree.groupBy("node").agg(F.min("parent").alias("root"))
        pairs = F.array(F.struct("node", F.col("root").alias("parent")), F.struct(F.col("parent").alias("node"), F.col("root").alias("parent")))
        smaller = tree.join(roots, "node").select(F.inline(pairs)).filter(F.col("node") != F.col("parent"))
        tree = materialize(smaller.distinct())
        after = _state(tree)
        if after == before:
            return tree
        before = after
