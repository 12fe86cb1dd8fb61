"""Near-duplicate documents by Circulant MinHash, banding and exact Jaccard similarity.

1. One pass over the texts gives each document a digest of its word sequence,
   its number of shingles and the keys of its signature's bands. Copies with
   equal words are one text from here on.
2. Texts that share a band key are candidates. A whole group of near copies
   shares keys, so pairs are not listed: each key names a pivot, the member
   that shares most keys with others (for edited copies, their original), and
   members are compared with their pivot on full shingle sets.
3. Where a pivot's group still falls into several components, those outside the
   largest one are compared with all members in blocks of bounded size, on full
   sets again, so that no link between texts of the group is lost. The largest
   component is not compared with itself, so a few strays cost little.
4. Connected components of the links give the classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.bloom import mark_possible
from quotelake.llm.components import connected_components
from quotelake.llm.shingles import band_keys, shingle_hashes, signature, words
from quotelake.operators.reuse import materialize
from quotelake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
#: A pair at 85 % similarity shares none of 28 bands of 5 rows once in 10 million times.
BANDS, BAND_ROWS = 28, 5
BLOCK = 256


def _fingerprints(docs: DataFrame) -> DataFrame:
    """Per row of (id, text): digest of its words, number of shingles, band keys.

    Without words the id stands in for them; without an id there is no digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, bands = [], [], []
            for text in batch["text"]:
                tokens = words(text.as_py())
                hashes = shingle_hashes(tokens, SHINGLE_WORDS)
                digests.append(hashlib.blake2b(b" ".join(tokens), digest_size=16).digest() if tokens else None)
                sizes.append(len(hashes))
                bands.append(band_keys(signature(hashes, BANDS * BAND_ROWS), BAND_ROWS) if tokens else [])
            columns = [batch["id"], pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "n", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    prints = docs.mapInArrow(run, f"id {kind}, digest binary, n bigint, bands array<bigint>")
    named = F.coalesce("digest", F.col("id").cast("string").cast("binary"))
    return prints.withColumn("digest", F.when(F.col("id").isNotNull(), named))


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """Per row of (id, text): the sorted shingle hashes as bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(words(text), SHINGLE_WORDS).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "shingles": sets})

    return docs.mapInPandas(run, f"id {docs.schema['id'].dataType.simpleString()}, shingles binary")


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, left, right) whose full sets are similar enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.loc[keep, ["a", "b"]]

    return pairs.mapInPandas(run, pairs.select("a", "b").schema)


def _links_in_block(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between different components among the texts of one block, as a spanning forest."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["id", "shingles"]).reset_index(drop=True)
        sets = [np.frombuffer(x, np.uint64) for x in block["shingles"]]
        sizes = np.array([len(x) for x in sets])
        rows = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            at = slice(*np.searchsorted(column, (low, low + width)))
            part = np.zeros((len(sets), width), np.float32)
            part[rows[at], column[at] - low] = 1
            common += part @ part.T
        label = pd.factorize(block["component"])[0]
        linked = (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (label[:, None] != label[None, :])
        found, new = [], np.ones(len(sets), bool)
        for start in range(len(sets)):
            todo = [start] if new[start] else []
            new[start] = False
            while todo:
                at = todo.pop()
                reached = np.flatnonzero(linked[at] & new)
                new[reached] = False
                found += [(at, x) for x in reached]
                todo += reached.tolist()
        ids = block["id"]
        return pd.DataFrame({"a": [ids[x] for x, _ in found], "b": [ids[y] for _, y in found]}, dtype=ids.dtype)

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Classes of documents whose word-shingle sets are at least ``percent`` % similar.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the least id that a
    document reaches over links, itself included) and ``kept`` (true for that
    least id), one row per input row.

    A null text, or one without words, has no shingles and is its own class. So
    is a row without an id: its ``component_id`` is null, and it is kept.
    Of equal texts the least id is kept. Rows that repeat an id count as one
    document, which is linked where any of its texts is. An empty table gives
    an empty result; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = materialize(_fingerprints(docs))
    texts = prints.filter("digest is not null").groupBy("digest").agg(F.min("id").alias("text_id"), F.any_value("bands").alias("bands"))
    members = texts.select("text_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = materialize(members.join(sizes, "bucket"))

    weights = members.groupBy("text_id").agg(F.sum("size").alias("weight"))
    pivots = members.join(weights, "text_id").groupBy("bucket").agg(F.max(F.struct("weight", "text_id")).alias("top"))
    pairs = members.join(pivots.select("bucket", F.col("top.text_id").alias("a")), "bucket").select("a", F.col("text_id").alias("b"))
    pairs = materialize(pairs.filter("a != b").distinct())
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    # Few texts have a candidate; the filter keeps the others' out of the shuffle.
    possible = mark_possible(docs, "id", ids).filter("possible").drop("possible")
    sets = materialize(_shingle_sets(possible.join(ids, "id", "left_semi")))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    links = materialize(_linked(pairs.join(left, "a").join(right, "b"), percent))
    tree = connected_components(links)

    component = F.coalesce("parent", "id").alias("component")
    groups = pairs.select(F.col("a").alias("pivot"), F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = groups.join(tree.withColumnRenamed("node", "id"), "id", "left").select("pivot", "id", component)
    mixed = groups.groupBy("pivot", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("pivot")
    mixed = mixed.agg(F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("top")).filter("size > top.size")
    # The largest component fills the parts from 0 to main - 1, the others those from main on.
    mixed = mixed.select(
        "pivot",
        F.col("top.component").alias("largest"),
        F.ceil(F.col("top.size") / BLOCK).alias("main"),
        F.ceil((F.col("size") - F.col("top.size")) / BLOCK).alias("rest"),
    )
    inner = F.col("component") == F.col("largest")
    blocks = (
        groups.join(mixed, "pivot")
        .withColumn("part", F.when(inner, F.expr("pmod(xxhash64(id), main)")).otherwise(F.expr("main + pmod(xxhash64(id), rest)")))
        .withColumn("other", F.explode(F.sequence(F.when(inner, F.col("main")).otherwise(F.lit(0)), F.expr("main + rest - 1"))))
        .select("pivot", "id", "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    grouped = blocks.join(sets, "id").groupBy("pivot", "low", "high")
    more = materialize(grouped.applyInPandas(_links_in_block(percent), links.schema))
    if not more.isEmpty():
        tree = connected_components(links.union(more))

    classes = texts.select("digest", "text_id").join(tree.withColumnRenamed("node", "text_id"), "text_id", "left")
    classes = classes.select("digest", F.coalesce("parent", "text_id").alias("component_id"))
    return prints.join(classes, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``: five-word shingles, 85 % similarity."""
    return near_duplicates(read_table(spark, folder, "documents"))
