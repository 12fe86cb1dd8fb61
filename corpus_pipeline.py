"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, folder) and returns a table that is stored before
the next one reads it. All but the last return documents with all their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import decontamination, near_dups, packing, quality
from quotelake.llm.bloom import mark_possible
from quotelake.operators.reuse import materialize
from quotelake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule; null and empty texts don't."""
    return quality.passing(docs, lang_col="lang" if "lang" in docs.columns else None)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, 80 % similar or more, that of the least id.

    Rows that repeat both id and text stay once; so do equal texts without an id.
    """
    judged = near_dups.near_duplicates(docs, percent=80).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    judged = materialize(judged)
    dropped = judged.filter("NOT kept").select("doc_id")
    # Only texts that may be dropped are joined, so that the others never cross the network.
    marked = mark_possible(docs, "doc_id", dropped, "_dropped")
    left = marked.filter("NOT _dropped").unionByName(marked.filter("_dropped").join(dropped, "doc_id", "left_anti")).select(*docs.columns)
    return left if judged.filter("kept AND rows > 1").isEmpty() else left.dropDuplicates(["doc_id", "text"])


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the folder's ``benchmark`` table, edited or not."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Sequences of 4096 tokens; ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.sequences(packing.pack(docs, path))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for at, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if at else docs, folder)
    return docs
