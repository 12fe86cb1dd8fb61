"""Packing documents into fixed-length token sequences: concatenate, then cut.

All documents form one stream of tokens, in the order of their partitions. One
pass tokenizes and stores the ids with each document's place in its partition;
running sums over the partitions' token totals then give every document its
place in the stream, and the stream is cut every ``length`` tokens. Only the
last sequence needs padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.reuse import materialize
from quotelake.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
STOPS = (",", ".", ";", ":", "!", "?")
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words, and characters in them, whose ids a Python worker remembers; the memory is cleared when either is full.
REMEMBERED_WORDS, REMEMBERED_CHARACTERS = 1_000_000, 50_000_000
#: Letters that need no normalizing but for their case.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordTokenizer:
    """Token ids of whole texts, tokenizing each distinct word once.

    For a tokenizer that ignores case and never joins text across white space, or
    letters with stops, as the word-level BPE files do: the ids of a text are
    those of its words in order. Words of plain letters skip the normalizer and
    are told apart by the suffix of their last token.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer, self._plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self._plain.normalizer = None
        spaces, letters = pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._plain.pre_tokenizer = pre_tokenizers.Sequence([spaces, letters])
        suffix, tokens = self._plain.model.end_of_word_suffix, self._plain.get_vocab()
        self._last = np.zeros(max(tokens.values()) + 1, bool)
        self._last[[at for token, at in tokens.items() if token.endswith(suffix)]] = True
        self._ids: dict[str, bytes] = {}
        self._characters = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        found = [text.replace("\n", " ").split(" ") for text in texts]
        distinct = set().union(*found)
        new = [x for x in distinct if x not in self._ids]
        if len(self._ids) + len(new) > REMEMBERED_WORDS or self._characters > REMEMBERED_CHARACTERS:
            self._ids.clear()
            self._characters, new = 0, list(distinct)
        self._characters += sum(map(len, new))
        self._learn(new)
        return [b"".join(map(self._ids.__getitem__, x)) for x in found]

    def _learn(self, words: list[str]) -> None:
        """Remember new words; ``Word``, ``word,`` and ``word.`` share the ids of ``word``."""
        parts = {}
        for word in words:
            stem = word[:-1] if word.endswith(STOPS) else word
            if PLAIN.fullmatch(stem):
                parts[word] = stem.lower(), word[len(stem) :]
        whole = {part for pair in parts.values() for part in pair if part}.union(word for word in words if word not in parts)
        stems = {stem for stem, _ in parts.values()}
        plain = [word for word in stems if word not in self._ids]
        other = [word for word in whole - stems if word not in self._ids]
        for words, remember in ((plain, self._remember_plain), (other, self._remember)):
            for low in range(0, len(words), 1000):
                remember(words[low : low + 1000])
        for word, (stem, stop) in parts.items():
            self._ids[word] = self._ids[stem] + self._ids[stop] if stop else self._ids[stem]

    def _remember_plain(self, words: list[str]) -> None:
        """Tokenize many words of plain lower-case letters in one call."""
        (coded,) = self._plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(coded.ids, "<u4")
        data, low = ids.tobytes(), 0
        for word, last in zip(words, np.flatnonzero(self._last[ids]).tolist(), strict=True):
            self._ids[word] = data[low : 4 * last + 4]
            low = 4 * last + 4

    def _remember(self, words: list[str]) -> None:
        """Tokenize many words in one call and divide the ids by where each word begins."""
        coded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(coded.ids, "<u4").tobytes()
        places = np.fromiter((begin for begin, _ in coded.offsets), np.int64, len(coded.ids))
        begins = np.cumsum([len(x) + 1 for x in words])
        low = 0
        for word, high in zip(words, (4 * np.searchsorted(places, begins)).tolist()):
            self._ids[word] = ids[low:high]
            low = high


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, which remembers words from task to task."""
    return WordTokenizer(path)


def tokenized(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document, each ended by ``END_OF_DOCUMENT``, and its place in its partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, place = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                tokens = [ids + end for ids in tokenizer.encode([text or "" for text in rows["text"].to_pylist()])]
                sizes = np.array([len(x) // 4 for x in tokens], np.int64)
                places = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                columns = [rows["id"], pa.array([part] * len(sizes), pa.int64()), pa.array(places), pa.array(sizes), pa.array(tokens, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "part", "place", "n", "tokens"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, part bigint, place bigint, n bigint, tokens binary")


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut all documents, put end to end, into sequences of ``length`` tokens.

    Returns one row per piece, a document's share of one sequence: ``id_col``,
    ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens`` (of the whole document), ``sequence_id``, ``offset`` (of the
    piece in its sequence) and ``tokens`` (ids as little-endian unsigned 32-bit
    integers). A piece with ``start + length < doc_tokens`` goes on in the next
    sequence.

    A null or empty text is just the end token. Rows that repeat an id, or have
    none, are packed as separate documents. An empty table gives no pieces; other columns
    are ignored.
    """
    stored = materialize(tokenized(docs, tokenizer_path, id_col, text_col))
    totals = stored.groupBy("part").agg(F.max(F.col("place") + F.col("n")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    # One row per task of the first pass, so the broadcast stays small at any size.
    placed = stored.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("place"))
    return placed.select(
        F.col("id").alias(id_col),
        F.col("n").alias("doc_tokens"),
        F.expr(
            f"""inline(transform(
                transform(sequence(at div {length}, (at + n - 1) div {length}), s -> named_struct(
                    'sequence_id', s,
                    'start', greatest(s * {length} - at, 0L),
                    'end', least((s + 1) * {length} - at, n))),
                p -> named_struct(
                    'sequence_id', p.sequence_id,
                    'offset', at + p.start - p.sequence_id * {length},
                    'start', p.start,
                    'length', p.end - p.start,
                    'tokens', substring(tokens, int(p.start * 4 + 1), int((p.end - p.start) * 4)))))"""
        ),
    )


def sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Put the pieces together: one row per sequence with its ``tokens`` and their documents.

    ``documents`` lists the id, start and length of each piece in order, which
    marks the boundaries that attention or position ids may need.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", id_col, "start", "length", "tokens")))
    joined = F.array_join(F.transform("parts", lambda p: p["tokens"].cast("string")), "").cast("binary")
    return pieces.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens")).select(
        "sequence_id", "n_tokens", joined.alias("tokens"), F.transform("parts", lambda p: p.dropFields("tokens", "offset")).alias("documents")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens, with a checksum of each piece's ids.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack(read_table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
