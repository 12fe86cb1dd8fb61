"""SentencePiece encoding against the library itself, on texts made up here."""

from __future__ import annotations

import os
import random

import pytest

from quotelake.llm import subwords

ALPHABET = [" "] * 12 + list("abdehinorstTHE018.,;-_\"\n\t") + ["▁", "   ", "the", "ing", "ß", "é", "中", "한", "ж", "ﬁ", "①", "😀", "́", "\x00", "﻿"]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE)


def odd_texts() -> list[str]:
    rng = random.Random(7)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(1, 60))) for _ in range(4000)]
    texts += [" " * n + tail for n in range(1, 70) for tail in ("", "the", "\n")]
    return texts + ["x" * 3000, "intheon" * 800, "中国" * 900, "", " "]


def test_ids_equal_those_of_the_library(model_path):
    encoder = subwords.PieceEncoder(model_path)
    texts = odd_texts()
    assert [encoder.encode(text).tolist() for text in texts] == encoder.model.encode(texts)


def test_a_full_memory_changes_nothing(model_path, monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED_BYTES", 2000)
    encoder = subwords.PieceEncoder(model_path)
    texts = odd_texts()[:500]
    assert [encoder.encode(text).tolist() for text in texts] == encoder.model.encode(texts)


def test_rows_keep_their_columns_and_odd_texts_have_defined_ids(spark, model_path, monkeypatch):
    monkeypatch.setattr(subwords, "ROWS_CHARACTERS", 10)
    rows = [(1, None, 5), (1, None, 5), (None, "", 6), (2, "a▁b c", None), (3, "the end of the day", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int").coalesce(1)
    found = subwords.encoded(docs, model_path)
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    model = subwords.PieceEncoder(model_path).model
    got = [(row.doc_id, row.text, row.ids, row.decoded) for row in found.collect()]
    assert got == [(key, text, model.encode(text or "") + [2], (text or "").replace("▁", " ")) for key, text, _ in rows]
    assert subwords.encoded(docs.limit(0), model_path).count() == 0
