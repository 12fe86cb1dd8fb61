"""Collocations against a brute-force count, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quotelake.llm import collocations


def phrases_by_brute_force(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        count = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            count.update(tuple(words[at : at + size]) for size in range(1, 6) for at in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        n = sum(a for phrase, a in count.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in count.items() if a >= least and len(phrase) > 1}
        inside = {
            phrase[low:high]
            for phrase, a in frequent.items()
            for low in range(len(phrase))
            for high in range(low + 2, len(phrase) + 1)
            if high - low < len(phrase) and frequent[phrase[low:high]] <= a
        }
        found = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def sample_rows() -> list[tuple]:
    rng = random.Random(11)
    vocabulary = "the of a House house, Größe größe. naïve end; New York city x y tab\tbed line\nfeed é ÉTÉ".split(" ")
    fixed = ["once upon a time there", "New York city", "as far as"]
    rows = []
    for at in range(300):
        words = rng.choices(vocabulary, [9, 8, 7] + [2] * (len(vocabulary) - 3), k=rng.randint(0, 60))
        words[len(words) // 2 : len(words) // 2] = [rng.choice(fixed)]
        rows.append((("en", "de", None, "")[at % 4], "  ".join(words) if at % 9 == 0 else " ".join(words)))
    return rows + [("en", None), ("en", ""), ("fr", "..."), ("fr", "one")] + rows[:5]


@pytest.mark.parametrize("chunk,most", [(collocations.CHUNK_BYTES, 2000), (50, 7)])
def test_phrases_match_brute_force(spark, monkeypatch, chunk, most):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(collocations, "GATHERED", 10 * chunk)
    rows = sample_rows()
    want = phrases_by_brute_force(rows, 12, most)
    assert len({row[0] for row in want}) == 4 and any(len(row[2].split(" ")) == 5 for row in want)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(3)
    found = collocations.collocations(docs, least=12, most=most)
    assert sorted(map(tuple, found.collect())) == want


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
