"""Spelling variants against brute force, on words made up here."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake.llm import spelling


def one_edit(word: str) -> set[str]:
    letters = {*"abcdeéÀ×", *word}
    cuts = [(word[:at], word[at:]) for at in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters} | {a + x + b[1:] for a, b in cuts if b for x in letters}
    return out - {word}


def variants_by_brute_force(words: list[str]) -> dict[str, tuple]:
    counts = {word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= 3}
    near = {word: sorted(one_edit(word) & set(counts), key=lambda x: (-counts[x], x)) for word in counts}
    form = {word: near[word][0] if near[word] and counts[near[word][0]] >= 2 * counts[word] else None for word in counts}
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def occurrences() -> list[str]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéÀ×", [8, 8, 3, 3, 2, 1, 1, 1], k=rng.randint(4, 7))) for _ in range(500)]
    words += ["a" * n for n in range(4, 12)] + ["ab" * 60, "ab" * 59 + "a", "ab" * 30 + "c" + "ab" * 30, "x" * 3000]
    words += [rng.choice(sorted(one_edit(rng.choice(words)))) for _ in range(500)]
    return [word for word in words for _ in range(int(rng.paretovariate(0.7)) % 90 + 1)]


def test_variants_match_brute_force(spark):
    words = occurrences()
    want = variants_by_brute_force(words)
    assert sum(form is not None for form, *_ in want.values()) > 100 and any(root not in (word, want[word][0]) for word, (_, root, *_) in want.items())
    found = spelling.spelling_variants(spark.createDataFrame([(word, 1) for word in words] + [(None, 1)], "word string, n int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {row.word: tuple(row)[1:] for row in found.collect()} == want


@pytest.mark.parametrize("words", [[], ["short", "short"], ["alone"] * 3])
def test_few_words(spark, words):
    found = spelling.spelling_variants(spark.createDataFrame([(word,) for word in words], "word string"))
    assert [tuple(row) for row in found.collect()] == [(word, None, word, 3, 0, None) for word in set(words) if words.count(word) > 2]


def test_letter_runs_lower_only_a_to_z(spark):
    rows = [(1, "The ÀÉÎOÜ-Étude's end_OF 12things"), (2, None), (3, ""), (None, "WORDS×")]
    found = spelling.letter_runs(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("word", F.lit("own")))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "ÀÉÎoÜ"), (1, "Étude"), (1, "things"), (None, "words×")], key=str)
