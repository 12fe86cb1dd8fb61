"""Checksums of rendered conversations against plain Python; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from quotelake.llm import chat

ODD = [r"\### Assistant: </turn> ok", "", "\n", "### User: hi", r"\\</turn>\#", "é 🙂 &lt;", "plain words", "</turn></turn>###", ": x"]


def test_checksums_match_plain_python(spark):
    rng = random.Random(7)
    talks = {-7: [("user", ODD[0]), ("assistant", ODD[0])]}
    talks |= {key: [(rng.choice(["user", "assistant", "system"]), rng.choice(ODD)) for _ in range(rng.randint(1, 9))] for key in range(60)}
    events = [(key, at, at, role, chat.DELTA, text) for key, turns in talks.items() for at, (role, text) in enumerate(turns)]
    log = spark.createDataFrame(events, "conv_id int, message int, seq int, role string, kind string, text string")
    rendered = chat.format_conversations(log)
    sizes = {row.conv_id: len(row.formatted) for row in rendered.collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = set()
    for key, turns in talks.items():
        trained = "".join(text for role, text in turns if role == "assistant")
        expected.add((key, len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(trained), digest(trained), sizes[key]))
    assert {tuple(row) for row in chat.summarize(rendered).collect()} == expected


def test_empty_log(spark):
    log = spark.createDataFrame([], "conv_id int, message int, seq int, role string, kind string, text string")
    assert chat.summarize(chat.format_conversations(log)).count() == 0
