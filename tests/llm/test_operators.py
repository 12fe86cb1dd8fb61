"""Corpus operators against brute force and exact round trips, on small rows built here.

All texts, pages and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotelake.llm import chat, components, decontamination, edit_distance, licenses, main_text, near_dups, packing, quality, sharding, url_filter, warc

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(words)]


def document_rows() -> list[tuple]:
    """Copies, near copies, short texts, repeated rows, nulls and one long text."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "one two", "one  TWO", "a b c d e", "x" * 5000]
    hub = sentence(rng, 120)
    texts += [" ".join(hub)] * 3
    for _ in range(40):
        copy = list(hub)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(len(copy))] = "edited" + str(rng.random())[2:8]
        texts.append(" ".join(copy))
    texts += [" ".join(sentence(rng, rng.randint(20, 90))) for _ in range(30)]
    texts.append(" ".join(sentence(rng, 6000)))
    rows = [(at * 3 + 1, text, "en", None, None) for at, text in enumerate(texts)]
    return rows + rows[-2:]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(document_rows(), DOCS).repartition(3)


def classes_by_brute_force(rows: list[tuple]) -> dict[int, int]:
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    least = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[key]] == least[key] for key in sets):
            break
    return least


@pytest.mark.parametrize("block", [near_dups.BLOCK, 3])
def test_near_duplicate_classes_match_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(near_dups, "BLOCK", block)
    want = classes_by_brute_force(document_rows())
    got = near_dups.near_duplicates(docs).collect()
    assert len(got) == len(document_rows())
    assert {row.doc_id: row.component_id for row in got} == want
    assert all(row.kept == (row.doc_id == row.component_id) for row in got)


LARGE = 2**60 + 1


@pytest.fixture(scope="module")
def nameless(spark):
    """Rows without an id beside ids too large for a float, repeated rows, and columns named like results."""
    prose = "the people of that town were glad to see it come to a good end for all of them and it was the best plan of the year"
    rows = [(None, prose), (None, prose), (None, None), (LARGE, "a " + prose), (LARGE, "a " + prose), (LARGE + 2, None), (LARGE + 4, prose)]
    clashing = [f"{at} AS {name}" for at, name in enumerate("id n part tokens digest bands n_words words lines shard slot kept stored".split())]
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1).selectExpr("*", *clashing)


def test_rows_without_an_id_leave_other_ids_whole(nameless, scratch_dir):
    found = near_dups.near_duplicates(nameless).select("doc_id", "component_id", "kept").collect()
    want = [(None, None, True)] * 3 + [(LARGE, LARGE, True)] * 2 + [(LARGE + 2, LARGE + 2, True), (LARGE + 4, LARGE, False)]
    assert Counter(map(tuple, found)) == Counter(want)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    assert Counter(row.doc_id for row in packing.pack(nameless, path).collect()) == Counter(x[0] for x in want)
    left = corpus_pipeline.near_duplicates(nameless.sparkSession, nameless, scratch_dir)
    assert left.columns == nameless.columns
    assert Counter(row.doc_id for row in left.collect()) == Counter([None, None, LARGE, LARGE + 2])


def test_added_columns_replace_those_of_the_same_name(nameless):
    judged = quality.judge(quality.measure(nameless))
    assert judged.columns.count("n_words") == judged.columns.count("kept") == 1
    assert Counter(row.n_words for row in judged.collect()) == Counter([28] * 3 + [29] * 2 + [0] * 2)
    keyed = nameless.withColumns({"size": F.lit(1), "key": sharding.sort_key(F.col("text"), F.col("doc_id"))})
    sharded = sharding.shard_by_bytes(keyed, "size", "key", 2)
    assert sharded.columns.count("shard") == sharded.columns.count("slot") == 1 and sharded.count() == 7


def test_archived_pages_without_an_id_keep_their_payload(spark, nameless, scratch_dir):
    path = os.path.join(scratch_dir, "warc")
    warc.write_archive(nameless, path, "doc_id", F.repeat("text", 50), F.lit(None), segment_bytes=3000)
    found = warc.read_archive(spark, path).collect()
    assert len(found) == 7 and all(row.complete for row in found)
    assert Counter(len(row.payload) for row in found if ":page::" in row.record_id) == Counter([50 * 115, 50 * 115, 0])


def test_members_not_linked_to_the_pivot_keep_their_links():
    base = np.arange(100, dtype=np.uint64)
    moved = np.concatenate([base[8:], np.arange(200, 206, dtype=np.uint64)])
    far = np.arange(500, 600, dtype=np.uint64)
    import pandas as pd

    block = pd.DataFrame({"id": [1, 2, 3], "component": [1, 2, 3], "shingles": [x.tobytes() for x in (base, moved, far)]})
    assert near_dups._links_in_block(85)(block).to_numpy().tolist() == [[1, 2]]


def test_components_of_chains_hubs_and_repeated_links(spark):
    links = [(at + 1, at) for at in range(30)] + [(100, x) for x in range(101, 140)] + [(100, 101), (7, 7)]
    tree = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    got = {row.node: row.parent for row in tree.collect()}
    assert got == {x: 0 for x in range(1, 31)} | {x: 100 for x in range(101, 140)}


def test_packing_returns_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, length=256).collect()
    texts = {row[0]: row[1] for row in document_rows()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in pieces:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    copies = Counter(row[0] for row in document_rows())
    for key, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert sum(row.length for row in by_doc[key]) == copies[key] * len(ids) // 4
        assert all(bytes(row.tokens) == ids[4 * row.start : 4 * (row.start + row.length)] for row in by_doc[key])
    sizes = []
    for at in range(len(by_sequence)):
        filled = 0
        for offset, length in sorted(by_sequence[at]):
            assert offset == filled
            filled += length
        sizes.append(filled)
    assert set(sizes[:-1]) == {256} and 0 < sizes[-1] <= 256
    whole = packing.sequences(packing.pack(docs, path, length=256))
    assert all(len(row.tokens) == 4 * row.n_tokens for row in whole.collect())


def test_word_tokenizer_equals_the_tokenizer_on_odd_characters():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rng = random.Random(2)
    odd = [" ", "\n", "\t", "\x1c", "\xa0", "'s", "É", "e\u0301", "Σ", "İ", "ﬁ", "한", "5", "½", "<|endoftext|>", "!!", ".", "\u200b", "😀", "A"]
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 30))) for _ in range(500)]
    want = [np.array(x.ids, "<u4").tobytes() for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert packing.WordTokenizer(path).encode(texts) == want


def edit_distance_table(pattern: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for at, word in enumerate(pattern, 1):
        new = [at]
        for place, other in enumerate(text, 1):
            new.append(min(row[place] + 1, new[-1] + 1, row[place - 1] + (word != other)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(300):
        pattern, text = rng.choices("abcd", k=rng.randint(1, 90)), rng.choices("abcde", k=rng.randint(0, 120))
        assert edit_distance.WordPattern(pattern).best_match(text)[0] == edit_distance_table(pattern, text)


def test_benchmark_items_are_found_despite_edits(spark):
    rng = random.Random(4)
    items = [sentence(rng, size) for size in (2, 7, 8, 15, 40, 60)]
    listed = [(str(at), " ".join(x)) for at, x in enumerate(items)] + [("null", None), ("blank", " .")]
    rows, want = [(0, None), (1, ""), (2, "a b c"), (3, " ".join(sentence(rng, 400)))], set()
    for at, item in enumerate(items):
        for edits in range(len(item) // 5 + 1):
            copy = list(item)
            for place in rng.sample(range(len(copy)), edits):
                copy[place] = rng.choice(["", "other"])
            text = sentence(rng, 50) + [x for x in copy if x] + sentence(rng, 50)
            key = len(rows)
            rows.append((key, ", ".join(text).upper()))
            plain = decontamination.plain_words(rows[-1][1])
            if edit_distance_table(item, plain) <= len(item) // 10:
                want.add((key, str(at)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(listed, "item_id string, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == want and len(want) > 10
    clean = {row.doc_id for row in decontamination.without_leaks(docs, benchmark).collect()}
    assert clean == {key for key, _ in rows} - {key for key, _ in want}


def quality_by_brute_force(text: str | None) -> tuple:
    text = text or ""
    words = [x.decode() for x in text.encode().split()]
    lines = [x for x in text.split("\n") if x.encode().split()]
    windows = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for at, window in enumerate(windows):
        if often[window] > 1:
            covered |= set(range(at, at + 8))
    return len(words), sum(map(len, words)), sum(text.count(x) for x in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_brute_force(spark):
    phrase = "the quick fox of the hill runs to a far town and back "
    texts = [None, "", "\u000b \n", "a#b*é", phrase * 3, phrase + "x " + phrase, "line\nline\n \nline\n", "a " * 30, "\xa0 é | < >\r\n&", phrase * 400]
    measured = quality.judge(quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for row in measured.collect():
        want = quality_by_brute_force(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_quality_rules_keep_prose_and_reject_noise(spark):
    prose = "It was the best plan of the year, and the people of that town were glad to see it come to a good end for all of them."
    noise = [" ".join(f"{x}###" for x in prose.split()), prose.upper(), " ".join(x for x in prose.split() for _ in range(3)), "| ".join(prose.split())]
    rows = [(at, text, 7) for at, text in enumerate([prose, *noise, None])]
    kept = quality.passing(spark.createDataFrame(rows, "doc_id int, text string, n_words int"))
    assert [tuple(row) for row in kept.collect()] == [(0, prose, 7)]


def test_quality_rules_keep_clean_text_of_any_language(spark):
    russian = "Наша школа стоит рядом с большой рекой, где летом дети ловят рыбу, а зимой катаются на коньках до самого вечера вместе с родителями."
    greek = "Το σχολείο μας βρίσκεται δίπλα στο μεγάλο ποτάμι, όπου τα παιδιά ψαρεύουν κάθε καλοκαίρι και παίζουν μέχρι αργά το βράδυ μαζί με τους φίλους."
    chinese = " ".join(f"我们的学校在第{at}条大河旁边,夏天孩子们常常在那里钓鱼。" for at in range(25))
    unspaced = chinese.replace(" ", "")
    thai = "".join(f"โรงเรียนของเราอยู่ริมแม่น้ำสายที่{at}และเด็กๆชอบตกปลาที่นั่น" for at in range(5))
    polish = "Nasza szkoła stoi obok dużej rzeki, gdzie latem dzieci łowią ryby, zimą zaś jeżdżą razem z rodzicami na łyżwach aż do późnego wieczora."
    noise = " ".join(sentence(random.Random(3), 60))
    rows = [(0, russian, None), (1, greek, "el"), (2, chinese, "zh-CN"), (3, polish, "pl"), (4, noise, "en"), (5, noise, None), (6, russian, "en"), (7, noise, "de_AT"), (8, unspaced, None), (9, thai, "th"), (10, "学校", "zh")]
    kept = quality.passing(spark.createDataFrame(rows, "doc_id int, text string, lang string"), lang_col="lang")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 2, 3, 6, 8, 9]


def test_shards_have_equal_bytes_and_dense_slots(spark):
    rows = spark.range(5000).select(
        "id", (F.col("id") % 97 + 1).alias("size"), sharding.sort_key(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")), F.col("id")).alias("key")
    )
    got = sharding.shard_by_bytes(rows, "size", "key", 7).collect()
    slots, sizes = defaultdict(list), Counter()
    for row in got:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert sorted(row.id for row in got) == list(range(5000))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) == set(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 97
    few = sharding.shard_by_bytes(rows.limit(2), "size", "key", 7).collect()
    assert len(few) == 2 and sharding.shard_by_bytes(rows.limit(0), "size", "key", 7).count() == 0


def test_archive_round_trip(spark, scratch_dir):
    rng = random.Random(6)
    large = bytes(rng.randbytes(200_000))
    payloads = [None, b"", b"WARC/1.1\r\n\r\n" * 50, large, large, large[:999], large[:999], b"0\r\n\r\n", large[:8192], large[:65536]]
    rows = [(at, f"http://h/{at}\r\n" if at else None, payload) for at, payload in enumerate(payloads)]
    rows.append(rows[3])
    pages = spark.createDataFrame(rows, "id bigint, url string, body binary")
    path = os.path.join(scratch_dir, "warc")
    warc.write_archive(pages, path, "id", F.col("body"), F.col("url"), segment_bytes=5000)
    found = warc.read_archive(spark, path).collect()
    assert len(found) == len(rows) and all(row.complete for row in found)
    stored = Counter(hashlib.sha1(row.payload).hexdigest() for row in found if row.record_type == "response")
    assert stored == Counter(hashlib.sha1(x or b"").hexdigest() for x in payloads if x != large) + Counter([hashlib.sha1(large).hexdigest()])
    revisits = [row for row in found if row.record_type == "revisit"]
    assert len(revisits) == 2 and {row.refers_to for row in revisits} == {f"<urn:page:4:{hashlib.sha1(large).hexdigest()}>"}


def test_chat_events_fold_and_render_reversibly(spark):
    events = [
        (1, 1, 0, "user", "delta", "He"), (1, 1, 1, None, "delta", "llo"),
        (1, 2, 2, "assistant", "delta", "draft"), (1, 2, 3, "assistant", "regenerate", None), (1, 2, 5, "assistant", "delta", " ### x"),
        (1, 2, 4, "assistant", "delta", "\\</turn>\n"), (1, 3, 6, "user", "delta", "old"), (1, 3, 7, "user", "edit", "new: "), (1, 3, 8, "user", "delta", "####"),
        (2, 1, 0, "a: b", "delta", None),
    ]
    log = spark.createDataFrame(events, "conv_id int, message int, seq int, role string, kind string, text string")
    rows = chat.format_conversations(log).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()
    turns = {row.conv_id: [tuple(x) for x in row.turns] for row in rows}
    assert turns == {1: [("user", "Hello"), ("assistant", "\\</turn>\n ### x"), ("user", "new: ####")], 2: [("a: b", "")]}
    spans = {row.conv_id: [row.formatted[x.start : x.start + x.length] for x in row.loss_spans] for row in rows}
    assert spans == {1: ["\\\\<\\/turn>\n #\\#\\# x"], 2: []}


def test_urls_are_judged_by_longest_rule_then_list(spark):
    urls = ["http://A.org/x", "http://a.org", "https://www.bad.net/p/?q", "http://bad.net/p.html#x", "http://bad.net/q", "no url", None, "http://b.a.org/x/1", "http://za.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    listed = spark.createDataFrame([("http://bad.net/p",), ("http://bad.net/p/",), (None,), ("http://a.org/x",)], "url string")
    rules = [("allow", "a.org/"), ("block", "a.org/x/")]
    got = {row.id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.judge_urls(pages, listed, rules).collect()}
    assert got == {
        0: ("a.org", "/x", "a.org/", "allow"), 1: ("a.org", "", None, "allow"), 2: ("www.bad.net", "/p/", None, "block"),
        3: ("bad.net", "/p.html", None, "block"), 4: ("bad.net", "/q", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("b.a.org", "/x/1", "a.org/x/", "block"), 8: ("za.org", "/x", None, "allow"),
    }
    assert url_filter.judge_urls(pages, listed.limit(0)).filter("verdict = 'block'").count() == 0


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar"><nav><p>Menu</p></nav>
<div class="cookie-notice">We use cookies, many, many cookies.</div>
{article}
<div id="comments"><p>First, I say, this is great, really, truly, great.</p></div><aside>More</aside><footer>&copy; me</footer></body></html>"""


@pytest.mark.parametrize("container", ["article", "div"])
def test_main_text_keeps_the_article_only(container):
    article = f"<{container}><h1>A &amp; B</h1><p>One,\n  two <b>bold</b><br>three.<p>Next &lt;p&gt; here, and more.</p><form>Name</form><ul><li>Item</li></ul></{container}>"
    assert main_text.main_text(PAGE.format(article=article)) == "A & B\nOne, two bold three.\nNext <p> here, and more.\nItem"


def test_main_text_keeps_all_parts_of_a_split_article():
    long = "".join(f"<p>Paragraph {at}, which is long, goes on, and on, and says {'more and ' * 20}more.</p>" for at in range(10))
    menu = "<div><h3>Read on</h3><ul><li><a href='/a'>One other page</a></li><li><a href='/b'>And another one</a></li></ul></div>"
    split = f"<div><div><h2>First</h2><div>{long}</div></div><div><h2>Last</h2><div><p>The end.</p></div></div>{menu}</div><div><p>A note.</p></div>"
    lines = main_text.main_text(PAGE.format(article=split)).split("\n")
    assert lines[0] == "First" and len(lines) == 14 and lines[11:] == ["Last", "The end.", "A note."]


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_main_text_of_a_page_within_a_form(container):
    fields = "<label>Search for</label><input name='q'><select><option>All</option></select><button>Go</button>"
    page = f"<form id='form1'>{fields}<{container}><p>One paragraph, of some length.</p><p>Two.</p></{container}></form>"
    assert main_text.main_text(PAGE.format(article=page)) == "One paragraph, of some length.\nTwo."


def test_main_text_of_odd_pages():
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""
    assert main_text.main_text("plain text") == "plain text"
    assert main_text.main_text("<div>" * 3000 + "deep") == "deep"
    assert main_text.main_text("<article><p>cut <b") == "cut <b" or main_text.main_text("<article><p>cut <b") == "cut"


def test_license_notices_by_wording(spark):
    rows = [
        (1, "Text.\nReleased under the MIT License.\nEnd"), (2, "This work is licensed under the GNU General Public License, version 2."),
        (3, "This work is licensed under the GNU General Public License, version 3!"), (4, "A driving licence is needed here."), (5, None), (6, ""),
        (7, "Licensed under the Apache Licence, Version 2.0."),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(row.doc_id, row.line, row.license) for row in found} == {(1, 1, "MIT"), (2, 0, "GPL-2.0"), (3, 0, "GPL-3.0"), (7, 0, "Apache-2.0")}
    assert next(row.differences for row in found if row.doc_id == 7) == ["- license", "+ licence"]


def found_licenses(text: str) -> list[tuple]:
    return [(x["line"], x["license"], x["edits"]) for x in licenses.LicenseScan(licenses.TEMPLATES).notices(text)]


def test_license_notice_within_a_long_line():
    prose = " ".join(sentence(random.Random(9), 2000))
    for name, texts in licenses.TEMPLATES.items():
        assert [found_licenses(f"{prose}\n{prose} {text} {prose}") for text in texts] == [[(1, name, 0)]] * len(texts)


def test_license_notice_wrapped_in_a_comment():
    for name in ("MIT", "BSD-3-Clause", "Apache-2.0"):
        lines = textwrap.wrap(licenses.TEMPLATES[name][-1], 76)
        assert found_licenses("/*\n" + "".join(f" * {x}\n" for x in lines) + " */") == [(1, name, 0)]
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    assert found_licenses(gnu) == [(1, "GPL-3.0", 0)]


def test_every_license_notice_of_a_line_by_its_closest_template():
    assert found_licenses("All rights reserved. Licensed under CC BY-NC 4.0.") == [(0, "all-rights-reserved", 0), (0, "CC-BY-NC-4.0", 0)]
    gnu = [f"This work is licensed under the GNU {x}General Public License, version {y}." for x, y in (("", 3), ("Lesser ", 3), ("", 2))]
    assert found_licenses(" ".join(gnu)) == [(0, "GPL-3.0", 0), (0, "LGPL-3.0", 0), (0, "GPL-2.0", 0)]
    assert found_licenses(licenses.TEMPLATES["Apache-2.0"][-1].replace("obtain", "get")) == [(0, "Apache-2.0", 1)]


def test_pipeline_drops_near_copies_from_80_percent(spark):
    words = sentence(random.Random(10), 100)
    copy = [f"new{at}" if at in (30, 60) else word for at, word in enumerate(words)]  # shares 86 of 106 shingles
    rows = [(1, " ".join(words), "en", None, None), (2, " ".join(copy), "en", None, None)]
    assert [row.doc_id for row in corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()] == [1]


def test_pipeline_stages_on_odd_and_empty_tables(spark, scratch_dir):
    rng = random.Random(8)
    prose = "the people of that town were glad to see it come to a good end for all of them and it was the best plan of the year"
    item = " ".join(sentence(rng, 20))
    good = [f"{prose} {' '.join(sentence(rng, 30))}" for _ in range(3)]
    texts = [good[0], good[0], good[1], f"{good[2]} {item}", "too short", None]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    rows = [(at, text, 1, 2, 3) for at, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id int, n int, kept int")
    left = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
        left.append(sorted(row.doc_id for row in docs.collect()))
    assert left == [[0, 1, 2, 3], [0, 2, 3], [0, 2]]
    packed = corpus_pipeline.STAGES[3][1](spark, docs, scratch_dir).collect()
    assert len(packed) == 1 and {x.doc_id for x in packed[0].documents} == {0, 2}
    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, scratch_dir).count() == 0
