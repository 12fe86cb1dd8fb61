"""Blocked URLs with queries, and judgements compared with plain Python."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

from quotelake.llm import url_filter

RULES = [("allow", "a.org/"), ("block", "a.org/x/"), ("block", "b.a.org/"), ("allow", "net/p")]


def test_queries_name_pages_but_trackers_do_not(spark):
    listed = spark.createDataFrame([("http://h.com/view?id=1&b=2",), ("http://h.com/plain",)], "url string")
    urls = {
        "http://h.com/view?id=1&b=2": "block",
        "https://www.h.com/view?b=2&utm_source=x&id=1#top": "block",
        "http://h.com/view?id=2&b=2": "allow",
        "http://h.com/view": "allow",
        "http://h.com/plain?gclid=7": "block",
        "http://h.com/plain/?": "block",
        "http://h.com/plain?page=2": "allow",
    }
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    assert {row.url: row.verdict for row in url_filter.judge_urls(pages, listed).collect()} == urls


def test_judgements_match_plain_python(spark):
    rng = random.Random(2)
    hosts = ["a.org", "b.a.org", "c.b.a.org", "za.org", "q.net", "H.NET", "other.com"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/x', '/x/1', '/p', '/p/q'])}{rng.choice(['', '?k=1', '?k=2', '#f'])}" for _ in range(400)]
    blocked = rng.sample(urls, 60)

    def key(url: str) -> tuple:
        parts = urlsplit(url)
        return parts.netloc.lower(), parts.path.removesuffix("/"), parts.query

    keys = {key(url) for url in blocked}

    def expected(url: str) -> tuple:
        parts = urlsplit(url)
        name = parts.netloc.lower()
        fitting = []
        for at, (verdict, rule) in enumerate(RULES):
            own, _, path = rule.partition("/")
            if (name == own or name.endswith(f".{own}")) and parts.path.startswith(f"/{path}"):
                fitting.append((len(rule), -at, rule, verdict))
        return max(fitting)[2:] if fitting else (None, "block" if key(url) in keys else "allow")

    frames = [spark.createDataFrame([(url,) for url in rows], "url string") for rows in (urls, blocked)]
    got = url_filter.judge_urls(*frames, RULES).collect()
    assert len(got) == len(urls)
    assert {row.url: (row.rule, row.verdict) for row in got} == {url: expected(url) for url in urls}
