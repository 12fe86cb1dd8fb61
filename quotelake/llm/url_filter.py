"""Judging URLs by host and path rules and by a list of blocked URLs.

The list may be far larger than memory. A blocked Bloom filter of its canonical
URLs, one 64-bit word per block, is small enough to send everywhere and lets
nearly all unlisted URLs pass without a shuffle; the few possible hits are
joined with the list exactly, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.bloom import mark_possible

ALLOW, BLOCK = "allow", "block"
#: Query parameters that follow visitors and don't name a page.
TRACKING = r"^(utm_[^=]*|gclid|dclid|fbclid|msclkid|yclid|mc_cid|mc_eid|igshid|_ga|ref|sid|sessionid|phpsessid|jsessionid)="
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_query(url: Column) -> Column:
    """The query's parameters that name a page, in order of their text, with a leading ``?``; empty if there are none.

    Those without a value and those that follow visitors don't count.
    """
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit(""))
    named = F.filter(F.split(query, "&"), lambda x: x.rlike("=.") & ~F.lower(x).rlike(TRACKING))
    return F.when(F.size(named) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(named), "&"))).otherwise("")


def canonical_url(url: Column) -> Column:
    """Host, path and query without scheme, port, ``www.``, fragment, tracking parameters, final slash and ``.html``; null without a host."""
    name = F.regexp_replace(F.regexp_replace(host(url), r":\d+$", ""), r"^www\.", "")
    return F.when(name != "", F.concat(name, F.regexp_replace(path(url), r"(/|\.html?)$", ""), page_query(url)))


def matching_rule(rules: Sequence[tuple[str, str]], name: Column, at: Column) -> Column:
    """The longest of the (verdict, ``host/path``) rules that fits, as a struct; else null.

    A rule fits its host and all its subdomains where the URL's path starts
    with the rule's. Of equally long rules the first one given decides. Rules are part of the query, so there may be some hundreds.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda x: -len(x[1])):
        rule_host, _, rest = rule.partition("/")
        fits = ((name == rule_host) | name.endswith("." + rule_host)) & at.startswith("/" + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string, verdict:string>")


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = (), url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    The longest rule that fits decides. Without one, a page is blocked if its
    canonical URL is that of a row of ``listed`` (column ``url``), else allowed.

    Null URLs and those without ``://`` have an empty host and path and are
    allowed. Repeated pages are judged alike; repeated and null rows of the list
    change nothing, and an empty list blocks nothing. The added columns replace
    any of the same name.
    """
    listed = listed.select(canonical_url(F.col("url")).alias("_listed")).filter("_listed is not null").distinct()
    url = F.col(url_col)
    pages = pages.withColumns({"_listed": canonical_url(url), "host": host(url), "path": path(url)})
    pages = pages.withColumn("_rule", matching_rule(rules, F.col("host"), F.col("path")))
    tested = mark_possible(pages, "_listed", listed, "_possible")
    open_hits = F.col("_possible") & F.col("_rule").isNull()
    hits = tested.filter(open_hits).join(listed.withColumn("_hit", F.lit(True)), "_listed", "left")
    judged = hits.unionByName(tested.filter(~open_hits).withColumn("_hit", F.lit(None).cast("boolean")))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("_hit"), BLOCK), F.lit(ALLOW))
    return judged.withColumns({"rule": F.col("_rule.rule"), "verdict": verdict}).drop("_listed", "_rule", "_possible", "_hit")
