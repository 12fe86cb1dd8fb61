"""Response validation and unwrapping on hand-written bodies.

Bodies here are made up for the tests, including deliberately broken ones.
"""

from __future__ import annotations

import json


from quotelake.sources import responses as rsp

GOOD_QUOTE = {
    "ticker": "AAA", "name": "Issuer é", "price": 12.5, "day_high": 13, "volume": 10, "market_cap": 1.2e3,
    "52_week_high": 20.0, "is_extended_hours_price": False, "last_trade_time": "2024-04-01T10:00:00.000000",
}


def check(spark, bodies, status=200):
    rows = [(i, 1, 0, "AAA,BBB", status, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id long, run_id long, batch_no int, symbols string, status int, body string")
    return rsp.with_body_check(df)


def verdicts(spark, bodies):
    return [r["good_body"] for r in check(spark, bodies).orderBy("response_id").collect()]


def test_good_and_bad_bodies(spark):
    cases = {
        json.dumps({"meta": {}, "data": [GOOD_QUOTE]}): True,
        '{"data":[]}': True,
        json.dumps({"data": [{**GOOD_QUOTE, "extra": {"x": 1}}]}): True,
        json.dumps({"data": [{"ticker": None, "price": None}]}): True,
        json.dumps({"data": [{"ticker": "A", "market_cap": "N/A"}]}): True,
        "{oops": False,
        '{"meta":1}': False,
        '{"data":null}': False,
        '{"data":{}}': False,
        '[{"data":[]}]': False,
        '{"data":[1,2]}': False,
        json.dumps({"data": [{"price": "x"}]}): False,
        json.dumps({"data": [{"price": "12.5"}]}): False,
        json.dumps({"data": [{"ticker": 123}]}): False,
        json.dumps({"data": [{"volume": 1.5}]}): False,
        json.dumps({"data": [{"is_extended_hours_price": "true"}]}): False,
        json.dumps({"data": [{"market_cap": True}]}): False,
        "": False,
        None: False,
        "<html><body>Internal Server Error</body></html>": False,
    }
    assert verdicts(spark, list(cases)) == list(cases.values())


def test_quote_values(spark):
    body = json.dumps({"data": [GOOD_QUOTE, {"ticker": "BBB", "market_cap": "123.5"}]})
    q = rsp.explode_quotes(check(spark, [body]), ["response_id"]).orderBy("position").collect()
    assert [r["position"] for r in q] == [0, 1]
    a, b = q
    assert (a["ticker"], a["name"], a["price"], a["day_high"], a["volume"]) == ("AAA", "Issuer é", 12.5, 13.0, 10)
    assert (a["market_cap"], a["week_52_high"], a["is_extended_hours_price"]) == ("1200", 20.0, False)
    assert (b["market_cap"], b["price"], b["name"]) == ("123.5", None, None)


def test_empty_array_gives_no_rows(spark):
    assert rsp.explode_quotes(check(spark, ['{"data":[]}']), ["response_id"]).count() == 0


def test_quarantine_flags(spark):
    checked = check(spark, ['{"data":[]}', "{oops"], status=429).union(check(spark, ['{"data":[]}']))
    got = sorted((r["bad_status"], r["bad_body"]) for r in rsp.quarantine(checked).collect())
    assert got == [(True, False), (True, True)]


def test_unreturned_symbols_compare_exactly(spark):
    body = json.dumps({"data": [{"ticker": "AAA"}, {"ticker": "bbb"}]})
    got = {r["symbol"] for r in rsp.unreturned(check(spark, [body])).collect()}
    assert got == {"BBB"}
