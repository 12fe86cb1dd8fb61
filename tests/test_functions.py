"""Column functions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotelake.functions import (
    batch_id,
    hour_key,
    lenient_bigint,
    parse_time_exact,
    parse_time_tolerant,
    resolve_hour_key,
    shortest_decimal,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_hour_key_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, hour_key, dt.datetime(2024, 3, 10, 2, 30), "v timestamp_ntz")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2024_03_10_02_00"


def test_batch_id_of_known_token(spark):
    assert _one(spark, batch_id, "0123456789abcdef0123456789abcdef") == 514927802


def test_batch_id_matches_python_sha1(spark):
    import hashlib

    tokens = ["77d1df14a0330da87ee1866c1c7311b0", "ffffffffffffffffffffffffffffffff", "", "é"]
    rows = spark.createDataFrame([(t,) for t in tokens], "v string").select("v", batch_id("v").alias("b")).collect()
    for r in rows:
        assert r["b"] == int(hashlib.sha1(r["v"].encode("utf-8")).hexdigest(), 16) % 2147483647


def test_resolve_hour_key(spark):
    cases = [
        ("2024-01-02", "2024_01_02_00_00", False),
        ("2024-1-2", "2024_01_02_00_00", False),
        (None, "2024_02_01_12_00", False),
        ("junk", None, True),
        ("2024-02-30", None, True),
        (" 2024-01-02", None, True),
        ("", None, True),
        ("05/04/2024", None, True),
    ]
    df = spark.createDataFrame([(c[0], dt.datetime(2024, 2, 1, 12, 34, 56)) for c in cases], "p string, t timestamp_ntz")
    key, err = resolve_hour_key("p", "t")
    got = df.select("p", key.alias("k"), err.alias("e")).collect()
    assert [(r["k"], r["e"]) for r in got] == [(c[1], c[2]) for c in cases]


def test_exact_time_parser(spark):
    ok = ["2023-07-07T15:59:58.123456", "2023-07-07T15:59:58.123"]
    bad = ["2023-07-07T15:59:58", "2023-07-07T15:59:58.1234567", "2024-02-30T10:00:00.000000", "", "junk",
           "2023-07-07T15:59:58.000000Z", "2023-07-07 15:59:58.000000", "0000-00-00T00:00:00.000000"]
    for v in ok:
        assert _one(spark, parse_time_exact, v) is not None, v
    for v in bad:
        assert _one(spark, parse_time_exact, v) is None, v


def test_tolerant_time_parser_drops_zone(spark):
    cases = {
        "2023-07-07T15:59:58": dt.datetime(2023, 7, 7, 15, 59, 58),
        "2023-07-07 15:59:58.5": dt.datetime(2023, 7, 7, 15, 59, 58, 500000),
        "2023-07-07": dt.datetime(2023, 7, 7),
        "2023-07-07T15:59": dt.datetime(2023, 7, 7, 15, 59),
        "2023-07-07T15:59:58.123456+02:00": dt.datetime(2023, 7, 7, 15, 59, 58, 123456),
        "2023-07-07T15:59:58Z": dt.datetime(2023, 7, 7, 15, 59, 58),
    }
    for v, want in cases.items():
        assert _one(spark, parse_time_tolerant, v) == want, v
    for v in ["2024-02-30", "N/A", "", "2023-7-7", "2023-07-07T15:59:58.1234567"]:
        assert _one(spark, parse_time_tolerant, v) is None, v


def test_lenient_bigint(spark):
    cases = {"123.9": 123, "-123.9": -123, "9007199254740993": 9007199254740993, "1.2e3": 1200,
             "N/A": None, "": None, "9" * 20: None, "—": None, "99999999999999999999999": None}
    for v, want in cases.items():
        assert _one(spark, lenient_bigint, v) == want, v


def test_shortest_decimal(spark):
    cases = {23.45: "23.45", 1250.0: "1250.0", 0.0: "0.0", 0.1: "0.1", 2823.37: "2823.37", 0.3701: "0.3701",
             1e-05: "0.00001", 123456789.125: "123456789.125"}
    for v, want in cases.items():
        assert _one(spark, shortest_decimal, v, "v double") == want, v
