"""Values at the edge of the parsing rules, and the order of columns."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from quotelake.functions.convert import lenient_bigint, parse_time_exact, parse_time_tolerant
from quotelake.functions.keys import process_date_value
from quotelake.operators.reuse import materialize
from quotelake.plans import runs
from quotelake.schema import TABLE_SCHEMA
from quotelake.sources import responses


def one(spark, column, *values):
    rows = spark.createDataFrame([(at, value) for at, value in enumerate(values)], "at int, v string")
    return [row[0] for row in rows.orderBy("at").select(column(F.col("v"))).collect()]


def test_long_fractions_are_truncated(spark):
    given = ["123.9999999999999999999999", "-1.99999999999999999999", "5.5e3", " 7.25 ", "1.2.3", "."]
    assert one(spark, lenient_bigint, *given) == [123, -1, 5500, 7, None, None]


@pytest.mark.parametrize("parse", [parse_time_exact, parse_time_tolerant])
def test_times_may_not_end_in_a_line_break(spark, parse):
    good = "2024-04-01T10:00:00.5"
    assert [x is None for x in one(spark, parse, good, good + "\n")] == [False, True]


def test_process_dates_may_not_end_in_a_line_break(spark):
    assert [x is None for x in one(spark, process_date_value, "2024-4-1", "2024-4-1\n")] == [False, True]


def test_text_after_the_json_makes_a_body_bad(spark):
    bodies = ['{"data":[]}', '{"data":[]} ', '{"data":[]} xyz', '{"data":[]},1', '{"data":[]}]', "", "{"]
    checked = responses.with_body_check(spark.createDataFrame(list(enumerate(bodies)), "id int, body string"))
    assert [row.good_body for row in checked.orderBy("id").collect()] == [True, True, False, False, False, False, False]


def test_market_cap_keeps_every_digit(spark):
    body = '{"data":[%s]}' % ",".join('{"market_cap":%s}' % x for x in ("1.23456789", "1e-7", "5.5831e9", "1200", "12.50", "1e-30"))
    checked = responses.with_body_check(spark.createDataFrame([(1, body)], "id int, body string"))
    got = [row.market_cap for row in responses.explode_quotes(checked, ["id"]).orderBy("position").collect()]
    assert got[:5] == ["1.23456789", "0.0000001", "5583100000", "1200", "12.5"] and float(got[5]) == 1e-30


def test_response_load_has_the_columns_in_table_order(spark, sf0001):
    assert runs.lenient_response_load(spark, sf0001).columns == TABLE_SCHEMA.names


def test_stored_intermediates_follow_a_changed_input(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows.json")
    counts = []
    for size in (3, 5):
        with open(path, "w") as file:
            file.writelines(json.dumps({"n": at}) + "\n" for at in range(size))
        counts.append(materialize(spark.read.schema("n int").json(path)).count())
    assert counts == [3, 5]
