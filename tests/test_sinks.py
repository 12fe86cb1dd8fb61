"""Writing to the stored table: round trips in fresh folders and catalog tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from quotelake.schema import TABLE_COLUMNS, TABLE_SCHEMA
from quotelake.sinks import table


def rows(spark, items):
    base = {c: None for c in TABLE_COLUMNS}
    out = []
    for ticker, hour, price in items:
        r = dict(base, ticker=ticker, hour_key=hour, price=price, batch_id=1,
                 insertion_date=dt.datetime(2024, 2, 1, 12, 34, 56), last_trade_time=dt.datetime(2024, 4, 1, 10, 0, 0, 123456))
        out.append(tuple(r[c] for c in TABLE_COLUMNS))
    return spark.createDataFrame(out, TABLE_SCHEMA)


def content(df):
    return sorted((r["ticker"], r["hour_key"], r["price"]) for r in df.collect())


@pytest.fixture()
def target(spark):
    name = f"stock_{uuid.uuid4().hex[:10]}"
    table.ensure_table(spark, name)
    table.append(spark, rows(spark, [("A", "h1", 1.0), ("B", "h1", 2.0), ("A", "h2", 3.0), ("A", "h2", 3.0)]), name)
    return name


def test_append_keeps_repeats_and_order(spark, target):
    table.append(spark, rows(spark, [("A", "h1", 9.0)]), target)
    got = table.read_stored(spark, target)
    assert got.columns == list(TABLE_COLUMNS)
    assert content(got) == [("A", "h1", 1.0), ("A", "h1", 9.0), ("A", "h2", 3.0), ("A", "h2", 3.0), ("B", "h1", 2.0)]


def test_delete_hour(spark, target):
    table.delete_hour(spark, target, "h1")
    table.delete_hour(spark, target, "h1")
    table.delete_hour(spark, target, "absent")
    assert content(table.read_stored(spark, target)) == [("A", "h2", 3.0), ("A", "h2", 3.0)]


def test_replace_hours_removes_missing_tickers_and_is_repeatable(spark, target):
    batch = rows(spark, [("A", "h1", 5.0)])
    table.replace_hours(spark, batch, target)
    table.replace_hours(spark, batch, target)
    assert content(table.read_stored(spark, target)) == [("A", "h1", 5.0), ("A", "h2", 3.0), ("A", "h2", 3.0)]


def test_replace_hours_empties_listed_hours(spark, target):
    table.replace_hours(spark, rows(spark, [("A", "h3", 7.0)]), target, hours=["h1", "h3"])
    assert content(table.read_stored(spark, target)) == [("A", "h2", 3.0), ("A", "h2", 3.0), ("A", "h3", 7.0)]


def test_upsert_keeps_other_tickers_and_is_repeatable(spark, target):
    batch = rows(spark, [("A", "h1", 5.0), ("C", "h3", 6.0)])
    table.upsert(spark, batch, target)
    table.upsert(spark, batch, target)
    assert content(table.read_stored(spark, target)) == [
        ("A", "h1", 5.0), ("A", "h2", 3.0), ("A", "h2", 3.0), ("B", "h1", 2.0), ("C", "h3", 6.0)
    ]


def test_upsert_refuses_repeated_keys(spark, target):
    with pytest.raises(ValueError):
        table.upsert(spark, rows(spark, [("A", "h1", 5.0), ("A", "h1", 6.0)]), target)
    assert len(content(table.read_stored(spark, target))) == 4


def test_constraint_check_refuses_the_whole_load(spark, target):
    with pytest.raises(ValueError):
        table.append(spark, rows(spark, [("TOO-LONG-TICKER", "h1", 5.0)]), target)
    assert len(content(table.read_stored(spark, target))) == 4


def test_unpartitioned_table_is_refused(spark):
    name = f"flat_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {name} (ticker string, hour_key string) USING parquet")
    with pytest.raises(RuntimeError):
        table.replace_hours(spark, rows(spark, [("A", "h1", 1.0)]), name)


def test_interrupted_commit_is_replayed(spark, target, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(table, "cluster_for_write", lambda df: df.withColumn("price", F.raise_error(F.lit("interrupted"))))
        with pytest.raises(table.CommitError) as failed:
            table.replace_hours(spark, rows(spark, [("A", "h1", 5.0)]), target, hours=["h2"])
    assert len(content(table.read_stored(spark, target))) == 4
    for _ in range(2):
        table.replay(spark, target, failed.value.staged)
        assert content(table.read_stored(spark, target)) == [("A", "h1", 5.0)]


def test_reloads_compute_the_batch_once(spark, target):
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    batch = rows(spark, [("A", "h1", 5.0), ("C", "h3", 6.0)]).coalesce(1).mapInPandas(count, TABLE_SCHEMA)
    table.upsert(spark, batch, target)
    assert seen.value == 2
    table.replace_hours(spark, batch, target, hours=["h2"])
    assert seen.value == 4


def test_repair_keeps_the_latest_load_of_each_key(spark, target):
    def at(df, time):
        return df.withColumn("insertion_date", F.lit(time).cast("timestamp_ntz"))

    table.append(spark, at(rows(spark, [("B", "h1", 7.0), ("B", "h1", 8.0)]), "2024-03-01 00:00:00"), target)
    table.append(spark, at(rows(spark, [("A", "h1", 9.0), ("C", "h3", 1.0)]), None), target)
    for _ in range(2):
        table.repair_duplicates(spark, target)
        assert content(table.read_stored(spark, target)) == [
            ("A", "h1", 1.0), ("A", "h2", 3.0), ("B", "h1", 7.0), ("B", "h1", 8.0), ("C", "h3", 1.0)
        ]


def test_clustered_layout_round_trip(spark, scratch_dir):
    data = rows(spark, [(f"T{i % 7}", f"2024_04_01_{i % 5:02d}_00", float(i)) for i in range(200)])
    path = os.path.join(scratch_dir, "clustered")
    table.write_clustered(data, path, partitions=4)
    assert sorted(d for d in os.listdir(path) if d.startswith("hour_key=")) == [f"hour_key=2024_04_01_{h:02d}_00" for h in range(5)]
    back = table.read_stored(spark, path, is_table=False)
    assert content(back) == content(data)
    files = back.select(F.col("_metadata.file_path").alias("f"), "ticker").groupBy("ticker").agg(F.count_distinct("f").alias("n"))
    assert files.agg(F.max("n")).first()[0] <= 5


def test_upsert_reads_only_touched_hours(spark, target):
    batch = rows(spark, [("A", "h1", 5.0)])
    read = table.touched_hours(spark, target, batch)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "h1" in plan[plan.index("PartitionFilters"):]
    assert {r["hour_key"] for r in read.collect()} == {"h1"}
