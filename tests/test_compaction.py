"""Compacting the stored table changes its files and none of its rows."""

from __future__ import annotations

import datetime as dt
import os
import threading
from collections import Counter

import pytest

from quotelake.schema import TABLE_COLUMNS, TABLE_SCHEMA
from quotelake.sinks import compaction, table


def row(ticker: str, hour: int, price: float = 1.0) -> tuple:
    values = {"ticker": ticker, "hour_key": f"2024_04_01_{hour:02}_00", "price": price, "insertion_date": dt.datetime(2024, 4, 1, hour)}
    return tuple(values.get(name) for name in TABLE_COLUMNS)


def load(spark, target: str, *files: list[tuple]) -> None:
    for rows in files:
        table._by_name(spark, target, spark.createDataFrame(rows, TABLE_SCHEMA).coalesce(1)).write.insertInto(target)


@pytest.fixture()
def target(spark, scratch_dir) -> str:
    """Hour 1 has three small files, hour 2 one, hour 3 two that don't fit into one, hour 4 a large and two small ones."""
    name = f"compacted_{os.path.basename(scratch_dir).replace('-', '_')}"
    table.ensure_table(spark, name)
    load(spark, name, [row("A", 1), row("A", 1)], [row("B", 1)], [row("C", 1), row("Ünï", 1)])
    load(spark, name, [row("A", 2)], [row("A", 3, float(at)) for at in range(6)], [row("B", 3, float(at)) for at in range(5)])
    load(spark, name, [row("A", 4, float(at)) for at in range(25)], [row("B", 4)], [row("C", 4)])
    return name


def contents(spark, name: str) -> Counter:
    return Counter(map(tuple, table.read_stored(spark, name).collect()))


def files(spark, name: str) -> dict[str, list[int]]:
    found: dict[str, list[int]] = {}
    for hour, _, rows in compaction.stored_files(spark, name).collect():
        found.setdefault(hour[11:13], []).append(rows)
    return {hour: sorted(rows) for hour, rows in found.items()}


def test_small_files_are_merged_and_others_left_alone(spark, target):
    before, paths = contents(spark, target), {f.file for f in compaction.stored_files(spark, target).collect() if f.hour_key[11:13] in ("02", "03")}
    assert compaction.compact(spark, target, target_rows=10) == ["2024_04_01_01_00", "2024_04_01_04_00"]
    assert files(spark, target) == {"01": [5], "02": [1], "03": [5, 6], "04": [9, 9, 9]}
    assert contents(spark, target) == before
    assert paths <= {f.file for f in compaction.stored_files(spark, target).collect()}
    assert compaction.compact(spark, target, target_rows=10) == []


def test_a_failure_before_the_switch_changes_nothing(spark, target, monkeypatch):
    before = contents(spark, target)
    monkeypatch.setattr(compaction, "table_location", lambda *_: "unknown-scheme://nowhere")
    with pytest.raises(Exception):
        compaction.compact(spark, target, target_rows=10)
    assert contents(spark, target) == before and files(spark, target)["01"] == [1, 2, 2]


def test_hours_are_switched_side_by_side(spark, target, monkeypatch):
    run, both = type(spark).sql, threading.Barrier(2, timeout=60)

    def sql(session, query, *args, **kwargs):
        if "SET LOCATION" in query:
            both.wait()
        return run(session, query, *args, **kwargs)

    before = contents(spark, target)
    monkeypatch.setattr(type(spark), "sql", sql)
    assert len(compaction.compact(spark, target, target_rows=10)) == 2
    assert contents(spark, target) == before


def test_compacted_hours_can_be_loaded_again(spark, target):
    compaction.compact(spark, target, target_rows=10)
    table.append(spark, spark.createDataFrame([row("D", 1)], TABLE_SCHEMA), target)
    table.upsert(spark, spark.createDataFrame([row("B", 1, 7.0), row("Z", 2)], TABLE_SCHEMA), target)
    table.replace_hours(spark, spark.createDataFrame([row("N", 4)], TABLE_SCHEMA), target)
    table.delete_hour(spark, target, "2024_04_01_03_00")
    found = Counter((r.ticker, r.hour_key[11:13], r.price) for r in table.read_stored(spark, target).collect())
    assert found == Counter([("A", "01", 1.0)] * 2 + [("B", "01", 7.0), ("C", "01", 1.0), ("Ünï", "01", 1.0), ("D", "01", 1.0), ("A", "02", 1.0), ("Z", "02", 1.0), ("N", "04", 1.0)])
