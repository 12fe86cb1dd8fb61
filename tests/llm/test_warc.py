"""Archives as other readers see them, damaged archives, and the report on pages against plain Python."""

from __future__ import annotations

import glob
import gzip
import hashlib
import os
import random
import zlib
from datetime import datetime, timezone

from pyspark.sql import functions as F

from quotelake.llm import warc

ROWS = [(at, f"http://h/{at}", text * 40) for at, text in enumerate(["", "short", "the same page " * 5, "the same page " * 5, "another page " * 9])]


def write(spark, folder: str) -> list[str]:
    path = os.path.join(folder, "warc")
    pages = spark.createDataFrame(ROWS, "id int, url string, html string").coalesce(1)
    warc.write_archive(pages, path, "id", F.col("html"), F.col("url"), segment_bytes=1500)
    return glob.glob(os.path.join(path, "part-*"))


def members(data: bytes) -> list[bytes]:
    found = []
    while data:
        decoder = zlib.decompressobj(31)
        found.append(decoder.decompress(data))
        data = decoder.unused_data
    return found


def test_each_record_is_a_member_with_the_required_headers(spark, scratch_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        files = write(spark, scratch_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    records = [record for file in files for record in members(open(file, "rb").read())]
    assert b"".join(records) == b"".join(gzip.decompress(open(file, "rb").read()) for file in files)
    heads = []
    for record in records:
        head, _, rest = record.partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        assert lines[0] == "WARC/1.1" and len(rest) == int(fields["Content-Length"]) + 4 and rest.endswith(b"\r\n\r\n")
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date"} <= fields.keys()
        heads.append(fields)
    utc = os.path.getmtime(files[0])
    written = [datetime.strptime(x["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc).timestamp() for x in heads]
    assert all(abs(x - utc) < 600 for x in written)
    revisits = [x for x in heads if x["WARC-Type"] == "revisit"]
    assert len(revisits) == 1 and revisits[0]["WARC-Profile"].endswith("/revisit/identical-payload-digest")
    assert {x["WARC-Type"] for x in heads} == {"response", "revisit", "continuation"}


def test_damaged_records_are_reported_and_cost_no_others(spark, scratch_dir):
    """The damage is made on purpose: one byte of one compressed record, and one header."""
    for file in write(spark, scratch_dir):
        records = members(open(file, "rb").read())
    short = next(at for at, x in enumerate(records) if b"short" in x and b"segment" not in x.lower())
    packed = [gzip.compress(x) for x in records]
    packed[short] = packed[short][:40] + bytes([packed[short][40] ^ 255]) + packed[short][41:]
    folder = os.path.join(scratch_dir, "damaged")
    os.mkdir(folder)
    with open(os.path.join(folder, "a.warc.gz"), "wb") as file:
        file.write(b"".join(packed))
    with open(os.path.join(folder, "b.warc"), "wb") as file:
        file.write(b"".join(x.replace(b"Content-Length: ", b"Content-Length: x") if at == short else x for at, x in enumerate(records) if at in (short, 0)))
        file.write(records[short])
    found = warc.read_archive(spark, folder).collect()
    damaged = [row.damage for row in found if row.damage]
    assert len(damaged) == 2 and {x.rsplit(".", 1)[1] for x in damaged} == {"gz", "warc"}
    assert sorted(len(row.payload) for row in found if row.payload is not None) == sorted([0, 0, 200, 40 * 70, 40 * 117])
    assert not any(row.complete for row in found if row.damage)


def test_report_on_pages_matches_plain_python(spark, scratch_dir):
    rng = random.Random(1)
    texts = [None, "", "é" * 499, "é" * 500, *("".join(rng.choices("abc <>", k=rng.choice([10, 999, 1000, 70_000]))) for _ in range(12))]
    rows = [(at, f"http://h/{at}", rng.choice(texts)) for at in range(80)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(os.path.join(scratch_dir, "pages.parquet"))
    greatest: dict[bytes, int] = {}
    payloads = {key: (text or "").encode() for key, _, text in rows}
    for key, payload in payloads.items():
        greatest[payload] = max(key, greatest.get(payload, key))
    expected = set()
    for key, payload in payloads.items():
        revisit = len(payload) >= 1000 and greatest[payload] != key
        expected.add((key, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", greatest[payload] if revisit else None))
    got = [tuple(row) for row in warc.archived_pages(spark, scratch_dir).collect()]
    assert len(got) == len(rows) and set(got) == expected
