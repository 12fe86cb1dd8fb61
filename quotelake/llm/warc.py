"""Web archives: writing pages as WARC files and reading them back.

A response is stored as an HTTP message in chunked transfer framing. Messages
over a size limit are cut into segments, which may lie in different files; the
reader groups them by their origin's id, puts them in order, verifies the total
length and removes the framing. Of equal large payloads one is stored, and the
other records revisit it. Each record is a gzip member of its own, so that any
record can be read alone and a damaged one costs no other.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.bloom import mark_possible
from quotelake.operators.reuse import materialize
from quotelake.sinks.storage import fresh_dir
from quotelake.sources.tables import read_table

VERSION = "WARC/1.1"
CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_START = b"\x1f\x8b\x08"
GZIP_LEVEL = 6
#: Compressed bytes read at a time while looking for a member's end.
READ_BYTES = 64 << 10
#: Payloads of fewer bytes are stored each time they occur.
LEAST_REVISIT_BYTES = 1000
CHUNK_BYTES = 8 << 10
SEGMENT_BYTES = 32 << 10
#: With segments of bounded size this bounds the size of a file.
RECORDS_PER_FILE = 2000
HTTP_HEAD = CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])


def _slices(data: str, size: int) -> str:
    """SQL for the pieces of a binary column, at most ``size`` bytes each; one empty piece if it is empty."""
    return f"transform(sequence(0, greatest(octet_length({data}) - 1, 0) div {size}), i -> substring({data}, i * {size} + 1, {size}))"


def _joined(pieces: Column) -> Column:
    """Binary pieces put end to end; casts between binary and string keep the bytes."""
    return F.array_join(F.transform(pieces, lambda x: x.cast("string")), "").cast("binary")


def _header(fields: dict[str, Column]) -> Column:
    """Header lines after the version; a field without a value is left out."""
    lines = [F.concat(F.lit(f"{CRLF}{name}: "), value.cast("string")) for name, value in fields.items()]
    return F.concat(F.lit(VERSION), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(CRLF + CRLF))


def _record_id(key: Column, digest: Column) -> Column:
    name = F.coalesce(F.url_encode(key.cast("string")), F.lit(""))
    return F.concat(F.lit("<urn:page:"), name, F.lit(":"), digest, F.lit(">"))


def _compressed(records: Column) -> Column:
    """Each record as a gzip member without its last byte, which is zero.

    A member ends with its size as four bytes, the last of them zero below 16 MB.
    After a longer record an empty member ends so.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            members = [gzip.compress(record, GZIP_LEVEL, mtime=0) for record in batch]
            yield pd.Series([(x if x[-1] == 0 else x + gzip.compress(b"", mtime=0))[:-1] for x in members], dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "binary")(records)


def _with_stored(pages: DataFrame) -> DataFrame:
    """Add ``stored`` to pages that revisit another: the id of the page that keeps their payload.

    It is decided on ids and digests alone. Only pages that may be revisits are
    joined with them, by id, so that many equal payloads spread over all tasks.
    """
    large = pages.filter(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("id", "digest")
    large = materialize(large.filter("id is not null").distinct())
    groups = large.groupBy("digest").agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("ids")).filter("ids > 1").drop("ids")
    revisits = materialize(large.join(groups, "digest").filter("id != stored"))
    marked = mark_possible(pages, "id", revisits.select("id").distinct(), "_possible")
    joined = marked.filter("_possible").join(revisits, ["id", "digest"], "left")
    return marked.filter("NOT _possible").withColumn("stored", F.lit(None).cast(pages.schema["id"].dataType)).unionByName(joined).drop("_possible")


def write_archive(pages: DataFrame, path: str, id_col: str, payload: Column, uri: Column, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one response or revisit record per page to gzip-compressed WARC files in a new folder.

    The files hold standard WARC records under the names that Spark gives to text files.

    Of payloads that are equal and have at least ``LEAST_REVISIT_BYTES``, that
    of the greatest id is stored. A null payload counts as empty, and a record
    with a null URI has no target. Repeated rows give repeated records. A page
    without an id is always stored, as a record whose id has an empty name.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload"), uri.alias("uri"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    pages = _with_stored(pages)
    revisit = F.col("stored").isNotNull()
    chunks = F.transform(
        F.expr(_slices("payload", CHUNK_BYTES)),
        lambda x: F.when(F.octet_length(x) > 0, F.concat(F.hex(F.octet_length(x)).cast("binary"), F.lit(CRLF.encode()), x, F.lit(CRLF.encode()))).otherwise(F.lit(b"")),
    )
    message = F.concat(F.lit(HTTP_HEAD.encode()), _joined(chunks), F.lit(f"0{CRLF}{CRLF}".encode()))
    records = pages.select(
        revisit.alias("revisit"),
        _record_id(F.col("id"), F.col("digest")).alias("record_id"),
        F.when(revisit, _record_id(F.col("stored"), F.col("digest"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("digest"),
        F.regexp_replace("uri", r"[\r\n]", "").alias("uri"),
        F.when(revisit, F.lit(b"")).otherwise(message).alias("message"),
    )
    segments = records.withColumn("total", F.octet_length("message")).select(
        "*", F.posexplode(F.expr(_slices("message", segment_bytes))).alias("at", "block")
    )
    first, split = F.col("at") == 0, F.col("total") > segment_bytes
    last = split & ((F.col("at") + 1) * segment_bytes >= F.col("total"))
    header = _header(
        {
            "WARC-Type": F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response"),
            "WARC-Record-ID": F.when(first, F.col("record_id")).otherwise(F.concat(F.rtrim("record_id", F.lit(">")), F.lit("#"), F.col("at") + 1, F.lit(">"))),
            "WARC-Date": F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.when(first, F.col("digest")),
            "WARC-Refers-To": F.col("refers_to"),
            "WARC-Profile": F.when(F.col("revisit"), REVISIT_PROFILE),
            "WARC-Segment-Number": F.when(split, F.col("at") + 1),
            "WARC-Segment-Origin-ID": F.when(~first, F.col("record_id")),
            "WARC-Segment-Total-Length": F.when(last, F.col("total")),
            "Content-Type": F.when(first & ~F.col("revisit"), "application/http; msgtype=response"),
            "Content-Length": F.octet_length("block"),
        }
    )
    record = F.concat(header.cast("binary"), "block", F.lit((CRLF + CRLF).encode()))
    # The separator is the last byte of each member.
    options = {"lineSep": "\0", "compression": "none", "maxRecordsPerFile": RECORDS_PER_FILE}
    segments.select(_compressed(record).cast("string").alias("value")).write.options(**options).text(path)


def _members(data: bytes) -> Iterator[tuple[int, bytes | None]]:
    """Where each gzip member begins and what it holds, or null for damaged bytes."""
    at = 0
    while at < len(data):
        decoder, parts, end = zlib.decompressobj(31), [], at
        try:
            while not decoder.eof:
                if end >= len(data):
                    raise zlib.error("cut short")
                parts.append(decoder.decompress(data[end : end + READ_BYTES]))
                end = min(len(data), end + READ_BYTES)
            yield at, b"".join(parts)
            at = end - len(decoder.unused_data)
        except zlib.error:
            yield at, None
            after = data.find(GZIP_START, at + 1)
            at = len(data) if after < 0 else after


def _record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that begins at a byte, and where it ends; a ValueError if it is damaged."""
    head = data.index(b"\r\n\r\n", at)
    lines = data[at:head].decode("utf-8", "replace").split(CRLF)
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    end = head + 4 + int(fields.get("content-length", ""))
    if not lines[0].startswith("WARC/") or end < head + 4 or data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("not a whole record")
    return fields | {"block": data[head + 4 : end]}, end + 4


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, compressed or not.

    Damaged bytes give a record of only ``damage``, which says where they begin;
    reading goes on with the next record that is whole.
    """
    packed = data[:2] == GZIP_START[:2]
    for start, member in _members(data) if packed else [(0, data)]:
        at = 0
        if member is None:
            yield {"damage": f"compressed byte {start}"}
            continue
        while at < len(member):
            try:
                record, at = _record(member, at)
                yield record
            except ValueError:
                yield {"damage": f"byte {at} of the member at byte {start}" if packed else f"byte {at}"}
                after = member.find(b"\r\n\r\nWARC/", at)
                at = len(member) if after < 0 else after + 4


def decode_message(message: bytes) -> bytes:
    """The payload of an HTTP message, without its head and chunked transfer framing; a ValueError if that is damaged."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if size < 0 or len(parts[-1]) < size:
            raise ValueError("a chunk is cut short")
        at = end + 2 + size + 2


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole records of all archive files in a folder, segments put together again.

    Returns ``record_id``, ``record_type``, ``uri``, ``digest`` (as declared),
    ``refers_to``, ``damage``, ``complete`` (all segments are there and their
    lengths add up to the declared total) and ``payload`` (null where incomplete,
    or where its framing is damaged). Where a file is damaged, one row says so in
    ``damage``, with the place and the file, and has no other values.
    """
    fields = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "uri": "warc-target-uri",
        "digest": "warc-payload-digest",
        "refers_to": "warc-refers-to",
        "origin": "warc-segment-origin-id",
        "segment": "warc-segment-number",
        "total": "warc-segment-total-length",
        "damage": "damage",
        "block": "block",
    }

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                records = (x | {"damage": f"{x['damage']} of {file}"} if "damage" in x else x for x in parse_records(data))
                rows = [[record.get(name) for name in fields.values()] for record in records]
                yield pd.DataFrame(rows, columns=list(fields), dtype=object)

    def payload(message: bytes | None) -> bytes | None:
        try:
            return None if message is None else decode_message(message)
        except ValueError:
            return None

    def decode(blocks: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for block in blocks:
            yield block.map(payload)

    decode.__annotations__ = {"blocks": Iterator[pd.Series], "return": Iterator[pd.Series]}
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = ", ".join(f"{name} {'binary' if name == 'block' else 'string'}" for name in fields)
    records = files.mapInPandas(parse, schema)

    first = F.col("segment") == "1"
    kept = ["record_type", "uri", "digest", "refers_to"]
    parts = F.array_sort(F.array_distinct(F.collect_list(F.struct(F.col("segment").try_cast("int").alias("segment"), "block"))))
    grouped = records.filter("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[F.max(F.when(first, F.col(name))).alias(name) for name in kept],
        F.max(F.col("total").try_cast("bigint")).alias("total"),
        F.lit(None).cast("string").alias("damage"),
        F.sum(F.when(first, 1).otherwise(0)).alias("copies"),
        parts.alias("parts"),
    )
    # A record that was written more than once comes back as often.
    grouped = grouped.withColumn("copy", F.explode(F.expr("sequence(1L, greatest(copies, 1L))")))
    joined = grouped.withColumn("block", _joined(F.col("parts.block")))
    split = joined.withColumn("complete", (F.octet_length("block") == F.coalesce("total", F.lit(-1))) & (F.col("copies") > 0))
    whole = records.filter("segment is null").withColumn("complete", F.col("damage").isNull())
    columns = ["record_id", *kept, "damage", "complete", "block"]
    both = whole.select(columns).union(split.select(columns))
    decoded = F.pandas_udf(decode, "binary")(F.when(F.col("complete") & (F.col("record_type") != "revisit"), F.col("block")))
    return both.withColumn("payload", decoded).drop("block")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to WARC files in the shared folder and report what reading them gives.

    A revisit has the size and digest of the payload that it refers to.
    """
    path = fresh_dir(spark, "warc")
    write_archive(read_table(spark, folder, "pages"), path, "page_id", F.col("html"), F.col("url"))
    page = lambda c: F.regexp_extract(c, r"^<urn:page:([^:>]*)", 1).try_cast("bigint")
    records = materialize(
        read_archive(spark, path).select(
            "record_id", "record_type", "refers_to", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
        )
    )
    stored = records.filter("record_type = 'response'")
    targets = stored.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(targets, "refers_to", "left")
    return stored.unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
