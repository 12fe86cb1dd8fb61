"""Snapshot hour keys and lineage numbers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A requested process date: 4-digit year, 1- or 2-digit month and day, nothing else.
PROCESS_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Lineage numbers are taken modulo this prime (2^31 - 1).
LINEAGE_MODULUS = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_key(ts: Column | str) -> Column:
    """The hour of a zone-free timestamp written ``yyyy_MM_dd_HH_00``.

    Built from the timestamp's text rather than ``date_format`` so the session
    time zone can never shift the hour. Text order equals time order.
    """
    text = F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 13)
    return F.concat(F.translate(text, "- ", "__"), F.lit("_00"))


def process_date_value(process_date: Column | str) -> Column:
    """The requested date as a DATE, or null when the text is not a valid ``yyyy-M-d`` date."""
    c = _col(process_date)
    parts = F.split(c, "-")
    padded = F.concat_ws(
        "-", parts.getItem(0), F.lpad(parts.getItem(1), 2, "0"), F.lpad(parts.getItem(2), 2, "0")
    )
    return F.when(c.rlike(PROCESS_DATE_PATTERN), padded.try_cast("date"))


def resolve_hour_key(process_date: Column | str, started_at: Column | str) -> tuple[Column, Column]:
    """Resolve a run's snapshot hour: ``(hour_key, key_error)``.

    A null process date means the run clock's hour; a valid date means hour 00
    of that date; anything else is an error and gives a null key.
    """
    pd_col = _col(process_date)
    as_date = process_date_value(pd_col)
    from_date = F.concat(F.translate(as_date.cast("string"), "-", "_"), F.lit("_00_00"))
    key = F.when(pd_col.isNull(), hour_key(started_at)).otherwise(from_date)
    error = pd_col.isNotNull() & as_date.isNull()
    return key, error


def batch_id(token: Column | str) -> Column:
    """Lineage number of a run token: SHA-1 of its text as an unsigned integer, mod 2^31 - 1.

    The 160-bit digest is five 32-bit chunks; since 2^32 = 2 (mod 2^31 - 1) the
    value reduces to 16*c0 + 8*c1 + 4*c2 + 2*c3 + c4, which fits in a bigint.
    """
    digest = F.sha1(_col(token).cast("binary"))
    total = None
    for i, weight in enumerate((16, 8, 4, 2, 1)):
        chunk = F.conv(F.substring(digest, i * 8 + 1, 8), 16, 10).cast("bigint")
        term = chunk * F.lit(weight)
        total = term if total is None else total + term
    return F.pmod(total, F.lit(LINEAGE_MODULUS)).cast("bigint")


def hour_number(ts: Column | str) -> Column:
    """Whole hours of a zone-free timestamp since 1970 began, free of the session's time zone."""
    since = _col(ts).cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    return since.cast("interval hour").cast("bigint")
