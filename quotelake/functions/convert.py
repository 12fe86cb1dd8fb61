"""Type conversions and derived measures of a quote.

All conversions return null on junk instead of failing, whatever the session's
ANSI setting, and never consult the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict time text: yyyy-MM-ddTHH:mm:ss with 1 to 6 fraction digits.
EXACT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}\z"

# Tolerant time text: a date, optionally T or a space and HH:mm, optional :ss and
# up to 6 fraction digits, then optionally a Z or +hh:mm / -hh:mm suffix.
TOLERANT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_exact(c: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.f`` (1 to 6 fraction digits); anything else, or an invalid date, is null."""
    text = _col(c)
    return F.when(text.rlike(EXACT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time_tolerant(c: Column | str) -> Column:
    """Parse any of the tolerant ISO forms; a zone suffix is dropped, never applied."""
    text = _col(c)
    local = F.regexp_replace(text, ZONE_SUFFIX_PATTERN, "")
    return F.when(text.rlike(TOLERANT_TIME_PATTERN), local.try_cast("timestamp_ntz"))


def lenient_bigint(c: Column | str) -> Column:
    """Read text as a decimal number (plain or exponent form), truncated toward zero.

    Junk, empty text and values outside the bigint range give null.
    """
    # A plain number loses its fraction as text: a decimal type would round a long one up.
    whole = F.regexp_replace(_col(c).cast("string"), r"^(\s*[+-]?[0-9]+)[.][0-9]*(\s*)\z", "$1$2")
    return whole.try_cast("decimal(38,18)").try_cast("bigint")


def price_percentage(price: Column | str) -> Column:
    """The price times 100, as the stored table defines it."""
    return _col(price) * F.lit(100.0)


def day_avg(high: Column | str, low: Column | str) -> Column:
    """Midpoint of the day's high and low; null if either is null."""
    return (_col(high) + _col(low)) / F.lit(2.0)


def is_missing(c: Column | str, is_double: bool) -> Column:
    """True when a value is null, or NaN for a double column."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if is_double else col.isNull()
