"""Column-level building blocks: keys, conversions and alert text."""

from quotelake.functions.convert import (
    day_avg,
    is_missing,
    lenient_bigint,
    parse_time_exact,
    parse_time_tolerant,
    price_percentage,
)
from quotelake.functions.keys import batch_id, hour_key, resolve_hour_key
from quotelake.functions.text import alert_body, shortest_decimal

__all__ = [
    "alert_body",
    "batch_id",
    "day_avg",
    "hour_key",
    "is_missing",
    "lenient_bigint",
    "parse_time_exact",
    "parse_time_tolerant",
    "price_percentage",
    "resolve_hour_key",
    "shortest_decimal",
]
