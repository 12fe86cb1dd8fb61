"""Alert wording."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert subjects and body template of the price alerts, as the original loader words them.
SELL_SUBJECT = "Alert: Precio Alto SELL SELL SELL"
BUY_SUBJECT = "Alert: Precio Bajo BUY BUY BUY "
BODY_TEMPLATE = "Ticker {ticker} tiene un valor de {value}"

# Enough fraction digits to round-trip any double of magnitude 1e-17 or more.
_MAX_FRACTION_DIGITS = 17


def shortest_decimal(c: Column | str) -> Column:
    """Plain decimal text of a double: the fewest fraction digits (at least one) that read back exactly.

    23.45 gives ``23.45`` and 1250 gives ``1250.0``. Values too small for 17
    fraction digits fall back to Spark's own text.
    """
    col = F.col(c) if isinstance(c, str) else c
    candidates = []
    for k in range(1, _MAX_FRACTION_DIGITS + 1):
        text = F.format_string(f"%.{k}f", col)
        candidates.append(F.when(text.try_cast("double") == col, text))
    return F.coalesce(*candidates, col.cast("string"))


def alert_body(ticker: Column | str, price: Column | str, template: str = BODY_TEMPLATE) -> Column:
    """Fill the body template; a null ticker is written ``None``."""
    t = F.col(ticker) if isinstance(ticker, str) else ticker
    head, rest = template.split("{ticker}", 1)
    middle, tail = rest.split("{value}", 1)
    return F.concat(
        F.lit(head), F.coalesce(t, F.lit("None")), F.lit(middle), shortest_decimal(price), F.lit(tail)
    )
