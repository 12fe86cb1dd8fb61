"""Price band breaches and alerts.

A price breaches when it is strictly above the band's high or strictly below
its low; equal, null and NaN prices never breach (Spark ranks NaN above every
number, so it is excluded explicitly).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import BUY_SUBJECT, SELL_SUBJECT, alert_body

SELL = "SELL"
BUY = "BUY"


def _num(x: float | Column | str) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def above(price: Column, high: float | Column | str) -> Column:
    return price.isNotNull() & ~F.isnan(price) & (price > _num(high))


def below(price: Column, low: float | Column | str) -> Column:
    return price.isNotNull() & ~F.isnan(price) & (price < _num(low))


def validate_band(low: float, high: float) -> None:
    if low is None or high is None or low > high:
        raise ValueError(f"invalid price band: low={low!r} high={high!r}")


def breaches(df: DataFrame, low=1.0, high=50.0, price: str = "price", side_as: str = "side") -> DataFrame:
    """Rows priced outside the band, marked SELL (above) or BUY (below)."""
    p = F.col(price)
    side = F.when(above(p, high), F.lit(SELL)).when(below(p, low), F.lit(BUY))
    return df.withColumn(side_as, side).filter(F.col(side_as).isNotNull())


def _ticker_rank(ticker: str) -> list[Column]:
    # Smallest ticker first in code-point order, null ticker last.
    return [F.col(ticker).isNull(), F.col(ticker)]


def highest_breach(df: DataFrame, high=50.0, price: str = "price", ticker: str = "ticker", tie: Sequence[str] = ("seq",)) -> DataFrame:
    """The single row with the highest price above the band, or no row.

    Ties go to the smallest ticker (null last), then ``tie``. Planned as a
    top-1 per partition followed by a merge, never a full sort.
    """
    order = [F.col(price).desc(), F.col(ticker).asc_nulls_last(), *[F.col(t).asc() for t in tie]]
    return df.filter(above(F.col(price), high)).orderBy(*order).limit(1)


def lowest_breach(df: DataFrame, low=1.0, price: str = "price", ticker: str = "ticker", tie: Sequence[str] = ("seq",)) -> DataFrame:
    """The single row with the lowest price below the band, or no row."""
    order = [F.col(price).asc(), F.col(ticker).asc_nulls_last(), *[F.col(t).asc() for t in tie]]
    return df.filter(below(F.col(price), low)).orderBy(*order).limit(1)


def extreme_breach_by(
    df: DataFrame,
    by: Sequence[str],
    side: str,
    bound: float | Column | str,
    carry: Sequence[str],
    tie: Sequence[str],
    price: str = "price",
) -> DataFrame:
    """Per group, the highest price above ``bound`` (SELL) or the lowest below it (BUY).

    The winner is the ``min`` of a struct led by the signed price and then the
    ``tie`` columns, so the aggregation combines partially before the shuffle.
    ``carry`` columns are returned from the winning row.
    """
    p = F.col(price)
    if side == SELL:
        cond, lead = above(p, bound), -p
    else:
        cond, lead = below(p, bound), p
    tie_cols = []
    for t in tie:
        tie_cols.extend(_ticker_rank(t) if t == "ticker" else [F.col(t)])
    tie_cols = [c.alias(f"_t{i}") for i, c in enumerate(tie_cols)]
    packed = F.struct(lead.alias("_lead"), *tie_cols, p.alias("_price"), *[F.col(c).alias(c) for c in carry])
    best = df.groupBy(*by).agg(F.min(F.when(cond, packed)).alias("_best")).filter(F.col("_best").isNotNull())
    return best.select(*by, F.col("_best._price").alias(price), *[F.col(f"_best.{c}").alias(c) for c in carry])


def price_alerts(
    df: DataFrame,
    low=1.0,
    high=50.0,
    by: Sequence[str] = ("hour_key",),
    price: str = "price",
    ticker: str = "ticker",
    sell_subject: str = SELL_SUBJECT,
    buy_subject: str = BUY_SUBJECT,
) -> DataFrame:
    """Up to two alerts per group: SELL for the highest price above the band and
    BUY for the lowest below it, each with a subject and a body.

    ``low`` and ``high`` may be numbers or columns (a per-run band). Ties go to
    the smallest ticker, null last. One grouped pass computes both sides.
    """
    p, t = F.col(price), F.col(ticker)
    sell = F.struct((-p).alias("_lead"), t.isNull().alias("_tnull"), t.alias("ticker"), p.alias("price"))
    buy = F.struct(p.alias("_lead"), t.isNull().alias("_tnull"), t.alias("ticker"), p.alias("price"))
    best = df.groupBy(*by).agg(
        F.min(F.when(above(p, high), sell)).alias("_sell"),
        F.min(F.when(below(p, low), buy)).alias("_buy"),
    )
    sides = F.array(
        F.struct(F.lit(SELL).alias("side"), F.col("_sell.ticker").alias("ticker"), F.col("_sell.price").alias("price"), F.lit(sell_subject).alias("subject")),
        F.struct(F.lit(BUY).alias("side"), F.col("_buy.ticker").alias("ticker"), F.col("_buy.price").alias("price"), F.lit(buy_subject).alias("subject")),
    )
    rows = best.select(*by, F.explode(sides).alias("_a")).filter(F.col("_a.price").isNotNull())
    return rows.select(
        *by,
        F.col("_a.side").alias("side"),
        F.col("_a.ticker").alias("ticker"),
        F.col("_a.price").alias("price"),
        F.col("_a.subject").alias("subject"),
        alert_body(F.col("_a.ticker"), F.col("_a.price")).alias("body"),
    )
