"""Reusable DuckDB SQL fragments for the expected-rows queries."""

from quotelake.schema import QUOTE_FIELDS

FIELDS = ", ".join(f'"{f}"' for f in QUOTE_FIELDS)

HOUR_KEY = "strftime({ts}, '%Y_%m_%d_%H_00')"

EXACT_TIME = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{1,6}}') "
    "THEN try_cast({x} AS TIMESTAMP) END"
)
TOLERANT_TIME = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,6}})?)?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
    "THEN try_cast(regexp_replace({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP) END"
)
BIGINT_OF_TEXT = "try_cast(trunc(try_cast({x} AS DECIMAL(38,18))) AS BIGINT)"

# A double NaN test that is false for null.
MISSING = {
    "double": "({x} IS NULL OR isnan({x}))",
    "other": "({x} IS NULL)",
}


def exact_time(x: str) -> str:
    return EXACT_TIME.format(x=x)


def tolerant_time(x: str) -> str:
    return TOLERANT_TIME.format(x=x)


def bigint_of_text(x: str) -> str:
    return BIGINT_OF_TEXT.format(x=x)


def hour_key(ts: str) -> str:
    return HOUR_KEY.format(ts=ts)
