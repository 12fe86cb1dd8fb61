"""Validating and unwrapping raw API responses.

A body is parsed once into Spark's VARIANT type, which keeps the JSON kind of
every value, so validation is exact and stays in the JVM: a good body is a JSON
object whose ``data`` member is an array of objects, each field null or of its
kind. Missing and unknown fields are fine; an empty array is good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.schema import JSON_NAMES, QUOTE_FIELDS, QUOTE_TYPES

OK_STATUS = 200

# JSON value kinds as VARIANT reports them.
_NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,[0-9]+\)|DOUBLE|FLOAT)$"
_WHOLE = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"
_STRING = r"^STRING$"
_BOOLEAN = r"^BOOLEAN$"
_STRING_OR_NUMBER = r"^(STRING|BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,[0-9]+\)|DOUBLE|FLOAT)$"


def json_path(field: str) -> str:
    return f"$['{JSON_NAMES.get(field, field)}']"


def _kind_pattern(field: str) -> str:
    if field == "market_cap":
        return _STRING_OR_NUMBER
    if field == "volume":
        return _WHOLE
    t = QUOTE_TYPES[field].simpleString()
    return {"double": _NUMBER, "boolean": _BOOLEAN, "string": _STRING}[t]


def _field_ok(e: Column, field: str) -> Column:
    # Every mention of the kind looks the field up again, so an absent field counts as JSON null.
    kind = F.coalesce(F.schema_of_variant(F.variant_get(e, json_path(field), "variant")), F.lit("VOID"))
    ok = kind.rlike(f"^VOID$|{_kind_pattern(field)}")
    if field == "volume":
        # a whole number must also fit a bigint
        ok = ok & (F.try_variant_get(e, json_path(field), "bigint").isNotNull() | (kind == "VOID"))
    return ok


def quote_ok(e: Column) -> Column:
    """True when a data element is an object whose known fields are null or of their kind."""
    ok = F.schema_of_variant(e).startswith("OBJECT")
    for field in QUOTE_FIELDS:
        ok = ok & _field_ok(e, field)
    return ok


def whole_json(text: Column) -> Column:
    """The text as a VARIANT, or null unless all of it is one valid JSON value.

    The parser stops after the first value, so the text is parsed as the first
    of two array elements: anything behind the value then spoils the array.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of text"]')))
    complete = F.try_variant_get(pair, "$[1]", "string") == "end of text"
    return F.when(complete, F.try_variant_get(pair, "$[0]", "variant"))


def data_array(body: Column) -> Column:
    """The body's ``data`` member as an array of VARIANT, or null when the body is not
    valid JSON, not an object, or has no ``data`` array."""
    return F.try_variant_get(whole_json(body), "$.data", "array<variant>")


def with_body_check(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_data`` (the parsed data array) and ``good_body``."""
    parsed = responses.withColumn("_data", data_array(F.col(body)))
    good = F.col("_data").isNotNull() & F.forall("_data", quote_ok)
    return parsed.withColumn("good_body", F.coalesce(good, F.lit(False)))


def quarantine(checked: DataFrame, status: str = "status") -> DataFrame:
    """Responses that cannot be loaded: a status other than 200 or a bad body."""
    bad_status = F.col(status).isNull() | (F.col(status) != OK_STATUS)
    out = checked.withColumn("bad_status", bad_status).withColumn("bad_body", ~F.col("good_body"))
    return out.filter(F.col("bad_status") | F.col("bad_body"))


def number_text(e: Column, field: str) -> Column:
    """A JSON number as plain decimal text without trailing zeros (``1.2e3`` gives ``1200``)."""
    given = F.try_variant_get(e, json_path(field), "string")
    plain = F.when(given.rlike("[eE]"), given.try_cast("decimal(38,18)").cast("string")).otherwise(given)
    short = F.when(plain.contains("."), F.rtrim(F.rtrim(plain, F.lit("0")), F.lit("."))).otherwise(plain)
    # Values beyond the decimal type's range or precision stay in exponent form.
    return F.when(short.try_cast("double") == given.try_cast("double"), short).otherwise(given)


def quote_value(e: Column, field: str) -> Column:
    """One quote field from a validated data element, in its declared type.

    ``market_cap`` stays text: a JSON string as given, a JSON number as its
    plain decimal value.
    """
    if field == "market_cap":
        kind = F.schema_of_variant(F.variant_get(e, json_path(field), "variant"))
        text = F.when(kind == "STRING", F.try_variant_get(e, json_path(field), "string")).when(
            kind.rlike(_NUMBER), number_text(e, field)
        )
        return text.alias(field)
    t = QUOTE_TYPES[field].simpleString()
    return F.try_variant_get(e, json_path(field), t).alias(field)


def explode_quotes(checked: DataFrame, keep: list[str], position_as: str = "position", only_good: bool = True) -> DataFrame:
    """One row per element of the data array of every good body, with its 0-based position.

    With ``only_good=False`` the body verdict is not evaluated: callers that
    keep only responses already known to be good (for example those of runs
    that passed their checks) save the per-field validation.
    """
    good = checked.filter(F.col("good_body")) if only_good else checked
    exploded = good.select(*keep, F.posexplode("_data").alias(position_as, "_e"))
    return exploded.select(
        *keep, F.col(position_as).cast("int").alias(position_as), *[quote_value(F.col("_e"), f) for f in QUOTE_FIELDS]
    )


def requested_symbols(symbols: Column) -> Column:
    """The comma-separated symbols of a request, text kept exactly."""
    return F.split(symbols, ",", -1)


def unreturned(checked: DataFrame) -> DataFrame:
    """Per good 200 response, each distinct requested symbol that no data element returned.

    Computed inside each response row (no shuffle)."""
    good = checked.filter(F.col("good_body") & (F.col("status") == OK_STATUS))
    returned = F.transform("_data", lambda e: F.try_variant_get(e, json_path("ticker"), "string"))
    missing = F.array_except(requested_symbols(F.col("symbols")), F.array_compact(returned))
    return good.select("response_id", "run_id", F.explode(missing).alias("symbol"))
