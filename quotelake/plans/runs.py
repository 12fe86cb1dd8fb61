"""Loads and reports over raw API responses and the runs that requested them.

A load run (``load_runs``) requests quotes in groups of symbols; each request
is one recorded response (``quote_responses``), possibly recorded twice. A run
resolves one snapshot hour key and one lineage number. Two reload rules exist:

* lenient: a run loads only when its hour key resolves and every response has
  status 200 and a good body; it replaces its whole hour with its quotes,
  deduplicated on all fields;
* strict: a run loads when its hour key resolves and no body is bad; per key
  its first quote in request order is kept, incomplete rows are dropped, and it
  replaces only its own (ticker, hour_key) keys.

Runs apply in order of ``started_at`` then ``run_id``, so the final table holds,
per hour (lenient) or per key (strict), the rows of the latest good run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.keys import batch_id, resolve_hour_key
from quotelake.operators import alerts, quality, stats
from quotelake.operators.dedup import dedup_exact, keep_first
from quotelake.operators.enrich import LENIENT, STRICT, table_row_exprs
from quotelake.operators.reload import without_hours, without_keys
from quotelake.operators.reuse import materialize
from quotelake.plans import sql
from quotelake.plans.feed import _ANY_MISSING, _MISSING_LIST, _describe_sql, _table_select
from quotelake.schema import JSON_NAMES, LOAD_NUMERIC_COLUMNS, QUOTE_FIELDS, TABLE_COLUMNS
from quotelake.sources import responses as rsp
from quotelake.sources.fetch import batch_symbols
from quotelake.sources.tables import (
    LOAD_RUNS,
    QUOTE_FEED,
    QUOTE_RESPONSES,
    STOCK_HISTORY,
    WATCHLIST,
    distinct_responses,
    read_table,
)

REQUEST_GROUP_SIZE = 3

# --------------------------------------------------------------------------- building blocks


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load runs with their resolved hour key, key error, lineage number and band validity."""
    return resolve_runs(read_table(spark, folder, LOAD_RUNS))


def resolve_runs(r: DataFrame) -> DataFrame:
    """Resolve each run's hour key, key error, lineage number and band validity."""
    key, error = resolve_hour_key("process_date", "started_at")
    band_ok = (
        F.col("band_low").isNotNull()
        & F.col("band_high").isNotNull()
        & (F.col("band_low") <= F.col("band_high"))
    )
    return r.select(
        "run_id",
        "started_at",
        "band_low",
        "band_high",
        key.alias("hour_key"),
        error.alias("key_error"),
        batch_id("token").alias("batch_id"),
        band_ok.alias("band_ok"),
    )


def checked_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct responses with their parsed data array and body verdict."""
    return rsp.with_body_check(distinct_responses(read_table(spark, folder, QUOTE_RESPONSES)))


def response_quotes(checked: DataFrame, only_good: bool = True) -> DataFrame:
    """One raw quote row per data element of every good body (see ``explode_quotes``)."""
    return rsp.explode_quotes(checked, ["response_id", "run_id", "batch_no", "status", "observed_at"], only_good=only_good)


def good_run_quotes(checked: DataFrame, good: DataFrame, columns: list[str]) -> DataFrame:
    """Quotes of runs that passed their checks. Such runs have only good bodies,
    so the per-field body validation is not repeated here."""
    return response_quotes(checked, only_good=False).join(good.select("run_id", *columns), "run_id")


def run_verdicts(spark: SparkSession, folder: str, checked: DataFrame | None = None) -> DataFrame:
    """Per load run: response counts, quote count and whether each rule lets it load."""
    checked = checked if checked is not None else checked_responses(spark, folder)
    return verdicts_of(runs(spark, folder), checked)


def verdicts_of(resolved_runs: DataFrame, checked: DataFrame) -> DataFrame:
    """Per resolved run: response counts, quote count and whether each rule lets it load."""
    per_run = checked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") != rsp.OK_STATUS).alias("bad_status"),
        F.count_if(~F.col("good_body")).alias("bad_body"),
        F.sum(F.when(F.col("good_body"), F.size("_data")).otherwise(0)).alias("quotes"),
    )
    r = resolved_runs.join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    r = r.select(
        *[c for c in r.columns if c not in ("responses", "bad_status", "bad_body", "quotes")],
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("responses", "bad_status", "bad_body", "quotes")],
    )
    verdicts = r.withColumn(
        "lenient_ok", ~F.col("key_error") & (F.col("bad_status") == 0) & (F.col("bad_body") == 0)
    ).withColumn("strict_ok", ~F.col("key_error") & (F.col("bad_body") == 0))
    # One row per run, consumed by several branches of every load: computed once.
    return materialize(verdicts)


def _run_context(verdicts: DataFrame, rule_ok: str) -> DataFrame:
    return verdicts.filter(F.col(rule_ok)).select("run_id", "hour_key", "batch_id", "started_at", "band_low", "band_high", "band_ok")


def lenient_run_rows(checked: DataFrame, good: DataFrame) -> DataFrame:
    """Per lenient-good run, its stored-table rows: its quotes deduplicated on all
    fields, with the run's hour key, lineage number and start time as load time."""
    quotes = good_run_quotes(checked, good, ["hour_key", "batch_id", "started_at"])
    joined = dedup_exact(quotes, scope=("run_id", "hour_key", "batch_id", "started_at"), first=(), count_as=None)
    return joined.select("run_id", "started_at", *table_row_exprs(LENIENT, F.col("started_at"), F.col("batch_id")))


def strict_first_rows(checked: DataFrame, good: DataFrame) -> DataFrame:
    """Per strict-good run, its first quote per ticker in (batch_no, position) order."""
    quotes = good_run_quotes(checked, good, ["hour_key"])
    return keep_first(quotes, keys=("run_id", "ticker"), order=("batch_no", "position", "response_id"), dropped_as=None)


def strict_run_rows(first: DataFrame, good: DataFrame) -> DataFrame:
    """Per strict-good run, the stored-table rows it loads (first rows without null or NaN fields)."""
    kept = quality.drop_incomplete(first).join(good.select("run_id", "batch_id", "started_at"), "run_id")
    return kept.select("run_id", "started_at", *table_row_exprs(STRICT, F.col("started_at"), F.col("batch_id")))


# --------------------------------------------------------------------------- request side


def symbol_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered watchlist cut into consecutive request groups of three symbols."""
    return batch_symbols(read_table(spark, folder, WATCHLIST), REQUEST_GROUP_SIZE)


def run_keys_and_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Per load run: snapshot hour key (null with key_error on a malformed date), lineage number and band validity."""
    return runs(spark, folder).select("run_id", "hour_key", "key_error", "batch_id", "band_ok")


# --------------------------------------------------------------------------- response checks


def response_status_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per load run: distinct responses, those not status 200, and whether the run may load."""
    resp = distinct_responses(read_table(spark, folder, QUOTE_RESPONSES))
    per_run = resp.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("status") != rsp.OK_STATUS).alias("n_failed"),
    )
    r = read_table(spark, folder, LOAD_RUNS).select("run_id").join(per_run, "run_id", "left")
    return r.select(
        "run_id",
        F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"),
        F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
        (F.coalesce("n_failed", F.lit(0)) == 0).alias("passed"),
    )


def bad_response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that cannot be loaded: a status other than 200 or a malformed body."""
    q = rsp.quarantine(checked_responses(spark, folder))
    return q.select("response_id", "run_id", "status", "bad_status", "bad_body")


def parse_quote_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One raw quote row per data element of every good body, with its position."""
    q = response_quotes(checked_responses(spark, folder))
    return q.select("response_id", "run_id", "batch_no", "status", "position", "observed_at", *QUOTE_FIELDS)


def unreturned_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols a good 200 response was asked for but did not return."""
    return rsp.unreturned(checked_responses(spark, folder))


def union_quote_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Flat feed quotes and status-200 response quotes in one raw table, matched by name."""
    feed_rows = read_table(spark, folder, QUOTE_FEED).select(
        F.lit("feed").alias("source"), "seq", "observed_at", *QUOTE_FIELDS
    )
    resp_rows = (
        response_quotes(checked_responses(spark, folder))
        .filter(F.col("status") == rsp.OK_STATUS)
        .select(F.lit("response").alias("source"), "response_id", "position", "observed_at", *QUOTE_FIELDS)
    )
    both = feed_rows.unionByName(resp_rows, allowMissingColumns=True)
    return both.select("source", "seq", "response_id", "position", "observed_at", *QUOTE_FIELDS)


# --------------------------------------------------------------------------- multi-run loads


def lenient_response_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after applying every lenient-good run in order: each loaded
    hour holds exactly its latest good run's deduplicated rows, possibly none."""
    checked = checked_responses(spark, folder)
    verdicts = run_verdicts(spark, folder, checked)
    good = _run_context(verdicts, "lenient_ok")
    latest = good.groupBy("hour_key").agg(F.max(F.struct("started_at", "run_id")).alias("_w")).select(
        "hour_key", F.col("_w.run_id").alias("run_id")
    )
    winners = good.join(latest.select("run_id"), "run_id")
    rows = lenient_run_rows(checked, winners).drop("run_id", "started_at")
    stored = read_table(spark, folder, STOCK_HISTORY).select(*TABLE_COLUMNS)
    return without_hours(stored, latest.select("hour_key")).unionByName(rows)


def strict_response_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after applying every strict-good run in order: each key
    loaded by some good run holds the row of the latest such run; all other
    stored rows stay, repeats included."""
    checked = checked_responses(spark, folder)
    latest = materialize(strict_latest_rows(checked, runs(spark, folder)))
    stored = read_table(spark, folder, STOCK_HISTORY).select(*TABLE_COLUMNS)
    return without_keys(stored, latest).unionByName(latest)


def strict_latest_rows(checked: DataFrame, resolved_runs: DataFrame) -> DataFrame:
    """Per (ticker, hour_key) loaded by some strict-good run, the row of the latest such run."""
    good = _run_context(verdicts_of(resolved_runs, checked), "strict_ok")
    rows = strict_run_rows(strict_first_rows(checked, good), good)
    payload = [c for c in TABLE_COLUMNS if c not in ("ticker", "hour_key")]
    latest = rows.groupBy("ticker", "hour_key").agg(
        F.max(F.struct("started_at", "run_id", *payload)).alias("_w")
    )
    return latest.select("ticker", "hour_key", *[F.col(f"_w.{c}").alias(c) for c in payload]).select(*TABLE_COLUMNS)


def run_band_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Per lenient-good run with a valid band, the quote furthest above and the one
    furthest below that run's own band, as alert rows."""
    checked = checked_responses(spark, folder)
    good = _run_context(run_verdicts(spark, folder, checked), "lenient_ok").filter("band_ok")
    quotes = good_run_quotes(checked, good, ["hour_key", "band_low", "band_high"])
    out = alerts.price_alerts(quotes, low="band_low", high="band_high", by=("run_id", "hour_key"))
    return out.select("run_id", "hour_key", "side", "ticker", "price", "subject", "body")


def strict_run_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per strict-good run, its first quotes per key that have a null or NaN field."""
    checked = checked_responses(spark, folder)
    good = _run_context(run_verdicts(spark, folder, checked), "strict_ok")
    bad = quality.incomplete_rows(strict_first_rows(checked, good))
    return bad.select("run_id", "response_id", "position", "hour_key", "ticker", "missing")


def strict_run_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per strict-good run that loads rows, summary statistics of its numeric columns."""
    checked = checked_responses(spark, folder)
    good = _run_context(run_verdicts(spark, folder, checked), "strict_ok")
    rows = strict_run_rows(strict_first_rows(checked, good), good)
    return stats.describe(rows, LOAD_NUMERIC_COLUMNS, by=["run_id"]).drop("column_pos")


def run_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per load run: what arrived, what was wrong and what each reload rule would load."""
    checked = checked_responses(spark, folder)
    verdicts = run_verdicts(spark, folder, checked)
    first = strict_first_rows(checked, _run_context(verdicts, "strict_ok"))
    missing = quality.any_missing(first)
    counts = first.groupBy("run_id").agg(
        F.count_if(~missing).alias("strict_rows"), F.count_if(missing).alias("strict_rejected")
    )
    out = verdicts.join(counts, "run_id", "left")
    return out.select(
        "run_id",
        "hour_key",
        "responses",
        "bad_status",
        "bad_body",
        "quotes",
        "lenient_ok",
        "strict_ok",
        F.coalesce("strict_rows", F.lit(0)).cast("bigint").alias("strict_rows"),
        F.coalesce("strict_rejected", F.lit(0)).cast("bigint").alias("strict_rejected"),
    )


# --------------------------------------------------------------------------- expected-rows SQL (DuckDB)

_NUM_KINDS = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _jp(field: str) -> str:
    return f"'$.\"{JSON_NAMES.get(field, field)}\"'"


def _elem_ok() -> str:
    checks = ["json_type(e) = 'OBJECT'"]
    for f in QUOTE_FIELDS:
        k = f"json_type(e, {_jp(f)})"
        if f == "market_cap":
            cond = f"{k} IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
        elif f == "volume":
            cond = f"({k} = 'NULL' OR ({k} IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(e, {_jp(f)}) AS BIGINT) IS NOT NULL))"
        elif f == "is_extended_hours_price":
            cond = f"{k} IN ('NULL', 'BOOLEAN')"
        elif f in ("price", "day_high", "day_low", "day_open", "week_52_high", "week_52_low", "previous_close_price", "day_change"):
            cond = f"{k} IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
        else:
            cond = f"{k} IN ('NULL', 'VARCHAR')"
        checks.append(f"coalesce({cond}, true)")
    return " AND ".join(checks)


def _field_sql(f: str) -> str:
    text = f"json_extract_string(e, {_jp(f)})"
    if f == "market_cap":
        k = f"json_type(e, {_jp(f)})"
        num = f"regexp_replace(CAST(CAST({text} AS DECIMAL(38,6)) AS VARCHAR), '[.]?0+$', '')"
        return f"CASE WHEN {k} = 'VARCHAR' THEN {text} WHEN {k} IN {_NUM_KINDS} THEN {num} END AS {f}"
    if f == "volume":
        return f"CAST({text} AS BIGINT) AS {f}"
    if f == "is_extended_hours_price":
        return f"CAST({text} AS BOOLEAN) AS {f}"
    if f in ("price", "day_high", "day_low", "day_open", "week_52_high", "week_52_low", "previous_close_price", "day_change"):
        return f"CAST({text} AS DOUBLE) AS {f}"
    return f"{text} AS {f}"


_RESP_SQL = (
    "resp AS (SELECT * FROM quote_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at) = 1),\n"
    "parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM resp),\n"
    "checked AS (SELECT *, coalesce(json_type(jb) = 'OBJECT' AND json_type(jb, '$.data') = 'ARRAY' AND "
    f"coalesce(list_bool_and(list_transform(json_extract(jb, '$.data[*]'), lambda e: {_elem_ok()})), true), false) AS good_body FROM parsed),\n"
    "elems AS (SELECT response_id, run_id, batch_no, status, observed_at, unnest(json_extract(jb, '$.data[*]')) AS e, "
    "CAST(unnest(range(0, CAST(json_array_length(jb, '$.data') AS BIGINT))) AS INTEGER) AS position FROM checked WHERE good_body),\n"
    f"quotes AS (SELECT response_id, run_id, batch_no, status, position, observed_at, {', '.join(_field_sql(f) for f in QUOTE_FIELDS)} FROM elems)"
)

_LINEAGE = " + ".join(f"{w} * ('0x' || substr(sha1(token), {i * 8 + 1}, 8))::BIGINT" for i, w in enumerate((16, 8, 4, 2, 1)))

_RUNS_SQL = (
    "runs0 AS (SELECT run_id, started_at, band_low, band_high, process_date,\n"
    f"  CASE WHEN process_date IS NULL THEN {sql.hour_key('started_at')}\n"
    "       WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN strftime(try_cast(split_part(process_date, '-', 1) || '-' || "
    "lpad(split_part(process_date, '-', 2), 2, '0') || '-' || lpad(split_part(process_date, '-', 3), 2, '0') AS DATE), '%Y_%m_%d_00_00') END AS hour_key,\n"
    f"  ({_LINEAGE}) % 2147483647 AS batch_id,\n"
    "  coalesce(band_low IS NOT NULL AND band_high IS NOT NULL AND band_low <= band_high, false) AS band_ok FROM load_runs),\n"
    "runs AS (SELECT *, process_date IS NOT NULL AND hour_key IS NULL AS key_error FROM runs0)"
)

_VERDICTS_SQL = (
    f"{_RESP_SQL},\n{_RUNS_SQL},\n"
    "per_run AS (SELECT run_id, count(*) AS responses, count(*) FILTER (WHERE status <> 200) AS bad_status, "
    "count(*) FILTER (WHERE NOT good_body) AS bad_body, sum(CASE WHEN good_body THEN json_array_length(jb, '$.data') ELSE 0 END) AS quotes "
    "FROM checked GROUP BY run_id),\n"
    "verdicts AS (SELECT r.*, coalesce(p.responses, 0) AS responses, coalesce(p.bad_status, 0) AS bad_status, "
    "coalesce(p.bad_body, 0) AS bad_body, coalesce(p.quotes, 0) AS quotes, "
    "NOT r.key_error AND coalesce(p.bad_status, 0) = 0 AND coalesce(p.bad_body, 0) = 0 AS lenient_ok, "
    "NOT r.key_error AND coalesce(p.bad_body, 0) = 0 AS strict_ok FROM runs r LEFT JOIN per_run p USING (run_id))"
)



_STRICT_SQL = (
    f"{_VERDICTS_SQL},\n"
    "sq AS (SELECT q.*, v.hour_key, v.batch_id, v.started_at FROM quotes q JOIN verdicts v USING (run_id) WHERE v.strict_ok),\n"
    "sfirst AS (SELECT * FROM sq QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY batch_no, position, response_id) = 1),\n"
    f"skept AS (SELECT * FROM sfirst WHERE NOT ({_ANY_MISSING}))"
)

SYMBOL_BATCHES_SQL = """
SELECT CAST(i // 3 AS BIGINT) AS batch_no, string_agg(symbol, ',' ORDER BY pos) AS symbols, CAST(count(*) AS INTEGER) AS n_symbols
FROM (SELECT *, row_number() OVER (ORDER BY pos) - 1 AS i FROM watchlist) GROUP BY 1
"""

RUN_KEYS_AND_LINEAGE_SQL = f"WITH {_RUNS_SQL}\nSELECT run_id, hour_key, key_error, batch_id, band_ok FROM runs"

RESPONSE_STATUS_GATE_SQL = """
WITH resp AS (SELECT DISTINCT response_id, run_id, status FROM quote_responses),
p AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE status <> 200) AS f FROM resp GROUP BY run_id)
SELECT r.run_id, coalesce(p.n, 0) AS n_responses, coalesce(p.f, 0) AS n_failed, coalesce(p.f, 0) = 0 AS passed
FROM load_runs r LEFT JOIN p USING (run_id)
"""

BAD_RESPONSE_QUARANTINE_SQL = f"""
WITH {_RESP_SQL}
SELECT response_id, run_id, status, status <> 200 AS bad_status, NOT good_body AS bad_body
FROM checked WHERE status <> 200 OR NOT good_body
"""

PARSE_QUOTE_RESPONSES_SQL = f"WITH {_RESP_SQL}\nSELECT * FROM quotes"

UNRETURNED_SYMBOLS_SQL = f"""
WITH {_RESP_SQL},
good AS (SELECT * FROM checked WHERE good_body AND status = 200),
req AS (SELECT DISTINCT response_id, run_id, unnest(string_split(symbols, ',')) AS symbol FROM good),
ret AS (SELECT response_id, ticker FROM quotes WHERE status = 200)
SELECT response_id, run_id, symbol FROM req r
WHERE NOT EXISTS (SELECT 1 FROM ret t WHERE t.response_id = r.response_id AND t.ticker = r.symbol)
"""

UNION_QUOTE_SOURCES_SQL = f"""
WITH {_RESP_SQL}
SELECT 'feed' AS source, seq, CAST(NULL AS BIGINT) AS response_id, CAST(NULL AS INTEGER) AS position, observed_at, {sql.FIELDS} FROM quote_feed
UNION ALL
SELECT 'response', NULL, response_id, position, observed_at, {sql.FIELDS} FROM quotes WHERE status = 200
"""

LENIENT_RESPONSE_LOAD_SQL = f"""
WITH {_VERDICTS_SQL},
winners AS (SELECT * FROM verdicts WHERE lenient_ok QUALIFY row_number() OVER (PARTITION BY hour_key ORDER BY started_at DESC, run_id DESC) = 1),
lq AS (SELECT DISTINCT w.run_id, w.hour_key, w.batch_id, w.started_at, {', '.join('q.' + f for f in QUOTE_FIELDS)} FROM quotes q JOIN winners w USING (run_id)),
lrows AS ({_table_select('lq', sql.exact_time, insertion='started_at', lineage='batch_id')})
SELECT {', '.join(TABLE_COLUMNS)} FROM stock_history WHERE hour_key NOT IN (SELECT hour_key FROM winners)
UNION ALL SELECT * FROM lrows
"""

STRICT_RESPONSE_LOAD_SQL = f"""
WITH {_STRICT_SQL},
slatest AS (SELECT * FROM skept QUALIFY row_number() OVER (PARTITION BY ticker, hour_key ORDER BY started_at DESC, run_id DESC) = 1),
srows AS ({_table_select('slatest', sql.tolerant_time, insertion='started_at', lineage='batch_id')})
SELECT {', '.join('s.' + c for c in TABLE_COLUMNS)} FROM stock_history s ANTI JOIN srows k ON s.ticker = k.ticker AND s.hour_key = k.hour_key
UNION ALL SELECT * FROM srows
"""

RUN_BAND_ALERTS_SQL = f"""
WITH {_VERDICTS_SQL},
aq AS (SELECT q.run_id, v.hour_key, q.ticker, q.price, v.band_low, v.band_high FROM quotes q JOIN verdicts v USING (run_id) WHERE v.lenient_ok AND v.band_ok)
SELECT run_id, hour_key, side, ticker, price, subject,
  'Ticker ' || coalesce(ticker, 'None') || ' tiene un valor de ' || CAST(price AS VARCHAR) AS body
FROM (
  SELECT run_id, hour_key, 'SELL' AS side, ticker, price, 'Alert: Precio Alto SELL SELL SELL' AS subject,
    row_number() OVER (PARTITION BY run_id ORDER BY price DESC, ticker ASC NULLS LAST) AS rn
  FROM aq WHERE price > band_high AND NOT isnan(price)
  UNION ALL
  SELECT run_id, hour_key, 'BUY', ticker, price, 'Alert: Precio Bajo BUY BUY BUY ',
    row_number() OVER (PARTITION BY run_id ORDER BY price ASC, ticker ASC NULLS LAST)
  FROM aq WHERE price < band_low AND NOT isnan(price)
) WHERE rn = 1
"""

STRICT_RUN_REJECTS_SQL = f"""
WITH {_STRICT_SQL}
SELECT run_id, response_id, position, hour_key, ticker, {_MISSING_LIST} AS missing FROM sfirst WHERE {_ANY_MISSING}
"""

STRICT_RUN_STATISTICS_SQL = (
    f"WITH {_STRICT_SQL},\nsrows AS ({_table_select('skept', sql.tolerant_time, insertion='started_at', lineage='batch_id', extra='run_id, ')})\n"
    + _describe_sql("srows", LOAD_NUMERIC_COLUMNS, by="run_id")
)

RUN_LOAD_SUMMARY_SQL = f"""
WITH {_STRICT_SQL},
c AS (SELECT run_id, count(*) FILTER (WHERE NOT ({_ANY_MISSING})) AS strict_rows, count(*) FILTER (WHERE {_ANY_MISSING}) AS strict_rejected FROM sfirst GROUP BY run_id)
SELECT v.run_id, v.hour_key, v.responses, v.bad_status, v.bad_body, v.quotes, v.lenient_ok, v.strict_ok,
  coalesce(c.strict_rows, 0) AS strict_rows, coalesce(c.strict_rejected, 0) AS strict_rejected
FROM verdicts v LEFT JOIN c USING (run_id)
"""
