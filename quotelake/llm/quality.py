"""Quality rules for documents: a table of thresholds, compiled into one projection.

All measures are built-in SQL functions over the row's own text, so filtering a
corpus is a scan without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.tables import read_table

SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_stop_words n_upper_words n_echo_words n_other_script_words n_unspaced_words".split()
#: Frequent words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for on with as are this by it be a an was from or at "
    "de la le les des et que en un une du pour dans est qui au par sur "
    "der die und das den von zu mit ist im nicht ein eine auf für dem sich "
    "el los las y del se por con para no su lo como más"
).split()
#: Their language codes.
STOP_LANGUAGES = "en eng fr fra fre de deu ger es spa".split()
#: First letters, from and below, of words in other scripts than Latin; the gaps hold punctuation, symbols and emoji.
OTHER_SCRIPTS = (("\u0250", "\u2000"), ("\u2c00", "\ue000"), ("\uf900", "\ufff0"), ("\U00010000", "\U0001f000"), ("\U00020000", "\U00040000"))
#: Those of scripts without spaces between words: Thai to Burmese, Khmer, Chinese and Japanese.
UNSPACED_SCRIPTS = (("\u0e00", "\u10a0"), ("\u1780", "\u1800"), ("\u2e80", "\ua4d0"), ("\uf900", "\ufb00"), ("\U00020000", "\U00040000"))


class Rule(NamedTuple):
    """A document fails if ``part`` per ``whole`` lies outside ``least`` to ``most``.

    The rule leaves out texts with a quarter or more of their words in the
    measure ``unless``, and those known to be in none of the ``languages``.
    """

    name: str
    part: str
    whole: str
    least: float | None
    most: float | None
    unless: str | None = None
    languages: list[str] | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.5, 12.0, unless="n_unspaced_words"),
    Rule("symbols", "n_symbols", "n_words", None, 0.25),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, None, unless="n_other_script_words", languages=STOP_LANGUAGES),
    Rule("upper_case", "n_upper_words", "n_words", None, 0.5),
    Rule("repeated_neighbours", "n_echo_words", "n_words", None, 0.3),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", None, 0.5),
)
BASE_LEAST_WORDS = 20
#: What texts in scripts without spaces between words need instead.
LEAST_UNSPACED_CHARACTERS = 40
BASE_MOST_REPEATED_PERCENT = 30


def _sorted_windows() -> Column:
    """Hash and place of each window, equal hashes side by side; empty when no window repeats."""
    return F.expr(
        """CASE WHEN size(array_distinct(window_hashes)) < size(window_hashes)
            THEN sort_array(transform(window_hashes, (h, i) -> struct(h, i))) ELSE array() END"""
    )


def _repeated_words() -> Column:
    """Words covered by repeated windows: each covers those up to the next one, eight at most."""
    return F.expr(
        f"""aggregate(
            sort_array(transform(filter(sorted_windows, (w, at) ->
                w.h <=> get(sorted_windows, at - 1).h OR w.h <=> get(sorted_windows, at + 1).h), w -> w.i)),
            named_struct('covered', 0L, 'last', -{WINDOW}),
            (a, i) -> named_struct('covered', a.covered + least({WINDOW}, i - a.last), 'last', i),
            a -> a.covered)"""
    )


def _begins_in(word: Column, scripts: tuple[tuple[str, str], ...]) -> Column:
    """Strings compare by code point, so the first letter decides."""
    return (word >= scripts[0][0]) & reduce(or_, [(word >= low) & (word < high) for low, high in scripts])


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures that the rules use; words are runs of characters other than ASCII white space.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in 8-word
    windows that occur twice or more), ``n_lines``, ``n_stop_words``,
    ``n_upper_words`` (two or more letters, none lower-case), ``n_echo_words``
    (equal to the word before), ``n_other_script_words`` (not in Latin letters)
    and ``n_unspaced_words`` (in a script without spaces between words). They
    replace columns of the same name. A null text has no words.
    """
    names = [name for name in docs.columns if name not in MEASURES]
    text = F.coalesce(F.col(text_col), F.lit(""))
    solid = F.translate(text, SPACE, "")
    trimmed = F.btrim(text, F.lit(SPACE))
    out = docs.select(
        F.struct(*names).alias("_row"),
        F.length(solid).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "").alias("lines"),
    )
    out = out.withColumn("word_hashes", F.expr("transform(words, w -> xxhash64(w))"))
    window = ", ".join(f"word_hashes[i + {at}]" for at in range(WINDOW))
    out = out.withColumn(
        "window_hashes",
        F.expr(f"CASE WHEN size(words) < {WINDOW} THEN array() ELSE transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({window})) END"),
    )
    out = out.withColumn("sorted_windows", _sorted_windows())
    out = out.withColumn("other_words", F.filter("words", lambda w: _begins_in(w, OTHER_SCRIPTS)))
    stops = F.array(*[F.lit(x) for x in STOP_WORDS])
    count = lambda found: F.size(found).cast("bigint")
    return out.select(
        "_row.*",
        count("words").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words().alias("n_repeat_words"),
        count("lines").alias("n_lines"),
        count(F.filter("words", lambda w: F.array_contains(stops, F.lower(F.rtrim(w, F.lit(".,;:!?")))))).alias("n_stop_words"),
        count(F.filter("words", lambda w: (F.upper(w) == w) & (F.lower(w) != w) & (F.length(w) > 1))).alias("n_upper_words"),
        count(F.expr("filter(word_hashes, (h, i) -> i > 0 AND h = word_hashes[greatest(i - 1, 0)])")).alias("n_echo_words"),
        count("other_words").alias("n_other_script_words"),
        count(F.filter("other_words", lambda w: _begins_in(w, UNSPACED_SCRIPTS))).alias("n_unspaced_words"),
    )


def _broken(rule: Rule, lang: Column | None) -> Column:
    part, whole = F.col(rule.part), F.col(rule.whole)
    low = F.lit(False) if rule.least is None else part < rule.least * whole
    broken = low if rule.most is None else low | (part > rule.most * whole)
    if rule.unless is not None:
        broken &= 4 * F.col(rule.unless) < F.col("n_words")
    if rule.languages is not None and lang is not None:
        code = F.lower(F.regexp_extract(lang, "^ *([A-Za-z]+)", 1))
        broken &= F.coalesce(code.isin("", *rule.languages), F.lit(True))
    return broken


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES, lang: Column | None = None, unspaced_characters: int | None = None) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names) and ``kept`` to measured documents.

    The base rule rejects texts of fewer than 20 words, or with more than 30 %
    of them in repeated windows; the rule table applies to the others. ``lang``
    holds language codes such as ``en`` or ``pt-BR``. Where it is null or not
    given, texts in Latin letters are held against the stop words. With
    ``unspaced_characters``, texts in scripts without spaces between words need
    that many characters instead of 20 words.
    """
    short = F.col("n_words") < BASE_LEAST_WORDS
    if unspaced_characters is not None:
        short &= (4 * F.col("n_unspaced_words") < F.col("n_words")) | (F.col("word_chars") < unspaced_characters)
    base = short | (100 * F.col("n_repeat_words") > BASE_MOST_REPEATED_PERCENT * F.col("n_words"))
    failed = F.array_compact(F.array(*[F.when(_broken(rule, lang), rule.name) for rule in rules]))
    return measured.withColumns({"base_failed": base, "failed_rules": failed, "kept": ~reduce(or_, [_broken(rule, lang) for rule in rules], base)})


def passing(docs: DataFrame, text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """The documents, with their own columns, that pass every rule.

    Null and empty texts have no words and are rejected; so are texts of fewer
    than 20 words, or than 40 characters where the script has no spaces between
    words. Repeated rows are judged alike. Columns named like a measure are kept as they are.
    """
    measured = measure(docs.select(F.struct(*docs.columns).alias("_document"), F.col(text_col).alias("_text")), "_text")
    judged = judge(measured, lang=None if lang_col is None else F.col("_document")[lang_col], unspaced_characters=LEAST_UNSPACED_CHARACTERS)
    # The optimizer would copy every measure into a plain filter on the verdict, once
    # per use; a filter that also names a row number stays above the projection.
    numbered = judged.select("_document", "kept", F.monotonically_increasing_id().alias("_at"))
    return numbered.filter("kept AND _at >= 0").select("_document.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict for all ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge(measure(docs), lang=F.col("lang")).drop("text", "lang")
