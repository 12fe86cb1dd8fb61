"""Rebuilding conversations from chat logs and rendering them for training.

A chat service logs events, not messages: streamed pieces of text, edits and
regenerated answers. Folding a message's events in sequence gives its final
text. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``delta`` adds to the message; ``edit`` replaces it; ``regenerate`` starts it anew.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
HEADER, END = "### ", "</turn>\n"
TRAINED_ROLE = "assistant"
#: Places where a backslash goes so that no control string is left in a text.
_CONTROL = r"\\|(?<=#)#|(?<=<)/(?=turn>)"


def escape(text: Column) -> Column:
    """Break up control strings: ``###`` and ``</turn>`` cannot occur in the result."""
    return F.regexp_replace(text, _CONTROL, r"\\$0")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into messages: one row per ``conv_id`` and ``message`` with ``role`` and ``text``.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``seq`` (order of events), ``role``, ``kind`` and ``text``. Everything
    before a message's last edit or regeneration is superseded. A null text
    adds nothing, an unknown kind counts as ``delta``, and of repeated events
    each counts. The role is that of the last event with one.

    Events are grouped by message before messages are by conversation, so a
    long conversation is folded by many tasks.
    """
    log = F.sort_array(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    folded = events.groupBy("conv_id", "message").agg(
        log.alias("log"),
        F.max(F.when(F.col("kind").isin(EDIT, REGENERATE), F.col("seq"))).alias("reset"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("last"),
    )
    live = F.filter("log", lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset")))
    text = F.array_join(F.transform(live, lambda e: e["text"]), "")
    return folded.select("conv_id", "message", F.coalesce("last.role", F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation, with the spans that carry loss.

    A turn is ``### role: text</turn>`` and a line end. ``loss_spans`` lists
    start and length, in characters of ``formatted``, of each assistant text.
    """
    role = F.regexp_replace(escape(F.col("role")), ":", r"\\:")
    head, body = F.concat(F.lit(HEADER), role, F.lit(": ")), escape(F.col("text"))
    turns = messages.select("conv_id", "message", (F.col("role") == TRAINED_ROLE).alias("trained"), head.alias("head"), body.alias("body"))
    length = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct("message", F.concat("head", "body", F.lit(END)).alias("turn"), "trained", "start", F.length("body").alias("length"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return grouped.select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss_spans"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Rebuild and render all conversations of an event log; see ``final_messages`` and ``render``."""
    return render(final_messages(events))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a rendered conversation, as an array of structs."""
    turns = F.filter(F.split(formatted, END), lambda t: t != "")
    pattern = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.regexp_extract(t, pattern, 1)).alias("role"),
            unescape(F.regexp_extract(t, pattern, 2)).alias("text"),
        ),
    )


def summarize(rendered: DataFrame) -> DataFrame:
    """Checksums of rendered conversations, read back from their text and loss spans.

    ``turns_sha256`` covers role, line end, text, line end of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss spans.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = rendered.withColumn("turns", read_turns(F.col("formatted"))).withColumn("trained", F.array_join(trained, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
