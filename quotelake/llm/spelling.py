"""Grouping spelling variants: words that differ in one letter, and the form each stands for.

The vocabulary is kept as a trie in a table of edges. Search states (word,
position, node, edits) are joined with the edges of their depth, level by level:
a state follows its next letter, or spends its one edit on another letter or on
leaving one out. Of two words one edit apart, the first or the last half is
equal, so that states start in the middle of a word, once in a trie of the
words and once in one of the words reversed, where few words pass through a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.reuse import materialize

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
#: A word stands for a near word that occurs at least this many times as often.
FORM_FACTOR = 2


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Every run of letters in the texts, with A-Z lower-cased: one row of ``id_col`` and ``word`` each.

    Runs of fewer than ``least_letters`` letters are left out. A null text has none.
    """
    runs = docs.select(id_col, F.explode(F.split(text_col, f"[^{LETTERS}]+")).alias("word")).filter(F.length("word") >= least_letters)
    # Words in ASCII, nearly all of them, need no table of letters.
    lowered = F.when(F.octet_length("word") == F.length("word"), F.lower("word")).otherwise(F.translate("word", UPPER, LOWER))
    return runs.withColumn("word", lowered)


def _tries(vocabulary: DataFrame) -> DataFrame:
    """Each word as spelled forwards and backwards, with the depth at which its search starts."""
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("spelled")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("spelled"))))
    return vocabulary.select("id", sides.alias("s")).select("id", "s.*", F.expr("length(s.spelled) div 2").cast("int").alias("start"))


def _edges(tries: DataFrame) -> DataFrame:
    """The edges below nodes that two or more words share, from the middle of each word on.

    ``letter`` is empty where a word ends. An edge that leads to a single word
    has it as ``only``, with a hash of its further letters.
    """
    node = lambda depth: F.xxhash64("side", F.substring("spelled", F.lit(1), depth))
    steps = tries.select("id", "side", "spelled", F.explode(F.sequence("start", F.length("spelled"))).alias("depth"))
    steps = steps.select(
        "depth",
        node(F.col("depth")).alias("node"),
        F.expr("substring(spelled, depth + 1, 1)").alias("letter"),
        F.when(F.col("depth") == F.length("spelled"), F.col("id")).otherwise(node(F.col("depth") + 1)).alias("child"),
        "id",
        F.xxhash64(F.expr("substring(spelled, depth + 2)")).alias("rest"),
    )
    edges = steps.groupBy("depth", "node", "letter", "child").agg(F.count("id").alias("words"), F.min("id").alias("only"), F.min("rest").alias("rest"))
    # A node has at most one edge for each letter, so that the lists stay short.
    nodes = edges.groupBy("depth", "node").agg(F.sum("words").alias("below"), F.collect_list(F.struct("letter", "child", "words", "only", "rest")).alias("edges"))
    return nodes.filter("below > 1").select("depth", "node", F.inline("edges"))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Move every state along the edges of its node; an edge to a single word must spell out the rest."""
    this, after = "substring(spelled, position + 1, 1)", "substring(spelled, position + 2, 1)"
    inside = "edits = 0 AND position < length(spelled)"
    moves = F.expr(
        f"""array(
            CASE WHEN letter = {this} AND (edits = 1 OR {inside}) THEN struct(position + 1 AS position, edits AS edits)
                 WHEN {inside} AND letter <> '' THEN struct(position + 1 AS position, 1 AS edits) END,
            CASE WHEN {inside} AND letter = {after} AND letter <> {this} THEN struct(position + 2 AS position, 1 AS edits) END)"""
    )
    moved = states.join(edges.drop("depth"), "node").select("id", "side", "spelled", "child", "words", "only", "rest", F.explode(moves).alias("m"))
    moved = moved.filter("m IS NOT NULL AND (words > 1 OR m.edits = 1 AND rest = xxhash64(substring(spelled, m.position + 1)))")
    return moved.select("id", "side", "spelled", "m.*", F.col("child").alias("node"), F.when(F.col("words") == 1, F.col("only")).alias("found"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, each in both orders.

    ``vocabulary`` has a unique ``id`` and a distinct ``word``; the result has
    ``id`` and ``near_id``. The search takes one round for each depth at which
    words still share a node.
    """
    tries = materialize(_tries(vocabulary))
    edges = materialize(_edges(tries).repartitionByRange("depth", "node").sortWithinPartitions("depth"))
    states = pairs = None
    for depth in sorted(row.depth for row in edges.select("depth").distinct().collect()):
        begun = tries.filter(F.col("start") == depth).select(
            "id", "side", "spelled", F.col("start").alias("position"), F.lit(0).alias("edits"), F.xxhash64("side", F.substring("spelled", F.lit(1), F.lit(depth))).alias("node")
        )
        states = begun if states is None else states.union(begun)
        moved = materialize(_step(states, edges.filter(F.col("depth") == depth)))
        states = moved.filter("found IS NULL").drop("found")
        found = moved.filter("found IS NOT NULL").select("id", F.col("found").alias("near_id"))
        pairs = found if pairs is None else pairs.union(found)
    if pairs is None:
        return vocabulary.select("id", F.col("id").alias("near_id")).limit(0)
    # Only longer words are searched for shorter ones, so each pair is turned around.
    return pairs.union(pairs.select("near_id", "id")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form_id`` from each ``id`` to the last; every round doubles the steps taken.

    A form occurs twice as often as its word or more, so that few rounds do.
    """
    roots = materialize(forms.select("id", F.col("form_id").alias("root_id")))
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("_further"))
        roots = materialize(roots.join(further, "root_id", "left").select("id", F.coalesce("_further", "root_id").alias("root_id"), F.col("_further").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, word_col: str = "word", least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """The vocabulary of a table of word occurrences, and which word each is a variant of.

    Returns for every word of at least ``least_letters`` letters that occurs
    ``least_occurrences`` times or more: ``word``; ``form``, the most frequent
    word one edit away (of equal ones the first in code-point order) if it occurs
    ``FORM_FACTOR`` times as often, else null; ``root``, where following the
    forms ends; ``n``, its occurrences; ``n_near``, the words one edit away; and
    ``form_n``, the form's occurrences.

    Null and short words are left out, other columns are ignored, and an empty
    table gives no rows.
    """
    counted = words.select(F.col(word_col).alias("word")).filter(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(counted.filter(F.col("n") >= least_occurrences).withColumn("id", F.monotonically_increasing_id()))
    named = lambda prefix: vocabulary.select(*[F.col(name).alias(prefix + name) for name in ("id", "word", "n")])
    pairs = near_words(vocabulary).join(named("near_"), "near_id").join(named(""), "id")
    # Nodes are known by hashes, so the words themselves have the last say.
    pairs = pairs.filter(F.levenshtein("word", "near_word") == 1)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near_word").alias("form"), F.col("near_id").alias("form_id")))
    near = materialize(pairs.groupBy("id", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")).select(
        "id", "n_near", *[F.when(-F.col("best.rank") >= FORM_FACTOR * F.col("n"), column).alias(name) for name, column in
                          (("form", F.col("best.form")), ("form_id", F.col("best.form_id")), ("form_n", -F.col("best.rank")))]
    ))
    roots = _roots(near.filter("form IS NOT NULL")).join(vocabulary.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id")
    return vocabulary.join(near, "id", "left").join(roots.select("id", "root"), "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"
    )
