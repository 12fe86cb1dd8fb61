"""Finding benchmark items inside training documents, small edits included.

An item may differ from its copy in a tenth of its words. Cut into one piece
more than that many edits, at least one piece must be unchanged (the pigeonhole
principle), so an exact multi-pattern search for the pieces finds every
candidate place, and the bit-parallel edit distance confirms or refutes it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.edit_distance import WordPattern
from quotelake.operators.reuse import materialize
from quotelake.sources.tables import read_table

#: Words that may differ between an item and its copy, in percent of the item's words.
EDIT_PERCENT = 10
#: Benchmark text searched for at once; more items take further passes over the documents.
BLOCK_BYTES = 4 << 20
LEAK = "array<struct<item_id:string, item_words:int, edits:int, end_word:int>>"


def plain_words(text: str | None) -> list[str]:
    """Lower-case letters and digits; case, punctuation and spacing don't hide a copy."""
    return re.findall(r"\w+", (text or "").lower())


def _pieces(size: int, edits: int) -> Iterator[tuple[int, int]]:
    """Bounds of ``edits + 1`` pieces of nearly equal length."""
    cuts = [size * at // (edits + 1) for at in range(edits + 2)]
    return zip(cuts, cuts[1:])


class ItemSearch:
    """Finds a block of benchmark items, given as (id, text), in documents."""

    def __init__(self, items: list[tuple[str, str]]) -> None:
        self._items = []
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            words = plain_words(text)
            if not words:
                continue
            edits = len(words) * EDIT_PERCENT // 100
            for low, high in _pieces(len(words), edits):
                places[f" {' '.join(words[low:high])} "].append((len(self._items), low))
            self._items.append((item_id, WordPattern(words), edits))
        self._pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self._pieces.add_word(piece, (len(piece), where))
        self._pieces.make_automaton()

    def leaks(self, text: str | None) -> list[dict]:
        """Each item found in the text, with its least number of edits and where that copy ends."""
        if not self._items:
            return []
        words = plain_words(text)
        joined = f" {' '.join(words)} "
        starts: dict[int, set[int]] = defaultdict(set)
        word = seen = 0
        for end, (length, where) in self._pieces.iter(joined):
            begin = end - length + 1
            word += joined.count(" ", seen, begin) if begin >= seen else -joined.count(" ", begin, seen)
            seen = begin
            for item, low in where:
                starts[item].add(word - low)
        found = []
        for item, places in starts.items():
            item_id, pattern, edits = self._items[item]
            best, low, high = (edits + 1, 0), None, None
            for start in [*sorted(places), None]:
                if high is not None and (start is None or start - edits > high):
                    distance, end = pattern.best_match(words[low:high])
                    best = min(best, (distance, low + end))
                    low = None
                if start is not None:
                    low = max(0, start - edits) if low is None else low
                    high = start + pattern.size + edits
            if best[0] <= edits:
                found.append({"item_id": item_id, "item_words": pattern.size, "edits": best[0], "end_word": best[1]})
        return found


def leaks_column(items: list[tuple[str, str]], text: Column) -> Column:
    """The benchmark items of one block that occur in ``text``."""

    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = ItemSearch(items)
        for batch in texts:
            yield batch.map(search.leaks)

    find.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(find, LEAK)(text)


def item_blocks(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES``, one at a time on the driver."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for at in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == at)
        yield [(row["item"], row["text"]) for row in block.collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every benchmark item that a document contains with at most a tenth of its words edited.

    Returns one row per document and item: ``id_col``, ``item_id`` (as text),
    ``item_words``, ``edits`` and ``end_word`` (words of the document up to the
    copy's end). Clean documents give no row.

    Null or empty texts contain nothing, and items without words match nothing.
    Items of fewer than ten words must be found as they are; very short ones may
    be everyday phrases, which ``item_words`` tells apart. Repeated documents are reported as
    often as they occur, an item that is listed twice once for each listing.
    """
    found = None
    for items in item_blocks(benchmark):
        rows = docs.select(id_col, F.inline(leaks_column(items, F.col(text_col))))
        found = rows if found is None else found.union(rows)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    for at, items in enumerate(item_blocks(benchmark)):
        docs = (materialize(docs) if at else docs).filter(F.size(leaks_column(items, F.col(text_col))) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``benchmark`` items all ``documents`` contain, and with how many edits."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
