"""Mining collocations: phrases whose words occur together far more often than apart.

Phrases form a weighted graph: each place of a text is an edge, the longest
phrase from there on, and edges that overlap meet in the phrase they share. The
edges alone are counted over the corpus. A shorter phrase is a node, whose count
is the flow through it: the edges that begin with it, plus those that end with
it because the piece of text does. Where all of a node's flow passes through one
longer phrase, the two lie on one unbranched path and only the longer is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.shingles import STEP, mix64
from quotelake.operators.reuse import materialize
from quotelake.sources.tables import read_table

MOST_WORDS = 5
LEAST_COUNT = 100
REPORTED = 2000
#: Phrases end at these characters; each is read as a stop.
STOPS = b".,;:!?\n\x0b\x0c\r"
STOP = xxhash.xxh64_intdigest(b".")
PLAIN = bytes.maketrans(STOPS + b"\t", b"." * len(STOPS) + b" ")
#: Bytes of text worked on at once, and hashes gathered before they are counted.
CHUNK_BYTES = 1 << 20
GATHERED = 1_000_000
#: Hashes are cut to this many bits to be counted, and to that many in the filter sent to all tasks (8 MB).
COUNTED_BITS, FILTER_BITS = 36, 26
#: Parts in which each language's phrases are ranked first.
RANKED_PARTS = 64


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """The batch's words and stops, language by language, with their hashes."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
        if text:
            texts.setdefault(lang, []).append(text.encode().lower().translate(PLAIN))
    for lang, parts in texts.items():
        data, low = b".".join(parts), 0
        while low < len(data):
            # No phrase spans a stop, so that long texts can be cut at one.
            high = data.find(b".", low + CHUNK_BYTES)
            high = len(data) if high < 0 else high
            words = data[low:high].replace(b".", b" . ").split()
            low = high + 1
            if words:
                yield lang, words, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _after(values: np.ndarray, places: int) -> np.ndarray:
    """Each place's value ``places`` further on; zero beyond the end."""
    return np.concatenate([values[places:], np.zeros(min(places, len(values)), values.dtype)])


def _pairs_and_triples(lang: str, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the two and of the three words from each place on, and where a piece has as many."""
    word = hashes != np.uint64(STOP)
    two = word & _after(word, 1)
    pairs = mix64((hashes ^ np.uint64(xxhash.xxh64_intdigest(lang))) * STEP + _after(hashes, 1))
    triples = mix64(pairs * STEP + _after(hashes, 2))
    return pairs, two, triples, two & _after(word, 2)


def _frequent_filter(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for each hash of two or three words that may occur ``least`` times.

    Different phrases can share a hash or a bit, which lets rare phrases
    through but holds no frequent one back. The filter has one size for all inputs.
    """
    shift = np.uint64(64 - COUNTED_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(gathered), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])

        for batch in batches:
            for lang, _, hashes in _chunks(batch):
                pairs, two, triples, three = _pairs_and_triples(lang, hashes)
                gathered += [pairs[two] >> shift, triples[three] >> shift]
                size += 2 * len(hashes)
                if size > GATHERED:
                    yield counted()
                    gathered, size = [], 0
        if gathered:
            yield counted()

    frequent = texts.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    place = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return out.view(np.uint64)


def _edges(texts: DataFrame, least: int) -> DataFrame:
    """The longest phrase from each place on, counted: ``lang``, ``phrase``, ``words`` and ``n``.

    A phrase also ends where going on would make it too rare to be reported.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(_frequent_filter(texts, least))
    shift, mask = np.uint64(64 - COUNTED_BITS), np.uint64((1 << FILTER_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value

        def may_be_frequent(hashes: np.ndarray) -> np.ndarray:
            place = (hashes >> shift) & mask
            return bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) == 1

        for batch in batches:
            for lang, words, hashes in _chunks(batch):
                pairs, two, triples, three = _pairs_and_triples(lang, hashes)
                goes_on = two & may_be_frequent(pairs)
                whole = three & may_be_frequent(triples)
                sizes, keys = np.ones(len(words), np.int64), hashes
                for size in range(2, MOST_WORDS + 1):
                    sizes += goes_on
                    keys = np.where(goes_on, mix64(keys * STEP + _after(hashes, size - 1)), keys)
                    goes_on &= _after(whole, size - 2)
                places = np.flatnonzero(hashes != np.uint64(STOP))
                _, first, counts = np.unique(keys[places], return_index=True, return_counts=True)
                places = places[first]
                sizes = sizes[places]
                phrases = [b" ".join(words[at : at + size]) for at, size in zip(places.tolist(), sizes.tolist())]
                columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    found = texts.mapInArrow(run, "lang string, phrase string, words int, n bigint")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _nodes(edges: DataFrame) -> DataFrame:
    """How often each phrase occurs: the flow of the edges that begin with it, itself included."""
    begins = edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(1), "words")).alias("words"))
    return begins.groupBy("lang", F.expr("substring_index(phrase, ' ', words)").alias("phrase"), "words").agg(F.sum("n").alias("a"))


def _branching(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that only occur within one and the same longer phrase."""
    within = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))
    longer = phrases.filter("words > 2").select("lang", F.explode(within).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    joined = phrases.filter("words > 1").join(longer, ["lang", "phrase"], "left")
    return joined.filter("most IS NULL OR most < a").drop("most")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, most: int = REPORTED) -> DataFrame:
    """Each language's ``most`` best phrases of two to five words that occur ``least`` times or more.

    Phrases lie between stops, line ends included, with A-Z lower-cased. A
    phrase of count ``a``, cut into two parts that occur ``l`` and ``r`` times
    among the language's ``n`` words, scores ``floor(1000 * a * n / (l * r))``;
    the cut with the lowest score counts, of equal ones the first. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts without a language count as ``und``, null and empty texts have no
    words, repeated rows count each time, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    edges = materialize(_edges(texts, least))
    counts = materialize(_nodes(edges).filter(F.col("a") >= least))
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    cuts = _branching(counts).select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    wide = lambda name: f"CAST({name} AS DECIMAL(18, 0))"
    score = F.expr(f"({wide('a')} * 1000 * {wide('n')}) div ({wide('l')} * {wide('r')})")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w"))
    scored = weakest.select("lang", "phrase", "a", "w.l", "w.r", "n", "w.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranking parts first keeps a large language from being sorted in one task.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*best)
    leading = scored.withColumn("rank", F.row_number().over(parts)).filter(F.col("rank") <= most)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).filter(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all ``documents``, language by language."""
    return collocations(read_table(spark, folder, "documents"))
