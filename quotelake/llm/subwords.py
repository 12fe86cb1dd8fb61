"""SentencePiece encoding by backtracking over longest matches, and decoding.

Byte-pair encoding merges the best-scored neighbours first, which looks at a
text again and again. The same pieces come out of one pass from left to right:
take the longest piece that an Aho-Corasick search finds at the current place,
keep it if merging it anew together with the piece before gives those two pieces
again, else try the next shorter one, and go back one piece where none fits. A
bit per place remembers where no encoding can go on, so that no place fails twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Bytes of stretches and ids that a Python worker remembers; the memory is cleared when it is full.
REMEMBERED_BYTES = 256 << 20
#: What one remembered stretch takes besides its text and ids.
ENTRY_BYTES = 250
#: Characters of text encoded before their rows are handed on.
ROWS_CHARACTERS = 4 << 20


class PieceEncoder:
    """Encodes texts exactly as a SentencePiece model of the merging kind does.

    For models that leave texts as they are but for a space in front, spell
    unknown characters as bytes, and whose pieces hold no space after another
    character and are not user-defined.
    """

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        ids = [i for i in range(self.model.get_piece_size()) if not any(test(i) for test in special)]
        self._ids = {self.model.id_to_piece(i): i for i in ids}
        self._scores = {piece: self.model.get_score(i) for piece, i in self._ids.items()}
        self._joined = {piece[at : at + 2] for piece in self._ids for at in range(len(piece) - 1)}
        if any(pair[1] == SPACE != pair[0] for pair in self._joined):
            raise ValueError(f"{path} has pieces that go on after a space")
        self._search = ahocorasick.Automaton()
        for piece in self._ids:
            # A piece that merging never arrives at can't be part of an encoding.
            if len(piece) > 1 and self._merge(piece) == [piece]:
                self._search.add_word(piece, len(piece))
        self._search.make_automaton()
        self._fits: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best-scored neighbours, the left ones first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart when their text is merged anew."""
        if left[-1] + right[0] not in self._joined:
            return True
        fits = self._fits.get((left, right))
        if fits is None:
            fits = self._fits[left, right] = self._merge(left + right) == [left, right]
        return fits

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text whose spaces are already marked; unknown characters stand alone."""
        lengths = [[1] for _ in text]
        for end, length in self._search.iter(text):
            lengths[end - length + 1].append(length)
        found: list[str] = []
        chosen: list[int] = []
        failed = bytearray(len(text) // 8 + 1)
        at, untried = 0, None
        while at < len(text):
            for choice in reversed(range(len(lengths[at]) if untried is None else untried)):
                end = at + lengths[at][choice]
                if not failed[end >> 3] >> (end & 7) & 1 and (not found or self._compatible(found[-1], text[at:end])):
                    found.append(text[at:end])
                    chosen.append(choice)
                    at, untried = end, None
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(found.pop())
                untried = chosen.pop()
        return found

    def _stretches(self, text: str) -> Iterator[str]:
        """Cut where no piece holds both neighbours, since nothing is merged across."""
        low = 0
        for at in range(1, len(text)):
            if text[at - 1 : at + 1] not in self._joined:
                yield text[low:at]
                low = at
        yield text[low:]

    def _encode_stretch(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(text):
            known = self._ids.get(piece)
            ids.extend([known] if known is not None else [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()])
        return np.array(ids, "<i4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        return b"".join([self._remember(part, self._encode_stretch) for part in self._stretches(word)])

    def _remember(self, text: str, encode: Callable[[str], bytes]) -> bytes:
        """The ids of a stretch or word, encoded at its first use only."""
        ids = self._known.get(text)
        if ids is None:
            ids = encode(text)
            self._bytes += 4 * len(text) + len(ids) + ENTRY_BYTES
            if self._bytes > REMEMBERED_BYTES:
                self._known.clear()
                self._fits.clear()
                self._bytes = 0
            self._known[text] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text without begin or end; null and empty texts have none."""
        if not text:
            return np.empty(0, "<i4")
        words = WORD.findall(SPACE + text.replace(" ", SPACE))
        known = self._known
        return np.frombuffer(b"".join([known.get(word) or self._remember(word, self._encode_word) for word in words]), "<i4")


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, which remembers words from task to task."""
    return PieceEncoder(path)


def encoded(docs: DataFrame, model_path: str, text_col: str = "text", ids_as: str = "ids", decoded_as: str = "decoded") -> DataFrame:
    """Add the ids of each text, ended by the model's end id, and the text decoded from them.

    Both are as the sentencepiece library gives them: a null or empty text has
    the end id alone and decodes to an empty text, and a ``\u2581`` in a text
    decodes to a space. Repeated rows are encoded alike, an empty table gives no
    rows, and columns already named like the new ones are replaced.
    """
    own = [name for name in docs.columns if name not in (ids_as, decoded_as)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        end = np.array([encoder.model.eos_id()], "<i4")
        for batch in batches:
            texts = batch["text"].to_pylist()
            low = 0
            while low < len(texts):
                ids: list[np.ndarray] = []
                size = 0
                while low + len(ids) < len(texts) and size < ROWS_CHARACTERS:
                    text = texts[low + len(ids)]
                    ids.append(np.concatenate([encoder.encode(text), end]))
                    size += len(text or "")
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                decoded = pa.array([encoder.model.decode(x.tolist()) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([batch["row"].slice(low, len(ids)), lists, decoded], ["row", "ids", "decoded"])
                low += len(ids)

    rows = docs.select(F.struct(*own).alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(run, f"row {kind}, ids array<int>, decoded string")
    return found.select("row.*", F.col("ids").alias(ids_as), F.col("decoded").alias(decoded_as))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of the ids of all ``documents`` and of the texts decoded from them.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encoded(docs, path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
