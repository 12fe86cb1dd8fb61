"""Myers' bit-parallel edit distance over words."""

from __future__ import annotations

from collections.abc import Sequence


class WordPattern:
    """A word sequence to find in longer texts with few inserted, deleted or replaced words."""

    def __init__(self, words: Sequence[str]) -> None:
        self.size = len(words)
        self._places: dict[str, int] = {}
        for at, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << at

    def best_match(self, text: Sequence[str]) -> tuple[int, int]:
        """The least distance to any run of words in ``text``, and the end of the first such run.

        One machine-word operation covers all cells of a column of the distance
        table; Python's integers take patterns of any length.
        """
        full = (1 << self.size) - 1
        last = 1 << self.size >> 1
        up, down, distance = full, 0, self.size
        best = (distance, 0)
        for end, word in enumerate(text, 1):
            equal = self._places.get(word, 0)
            vertical = equal | down
            horizontal = (((equal & up) + up) ^ up) | equal
            more = down | ~(horizontal | up) & full
            less = up & horizontal
            distance += bool(more & last) - bool(less & last)
            more, less = more << 1 & full, less << 1 & full
            up, down = less | ~(vertical | more) & full, more & vertical
            if distance < best[0]:
                best = (distance, end)
        return best
