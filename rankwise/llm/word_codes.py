"""Token ids of whole texts from the ids of their distinct words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import count, islice

import numpy as np


def gather(flat: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``flat[begin:begin + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(begins - ends + lengths, lengths) + np.arange(total)]


class WordCodes:
    """Encodes each distinct word once and joins the results.

    ``pattern`` cuts a text into words that the tokenizer treats apart from each other.
    ``encode`` maps a list of words to all their ids in a row, the number of ids of each,
    and one figure for each that callers may need. At most about ``room`` words are
    remembered, after which the memory starts afresh.
    """

    def __init__(self, pattern: str, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]],
                 room: int = 600_000):
        self.cut, self.encode, self.room = re.compile(pattern).findall, encode, room
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)  # numbers new words itself
        self.begins, self.lengths = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.flat, self.figures = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16)
        self.used = 0

    def _put(self, name: str, at: int, values: np.ndarray) -> None:
        have = getattr(self, name)
        if at + len(values) > len(have):
            grown = np.zeros(2 * (at + len(values)), have.dtype)
            grown[:len(have)] = have
            setattr(self, name, have := grown)
        have[at:at + len(values)] = values

    def _learn(self, words: list[str], n: int) -> None:
        ids, lengths, figures = self.encode(words)
        self._put("begins", n, self.used + np.cumsum(lengths) - lengths)
        self._put("lengths", n, lengths)
        self._put("figures", n, figures)
        self._put("flat", self.used, ids)
        self.used += len(ids)

    def learn(self, texts: list[str]) -> list[tuple[list[str], np.ndarray]]:
        """Each text's words, all of them encoded, and their places in ``lengths`` and ``figures``."""
        if len(self.known) > self.room:
            self._clear()
        before = len(self.known)
        try:
            found = [(words, np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
                     for words in map(self.cut, texts)]
            if len(self.known) > before:
                self._learn(list(islice(self.known, before, None)), before)
        except BaseException:
            self._clear()  # words that have a number but no ids yet
            raise
        return found

    def ids(self, places: np.ndarray) -> np.ndarray:
        """The words' ids in order."""
        return gather(self.flat, self.begins[places], self.lengths[places])
