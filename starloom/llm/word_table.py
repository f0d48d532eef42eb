"""Remembers the token ids of words, so that each distinct word is encoded once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given ranges of ``flat``, one after another."""
    ends = np.cumsum(lengths)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class _Places(dict):
    """Numbers words as they are first asked for, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


class WordTable:
    """Ids of known words in one flat array. It forgets all once ``limit`` words are known.

    ``spell`` gives the ids of a list of new words in turn, and how many each has.
    """

    def __init__(self, spell: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self.spell, self.limit = spell, limit
        self.forget()

    def forget(self) -> None:
        self.places = _Places()
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` in turn, and how many each has."""
        if len(self.places) > self.limit:
            self.forget()
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if self.places.new:
            ids, lengths = self.spell(self.places.new)
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.places.new = []
        starts = self.starts[at]
        lengths = self.starts[at + 1] - starts
        return gather(self.ids, starts, lengths), lengths
