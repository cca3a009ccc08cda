"""Remembered scores of words, for models that add up or compare words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Words remembered by one task; the memory is emptied when full.
REMEMBERED = 600_000


class WordScores:
    """Rows of numbers for words, worked out once per word by ``score_words``."""

    def __init__(self, score_words: Callable[[list[bytes]], np.ndarray]):
        self.score_words = score_words
        self.place: dict[bytes, int] = {}
        self.rows: np.ndarray | None = None

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """One row per word, in the order given."""
        place = self.place
        new = [w for w in set(words) if w not in place]
        if new:
            if len(place) + len(new) > REMEMBERED:
                place.clear()
                self.rows = None
                new = list(set(words))
            self._remember(new)
        return self.rows[np.fromiter(map(place.__getitem__, words), np.int64, len(words))]

    def _remember(self, new: list[bytes]) -> None:
        """Add rows for new words; the table doubles when full, so few words make it move."""
        found, known = self.score_words(new), len(self.place)
        needed = known + len(new)
        if self.rows is None or needed > len(self.rows):
            wider = np.empty((max(needed, 2 * known), *found.shape[1:]), found.dtype)
            if known:
                wider[:known] = self.rows[:known]
            self.rows = wider
        self.rows[known:needed] = found
        self.place.update(zip(new, range(known, needed)))
