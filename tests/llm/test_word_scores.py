"""Remembered word scores: right rows at any size, without moving the table for every word."""

import numpy as np

from orgpulse.llm import word_scores


def lengths_and_numbers(words):
    return np.array([[len(w), int(w)] for w in words], dtype=float)


def test_new_words_seldom_move_the_table():
    known, tables = word_scores.WordScores(lengths_and_numbers), []
    for n in range(2000):
        known([b"%d" % n])
        if not tables or tables[-1] is not known.rows:
            tables.append(known.rows)
    assert len(tables) <= 12
    assert known([b"7", b"1999", b"7"]).tolist() == [[1, 7], [4, 1999], [1, 7]]


def test_scores_stay_right_when_the_memory_is_emptied(monkeypatch):
    monkeypatch.setattr(word_scores, "REMEMBERED", 10)
    known = word_scores.WordScores(lengths_and_numbers)
    for n in range(50):
        words = [b"%d" % n, b"3", b"%d" % (n + 1)]
        assert known(words).tolist() == lengths_and_numbers(words).tolist()
        assert len(known.place) <= 10
