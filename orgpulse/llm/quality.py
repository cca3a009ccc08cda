"""Quality classifier on learned subword embeddings.

Every word stands for itself and its character n-grams, every two words for their
pair.  Each of these has a learned vector, found by hash; a document is the average of
its vectors, and a softmax over it gives the probability of good quality.  Training is
stochastic gradient descent in numpy on a bounded sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from orgpulse.llm.arrow_text import groups_of_rows
from orgpulse.llm.word_scores import WordScores

#: Rows of the vector table for words and n-grams, and as many again for word pairs.
BUCKETS = 1 << 16
#: Lengths of character n-grams, in bytes of UTF-8.
NGRAMS = (3, 4)


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and of their character n-grams, ends marked, with each one's word number."""
    marked = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.cumsum(lengths)[owner] - np.arange(len(marked))
    owners, buckets = [np.arange(len(words))], [(_hashes(words) % np.uint64(BUCKETS)).astype(np.int64)]
    for n in NGRAMS:
        inside = np.flatnonzero(left >= n)
        code = np.full(len(inside), n, dtype=np.uint64)
        for i in range(n):
            code = (code ^ marked[inside + i]) * np.uint64(0x100000001B3)
        owners.append(owner[inside])
        buckets.append(((code ^ (code >> np.uint64(29))) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def pairs(words: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words, given their hashes; a word after itself has its own bucket."""
    mixed = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) >> np.uint64(24)
    buckets = BUCKETS + 1 + (mixed % np.uint64(BUCKETS - 1)).astype(np.int64)
    return np.where(words[:-1] == words[1:], BUCKETS, buckets)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def features(text: bytes) -> np.ndarray:
    """All buckets of a text, repeats included."""
    words = text.split()
    return np.concatenate([subwords(words)[1], pairs(_hashes(words))]) if words else np.empty(0, np.int64)


class QualityModel:
    """One weight for each bucket and a constant: what vectors and softmax come to for two classes."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights.astype(np.float32), constant

    def _score_words(self, words: list[bytes]) -> np.ndarray:
        """Sum of weights and number of buckets of each word, and its hash."""
        owners, buckets = subwords(words)
        sums = np.bincount(owners, self.weights[buckets], len(words))
        return np.stack([sums, np.bincount(owners, minlength=len(words)), _hashes(words)], axis=1)

    def scorer(self) -> WordScores:
        return WordScores(self._score_words)

    def probability(self, text: bytes | None, known: WordScores) -> float:
        """Probability of label 1; a text without words gets what the constant says."""
        words = (text or b"").split()
        if not words:
            return float(1 / (1 + np.exp(-self.constant)))
        rows = known(words)
        after = self.weights[pairs(rows[:, 2].astype(np.uint64))]
        logit = (rows[:, 0].sum() + after.sum(dtype=float)) / (rows[:, 1].sum() + len(after))
        return float(1 / (1 + np.exp(-np.clip(logit + self.constant, -50, 50))))


def train(
    texts: list[bytes], labels: list[int], dimensions: int = 16, epochs: int = 8, rate: float = 20.0, seed: int = 7
) -> QualityModel:
    """Learn bucket vectors and the softmax layer, one document at a time.

    Without examples of both labels every document scores 0.5.
    """
    vectors = np.random.default_rng(seed).uniform(-1, 1, (2 * BUCKETS, dimensions)).astype(np.float32) / dimensions
    layer, constant = np.zeros((dimensions, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(2 * BUCKETS), 0.0)
    examples = []
    for text, label in zip(texts, labels):
        buckets, counts = np.unique(features(text), return_counts=True)
        if len(buckets):
            examples.append((buckets, (counts / counts.sum()).astype(np.float32), label))
    order, steps, step = np.random.default_rng(seed), epochs * len(examples), 0
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            buckets, shares, label = examples[i]
            now = 1 - step / steps
            step += 1
            hidden = shares @ vectors[buckets]
            raw = hidden @ layer + constant
            wrong = np.exp(raw - raw.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            back = layer @ wrong
            layer -= 0.5 * now * np.outer(hidden, wrong)
            constant -= 0.05 * now * wrong
            vectors[buckets] -= rate * now * np.outer(shares, back)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(constant[1] - constant[0]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability of good quality of each whole text; other columns stay.

    Null, empty and wordless texts all get the score of a text about which nothing is known.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.scorer()
        for batch in batches:
            for part, texts in groups_of_rows(batch, text):
                column = pa.array([model.probability(t, known) for t in texts], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, name])

    others = docs.drop(name)
    return others.mapInArrow(score, StructType([*others.schema, StructField(name, DoubleType())]))
