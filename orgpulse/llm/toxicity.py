"""Toxicity classifier: a support vector machine on a gapped-subsequence string kernel.

The kernel compares two words by the letter triples that both hold in the same order,
with weight halved for each letter skipped between them, so an insult with inserted,
dropped or swapped-in characters stays close to itself.  Look-alike digits and signs
count as the letters that they stand for.  A few hundred landmark words span the
machine's space (the Nyström method).  A sentence scores as its worst word; a document is judged
by its few worst words, as one alone may be chance.

Training sentences take their document's label.  Every sentence of a clean document is
clean; of a toxic document, the sentence that scores highest is taken as toxic.  The
machine is trained again a few times with these and with the clean words that it took
for toxic ones.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from orgpulse.llm.arrow_text import groups_of_rows
from orgpulse.llm.word_scores import WordScores

#: Signs often written for letters.
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
#: Code of a word's end; 0 is a sign that matches nothing, 1 to 26 are the letters a to z.
#: Letters of other scripts have higher codes, and their triples are spread over the same range.
EDGE = 27
TRIPLES = 28**3
#: Characters of a word that are compared at once; longer words are read in windows.
WIDTH = 16
#: Skipped characters beyond which a triple does not count.
MAX_SKIPPED = 3
#: Words by which a document is judged.
WORST = 3
#: Ends of sentences.
SENTENCE_END = re.compile(rb"[.!?]+\s|\n")


#: Signs around a word that don't belong to it.
AROUND = b".,;:!?\"'()#%&*|"


@lru_cache(100_000)
def _letter(char: str) -> int:
    char = LOOK_ALIKES.get(char, char)
    base = unicodedata.normalize("NFKD", char)[:1].lower()
    if "a" <= base <= "z":
        return ord(base) - 96
    return EDGE + ord(base) if base.isalpha() else 0


#: Letters that stand alone, four or more in a row.
SPACED_OUT = re.compile(rb"(?<!\S)(?:[A-Za-z0-9@$!] ){3,}[A-Za-z0-9@$!](?!\S)")


def written_words(text: bytes) -> list[bytes]:
    """Words of a text; one that is spaced out, letter by letter, is put together."""
    return SPACED_OUT.sub(lambda run: run[0].replace(b" ", b""), text).split()


def letters(word: bytes) -> list[list[int]]:
    """Letter codes of a word with its ends marked, in overlapping windows if it is long."""
    text = word.strip(AROUND).decode("utf-8", "replace")
    codes = [EDGE, *map(_letter, text), EDGE]
    if len(codes) <= WIDTH:
        return [codes]
    return [codes[i : i + WIDTH] for i in range(0, len(codes) - WIDTH // 2, WIDTH // 2)]


@lru_cache(None)
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all triples within a word of this length, and their weights."""
    found = [t for t in combinations(range(length), 3) if t[2] - t[0] - 2 <= MAX_SKIPPED]
    places = np.array(found, dtype=np.int64).reshape(-1, 3)
    return places, 0.5 ** (places[:, 2] - places[:, 0] - 2)


def triples(words: list[list[int]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word numbers, triple codes, weights) for words of the same length at a time.

    Weights of a word have length one, so the kernel of two words is their shared weight.
    """
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        which = np.flatnonzero(lengths == length)
        places, weights = _places(int(length))
        for at in range(0, len(which), 4096):
            rows = which[at : at + 4096]
            codes = np.array([words[i] for i in rows], dtype=np.int64)
            a, b, c = (codes[:, places[:, k]] for k in range(3))
            own = np.where((a > 0) & (b > 0) & (c > 0), weights, 0.0)
            own /= np.maximum(np.sqrt((own**2).sum(axis=1, keepdims=True)), 1e-9)
            yield rows, ((a * 28 + b) * 28 + c) % TRIPLES, own


def all_windows(words: list[bytes]) -> tuple[list[list[int]], np.ndarray]:
    """The windows of all words, and the number of the word that each belongs to."""
    windows = [letters(w) for w in words]
    return [w for each in windows for w in each], np.repeat(np.arange(len(words)), [len(w) for w in windows])


def kernel_vectors(words: list[bytes]) -> np.ndarray:
    """Dense triple weights of the windows of a few words."""
    windows, _ = all_windows(words)
    dense = np.zeros((len(windows), TRIPLES), dtype=np.float32)
    for rows, codes, own in triples(windows):
        np.add.at(dense, (np.repeat(rows, codes.shape[1]), codes.ravel()), own.ravel())
    return dense


class ToxicityModel:
    """The machine's weight for each letter triple, with the landmarks summed up, and the
    weights of a document's worst words and a constant."""

    def __init__(self, weights: np.ndarray, document: np.ndarray):
        self.weights, self.document = weights.astype(np.float32), document

    def _score_words(self, words: list[bytes]) -> np.ndarray:
        windows, owner = all_windows(words)
        found = np.zeros(len(owner))
        for rows, codes, own in triples(windows):
            found[rows] = (self.weights[codes] * own).sum(axis=1)
        best = np.full(len(words), -np.inf)
        np.maximum.at(best, owner, found)
        return best

    def scorer(self) -> WordScores:
        return WordScores(self._score_words)

    def probability(self, text: bytes | None, known: WordScores) -> float:
        """Probability that a text is toxic; zero for a text without words."""
        words = written_words(text or b"")
        if not words:
            return 0.0
        logit = worst_scores(known(words)) @ self.document[:-1] + self.document[-1]
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def worst_scores(scores: np.ndarray) -> np.ndarray:
    """The highest different scores, falling; -1 where there are too few."""
    top = np.unique(scores)[::-1][:WORST]
    return np.maximum(np.r_[top, np.full(WORST - len(top), -1.0)], -1.0)


def train(
    texts: list[bytes], labels: list[int], landmarks: int = 400, clean_words: int = 20_000, rounds: int = 6,
    common: float = 0.02, penalty: float = 1e-3, seed: int = 7,
) -> ToxicityModel:
    """Train on the sentences of labelled documents.

    At first ``clean_words`` of the clean documents' words, drawn at random, are held against the toxic
    ones; in every round up to a tenth as many that were taken for toxic join them.  Long
    words are learnt in the windows in which they are scored.  Without examples of both labels no document counts as toxic.
    """
    nothing = ToxicityModel(np.zeros(TRIPLES), np.r_[np.zeros(WORST), -50.0])
    if len(set(labels)) < 2:
        return nothing
    toxic = [[_words(s) for s in SENTENCE_END.split(t)] for t, y in zip(texts, labels) if y]
    clean = set().union(*(_words(t) for t, y in zip(texts, labels) if not y))
    bad = Counter(w for sentences in toxic for w in set().union(*sentences))
    # Words that clean documents lack and many toxic ones hold, by their number.
    odds = {w: n for w, n in bad.items() if w not in clean and n >= max(3, common * len(toxic))}
    marked = [w for w, _ in sorted(odds.items(), key=lambda x: (-x[1], x[0]))]
    rng = np.random.default_rng(seed)
    usual = sorted(clean)
    negatives = [usual[i] for i in rng.permutation(len(usual))[:clean_words]]
    points = marked[: landmarks // 2]
    points += negatives[: landmarks - len(points)]
    basis = kernel_vectors(points)
    # The Nyström map: kernel values with the landmarks, made orthogonal.
    values, directions = np.linalg.eigh((basis @ basis.T).astype(float))
    good = values > 1e-6
    towards = basis.T @ (directions[:, good] / np.sqrt(values[good])).astype(np.float32)
    del basis

    def mapped(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A point for each window, and the word that it belongs to."""
        windows, owner = all_windows(words)
        out = np.zeros((len(windows), towards.shape[1]), dtype=np.float32)
        for rows, codes, own in triples(windows):
            for i in range(0, len(rows), 128):
                near = own[i : i + 128].astype(np.float32)
                out[rows[i : i + 128]] = np.einsum("wt,wtd->wd", near, towards[codes[i : i + 128]])
        return out, owner

    score, model = odds, None
    for _ in range(rounds):
        # The word by which each toxic document's worst sentence is known so far.
        worst = Counter()
        for sentences in toxic:
            words = sorted({w for s in sentences for w in s if w not in clean and w in score})
            if words:
                worst[max(words, key=score.get)] += 1
        chosen = sorted(worst)
        if not chosen:
            break
        (bad_points, of_bad), (clean_points, _) = mapped(chosen), mapped(negatives)
        sizes = np.array([worst[w] for w in chosen], dtype=float)[of_bad]
        weights, constant = _support_vectors(
            np.concatenate([bad_points, clean_points]),
            np.r_[np.ones(len(bad_points)), -np.ones(len(clean_points))],
            np.r_[sizes / sizes.sum(), np.full(len(clean_points), 1 / len(clean_points))],
            penalty,
        )
        model = ToxicityModel(towards @ weights, np.zeros(WORST + 1))
        every = sorted(clean | set(bad))
        scores = model._score_words(every)
        score = {w: x for w, x in zip(every, scores) if x > 0}
        mistaken = [every[i] for i in np.argsort(-scores, kind="stable") if every[i] in clean][:clean_words // 10]
        negatives = sorted({*negatives, *mistaken})
    return _placed(model, texts, labels) if model else nothing


def _words(text: bytes) -> set[bytes]:
    """Words of a text in lower case without the signs around them."""
    return {w.strip(AROUND) for w in written_words(text.lower())} - {b""}


def _placed(model: ToxicityModel, texts: list[bytes], labels: list[int]) -> ToxicityModel:
    """Fit the document's weights by logistic regression.

    Clean documents count four times as much as toxic ones, since most of a corpus is clean.
    """
    known = model.scorer()
    found = [(worst_scores(known(written_words(t))), y) for t, y in zip(texts, labels) if t.split()]
    points = np.c_[np.array([f[0] for f in found]), np.ones(len(found))]
    sides = np.array([f[1] for f in found], dtype=float)
    shares = np.where(sides > 0, 0.2 / sides.sum(), 0.8 / (1 - sides).sum())
    weights, ridge = np.zeros(points.shape[1]), np.diag([1e-4] * WORST + [1e-9])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(points @ weights, -30, 30)))
        slope = points.T @ (shares * (guess - sides)) + ridge @ weights
        bend = (points * (shares * np.maximum(guess * (1 - guess), 1e-4))[:, None]).T @ points + ridge
        weights -= np.linalg.solve(bend, slope)
    return ToxicityModel(model.weights, weights)


def _support_vectors(points: np.ndarray, sides: np.ndarray, shares: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and constant with the least squared hinge loss, by Newton steps on the support vectors."""
    wide = np.c_[points, np.ones(len(points), dtype=points.dtype)]
    ridge = penalty * np.eye(wide.shape[1])
    ridge[-1, -1] = 1e-9
    weights, before = np.zeros(wide.shape[1]), None
    for _ in range(50):
        inside = sides * (wide @ weights) < 1
        if before is not None and (inside == before).all():
            break
        # Shares are spread over both factors; their square roots keep single precision enough.
        root = np.sqrt(shares[inside]).astype(points.dtype)
        part = wide[inside] * root[:, None]
        weights = np.linalg.solve((part.T @ part).astype(float) + ridge, part.T @ (root * sides[inside]))
        before = inside
    return weights[:-1], float(weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; other columns stay.

    Null, empty and wordless texts score zero.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.scorer()
        for batch in batches:
            for part, texts in groups_of_rows(batch, text):
                column = pa.array([model.probability(t, known) for t in texts], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, name])

    others = docs.drop(name)
    return others.mapInArrow(score, StructType([*others.schema, StructField(name, DoubleType())]))
