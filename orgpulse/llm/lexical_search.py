"""Exact ranked search for a set of queries, by words, with ball trees.

A document is a sparse vector with one number per term, a query another, and a score is
their inner product.  Every task arranges its documents, some thousands at a time, in a
tree of balls, each with a centroid and a radius.  By the Cauchy-Schwarz inequality no document of a ball
scores above ``query * centroid + |query| * radius``.  Balls are opened from the highest
bound down, until the bound falls below the scores already found.  What is left in a leaf
is scored in integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.llm.arrow_text import groups_of_rows, plain_words

#: Bytes of query text searched for in one pass over the documents.
BLOCK_BYTES = 1_000_000
#: Documents and vector entries of one tree, and documents of a leaf.
TREE_ROWS, TREE_ENTRIES, LEAF_ROWS = 4096, 2_000_000, 64
#: Relative error allowed for in sums of doubles, far above what they can have.
_ROUNDING = 1e-10
#: Rankings of single tasks are merged in so many parts first.
_PARTS = 64


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
    query: str = "item_id", query_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` highest-scoring documents for each query: (query, rank, key, score).

    Terms are runs of ASCII letters and digits and non-ASCII characters, A to Z in lower
    case.  A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, with N documents that
    have any term and df that have this one.  A document with ``tf`` of them adds that
    weight times ``10^9 tf div (1000 tf + 12m)`` for every occurrence in the query, where
    ``m = 75 + 25nN div L`` grows with its n terms against all L terms of the documents.

    Ranks count from 1; equal scores follow the ascending key, null keys last.  Documents
    without a term of the query, null and empty texts among them, are not returned.
    Repeated documents are ranked one by one.  The different texts of queries with equal ids make one query;
    those with a null id or text are ignored.  Without documents or queries the result is empty.

    Queries are read by the driver and searched for in parts of about ``block_bytes``.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    asked = (
        queries.select(queries[query].alias("query"), queries[query_text].alias("text"))
        .where("query is not null and text is not null")
        .distinct()
    )
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / block_bytes))
    found = [
        _search_part(rows, asked.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == i), k) for i in range(parts)
    ]
    return reduce(DataFrame.unionAll, found).select(
        F.col("query").alias(query), "rank", F.col("key").alias(key), "score"
    )


def _search_part(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ranking for queries that fit in one task's memory."""
    terms: dict = {}
    for row in asked.collect():
        terms.setdefault(row["query"], []).extend(plain_words(row["text"].encode()))
    vocabulary = {term: i for i, term in enumerate(sorted({t for words in terms.values() for t in words}))}
    counts = dict(rows.mapInArrow(_count(vocabulary), "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    n_docs, n_terms = counts.get(len(vocabulary), 0), counts.get(len(vocabulary) + 1, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(vocabulary))],
        np.int64,
    )
    asked_terms = [np.array([vocabulary[t] for t in words], np.int64) for words in terms.values()]
    schema = f"query int, key {rows.schema['key'].dataType.simpleString()}, score long"
    found = rows.mapInArrow(_rank(vocabulary, weights, asked_terms, n_docs, n_terms, k), schema)
    # Many tasks each send a ranking for every query: no task merges them all at once.
    found = _highest(found.withColumn("part", F.spark_partition_id() % _PARTS), k, "query", "part")
    # One row per query of this part.
    names = rows.sparkSession.createDataFrame(
        list(enumerate(terms)), f"number int, name {asked.schema['query'].dataType.simpleString()}"
    )
    return _highest(found, k, "query").join(F.broadcast(names), F.col("query") == F.col("number")).select(
        F.col("name").alias("query"), "rank", "key", "score"
    )


def _highest(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), F.col("key").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _term_counts(texts: list, vocabulary: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All terms of each text; and for its terms in the vocabulary: text, term and occurrences."""
    words = [plain_words(t) for t in texts]
    n_terms = np.array([len(w) for w in words], np.int64)
    ids = np.concatenate([np.fromiter(map(vocabulary.get, w, repeat(-1)), np.int64, len(w)) for w in words])
    place = np.repeat(np.arange(len(words)), n_terms)[ids >= 0] * len(vocabulary) + ids[ids >= 0]
    place, occurrences = np.unique(place, return_counts=True)
    return n_terms, place // max(1, len(vocabulary)), place % max(1, len(vocabulary)), occurrences


def _count(vocabulary: dict):
    """Counts over a task's documents: those with each term, those with any, and all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary)
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, texts in groups_of_rows(batch, "text"):
                n_terms, _, terms, _ = _term_counts(texts, vocabulary)
                totals[:size] += np.bincount(terms, minlength=size)
                totals[size:] += [(n_terms > 0).sum(), n_terms.sum()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size + 2), pa.int32()), pa.array(totals)], names=["term", "n"]
        )

    return count


def _rank(vocabulary: dict, weights: np.ndarray, asked: list[np.ndarray], n_docs: int, n_terms: int, k: int):
    """The best ``k`` of a task's documents for each query."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = _Ranking(asked, weights, k)
        keys, rows, entries, key_type = [], [], 0, pa.null()
        for batch in batches:
            key_type = batch.schema.field("key").type
            for part, texts in groups_of_rows(batch, "text"):
                n, text, term, tf = _term_counts(texts, vocabulary)
                m = 75 + 25 * n * n_docs // max(1, n_terms)
                value = 1_000_000_000 * tf // (1000 * tf + 12 * m[text])
                rows.append(_Rows(text + len(keys), term, value))
                keys += part.column("key").to_pylist()
                entries += len(term)
                if len(keys) >= TREE_ROWS or entries >= TREE_ENTRIES:
                    ranking.add(_joined(rows), keys)
                    keys, rows, entries = [], [], 0
        if keys:
            ranking.add(_joined(rows), keys)
        best = [(q, key, -score) for q, found in enumerate(ranking.best) for score, _, key in found]
        columns = list(zip(*best)) or [[]] * 3
        kinds = [pa.int32(), key_type, pa.int64()]
        if best:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["query", "key", "score"]
            )

    return rank


class _Rows:
    """Sparse vectors, entry by entry in order of rows: ``row``, ``term`` and integer ``value``."""

    def __init__(self, row: np.ndarray, term: np.ndarray, value: np.ndarray):
        self.row, self.term, self.value = row, term, value

    def where(self, chosen: np.ndarray) -> _Rows:
        """The entries of the rows that ``chosen`` marks."""
        keep = chosen[self.row]
        return _Rows(self.row[keep], self.term[keep], self.value[keep])


def _joined(rows: list[_Rows]) -> _Rows:
    return _Rows(*(np.concatenate([getattr(r, c) for r in rows]) for c in ("row", "term", "value")))


class _Ranking:
    """The best documents so far for each query, as (-score, has no key, key)."""

    def __init__(self, asked: list[np.ndarray], weights: np.ndarray, k: int):
        self.k, self.best = k, [[] for _ in asked]
        self.least = np.ones(len(asked), np.int64)
        # Both vectors take the root of a term's weight: that leaves their product as it is
        # and keeps common terms, which hardly count, from widening the balls.
        self.scale = np.sqrt(weights)
        self.weights = weights
        distinct = [np.unique(terms, return_counts=True) for terms in asked]
        self.terms = [t for t, _ in distinct]
        self.times = [n for _, n in distinct]
        self.query = np.repeat(np.arange(len(asked)), [len(t) for t in self.terms])
        self.term = np.concatenate([np.zeros(0, np.int64), *self.terms])
        self.value = np.concatenate([np.zeros(0), *self.times]) * self.scale[self.term]
        self.norm = np.sqrt(np.bincount(self.query, self.value**2, minlength=len(asked)))

    def add(self, rows: _Rows, keys: list) -> None:
        """Search a tree of these documents for every query."""
        if not len(rows.row):
            return
        bounds, children, leaves = self._tree(rows, len(keys))
        dense = np.zeros(len(self.weights), np.int64)
        for q, terms in enumerate(self.terms):
            dense[terms] = self.times[q] * self.weights[terms]
            waiting = [(-bounds[0][q], 0)]
            while waiting and -waiting[0][0] >= self.least[q]:
                _, node = heapq.heappop(waiting)
                if node in leaves:
                    self._score(q, leaves[node], dense, keys)
                for child in children.get(node, ()):
                    heapq.heappush(waiting, (-bounds[child][q], child))
            dense[terms] = 0

    def _score(self, q: int, leaf: _Rows, dense: np.ndarray, keys: list) -> None:
        """Score a leaf's documents exactly and keep those that reach the best."""
        starts = np.flatnonzero(np.diff(leaf.row, prepend=-1))
        scores = np.add.reduceat(dense[leaf.term] * leaf.value, starts)
        reached = np.flatnonzero(scores >= self.least[q])
        if len(reached):
            new = [(-int(scores[i]), keys[leaf.row[starts[i]]]) for i in reached]
            best = self.best[q] + [(score, key is None, key) for score, key in new]
            self.best[q] = sorted(best, key=lambda b: b[:2] if b[1] else b)[: self.k]
            if len(self.best[q]) == self.k:
                self.least[q] = -self.best[q][-1][0]

    def _tree(self, rows: _Rows, n_rows: int) -> tuple[list[np.ndarray], dict, dict]:
        """Every ball's highest possible score for each query, its two halves, and the leaves' rows."""
        bounds, children, leaves = [], {}, {}
        scaled = rows.value * self.scale[rows.term]
        square = np.bincount(rows.row, scaled**2, minlength=n_rows)
        open_balls = [(None, rows)]
        while open_balls:
            parent, ball = open_balls.pop()
            node = len(bounds)
            if parent is not None:
                children.setdefault(parent, []).append(node)
            members = np.unique(ball.row)
            value = ball.value * self.scale[ball.term]

            def distances(point: np.ndarray) -> np.ndarray:
                """Squared distance of each member to a dense point, never too small."""
                product = np.bincount(ball.row, value * point[ball.term], minlength=n_rows)[members]
                both = square[members] + point @ point
                return np.maximum(both - 2 * product, 0) + _ROUNDING * both

            centroid = np.bincount(ball.term, value, minlength=len(self.weights)) / len(members)
            from_centre = distances(centroid)
            radius = math.sqrt(from_centre.max())
            product = np.bincount(self.query, self.value * centroid[self.term], minlength=len(self.norm))
            bounds.append((product + self.norm * radius) * (1 + _ROUNDING) + 1)
            if len(members) <= LEAF_ROWS:
                leaves[node] = ball
                continue
            first = self._point(ball, value, members[from_centre.argmax()])
            from_first = distances(first)
            from_second = distances(self._point(ball, value, members[from_first.argmax()]))
            near = from_first < from_second
            if near.all() or not near.any():  # all alike: any halves do
                near = np.arange(len(members)) < len(members) // 2
            half = np.zeros(n_rows, bool)
            half[members[near]] = True
            open_balls += [(node, ball.where(half)), (node, ball.where(~half))]
        return bounds, children, leaves

    def _point(self, ball: _Rows, value: np.ndarray, row: int) -> np.ndarray:
        """One row of a ball as a dense vector."""
        own = slice(*np.searchsorted(ball.row, [row, row + 1]))
        point = np.zeros(len(self.weights))
        point[ball.term[own]] = value[own]
        return point
