"""Ranked search against scores worked out for every query and document."""

import math
import random
import re
from collections import Counter

from orgpulse.llm import lexical_search
from orgpulse.llm.lexical_search import search

DOCS, ITEMS = "doc_id long, text string, score string, rank string", "item_id long, text string, doc_id string"


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def by_every_pair(docs, items, k):
    counted = [(row[0], terms_of(row[1])) for row in docs]
    n_docs, n_terms = sum(1 for _, t in counted if t), sum(len(t) for _, t in counted)
    df = Counter(term for _, t in counted for term in set(t))
    asked = {}
    for item, text in sorted({(i[0], i[1]) for i in items if None not in i[:2]}):
        asked.setdefault(item, []).extend(terms_of(text))
    found = []
    for item, terms in asked.items():
        scores = []
        for key, own in counted:
            tf, score = Counter(own), 0
            for term in terms:
                if tf[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    m = 100 - 25 + 25 * len(own) * n_docs // n_terms
                    score += weight * (1_000_000_000 * tf[term] // (1000 * tf[term] + 12 * m))
            if score:
                scores.append((-score, key is None, key or 0, key))
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1)]
    return sorted(found, key=repr)


def compare(spark, docs, items, k=20, **options):
    found = search(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), k=k, **options
    ).collect()
    assert sorted(map(tuple, found), key=repr) == by_every_pair(docs, items, k)
    return found


def made_up_text(rng, n):
    """Words of very different frequency."""
    return " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(n))


def test_ranking_matches_every_pair(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_ROWS", 4)
    monkeypatch.setattr(lexical_search, "TREE_ROWS", 150)
    rng = random.Random(5)
    docs = [(i, made_up_text(rng, rng.randrange(0, 60)), None, None) for i in range(500)]
    docs += [(1000 + i, docs[i % 3][1], None, None) for i in range(120)]  # ties of many copies
    items = [(i, made_up_text(rng, rng.randrange(1, 25)), None) for i in range(20)] + [(50, docs[1][1], None)]
    assert len(compare(spark, docs, items)) > 400
    compare(spark, docs, items, k=3, block_bytes=300)


def test_odd_rows(spark):
    docs = [
        (1, "Alpha, BETA-gamma", "clash", None), (1, "Alpha, BETA-gamma", "clash", None), (None, "alpha", None, None),
        (2, None, None, None), (3, "", None, None), (4, "?!", None, None), (5, "alpha " * 100_000 + "élan 東京", None, None),
    ]
    items = [
        (1, "alpha alpha Élan", "clash"), (1, "alpha alpha Élan", None), (2, "", None), (3, None, None), (None, "alpha", None),
        (4, "nowhere", None), (5, "beta", None), (5, "東京 gamma", None),
    ]
    assert compare(spark, docs, items)
    assert compare(spark, docs, []) == []
    assert compare(spark, [], items) == []


def test_most_balls_stay_closed_where_documents_cluster():
    """Copies of a few texts have tight balls: only those of the best text are opened."""
    import numpy as np

    n, terms = 40, np.arange(200).reshape(40, 5)
    rows = lexical_search._Rows(
        np.repeat(np.arange(40 * 64), 5), np.tile(terms.repeat(64, axis=0).ravel(), 1), np.full(40 * 64 * 5, 1000)
    )
    ranking = lexical_search._Ranking([terms[7]], np.full(200, 3000), 20)
    scored = []
    score = ranking._score
    ranking._score = lambda q, leaf, *rest: (scored.append(len(np.unique(leaf.row))), score(q, leaf, *rest))
    ranking.add(rows, list(range(n * 64)))
    assert [key for _, _, key in ranking.best[0]] == list(range(7 * 64, 7 * 64 + 20))
    assert sum(scored) <= 5 * 64
