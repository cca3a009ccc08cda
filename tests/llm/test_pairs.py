"""Near-duplicate, join and passage operators against brute force on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orgpulse.llm import embedding_join
from orgpulse.llm.components import connected_components
from orgpulse.llm.embedding_join import near_vectors
from orgpulse.llm.simhash import fingerprint_of, keep_one_per_group, near_duplicates, trie_self_join
from orgpulse.llm.substring_dedup import drop_repeated_passages, repeated_spans

DOCS = "doc_id long, text string, source string"


def groups(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    edges = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}
    assert connected_components(edges.limit(0)).count() == 0


def test_trie_join_finds_all_pairs_in_reach():
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values) for _ in range(3)}
    codes = np.array(sorted(values), dtype=np.uint64)
    found = {tuple(sorted(p)) for a, b in trie_self_join(np.zeros(len(codes), int), codes, 2) for p in zip(a.tolist(), b.tolist())}
    wanted = {(i, j) for i in range(len(codes)) for j in range(i) if int(codes[i] ^ codes[j]).bit_count() <= 2}
    assert found == {tuple(sorted(p)) for p in wanted}


def test_near_duplicates_and_the_one_kept(spark):
    rng = random.Random(5)
    long = [" ".join(rng.choice(["red", "blue", "green", "sun", "moon"]) + str(rng.randrange(90)) for _ in range(400)) for _ in range(6)]
    texts = [*long, *long[:3], long[0] + " end", long[1].upper(), None, "", " \n", "one two", "One TWO"]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, long[2], "s"), (3, long[3], "s")]
    docs = spark.createDataFrame(rows, DOCS)
    found = near_duplicates(docs).collect()
    prints = {i: fingerprint_of((t or "").encode()) for i, t, _ in rows if i is not None}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    wanted = groups(prints, links)
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == wanted
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted.values()))
    assert near_duplicates(docs.limit(0)).count() == 0 == keep_one_per_group(docs.limit(0)).count()


@pytest.mark.parametrize("residents", [4_000, 7])
def test_vectors_against_all_pairs(spark, monkeypatch, residents):
    monkeypatch.setattr(embedding_join, "RESIDENTS", residents)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    rows = np.concatenate([base, base[:10] + rng.normal(scale=0.15, size=(10, 8)), base[:4], base[:2] * 7])
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rows.astype(np.float32))]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("inf")] * 8)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    wanted = groups(range(len(unit)), list(zip(*np.nonzero(near))))
    assert {i: (found[i].n_links, found[i].component_id) for i in wanted} == {i: (near[i].sum() - 1, wanted[i]) for i in wanted}
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


@pytest.mark.parametrize("window", [12, 35])
def test_passages_against_every_window(spark, window):
    rng = random.Random(9)
    words = [f"w{rng.randrange(500)}" for _ in range(3000)]
    shared = words[:60]
    texts = [" ".join(words[i : i + 150]) for i in range(100, 1500, 200)]
    texts += [" ".join(words[2000:2050] + shared + words[2100:2130]), " ".join(words[2200:2220] + shared), texts[0], "a " * 90, None, "", "short one"]
    texts += [" ".join(words[2500 : 2500 + window] * 2)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    cut = {i: (t or "").split() for i, t in enumerate(texts)}
    seen = Counter(tuple(w[i : i + window]) for w in cut.values() for i in range(len(w) - window + 1))
    for row in drop_repeated_passages(docs, window).collect():
        own, gone = cut[row.doc_id], set()
        for i in range(len(own) - window + 1):
            if seen[tuple(own[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.text == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_spans_of_a_text_do_not_grow_with_its_copies(spark, monkeypatch):
    # The gathered list as it is before repeats are taken out of it.
    monkeypatch.setattr(F, "array_distinct", lambda column: column)
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(7, text)] * 50, "__content long, text string")
    spans = [s for row in repeated_spans(docs, 35, "text").collect() for s in row.spans]
    assert spans and len(spans) == len(set(spans))
