"""The queries over stored tables and the corpus pipeline, against plain Python versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from orgpulse.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: An insult made up for these tests.
INSULT = "numbskull"


def _documents():
    rng = random.Random(11)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    prose = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(n))
    passage = prose(50)
    texts = [prose(rng.randrange(1, 160)) for _ in range(60)]
    texts += [f"{prose(20)} {passage} {prose(9)}" for _ in range(3)] + [f"{prose(60)} {INSULT} {prose(20)}" for _ in range(60)]
    texts += [texts[0]] * 4 + [texts[5] + " x", None, "", " \t ", "one", "naïve\x0bcafé bar 🎈", "word " * 90, prose(3000)]
    sources = ["news", "web", "wiki", "forum", None]
    rows = [(7 * i + 3, t, "en", rng.choices(sources, [6, 2, 1, 1, 1])[0], len(t or "")) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(len(t or "") > 300), int(INSULT in (t or ""))) for i, t, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _components(ids, linked):
    """Smallest id that each id reaches."""
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_mix_targets(spark, rows, folder):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(s for s in sizes if s is not None) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        shares = {s: left * weights[s] / sum(weights[o] for o in order if o not in full) for s in order if s not in full}
        over = {s for s, share in shares.items() if share > 2 * sizes[s]}
        if not over:
            break
        full |= over
    expected = {**shares, **{s: 2 * sizes[s] for s in full}}
    sources = {i: s for i, _, _, s, _ in rows}
    found = queries.mix_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(sources)
    for r in found:
        assert r.source_size == sizes[sources[r.doc_id]] and r.target == pytest.approx(expected[sources[r.doc_id]])
        assert r.taken <= 2 * r.size


def test_verdicts_of_pages(spark, tmp_path):
    urls = [f"{scheme}{host}{path}" for scheme in ("http://", "") for host in ("a.NET", "example.net", "x.example.net", "example.com", "notexample.com", "w.org", "net")
            for path in ("", "/en/1", "/de/", "/fr/x?y=/en/", "?/en/", "#://b.net/")] + [None, ""]
    rows = [(i, u, None) for i, u in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")

    def judged(url):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(h + p, v) for h, p, v in queries.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return host, path, *max(fits, key=lambda f: len(f[0]), default=(None, "allow"))

    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.judge_pages(spark, str(tmp_path)).collect()}
    assert found == {i: judged(u) for i, u, _ in rows}


@pytest.mark.parametrize(
    "query, label, parts, part",
    [(queries.score_document_quality, "quality", 3, 1), (queries.score_document_toxicity, "toxic", 5, 0)],
)
def test_held_out_labels_are_never_learnt(spark, rows, folder, tmp_path, query, label, parts, part):
    found = {r.doc_id: r for r in query(spark, folder).collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % parts == part for i, *_ in rows}
    assert {i: r.held_out for i, r in found.items()} == held_out
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [tuple(r) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()]
    turned = [(i, 1 - q, 1 - t) if held_out[i] else (i, q, t) for i, q, t in labels]
    spark.createDataFrame(turned, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    again = {r.doc_id: r.score for r in query(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r.score for i, r in found.items()})


def test_repeated_passages(spark, rows, folder):
    words = {i: WORD.findall(t or "") for i, t, *_ in rows}
    windows = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected[i] = (len(w), len(gone), _sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.drop_passages(spark, folder).collect()}
    assert found == expected


def test_edits_and_their_fingerprints(spark, rows, folder):
    texts = [(i, t or "") for i, t, *_ in sorted(rows)]
    expected, text_of = {}, dict(texts)
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        expected[i] = (len(text), _sha(text[: len(text) - half] + after[:half]))
    found = queries.fingerprint_edits(spark, folder).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == expected
    prints = {r.doc_id: r.fingerprint for r in found}
    assert len(set(prints.values())) == len(set(text_of.values()))
    assert len({(prints[i], t) for i, t in texts}) == len(set(text_of.values()))
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in found)
    # The long text comes last: its edit is its first half and little else, so two thirds of both agree.
    assert next(r.near_edited for r in found if r.n_chars > 9000) == pytest.approx(2 / 3, abs=0.1)


def test_near_duplicate_fingerprints(spark, rows, folder):
    def fingerprint(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = {i: fingerprint(t) for i, t, *_ in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = _components(prints, linked)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def _ids(texts):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: np.array([*known.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}


def test_pieces_of_documents(spark, rows, folder):
    ids, ends = _ids({i: t for i, t, *_ in rows}), Counter()
    for r in sorted(queries.pack_all_documents(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        own = ids[r.doc_id]
        assert (r.start, r.doc_tokens) == (ends[r.doc_id], len(own))
        assert r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes())
        assert r.offset + r.length <= 1024
        ends[r.doc_id] += r.length
    assert ends == {i: len(own) for i, own in ids.items()}


def test_pipeline(spark, rows, folder):
    texts = {i: t or "" for i, t, *_ in rows}
    packed = corpus_pipeline.run(spark, folder).collect()
    left = {r.doc_id for r in packed}
    assert not [i for i in left if INSULT in texts[i]]
    assert len([i for i in left if texts[i] == rows[0][1]]) <= 1
    ids = _ids(texts)
    assert {r.doc_tokens for r in packed} <= {len(own) for own in ids.values()}
    for r in packed:
        assert bytes(r.tokens) == ids[r.doc_id][r.start : r.start + r.length].tobytes()
    # Only whole copies are taken.
    taken = Counter()
    for r in packed:
        taken[r.doc_id] += r.length
    assert all(n % len(ids[i]) == 0 for i, n in taken.items())


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
