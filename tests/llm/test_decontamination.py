"""Benchmark passages in documents, against a search that tries every position."""

import random
import re

from orgpulse.llm.decontamination import find_benchmark_passages

DOCS, ITEMS = "doc_id long, text string, n_words string", "item_id long, text string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_every_position(text, items, window):
    """Words hit and items found, by comparing each window with each place."""
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        passage = words_of(item_text)
        size = min(window, len(passage))
        windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(str(item))
    return hit, sorted(found)


def compare(spark, docs, items, **options):
    found = find_benchmark_passages(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), **options
    ).collect()
    known = [(i, t) for i, t in items if i is not None and t is not None]
    got, expected = [], []
    for row in found:
        hit = {w for s in row.spans for w in range(s.first_word, s.first_word + s.n_words)}
        assert sum(s.n_words for s in row.spans) == len(hit)
        got.append((row.doc_id, row.n_words, sorted(hit), row["items"]))
    for doc, text, _ in docs:
        hit, names = by_every_position(text, known, options.get("window", 10))
        expected.append((doc, len(words_of(text)), sorted(hit), names))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    return found


def made_up_rows(rng, letters, n):
    def text(words):
        return "".join(rng.choice(letters) + rng.choice([" ", ", ", "\n", "-", "", ""]) for _ in range(words))

    items = [(i, text(rng.randrange(0, 60))) for i in range(12)]
    docs = []
    for i in range(n):
        parts = [text(rng.randrange(0, 80))]
        if rng.random() < 0.6:
            parts += [items[rng.randrange(12)][1], text(5)]
        docs.append((i, rng.choice(["", " ", "x"]).join(parts), None))
    return docs, items


def test_passages_match_a_search_at_every_position(spark):
    rng = random.Random(1)
    # Few different words make many overlapping and near misses.
    for letters, window in (("ab", 3), (["Ab", "ab", "é", "東京", "7", "to", "a"], 5), (["lorem", "ipsum", "dolor"], 10)):
        docs, items = made_up_rows(rng, letters, 60)
        assert any(r.spans for r in compare(spark, docs, items, window=window))


def test_odd_texts_items_and_several_passes(spark):
    passage = "One two three four five six seven eight nine ten eleven"
    items = [
        (1, passage), (1, passage), (2, passage.upper()), (3, "short item"), (4, ""), (5, None), (None, passage),
        (6, "?!"), (7, "x"), (10, passage + " twelve"),
    ]
    docs = [
        (1, f"a {passage.replace(' ', ' , ')} b", "clash"), (1, f"a {passage} b", None), (None, "a short, ITEM", None), (2, None, None),
        (3, "", None), (4, "one two three four five six seven eight nine", None), (5, "word " * 60_000 + passage, None),
        (6, "shorts item x", None),
    ]
    compare(spark, docs, items)
    compare(spark, docs, items, block_bytes=60)
    compare(spark, docs, [])
    assert compare(spark, [], items) == []
