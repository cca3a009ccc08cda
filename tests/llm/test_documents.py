"""Operators on single documents, sources and pages, on small made-up rows with odd ones."""

import os
import random

import numpy as np

from orgpulse.llm import fingerprints, quality, toxicity
from orgpulse.llm.line_templates import drop_recurring_lines
from orgpulse.llm.mixing import mix_sources, repeat_documents
from orgpulse.llm.neighbours import with_next_text
from orgpulse.llm.packing import HarmonicPacker, Piece, pack_documents
from orgpulse.llm.url_filter import filter_urls

DOCS = "doc_id long, text string, source string"


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "b", "c", None])) for i in range(1200)]
    docs = spark.createDataFrame(rows + [(None, None, "a"), (5, "", "b")], DOCS)
    mixed = mix_sources(docs)
    found = mixed.collect()
    sizes = {r.source: r.source_size for r in found}
    targets = {r.source: r.target for r in found}
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1
    assert all(targets[s] <= 2 * sizes[s] for s in sizes)
    for source in sizes:
        taken = sum(r.size * r.copies for r in found if r.source == source)
        assert abs(taken - targets[source]) < 0.03 * sizes[source]
    assert repeat_documents(mixed).count() == sum(r.copies for r in found)
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_of_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", "x", 5) for i in range(9)], f"{DOCS}, rate string, target long")
    mixed = mix_sources(docs)
    assert {(r.doc_id, r.rate) for r in mixed.collect()} == {(i, "x") for i in range(9)}


def test_pages_follow_rules_and_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [
        (1, "http://A.bad.example/x#y", ""), (2, "https://good.example/1", link.format("http://bad.example/1")),
        (3, "http://good.example/2", '<meta http-equiv="refresh" content="0; url=/ok/2">'),
        (4, "http://other.example/3", link.format("//bad.example/3")), (5, None, None), (6, "no address", "x"),
        (7, "http://third.example/4", link.format("http://other.example/3")), (8, "http://bad.example/ok/1", None),
    ]
    rules = [("bad.example", "/", "block"), ("bad.example", "/ok/", "allow"), ("good.example", "/ok/", "allow")]
    found = filter_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    ).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {
        1: ("bad.example/", "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "block"), 5: (None, "allow"),
        6: (None, "allow"), 7: (None, "block"), 8: ("bad.example/ok/", "allow"),
    }


def test_recurring_templates_go_and_prose_stays(spark):
    rng = random.Random(4)
    prose = [" ".join(f"p{rng.choice('abcdefgh')}{rng.choice('xyzuvw')}{rng.choice('klmn')}" for _ in range(14)) for _ in range(60)]
    lines = [f"Posted by user number {i} on this site with all rights {w} reserved today" for i, w in enumerate(prose[0].split() * 2)]
    rows = [(i, f"{prose[i]}\n{lines[i]}", None) for i in range(28)] + [(90, None, "s"), (91, "", None), (0, f"{prose[0]}\n{lines[0]}", None)]
    found = drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    whole = {r.doc_id for r in found if r.text and "Posted" in r.text}
    assert len(whole) == 1
    assert all(r.text.startswith(prose[r.doc_id]) for r in found if r.doc_id < 90)
    assert {r.doc_id: r.text for r in found if r.doc_id >= 90} == {90: None, 91: ""}


def test_lines_shared_by_a_few_texts_go_but_near_copies_stay(spark):
    # Documents made up for this test.
    prose = [" ".join(f"p{i}x{chr(97 + j)}" for j in range(20)) for i in range(8)]
    texts = [f"{p}\nAll rights reserved.\n}}\n\nImprint" for p in prose[:3]]
    texts += [f"{prose[4]}\n{prose[5]}\nfirst", f"{prose[4]}\n{prose[5]}\nsecond", f"{prose[6]}\n1985", f"{prose[7]}\n2012"]
    found = drop_recurring_lines(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)).collect()
    left = {r.doc_id: r.text for r in found}
    assert sorted(left[i] == texts[i] for i in range(3)) == [False, False, True]
    assert all(left[i] in (texts[i], f"{prose[i]}\n}}\n") for i in range(3))
    assert [left[i] for i in range(3, 7)] == texts[3:]


def test_any_words_of_a_template_may_vary(spark):
    # Names and topics made up for this test.
    long = "Seen {} by the readers of our small weekly paper and {} before it was closed"
    texts = [f"{chr(97 + i) * 3} {chr(98 + i) * 4} {chr(99 + i) * 5} end\nPosted by name{chr(97 + i)} in topic{chr(97 + i % 5)}\n" + long.format(f"x{chr(97 + i)}", f"y{chr(97 + i)}") for i in range(12)]
    found = drop_recurring_lines(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)).collect()
    assert sorted(r.lines_dropped for r in found) == [0] + [2] * 11
    assert all(r.text.startswith(chr(97 + r.doc_id) * 3) for r in found)


def _differing(found, pair):
    owner, codes, times = found
    return tuple({int(c) for c in codes[(owner == pair) & (times == sign)]} for sign in (1, -1))


def test_fingerprints_recover_the_difference():
    words = [f"{i} is a sentence of this text" for i in range(900)]
    texts = [". ".join(words[a:b]).encode() for a, b in [(0, 46), (23, 69), (1, 46), (0, 300), (0, 0), (5, 6), (0, 900)]]
    texts += [b"same", "слово ".encode() * 500, b"x" * 5000, b"ab" * 3000, texts[3] + b"!"]
    texts += [b"%d one line again and again\n" % (i % 3) * n for i, n in enumerate([40, 900, 901, 2000, 5000, 5001])]
    owner, codes = fingerprints.digests(texts)
    own = [set(codes[owner == i].tolist()) for i in range(len(texts))]
    stored = fingerprints.fingerprints((owner, codes), len(texts)).texts()
    pairs = [(i, j) for i in range(len(texts)) for j in range(len(texts))]
    old, new = (fingerprints.Tables.of_texts([stored[p[k]] for p in pairs]) for k in (0, 1))
    found, alike = fingerprints.difference(old, new), fingerprints.likeness(old, new)
    for k, (i, j) in enumerate(pairs):
        assert _differing(found, k) == (own[i] - own[j], own[j] - own[i])
        total = len(own[i]) + len(own[j])
        assert alike[k] == (1 - len(own[i] ^ own[j]) / total if total else 1)
    assert alike[pairs.index((3, 11))] > 0.95


def test_paragraphs_depend_on_their_own_text_only():
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(rng.choice([0, 1, 3, 500]))).encode() for _ in range(80)]
    owner, begin, end = fingerprints.paragraphs(texts)
    joined = b"".join(texts)
    for i, text in enumerate(texts):
        own = [joined[a:b] for o, a, b in zip(owner, begin, end) if o == i]
        assert b"".join(own) == text and all(0 < len(p) <= fingerprints.LONGEST for p in own)
        assert own == [text[a:b] for _, a, b in zip(*fingerprints.paragraphs([text]))]
    assert sum(map(len, fingerprints.fingerprints(fingerprints.digests(texts), 80).texts())) < 0.7 * len(joined)


def test_next_text_wraps_around(spark):
    rows = [(i * 3, f"t{i}", None) for i in range(50)] + [(None, "first", None)]
    found = {r.text: r.next_text for r in with_next_text(spark.createDataFrame(rows, DOCS), ranges=7).collect()}
    order = ["first", *(f"t{i}" for i in range(50))]
    assert found == dict(zip(order, order[1:] + order[:1]))
    assert with_next_text(spark.createDataFrame(rows[:1], DOCS)).first().next_text == "t0"


def test_packed_pieces_give_the_documents_back(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(i, "some words  and\n more " * i, None) for i in range(120)]
    rows += [(500, None, None), (501, "an <|endoftext|> mark<|endoftext|>", None), (502, "long text " * 9000, "x")]
    known = Tokenizer.from_file(file.replace(".tiktoken", ".json"))
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("source", "tokens")
    for special in ({"<|endoftext|>": 50256}, None):
        known.encode_special_tokens = special is None
        pieces = pack_documents(docs, file, capacity=256, special_tokens=special).collect()
        texts, sequences = {}, {}
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            assert p.start == len(texts.get(p.doc_id, b"")) // 4 and p.length == len(p.tokens) // 4
            texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.tokens)
            sequences.setdefault(p.sequence_id, []).append(p)
        assert texts == {i: np.array([*known.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t, _ in rows}
        lengths = []
        for places in sequences.values():
            total = 0
            for p in sorted(places, key=lambda p: p.offset):
                assert p.offset == total
                total += p.length
            lengths.append(total)
        assert max(lengths) == 256 and sum(n < 256 for n in lengths) <= docs.rdd.getNumPartitions()
    assert pack_documents(docs.limit(0), file).count() == 0


def test_packing_keeps_documents_whole():
    rng = random.Random(4)
    packer, sequences = HarmonicPacker(1024), []
    lengths = [rng.choice([1, 30, 300, 700, 5000]) + rng.randrange(200) for _ in range(3000)]
    for i, n in enumerate(lengths):
        sequences += packer.add(Piece(i, 0, np.zeros(n, "<u4"), n))
        assert sum(map(len, packer.waiting.values())) < 16 * 16
    sequences += packer.rest()
    assert [sum(len(p.ids) for p in s) for s in sequences[:-1]] == [1024] * (len(sequences) - 1)
    assert sum(map(len, sequences)) <= len(lengths) + len(sequences)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choice(["river", "stone", "walks", "evening"]) for _ in range(40)).encode() for _ in range(60)]
    bad = [" ".join(rng.choice(["click!!", "$$$free", "win###"]) for _ in range(40)).encode() for _ in range(60)]
    model = quality.train(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    docs = spark.createDataFrame([(i, t.decode(), None) for i, t in enumerate(good[40:] + bad[40:])] + [(99, None, "x"), (98, "", None)], DOCS)
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((found[i] >= 0.5) == (i < 20) for i in range(40)) and found[99] == found[98]
    assert quality.train([b"x"], [1]).probability(b"x", quality.train([b"x"], [1]).scorer()) == 0.5


def test_a_repeated_worst_word_does_not_hide_the_next():
    scores = np.r_[np.full(60, 0.9), 0.5, 0.3, np.zeros(20)]
    assert toxicity.worst_scores(scores).tolist() == [0.9, 0.5, 0.3]


def test_toxicity_tolerates_gaps(spark):
    # Sentences and insults made up for this test.
    rng = random.Random(8)
    plain = lambda: " ".join(rng.choice(["river", "stone", "walks", "evening", "table", "garden"]) for _ in range(30))
    toxic = [f"{plain()} you {w} {plain()}".encode() for w in ["numbskull", "blockhead"] for _ in range(30)]
    clean = [f"{plain()} you {plain()}".encode() for _ in range(60)]
    model = toxicity.train(toxic + clean, [1] * 60 + [0] * 60)
    texts = [f"{plain()} numb-skull", f"{plain()} bl0ckhead.", plain(), "", None]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS), model).collect()}
    assert [found[i] >= 0.5 for i in range(5)] == [True, True, False, False, False]


def test_toxicity_of_long_spaced_and_other_scripts(spark):
    # Sentences and insults made up for this test.
    rng = random.Random(9)
    latin = ["river", "stone", "walks", "evening", "table", "garden", "internationalization"]
    cyrillic = ["погода", "яблоко", "река", "вечер", "камень", "стол"]
    plain = lambda words: " ".join(rng.choice(words) for _ in range(30))
    insults = [("internationalblockhead", latin), ("numbskull", latin), ("дуралей", cyrillic)]
    toxic = [f"{plain(words)} {insult} {plain(words)}".encode() for insult, words in insults for _ in range(30)]
    clean = [plain(words).encode() for words in (latin, cyrillic) for _ in range(45)]
    model = toxicity.train(toxic + clean, [1] * 90 + [0] * 90)
    texts = ["internationalblockhead", "internationalization", "n u m b s k u l l", "r i v e r", "дуралей", "погода яблоко", "a b c"]
    rows = [(i, f"{plain(cyrillic if i in (4, 5) else latin)} {t}", None) for i, t in enumerate(texts)]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), model).collect()}
    assert [found[i] >= 0.5 for i in range(7)] == [True, False, True, False, True, False, False]
