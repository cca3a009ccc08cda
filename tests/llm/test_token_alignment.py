"""Token alignment against sets of end positions, with each tokenizer's own library."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orgpulse.llm.token_alignment import align_tokens, common_values, count_links, rate_links

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def byte_level_letters():
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes for
    themselves, the rest in order from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    assert set(letters) == set(ByteLevel.alphabet())
    return letters


def by_sets_of_ends(texts):
    """Expected rows, from positions that both lists of ends hold."""
    a_model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model, letters = sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_level_letters()
    rows, links = [], []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
            for p in map(b_model.id_to_piece, b)
        ]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            rows.append((0, 0, ""))
            links.append([])
            continue
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, side)), 1)} for side in (a_bytes, b_bytes)
        )
        groups, i, j, found = [], 0, 0, []
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends[end], b_ends[end]
            found.append((a[k - 1], b[m - 1]))
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        rows.append((len(a), len(b), ";".join(groups)))
        links.append(found)
    counts = Counter(link for found in links for link in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    rated = [(sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found)) for found in links]
    return [(*row, *rate) for row, rate in zip(rows, rated)], counts


def test_alignment_matches_sets_of_ends(spark):
    rng = random.Random(3)
    words = "the cat sat on unbelievable mats, naïve 東京 12345 don't <0x41> <|endoftext|> </s> \U0001f600 é x y".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    # Odd texts: blanks that the piece model may drop, control characters, a very long one.
    texts += [None, "", " ", "  two  blanks ", "tab\tand\nline\r\n", "\x00\x01", "ﬁ ligature ①", "▁", "a" * 3000, texts[0], "word, " * 20_000]
    docs = spark.createDataFrame([(i if i != 3 else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    aligned = align_tokens(docs.coalesce(2), *FILES)
    expected, counts = by_sets_of_ends(texts)
    found = rate_links(aligned, count_links(aligned)).collect()
    assert sorted((r.n_a, r.n_b, r.groups, r.n_best, r.count_sum) for r in found) == sorted(expected)
    assert {r.doc_id for r in found} == {i if i != 3 else None for i in range(len(texts))}
    assert {(r.a, r.b): r.n for r in count_links(aligned).collect()} == counts


def test_no_documents(spark):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert rate_links(aligned, count_links(aligned)).collect() == []


def test_galloping_finds_every_common_value():
    rng = np.random.default_rng(0)
    for short, long in ((0, 5), (5, 0), (1, 1), (300, 300), (50, 5000), (1000, 1200)):
        a, b = (np.unique(rng.integers(0, 4 * max(short, long, 1), n)) for n in (short, long))
        i, j = common_values(a, b)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
