"""How two tokenizers cut the same texts: groups of tokens that end together.

Each tokenizer gives an ascending list of byte positions where its tokens end.  The
shorter list is looked up in the longer by galloping: steps double until they pass the
value, then a binary search ends in the last step.  Positions found in both cut the text
into groups, and the differences of their ranks say how many tokens of each side a group holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.llm.arrow_text import groups_of_rows
from orgpulse.llm.packing import byte_pair_encoding

#: The shorter list is looked up in stretches of so many values, side by side.
_STRETCH = 64
#: Bytes of text aligned at a time; each takes about a hundred bytes of memory.
_GROUP_BYTES = 1_000_000
_LAST = np.iinfo(np.int64).max


def align_tokens(
    docs: DataFrame, rank_file: str, piece_model: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokens of each text, with a blank before it, by a byte-level vocabulary (A) and a piece model (B).

    Columns: the key; ``n_a`` and ``n_b``, the tokens; ``groups``, the ids of each group as
    ``a1,a2|b1;a3|b2,b3``; and ``links``, the ids of the A and the B token that end each
    group, as pairs of little-endian 32-bit integers.

    ``rank_file`` holds a token in base64 and its id per line; both files are read here and
    sent to the tasks.  Names of special tokens in a text are plain text.  Null and empty
    texts, and texts that either tokenizer cannot give back byte for byte, have no tokens.
    One row per input row: repeated rows and null keys stay.
    """
    with open(rank_file, "rb") as ranks, open(piece_model, "rb") as model:
        rank_lines, model_bytes = ranks.read(), model.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(rank_lines, model_bytes)
        for batch in batches:
            for part, texts in groups_of_rows(batch, "text", _GROUP_BYTES):
                columns = [part.column("key"), *aligner.align(texts)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "n_a", "n_b", "groups", "links"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(align, f"key {kind}, n_a long, n_b long, groups string, links binary").withColumnRenamed(
        "key", key
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """(a, b, n): how often each A token ends together with each B token in all texts.

    Of two tokens that end together one is the end of the other, so there are never more
    rows than the two vocabularies have characters, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, links in groups_of_rows(batch, "links"):
                pairs, n = np.unique(np.frombuffer(b"".join(filter(None, links)), "<u8"), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view("<i8")), pa.array(n)], names=["pair", "n"])

    return (
        aligned.select("links")
        .mapInArrow(count, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .select(
            F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("a"),
            F.shiftright("pair", 32).cast("int").alias("b"),
            "n",
        )
    )


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best``, the links that are the commonest for their B token, ties included,
    and ``count_sum``, the sum of the links' counts.  ``counts`` comes from ``count_links``
    and is sent whole to the tasks; the vocabularies bound its size."""
    best = F.col("n") == F.max("n").over(Window.partitionBy("b"))
    known = counts.select(
        (F.shiftleft(F.col("b").cast("long"), 32) + F.col("a")).alias("pair"), "n", best.alias("best")
    ).orderBy("pair").toArrow()
    pairs, n, is_best = (known.column(c).to_numpy() for c in ("pair", "n", "best"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, links in groups_of_rows(batch, "links"):
                at = np.searchsorted(pairs, np.frombuffer(b"".join(l or b"" for l in links), "<i8"))
                ends = np.cumsum([0, *(len(l or b"") // 8 for l in links)])
                sums = [np.diff(np.append(0, np.cumsum(values[at]))[ends]) for values in (is_best.astype(np.int64), n)]
                columns = [*part.columns, *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "n_best", "count_sum"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema)
    return aligned.mapInArrow(rate, f"{fields}, n_best long, count_sum long")


def common_values(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks, in each of two ascending lists, of the values that both hold."""
    ended = np.append(long, _LAST)
    rank = np.arange(0, len(short), _STRETCH)
    at = np.searchsorted(long, short[rank])
    found = [(rank[:0], rank[:0])]
    for _ in range(min(_STRETCH, len(short))):
        at, rank = at[rank < len(short)], rank[rank < len(short)]
        value = short[rank]
        # Gallop: ``low`` is never past the value's place, ``high`` never before it in the end.
        low, high, step = at, at, 1
        while (behind := ended[high] < value).any():
            low = np.where(behind, high + 1, low)
            high = np.where(behind, np.minimum(high + step, len(long)), high)
            step *= 2
        while (apart := low < high).any():
            middle = (low + high) // 2
            before = ended[middle] < value
            low, high = np.where(apart & before, middle + 1, low), np.where(apart & ~before, middle, high)
        both = ended[low] == value
        found.append((rank[both], low[both]))
        at, rank = low, rank + 1
    short_ranks, long_ranks = (np.concatenate(f) for f in zip(*found))
    order = np.argsort(short_ranks)
    return short_ranks[order], long_ranks[order]


def piece_bytes(piece: str) -> bytes:
    """The text that a piece stands for."""
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()


class _Aligner:
    """Both tokenizers, the bytes and lengths of their tokens, and the ids as text."""

    def __init__(self, rank_lines: bytes, model_bytes: bytes):
        encoding = byte_pair_encoding(rank_lines)
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self.encode = [lambda t: encoding.encode_ordinary(" " + t), pieces.encode]
        self.tokens = [
            [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)],
            [piece_bytes(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())],
        ]
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in self.tokens]
        self.size = max(map(len, self.tokens))
        #: Each id followed by a comma, then by the sign that ends A's and B's part of a group.
        self.texts = [f"{i}{sign}" for sign in ",|;" for i in range(self.size)]

    def _ids(self, text: bytes | None) -> list[np.ndarray]:
        """Ids by both tokenizers, or none if either loses a byte."""
        none = [np.zeros(0, np.int32)] * 2
        if not text:
            return none
        both = [encode(text.decode()) for encode in self.encode]
        whole = all(
            b"".join(map(tokens.__getitem__, ids)) == b" " + text for ids, tokens in zip(both, self.tokens)
        )
        return [np.array(ids, np.int32) for ids in both] if whole else none

    def align(self, texts: list[bytes | None]) -> list[pa.Array]:
        """Number of A and B tokens, groups and links of each text.

        The texts are treated as one: each ends in both lists, so no group spans two.
        """
        both = list(zip(*map(self._ids, texts)))
        counts = [np.array([len(ids) for ids in side], np.int64) for side in both]
        ids = [np.concatenate(side) for side in both]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids)]
        if len(ends[0]) <= len(ends[1]):
            last = common_values(*ends)
        else:
            last = common_values(*ends[::-1])[::-1]
        sizes = [np.diff(side, prepend=-1) for side in last]
        links = np.stack([i[side] for i, side in zip(ids, last)], 1).astype("<u4").tobytes()
        signs = []
        for i, side, sign in zip(ids, last, (1, 2)):
            i = i.copy()
            i[side] += sign * self.size
            signs.append(i)
        # In writing, the B tokens of all groups before stand ahead of an A token, and so on.
        written = np.empty(counts[0].sum() + counts[1].sum(), np.int32)
        written[np.arange(len(ids[0])) + np.repeat(np.cumsum(sizes[1]) - sizes[1], sizes[0])] = signs[0]
        written[np.arange(len(ids[1])) + np.repeat(np.cumsum(sizes[0]), sizes[1])] = signs[1]
        text_ends = np.cumsum(counts[0] + counts[1])
        group_ends = np.searchsorted(last[0], np.cumsum(counts[0]))
        groups = [
            "".join(map(self.texts.__getitem__, written[end - size : end].tolist()))[:-1]
            for end, size in zip(text_ends.tolist(), (counts[0] + counts[1]).tolist())
        ]
        parts = [links[8 * a : 8 * b] for a, b in zip([0, *group_ends[:-1].tolist()], group_ends.tolist())]
        return [pa.array(counts[0]), pa.array(counts[1]), pa.array(groups, pa.string()), pa.array(parts, pa.binary())]
