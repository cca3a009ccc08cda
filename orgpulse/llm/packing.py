"""Packing documents into training sequences by harmonic classes, without a shuffle.

A document of between a k-th and a (k+1)-th of a sequence is of class k, and k documents
of that class share a sequence.  The start of the next document takes the space they
leave; its rest is classed like a document of its own.  So a sequence cuts one document at
most, others stay whole, and only the last sequence of a task is padded.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orgpulse.llm.arrow_text import groups_of_rows

#: Bytes of text whose pieces are given out together; their tokens take more room than the text.
GROUP_BYTES = 1_000_000
#: Bits of a sequence id that count the sequences of one task.
_TASK_SHIFT = 36
#: How the byte-level vocabulary cuts a text before merging bytes: contractions, words,
#: numbers, other signs and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def byte_pair_encoding(rank_lines: bytes, special_tokens: dict[str, int] | None = None) -> tiktoken.Encoding:
    """An encoding from lines of a token in base64 and its id, and special tokens with theirs."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens or {}
    )


class Piece(NamedTuple):
    """A stretch of a document's tokens: ``ids`` from ``start`` on, of ``total``."""

    key: object
    start: int
    ids: np.ndarray
    total: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


class HarmonicPacker:
    """Puts pieces into sequences of ``capacity`` tokens and gives out those that are full.

    Fewer than ``classes`` squared pieces wait, whatever comes.
    """

    def __init__(self, capacity: int, classes: int = 16):
        self.capacity, self.classes = capacity, classes
        self.waiting: dict[int, list[Piece]] = defaultdict(list)
        self.opened: list[Piece] = []
        self.space = capacity

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        if self.opened:
            piece = yield from self._fill(piece)
        while len(piece.ids) >= self.capacity:
            whole, piece = piece.cut(self.capacity)
            yield [whole]
        if not len(piece.ids):
            return
        members = min(self.capacity // len(piece.ids), self.classes)
        self.waiting[members].append(piece)
        if len(self.waiting[members]) == members:
            for member in self.waiting.pop(members):
                yield from self._fill(member)

    def rest(self) -> Iterator[list[Piece]]:
        """What waits, laid end to end; only the last sequence may be short."""
        for members in sorted(self.waiting):
            for piece in self.waiting.pop(members):
                while len(piece.ids):
                    piece = yield from self._fill(piece)
        if self.opened:
            yield self.opened
            self.opened, self.space = [], self.capacity

    def _fill(self, piece: Piece) -> Iterator[list[Piece]]:
        """Put what fits into the opened sequence; returns what is left of the piece."""
        placed, left = piece.cut(self.space)
        self.opened.append(placed)
        self.space -= len(placed.ids)
        if not self.space:
            yield self.opened
            self.opened, self.space = [], self.capacity
        return left


def pack_documents(
    docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", capacity: int = 1024,
    end_id: int = 0, special_tokens: dict[str, int] | None = None,
) -> DataFrame:
    """One row per piece, with its tokens and its place in a sequence.

    Columns: the key; ``start``, the document's tokens before the piece; ``length``;
    ``tokens``, the piece's ids as little-endian 32-bit integers; ``doc_tokens``, the
    document's tokens with ``end_id``, which closes every document; ``sequence_id``;
    and ``offset`` in that sequence.  A null or empty text is ``end_id`` alone.  Repeated
    rows and null keys are packed as they come, other columns are left out, and an empty
    table gives no pieces.

    ``rank_file`` holds a byte-level vocabulary, a line for each token; it is read here and
    sent to the tasks.  Names of ``special_tokens`` in a text become their ids; all others
    are plain text.  Sequence ids hold the number of the task that filled them; a task that
    runs again makes the same.
    """
    with open(rank_file, "rb") as f:
        rank_lines = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pair_encoding(rank_lines, special_tokens)
        packer = HarmonicPacker(capacity)
        numbers = count(TaskContext.get().partitionId() << _TASK_SHIFT)
        for batch in batches:
            for part, texts in groups_of_rows(batch, "text", GROUP_BYTES):
                done = []
                for row, raw in zip(part.column("key").to_pylist(), texts):
                    ids = encoding.encode_to_numpy((raw or b"").decode(), allowed_special="all")
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                    for sequence in packer.add(Piece(row, 0, ids, len(ids))):
                        done += _placed(sequence, next(numbers))
                yield _rows(done, key_type)
        yield _rows([row for sequence in packer.rest() for row in _placed(sequence, next(numbers))], key_type)

    named = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    key_type = pa.int64() if dict(named.dtypes)["key"] == "bigint" else pa.string()
    if key_type == pa.string():
        named = named.withColumn("key", named["key"].cast("string"))
    kind = "long" if key_type == pa.int64() else "string"
    return named.mapInArrow(
        pack,
        f"key {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("key", key)


def _placed(sequence: list[Piece], sequence_id: int) -> Iterator[tuple]:
    """Result rows of the pieces of one sequence, laid end to end."""
    offset = 0
    for piece in sequence:
        yield piece.key, piece.start, len(piece.ids), piece.ids.tobytes(), piece.total, sequence_id, offset
        offset += len(piece.ids)


def _rows(done: list, key_type: pa.DataType) -> pa.RecordBatch:
    kinds = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["key", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    columns = list(zip(*done)) if done else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
