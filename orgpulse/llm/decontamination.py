"""Finding benchmark passages in documents with the Wu-Manber multi-pattern search.

Texts are brought into one form, lower-case words with single blanks, and every run of
``window`` words of a benchmark item becomes a test string.  A table gives for each block
of bytes how far the search may jump, because no test string holds the block nearer to its
end.  Where it may not jump, the test strings that end their common length in this block
are fetched from its bucket and compared byte for byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgpulse.llm.arrow_text import groups_of_rows, plain_words
from orgpulse.workspace import checkpoint_root

#: Bytes of benchmark text whose tables one task holds at a time.
BLOCK_BYTES = 4_000_000
#: The search runs on stretches of so many bytes side by side.
_STRETCH = 512
#: Candidates compared at a time.
_CANDIDATES = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPANS = "array<struct<first_word:long,n_words:long>>"


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The words of each document that lie in a passage of a benchmark item.

    Columns: the key; ``n_words``; ``spans``, the runs of words inside any occurrence of
    ``window`` consecutive words of an item, as first word (from 0) and number of words,
    in order and apart; ``items``, the ids of the items found, as text in text order.  An
    item with fewer words counts as one window; one without words is never found.

    One row per input row: repeated rows and null keys stay.  Null and empty texts have no
    words.  Items with a null id or text are ignored, and items with equal ids are one.
    Without documents the result is empty; without items nothing is found.

    A benchmark over ``block_bytes`` is searched in several passes over the documents, so
    that no task holds more than one part of it; rows are checkpointed between passes.
    """
    rows = docs.select(
        docs[key].alias("key"), docs[text].alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    items = (
        benchmark.select(benchmark[item].cast("string").alias("item"), benchmark[item_text].alias("text"))
        .where("item is not null and text is not null")
        .distinct()
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / block_bytes))
    if passes > 1:
        checkpoint_root(docs.sparkSession)
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).collect()
        rows = rows.mapInArrow(_search([(r["item"], r["text"].encode()) for r in part], window), rows.schema)
        if i < passes - 1:
            rows = rows.checkpoint()
    return rows.select(F.col("key").alias(key), "n_words", "spans", "items")


def _search(items: list[tuple[str, bytes]], window: int):
    """The function that adds what it finds of ``items`` to each row's spans and items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, searches = _test_strings(items, window)
        for batch in batches:
            for part, texts in groups_of_rows(batch, "text"):
                joined = _Joined([plain_words(t) for t in texts])
                found = [s.occurrences(joined.bytes, joined.blocks) for s in searches]
                spans, hits = joined.covered(part.column("spans"), found)
                new = [[] for _ in texts]
                for row, i in hits:
                    new[row].append(names[i])
                known = part.column("items").to_pylist()
                columns = {
                    "n_words": pa.array(joined.n_words, pa.int64()),
                    "spans": spans.cast(part.schema.field("spans").type),
                    "items": pa.array([sorted({*a, *b}) for a, b in zip(known, new)], part.schema.field("items").type),
                }
                yield pa.RecordBatch.from_arrays(
                    [columns.get(name, part.column(name)) for name in part.schema.names], schema=part.schema
                )

    return search


def _test_strings(items: list[tuple[str, bytes]], window: int) -> tuple[list[str], list[_WuManber]]:
    """Item names and one search per class of lengths, so that short strings don't shorten
    the jumps of long ones."""
    names = sorted({name for name, _ in items})
    number = {name: i for i, name in enumerate(names)}
    strings = {
        (b" %b " % b" ".join(words[i : i + window]), number[name])
        for name, words in ((name, plain_words(text)) for name, text in items)
        for i in range(max(1, len(words) - window + 1))
        if words
    }
    classes: dict[int, list] = {}
    for string in sorted(strings):
        classes.setdefault(len(string[0]).bit_length(), []).append(string)
    return names, [_WuManber(*zip(*group)) for group in classes.values()]


def _every_block(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as a number; past the end are zeros."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


class _WuManber:
    """Search for many strings at once; ``owners`` are the numbers they are reported as."""

    def __init__(self, strings: tuple[bytes, ...], owners: tuple[int, ...]):
        self.owners = np.array(owners)
        self.lengths = np.array([len(s) for s in strings])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.blocks = _every_block(b"".join(strings))
        self.common = int(self.lengths.min())
        self.width = min(8, self.common)
        self.unused_bits = np.uint64(64 - 8 * self.width)
        last = self.common - self.width
        self.bits = np.uint64(64 - min(22, (4 * len(strings) * (last + 1)).bit_length()))
        self.jumps = np.full(1 << (64 - int(self.bits)), last + 1, np.int64)
        for i in range(last + 1):
            self.jumps[self._slot(self.blocks[self.begins + i])] = last - i
        ends = self._slot(self.blocks[self.begins + last])
        self.bucket = np.argsort(ends, kind="stable")
        self.bucket_starts = np.searchsorted(ends[self.bucket], np.arange(len(self.jumps) + 1))

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks << self.unused_bits) * _FACTOR >> self.bits).astype(np.int64)

    def occurrences(self, text: bytes, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and owner of every occurrence in ``text``."""
        at = np.arange(0, max(0, len(text) - self.common + 1), _STRETCH)
        ends = np.minimum(at + _STRETCH, len(text) - self.common + 1)
        last, stops = self.common - self.width, [np.zeros(0, np.int64)]
        while len(at):
            jump = self.jumps[self._slot(blocks[at + last])]
            stops.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            at, ends = at[at < ends], ends[at < ends]
        at = np.concatenate(stops)
        slots = self._slot(blocks[at + last])
        sizes = self.bucket_starts[slots + 1] - self.bucket_starts[slots]
        total = np.cumsum(sizes)
        cuts = np.searchsorted(total, np.arange(_CANDIDATES, total[-1] if len(total) else 0, _CANDIDATES))
        found = [
            self._compare(blocks, *self._candidates(*rows))
            for rows in zip(np.split(at, cuts), np.split(slots, cuts), np.split(sizes, cuts))
        ]
        begins, strings = (np.concatenate(c) for c in zip(*found))
        return begins, begins + self.lengths[strings], self.owners[strings]

    def _candidates(self, at: np.ndarray, slots: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each position with each string of its bucket."""
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(at, sizes), self.bucket[np.repeat(self.bucket_starts[slots], sizes) + within]

    def _compare(self, blocks: np.ndarray, at: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The candidates whose string stands at their position, compared block by block."""
        same, offset = [(at[:0], strings[:0])], 0
        while len(at):
            last = self.lengths[strings] - self.width
            to = np.minimum(offset, last)
            equal = (blocks[at + to] ^ self.blocks[self.begins[strings] + to]) << self.unused_bits == 0
            whole = equal & (to == last)
            same.append((at[whole], strings[whole]))
            at, strings = at[equal & ~whole], strings[equal & ~whole]
            offset += self.width
        return np.concatenate([s[0] for s in same]), np.concatenate([s[1] for s in same])


class _Joined:
    """The words of several texts laid end to end, with a line feed after each text."""

    def __init__(self, texts: list[list[bytes]]):
        parts = [b" %b \n" % b" ".join(words) for words in texts]
        self.bytes = b"".join(parts)
        self.blocks = _every_block(self.bytes)
        self.n_words = np.array([len(words) for words in texts], np.int64)
        self.ends = np.cumsum([len(p) for p in parts])

    def covered(self, known: pa.Array, found: list[tuple]) -> tuple[pa.Array, list[tuple[int, int]]]:
        """Each text's runs of words in ``known`` spans or in what was ``found``, and (text, owner) pairs."""
        begins, ends, owners = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*found) if found else [()] * 3))
        first_words = np.cumsum(self.n_words) - self.n_words
        edge = np.zeros(self.n_words.sum() + 1, np.int64)
        if len(begins):
            data = np.frombuffer(self.bytes, np.uint8)
            starts = np.flatnonzero((data[:-1] == 32) & (data[1:] > 32)) + 1
            np.add.at(edge, np.searchsorted(starts, begins), 1)
            np.add.at(edge, np.searchsorted(starts, ends - 1), -1)
        sizes = np.diff(known.offsets.to_numpy())
        if sizes.sum():
            old = known.flatten()
            begin = old.field("first_word").to_numpy() + np.repeat(first_words, sizes)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + old.field("n_words").to_numpy(), -1)
        inside = np.cumsum(edge)[:-1] > 0
        text_of = np.repeat(np.arange(len(self.n_words)), self.n_words)
        words = np.flatnonzero(inside)
        new_run = np.ones(len(words), bool)
        new_run[1:] = (np.diff(words) > 1) | (np.diff(text_of[words]) > 0)
        run_starts = np.flatnonzero(new_run)
        lengths = np.diff(np.append(run_starts, len(words)))
        owner_text = text_of[words[run_starts]]
        offsets = np.searchsorted(owner_text, np.arange(len(self.n_words) + 1))
        spans = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            pa.StructArray.from_arrays(
                [pa.array(words[run_starts] - first_words[owner_text]), pa.array(lengths)], ["first_word", "n_words"]
            ),
        )
        pairs = np.unique(np.stack([np.searchsorted(self.ends, begins, "right"), owners], 1), axis=0)
        return spans, pairs.tolist()
