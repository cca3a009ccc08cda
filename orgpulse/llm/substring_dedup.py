"""Removal of repeated passages with suffix automata.

A passage repeats if a window of so many words occurs in another place too.  Comparing
all documents with an automaton of the whole corpus can't be done in one task, so the
automaton comes in reference shards, and a window only visits the shard that can hold
its copies: the shard of its anchor, which is the lowest hash of any eight words in it.
Equal windows have equal anchors.

1. Each document is cut into stretches of windows with the same anchor.  Only hashes are
   kept of them.
2. Stretches whose anchor occurs in one place are done with.  Equal stretches are merged and
   counted.
3. The words of one stretch of each kind are fetched.  Each shard's automaton is built
   from them, sent to all stretches of that anchor, and streaming a stretch through it
   gives its matching statistics: for each word the longest match that ends there.
4. Words in matches of at least a window's length are removed from the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orgpulse.llm.arrow_text import groups_of_rows
from orgpulse.workspace import fresh_folder

#: Words in an anchor.
ANCHOR = 8
#: Different stretches in one automaton; an anchor with more gets more shards.
SHARD = 2_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: The number that undoes a multiplication by the factor.
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 600_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def stretches(codes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(anchor, hash of the words, first word, number of words, again) of each stretch of a document.

    A stretch holds neighbouring windows with one anchor.  ``again`` tells whether the
    anchor's words stand in several places of the document, perhaps of the stretch.
    Hashes of runs of words come from running sums, modulo 2**64.
    """
    count = len(codes) - window + 1
    sums = np.r_[np.uint64(0), np.cumsum(codes * _powers(_FACTOR, len(codes)), dtype=np.uint64)]
    back = _powers(_INVERSE, len(codes))
    low = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: len(sums) - ANCHOR])
    ranked = np.sort(low)
    several = ranked[1:][ranked[1:] == ranked[:-1]]
    # The lowest over a growing number of neighbours, doubling until the window is full.
    need, span = window - ANCHOR + 1, 1
    while span < need:
        step = min(span, need - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    words = np.r_[first[1:], count] - first + window - 1
    kind = _mixed((sums[first + words] - sums[first]) * back[first])
    return low[first], kind, first, words, np.isin(low[first], several)


class SuffixAutomaton:
    """All substrings of several word sequences, with how often each occurs."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def add(self, words: list, times: int) -> None:
        """Add a sequence that occurs ``times`` times."""
        last = 0
        for word in words:
            last = self._extend(last, word)
            self.count[last] += times

    def _extend(self, last: int, word: object) -> int:
        follow, link, length = self.next, self.link, self.length
        if word in follow[last]:
            known = follow[last][word]
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        state = self._state({}, 0, length[last] + 1)
        while last >= 0 and word not in follow[last]:
            follow[last][word] = state
            last = link[last]
        if last >= 0:
            known = follow[last][word]
            link[state] = known if length[known] == length[last] + 1 else self._split(last, word, known)
        return state

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: object, known: int) -> int:
        """Give the shorter substrings of a state one of their own."""
        shorter = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = shorter
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def close(self) -> None:
        """Add the counts of longer substrings to those that end them."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.count[self.link[state]] += self.count[state]

    def matches(self, words: list, times: int) -> Iterator[int]:
        """For each word, the length of the longest match ending there that occurs ``times`` times."""
        follow, link, length, count = self.next, self.link, self.length, self.count
        state, matched = 0, 0
        for word in words:
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word in follow[state]:
                state, matched = follow[state][word], matched + 1
            while state and count[state] < times:
                state = link[state]
                matched = length[state]
            yield matched


def covered(automaton: SuffixAutomaton, words: list, times: int, window: int) -> list[tuple[int, int]]:
    """Spans (first word, end) in matches of at least ``window`` words, merged where they touch."""
    spans: list[tuple[int, int]] = []
    for end, matched in enumerate(automaton.matches(words, times), 1):
        if matched >= window:
            first = end - matched
            while spans and spans[-1][1] >= first:
                first = min(first, spans.pop()[0])
            spans.append((first, end))
    return spans


def repeated_spans(docs: DataFrame, window: int, text: str) -> DataFrame:
    """(content, spans) for texts that hold repeated windows; spans are (first, end) in words.

    ``docs`` has ``__content``, a key that equal texts share.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "stretches")
    docs.select(F.col("__content").alias("content"), F.col(text).alias("text")).mapInArrow(
        lambda b: _cut(b, window), "content long, anchor long, kind long, first int, words int, again boolean"
    ).write.parquet(path)
    every = spark.read.parquet(path)
    repeated = (
        every.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("stretches"), F.bool_or("again").alias("again"))
        .where((F.col("stretches") > 1) | F.col("again"))
        .select("anchor")
    )
    path = fresh_folder(spark, "repeated-stretches")
    every.join(repeated, "anchor", "left_semi").write.parquet(path)
    places = spark.read.parquet(path)
    kinds = places.groupBy("anchor", "kind").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("content", "first", "words")).alias("at")
    )
    shards = kinds.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards"))
    wanted = (
        kinds.join(shards, "anchor")
        .groupBy("at.content")
        .agg(F.collect_list(F.struct("anchor", "kind", "times", "shards", "at.first", "at.words")).alias("wanted"))
    )
    # All columns are passed on, so that removal can use the same shuffle of the documents.
    # A text that occurs several times is read several times, but its stretches are merged again.
    fetched = (
        docs.join(wanted.withColumnsRenamed({"content": "__content", "wanted": "__wanted"}), "__content")
        .mapInArrow(
            lambda b: _fetch(b, text), "anchor long, kind long, times long, shards int, words binary"
        )
        .groupBy("anchor", "kind")
        .agg(F.max("times").alias("times"), F.max("shards").alias("shards"), F.max("words").alias("words"))
    )
    own = F.pmod("kind", "shards")
    dealt = (
        fetched.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select("anchor", "shard", (own == F.col("shard")).alias("reference"), "kind", "times", "words")
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard", F.col("reference").desc())
    )
    found = dealt.mapInArrow(
        lambda b: _match(b, window), "anchor long, kind long, spans array<struct<first:int,end:int>>"
    )
    # Copies of a text share its spans, so that no list grows with their number.
    return (
        places.select("content", "anchor", "kind", "first")
        .distinct()
        .join(found, ["anchor", "kind"])
        .select(
            "content",
            F.transform(
                "spans",
                lambda s: F.struct(
                    (s["first"] + F.col("first")).alias("first"), (s["end"] + F.col("first")).alias("end")
                ),
            ).alias("spans"),
        )
        .groupBy("content")
        .agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    )


def drop_repeated_passages(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Documents without the words of repeated passages, and counts of all and removed words.

    Words are runs of characters other than ASCII white space.  A word goes if a window
    of ``window`` words around it occurs anywhere else, in the same document or another;
    all copies go.  The text that is left is its words joined by single blanks.  New columns:
    ``n_words`` and ``n_removed``.  Null texts count as empty and become so.  Repeated rows
    are copies of each other.
    """
    others = docs.drop("n_words", "n_removed")
    keyed = others.withColumn("__content", F.xxhash64(text, F.length(text)))
    spans = repeated_spans(keyed, window, text)
    joined = keyed.join(
        spans.select(F.col("content").alias("__content"), F.col("spans").alias("__spans")), "__content", "left"
    ).select(*others.columns, "__spans")
    schema = StructType([*others.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return joined.mapInArrow(lambda b: _remove(b, text), schema)


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        for part, texts in groups_of_rows(batch, "text"):
            found = []
            for content, text in zip(part.column("content").to_pylist(), texts):
                words = (text or b"").split()
                if len(words) >= window:
                    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                    found.append((content, *stretches(codes, window)))
            if found:
                names, *columns = zip(*found)
                anchor, kind, first, length, again = map(np.concatenate, columns)
                content = np.repeat(np.array(names, np.int64), [len(c) for c in columns[0]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(content), pa.array(anchor.view(np.int64)), pa.array(kind.view(np.int64)),
                        pa.array(first, pa.int32()), pa.array(length, pa.int32()), pa.array(again),
                    ],
                    names=["content", "anchor", "kind", "first", "words", "again"],
                )


def _fetch(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The words of the wanted stretches of each text."""
    for batch in batches:
        for part, texts in groups_of_rows(batch, text):
            wanted = part.column("__wanted")
            rows = wanted.flatten()
            row_of = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
            columns = rows.flatten()
            words, now = [], -1
            for row, first, count in zip(row_of.tolist(), columns[4].to_pylist(), columns[5].to_pylist()):
                if row != now:
                    now, own = row, texts[row].split()
                words.append(b" ".join(own[first : first + count]))
            yield pa.RecordBatch.from_arrays(
                [*columns[:4], pa.array(words, pa.binary())], names=["anchor", "kind", "times", "shards", "words"]
            )


def _match(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Build each shard's automaton from its reference stretches, which come first, and stream all through it."""
    spans_type = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))

    def rows(found: list) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), spans_type]
        columns = list(zip(*found)) if found else [[]] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "kind", "spans"]
        )

    def spans(automaton: SuffixAutomaton, kind: int, words: list, times: int) -> list:
        # A reference stretch meets itself in the automaton, so it needs a second occurrence.
        found = covered(automaton, words, times, window)
        return [(now[0], kind, [{"first": a, "end": b} for a, b in found])] if found else []

    now, automaton, reference, closed = None, SuffixAutomaton(), [], False
    for batch in batches:
        found: list = []
        for anchor, shard, own, kind, times, raw in zip(*(c.to_pylist() for c in batch.columns)):
            if (anchor, shard) != now:
                if not closed:
                    automaton.close()
                    found += [r for k, w in reference for r in spans(automaton, k, w, 2)]
                now, automaton, reference, closed = (anchor, shard), SuffixAutomaton(), [], False
            words = raw.split(b" ")
            if own:
                automaton.add(words, times)
                reference.append((kind, words))
                continue
            if not closed:
                automaton.close()
                found += [r for k, w in reference for r in spans(automaton, k, w, 2)]
                closed = True
            found += spans(automaton, kind, words, 1)
        yield rows(found)
    if not closed:
        automaton.close()
        yield rows([r for k, w in reference for r in spans(automaton, k, w, 2)])


def _remove(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Join the words outside the spans."""
    for batch in batches:
        for part, texts in groups_of_rows(batch, text):
            kept, counts, gone = [], [], []
            for raw, spans in zip(texts, part.column("__spans").to_pylist()):
                words = (raw or b"").split()
                counts.append(len(words))
                if spans:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, [s["first"] for s in spans], 1)
                    np.add.at(change, [s["end"] for s in spans], -1)
                    stays = (np.cumsum(change)[:-1] == 0).tolist()
                    words = [w for w, stay in zip(words, stays) if stay]
                gone.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            names = [n for n in part.schema.names if n != "__spans"]
            columns = [pa.array(kept, pa.binary()).cast(pa.string()) if n == text else part.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                names=[*names, "n_words", "n_removed"],
            )
