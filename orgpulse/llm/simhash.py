"""Near-duplicate documents by SimHash: a binary trie over fingerprints, joined with itself.

A pair of trie nodes is followed down together, one bit at a time.  Bits in which the
two sides differ add up, and a pair over the allowed number is dropped with everything
below it.

To share the join between tasks, the 64 bits are cut into one band more than the bits
that may differ.  Two near fingerprints agree in at least one whole band, so each band
gives a trie that starts with its bits, and only its subtrees need joining.  A subtree
that holds too many fingerprints for one task is opened further: pairs of its children
become tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orgpulse.llm.arrow_text import groups_of_rows
from orgpulse.llm.components import connected_components, merge_groups
from orgpulse.workspace import checkpoint_root

SEED = 42
#: Shingles whose bits are unpacked at once (64 bytes each).
_CHUNK = 100_000
#: Pairs of trie nodes followed at once; more are halved and taken in turn.
_FRONTIER = 1_000_000


def fingerprint_of(text: bytes | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    join, digest = b" ".join, xxhash.xxh64_intdigest
    if len(words) < shingle_words:
        hashes = [digest(join(words), SEED)]
    else:
        runs = zip(*(words[i:] for i in range(shingle_words)))
        hashes = [digest(join(run), SEED) for run in runs]
    codes = np.array(hashes, dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(codes), _CHUNK):
        part = codes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(codes), bitorder="little").view("<u8")[0])


def with_fingerprint(
    docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "fingerprint"
) -> DataFrame:
    """Add the SimHash of each row's whole text as a long; other columns stay as they are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in groups_of_rows(batch, text):
                codes = np.array([fingerprint_of(t, shingle_words) for t in texts], dtype=np.uint64)
                columns = [*part.columns, pa.array(codes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, name])

    others = docs.drop(name)
    return others.mapInArrow(add, StructType([*others.schema, StructField(name, LongType())]))


def fingerprint_components(
    fingerprints: DataFrame, max_bits: int = 2, name: str = "fingerprint", task_limit: int = 50_000
) -> DataFrame:
    """(fingerprint, component) for each distinct fingerprint that has a near one.

    Fingerprints are linked at ``max_bits`` or fewer differing bits; ``component`` is
    one fingerprint of the linked group.  Repeats are merged first, so copies of one
    text cost nothing here.  ``task_limit`` only decides how the work is shared.
    """
    distinct = fingerprints.select(F.col(name).alias("code")).where("code is not null").distinct()
    rows = distinct.select("code", F.explode(_bands(F.col("code"), max_bits)).alias("band")).select(
        "code", F.col("band.cell").alias("cell"), F.col("band.next").alias("next")
    )
    rows = _open_large_cells(rows, max_bits, task_limit)
    links = (
        rows.select("cell", "code")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(lambda batches: _join_cells(batches, max_bits), "a long, b long")
    )
    return connected_components(links).select(
        F.col("node").alias(name), F.col("component").alias("component")
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: (key, fingerprint, component_id).

    ``component_id`` is the smallest key reachable over near fingerprints, the
    document's own included.  Documents without text or without words share
    fingerprint zero and link like any others.  Rows with a null key get a component
    too, but never name one; it is null only if the whole group has no key.
    Repeated rows and keys each give a row.
    """
    checkpoint_root(docs.sparkSession)
    # Sixteen bytes a document, written once so that texts are hashed once.
    named = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    marked = with_fingerprint(named, shingle_words=shingle_words).drop("text").checkpoint()
    groups = fingerprint_components(marked, max_bits)
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    placed = firsts.join(groups, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = placed.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(
        F.col("id").alias(key), "fingerprint", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The documents with one row left of each near-duplicate group, the smallest key's.

    Columns are unchanged.  A null key comes after all others; equal keys are settled
    by their text, so repeated rows leave one.  Texts are shuffled by key and text, never
    by group, so a group with very many copies does not meet in one task.
    """
    checkpoint_root(docs.sparkSession)
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = with_fingerprint(named, shingle_words=shingle_words)
    order = F.struct(F.col("key").isNull().alias("unnamed"), "key", F.xxhash64("text").alias("content"))
    # A first choice among equal fingerprints, then among the few left in each group.
    codes = marked.groupBy("fingerprint").agg(F.min(order).alias("first")).checkpoint()
    groups = fingerprint_components(codes, max_bits)
    kept = (
        codes.join(groups, "fingerprint", "left")
        .groupBy(F.coalesce("component", "fingerprint"))
        .agg(F.min("first").alias("first"))
        .select(_plain("first.key").alias("__key"), F.col("first.content").alias("__content"))
    )
    # Repeated rows are merged before the shuffle, which the join then uses too.
    rows = docs.groupBy(_plain(key).alias("__key"), F.xxhash64(text).alias("__content")).agg(
        F.min_by(F.struct(*docs.columns), F.col(key).isNull()).alias("row")
    )
    return rows.join(kept, ["__key", "__content"], "left_semi").select("row.*")


def _plain(key: str) -> Column:
    """A key as text that is never null, so that joins can match it."""
    return F.coalesce(F.col(key).cast("string"), F.lit(""))


def _bands(code: Column, max_bits: int) -> Column:
    """A subtree for each band: its bits with the band's number, and where the next bits start."""
    edges = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    cells = [
        F.struct(
            F.xxhash64(
                F.lit(band), F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            ).alias("cell"),
            F.lit(high % 64).alias("next"),
        )
        for band, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    return F.array(*cells)


def _open_large_cells(rows: DataFrame, max_bits: int, task_limit: int) -> DataFrame:
    """Replace each subtree over ``task_limit`` by the pairs of its children four bits on.

    A fingerprint goes to the pair of its own child with itself and with each child
    that differs in at most ``max_bits`` of the four bits.
    """
    masks = [m for m in range(16) if m.bit_count() <= max_bits]
    for _ in range(16):
        large = rows.groupBy("cell").count().where(F.col("count") > task_limit).select("cell").checkpoint()
        if large.isEmpty():
            break
        own = F.expr("shiftrightunsigned(code, next) & 15")
        opened = (
            rows.join(large, "cell", "left_semi")
            .withColumn("own", own)
            .withColumn("other", F.explode(F.array(*[F.col("own").bitwiseXOR(F.lit(m)) for m in masks])))
            .select(
                "code",
                F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                ((F.col("next") + 4) % 64).alias("next"),
            )
        )
        rows = rows.join(large, "cell", "left_anti").select("code", "cell", "next").unionAll(opened)
    return rows


def _join_cells(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each cell; the rows of a cell follow one another."""
    cells, codes = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([cells, batch.column("cell").to_numpy()])
        codes = np.concatenate([codes, batch.column("code").to_numpy()])
        open_from = int(np.argmax(cells == cells[-1])) if len(cells) else 0
        yield _links(cells[:open_from], codes[:open_from], max_bits)
        cells, codes = cells[open_from:], codes[open_from:]
    yield _links(cells, codes, max_bits)


def _links(cells: np.ndarray, codes: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """One link from each linked fingerprint to the lowest of its piece within the cell."""
    values = codes.view(np.uint64)
    order = np.lexsort((values, cells))
    cells, values = cells[order], values[order]
    root = np.arange(len(values))
    for left, right in trie_self_join(cells, values, max_bits):
        merge_groups(root, left, right)
    linked = np.flatnonzero(root != np.arange(len(values)))
    signed = values.view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(signed[linked]), pa.array(signed[root[linked]])], names=["a", "b"]
    )


def trie_self_join(
    cells: np.ndarray, values: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values in the same cell that differ in at most ``max_bits`` bits.

    Rows are sorted by cell and value, so a trie node is a range of rows, and the rows
    with a one in the next bit are the end of the range.  All pairs of nodes of a level
    move down one bit together.
    """
    if not len(values):
        return
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    ends = np.r_[starts[1:], len(cells)]
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    stack = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        if not pairs.shape[1]:
            continue
        if bit < 0:
            apart = pairs[0] != pairs[2]
            yield pairs[0][apart], pairs[2][apart]
            continue
        if pairs.shape[1] > _FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        ones = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        a0, a1, b0, b1, differ = pairs
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        below = np.concatenate(
            [
                np.stack([a0, a_mid, b0, b_mid, differ]),
                np.stack([a_mid, a1, b_mid, b1, differ]),
                np.stack([a0, a_mid, b_mid, b1, differ + 1]),
                np.stack([a_mid, a1, b0, b_mid, differ + 1])[:, ~same],
            ],
            axis=1,
        )
        a0, a1, b0, b1, differ = below
        alone = (a0 == b0) & (a1 - a0 < 2)
        stack.append((bit - 1, below[:, (a1 > a0) & (b1 > b0) & (differ <= max_bits) & ~alone]))
