"""Document fingerprints as invertible Bloom lookup tables.

A text is cut into short paragraphs where its own bytes say so, so that an edit changes
only the paragraphs around it.  Its fingerprint is a table of cells.  The digest of each
paragraph is added to three cells, which hold a count, the sum of their digests and a
sum of checks.  The cells of two versions are subtracted: what they share cancels out,
and a cell that is left with a single digest gives it away.  Taking it out of its other
cells frees more, until the whole difference is known.  If cells remain, the tables
were too small for that difference, and larger ones are tried.

A fingerprint grows with its text, to less than half of its size, and can give all its
digests back.  So any two of them can be compared without the texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from orgpulse.llm.arrow_text import as_bytes, groups_of_rows

#: Cells of the smallest table, a multiple of three.
CELLS = 12
#: Bytes that decide whether a paragraph ends after them; one place in 64 does.
WINDOW = 8
#: Shortest paragraph within a text, and the longest one, in bytes.
SHORTEST, LONGEST = 16, 512
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
#: Digests have 48 bits and checks 32, so that a stored cell takes 12 bytes with its count.
_DIGEST, _CHECK = np.uint64(2**48 - 1), np.uint64(2**32 - 1)

#: Text numbers and digests of the paragraphs of several texts.
Digests = tuple[np.ndarray, np.ndarray]


def paragraphs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text numbers, starts, ends) of all paragraphs within the joined texts; none is empty."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(lengths)
    starts, joined = ends - lengths, b"".join(texts)
    cuts = np.empty(0, dtype=np.int64)
    if len(joined) > WINDOW:
        windows = np.ndarray(len(joined) - WINDOW, "<u8", joined, strides=(1,))
        steps = range(0, len(windows), 2**20)
        cuts = np.concatenate([np.flatnonzero(windows[i : i + 2**20] * _MIX >> np.uint64(58) == 0) + i for i in steps]) + WINDOW
        owner = np.searchsorted(ends, cuts, side="right")
        own = cuts - starts[owner] >= WINDOW
        cuts, owner = cuts[own], owner[own]
        # Repetitive text would be cut everywhere.
        apart = np.diff(cuts, prepend=-SHORTEST) >= SHORTEST
        cuts = cuts[apart | np.r_[True, owner[1:] != owner[:-1]][: len(cuts)]]
    first = np.sort(np.r_[starts[lengths > 0], cuts])
    size = np.diff(np.r_[first, len(joined)])
    parts = -(-size // LONGEST)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(first, parts) + part * LONGEST
    return np.searchsorted(ends, begin, side="right"), begin, np.r_[begin[1:], len(joined)][: len(begin)]


def digests(texts: list[bytes]) -> Digests:
    """Digests of all paragraphs; a repeated paragraph has another digest each time."""
    owner, begin, end = paragraphs(texts)
    joined, digest = memoryview(b"".join(texts)), xxhash.xxh64_intdigest
    codes = np.fromiter((digest(joined[a:b]) for a, b in zip(begin.tolist(), end.tolist())), np.uint64, len(owner))
    order = np.lexsort((codes, owner))
    owner, codes = owner[order], codes[order]
    at = np.arange(len(codes))
    repeat = at - np.maximum.accumulate(np.where(_fresh(owner, codes), at, 0))
    return _distinct(owner, _mixed(codes + repeat.astype(np.uint64)) & _DIGEST)


def _fresh(owner: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Where sorted pairs differ from the pair before."""
    return np.r_[True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])][: len(codes)]


def _distinct(owner: np.ndarray, codes: np.ndarray) -> Digests:
    """Sorted pairs without repeats, which no table could give back."""
    order = np.lexsort((codes, owner))
    order = order[_fresh(owner[order], codes[order])]
    return owner[order], codes[order]


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Well-mixed numbers: sums and differences of digests must not look like digests."""
    codes = (codes ^ (codes >> np.uint64(30))) * _STEPS[0]
    codes = (codes ^ (codes >> np.uint64(27))) * _MIX
    return codes ^ (codes >> np.uint64(31))


def _checks(codes: np.ndarray) -> np.ndarray:
    return _mixed(codes) >> np.uint64(32)


class Tables:
    """Lookup tables of many documents side by side, each with its own number of cells.

    Sizes are ``CELLS`` times a power of two, so that a larger table can be folded into a smaller one.
    """

    def __init__(self, sizes: np.ndarray):
        self.sizes, self.starts = sizes, np.r_[0, np.cumsum(sizes)]
        total = int(self.starts[-1])
        self.counts = np.zeros(total, dtype=np.int64)
        self.sums, self.checks = np.zeros(total, dtype=np.uint64), np.zeros(total, dtype=np.uint64)

    def add(self, owner: np.ndarray, codes: np.ndarray, times: np.ndarray | int = 1) -> None:
        """Add digests to their owners' tables, or take them out where ``times`` is -1."""
        third = self.sizes[owner] // 3
        times = np.broadcast_to(np.asarray(times, dtype=np.int64), codes.shape)
        signed = times.astype(np.uint64)
        sums, checks = codes * signed, _checks(codes) * signed
        for i, step in enumerate(_STEPS):
            spread = (codes ^ (codes >> np.uint64(29))) * step >> np.uint64(33)
            cell = self.starts[owner] + i * third + spread.astype(np.int64) % third
            self._put(cell, times, sums, checks)

    def _put(self, cell: np.ndarray, counts: np.ndarray, sums: np.ndarray, checks: np.ndarray) -> None:
        np.add.at(self.counts, cell, counts)
        np.add.at(self.sums, cell, sums)
        np.add.at(self.checks, cell, checks)

    def some(self, chosen: np.ndarray) -> Tables:
        """Copies of the tables where ``chosen`` is true."""
        found, cells = Tables(self.sizes[chosen]), np.repeat(chosen, self.sizes)
        found.counts, found.sums, found.checks = self.counts[cells], self.sums[cells], self.checks[cells]
        return found

    def minus(self, other: Tables) -> Tables:
        """The cells of these tables less those of others, the larger of each two folded to the smaller's size."""
        found = Tables(np.minimum(self.sizes, other.sizes))
        for tables, sign in ((self, 1), (other, -1)):
            table = np.repeat(np.arange(len(tables.sizes)), tables.sizes)
            third, small = tables.sizes[table] // 3, found.sizes[table] // 3
            row, column = np.divmod(np.arange(len(table)) - tables.starts[table], third)
            signed = np.int64(sign).astype(np.uint64)
            found._put(
                found.starts[table] + row * small + column % small,
                tables.counts * sign, tables.sums * signed, tables.checks * signed,
            )
        return found

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(owners, digests, times) taken out of the tables, and which tables are not empty then."""
        table = np.repeat(np.arange(len(self.sizes)), self.sizes)
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        # A table gives back at least one digest a turn, and no more than it has cells.
        for _ in range(int(self.sizes.max(initial=0))):
            single = np.flatnonzero(np.abs(self.counts) == 1)
            times = self.counts[single]
            signed = times.astype(np.uint64)
            codes = self.sums[single] * signed & _DIGEST
            true = _checks(codes) == self.checks[single] * signed & _CHECK
            owner, codes, times = table[single[true]], codes[true], times[true]
            if not len(codes):
                break
            order = np.lexsort((codes, owner))
            order = order[_fresh(owner[order], codes[order])]
            owner, codes, times = owner[order], codes[order], times[order]
            self.add(owner, codes, -times)
            found.append((owner, codes, times))
        rest = (self.counts != 0) | (self.sums & _DIGEST != 0)
        stuck = np.bincount(table[rest], minlength=len(self.sizes)) > 0
        return *(np.concatenate(x) for x in zip(*found)), stuck

    def totals(self) -> np.ndarray:
        """Number of digests in each table."""
        return np.add.reduceat(self.counts, self.starts[:-1]) // 3 if len(self.sizes) else self.sizes

    def texts(self) -> list[str]:
        """Each table as text: 2, 6 and 4 bytes a cell for count, digests and checks."""
        cells = np.empty((len(self.counts), 12), dtype=np.uint8)
        cells[:, :2] = self.counts.astype("<u2").view(np.uint8).reshape(-1, 2)
        cells[:, 2:8] = self.sums.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        cells[:, 8:] = self.checks.astype("<u4").view(np.uint8).reshape(-1, 4)
        return [base64.b64encode(cells[a:b].tobytes()).decode() for a, b in zip(self.starts, self.starts[1:])]

    @classmethod
    def of_texts(cls, texts: list[str]) -> Tables:
        """The tables that texts hold."""
        raw = [base64.b64decode(t) for t in texts]
        tables = cls(np.array([len(r) // 12 for r in raw], dtype=np.int64))
        cells = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, 12)
        wide = np.zeros((len(cells), 8), dtype=np.uint8)
        wide[:, :6] = cells[:, 2:8]
        tables.counts = cells[:, :2].copy().view("<u2").ravel().astype(np.int64)
        tables.sums = wide.view("<u8").ravel().astype(np.uint64)
        tables.checks = cells[:, 8:].copy().view("<u4").ravel().astype(np.uint64)
        return tables


def fingerprints(versions: Digests, count: int) -> Tables:
    """The table of each of ``count`` texts, large enough to give all its digests back."""
    owner, codes = versions
    needed = np.maximum(np.bincount(owner, minlength=count) * 1.3 / CELLS, 1)
    sizes, left = CELLS * 2 ** np.ceil(np.log2(needed)).astype(np.int64), np.ones(count, dtype=bool)
    while left.any():
        own = left[owner]
        trial = Tables(sizes[left])
        trial.add((np.cumsum(left) - 1)[owner[own]], codes[own])
        left[left] = trial.peel()[3]
        sizes[left] *= 2
    tables = Tables(sizes)
    tables.add(owner, codes)
    return tables


def difference(old: Tables, new: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pair numbers, digests, times) in which pairs of fingerprints differ; times are 1 if only the old one has it, else -1."""
    owner, codes, times, left = old.minus(new).peel()
    known = ~left[owner]
    found = [(owner[known], codes[known], times[known])]
    if left.any():
        # Too much differs for these tables.  Each gives back its own digests, which larger ones then hold.
        (a, a_codes, a_times, _), (b, b_codes, b_times, _) = old.some(left).peel(), new.some(left).peel()
        owner, codes, times = np.r_[a, b], np.r_[a_codes, b_codes], np.r_[a_times, -b_times]
        pairs, sizes = np.flatnonzero(left), 2 * np.maximum(old.sizes, new.sizes)[left]
        while len(pairs):
            larger = Tables(sizes)
            larger.add(owner, codes, times)
            place, digest, sign, stuck = larger.peel()
            known = ~stuck[place]
            found.append((pairs[place[known]], digest[known], sign[known]))
            own = stuck[owner]
            owner, codes, times = (np.cumsum(stuck) - 1)[owner[own]], codes[own], times[own]
            pairs, sizes = pairs[stuck], sizes[stuck] * 2
    return tuple(np.concatenate(x) for x in zip(*found))


def likeness(old: Tables, new: Tables) -> np.ndarray:
    """Share of paragraphs that pairs of fingerprints have in common: 1 if all, also if neither has any."""
    differing = np.bincount(difference(old, new)[0], minlength=len(old.sizes))
    return 1 - differing / np.maximum(old.totals() + new.totals(), 1)


def compare_versions(pairs: DataFrame, comparisons: dict[str, tuple[str, str]], prints: dict[str, str]) -> DataFrame:
    """Add likenesses and fingerprints of text columns; other columns stay.

    ``comparisons`` maps a new column to the two text columns whose fingerprints it compares,
    and ``prints`` a new column to the text column whose fingerprint it holds.  Columns that
    have a new one's name are replaced.  Null texts count as empty ones, whose fingerprints
    hold nothing and are alike.  Repeated rows get equal results, and no rows give none.
    """
    columns = sorted({*prints.values(), *(c for pair in comparisons.values() for c in pair)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, columns):
                n = part.num_rows
                tables = {c: fingerprints(digests([t or b"" for t in as_bytes(part.column(c))]), n) for c in columns}
                added = [pa.array(likeness(tables[a], tables[b]), pa.float64()) for a, b in comparisons.values()]
                added += [pa.array(tables[c].texts(), pa.string()) for c in prints.values()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *added], names=[*part.schema.names, *comparisons, *prints]
                )

    others = pairs.drop(*comparisons, *prints)
    fields = [StructField(c, DoubleType()) for c in comparisons] + [StructField(c, StringType()) for c in prints]
    return others.mapInArrow(compare, StructType([*others.schema, *fields]))


def _parts(batch: pa.RecordBatch, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that are small in each of several text columns."""
    if not columns:
        yield batch
    else:
        for part, _ in groups_of_rows(batch, columns[0]):
            yield from _parts(part, columns[1:])
