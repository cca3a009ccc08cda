"""Helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: ASCII letters in lower case, digits and all bytes of other letters; the rest becomes blanks.
_PLAIN = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

#: Texts are worked on in groups of about this many bytes, so word lists stay small.
GROUP_BYTES = 4_000_000


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text; ``bytes.split()`` then cuts at ASCII white space only."""
    return column.cast(pa.binary()).to_pylist()


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters and digits and of any non-ASCII characters,
    with A to Z in lower case.  Null has none."""
    return (text or b"").translate(_PLAIN).split()


def groups_of_rows(
    batch: pa.RecordBatch, text: str, group_bytes: int = GROUP_BYTES
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of a batch with their texts as bytes, each slice of at most one long text
    or about ``group_bytes`` of short ones."""
    lengths = pc.binary_length(batch.column(text)).to_pylist()
    first, size = 0, 0
    for row, length in enumerate(lengths):
        if row > first and size + (length or 0) > group_bytes:
            part = batch.slice(first, row - first)
            yield part, as_bytes(part.column(text))
            first, size = row, 0
        size += length or 0
    if first < batch.num_rows:
        part = batch.slice(first)
        yield part, as_bytes(part.column(text))
