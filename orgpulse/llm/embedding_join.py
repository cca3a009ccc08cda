"""Near-duplicate embeddings by an exact metric range join.

On vectors of length one, a cosine is a distance.  Pivots drawn from the data cut the
space into cells, and every vector is at home in the cell of its nearest pivot.  A vector
near a border is also sent to the cells across it: by the triangle inequality, a partner
within distance r can only live with a pivot that is at most 2r farther away than the
nearest one.  Each cell then joins on its own.  A full cell is dealt to several tasks,
which each compare a part of its residents with everyone there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgpulse.llm.components import connected_components, merge_groups
from orgpulse.workspace import checkpoint_root

#: Residents whose vectors a task holds; others stream past them.
RESIDENTS = 4_000
#: Most pivots, so that choosing a cell stays cheap.
MAX_PIVOTS = 256


def _usable(vector: Column) -> Column:
    """Not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length one in double precision; short ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        rows = flat.reshape(-1, width)
    else:
        rows = np.zeros((len(lengths), width))
        rows[np.arange(width) < lengths[:, None]] = flat
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(key, n_links, component_id, kept) for each row of ``vectors``.

    Two vectors are linked if their cosine in double precision is at least
    ``min_cosine``.  ``n_links`` counts the others linked directly, ``component_id`` is
    the smallest key reachable over links, and ``kept`` marks the row that bears it.
    Vectors that are null, all zero or hold a null or non-finite component, and rows
    without a key, are linked with nothing.  Shorter vectors count as ending in zeros.
    Equal vectors are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    usable = F.col("id").isNotNull() & _usable(F.col("vector"))
    groups = (
        rows.where(usable).groupBy("vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    ).checkpoint()
    count, width = groups.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not count:
        return rows.select(
            F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    wanted = min(MAX_PIVOTS, -(-count // RESIDENTS))
    drawn = groups.orderBy(F.xxhash64("node")).limit(wanted).select("vector").toArrow()
    pivots = _unit(drawn["vector"].combine_chunks(), width)
    reach = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9
    home = groups.mapInArrow(lambda b: _homes(b, pivots, width), "cell int")
    # One number per pivot: into how many parts its residents are dealt.
    residents = {r["cell"]: r["count"] for r in home.groupBy("cell").count().collect()}
    parts = np.array([-(-residents.get(i, 0) // RESIDENTS) for i in range(len(pivots))])
    dealt = (
        groups.mapInArrow(
            lambda b: _deal(b, pivots, width, 2 * reach, parts),
            f"cell int, part int, resident boolean, node long, copies long, vector {groups.schema['vector'].dataType.simpleString()}",
        )
        .repartition("cell", "part")
        .sortWithinPartitions("cell", "part", F.col("resident").desc())
    )
    # A link to the lowest resident met, and for each resident the number of vectors near it.
    found = dealt.mapInArrow(lambda b: _join(b, width, min_cosine), "a long, b long, links long").checkpoint()
    linked = connected_components(found.select("a", "b"))
    counted = found.where("links is not null").select(F.col("a").alias("node"), "links")
    labels = (
        groups.join(counted, "node")
        .join(linked, "node", "left")
        .select("vector", (F.col("links") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    joined = rows.withColumn("__usable", usable).join(
        labels.withColumnRenamed("vector", "__vector"),
        F.col("__usable") & (F.col("vector") == F.col("__vector")),
        "left",
    )
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def _homes(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell = _distances(_unit(batch.column("vector"), width), pivots).argmin(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32())], names=["cell"])


def _deal(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, width: int, slack: float, parts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Send each vector to every part of its own cell and of the cells across a near border."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            far = _distances(_unit(rows.column("vector"), width), pivots)
            home = far.argmin(axis=1)
            row, cell = np.nonzero((far <= far.min(axis=1, keepdims=True) + slack) & (parts > 0))
            own = rows.column("node").to_numpy() % np.maximum(parts[home], 1)
            times = parts[cell]
            row, cell = np.repeat(row, times), np.repeat(cell, times)
            part = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            resident = (cell == home[row]) & (part == own[row])
            sent = rows.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(cell, pa.int32()), pa.array(part, pa.int32()), pa.array(resident),
                    sent.column("node"), sent.column("copies"), sent.column("vector"),
                ],
                names=["cell", "part", "resident", "node", "copies", "vector"],
            )


def _join(batches: Iterator[pa.RecordBatch], width: int, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare everyone in a part of a cell with its residents, who come first."""
    now, held = None, None
    for batch in batches:
        keys = np.stack([batch.column("cell").to_numpy(), batch.column("part").to_numpy()], axis=1)
        resident = batch.column("resident").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1) | (resident[1:] != resident[:-1])])
        for a, b in zip(cuts, np.r_[cuts[1:], batch.num_rows]):
            if now != tuple(keys[a]):
                if held:
                    yield held.result()
                now, held = tuple(keys[a]), _Residents(min_cosine)
            part = batch.slice(a, b - a)
            nodes, copies = part.column("node").to_numpy(), part.column("copies").to_numpy()
            unit = _unit(part.column("vector"), width)
            if resident[a]:
                held.settle(nodes, copies, unit)
            else:
                yield from held.meet(nodes, copies, unit)
    if held:
        yield held.result()


class _Residents:
    """Vectors of one part of a cell, and what has been found near them."""

    def __init__(self, min_cosine: float):
        self.min_cosine = min_cosine
        self.nodes, self.links, self.root = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.unit: np.ndarray | None = None

    def settle(self, nodes: np.ndarray, copies: np.ndarray, unit: np.ndarray) -> None:
        """Add residents, after comparing them with those already there and with each other."""
        before = len(self.nodes)
        self.nodes = np.r_[self.nodes, nodes]
        self.links = np.r_[self.links, np.zeros(len(nodes), np.int64)]
        self.root = np.r_[self.root, np.arange(before, len(self.nodes))]
        self.copies = copies if self.unit is None else np.r_[self.copies, copies]
        self.unit = unit if self.unit is None else np.concatenate([self.unit, unit])
        self.rough = self.unit.astype(np.float32)
        for at in range(before, len(self.nodes), 1000):
            left, right = self._near(self.unit[at : at + 1000], at)
            left += at
            self.links += _summed(left, self.copies[right], len(self.nodes))
            earlier = right < before
            self.links += _summed(right[earlier], self.copies[left[earlier]], len(self.nodes))
            merge_groups(self.root, left, right)

    def meet(self, nodes: np.ndarray, copies: np.ndarray, unit: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Compare passers-by with the residents; each is linked to the first that it is near to."""
        if self.unit is None:
            return
        for at in range(0, len(nodes), 1000):
            left, right = self._near(unit[at : at + 1000])
            self.links += _summed(right, copies[at + left], len(self.nodes))
            some, place, times = np.unique(left, return_index=True, return_counts=True)
            first = right[place]
            merge_groups(self.root, np.repeat(first, times), right)
            yield _found(nodes[at + some], self.nodes[first], None)

    def _near(self, unit: np.ndarray, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of the given vectors and of the residents near them, in order.

        ``own`` is the first one's place among the residents; each is near itself.  Single
        precision decides, except within its error of the limit: there double precision does.
        """
        cosines = unit.astype(np.float32) @ self.rough.T
        if own is not None:
            cosines[np.arange(len(unit)), own + np.arange(len(unit))] = 2
        error = (unit.shape[1] + 8) * float(np.finfo(np.float32).eps)
        left, right = np.nonzero(cosines >= self.min_cosine - error)
        near = cosines[left, right] > self.min_cosine + error
        unsure = np.flatnonzero(~near)
        for at in range(0, len(unsure), 10_000):
            rows = unsure[at : at + 10_000]
            exact = np.einsum("ij,ij->i", unit[left[rows]], self.unit[right[rows]])
            near[rows] = exact >= self.min_cosine
        return left[near], right[near]

    def result(self) -> pa.RecordBatch:
        return _found(self.nodes, self.nodes[self.root], self.links)


def _summed(rows: np.ndarray, numbers: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(rows, weights=numbers, minlength=count).astype(np.int64)


def _found(a: np.ndarray, b: np.ndarray, links: np.ndarray | None) -> pa.RecordBatch:
    counts = pa.nulls(len(a), pa.int64()) if links is None else pa.array(links, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), counts], names=["a", "b", "links"])
