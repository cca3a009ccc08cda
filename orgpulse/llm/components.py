"""Connected components of a distributed graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgpulse.workspace import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge; component is its smallest reachable node.

    Alternates two steps until nothing changes: every larger neighbour of a node is
    linked to the smallest node near it, then so is every smaller one.  Chains halve
    in each pass.  Minimums are combined before the shuffle and joins can be split, so
    a node with very many links does not meet in one task.  Each pass is checkpointed
    in the shared folder.  Null ends and self-loops are ignored; without edges the
    result is empty.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )
    state = _state(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        links = (
            both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        ).distinct()
        nearest = links.groupBy("u").agg(F.min("v").alias("low"))
        moved = links.join(nearest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = (
            moved.where("u != v")
            .unionAll(nearest.select("u", F.col("low").alias("v")))
            .distinct()
            .checkpoint()
        )
        before, state = state, _state(links)
        if state == before:
            break
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.unionAll(roots)


def _state(links: DataFrame) -> tuple[int, int]:
    """Number of links and an order-free checksum of them."""
    row = links.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")), F.lit(0))
    ).first()
    return int(row[0]), int(row[1])


def merge_groups(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each left and right row in one task; ``root`` points to a group's lowest row."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]
