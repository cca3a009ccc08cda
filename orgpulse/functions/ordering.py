"""Positions and ranks over a total order without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  These
helpers sort with a range exchange instead (every task sorts its own range), count
the rows of each partition (one small row per partition), and add each partition's
offset to the row's index inside its partition.  This is how ``zipWithIndex``
works, expressed with DataFrame operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.workspace import checkpoint_root

_PID, _MID, _OFFSET = "__pid", "__mid", "__offset"


def with_position(
    df: DataFrame, order: Sequence[Column | str] | None = None, name: str = "position"
) -> DataFrame:
    """Add a 1-based, gap-free position following ``order``.

    Without ``order`` the current partition order is used, which for a single
    file read back from storage is the order of its lines.
    """
    ordered = df.orderBy(*order) if order else df
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_MID),
    )
    # One row per partition: a proven size bound, so broadcasting it is safe.
    offsets = (
        tagged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(
            _PID,
            F.coalesce(
                F.sum("__n").over(
                    Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias(_OFFSET),
        )
    )
    # monotonically_increasing_id() is (partition id << 33) + index in the partition.
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col(_OFFSET) + local_index + 1)
        .drop(_PID, _MID, _OFFSET)
    )


def rank_desc(df: DataFrame, score: str, name: str = "rank", dense: bool = False) -> DataFrame:
    """Rank rows by ``score`` descending: 1 + rows (or distinct scores) strictly higher.

    Rows with equal scores share a rank.  Only the scores are ordered, and the rank
    is joined back on the score, so a score shared by many rows (a hot key such as
    0.0) is a join key rather than a single huge window partition.  ``df`` is
    written once to the checkpoint folder first, so the ordering and the join read
    the same rows and the plan that produced them runs once.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    if dense:
        values = df.select(score).distinct()
        ranks = with_position(values, [F.col(score).desc()], name)
    else:
        positions = with_position(df.select(score), [F.col(score).desc()], "__pos")
        ranks = positions.groupBy(score).agg(F.min("__pos").alias(name))
    return df.join(ranks, score).withColumn(name, F.col(name).cast("long"))
