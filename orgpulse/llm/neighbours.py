"""Each row's next row in the order of a number, without one task that sorts all."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWEST = -(2**63)


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text", ranges: int | None = None) -> DataFrame:
    """(key, text, next_text) for each row, following the ascending key; the last is followed by the first.

    Keys are cut into ranges of about equal numbers of rows, and each range is one
    group of a single shuffle.  The first row of a range goes to the range before, too.
    Null keys come first, equal keys follow a hash of their text, and a null text is
    read as empty.  A single row is followed by itself.
    """
    count = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(F.col(key).cast("long"), F.lit(_LOWEST)).alias("place"),
    )
    shares = [i / count for i in range(1, count)]
    cuts = (rows.agg(F.percentile_approx("place", shares, 10_000)).first()[0] if shares else None) or []
    part = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda c: c <= F.col("place"))) if cuts else F.lit(0)
    rows = rows.withColumn("part", part)
    # One row per range, whatever the size of the table.
    heads = sorted(tuple(r) for r in rows.groupBy("part").agg(F.min("place")).collect())
    before = F.lit(None).cast("int")
    for i, (_, place) in enumerate(heads):
        before = F.when(F.col("place") == place, F.lit(heads[i - 1][0])).otherwise(before)
    sent = (
        rows.withColumn("before", before)
        .select(
            "key", "text", "place",
            F.explode(
                F.filter(
                    F.array(
                        F.struct(F.col("part").alias("part"), F.lit(False).alias("guest")),
                        F.struct(F.col("before").alias("part"), F.lit(True).alias("guest")),
                    ),
                    lambda to: to["part"].isNotNull(),
                )
            ).alias("to"),
        )
        .select("key", "text", "place", "to.part", "to.guest")
        .repartitionById(count, "part")
        .sortWithinPartitions("part", "guest", "place", F.xxhash64("text"))
        .select("key", "text", "part", "guest")
    )
    return (
        sent.mapInArrow(_follow, sent.select("key", "text", F.col("text").alias("next_text")).schema)
        .withColumnRenamed("key", key)
        .withColumnRenamed("text", text)
    )


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each own row with the row after it in the same range."""
    last = None
    for batch in batches:
        rows = pa.Table.from_batches([*([last] if last else []), batch]).combine_chunks()
        part, guest = rows["part"].to_pylist(), rows["guest"].to_pylist()
        own = [i for i in range(len(part) - 1) if not guest[i] and part[i] == part[i + 1]]
        here, after = pa.array(own, pa.int64()), pa.array([i + 1 for i in own], pa.int64())
        yield from pa.table(
            {"key": rows["key"].take(here), "text": rows["text"].take(here), "next_text": rows["text"].take(after)}
        ).to_batches()
        last = rows.slice(len(rows) - 1).combine_chunks().to_batches()[0] if len(rows) else None
