"""A bounded sample of labelled documents for training on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 20_000,
    key: str = "doc_id", text: str = "text",
) -> tuple[list[bytes], list[int]]:
    """Whole texts and 0/1 labels of at most ``per_class`` documents of each label.

    Documents are picked by a hash of their key, so reruns agree.  Rows with a null key
    or label, keys with contradictory labels and texts over ``max_chars`` are not used.
    """
    known = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(F.col(key).alias("__key"))
        .agg(F.min(label).alias("__label"), F.max(label).alias("__other"))
        .where("__label = __other")
    )
    order = F.xxhash64("__key")
    picked = [known.where(F.col("__label") == v).orderBy(order, "__key").limit(per_class) for v in (0, 1)]
    # At most twice ``per_class`` keys: small enough to send to every task.
    sample = F.broadcast(picked[0].unionAll(picked[1]))
    rows = (
        docs.join(sample, docs[key] == F.col("__key"))
        .where(F.length(text) <= max_chars)
        .select(F.col("__key"), F.col("__label"), F.col(text).alias("text"))
        .dropDuplicates(["__key"])
        .collect()
    )
    rows.sort(key=lambda r: r["__key"])
    return [(r["text"] or "").encode() for r in rows], [int(r["__label"]) for r in rows]
