"""Mixing sources to target weights by repeating and drawing whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.workspace import fresh_folder

#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words in a text as a long; zero for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float
) -> DataFrame:
    """Give each source of (source, source_size) its ``target``.

    Sources in code-point order, null last, take the weights in turn, repeating.  They
    share ``total_share`` of all words by weight.  A target stops at ``max_repeat``
    times its source's size, and the excess is shared again among the others.  So there
    is one level with target = min(cap, level x weight); it is found by filling the
    sources with the smallest cap per weight first.  The table has one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    everyone = Window.partitionBy()
    filling = Window.orderBy("fill", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn(
            "level",
            (
                F.sum("source_size").over(everyone) * F.lit(float(total_share))
                - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
            )
            / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
        )
        # The level offered to the first source that it does not fill; later offers are lower.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everyone))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeat: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seeds: int = 32,
) -> DataFrame:
    """Add to each document how often the mix takes it and what its source aims at.

    New columns: ``size`` (words), ``source_size``, ``target`` (both its source's) and
    ``copies``.  A source's rate is its target over its size.  Each document is taken
    floor(rate) times, and once more if a hash of its key, text and seed falls below the
    rate's fraction.  A few long documents can carry such a draw far off, so each source
    uses the one of ``seeds`` seeds that comes nearest its target.  Equal rows draw alike
    and reruns agree.  Null texts have size zero, null sources are one source, and
    columns of the same names are replaced.
    """
    spark = docs.sparkSession
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(text))
    # The draws need sizes and hashes only; written once, texts are counted once.
    narrow_path = fresh_folder(spark, "mix-sizes")
    sized.select(
        F.col(source).alias("source"), "size", F.xxhash64(key, text).alias("hash")
    ).write.parquet(narrow_path)
    narrow = spark.read.parquet(narrow_path)
    totals = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    rated = source_targets(totals, weights, total_share, max_repeat).withColumn(
        "rate", F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    )
    rates = _stored(rated, "mix-rates")
    fraction = F.col("rate") - F.floor("rate")
    drawn = narrow.join(rates, narrow["source"].eqNullSafe(rates["source"])).select(
        rates["source"], "target", "source_size", "rate", "size",
        *[F.when(_draw(F.col("hash"), F.lit(s)) < fraction, F.col("size")).alias(f"s{s}") for s in range(seeds)],
    )
    sums = drawn.groupBy("source", "target", "source_size", "rate").agg(
        *[F.coalesce(F.sum(f"s{s}"), F.lit(0)).alias(f"s{s}") for s in range(seeds)]
    )
    off = [
        F.struct(
            F.abs(F.floor("rate") * F.col("source_size") + F.col(f"s{s}") - F.col("target")), F.lit(s).alias("seed")
        )
        for s in range(seeds)
    ]
    plan = _stored(
        sums.select(
            F.col("source").alias("__source"), "source_size", "target", F.col("rate").alias("__rate"),
            F.array_min(F.array(*off)).getField("seed").alias("__seed"),
        ),
        "mix-plan",
    )
    once_more = _draw(F.xxhash64(key, text), F.col("__seed")) < F.col("__rate") - F.floor("__rate")
    return (
        sized.join(plan, F.col(source).eqNullSafe(F.col("__source")))
        .withColumn("copies", (F.floor("__rate") + once_more.cast("int")).cast("int"))
        .drop("__source", "__seed", "__rate")
    )


def repeat_documents(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as its ``copies`` says; rows with zero go."""
    return mixed.where(F.col(copies) > 0).withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col(copies)))
    ).drop("__copy")


def _draw(hashed: Column, seed: Column) -> Column:
    """A number in [0, 1) from a hash and a seed."""
    return F.shiftrightunsigned(F.xxhash64(hashed, seed), 11) / F.lit(float(1 << 53))


def _stored(small: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back, so Spark knows its size and broadcasts it only if small."""
    path = fresh_folder(small.sparkSession, name)
    small.write.parquet(path)
    return small.sparkSession.read.parquet(path)
