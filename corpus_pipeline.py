"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse.llm import line_templates, mixing, packing, queries, simhash, toxicity
from orgpulse.sources.tables import read_table
from orgpulse.workspace import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, sf_dir), name="__toxicity")
    return scored.where(F.col("__toxicity") < 0.5).drop("__toxicity")


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that recur across documents go; the length of a changed text is put right."""
    cleaned = line_templates.drop_recurring_lines(docs, dropped="__dropped_lines")
    changed = F.col("__dropped_lines") > 0
    length = F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Near-duplicate documents: the one with the smallest id stays."""
    return simhash.keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.repeat_documents(mixing.mix_sources(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.pack_documents(docs, queries.rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_template_lines),
    ("simhash near-dedup", keep_one_of_each_group),
    ("mix sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
