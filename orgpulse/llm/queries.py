"""The operators applied to the stored tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse.llm import (
    decontamination,
    embedding_join,
    fingerprints,
    labelled_sample,
    lexical_search,
    line_templates,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    substring_dedup,
    token_alignment,
    toxicity,
    url_filter,
)
from orgpulse.sources.tables import read_table
from orgpulse.workspace import fresh_folder


def rank_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model() -> str:
    """The piece model in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix takes of it."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


#: Blocked and allowed parts of the web.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that classifiers never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, learnt from two thirds of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(3, 1)
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = quality.train(*labelled_sample.labelled_texts(docs, labels, "quality", per_class=1500))
    return _judged(quality.score_quality(docs.select("doc_id", "text"), model), held_out)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Trained on a sample of the labelled documents outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(~_held_out(5, 0))
    docs = read_table(spark, folder, "documents")
    return toxicity.train(*labelled_sample.labelled_texts(docs, labels, "toxic", per_class=1000))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _judged(toxicity.score_toxicity(docs, toxicity_model(spark, folder)), _held_out(5, 0))


def drop_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links at cosine 0.95 or more and its group."""
    return embedding_join.near_vectors(read_table(spark, folder, "embeddings"))


def drop_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those in repeated passages, and a digest of what stays."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how near they are.

    The edit replaces the second half by the start of the next document.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    versions = neighbours.with_next_text(read_table(spark, folder, "documents")).withColumn("edited", edited)
    return fingerprints.compare_versions(
        versions,
        {"near_edited": ("text", "edited"), "near_next": ("text", "next_text")},
        {"fingerprint": "text", "edited_fingerprint": "edited"},
    ).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with a checksum of its ids and its place."""
    pieces = packing.pack_documents(
        read_table(spark, folder, "documents"), rank_file(), special_tokens={"<|endoftext|>": 50256}
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in ten-word passages of benchmark items, and those items."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["n_words"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document.

    Texts are encoded once: what later steps need is written to a table.
    """
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"), rank_file(), piece_model())
    path = fresh_folder(spark, "aligned-tokens")
    aligned.select(
        "doc_id", "n_a", "n_b", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        "links",
    ).write.parquet(path)
    aligned = spark.read.parquet(path)
    n_links = F.floor(F.octet_length("links") / 8)
    return token_alignment.rate_links(aligned, token_alignment.count_links(aligned)).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum",
        "groups_sha256",
    )
