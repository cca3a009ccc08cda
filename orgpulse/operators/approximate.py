"""Sketch-based estimates for archives too large for exact distinct counts.

Each uses one of Spark's mergeable sketches (HyperLogLog, Greenwald-Khanna
quantiles, frequent items), so every task keeps a bounded summary and only
summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the register count of the HyperLogLog sketches: 2^14 registers give a
# relative standard error of about 0.8%.  The sketch starts as a short list and
# grows to the full register array only for groups with many distinct values.
HLL_LG_K = 14

# Accuracy parameter of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000

# Items tracked by the frequent-items sketch; the count error is below 3.5 / this x N.
TOP_ITEMS_TRACKED = 10000


def distinct_estimate(column: str):
    """Aggregate: HyperLogLog estimate of the number of distinct values.

    The sketch leaves out empty texts, so every value gets a character in front.
    """
    marked = F.concat(F.lit("="), F.col(column))
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(marked, HLL_LG_K))).cast("long")


def approx_distinct_orgs(events: DataFrame) -> DataFrame:
    return events.agg(distinct_estimate("org_login").alias("org_count_estimate"))


def approx_distinct_repos(events: DataFrame) -> DataFrame:
    return events.agg(distinct_estimate("repo_name").alias("repo_count_estimate"))


def approx_repos_per_org(relevant_events: DataFrame) -> DataFrame:
    """Estimated scored repositories per organisation, one sketch per organisation.

    A sketch holds a short list of hashes while its organisation is small, so the
    many small organisations cost little and only large ones (such as 'NO_ORG')
    reach the full register array.
    """
    return relevant_events.groupBy("org_login").agg(distinct_estimate("repo_name").alias("repo_count_estimate"))


def approx_median_repo_hype(scored: DataFrame) -> DataFrame:
    """Approximate median repository index per organisation (a value of the data)."""
    return scored.groupBy("org_login").agg(
        F.percentile_approx("repo_hype_index", 0.5, QUANTILE_ACCURACY).alias("median_repo_hype_index")
    )


def approx_top_repos(events: DataFrame, k: int = 10) -> DataFrame:
    """Busiest repository names from a frequent-items sketch, in one pass."""
    top = events.agg(
        F.expr(f"approx_top_k(repo_name, {int(k)}, {TOP_ITEMS_TRACKED})").alias("top")
    )
    return (
        top.select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias("repo_name"), F.col("t.count").cast("long").alias("event_count_estimate"))
        .orderBy(F.col("event_count_estimate").desc(), F.col("repo_name"))
    )


def approx_events_per_repo_quantiles(
    per_repo: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of event_count over the rows of events_per_repo."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    values = per_repo.agg(F.percentile_approx("event_count", qs, QUANTILE_ACCURACY).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "event_count")
    ).select(
        F.element_at(qs, F.col("i") + 1).cast("double").alias("quantile"),
        F.col("event_count").cast("long"),
    )
