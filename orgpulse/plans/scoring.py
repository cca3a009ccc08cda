"""Scoring reports over the stored archive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgpulse.model import DEFAULT_TOP_K
from orgpulse.operators import scoring as S
from orgpulse.operators.events import parse_events
from orgpulse.sources.tables import archive_lines


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed events of every stored archive line, repeated lines kept."""
    return parse_events(archive_lines(spark, folder))


def scored_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Per-repository counts and index over every stored archive line."""
    return S.score_repositories(events(spark, folder))


def repo_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passive and active event counts per (org_login, repo_name) with a relevant event."""
    return S.repo_activity_counts(events(spark, folder))


def repo_hype_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per-repository counts with repo_hype_index = passive / (active + 1)."""
    return scored_repositories(spark, folder)


def org_avg_hype_index(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of repository indexes per organisation (row order open)."""
    return S.org_avg_hype_index(scored_repositories(spark, folder))


def org_max_hype_index(spark: SparkSession, folder: str) -> DataFrame:
    """Highest repository index per organisation (row order open)."""
    return S.org_max_hype_index(scored_repositories(spark, folder))


def org_hype_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean repository index per organisation with the number of repositories averaged."""
    return S.org_hype_summary(scored_repositories(spark, folder))


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: relevant events and scored (org_login, repo_name) pairs."""
    return S.run_counts(repo_activity_counts(spark, folder))


def org_activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Passive and active totals per organisation over all of its repositories."""
    return S.org_activity_totals(events(spark, folder))


def avg_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: every organisation by mean repository hype index, highest first."""
    return S.leaderboard(org_avg_hype_index(spark, folder), S.AVG)


def max_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every organisation by highest repository index, highest first."""
    return S.leaderboard(org_max_hype_index(spark, folder), S.MAX)


def top_orgs_by_avg(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """First k rows of the mean-index leaderboard."""
    return S.top_k(org_avg_hype_index(spark, folder), S.AVG, k)


def top_orgs_by_max(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """First k rows of the maximum-index leaderboard."""
    return S.top_k(org_max_hype_index(spark, folder), S.MAX, k)


def repo_hype_over_threshold(
    spark: SparkSession, folder: str, min_index: float = 2.0, min_passive: int = 5
) -> DataFrame:
    """Repositories with index >= min_index and >= min_passive passive events, ranked."""
    return S.repo_hype_over_threshold(scored_repositories(spark, folder), min_index, min_passive)


def repo_rank_within_org(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's rank by index inside its organisation (ties share a rank)."""
    return S.repo_rank_within_org(scored_repositories(spark, folder))


def org_max_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of organisations by maximum repository index."""
    return S.org_max_dense_rank(org_max_hype_index(spark, folder))


def one_sided_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories with only passive or only active events, labelled by side."""
    return S.one_sided_repos(repo_activity_counts(spark, folder))


def daily_org_hype(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, maximum and repository count per (event_date, org_login), one day's events each."""
    return S.daily_org_hype(events(spark, folder))


def daily_hype_change(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of each organisation's mean index between consecutive days."""
    return S.daily_hype_change(daily_org_hype(spark, folder))
