"""Profiling of the parsed event table, discarded event types included.

``profile`` answers every question in one aggregation (one scan, one tiny final
shuffle); the single-answer operators exist for callers that need only one value.
Exact distinct counts are planned by Catalyst as a two-level aggregation, so the
distinct values are de-duplicated on the map side before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.functions.columns import count_of
from orgpulse.model import ACTIVE_TYPES, NO_ORG, PASSIVE_TYPES


def profile(
    events: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    """One row: totals, distinct counts, class counts and the two global ratios.

    ``passive_active_ratio`` has no smoothing and is null without active events;
    ``avg_events_per_repo`` is total events over distinct repository names and is
    null for empty input.
    """
    relevant = [*passive_types, *active_types]
    counts = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("event_type").alias("event_type_count"),
        F.count_distinct("org_login").alias("org_count"),
        F.count_distinct("repo_name").alias("repo_count"),
        count_of(passive_types).alias("passive_count"),
        count_of(active_types).alias("active_count"),
        F.count_if(~F.col("event_type").isin(relevant)).alias("discarded_count"),
        F.count_if(F.col("org_login") == NO_ORG).alias("no_org_count"),
    )
    return counts.select(
        *[F.col(c).cast("long") for c in counts.columns],
        F.try_divide(F.col("passive_count").cast("double"), F.col("active_count")).alias(
            "passive_active_ratio"
        ),
        F.try_divide(F.col("total_events").cast("double"), F.col("repo_count")).alias(
            "avg_events_per_repo"
        ),
    )


def total_events(events: DataFrame) -> DataFrame:
    return events.agg(F.count(F.lit(1)).alias("total_events"))


def distinct_event_types(events: DataFrame) -> DataFrame:
    return events.select("event_type").distinct()


def distinct_org_count(events: DataFrame) -> DataFrame:
    return events.agg(F.count_distinct("org_login").cast("long").alias("org_count"))


def distinct_repo_count(events: DataFrame) -> DataFrame:
    return events.agg(F.count_distinct("repo_name").cast("long").alias("repo_count"))


def event_class_counts(
    events: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    relevant = [*passive_types, *active_types]
    return events.agg(
        count_of(passive_types).alias("passive_count"),
        count_of(active_types).alias("active_count"),
        F.count_if(~F.col("event_type").isin(relevant)).alias("discarded_count"),
    )


def no_org_event_count(events: DataFrame) -> DataFrame:
    return events.agg(F.count_if(F.col("org_login") == NO_ORG).alias("no_org_count"))


def passive_active_ratio(
    events: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    counts = events.agg(
        count_of(passive_types).alias("p"), count_of(active_types).alias("a")
    )
    return counts.select(
        F.try_divide(F.col("p").cast("double"), F.col("a")).alias("passive_active_ratio")
    )


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Count and percentage of events per type, most frequent first.

    The total comes from a window over the grouped rows, one per event type: a
    handful of rows, so the unpartitioned window is cheap.
    """
    by_type = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    total = F.sum("event_count").over(Window.partitionBy())
    return by_type.withColumn("pct", 100.0 * F.col("event_count") / total).orderBy(
        F.col("event_count").desc(), F.col("event_type").asc()
    )


def events_per_repo(events: DataFrame) -> DataFrame:
    """Events per repository name, whatever the organisation."""
    return events.groupBy("repo_name").agg(F.count(F.lit(1)).alias("event_count"))


def avg_events_per_repo(events: DataFrame) -> DataFrame:
    """Mean of events_per_repo: total events over distinct names, null when empty."""
    counts = events.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("repo_name").alias("r")
    )
    return counts.select(
        F.try_divide(F.col("n").cast("double"), F.col("r")).alias("avg_events_per_repo")
    )


def top_repos_by_events(events: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest repository names; equal counts by name ascending."""
    return events_per_repo(events).orderBy(F.col("event_count").desc(), F.col("repo_name")).limit(k)


def shared_repo_names(events: DataFrame) -> DataFrame:
    """Repository names seen under two or more org_login values, with those values.

    The (repo_name, org_login) pairs are de-duplicated first (map-side), so the list
    built per name holds distinct logins only, never the name's events.
    """
    pairs = events.select("repo_name", "org_login").distinct()
    return (
        pairs.groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("org_count"),
            F.array_sort(F.collect_list("org_login")).alias("org_logins"),
        )
        .where(F.col("org_count") >= 2)
    )


# Columns of the per-organisation type matrix: (column, event type).
TYPE_MATRIX_COLUMNS: tuple[tuple[str, str], ...] = (
    ("watch_count", "Watch"),
    ("fork_count", "Fork"),
    ("push_count", "Push"),
    ("pull_request_count", "PullRequest"),
    ("pull_request_review_count", "PullRequestReview"),
    ("pull_request_review_comment_count", "PullRequestReviewComment"),
    ("commit_comment_count", "CommitComment"),
    ("create_count", "Create"),
    ("delete_count", "Delete"),
    ("release_count", "Release"),
    ("gollum_count", "Gollum"),
    ("issues_count", "Issues"),
    ("issue_comment_count", "IssueComment"),
)


def org_event_type_matrix(events: DataFrame) -> DataFrame:
    """Per organisation, events of each scored type plus all other types together.

    Written as conditional counts rather than ``pivot`` so the column set is fixed
    and no extra pass is needed to discover pivot values.
    """
    named = [t for _, t in TYPE_MATRIX_COLUMNS]
    return events.groupBy("org_login").agg(
        *[F.count_if(F.col("event_type") == t).alias(c) for c, t in TYPE_MATRIX_COLUMNS],
        F.count_if(~F.col("event_type").isin(named)).alias("other_count"),
    )
