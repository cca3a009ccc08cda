"""Profiling, comparison, data-quality and estimate reports over stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse.model import DEFAULT_TOLERANCE, DEFAULT_TOP_K
from orgpulse.operators import approximate as A
from orgpulse.operators import compare as C
from orgpulse.operators import events as E
from orgpulse.operators import attention, network, payloads, people, work
from orgpulse.operators import profile as P
from orgpulse.operators import quality as Q
from orgpulse.operators.timeline import cumulative_top_orgs_by_hour as _replay
from orgpulse.operators.timeline import rank_volatility, sliding_org_hype, top_k_streaks
from orgpulse.plans.scoring import events, org_avg_hype_index, org_max_hype_index, scored_repositories
from orgpulse.functions.columns import file_hour_index
from orgpulse.sources.tables import archive_lines, read_table
from orgpulse.workspace import fresh_folder

# Published runs compared by default.
DEFAULT_RUN = "2023-12-25-full"
DEFAULT_RERUN = "2023-12-25-rerun"


# -- line-level views -------------------------------------------------------

def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """The flat five-column event table of every kept line, with file_name and line_no."""
    return events(spark, folder)


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored lines that parse as usable events, unchanged."""
    return E.drop_malformed(archive_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored lines that parsing drops, unchanged, with the reason."""
    return E.quarantine_bad_lines(archive_lines(spark, folder))


def dropped_lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that parsing drops, counted per hourly file and reason."""
    return Q.quarantine_counts(E.quarantine_bad_lines(archive_lines(spark, folder)))


def classify_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with their class (passive, active, discarded) and 0/1 indicators."""
    return E.classify_events(events(spark, folder))


def filter_relevant_events(spark: SparkSession, folder: str) -> DataFrame:
    """Only the passive and active events, the ones the index scores."""
    return E.filter_relevant_events(events(spark, folder))


def with_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Events with event_date, created_at before its first 'T'."""
    return E.with_event_date(events(spark, folder))


# -- profile ----------------------------------------------------------------

def archive_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven profiling answers about the whole archive, in one row."""
    return P.profile(events(spark, folder))


def sample_hour_profile(
    spark: SparkSession, folder: str, file_name: str = "2024-01-01-0.json.gz"
) -> DataFrame:
    """The profile of one hourly file; the file filter reaches the Parquet scan."""
    lines = archive_lines(spark, folder).where(F.col("file_name") == file_name)
    return P.profile(E.parse_events(lines))


def total_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of parsed events."""
    return P.total_events(events(spark, folder))


def distinct_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct event types among parsed events."""
    return P.distinct_event_types(events(spark, folder))


def distinct_org_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the exact number of distinct organisations ('NO_ORG' counts once)."""
    return P.distinct_org_count(events(spark, folder))


def distinct_repo_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the exact number of distinct repository names."""
    return P.distinct_repo_count(events(spark, folder))


def event_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: passive, active and discarded event counts."""
    return P.event_class_counts(events(spark, folder))


def no_org_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: events of personal repositories ('NO_ORG')."""
    return P.no_org_event_count(events(spark, folder))


def passive_active_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """One row: passive over active events, null without active events."""
    return P.passive_active_ratio(events(spark, folder))


def event_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of events per type, most frequent first."""
    return P.event_type_distribution(events(spark, folder))


def events_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Events per repository name, whatever the organisation."""
    return P.events_per_repo(events(spark, folder))


def avg_events_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """One row: mean events per repository name."""
    return P.avg_events_per_repo(events(spark, folder))


def top_repos_by_events(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k busiest repository names."""
    return P.top_repos_by_events(events(spark, folder), k)


def shared_repo_names(spark: SparkSession, folder: str) -> DataFrame:
    """Repository names seen under two or more organisation values."""
    return P.shared_repo_names(events(spark, folder))


def org_event_type_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per organisation, events of each scored type and of all other types."""
    return P.org_event_type_matrix(events(spark, folder))


# -- comparison with published exports -------------------------------------

def published_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The stored published leaderboard exports."""
    return read_table(spark, folder, "published_scores")


def _run_rows(published: DataFrame, run_id: str) -> DataFrame:
    return published.where(F.col("run_id") == run_id).select("metric", "org_login", "score")


def align_scores(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Live mean index next to a published run's mean scores, per organisation."""
    published = C.published_side(published_scores(spark, folder), run_id, "avg", drop_null_scores=False)
    return C.align_scores(org_avg_hype_index(spark, folder), published)


def score_mismatches(
    spark: SparkSession,
    folder: str,
    left_run: str = DEFAULT_RUN,
    right_run: str = DEFAULT_RERUN,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Organisations whose score differs between two published runs, per metric."""
    pub = published_scores(spark, folder).where(
        F.col("org_login").isNotNull() & F.col("score").isNotNull()
    )
    left, right = (_run_rows(pub, run) for run in (left_run, right_run))
    return C.score_mismatches(left, right, ["metric", "org_login"], tolerance)


def result_difference(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Rows of the live maximum leaderboard and of a published run that the other lacks."""
    live = org_max_hype_index(spark, folder).toDF("org_login", "score")
    pub = published_scores(spark, folder).where(
        (F.col("run_id") == run_id) & (F.col("metric") == "max")
    ).select("org_login", "score")
    return C.result_difference(live, pub)


def results_equal(
    spark: SparkSession, folder: str, left_run: str = DEFAULT_RUN, right_run: str = DEFAULT_RERUN
) -> DataFrame:
    """Whether two published runs hold the same rows with the same multiplicities."""
    pub = published_scores(spark, folder)
    return C.results_equal(_run_rows(pub, left_run), _run_rows(pub, right_run))


def published_scores_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and metric: rows, missing keys and scores, repeated and conflicting keys."""
    return C.published_scores_check(published_scores(spark, folder))


def rank_changes(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Rank movement between a published mean-index run and the live ranking.

    A login repeated in the export keeps its highest score.
    """
    pub = (
        C.published_side(published_scores(spark, folder), run_id, "avg")
        .groupBy("org_login")
        .agg(F.max("score").alias("score"))
    )
    return C.rank_changes(org_avg_hype_index(spark, folder), pub)


# -- data quality ------------------------------------------------------------

def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids carried by two or more events, with copies, files and whether they agree."""
    return Q.duplicate_event_ids(events(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly file: events, late events, undated events and the largest lateness."""
    return Q.late_arrivals(events(spark, folder))


def hourly_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly file: events per class and lines that do not parse."""
    return Q.hourly_class_counts(archive_lines(spark, folder))


def hour_number(t: datetime) -> int:
    """Hours since 1970-01-01T00 UTC; a naive datetime is taken as UTC."""
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return int((t - datetime(1970, 1, 1)).total_seconds() // 3600)


def missing_hours(
    spark: SparkSession,
    folder: str,
    first: datetime = datetime(2024, 1, 1, 0),
    last: datetime = datetime(2024, 1, 3, 23),
) -> DataFrame:
    """Expected hours whose file is missing or holds no usable event."""
    return Q.missing_hours(spark, archive_lines(spark, folder), hour_number(first), hour_number(last))


# -- estimates ----------------------------------------------------------------

def approx_distinct_orgs(spark: SparkSession, folder: str) -> DataFrame:
    """One row: sketch estimate of distinct organisations."""
    return A.approx_distinct_orgs(events(spark, folder))


def approx_distinct_repos(spark: SparkSession, folder: str) -> DataFrame:
    """One row: sketch estimate of distinct repository names."""
    return A.approx_distinct_repos(events(spark, folder))


def approx_repos_per_org(spark: SparkSession, folder: str) -> DataFrame:
    """Per organisation: sketch estimate of its scored repositories."""
    return A.approx_repos_per_org(E.filter_relevant_events(events(spark, folder)))


def approx_median_repo_hype(spark: SparkSession, folder: str) -> DataFrame:
    """Per organisation: approximate median repository index."""
    return A.approx_median_repo_hype(scored_repositories(spark, folder))


def approx_top_repos(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The busiest repository names from a frequent-items sketch."""
    return A.approx_top_repos(events(spark, folder), k)


def approx_events_per_repo_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of events per repository."""
    return A.approx_events_per_repo_quantiles(P.events_per_repo(events(spark, folder)))


# -- replay -------------------------------------------------------------------

def cumulative_top_orgs_by_hour(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """After each hourly file, the top k organisations over everything read so far."""
    lines = archive_lines(spark, folder)
    return _replay(E.parse_events(lines), lines.select("file_name"), k)


def org_hype_trend(spark: SparkSession, folder: str, window_hours: int = 6) -> DataFrame:
    """Each organisation's mean and maximum index over sliding windows of archive hours."""
    lines = archive_lines(spark, folder)
    return sliding_org_hype(E.parse_events(lines), lines.select("file_name"), window_hours)


def org_top10_streaks(spark: SparkSession, folder: str, min_files: int = 6) -> DataFrame:
    """Organisations that stay in the hour-by-hour top 10 for at least ``min_files``
    consecutive hourly files."""
    lines = archive_lines(spark, folder)
    replay = _replay(E.parse_events(lines), lines.select("file_name"), DEFAULT_TOP_K)
    return top_k_streaks(replay, lines.select("file_name"), min_files)


def org_rank_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how far each organisation's rank moves from one hourly file to the next."""
    lines = archive_lines(spark, folder)
    return rank_volatility(E.parse_events(lines), lines.select("file_name"))


# -- people -------------------------------------------------------------------

def attention_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, how many of its watchers later worked on it, and how soon."""
    return people.attention_conversion(E.parse_actor_events(archive_lines(spark, folder)))


def contributor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per organisation, how few people make its active events."""
    return people.contributor_concentration(E.parse_actor_events(archive_lines(spark, folder)))


def hollow_attention(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, how many of its watchers did nothing else in the whole archive."""
    return people.hollow_attention(E.parse_actor_events(archive_lines(spark, folder)))


def actor_sessions(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """When each person worked without a longer break, how much and on how many repositories."""
    return people.actor_sessions(E.parse_actor_events(archive_lines(spark, folder)), gap)


def activity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Events, people and repositories by day, organisation and event type, with all totals."""
    return people.activity_cube(E.parse_actor_events(archive_lines(spark, folder)))


# -- attention ----------------------------------------------------------------

def release_attention(spark: SparkSession, folder: str) -> DataFrame:
    """Stars per release of each repository, until the next release."""
    return attention.release_attention(E.parse_actor_events(archive_lines(spark, folder), with_payload=True))


def audience_overlap(
    spark: SparkSession, folder: str, first: str | None = None, last: str | None = None, summaries: str | None = None
) -> DataFrame:
    """People that each two organisations share in the hourly files from ``first`` to ``last``.

    Writes a summary per organisation and file to ``summaries`` and answers from these
    alone; ``attention.audience_overlap`` answers further ranges from the same table.
    """
    path = summaries or fresh_folder(spark, "audience-summaries")
    attention.audience_summaries(E.parse_actor_events(archive_lines(spark, folder))).write.mode("overwrite").parquet(path)
    stored, hour = spark.read.parquet(path), file_hour_index("file_name")
    if first:
        stored = stored.where(hour >= file_hour_index(F.lit(first)))
    if last:
        stored = stored.where(hour <= file_hour_index(F.lit(last)))
    return attention.audience_overlap(stored)


def similar_repos(
    spark: SparkSession, folder: str, min_watchers: int = 2, min_similarity: float = 0.2
) -> DataFrame:
    """All pairs of repositories with similar watchers."""
    events = E.parse_actor_events(archive_lines(spark, folder))
    return attention.similar_repositories(events, min_watchers, min_similarity)


def contributor_core(spark: SparkSession, folder: str) -> DataFrame:
    """How deep in the core of contributors each person is."""
    return network.contributor_core(E.parse_actor_events(archive_lines(spark, folder)))


def repo_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Which repositories attract people whose own projects draw attention."""
    return network.repo_influence(E.parse_actor_events(archive_lines(spark, folder)))


def payload_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Payload fields per event type, and which appeared later or changed their type."""
    return payloads.payload_drift(E.parse_actor_events(archive_lines(spark, folder), with_payload=True))


# -- work -----------------------------------------------------------------------

def issue_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """How quickly each organisation closes the issues and pull requests opened in it."""
    return work.issue_turnaround(E.parse_actor_events(archive_lines(spark, folder), with_payload=True))


def org_commit_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The words that set each organisation's commit messages apart from those of others."""
    return work.commit_terms(E.parse_actor_events(archive_lines(spark, folder), with_payload=True), k)
