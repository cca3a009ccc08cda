"""Repository hype index and the organisation leaderboards built on it.

    repo_hype_index     = passive_count / (active_count + 1)   per (org_login, repo_name)
    avg_repo_hype_index = unweighted mean of repo_hype_index   per org_login
    max_repo_hype_index = maximum of repo_hype_index           per org_login

Only passive and active events are scored; a repository whose events are all of
other types has no index and does not lower its organisation's mean.  'NO_ORG'
pools all personal repositories and is ranked like any organisation.

Both aggregation levels run as partial (map-side) plus final hash aggregates, so a
hot key such as 'NO_ORG' or a bot-driven repository reaches the shuffle as one row
per task instead of one row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.functions.columns import count_of, event_date
from orgpulse.functions.ordering import rank_desc
from orgpulse.functions.stats import mean_of_terms, ratio_term
from orgpulse.model import ACTIVE_TYPES, DEFAULT_TOP_K, PASSIVE_TYPES, SMOOTHING
from orgpulse.operators.events import filter_relevant_events

AVG, MAX = "avg_repo_hype_index", "max_repo_hype_index"
PAIR = ("org_login", "repo_name")


def hype_index(passive: str = "passive_count", active: str = "active_count"):
    """passive / (active + 1) as a double."""
    return (F.col(passive) / (F.col(active) + SMOOTHING)).cast("double")


def hype_term():
    """The repository index as an exact decimal term of the organisation mean."""
    return ratio_term(F.col("passive_count"), F.col("active_count") + SMOOTHING)


def hype_mean():
    """Aggregate: order-independent mean of repository indexes (see ``stats``).

    Rounding the terms could take the mean of small indexes past the smallest or
    largest of them, so it is kept between the two.
    """
    lowest, highest = F.min(hype_index()), F.max(hype_index())
    return F.greatest(lowest, F.least(highest, mean_of_terms(hype_term())))


def repo_activity_counts(
    events: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
    keys: Sequence[str] = PAIR,
) -> DataFrame:
    """Passive and active event counts per (org_login, repo_name) with a relevant event."""
    relevant = filter_relevant_events(events, passive_types, active_types)
    return relevant.groupBy(*keys).agg(
        count_of(passive_types).alias("passive_count"),
        count_of(active_types).alias("active_count"),
    )


def repo_hype_index(counts: DataFrame) -> DataFrame:
    """Add ``repo_hype_index`` to per-repository counts."""
    return counts.withColumn("repo_hype_index", hype_index())


def score_repositories(events: DataFrame, **classes) -> DataFrame:
    """Events -> (org_login, repo_name, passive_count, active_count, repo_hype_index)."""
    return repo_hype_index(repo_activity_counts(events, **classes))


def org_hype_scores(scored: DataFrame, keys: Sequence[str] = ("org_login",)) -> DataFrame:
    """Mean, maximum and repository count per organisation, in one aggregation."""
    return scored.groupBy(*keys).agg(
        hype_mean().alias(AVG),
        F.max("repo_hype_index").alias(MAX),
        F.count(F.lit(1)).alias("repo_count"),
    )


def org_avg_hype_index(scored: DataFrame) -> DataFrame:
    """Job 1: unweighted mean of repository indexes per organisation."""
    return scored.groupBy("org_login").agg(hype_mean().alias(AVG))


def org_max_hype_index(scored: DataFrame) -> DataFrame:
    """Job 2: highest repository index per organisation."""
    return scored.groupBy("org_login").agg(F.max("repo_hype_index").alias(MAX))


def org_hype_summary(scored: DataFrame) -> DataFrame:
    """Mean index per organisation with the number of repositories it averages."""
    return scored.groupBy("org_login").agg(
        hype_mean().alias(AVG), F.count(F.lit(1)).alias("repo_count")
    )


def run_counts(counts: DataFrame) -> DataFrame:
    """The two totals of a scoring run: relevant events and scored pairs (0 when empty)."""
    return counts.agg(
        F.coalesce(F.sum(F.col("passive_count") + F.col("active_count")), F.lit(0))
        .cast("long")
        .alias("relevant_events"),
        F.count(F.lit(1)).alias("org_repo_pairs"),
    )


def org_activity_totals(
    events: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    """Passive and active totals per organisation over all of its repositories."""
    relevant = filter_relevant_events(events, passive_types, active_types)
    return relevant.groupBy("org_login").agg(
        count_of(passive_types).alias("passive_count"),
        count_of(active_types).alias("active_count"),
    )


def leaderboard(scores: DataFrame, score: str) -> DataFrame:
    """All rows, highest score first; equal scores by org_login ascending."""
    return scores.orderBy(F.col(score).desc(), F.col("org_login").asc())


def top_k(scores: DataFrame, score: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The first k rows of the leaderboard (a bounded top-k, not a full sort)."""
    return leaderboard(scores, score).limit(k)


def repo_hype_over_threshold(scored: DataFrame, min_index: float = 2.0, min_passive: int = 5) -> DataFrame:
    """Repositories whose index is at least ``min_index`` with at least
    ``min_passive`` passive events, highest index first (then most passive events,
    then organisation and name).  The passive floor hides repositories whose
    index comes from one or two stars."""
    return scored.where(
        (F.col("repo_hype_index") >= min_index) & (F.col("passive_count") >= min_passive)
    ).orderBy(
        F.col("repo_hype_index").desc(), F.col("passive_count").desc(), F.col("org_login"), F.col("repo_name")
    )


def repo_rank_within_org(scored: DataFrame) -> DataFrame:
    """Rank each organisation's repositories by index: 1 + repositories strictly higher.

    Ranks are computed on the distinct (org_login, index) values with their
    multiplicities and joined back, so 'NO_ORG' with half of all repositories
    does not become one window partition holding all of them.
    """
    values = scored.groupBy("org_login", "repo_hype_index").agg(F.count(F.lit(1)).alias("__n"))
    higher = F.sum("__n").over(
        Window.partitionBy("org_login")
        .orderBy(F.col("repo_hype_index").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = values.select(
        "org_login", "repo_hype_index", (F.coalesce(higher, F.lit(0)) + 1).cast("int").alias("repo_rank")
    )
    return scored.select("org_login", "repo_name", "repo_hype_index").join(
        ranks, ["org_login", "repo_hype_index"]
    ).select("org_login", "repo_name", "repo_hype_index", "repo_rank")


def org_max_dense_rank(max_scores: DataFrame) -> DataFrame:
    """Dense rank by maximum index; equal maxima share a rank, ranks have no gaps."""
    ranked = rank_desc(max_scores, MAX, "dense_rank", dense=True)
    return ranked.select("org_login", MAX, F.col("dense_rank").cast("int"))


def one_sided_repos(counts: DataFrame) -> DataFrame:
    """Repositories with attention but no work ('passive_only') or the reverse."""
    side = F.when(F.col("active_count") == 0, F.lit("passive_only")).when(
        F.col("passive_count") == 0, F.lit("active_only")
    )
    return counts.withColumn("side", side).where(F.col("side").isNotNull())


def daily_org_hype(events: DataFrame, **classes) -> DataFrame:
    """Mean, maximum and repository count per (event_date, org_login).

    A repository's index for a day uses only that day's events; the day is the
    text of created_at before 'T', so dates of any text (even '') are keys.
    """
    dated = events.withColumn("event_date", event_date("created_at"))
    counts = repo_activity_counts(dated, keys=("event_date", *PAIR), **classes)
    return org_hype_scores(repo_hype_index(counts), keys=("event_date", "org_login"))


def daily_hype_change(daily: DataFrame) -> DataFrame:
    """Day-over-day change of each organisation's mean index.

    Only valid calendar dates take part, and only pairs of consecutive days: an
    organisation absent the day before gets no row, whatever it did earlier.
    ``lag`` over each organisation's days reads the daily table once; a window
    partition holds one row per day of one organisation, so even 'NO_ORG' stays
    small.
    """
    valid = daily.withColumn("__day", F.try_to_date("event_date", "yyyy-MM-dd")).where(
        F.col("event_date").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.col("__day").isNotNull()
    )
    by_org = Window.partitionBy("org_login").orderBy("__day")
    stepped = valid.select(
        "event_date",
        "org_login",
        AVG,
        "__day",
        F.lag("__day").over(by_org).alias("__prev_day"),
        F.lag(AVG).over(by_org).alias("prev_avg"),
    )
    return stepped.where(F.col("__prev_day") == F.date_sub("__day", 1)).select(
        "event_date", "org_login", AVG, "prev_avg", (F.col(AVG) - F.col("prev_avg")).alias("delta")
    )
