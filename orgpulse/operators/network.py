"""The network of people and repositories: who its core is, and where influence gathers.

Both reports improve their figures step by step until they stay.  Each step is a join and
a grouping with partial aggregation, so a repository that everybody works on is no task
of its own, and is checkpointed in the shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.functions.columns import is_in
from orgpulse.model import ACTIVE_TYPES, PASSIVE_TYPES
from orgpulse.operators.people import is_bot
from orgpulse.workspace import checkpoint_root

#: What a node passes on of its score, and the relative change at which scores are final.
DAMPING, TOLERANCE = 0.85, 1e-4


def _links(events: DataFrame, types: Sequence[str]) -> DataFrame:
    """(person, repo): who has an event of these types where, once each."""
    return (
        events.where(is_in("event_type", types) & (F.col("actor_login") != "") & (F.col("repo_name") != ""))
        .select(F.col("actor_login").alias("person"), F.col("repo_name").alias("repo"))
        .distinct()
    )


def contributor_core(events: DataFrame, active_types: Sequence[str] = ACTIVE_TYPES) -> DataFrame:
    """How deep in the core of contributors each person is; bots are left out.

    Output: actor_login, repositories (they have active events in) and core_number, the
    largest k for which the person is in a set of people and repositories that all have at
    least k links within the set.

    Starting from the numbers of links, a node's number becomes the largest k for which k
    of its neighbours have k or more.  These numbers only fall, and where they stay they
    are the core numbers.
    """
    checkpoint_root(events.sparkSession)
    links = _links(events.where(~is_bot()), active_types).checkpoint()
    people = links.groupBy("person").agg(F.count(F.lit(1)).alias("core"))
    repos = links.groupBy("repo").agg(F.count(F.lit(1)).alias("core")).checkpoint()
    total = None
    while True:
        people = _supported(links, repos, "repo", "person").checkpoint()
        repos = _supported(links, people, "person", "repo").checkpoint()
        before, total = total, people.agg(F.sum("core")).first()[0]
        if total == before:
            break
    degrees = links.groupBy("person").agg(F.count(F.lit(1)).alias("repositories"))
    return degrees.join(people, "person").select(
        F.col("person").alias("actor_login"), "repositories", F.col("core").alias("core_number")
    )


def _supported(links: DataFrame, cores: DataFrame, known: str, wanted: str) -> DataFrame:
    """(wanted, core): the largest k such that k neighbours of a node have at least k.

    Neighbours with equal numbers are counted together before they are put in order.
    """
    levels = links.join(cores, known).groupBy(wanted, "core").agg(F.count(F.lit(1)).alias("nodes"))
    higher = Window.partitionBy(wanted).orderBy(F.col("core").desc())
    return (
        levels.withColumn("reached", F.sum("nodes").over(higher))
        .groupBy(wanted)
        .agg(F.max(F.least("core", "reached")).alias("core"))
    )


def repo_influence(
    events: DataFrame, passive_types: Sequence[str] = PASSIVE_TYPES, active_types: Sequence[str] = ACTIVE_TYPES
) -> DataFrame:
    """Which repositories attract influential people: repo_name, influence and watchers.

    People pass their score on to the repositories they star or fork, and repositories to
    the people who work on them, in equal shares.  A node keeps 0.15 of an equal share and
    gets 0.85 of what others pass on; nodes without links pass theirs on to all.  All
    scores together are 1.

    What nodes without links spread reaches all alike, so it only scales the scores: they
    are worked out without it, with 1 for everybody, and divided by their sum in the end.
    """
    checkpoint_root(events.sparkSession)
    watching = _with_shares(_links(events, passive_types), "person").checkpoint()
    working = _with_shares(_links(events, active_types), "repo").checkpoint()
    repos = _watched_scores(watching, working)
    # What people had when they last passed it on.
    people = _received(working, repos.select("repo", (F.col("score") - F.col("gain")).alias("score")), "repo", "person")
    names = watching.select("repo").union(working.select("repo")).distinct()
    all_people = watching.select("person").union(working.select("person")).distinct()
    scores = names.join(repos, "repo", "left").select("repo", F.coalesce("score", F.lit(1.0)).alias("score"))
    of_people = all_people.join(people, "person", "left").select(F.coalesce("score", F.lit(1.0)).alias("score"))
    total = scores.select("score").union(of_people).agg(F.sum("score").alias("total"))
    watchers = watching.groupBy("repo").agg(F.count(F.lit(1)).alias("watchers"))
    return (
        scores.join(watchers, "repo", "left")
        .join(F.broadcast(total))  # one row
        .select(
            F.col("repo").alias("repo_name"), (F.col("score") / F.col("total")).alias("influence"),
            F.coalesce("watchers", F.lit(0)).alias("watchers"),
        )
    )


def _watched_scores(watching: DataFrame, working: DataFrame) -> DataFrame:
    """(repo, score, gain) of all watched repositories, with what the last step added.

    At first everybody passes on 1.  From then on only gains are passed on.  They reach
    nobody but watched repositories and those who work there, and go further only from
    people who watch something.  So all other links are left out of the repeated step, and
    short numbers stand for the names in it.
    """
    people = working.groupBy("person").agg((1 + F.sum("share")).alias("score"))
    number = F.monotonically_increasing_id()
    repos = _received(watching, people, "person", "repo").withColumn("repo_id", number).checkpoint()
    both = working.select("person").distinct().join(watching, "person", "left_semi")
    both = both.withColumn("person_id", number).checkpoint()
    watching, working = (
        links.join(both, "person").join(repos, "repo").select("person_id", "repo_id", "share").checkpoint()
        for links in (watching, working)
    )
    scores = repos.select("repo_id", "score", (F.col("score") - 1).alias("gain"))
    change = None
    while change is None or change > TOLERANCE:
        given = (F.col("share") * F.col("gain")).alias("gain")
        of_people = working.join(scores, "repo_id").select("person_id", given).groupBy("person_id").agg(F.sum("gain").alias("gain"))
        gains = watching.join(of_people, "person_id").select("repo_id", given)
        scores = (
            scores.select("repo_id", "score", F.lit(0.0).alias("gain"))
            .unionAll(gains.select("repo_id", "gain", "gain"))
            .groupBy("repo_id")
            .agg(F.sum("score").alias("score"), F.sum("gain").alias("gain"))
            .checkpoint()
        )
        change = scores.agg(F.max(F.col("gain") / F.col("score"))).first()[0] or 0.0
    return repos.select("repo", "repo_id").join(scores, "repo_id").drop("repo_id")


def _with_shares(links: DataFrame, giver: str) -> DataFrame:
    """Add ``share``, the part of a giver's score that goes along each of its links."""
    degrees = links.groupBy(giver).agg((DAMPING / F.count(F.lit(1))).alias("share"))
    return links.join(degrees, giver)


def _received(links: DataFrame, scores: DataFrame, giver: str, receiver: str) -> DataFrame:
    """(receiver, score) from the givers' scores; who receives nothing has 1."""
    given = F.col("share") * F.coalesce("score", F.lit(1.0))
    return links.join(scores, giver, "left").groupBy(receiver).agg((1 + F.sum(given)).alias("score"))
