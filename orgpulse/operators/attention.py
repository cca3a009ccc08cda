"""What people look at: stars per release, and the watchers that organisations and repositories share.

All of them take the rows of ``parse_actor_events`` and leave out events that name nobody.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.functions.columns import is_in, iso_instant
from orgpulse.model import PASSIVE_TYPES
from orgpulse.operators.events import text_at

#: People kept per organisation and file.  Up to so many are exact; beyond, estimates are
#: off by about one part in the root of this number.
SUMMARY_SIZE = 8192
#: Hashes of people lie between 0 and this.
_HASHES = 2.0**63


def release_attention(events: DataFrame) -> DataFrame:
    """Stars per release of a repository, from its publication until the next one.

    ``events`` carry their payload.  Output: repo_name, released_at, tag_name and stars, the
    distinct people who starred it in that time.  Releases at the same instant are one, with
    the lowest tag name.  Stars before the first release have a row without released_at.

    The latest release before a star is looked for within the star's hour first.  What an
    hour does not decide comes from one row per repository and hour, so the events of a
    very busy repository are never ordered in one task.
    """
    dated = (
        events.where((F.col("repo_name") != "") & is_in("event_type", ["Release", "Watch"]))
        .withColumn("at", iso_instant("created_at"))
        .where("at is not null")
        .withColumn("hour", F.date_trunc("hour", "at"))
    )
    releases = (
        dated.where("event_type = 'Release'")
        .groupBy("repo_name", "hour", "at")
        .agg(F.min(text_at("payload", "release", "tag_name")).alias("tag_name"))
    )
    stars = dated.where("event_type = 'Watch' and actor_login != ''").select("repo_name", "hour", "at", "actor_login").distinct()
    none = F.lit(None).cast("string")
    both = stars.unionByName(releases.select("repo_name", "hour", "at", none.alias("actor_login")))
    released = F.when(F.col("actor_login").isNull(), F.col("at"))
    # A release comes before the stars of its instant, as nulls come first.
    so_far = Window.partitionBy("repo_name", "hour").orderBy("at", F.col("actor_login").asc_nulls_first())
    within = both.select(
        "repo_name", "hour", "actor_login",
        F.last(released, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("released_at"),
    ).where("actor_login is not null")
    earlier = Window.partitionBy("repo_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        both.groupBy("repo_name", "hour")
        .agg(F.max(released).alias("last"))
        .select("repo_name", "hour", F.max("last").over(earlier).alias("before"))
    )
    counts = (
        within.join(before, ["repo_name", "hour"])
        .select("repo_name", F.coalesce("released_at", "before").alias("released_at"), "actor_login")
        .distinct()
        .groupBy("repo_name", "released_at")
        .agg(F.count(F.lit(1)).alias("stars"))
    )
    return (
        counts.withColumn("tag_name", none)
        .unionByName(releases.select("repo_name", F.col("at").alias("released_at"), "tag_name", F.lit(0).alias("stars")))
        .groupBy("repo_name", "released_at")
        .agg(F.min("tag_name").alias("tag_name"), F.sum("stars").alias("stars"))
        .select("repo_name", "released_at", "tag_name", "stars")
    )


def _lowest(people: DataFrame, *groups: str) -> DataFrame:
    """The ``SUMMARY_SIZE`` lowest hashes of each group below its limit, and its new limit."""
    order = Window.partitionBy(*groups).orderBy("person")
    ranked = people.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SUMMARY_SIZE + 1)
    cut = F.when(F.col("place") > SUMMARY_SIZE, F.col("person"))
    limit = F.least(F.min(cut).over(Window.partitionBy(*groups)), F.col("limit"))
    return ranked.withColumn("limit", limit).where((F.col("limit").isNull()) | (F.col("person") < F.col("limit")))


def audience_summaries(events: DataFrame, passive_types: Sequence[str] = PASSIVE_TYPES) -> DataFrame:
    """(file_name, org_login, people, limit): who starred or forked an organisation's repositories in each file.

    ``people`` holds a hash per person.  Where there are over ``SUMMARY_SIZE`` people, only
    those with a hash below ``limit`` are kept, which is a fair sample of them, and the same
    people are kept everywhere; otherwise ``limit`` is null.
    """
    people = (
        events.where(is_in("event_type", passive_types) & (F.col("actor_login") != ""))
        .select("file_name", "org_login", F.shiftrightunsigned(F.xxhash64("actor_login"), 1).alias("person"))
        .distinct()
        .withColumn("limit", F.lit(None).cast("long"))
    )
    return (
        _lowest(people, "file_name", "org_login")
        .groupBy("file_name", "org_login")
        .agg(F.collect_list("person").alias("people"), F.min("limit").alias("limit"))
    )


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """How many people each two organisations share, from the summaries of any files.

    Output: org_a, org_b (in this order), audience_a, audience_b and shared_people.  Exact
    for audiences of up to ``SUMMARY_SIZE`` people, else estimated from the sample below
    the lower of both limits.  Pairs that share nobody in it have no row.
    """
    limits = summaries.groupBy("org_login").agg(F.min("limit").alias("limit"))
    people = (
        summaries.select("org_login", F.explode("people").alias("person"))
        .distinct()
        .join(limits, "org_login")
        .where(F.col("limit").isNull() | (F.col("person") < F.col("limit")))
    )
    people = _lowest(people, "org_login").select("org_login", "person", "limit")
    share = F.coalesce(F.col("limit") / _HASHES, F.lit(1.0))
    audiences = people.groupBy("org_login").agg(
        F.round(F.count(F.lit(1)) / F.min(share)).cast("long").alias("audience"), F.min(share).alias("share")
    )
    a, b = (people.select("person", F.col("org_login").alias(f"org_{s}"), F.col("limit").alias(f"limit_{s}")) for s in "ab")
    # least() passes over nulls: an exact side sets no limit.
    lower = F.least("limit_a", "limit_b")
    shared = (
        a.join(b, "person")
        .where((F.col("org_a") < F.col("org_b")) & (lower.isNull() | (F.col("person") < lower)))
        .groupBy("org_a", "org_b")
        .agg(F.count(F.lit(1)).alias("found"))
    )
    for side in "ab":
        shared = shared.join(audiences.select(*(F.col(c).alias(f"{c}_{side}".replace("org_login", "org")) for c in audiences.columns)), f"org_{side}")
    return shared.select(
        "org_a", "org_b", "audience_a", "audience_b",
        F.round(F.col("found") / F.least("share_a", "share_b")).cast("long").alias("shared_people"),
    )


def similar_repositories(
    events: DataFrame, min_watchers: int = 2, min_similarity: float = 0.2, passive_types: Sequence[str] = PASSIVE_TYPES
) -> DataFrame:
    """Every pair of repositories whose watchers overlap: repo_a, repo_b, shared_watchers, similarity.

    Watchers are the distinct people with a passive event.  Similarity is the number of
    people who watch both over those who watch either.  Two sets this similar share one of
    their rarest people, so only those of each repository bring pairs together: somebody
    who watches everything brings together few.  Pairs are then compared on all watchers.
    """
    watching = (
        events.where(is_in("event_type", passive_types) & (F.col("actor_login") != "") & (F.col("repo_name") != ""))
        .select("repo_name", "actor_login")
        .distinct()
    )
    sizes = watching.groupBy("repo_name").agg(F.count(F.lit(1)).alias("watchers")).where(F.col("watchers") >= min_watchers)
    watching = watching.join(sizes, "repo_name")
    watched = watching.groupBy("actor_login").agg(F.count(F.lit(1)).alias("repositories"))
    rarest = Window.partitionBy("repo_name").orderBy("repositories", "actor_login")
    # The least overlap that either set allows, with room for rounding.
    needed = F.ceil(F.col("watchers") * min_similarity - 1e-9)
    rare = (
        watching.join(watched, "actor_login")
        .withColumn("place", F.row_number().over(rarest))
        .where(F.col("place") <= F.col("watchers") - needed + 1)
    )
    a, b = (rare.select("actor_login", F.col("repo_name").alias(f"repo_{s}"), F.col("watchers").alias(f"watchers_{s}")) for s in "ab")
    close_in_size = F.least("watchers_a", "watchers_b") >= F.greatest("watchers_a", "watchers_b") * min_similarity - 1e-9
    pairs = a.join(b, "actor_login").where((F.col("repo_a") < F.col("repo_b")) & close_in_size).drop("actor_login").distinct()
    a, b = (watching.select("actor_login", F.col("repo_name").alias(f"repo_{s}")) for s in "ab")
    shared = (
        pairs.join(a, "repo_a")
        .join(b, ["repo_b", "actor_login"])
        .groupBy("repo_a", "repo_b", "watchers_a", "watchers_b")
        .agg(F.count(F.lit(1)).alias("shared_watchers"))
    )
    similarity = F.col("shared_watchers") / (F.col("watchers_a") + F.col("watchers_b") - F.col("shared_watchers"))
    return shared.select("repo_a", "repo_b", "shared_watchers", similarity.alias("similarity")).where(
        F.col("similarity") >= min_similarity
    )
