"""Who is behind the events: reports on the people of each repository and organisation.

All of them take the rows of ``parse_actor_events`` and leave out events that name nobody.
Each first aggregates per person, so that no group of people is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.functions.columns import is_in, iso_instant
from orgpulse.model import ACTIVE_TYPES, PASSIVE_TYPES
from orgpulse.operators.events import with_event_date

#: End of the login of every automated account.
BOT_SUFFIX = "[bot]"


def is_bot(login: str = "actor_login") -> Column:
    """Whether a login belongs to an automated account."""
    return F.col(login).endswith(BOT_SUFFIX)


def _named(events: DataFrame) -> DataFrame:
    return events.where(F.col("actor_login") != "")


def attention_conversion(
    events: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    """Per repository, how many people who starred or forked it later worked on it, and how soon.

    Output: org_login, repo_name, watchers (people with a passive event), contributors
    (people with an active one), converted (watchers whose first active event is later than
    their first passive one), conversion_rate and mean_delay_seconds between the two (null
    if nobody converted).  Events without an ISO-8601 instant are left out.
    """
    dated = _named(events).withColumn("at", F.unix_micros(iso_instant("created_at"))).where("at is not null")
    people = dated.groupBy("org_login", "repo_name", "actor_login").agg(
        F.min(F.when(is_in("event_type", passive_types), F.col("at"))).alias("watched"),
        F.min(F.when(is_in("event_type", active_types), F.col("at"))).alias("worked"),
    )
    delay = F.when(F.col("worked") > F.col("watched"), F.col("worked") - F.col("watched"))
    return (
        people.withColumn("delay", delay.cast("decimal(20,0)"))
        .groupBy("org_login", "repo_name")
        .agg(
            F.count("watched").alias("watchers"),
            F.count("worked").alias("contributors"),
            F.count("delay").alias("converted"),
            F.sum("delay").cast("double").alias("delays"),
        )
        .where("watchers > 0")
        .select(
            "org_login", "repo_name", "watchers", "contributors", "converted",
            (F.col("converted") / F.col("watchers")).alias("conversion_rate"),
            F.try_divide("delays", F.col("converted") * F.lit(1e6)).alias("mean_delay_seconds"),
        )
    )


def contributor_concentration(events: DataFrame, active_types: Sequence[str] = ACTIVE_TYPES) -> DataFrame:
    """Per organisation, how few people carry its development; bots are left out.

    Output: org_login, active_events, contributors, top_share (of the busiest person) and
    half_count, the fewest people who made at least half of the active events.  People with
    equally many events are counted together, so even 'NO_ORG' has few rows to order.
    """
    people = (
        _named(events)
        .where(is_in("event_type", active_types) & ~is_bot())
        .groupBy("org_login", "actor_login")
        .agg(F.count(F.lit(1)).alias("made"))
    )
    levels = people.groupBy("org_login", "made").agg(F.count(F.lit(1)).alias("people"))
    org = Window.partitionBy("org_login")
    busier = org.orderBy(F.col("made").desc()).rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("made") * F.col("people")
    ranked = levels.select(
        "org_login", "made", "people",
        F.sum(made).over(org).alias("total"),
        F.coalesce(F.sum(made).over(busier), F.lit(0)).alias("made_before"),
        F.coalesce(F.sum("people").over(busier), F.lit(0)).alias("people_before"),
    )
    # People of this level who are still needed for half; the level where that is reached counts.
    missing = F.col("total") - 2 * F.col("made_before")
    needed = F.expr("(total - 2 * made_before + 2 * made - 1) div (2 * made)")
    reached = (missing > 0) & (needed <= F.col("people"))
    return ranked.groupBy("org_login").agg(
        F.max("total").alias("active_events"),
        F.sum("people").alias("contributors"),
        (F.max("made") / F.max("total")).alias("top_share"),
        F.max(F.when(reached, F.col("people_before") + needed)).alias("half_count"),
    )


def hollow_attention(events: DataFrame, passive_types: Sequence[str] = PASSIVE_TYPES) -> DataFrame:
    """Per repository, how many people who starred or forked it did nothing else at all.

    Output: org_login, repo_name, watchers, single_event_watchers (with one event of any
    type in the whole archive) and single_event_share.  A person's events with one
    non-empty id are one event.
    """
    named = _named(events)
    event_id = F.when(F.col("event_id") != "", F.col("event_id"))
    people = named.groupBy("actor_login").agg(
        F.min(event_id).alias("lowest"), F.max(event_id).alias("highest"),
        F.count_if(F.col("event_id") == "").alias("unnumbered"),
    )
    single = F.when(F.col("lowest").isNull(), F.col("unnumbered") == 1).otherwise(
        (F.col("unnumbered") == 0) & (F.col("lowest") == F.col("highest"))
    )
    watchers = (
        named.where(is_in("event_type", passive_types)).select("org_login", "repo_name", "actor_login").distinct()
    )
    return (
        watchers.join(people.where(single).select("actor_login", F.lit(True).alias("single")), "actor_login", "left")
        .groupBy("org_login", "repo_name")
        .agg(F.count(F.lit(1)).alias("watchers"), F.count("single").alias("single_event_watchers"))
        .withColumn("single_event_share", F.col("single_event_watchers") / F.col("watchers"))
    )


def actor_sessions(events: DataFrame, gap: str = "30 minutes", active_types: Sequence[str] = ACTIVE_TYPES) -> DataFrame:
    """How long people work in one go; bots are left out.

    A session ends when the next active event comes ``gap`` or more after the last.  Output:
    actor_login, session_start and session_end (times of the first and last event), events
    and repositories (distinct names).  Events at one time in one repository are counted
    together first, so a login that never rests has few rows to order.
    """
    made = (
        _named(events)
        .where(is_in("event_type", active_types) & ~is_bot())
        .withColumn("at", iso_instant("created_at"))
        .where("at is not null")
        .groupBy("actor_login", "at", "repo_name")
        .agg(F.count(F.lit(1)).alias("made"))
    )
    in_order = Window.partitionBy("actor_login").orderBy("at")
    before = F.lag("at").over(in_order)
    starts = F.when(before.isNull() | (before + F.expr(f"interval {gap}") <= F.col("at")), F.col("at"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return (
        made.withColumn("starts", starts)
        .withColumn("session_start", F.max("starts").over(so_far))
        .groupBy("actor_login", "session_start")
        .agg(
            F.max("at").alias("session_end"),
            F.sum("made").alias("events"),
            F.count_distinct("repo_name").alias("repositories"),
        )
    )


def activity_cube(events: DataFrame) -> DataFrame:
    """Events, people and repositories by day, organisation and event type, at every level of totals.

    A null in event_date, org_login or event_type means all.  Rows that differ in nothing
    counted are merged before they are spread over the eight levels.
    """
    keys = ["event_date", "org_login", "event_type"]
    merged = (
        with_event_date(events)
        .groupBy(*keys, "actor_login", "repo_name")
        .agg(F.count(F.lit(1)).alias("made"))
    )
    return merged.cube(*keys).agg(
        F.sum("made").alias("events"),
        F.count_distinct(F.when(F.col("actor_login") != "", F.col("actor_login"))).alias("people"),
        F.count_distinct("repo_name").alias("repositories"),
    )
