"""Data-quality reports on the archive: duplicates, late events, feed gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgpulse.functions.columns import (
    file_date,
    file_hour,
    file_hour_index,
    file_hour_start,
    hour_file_name,
    iso_instant,
)
from orgpulse.model import ACTIVE_TYPES, NO_ORG, PASSIVE_TYPES
from orgpulse.operators.events import parse_lines_with_status


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Dropped lines per file and reason, from the rows of ``quarantine_bad_lines``."""
    return quarantine.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Non-empty event ids carried by two or more events.

    copies, file_count (distinct files) and same_content (all copies agree on
    type, organisation, repository and time: their smallest and largest content
    are equal, which needs no per-id list).
    """
    content = F.struct("event_type", "org_login", "repo_name", "created_at")
    return (
        events.where(F.col("event_id") != "")
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("file_count"),
            F.min(content).alias("__lo"),
            F.max(content).alias("__hi"),
        )
        .where(F.col("copies") >= 2)
        .select("event_id", "copies", "file_count", (F.col("__lo") == F.col("__hi")).alias("same_content"))
    )


def first_copies(events: DataFrame) -> DataFrame:
    """Of the events that share a non-empty id, only the first in the archive.

    First by file hour, then by line; events without an id all stay.
    """
    order = F.struct(
        file_hour_index("file_name").isNull().alias("unplaced"), file_hour_index("file_name").alias("hour"), "line_no"
    )
    first = (
        events.where(F.col("event_id") != "")
        .groupBy("event_id")
        .agg(F.min(F.struct(order.alias("order"), F.struct(*events.columns).alias("event"))).alias("first"))
    )
    return first.select("first.event.*").unionByName(events.where(F.col("event_id") == ""))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per hourly file: events, late events (created before the file's hour began),
    undated events (created_at not an ISO-8601 instant) and the largest lateness
    in whole seconds."""
    ts = iso_instant("created_at")
    start = file_hour_start("file_name")
    late_us = F.unix_micros(start) - F.unix_micros(ts)
    late = ts.isNotNull() & (late_us > 0)
    return events.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.count_if(ts.isNull()).alias("undated_events"),
        F.max(F.when(late, F.floor(late_us / 1_000_000))).cast("long").alias("max_late_seconds"),
    )


def hourly_class_counts(
    lines: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    """Per hourly file: passive, active and discarded events and unparsable lines.

    One pass: every line is parsed once and counted by its file, whether kept or
    not.  Counts follow the file a line is in, not its created_at.
    """
    status = parse_lines_with_status(lines)
    ok = F.col("is_event")
    relevant = [*passive_types, *active_types]
    return status.groupBy("file_name").agg(
        file_date("file_name").alias("file_date"),
        file_hour("file_name").alias("file_hour"),
        F.count_if(ok & F.col("event_type").isin(list(passive_types))).alias("passive_count"),
        F.count_if(ok & F.col("event_type").isin(list(active_types))).alias("active_count"),
        F.count_if(ok & ~F.col("event_type").isin(relevant)).alias("discarded_count"),
        F.count_if(~ok).alias("bad_lines"),
    )


def file_health(lines: DataFrame) -> DataFrame:
    """Per file: its lines and how many of them parse as events."""
    status = parse_lines_with_status(lines)
    return status.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_event")).alias("events")
    )


def missing_hours(spark: SparkSession, lines: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Hours of [first_hour, last_hour] (hours since the epoch) whose file is absent
    ('missing', lines 0) or holds no usable event ('empty', lines = its lines).

    The expected hours are generated with ``spark.range``: one row per hour of the
    range, independent of the archive's size.
    """
    expected = spark.range(first_hour, last_hour + 1).select(hour_file_name("id").alias("file_name"))
    health = file_health(lines.where(file_hour_index("file_name").between(first_hour, last_hour)))
    joined = expected.join(health, "file_name", "left")
    status = F.when(F.col("lines").isNull(), F.lit("missing")).when(F.col("events") == 0, F.lit("empty"))
    return joined.select(
        "file_name", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"), status.alias("status")
    ).where(F.col("status").isNotNull())


def restore_organisations(events: DataFrame) -> DataFrame:
    """Give events that lost their organisation back to it; adds ``restored``, whether that happened.

    An event without an organisation gets the one that other events of its repository name,
    if they all name the same.  Repairing repaired events changes nothing.  Only events
    without an organisation are joined.  ``events`` are read twice, so pass a stored table.
    """
    lost = F.col("org_login") == NO_ORG
    owners = (
        events.where(~lost & (F.col("org_login") != "") & (F.col("repo_name") != ""))
        .groupBy("repo_name")
        .agg(F.min("org_login").alias("owner"), F.max("org_login").alias("other"))
        .where(F.col("owner") == F.col("other"))
        .select("repo_name", "owner")
    )
    repaired = events.where(lost).join(owners, "repo_name", "left").select(
        *[F.coalesce("owner", "org_login").alias(c) if c == "org_login" else c for c in events.columns],
        F.col("owner").isNotNull().alias("restored"),
    )
    return events.where(~lost).withColumn("restored", F.lit(False)).unionByName(repaired)
