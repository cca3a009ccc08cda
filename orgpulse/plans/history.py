"""Every past state of the repository counters, to read them as they stood at any time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgpulse.functions.columns import count_of, file_hour_start
from orgpulse.model import ACTIVE_TYPES, PASSIVE_TYPES
from orgpulse.operators.events import filter_relevant_events, parse_events
from orgpulse.sources.tables import archive_lines, read_table
from orgpulse.streaming.common import read_if_present
from orgpulse.workspace import fresh_folder

PAIR = ("org_login", "repo_name")
_CHANGES = "org_login string, repo_name string, passive_count long, active_count long, file_name string"


def counter_changes(events: DataFrame) -> DataFrame:
    """Passive and active events per organisation, repository and hourly file."""
    return filter_relevant_events(events).groupBy(*PAIR, "file_name").agg(
        count_of(PASSIVE_TYPES).alias("passive_count"), count_of(ACTIVE_TYPES).alias("active_count")
    )


def counter_states(changes: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Running counts of each pair with the time they hold for: valid_from up to valid_to.

    A state holds from the end of its file's hour.  ``initial`` gives the counts before any
    file, without a valid_from; the latest state has no valid_to.  A pair has one row per
    file at most, however many events it has.
    """
    counts = ["passive_count", "active_count"]
    states = changes.select(*PAIR, (file_hour_start("file_name") + F.expr("interval 1 hour")).alias("valid_from"), *counts)
    if initial is not None:
        states = initial.select(*PAIR, F.lit(None).cast("timestamp").alias("valid_from"), *counts).unionByName(states)
    in_order = Window.partitionBy(*PAIR).orderBy(F.col("valid_from").asc_nulls_first())
    return states.select(
        *PAIR, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        *(F.sum(c).over(in_order).alias(c) for c in counts),
    )


def record_counter_history(spark: SparkSession, lines: DataFrame, root: str, initial: DataFrame | None = None) -> None:
    """Add the files of ``lines`` to the history under ``root``.

    Each file's changes have a partition of their own, which a rerun replaces; so recording
    a file again adds nothing, and a late file finds its place.  ``initial`` is kept by the
    first run.
    """
    if initial is not None and read_if_present(spark, f"{root}/initial") is None:
        initial.select(*PAIR, "passive_count", "active_count").write.mode("overwrite").parquet(f"{root}/initial")
    counter_changes(parse_events(lines)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("file_name").parquet(f"{root}/changes")


def read_counter_history(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """All recorded states, or the one of each pair that held at ``as_of``."""
    changes = spark.read.schema(_CHANGES).parquet(f"{root}/changes")
    states = counter_states(changes, read_if_present(spark, f"{root}/initial"))
    if as_of is None:
        return states
    at, start, end = F.lit(as_of), F.col("valid_from"), F.col("valid_to")
    return states.where((start.isNull() | (start <= at)) & (end.isNull() | (end > at)))


def counter_history(spark: SparkSession, folder: str, as_of: datetime | None = None, root: str | None = None) -> DataFrame:
    """The history of the stored counters through the stored archive lines."""
    root = root or fresh_folder(spark, "counter-history")
    record_counter_history(spark, archive_lines(spark, folder), root, read_table(spark, folder, "repo_counters"))
    return read_counter_history(spark, root, as_of)
