"""Alerts on repositories that are suddenly being starred, while the hourly files arrive."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orgpulse.functions.columns import iso_instant
from orgpulse.operators.events import parse_actor_events
from orgpulse.streaming.common import BATCH, read_if_present, start_query, write_version
from orgpulse.streaming.jobs import LATENESS

#: Stars within this many microseconds count together.
WINDOW = 3_600_000_000
_STATE = "people array<string>, times array<long>"
_FOUND = "repo_name string, since long, alerted_at long, stars long"


def bursts(stars: Iterable[tuple[int, str]], threshold: int) -> list[tuple[int, int]]:
    """(time, people) of each star that brings the people of its last hour to ``threshold``.

    The hour before a star counts from its first moment on and without the star; the hour
    that ends with the star leaves that first moment out.
    """
    ordered = sorted(set(stars))
    people, first, found = Counter(), 0, []

    def leave(until: int) -> None:
        nonlocal first
        while first < len(ordered) and ordered[first][0] < until:
            person = ordered[first][1]
            people[person] -= 1
            if not people[person]:
                del people[person]
            first += 1

    for at, group in groupby(ordered, key=lambda star: star[0]):
        leave(at - WINDOW)
        before = len(people)
        leave(at - WINDOW + 1)
        people.update(person for _, person in group)
        if before < threshold <= len(people):
            found.append((at, len(people)))
    return found


def _watch(threshold: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Alerts of one repository that late stars may still change, all anew."""
        if state.hasTimedOut:
            state.remove()
            return
        since = max(0, state.getCurrentWatermarkMs()) * 1000
        known, times = state.get if state.exists else ([], [])
        stars = set(zip(times, known))
        for batch in batches:
            stars.update(zip(batch["at_micros"].tolist(), batch["actor_login"].tolist()))
        stars = sorted(star for star in stars if star[0] > since - WINDOW)
        if stars:
            state.update(([person for _, person in stars], [at for at, _ in stars]))
            state.setTimeoutTimestamp((stars[-1][0] + WINDOW) // 1000 + 1)
        found = [(since, 0), *((at, n) for at, n in bursts(stars, threshold) if at > since)]
        yield pd.DataFrame({"repo_name": key[0], "since": since, "alerted_at": [at for at, _ in found], "stars": [n for _, n in found]})

    return update


def star_burst_updates(lines: DataFrame, threshold: int = 5) -> DataFrame:
    """For each repository starred in a batch, its alerts later than ``since``, which replace the former ones.

    State holds a repository's stars of the last 7 hours of event time and is dropped when
    no star can follow within the hour.  Stars over 6 hours late are ignored.
    """
    stars = (
        parse_actor_events(lines)
        .where("event_type = 'Watch' and repo_name != '' and actor_login != ''")
        .withColumn("at", iso_instant("created_at"))
        .where("at is not null")
        .withWatermark("at", LATENESS)
        .select("repo_name", "actor_login", "at", F.unix_micros("at").alias("at_micros"))
    )
    return stars.groupBy("repo_name").applyInPandasWithState(
        _watch(threshold), _FOUND, _STATE, "update", GroupStateTimeout.EventTimeTimeout
    )


def start_star_burst_alerts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    threshold: int = 5,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Raise an alert when ``threshold`` people star a repository within an hour.

    Every batch writes the alerts of the repositories it touched as a new version; a late
    star can add an alert and move or take back one that is less than 6 hours old.
    """
    writer = star_burst_updates(lines, threshold).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_version(batch, batch_id, output)
    )
    return start_query(writer, lines.sparkSession, checkpoint, available_now, state_partitions)


def read_star_burst_alerts(spark: SparkSession, output: str) -> DataFrame:
    """(repo_name, alerted_at, stars): the alerts as they stand after the last batch."""
    versions = read_if_present(spark, output)
    if versions is None:
        return spark.createDataFrame([], "repo_name string, alerted_at timestamp, stars long")
    # A later version replaces what comes after its start; starts never go back.
    later = Window.partitionBy("repo_name").orderBy(BATCH)
    replaced = (
        versions.where("stars = 0").select("repo_name", BATCH, F.lead("since").over(later).alias("replaced_from"))
    )
    return (
        versions.where("stars > 0")
        .join(replaced, ["repo_name", BATCH])
        .where("replaced_from is null or alerted_at <= replaced_from")
        .select("repo_name", F.timestamp_micros("alerted_at").alias("alerted_at"), "stars")
    )
