"""Hour-by-hour replay of the mean-index leaderboard.

Recomputing the leaderboard once per hourly file would read the archive once per
file.  Instead the replay works on changes:

1. counts per (org_login, repo_name, hour) for the relevant events;
2. running counts per repository over hours, so each repository's index after
   every hour in which it changed, and the change from its previous index;
3. running sums of those changes per organisation over hours: the sum and number
   of its repository indexes after every hour in which it changed;
4. each organisation value is valid from its hour until its next change; that
   interval is split into O(log hours) dyadic blocks of hours (as in a segment
   tree), every block keeps its k best organisations, and a file's top k is taken
   from the blocks on its path from leaf to root.

Step 4 never builds the organisations x files grid: the rows grow with the number
of score changes times log(hours), not with organisations times files.

Index terms are exact decimals (as in ``stats``), so the sum after any
hour equals the sum of the current indexes exactly, and the replayed score of
the last file equals the flagship leaderboard's score bit for bit.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.functions.columns import count_of, file_hour_index
from orgpulse.functions.ordering import with_position
from orgpulse.functions.stats import MEAN_TYPE, mean_of_sum, ratio_term
from orgpulse.model import ACTIVE_TYPES, DEFAULT_TOP_K, PASSIVE_TYPES, SMOOTHING
from orgpulse.operators.events import filter_relevant_events
from orgpulse.operators import scoring as S
from orgpulse.operators.scoring import AVG
from orgpulse.workspace import fresh_folder


def org_score_versions(
    events: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    """Each organisation's mean index after every hour in which it changed.

    Output: org_login, from_hour, next_hour (of its next change, null for the last) and
    avg_repo_hype_index over the events up to that hour.
    """
    hour = file_hour_index("file_name")
    relevant = filter_relevant_events(events, passive_types, active_types)
    per_hour = relevant.groupBy("org_login", "repo_name", hour.alias("hour")).agg(
        count_of(passive_types).alias("p"), count_of(active_types).alias("a")
    )

    by_repo = Window.partitionBy("org_login", "repo_name").orderBy("hour")
    repo_steps = per_hour.select(
        "org_login", "repo_name", "hour", F.sum("p").over(by_repo).alias("p"), F.sum("a").over(by_repo).alias("a")
    ).withColumn("idx", ratio_term(F.col("p"), F.col("a") + SMOOTHING))
    prev = F.lag("idx").over(by_repo)
    mark = lambda c: F.xxhash64(c).cast("decimal(20,0)")
    changes = repo_steps.select(
        "org_login",
        "hour",
        (F.col("idx") - F.coalesce(prev, F.lit(0).cast(MEAN_TYPE))).alias("d_sum"),
        F.when(prev.isNull(), 1).otherwise(0).alias("d_n"),
        (mark(F.col("idx")) - F.when(prev.isNull(), 0).otherwise(mark(prev))).alias("d_marks"),
        S.hype_index("p", "a").alias("value"),
        mark(F.col("idx")).alias("mark"),
    )

    # One row per organisation and hour in which it changed: at most one per file.
    org_steps = changes.groupBy("org_login", "hour").agg(
        F.sum("d_sum").alias("d_sum"), F.sum("d_n").alias("d_n"), F.sum("d_marks").alias("d_marks"),
        F.max("value").alias("value"), F.max("mark").alias("mark"),
    )
    by_org = Window.partitionBy("org_login").orderBy("hour")
    n = F.sum("d_n").over(by_org)
    # The leaderboard keeps a mean between the lowest and the highest index.  That only
    # matters where all are equal, and then the sum of their marks is n times any of them.
    all_equal = F.sum("d_marks").over(by_org) == F.col("mark") * n
    return org_steps.select(
        "org_login",
        F.col("hour").alias("from_hour"),
        F.lead("hour").over(by_org).alias("next_hour"),
        F.when(all_equal, F.col("value")).otherwise(mean_of_sum(F.sum("d_sum").over(by_org), n)).alias(AVG),
    )


def cumulative_top_orgs_by_hour(
    events: DataFrame,
    files: DataFrame,
    k: int = DEFAULT_TOP_K,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    """For each file of ``files`` (one ``file_name`` column), the top k organisations
    by mean index over the events of that file and all earlier files.

    Output: file_name, position (1..k), org_login, avg_repo_hype_index.
    """
    hour = file_hour_index("file_name")
    versions = org_score_versions(events, passive_types, active_types)

    # The files of the archive: one row per hourly file, a bound set by the hours
    # the archive spans, not by its volume.
    file_hours = files.select("file_name", hour.alias("hour")).where(F.col("hour").isNotNull()).distinct()
    span = file_hours.agg(F.min("hour"), F.max("hour")).first()
    if span[0] is None:
        return events.sparkSession.createDataFrame(
            [], "file_name string, position int, org_login string, avg_repo_hype_index double"
        )
    first, last = span
    levels = max(1, math.ceil(math.log2(last - first + 1))) + 1

    # Each version is valid on the hours [a, b), counted from the first file.  The
    # interval is split into the disjoint dyadic blocks [i * 2^L, (i + 1) * 2^L) that
    # a segment tree would use: at most two per level, so O(log hours) rows per
    # version instead of one row per later file.
    a = F.col("from_hour") - first
    b = F.coalesce(F.col("next_hour"), F.lit(last + 1)) - first
    blocks = []
    for level in range(levels):
        size = 1 << level
        lo = F.floor((a + size - 1) / size)
        hi = F.floor(b / size) - 1
        for i in (lo, hi):
            blocks.append(F.struct(F.lit(level).alias("level"), i.cast("long").alias("node")))
    placed = versions.select("org_login", AVG, a.alias("a"), b.alias("b"), F.explode(F.array(*blocks)).alias("n"))
    node, level = F.col("n.node"), F.col("n.level")
    size = F.expr("shiftleft(CAST(1 AS BIGINT), n.level)")
    inside = (node * size >= F.col("a")) & ((node + 1) * size <= F.col("b"))
    parent_inside = ((node / 2).cast("long") * size * 2 >= F.col("a")) & (
        ((node / 2).cast("long") + 1) * size * 2 <= F.col("b")
    )
    canonical = placed.where(inside & ~parent_inside).select("org_login", AVG, "n.level", "n.node").distinct()

    # Keep the k best versions of every block; a file's top k is among the blocks
    # on its path from leaf to root.
    best_first = [F.col(AVG).desc(), F.col("org_login")]
    block_rank = F.row_number().over(Window.partitionBy("level", "node").orderBy(*best_first))
    block_top = canonical.withColumn("r", block_rank).where(F.col("r") <= k).drop("r")
    path = file_hours.select(
        "file_name",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(lv).alias("level"), F.shiftright(F.col("hour") - first, lv).alias("node"))
                    for lv in range(levels)
                ]
            )
        ).alias("p"),
    ).select("file_name", "p.level", "p.node")
    candidates = path.join(block_top, ["level", "node"])
    # row_number() <= k lets Spark keep only k rows per file on the map side.
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(*best_first))
    return (
        candidates.select("file_name", "org_login", AVG, rank.alias("position"))
        .where(F.col("position") <= k)
        .select("file_name", F.col("position").cast("int"), "org_login", AVG)
    )


def sliding_org_hype(
    events: DataFrame,
    files: DataFrame,
    window_hours: int = 6,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    """Mean and maximum repository index per organisation over sliding windows of
    ``window_hours`` archive hours, one window ending at each hourly file.

    A window covers the files whose hour lies in (end - window_hours, end]; each
    repository's index uses only the events of those files.  Every relevant event
    is counted in the ``window_hours`` windows that contain its file, a fixed
    fan-out, and the counts are then aggregated like the daily scores.
    Output: window_start, window_end (timestamps, end exclusive), org_login,
    avg_repo_hype_index, max_repo_hype_index, repo_count.
    """
    hour = file_hour_index("file_name")
    relevant = filter_relevant_events(events, passive_types, active_types)
    per_hour = relevant.groupBy("org_login", "repo_name", hour.alias("hour")).agg(
        count_of(passive_types).alias("p"), count_of(active_types).alias("a")
    )
    ends = files.select(hour.alias("end_hour")).where(F.col("end_hour").isNotNull()).distinct()
    fanned = per_hour.select(
        "org_login",
        "repo_name",
        "p",
        "a",
        F.explode(F.sequence(F.col("hour"), F.col("hour") + (window_hours - 1))).alias("end_hour"),
    ).join(ends, "end_hour")
    counts = fanned.groupBy("end_hour", "org_login", "repo_name").agg(
        F.sum("p").alias("passive_count"), F.sum("a").alias("active_count")
    )
    scores = S.org_hype_scores(S.repo_hype_index(counts), keys=("end_hour", "org_login"))
    return scores.select(
        F.timestamp_seconds((F.col("end_hour") - (window_hours - 1)) * 3600).alias("window_start"),
        F.timestamp_seconds((F.col("end_hour") + 1) * 3600).alias("window_end"),
        "org_login",
        AVG,
        S.MAX,
        "repo_count",
    )


def top_k_streaks(replay: DataFrame, files: DataFrame, min_files: int = 6) -> DataFrame:
    """Runs of consecutive hourly files in which an organisation stays in the replayed
    top k, kept when at least ``min_files`` long.

    Files are numbered in hour order (missing hours do not break a run); a run is a
    gaps-and-islands group: file number minus the organisation's own appearance
    count is constant along it.  The replay has at most k rows per file, so the
    window per organisation holds at most one row per file.
    Output: org_login, first_file, last_file, files.
    """
    hour = file_hour_index("file_name")
    numbered = with_position(
        files.select("file_name", hour.alias("hour")).where(F.col("hour").isNotNull()).distinct(),
        ["hour"],
        "file_no",
    )
    hits = replay.select("file_name", "org_login").join(numbered.select("file_name", "file_no"), "file_name")
    island = F.col("file_no") - F.row_number().over(Window.partitionBy("org_login").orderBy("file_no"))
    runs = hits.withColumn("island", island).groupBy("org_login", "island").agg(
        F.min_by("file_name", "file_no").alias("first_file"),
        F.max_by("file_name", "file_no").alias("last_file"),
        F.count(F.lit(1)).alias("files"),
    )
    return runs.where(F.col("files") >= min_files).select("org_login", "first_file", "last_file", "files")


def rank_volatility(
    events: DataFrame,
    files: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    """How often and how far each organisation's mean-index rank moves from file to file.

    After every file, rank = 1 + the organisations with a higher mean (to 9 decimals), so a
    rank also moves when only others changed.  Organisations with one mean over the same
    files move alike: ranks are worked out per mean and file, and moves per such stretch
    of files, which is then shared by its organisations.
    Output: org_login, steps (between files with a rank at both ends), moves (steps that
    change the rank), total_move and max_move (places).
    """
    hours = files.select(file_hour_index("file_name").alias("hour")).where("hour is not null").distinct()
    # One row per hourly file.
    numbered = hours.select("hour", F.row_number().over(Window.orderBy("hour")).alias("no"))
    count = hours.count()
    versions = (
        org_score_versions(events, passive_types, active_types)
        .join(numbered.select(F.col("hour").alias("from_hour"), F.col("no").alias("first")), "from_hour")
        .join(numbered.select(F.col("hour").alias("next_hour"), F.col("no").alias("next")), "next_hour", "left")
        .select(
            "org_login",
            F.round(AVG, 9).alias("mean"),
            "first",
            (F.coalesce("next", F.lit(count + 1)) - 1).alias("last"),
        )
    )
    path = fresh_folder(events.sparkSession, "score-versions")
    versions.write.parquet(path)
    versions = events.sparkSession.read.parquet(path)

    stretch = ["mean", "first", "last"]
    spread = versions.groupBy(*stretch).agg(F.count(F.lit(1)).alias("orgs")).withColumn(
        "no", F.explode(F.sequence("first", "last"))
    )
    higher = Window.partitionBy("no").orderBy(F.col("mean").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = spread.groupBy("no", "mean").agg(F.sum("orgs").alias("orgs")).select(
        "no", "mean", (F.coalesce(F.sum("orgs").over(higher), F.lit(0)) + 1).alias("rank")
    )
    before = F.lag("rank").over(Window.partitionBy(*stretch).orderBy("no"))
    moved = spread.join(ranks, ["no", "mean"]).withColumn("move", F.abs(F.col("rank") - before))
    stretches = moved.groupBy(*stretch).agg(
        F.count_if(F.col("move") > 0).alias("moves"),
        F.coalesce(F.sum("move"), F.lit(0)).alias("total"),
        F.coalesce(F.max("move"), F.lit(0)).alias("furthest"),
        F.min_by("rank", "no").alias("first_rank"),
        F.max_by("rank", "no").alias("last_rank"),
    )
    # A new mean starts a new stretch; the step into it is the organisation's own.
    previous = F.lag("last_rank").over(Window.partitionBy("org_login").orderBy("first"))
    own = versions.join(stretches, stretch).withColumn(
        "jump", F.coalesce(F.abs(F.col("first_rank") - previous), F.lit(0))
    )
    return own.groupBy("org_login").agg(
        (F.lit(count) - F.min("first")).cast("long").alias("steps"),
        (F.sum("moves") + F.count_if(F.col("jump") > 0)).alias("moves"),
        F.sum(F.col("total") + F.col("jump")).alias("total_move"),
        F.max(F.greatest("furthest", "jump")).alias("max_move"),
    )
