"""Batch jobs: the two hype leaderboards end to end, with their CSV exports.

    python -m orgpulse.plans.jobs --input 's3a://bucket/archive/2024-01-*.json.gz' \\
        --output s3a://bucket/results/hype --metric both

``avg`` and ``max`` write one ordered CSV each; ``both`` reads and parses the
archive once and writes the two files into ``<output>/avg`` and ``<output>/max``.
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgpulse.functions.columns import count_of
from orgpulse.functions.ordering import rank_desc
from orgpulse.model import ACTIVE_TYPES, PASSIVE_TYPES
from orgpulse.operators import scoring as S
from orgpulse.operators.events import filter_relevant_events, parse_actor_events, parse_events
from orgpulse.operators.people import is_bot
from orgpulse.operators.quality import first_copies, restore_organisations
from orgpulse.sources.archive import scan_archive
from orgpulse.sources.leaderboard_csv import read_ranked_csv, write_ranked_csv
from orgpulse.sources.tables import archive_lines
from orgpulse.workspace import fresh_folder

METRICS = ("avg", "max", "both")
_COLUMN = {"avg": S.AVG, "max": S.MAX}


def leaderboard_order(metric: str) -> list:
    """Score descending, then org_login ascending."""
    return [F.col(_COLUMN[metric]).desc(), F.col("org_login")]
AVG_CSV_SCHEMA = T.StructType(
    [T.StructField("org_login", T.StringType()), T.StructField(S.AVG, T.DoubleType())]
)
MAX_CSV_SCHEMA = T.StructType(
    [T.StructField("org_login", T.StringType()), T.StructField(S.MAX, T.DoubleType())]
)


def validate_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}, not {metric!r}")
    return metric


def validate_arguments(input_path: str, output_path: str, metric: str) -> None:
    """Reject bad arguments before any data is read."""
    validate_metric(metric)
    if not input_path or not output_path:
        raise ValueError("input and output locations are required")
    if input_path.rstrip("/") == output_path.rstrip("/"):
        raise ValueError("the output location must differ from the input location")


def org_scores_from_archive(spark: SparkSession, input_path: str) -> DataFrame:
    """Mean, maximum and repository count per organisation from gzipped archive files."""
    return S.org_hype_scores(S.score_repositories(parse_events(scan_archive(spark, input_path))))


def export_leaderboard(scores: DataFrame, metric: str, path: str) -> None:
    """Write the ``avg`` or ``max`` leaderboard of ``scores`` as one ordered CSV."""
    write_ranked_csv(scores.select("org_login", _COLUMN[metric]), path, leaderboard_order(metric))


def run_hype_job(spark: SparkSession, input_path: str, output_path: str, metric: str = "both") -> DataFrame:
    """Score the archive at ``input_path`` and export the leaderboard(s).

    The arguments are checked before anything is read, and an input that matches no
    file is an error, so a mistyped path leaves the earlier export in place.  Returns the organisation rows
    behind the export: for ``avg`` or ``max`` the leaderboard in its order, for
    ``both`` (org_login, avg_repo_hype_index, max_repo_hype_index, repo_count).
    The per-organisation result is persisted while it is written, so the archive
    is read once even when two files are exported; it is a small table (one row
    per organisation) and is recomputed from the archive if an executor is lost.
    """
    validate_arguments(input_path, output_path, metric)
    if not scan_archive(spark, input_path).inputFiles():
        raise FileNotFoundError(f"no archive file matches {input_path}")
    scores = org_scores_from_archive(spark, input_path).persist(StorageLevel.MEMORY_AND_DISK)
    if metric == "both":
        export_leaderboard(scores, "avg", f"{output_path.rstrip('/')}/avg")
        export_leaderboard(scores, "max", f"{output_path.rstrip('/')}/max")
        return scores
    export_leaderboard(scores, metric, output_path)
    return scores.select("org_login", _COLUMN[metric]).orderBy(*leaderboard_order(metric))


def sink_ranked_csv(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Export the mean-index leaderboard of the stored archive lines as one CSV file
    and return it as read back: (position, org_login, avg_repo_hype_index)."""
    path = output_path or fresh_folder(spark, "avg-leaderboard-csv")
    scores = S.org_avg_hype_index(S.score_repositories(parse_events(archive_lines(spark, folder))))
    write_ranked_csv(scores, path, leaderboard_order("avg"))
    return read_ranked_csv(spark, path, AVG_CSV_SCHEMA)


def clean_hype(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Rank organisations without bot events and repeated events, and tell what that changes.

    Bot events go first, then all but the first event of each id.  The mean-index
    leaderboard of the rest is written as one ordered CSV.  Output, for each organisation
    with a mean over all events: org_login, raw_avg, clean_avg, raw_rank, clean_rank (null
    if nothing of it is left; means equal to 9 decimals share a rank), and the passive and
    active events it lost as bot_events and repeated_events.
    """
    path = fresh_folder(spark, "actor-events")
    # Written once, so that lines are parsed once for both rankings.
    parse_actor_events(lines).withColumn("bot", is_bot()).drop("created_at", "actor_login").write.parquet(path)
    events = spark.read.parquet(path)
    kept = first_copies(events.where(~F.col("bot")))
    scores_path = fresh_folder(spark, "clean-scores")
    per_org = S.repo_hype_index(S.repo_activity_counts(kept)).groupBy("org_login").agg(
        S.hype_mean().alias(S.AVG), F.sum(F.col("passive_count") + F.col("active_count")).alias("kept")
    )
    per_org.write.parquet(scores_path)
    clean = spark.read.parquet(scores_path)
    export_leaderboard(clean, "avg", output_path)

    def ranked(scores: DataFrame, side: str) -> DataFrame:
        scores = scores.select("org_login", F.col(S.AVG).alias(f"{side}_avg"), F.round(S.AVG, 9).alias("mean"))
        return rank_desc(scores, "mean", f"{side}_rank").drop("mean")

    seen = filter_relevant_events(events).groupBy("org_login").agg(
        F.count_if("bot").alias("bot_events"), F.count_if(~F.col("bot")).alias("others")
    )
    return (
        ranked(S.org_avg_hype_index(S.score_repositories(events)), "raw")
        .join(seen, "org_login")
        .join(ranked(clean, "clean"), "org_login", "left")
        .join(clean.select("org_login", "kept"), "org_login", "left")
        .select(
            "org_login", "raw_avg", "clean_avg", "raw_rank", "clean_rank", "bot_events",
            (F.col("others") - F.coalesce("kept", F.lit(0))).alias("repeated_events"),
        )
    )


def clean_hype_job(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The cleaned leaderboard of the stored archive lines, exported, and each organisation's move."""
    return clean_hype(spark, archive_lines(spark, folder), output_path or fresh_folder(spark, "clean-leaderboard"))


def restored_hype(spark: SparkSession, lines: DataFrame, table_path: str, output_path: str) -> DataFrame:
    """Rank organisations after giving them back the events that lost their organisation.

    All events are written to ``table_path``, with ``restored`` telling which were repaired,
    and their mean-index leaderboard as one ordered CSV to ``output_path``.  Output, for each
    organisation with a passive or active event: org_login, avg_repo_hype_index and
    restored_events, how many of these it got back.
    """
    path = fresh_folder(spark, "parsed-events")
    # Written once, so that lines are parsed once for finding the organisations and the repair.
    parse_events(lines).write.parquet(path)
    restore_organisations(spark.read.parquet(path)).write.mode("overwrite").parquet(table_path)
    relevant = filter_relevant_events(spark.read.parquet(table_path))
    counts = relevant.groupBy(*S.PAIR).agg(
        count_of(PASSIVE_TYPES).alias("passive_count"), count_of(ACTIVE_TYPES).alias("active_count"),
        F.count_if("restored").alias("restored_events"),
    )
    scores_path = fresh_folder(spark, "restored-scores")
    S.repo_hype_index(counts).groupBy("org_login").agg(
        S.hype_mean().alias(S.AVG), F.sum("restored_events").alias("restored_events")
    ).write.parquet(scores_path)
    scores = spark.read.parquet(scores_path)
    export_leaderboard(scores, "avg", output_path)
    return scores


def restore_org_job(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """The repaired event table and leaderboard of the stored archive lines."""
    root = output_root or fresh_folder(spark, "restored")
    return restored_hype(spark, archive_lines(spark, folder), f"{root}/events", f"{root}/leaderboard")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Rank organisations by repository hype index.")
    parser.add_argument("--input", required=True, help="archive file, folder or glob (any Hadoop URI)")
    parser.add_argument("--output", required=True, help="output folder for the CSV export(s)")
    parser.add_argument("--metric", default="both", choices=METRICS)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("orgpulse-hype").getOrCreate()
    rows = run_hype_job(spark, args.input, args.output, args.metric)
    print(f"{rows.count()} organisations written to {args.output}")


if __name__ == "__main__":
    main()
