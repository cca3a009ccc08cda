"""Command line for the streaming jobs.

    spark-submit --py-files orgpulse.zip orgpulse/streaming/cli.py leaderboard \\
        --landing s3a://bucket/landing --output s3a://bucket/leaderboard \\
        --checkpoint s3a://bucket/checkpoints/leaderboard --state-partitions 400

``--once`` processes what has landed and stops (a scheduled run); without it the
query keeps running with a one-minute trigger.  Sub-commands: ``ingest-files``
(raw gzipped hourly files), and over landed line tables ``ingest``, ``hourly``,
``counters``, ``leaderboard``, ``dedup``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orgpulse.streaming import jobs as J
from orgpulse.streaming.common import read_archive_file_stream, read_line_stream, run_available

STARTERS = {
    "ingest": J.start_event_ingest,
    "ingest-files": J.start_archive_file_ingest,
    "hourly": J.start_hourly_class_counts,
    "counters": J.start_repo_counters,
    "leaderboard": J.start_org_leaderboard,
    "dedup": J.start_dedup_events,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Streaming jobs over landing archive lines.")
    parser.add_argument("job", choices=sorted(STARTERS))
    parser.add_argument("--landing", required=True, help="folder where line files land")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--state-partitions", type=int, default=None)
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orgpulse-stream-{args.job}").getOrCreate()
    if args.job == "ingest-files":
        stream = read_archive_file_stream(spark, args.landing, args.files_per_batch)
    else:
        stream = read_line_stream(spark, args.landing, args.files_per_batch)
    query = STARTERS[args.job](
        stream, args.output, args.checkpoint, available_now=args.once, state_partitions=args.state_partitions
    )
    if args.once:
        run_available(query)
    else:
        query.awaitTermination()


if __name__ == "__main__":
    main()
