"""Command-line entry point for the batch jobs other than the hype leaderboards.

    spark-submit --py-files orgpulse.zip orgpulse/plans/cli.py profile \\
        --input 's3a://bucket/archive/2024-01-*.json.gz' --output s3a://bucket/profile

Sub-commands:

* ``profile``  - the one-row archive profile, written as Parquet;
* ``ingest``   - parse the archive once into the event table (events and dropped lines);
* ``load``     - incremental load of hourly files without a succeeded attempt in a
  load manifest (a Parquet table of attempts, appended to);
* ``merge``    - upsert the archive's counts into a versioned per-repository counters
  table, optionally seeded from stored counters;
* ``compare``  - compare today's leaderboards with one published run (Parquet rows of
  run_id, metric, org_login, score) and write the mismatch report.
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from orgpulse.model import DEFAULT_TOLERANCE
from orgpulse.operators.events import parse_events
from orgpulse.operators.profile import profile
from orgpulse.plans import loads
from orgpulse.sources.archive import archive_files, scan_archive, scan_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Batch jobs over hourly activity archives.")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("profile")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    i = sub.add_parser("ingest")
    i.add_argument("--input", required=True)
    i.add_argument("--table", required=True)
    ld = sub.add_parser("load")
    ld.add_argument("--input", required=True)
    ld.add_argument("--table", required=True)
    ld.add_argument("--manifest", required=True)
    m = sub.add_parser("merge")
    m.add_argument("--input", required=True)
    m.add_argument("--counters", required=True, help="root folder of the versioned counters table")
    m.add_argument("--seed", help="stored counters (Parquet) used as the first version")
    c = sub.add_parser("compare")
    c.add_argument("--input", required=True)
    c.add_argument("--published", required=True)
    c.add_argument("--run-id", required=True)
    c.add_argument("--output", required=True)
    c.add_argument("--tolerance", type=float, default=DEFAULT_TOLERANCE)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orgpulse-{args.command}").getOrCreate()
    if args.command == "profile":
        profile(parse_events(scan_archive(spark, args.input))).write.mode("overwrite").parquet(args.output)
    elif args.command == "ingest":
        loads.ingest_lines(spark, scan_archive(spark, args.input, with_line_numbers=True), args.table)
    elif args.command == "load":
        try:
            manifest = spark.read.schema(loads.MANIFEST_SCHEMA).parquet(args.manifest)
        except AnalysisException:
            manifest = spark.createDataFrame([], loads.MANIFEST_SCHEMA)
        files = archive_files(spark, args.input)
        pending = loads.pending_files(files, manifest)
        lines = scan_files(spark, files.join(pending, "file_name", "left_semi"), with_line_numbers=True)
        loads.load_files(spark, lines, pending, args.table, args.manifest)
    elif args.command == "merge":
        seed = spark.read.parquet(args.seed) if args.seed else None
        merged = loads.merged_files(spark, args.counters)
        files = archive_files(spark, args.input).join(merged, "file_name", "left_anti")
        loads.merge_repo_counters(spark, scan_files(spark, files), args.counters, seed, files)
    elif args.command == "compare":
        published = spark.read.parquet(args.published)
        loads.compare_published_lines(
            spark, scan_archive(spark, args.input), published, args.run_id, args.tolerance, args.output
        )


if __name__ == "__main__":
    main()
