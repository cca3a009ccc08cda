"""Loading jobs: the event table, incremental hourly loads and counter upserts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgpulse.functions.columns import count_of, iso_instant
from orgpulse.model import ACTIVE_TYPES, DEFAULT_TOLERANCE, PASSIVE_TYPES, PUBLISHED_SCHEMA
from orgpulse.operators import compare as C
from orgpulse.operators import scoring as S
from orgpulse.operators.events import filter_relevant_events, parse_events, split_lines
from orgpulse.sources.event_table import read_event_table, write_event_table
from orgpulse.sources.tables import archive_lines, read_table
from orgpulse.workspace import checkpoint_root, fresh_folder

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def ingest_lines(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Parse raw lines once into the event table, quarantining what parsing drops.

    Events and dropped lines (with their reason) are written in one pass and
    replace the table as a whole, so running the job again over the same input
    leaves the same table.  Returns the events as written.
    """
    write_event_table(split_lines(lines), table_path, replace_all=True)
    return read_event_table(spark, table_path)


def ingest_event_table(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Build the event table from all stored archive lines."""
    root = output_root or fresh_folder(spark, "event-table")
    return ingest_lines(spark, archive_lines(spark, folder), f"{root}/events")


def pending_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files of ``lines`` without a succeeded attempt, with their next attempt number.

    The manifest has one row per ingest attempt, so it is small; failed and
    running attempts do not make a file done.
    """
    files = lines.select("file_name").distinct()
    tried = manifest.groupBy("file_name").agg(
        F.max("attempt").alias("last_attempt"),
        F.count_if(F.col("status") == "succeeded").alias("successes"),
    )
    return (
        files.join(tried, "file_name", "left")
        .where(F.coalesce(F.col("successes"), F.lit(0)) == 0)
        .select("file_name", (F.coalesce(F.col("last_attempt"), F.lit(0)) + 1).cast("int").alias("attempt"))
    )


def succeeded_attempts(manifest: DataFrame) -> DataFrame:
    """(file_name, attempt) of the loads that succeeded, to read their table with."""
    return manifest.where(F.col("status") == "succeeded").select("file_name", "attempt").distinct()


def load_files(
    spark: SparkSession, lines: DataFrame, pending: DataFrame, table_path: str, manifest_log_path: str
) -> DataFrame:
    """Load the ``pending`` (file_name, attempt) files of ``lines`` and return their events.

    Every attempt is logged as running before anything is written, and as succeeded or
    failed after it.  A stop in between leaves it running, so the next load tries the file
    again under a new number.
    """
    checkpoint_root(spark)
    pending = pending.checkpoint()
    started = datetime.now(timezone.utc)

    def log(status: str) -> None:
        finished = F.lit(None) if status == "running" else F.current_timestamp()
        pending.select(
            "file_name", "attempt", F.lit(status).alias("status"), F.lit(started).alias("started_at"),
            finished.cast("timestamp").alias("finished_at"),
        ).write.mode("append").parquet(manifest_log_path)

    log("running")
    try:
        write_event_table(split_lines(lines.join(pending, "file_name")), table_path, replace_all=False)
    except Exception:
        log("failed")
        raise
    log("succeeded")
    return read_event_table(spark, table_path, pending)


def ingest_new_hours(
    spark: SparkSession, lines: DataFrame, manifest: DataFrame, table_path: str, manifest_log_path: str
) -> DataFrame:
    """Load only the files of ``lines`` without a succeeded attempt; returns their events."""
    return load_files(spark, lines, pending_files(lines, manifest), table_path, manifest_log_path)


def ingest_new_hours_from_tables(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Incremental load of the stored archive lines against the stored load manifest."""
    root = output_root or fresh_folder(spark, "incremental-load")
    return ingest_new_hours(
        spark,
        archive_lines(spark, folder),
        read_table(spark, folder, "load_manifest"),
        f"{root}/events",
        f"{root}/manifest",
    )


# -- per-repository counters ----------------------------------------------------

COUNTER_COLUMNS = ("org_login", "repo_name", "passive_count", "active_count", "last_event_at", "updated_at")
COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("org_login", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("passive_count", T.LongType()),
        T.StructField("active_count", T.LongType()),
        T.StructField("last_event_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def merge_counts(counters: DataFrame, events: DataFrame, run_time=None) -> DataFrame:
    """Upsert the passive/active counts of ``events`` into stored counters.

    A full outer join on (org_login, repo_name): stored counts plus new counts,
    the later of the stored and newest event instant (created_at that is not an
    ISO-8601 instant is ignored), and ``updated_at`` set to the run time only on
    rows that received events.  Rows without new events keep every stored value.
    """
    run_time = F.current_timestamp() if run_time is None else run_time
    # Stored rows equal in the key are copies; keeping one per key partitions the
    # counters on the join key, which the outer join below reuses.
    counters = counters.dropDuplicates(["org_login", "repo_name"])
    relevant = filter_relevant_events(events)
    new = relevant.groupBy("org_login", "repo_name").agg(
        count_of(PASSIVE_TYPES).alias("new_passive"),
        count_of(ACTIVE_TYPES).alias("new_active"),
        F.max(iso_instant("created_at")).alias("new_last"),
        F.max(F.lit(True)).alias("__changed"),
    )
    joined = counters.join(new, ["org_login", "repo_name"], "full_outer")
    changed = F.coalesce(F.col("__changed"), F.lit(False))
    zero = F.lit(0).cast("long")
    return joined.select(
        "org_login",
        "repo_name",
        (F.coalesce(F.col("passive_count"), zero) + F.coalesce(F.col("new_passive"), zero)).alias("passive_count"),
        (F.coalesce(F.col("active_count"), zero) + F.coalesce(F.col("new_active"), zero)).alias("active_count"),
        F.greatest(F.col("last_event_at"), F.col("new_last")).alias("last_event_at"),
        F.when(changed, run_time).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def _latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version under ``root``, from its commit log (or None)."""
    try:
        commits = spark.read.schema("version long").parquet(f"{root}/commits")
    except AnalysisException:
        return None
    return commits.agg(F.max("version")).first()[0]


def merged_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name) of the files that the counters table under ``root`` holds."""
    current = _latest_version(spark, root)
    if current is None:
        return spark.createDataFrame([], "file_name string")
    return spark.read.schema("file_name string").parquet(f"{root}/v={current}/files")


def merge_repo_counters(
    spark: SparkSession, lines: DataFrame, root: str, initial: DataFrame | None = None, files: DataFrame | None = None
) -> DataFrame:
    """Merge archive lines into the versioned counters table under ``root``.

    Each merge writes a new version ``v=<n>`` holding the counters and the list of
    files merged so far, and only then appends ``n`` to the commit log; readers
    take the highest committed version, so the table is replaced atomically and a
    failed merge leaves the previous version in place (its half-written folder is
    overwritten by the next attempt).  Files already merged are skipped, so merging
    the same archive files again changes nothing.  ``initial`` seeds version 0;
    without it the counters start empty.  ``files`` names the files of ``lines`` where a
    listing has them, which saves reading the lines for their names.
    """
    current = _latest_version(spark, root)
    merged_before = merged_files(spark, root)
    if current is None:
        base = initial.select(*COUNTER_COLUMNS) if initial is not None else spark.createDataFrame([], COUNTER_SCHEMA)
        version = 0
    else:
        base = spark.read.parquet(f"{root}/v={current}/counters")
        version = current + 1
    merged = merge_counts(base, parse_events(lines.join(merged_before, "file_name", "left_anti")))
    target = f"{root}/v={version}"
    named = (lines if files is None else files).select("file_name")
    merged_before.unionByName(named).distinct().write.mode("overwrite").parquet(f"{target}/files")
    merged.write.mode("overwrite").parquet(f"{target}/counters")
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{root}/commits")
    return spark.read.parquet(f"{target}/counters")


def merge_repo_counters_from_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the stored archive lines into the stored counters (as version 0)."""
    return merge_repo_counters(
        spark,
        archive_lines(spark, folder),
        root or fresh_folder(spark, "repo-counters"),
        initial=read_table(spark, folder, "repo_counters"),
    )


# -- published runs ---------------------------------------------------------------

def publish_run(spark: SparkSession, run: DataFrame, path: str, earlier: DataFrame | None = None) -> None:
    """Add the rows of one run to the published scores at ``path``, in place of its former ones.

    Each run has a folder of its own, so other runs are not rewritten.  ``earlier`` fills a
    table that does not exist yet.
    """

    def write(rows: DataFrame, mode: str) -> None:
        folder = F.concat(F.lit("run-"), F.hex(F.xxhash64("run_id"))).alias("folder")
        rows.select(*PUBLISHED_SCHEMA.fieldNames(), folder).write.mode("overwrite").option(
            "partitionOverwriteMode", mode
        ).partitionBy("folder").parquet(path)

    if earlier is not None:
        try:
            spark.read.parquet(path)
        except AnalysisException:
            write(earlier, "static")
    write(run, "dynamic")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """All published runs."""
    return spark.read.parquet(path).select(*PUBLISHED_SCHEMA.fieldNames())


def lifetime_run(counters: DataFrame, run_id: str) -> DataFrame:
    """Mean and maximum index of every organisation over its whole history, as a run to publish."""
    scores = S.org_hype_scores(S.repo_hype_index(counters.where("passive_count + active_count > 0")))
    metrics = F.map_from_arrays(F.array(F.lit("avg"), F.lit("max")), F.array(S.AVG, S.MAX))
    return scores.select("org_login", F.explode(metrics).alias("metric", "score")).select(
        F.lit(run_id).alias("run_id"), "metric", "org_login", "score", F.current_timestamp().alias("exported_at")
    )


def publish_lifetime_leaderboard(
    spark: SparkSession, folder: str, run_id: str = "2024-01-03-lifetime", root: str | None = None
) -> DataFrame:
    """Merge the stored archive lines into the stored counters and publish both leaderboards.

    Counters and published scores live under ``root``; running again there merges nothing
    twice and replaces this run only.  Returns the run as published.
    """
    root = root or fresh_folder(spark, "lifetime")
    counters = merge_repo_counters_from_tables(spark, folder, f"{root}/counters")
    path = f"{root}/published"
    publish_run(spark, lifetime_run(counters, run_id), path, read_table(spark, folder, "published_scores"))
    return read_published(spark, path).where(F.col("run_id") == run_id)


# -- comparison with a published run ------------------------------------------------

def compare_published_lines(
    spark: SparkSession,
    lines: DataFrame,
    published: DataFrame,
    run_id: str,
    tolerance: float = DEFAULT_TOLERANCE,
    report_path: str | None = None,
) -> DataFrame:
    """Today's two leaderboards from ``lines`` against one published run, written
    as a report.

    Per metric: pairs of a live and a published row whose values differ by more
    than ``tolerance`` ('value_mismatch'), live organisations the run lacks
    ('only_live') and published rows without a live organisation
    ('only_published').  Published rows without login or score are left out.
    """
    scores = S.org_hype_scores(S.score_repositories(parse_events(lines)))
    live = scores.select(
        F.explode(
            F.array(
                F.struct(F.lit("avg").alias("metric"), F.col(S.AVG).alias("v")),
                F.struct(F.lit("max").alias("metric"), F.col(S.MAX).alias("v")),
            )
        ).alias("m"),
        "org_login",
    ).select("m.metric", "org_login", F.col("m.v").alias("live"))
    pub = published.where(
        (F.col("run_id") == run_id)
        & F.col("metric").isin("avg", "max")
        & F.col("org_login").isNotNull()
        & F.col("score").isNotNull()
    ).select("metric", "org_login", "score")
    report = C.score_mismatches(live, pub, ["metric", "org_login"], tolerance, ("live", "published"))
    path = report_path or fresh_folder(spark, "published-comparison")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compare_with_published(
    spark: SparkSession,
    folder: str,
    run_id: str = "2023-12-25-full",
    tolerance: float = DEFAULT_TOLERANCE,
    report_path: str | None = None,
) -> DataFrame:
    """Stored archive lines against one run of the stored published scores."""
    return compare_published_lines(
        spark,
        archive_lines(spark, folder),
        read_table(spark, folder, "published_scores"),
        run_id,
        tolerance,
        report_path,
    )
