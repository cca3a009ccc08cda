"""The streaming jobs: ingest, hourly counts, repository counters, leaderboard, de-dup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orgpulse.functions.columns import file_hour_index, iso_instant
from orgpulse.model import ACTIVE_TYPES, PASSIVE_TYPES
from orgpulse.operators import scoring as S
from orgpulse.operators.events import parse_events, split_lines
from orgpulse.sources.archive import number_lines
from orgpulse.sources.event_table import read_event_table, read_quarantine, stored_rows, write_event_table
from orgpulse.streaming.common import BATCH, latest_versions, read_if_present, start_query, write_version

# Event-time lateness tolerated by the hourly counts and the de-duplication.
LATENESS = "6 hours"
LATENESS_HOURS = 6


# -- ingest -----------------------------------------------------------------

def start_event_ingest(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each line's event, or the line itself with its drop reason, to the
    event table exactly once.

    One query decodes each line once; Spark's file sink commits every batch in
    its metadata log and the checkpoint records which files were read, so a
    restart neither loses nor repeats a line.
    """
    rows = stored_rows(split_lines(lines))
    writer = rows.writeStream.format("parquet").partitionBy("kind", "event_date").option("path", table_path)
    return start_query(writer, lines.sparkSession, checkpoint, available_now, state_partitions)


def _ingest_files_batch(batch: DataFrame, table_path: str) -> None:
    # A micro-batch is a static DataFrame: the files it holds can be numbered and
    # each file's partitions replaced, so a replayed batch rewrites the same files.
    # It is cached so that both reads inside the numbering see the same partitions.
    batch = batch.persist()
    write_event_table(split_lines(number_lines(batch)), table_path, replace_all=False)
    batch.unpersist()


def start_archive_file_ingest(
    files: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Ingest raw gzipped hourly files as they land (``read_archive_file_stream``).

    Each micro-batch numbers the lines of its files and replaces those files'
    partitions of the event table, events and dropped lines alike; the
    checkpoint records which files were read, and a replayed batch overwrites
    its own partitions, so every line lands exactly once.
    """
    writer = files.writeStream.foreachBatch(
        lambda batch, batch_id: _ingest_files_batch(batch, table_path)
    )
    return start_query(writer, files.sparkSession, checkpoint, available_now, state_partitions)


def read_ingested_events(spark: SparkSession, table_path: str) -> DataFrame:
    return read_event_table(spark, table_path)


def read_ingested_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    return read_quarantine(spark, table_path)


# -- hourly class counts ----------------------------------------------------

def hourly_class_count_updates(lines: DataFrame) -> DataFrame:
    """Event-time counts per UTC hour and class, with a 6-hour lateness bound.

    Events without an ISO-8601 instant are left out; windows older than the
    newest event time minus 6 hours are final and leave the state store.
    """
    events = parse_events(lines).withColumn("event_time", iso_instant("created_at"))
    dated = events.where(F.col("event_time").isNotNull()).withWatermark("event_time", LATENESS)
    relevant = [*PASSIVE_TYPES, *ACTIVE_TYPES]
    return dated.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count_if(F.col("event_type").isin(list(PASSIVE_TYPES))).alias("passive_count"),
        F.count_if(F.col("event_type").isin(list(ACTIVE_TYPES))).alias("active_count"),
        F.count_if(~F.col("event_type").isin(relevant)).alias("discarded_count"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "passive_count",
        "active_count",
        "discarded_count",
    )


def _settle_windows(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the windows that this batch closed, once and for all, and those still open.

    A window is final when an hour that began ``LATENESS_HOURS`` after its end has been
    seen: the watermark of all later batches has passed it then.  The open ones, a few
    hours, are carried over from the batch before unless this batch changed them.
    """
    last, windows = _last_commit(spark, root, batch_id), f"{root}/windows"
    current = batch
    if last is not None:
        before = spark.read.parquet(f"{windows}/{BATCH}={last}").where("final = 'false'").drop("final")
        current = before.join(batch, "window_start", "left_anti").unionByName(batch)
    current = current.persist()
    newest = current.agg(F.max("window_start")).first()[0]
    if newest is not None:
        final = F.col("window_end") <= F.lit(newest) - F.expr(f"INTERVAL {LATENESS}")
        current.withColumn("final", final.cast("string")).coalesce(1).write.mode("overwrite").partitionBy(
            "final"
        ).parquet(f"{windows}/{BATCH}={batch_id}")
        spark.createDataFrame([(batch_id,)], f"{BATCH} long").write.mode("append").parquet(f"{root}/commits")
    current.unpersist()


def start_hourly_class_counts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    final_only: bool = False,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the hourly counts table up to date.

    ``final_only`` emits each window once, when the watermark has passed it (append
    mode).  Otherwise the table also holds the current counts of the windows that are
    still open; each window is stored once as final, and open ones anew in each batch.
    """
    counts = hourly_class_count_updates(lines)
    if final_only:
        writer = counts.writeStream.outputMode("append").format("parquet").option("path", output)
    else:
        writer = counts.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: _settle_windows(lines.sparkSession, batch, batch_id, output)
        )
    return start_query(writer, lines.sparkSession, checkpoint, available_now, state_partitions)


def read_hourly_class_counts(spark: SparkSession, output: str) -> DataFrame:
    """All final windows and the open ones of the last committed batch."""
    last = _last_commit(spark, output, 1 << 62)
    if last is None:
        counts = "passive_count long, active_count long, discarded_count long"
        return spark.createDataFrame([], f"window_start timestamp, window_end timestamp, {counts}")
    batch, final = F.col(BATCH), F.col("final") == "true"
    windows = spark.read.parquet(f"{output}/windows")
    return windows.where((batch == last) | (final & (batch < last))).drop(BATCH, "final")


# -- repository counters and organisation leaderboard -------------------------

def repo_count_updates(lines: DataFrame) -> DataFrame:
    """Running passive and active counts per (org_login, repo_name)."""
    return S.repo_activity_counts(parse_events(lines))


def start_repo_counters(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the counters that changed in each batch as a new version."""
    writer = repo_count_updates(lines).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_version(batch, batch_id, output)
    )
    return start_query(writer, lines.sparkSession, checkpoint, available_now, state_partitions)


def read_repo_counters(spark: SparkSession, output: str) -> DataFrame:
    return latest_versions(spark.read.parquet(output), ["org_login", "repo_name"])


def _last_commit(spark: SparkSession, root: str, before: int) -> int | None:
    commits = read_if_present(spark, f"{root}/commits")
    if commits is None:
        return None
    return commits.where(F.col(BATCH) < before).agg(F.max(BATCH)).first()[0]


def _refresh_leaderboard(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Write this batch's snapshot of all repository counters and organisation scores.

    The snapshot is the previous one with the counters that changed in this batch
    replaced (the streaming aggregation emits their running totals, so replaying a
    batch gives the same snapshot).  Organisations with a changed counter are
    rescored from all of their repositories; the others keep their previous
    scores.  A batch reads only the previous snapshots: its cost follows the
    number of repositories, not the length of the stream.
    The batch id goes to the commit log last, so readers never see a partial batch.
    The work runs in the caller's session, where adaptive execution can size the
    joins (a stream's own session has it switched off).
    """
    pairs_dir = f"{root}/repo_counters/{BATCH}={batch_id}"
    scores_dir = f"{root}/org_scores/{BATCH}={batch_id}"
    last = _last_commit(spark, root, batch_id)
    changed = batch.select("org_login", "repo_name", "passive_count", "active_count")
    current = changed
    if last is not None:
        previous = spark.read.parquet(f"{root}/repo_counters/{BATCH}={last}")
        current = previous.join(changed, ["org_login", "repo_name"], "left_anti").unionByName(changed)
    current.write.mode("overwrite").parquet(pairs_dir)
    # Rescore only organisations with a changed counter; carry the others over.
    affected = changed.select("org_login").distinct()
    snapshot = spark.read.parquet(pairs_dir).join(affected, "org_login", "left_semi")
    scores = S.org_hype_scores(S.repo_hype_index(snapshot)).select("org_login", S.AVG, S.MAX)
    if last is not None:
        carried = spark.read.parquet(f"{root}/org_scores/{BATCH}={last}").join(affected, "org_login", "left_anti")
        scores = carried.unionByName(scores)
    scores.write.mode("overwrite").parquet(scores_dir)
    spark.createDataFrame([(batch_id,)], f"{BATCH} long").write.mode("append").parquet(f"{root}/commits")


def start_org_leaderboard(
    lines: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """After each batch, rescore the organisations whose counters changed."""
    writer = repo_count_updates(lines).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: _refresh_leaderboard(lines.sparkSession, batch, batch_id, root)
    )
    return start_query(writer, lines.sparkSession, checkpoint, available_now, state_partitions)


def read_org_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The scores of the last committed batch, highest mean first."""
    last = _last_commit(spark, root, 1 << 62)
    if last is None:
        return spark.createDataFrame([], f"org_login string, {S.AVG} double, {S.MAX} double")
    scores = spark.read.parquet(f"{root}/org_scores/{BATCH}={last}")
    return scores.orderBy(F.col(S.AVG).desc(), F.col("org_login"))


# -- de-duplication -------------------------------------------------------------

def _dedup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Keep the first copy of each non-empty event id, in arrival order.

    Within the batch the first copy is the one with the smallest (file hour,
    line_no); against earlier batches the ids seen so far are kept in a table of
    event ids partitioned by file hour, read back only from 6 hours before the
    batch's oldest file hour (older hour folders are skipped when the table is
    listed), so the state that is consulted stays bounded however long the stream
    runs.
    """
    out_path, ids_path = f"{root}/events", f"{root}/seen_ids"
    events = parse_events(batch).withColumn("__hour", file_hour_index("file_name")).persist()
    seen = read_if_present(spark, ids_path)
    if seen is not None:
        # Every event of this batch arrives at or after its oldest file hour, so ids
        # from more than 6 hours before that hour may be forgotten, and no others.
        oldest = events.agg(F.min("__hour")).first()[0]
        seen = seen.where(F.col(BATCH) < batch_id)
        if oldest is not None:
            seen = seen.where(F.col("hour") >= oldest - LATENESS_HOURS)
    cols = [c for c in events.columns if c != "__hour"]
    keyed = events.where(F.col("event_id") != "")
    first = keyed.groupBy("event_id").agg(
        F.min_by(F.struct(*cols), F.struct("__hour", "line_no")).alias("e"),
        F.min("__hour").alias("hour"),
    )
    if seen is not None:
        first = first.join(seen.select("event_id").distinct(), "event_id", "left_anti")
    first = first.persist()
    kept = first.select("e.*").unionByName(events.where(F.col("event_id") == "").select(*cols))
    write_version(kept, batch_id, out_path)
    write_version(first.select("event_id", "hour"), batch_id, ids_path, within=("hour",))
    first.unpersist()
    events.unpersist()


def start_dedup_events(
    lines: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: _dedup_batch(lines.sparkSession, batch, batch_id, root)
    )
    return start_query(writer, lines.sparkSession, checkpoint, available_now, state_partitions)


def read_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/events").drop(BATCH)
