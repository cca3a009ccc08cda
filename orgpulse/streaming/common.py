"""Stream sources, versioned result tables and run helpers."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orgpulse.model import LINE_SCHEMA

BATCH = "batch_id"


def read_line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Archive lines (file_name, line_no, value) landing as Parquet files in ``landing``.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def read_archive_file_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw hourly archive files (gzipped JSON lines) landing in ``landing``: (file_name, value)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.text(landing)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), "value")


def write_version(batch: DataFrame, batch_id: int, path: str, within: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as partition ``batch_id=<id>`` (replays overwrite it).

    ``within`` names columns that partition the table above the batch id, so that
    readers can skip whole folders by their value.
    """
    (
        batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, BATCH)
        .parquet(path)
    )


def latest_versions(versions: DataFrame, keys: Sequence[str], up_to: int | None = None) -> DataFrame:
    """The newest version of each key in a versioned table (rows of the highest batch)."""
    if up_to is not None:
        versions = versions.where(F.col(BATCH) <= up_to)
    values = [c for c in versions.columns if c not in keys and c != BATCH]
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
    return newest.select(*keys, "__v.*")


@contextmanager
def scoped_conf(spark: SparkSession, key: str, value: str | None):
    """Set a session option for the duration of a block (no-op for None)."""
    if value is None:
        yield
        return
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def start_query(writer, spark: SparkSession, checkpoint: str, available_now: bool, state_partitions: int | None):
    """Start a streaming query with its checkpoint and trigger.

    A streaming query copies the session's options when it starts and keeps the
    number of state partitions in its checkpoint for its whole life, so
    ``state_partitions`` (the shuffle partitions of its stateful operators and of
    its micro-batch work) is applied only while the query starts.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    value = str(state_partitions) if state_partitions else None
    with scoped_conf(spark, "spark.sql.shuffle.partitions", value):
        return w.start()


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``trigger(availableNow=True)`` has finished."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
