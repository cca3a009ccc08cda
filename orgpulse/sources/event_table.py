"""The clean event table: parsed events stored as Parquet, partitioned by day.

Layout: ``<root>/kind=<event|dropped>/event_date=<day>/file_name=<file>/part-*.parquet``.

One write stores both the events and the lines that parsing dropped (with their
reason), so the archive is decoded once.  The file level lets one hourly file be
reloaded on its own: a dynamic-overwrite write replaces exactly the partitions of
the files it carries, so a rerun after a stop never duplicates events and never
touches other files.  Incremental loads add a level ``attempt=<n>``, and only the attempts
that succeeded are read, so nothing of a stopped or truncated load shows.  Readers go through the root (and so through the commit log
of a streaming sink) and select a kind by partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("org_login", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("event_date", T.StringType()),
    ]
)
STORED_SCHEMA = T.StructType(
    EVENT_TABLE_SCHEMA.fields
    + [
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)
PARTITIONS = ("kind", "event_date", "file_name")
QUARANTINE_COLUMNS = ("file_name", "line_no", "value", "reason")


def stored_rows(split: DataFrame) -> DataFrame:
    """Rows of ``split_lines`` in the stored column order."""
    return split.select(*STORED_SCHEMA.fieldNames())


def write_event_table(split: DataFrame, path: str, replace_all: bool = True) -> None:
    """Write the rows of ``split_lines``.  ``replace_all`` replaces the whole table;
    otherwise only the partitions of the files present are replaced.  If the rows have an
    ``attempt``, each is kept apart from other attempts at its file.

    Rows are clustered by partition value before the write, so each folder gets
    few files; the ``rebalance`` hint lets adaptive execution split a cluster that
    is too large (one very busy hourly file) over several tasks instead of one.
    """
    attempt = [c for c in split.columns if c == "attempt"]
    rows = split.select(*STORED_SCHEMA.fieldNames(), *attempt).hint("rebalance", *PARTITIONS)
    writer = rows.write.mode("overwrite").partitionBy(*PARTITIONS, *attempt)
    if not replace_all:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _read(spark: SparkSession, path: str, kind: str, attempts: DataFrame | None) -> DataFrame:
    raw = spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("kind") == kind)
    # An empty text partition value is stored as the default partition and reads
    # back null; the text columns are never null in the table.
    rows = raw.withColumn("event_date", F.coalesce("event_date", F.lit(""))).withColumn(
        "file_name", F.coalesce("file_name", F.lit(""))
    )
    return rows if attempts is None else rows.join(attempts, ["file_name", "attempt"], "left_semi")


def read_event_table(spark: SparkSession, path: str, attempts: DataFrame | None = None) -> DataFrame:
    """The events of the table, with their declared types.

    For a table of incremental loads, ``attempts`` has the (file_name, attempt) to read.
    """
    return _read(spark, path, "event", attempts).select(*EVENT_TABLE_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, path: str, attempts: DataFrame | None = None) -> DataFrame:
    """The dropped lines of the table: (file_name, line_no, value, reason)."""
    return _read(spark, path, "dropped", attempts).select(*QUARANTINE_COLUMNS)
