"""Merging the small files that hour-by-hour ingest leaves in the event table.

Merged copies go to a folder of their own.  A log there names the files that replace
others; it grows by one file per merge, so readers switch in one step.  Replaced files stay
where they are: reads under way go on, ingest is not disturbed, and a merge that stops
halfway leaves nothing in the log, so the next one starts afresh.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgpulse.sources.event_table import EVENT_TABLE_SCHEMA, STORED_SCHEMA
from orgpulse.workspace import checkpoint_root

TARGET_BYTES = 128 * 1024 * 1024
_DAY = ("kind", "event_date")


def _read_files(spark: SparkSession, base: str, paths: list[str]) -> DataFrame:
    """The rows of some files under ``base``, with each file's path and size."""
    if not paths:
        return spark.createDataFrame([], STORED_SCHEMA).withColumns({"path": F.lit(""), "bytes": F.lit(0).cast("long")})
    rows = spark.read.schema(STORED_SCHEMA).option("basePath", base).parquet(*paths)
    text = {name: F.coalesce(name, F.lit("")) for name in ("event_date", "file_name")}
    return rows.select(
        *[text[c].alias(c) if c in text else c for c in STORED_SCHEMA.fieldNames()],
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"),
    )


def _path_of(url: str) -> str:
    """A listed file's path as readers take it: URLs escape it and may add empty host names."""
    return unquote(url).replace(":///", ":/", 1)


def _input_files(spark: SparkSession, path: str) -> list[str]:
    return [_path_of(url) for url in spark.read.schema(STORED_SCHEMA).parquet(path).inputFiles()]


def _read_stored(spark: SparkSession, table_path: str, merged_path: str) -> DataFrame:
    """All rows, each from the one file that holds it now."""
    try:
        log = spark.read.schema("path string, replaced boolean").parquet(f"{merged_path}/log").collect()
    except AnalysisException:
        log = []
    replaced = {r.path for r in log if r.replaced}
    merged = [r.path for r in log if not r.replaced and r.path not in replaced]
    ingested = [p for p in _input_files(spark, table_path) if p not in replaced]
    return _read_files(spark, table_path, ingested).unionByName(_read_files(spark, f"{merged_path}/files", merged))


def read_compacted_events(spark: SparkSession, table_path: str, merged_path: str) -> DataFrame:
    """The events of a table that ``compact_event_table`` looks after, new ones included."""
    return _read_stored(spark, table_path, merged_path).where("kind = 'event'").select(*EVENT_TABLE_SCHEMA.fieldNames())


def _checksum(rows: DataFrame) -> tuple:
    content = F.xxhash64(*STORED_SCHEMA.fieldNames()).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(content)).first())


def _merge(spark: SparkSession, old: DataFrame, days: DataFrame, paths: list[str], merged_path: str) -> None:
    """Write the rows of ``paths`` into as many files per day as ``days`` says, then log the switch.

    Files are numbered over all days, and a task writes one of them.  The list of days is
    short enough for every task to have it, so no day's rows are brought together.
    """
    upto = F.sum("wanted").over(Window.orderBy(*_DAY))
    numbered = days.select(*_DAY, "wanted", (upto - F.col("wanted")).alias("first")).checkpoint()
    rows = old.join(F.broadcast(numbered), list(_DAY))
    part = F.col("first") + F.pmod(F.xxhash64("file_name", "line_no"), F.col("wanted"))
    parts = numbered.agg(F.sum("wanted")).first()[0]
    target = f"{merged_path}/files/merge={uuid.uuid4().hex}"
    (
        rows.select(*STORED_SCHEMA.fieldNames(), part.cast("int").alias("part"))
        .repartitionById(parts, "part")
        .sortWithinPartitions(*_DAY, "file_name", "line_no")
        .drop("part")
        .write.partitionBy(*_DAY)
        .parquet(target)
    )
    new = _input_files(spark, target)
    if _checksum(_read_files(spark, target, new)) != _checksum(rows):
        raise RuntimeError(f"the merged files in {target} differ from the stored rows and are not used")
    log = [(p, True) for p in paths] + [(p, False) for p in new]
    spark.createDataFrame(log, "path string, replaced boolean").coalesce(1).write.mode("append").parquet(f"{merged_path}/log")


def compact_event_table(
    spark: SparkSession, table_path: str, merged_path: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Merge the files of each day that has more than its size over ``target_bytes``, rounded up.

    Output: event_date, events, files_before and files_after.  ``read_compacted_events`` then
    reads the same rows as before.  Running again merges only what came since.  Merged files
    can be smaller than the old ones together, so days are looked at again until none has
    too many.  One merge may run at a time.  Only names and sizes of files pass the driver.
    """
    checkpoint_root(spark)
    before = None
    while True:
        stored = _read_stored(spark, table_path, merged_path)
        files = stored.groupBy(*_DAY, "path", "bytes").agg(F.count(F.lit(1)).alias("events")).checkpoint()
        days = files.groupBy(*_DAY).agg(
            F.sum("events").alias("events"), F.count(F.lit(1)).alias("files"),
            F.ceil(F.sum("bytes") / target_bytes).alias("wanted"),
        )
        before = before or days
        crowded = days.where(F.col("files") > F.col("wanted"))
        paths = [_path_of(r.path) for r in files.join(crowded, list(_DAY), "left_semi").select("path").collect()]
        if not paths:
            break
        _merge(spark, stored, crowded, paths, merged_path)
    events = F.col("kind") == "event"
    return (
        before.where(events)
        .select("event_date", "events", F.col("files").alias("files_before"))
        .join(days.where(events).select("event_date", F.col("files").alias("files_after")), "event_date")
    )
