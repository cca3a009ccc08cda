"""Hourly archive files: gzipped JSON lines named ``YYYY-MM-DD-H.json.gz``.

Files are read with Spark's text source on any Hadoop file system (local paths,
``hdfs://``, ``s3a://``, ...).  Gzip is not splittable, so read parallelism is the
number of files; for repeated analysis parse once into the event table.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: First byte of the part of a file that a line was read with.
BLOCK_START = "__block_start"

SCAN_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("value", T.StringType())]
)


def _strip_carriage_return(value: str = "value"):
    c = F.col(value)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def _empty(spark: SparkSession, with_line_numbers: bool) -> DataFrame:
    schema = SCAN_SCHEMA
    if with_line_numbers:
        schema = T.StructType(
            [schema["file_name"], T.StructField("line_no", T.LongType()), schema["value"]]
        )
    return spark.createDataFrame([], schema)


def _is_missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as err:
        if _is_missing(err):
            return False
        raise
    return True


def scan_archive(spark: SparkSession, path: str | list[str], with_line_numbers: bool = False) -> DataFrame:
    """Raw lines of every file matching ``path`` (a file, folder, glob or list).

    Returns (file_name, value): the file's base name and the line without its
    terminator.  Lines are split on '\\n' only, and one carriage return before it
    belongs to the terminator.  Nothing is parsed, trimmed or de-duplicated.  A
    pattern that matches no file gives an empty result rather than an error; in a
    list, only the paths that match nothing are left out.

    With ``with_line_numbers`` a ``line_no`` column numbers each file's lines in their
    order (see :func:`number_lines`).
    """
    try:
        raw = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        found = [p for p in path if _exists(spark, p)] if isinstance(path, list) else []
        return scan_archive(spark, found, with_line_numbers) if found else _empty(spark, with_line_numbers)
    lines = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        _strip_carriage_return().alias("value"),
        F.col("_metadata.file_block_start").alias(BLOCK_START),
    )
    return number_lines(lines) if with_line_numbers else lines.drop(BLOCK_START)


def archive_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(file_name, path) of every file matching ``path``; none of them is opened."""
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        return spark.createDataFrame([], "file_name string, path string")
    return files.select(F.substring_index("path", "/", -1).alias("file_name"), "path")


def scan_files(spark: SparkSession, files: DataFrame, with_line_numbers: bool = False) -> DataFrame:
    """Lines of the files chosen from ``archive_files``; the others are not opened."""
    paths = [row["path"] for row in files.select("path").collect()]
    return scan_archive(spark, paths, with_line_numbers) if paths else _empty(spark, with_line_numbers)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to scanned lines: unique and ascending within each file.

    A gzipped file is read whole by one task, and its lines get their 0-based positions.
    A large uncompressed file is read in blocks by several tasks.  There a line's number is
    its position in the block plus the block's first byte (column ``BLOCK_START``), so
    numbers leave gaps but never meet.  Lines are numbered as they are read, in one scan.
    """
    with_start = lines if BLOCK_START in lines.columns else lines.withColumn(BLOCK_START, F.lit(0).cast("long"))
    return with_start.select("file_name", "value", BLOCK_START).mapInArrow(
        _number, "file_name string, line_no long, value string"
    )


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each block of a file, across batches."""
    block, numbered = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        name, start = batch.column("file_name"), batch.column(BLOCK_START)
        first = np.ones(batch.num_rows, bool)
        first[1:] = pc.or_(pc.not_equal(name[1:], name[:-1]), pc.not_equal(start[1:], start[:-1])).to_numpy(False)
        rows = np.arange(batch.num_rows)
        begins = np.where(first, rows, 0)
        if (name[0].as_py(), start[0].as_py()) == block:
            begins[0] = -numbered
        # Within a batch a block's first row is the last one marked so far.
        begins = begins[np.maximum.accumulate(np.where(first, rows, 0))]
        within = rows - begins
        block, numbered = (name[-1].as_py(), start[-1].as_py()), int(within[-1]) + 1
        yield pa.RecordBatch.from_arrays(
            [name, pc.add(start, pa.array(within)), batch.column("value")], names=["file_name", "line_no", "value"]
        )


#: Matches any hour in a file name.
ANY_HOUR = "{[0-9],1[0-9],2[0-3]}"


def hour_file_patterns(first: datetime, last: datetime) -> list[str]:
    """Patterns for the hourly files from ``first`` to ``last`` inclusive, in hour order.

    Whole months and whole days take one pattern each, so long ranges stay short.  Single
    hours are built from numbers, because as text hour 10 sorts before hour 2.
    """
    t = first.replace(minute=0, second=0, microsecond=0)
    hour, day = timedelta(hours=1), timedelta(days=1)
    patterns = []
    while t <= last:
        next_month = (t.replace(day=1, hour=0) + 32 * day).replace(day=1)
        if t.hour == 0 and t.day == 1 and next_month - hour <= last:
            patterns.append(f"{t:%Y-%m}-[0-3][0-9]-{ANY_HOUR}.json.gz")
            t = next_month
        elif t.hour == 0 and t + day - hour <= last:
            patterns.append(f"{t:%Y-%m-%d}-{ANY_HOUR}.json.gz")
            t += day
        else:
            patterns.append(f"{t:%Y-%m-%d}-{t.hour}.json.gz")
            t += hour
    return patterns


def scan_hour_range(
    spark: SparkSession, folder: str, first: datetime, last: datetime, with_line_numbers: bool = False
) -> DataFrame:
    """Lines of the hourly files between two hours, inclusive, from one folder.

    The files are chosen by name before anything is read: the range becomes one
    glob alternation of months, days and hours, so the file listing returns only files in
    range and missing hours are skipped silently.
    """
    patterns = hour_file_patterns(first, last)
    if not patterns:
        return _empty(spark, with_line_numbers)
    pattern = f"{folder.rstrip('/')}/{{{','.join(patterns)}}}"
    return scan_archive(spark, pattern, with_line_numbers)
