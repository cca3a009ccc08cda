"""Stored tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns are pruned and filters pushed down."""
    return spark.read.parquet(table_path(folder, name))


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw archive lines already in storage: (file_name, line_no, value)."""
    return read_table(spark, folder, "archive_lines")
