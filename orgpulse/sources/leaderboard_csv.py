"""Leaderboard export: one ordered CSV file with a header, replacing earlier output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgpulse.functions.ordering import with_position

# Names are exported as they are: outer blanks kept, quotes doubled, backslashes plain.
_WHOLE_TEXTS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_QUOTES = {"quote": '"', "escape": '"'}


def write_ranked_csv(rows: DataFrame, path: str, order: Sequence[Column | str]) -> None:
    """Write ``rows`` in ``order`` as a single CSV part file with a header line.

    The rows are moved into one partition by a shuffle and sorted there, so the
    aggregation that produced them keeps its parallelism (a ``coalesce(1)`` would
    pull it into one task).  Overwrite mode replaces whatever the folder held.
    """
    (
        rows.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .options(header=True, **_WHOLE_TEXTS, **_QUOTES)
        .csv(path)
    )


def read_ranked_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported leaderboard back with ``position``, its 1-based line number.

    The CSV reader turns an empty text into null; leaderboard keys are never
    null, so string columns read back null as ''.
    """
    raw = (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, lineSep="\n", **_WHOLE_TEXTS, **_QUOTES)
        .csv(path)
    )
    fixed = raw.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
    positioned = with_position(fixed, None, "position")
    return positioned.select("position", *schema.fieldNames())
