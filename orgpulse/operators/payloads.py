"""Which fields the payloads of the feed have, and when they appeared or changed their type."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.functions.columns import file_hour_index

_KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
_FOUND = "event_type string, file_name string, field_path string, value_type string, events long"


def fields_of(payload: dict) -> set[tuple[str, str]]:
    """(path, type) of every value inside an object; '[]' stands for the elements of an array."""
    found, waiting = set(), [("", payload)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, _KINDS[type(v)]) for p, v in inner)
        waiting += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Events per type, file, path and value type of a batch; a null path counts the events themselves."""
    for batch in batches:
        counts = Counter()
        for kind, file_name, payload in zip(*(c.to_pylist() for c in batch.columns)):
            counts[kind, file_name, None, None] += 1
            counts.update((kind, file_name, *field) for field in fields_of(json.loads(payload)))
        columns = list(zip(*((*key, n) for key, n in counts.items()))) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i == 4 else pa.string()) for i, c in enumerate(columns)],
            names=["event_type", "file_name", "field_path", "value_type", "events"],
        )


def payload_drift(events: DataFrame) -> DataFrame:
    """Every payload field per event type, with its value types and where it first and last occurs.

    ``events`` carry their payload.  Output: event_type, field_path, value_type,
    event_count (events with such a value), first_file and last_file in order of their
    hours, and change: 'new_field' if earlier files have such events without the field,
    'new_type' if the field had other types in earlier files, nulls aside, else null.

    Fields are counted where the lines are read, so only a few rows per file are shuffled.
    """
    counted = events.where(F.col("payload").isNotNull()).select("event_type", "file_name", "payload").mapInArrow(_count_fields, _FOUND)
    placed = F.struct(file_hour_index("file_name").alias("hour"), "file_name")
    found = counted.groupBy("event_type", "field_path", "value_type").agg(
        F.sum("events").alias("event_count"), F.min(placed).alias("first"), F.max(placed).alias("last")
    )
    # One row per field and type is left, whatever the number of events.
    of_type, of_field = Window.partitionBy("event_type"), Window.partitionBy("event_type", "field_path")
    typed = F.when(F.col("value_type") != "null", F.col("first"))
    change = F.when(
        (F.min("first").over(of_type) < F.col("first")) & (F.min("first").over(of_field) == F.col("first")), "new_field"
    ).when((F.col("value_type") != "null") & (F.min(typed).over(of_field) < F.col("first")), "new_type")
    return (
        found.withColumn("change", change)
        .where(F.col("field_path").isNotNull())
        .select(
            "event_type", "field_path", "value_type", "event_count", F.col("first.file_name").alias("first_file"),
            F.col("last.file_name").alias("last_file"), "change",
        )
    )
