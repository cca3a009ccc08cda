"""Column expressions: event fields, classes, dates, instants and file hours.

All of these are built-in Catalyst expressions, so they run inside whole-stage
generated code and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgpulse.model import (
    ACTIVE,
    ACTIVE_TYPES,
    DISCARDED,
    PASSIVE,
    PASSIVE_TYPES,
    TYPE_SUFFIX,
)

# Hourly archive file names: date, dash, hour without zero padding.
HOUR_FILE_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"

# ISO-8601 instant with seconds, optional fraction and a Z or +HH:MM/-HH:MM offset.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_type_suffix(type_col: Column | str, suffix: str = TYPE_SUFFIX) -> Column:
    """Remove one trailing ``Event`` from an event type (``PushEvent`` -> ``Push``)."""
    c = _col(type_col)
    return F.when(
        c.endswith(suffix), c.substr(F.lit(1), F.length(c) - len(suffix))
    ).otherwise(c)


def is_in(type_col: Column | str, types: Sequence[str]) -> Column:
    """Exact, case-sensitive membership of an event type in a class."""
    return _col(type_col).isin(list(types))


def event_class(
    type_col: Column | str = "event_type",
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> Column:
    """'passive', 'active' or 'discarded' for an event type."""
    return (
        F.when(is_in(type_col, passive_types), F.lit(PASSIVE))
        .when(is_in(type_col, active_types), F.lit(ACTIVE))
        .otherwise(F.lit(DISCARDED))
    )


def count_of(types: Sequence[str], type_col: Column | str = "event_type") -> Column:
    """Aggregate: number of rows whose event type is in ``types`` (0 when none)."""
    return F.count_if(is_in(type_col, types))


def event_date(created_at: Column | str = "created_at") -> Column:
    """Calendar day of an event: the text of created_at before its first 'T'.

    No time zone is applied, so '2024-01-01T23:00:00-05:00' gives '2024-01-01'.
    Text without a 'T' is returned whole, and '' stays ''.
    """
    return F.substring_index(_col(created_at), "T", 1)


def iso_instant(created_at: Column | str = "created_at") -> Column:
    """created_at as a timestamp when it is an ISO-8601 instant with Z or an offset.

    Anything else, '' included, gives null instead of an error.
    """
    return F.try_to_timestamp(_col(created_at), F.lit(ISO_INSTANT_FORMAT))


def file_date(file_name: Column | str = "file_name") -> Column:
    """'YYYY-MM-DD' part of an hourly file name, or null for other names."""
    d = F.regexp_extract(_col(file_name), HOUR_FILE_PATTERN, 1)
    return F.when(d != "", d)


def file_hour(file_name: Column | str = "file_name") -> Column:
    """Hour (0 to 23, read as a number) of an hourly file name, or null."""
    h = F.regexp_extract(_col(file_name), HOUR_FILE_PATTERN, 2)
    hour = F.when(h != "", h.cast("int"))
    return F.when((hour >= 0) & (hour <= 23), hour)


def file_hour_index(file_name: Column | str = "file_name") -> Column:
    """Hours since 1970-01-01T00 UTC of an hourly file: its position in archive order.

    Ordering files by this number puts hour 10 after hour 2, unlike their names.
    """
    day = F.try_to_date(file_date(file_name), "yyyy-MM-dd")
    return F.unix_date(day).cast("long") * 24 + file_hour(file_name)


def file_hour_start(file_name: Column | str = "file_name") -> Column:
    """UTC instant at which an hourly file's hour begins."""
    return F.timestamp_seconds(file_hour_index(file_name) * 3600)


def hour_file_name(hour_index: Column | str) -> Column:
    """Inverse of :func:`file_hour_index`: the file name of an hour number."""
    h = _col(hour_index)
    day = F.date_from_unix_date(F.floor(h / 24).cast("int"))
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit("-"), (h % 24).cast("string"), F.lit(".json.gz")
    )
