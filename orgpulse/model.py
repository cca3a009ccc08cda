"""Schemas, event classes and defaults shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Event types (with the "Event" suffix removed) that count as attention.
PASSIVE_TYPES: tuple[str, ...] = ("Watch", "Fork")

# Event types that count as development work on a repository.
ACTIVE_TYPES: tuple[str, ...] = (
    "Push",
    "PullRequest",
    "PullRequestReview",
    "PullRequestReviewComment",
    "CommitComment",
    "Create",
    "Delete",
    "Release",
    "Gollum",
    "Issues",
    "IssueComment",
)

# Organisation value given to events of personal repositories (no org object).
NO_ORG = "NO_ORG"

# Suffix that the archive appends to every event type name.
TYPE_SUFFIX = "Event"

# Smoothing added to the active count in the hype index denominator.
SMOOTHING = 1

# Tolerance used when two published score sets are compared.
DEFAULT_TOLERANCE = 1e-6

# Number of organisations shown in a top-k chart.
DEFAULT_TOP_K = 10

# Labels of the three event classes.
PASSIVE, ACTIVE, DISCARDED = "passive", "active", "discarded"

# Raw line table: one row per line of an hourly archive file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# The five JSON paths an event line is read for; Spark's JSON reader keeps lines that it
# cannot convert in a column of their own.  Everything else on the line (actor,
# payload, ...) is skipped by the parser without being materialised.
CORRUPT_COLUMN = "_corrupt_record"
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("org", T.StructType([T.StructField("login", T.StringType())])),
        T.StructField("repo", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("created_at", T.StringType()),
    ]
)
# The same with the actor, and with the payload, as JSON text: one that is no object must not spoil its line.
RAW_ACTOR_EVENT_SCHEMA = T.StructType([*RAW_EVENT_SCHEMA.fields, T.StructField("actor", T.StringType())])
RAW_PAYLOAD_EVENT_SCHEMA = T.StructType([*RAW_ACTOR_EVENT_SCHEMA.fields, T.StructField("payload", T.StringType())])


def wrapped_line_schema(event: T.StructType) -> T.StructType:
    """Schema of a line read as the only element of an array, between two arrays that hold a
    mark and so show where the line ends."""
    return T.StructType(
        [
            T.StructField("events", T.ArrayType(T.ArrayType(event))),
            T.StructField(CORRUPT_COLUMN, T.StringType()),
        ]
    )


# Strict JSON: double-quoted names and strings only, no NaN/Infinity literals.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
}

EVENT_COLUMNS: tuple[str, ...] = ("event_id", "event_type", "org_login", "repo_name", "created_at")
LINE_KEY: tuple[str, ...] = ("file_name", "line_no")

# Published leaderboard exports, as read back from CSV.
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("org_login", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)
