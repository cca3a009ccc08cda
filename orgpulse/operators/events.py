"""From raw archive lines to the flat event table.

A line is kept when, ignoring surrounding white space, it is one JSON object with
double-quoted names and strings whose ``org`` and ``repo``, where present, are
objects or null.  Kept lines become five text columns:

* ``event_id``   - ``id`` as text (a JSON number gives its digits), else ''
* ``event_type`` - ``type`` less one trailing ``Event``, else ''
* ``org_login``  - ``org.login``; 'NO_ORG' when org or its login is missing or null
* ``repo_name``  - ``repo.name``, else ''
* ``created_at`` - the text as written, else ''

Parsing uses Spark's JSON reader with a narrow schema: it streams over each line
and skips every field it is not asked for (actor, payload, ...), so long commit
messages cost a scan, not an allocation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orgpulse.functions.columns import event_class, event_date, is_in, strip_type_suffix
from orgpulse.model import (
    ACTIVE,
    ACTIVE_TYPES,
    CORRUPT_COLUMN,
    JSON_OPTIONS,
    NO_ORG,
    PASSIVE,
    PASSIVE_TYPES,
    RAW_ACTOR_EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
    RAW_PAYLOAD_EVENT_SCHEMA,
    wrapped_line_schema,
)

# Reasons recorded for lines that parsing drops.
EMPTY, NOT_OBJECT, BAD_SHAPE, NOT_JSON = "empty", "not_object", "bad_shape", "not_json"

_LINE, _PARSED = "__line", "__parsed"
_KEEP = "__keep"


def _decode(lines: DataFrame, event: StructType = RAW_EVENT_SCHEMA) -> DataFrame:
    """Add the decoded struct and the keep flag to every line.

    ``explode(array(...))`` pins the decoding to one operator: without it the
    optimizer copies ``from_json`` into each filter and projection that uses it.
    """
    decoded = lines.select(
        "*",
        F.explode(F.array(F.from_json(_wrapped(), wrapped_line_schema(event), JSON_OPTIONS))).alias(_LINE),
    )
    events = F.col(f"{_LINE}.events")
    line = F.get(events, 1)
    keep = (
        F.col(f"{_LINE}.{CORRUPT_COLUMN}").isNull()
        & (F.size(events) == 3)
        & (F.size(line) == 1)
        & F.get(line, 0).isNotNull()
        & (F.get(F.get(events, 0), 0)["id"] == F.get(F.get(events, 2), 0)["id"])
        & (F.get(F.get(events, 2), 0)["id"] == _mark())
    )
    return decoded.select(
        *lines.columns, F.get(line, 0).alias(_PARSED), F.coalesce(keep, F.lit(False)).alias(_KEEP)
    )


def _mark():
    """A text that no line can hold in advance, because it depends on the whole line."""
    return F.xxhash64("value").cast("string")


def _wrapped():
    """The line as the only element of an array, between two arrays with its mark.

    Text after the line's object shows: a second object is a second element, and a line
    that closes the array itself adds another one or loses a mark, whatever follows.
    """
    mark = F.concat(F.lit('[{"id":"'), _mark(), F.lit('"}]'))
    return F.concat(F.lit('{"events":['), mark, F.lit(",["), F.col("value"), F.lit("],"), mark, F.lit("]}"))


def _event_fields(only_kept: bool = False) -> list:
    """The five event columns; with ``only_kept`` they are null on dropped lines."""
    j = F.col(_PARSED)
    fields = {
        "event_id": F.coalesce(j["id"], F.lit("")),
        "event_type": F.coalesce(strip_type_suffix(j["type"]), F.lit("")),
        "org_login": F.coalesce(j["org"]["login"], F.lit(NO_ORG)),
        "repo_name": F.coalesce(j["repo"]["name"], F.lit("")),
        "created_at": F.coalesce(j["created_at"], F.lit("")),
    }
    if only_kept:
        return [F.when(F.col(_KEEP), c).alias(n) for n, c in fields.items()]
    return [c.alias(n) for n, c in fields.items()]


def _passthrough(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c != "value"]


def parse_events(lines: DataFrame) -> DataFrame:
    """Raw lines (``value`` plus any key columns) -> one event row per kept line.

    Key columns such as ``file_name`` and ``line_no`` are carried through;
    repeated lines are kept, each as its own event.
    """
    return _decode(lines).where(F.col(_KEEP)).select(*_passthrough(lines), *_event_fields())


def text_at(json: Column | str, *path: str) -> Column:
    """The text at a path of a JSON object; null where there is none or something else than text."""
    schema = f"`{path[-1]}` variant"
    for name in reversed(path[:-1]):
        schema = f"`{name}` struct<{schema}>"
    found = F.from_json(json, schema)
    for name in path:
        found = found[name]
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))


def _object_at(name: str) -> Column:
    """A member of the line as JSON text if it is an object, else null.

    A text can look like an object.  Then a brace follows a quote somewhere in the line,
    and only for such lines the member's type is looked up.
    """
    member, line = F.col(_PARSED)[name], F.col("value")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(line), f"$.{name}", "variant"))
    is_text = (line.contains('"{') | line.contains('"\\u007')) & (kind == "STRING")
    return F.when(member.startswith("{") & ~F.coalesce(is_text, F.lit(False)), member)


def parse_actor_events(lines: DataFrame, with_payload: bool = False) -> DataFrame:
    """``parse_events`` with ``actor_login``, who did it: '' where the line names nobody.

    ``with_payload`` adds ``payload``, the event's details as JSON text: null unless they
    are an object.
    """
    schema = RAW_PAYLOAD_EVENT_SCHEMA if with_payload else RAW_ACTOR_EVENT_SCHEMA
    payload = [_object_at("payload").alias("payload")] if with_payload else []
    return (
        _decode(lines, schema)
        .where(F.col(_KEEP))
        .select(
            *_passthrough(lines), *_event_fields(),
            F.coalesce(text_at(_object_at("actor"), "login"), F.lit("")).alias("actor_login"),
            *payload,
        )
    )


def parse_lines_with_status(lines: DataFrame) -> DataFrame:
    """Every line with its event columns and ``is_event``: whether parsing keeps it.

    Dropped lines carry null event columns.  Per-file health reports read this so
    that kept and dropped lines are counted in one pass over the archive.
    """
    return _decode(lines).select(
        *_passthrough(lines), *_event_fields(only_kept=True), F.col(_KEEP).alias("is_event")
    )


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Only the lines that parse as usable events, with every column unchanged."""
    return _decode(lines).where(F.col(_KEEP)).select(*lines.columns)


def _drop_reason():
    whole = F.try_parse_json(_wrapped())
    alone = F.try_variant_get(whole, "$.events[1][1]", "variant").isNull()
    marked = F.try_variant_get(whole, "$.events[2][0].id", "string") == _mark()
    variant = F.when(alone & marked, F.try_variant_get(whole, "$.events[1][0]", "variant"))
    return (
        F.when(F.col("value").rlike(r"^\s*$"), F.lit(EMPTY))
        .when(variant.isNull(), F.lit(NOT_JSON))
        .when(~F.schema_of_variant(variant).startswith("OBJECT"), F.lit(NOT_OBJECT))
        .otherwise(F.lit(BAD_SHAPE))
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Every line once, as an event or as a dropped line, from a single decode.

    ``kind`` is 'event' or 'dropped'.  Events carry the five event columns and
    ``event_date``; dropped lines carry ``value`` unchanged and ``reason``.  Loads
    write both from this one pass instead of parsing the archive twice.
    """
    keep = F.col(_KEEP)
    return _decode(lines).select(
        *_passthrough(lines),
        *_event_fields(only_kept=True),
        F.when(keep, event_date(F.coalesce(F.col(_PARSED)["created_at"], F.lit("")))).alias("event_date"),
        F.when(~keep, F.col("value")).alias("value"),
        F.when(~keep, _drop_reason()).alias("reason"),
        F.when(keep, F.lit("event")).otherwise(F.lit("dropped")).alias("kind"),
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """The lines that parsing drops, unchanged, with the reason they were dropped.

    ``empty`` for blank text, ``not_object`` for valid JSON that is not an object,
    ``bad_shape`` for an object whose org or repo is neither an object nor null,
    ``not_json`` for anything else.  The reason is worked out only for dropped
    lines, which are rare, so the extra JSON check costs almost nothing.
    """
    dropped = _decode(lines).where(~F.col(_KEEP)).select(*lines.columns)
    return dropped.withColumn("reason", _drop_reason())


def classify_events(
    events: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    """Add ``event_class`` and the 0/1 indicators ``is_passive`` and ``is_active``."""
    cls = event_class("event_type", passive_types, active_types)
    return events.withColumn("event_class", cls).select(
        "*",
        (F.col("event_class") == PASSIVE).cast("int").alias("is_passive"),
        (F.col("event_class") == ACTIVE).cast("int").alias("is_active"),
    )


def filter_relevant_events(
    events: DataFrame,
    passive_types: Sequence[str] = PASSIVE_TYPES,
    active_types: Sequence[str] = ACTIVE_TYPES,
) -> DataFrame:
    """Keep passive and active events, the only ones any index job scores."""
    return events.where(is_in("event_type", [*passive_types, *active_types]))


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``: created_at before its first 'T', with no time-zone shift."""
    return events.withColumn("event_date", event_date("created_at"))
