"""Data-quality reports; every line below is made up for the tests."""

from datetime import datetime

from orgpulse.operators import quality as Q
from orgpulse.operators.events import parse_events
from orgpulse.plans.reports import hour_number

from .conftest import event_line

LINES = "file_name string, line_no long, value string"


def test_late_arrivals(spark):
    rows = [
        ("2024-01-01-10.json.gz", 0, event_line(1, "Push", "a", "a/x", "2024-01-01T10:05:00Z")),
        ("2024-01-01-10.json.gz", 1, event_line(2, "Push", "a", "a/x", "2024-01-01T09:59:30Z")),
        ("2024-01-01-10.json.gz", 2, event_line(3, "Push", "a", "a/x", "2024-01-01T04:30:00-05:00")),
        ("2024-01-01-10.json.gz", 3, event_line(4, "Push", "a", "a/x", "")),
        ("2024-01-01-10.json.gz", 4, event_line(5, "Push", "a", "a/x", "2024-01-01 08:00:00")),
        ("2024-01-01-10.json.gz", 5, event_line(6, "Push", "a", "a/x", "2024-01-01T10:00:00+05:30")),
        ("2024-01-02-0.json.gz", 0, event_line(7, "Push", "a", "a/x", "2024-01-01T23:00:00Z")),
    ]
    events = parse_events(spark.createDataFrame(rows, LINES))
    got = {r.file_name: tuple(r)[1:] for r in Q.late_arrivals(events).collect()}
    # 09:59:30Z is 30 s late; 04:30-05:00 is 09:30Z (1800 s); +05:30 is 04:30Z (19800 s)
    assert got["2024-01-01-10.json.gz"] == (6, 3, 2, 19800)
    assert got["2024-01-02-0.json.gz"] == (1, 1, 0, 3600)


def test_missing_and_empty_hours(spark):
    rows = [
        ("2024-01-01-0.json.gz", 0, event_line(1, "Push", "a", "a/x")),
        ("2024-01-01-1.json.gz", 0, "{broken"),
        ("2024-01-01-1.json.gz", 1, ""),
        ("2024-01-01-3.json.gz", 0, event_line(2, "Member", "a", "a/x")),
        ("2024-01-01-9.json.gz", 0, "{broken"),
    ]
    lines = spark.createDataFrame(rows, LINES)
    first, last = hour_number(datetime(2024, 1, 1, 0)), hour_number(datetime(2024, 1, 1, 4))
    got = sorted(tuple(r) for r in Q.missing_hours(spark, lines, first, last).collect())
    assert got == [
        ("2024-01-01-1.json.gz", 2, "empty"),
        ("2024-01-01-2.json.gz", 0, "missing"),
        ("2024-01-01-4.json.gz", 0, "missing"),
    ]


def test_duplicate_ids(spark):
    a = event_line(1, "Push", "a", "a/x")
    rows = [("f1", 0, a), ("f1", 1, a), ("f2", 0, a), ("f2", 1, event_line(2, "Push", "a", "a/x")),
            ("f2", 2, event_line(2, "Watch", "a", "a/x")), ("f2", 3, event_line("", "Push", "a", "a/x")),
            ("f2", 4, event_line("", "Push", "a", "a/x"))]
    got = {r.event_id: tuple(r)[1:] for r in Q.duplicate_event_ids(parse_events(spark.createDataFrame(rows, LINES))).collect()}
    assert got == {"1": (3, 2, True), "2": (2, 1, False)}
