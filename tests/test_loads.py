"""Event table loads, incremental hourly loads and counter upserts survive reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orgpulse.plans import loads as L
from orgpulse.operators.events import split_lines
from orgpulse.sources.event_table import read_event_table, read_quarantine

from .conftest import event_line

LINES = "file_name string, line_no long, value string"


def _lines(spark):
    # Made-up archive lines: late, offset and undated events and one broken line.
    rows = [
        ("2024-01-01-0.json.gz", 0, event_line(1, "Watch", "a", "a/x", "2024-01-01T00:00:01Z")),
        ("2024-01-01-0.json.gz", 1, event_line(2, "Push", None, "u/x", "2023-12-31T23:59:00Z")),
        ("2024-01-01-0.json.gz", 2, "{broken"),
        ("2024-01-01-1.json.gz", 0, event_line(3, "Fork", "a", "a/x", "")),
        ("2024-01-01-2.json.gz", 0, event_line(4, "Watch", "b", "b/x", "2024-01-01T02:00:00+05:30")),
    ]
    return spark.createDataFrame(rows, LINES)


def test_ingest_twice_gives_the_same_table(spark, scratch):
    lines = _lines(spark)
    first = sorted(L.ingest_lines(spark, lines, f"{scratch}/t").collect())
    second = sorted(L.ingest_lines(spark, lines, f"{scratch}/t").collect())
    assert first == second and len(first) == 4
    dates = {r.event_id: r.event_date for r in first}
    assert dates == {"1": "2024-01-01", "2": "2023-12-31", "3": "", "4": "2024-01-01"}
    dropped = [tuple(r) for r in read_quarantine(spark, f"{scratch}/t").collect()]
    assert dropped == [("2024-01-01-0.json.gz", 2, "{broken", "not_json")]


def test_incremental_load_skips_done_files_and_resumes(spark, scratch):
    lines = _lines(spark)
    t = dt.datetime(2024, 1, 2)
    # Made-up load manifest: file 0 succeeded on its second attempt, file 1 is still running.
    manifest = spark.createDataFrame(
        [("2024-01-01-0.json.gz", 1, "failed", t, t), ("2024-01-01-0.json.gz", 2, "succeeded", t, t),
         ("2024-01-01-1.json.gz", 1, "running", t, None)],
        L.MANIFEST_SCHEMA,
    )
    table, log = f"{scratch}/events", f"{scratch}/manifest"
    loaded = L.ingest_new_hours(spark, lines, manifest, table, log)
    assert sorted(r.event_id for r in loaded.collect()) == ["3", "4"]
    attempts = {r.file_name: r.attempt for r in spark.read.parquet(log).collect()}
    assert attempts == {"2024-01-01-1.json.gz": 2, "2024-01-01-2.json.gz": 1}


def test_a_resent_file_leaves_nothing_of_its_failed_load(spark, scratch):
    table, log = f"{scratch}/events", f"{scratch}/manifest"
    # Made-up truncated file: its last line breaks off, and the load fails after writing.
    name, whole = "2024-01-01-0.json.gz", event_line(7, "Watch", "a", "a/x", "2024-01-01T00:00:01Z")
    pending = spark.createDataFrame([(name, 1)], "file_name string, attempt int")
    L.write_event_table(
        split_lines(spark.createDataFrame([(name, 0, whole[:30])], LINES).join(pending, "file_name")), table, False
    )
    broken = spark.createDataFrame([(name, 0, whole)], LINES).withColumn("value", F.raise_error(F.lit("lost")))
    with pytest.raises(Exception, match="lost"):
        L.load_files(spark, broken, pending, table, log)
    lines = spark.createDataFrame([(name, 0, whole)], LINES)
    loaded = L.ingest_new_hours(spark, lines, spark.read.parquet(log), table, log)
    assert [r.event_id for r in loaded.collect()] == ["7"]
    manifest = spark.read.parquet(log)
    assert sorted((r.attempt, r.status) for r in manifest.collect()) == [
        (1, "failed"), (1, "running"), (2, "running"), (2, "succeeded")
    ]
    good = L.succeeded_attempts(manifest)
    assert read_event_table(spark, table, good).count() == 1
    assert read_quarantine(spark, table, good).count() == 0
    assert L.pending_files(lines, manifest).count() == 0


def test_publishing_again_replaces_only_its_own_run(spark, scratch):
    # Made-up published scores of another run, one without an organisation and twice there.
    earlier = spark.createDataFrame(
        [("r0", "avg", None, 1.0, None), ("r0", "avg", None, 1.0, None), ("r1", "avg", "old", 9.0, None)],
        L.PUBLISHED_SCHEMA,
    )
    counters = spark.createDataFrame(
        [("a", "a/x", 4, 1), ("a", "a/y", 0, 3), ("b", "b/x", 0, 0)],
        "org_login string, repo_name string, passive_count long, active_count long",
    )
    for _ in range(2):
        L.publish_run(spark, L.lifetime_run(counters, "r1"), f"{scratch}/p", earlier)
    rows = L.read_published(spark, f"{scratch}/p").select("run_id", "metric", "org_login", "score").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("r0", "avg", None, 1.0), ("r0", "avg", None, 1.0), ("r1", "avg", "a", 1.0), ("r1", "max", "a", 2.0)], key=str
    )


def test_merge_counters_is_idempotent(spark, scratch):
    lines = _lines(spark)
    # Made-up stored counters: one repository with new events, one without.
    stored = spark.createDataFrame(
        [("a", "a/x", 10, 5, dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 1)),
         ("z", "z/z", 1, 1, dt.datetime(2023, 11, 1), dt.datetime(2023, 11, 2))],
        "org_login string, repo_name string, passive_count long, active_count long, "
        "last_event_at timestamp, updated_at timestamp",
    )
    root = f"{scratch}/counters"
    first = {(r.org_login, r.repo_name): r for r in L.merge_repo_counters(spark, lines, root, stored).collect()}
    assert (first[("a", "a/x")].passive_count, first[("a", "a/x")].active_count) == (12, 5)
    assert first[("a", "a/x")].last_event_at == dt.datetime(2024, 1, 1, 0, 0, 1)
    assert first[("z", "z/z")].updated_at == dt.datetime(2023, 11, 2)
    assert first[("NO_ORG", "u/x")].active_count == 1
    assert first[("b", "b/x")].last_event_at == dt.datetime(2023, 12, 31, 20, 30)
    again = {(r.org_login, r.repo_name): r for r in L.merge_repo_counters(spark, lines, root).collect()}
    assert again == first
