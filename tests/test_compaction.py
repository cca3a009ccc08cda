"""Compacting the event table keeps every row, through stops and further ingest."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from orgpulse.sources import compaction
from orgpulse.sources.event_table import read_event_table
from orgpulse.streaming import jobs as J
from orgpulse.streaming.common import read_line_stream, run_available

from .conftest import event_line
from .test_streaming import _land


def _rows(events):
    return sorted(map(tuple, events.collect()))


def test_compaction_keeps_rows_and_follows_ingest(spark, scratch, monkeypatch):
    landing, table, merged = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/merged"
    # Made-up times, among them none and one that needs escaping in a folder's name.
    times = ["2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z", "", "at 5:00 {50%} é"]

    def ingest(hours):
        for hour in hours:
            values = [event_line(7, "Push", "a", "a/x", t) for t in times] * 2 + ["{broken"]
            _land(spark, landing, hour, f"2024-01-01-{hour}.json.gz", values)
        run_available(J.start_event_ingest(read_line_stream(spark, landing, 1), table, f"{scratch}/checkpoint"))

    def compact(**options):
        return {r.event_date: tuple(r[1:]) for r in compaction.compact_event_table(spark, table, merged, **options).collect()}

    days = ["2024-01-01", "2024-01-02", "", times[3]]
    ingest(range(3))
    before = _rows(read_event_table(spark, table))
    assert len(before) == 24

    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "_checksum", lambda rows: object())
        with pytest.raises(RuntimeError):
            compact()
    assert _rows(compaction.read_compacted_events(spark, table, merged)) == before

    assert compact() == {day: (6, 3, 1) for day in days}
    assert _rows(compaction.read_compacted_events(spark, table, merged)) == before
    log = spark.read.parquet(f"{merged}/log").count()
    assert compact() == {day: (6, 1, 1) for day in days}
    assert spark.read.parquet(f"{merged}/log").count() == log

    ingest([3])
    after = _rows(read_event_table(spark, table))
    assert len(after) == 32 and _rows(compaction.read_compacted_events(spark, table, merged)) == after
    assert compact(target_bytes=10**9) == {day: (8, 2, 1) for day in days}
    assert _rows(compaction.read_compacted_events(spark, table, merged)) == after


def test_a_task_never_reads_a_whole_day(spark, scratch, monkeypatch):
    rows = [("f", n, "", "", "", "", "", None, None, "event", "2024-01-01") for n in range(400)]
    names = "file_name string, line_no long, event_id string, event_type string, org_login string, repo_name string, " \
        "created_at string, value string, reason string, kind string, event_date string"
    table = spark.createDataFrame(rows, names).repartition(8)
    table.write.partitionBy("kind", "event_date").parquet(f"{scratch}/table")
    size = sum(f.length for f in spark.read.format("binaryFile").load(f"{scratch}/table/*/*").select("length").collect())
    plans, deal = [], DataFrame.repartitionById

    def watched(rows, *by):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return deal(rows, *by)

    monkeypatch.setattr(DataFrame, "repartitionById", watched)
    compaction.compact_event_table(spark, f"{scratch}/table", f"{scratch}/merged", size // 4 + 1)
    assert plans and all("strategy=broadcast" in plan for plan in plans)
