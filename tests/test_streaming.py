"""Streaming jobs give the batch results after a stop and restart."""

import os
import time

from orgpulse.operators import scoring as S
from orgpulse.operators.events import parse_events
from orgpulse.streaming import jobs as J
from orgpulse.streaming.common import read_line_stream, run_available

from .conftest import event_line

LINES = "file_name string, line_no long, value string"


def _files():
    # Made-up hourly files; file 2 repeats two lines of file 1 (a re-sent event).
    f1 = [event_line(1, "Watch", "a", "a/x", "2024-01-01T00:10:00Z"), event_line(2, "Push", "a", "a/x", "2024-01-01T00:20:00Z"),
          event_line(3, "Fork", None, "u/y", "2024-01-01T00:30:00Z")]
    f2 = [f1[0], event_line(4, "Watch", "b", "b/x", "2023-12-31T23:50:00Z"), f1[0], "{broken",
          event_line("", "Watch", "b", "b/z", "2024-01-01T01:05:00Z")]
    f3 = [event_line(5, "Push", "b", "b/x", "2024-01-01T02:00:00Z"), event_line(6, "Watch", "c", "c/x", "bad time")]
    return [("2024-01-01-0.json.gz", f1), ("2024-01-01-1.json.gz", f2), ("2024-01-01-2.json.gz", f3)]


def _land(spark, landing, index, name, values):
    rows = [(name, i, v) for i, v in enumerate(values)]
    tmp = f"{landing}_tmp{index}"
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(tmp)
    (part,) = [f for f in os.listdir(tmp) if f.startswith("part-")]
    target = os.path.join(landing, f"{index:04d}.parquet")
    os.makedirs(landing, exist_ok=True)
    os.rename(os.path.join(tmp, part), target)
    stamp = time.time() - 100 + index
    os.utime(target, (stamp, stamp))


def _run_in_two_legs(spark, scratch, start):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    files = _files()
    for leg in (files[:1], files[1:]):
        for name, values in leg:
            _land(spark, landing, files.index((name, values)), name, values)
        queries = start(read_line_stream(spark, landing, 1), out, ckpt)
        for q in queries if isinstance(queries, list) else [queries]:
            run_available(q)
    return out


def _all_lines(spark):
    return spark.createDataFrame([(n, i, v) for n, vs in _files() for i, v in enumerate(vs)], LINES)


def test_repo_counters_stream(spark, scratch):
    out = _run_in_two_legs(spark, scratch, J.start_repo_counters)
    got = sorted(tuple(r) for r in J.read_repo_counters(spark, out).collect())
    expected = sorted(tuple(r) for r in S.repo_activity_counts(parse_events(_all_lines(spark))).collect())
    assert got == expected


def test_leaderboard_stream(spark, scratch):
    out = _run_in_two_legs(spark, scratch, J.start_org_leaderboard)
    got = [tuple(r) for r in J.read_org_leaderboard(spark, out).collect()]
    scores = S.org_hype_scores(S.score_repositories(parse_events(_all_lines(spark))))
    expected = [tuple(r) for r in S.leaderboard(scores, S.AVG).select("org_login", S.AVG, S.MAX).collect()]
    assert got == expected


def test_dedup_stream_keeps_first_copy(spark, scratch):
    out = _run_in_two_legs(spark, scratch, J.start_dedup_events)
    got = sorted((r.file_name, r.line_no, r.event_id) for r in J.read_dedup_events(spark, out).collect())
    assert ("2024-01-01-0.json.gz", 0, "1") in got
    assert all(not (n == "2024-01-01-1.json.gz" and e == "1") for n, _, e in got)
    assert len(got) == 7


def test_hourly_counts_stream(spark, scratch):
    out = _run_in_two_legs(spark, scratch, J.start_hourly_class_counts)
    got = {r.window_start.hour: (r.passive_count, r.active_count, r.discarded_count)
           for r in J.read_hourly_class_counts(spark, out).collect()}
    assert got == {0: (4, 1, 0), 23: (1, 0, 0), 1: (1, 0, 0), 2: (0, 1, 0)}


def test_ingest_stream(spark, scratch):
    out = _run_in_two_legs(spark, scratch, J.start_event_ingest)
    assert J.read_ingested_events(spark, out).count() == 9
    assert [r.reason for r in J.read_ingested_quarantine(spark, out).collect()] == ["not_json"]


def test_dedup_across_a_wide_batch(spark, scratch):
    # Made-up files at hours 3, 4 and 12: the second batch spans 8 hours and holds
    # a copy of an event first seen in the previous batch.
    files = [
        ("2024-01-01-3.json.gz", [event_line(1, "Push", "a", "a/x"), event_line(2, "Push", "a", "a/x")]),
        ("2024-01-01-4.json.gz", [event_line(1, "Push", "a", "a/x"), event_line(3, "Push", "a", "a/x")]),
        ("2024-01-01-12.json.gz", [event_line(3, "Push", "a", "a/x"), event_line(4, "Push", "a", "a/x")]),
    ]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, 0, *files[0])
    run_available(J.start_dedup_events(read_line_stream(spark, landing, 1), out, ckpt))
    _land(spark, landing, 1, *files[1])
    _land(spark, landing, 2, *files[2])
    run_available(J.start_dedup_events(read_line_stream(spark, landing, 2), out, ckpt))
    got = sorted((r.file_name, r.event_id) for r in J.read_dedup_events(spark, out).collect())
    assert got == sorted([
        ("2024-01-01-3.json.gz", "1"), ("2024-01-01-3.json.gz", "2"),
        ("2024-01-01-4.json.gz", "3"), ("2024-01-01-12.json.gz", "4"),
    ])


def test_hourly_counts_final_only(spark, scratch):
    # Made-up events: hour 0 and hour 2 first, then an event 10 hours later that
    # moves the watermark past both windows.
    files = [
        ("2024-01-01-0.json.gz", [event_line(1, "Watch", "a", "a/x", "2024-01-01T00:10:00Z"),
                                  event_line(2, "Push", "a", "a/x", "2024-01-01T02:10:00Z")]),
        ("2024-01-01-10.json.gz", [event_line(3, "Fork", "a", "a/x", "2024-01-01T10:10:00Z")]),
        ("2024-01-01-11.json.gz", [event_line(4, "Fork", "a", "a/x", "2024-01-01T11:10:00Z")]),
    ]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i, (name, values) in enumerate(files):
        _land(spark, landing, i, name, values)
    run_available(J.start_hourly_class_counts(read_line_stream(spark, landing, 1), out, ckpt, final_only=True))
    got = {r.window_start.hour: (r.passive_count, r.active_count) for r in spark.read.parquet(out).collect()}
    # windows of hours 0 and 2 are final; 10 and 11 are still open
    assert got == {0: (1, 0), 2: (0, 1)}


def test_command_line_once(spark, scratch):
    from orgpulse.streaming import cli

    landing = f"{scratch}/landing"
    for i, (name, values) in enumerate(_files()):
        _land(spark, landing, i, name, values)
    args = ["counters", "--landing", landing, "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/ckpt",
            "--files-per-batch", "2", "--state-partitions", "3", "--once"]
    cli.main(args)
    got = sorted(tuple(r) for r in J.read_repo_counters(spark, f"{scratch}/out").collect())
    expected = sorted(tuple(r) for r in S.repo_activity_counts(parse_events(_all_lines(spark))).collect())
    assert got == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_raw_file_ingest_stream(spark, scratch):
    from orgpulse.plans.loads import ingest_lines
    from orgpulse.sources.archive import scan_archive
    from orgpulse.streaming.common import read_archive_file_stream

    from .conftest import write_gz

    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    os.makedirs(landing)
    files = _files()
    for leg in (files[:1], files[1:]):
        for i, (name, values) in enumerate(leg):
            path = write_gz(landing, name, values)
            stamp = time.time() - 100 + files.index((name, values))
            os.utime(path, (stamp, stamp))
        run_available(J.start_archive_file_ingest(read_archive_file_stream(spark, landing, 1), table, ckpt))
    got = sorted(tuple(r) for r in J.read_ingested_events(spark, table).collect())
    expected = sorted(tuple(r) for r in ingest_lines(spark, scan_archive(spark, landing, True), f"{scratch}/batch").collect())
    assert got == expected and len(got) == 9
    assert J.read_ingested_quarantine(spark, table).count() == 1


def test_hourly_windows_are_final_once(spark, scratch):
    # Made-up events: one file without dates, late events within the bound, and one beyond it.
    times = [["no time"], ["01T00:10", "01T02:10"], ["01T08:10", "01T02:20"], ["01T09:10", "01T00:20"], ["01T20:10"], ["01T21:10"]]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i, own in enumerate(times):
        lines = [event_line(10 * i + j, "Watch", "a", "a/x", f"2024-01-{t}:00Z") for j, t in enumerate(own)]
        _land(spark, landing, i, f"2024-01-01-{i}.json.gz", lines)
        run_available(J.start_hourly_class_counts(read_line_stream(spark, landing, 1), out, ckpt))
        seen = J.read_hourly_class_counts(spark, out)
        assert seen.count() == seen.select("window_start").distinct().count() == [0, 2, 3, 4, 5, 6][i]
    assert {r.window_start.hour: r.passive_count for r in seen.collect()} == {0: 1, 2: 2, 8: 1, 9: 1, 20: 1, 21: 1}
    final = [r.window_start.hour for r in spark.read.parquet(f"{out}/windows").where("final = 'true'").collect()]
    assert sorted(final) == [0, 2, 8, 9]
