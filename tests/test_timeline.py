"""The hour-by-hour leaderboard replay against recomputing each prefix."""

from pyspark.sql import functions as F

from orgpulse.functions.columns import file_hour_index
from orgpulse.operators import scoring as S
from orgpulse.operators.events import parse_events
from orgpulse.operators.timeline import cumulative_top_orgs_by_hour

from .conftest import event_line


def _lines(spark):
    # Made-up events over five hourly files; hour 10 must come after hour 2.
    plan = {
        "2024-01-01-1.json.gz": [("Watch", "a", "a/x"), ("Push", "b", "b/x"), ("Member", "z", "z/x")],
        "2024-01-01-2.json.gz": [("Watch", "b", "b/x"), ("Watch", "b", "b/y"), ("Fork", None, "p/q")],
        "2024-01-01-10.json.gz": [("Push", "a", "a/x"), ("Watch", "c", "c/x"), ("Watch", "c", "c/x")],
        "2024-01-01-11.json.gz": [("Member", "a", "a/x")],
        "2024-01-02-0.json.gz": [("Push", None, "p/q"), ("Watch", "a", "a/y")],
    }
    rows, n = [], 0
    for name, events in plan.items():
        for t, org, repo in events:
            rows.append((name, n, event_line(n, t, org, repo)))
            n += 1
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_replay_matches_recomputation(spark):
    lines = _lines(spark)
    got = {}
    for r in cumulative_top_orgs_by_hour(parse_events(lines), lines.select("file_name"), k=3).collect():
        got.setdefault(r.file_name, []).append((r.position, r.org_login, r.avg_repo_hype_index))
    hours = lines.select("file_name", file_hour_index("file_name").alias("h")).distinct().collect()
    assert set(got) == {h.file_name for h in hours}
    for f in hours:
        prefix = lines.where(file_hour_index("file_name") <= f.h)
        board = S.top_k(S.org_avg_hype_index(S.score_repositories(parse_events(prefix))), S.AVG, 3)
        expected = [(i + 1, r.org_login, r[S.AVG]) for i, r in enumerate(board.collect())]
        assert sorted(got[f.file_name]) == expected, f.file_name


def test_replay_keeps_k_rows_per_file(spark):
    lines = _lines(spark)
    out = cumulative_top_orgs_by_hour(parse_events(lines), lines.select("file_name"), k=2)
    assert out.groupBy("file_name").count().where(F.col("count") > 2).count() == 0


def test_sliding_windows(spark):
    from orgpulse.operators.timeline import sliding_org_hype

    lines = _lines(spark)
    got = {(r.window_end.hour, r.window_end.day, r.org_login): (r.avg_repo_hype_index, r.repo_count)
           for r in sliding_org_hype(parse_events(lines), lines.select("file_name"), 2).collect()}
    # window ending at hour 2 of Jan 1 covers hours 1 and 2
    assert got[(3, 1, "b")] == ((1 / 2 + 1.0) / 2, 2)
    # window ending at hour 10 covers hours 9 and 10 only
    assert got[(11, 1, "a")] == (0.0, 1)
    assert (11, 1, "b") not in got


def test_last_replayed_file_equals_the_leaderboard(spark):
    # Made-up organisations whose indexes have no short decimals, alone, equal and mixed.
    counts = {"one": [(1, 83)], "same": [(1, 83), (2, 167), (1, 83)], "mixed": [(1, 83), (1, 6), (5, 12)], "even": [(1, 6), (2, 13)]}
    counts |= {f"o{i}": [(1, i), (1 + i % 2, i + i % 3)] for i in range(7, 40, 3)}
    rows = [
        (f"2024-01-01-{(i + n) % 3}.json.gz", org, f"{org}/{i}", kind)
        for org, repos in counts.items()
        for i, (passive, active) in enumerate(repos)
        for kind, times in (("Watch", passive), ("Push", active))
        for n in range(times)
    ]
    events = spark.createDataFrame(rows, "file_name string, org_login string, repo_name string, event_type string")
    replay = cumulative_top_orgs_by_hour(events, events.select("file_name"), 100)
    last = {r.org_login: r[3] for r in replay.where("file_name = '2024-01-01-2.json.gz'").collect()}
    assert last == dict(map(tuple, S.org_avg_hype_index(S.score_repositories(events)).collect()))
