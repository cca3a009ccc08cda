"""Hype index, organisation scores, leaderboards and profile on the golden log."""

import pytest

from orgpulse.operators import profile as P
from orgpulse.operators import scoring as S
from orgpulse.operators.events import parse_events

from .conftest import event_line

EXPECTED = {
    # org: (mean, max, repo_count, passive total, active total)
    "NO_ORG": (1.625, 3.0, 2, 4, 3),
    "acme": (1.0, 2.0, 3, 5, 4),
    "beta": (1.0, 1.0, 1, 2, 1),
    "fans": (1.0, 1.0, 1, 1, 0),
    "quiet": (0.0, 0.0, 1, 0, 1),
}


@pytest.fixture
def events(golden):
    return parse_events(golden)


def test_repository_index(events):
    rows = {(r.org_login, r.repo_name): r for r in S.score_repositories(events).collect()}
    assert len(rows) == 8
    assert rows[("acme", "acme/rocket")].repo_hype_index == 2.0
    assert rows[("acme", "acme/tools")].repo_hype_index == 0.0
    assert rows[("NO_ORG", "bob/app")].repo_hype_index == 0.25
    assert rows[("NO_ORG", "ann/dots")].repo_hype_index == 3.0
    assert ("acme", "acme/admin") not in rows and ("ghost", "ghost/site") not in rows


def test_organisation_scores(events):
    scores = S.org_hype_scores(S.score_repositories(events))
    got = {r.org_login: (r[S.AVG], r[S.MAX], r.repo_count) for r in scores.collect()}
    assert got == {k: v[:3] for k, v in EXPECTED.items()}
    totals = {r.org_login: (r.passive_count, r.active_count) for r in S.org_activity_totals(events).collect()}
    assert totals == {k: v[3:] for k, v in EXPECTED.items()}


def test_leaderboards_are_ordered(events):
    scored = S.score_repositories(events)
    avg = [(r.org_login, r[S.AVG]) for r in S.leaderboard(S.org_avg_hype_index(scored), S.AVG).collect()]
    assert avg == [("NO_ORG", 1.625), ("acme", 1.0), ("beta", 1.0), ("fans", 1.0), ("quiet", 0.0)]
    mx = [r.org_login for r in S.leaderboard(S.org_max_hype_index(scored), S.MAX).collect()]
    assert mx == ["NO_ORG", "acme", "beta", "fans", "quiet"]
    top = [r.org_login for r in S.top_k(S.org_avg_hype_index(scored), S.AVG, 3).collect()]
    assert top == ["NO_ORG", "acme", "beta"]


def test_top_k_uses_bounded_sort(events):
    top = S.top_k(S.org_avg_hype_index(S.score_repositories(events)), S.AVG, 3)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()


def test_run_counts_and_summary(events):
    counts = S.repo_activity_counts(events)
    assert tuple(S.run_counts(counts).first()) == (21, 8)
    summary = {r.org_login: r.repo_count for r in S.org_hype_summary(S.repo_hype_index(counts)).collect()}
    assert summary == {k: v[2] for k, v in EXPECTED.items()}


def test_run_counts_on_empty_input(spark):
    empty = spark.createDataFrame([], "org_login string, repo_name string, passive_count long, active_count long")
    assert tuple(S.run_counts(empty).first()) == (0, 0)


def test_profile(events):
    row = P.profile(events).first().asDict()
    assert row == {
        "total_events": 23, "event_type_count": 9, "org_count": 6, "repo_count": 10,
        "passive_count": 12, "active_count": 9, "discarded_count": 2, "no_org_count": 7,
        "passive_active_ratio": 12 / 9, "avg_events_per_repo": 2.3,
    }


def test_profile_on_empty_input(spark):
    empty = spark.createDataFrame([], "event_type string, org_login string, repo_name string")
    row = P.profile(empty).first().asDict()
    assert row["total_events"] == 0 and row["org_count"] == 0
    assert row["passive_active_ratio"] is None and row["avg_events_per_repo"] is None


def test_type_distribution(events):
    rows = [(r.event_type, r.event_count) for r in P.event_type_distribution(events).collect()]
    assert rows[:3] == [("Watch", 9), ("Push", 5), ("Fork", 3)]
    assert [t for t, _ in rows[3:]] == ["Create", "Issues", "Member", "Public", "PullRequest", "Release"]
    assert sum(r.pct for r in P.event_type_distribution(events).collect()) == pytest.approx(100.0)


def test_type_matrix_sums_to_events(events):
    m = P.org_event_type_matrix(events)
    cols = [c for c in m.columns if c != "org_login"]
    per_org = {r.org_login: sum(r[c] for c in cols) for r in m.collect()}
    direct = {r.org_login: r["count"] for r in events.groupBy("org_login").count().collect()}
    assert per_org == direct


def test_filter_before_grouping(spark, golden):
    # Adding discarded events to scored repositories must not move any score.
    extra = spark.createDataFrame(
        [("x", 100 + i, event_line(900 + i, "Member", "acme", "acme/tools")) for i in range(5)],
        golden.schema,
    )
    before = S.org_hype_scores(S.score_repositories(parse_events(golden))).collect()
    after = S.org_hype_scores(S.score_repositories(parse_events(golden.unionByName(extra)))).collect()
    assert sorted(before) == sorted(after)


def test_scores_do_not_depend_on_partitioning(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/archive_lines.parquet")
    runs = []
    for parts in (1, 7, 23):
        spread = lines.repartition(parts, "line_no")
        runs.append(sorted(S.org_hype_scores(S.score_repositories(parse_events(spread))).collect()))
    assert runs[0] == runs[1] == runs[2]
    assert all(r[S.AVG] <= r[S.MAX] for r in runs[0])


def test_mean_of_ratios_not_ratio_of_sums(events):
    got = {r.org_login: r[S.AVG] for r in S.org_avg_hype_index(S.score_repositories(events)).collect()}
    assert got["NO_ORG"] != pytest.approx(4 / (3 + 1)) and got["acme"] != 0.75


def test_repo_rank_within_org(events):
    rows = {(r.org_login, r.repo_name): r.repo_rank for r in S.repo_rank_within_org(S.score_repositories(events)).collect()}
    assert rows[("acme", "acme/rocket")] == 1
    assert rows[("acme", "acme/docs")] == 2
    assert rows[("acme", "acme/tools")] == 3
    assert rows[("NO_ORG", "ann/dots")] == 1 and rows[("NO_ORG", "bob/app")] == 2


def test_dense_rank(events):
    rows = {r.org_login: r.dense_rank for r in S.org_max_dense_rank(S.org_max_hype_index(S.score_repositories(events))).collect()}
    assert rows == {"NO_ORG": 1, "acme": 2, "beta": 3, "fans": 3, "quiet": 4}


def test_one_sided_repos(events):
    rows = {r.repo_name: r.side for r in S.one_sided_repos(S.repo_activity_counts(events)).collect()}
    assert rows == {
        "acme/tools": "active_only", "acme/docs": "passive_only", "fans/list": "passive_only",
        "quiet/cli": "active_only", "ann/dots": "passive_only",
    }


def test_daily_scores_and_change(spark):
    # Made-up events on 1, 2 and 4 January (the 3rd is missing) and one undated event.
    rows = [
        ("f", 1, event_line(1, "Watch", "o", "o/a", "2024-01-01T10:00:00Z")),
        ("f", 2, event_line(2, "Watch", "o", "o/a", "2024-01-02T10:00:00Z")),
        ("f", 3, event_line(3, "Watch", "o", "o/a", "2024-01-02T11:00:00Z")),
        ("f", 4, event_line(4, "Push", "o", "o/b", "2024-01-02T11:00:00Z")),
        ("f", 5, event_line(5, "Watch", "o", "o/a", "2024-01-04T11:00:00Z")),
        ("f", 6, event_line(6, "Watch", "p", "p/a", "not a time")),
    ]
    events = parse_events(spark.createDataFrame(rows, "file_name string, line_no long, value string"))
    daily = S.daily_org_hype(events)
    got = {(r.event_date, r.org_login): (r[S.AVG], r[S.MAX], r.repo_count) for r in daily.collect()}
    assert got[("2024-01-02", "o")] == (1.0, 2.0, 2)
    assert got[("not a time", "p")] == (1.0, 1.0, 1)
    change = [tuple(r) for r in S.daily_hype_change(daily).collect()]
    assert change == [("2024-01-02", "o", 1.0, 1.0, 0.0)]


def test_plans_use_partial_aggregation(events):
    plan = S.org_avg_hype_index(S.score_repositories(events))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_") >= 2
