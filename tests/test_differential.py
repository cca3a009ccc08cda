"""Scores against independent formulations of the same definitions."""

import pytest
from pyspark.sql import functions as F

from orgpulse.operators import scoring as S
from orgpulse.operators.events import filter_relevant_events, parse_events


@pytest.fixture(scope="module")
def events(spark, data_root):
    return parse_events(spark.read.parquet(f"{data_root}/sf0.01/archive_lines.parquet"))


def test_mean_and_max_against_list_form(events):
    # Test-only formulation: collect each organisation's indexes, then fold them.
    scored = S.score_repositories(events)
    lists = scored.groupBy("org_login").agg(F.collect_list("repo_hype_index").alias("v"))
    folded = lists.select(
        "org_login",
        (F.aggregate("v", F.lit(0.0), lambda a, x: a + x) / F.size("v")).alias("mean"),
        F.array_max("v").alias("mx"),
    )
    expected = {r.org_login: (r.mean, r.mx) for r in folded.collect()}
    got = {r.org_login: (r[S.AVG], r[S.MAX]) for r in S.org_hype_scores(scored).collect()}
    assert set(got) == set(expected)
    for k, (mean, mx) in got.items():
        assert mean == pytest.approx(expected[k][0], rel=1e-12, abs=1e-12)
        assert mx == expected[k][1]


def test_org_totals_against_full_outer_join(events):
    relevant = filter_relevant_events(events)
    passive = relevant.where(F.col("event_type").isin("Watch", "Fork")).groupBy("org_login").agg(
        F.count(F.lit(1)).alias("passive_count"))
    active = relevant.where(~F.col("event_type").isin("Watch", "Fork")).groupBy("org_login").agg(
        F.count(F.lit(1)).alias("active_count"))
    joined = passive.join(active, "org_login", "full_outer").fillna(0)
    expected = sorted(tuple(r) for r in joined.select("org_login", "passive_count", "active_count").collect())
    assert sorted(tuple(r) for r in S.org_activity_totals(events).collect()) == expected


def test_classes_sum_to_total(events):
    from orgpulse.operators.profile import profile

    row = profile(events).first()
    assert row.passive_count + row.active_count + row.discarded_count == row.total_events


def test_flagship_plan_shape(events):
    board = S.leaderboard(S.org_avg_hype_index(S.score_repositories(events)), S.AVG)
    plan = board._jdf.queryExecution().executedPlan().toString()
    # hash exchange per aggregation level and one range exchange for the sort
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Exchange rangepartitioning") == 1
    assert "ReadSchema: struct<value:string>" in plan
