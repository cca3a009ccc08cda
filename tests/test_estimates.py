"""Sketch-based estimates stay within their stated error bounds."""

import math

import pytest


from orgpulse.operators import approximate as A
from orgpulse.operators import profile as P
from orgpulse.operators import scoring as S
from orgpulse.operators.events import filter_relevant_events, parse_events


@pytest.fixture(params=["sf0.01", "sf0.1"])
def scale(request):
    return request.param


def _events(spark, data_root, scale):
    return parse_events(spark.read.parquet(f"{data_root}/{scale}/archive_lines.parquet"))


def _rank_ok(values, v, q, n):
    e = max(1, math.ceil(0.01 * n))
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    target = math.ceil(q * n)
    return below <= target + e and at_most >= target - e and v in values


def test_distinct_estimates(spark, data_root, scale):
    ev = _events(spark, data_root, scale)
    exact = P.profile(ev).first()
    assert abs(A.approx_distinct_orgs(ev).first()[0] - exact.org_count) <= 0.05 * exact.org_count
    assert abs(A.approx_distinct_repos(ev).first()[0] - exact.repo_count) <= 0.05 * exact.repo_count


def test_repos_per_org(spark, data_root, scale):
    ev = _events(spark, data_root, scale)
    exact = {r.org_login: r.repo_count for r in S.org_hype_summary(S.score_repositories(ev)).collect()}
    est = {r.org_login: r.repo_count_estimate for r in A.approx_repos_per_org(filter_relevant_events(ev)).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= max(0.05 * exact[k], 1) for k in exact)


def test_median_and_quantiles(spark, data_root, scale):
    ev = _events(spark, data_root, scale)
    scored = S.score_repositories(ev)
    values = {}
    for r in scored.collect():
        values.setdefault(r.org_login, []).append(r.repo_hype_index)
    for r in A.approx_median_repo_hype(scored).collect():
        vs = values[r.org_login]
        assert _rank_ok(vs, r.median_repo_hype_index, 0.5, len(vs))
    per_repo = P.events_per_repo(ev)
    counts = [r.event_count for r in per_repo.collect()]
    for r in A.approx_events_per_repo_quantiles(per_repo).collect():
        assert _rank_ok(counts, r.event_count, r.quantile, len(counts))


def test_heavy_hitters(spark, data_root, scale):
    ev = _events(spark, data_root, scale)
    exact = {r.repo_name: r.event_count for r in P.events_per_repo(ev).collect()}
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = A.approx_top_repos(ev, 10).collect()
    assert len(got) == 10
    for r in got:
        assert abs(r.event_count_estimate - exact[r.repo_name]) <= 0.001 * n
        assert exact[r.repo_name] >= c10 - 0.002 * n
    names = {r.repo_name for r in got}
    assert all(k in names for k, c in exact.items() if c > c10 + 0.002 * n)
