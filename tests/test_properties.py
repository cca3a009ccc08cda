"""Property tests: random event logs scored by Spark and by exact brute force."""

from collections import defaultdict
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orgpulse.operators import profile as P
from orgpulse.operators import scoring as S
from orgpulse.operators.events import parse_events

from .conftest import event_line

PASSIVE = {"Watch", "Fork"}
ACTIVE = {"Push", "Issues", "PullRequest"}

# Made-up events: (org or None for a personal repository, repo, type).
EVENT = st.tuples(
    st.sampled_from(["acme", "beta", "Acme", None]),
    st.sampled_from(["r1", "r2", "r3"]),
    st.sampled_from(["Watch", "Fork", "Push", "Issues", "PullRequest", "Member", "Public"]),
)


def brute_force(events):
    counts = defaultdict(lambda: [0, 0])
    for org, repo, t in events:
        key = (org or "NO_ORG", f"{org or 'user'}/{repo}")
        if t in PASSIVE:
            counts[key][0] += 1
        elif t in ACTIVE:
            counts[key][1] += 1
    per_org = defaultdict(list)
    for (org, _), (p, a) in counts.items():
        if p or a:
            per_org[org].append(Fraction(p, a + 1))
    return {org: (sum(v) / len(v), max(v), len(v)) for org, v in per_org.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, max_size=40), st.integers(min_value=1, max_value=5))
def test_scores_match_brute_force(spark, events, parts):
    rows = [("f.json.gz", i, event_line(i, t, org, f"{org or 'user'}/{repo}")) for i, (org, repo, t) in enumerate(events)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string").repartition(parts)
    parsed = parse_events(lines)
    got = {r.org_login: (r[S.AVG], r[S.MAX], r.repo_count) for r in S.org_hype_scores(S.score_repositories(parsed)).collect()}
    expected = brute_force(events)
    assert set(got) == set(expected)
    for org, (mean, mx, n) in expected.items():
        assert abs(got[org][0] - float(mean)) <= 1e-15 and got[org][1] == float(mx) and got[org][2] == n
        assert got[org][0] <= got[org][1]
    profile = P.profile(parsed).first()
    assert profile.total_events == len(events)
    assert profile.passive_count + profile.active_count + profile.discarded_count == len(events)
    board = [r.org_login for r in S.leaderboard(S.org_avg_hype_index(S.score_repositories(parsed)), S.AVG).collect()]
    assert board == sorted(expected, key=lambda o: (-expected[o][0], o))
