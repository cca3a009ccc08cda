"""Reports on attention and people, on made-up lines by hand and on stored ones against plain Python."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from orgpulse.operators import attention
from orgpulse.operators.events import parse_actor_events
from orgpulse.plans import reports

from .plain_events import ACTIVE, PASSIVE, hour_of, plain_events


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def events(folder):
    return plain_events(folder)


def _rows(found):
    return sorted(map(tuple, found.collect()), key=repr)


def _lines(spark, events):
    """Made-up lines from (type, repository, actor, time, release tag)."""
    lines = [
        json.dumps({"id": str(i), "type": f"{kind}Event", "repo": {"name": repo}, "created_at": f"2024-01-01T{at}Z",
                    "org": {"login": repo[:1]}, "actor": {"login": actor}, "payload": {"release": {"tag_name": tag}}})
        for i, (kind, repo, actor, at, tag) in enumerate(events)
    ]
    return spark.createDataFrame([("2024-01-01-0.json.gz", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")


def test_stars_belong_to_the_latest_release(spark):
    lines = _lines(spark, [
        ("Watch", "a/x", "ann", "00:10:00", None), ("Release", "a/x", "me", "00:30:00", "v2"), ("Release", "a/x", "me", "00:30:00", "v1"),
        ("Watch", "a/x", "bob", "00:30:00", None), ("Watch", "a/x", "bob", "00:40:00", None), ("Watch", "a/x", "cy", "03:00:00", None),
        ("Release", "a/x", "me", "05:00:00", 7), ("Watch", "a/x", "", "05:01:00", None), ("Watch", "", "ann", "05:01:00", None),
    ])
    t = lambda h, m: datetime(2024, 1, 1, h, m)
    assert _rows(attention.release_attention(parse_actor_events(lines, with_payload=True))) == sorted(
        [("a/x", None, None, 1), ("a/x", t(0, 30), "v1", 2), ("a/x", t(5, 0), None, 0)], key=repr
    )


def test_release_attention_matches_a_search_per_star(spark, folder, events):
    releases, stars = defaultdict(set), defaultdict(set)
    for e in events:
        if e["type"] == "Release" and e["repo"] and e["at"]:
            release = e["payload"].get("release") if isinstance(e["payload"], dict) else None
            tag = release.get("tag_name") if isinstance(release, dict) else None
            releases[e["repo"], e["at"]] |= {tag} if isinstance(tag, str) else set()
    for e in events:
        if e["type"] == "Watch" and e["repo"] and e["at"] and e["actor"]:
            before = [at for repo, at in releases if repo == e["repo"] and at <= e["at"]]
            stars[e["repo"], max(before, default=None)].add(e["actor"])
    expected = [(*key, min(releases.get(key) or [None]), len(stars.get(key, ()))) for key in {*releases, *stars}]
    assert _rows(reports.release_attention(spark, folder)) == sorted(expected, key=repr)


def test_sessions_match_a_walk_through_each_day(spark, folder, events):
    made = defaultdict(list)
    for e in events:
        if e["type"] in ACTIVE and e["at"] and e["actor"] and not e["actor"].endswith("[bot]"):
            made[e["actor"]].append((e["at"], e["repo"]))
    expected = []
    for actor, own in made.items():
        session = []
        for at, repo in sorted(own) + [(datetime.max, "")]:
            if session and at - session[-1][0] >= timedelta(minutes=30):
                expected.append((actor, session[0][0], session[-1][0], len(session), len({r for _, r in session})))
                session = []
            session.append((at, repo))
    assert _rows(reports.actor_sessions(spark, folder)) == sorted(expected, key=repr)


def test_half_an_hour_without_work_ends_a_session(spark):
    from orgpulse.operators.people import actor_sessions

    lines = _lines(spark, [
        ("Push", "a/x", "ann", "00:00:00", None), ("Push", "b/x", "ann", "00:29:59", None), ("Push", "a/x", "ann", "00:59:59", None),
        ("Push", "a/x", "robot[bot]", "00:00:00", None), ("Watch", "a/x", "bob", "00:00:00", None),
    ])
    t = lambda m, s: datetime(2024, 1, 1, 0, m, s)
    assert _rows(actor_sessions(parse_actor_events(lines))) == [
        ("ann", t(0, 0), t(29, 59), 2, 2), ("ann", t(59, 59), t(59, 59), 1, 1)
    ]


def test_cube_counts_every_level_anew(spark, folder, events):
    levels = defaultdict(lambda: [0, set(), set()])
    for e in events:
        keys = (e["created"].split("T")[0], e["org"], e["type"])
        for level in range(8):
            total = levels[tuple(k if level >> i & 1 else None for i, k in enumerate(keys))]
            total[0] += 1
            total[1] |= {e["actor"]} - {""}
            total[2].add(e["repo"])
    expected = [(*keys, n, len(people), len(repos)) for keys, (n, people, repos) in levels.items()]
    assert _rows(reports.activity_cube(spark, folder)) == sorted(expected, key=repr)


def _audiences(events, key, keep=lambda e: True):
    found = defaultdict(set)
    for e in events:
        if e["type"] in PASSIVE and e["actor"] and e[key] and keep(e):
            found[e[key]].add(e["actor"])
    return found


def test_overlap_of_any_hours_is_exact_for_small_audiences(spark, folder, events):
    for first, last in ((None, None), ("2024-01-01-9.json.gz", "2024-01-02-10.json.gz")):
        inside = lambda e: first is None or hour_of(first) <= hour_of(e["file"]) <= hour_of(last)
        found = _audiences(events, "org", inside)
        expected = [(a, b, len(found[a]), len(found[b]), len(found[a] & found[b])) for a, b in combinations(sorted(found), 2)]
        got = _rows(reports.audience_overlap(spark, folder, first, last))
        assert got == sorted((e for e in expected if e[4]), key=repr) and got


def test_overlap_of_large_audiences_is_near(spark, monkeypatch):
    monkeypatch.setattr(attention, "SUMMARY_SIZE", 1000)
    # Made-up people: a has 0 to 5999, b 3000 to 8999, c the first 50; each file holds a part.
    people = [("a", i) for i in range(6000)] + [("b", i) for i in range(3000, 9000)] + [("c", i) for i in range(50)]
    events = spark.createDataFrame([(f"2024-01-01-{i % 4}.json.gz", org, "Watch", f"p{i}") for org, i in people],
                                   "file_name string, org_login string, event_type string, actor_login string")
    summaries = attention.audience_summaries(events)
    assert max(len(r.people) for r in summaries.collect()) == 1000
    found = {(r.org_a, r.org_b): r for r in attention.audience_overlap(summaries).collect()}
    pair = found["a", "b"]
    assert abs(pair.audience_a - 6000) < 600 and abs(pair.audience_b - 6000) < 600 and abs(pair.shared_people - 3000) < 900
    assert found["a", "c"].audience_b == 50


def test_similar_repositories_match_all_pairs(spark, folder, events):
    found = {r: w for r, w in _audiences(events, "repo").items() if len(w) >= 2}
    expected = []
    for a, b in combinations(sorted(found), 2):
        shared = len(found[a] & found[b])
        if shared and shared / len(found[a] | found[b]) >= 0.2:
            expected.append((a, b, shared, shared / len(found[a] | found[b])))
    assert _rows(reports.similar_repos(spark, folder)) == sorted(expected, key=repr) and expected
