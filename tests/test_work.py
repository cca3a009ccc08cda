"""Turnaround, commit words and restored organisations, by hand and against plain Python."""

import json
import math
import statistics
from collections import Counter, defaultdict

import pytest
import regex

from orgpulse.model import NO_ORG
from orgpulse.operators import work
from orgpulse.operators.events import parse_actor_events, parse_events
from orgpulse.operators.quality import restore_organisations
from orgpulse.plans import jobs, reports

from .plain_events import ACTIVE, PASSIVE, plain_events


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def events(folder):
    return plain_events(folder)


def _events(spark, rows):
    """Made-up events from (type, organisation, payload, second)."""
    lines = [
        (json.dumps({"type": f"{kind}Event", "org": {"login": org}, "repo": {"name": "r"}, "payload": payload,
                     "created_at": f"2024-01-01T00:00:{at:02d}Z"}),)
        for kind, org, payload, at in rows
    ]
    return parse_actor_events(spark.createDataFrame(lines, "value string"), with_payload=True)


def test_turnaround_by_hand(spark):
    step = lambda action, number: {"action": action, "number": number}
    found = work.issue_turnaround(_events(spark, [
        ("Issues", "a", step("closed", 1), 1), ("Issues", "a", step("opened", 1), 5),
        ("Issues", "a", step("closed", 1), 9), ("Issues", "a", step("closed", 1), 30),
        ("PullRequest", "a", step("opened", 1), 0), ("PullRequest", "a", step("closed", 1), 7),
        ("PullRequest", "a", step("opened", 2), 0), ("PullRequest", "a", step("opened", 2), 0),
        ("Issues", "b", step("opened", 3), 0), ("Issues", "c", step("closed", 4), 0),
        ("Issues", "d", step("opened", "5"), 0), ("Issues", "d", step("opened", None), 0),
        ("Issues", "d", step("opened", 1.5), 0), ("Issues", "d", step(1, 6), 0), ("Issues", "d", None, 0),
    ])).collect()
    assert sorted(map(tuple, found)) == [("a", 3, 2, 5.5), ("b", 1, 0, None)]


def test_turnaround_of_stored_lines(spark, folder, events):
    items = defaultdict(lambda: defaultdict(set))
    for e in events:
        p = e["payload"]
        if e["type"] in ("Issues", "PullRequest") and e["at"] and isinstance(p, dict) and type(p.get("number")) is int:
            items[e["org"], e["repo"], e["type"], p["number"]][p.get("action")].add(e["at"])
    took = defaultdict(list)
    for (org, *_), steps in items.items():
        if steps["opened"]:
            start = min(steps["opened"])
            ends = [t for t in steps["closed"] if t >= start]
            took[org].append((min(ends) - start).total_seconds() if ends else None)
    want = {}
    for org, times in took.items():
        closed = [t for t in times if t is not None]
        want[org] = (len(times), len(closed), statistics.median(closed) if closed else None)
    assert want and {r[0]: tuple(r[1:]) for r in reports.issue_turnaround(spark, folder).collect()} == want


def test_commit_words_by_hand(spark):
    commit = lambda sha, message: {"sha": sha, "message": message}
    found = work.commit_terms(_events(spark, [
        ("Push", "a", {"commits": [commit("1", "Fix über-fix 42"), commit("1", "Fix über-fix 42"), commit("2", "the")]}, 0),
        ("Push", "a", {"commits": [commit("1", "Fix über-fix 42"), {"message": "x"}, commit(None, "x"), {"sha": "3"}, 5]}, 1),
        ("Push", "b", {"commits": [commit("1", "THE end"), commit("4", 7)]}, 0),
        ("Push", "c", {"commits": "no list"}, 0), ("Push", "c", None, 0), ("Issues", "c", {"commits": [commit("1", "y")]}, 0),
    ]), k=3).collect()
    one = math.log(2)
    assert sorted((r.org_login, r.position, r.word, r.uses, round(r.score, 9)) for r in found) == [
        ("a", 1, "fix", 2, round(2 * one, 9)), ("a", 2, "x", 1, round(one, 9)), ("a", 3, "über", 1, round(one, 9)),
        ("b", 1, "end", 1, round(one, 9)), ("b", 2, "the", 1, 0.0),
    ]


def test_commit_words_of_stored_lines(spark, folder, events):
    commits = defaultdict(set)
    for e in events:
        if e["type"] == "Push" and isinstance(e["payload"], dict):
            for c in e["payload"].get("commits") or []:
                if isinstance(c.get("message"), str):
                    commits[e["org"]].add((c.get("sha"), c["message"]))
    uses = {org: Counter(w.lower() for _, m in found for w in regex.findall(r"[\p{L}\p{M}]+", m)) for org, found in commits.items()}
    uses = {org: c for org, c in uses.items() if c}
    users = Counter(w for c in uses.values() for w in c)
    want = set()
    for org, c in uses.items():
        scores = sorted((-round(n * math.log(len(uses) / users[w]), 9), w, n) for w, n in c.items())
        want |= {(org, i, w, n) for i, (_, w, n) in enumerate(scores[:10], 1)}
    assert want and {tuple(r[:4]) for r in reports.org_commit_terms(spark, folder).collect()} == want


def test_restored_organisations_of_stored_lines(spark, folder, events, scratch):
    owners = defaultdict(set)
    for e in events:
        if e["repo"] and e["org"] not in ("", NO_ORG):
            owners[e["repo"]].add(e["org"])
    counts, restored = defaultdict(lambda: [0, 0]), Counter()
    for e in events:
        if e["type"] in PASSIVE | ACTIVE:
            org = e["org"]
            if org == NO_ORG and len(owners[e["repo"]]) == 1:
                (org,) = owners[e["repo"]]
                restored[org] += 1
            counts[org, e["repo"]][e["type"] in ACTIVE] += 1
    indexes = defaultdict(list)
    for (org, _), (passive, active) in counts.items():
        indexes[org].append(passive / (active + 1))
    found = {r.org_login: r for r in jobs.restore_org_job(spark, folder, scratch).collect()}
    assert {org: r.restored_events for org, r in found.items()} == {org: restored[org] for org in indexes}
    assert all(found[org].avg_repo_hype_index == pytest.approx(statistics.mean(i)) for org, i in indexes.items())
    table = spark.read.parquet(f"{scratch}/events")
    assert table.count() == len(events)
    assert restore_organisations(table.drop("restored")).where("restored").count() == 0
    exported = spark.read.option("header", True).csv(f"{scratch}/leaderboard")
    assert exported.count() == len(indexes)


def test_organisations_are_restored_only_where_all_agree(spark):
    line = lambda org, repo: (json.dumps({"type": "PushEvent", "org": {"login": org} if org is not None else None, "repo": {"name": repo}}),)
    rows = [("a", "x"), (None, "x"), ("", "x"), ("a", "y"), ("b", "y"), (None, "y"), ("a", ""), (None, ""), (None, "z")]
    lines = spark.createDataFrame([line(*r) for r in rows], "value string")
    found = restore_organisations(parse_events(lines)).select("org_login", "repo_name", "restored").collect()
    assert sorted(map(tuple, found)) == sorted(
        (org or ("a" if repo == "x" and org is None else "" if org == "" else NO_ORG), repo, org is None and repo == "x")
        for org, repo in rows
    )
