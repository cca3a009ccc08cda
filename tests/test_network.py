"""Core, influence and payload fields, on stored lines against plain Python."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from orgpulse.operators import network
from orgpulse.operators.payloads import payload_drift
from orgpulse.plans import reports

from .plain_events import ACTIVE, PASSIVE, hour_of, plain_events


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def events(folder):
    return plain_events(folder)


def _by_peeling(links):
    """Core numbers by removing the node with the fewest links again and again."""
    near = defaultdict(set)
    for person, repo in links:
        near["person", person].add(("repo", repo))
        near["repo", repo].add(("person", person))
    core, k = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = core[node] = max(k, len(near[node]))
        for other in near.pop(node):
            near[other].discard(node)
    return core


def test_core_numbers_match_peeling(spark, folder, events):
    links = {(e["actor"], e["repo"]) for e in events
             if e["type"] in ACTIVE and e["actor"] and e["repo"] and not e["actor"].endswith("[bot]")}
    core = _by_peeling(links)
    found = {r.actor_login: (r.repositories, r.core_number) for r in reports.contributor_core(spark, folder).collect()}
    assert found == {p: (sum(a == p for a, _ in links), core["person", p]) for p, _ in links}


def test_a_dense_group_is_the_core(spark):
    # Made-up people: four work on the same four repositories, one on many others alone.
    pairs = [(p, r) for p in "abcd" for r in "wxyz"] + [("e", f"own{i}") for i in range(9)] + [("e", "w"), ("f", "x"), ("f", "y")]
    events = spark.createDataFrame([("Push", p, r) for p, r in pairs * 2], "event_type string, actor_login string, repo_name string")
    found = {r.actor_login: r.core_number for r in network.contributor_core(events).collect()}
    assert found == {**dict.fromkeys("abcd", 4), "e": 1, "f": 2}
    assert network.contributor_core(events.limit(0)).count() == 0


def test_influence_matches_repeated_multiplication(spark, folder, events):
    named = [e for e in events if e["actor"] and e["repo"] and e["type"] in PASSIVE | ACTIVE]
    nodes = sorted({("p", e["actor"]) for e in named} | {("r", e["repo"]) for e in named})
    place = {n: i for i, n in enumerate(nodes)}
    passes = np.zeros((len(nodes), len(nodes)))
    for e in named:
        p, r = place["p", e["actor"]], place["r", e["repo"]]
        if e["type"] in PASSIVE:
            passes[r, p] = 1
        else:
            passes[p, r] = 1
    watchers = passes.sum(1)
    given = passes.sum(0)
    passes = np.where(given > 0, passes / np.maximum(given, 1), 1 / len(nodes))
    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        score = 0.15 / len(nodes) + 0.85 * passes @ score
    found = {r.repo_name: r for r in reports.repo_influence(spark, folder).collect()}
    assert {n for kind, n in nodes if kind == "r"} == set(found)
    for name, row in found.items():
        assert row.influence == pytest.approx(score[place["r", name]], rel=1e-3)
        assert row.watchers == watchers[place["r", name]]


def test_repeated_steps_of_influence_carry_numbers_only(spark, folder, monkeypatch):
    kept, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda rows: kept.append(dict(rows.dtypes)) or checkpoint(rows))
    reports.repo_influence(spark, folder)
    assert "string" not in kept[-1].values()


def _values(path, value):
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from _value(f"{path}.{name}" if path else name, inner)
    elif isinstance(value, list):
        for inner in value:
            yield from _value(path + "[]", inner)


def _value(path, value):
    kind = "null" if value is None else "boolean" if isinstance(value, bool) else "number" if isinstance(value, (int, float)) else "string" if isinstance(value, str) else "object" if isinstance(value, dict) else "array"
    yield path, kind
    yield from _values(path, value)


def test_payload_fields_match_a_look_at_every_file(spark, folder, events):
    counts, files, with_payload = defaultdict(int), defaultdict(set), defaultdict(set)
    for e in events:
        if isinstance(e["payload"], dict):
            at = hour_of(e["file"])
            with_payload[e["type"]].add(at)
            for path, kind in set(_values("", e["payload"])):
                counts[e["type"], path, kind] += 1
                files[e["type"], path, kind].add((at, e["file"]))
    expected = []
    for (kind, path, value_type), n in counts.items():
        first, last = min(files[kind, path, value_type]), max(files[kind, path, value_type])
        others = {t: min(f) for (k, p, t), f in files.items() if (k, p) == (kind, path)}
        change = None
        if min(with_payload[kind]) < first[0] and min(others.values()) >= first:
            change = "new_field"
        elif value_type != "null" and any(t not in ("null", value_type) and f < first for t, f in others.items()):
            change = "new_type"
        expected.append((kind, path, value_type, n, first[1], last[1], change))
    assert sorted(map(tuple, reports.payload_drift(spark, folder).collect()), key=repr) == sorted(expected, key=repr)


def test_a_field_that_changes_its_type(spark):
    rows = [("Push", f"2024-01-01-{h}.json.gz", p) for h, p in [
        (9, '{"a":1}'), (10, '{"a":null,"b":[{"c":true},{"c":"x"},[]]}'), (11, '{"a":"x","b":[]}'), (2, "{}"), (1, None)]]
    found = payload_drift(spark.createDataFrame(rows, "event_type string, file_name string, payload string")).collect()
    assert {(r.field_path, r.value_type): (r.event_count, r.first_file[11:-8], r.change) for r in found} == {
        ("a", "number"): (1, "9", "new_field"), ("a", "null"): (1, "10", None), ("a", "string"): (1, "11", "new_type"),
        ("b", "array"): (2, "10", "new_field"), ("b[]", "object"): (1, "10", "new_field"), ("b[]", "array"): (1, "10", "new_field"),
        ("b[].c", "boolean"): (1, "10", "new_field"), ("b[].c", "string"): (1, "10", "new_field"),
    }
