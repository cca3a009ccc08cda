"""Reports on people and the cleaned leaderboard, with results worked out by hand."""

import json

from orgpulse.operators import people
from orgpulse.operators.events import parse_actor_events
from orgpulse.operators.timeline import rank_volatility
from orgpulse.plans.jobs import clean_hype

FILE = "2024-01-01-%d.json.gz"


def _lines(spark, events):
    """Made-up archive lines from (id, type, repository, actor, minute, hour of the file)."""
    rows = []
    for n, (event_id, kind, repo, actor, minute, hour) in enumerate(events):
        line = {"id": event_id, "type": f"{kind}Event", "org": {"login": repo[0]}, "repo": {"name": repo},
                "created_at": f"2024-01-01T00:{minute:02d}:00Z" if minute is not None else "", "actor": actor}
        rows.append((FILE % hour, n, json.dumps(line)))
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def _who(login):
    return {"login": login}


def test_attention_conversion(spark):
    lines = _lines(spark, [
        ("1", "Watch", "a/x", _who("ann"), 1, 0), ("2", "Push", "a/x", _who("ann"), 4, 0),
        ("3", "Fork", "a/x", _who("bob"), 5, 0), ("4", "Push", "a/x", _who("bob"), 5, 0),
        ("5", "Watch", "a/x", _who("cy"), None, 0), ("6", "Push", "a/x", _who("dee"), 1, 0),
        ("7", "Watch", "a/x", "no object", 1, 0), ("8", "Watch", "a/x", _who(None), 1, 0),
        ("11", "Watch", "a/x", '{"login":"zed"}', 1, 0), ("12", "Watch", "a/x", _who(5), 1, 0),
        ("9", "Push", "a/y", _who("ann"), 9, 0), ("10", "Watch", "b/x", _who("ann"), 9, 0),
    ])
    got = people.attention_conversion(parse_actor_events(lines)).collect()
    assert sorted(map(tuple, got)) == [("a", "a/x", 2, 3, 1, 0.5, 180.0), ("b", "b/x", 1, 0, 0, 0.0, None)]


def test_actors_and_payloads_that_are_no_plain_objects(spark):
    lines = [
        '{"actor":{"login":"a","login":"b"},"payload":{"x":1,"x":2}}', '{"actor":"{\\"login\\":\\"c\\"}","payload":"{}"}',
        '{"actor":"\\u007b\\"login\\":\\"c\\"}","payload":[1]}', '{"actor":{"login":"d"},"payload":{"t":"{"}}',
        '{"actor":{"login":7}}', '{"actor":{"login":null},"payload":null}', '{"actor":{"login":"7"},"payload":{}}',
    ]
    events = parse_actor_events(spark.createDataFrame([(v,) for v in lines], "value string"), with_payload=True).collect()
    assert [r.actor_login for r in events] == ["b", "", "", "d", "", "", "7"]
    assert [r.payload is not None for r in events] == [True, False, False, True, False, False, True]


def test_contributor_concentration(spark):
    made = {"a/x": {"ann": 3, "bob": 2, "cy": 1, "robot[bot]": 50}, "b/x": {"ann": 1, "bob": 1, "cy": 1, "dee": 1, "eve": 1}}
    made["c/x"] = {"robot[bot]": 2, "": 3}
    events = [("", "Push", repo, _who(who), 1, 0) for repo, by in made.items() for who, n in by.items() for _ in range(n)]
    got = people.contributor_concentration(parse_actor_events(_lines(spark, events))).collect()
    assert sorted(map(tuple, got)) == [("a", 6, 3, 0.5, 1), ("b", 5, 5, 0.2, 3)]


def test_hollow_attention(spark):
    lines = _lines(spark, [
        ("1", "Watch", "a/x", _who("once"), 1, 0), ("1", "Watch", "a/x", _who("once"), 1, 0),
        ("2", "Watch", "a/x", _who("twice"), 1, 0), ("3", "Member", "b/x", _who("twice"), 1, 0),
        ("", "Fork", "a/x", _who("blank"), 1, 0), ("", "Fork", "b/y", _who("blanks"), 1, 0),
        ("", "Fork", "b/y", _who("blanks"), 1, 0),
    ])
    got = people.hollow_attention(parse_actor_events(lines)).collect()
    assert sorted(map(tuple, got)) == [("a", "a/x", 3, 2, 2 / 3), ("b", "b/y", 1, 0, 0.0)]


def test_clean_hype(spark, scratch):
    lines = _lines(spark, [
        ("1", "Watch", "a/x", _who("star[bot]"), 1, 0), ("2", "Watch", "a/x", _who("ann"), 1, 0),
        ("3", "Watch", "b/x", _who("ann"), 1, 10), ("3", "Watch", "b/x", _who("ann"), 1, 2),
        ("3", "Watch", "b/x", _who("ann"), 1, 10), ("4", "Watch", "c/x", _who("star[bot]"), 1, 0),
    ])
    lines = lines.unionAll(lines.where("line_no = 3"))  # a repeated row is a repeated event
    got = {r.org_login: tuple(r)[1:] for r in clean_hype(spark, lines, f"{scratch}/csv").collect()}
    assert got == {"a": (2.0, 1.0, 2, 1, 1, 0), "b": (4.0, 1.0, 1, 1, 0, 3), "c": (1.0, None, 3, None, 1, 0)}
    assert [r.value for r in spark.read.text(f"{scratch}/csv").collect()] == ["org_login,avg_repo_hype_index", "a,1.0", "b,1.0"]


def test_rank_volatility(spark):
    lines = _lines(spark, [
        ("1", "Watch", "a/x", _who("ann"), 1, 0), ("2", "Push", "b/x", _who("ann"), 1, 0),
        ("3", "Watch", "b/x", _who("ann"), 1, 2), ("4", "Watch", "b/x", _who("ann"), 1, 10),
        ("5", "Watch", "b/x", _who("ann"), 1, 10), ("6", "Watch", "c/x", _who("ann"), 1, 10),
    ])
    # Ranks after the three files: a 1, 1, 2 and b 2, 2, 1; c comes with the last one.
    got = sorted(map(tuple, rank_volatility(parse_actor_events(lines), lines.select("file_name")).collect()))
    assert got == [("a", 2, 1, 1, 1), ("b", 2, 1, 1, 1), ("c", 0, 0, 0, 0)]
