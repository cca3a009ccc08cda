"""Line parsing: which lines are kept, the five event columns, and drop reasons."""

from pyspark.sql import functions as F

from orgpulse.operators.events import (
    classify_events,
    drop_malformed,
    filter_relevant_events,
    parse_events,
    parse_lines_with_status,
    quarantine_bad_lines,
    with_event_date,
)

# Made-up archive lines covering the parser's edge cases: (line, expected).
# expected is None for a dropped line (with its reason), else the five columns.
EDGE_LINES = [
    ('{"id":"1","type":"PushEvent","org":{"login":"a"},"repo":{"name":"a/x"},'
     '"created_at":"2024-01-01T00:00:00Z","payload":{"n":[1]}}',
     ("1", "Push", "a", "a/x", "2024-01-01T00:00:00Z")),
    ('{"id":"2","type":"WatchEvent","repo":{"name":"u/y"}}', ("2", "Watch", "NO_ORG", "u/y", "")),
    ('{"id":"3","org":null,"repo":null}', ("3", "", "NO_ORG", "", "")),
    ('{"id":"4","org":{},"repo":{}}', ("4", "", "NO_ORG", "", "")),
    ("{}", ("", "", "NO_ORG", "", "")),
    ('{"id":"6","org":{"login":""}}', ("6", "", "", "", "")),
    ('{"id":7,"type":"Push"}', ("7", "Push", "NO_ORG", "", "")),
    ('{"id":"8","org":{"login":null}}', ("8", "", "NO_ORG", "", "")),
    ('{"id":"9","type":null}', ("9", "", "NO_ORG", "", "")),
    ('{"id":"10","type":"PushEventXEvent"}', ("10", "PushEventX", "NO_ORG", "", "")),
    ('{"id":"11","org":"a","type":"ForkEvent","repo":{"name":"a/x"}}', "bad_shape"),
    ('{"id":"12","type":"PushEvent"', "not_json"),
    ("not json", "not_json"),
    ("", "empty"),
    ("null", "not_object"),
    ("[1,2]", "not_object"),
    ('{"id":"18","org":{"login":{"k":1}}}', ("18", "", '{"k":1}', "", "")),
    ('[{"id":"19"}]', "not_object"),
    ("{'id':'20'}", "not_json"),
    ('{"id":"21","id":"22"}', ("22", "", "NO_ORG", "", "")),
    ("42", "not_object"),
    ('{"id":"23","payload":{"a":tru}}', "not_json"),
    ('  {"id":"24"}', ("24", "", "NO_ORG", "", "")),
    ("   ", "empty"),
    ('{"id":"26"}\r', ("26", "", "NO_ORG", "", "")),
    ('{"id":"27","repo":5}', "bad_shape"),
    ('"text"', "not_object"),
    ('{"id":"29","x":NaN}', "not_json"),
    ("<html><head><title>502 Bad Gateway</title></head></html>", "not_json"),
    ('{"id":"31","type":"Issues","created_at":"2024-01-01T23:00:00-05:00"}',
     ("31", "Issues", "NO_ORG", "", "2024-01-01T23:00:00-05:00")),
    # Lines that close what surrounds them and go on, in several ways.
    ('{"id":"1"}],"x":[1', "not_json"),
    ('{"id":"2"}],"end":true} trailing junk', "not_json"),
    ('{"id":"7"}],"events":[{"id":"8"}', "not_json"),
    ('{"id":"7"}]],"events":[[{"id":"8"}', "not_json"),
    ('{"id":"7"}],[{"id":"8"}', "not_json"),
    ('{"id":"7"}]],"events":[[{"id":"x"}],[{"id":"8"}],[{"id":"x"}]]} junk', "not_json"),
    ('{"id":"7"}],[{"id":"8"}]] junk', "not_json"),
    ('{"id":"7"},{"id":"8"}', "not_json"),
    ('{"id":"7"} {"id":"8"}', "not_json"),
    ('{"id":"7"},"line":{"id":"8"}', "not_json"),
    ('{"id":"32","payload":[[1], [[2]] ,3]}', ("32", "", "NO_ORG", "", "")),
]


def _lines(spark):
    rows = [("f.json.gz", i, line) for i, (line, _) in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_kept_lines_and_fields(spark):
    got = {r.line_no: tuple(r)[2:] for r in parse_events(_lines(spark)).collect()}
    expected = {i: e for i, (_, e) in enumerate(EDGE_LINES) if isinstance(e, tuple)}
    assert got == expected


def test_drop_reasons(spark):
    got = {r.line_no: r.reason for r in quarantine_bad_lines(_lines(spark)).collect()}
    expected = {i: e for i, (_, e) in enumerate(EDGE_LINES) if isinstance(e, str)}
    assert got == expected


def test_kept_and_quarantined_partition_the_lines(spark):
    lines = _lines(spark)
    kept = {r.line_no for r in drop_malformed(lines).collect()}
    dropped = {r.line_no for r in quarantine_bad_lines(lines).collect()}
    assert kept.isdisjoint(dropped) and kept | dropped == set(range(len(EDGE_LINES)))
    values = {r.line_no: r.value for r in drop_malformed(lines).collect()}
    assert all(values[i] == EDGE_LINES[i][0] for i in kept)


def test_status_view_agrees_with_parse(spark):
    lines = _lines(spark)
    status = parse_lines_with_status(lines)
    kept = {r.line_no for r in status.where("is_event").collect()}
    assert kept == {r.line_no for r in parse_events(lines).collect()}
    assert status.where("NOT is_event AND event_id IS NOT NULL").count() == 0


def test_repeated_lines_are_kept(spark):
    line = EDGE_LINES[0][0]
    lines = spark.createDataFrame([("a", 1, line), ("a", 2, line), ("b", 1, line)], "file_name string, line_no long, value string")
    assert parse_events(lines).count() == 3


def test_classes_and_indicators(spark):
    events = classify_events(parse_events(_lines(spark)))
    rows = {r.event_type: (r.event_class, r.is_passive, r.is_active) for r in events.collect()}
    assert rows["Push"] == ("active", 0, 1)
    assert rows["Watch"] == ("passive", 1, 0)
    assert rows["Issues"] == ("active", 0, 1)
    assert rows[""] == ("discarded", 0, 0)
    assert rows["PushEventX"] == ("discarded", 0, 0)
    relevant = {r.event_type for r in filter_relevant_events(parse_events(_lines(spark))).collect()}
    assert relevant == {"Push", "Watch", "Issues"}


def test_event_date_is_a_text_prefix(spark):
    rows = {r.event_id: r.event_date for r in with_event_date(parse_events(_lines(spark))).collect()}
    assert rows["31"] == "2024-01-01"
    assert rows["1"] == "2024-01-01"
    assert rows["2"] == ""


def test_one_json_decoder_in_plan(spark):
    events = parse_events(_lines(spark)).where(F.col("org_login") != "x").groupBy("event_type").count()
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
