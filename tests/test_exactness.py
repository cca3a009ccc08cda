"""Inputs that are easily misread: glued lines, odd names, tiny means, missing files."""

import os

import pytest

from orgpulse.operators.approximate import approx_distinct_orgs
from orgpulse.operators.events import parse_events, quarantine_bad_lines
from orgpulse.operators.scoring import org_hype_scores, repo_hype_index
from orgpulse.plans.jobs import AVG_CSV_SCHEMA, run_hype_job
from orgpulse.sources.archive import scan_archive
from orgpulse.sources.leaderboard_csv import read_ranked_csv, write_ranked_csv

from .conftest import event_line, write_gz


def test_a_line_holds_exactly_one_object(spark):
    # Deliberately damaged lines, made up for this test.
    bad = ['{"id":"17"} tail', '{"id":"1"}{"id":"2"}', '{"id":"1"}}', '{"id":"1"},{"id":"2"}', '{"id":"1"}]}']
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate([*bad, ' {"id":"3"} '])], "file_name string, line_no long, value string")
    assert [r.event_id for r in parse_events(lines).collect()] == ["3"]
    assert {r.line_no: r.reason for r in quarantine_bad_lines(lines).collect()} == {i: "not_json" for i in range(len(bad))}
    plan = parse_events(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("passive, active", [(1, 83), (3, 0), (2, 6)])
def test_mean_of_one_repository_is_its_index(spark, passive, active):
    counts = spark.createDataFrame([("o", "o/r", passive, active)], "org_login string, repo_name string, passive_count long, active_count long")
    row = org_hype_scores(repo_hype_index(counts)).first()
    assert row.avg_repo_hype_index == row.max_repo_hype_index == passive / (active + 1)


def test_awkward_names_survive_the_export(spark, scratch):
    names = [" lead", "trail ", "new\nline", 'a "quoted" one', "back\\slash", "comma,", '\\"', "plain"]
    rows = spark.createDataFrame([(n, float(-i)) for i, n in enumerate(names)], AVG_CSV_SCHEMA)
    write_ranked_csv(rows, f"{scratch}/out", [rows.avg_repo_hype_index.desc()])
    back = read_ranked_csv(spark, f"{scratch}/out", AVG_CSV_SCHEMA).orderBy("position").collect()
    assert [r.org_login for r in back] == names


def test_only_missing_paths_of_a_list_are_left_out(spark, scratch):
    there = write_gz(scratch, "2024-01-01-0.json.gz", [event_line(1, "Push", "o", "o/r")])
    assert scan_archive(spark, [f"{scratch}/missing.json.gz", there]).count() == 1


def test_mistyped_input_leaves_the_earlier_export(spark, scratch):
    write_gz(scratch, "2024-01-01-0.json.gz", [event_line(1, "Watch", "o", "o/r")])
    run_hype_job(spark, f"{scratch}/*.gz", f"{scratch}/out", "avg")
    before = sorted(os.listdir(f"{scratch}/out"))
    with pytest.raises(FileNotFoundError):
        run_hype_job(spark, f"{scratch}/typo/*.gz", f"{scratch}/out", "avg")
    assert sorted(os.listdir(f"{scratch}/out")) == before


def test_estimate_counts_the_empty_text(spark):
    events = spark.createDataFrame([("",), ("a",), ("b",), ("a",)], "org_login string")
    assert approx_distinct_orgs(events).first()[0] == 3
