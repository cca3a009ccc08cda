"""Archive files, hour ranges, the CSV export and the end-to-end hype job."""

import os
from datetime import datetime

import pytest

from orgpulse.plans.jobs import run_hype_job, validate_metric
from orgpulse.sources.archive import hour_file_patterns, scan_archive, scan_hour_range
from orgpulse.sources.leaderboard_csv import read_ranked_csv, write_ranked_csv
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .conftest import golden_lines, write_gz


def test_hour_names_are_numeric():
    names = hour_file_patterns(datetime(2024, 1, 1, 22), datetime(2024, 1, 2, 1))
    assert names == ["2024-01-01-22.json.gz", "2024-01-01-23.json.gz", "2024-01-02-0.json.gz", "2024-01-02-1.json.gz"]


def test_scan_glob_keeps_every_line(spark, scratch):
    # Made-up file contents: repeats, a blank line, padding, a CR inside and CRLF endings.
    write_gz(scratch, "2024-01-01-0.json.gz", ["a", "", "a", " b "])
    write_gz(scratch, "2024-01-01-1.json.gz", ["c\rd", "e"], crlf=True)
    write_gz(scratch, "2024-02-01-0.json.gz", ["feb"])
    rows = sorted(tuple(r) for r in scan_archive(spark, f"{scratch}/2024-01-*.json.gz").collect())
    assert rows == sorted([
        ("2024-01-01-0.json.gz", "a"), ("2024-01-01-0.json.gz", ""), ("2024-01-01-0.json.gz", "a"),
        ("2024-01-01-0.json.gz", " b "), ("2024-01-01-1.json.gz", "c\rd"), ("2024-01-01-1.json.gz", "e"),
    ])


def test_scan_without_matches_is_empty(spark, scratch):
    assert scan_archive(spark, f"{scratch}/2030-*.json.gz").count() == 0


def test_line_numbers(spark, scratch):
    write_gz(scratch, "2024-01-01-0.json.gz", ["x0", "x1", "x2"])
    write_gz(scratch, "2024-01-01-1.json.gz", ["y0", "y1"])
    rows = {(r.file_name, r.value): r.line_no for r in scan_archive(spark, scratch, with_line_numbers=True).collect()}
    assert rows == {
        ("2024-01-01-0.json.gz", "x0"): 0, ("2024-01-01-0.json.gz", "x1"): 1, ("2024-01-01-0.json.gz", "x2"): 2,
        ("2024-01-01-1.json.gz", "y0"): 0, ("2024-01-01-1.json.gz", "y1"): 1,
    }


def test_line_numbers_in_blocks_of_a_plain_file(spark, scratch):
    lines = [f"{i} " + "x" * (i % 50) for i in range(3000)]
    for name in ("2024-01-01-0.json", "2024-01-01-1.json"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = scan_archive(spark, scratch, with_line_numbers=True)
        assert found.rdd.getNumPartitions() > 4
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name in ("2024-01-01-0.json", "2024-01-01-1.json"):
        own = sorted((r.line_no, r.value) for r in rows if r.file_name == name)
        assert [v for _, v in own] == lines
        assert len({n for n, _ in own}) == len(lines)


def test_hour_range_selects_by_number(spark, scratch):
    for h in (1, 2, 3, 10, 11):
        write_gz(scratch, f"2024-01-01-{h}.json.gz", [f"h{h}"])
    got = sorted(r.value for r in scan_hour_range(spark, scratch, datetime(2024, 1, 1, 2), datetime(2024, 1, 1, 10)).collect())
    assert got == ["h10", "h2", "h3"]
    none = scan_hour_range(spark, scratch, datetime(2024, 1, 1, 4), datetime(2024, 1, 1, 9))
    assert none.count() == 0


def test_csv_export_is_one_ordered_file(spark, scratch):
    rows = [("b", 1.0), ("", 0.1), ("a", 1.0), ("c", 1 / 3)]
    df = spark.createDataFrame(rows, "org_login string, score double").repartition(3)
    out = f"{scratch}/csv"
    write_ranked_csv(spark.createDataFrame([("old", 9.0)], "org_login string, score double"), out, ["org_login"])
    write_ranked_csv(df, out, [F.col("score").desc(), "org_login"])
    import os

    data = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(data) == 1
    with open(os.path.join(out, data[0])) as f:
        assert f.readline().strip() == "org_login,score"
    schema = T.StructType([T.StructField("org_login", T.StringType()), T.StructField("score", T.DoubleType())])
    back = [tuple(r) for r in read_ranked_csv(spark, out, schema).orderBy("position").collect()]
    assert back == [(1, "a", 1.0), (2, "b", 1.0), (3, "c", 1 / 3), (4, "", 0.1)]


def _write_golden_archive(folder):
    by_file = {}
    for file_name, _, value in golden_lines():
        by_file.setdefault(file_name, []).append(value)
    for name, values in by_file.items():
        write_gz(folder, name, values + ["{broken"])


def test_hype_job_end_to_end(spark, scratch):
    archive = f"{scratch}/archive"
    import os

    os.makedirs(archive)
    _write_golden_archive(archive)
    both = run_hype_job(spark, f"{archive}/*.json.gz", f"{scratch}/out", "both")
    got = {r.org_login: (r.avg_repo_hype_index, r.max_repo_hype_index, r.repo_count) for r in both.collect()}
    assert got["NO_ORG"] == (1.625, 3.0, 2) and got["quiet"] == (0.0, 0.0, 1)
    schema = T.StructType([T.StructField("org_login", T.StringType()), T.StructField("avg_repo_hype_index", T.DoubleType())])
    avg = [r.org_login for r in read_ranked_csv(spark, f"{scratch}/out/avg", schema).orderBy("position").collect()]
    assert avg == ["NO_ORG", "acme", "beta", "fans", "quiet"]
    single = run_hype_job(spark, f"{archive}/*.json.gz", f"{scratch}/max", "max")
    assert [r.org_login for r in single.collect()] == ["NO_ORG", "acme", "beta", "fans", "quiet"]


def test_unknown_metric_is_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        validate_metric("median")
    with pytest.raises(ValueError):
        run_hype_job(spark, "/nonexistent/path/*.json.gz", "/nonexistent/out", "median")


def test_csv_export_of_empty_leaderboard(spark, scratch):
    import os

    out = f"{scratch}/empty"
    write_ranked_csv(spark.createDataFrame([], "org_login string, score double"), out, ["org_login"])
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as f:
        assert f.read() == "org_login,score\n"


def test_hour_range_across_midnight(spark, scratch):
    # Made-up one-line files on both sides of midnight.
    for name in ("2024-01-01-22.json.gz", "2024-01-01-23.json.gz", "2024-01-02-0.json.gz",
                 "2024-01-02-1.json.gz", "2024-01-02-2.json.gz"):
        write_gz(scratch, name, [name])
    rows = scan_hour_range(spark, scratch, datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)).collect()
    assert sorted(r.value for r in rows) == ["2024-01-01-23.json.gz", "2024-01-02-0.json.gz", "2024-01-02-1.json.gz"]


def test_long_hour_range_is_a_short_pattern(spark, scratch):
    # Made-up one-line files inside and just outside of a range of several months.
    inside = ["2023-12-30-23", "2023-12-31-0", "2023-12-31-23", "2024-01-01-0", "2024-02-29-19", "2024-03-01-5", "2024-03-02-10"]
    outside = ["2023-12-30-22", "2024-03-02-11", "2024-03-03-0", "2024-02-10-24", "2024-02-10-1-copy"]
    for name in inside + outside:
        write_gz(scratch, f"{name}.json.gz", [name])
    first, last = datetime(2023, 12, 30, 23), datetime(2024, 3, 2, 10)
    assert sorted(r.value for r in scan_hour_range(spark, scratch, first, last).collect()) == inside
    assert len(hour_file_patterns(datetime(2014, 1, 1), datetime(2023, 12, 31, 23))) == 120
