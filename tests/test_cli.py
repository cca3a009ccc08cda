"""The batch command line, driven end to end on made-up archive files."""

import os

from orgpulse.plans import cli, jobs
from orgpulse.plans.loads import succeeded_attempts
from orgpulse.sources.event_table import read_event_table, read_quarantine

from .conftest import golden_lines, write_gz


def _archive(folder):
    by_file = {}
    for name, _, value in golden_lines():
        by_file.setdefault(name, []).append(value)
    os.makedirs(folder)
    for name, values in by_file.items():
        # made-up broken line at the end of every file
        write_gz(folder, name, values + ['{"id":"x"'])


def test_commands(spark, scratch):
    archive = f"{scratch}/archive"
    _archive(archive)
    glob = f"{archive}/*.json.gz"

    cli.main(["profile", "--input", glob, "--output", f"{scratch}/profile"])
    assert spark.read.parquet(f"{scratch}/profile").first().total_events == 23

    cli.main(["ingest", "--input", glob, "--table", f"{scratch}/table"])
    assert read_event_table(spark, f"{scratch}/table").count() == 23
    assert read_quarantine(spark, f"{scratch}/table").count() == 3

    for _ in range(2):
        cli.main(["load", "--input", glob, "--table", f"{scratch}/loaded", "--manifest", f"{scratch}/manifest"])
    manifest = spark.read.parquet(f"{scratch}/manifest")
    assert {r.status: r["count"] for r in manifest.groupBy("status").count().collect()} == {"running": 3, "succeeded": 3}
    assert read_event_table(spark, f"{scratch}/loaded", succeeded_attempts(manifest)).count() == 23

    for _ in range(2):
        cli.main(["merge", "--input", glob, "--counters", f"{scratch}/counters"])
    latest = spark.read.parquet(f"{scratch}/counters/v=1/counters")
    assert latest.count() == 8 and latest.groupBy().sum("passive_count").first()[0] == 12

    published = spark.createDataFrame(
        [("r1", "avg", "acme", 1.0), ("r1", "avg", "beta", 0.5), ("r1", "max", "ghost", 1.0)],
        "run_id string, metric string, org_login string, score double",
    )
    published.write.parquet(f"{scratch}/published")
    cli.main(["compare", "--input", glob, "--published", f"{scratch}/published", "--run-id", "r1",
              "--output", f"{scratch}/report"])
    report = {(r.metric, r.org_login): r.status for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert report[("avg", "beta")] == "value_mismatch"
    assert ("avg", "acme") not in report
    assert report[("max", "ghost")] == "only_published"
    assert report[("avg", "quiet")] == "only_live"


def test_hype_command(spark, scratch):
    archive = f"{scratch}/archive"
    _archive(archive)
    jobs.main(["--input", f"{archive}/*.json.gz", "--output", f"{scratch}/out", "--metric", "avg"])
    files = [f for f in os.listdir(f"{scratch}/out") if f.startswith("part-")]
    with open(os.path.join(f"{scratch}/out", files[0])) as f:
        assert f.read().splitlines()[:3] == ["org_login,avg_repo_hype_index", "NO_ORG,1.625", "acme,1.0"]
