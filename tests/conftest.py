import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orgpulse-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orgpulse-test-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def event_line(event_id, event_type, org, repo, created_at="2024-01-01T00:00:00Z"):
    """One archive line; ``org`` None leaves the org object out (personal repository)."""
    obj = {"id": str(event_id), "type": f"{event_type}Event", "repo": {"name": repo}, "created_at": created_at}
    if org is not None:
        obj["org"] = {"login": org}
    return json.dumps(obj)


def write_gz(folder, name, lines, crlf=False):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + ("\r\n" if crlf else "\n"))
    return path


# The golden log: 23 invented events over 10 repositories (NO_ORG rows have no org object).
# (org, repo, [(type, count), ...])
GOLDEN_LOG = [
    ("acme", "acme/rocket", [("Watch", 3), ("Fork", 1), ("Push", 1)]),
    ("acme", "acme/tools", [("Push", 2), ("PullRequest", 1)]),
    ("acme", "acme/docs", [("Watch", 1)]),
    ("acme", "acme/admin", [("Member", 1)]),
    ("beta", "beta/lib", [("Watch", 2), ("Issues", 1)]),
    ("fans", "fans/list", [("Fork", 1)]),
    ("quiet", "quiet/cli", [("Release", 1)]),
    ("ghost", "ghost/site", [("Public", 1)]),
    (None, "ann/dots", [("Watch", 3)]),
    (None, "bob/app", [("Fork", 1), ("Push", 2), ("Create", 1)]),
]


def golden_lines():
    """(file_name, line_no, value) rows of the golden log, spread over three hours."""
    rows, n = [], 0
    files = ["2024-01-01-0.json.gz", "2024-01-01-2.json.gz", "2024-01-01-10.json.gz"]
    for org, repo, events in GOLDEN_LOG:
        for event_type, count in events:
            for _ in range(count):
                file_name = files[n % 3]
                hour = file_name.split("-")[3].split(".")[0]
                created = f"2024-01-01T{int(hour):02d}:00:{n:02d}Z"
                rows.append((file_name, n, event_line(n, event_type, org, repo, created)))
                n += 1
    return rows


@pytest.fixture
def golden(spark):
    return spark.createDataFrame(golden_lines(), "file_name string, line_no long, value string")
