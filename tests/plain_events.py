"""Archive events read with plain Python, to work out expected results in memory."""

import json
from datetime import datetime, timezone

import pyarrow.parquet as pq

PASSIVE = {"Watch", "Fork"}
ACTIVE = {
    "Push", "PullRequest", "PullRequestReview", "PullRequestReviewComment", "CommitComment", "Create", "Delete",
    "Release", "Gollum", "Issues", "IssueComment",
}


def _reject(name):
    raise ValueError(name)


def _instant(text):
    try:
        at = datetime.fromisoformat(text) if "T" in text else None
    except ValueError:
        return None
    return at.astimezone(timezone.utc).replace(tzinfo=None) if at and at.tzinfo else None


def plain_events(folder):
    """One dict per usable line: file, type, org, repo, created, at, actor and payload."""
    rows = pq.read_table(f"{folder}/archive_lines.parquet").to_pylist()
    found = []
    for row in rows:
        try:
            line = json.loads(row["value"], parse_constant=_reject)
        except ValueError:
            continue
        parts = [line.get(k) if isinstance(line, dict) else 0 for k in ("org", "repo")]
        if any(p is not None and not isinstance(p, dict) for p in parts):
            continue
        org, repo = (p or {} for p in parts)
        actor = line.get("actor")
        login = actor.get("login") if isinstance(actor, dict) else None
        kind = line.get("type") or ""
        found.append({
            "file": row["file_name"], "type": kind.removesuffix("Event"),
            "org": "NO_ORG" if org.get("login") is None else org["login"], "repo": repo.get("name") or "",
            "created": line.get("created_at") or "", "at": _instant(line.get("created_at") or ""),
            "actor": login if isinstance(login, str) else "", "payload": line.get("payload"),
        })
    return found


def hour_of(file_name):
    day, hour = file_name.removesuffix(".json.gz").rsplit("-", 1)
    return day, int(hour)
