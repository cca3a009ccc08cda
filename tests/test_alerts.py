"""Star bursts: the rule against looking at each star, and the stream with late stars and a restart."""

import json
import random
from datetime import datetime, timedelta

from orgpulse.streaming import alerts
from orgpulse.streaming.common import read_line_stream, run_available

from .test_streaming import _land


def by_each_star(stars, threshold, hour):
    found = []
    for t in sorted({at for at, _ in stars}):
        upto = {p for at, p in stars if t - hour < at <= t}
        before = {p for at, p in stars if t - hour <= at < t}
        if len(upto) >= threshold > len(before):
            found.append((t, len(upto)))
    return found


def test_bursts_match_a_look_at_each_star():
    rng = random.Random(2)
    for _ in range(200):
        # Times on a coarse grid, so that many stars are exactly an hour apart.
        stars = [(rng.randrange(30) * alerts.WINDOW // 6, rng.choice("abcdefg")) for _ in range(rng.randrange(40))]
        assert alerts.bursts(stars, 3) == by_each_star(stars, 3, alerts.WINDOW)


def test_alert_stream_with_late_stars_and_a_restart(spark, scratch):
    # Made-up stars over 12 hours; some arrive up to five hours late.
    rng, start, stars, files = random.Random(7), datetime(2024, 1, 1), [], [[] for _ in range(12)]
    for i in range(400):
        at = timedelta(minutes=rng.randrange(0, 700))
        repo, person = rng.choice(["a/x", "b/y"]), f"p{rng.randrange(60)}"
        line = json.dumps({"id": str(i), "type": "WatchEvent", "repo": {"name": repo}, "actor": {"login": person},
                           "created_at": f"{(start + at).isoformat()}Z"})
        stars.append((repo, start + at, person))
        files[min(11, at.seconds // 3600 + rng.choice([0, 0, 0, 1, 5]))] += [line, line]
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    for leg in (range(0, 7), range(7, 12)):
        for i in leg:
            _land(spark, landing, i, f"2024-01-01-{i}.json.gz", files[i])
        run_available(alerts.start_star_burst_alerts(read_line_stream(spark, landing, 2), out, checkpoint, threshold=9, state_partitions=2))
    expected = [
        (repo, *found) for repo in ("a/x", "b/y")
        for found in by_each_star([(at, p) for r, at, p in stars if r == repo], 9, timedelta(hours=1))
    ]
    assert sorted(map(tuple, alerts.read_star_burst_alerts(spark, out).collect())) == expected and len(expected) > 3
