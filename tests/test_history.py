"""Past states of the counters, by hand and against counting file by file."""

from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from orgpulse.plans import history
from orgpulse.sources.tables import archive_lines

from .plain_events import ACTIVE, PASSIVE, hour_of, plain_events


def test_states_match_counting_file_by_file(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    stored = {(r["org_login"], r["repo_name"]): [r["passive_count"], r["active_count"]] for r in pq.read_table(f"{folder}/repo_counters.parquet").to_pylist()}
    changes = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for e in plain_events(folder):
        if e["type"] in PASSIVE | ACTIVE:
            changes[e["org"], e["repo"]][hour_of(e["file"])][e["type"] in ACTIVE] += 1
    expected = []
    for pair in {*stored, *changes}:
        states = [(None, stored[pair])] if pair in stored else []
        for (day, hour), new in sorted(changes[pair].items()):
            before = states[-1][1] if states else [0, 0]
            states.append((datetime.fromisoformat(day) + timedelta(hours=hour + 1), [a + b for a, b in zip(before, new)]))
        ends = [start for start, _ in states[1:]] + [None]
        expected += [(*pair, start, end, *counts) for (start, counts), end in zip(states, ends)]
    found = history.counter_history(spark, folder, root=scratch)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)

    # Recording the same files again, all or some, adds no state.
    lines = archive_lines(spark, folder)
    history.record_counter_history(spark, lines.where("file_name like '2024-01-02%'"), scratch)
    assert history.read_counter_history(spark, scratch).count() == len(expected)

    at = datetime(2024, 1, 2, 7)
    held = [e for e in expected if (e[2] is None or e[2] <= at) and (e[3] is None or e[3] > at)]
    assert sorted(map(tuple, history.read_counter_history(spark, scratch, at).collect()), key=repr) == sorted(held, key=repr)
    assert len({e[:2] for e in held}) == len(held)
