"""Jump bodies are walked in little memory. The bodies are made up for the tests."""

import json

import pyarrow as pa

from courtside.operators import nested


def test_many_leaves_leave_a_task_in_small_runs():
    leaves = [{"jump_attribute": i, "note": "x" * 1000} for i in range(500)]
    bodies = [json.dumps({"data": [leaves]}), "no json", None, json.dumps([{"basketball": leaves}])] * 3
    n = len(bodies)
    batch = pa.RecordBatch.from_pydict({"response_id": [None, *range(1, n)], "activity_id": ["a"] * n, "athlete_id": ["b"] * n, "landed_at": [0] * n, "body": bodies})
    runs = list(nested._leaf_batches(iter([batch])))
    assert max(sum(map(len, run["leaf_json"].to_pylist())) for run in runs) < nested.RUN_CHARS + 2000
    got = [(r["response_id"], r["leaf_position"], json.loads(r["leaf_json"])) for run in runs for r in run.to_pylist()]
    assert got == [(i or None, p, leaf) for i in range(n) if i % 4 in (0, 3) for p, leaf in enumerate(leaves)]
