"""Streams equal their batch counterparts, and a restart from the checkpoint changes nothing."""

import os
import tempfile

import pytest

from courtside.plans import read_models
from courtside.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_latest_stats_stream_equals_batch_and_restarts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    base = tempfile.mkdtemp(prefix="stream-test-")
    cols = ["activity_id", "athlete_key", "ingest_id", "athlete_id", "etl_ingested_at"]
    first = _rows(jobs.latest_stats_stream(spark, root, out=base), cols)
    again = _rows(jobs.latest_stats_stream(spark, root, out=base), cols)
    batch = _rows(read_models.latest_stats_pull(spark, root), cols)
    assert first == again == batch


def test_first_sets_stream(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    base = tempfile.mkdtemp(prefix="stream-test-")
    got = _rows(jobs.first_sets_stream(spark, root, out=base), ["gymaware_reference", "id"])
    sets = spark.read.parquet(os.path.join(root, "lift_sets.parquet"))
    from courtside.operators.latest import pick_per_key

    want = _rows(pick_per_key(sets, ["gymaware_reference"], ["etl_ingested_at", "id"], newest=False), ["gymaware_reference", "id"])
    assert got == want
