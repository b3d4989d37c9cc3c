"""Plan shapes that matter at scale: partial aggregation for newest-per-key, no
nested-loop or cartesian joins, no row-at-a-time Python, filters pushed to scans."""

import os

import pytest

from courtside.plans import ingest, load_index, marts, read_models

BAD = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_per_key_is_partial_aggregate(spark, sf001):
    plan = _plan(read_models.latest_stats_pull(spark, sf001))
    assert "Window" not in plan
    assert "partial_max_by" in plan


@pytest.mark.parametrize(
    "job",
    [
        read_models.athlete_wide_table,
        read_models.stats_roster,
        read_models.resolve_roster_job,
        marts.athlete_day,
        marts.cohort_session_load,
        ingest.stats_upload,
        ingest.roster_sync,
        load_index.load_index_by_activity,
    ],
    ids=lambda f: f.__name__,
)
def test_no_nested_loops_or_python_rows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [b for b in BAD if b in plan]


def test_landing_filters_reach_scan(spark, sf001):
    plan = _plan(ingest.stats_upload(spark, sf001))
    assert "PushedFilters: [IsNotNull(vendor), IsNotNull(resource), EqualTo(vendor,tracker)" in plan


def test_stats_scan_is_pruned(spark, sf001):
    plan = _plan(marts.approx_active_athletes(spark, sf001))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "athlete_id" in scan and "stats_payload" in scan and "synced_at" not in scan
