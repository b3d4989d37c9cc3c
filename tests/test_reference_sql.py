"""Each job equals its straightforward SQL statement, on the sf0.01 tables and the odd copy."""

import os

import pytest

from courtside.plans import ingest, marts, read_models
from tests.compare import assert_same, duck

CASES = [
    (read_models.latest_stats_pull, read_models.LATEST_STATS_PULL_SQL),
    (read_models.latest_set_pull, read_models.LATEST_SET_PULL_SQL),
    (read_models.latest_profile_pull, read_models.LATEST_PROFILE_PULL_SQL),
    (read_models.latest_wearable_pull, read_models.LATEST_WEARABLE_PULL_SQL),
    (read_models.sets_roster, read_models.SETS_ROSTER_SQL),
    (read_models.profiles_roster, read_models.PROFILES_ROSTER_SQL),
    (read_models.wearable_roster, read_models.WEARABLE_ROSTER_SQL),
    (marts.identity_coverage, marts.IDENTITY_COVERAGE_SQL),
    (marts.lifting_summary, marts.LIFTING_SUMMARY_SQL),
    (ingest.backfill_windows, ingest.BACKFILL_WINDOWS_SQL),
    (ingest.eligible_links, ingest.ELIGIBLE_LINKS_SQL),
    (marts.duplicate_pull_report, marts.DUPLICATE_PULL_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), duck(root), sql)
