"""Jobs that write their results: export files, Load Index runs, raw-table uploads.

Each function computes with the DataFrame jobs of ``courtside.plans`` and
writes through ``courtside.sinks`` under an output folder chosen by the caller.
"""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import sinks
from courtside.plans import ingest, load_index
from courtside.plans.read_models import _t
from courtside.session import scratch_path, written


def export_set_files(
    spark: SparkSession, root: str, out: str, start=None, end=None, modified_since=None, scoped: bool = False
) -> dict[str, int]:
    """Write the barbell sets and reps exports as JSON-array files; returns row counts.

    Sets follow the date window; reps lines carry no recorded time, so only
    the roster scope and the first-copy rule apply to them. An enabled scope
    with an empty roster fails.
    """
    t = _t(spark, root)
    sets = ingest.export_sets(t.landed_responses, t.roster_cohort, start, end, modified_since, scoped)
    reps = ingest.export_sets(t.landed_responses, t.roster_cohort, scoped=scoped, resource="reps")
    counts = {}
    for name, df in (("sets", sets), ("reps", reps)):
        sinks.write_json_array(df, f"{out.rstrip('/')}/{name}", order_by=["landed_at", "response_id", "line_no"])
        counts[name] = spark.read.text(f"{out.rstrip('/')}/{name}").count() - 2
    return counts


def export_stats_file(spark: SparkSession, root: str, out: str, n: int = 0, scoped: bool = False) -> None:
    """Write the per-athlete stats export (the upload's input) as one JSON array file."""
    rows = ingest.stats_export(spark, root, n=n, scoped=scoped)
    sinks.write_json_array(rows, out, order_by=["response_id", "position"])


def persist_load_index(
    spark: SparkSession, root: str, out: str, start=None, end=None, scoped: bool = False, run_id: str | None = None
) -> str:
    """Compute one Load Index run and persist it: child rows, the parent row (commit
    marker, written last) and the nested JSON document. Returns the run id."""
    run_id = run_id or str(_uuid.uuid4())
    per = load_index.load_index_by_activity(spark, root, start, end, scoped).persist()
    try:
        sinks.write_load_index_run(load_index.run_children(per, run_id), load_index.overall(per, start, end), out, run_id)
        sinks.write_json_document(sinks.load_index_document(per, start, end), f"{out.rstrip('/')}/load_index_document/run_id={run_id}")
    finally:
        per.unpersist()
    return run_id


def upload_profiles(spark: SparkSession, root: str, raw_root: str, batch_id: int, scoped: bool = False, now=None) -> DataFrame:
    """Stage landed profiles, append them to the raw profile table, and return counts per tenant."""
    t = _t(spark, root)
    staged = ingest.stage_profiles(ingest.flatten_profiles(t.landed_responses), t.roster_cohort, scoped).persist()
    try:
        ingest.append_profiles(staged, raw_root, batch_id, now)
        return staged.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("profiles")).persist()
    finally:
        staged.unpersist()


def upload_stats(spark: SparkSession, root: str, raw_root: str, batch_id: int, scoped: bool = False, now=None) -> DataFrame:
    """Stage landed stats, append accepted rows to the raw stats and session-metrics
    tables, and return accepted and skipped counts per reason."""
    t = _t(spark, root)
    staged = ingest.staged_stats(t.landed_responses, t.roster_cohort, t.athlete_identity, scoped).persist()
    try:
        ingest.append_stats(staged, raw_root, batch_id, now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
        return staged.groupBy("outcome").agg(F.count(F.lit(1)).alias("records")).persist()
    finally:
        staged.unpersist()


# ---------------------------------------------------------------- jobs that write and return their rows

# Each writes under ``out``, by default a new folder in the shared checkpoint folder, and
# returns the rows that it wrote.


def stats_export(spark: SparkSession, root: str, out: str | None = None, n: int = 0, scoped: bool = False) -> DataFrame:
    """Write the tagged stats records of the listed activities as one JSON array file."""
    rows = written(ingest.stats_export(spark, root, n, scoped), "stats-records")
    sinks.write_json_array(rows, out or scratch_path(spark, "stats-export"), order_by=["response_id", "position"])
    return rows


def sets_export(
    spark: SparkSession, root: str, out: str | None = None, start=None, end=None, modified_since=None, scoped: bool = False
) -> DataFrame:
    """Write the exported barbell sets as one JSON array file, and the reps as another in ``<out>-reps``; returns the sets.

    Reps lines carry no recorded time, so the window does not apply to them.
    """
    t = _t(spark, root)
    out = (out or scratch_path(spark, "sets-export")).rstrip("/")
    rows = written(ingest.sets_export(spark, root, start, end, modified_since, scoped), "set-records")
    reps = written(ingest.export_sets(t.landed_responses, t.roster_cohort, scoped=scoped, resource="reps"), "reps-records")
    for path, records in ((out, rows), (f"{out}-reps", reps)):
        sinks.write_json_array(records, path, order_by=["response_id", "line_no"])
    return rows


def jump_detail_export(spark: SparkSession, root: str, out: str | None = None, start=None, end=None) -> DataFrame:
    """Write the jump events of the activities in range as one JSON array file."""
    rows = written(load_index.jump_detail_export(spark, root, start, end), "jump-events")
    sinks.write_json_array(rows, out or scratch_path(spark, "jump-export"), column="event", order_by=["response_id", "leaf_position"])
    return rows


def load_index_upload(
    spark: SparkSession, root: str, out: str | None = None, start=None, end=None, scoped: bool = False, run_id: str | None = None
) -> DataFrame:
    """Store one Load Index run, child rows first, and return them."""
    run_id = run_id or str(_uuid.uuid4())
    per = written(load_index.load_index_by_activity(spark, root, start, end, scoped), "load-index")
    children = load_index.run_children(per, run_id)
    sinks.write_load_index_run(children, load_index.overall(per, start, end), out or scratch_path(spark, "load-index-run"), run_id)
    return children


def load_index_document(spark: SparkSession, root: str, out: str | None = None, start=None, end=None, scoped: bool = False) -> DataFrame:
    """Write one Load Index run as a nested JSON document: totals, and activities in the order of their first listing."""
    listed = load_index.activities_in_range(_t(spark, root).landed_responses, start, end)
    listed = listed.select("activity_id", F.struct("landed_at", "response_id", "position").alias("listed"))
    per = load_index.load_index_by_activity(spark, root, start, end, scoped).join(listed, "activity_id")
    document = written(sinks.load_index_document(per, start, end), "load-index-document")
    sinks.write_json_document(document, out or scratch_path(spark, "load-index-document"))
    return document
