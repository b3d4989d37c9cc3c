"""Writers round-trip through fresh temporary folders; retries replace, never duplicate."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from courtside import sinks
from courtside.plans import exports, load_index


def test_append_raw_retry_replaces(spark):
    base = tempfile.mkdtemp(prefix="sink-test-")
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    now = dt.datetime(2026, 6, 1)
    sinks.append_raw(df, base, 1, now)
    sinks.append_raw(df, base, 1, now)
    sinks.append_raw(df, base, 2, now)
    back = spark.read.parquet(base)
    assert back.count() == 6
    ids = [r[0] for r in back.select("ingest_id").collect()]
    assert len(set(ids)) == 6
    b1 = back.where(F.col("batch") == 1).agg(F.max("ingest_id")).first()[0]
    b2 = back.where(F.col("batch") == 2).agg(F.min("ingest_id")).first()[0]
    assert b1 < b2


def test_ids_stay_unique_over_batches_of_many_partitions(spark):
    base = tempfile.mkdtemp(prefix="sink-test-")
    for batch in (1, 2):
        sinks.append_raw(spark.range(300).repartition(150), base, batch)
    ids = spark.read.parquet(base).agg(F.count("*"), F.countDistinct("ingest_id")).first()
    assert tuple(ids) == (600, 600)


def test_load_index_run_commit_marker(spark, sf0001):
    base = tempfile.mkdtemp(prefix="sink-test-")
    per = load_index.load_index_by_activity(spark, sf0001)
    children = load_index.run_children(per, "run-1")
    sinks.write_load_index_run(children, load_index.overall(per), base, "run-1")
    sinks.write_load_index_run(children, load_index.overall(per), base, "run-1")
    got = sinks.committed_runs(spark, base)
    assert got.count() == children.count()
    # A run whose parent row was never written stays invisible.
    children.write.parquet(os.path.join(base, "load_index_activity", "run_id=run-2"))
    assert sinks.committed_runs(spark, base).where(F.col("run_id") == "run-2").count() == 0


def test_document_and_array_files(spark, sf0001):
    base = tempfile.mkdtemp(prefix="sink-test-")
    per = load_index.load_index_by_activity(spark, sf0001)
    doc = sinks.load_index_document(per)
    sinks.write_json_document(doc, os.path.join(base, "doc"))
    text = spark.read.text(os.path.join(base, "doc")).collect()
    assert len(text) == 1
    parsed = json.loads(text[0][0])
    assert len(parsed["activities"]) == per.count()
    recs = spark.createDataFrame([(0, '{"a":1}'), (1, '{"b":2}')], "position int, record string")
    sinks.write_json_array(recs, os.path.join(base, "arr"), order_by=["position"])
    parts = [f for f in os.listdir(os.path.join(base, "arr")) if f.startswith("part-")]
    assert len(parts) == 1
    arr = json.load(open(os.path.join(base, "arr", parts[0])))
    assert sorted(map(json.dumps, arr)) == sorted(['{"a": 1}', '{"b": 2}'])


def test_export_files_and_load_index_run(spark, sf001):
    from courtside.plans import exports

    base = tempfile.mkdtemp(prefix="export-test-")
    counts = exports.export_set_files(spark, sf001, os.path.join(base, "exports"))
    sets = json.loads("".join(r[0] for r in spark.read.text(os.path.join(base, "exports", "sets")).collect()))
    assert len(sets) == counts["sets"] > 0 and counts["reps"] > 0
    assert len({s["reference"] for s in sets}) == len(sets)
    run = exports.persist_load_index(spark, sf001, os.path.join(base, "li"))
    kids = sinks.committed_runs(spark, os.path.join(base, "li"))
    assert kids.where(F.col("run_id") == run).count() > 0
    doc = json.loads(spark.read.text(os.path.join(base, "li", "load_index_document")).first()[0])
    assert doc["total_jump_count"] == sum(a["jump_count"] for a in doc["activities"])
    per_tenant = exports.upload_profiles(spark, sf001, os.path.join(base, "raw"), 7)
    assert spark.read.parquet(os.path.join(base, "raw", "athlete_profiles")).count() == per_tenant.agg(F.sum("profiles")).first()[0]
    reasons = {r.outcome: r.records for r in exports.upload_stats(spark, sf001, os.path.join(base, "raw"), 7).collect()}
    assert spark.read.parquet(os.path.join(base, "raw", "tracker_stats")).count() == reasons["accepted"]


def test_json_array_round_trip(spark):
    from courtside.sources.files import read_json_export, read_ndjson

    base = tempfile.mkdtemp(prefix="files-test-")
    recs = [(i, json.dumps({"n": i, "v": i / 2})) for i in range(25)]
    df = spark.createDataFrame(recs, "position int, record string")
    sinks.write_json_array(df, os.path.join(base, "arr"), order_by=["position"])
    back = read_json_export(spark, os.path.join(base, "arr"))
    got = sorted((r.position, json.loads(r.record_text)["n"]) for r in back.collect())
    assert got == [(i, i) for i in range(25)]
    # A made-up NDJSON file with a blank line and a broken line.
    nd = os.path.join(base, "nd")
    os.makedirs(nd)
    with open(os.path.join(nd, "a.ndjson"), "w") as f:
        f.write('{"reference": "1"}\n\n{"reference": \n[1, 2]\n')
    rows = read_ndjson(spark, nd).collect()
    assert len(rows) == 3 and sum(r.is_object for r in rows) == 1 and sum(r.record is None for r in rows) == 1


def test_sets_export_writes_the_reps_too(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-test-"), "sets")
    exports.sets_export(spark, sf001, out)
    landed = spark.read.parquet(os.path.join(sf001, "landed_responses.parquet")).where("vendor = 'barbell' and resource = 'reps'")
    lines = landed.select(F.explode(F.split("body", "\n")).alias("line")).select(F.get_json_object("line", "$.reference").alias("reference"))
    stored = json.loads("\n".join(r.value for r in spark.read.text(f"{out}-reps").coalesce(1).collect()))
    assert stored and {r["reference"] for r in stored} == {r.reference for r in lines.where("reference is not null").collect()}


def test_export_jobs_write_what_they_return(spark, sf001):
    base = tempfile.mkdtemp(prefix="sink-test-")
    for job, column in ((exports.stats_export, "record"), (exports.sets_export, "record"), (exports.jump_detail_export, "event")):
        out = os.path.join(base, job.__name__)
        rows = [json.loads(r[column]) for r in job(spark, sf001, out).collect()]
        stored = json.loads("\n".join(r.value for r in spark.read.text(out).coalesce(1).collect()))
        assert rows and sorted(map(str, stored)) == sorted(map(str, rows))
    document = exports.load_index_document(spark, sf001, os.path.join(base, "document")).first().asDict(True)
    stored = json.loads(spark.read.text(os.path.join(base, "document")).first().value)
    assert stored == document and document["activities"]
    children = exports.load_index_upload(spark, sf001, os.path.join(base, "run"), run_id="r")
    assert sinks.committed_runs(spark, os.path.join(base, "run")).count() == children.count() > 0
