"""Structured Streaming jobs over the raw and landing tables.

Every stream reads Parquet files with an explicit schema, keeps a checkpoint,
and writes each micro-batch with ``foreachBatch`` to its own directory
``batch=<id>``, overwriting it. A retried batch therefore replaces its own
output instead of duplicating it, and a restart resumes from the checkpoint.
Readers of the output combine the batch directories (newest value per key),
so the result is the same however the input was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.latest import pick_per_key
from courtside.session import configure, scratch_path
from courtside.sources.tables import table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table's files as a stream, with the schema taken from the stored files."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return r.parquet(path)
    parent, base = path.rsplit("/", 1)
    return r.option("pathGlobFilter", base).parquet(parent)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is a directory, asked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_to_end(df: DataFrame, out: str, checkpoint: str, mode: str = "update", batch_fn=None) -> None:
    """Process everything available now, writing each batch to ``out/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_fn is not None:
            batch_fn(batch, batch_id)
            return
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.option("basePath", out).parquet(f"{out}/batch=*")


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    base = out or scratch_path(spark, name)
    return f"{base}/out", checkpoint or f"{base}/checkpoint"


def latest_stats_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Newest pull per (activity_id, athlete_key) over the raw stats table read as a stream.

    The streaming aggregate keeps one ``max_by`` state row per key, so a late
    row with an older ingest time never replaces a newer one.
    """
    configure(spark)
    out, checkpoint = _paths(spark, "stats-stream-latest", out, checkpoint)
    s = read_stream(spark, root, "tracker_stats")
    cols = ["ingest_id", "athlete_id", "etl_ingested_at"]
    agg = s.groupBy("activity_id", "athlete_key").agg(
        F.max_by(F.struct(*cols), F.struct("etl_ingested_at", "ingest_id")).alias("r")
    ).select("activity_id", "athlete_key", "r.*")
    run_to_end(agg, out, checkpoint, "update")
    res = read_batches(spark, out)
    return pick_per_key(
        res, ["activity_id", "athlete_key"], ["etl_ingested_at", "ingest_id"],
        columns=["activity_id", "athlete_key", "ingest_id", "athlete_id", "etl_ingested_at"],
    )


def first_sets_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """First ingested copy of each set reference over the raw sets table read as a stream."""
    configure(spark)
    out, checkpoint = _paths(spark, "sets-stream-first", out, checkpoint)
    s = read_stream(spark, root, "lift_sets")
    cols = ["id", "athlete_reference", "recorded", "etl_ingested_at"]
    agg = s.groupBy("gymaware_reference").agg(
        F.min_by(F.struct(*cols), F.struct("etl_ingested_at", "id")).alias("r")
    ).select("gymaware_reference", "r.*")
    run_to_end(agg, out, checkpoint, "update")
    res = read_batches(spark, out)
    return pick_per_key(
        res, ["gymaware_reference"], ["etl_ingested_at", "id"], newest=False,
        columns=["gymaware_reference", "id", "athlete_reference", "recorded", "etl_ingested_at"],
    )


def sensor_windows_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """One-second sensor windows per activity and athlete over the landing table read as a stream.

    No watermark is set, so no sample is ever dropped as late; each window's
    aggregate is updated whenever one of its samples arrives, and the newest
    emitted value per window is its final value.
    """
    from courtside.plans.sensor import samples_of

    configure(spark)
    out, checkpoint = _paths(spark, "sensor-stream-windows", out, checkpoint)
    landed = read_stream(spark, root, "landed_responses")
    bodies = landed.where((F.col("vendor") == "tracker") & (F.col("resource") == "sensor")).dropDuplicates(["response_id"])
    s = samples_of(bodies).where(F.col("ts").isNotNull())
    start = F.timestamp_seconds(F.floor("ts"))
    agg = s.groupBy("activity_id", "athlete_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("v").alias("_sv"),
        F.count("v").alias("_nv"),
        F.max("v").alias("max_v"),
        F.sum("hr").alias("_shr"),
        F.count("hr").alias("_nhr"),
        F.max("pl").alias("_maxpl"),
        F.min("pl").alias("_minpl"),
    )
    run_to_end(agg, out, checkpoint, "update")
    res = read_batches(spark, out)
    last = pick_per_key(
        res,
        ["activity_id", "athlete_id", "window_start"],
        ["_batch"],
        columns=["activity_id", "athlete_id", "window_start", "samples", "_sv", "_nv", "max_v", "_shr", "_nhr", "_maxpl", "_minpl"],
    )
    return last.select(
        "activity_id",
        "athlete_id",
        "window_start",
        "samples",
        (F.col("_sv") / F.when(F.col("_nv") > 0, F.col("_nv"))).alias("mean_v"),
        "max_v",
        (F.col("_shr") / F.when(F.col("_nhr") > 0, F.col("_nhr"))).alias("mean_hr"),
        (F.col("_maxpl") - F.col("_minpl")).alias("load"),
    )


def stats_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_stats_stream(spark, root)


def sets_stream_first(spark: SparkSession, root: str) -> DataFrame:
    return first_sets_stream(spark, root)


def sensor_stream_windows(spark: SparkSession, root: str) -> DataFrame:
    return sensor_windows_stream(spark, root)
