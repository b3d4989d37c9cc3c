"""Writers for raw appends, Load Index runs, export files and roster snapshots.

Every writer targets a directory that belongs to one batch or run and
overwrites it, so retrying a failed write replaces its own output instead of
duplicating it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table under ``path``; None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def next_batch(spark: SparkSession, report_path: str) -> int:
    """The number after the newest committed batch. A batch that was stopped half-way is thus written anew."""
    reports = _stored(spark, report_path)
    last = None if reports is None else reports.agg(F.max("batch")).first()[0]
    return 0 if last is None else last + 1


def commit_batch(report: DataFrame, report_path: str, batch_id: int) -> None:
    """Store a batch's report, which makes all its rows visible to :func:`committed_rows`. Call it after all appends."""
    report.write.mode("overwrite").parquet(f"{report_path.rstrip('/')}/batch={batch_id}")


def committed_rows(spark: SparkSession, table_path: str, report_path: str) -> DataFrame | None:
    """The rows of a raw table whose batch was committed; None when there is no committed batch."""
    table, reports = _stored(spark, table_path), _stored(spark, report_path)
    if table is None or reports is None:
        return None
    return table.join(reports.select("batch").distinct(), "batch", "left_semi")


def _last_id(spark: SparkSession, table_path: str, batch_id: int, id_col: str) -> int:
    """Largest id in the batches of a raw table other than ``batch_id``; -1 when there is none."""
    try:
        stored = spark.read.parquet(table_path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return -1
        raise
    last = stored.where(F.col("batch") != batch_id).agg(F.max(id_col)).first()[0]
    return -1 if last is None else last


def append_raw(
    df: DataFrame,
    table_path: str,
    batch_id: int,
    now: _dt.datetime | None = None,
    order_by=None,
    id_col: str = "ingest_id",
    time_cols=("synced_at", "etl_ingested_at"),
    drop=(),
) -> str:
    """Append one staged batch to a raw table directory; never deduplicates.

    Adds the surrogate ``id_col`` (above all ids of the table's other batches, in
    row order, not gap-free) and the pull/append times ``time_cols``. ``order_by``
    should be a unique key so a recomputed task numbers its rows the same way;
    ``drop`` lists columns used only for that order. Appends to one table must run
    one after another. Returns the batch directory written.
    """
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    d = df.orderBy(*order_by) if order_by else df
    out = d.withColumn(id_col, F.lit(_last_id(df.sparkSession, table_path, batch_id, id_col) + 1) + F.monotonically_increasing_id())
    for c in time_cols:
        out = out.withColumn(c, F.lit(now).cast("timestamp"))
    out = out.drop(*drop)
    path = f"{table_path.rstrip('/')}/batch={batch_id}"
    out.write.mode("overwrite").parquet(path)
    return path


def write_load_index_run(children: DataFrame, overall: DataFrame, root: str, run_id: str, now: _dt.datetime | None = None) -> None:
    """Persist one Load Index run: child rows first, then the parent row as the commit marker.

    Readers take only runs whose parent row exists, so a run that failed
    half-way is invisible and a retry of the same run id overwrites it.
    """
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    children.write.mode("overwrite").parquet(f"{root.rstrip('/')}/load_index_activity/run_id={run_id}")
    parent = overall.select(
        F.lit(run_id).alias("id"),
        "start_date",
        "end_date",
        "sum_player_load",
        "total_jump_count",
        "load_index",
        F.lit(now).cast("timestamp").alias("synced_at"),
    )
    parent.write.mode("overwrite").parquet(f"{root.rstrip('/')}/load_index_run/run_id={run_id}")


def committed_runs(spark, root: str) -> DataFrame:
    """Child rows of committed Load Index runs only."""
    runs = spark.read.parquet(f"{root.rstrip('/')}/load_index_run").select(F.col("id").alias("run_id"))
    kids = spark.read.parquet(f"{root.rstrip('/')}/load_index_activity")
    return kids.join(runs, "run_id", "left_semi")


def load_index_document(per_activity: DataFrame, start=None, end=None) -> DataFrame:
    """The nested Load Index document: overall totals with the list of their activities.

    One aggregation over the per-activity rows computes both the totals (a
    ratio of sums) and the list, which holds one entry per activity of the
    date range: that list is the document's content, in the order of the
    ``listed`` column if there is one, else of the activity ids.
    """
    order = "listed" if "listed" in per_activity.columns else "activity_id"
    entry = F.struct("activity_id", "activity_name", "sum_player_load", "jump_count", "load_index_local")
    load = F.coalesce(F.sum("sum_player_load"), F.lit(0.0))
    jumps = F.coalesce(F.sum("jump_count"), F.lit(0)).cast("bigint")
    return per_activity.agg(
        F.lit(start).cast("date").alias("start_date"),
        F.lit(end).cast("date").alias("end_date"),
        load.alias("sum_player_load"),
        jumps.alias("total_jump_count"),
        F.when(jumps > 0, load / jumps).alias("load_index"),
        F.transform(F.sort_array(F.collect_list(F.struct(order, entry.alias("entry")))), lambda x: x["entry"]).alias("activities"),
    )


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row document DataFrame as a single JSON file under ``path``."""
    df.repartition(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_json_array(df: DataFrame, path: str, column: str = "record", order_by=None) -> None:
    """Write JSON-text rows as one JSON array file (the upload's input format).

    ``order_by`` columns must identify a row uniquely; without them rows keep
    an arbitrary but stable order. Lines are an opening bracket, the records
    (each after the first preceded by a comma) and a closing bracket, sorted
    inside the single writer task that one output file needs.
    """
    spark = df.sparkSession
    key = F.struct(*order_by) if order_by else F.struct(F.monotonically_increasing_id().alias("_i"))
    d = df.select(F.col(column).alias("value"), key.alias("_k"))
    first = d.agg(F.min("_k").alias("_k")).withColumn("_first", F.lit(True))
    body = d.join(first, "_k", "left").select(
        F.lit(1).alias("_part"),
        "_k",
        F.when(F.col("_first"), F.col("value")).otherwise(F.concat(F.lit(","), F.col("value"))).alias("value"),
    )
    edge = lambda part, text: spark.createDataFrame([(part, text)], "_part int, value string").select(
        "_part", F.lit(None).cast(body.schema["_k"].dataType).alias("_k"), "value"
    )
    lines = edge(0, "[").unionByName(body).unionByName(edge(2, "]"))
    lines.repartition(1).sortWithinPartitions("_part", "_k").select("value").write.mode("overwrite").text(path)


def latest_snapshot(spark: SparkSession, base: str) -> tuple[DataFrame | None, int]:
    """The newest version under ``base`` and its number; None and -1 before the first one."""
    try:
        stored = spark.read.parquet(base)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None, -1
        raise
    version = stored.agg(F.max("version")).first()[0]
    return (None, -1) if version is None else (stored.where(F.col("version") == version).drop("version"), version)


def write_snapshot(df: DataFrame, base: str, version: str) -> str:
    """Write a new snapshot version next to the existing ones; the one being read is never touched."""
    path = f"{base.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path
