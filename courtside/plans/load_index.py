"""Load Index: summed player load over counted jumps, per activity and per date range.

Each side is aggregated on its own (partial aggregation before the shuffle)
and joined on the activity id, so no raw record is shuffled to a join.
"""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import blank_to_null, epoch_day_any_sign, field, field_numeric, field_text, is_array, is_object, normalize_uuid, parse
from courtside.operators.nested import leaves_any_depth
from courtside.operators.scope import athlete_scope_flag, build_allowlist
from courtside.plans.ingest import ATHLETE_ID_PATHS, first_truthy_text, stats_records, tracker_activities
from courtside.plans.read_models import _t
from courtside.sources.landed import explode_elements, responses

# Participant jersey fields, in order of preference.
PARTICIPANT_JERSEY_FIELDS = ["athlete_jersey", "jersey", "jersey_number", "player_jersey", "athleteJersey"]


def _date(d):
    if d is None or isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def activities_in_range(landed: DataFrame, start=None, end=None) -> DataFrame:
    """Listed activities whose start time falls, as a UTC date, in [start, end] (both inclusive)."""
    start, end = _date(start), _date(end)
    if start is not None and end is not None and end < start:
        raise ValueError("end is before start")
    a = tracker_activities(landed).withColumn("day", epoch_day_any_sign(F.col("start_time"))).where(F.col("day").isNotNull())
    if start is not None:
        a = a.where(F.col("day") >= F.lit(start))
    if end is not None:
        a = a.where(F.col("day") <= F.lit(end))
    return a


def jump_leaf_rows(landed: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Leaf events of the landed jump bodies with their jump attribute.

    ``wanted`` holds the context columns (activity, athlete) of the bodies to walk;
    others are dropped before they reach the Python step.
    """
    bodies = responses(landed, "tracker", "jumps")
    if wanted is not None:
        bodies = bodies.join(wanted, wanted.columns, "left_semi")
    l = leaves_any_depth(bodies)
    attr = field_numeric("leaf", "jump_attribute")
    return l.select(
        "response_id",
        "leaf_position",
        "activity_id",
        "athlete_id",
        "landed_at",
        "leaf",
        "leaf_json",
        attr.alias("jump_attribute"),
        F.coalesce(attr > 0, F.lit(False)).alias("is_jump"),
    )


def jump_leaves(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return jump_leaf_rows(t.landed_responses).select(
        "response_id", "leaf_position", "activity_id", "athlete_id", "jump_attribute", "is_jump"
    )


def participant_rows(landed: DataFrame) -> DataFrame:
    """Participants with an id per activity, with their preferred jersey."""
    el = explode_elements(responses(landed, "tracker", "participants"))
    jersey = F.coalesce(*[blank_to_null(field_text("element", k)) for k in PARTICIPANT_JERSEY_FIELDS])
    return el.select(
        "activity_id",
        "element",
        blank_to_null(field_text("element", "id")).alias("participant_id"),
        jersey.alias("participant_jersey"),
    ).where(F.col("participant_id").isNotNull())


def by_activity(
    landed: DataFrame, roster: DataFrame, identity: DataFrame, start=None, end=None, scoped: bool = False, n: int | None = None
) -> DataFrame:
    """Per in-range activity: summed load, counted jumps of listed participants, load per jump.

    ``n`` keeps only the first ``n`` in-range activities in listing order
    (``n <= 0`` or None keeps all).
    """
    acts = activities_in_range(landed, start, end)
    if n and n > 0:
        acts = acts.orderBy("landed_at", "response_id", "position").limit(n)
    acts = acts.select("activity_id", "activity_name")
    allow = build_allowlist(roster, identity) if scoped else None
    st = stats_records(landed).where("is_object").join(acts.select("activity_id"), "activity_id", "left_semi")
    if scoped:
        st = athlete_scope_flag(
            st, allow, field_text("element", "athlete_jersey"), first_truthy_text(F.col("element"), ATHLETE_ID_PATHS)
        ).where("in_roster")
    loads = st.groupBy("activity_id").agg(F.sum(field_numeric("element", "total_player_load")).alias("sum_player_load"))
    parts = participant_rows(landed).join(acts.select("activity_id"), "activity_id", "left_semi")
    if scoped:
        parts = athlete_scope_flag(parts, allow, F.col("participant_jersey"), F.col("participant_id")).where("in_roster")
    parts = parts.select("activity_id", F.col("participant_id").alias("athlete_id")).distinct()
    jumps = (
        jump_leaf_rows(landed, parts)
        .where("is_jump")
        .groupBy("activity_id")
        .agg(F.count(F.lit(1)).alias("jump_count"))
    )
    out = acts.join(loads, "activity_id", "left").join(jumps, "activity_id", "left")
    load = F.coalesce(F.col("sum_player_load"), F.lit(0.0))
    n = F.coalesce(F.col("jump_count"), F.lit(0)).cast("bigint")
    return out.select(
        "activity_id",
        "activity_name",
        load.alias("sum_player_load"),
        n.alias("jump_count"),
        F.when(n > 0, load / n).alias("load_index_local"),
    )


def load_index_by_activity(spark: SparkSession, root: str, start=None, end=None, scoped: bool = False, n: int | None = None) -> DataFrame:
    t = _t(spark, root)
    return by_activity(t.landed_responses, t.roster_cohort, t.athlete_identity, start, end, scoped, n)


def overall(per_activity: DataFrame, start=None, end=None) -> DataFrame:
    """Exactly one row: ratio of summed load to summed jumps (0.0, 0, null when empty)."""
    load = F.coalesce(F.sum("sum_player_load"), F.lit(0.0))
    jumps = F.coalesce(F.sum("jump_count"), F.lit(0)).cast("bigint")
    return per_activity.agg(
        F.lit(_date(start)).cast("date").alias("start_date"),
        F.lit(_date(end)).cast("date").alias("end_date"),
        load.alias("sum_player_load"),
        jumps.alias("total_jump_count"),
        F.when(jumps > 0, load / jumps).alias("load_index"),
    )


def load_index_overall(spark: SparkSession, root: str, start=None, end=None, scoped: bool = False, n: int | None = None) -> DataFrame:
    return overall(load_index_by_activity(spark, root, start, end, scoped, n), start, end)


def run_children(per_activity: DataFrame, run_id: str) -> DataFrame:
    """Child rows of one run: activities with a valid UUID; null totals become zero."""
    a = per_activity.withColumn("_id", normalize_uuid("activity_id")).where(F.col("_id").isNotNull())
    return a.select(
        F.lit(run_id).alias("run_id"),
        F.col("_id").alias("activity_id"),
        "activity_name",
        F.coalesce("sum_player_load", F.lit(0.0)).alias("sum_player_load"),
        F.coalesce("jump_count", F.lit(0)).cast("bigint").alias("jump_count"),
        "load_index_local",
    )


def load_index_upload(
    spark: SparkSession, root: str, start=None, end=None, scoped: bool = False, run_id: str | None = None, n: int | None = None
) -> DataFrame:
    run_id = run_id or str(_uuid.uuid4())
    return run_children(load_index_by_activity(spark, root, start, end, scoped, n), run_id)


def jump_detail(landed: DataFrame, start=None, end=None) -> DataFrame:
    """One row per jump of in-range activities with the event's own fields kept as JSON."""
    acts = activities_in_range(landed, start, end).select("activity_id", "activity_name")
    l = jump_leaf_rows(landed, acts.select("activity_id")).where("is_jump").join(acts, "activity_id")
    return l.select(
        "response_id",
        "leaf_position",
        "activity_id",
        "activity_name",
        "athlete_id",
        "jump_attribute",
        field_numeric("leaf", "height").alias("height"),
        field_numeric("leaf", "ts").alias("ts"),
        F.col("leaf_json").alias("event"),
    )


def jump_detail_export(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return jump_detail(_t(spark, root).landed_responses, start, end)


def by_athlete(landed: DataFrame, start=None, end=None) -> DataFrame:
    """Per in-range activity and athlete: the athlete's player load, jumps and load per jump.

    Stats records and jump bodies are matched on the normalised athlete UUID
    (the record's first truthy athlete id; the jump body's context athlete).
    Each side is aggregated per (activity, athlete) before the join.
    """
    acts = activities_in_range(landed, start, end).select("activity_id", "activity_name")
    st = stats_records(landed).where("is_object").join(acts.select("activity_id"), "activity_id", "left_semi")
    st = st.select(
        "activity_id",
        normalize_uuid(first_truthy_text(F.col("element"), ATHLETE_ID_PATHS)).alias("athlete_id"),
        field_numeric("element", "total_player_load").alias("load"),
    ).where(F.col("athlete_id").isNotNull())
    loads = st.groupBy("activity_id", "athlete_id").agg(F.sum("load").alias("player_load"))
    jumps = (
        jump_leaf_rows(landed, acts.select("activity_id"))
        .where("is_jump")
        .select("activity_id", normalize_uuid("athlete_id").alias("athlete_id"))
        .where(F.col("athlete_id").isNotNull())
        .groupBy("activity_id", "athlete_id")
        .agg(F.count(F.lit(1)).alias("jumps"))
    )
    out = loads.join(jumps, ["activity_id", "athlete_id"], "full").join(acts, "activity_id")
    n = F.coalesce(F.col("jumps"), F.lit(0)).cast("bigint")
    return out.select(
        "activity_id",
        "activity_name",
        "athlete_id",
        "player_load",
        n.alias("jumps"),
        F.when(n > 0, F.col("player_load") / n).alias("load_per_jump"),
    )


def athlete_load_index(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return by_athlete(_t(spark, root).landed_responses, start, end)


def completeness(landed: DataFrame) -> DataFrame:
    """Per listed activity: its participants, and how many of them have landed load and jump data.

    A jump file without any jump counts as data, an error object does not. Without this, a file that never
    landed looks like an athlete who did not train.
    """
    acts = tracker_activities(landed).select("activity_id")
    people = explode_elements(responses(landed, "tracker", "participants"))
    people = people.select("activity_id", normalize_uuid(field_text("element", "id")).alias("athlete_id")).dropna().distinct()
    stats = stats_records(landed).where("is_object")
    stats = stats.select("activity_id", normalize_uuid(first_truthy_text(F.col("element"), ATHLETE_ID_PATHS)).alias("athlete_id"))
    jumps = responses(landed, "tracker", "jumps").withColumn("_v", parse("body"))
    jumps = jumps.where(is_array("_v") | (is_object("_v") & field("_v", "error").isNull()))
    jumps = jumps.select("activity_id", normalize_uuid("athlete_id").alias("athlete_id"))
    keys = ["activity_id", "athlete_id"]
    found = people.join(stats.distinct().withColumn("stats", F.lit(1)), keys, "left").join(jumps.distinct().withColumn("jumps", F.lit(1)), keys, "left")
    counts = found.groupBy("activity_id").agg(
        F.count("*").alias("participants"), F.count("stats").alias("with_stats"), F.count("jumps").alias("with_jumps")
    )
    out = acts.join(counts, "activity_id", "left").fillna(0, ["participants", "with_stats", "with_jumps"])
    whole = (F.col("participants") > 0) & (F.col("participants") == F.col("with_stats")) & (F.col("participants") == F.col("with_jumps"))
    return out.withColumn("complete", whole)


def session_completeness(spark: SparkSession, root: str) -> DataFrame:
    return completeness(_t(spark, root).landed_responses)
