"""Athlete-level marts and data-quality reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions import blank_to_null, iso_instant, json_type, numeric_text, parse, utc_date
from courtside.functions.text import strip_ws
from courtside.operators.enrich import set_day
from courtside.operators.identity import digit_reference, resolve_identity, resolve_roster
from courtside.operators.latest import pick_per_key
from courtside.operators.stats import calendar_date, player_load, with_payload
from courtside.plans.read_models import (
    _t,
    latest_sets,
    latest_stats,
    latest_wearable,
    roster_sets,
    roster_stats,
    wearable_key,
)

_SLEEP_SCORE = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("score", T.StructType([T.StructField("sleep_performance_percentage", T.StringType())])),
    ]
)


def _roster_refs(roster: DataFrame) -> DataFrame:
    return roster.select(F.col("gymaware_athlete_reference").alias("ref")).distinct()


def _roster_users(identity: DataFrame, roster: DataFrame) -> DataFrame:
    """(ref, wearable user) of identities on the roster."""
    return (
        identity.select(F.col("gymaware_athlete_reference").alias("ref"), blank_to_null("whoop_user_id").alias("user"))
        .where(F.col("user").isNotNull())
        .join(_roster_refs(roster), "ref", "left_semi")
        .distinct()
    )


def _session_days(stats: DataFrame, identity: DataFrame, roster: DataFrame) -> DataFrame:
    """Newest stats pulls with roster reference and day resolved; rows lacking either drop."""
    s = with_payload(latest_stats(stats)).withColumn("day", calendar_date())
    r = resolve_roster(resolve_identity(s, identity, roster), roster)
    r = r.select(F.col("gymaware_athlete_reference").alias("ref"), "day", "activity_id", player_load().alias("load"))
    return r.where(F.col("ref").isNotNull() & F.col("day").isNotNull()).join(_roster_refs(roster), "ref", "left_semi")


def athlete_days(stats, identity, roster, sets, wearable) -> DataFrame:
    """One row per roster athlete and UTC day with that day's sessions, load, sets and sleep.

    Each source is aggregated to (athlete, day) on its own, then the three
    partial results are stacked and combined with one more aggregation, so
    there is no wide outer join.
    """
    sess = (
        _session_days(stats, identity, roster)
        .groupBy("ref", "day")
        .agg(
            F.countDistinct("activity_id").alias("sessions"),
            F.sum("load").alias("player_load"),
        )
    )
    ls = roster_sets(latest_sets(sets), roster)
    lift = (
        ls.select(digit_reference().alias("ref"), set_day().alias("day"), "rep_count")
        .where(F.col("day").isNotNull())
        .groupBy("ref", "day")
        .agg(F.count(F.lit(1)).alias("sets"), F.sum("rep_count").alias("reps"))
    )
    sl = latest_wearable(wearable.where(F.col("resource") == "sleep"), columns=["whoop_user_id", "payload"])
    sl = sl.withColumn("_p", F.from_json("payload", _SLEEP_SCORE)).select(
        F.col("whoop_user_id").alias("user"),
        utc_date(iso_instant(F.col("_p.start"))).alias("day"),
        numeric_text(F.col("_p.score.sleep_performance_percentage")).alias("perf"),
    )
    sleep = (
        sl.where(F.col("day").isNotNull())
        .join(_roster_users(identity, roster), "user")
        .groupBy("ref", "day")
        .agg(F.sum("perf").alias("perf_sum"), F.count("perf").alias("perf_n"))
    )
    stacked = sess.unionByName(lift, allowMissingColumns=True).unionByName(sleep, allowMissingColumns=True)
    out = stacked.groupBy("ref", "day").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.sum("player_load").alias("player_load"),
        F.coalesce(F.sum("sets"), F.lit(0)).cast("bigint").alias("sets"),
        F.coalesce(F.sum("reps"), F.lit(0)).cast("bigint").alias("reps"),
        (F.sum("perf_sum") / F.when(F.sum("perf_n") > 0, F.sum("perf_n"))).alias("sleep_performance"),
    )
    return out.select(F.col("ref").alias("gymaware_athlete_reference"), "day", "sessions", "player_load", "sets", "reps", "sleep_performance")


def athlete_day(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return athlete_days(t.tracker_stats, t.athlete_identity, t.roster_cohort, t.lift_sets, t.wearable_records)


def season_start(day: Column) -> Column:
    """1 July opening the July-June season that contains the day."""
    y = F.year(day) - F.when(F.month(day) < 7, 1).otherwise(0)
    return F.make_date(y, F.lit(7), F.lit(1))


def trends(days: DataFrame) -> DataFrame:
    """Week (ISO, Monday start), month and season summaries per athlete."""
    periods = F.array(
        F.struct(F.lit("week").alias("grain"), F.to_date(F.date_trunc("week", "day")).alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc("day", "month").alias("period_start")),
        F.struct(F.lit("season").alias("grain"), season_start(F.col("day")).alias("period_start")),
    )
    d = days.select("*", F.inline(periods))
    return d.groupBy("gymaware_athlete_reference", "grain", "period_start").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("player_load").alias("player_load"),
        F.sum("sets").cast("bigint").alias("sets"),
        F.sum("reps").cast("bigint").alias("reps"),
        F.avg("sleep_performance").alias("sleep_performance"),
    )


def athlete_trends(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return trends(athlete_days(t.tracker_stats, t.athlete_identity, t.roster_cohort, t.lift_sets, t.wearable_records))


def session_load(stats: DataFrame, identity: DataFrame, roster: DataFrame) -> DataFrame:
    """Per session: cohort athletes, summed and mean player load and distance (newest pulls).

    One pass: rows are first combined per (session, day), which also yields
    the day counts for the most common day, then rolled up per session.
    """
    s = roster_stats(latest_stats(stats), identity, roster)
    s = s.select(
        "activity_id",
        calendar_date().alias("day"),
        player_load().alias("load"),
        numeric_text(F.col("p.total_distance")).alias("distance"),
    )
    per_day = s.groupBy("activity_id", "day").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum("load").alias("_load"),
        F.count("load").alias("_n"),
        F.sum("distance").alias("_dist"),
    )
    mode_rank = F.when(F.col("day").isNotNull(), F.struct(F.col("_c"), F.negative(F.datediff("day", F.lit("1970-01-01")))))
    out = per_day.groupBy("activity_id").agg(
        F.max_by("day", mode_rank).alias("activity_date"),
        F.sum("_c").alias("athletes"),
        F.sum("_load").alias("player_load"),
        F.sum("_n").alias("_n"),
        F.sum("_dist").alias("distance"),
    )
    return out.select(
        "activity_id",
        "activity_date",
        "athletes",
        "player_load",
        (F.col("player_load") / F.when(F.col("_n") > 0, F.col("_n"))).alias("mean_load"),
        "distance",
    )


def cohort_session_load(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return session_load(t.tracker_stats, t.athlete_identity, t.roster_cohort)


def weekly_lifting(sets: DataFrame, roster: DataFrame) -> DataFrame:
    """Weekly barbell summary per roster athlete and exercise from the newest set pulls."""
    s = roster_sets(latest_sets(sets), roster).where(F.col("recorded").isNotNull())
    s = s.select(
        digit_reference().alias("gymaware_athlete_reference"),
        "exercise_name",
        F.to_date(F.date_trunc("week", set_day().cast("timestamp"))).alias("week"),
        "rep_count",
        "bar_weight",
        "mean_velocity",
        "peak_power",
    ).where(F.col("week").isNotNull())
    return s.groupBy("gymaware_athlete_reference", "exercise_name", "week").agg(
        F.count(F.lit(1)).alias("sets"),
        F.sum("rep_count").cast("bigint").alias("reps"),
        F.max("bar_weight").alias("max_bar_weight"),
        F.avg("mean_velocity").alias("mean_velocity"),
        F.max("peak_power").alias("best_peak_power"),
    )


def lifting_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return weekly_lifting(t.lift_sets, t.roster_cohort)


def coverage(identity, stats, sets, profiles, wearable) -> DataFrame:
    """Raw row counts per identity and source.

    Each raw table is first counted per key (partial aggregation before the
    shuffle), then the small per-key counts are joined to the identities.
    """
    st = stats.where(F.col("athlete_id").isNotNull()).groupBy(F.col("athlete_id").alias("_k")).agg(F.count(F.lit(1)).alias("stats_rows"))
    se = (
        sets.select(digit_reference().alias("_k"))
        .where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("set_rows"))
    )
    pr = profiles.groupBy(F.lower(F.trim("profile_id")).alias("_k")).agg(F.count(F.lit(1)).alias("profile_rows"))
    we = wearable.groupBy(F.col("whoop_user_id").alias("_k")).agg(F.count(F.lit(1)).alias("wearable_rows"))
    i = identity.select(
        "id",
        "internal_key",
        blank_to_null("catapult_athlete_id").alias("_ks"),
        F.col("gymaware_athlete_reference").alias("_kg"),
        F.lower(blank_to_null("vald_profile_id")).alias("_kp"),
        blank_to_null("whoop_user_id").alias("_kw"),
    )
    i = i.join(st, i["_ks"] == st["_k"], "left").drop("_k")
    i = i.join(se, i["_kg"] == se["_k"], "left").drop("_k")
    i = i.join(pr, i["_kp"] == pr["_k"], "left").drop("_k")
    i = i.join(we, i["_kw"] == we["_k"], "left").drop("_k")
    return i.select(
        "id",
        "internal_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("stats_rows", "set_rows", "profile_rows", "wearable_rows")],
    )


def identity_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return coverage(t.athlete_identity, t.tracker_stats, t.lift_sets, t.athlete_profiles, t.wearable_records)


def unresolved_athletes(stats: DataFrame, identity: DataFrame, roster: DataFrame) -> DataFrame:
    """Athlete ids in raw stats that no identity resolves, with rows and last sighting."""
    r = resolve_identity(with_payload(stats.where(F.col("athlete_id").isNotNull())), identity, roster)
    r = r.where(F.col("identity").isNull())
    return r.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("activity_id").alias("activities"),
        F.max("synced_at").alias("last_synced_at"),
        F.max_by(blank_to_null(F.col("p.athlete_jersey")), F.struct("synced_at", "ingest_id")).alias("last_jersey"),
    )


def unresolved_stats_athletes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return unresolved_athletes(t.tracker_stats, t.athlete_identity, t.roster_cohort)


def _dup_stats(df: DataFrame, name: str, key: Column, payload: str) -> DataFrame:
    per_key = df.select(key.alias("_key"), F.col(payload).alias("_p")).groupBy("_key").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("_p").eqNullSafe(F.max("_p")) & (F.count("_p") == F.count(F.lit(1))) | (F.count("_p") == 0)).alias("same"),
    )
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.max("n").cast("bigint").alias("max_copies"),
        F.count_if(~F.col("same")).alias("changed_keys"),
    )


def duplicate_pulls(stats, sets, profiles, wearable) -> DataFrame:
    """How often each raw table repeats its natural keys, and how many keys changed payload.

    Payloads of a key differ exactly when their minimum and maximum differ,
    which partial aggregation computes without collecting the payloads.
    """
    w = wearable_key(wearable).where(F.col("natural_key").isNotNull())
    parts = [
        _dup_stats(stats, "tracker_stats", F.struct("activity_id", "athlete_key"), "stats_payload"),
        _dup_stats(sets, "lift_sets", F.col("gymaware_reference"), "raw"),
        _dup_stats(profiles, "athlete_profiles", F.struct("tenant_id", "profile_id"), "raw"),
        _dup_stats(w, "wearable_records", F.col("natural_key"), "payload"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_pull_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return duplicate_pulls(t.tracker_stats, t.lift_sets, t.athlete_profiles, t.wearable_records)


def payload_keys(stats: DataFrame) -> DataFrame:
    """Top-level keys of stats payload objects with their JSON types and row counts."""
    v = stats.select(parse("stats_payload").alias("v")).where(F.col("v").isNotNull())
    m = v.select(F.try_variant_get("v", "$", "map<string,variant>").alias("m")).where(F.col("m").isNotNull())
    kv = m.select(F.explode("m").alias("key", "value"))
    return kv.groupBy("key", json_type(F.col("value")).alias("json_type")).agg(F.count(F.lit(1)).alias("rows"))


def stats_payload_keys(spark: SparkSession, root: str) -> DataFrame:
    return payload_keys(_t(spark, root).tracker_stats)


def active_athletes(stats: DataFrame) -> DataFrame:
    """Approximate distinct athletes per calendar day (HyperLogLog++, 1 % relative error)."""
    s = with_payload(stats).select(calendar_date().alias("day"), "athlete_id").where(F.col("day").isNotNull())
    return s.groupBy("day").agg(F.approx_count_distinct("athlete_id", 0.01).alias("athletes"))


def approx_active_athletes(spark: SparkSession, root: str) -> DataFrame:
    return active_athletes(_t(spark, root).tracker_stats)


# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def velocity_quantiles(sets: DataFrame) -> DataFrame:
    s = latest_sets(sets, columns=["exercise_name", "mean_velocity"]).where(F.col("mean_velocity").isNotNull())
    q = F.percentile_approx("mean_velocity", [0.5, 0.9], QUANTILE_ACCURACY)
    return s.groupBy("exercise_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "exercise_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_velocity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return velocity_quantiles(_t(spark, root).lift_sets)


def load_quantiles(stats: DataFrame) -> DataFrame:
    s = with_payload(latest_stats(stats)).select(F.col("p.team_name").alias("team_name"), player_load().alias("load"))
    s = s.where(F.col("load").isNotNull())
    q = F.percentile_approx("load", [0.5, 0.9], QUANTILE_ACCURACY)
    return s.groupBy("team_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "team_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_load_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return load_quantiles(_t(spark, root).tracker_stats)


WELLNESS_METRICS = ["soreness", "mental_wellbeing", "physical_wellbeing"]


def wellness_answers(scores: DataFrame) -> DataFrame:
    """One row per athlete and day with a valid questionnaire answer: the newest one of each metric, on the 1-10 scale."""
    s = scores.withColumn("metric", F.lower(strip_ws(F.col("metric"))))
    s = s.where(F.col("metric").isin(WELLNESS_METRICS) & F.col("score_1_10").between(1, 10))
    keys = ["athlete_internal_id", "day", "metric"]
    s = pick_per_key(s, keys, ["etl_ingested_at", "score_id"], columns=[*keys, "score_1_10"])
    columns = [F.max(F.when(F.col("metric") == m, F.col("score_1_10"))).alias(m) for m in WELLNESS_METRICS]
    return s.groupBy("athlete_internal_id", "day").agg(*columns)


def wellness(scores: DataFrame, identity: DataFrame, days: DataFrame) -> DataFrame:
    """The questionnaire answers of each athlete and day beside the training load and sleep of the athlete-day table.

    Athletes without an identity keep their rows, without load and sleep.
    """
    refs = identity.groupBy(F.col("internal_key").alias("athlete_internal_id")).agg(F.min("gymaware_athlete_reference").alias("gymaware_athlete_reference"))
    beside = days.select("gymaware_athlete_reference", "day", "player_load", "sleep_performance")
    out = wellness_answers(scores).join(refs, "athlete_internal_id", "left").join(beside, ["gymaware_athlete_reference", "day"], "left")
    return out.select("athlete_internal_id", "day", "gymaware_athlete_reference", *WELLNESS_METRICS, "player_load", "sleep_performance")


def wellness_daily(spark: SparkSession, root: str) -> DataFrame:
    return wellness(_t(spark, root).wellness_scores, _t(spark, root).athlete_identity, athlete_day(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

IDENTITY_COVERAGE_SQL = """
SELECT i.id, i.internal_key,
  (SELECT count(*) FROM tracker_stats s
    WHERE nullif(trim(i.catapult_athlete_id), '') IS NOT NULL AND s.athlete_id = trim(i.catapult_athlete_id)) AS stats_rows,
  (SELECT count(*) FROM lift_sets g
    WHERE regexp_full_match(trim(g.athlete_reference), '[0-9]+')
      AND TRY_CAST(trim(g.athlete_reference) AS BIGINT) = i.gymaware_athlete_reference) AS set_rows,
  (SELECT count(*) FROM athlete_profiles p
    WHERE nullif(trim(i.vald_profile_id), '') IS NOT NULL
      AND lower(trim(p.profile_id)) = lower(trim(i.vald_profile_id))) AS profile_rows,
  (SELECT count(*) FROM wearable_records w
    WHERE nullif(trim(i.whoop_user_id), '') IS NOT NULL AND w.whoop_user_id = trim(i.whoop_user_id)) AS wearable_rows
FROM athlete_identity i
"""

LIFTING_SUMMARY_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gymaware_reference ORDER BY etl_ingested_at DESC, id DESC) AS rn
    FROM lift_sets) WHERE rn = 1),
scoped AS (
  SELECT TRY_CAST(trim(athlete_reference) AS BIGINT) AS ref, *,
         CASE WHEN recorded > 1e12 THEN recorded / 1000.0 ELSE recorded END AS secs
  FROM latest
  WHERE recorded IS NOT NULL AND regexp_full_match(trim(athlete_reference), '[0-9]+'))
SELECT ref AS gymaware_athlete_reference, exercise_name,
       CAST(date_trunc('week', CAST(to_timestamp(secs) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
       count(*) AS sets, CAST(sum(rep_count) AS BIGINT) AS reps, max(bar_weight) AS max_bar_weight,
       avg(mean_velocity) AS mean_velocity, max(peak_power) AS best_peak_power
FROM scoped
WHERE ref IN (SELECT gymaware_athlete_reference FROM roster_cohort)
GROUP BY ALL
"""


# ---------------------------------------------------------------- workload ratio

# Rolling windows of the acute:chronic workload ratio, in days.
ACUTE_DAYS = 7
CHRONIC_DAYS = 28


def acute_chronic(days: DataFrame) -> DataFrame:
    """Acute:chronic workload ratio per athlete and day from the athlete-day table.

    acute_load sums the player load of the day and the six before it;
    chronic_load is the mean weekly load of the day and the 27 before it
    (their sum divided by four). Days without sessions count as zero load.
    The window runs over each athlete's days only, whose number is bounded
    by the calendar, so no partition grows with the session table.
    """
    d = days.withColumn("_n", F.datediff("day", F.lit("1970-01-01")))
    w_acute = Window.partitionBy("gymaware_athlete_reference").orderBy("_n").rangeBetween(-(ACUTE_DAYS - 1), 0)
    w_chronic = Window.partitionBy("gymaware_athlete_reference").orderBy("_n").rangeBetween(-(CHRONIC_DAYS - 1), 0)
    load = F.coalesce(F.col("player_load"), F.lit(0.0))
    out = d.select(
        "gymaware_athlete_reference",
        "day",
        load.alias("day_load"),
        F.sum(load).over(w_acute).alias("acute_load"),
        (F.sum(load).over(w_chronic) / (CHRONIC_DAYS / ACUTE_DAYS)).alias("chronic_load"),
    )
    return out.withColumn("ratio", F.when(F.col("chronic_load") > 0, F.col("acute_load") / F.col("chronic_load")))


def acute_chronic_load(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return acute_chronic(athlete_days(t.tracker_stats, t.athlete_identity, t.roster_cohort, t.lift_sets, t.wearable_records))

DUPLICATE_PULL_REPORT_SQL = """
WITH keyed AS (
  SELECT 'tracker_stats' AS table_name, activity_id || '/' || athlete_key AS k, stats_payload AS p FROM tracker_stats
  UNION ALL SELECT 'lift_sets', gymaware_reference, raw FROM lift_sets
  UNION ALL SELECT 'athlete_profiles', tenant_id || '/' || profile_id, raw FROM athlete_profiles
  UNION ALL SELECT 'wearable_records',
         CASE WHEN resource IN ('sleep', 'workout') AND record_id IS NOT NULL THEN resource || '/' || record_id
              WHEN resource IN ('cycle', 'recovery') AND cycle_id IS NOT NULL
                   THEN resource || '/' || whoop_user_id || '/' || CAST(cycle_id AS VARCHAR) END,
         payload
  FROM wearable_records),
per_key AS (
  SELECT table_name, k, count(*) AS n, count(DISTINCT p) AS distinct_payloads, count(p) AS non_null
  FROM keyed WHERE k IS NOT NULL GROUP BY table_name, k)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, max(n) AS max_copies,
       count(*) FILTER (WHERE distinct_payloads > 1 OR (non_null > 0 AND non_null < n)) AS changed_keys
FROM per_key GROUP BY table_name
"""
