"""Read models over the stored raw and reference tables.

Each read model is a pure function of DataFrames plus a runner taking
``(spark, root)``, where ``root`` is the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import blank_to_null
from courtside.operators.enrich import (
    latest_profiles,
    latest_sleep_by_user,
    latest_sleep_by_user_day,
    profile_key,
    sets_by_reference,
    sets_by_reference_day,
)
from courtside.operators.identity import (
    digit_reference,
    resolve_identity,
    resolve_roster,
    roster_jersey_key,
    rostered_identities,
)
from courtside.operators.latest import pick_per_key
from courtside.operators.stats import calendar_date, flat_columns, jersey_key, nested_athlete_id, with_payload
from courtside.session import configure
from courtside.sources.tables import Tables

def _t(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


# ---------------------------------------------------------------- newest pulls


def latest_stats(stats: DataFrame) -> DataFrame:
    """Newest pull per (activity_id, athlete_key); ties by greatest ingest_id.

    All id-less guests of one session share the zero key and keep one row.
    """
    return pick_per_key(
        stats,
        ["activity_id", "athlete_key"],
        ["etl_ingested_at", "ingest_id"],
        columns=["activity_id", "athlete_key", "ingest_id", "athlete_id", "stats_payload", "synced_at", "etl_ingested_at"],
    )


def latest_stats_pull(spark: SparkSession, root: str) -> DataFrame:
    return latest_stats(_t(spark, root).tracker_stats)


def latest_sets(sets: DataFrame, columns=None) -> DataFrame:
    """Newest pull per set reference (compared exactly); ties by greatest id."""
    return pick_per_key(sets, ["gymaware_reference"], ["etl_ingested_at", "id"], columns=columns or sets.columns)


def latest_set_pull(spark: SparkSession, root: str) -> DataFrame:
    return latest_sets(
        _t(spark, root).lift_sets,
        columns=["gymaware_reference", "id", "athlete_reference", "recorded", "modified", "etl_ingested_at"],
    )


def latest_profile_versions(profiles: DataFrame) -> DataFrame:
    """Newest pull per (tenant, profile id); profile ids compare trimmed and lower-cased."""
    p = profiles.withColumn("profile_id", F.lower(F.trim("profile_id")))
    return pick_per_key(
        p,
        ["tenant_id", "profile_id"],
        ["etl_ingested_at", "id"],
        columns=["tenant_id", "profile_id", "id", "given_name", "family_name", "email", "etl_ingested_at"],
    )


def latest_profile_pull(spark: SparkSession, root: str) -> DataFrame:
    return latest_profile_versions(_t(spark, root).athlete_profiles)


def wearable_key(df: DataFrame) -> DataFrame:
    """Adds the natural key of wearable records as text ``natural_key`` (null when lacking).

    Sleep and workout records are keyed by record id; cycle and recovery
    records by (user, cycle id).
    """
    r = F.col("resource")
    key = (
        F.when(r.isin("sleep", "workout") & F.col("record_id").isNotNull(), F.concat_ws("/", r, F.col("record_id")))
        .when(
            r.isin("cycle", "recovery") & F.col("cycle_id").isNotNull() & F.col("whoop_user_id").isNotNull(),
            F.concat_ws("/", r, F.col("whoop_user_id"), F.col("cycle_id").cast("string")),
        )
    )
    return df.withColumn("natural_key", key)


def latest_wearable(wearable: DataFrame, columns=None) -> DataFrame:
    w = wearable_key(wearable).where(F.col("natural_key").isNotNull())
    return pick_per_key(
        w,
        ["natural_key"],
        ["etl_ingested_at", "ingest_id"],
        columns=columns or ["resource", "record_id", "whoop_user_id", "cycle_id", "ingest_id", "payload", "etl_ingested_at"],
    )


def latest_wearable_pull(spark: SparkSession, root: str) -> DataFrame:
    return latest_wearable(_t(spark, root).wearable_records)


# ---------------------------------------------------------------- flat views


def stats_calendar_dates(stats: DataFrame) -> DataFrame:
    return with_payload(stats).select("ingest_id", calendar_date().alias("activity_calendar_date"))


def stats_calendar_date(spark: SparkSession, root: str) -> DataFrame:
    return stats_calendar_dates(_t(spark, root).tracker_stats)


def flat_stats(stats: DataFrame) -> DataFrame:
    """Table columns plus thirty typed payload fields; a bad value gives null, never an error."""
    s = with_payload(stats)
    return s.select(
        "ingest_id",
        "activity_id",
        "athlete_id",
        "athlete_key",
        "synced_at",
        "etl_ingested_at",
        *flat_columns(),
        "stats_payload",
    )


def flatten_stats(spark: SparkSession, root: str) -> DataFrame:
    return flat_stats(_t(spark, root).tracker_stats)


# ---------------------------------------------------------------- cohort views


def roster_sets(sets: DataFrame, roster: DataFrame) -> DataFrame:
    """Sets whose trimmed all-digit athlete reference is numerically a roster reference."""
    refs = roster.select(F.col("gymaware_athlete_reference").alias("_ref"))
    s = sets.withColumn("_ref", digit_reference())
    return s.join(refs, "_ref", "left_semi").drop("_ref")


def sets_roster(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return roster_sets(t.lift_sets, t.roster_cohort).select(
        "id", "gymaware_reference", "athlete_reference", "recorded", "exercise_name", "etl_ingested_at"
    )


def roster_profiles(profiles: DataFrame, roster: DataFrame) -> DataFrame:
    """Each profile row once per roster row naming it (case and padding ignored)."""
    r = roster.where(F.col("vald_profile_id").isNotNull()).select(
        F.lower(F.trim("vald_profile_id")).alias("_pk"), "gymaware_athlete_reference"
    )
    p = profiles.withColumn("_pk", F.lower(F.trim("profile_id")))
    return p.join(r, "_pk").drop("_pk")


def profiles_roster(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return roster_profiles(t.athlete_profiles, t.roster_cohort).select(
        "id", "gymaware_athlete_reference", "tenant_id", "profile_id", "given_name", "family_name", "etl_ingested_at"
    )


def roster_stats(stats: DataFrame, identity: DataFrame, roster: DataFrame) -> DataFrame:
    """Stats rows of roster athletes by stored athlete id, payload athlete id or jersey.

    Each of the three match keys is looked up in its own distinct key table,
    so a row is kept once however many matches it has.
    """
    ids = rostered_identities(identity, roster)
    exact = ids.select(F.col("catapult_id").alias("_a")).distinct().withColumn("_ma", F.lit(True))
    folded = ids.select(F.lower("catapult_id").alias("_b")).distinct().withColumn("_mb", F.lit(True))
    jerseys = (
        roster.select(roster_jersey_key().alias("_c")).where(F.col("_c").isNotNull()).distinct().withColumn("_mc", F.lit(True))
    )
    s = with_payload(stats) if "p" not in stats.columns else stats
    s = s.withColumn("_pb", F.lower(blank_to_null(nested_athlete_id()))).withColumn("_pc", jersey_key())
    s = s.join(exact, s["athlete_id"] == exact["_a"], "left").drop("_a")
    s = s.join(folded, s["_pb"] == folded["_b"], "left").drop("_b")
    s = s.join(jerseys, s["_pc"] == jerseys["_c"], "left").drop("_c")
    keep = F.coalesce(F.col("_ma"), F.col("_mb"), F.col("_mc"), F.lit(False))
    return s.where(keep).drop("_ma", "_mb", "_mc", "_pb", "_pc")


def stats_roster(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return roster_stats(t.tracker_stats, t.athlete_identity, t.roster_cohort).select(
        "ingest_id", "activity_id", "athlete_id", "athlete_key", "synced_at"
    )


def roster_link_users(links: DataFrame, roster: DataFrame) -> DataFrame:
    """Wearable users whose link label is all digits and numerically a roster reference."""
    refs = roster.select(F.col("gymaware_athlete_reference").alias("_ref"))
    l = links.withColumn("_ref", digit_reference("state_label")).join(refs, "_ref", "left_semi")
    return l.select("whoop_user_id").distinct()


def roster_wearable(wearable: DataFrame, links: DataFrame, roster: DataFrame) -> DataFrame:
    return wearable.join(roster_link_users(links, roster), "whoop_user_id", "left_semi")


def wearable_roster(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return roster_wearable(t.wearable_records, t.wearable_links, t.roster_cohort).select(
        "ingest_id", "resource", "whoop_user_id", "record_id", "cycle_id"
    )


def roster_from_stats(cohort_stats: DataFrame) -> DataFrame:
    """Latest team, position and jersey per athlete key seen in cohort stats rows."""
    s = cohort_stats if "p" in cohort_stats.columns else with_payload(cohort_stats)
    pa_id = blank_to_null(nested_athlete_id())
    pa_flat = blank_to_null(F.col("p.participating_athlete_id"))
    src = blank_to_null(F.col("p.source_activity_id"))
    team, jersey, pos = F.col("p.team_name"), F.col("p.athlete_jersey"), F.col("p.position_name")
    triple = F.when(
        team.isNotNull() | jersey.isNotNull() | pos.isNotNull(),
        F.concat_ws("\u0001", F.coalesce(team, F.lit("")), F.coalesce(jersey, F.lit("")), F.coalesce(pos, F.lit(""))),
    )
    key = F.coalesce(F.col("athlete_id"), pa_id, F.when(pa_flat != "0", pa_flat), src, triple, F.col("activity_id"))
    s = s.select(
        key.alias("roster_key"),
        "athlete_id",
        "athlete_key",
        team.alias("team_name"),
        pos.alias("position_name"),
        jersey.alias("athlete_jersey"),
        F.col("synced_at").alias("last_synced_at"),
        "activity_id",
        "ingest_id",
    )
    return pick_per_key(
        s,
        ["roster_key"],
        ["last_synced_at", "activity_id", "ingest_id"],
        columns=["athlete_id", "athlete_key", "team_name", "position_name", "athlete_jersey", "last_synced_at"],
        key_names=["roster_key"],
    )


def latest_roster_from_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return roster_from_stats(roster_stats(t.tracker_stats, t.athlete_identity, t.roster_cohort))


# ---------------------------------------------------------------- enrichment


def resolved_stats(stats: DataFrame, identity: DataFrame, roster: DataFrame) -> DataFrame:
    """Stats rows with payload, calendar day, identity and roster resolved (row count kept)."""
    s = with_payload(stats).withColumn("activity_calendar_date", calendar_date())
    return resolve_roster(resolve_identity(s, identity, roster), roster)


def identity_resolution(stats: DataFrame, identity: DataFrame, roster: DataFrame) -> DataFrame:
    r = resolve_identity(with_payload(stats), identity, roster)
    return r.select(
        "ingest_id",
        F.col("identity.id").alias("athlete_identity_id"),
        F.col("identity.internal_key").alias("athlete_internal_key"),
        "match",
    )


def resolve_identity_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return identity_resolution(t.tracker_stats, t.athlete_identity, t.roster_cohort)


def roster_resolution(stats: DataFrame, identity: DataFrame, roster: DataFrame) -> DataFrame:
    r = resolve_roster(resolve_identity(with_payload(stats), identity, roster), roster)
    return r.select(
        "ingest_id",
        F.col("roster.gymaware_athlete_reference").alias("roster_reference"),
        "gymaware_athlete_reference",
        "vald_profile_id",
        F.col("roster.display_label").alias("roster_display_label"),
        F.col("roster.catapult_jersey").alias("roster_catapult_jersey"),
    )


def resolve_roster_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return roster_resolution(t.tracker_stats, t.athlete_identity, t.roster_cohort)


def with_latest_profile(df: DataFrame, profiles: DataFrame, pid: str = "vald_profile_id") -> DataFrame:
    """Adds struct ``profile``: the latest profile of the row's profile id (null when none)."""
    lp = latest_profiles(profiles).select(F.col("profile_key").alias("_pk"), F.struct("id", "given_name", "family_name", "email", "date_of_birth", "etl_ingested_at").alias("profile"))
    d = df.withColumn("_pk", profile_key(pid))
    return d.join(lp, "_pk", "left").drop("_pk")


def latest_profile_per_athlete(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    r = resolve_roster(resolve_identity(with_payload(t.tracker_stats), t.athlete_identity, t.roster_cohort), t.roster_cohort)
    e = with_latest_profile(r, t.athlete_profiles)
    return e.select(
        "ingest_id",
        F.col("profile.id").alias("profile_row_id"),
        F.col("profile.given_name").alias("vald_given_name"),
        F.col("profile.family_name").alias("vald_family_name"),
        F.col("profile.email").alias("vald_email"),
        F.col("profile.date_of_birth").alias("vald_date_of_birth"),
        F.col("profile.etl_ingested_at").alias("vald_profile_etl_ingested_at"),
    )


def with_same_day_sets(resolved: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``gymaware_sets``: the athlete's sets recorded on the session's day, or null."""
    by_day = sets_by_reference_day(sets).withColumnRenamed("ref", "_ref").withColumnRenamed("day", "_day")
    j = resolved.join(
        by_day,
        (resolved["gymaware_athlete_reference"] == by_day["_ref"]) & (resolved["activity_calendar_date"] == by_day["_day"]),
        "left",
    )
    return j.drop("_ref", "_day")


def same_day_sets(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    r = resolved_stats(t.tracker_stats, t.athlete_identity, t.roster_cohort)
    return with_same_day_sets(r, t.lift_sets).select("ingest_id", "gymaware_sets")


def with_same_day_sleep(resolved: DataFrame, wearable: DataFrame) -> DataFrame:
    """Adds ``sleep`` (struct ingest_id, payload, etl_ingested_at): the latest sleep of the
    identity's wearable user that starts on the session's day."""
    sl = latest_sleep_by_user_day(wearable).select(
        "sleep_user", "sleep_day", F.struct("ingest_id", "payload", "etl_ingested_at").alias("sleep")
    )
    j = resolved.join(
        sl,
        (resolved["whoop_user"] == sl["sleep_user"]) & (resolved["activity_calendar_date"] == sl["sleep_day"]),
        "left",
    )
    return j.drop("sleep_user", "sleep_day")


def same_day_sleep(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    r = resolved_stats(t.tracker_stats, t.athlete_identity, t.roster_cohort)
    return with_same_day_sleep(r, t.wearable_records).select(
        "ingest_id",
        F.col("sleep.ingest_id").alias("sleep_ingest_id"),
        F.col("sleep.payload").alias("whoop_sleep_payload"),
        F.col("sleep.etl_ingested_at").alias("whoop_sleep_etl_ingested_at"),
    )


def jerseyless_roster(
    roster: DataFrame, identity: DataFrame, profiles: DataFrame, sets: DataFrame, wearable: DataFrame
) -> DataFrame:
    """Roster athletes without a jersey with identity (may fan out), latest profile,
    all their sets and their latest sleep of any day."""
    r = roster.where(F.col("catapult_jersey").isNull() | (F.trim("catapult_jersey") == ""))
    ident = identity.select(
        F.col("gymaware_athlete_reference").alias("_iref"), F.struct(*identity.columns).alias("identity")
    )
    j = r.join(ident, r["gymaware_athlete_reference"] == ident["_iref"], "left").drop("_iref")
    j = j.withColumn("_pid", F.coalesce(F.col("identity.vald_profile_id"), F.col("vald_profile_id")))
    j = with_latest_profile(j, profiles, "_pid").drop("_pid")
    all_sets = sets_by_reference(sets, r.select(F.col("gymaware_athlete_reference").alias("ref"))).withColumnRenamed("ref", "_sref")
    j = j.join(all_sets, j["gymaware_athlete_reference"] == all_sets["_sref"], "left").drop("_sref")
    sl = latest_sleep_by_user(wearable).select("sleep_user", F.struct("ingest_id", "payload", "etl_ingested_at").alias("sleep"))
    j = j.withColumn("_wu", blank_to_null(F.col("identity.whoop_user_id")))
    return j.join(sl, j["_wu"] == sl["sleep_user"], "left").drop("_wu", "sleep_user")


def roster_without_jersey(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    j = jerseyless_roster(t.roster_cohort, t.athlete_identity, t.athlete_profiles, t.lift_sets, t.wearable_records)
    return j.select(
        "gymaware_athlete_reference",
        F.col("identity.id").alias("athlete_identity_id"),
        F.col("display_label").alias("roster_display_label"),
        F.col("profile.given_name").alias("vald_given_name"),
        F.col("profile.family_name").alias("vald_family_name"),
        "gymaware_sets",
        F.col("sleep.ingest_id").alias("sleep_ingest_id"),
    )


WIDE_COLUMNS = [
    "catapult_ingest_id",
    "catapult_etl_ingested_at",
    "catapult_activity_id",
    "catapult_athlete_id",
    "catapult_stats_date_text",
    "catapult_start_time_epoch",
    "catapult_total_player_load",
    "catapult_total_distance",
    "catapult_field_time",
    "catapult_athlete_jersey",
    "activity_calendar_date",
    "athlete_identity_id",
    "athlete_internal_key",
    "athlete_display_name",
    "gymaware_athlete_reference",
    "vald_profile_id",
    "whoop_user_id",
    "roster_display_label",
    "roster_catapult_jersey",
    "vald_given_name",
    "vald_family_name",
    "vald_email",
    "vald_date_of_birth",
    "vald_profile_etl_ingested_at",
    "gymaware_sets_json",
    "whoop_sleep_payload",
    "whoop_sleep_etl_ingested_at",
    "catapult_stats_payload",
]


def wide_table(
    stats: DataFrame,
    identity: DataFrame,
    roster: DataFrame,
    profiles: DataFrame,
    sets: DataFrame,
    wearable: DataFrame,
) -> DataFrame:
    """One row per raw stats record with identity, roster, latest profile, same-day sets
    and sleep; plus one row per jersey-less roster athlete (and identity) with the
    session columns null."""
    from courtside.functions import numeric_text

    r = resolved_stats(stats, identity, roster)
    r = with_latest_profile(r, profiles)
    r = with_same_day_sets(r, sets)
    r = with_same_day_sleep(r, wearable)
    sessions = r.select(
        F.col("ingest_id").alias("catapult_ingest_id"),
        F.col("etl_ingested_at").alias("catapult_etl_ingested_at"),
        F.col("activity_id").alias("catapult_activity_id"),
        F.col("athlete_id").alias("catapult_athlete_id"),
        F.col("p.date").alias("catapult_stats_date_text"),
        numeric_text(F.col("p.start_time")).alias("catapult_start_time_epoch"),
        numeric_text(F.col("p.total_player_load")).alias("catapult_total_player_load"),
        numeric_text(F.col("p.total_distance")).alias("catapult_total_distance"),
        numeric_text(F.col("p.field_time")).alias("catapult_field_time"),
        blank_to_null(F.col("p.athlete_jersey")).alias("catapult_athlete_jersey"),
        "activity_calendar_date",
        F.col("identity.id").alias("athlete_identity_id"),
        F.col("identity.internal_key").alias("athlete_internal_key"),
        F.col("identity.display_name").alias("athlete_display_name"),
        "gymaware_athlete_reference",
        "vald_profile_id",
        F.col("identity.whoop_user_id").alias("whoop_user_id"),
        F.col("roster.display_label").alias("roster_display_label"),
        F.col("roster.catapult_jersey").alias("roster_catapult_jersey"),
        F.col("profile.given_name").alias("vald_given_name"),
        F.col("profile.family_name").alias("vald_family_name"),
        F.col("profile.email").alias("vald_email"),
        F.col("profile.date_of_birth").alias("vald_date_of_birth"),
        F.col("profile.etl_ingested_at").alias("vald_profile_etl_ingested_at"),
        F.to_json("gymaware_sets").alias("gymaware_sets_json"),
        F.col("sleep.payload").alias("whoop_sleep_payload"),
        F.col("sleep.etl_ingested_at").alias("whoop_sleep_etl_ingested_at"),
        F.col("stats_payload").alias("catapult_stats_payload"),
    )
    b = jerseyless_roster(roster, identity, profiles, sets, wearable)
    athletes = b.select(
        F.col("identity.id").alias("athlete_identity_id"),
        F.col("identity.internal_key").alias("athlete_internal_key"),
        F.col("identity.display_name").alias("athlete_display_name"),
        F.coalesce(F.col("identity.gymaware_athlete_reference"), F.col("gymaware_athlete_reference")).alias("gymaware_athlete_reference"),
        F.coalesce(F.col("identity.vald_profile_id"), F.col("vald_profile_id")).alias("vald_profile_id"),
        F.col("identity.whoop_user_id").alias("whoop_user_id"),
        F.col("display_label").alias("roster_display_label"),
        F.col("catapult_jersey").alias("roster_catapult_jersey"),
        F.col("profile.given_name").alias("vald_given_name"),
        F.col("profile.family_name").alias("vald_family_name"),
        F.col("profile.email").alias("vald_email"),
        F.col("profile.date_of_birth").alias("vald_date_of_birth"),
        F.col("profile.etl_ingested_at").alias("vald_profile_etl_ingested_at"),
        F.to_json("gymaware_sets").alias("gymaware_sets_json"),
        F.col("sleep.payload").alias("whoop_sleep_payload"),
        F.col("sleep.etl_ingested_at").alias("whoop_sleep_etl_ingested_at"),
    )
    return sessions.unionByName(athletes, allowMissingColumns=True).select(*WIDE_COLUMNS)


def athlete_wide_table(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wide_table(t.tracker_stats, t.athlete_identity, t.roster_cohort, t.athlete_profiles, t.lift_sets, t.wearable_records)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Straightforward SQL statements of what some read models return, written
# against the stored tables; the tests compare the DataFrame jobs with them.

LATEST_STATS_PULL_SQL = """
SELECT activity_id, athlete_key, ingest_id, athlete_id, stats_payload, synced_at, etl_ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_id, athlete_key
                               ORDER BY etl_ingested_at DESC, ingest_id DESC) AS rn
  FROM tracker_stats)
WHERE rn = 1
"""

LATEST_SET_PULL_SQL = """
SELECT gymaware_reference, id, athlete_reference, recorded, modified, etl_ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY gymaware_reference ORDER BY etl_ingested_at DESC, id DESC) AS rn
  FROM lift_sets)
WHERE rn = 1
"""

LATEST_PROFILE_PULL_SQL = """
SELECT tenant_id, lower(trim(profile_id)) AS profile_id, id, given_name, family_name, email, etl_ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, lower(trim(profile_id))
                               ORDER BY etl_ingested_at DESC, id DESC) AS rn
  FROM athlete_profiles)
WHERE rn = 1
"""

LATEST_WEARABLE_PULL_SQL = """
SELECT resource, record_id, whoop_user_id, cycle_id, ingest_id, payload, etl_ingested_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY resource,
                   CASE WHEN resource IN ('sleep', 'workout') THEN record_id END,
                   CASE WHEN resource IN ('cycle', 'recovery') THEN whoop_user_id END,
                   CASE WHEN resource IN ('cycle', 'recovery') THEN cycle_id END
      ORDER BY etl_ingested_at DESC, ingest_id DESC) AS rn
  FROM wearable_records
  WHERE (resource IN ('sleep', 'workout') AND record_id IS NOT NULL)
     OR (resource IN ('cycle', 'recovery') AND cycle_id IS NOT NULL))
WHERE rn = 1
"""

SETS_ROSTER_SQL = """
SELECT id, gymaware_reference, athlete_reference, recorded, exercise_name, etl_ingested_at
FROM lift_sets s
WHERE regexp_full_match(trim(s.athlete_reference), '[0-9]+')
  AND EXISTS (SELECT 1 FROM roster_cohort r
              WHERE r.gymaware_athlete_reference = TRY_CAST(trim(s.athlete_reference) AS BIGINT))
"""

PROFILES_ROSTER_SQL = """
SELECT p.id, r.gymaware_athlete_reference, p.tenant_id, p.profile_id, p.given_name, p.family_name, p.etl_ingested_at
FROM athlete_profiles p
JOIN roster_cohort r
  ON r.vald_profile_id IS NOT NULL AND lower(trim(p.profile_id)) = lower(trim(r.vald_profile_id))
"""

WEARABLE_ROSTER_SQL = """
SELECT w.ingest_id, w.resource, w.whoop_user_id, w.record_id, w.cycle_id
FROM wearable_records w
WHERE EXISTS (
  SELECT 1 FROM wearable_links l JOIN roster_cohort r
    ON regexp_full_match(trim(l.state_label), '[0-9]+')
   AND TRY_CAST(trim(l.state_label) AS BIGINT) = r.gymaware_athlete_reference
  WHERE l.whoop_user_id = w.whoop_user_id)
"""
