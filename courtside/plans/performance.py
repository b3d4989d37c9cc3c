"""What may explain an athlete's performance: all daily series side by side, and how jump height moves with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import blank_to_null, epoch_day_any_sign, field_numeric, field_text, iso_instant, normalize_uuid, numeric_text, utc_date
from courtside.plans.load_index import jump_leaf_rows
from courtside.plans.marts import WELLNESS_METRICS, athlete_day, wellness_answers
from courtside.plans.read_models import _t, latest_wearable
from courtside.sources.landed import explode_elements, responses


def _series(days: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """``(keys, day, series, value)``: each named column as a series of its own, where it has a value."""
    values = [F.struct(F.lit(name).alias("series"), F.col(name).cast("double").alias("value")) for name in names]
    return days.select(*keys, "day", F.inline(F.array(*values))).where(F.col("value").isNotNull())


def recovery_days(wearable: DataFrame) -> DataFrame:
    """``(user, day, recovery_score)`` of the newest recoveries, on the day that their sleep starts."""
    newest = latest_wearable(wearable.where(F.col("resource").isin("sleep", "recovery")), columns=["resource", "record_id", "whoop_user_id", "payload"])
    sleeps = newest.where("resource = 'sleep'").select(
        F.col("record_id").alias("sleep_id"), utc_date(iso_instant(F.get_json_object("payload", "$.start"))).alias("day")
    )
    recoveries = newest.where("resource = 'recovery'").select(
        F.trim("whoop_user_id").alias("user"),
        F.get_json_object("payload", "$.sleep_id").alias("sleep_id"),
        numeric_text(F.get_json_object("payload", "$.score.recovery_score")).alias("recovery_score"),
    )
    return recoveries.join(sleeps.where("day is not null"), "sleep_id").select("user", "day", "recovery_score")


def jump_days(landed: DataFrame) -> DataFrame:
    """``(athlete_id, day, jump_height)``: each athlete's highest jump of a day, which is that of the activity's first listing with a start time."""
    listed = explode_elements(responses(landed, "tracker", "activities")).select(
        blank_to_null(field_text("element", "id")).alias("activity_id"),
        epoch_day_any_sign(field_numeric("element", "start_time")).alias("day"),
        F.struct("landed_at", "response_id", "position").alias("place"),
    )
    days = listed.where("activity_id is not null and day is not null").groupBy("activity_id").agg(F.min_by("day", "place").alias("day"))
    jumps = jump_leaf_rows(landed, days.select("activity_id")).where("is_jump")
    heights = jumps.select("activity_id", normalize_uuid("athlete_id").alias("athlete_id"), field_numeric("leaf", "height").alias("height"))
    return heights.join(days, "activity_id").groupBy("athlete_id", "day").agg(F.max("height").alias("jump_height"))


def timeline(days: DataFrame, identity: DataFrame, roster: DataFrame, scores: DataFrame, wearable: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per roster athlete, day and series with a value.

    Load, lifting and sleep come from the athlete-day table. Wellness answers, recoveries and jumps are
    matched to athletes through the identities, each by its own key. Several values are averaged; of jumps the highest counts.
    """
    ref = "gymaware_athlete_reference"
    known = identity.where(F.col(ref).isNotNull()).join(roster.select(ref), ref, "left_semi")

    def owned(rows: DataFrame, key: str, own_key: F.Column) -> DataFrame:
        owners = known.select(ref, own_key.alias(key)).where(F.col(key).isNotNull()).distinct()
        return rows.join(owners, key).drop(key)

    lifted = days.withColumn("reps", F.when(F.col("sets") > 0, F.col("reps")))
    parts = [
        _series(lifted, [ref], ["player_load", "sleep_performance", "reps"]),
        _series(owned(wellness_answers(scores), "athlete_internal_id", F.col("internal_key")), [ref], WELLNESS_METRICS),
        _series(owned(recovery_days(wearable), "user", blank_to_null("whoop_user_id")), [ref], ["recovery_score"]),
        _series(owned(jump_days(landed), "athlete_id", normalize_uuid("catapult_athlete_id")), [ref], ["jump_height"]),
    ]
    value = F.when(F.col("series") == "jump_height", F.max("value")).otherwise(F.avg("value")).alias("value")
    return reduce(DataFrame.unionByName, parts).groupBy(ref, "day", "series").agg(value)


def athlete_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return timeline(athlete_day(spark, root), t.athlete_identity, t.roster_cohort, t.wellness_scores, t.wearable_records, t.landed_responses)


def drivers(series: DataFrame, outcome: str = "jump_height", lags: tuple[int, ...] = (0, 1)) -> DataFrame:
    """How the ``outcome`` series of each athlete moves with every other series of the same day and of days before.

    Only days on which both have a value make a pair. The correlation is null with fewer than two pairs,
    or if either side never changes.
    """
    ref = "gymaware_athlete_reference"
    lagged = series.where(F.col("series") != outcome).withColumn("lag_days", F.explode(F.array(*map(F.lit, lags))))
    lagged = lagged.withColumn("day", F.date_add("day", F.col("lag_days")))
    pairs = series.where(F.col("series") == outcome).select(ref, "day", F.col("value").alias("outcome")).join(lagged, [ref, "day"])
    changes = (F.min("value") < F.max("value")) & (F.min("outcome") < F.max("outcome"))
    spread = F.stddev_pop("outcome") * F.stddev_pop("value")
    correlation = F.try_divide(F.covar_pop("outcome", "value"), spread)  # corr() fails on a side that never changes
    return pairs.groupBy(ref, "series", "lag_days").agg(F.count("*").alias("days"), F.when(changes, F.round(correlation, 6)).alias("correlation"))


def performance_drivers(spark: SparkSession, root: str) -> DataFrame:
    return drivers(athlete_timeline(spark, root))
