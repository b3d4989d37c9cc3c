"""Per-athlete lookups that enrich session rows.

Every lookup is first reduced to one row per join key, so the joins that use
them never multiply session rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions import epoch_day, epoch_seconds_from_recorded, iso_instant, utc_date
from courtside.operators.identity import digit_reference
from courtside.operators.latest import pick_per_key

SET_ELEMENT_FIELDS = ["gymaware_reference", "recorded", "exercise_name", "mean_power", "peak_velocity", "etl_ingested_at"]
SET_ELEMENT_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("gymaware_reference", T.StringType()),
            T.StructField("recorded", T.DoubleType()),
            T.StructField("exercise_name", T.StringType()),
            T.StructField("mean_power", T.DoubleType()),
            T.StructField("peak_velocity", T.DoubleType()),
            T.StructField("etl_ingested_at", T.TimestampType()),
        ]
    )
)


def profile_key(c) -> Column:
    """Profile ids compare trimmed and lower-cased; blank ids never match."""
    s = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(s != "", s)


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Most recently ingested profile per profile id across all tenants (ties: greatest id)."""
    p = profiles.withColumn("profile_key", profile_key("profile_id")).where(F.col("profile_key").isNotNull())
    return pick_per_key(
        p,
        ["profile_key"],
        ["etl_ingested_at", "id"],
        columns=["id", "given_name", "family_name", "email", "date_of_birth", "etl_ingested_at"],
        key_names=["profile_key"],
    )


def set_day(recorded: str = "recorded") -> Column:
    """UTC day of a set's recorded time (milliseconds when above 1e12)."""
    return epoch_day(epoch_seconds_from_recorded(F.col(recorded)))


def _ordered_sets(group_cols: list[str]) -> list[Column]:
    elem = F.struct(
        F.col("etl_ingested_at").alias("k1"),
        F.col("id").alias("k2"),
        F.struct(*SET_ELEMENT_FIELDS).alias("v"),
    )
    arr = F.sort_array(F.collect_list(elem), asc=False)
    return [F.transform(arr, lambda x: x["v"]).alias("gymaware_sets")]


def sets_by_reference_day(sets: DataFrame) -> DataFrame:
    """Per (reference, UTC day): the sets recorded that day, newest ingest first.

    Each group holds one athlete's sets of one day (re-pulls included), so
    group sizes stay small however large the table grows.
    """
    s = sets.select("*", digit_reference().alias("ref"), set_day().alias("day")).where(
        F.col("ref").isNotNull() & F.col("day").isNotNull()
    )
    return s.groupBy("ref", "day").agg(*_ordered_sets(["ref", "day"]))


def sets_by_reference(sets: DataFrame, refs: DataFrame | None = None) -> DataFrame:
    """Per reference: all of its sets, newest ingest first.

    ``refs`` (column ``ref``) restricts the build to the athletes that need it,
    since an all-time list grows with the athlete's history.
    """
    s = sets.select("*", digit_reference().alias("ref")).where(F.col("ref").isNotNull())
    if refs is not None:
        s = s.join(refs.select("ref").distinct(), "ref", "left_semi")
    return s.groupBy("ref").agg(*_ordered_sets(["ref"]))


_SLEEP_SCHEMA = T.StructType([T.StructField("start", T.StringType())])


def sleeps(wearable: DataFrame) -> DataFrame:
    """Sleep records with the UTC day their start instant falls on."""
    w = wearable.where(F.col("resource") == "sleep")
    start = iso_instant(F.from_json("payload", _SLEEP_SCHEMA)["start"])
    return w.withColumn("start_day", utc_date(start))


def latest_sleep_by_user_day(wearable: DataFrame) -> DataFrame:
    """Most recently ingested sleep per (user, start day); ties by greatest ingest_id."""
    s = sleeps(wearable).where(F.col("start_day").isNotNull())
    return pick_per_key(
        s,
        ["whoop_user_id", "start_day"],
        ["etl_ingested_at", "ingest_id"],
        columns=["ingest_id", "payload", "etl_ingested_at"],
        key_names=["sleep_user", "sleep_day"],
    )


def latest_sleep_by_user(wearable: DataFrame) -> DataFrame:
    """Most recently ingested sleep per user, any day; ties by greatest ingest_id."""
    s = wearable.where(F.col("resource") == "sleep")
    return pick_per_key(
        s,
        ["whoop_user_id"],
        ["etl_ingested_at", "ingest_id"],
        columns=["ingest_id", "payload", "etl_ingested_at"],
        key_names=["sleep_user"],
    )
