"""Typed fields of stored session-stats payloads.

A stats payload is parsed once per row with ``from_json`` and an all-string
schema: every field comes back as its JSON text (numbers exactly as written,
JSON null as SQL null), and the typed columns are derived from that text
without ever failing on a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions import blank_to_null, epoch_day, normalize_uuid, numeric_text, strip_ws

# Payload text fields and their output names.
TEXT_FIELDS = [
    ("date", "stats_date"),
    ("date_id", "date_id"),
    ("date_name", "date_name"),
    ("activity_name", "activity_name"),
    ("period_name", "period_name"),
    ("team_name", "team_name"),
    ("position_name", "position_name"),
    ("athlete_jersey", "athlete_jersey"),
]
# Payload numeric fields, read as doubles.
DOUBLE_FIELDS = [
    "start_time",
    "end_time",
    "field_time",
    "bench_time",
    "total_distance",
    "total_duration",
    "total_player_load",
    "peak_player_load",
    "total_2d_player_load",
    "max_vel",
    "max_heart_rate",
    "min_heart_rate",
    "hsr",
    "velocity_exertion",
    "heart_rate_exertion",
    "equivalent_distance",
    "total_acceleration_load",
    "athlete_weight",
]
BOOL_FIELDS = ["is_injected", "is_demo_data"]
ID_FIELDS = ["athlete_id", "participating_athlete", "participating_athlete_id", "source_activity_id"]

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k, _ in TEXT_FIELDS]
    + [T.StructField(k, T.StringType()) for k in DOUBLE_FIELDS + BOOL_FIELDS + ID_FIELDS]
)
_NESTED_SCHEMA = T.StructType([T.StructField("id", T.StringType())])


def with_payload(df: DataFrame, payload: str = "stats_payload", name: str = "p") -> DataFrame:
    """Adds struct column ``name`` holding the payload fields as text."""
    p = F.from_json(F.col(payload), PAYLOAD_SCHEMA)
    return df.withColumn(name, p)


def nested_athlete_id(p: str = "p") -> Column:
    """Text of ``participating_athlete.id`` (null when absent or not an object)."""
    return F.from_json(F.col(f"{p}.participating_athlete"), _NESTED_SCHEMA)["id"]


def as_bool(c: Column) -> Column:
    s = F.lower(c)
    return F.when(s.isin("true", "false"), s == "true")


def calendar_date(p: str = "p") -> Column:
    """Session day: the trimmed payload date when it is a valid YYYY-MM-DD, else the
    UTC date of a positive, finite start_time, else null."""
    d = strip_ws(F.col(f"{p}.date"))
    from_text = F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), d.try_cast("date"))
    return F.coalesce(from_text, epoch_day(numeric_text(F.col(f"{p}.start_time"))))


def jersey_key(p: str = "p") -> Column:
    """Payload jersey for case-insensitive matching: trimmed, lower-cased, null when blank."""
    return F.lower(blank_to_null(F.col(f"{p}.athlete_jersey")))


def player_load(p: str = "p") -> Column:
    return numeric_text(F.col(f"{p}.total_player_load"))


def flat_columns(p: str = "p") -> list[Column]:
    """The thirty typed payload fields of the flat stats view."""
    cols = [F.col(f"{p}.{k}").alias(name) for k, name in TEXT_FIELDS]
    cols += [numeric_text(F.col(f"{p}.{k}")).alias(k) for k in DOUBLE_FIELDS]
    cols += [as_bool(F.col(f"{p}.{k}")).alias(k) for k in BOOL_FIELDS]
    cols += [
        normalize_uuid(nested_athlete_id(p)).alias("participating_athlete_id"),
        normalize_uuid(F.col(f"{p}.source_activity_id")).alias("source_activity_id"),
    ]
    return cols
