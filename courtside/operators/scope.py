"""Ingest-time roster scoping.

The allowlist is a small ``(kind, key)`` DataFrame derived from the roster and
identity tables; it is never collected. Scoping is a left-semi join against
it. An enabled scope with an empty allowlist is an error, never "keep all".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import casefold, clean_text, normalize_uuid


class EmptyAllowlistError(ValueError):
    """Raised when a job is asked to scope by an allowlist that has no entries."""


def build_allowlist(roster: DataFrame, identity: DataFrame) -> DataFrame:
    """Distinct (kind, key) of roster references, profile ids, jerseys and athlete UUIDs."""
    refs = roster.select(F.lit("reference").alias("kind"), F.col("gymaware_athlete_reference").cast("string").alias("key"))
    profiles = roster.select(F.lit("profile").alias("kind"), F.lower(clean_text("vald_profile_id")).alias("key"))
    jerseys = roster.select(F.lit("jersey").alias("kind"), casefold(clean_text("catapult_jersey")).alias("key"))
    rostered = identity.join(
        roster.select("gymaware_athlete_reference").distinct(), "gymaware_athlete_reference", "left_semi"
    )
    uuids = rostered.select(F.lit("uuid").alias("kind"), normalize_uuid("catapult_athlete_id").alias("key"))
    out = refs.unionByName(profiles).unionByName(jerseys).unionByName(uuids)
    return out.where(F.col("key").isNotNull()).distinct()


def reference_allowlist(roster: DataFrame) -> DataFrame:
    """The 'reference' entries of the allowlist: roster references as decimal text."""
    return roster.select(
        F.lit("reference").alias("kind"), F.col("gymaware_athlete_reference").cast("string").alias("key")
    ).where(F.col("key").isNotNull()).distinct()


def require_entries(allow: DataFrame, kinds) -> None:
    """Fail when the allowlist has no entry of the given kinds (a one-row probe, not a collect)."""
    if allow.where(F.col("kind").isin(list(kinds))).limit(1).count() == 0:
        raise EmptyAllowlistError(f"scoping enabled but the allowlist has no {'/'.join(kinds)} entries")


def has_kind(allow: DataFrame, kind: str) -> bool:
    return allow.where(F.col("kind") == kind).limit(1).count() > 0


def athlete_scope_flag(df: DataFrame, allow: DataFrame, jersey: Column, athlete_uuid: Column, name: str = "in_roster") -> DataFrame:
    """Adds boolean ``name``: the record passes the session-tracker roster rule.

    When the roster lists any jersey, only the trimmed, case-folded jersey
    decides; otherwise the normalised athlete UUID does.
    """
    require_entries(allow, ["jersey", "uuid"])
    if has_kind(allow, "jersey"):
        kind, probe = "jersey", casefold(clean_text(jersey))
    else:
        kind, probe = "uuid", normalize_uuid(athlete_uuid)
    keys = allow.where(F.col("kind") == kind).select(F.col("key").alias("_allow_key"), F.lit(True).alias(name))
    d = df.withColumn("_probe", probe)
    d = d.join(keys, d["_probe"] == keys["_allow_key"], "left").drop("_allow_key", "_probe")
    return d.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def reference_scope_flag(df: DataFrame, allow: DataFrame, ref: Column, name: str = "in_roster") -> DataFrame:
    """Adds boolean ``name``: the integer athlete reference is a roster reference."""
    require_entries(allow, ["reference"])
    keys = allow.where(F.col("kind") == "reference").select(F.col("key").alias("_allow_key"), F.lit(True).alias(name))
    d = df.withColumn("_probe", ref.cast("string"))
    d = d.join(keys, d["_probe"] == keys["_allow_key"], "left").drop("_allow_key", "_probe")
    return d.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def profile_scope_flag(df: DataFrame, roster: DataFrame, pid: Column, name: str = "in_roster") -> DataFrame:
    """Adds boolean ``name``: the trimmed lower-cased profile id is a roster profile id."""
    keys = (
        roster.select(F.lower(F.trim("vald_profile_id")).alias("_allow_key"))
        .where(F.col("_allow_key").isNotNull() & (F.col("_allow_key") != ""))
        .distinct()
    )
    if keys.limit(1).count() == 0:
        raise EmptyAllowlistError("scoping enabled but the roster lists no profile ids")
    keys = keys.withColumn(name, F.lit(True))
    d = df.withColumn("_probe", F.lower(F.trim(pid)))
    d = d.join(keys, d["_probe"] == keys["_allow_key"], "left").drop("_allow_key", "_probe")
    return d.withColumn(name, F.coalesce(F.col(name), F.lit(False)))
