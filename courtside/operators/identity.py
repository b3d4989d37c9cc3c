"""Cross-source identity and roster resolution for stats rows.

Each resolution reduces its candidates to one row per join key first
(``min_by`` over the tie-break), then equi-joins, so every stats row keeps
exactly one output row. The lookups are built from the identity and roster
tables, whose size follows the number of athletes, not sessions; Spark's
size-checked broadcast (with sort-merge join beyond the threshold) picks the
physical join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import blank_to_null, is_digits
from courtside.operators.stats import jersey_key, with_payload

IDENTITY_FIELDS = [
    "id",
    "internal_key",
    "display_name",
    "catapult_athlete_id",
    "gymaware_athlete_reference",
    "vald_profile_id",
    "whoop_user_id",
]
ROSTER_FIELDS = ["gymaware_athlete_reference", "vald_profile_id", "display_label", "catapult_jersey"]


def roster_jersey_key(c: str = "catapult_jersey") -> Column:
    return F.lower(blank_to_null(F.col(c)))


def identity_struct(identity: DataFrame) -> DataFrame:
    return identity.select(F.struct(*IDENTITY_FIELDS).alias("ident"), "internal_key")


def identity_by_athlete_id(identity: DataFrame) -> DataFrame:
    """One identity per trimmed non-blank catapult athlete id (lowest internal_key)."""
    return (
        identity.select(blank_to_null("catapult_athlete_id").alias("id_key"), F.struct(*IDENTITY_FIELDS).alias("ident"), "internal_key")
        .where(F.col("id_key").isNotNull())
        .groupBy("id_key")
        .agg(F.min_by("ident", "internal_key").alias("id_match"))
    )


def identity_by_jersey(identity: DataFrame, roster: DataFrame) -> DataFrame:
    """One identity per roster jersey: identities of roster rows wearing it (lowest internal_key)."""
    rj = roster.select(roster_jersey_key().alias("jersey"), F.col("gymaware_athlete_reference").alias("ref")).where(
        F.col("jersey").isNotNull()
    )
    ident = identity.select(F.col("gymaware_athlete_reference").alias("ref"), F.struct(*IDENTITY_FIELDS).alias("ident"), "internal_key")
    return rj.join(ident, "ref").groupBy("jersey").agg(F.min_by("ident", "internal_key").alias("jersey_match"))


def resolve_identity(stats: DataFrame, identity: DataFrame, roster: DataFrame) -> DataFrame:
    """Adds ``identity`` (struct or null), ``match`` ('id', 'jersey' or null) and ``jersey_key``.

    An exact, case-sensitive athlete-id match beats a jersey match through the
    roster; the payload's nested athlete id is not used.
    """
    if "p" not in stats.columns:
        stats = with_payload(stats)
    s = stats.withColumn("jersey_key", jersey_key())
    s = s.join(identity_by_athlete_id(identity), s["athlete_id"] == F.col("id_key"), "left").drop("id_key")
    s = s.join(identity_by_jersey(identity, roster), s["jersey_key"] == F.col("jersey"), "left").drop("jersey")
    return (
        s.withColumn("identity", F.coalesce("id_match", "jersey_match"))
        .withColumn(
            "match",
            F.when(F.col("id_match").isNotNull(), "id").when(F.col("jersey_match").isNotNull(), "jersey"),
        )
        .drop("id_match", "jersey_match")
    )


def resolve_roster(resolved: DataFrame, roster: DataFrame) -> DataFrame:
    """Adds ``roster`` (struct or null) plus the merged ``gymaware_athlete_reference``,
    ``vald_profile_id`` and ``whoop_user_id`` of the row's athlete.

    The roster row is the one with the identity's reference, else the lowest
    reference among roster rows wearing the row's jersey. Identity values win
    over roster values.
    """
    by_ref = roster.select(
        F.col("gymaware_athlete_reference").alias("_ref"), F.struct(*ROSTER_FIELDS).alias("ref_match")
    )
    by_jersey = (
        roster.select(roster_jersey_key().alias("_jersey"), F.struct(*ROSTER_FIELDS).alias("r"), "gymaware_athlete_reference")
        .where(F.col("_jersey").isNotNull())
        .groupBy("_jersey")
        .agg(F.min_by("r", "gymaware_athlete_reference").alias("jersey_roster"))
    )
    s = resolved.join(by_ref, resolved["identity.gymaware_athlete_reference"] == F.col("_ref"), "left").drop("_ref")
    s = s.join(by_jersey, s["jersey_key"] == F.col("_jersey"), "left").drop("_jersey")
    s = s.withColumn("roster", F.coalesce("ref_match", "jersey_roster")).drop("ref_match", "jersey_roster")
    return (
        s.withColumn(
            "gymaware_athlete_reference",
            F.coalesce(F.col("identity.gymaware_athlete_reference"), F.col("roster.gymaware_athlete_reference")),
        )
        .withColumn("vald_profile_id", F.coalesce(F.col("identity.vald_profile_id"), F.col("roster.vald_profile_id")))
        .withColumn("whoop_user", blank_to_null(F.col("identity.whoop_user_id")))
    )


def rostered_identities(identity: DataFrame, roster: DataFrame) -> DataFrame:
    """Identities whose reference is on the roster, with their trimmed non-blank catapult id."""
    refs = roster.select("gymaware_athlete_reference").distinct()
    return (
        identity.join(refs, "gymaware_athlete_reference", "left_semi")
        .withColumn("catapult_id", blank_to_null("catapult_athlete_id"))
        .where(F.col("catapult_id").isNotNull())
    )


def digit_reference(c: str = "athlete_reference") -> Column:
    """A trimmed all-digit athlete reference as a bigint; any other text is null."""
    s = F.trim(F.col(c))
    return F.when(is_digits(s), s.try_cast("bigint"))
