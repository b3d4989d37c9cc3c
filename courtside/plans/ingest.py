"""Ingest jobs: landed vendor responses to staged, scoped raw rows.

Every job reads the landing table, keeps one copy of each response, parses
the bodies with ``try_parse_json`` (bad input yields no record, never an
error) and returns the staged rows as a DataFrame. Writing them is done by
``courtside.sinks``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import (
    ZERO_UUID,
    blank_to_null,
    clean_text,
    field,
    field_long,
    field_number,
    field_numeric,
    field_text,
    is_object,
    iso_instant,
    json_type,
    normalize_uuid,
    numeric_text,
    strip_ws,
)
from courtside.functions.time import epoch_seconds_from_recorded
from courtside.operators.scope import (
    EmptyAllowlistError,
    athlete_scope_flag,
    build_allowlist,
    profile_scope_flag,
    reference_allowlist,
    reference_scope_flag,
    require_entries,
)
from courtside.plans.read_models import _t
from courtside.sources.landed import explode_elements, ndjson_lines, page_records, responses
from courtside.sources.landed import array_of, parse

# ---------------------------------------------------------------- allowlist


def allowlist(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return build_allowlist(t.roster_cohort, t.athlete_identity)


# ---------------------------------------------------------------- session stats


def truthy(f: Column) -> Column:
    """Truthiness of a JSON value: not null, not empty text, not 0, not false, not empty."""
    t = json_type(f)
    s = F.try_variant_get(f, "$", "string")
    return (
        F.when(f.isNull() | (t == "null"), False)
        .when(t == "string", s != "")
        .when(t == "number", F.try_variant_get(f, "$", "double") != 0)
        .when(t == "boolean", F.try_variant_get(f, "$", "boolean"))
        .when(t == "array", F.size(F.try_variant_get(f, "$", "array<variant>")) > 0)
        .when(t == "object", F.size(F.try_variant_get(f, "$", "map<string,variant>")) > 0)
        .otherwise(False)
    )


def first_truthy_text(v: Column, paths) -> Column:
    """Text of the first truthy value among the key paths (each a tuple of keys)."""
    out = None
    for keys in reversed(paths):
        f = field(v, *keys)
        txt = F.try_variant_get(f, "$", "string")
        out = F.when(truthy(f), txt).otherwise(out if out is not None else F.lit(None).cast("string"))
    return out


ATHLETE_ID_PATHS = [("athlete_id",), ("participating_athlete", "id"), ("participating_athlete_id",)]


def tracker_activities(landed: DataFrame) -> DataFrame:
    """Distinct activity ids from activity listings, each at its first listing.

    Columns: activity_id, activity_name, start_time (double), landed_at,
    response_id, position.
    """
    el = explode_elements(responses(landed, "tracker", "activities"))
    el = el.select(
        blank_to_null(field_text("element", "id")).alias("activity_id"),
        field_text("element", "name").alias("activity_name"),
        field_numeric("element", "start_time").alias("start_time"),
        "landed_at",
        "response_id",
        "position",
    ).where(F.col("activity_id").isNotNull())
    first = el.groupBy("activity_id").agg(
        F.min_by(
            F.struct("activity_name", "start_time", "landed_at", "response_id", "position"),
            F.struct("landed_at", "response_id", "position"),
        ).alias("f")
    )
    return first.select("activity_id", "f.*")


def stats_records(landed: DataFrame) -> DataFrame:
    """Elements of landed stats bodies (one copy per response), with context."""
    el = explode_elements(responses(landed, "tracker", "stats"), keep_non_objects=True)
    return el


def _scope_stats(df: DataFrame, roster: DataFrame, identity: DataFrame) -> DataFrame:
    allow = build_allowlist(roster, identity)
    return athlete_scope_flag(
        df,
        allow,
        jersey=field_text("element", "athlete_jersey"),
        athlete_uuid=F.col("_athlete_text") if "_athlete_text" in df.columns else first_truthy_text(F.col("element"), ATHLETE_ID_PATHS),
    )


def export_stats(landed: DataFrame, roster: DataFrame, identity: DataFrame, n: int = 0, scoped: bool = False) -> DataFrame:
    """Per-athlete stats records of the listed activities (the first ``n`` if positive), tagged with their activity.

    ``record`` is the record as JSON with its activity set as ``source_activity_id``.
    """
    acts = tracker_activities(landed)
    if n and n > 0:
        acts = acts.orderBy("landed_at", "response_id", "position").limit(n)
    kept = acts.select(F.col("activity_id").alias("source_activity_id"))
    rec = stats_records(landed).where("is_object")
    rec = rec.join(kept, rec["activity_id"] == kept["source_activity_id"], "left_semi").withColumn(
        "source_activity_id", F.col("activity_id")
    )
    if scoped:
        rec = _scope_stats(rec, roster, identity).where("in_roster")
    fields = F.map_filter(F.try_variant_get("element", "$", "map<string,variant>"), lambda k, _: k != "source_activity_id")
    tag = F.create_map(F.lit("source_activity_id"), F.to_variant_object(F.array("source_activity_id")))
    tag = F.transform_values(tag, lambda _, v: F.try_variant_get(v, "$[0]", "variant"))
    return rec.select("response_id", "position", "source_activity_id", F.to_json(F.map_concat(fields, tag)).alias("record"))


def stats_export(spark: SparkSession, root: str, n: int = 0, scoped: bool = False) -> DataFrame:
    t = _t(spark, root)
    return export_stats(t.landed_responses, t.roster_cohort, t.athlete_identity, n=n, scoped=scoped)


def _metric(v: Column, key: str):
    """(value, ok): a missing key gives 0.0; JSON null stays null; text must be numeric."""
    f = field(v, key)
    t = json_type(f)
    num = F.when(t == "number", F.try_variant_get(f, "$", "double")).when(
        t == "string", numeric_text(F.try_variant_get(f, "$", "string"))
    )
    value = F.when(f.isNull(), F.lit(0.0)).when(t == "null", F.lit(None).cast("double")).otherwise(num)
    ok = f.isNull() | (t == "null") | num.isNotNull()
    return value, ok


def staged_stats(landed: DataFrame, roster: DataFrame, identity: DataFrame, scoped: bool = False) -> DataFrame:
    """All landed stats records with their outcome ('accepted' or a reject reason) and typed fields."""
    rec = stats_records(landed)
    e = F.col("element")
    rec = rec.withColumn("_athlete_text", first_truthy_text(e, ATHLETE_ID_PATHS))
    act = normalize_uuid(F.coalesce(F.col("activity_id"), field_text(e, "source_activity_id")))
    athlete = normalize_uuid(F.col("_athlete_text"))
    d, d_ok = _metric(e, "total_distance")
    l, l_ok = _metric(e, "total_player_load")
    ft, ft_ok = _metric(e, "field_time")
    s = rec.select(
        "response_id",
        "position",
        "landed_at",
        "is_object",
        "element",
        "element_text",
        "_athlete_text",
        act.alias("activity_id"),
        athlete.alias("athlete_id"),
        F.coalesce(athlete, F.lit(ZERO_UUID)).alias("athlete_key"),
        blank_to_null(field_text(e, "athlete_jersey")).alias("athlete_jersey"),
        d.alias("total_distance"),
        l.alias("total_player_load"),
        ft.alias("field_time"),
        (d_ok & l_ok & ft_ok).alias("metrics_ok"),
    )
    if scoped:
        s = _scope_stats(s, roster, identity)
    else:
        s = s.withColumn("in_roster", F.lit(True))
    outcome = (
        F.when(~F.col("is_object"), "not_object")
        .when(F.col("activity_id").isNull(), "bad_key")
        .when(~F.col("in_roster"), "out_of_roster")
        .otherwise("accepted")
    )
    return s.withColumn("outcome", outcome)


STATS_UPLOAD_COLUMNS = [
    "response_id",
    "position",
    "activity_id",
    "athlete_id",
    "athlete_key",
    "athlete_jersey",
    "total_distance",
    "total_player_load",
    "field_time",
    "metrics_ok",
]


def upload_stats(landed: DataFrame, roster: DataFrame, identity: DataFrame, scoped: bool = False) -> DataFrame:
    s = staged_stats(landed, roster, identity, scoped)
    return s.where(F.col("outcome") == "accepted").select(*STATS_UPLOAD_COLUMNS)


def stats_upload(spark: SparkSession, root: str, scoped: bool = False) -> DataFrame:
    t = _t(spark, root)
    return upload_stats(t.landed_responses, t.roster_cohort, t.athlete_identity, scoped)


# ---------------------------------------------------------------- barbell sets


def _day_start_epoch(d) -> float:
    d = _dt.date.fromisoformat(str(d)) if not isinstance(d, _dt.date) else d
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp()


def barbell_lines(landed: DataFrame, resource: str = "sets") -> DataFrame:
    """Non-blank NDJSON lines of barbell bodies with parse outcome."""
    return ndjson_lines(responses(landed, "barbell", resource))


def athlete_reference_int(v: Column) -> Column:
    """athleteReference as an integer: a JSON integer, or trimmed text of digits."""
    f = field(v, "athleteReference")
    t = json_type(f)
    s = F.trim(F.try_variant_get(f, "$", "string"))
    d = F.try_variant_get(f, "$", "double")
    return (
        F.when((t == "number") & (d == F.floor(d)), F.try_variant_get(f, "$", "bigint"))
        .when((t == "string") & s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))
    )


def export_sets(
    landed: DataFrame,
    roster: DataFrame,
    start=None,
    end=None,
    modified_since: float | None = None,
    scoped: bool = False,
    resource: str = "sets",
) -> DataFrame:
    """Barbell records of a date window: first copy per set reference, optionally roster-scoped.

    ``start``/``end`` are dates (``end`` inclusive); None leaves that side open.
    """
    if start is not None and end is not None and _dt.date.fromisoformat(str(end)) < _dt.date.fromisoformat(str(start)):
        raise ValueError("end is before start")
    lines = barbell_lines(landed, resource).where("is_object")
    r = F.col("record")
    rec_s = epoch_seconds_from_recorded(field_numeric(r, "recorded"))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (rec_s >= F.lit(_day_start_epoch(start)))
    if end is not None:
        cond = cond & (rec_s < F.lit(_day_start_epoch(end) + 86400.0))
    if modified_since is not None:
        cond = cond & (epoch_seconds_from_recorded(field_numeric(r, "modified")) >= F.lit(float(modified_since)))
    w = lines.where(cond)
    ref = field_text(r, "reference")
    key = F.when(ref.isNotNull() & (ref != ""), F.concat(F.lit("r:"), ref)).otherwise(F.concat(F.lit("j:"), F.to_json(r)))
    w = w.select(
        key.alias("_key"),
        F.struct(
            ref.alias("reference"),
            athlete_reference_int(r).alias("athlete_reference"),
            field_numeric(r, "recorded").alias("recorded"),
            "response_id",
            F.col("line_no").cast("int").alias("line_no"),
            F.col("line").alias("record"),
            "landed_at",
        ).alias("row"),
        F.struct("landed_at", "response_id", "line_no").alias("by"),
    )
    first = w.groupBy("_key").agg(F.min_by("row", "by").alias("row")).select("row.*")
    if scoped:
        first = reference_scope_flag(first, reference_allowlist(roster), F.col("athlete_reference")).where("in_roster").drop("in_roster")
    return first.select("reference", "athlete_reference", "recorded", "response_id", "line_no", "record", "landed_at")


def sets_export(spark: SparkSession, root: str, start=None, end=None, modified_since=None, scoped: bool = False) -> DataFrame:
    t = _t(spark, root)
    return export_sets(t.landed_responses, t.roster_cohort, start, end, modified_since, scoped).drop("landed_at")


SET_NUMBER_FIELDS = [
    ("recorded", "recorded"),
    ("modified", "modified"),
    ("athleteWeight", "athlete_weight"),
    ("barWeight", "bar_weight"),
    ("height", "height"),
    ("dip", "dip"),
    ("meanVelocity", "mean_velocity"),
    ("peakVelocity", "peak_velocity"),
    ("meanPower", "mean_power"),
    ("peakPower", "peak_power"),
    ("meanWattsPerKg", "mean_watts_per_kg"),
    ("peakWattsPerKg", "peak_watts_per_kg"),
]
SET_TEXT_FIELDS = [
    ("athleteName", "athlete_name"),
    ("exerciseName", "exercise_name"),
    ("velocityZone", "velocity_zone"),
    ("activityName", "activity_name"),
    ("activityReference", "activity_reference"),
]


def stage_sets(exported: DataFrame) -> DataFrame:
    """Typed raw set rows from exported records; a falsy reference drops the record."""
    r = parse("record")
    d = exported.withColumn("_r", r)
    v = F.col("_r")
    ref_f = field(v, "reference")
    targets = field(v, "targets")
    cols = [
        F.try_variant_get(ref_f, "$", "string").alias("gymaware_reference"),
        field_text(v, "athleteReference").alias("athlete_reference"),
        *[field_number(v, k).alias(n) for k, n in SET_NUMBER_FIELDS],
        *[field_text(v, k).alias(n) for k, n in SET_TEXT_FIELDS],
        field_long(v, "repCount").cast("int").alias("rep_count"),
        F.when(json_type(targets) == "object", F.get_json_object("record", "$.targets")).alias("targets"),
        F.col("record").alias("raw"),
        "response_id",
        "line_no",
    ]
    return d.where(truthy(ref_f)).select(*cols)


def sets_upload(spark: SparkSession, root: str, scoped: bool = False) -> DataFrame:
    t = _t(spark, root)
    staged = stage_sets(export_sets(t.landed_responses, t.roster_cohort, scoped=scoped))
    return staged.select(*SETS_UPLOAD_COLUMNS)


SETS_UPLOAD_COLUMNS = [
    "gymaware_reference",
    "athlete_reference",
    "recorded",
    "modified",
    "exercise_name",
    "bar_weight",
    "rep_count",
    "mean_velocity",
    "peak_velocity",
    "mean_power",
    "targets",
]


def request_windows(ranges: DataFrame, days: int = 28) -> DataFrame:
    """Split (range_start, range_end) date ranges (end inclusive) into half-open windows
    of ``days`` days anchored at the range start, the last one clipped."""
    r = ranges.where(F.col("range_end") >= F.col("range_start"))
    n = F.floor(F.datediff("range_end", "range_start") / F.lit(days))
    ks = F.sequence(F.lit(0), n.cast("int"))
    w = r.select("range_start", "range_end", F.explode(ks).alias("k"))
    s = F.date_add("range_start", (F.col("k") * days).cast("int"))
    e = F.least(F.date_add(s, days), F.date_add("range_end", 1))
    return w.select("range_start", "range_end", s.alias("window_start"), e.alias("window_end"))


def backfill_windows(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    t = _t(spark, root)
    l = t.landed_responses.where(
        (F.col("vendor") == "barbell") & (F.col("resource") == "sets") & F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    )
    ranges = l.select(F.to_date("window_start").alias("range_start"), F.to_date("window_end").alias("range_end")).distinct()
    return request_windows(ranges, days)


# ---------------------------------------------------------------- profiles

PROFILE_WRAPPERS = ["profiles", "items", "data", "results", "value"]
# Deepest nesting of groups searched for profiles.
GROUP_DEPTH = 8


def _is_profile(x: Column) -> Column:
    return is_object(x) & (field(x, "profileId").isNotNull() | field(x, "profile_id").isNotNull())


def _profile_list(v: Column) -> Column:
    """The profile array of a body by the first matching shape (groups handled separately)."""
    bare = array_of(v)
    wrapped = None
    for k in reversed(PROFILE_WRAPPERS):
        arr = array_of(field(v, k))
        ok = arr.isNotNull() & (F.size(arr) > 0) & _is_profile(F.element_at(arr, 1))
        wrapped = F.when(ok, arr).otherwise(wrapped if wrapped is not None else F.lit(None))
    return F.coalesce(bare, wrapped)


def _group_ids(x: Column) -> Column:
    """A profile's own group ids: a list, or comma-joined text; trimmed, blanks removed."""
    g = F.coalesce(field(x, "groupId"), field(x, "group_id"))
    t = json_type(g)
    as_list = F.transform(F.try_variant_get(g, "$", "array<variant>"), lambda e: F.try_variant_get(e, "$", "string"))
    as_text = F.split(F.try_variant_get(g, "$", "string"), ",")
    parts = F.when(t == "array", as_list).when(t.isin("string", "number"), as_text)
    return F.filter(F.transform(parts, lambda s: F.trim(s)), lambda s: s.isNotNull() & (s != ""))


_NODE = "struct<kind:string,elem:variant,gid:string>"


def profile_elements(landed: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Profiles of every landed profile body with their group ids and body order.

    A body holding a flat profile list (bare, or under one of the wrapper
    keys) yields that list; otherwise its ``groups`` are walked down to
    ``GROUP_DEPTH`` levels as one chain of generator steps, each group handing
    its id to profiles without their own.

    Columns: response_id, tenant_id, landed_at, path (array<int>, body order),
    element (variant), groups (array<string>). With ``keep_invalid`` the
    non-object elements and objects without a profile id are kept too, flagged
    by ``is_object`` and ``is_profile``.
    """
    b = responses(landed, "profiles", "profiles").withColumn("_v", parse("body"))
    flat = _profile_list(F.col("_v"))
    groups = array_of(field("_v", "groups"))
    # Where top groups hold profiles themselves ("d"), groups inside them are not searched.
    direct = F.exists(groups, lambda g: F.coalesce(F.size(array_of(field(g, "profiles"))) > 0, F.lit(False)))
    top = F.coalesce(
        F.transform(flat, lambda e: F.struct(F.lit("p").alias("kind"), e.alias("elem"), F.lit(None).cast("string").alias("gid"))),
        F.transform(groups, lambda g: F.struct(F.when(direct, "d").otherwise("g").alias("kind"), g.alias("elem"), F.lit(None).cast("string").alias("gid"))),
    )
    d = b.select("response_id", "tenant_id", "landed_at", F.posexplode(top).alias("_pos", "node")).select(
        "response_id", "tenant_id", "landed_at", F.array("_pos").alias("path"), "node"
    )
    for _ in range(GROUP_DEPTH):
        n = F.col("node")
        named = [F.try_variant_get(field(n["elem"], k), "$", "string") for k in ("id", "groupId", "group_id")]
        gid = F.coalesce(*named, n["gid"])
        as_node = lambda kind: (lambda e: F.struct(F.lit(kind).alias("kind"), e.alias("elem"), gid.alias("gid")))
        kids = F.when(n["kind"] == "p", F.array(n)).otherwise(
            F.concat(
                F.coalesce(F.transform(array_of(field(n["elem"], "profiles")), as_node("p")), F.array().cast(f"array<{_NODE}>")),
                F.when(n["kind"] == "g", F.coalesce(F.transform(array_of(field(n["elem"], "groups")), as_node("g")), F.array().cast(f"array<{_NODE}>"))).otherwise(
                    F.array().cast(f"array<{_NODE}>")
                ),
            )
        )
        d = d.select(
            "response_id",
            "tenant_id",
            "landed_at",
            F.col("path"),
            (F.col("node.kind") == "p").alias("_done"),
            F.posexplode(kids).alias("_pos", "_kid"),
        ).select(
            "response_id",
            "tenant_id",
            "landed_at",
            F.when(F.col("_done"), F.col("path")).otherwise(F.concat("path", F.array("_pos"))).alias("path"),
            F.col("_kid").alias("node"),
        )
    out = d.where(F.col("node.kind") == "p").select(
        "response_id", "tenant_id", "landed_at", "path", F.col("node.elem").alias("element"), F.col("node.gid").alias("inherited")
    )
    if not keep_invalid:
        out = out.where(_is_profile(F.col("element")))
    else:
        out = out.withColumn("is_object", is_object("element")).withColumn("is_profile", _is_profile(F.col("element")))
    own = _group_ids(F.col("element"))
    groups = F.when(F.size(own) > 0, own).when(F.col("inherited").isNotNull(), F.array("inherited")).otherwise(F.array().cast("array<string>"))
    return out.withColumn("groups", groups).drop("inherited")


def flatten_profiles(landed: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """One row per (tenant response, profile id): the first record, with group ids merged.

    ``elements`` may pass precomputed ``profile_elements`` rows (invalid ones are ignored).
    """
    p = profile_elements(landed) if elements is None else elements
    if "is_profile" in p.columns:
        p = p.where("is_profile").drop("is_profile", "is_object")
    pid = F.coalesce(field_text("element", "profileId"), field_text("element", "profile_id"))
    p = p.withColumn("profile_id", pid).where(F.col("profile_id").isNotNull())
    agg = p.groupBy("response_id", "profile_id").agg(
        F.min_by(F.struct("tenant_id", "landed_at", F.to_json("element").alias("record")), "path").alias("first"),
        F.sort_array(F.collect_list(F.struct("path", "groups"))).alias("_g"),
        F.min("path").alias("_first"),
    )
    merged = F.array_distinct(F.flatten(F.transform("_g", lambda x: x["groups"])))
    order = Window.partitionBy("response_id").orderBy("_first")
    return agg.select(
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        "response_id",
        F.col("first.tenant_id").alias("tenant_id"),
        "profile_id",
        F.col("first.record").alias("record"),
        F.when(F.size(merged) > 0, F.array_join(merged, ",")).alias("group_id"),
        F.col("first.landed_at").alias("landed_at"),
    )


def profiles_flatten(spark: SparkSession, root: str) -> DataFrame:
    return flatten_profiles(_t(spark, root).landed_responses).drop("landed_at", "position")


def tenant_list(landed: DataFrame) -> DataFrame:
    """Tenant ids listed by landed tenant bodies (bare array or under tenants/items/data)."""
    el = explode_elements(responses(landed, "profiles", "tenants"), wrappers=("tenants", "items", "data"))
    return el.select(field_text("element", "id").alias("tenant_id")).where(F.col("tenant_id").isNotNull()).distinct()


def count_profiles(landed: DataFrame) -> DataFrame:
    """Distinct profiles in each tenant's latest landed export; listed tenants without one count 0."""
    f = flatten_profiles(landed)
    latest = f.groupBy("tenant_id").agg(F.max_by("response_id", F.struct("landed_at", "response_id")).alias("rid"))
    counts = (
        f.join(latest, (f["tenant_id"] == latest["tenant_id"]) & (f["response_id"] == latest["rid"]), "left_semi")
        .groupBy("tenant_id")
        .agg(F.countDistinct(F.lower(F.trim("profile_id"))).alias("profiles"))
    )
    tenants = tenant_list(landed).unionByName(f.select("tenant_id")).where(F.col("tenant_id").isNotNull()).distinct()
    return tenants.join(counts, "tenant_id", "left").select("tenant_id", F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"))


def profile_counts(spark: SparkSession, root: str) -> DataFrame:
    return count_profiles(_t(spark, root).landed_responses)


def _camel_else_snake(v: Column, camel: str, snake: str) -> Column:
    a = field_text(v, camel)
    return F.coalesce(F.when(a != "", a), field_text(v, snake))


def stage_profiles(flat: DataFrame, roster: DataFrame | None = None, scoped: bool = False) -> DataFrame:
    """Typed profile rows; optionally only rostered profile ids."""
    d = flat.withColumn("_r", parse("record"))
    v = F.col("_r")
    out = d.select(
        "response_id",
        strip_ws("tenant_id").alias("tenant_id"),
        "profile_id",
        _camel_else_snake(v, "syncId", "sync_id").alias("sync_id"),
        _camel_else_snake(v, "givenName", "given_name").alias("given_name"),
        _camel_else_snake(v, "familyName", "family_name").alias("family_name"),
        iso_instant(_camel_else_snake(v, "dateOfBirth", "date_of_birth")).alias("date_of_birth"),
        _camel_else_snake(v, "externalId", "external_id").alias("external_id"),
        field_text(v, "email").alias("email"),
        "group_id",
        _camel_else_snake(v, "beingMergedWithProfileId", "being_merged_with_profile_id").alias("being_merged_with_profile_id"),
        iso_instant(
            _camel_else_snake(v, "beingMergedWithProfileExpiryDateUtc", "being_merged_with_profile_expiry_date_utc")
        ).alias("being_merged_with_expiry_utc"),
        F.col("record").alias("raw"),
        "position",
    )
    if scoped:
        out = profile_scope_flag(out, roster, F.col("profile_id")).where("in_roster").drop("in_roster")
    return out


def profiles_upload(spark: SparkSession, root: str, scoped: bool = False) -> DataFrame:
    t = _t(spark, root)
    staged = stage_profiles(flatten_profiles(t.landed_responses), t.roster_cohort, scoped)
    return staged.select(*PROFILES_UPLOAD_COLUMNS)


PROFILES_UPLOAD_COLUMNS = ["response_id", "tenant_id", "profile_id", "given_name", "family_name", "date_of_birth", "email", "group_id"]


# ---------------------------------------------------------------- wearable

WEARABLE_RESOURCES = ["sleep", "workout", "cycle", "recovery"]
# Accounts whose access expires within this many seconds must be refreshed first.
REFRESH_MARGIN_SECONDS = 300


# Default look-back of the nightly wearable pull, in days.
DEFAULT_LOOKBACK_DAYS = 14


def in_lookback(df: DataFrame, ts: Column, now, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Rows whose timestamp lies in the pull window [now - max(1, days) days, now]."""
    now_c = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    span = max(1, int(days))
    return df.where((ts >= now_c - F.expr(f"INTERVAL {span} DAYS")) & (ts <= now_c))


def select_profiles(profiles: DataFrame, tenant: str | None = None, ids=None, group: str | None = None) -> DataFrame:
    """Profile request filters: one tenant, a list of profile ids, membership of one group."""
    p = profiles
    if tenant is not None:
        p = p.where(F.trim("tenant_id") == tenant.strip())
    if ids is not None:
        p = p.where(F.lower(F.trim("profile_id")).isin([i.strip().lower() for i in ids]))
    if group is not None:
        p = p.where(F.array_contains(F.transform(F.split(F.coalesce("group_id", F.lit("")), ","), lambda g: F.trim(g)), group.strip()))
    return p


def links_for_pull(links: DataFrame, roster: DataFrame | None = None, scoped: bool = False, user: str | None = None) -> DataFrame:
    """Accounts the pull may use: not flagged for reconnect and holding a refresh token."""
    l = links.where(~F.coalesce(F.col("needs_reconnect"), F.lit(False)) & F.coalesce(F.col("has_refresh_token"), F.lit(False)))
    if user is not None:
        l = l.where(F.col("whoop_user_id") == user)
    if scoped:
        allow = reference_allowlist(roster)
        require_entries(allow, ["reference"])
        keys = allow.select(F.col("key").alias("_k"))
        l = l.join(keys, F.trim(l["state_label"]) == keys["_k"], "left_semi")
    return l


def eligible(links: DataFrame, roster: DataFrame, now, user: str | None = None, scoped: bool = False) -> DataFrame:
    l = links_for_pull(links, roster, scoped, user)
    now_c = F.lit(now).cast("timestamp") if not isinstance(now, Column) else now
    refresh = F.col("expires_at").isNull() | (
        F.col("expires_at") <= now_c + F.expr(f"INTERVAL {REFRESH_MARGIN_SECONDS} SECONDS")
    )
    return l.select("whoop_user_id", "state_label", refresh.alias("needs_refresh"))


def eligible_links(spark: SparkSession, root: str, now=None, user: str | None = None, scoped: bool = False) -> DataFrame:
    """Eligible accounts at ``now``; by default ``now`` is the newest link update time."""
    t = _t(spark, root)
    links = t.wearable_links
    if now is None:
        now_c = F.lit(links.agg(F.max("updated_at")).first()[0]).cast("timestamp")
    else:
        now_c = F.lit(now).cast("timestamp")
    return eligible(links, t.roster_cohort, now_c, user, scoped)


def _int_key(f: Column) -> Column:
    """Integer ids: JSON numbers (fractions truncate) or trimmed signed digit text."""
    t = json_type(f)
    s = F.trim(F.try_variant_get(f, "$", "string"))
    return F.when(t == "number", F.try_variant_get(f, "$", "bigint")).when(
        (t == "string") & s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint")
    )


def wearable_pages(landed: DataFrame, users: DataFrame) -> DataFrame:
    """Records of landed wearable pages of the given users, with key and outcome."""
    pages = responses(landed, "wearable", WEARABLE_RESOURCES).join(users.select("whoop_user_id"), "whoop_user_id", "left_semi")
    rec = page_records(pages)
    e = F.col("element")
    text_id = blank_to_null(field_text(e, "id"))
    cyc = F.when(F.col("resource") == "cycle", _int_key(field(e, "id"))).when(
        F.col("resource") == "recovery", _int_key(field(e, "cycle_id"))
    )
    key = F.when(F.col("resource").isin("sleep", "workout"), text_id).otherwise(cyc.cast("string"))
    return rec.withColumn("cycle_id", cyc).withColumn("record_key", key)


def pull_pages(rec: DataFrame) -> DataFrame:
    """The pages of the pulls that the records of :func:`wearable_pages` come from, with their cursors."""
    return rec.select("whoop_user_id", "resource", "window_start", "window_end", "page_no", "landed_at", "response_id", "cursor").distinct()


def failed_users(pages: DataFrame) -> DataFrame:
    """Users with an incomplete pull: the last page of a pull still has a cursor, in whatever order the pages landed."""
    last = pages.groupBy("whoop_user_id", "resource", "window_start", "window_end").agg(
        F.max_by("cursor", F.struct(F.coalesce("page_no", F.lit(-1)), "landed_at", "response_id")).alias("last_cursor")
    )
    return last.where(F.col("last_cursor").isNotNull() & (F.col("last_cursor") != "")).select("whoop_user_id").distinct()


def sync_wearable(landed: DataFrame, links: DataFrame, roster: DataFrame, scoped: bool = False) -> DataFrame:
    """Staged wearable records of eligible users; users with an incomplete pull are left out."""
    rec = wearable_pages(landed, links_for_pull(links, roster, scoped))
    return staged_wearable(rec).join(failed_users(pull_pages(rec)), "whoop_user_id", "left_anti").select(*WEARABLE_COLUMNS)


WEARABLE_COLUMNS = ["response_id", "position", "resource", "record_key", "cycle_id", "whoop_user_id", "payload", "landed_at"]


def staged_wearable(rec: DataFrame) -> DataFrame:
    """The records of :func:`wearable_pages` that have a valid key, whether or not their pull is complete."""
    return rec.where(F.col("is_object") & F.col("record_key").isNotNull()).select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "resource",
        "record_key",
        "cycle_id",
        "whoop_user_id",
        F.to_json("element").alias("payload"),
        "landed_at",
    )


def wearable_sync(spark: SparkSession, root: str, scoped: bool = False) -> DataFrame:
    t = _t(spark, root)
    return sync_wearable(t.landed_responses, t.wearable_links, t.roster_cohort, scoped).drop("payload", "landed_at")


def wearable_run_audit(landed: DataFrame, links: DataFrame, roster: DataFrame, scoped: bool = False) -> DataFrame:
    """One run-audit row: per-user record counts and errors; ok is false on any error."""
    users = links_for_pull(links, roster, scoped)
    rec = wearable_pages(landed, users)
    return audit_of(users, staged_wearable(rec), failed_users(pull_pages(rec)))


def audit_of(users: DataFrame, staged: DataFrame, failed: DataFrame) -> DataFrame:
    """The run-audit row for the eligible users, their staged records and the users whose pull failed."""
    failed = failed.withColumn("error", F.lit("incomplete pull"))
    counts = staged.groupBy("whoop_user_id").agg(F.count(F.lit(1)).alias("records"))
    per_user = users.select("whoop_user_id").join(counts, "whoop_user_id", "left").join(failed, "whoop_user_id", "left")
    per_user = per_user.select(
        "whoop_user_id",
        F.when(F.col("error").isNull(), F.coalesce("records", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("records"),
        "error",
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("records").cast("bigint").alias("records"),
        F.count("error").alias("errors"),
        (F.count("error") == 0).alias("ok"),
        F.to_json(F.map_from_entries(F.collect_list(F.struct("whoop_user_id", F.struct("records", "error"))))).alias("summary"),
    )


def wearable_audit(spark: SparkSession, root: str, scoped: bool = False) -> DataFrame:
    t = _t(spark, root)
    return wearable_run_audit(t.landed_responses, t.wearable_links, t.roster_cohort, scoped)


def dry_run_counts(landed: DataFrame, links: DataFrame, roster: DataFrame, scoped: bool = False) -> DataFrame:
    """Valid-key record counts per eligible user and resource, zeros included."""
    users = links_for_pull(links, roster, scoped).select("whoop_user_id")
    rec = wearable_pages(landed, users).where(F.col("is_object") & F.col("record_key").isNotNull())
    counts = rec.groupBy("whoop_user_id", "resource").agg(F.count(F.lit(1)).alias("records"))
    grid = users.select("whoop_user_id", F.explode(F.array(*[F.lit(r) for r in WEARABLE_RESOURCES])).alias("resource"))
    return grid.join(counts, ["whoop_user_id", "resource"], "left").select(
        "whoop_user_id", "resource", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def wearable_dry_run(spark: SparkSession, root: str, scoped: bool = False) -> DataFrame:
    t = _t(spark, root)
    return dry_run_counts(t.landed_responses, t.wearable_links, t.roster_cohort, scoped)


# ---------------------------------------------------------------- roster sheets


def _first_index(cells: Column, *needles: str) -> Column:
    """0-based index of the first header cell containing all needles, or null."""
    idx = F.when(F.size(cells) > 0, F.sequence(F.lit(0), F.size(cells) - 1)).otherwise(F.array().cast("array<int>"))
    hits = F.filter(idx, lambda i: _all_in(F.lower(F.trim(F.try_element_at(cells, i + 1))), needles))
    return F.try_element_at(hits, F.lit(1))


def _all_in(s: Column, needles) -> Column:
    c = F.lit(True)
    for n in needles:
        c = c & s.contains(n)
    return c


def _cell(cells: Column, i: Column) -> Column:
    return F.when(i.isNotNull() & (i < F.size(cells)), F.try_element_at(cells, i + 1))


UUID_PATTERN = r"([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})"


def sheet_rows(sheet: DataFrame) -> DataFrame:
    """Normalised roster rows from uploaded sheets: reference, label, profile id, jersey."""
    s = sheet.dropDuplicates(["sheet_file", "row_no"])
    header = s.where(F.col("row_no") == 0).select(
        "sheet_file",
        F.exists("cells", lambda c: _all_in(F.lower(c), ["gymaware", "api"])).alias("modern"),
        _first_index(F.col("cells"), "last", "name").alias("i_last"),
        _first_index(F.col("cells"), "first", "name").alias("i_first"),
        _first_index(F.col("cells"), "gymaware", "api").alias("i_ref"),
        _first_index(F.col("cells"), "vald", "profile").alias("i_vald"),
        _first_index(F.col("cells"), "catapult", "jersey").alias("i_jersey"),
    )
    d = s.join(header, "sheet_file", "left")
    modern = F.coalesce(F.col("modern"), F.lit(False))
    cells = F.col("cells")
    last = F.when(modern, _cell(cells, F.col("i_last"))).otherwise(_cell(cells, F.lit(1)))
    first = F.when(modern, _cell(cells, F.col("i_first"))).otherwise(_cell(cells, F.lit(2)))
    ref = F.when(modern, _cell(cells, F.col("i_ref"))).otherwise(_cell(cells, F.lit(3)))
    vald = F.when(modern, _cell(cells, F.col("i_vald")))
    jersey = F.when(modern, _cell(cells, F.col("i_jersey")))
    usable = F.when(modern, (F.col("row_no") > 0) & F.col("i_last").isNotNull() & F.col("i_first").isNotNull() & F.col("i_ref").isNotNull()).otherwise(
        F.size(cells) >= 4
    )
    r = strip_ws(ref)
    ref_int = F.when(r.rlike(r"^[+-]?[0-9]+(\.0*)?\z") & ~r.contains("API ID"), F.regexp_extract(r, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))
    ln = F.coalesce(strip_ws(last), F.lit(""))
    fn = F.coalesce(strip_ws(first), F.lit(""))
    label = F.regexp_replace(F.concat(ln, F.lit(", "), fn), r"^[, ]+|[, ]+$", "")
    vald_clean = clean_text(vald)
    out = d.where(usable).select(
        "sheet_file",
        "row_no",
        ref_int.alias("gymaware_athlete_reference"),
        F.when(label != "", label).alias("display_label"),
        F.lower(F.regexp_extract(vald_clean, UUID_PATTERN, 1)).alias("_vald"),
        clean_text(jersey).alias("catapult_jersey"),
    )
    out = out.withColumn("vald_profile_id", F.when(F.col("_vald") != "", F.col("_vald"))).drop("_vald")
    return out.where(F.col("gymaware_athlete_reference").isNotNull())


def upsert_roster(current: DataFrame, sheet: DataFrame) -> DataFrame:
    """New roster: the last sheet row per reference (nulls overwrite) plus untouched current rows."""
    rows = sheet_rows(sheet)
    last = rows.groupBy("gymaware_athlete_reference").agg(
        F.max_by(F.struct("display_label", "vald_profile_id", "catapult_jersey"), F.struct("sheet_file", "row_no")).alias("r")
    ).select("gymaware_athlete_reference", "r.*", F.lit(True).alias("from_sheet"))
    kept = current.join(last.select("gymaware_athlete_reference"), "gymaware_athlete_reference", "left_anti").select(
        "gymaware_athlete_reference", "display_label", "vald_profile_id", "catapult_jersey", F.lit(False).alias("from_sheet")
    )
    return last.unionByName(kept)


def roster_sync(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return upsert_roster(t.roster_cohort, t.roster_sheet)


__all__ = [
    "EmptyAllowlistError",
    "allowlist",
    "stats_export",
    "stats_upload",
    "sets_export",
    "sets_upload",
    "backfill_windows",
    "profiles_flatten",
    "profile_counts",
    "profiles_upload",
    "wearable_sync",
    "wearable_dry_run",
    "eligible_links",
    "roster_sync",
]


# ---------------------------------------------------------------- appends to the raw tables

RAW_TIMES = ("created_at", "updated_at", "etl_ingested_at")


def append_stats(staged: DataFrame, out_root: str, batch_id: int, now=None) -> None:
    """Append accepted stats records to the raw stats table and, when their metrics
    parse, to the narrow session-metrics table."""
    from courtside.sinks import append_raw

    ok = staged.where(F.col("outcome") == "accepted")
    raw = ok.select(
        "response_id", "position", "activity_id", "athlete_id", "athlete_key", F.coalesce("element_text", F.to_json("element")).alias("stats_payload")
    )
    append_raw(raw, f"{out_root}/tracker_stats", batch_id, now, order_by=["response_id", "position"], drop=("response_id", "position"))
    metrics = ok.where("metrics_ok").select(
        "response_id", "position", "activity_id", "athlete_id", "total_distance", "total_player_load", "field_time"
    )
    append_raw(
        metrics, f"{out_root}/session_metrics", batch_id, now, order_by=["response_id", "position"], id_col="id", time_cols=("created_at",),
        drop=("response_id", "position"),
    )


def append_sets(staged: DataFrame, out_root: str, batch_id: int, now=None) -> None:
    """Append staged sets, whole record kept in ``raw``, to the raw sets table."""
    from courtside.sinks import append_raw

    append_raw(
        staged, f"{out_root}/lift_sets", batch_id, now, order_by=["response_id", "line_no"], id_col="id", time_cols=RAW_TIMES,
        drop=("response_id", "line_no"),
    )


def append_profiles(staged: DataFrame, out_root: str, batch_id: int, now=None) -> None:
    """Append staged profiles to the raw profile table."""
    from courtside.sinks import append_raw

    append_raw(
        staged, f"{out_root}/athlete_profiles", batch_id, now, order_by=["response_id", "position"], id_col="id", time_cols=RAW_TIMES,
        drop=("response_id", "position"),
    )


def append_wearable(synced: DataFrame, audit: DataFrame, out_root: str, batch_id: int, now=None) -> None:
    """Append staged wearable records (all four resources) and the run's audit row."""
    from courtside.sinks import append_raw

    rec = synced.select(
        "response_id",
        "position",
        "resource",
        F.when(F.col("resource").isin("sleep", "workout"), F.col("record_key")).alias("record_id"),
        "cycle_id",
        "whoop_user_id",
        "payload",
    )
    append_raw(rec, f"{out_root}/wearable_records", batch_id, now, order_by=["response_id", "position"], drop=("response_id", "position"))
    append_raw(audit, f"{out_root}/wearable_run_audit", batch_id, now, id_col="id", time_cols=("finished_at",))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BACKFILL_WINDOWS_SQL = """
WITH ranges AS (
  SELECT DISTINCT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS range_start,
                  CAST(window_end AT TIME ZONE 'UTC' AS DATE) AS range_end
  FROM landed_responses
  WHERE vendor = 'barbell' AND resource = 'sets' AND window_start IS NOT NULL AND window_end IS NOT NULL)
SELECT range_start, range_end,
       CAST(range_start + INTERVAL (k * 28) DAY AS DATE) AS window_start,
       CAST(least(range_start + INTERVAL (k * 28 + 28) DAY, range_end + INTERVAL 1 DAY) AS DATE) AS window_end
FROM ranges, range(0, 100000) AS t(k)
WHERE range_start + INTERVAL (k * 28) DAY <= range_end
"""

ELIGIBLE_LINKS_SQL = """
SELECT whoop_user_id, state_label,
       (expires_at IS NULL
        OR expires_at <= (SELECT max(updated_at) FROM wearable_links) + INTERVAL 300 SECOND) AS needs_refresh
FROM wearable_links
WHERE NOT coalesce(needs_reconnect, false) AND coalesce(has_refresh_token, false)
"""
