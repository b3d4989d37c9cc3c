"""Hand-computed edge cases for expressions and operators, on small rows built here.

All ids, names and payloads below are made up for the tests.
"""

import os
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from courtside.functions import normalize_uuid, numeric_text
from courtside.functions.time import iso_instant, utc_date
from courtside.operators.enrich import set_day
from courtside.operators.nested import leaves_any_depth
from courtside.operators.stats import calendar_date, flat_columns, with_payload
from courtside.plans import ingest, load_index, read_models

A = "11111111-1111-4111-8111-111111111111"
B = "22222222-2222-4222-8222-222222222222"
ACT = "33333333-3333-4333-8333-333333333333"
TS = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_uuid_forms(spark):
    vals = [A.upper(), "{" + A + "}", "urn:uuid:" + A, A.replace("-", ""), " " + A + " ", "x", "", None, A[:-1]]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(normalize_uuid("v")).collect()]
    assert got == [A, A, A, A, A, None, None, None, None]


def test_numeric_text(spark):
    vals = [" 12.5 ", "NaN", "12d", "x", "", "-3", "1e3", "Infinity", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(numeric_text("v")).collect()]
    assert got == [12.5, None, None, None, None, -3.0, 1000.0, None, None]


def _stats(spark, payloads, athlete_ids=None):
    rows = []
    for i, p in enumerate(payloads):
        aid = athlete_ids[i] if athlete_ids else None
        rows.append((i + 1, ACT, aid, aid or "00000000-0000-0000-0000-000000000000", json.dumps(p), TS, TS + dt.timedelta(seconds=i)))
    return spark.createDataFrame(
        rows,
        "ingest_id bigint, activity_id string, athlete_id string, athlete_key string, stats_payload string, synced_at timestamp, etl_ingested_at timestamp",
    )


def test_calendar_date_rules(spark):
    df = _stats(spark, [{"date": "01/03/2026", "start_time": 86400}, {"date": "01/03/2026", "start_time": 0}, {"date": " 2026-03-01 "}, {"start_time": "n/a"}])
    got = [r[1] for r in with_payload(df).select("ingest_id", calendar_date()).orderBy("ingest_id").collect()]
    assert got == [dt.date(1970, 1, 2), None, dt.date(2026, 3, 1), None]


def test_flat_fields(spark):
    df = _stats(spark, [{"total_player_load": " 5 ", "is_injected": "TRUE", "date_id": 7.0, "participating_athlete": {"id": "{" + A.upper() + "}"}}])
    r = with_payload(df).select(*flat_columns()).first()
    assert r["total_player_load"] == 5.0
    assert r["is_injected"] is True
    assert r["date_id"] == "7.0"
    assert r["participating_athlete_id"] == A


def test_set_day_seconds_and_milliseconds(spark):
    df = spark.createDataFrame([(1700000000.0,), (1700000000000.0,)], "recorded double")
    assert [r[0] for r in df.select(set_day()).collect()] == [dt.date(2023, 11, 14)] * 2


def test_sleep_start_offset_day(spark):
    df = spark.createDataFrame([("2026-03-01T23:30:00-05:00",), ("2026",)], "s string")
    assert [r[0] for r in df.select(utc_date(iso_instant("s"))).collect()] == [dt.date(2026, 3, 2), None]


def _landed(spark, rows):
    """rows: dicts with vendor, resource, body and optional context."""
    cols = [
        ("response_id", "bigint"), ("vendor", "string"), ("resource", "string"), ("file_name", "string"),
        ("landed_at", "timestamp"), ("activity_id", "string"), ("athlete_id", "string"), ("tenant_id", "string"),
        ("whoop_user_id", "string"), ("page_no", "int"), ("window_start", "timestamp"), ("window_end", "timestamp"), ("body", "string"),
    ]
    data = []
    for i, r in enumerate(rows):
        d = {"response_id": i + 1, "file_name": f"f{i}", "landed_at": TS + dt.timedelta(minutes=i)}
        d.update(r)
        data.append(tuple(d.get(c) for c, _ in cols))
    return spark.createDataFrame(data, ", ".join(f"{c} {t}" for c, t in cols))


def _roster(spark, rows):
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], TS) for r in rows],
        "gymaware_athlete_reference bigint, vald_profile_id string, display_label string, catapult_jersey string, updated_at timestamp",
    )


def _identity(spark, rows):
    return spark.createDataFrame(
        [(f"id-{i}", r[0], r[0], r[1], r[2], r[3], r[4], None, None, TS, TS) for i, r in enumerate(rows)],
        "id string, internal_key string, display_name string, catapult_athlete_id string, gymaware_athlete_reference bigint, "
        "vald_profile_id string, whoop_user_id string, teamworks_athlete_id string, notes string, created_at timestamp, updated_at timestamp",
    )


def test_jump_leaves_descent(spark):
    body = [
        {"data": {"basketball": [{"jump_attribute": v} for v in [1, "2", 0, -1, None, "x", "NaN"]] + [{"height": 1}]}},
        {"data": [], "basketball": [{"jump_attribute": 5}]},
    ]
    landed = _landed(spark, [{"vendor": "tracker", "resource": "jumps", "activity_id": ACT, "athlete_id": A, "body": json.dumps(body)}])
    rows = load_index.jump_leaf_rows(landed).orderBy("leaf_position").collect()
    assert [r["jump_attribute"] for r in rows] == [1.0, 2.0, 0.0, -1.0, None, None, None, None]
    assert sum(r["is_jump"] for r in rows) == 2
    assert [r["leaf_position"] for r in rows] == list(range(8))


def _load_index_landed(spark, loads_jumps):
    rows = [
        {
            "vendor": "tracker",
            "resource": "activities",
            "body": json.dumps({"data": [{"id": f"act{i}", "name": f"A{i}", "start_time": 1772366400} for i in range(len(loads_jumps))]}),
        }
    ]
    for i, (load, jumps) in enumerate(loads_jumps):
        rows.append({"vendor": "tracker", "resource": "stats", "activity_id": f"act{i}", "body": json.dumps([{"total_player_load": load}])})
        rows.append({"vendor": "tracker", "resource": "participants", "activity_id": f"act{i}", "body": json.dumps([{"id": A}])})
        rows.append(
            {
                "vendor": "tracker",
                "resource": "jumps",
                "activity_id": f"act{i}",
                "athlete_id": A,
                "body": json.dumps([{"data": {"basketball": [{"jump_attribute": 1}] * jumps}}]),
            }
        )
    return _landed(spark, rows)


def test_load_index_ratio_of_sums(spark):
    landed = _load_index_landed(spark, [(100, 4), (60, 0), (40, 1)])
    roster = _roster(spark, [])
    ident = _identity(spark, [])
    per = load_index.by_activity(landed, roster, ident).orderBy("activity_id").collect()
    assert [r["load_index_local"] for r in per] == [25.0, None, 40.0]
    ov = load_index.overall(load_index.by_activity(landed, roster, ident)).collect()
    assert len(ov) == 1 and ov[0]["load_index"] == 40.0 and ov[0]["total_jump_count"] == 5


def test_load_index_empty_range(spark):
    landed = _load_index_landed(spark, [(100, 4)])
    per = load_index.by_activity(landed, _roster(spark, []), _identity(spark, []), start="2030-01-01", end="2030-01-02")
    ov = load_index.overall(per, "2030-01-01", "2030-01-02").collect()
    assert [(r["sum_player_load"], r["total_jump_count"], r["load_index"]) for r in ov] == [(0.0, 0, None)]
    with pytest.raises(ValueError):
        load_index.activities_in_range(landed, "2030-01-02", "2030-01-01")


def test_activity_load_counts_numeric_text(spark):
    landed = _landed(
        spark,
        [
            {"vendor": "tracker", "resource": "activities", "body": json.dumps([{"id": "a", "name": "n", "start_time": "1772366400"}])},
            {"vendor": "tracker", "resource": "stats", "activity_id": "a", "body": json.dumps({"data": [{"total_player_load": v} for v in [100, "50.5", None, "x"]]})},
        ],
    )
    r = load_index.by_activity(landed, _roster(spark, []), _identity(spark, [])).first()
    assert r["sum_player_load"] == 150.5 and r["jump_count"] == 0 and r["load_index_local"] is None


def test_stats_upload_athlete_and_metrics(spark):
    recs = [
        {"athlete_id": "", "participating_athlete": {"id": A.upper()}, "total_player_load": None},
        {"athlete_id": "x", "participating_athlete": {"id": A}, "total_distance": "n/a"},
    ]
    landed = _landed(spark, [{"vendor": "tracker", "resource": "stats", "activity_id": "{" + ACT + "}", "body": json.dumps(recs)}])
    rows = ingest.upload_stats(landed, _roster(spark, []), _identity(spark, [])).orderBy("position").collect()
    assert rows[0]["athlete_id"] == A and rows[0]["activity_id"] == ACT
    assert rows[0]["total_distance"] == 0.0 and rows[0]["total_player_load"] is None and rows[0]["metrics_ok"]
    assert rows[1]["athlete_id"] is None and rows[1]["athlete_key"] == "00000000-0000-0000-0000-000000000000"
    assert rows[1]["metrics_ok"] is False


def test_scoped_upload_needs_allowlist(spark):
    landed = _landed(spark, [{"vendor": "tracker", "resource": "stats", "activity_id": ACT, "body": "[]"}])
    with pytest.raises(ingest.EmptyAllowlistError):
        ingest.upload_stats(landed, _roster(spark, []), _identity(spark, []), scoped=True).collect()


def test_sets_rep_count_and_first_copy(spark):
    lines = [
        {"reference": "r1", "repCount": 3.9, "recorded": 1700000000, "athleteReference": "0010"},
        {"reference": "r1", "repCount": 9, "recorded": 1700000000},
        {"reference": "r2", "repCount": "3.9", "recorded": 1700000000000, "meanVelocity": "0.5"},
        "not json {",
        "",
    ]
    body = "\n".join(json.dumps(x) if isinstance(x, dict) else x for x in lines)
    landed = _landed(spark, [{"vendor": "barbell", "resource": "sets", "body": body}])
    staged = {r["gymaware_reference"]: r for r in ingest.stage_sets(ingest.export_sets(landed, _roster(spark, []))).collect()}
    assert staged["r1"]["rep_count"] == 3
    assert staged["r2"]["rep_count"] is None and staged["r2"]["mean_velocity"] is None
    scoped = ingest.export_sets(landed, _roster(spark, [(10, None, None, None)]), scoped=True).collect()
    assert [r["reference"] for r in scoped] == ["r1"]


def test_profile_groups_merge(spark):
    body = {
        "groups": [
            {"id": "g2", "profiles": [{"profileId": "p1", "givenName": "First"}]},
            {"id": "g1", "profiles": [{"profileId": "p1", "givenName": "Second"}]},
            {"id": "g2", "profiles": [{"profileId": "p1"}]},
        ]
    }
    landed = _landed(spark, [{"vendor": "profiles", "resource": "profiles", "tenant_id": "t", "body": json.dumps(body)}])
    rows = ingest.flatten_profiles(landed).collect()
    assert len(rows) == 1 and rows[0]["group_id"] == "g2,g1"
    assert json.loads(rows[0]["record"])["givenName"] == "First"


def test_link_labels_padded(spark):
    links = spark.createDataFrame(
        [("u1", "00001234", True, None, None, False, TS, TS)],
        "whoop_user_id string, state_label string, has_refresh_token boolean, expires_at timestamp, scope string, "
        "needs_reconnect boolean, created_at timestamp, updated_at timestamp",
    )
    roster = _roster(spark, [(1234, None, None, None)])
    assert ingest.eligible(links, roster, F.lit(TS), scoped=True).count() == 0
    assert read_models.roster_link_users(links, roster).count() == 1
    assert ingest.eligible(links, roster, F.lit(TS)).first()["needs_refresh"] is True


def test_shared_profile_id_duplicates(spark):
    profiles = spark.createDataFrame([(1, "t", " P1 ", TS)], "id bigint, tenant_id string, profile_id string, etl_ingested_at timestamp")
    roster = _roster(spark, [(1, "p1", None, None), (2, "P1", None, None)])
    assert read_models.roster_profiles(profiles, roster).count() == 2


def test_identity_prefers_id_match(spark):
    stats = _stats(spark, [{"athlete_jersey": "9"}], athlete_ids=[A])
    ident = _identity(spark, [("k-a", A, 1, None, None), ("k-b", B, 2, None, None)])
    roster = _roster(spark, [(2, None, "B, b", "9")])
    r = read_models.identity_resolution(stats, ident, roster).first()
    assert r["athlete_internal_key"] == "k-a" and r["match"] == "id"


def test_idless_guests_collapse(spark):
    stats = _stats(spark, [{"athlete_jersey": "1", "team_name": "T"}, {"athlete_jersey": "2", "source_activity_id": ACT}, {"source_activity_id": ACT}])
    assert read_models.roster_from_stats(stats).where(F.col("roster_key") == ACT).count() == 1


def test_roster_upsert_keeps_missing_and_blanks_placeholders(spark):
    sheet = spark.createDataFrame(
        [
            ("s.csv", 0, ["Last Name", "First Name", "GymAware API ID", "Catapult Jersey", "VALD Profile"]),
            ("s.csv", 1, ["Doe", "Jo", "12.0", "N/A", "see " + A.upper()]),
            ("s.csv", 2, ["Roe", "Al", "13", "NA", ""]),
            ("s.csv", 3, ["Poe", "Ed", "14", " 7 ", "tbd"]),
            ("s.csv", 4, ["Bad", "Ref", "TRUE", "1", ""]),
        ],
        "sheet_file string, row_no int, cells array<string>",
    )
    current = _roster(spark, [(12, None, "old", "5"), (99, None, "Kept, Me", "8")])
    got = {r["gymaware_athlete_reference"]: r for r in ingest.upsert_roster(current, sheet).collect()}
    assert set(got) == {12, 13, 14, 99}
    assert got[12]["catapult_jersey"] is None and got[12]["vald_profile_id"] == A and got[12]["display_label"] == "Doe, Jo"
    assert got[13]["catapult_jersey"] == "NA" and got[14]["catapult_jersey"] == "7"
    assert got[99]["from_sheet"] is False and got[99]["display_label"] == "Kept, Me"


def test_request_windows_example(spark):
    ranges = spark.createDataFrame([(dt.date(2026, 1, 1), dt.date(2026, 1, 31)), (dt.date(2026, 2, 2), dt.date(2026, 2, 1))], "range_start date, range_end date")
    got = [(r["window_start"], r["window_end"]) for r in ingest.request_windows(ranges).orderBy("window_start").collect()]
    assert got == [(dt.date(2026, 1, 1), dt.date(2026, 1, 29)), (dt.date(2026, 1, 29), dt.date(2026, 2, 1))]


def test_deep_nesting(spark):
    node = {"jump_attribute": 1}
    for _ in range(40):
        node = {"data": [node]}
    df = spark.createDataFrame([(1, None, None, None, json.dumps(node))], "response_id bigint, activity_id string, athlete_id string, landed_at timestamp, body string")
    assert leaves_any_depth(df).count() == 1


def test_leaves_survive_repartitioning(spark):
    body = json.dumps([{"data": {"basketball": [{"jump_attribute": i} for i in range(5)]}}])
    df = spark.createDataFrame(
        [(i, None, None, None, body) for i in range(20)],
        "response_id bigint, activity_id string, athlete_id string, landed_at timestamp, body string",
    )
    a = sorted(leaves_any_depth(df).select("response_id", "leaf_position").collect())
    b = sorted(leaves_any_depth(df.repartition(7)).select("response_id", "leaf_position").collect())
    assert a == b and len(a) == 100


def test_lookback_and_profile_filters(spark):
    df = spark.createDataFrame([(TS - dt.timedelta(days=d),) for d in (0, 1, 13, 15)], "ts timestamp")
    assert ingest.in_lookback(df, F.col("ts"), TS).count() == 3
    assert ingest.in_lookback(df, F.col("ts"), TS, days=0).count() == 2
    profiles = spark.createDataFrame(
        [(" t1 ", "P1", "g1, g2"), ("t1", "p2", None), ("t2", "p3", "g2")], "tenant_id string, profile_id string, group_id string"
    )
    assert ingest.select_profiles(profiles, tenant="t1").count() == 2
    assert ingest.select_profiles(profiles, ids=["p1", "P3"]).count() == 2
    assert ingest.select_profiles(profiles, group="g2").count() == 2


def test_load_index_first_n(spark):
    landed = _load_index_landed(spark, [(100, 4), (60, 0), (40, 1)])
    rows = load_index.by_activity(landed, _roster(spark, []), _identity(spark, []), n=2).collect()
    assert sorted(r.activity_id for r in rows) == ["act0", "act1"]


def test_jump_beside_a_number_that_is_no_json_counts(spark):
    """The bodies are made for the test: one holds NaN, one is nested deeper than any parser's stack."""
    bodies = ['[{"jump_attribute": 3, "height": NaN}]', "[" * 60_000 + "]" * 60_000]
    landed = _landed(spark, [{"vendor": "tracker", "resource": "jumps", "activity_id": ACT, "athlete_id": A, "body": b} for b in bodies])
    rows = load_index.jump_leaf_rows(landed).collect()
    assert [(r.jump_attribute, r.is_jump) for r in rows] == [(3.0, True)]


def test_profiles_in_top_groups_hide_deeper_ones(spark):
    inner = {"groupId": "in", "profiles": [{"profileId": "deep"}]}
    direct = {"groups": [{"groupId": "top", "profiles": [{"profileId": "p"}], "groups": [inner]}]}
    nested = {"groups": [{"group_id": "top", "groups": [inner]}]}
    for body, expected in ((direct, {("p", "top")}), (nested, {("deep", "in")})):
        landed = _landed(spark, [{"vendor": "profiles", "resource": "profiles", "tenant_id": "t", "body": json.dumps(body)}])
        assert {(r.profile_id, r.group_id) for r in ingest.flatten_profiles(landed).collect()} == expected
