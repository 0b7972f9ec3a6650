"""Home-device and scoring jobs against their reference SQL, plus record layout."""

import pytest

from fleetlake.plans import home, scoring
from tests.conftest import assert_same, duck

CASES = [
    (home, "home_device_summary_job", "HOME_DEVICE_SUMMARY_SQL"),
    (home, "home_device_view_job", "HOME_DEVICE_VIEW_SQL"),
    (scoring, "rated_score_job", "RATED_SCORE_SQL"),
    (scoring, "format_duration_job", "FORMAT_DURATION_SQL"),
    (scoring, "driving_report_job", "DRIVING_REPORT_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference(spark, request, which, module, job, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(module, job)(spark, d), duck(d, getattr(module, sql)))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_daily_score_extract(spark, request, which):
    d = request.getfixturevalue(which)
    df = scoring.daily_score_extract_job(spark, d)
    rows = df.collect()
    assert_same(df.drop("record"), duck(d, scoring.DAILY_SCORE_EXTRACT_COLUMNS_SQL))
    for r in rows:
        assert len(r["record"]) == 400
        assert r["record"][:25] == (r["device_id"] or "").ljust(25)[:25]


def test_rated_score_rules(spark):
    from pyspark.sql import functions as F

    from fleetlake.functions.columns import rated_score

    rows = [(500, 90.0, 99.0), (500, 99.0, 96.0), (500, 99.0, None), (0, 99.0, 99.0), (999, None, 99.0), (None, 10.0, 10.0)]
    df = spark.createDataFrame(rows, "score int, installed double, plausible double")
    got = [r[0] for r in df.select(rated_score(F.col("score"), F.col("installed"), F.col("plausible"))).collect()]
    assert got == [998, 997, 997, 1, 995, None]


def test_score_features_and_participation_run(spark, mid_dir):
    f = scoring.score_features_job(spark, mid_dir)
    rows = f.collect()
    assert {r["program"] for r in rows} <= {"STANDARD", "EXTENDED"}
    for r in rows:
        assert 1e-9 <= r["brakes_per_km"] <= 2 and 1e-9 <= r["stops_per_km"] <= 2
        assert r["brakes_per_day"] <= 7 and r["accels_per_day"] <= 4
    p = scoring.participation_report_job(spark, mid_dir).collect()
    assert p and all(r["include_flag"] in ("Include", "Exclude") for r in p)
    assert all(r["latest_discount"] != 995 for r in p if r["latest_discount"] is not None)


def test_score_feature_formulas(spark, small_dir):
    from datetime import date, datetime

    from fleetlake import session

    cols = session.table(spark, small_dir, "trip_summaries").schema

    def trip(tid, vin, state, miles, adj, plaus, brakes, accels, stops, drive, plaus_s, idle_s):
        base = {f.name: None for f in cols.fields}
        base.update(trip_id=tid, source="CCAR_A", vehicle_id=vin, enrolled_vehicle_id=vin, device_serial="123",
                    trip_start="2024-03-10T10:00:00.000-05:00", trip_end="2024-03-10T10:30:00.000-05:00",
                    distance=miles, adjusted_miles=adj, plausible_miles=plaus, brake_count=brakes, accel_count=accels,
                    stop_count=stops, driving_seconds=drive, plausible_seconds=plaus_s, plausible_idle_seconds=idle_s,
                    state=state, load_dt=date(2024, 3, 10), load_hr_ts=datetime(2024, 3, 10, 16))
        return tuple(base[f.name] for f in cols.fields)

    # Made-up vehicles: A drives two trips, B one trip in the excluded state, C has no connected time.
    va, vb, vc = "1AAAAAAAAAAAAAAAA", "1BBBBBBBBBBBBBBBB", "1CCCCCCCCCCCCCCCC"
    trips = spark.createDataFrame([
        trip("t1", va, "OH", 10.0, 20.0, 8.0, 30, 10, 2, 1000, 900, 90),
        trip("t2", va, "OH", 10.0, 20.0, 8.0, 30, 10, 2, 1000, 900, 90),
        trip("t3", vb, "CA", 5.0, 5.0, 5.0, 1, 1, 1, 100, 100, 0),
        trip("t4", vc, "OH", 1.0, None, None, 1, 1, 1, 0, None, None),
    ], cols)
    terms = spark.createDataFrame(
        [(v, date(2024, 1, 1), date(2024, 12, 31), "123") for v in (va, vb, vc)],
        "vehicle_id string, term_begin date, term_end date, device_id string",
    )
    uptime = spark.createDataFrame(
        [(v, datetime(2024, 1, 1), datetime(2024, 4, 1), n * 86400) for v, n in ((va, 2), (vb, 1), (vc, 0))],
        "vehicle_id string, first_status_ts timestamp, last_status_ts timestamp, connected_seconds bigint",
    )
    rows = {r["vehicle_id"]: r for r in scoring.score_features(trips, terms, uptime, "2024-04-01 00:00:00").collect()}
    assert set(rows) == {va, vc}
    a = rows[va]
    assert a["time_of_day_weight"] == 1.5
    assert abs(a["brakes_per_km"] - 60 / (20 * 1.60934)) < 1e-12 and abs(a["stops_per_km"] - 4 / (20 * 1.60934)) < 1e-12
    assert a["average_distance"] == 20.0 and a["brakes_per_day"] == 7.0 and a["accels_per_day"] == 4.0
    assert a["idle_share"] == 0.1 and a["plausible_pct"] == 90.0 and a["annual_mileage"] == 8.0 * 365
    c_ = rows[vc]
    assert c_["brakes_per_day"] == 0.0 and c_["annual_mileage"] == 0.0 and c_["average_distance"] == 0.0
    assert c_["plausible_pct"] == 100.0 and c_["idle_share"] == 0.0


def test_participation_flags(spark):
    from datetime import date, datetime

    # Made-up programs: V1 long enrolled and installed, V2 cancelled early and never installed, V3 new.
    legacy = spark.createDataFrame([
        ("V1 ", 1, "D1", "OH", "E", date(2024, 1, 1), date(2024, 1, 1), date(3500, 1, 1), date(2024, 3, 29)),
        ("V2", 2, "D2", "OH", "C", date(2024, 3, 1), date(2024, 3, 1), date(3500, 1, 1), date(2024, 3, 29)),
        ("V3", 3, "D3", "OH", "E", date(2024, 3, 20), date(2024, 3, 20), date(3500, 1, 1), date(2024, 3, 29)),
        ("V3", 3, "D3", "OH", "E", date(2024, 3, 20), date(2024, 3, 20), date(3500, 1, 1), date(2024, 3, 22)),
    ], "vehicle_id string, instance_id bigint, device_id string, state string, status string, enrolled_date date, "
       "active_begin date, active_end date, load_dt date")
    open_end = date(3500, 1, 1)
    installs = spark.createDataFrame([
        (1, "V1 ", date(2024, 1, 5), 2, None, date(2024, 2, 1), date(2024, 2, 1)),
        (1, "V1 ", date(2024, 1, 5), 1, None, open_end, date(2024, 3, 1)),
        (1, "V1 ", date(2024, 1, 5), 3, None, open_end, date(2024, 3, 8)),
        (2, "V2", None, 0, date(2024, 3, 10), open_end, date(2024, 3, 8)),
        (3, "V3", date(2024, 3, 21), 400, None, open_end, date(2024, 3, 8)),
    ], "instance_id bigint, vehicle_id string, install_date date, installed_days int, cancel_date date, revision_end date, load_dt date")
    discounts = spark.createDataFrame([
        (1, date(2024, 2, 1), "EARNED", 5.0, date(2024, 2, 1)),
        (1, date(2024, 3, 1), "MAXIMUM", 30.0, date(2024, 3, 1)),
        (1, None, "EARNED", 9.0, date(2024, 3, 1)),
        (3, date(2024, 3, 1), "MAXIMUM", 30.0, date(2024, 3, 1)),
        (3, date(2024, 3, 1), "PARTICIPATION", 10.0, date(2024, 3, 1)),
        (3, date(2024, 3, 1), "EARNED", None, date(2024, 3, 1)),
    ], "instance_id bigint, calc_date date, discount_type string, discount_pct double, load_dt date")
    dev = spark.createDataFrame(
        [("e1", "V1", "D1", "CCAR_A", "HEARTBEAT", datetime(2024, 2, d), datetime(2024, 2, d), None, None, None, datetime(2024, 2, d))
         for d in (1, 2, 2, 3)]
        + [("e2", "V3", "D3", "CCAR_A", "HEARTBEAT", datetime(2024, 3, 25), datetime(2024, 3, 25), None, None, None, datetime(2024, 3, 25))],
        "event_set_id string, vehicle_id string, device_id string, source string, event_type string, start_ts timestamp, "
        "end_ts timestamp, latitude double, longitude double, reference_value double, load_hr_ts timestamp",
    )
    scores = spark.createDataFrame([
        (1, "V1", "D1", "E1", "DRV7", 999, datetime(2024, 3, 1), 99.0, 99.0, 1.0, 1, 1, 1, date(2024, 3, 1)),
        (2, "V3", "D3", "E3", "DRV7", 500, datetime(2024, 3, 28), 99.0, 99.0, 1.0, 1, 1, 1, date(2024, 3, 28)),
    ], "request_id bigint, vehicle_id string, device_id string, enrollment_id string, model string, score int, "
       "scored_ts timestamp, installed_pct double, plausible_pct double, annual_miles double, disconnected_seconds bigint, "
       "connect_count int, disconnect_count int, load_dt date")
    got = {r["vehicle_id"]: r for r in scoring.participation_report(legacy, installs, discounts, dev, scores, "2024-04-01 00:00:00").collect()}
    assert (got["V1"]["days_of_data"], got["V1"]["include_flag"], got["V1"]["installed_days"], got["V1"]["latest_discount"]) == (91, "Include", 3, None)
    assert (got["V2"]["days_of_data"], got["V2"]["include_flag"], got["V2"]["install_flag"]) == (9, "Exclude", "Not Installed")
    assert (got["V3"]["days_of_data"], got["V3"]["installed_days"], got["V3"]["latest_discount"], got["V3"]["bad_data_flag"]) == (12, 400, 10.0, "Y")
    assert (got["V1"]["bad_data_flag"], got["V2"]["bad_data_flag"], got["V3"]["latest_rated_score"]) == ("N", "N", 500)
    assert got["V1"]["first_heartbeat_ts"] == datetime(2024, 2, 1) and got["V1"]["last_heartbeat_ts"] == datetime(2024, 2, 3)


def test_resolve_fleet_vehicles(spark):
    from datetime import datetime

    from fleetlake.plans import fleet

    # Made-up mappings: car C1 changes hands, has two mappings in one hour, and is delivered again; C2 has no usable VIN.
    e, f, d = "1EEEEEEEEEEEEEEEE", "1FFFFFFFFFFFFFFFF", "1DDDDDDDDDDDDDDDD"
    xref = spark.createDataFrame(
        [
            ("A", "C1", e, d, datetime(2024, 3, 1, 1)),
            ("A", "C1", "N/A", d, datetime(2024, 3, 1, 1)),
            ("A", "C1", e.lower() + " ", None, datetime(2024, 3, 1, 2)),
            ("A", "C1", None, f + "  ", datetime(2024, 3, 1, 5)),
            ("A", "C2", "", "UNINITIALIZED", datetime(2024, 3, 1, 1)),
            (None, "C3", e, e, datetime(2024, 3, 1, 1)),
        ],
        "account_key string, car_key string, enrolled_vin string, reported_vin string, load_hr_ts timestamp",
    )
    mappings = sorted((r["car_key"], r["vehicle_id"], r["valid_from"].hour, r["current_flag"]) for r in fleet.fleet_mappings(xref).collect())
    assert mappings == [("C1", e, 1, "N"), ("C1", f, 5, "Y"), ("C2", "NOKEY", 1, "Y")]
    trips = [(t, "FLEET", a, c, datetime(2024, 3, 1), datetime(2024, 3, 1, h)) for t, a, c, h in
             [("a", "A", "C1", 0), ("b", "A", "C1", 4), ("c", "A", "C1", 5), ("d", "A", "C2", 9), ("e", None, "C3", 9), ("f", "A", None, 9), ("f", "A", None, 9)]]
    rows = spark.createDataFrame(trips, "trip_id string, source string, account_key string, car_key string, start_ts timestamp, load_hr_ts timestamp")
    got = sorted((r["trip_id"], r["vehicle_id"], r["vehicle_id_then"]) for r in fleet.resolve_fleet_vehicles(rows, xref).collect())
    no = ("NOKEY", None)
    assert got == [("a", f, None), ("b", f, e), ("c", f, f), ("d", "NOKEY", "NOKEY"), ("e", *no), ("f", *no), ("f", *no)]
