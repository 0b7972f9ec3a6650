"""Landing-area jobs: routing rules on made-up paths, and the report and leak
checks against a direct DuckDB reading of the same files."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetlake.plans import landing, landing_ingest
from tests.conftest import data_root


def test_route_files_rules(spark):
    # Made-up landing paths for the test.
    rows = [
        ("landing/home/events/events_1_2024_01_01.JSON", 10),
        ("landing/assist/trips/trips_000_20240105.csv", 10),
        ("landing/assist/trips/README.txt", 5),
        ("landing/other/thing.json", 3),
    ]
    files = spark.createDataFrame(rows, "file_path STRING, length BIGINT")
    routes = {"events": r"home/events/[^/]*\.json", "trips": r"assist/trips/[^/]*\.csv", "not_csv": r"~.*\.csv"}
    got = sorted((r["file_path"].split("/")[-1], r["job"]) for r in landing.route_files(files, routes).collect())
    assert got == [
        ("README.txt", "not_csv"),
        ("events_1_2024_01_01.JSON", "events"),
        ("events_1_2024_01_01.JSON", "not_csv"),
        ("thing.json", "not_csv"),
        ("trips_000_20240105.csv", "trips"),
    ]
    unrouted = landing.route_files(files, {"trips": r"assist/trips/[^/]*\.csv"}).where("job IS NULL").count()
    assert unrouted == 3


def test_checks_match_direct_reading(spark):
    d = os.path.join(data_root(), "sf0.1")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW f AS SELECT * FROM '{d}/landing_files.parquet'")
    leak = con.execute(
        """SELECT count(*) FROM (SELECT unnest(from_json(content, '[{"event_type":"VARCHAR","message_type":"VARCHAR",
        "device_id":"VARCHAR","partner_reference":"VARCHAR"}]')) e FROM f WHERE file_path LIKE 'landing/leak/%' AND json_valid(content))
        WHERE (e.message_type IS NULL) <> (e.event_type = 'DEVICE_REMOVED') OR e.device_id IS NULL OR e.partner_reference IS NULL"""
    ).fetchone()[0]
    got = landing.leak_event_checks_job(spark, d).select("event_id").distinct().count()
    assert got == leak
    exc = {(r["table"], r["exception_reason"].split(":")[0]): r["record_count"] for r in landing.home_report_exceptions_job(spark, d).collect()}
    for report, required in landing.HOME_REQUIRED.items():
        for col in required:
            n = con.execute(
                f"""SELECT count(*) FROM (SELECT unnest(from_json(content, '{{"records":[{{"{col}":"VARCHAR"}}]}}').records) r
                FROM f WHERE file_path ILIKE 'landing/home/{report}/%.json' AND json_valid(content)) WHERE r.{col} IS NULL"""
            ).fetchone()[0]
            assert exc.get((f"home_{report}", col), 0) == n


def _assist(d, kind):
    import csv
    import io
    import re

    rows = []
    for path, content in duckdb.sql(f"SELECT file_path, content FROM '{d}/landing_files.parquet'").fetchall():
        m = re.search(rf"assist/{kind}/[^/]*_(\d{{8}})\.csv$", path, re.I)
        if not m or not content:
            continue
        reader = csv.DictReader(io.StringIO(content.replace("\r", "")))
        for r in reader:
            r["load"] = m.group(1)
            rows.append(r)
    return rows


def test_assist_control_totals_brute_force(spark):
    d = os.path.join(data_root(), "sf0.1")
    def num(v):
        return float(v) if v not in (None, "") else None

    sums = {}
    for r in _assist(d, "trips"):
        s = sums.setdefault((r["vin"], r["load"]), [0.0, 0.0, 0.0, 0.0])
        for i, c in enumerate(["distance", "duration", "av_distance", "av_duration"]):
            s[i] += num(r[c]) or 0.0
    totals = {(r["vin"], r["load"]): r for r in _assist(d, "totals")}
    bad = set()
    for key in set(sums) | set(totals):
        t = totals.get(key)
        s = sums.get(key, [0.0] * 4)
        declared = [round(num(t[c]) or 0.0, 3) if t else 0.0 for c in ["total_distance", "total_duration", "av_total_distance", "av_total_duration"]]
        if any(abs(round(a, 3) - b) > 1e-9 for a, b in zip(s, declared)):
            bad.add(key)
        elif t and num(t["total_distance"]) and num(t["av_score"]) is not None:
            if round(num(t["av_total_distance"]) / num(t["total_distance"]), 2) != round(num(t["av_score"]), 2):
                bad.add(key)
    got = {(r["vin"], r["load_dt"].strftime("%Y%m%d")) for r in landing.assist_control_totals_job(spark, d).collect()}
    assert got == bad


def test_records_and_load_times_from_made_up_files(spark):
    from datetime import date, datetime

    # Made-up landed files for the test: a good report, an empty one, a truncated one, and a leak file.
    good = '{"number_of_records": 1, "records": [{"partner_member_id": "m1", "live_status": "on", "subscriptions": "x"}], "report_date_created": "2024-02-03"}'
    rows = [
        ("landing/home/live_systems/live_systems_1_2024_02_03.JSON", 10, good),
        ("landing/home/live_systems/live_systems_2_2024_02_04.json", 10, '{"number_of_records": 0, "records": [], "report_date_created": "x"}'),
        ("landing/home/live_systems/live_systems_3_2024_02_05.json", 10, '{"number_of_records": 1, "records": [{"partner_'),
        ("landing/leak/load_date=2024-03-08/2100/leak_1.json", 10, '[{"event_id": "e1", "event_type": "DEVICE_REMOVED", "message_type": null}]'),
    ]
    files = spark.createDataFrame(rows, "file_path STRING, length BIGINT, content STRING")
    recs = landing.explode_records(files, "live_systems").collect()
    assert [(r["partner_member_id"], r["load_dt"]) for r in recs] == [("m1", date(2024, 2, 3))]
    leak = landing.leak_events(files).collect()
    assert [(r["event_id"], r["load_hr_ts"]) for r in leak] == [("e1", datetime(2024, 3, 8, 21))]
    assert landing.leak_event_checks(files).where("rule LIKE 'message_type%'").count() == 0


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_route_and_file_checks_match_reference(spark, request, which):
    from tests.conftest import assert_same, duck

    d = request.getfixturevalue(which)
    assert_same(landing.route_landing_files_job(spark, d), duck(d, landing.ROUTE_LANDING_FILES_SQL))
    assert_same(landing.landing_file_checks_job(spark, d), duck(d, landing.LANDING_FILE_CHECKS_SQL))
    assert_same(landing.leak_event_checks_job(spark, d), duck(d, landing.LEAK_EVENT_CHECKS_SQL))
    assert_same(landing.home_report_exceptions_job(spark, d), duck(d, landing.HOME_REPORT_EXCEPTIONS_SQL))


def test_leak_checks_match_reference_at_sf01(spark):
    from tests.conftest import assert_same, duck

    d = os.path.join(data_root(), "sf0.1")
    assert_same(landing.leak_event_checks_job(spark, d), duck(d, landing.LEAK_EVENT_CHECKS_SQL))
    assert_same(landing.home_report_exceptions_job(spark, d), duck(d, landing.HOME_REPORT_EXCEPTIONS_SQL))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_ingestion_of_all_landed_files(spark, request, tables, tmp_path):
    tables = request.getfixturevalue(tables)
    target = str(tmp_path / "landing")
    log = {r["batch"]: r for r in landing_ingest.ingest_landing_files_job(spark, tables, target).collect()}
    files = spark.read.parquet(f"{tables}/landing_files.parquet")
    routed = landing.route_files(files)
    taken = {r["job"]: r["n"] for r in routed.groupBy("job").agg(F.count_distinct("file_path").alias("n")).collect()}
    assert spark.read.parquet(f"{target}/quarantine").select("file_path").distinct().count() == taken.pop(None, 0)
    assert {job: row["files_read"] for job, row in log.items()} == taken
    for job in landing_ingest.landing_jobs():
        loaded, refused, staged = (spark.read.parquet(f"{target}/{job.name}/{part}").count() for part in ("raw", "errors", "stage"))
        assert loaded + refused == staged == job.parse(files).count()
        assert log[job.name]["rows_loaded"] == loaded if job.name in log else not staged
    landing_ingest.ingest_landing_files_job(spark, tables, target)
    assert spark.read.parquet(f"{target}/batch_log").count() == len(log)


def test_batches_are_loaded_together(spark, tmp_path):
    # Made-up deliveries: three files of the table, one path in two of them.
    report = '{"records": [{"partner_member_id": "m1", "live_status": "%s"}, {"live_status": "off"}]}'
    names = [["a_2024_02_03.json"], ["b_2024_02_04.json", "c_2024_02_05.json"], ["a_2024_02_03.json"]]
    for i, batch in enumerate(names):
        rows = [(f"landing/home/live_systems/{n}", len(report), report % i) for n in batch]
        df = spark.createDataFrame(rows, "file_path string, length long, content string").coalesce(1)
        df.write.mode("append").parquet(str(tmp_path / "tables" / "landing_files.parquet"))
    target = str(tmp_path / "landing")
    log = landing_ingest.ingest_landing_files_job(spark, str(tmp_path / "tables"), target).collect()
    assert sorted((r["batch"], r["files_read"], r["files_processed"], r["rows_loaded"]) for r in log) == [
        ("home_live_systems", 1, 0, 1), ("home_live_systems", 1, 0, 1), ("home_live_systems", 2, 0, 2)
    ]
    assert len({r["batch_id"] for r in log}) == 3
    raw = spark.read.parquet(f"{target}/home_live_systems/raw").collect()
    assert {(r["batch_id"], r["file_path"].rpartition("/")[0]) for r in raw} == {(i, "landing/home/live_systems") for i in range(3)}
    # One write for all batches.
    assert len([f for f in os.listdir(f"{target}/home_live_systems/raw") if "=" in f]) == 1


def test_quoted_line_breaks_and_bad_records(spark):
    from fleetlake.plans import landing

    # Made-up delivery: a quoted id with a line break and a doubled quote, an empty line, a bad number, a missing end quote.
    content = 'vin,trip_id,utc_time,tzo,speed\r\nV1,"a\nb ""x""",t,-300,1.5\n\nV2,c,t,-300,fast\nV3,d,t,-300,2\nV4,"e,t,-300,3\nV5,f,t,-300,4\n'
    files = spark.createDataFrame([("landing/assist/points/points_001_20240329.csv", content)], "file_path string, content string")
    rows = {r["vin"]: (r["trip_id"], r["speed"]) for r in landing.assist_rows(files, "points").collect()}
    assert set(rows) == {"V1", "V3"} and rows["V3"] == ("d", 2.0) and rows["V1"][0].startswith("a\nb")
    bad = {r["record_no"]: r["record"] for r in landing.assist_bad_records(files).collect()}
    assert bad == {2: "V2,c,t,-300,fast", 4: 'V4,"e,t,-300,3\nV5,f,t,-300,4\n'}


def test_loads_that_repeat_rows(spark):
    from fleetlake.plans import landing

    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("b", 2), ("c", 3), ("d", 1), ("d", 4)], "trip_id string, load int")
    assert sorted(r["load"] for r in landing.loads_repeating_rows(df, "load").collect()) == [2, 4]
