"""Each job that has reference SQL beside it returns exactly what that SQL returns,
on the generated tables and on the odd tables (nulls, repeats, repeated keys)."""

import pytest

from fleetlake.plans import checks, fields, reconcile

CASES = [
    (checks, "check_trip_times_job", "CHECK_TRIP_TIMES_SQL"),
    (checks, "check_measures_job", "CHECK_MEASURES_SQL"),
    (checks, "check_point_references_job", "CHECK_POINT_REFERENCES_SQL"),
    (checks, "check_redelivery_job", "CHECK_REDELIVERY_SQL"),
    (checks, "duplicate_keys_job", "DUPLICATE_KEYS_SQL"),
    (checks, "source_freshness_job", "SOURCE_FRESHNESS_SQL"),
    (checks, "load_profile_job", "LOAD_PROFILE_SQL"),
    (reconcile, "compare_counts_job", "COMPARE_COUNTS_SQL"),
    (reconcile, "inflated_mileage_job", "INFLATED_MILEAGE_SQL"),
    (reconcile, "mileage_drift_job", "MILEAGE_DRIFT_SQL"),
    (reconcile, "affected_points_job", "AFFECTED_POINTS_SQL"),
    (reconcile, "trips_without_points_job", "TRIPS_WITHOUT_POINTS_SQL"),
    (reconcile, "needs_rescore_job", "NEEDS_RESCORE_SQL"),
    (reconcile, "replay_missing_points_job", "REPLAY_MISSING_POINTS_SQL"),
    (reconcile, "replay_missing_trips_job", "REPLAY_MISSING_TRIPS_SQL"),
    (fields, "parse_feed_time_job", "PARSE_FEED_TIME_SQL"),
    (fields, "calendar_fields_job", "CALENDAR_FIELDS_SQL"),
    (fields, "bounded_rate_job", "BOUNDED_RATE_SQL"),
    (fields, "derive_columns_job", "DERIVE_COLUMNS_SQL"),
    (fields, "recode_sources_job", "RECODE_SOURCES_SQL"),
    (fields, "union_distinct_ignoring_load_job", "UNION_DISTINCT_IGNORING_LOAD_SQL"),
    (fields, "scan_partitioned_slice_job", "SCAN_PARTITIONED_SLICE_SQL"),
    (fields, "split_event_kinds_job", "SPLIT_EVENT_KINDS_SQL"),
    (fields, "fewest_point_trips_job", "FEWEST_POINT_TRIPS_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference(spark, request, which, module, job, sql):
    from tests.conftest import assert_same, duck

    d = request.getfixturevalue(which)
    assert_same(getattr(module, job)(spark, d), duck(d, getattr(module, sql)))


def test_second_replay_finds_nothing(spark, mid_dir):
    from fleetlake import session

    chlg = session.fresh_path(spark, "points_chlg_test")
    first = reconcile.replay_missing_points_job(spark, mid_dir, changelog=chlg).count()
    assert first > 0
    assert reconcile.replay_missing_points_job(spark, mid_dir, changelog=chlg).count() == 0
    trips_chlg = session.fresh_path(spark, "trips_chlg_test")
    assert reconcile.replay_missing_trips_job(spark, mid_dir, changelog=trips_chlg).count() > 0
    assert reconcile.replay_missing_trips_job(spark, mid_dir, changelog=trips_chlg).count() == 0


def test_redelivery_and_missing_points_on_built_rows(spark):
    from datetime import date, datetime

    from fleetlake.plans import checks as chk, reconcile as rec

    from tests.conftest import data_root

    summaries = spark.read.parquet(f"{data_root()}/sf0.001/trip_summaries.parquet").limit(0)
    cols = summaries.columns

    def row(trip, load_day, distance=1.0):
        base = {c: None for c in cols}
        base.update(trip_id=trip, source="CCAR_A", trip_start="2024-01-01T00:00:00.000-05:00",
                    trip_end="2024-01-01T00:10:00.000-05:00", distance=distance,
                    load_dt=date(2024, 1, load_day), load_hr_ts=datetime(2024, 1, load_day, 1))
        return tuple(base[c] for c in cols)

    # Made-up deliveries: A redelivered in the newest load, B only in it, C twice within it.
    rows = [row("A", 1), row("A", 3), row("B", 3), row("C", 3), row("C", 3), row("D", 1)]
    df = spark.createDataFrame(rows, summaries.schema)
    got = [(r["trip_id"], r["first_load_dt"], r["load_count"]) for r in chk.check_redelivery(df).collect()]
    assert got == [("A", date(2024, 1, 1), 2)]
    points = spark.createDataFrame([("A",), (None,)], "trip_id string")
    missing = sorted(r["trip_id"] for r in rec.trips_without_points(df, points).collect())
    assert missing == ["B", "C", "D"]


def test_slice_prunes_partitions(spark, mid_dir):
    from pyspark.sql import functions as F

    from fleetlake import session
    from fleetlake.operators.transforms import PartitionSpec, scan_partitioned

    path = session.fresh_path(spark, "summaries_by_day")
    session.table(spark, mid_dir, "trip_summaries").write.partitionBy("source", "load_dt").parquet(path)
    spec = fields.TRIP_SLICE
    df = scan_partitioned(spark, path, spec, "2024-03-30 00:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "load_dt" in plan.split("PartitionFilters: [")[1].split("]")[0]
    expected = session.table(spark, mid_dir, "trip_summaries").where(
        F.col("source").isin("CCAR_A", "MOBILE") & (F.col("load_dt") == F.lit("2024-03-29").cast("date"))
    )
    assert df.count() == expected.count() > 0
    override = PartitionSpec(within={"source": ["CCAR_A"]}, expression="source = 'MOBILE'")
    assert {r[0] for r in scan_partitioned(spark, path, override, "2024-03-30 00:00:00").select("source").distinct().collect()} == {"MOBILE"}


def test_harmonized_tables_are_partitioned(spark, small_dir):
    import os

    from fleetlake import session
    from fleetlake.plans import trips

    before = set(os.listdir(os.path.join(session.local_path(session.shared_dir(spark)), "fleetlake", "harmonized_trips"))) if os.path.isdir(
        os.path.join(session.local_path(session.shared_dir(spark)), "fleetlake", "harmonized_trips")) else set()
    trips.harmonize_trips_job(spark, small_dir).count()
    root = os.path.join(session.local_path(session.shared_dir(spark)), "fleetlake", "harmonized_trips")
    new = [d for d in os.listdir(root) if d not in before]
    assert len(new) == 1
    top = os.listdir(os.path.join(root, new[0]))
    assert any(d.startswith("source=") for d in top)
    first = next(d for d in top if d.startswith("source="))
    assert all(d.startswith("load_dt=") for d in os.listdir(os.path.join(root, new[0], first)) if not d.startswith("."))
