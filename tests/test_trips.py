"""Trip harmonization jobs against their reference SQL."""

import pytest

from fleetlake.plans import trips
from tests.conftest import assert_same, duck

CASES = [
    ("harmonize_trips_job", "HARMONIZE_TRIPS_SQL"),
    ("harmonize_points_job", "HARMONIZE_POINTS_SQL"),
    ("trip_rollup_job", "TRIP_ROLLUP_SQL"),
    ("drop_oversized_trips_job", "DROP_OVERSIZED_TRIPS_SQL"),
    ("enrich_points_from_trips_job", "ENRICH_POINTS_FROM_TRIPS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(trips, job)(spark, d), duck(d, getattr(trips, sql)))


def test_oversized_delivery_dropped(spark):
    from datetime import datetime

    rows = [("t1", "CCAR_A", "V", "D", datetime(2024, 1, 1, 0, 0, i % 60, i), "-05:00:00", 1.0, None, None, None,
             0, 0, 0, 0, 0, 0, 0, 0, datetime(2024, 1, 1, 1)) for i in range(30)]
    ddl = (
        "trip_id string, source string, vehicle_id string, device_id string, utc_time timestamp, tzo string, "
        "speed double, latitude decimal(18,10), longitude decimal(18,10), miles decimal(18,10), too_gappy int, "
        "hard_brake int, hard_accel int, driving int, idle int, stopped int, night int, plausible int, "
        "load_hr_ts timestamp"
    )
    df = spark.createDataFrame(rows, ddl)
    assert trips.harmonize_points(df, limit=30).count() == 0
    assert trips.harmonize_points(df, limit=31).count() == 30
