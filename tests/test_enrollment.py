"""Enrollment jobs against their reference SQL, and the type-2 merge laws."""

import pytest

from fleetlake.plans import enrollment
from tests.conftest import assert_same, duck, normalize

CASES = [
    "integrated_enrollment",
    "trips_in_enrollment_terms",
    "trip_enrollment_asof",
    "daily_mileage",
    "latest_legacy_snapshot",
    "latest_enrollment_events",
    "set_difference_snapshots",
    "compare_values",
    "check_open_intervals",
    "merge_vehicle_history",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference(spark, request, which, name):
    d = request.getfixturevalue(which)
    job = getattr(enrollment, f"{name}_job")
    assert_same(job(spark, d), duck(d, getattr(enrollment, f"{name.upper()}_SQL")))


def test_incremental_merge_equals_batch(spark, mid_dir):
    from pyspark.sql import functions as F

    from fleetlake import session

    legacy = session.table(spark, mid_dir, "legacy_enrollment")
    dates = sorted(r[0] for r in legacy.select("load_dt").distinct().collect())
    history = enrollment.history_from_snapshots(legacy.limit(0))
    keys = ["vehicle_id", "instance_id"]
    for d in dates:
        snap = legacy.where(F.col("load_dt") == F.lit(d))
        touched = enrollment.merge_snapshot(history, snap)
        history = history.join(touched.select(*keys).distinct(), keys, "left_anti").unionByName(touched)
        history = history.checkpoint()
    again = enrollment.merge_snapshot(history, legacy.where(F.col("load_dt") == F.lit(dates[-1])))
    untouched = history.join(again.select(*keys).distinct(), keys, "left_anti")
    assert normalize(untouched.unionByName(again).collect()) == normalize(history.collect())
    assert normalize(history.collect()) == normalize(enrollment.history_from_snapshots(legacy).collect())


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_stored_history_rewrites_only_changed_buckets(spark, request, which):
    import os

    from pyspark.sql import functions as F

    from fleetlake import session

    legacy = session.table(spark, request.getfixturevalue(which), "legacy_enrollment")
    newest = legacy.agg(F.max("load_dt")).first()[0]
    store = enrollment.HistoryStore(spark, session.fresh_path(spark, "history_test"), bucket_rows=5)
    store.load(legacy.where(F.col("load_dt") < F.lit(newest)))
    before = {f: os.path.getmtime(f) for f in session.list_files(store.table.path + "/rows")}
    snapshot = legacy.where(F.col("load_dt") == F.lit(newest))
    rewritten = store.merge(snapshot)
    expected = normalize(enrollment.history_from_snapshots(legacy).collect())
    assert normalize(store.read().collect()) == expected
    assert 0 < len(rewritten) < len(store.table.directory())
    assert all(os.path.getmtime(f) == t for f, t in before.items())
    assert store.merge(snapshot) == []
    assert normalize(store.read().collect()) == expected
