"""Plan checks: Python runs only in the archive readers, there is no Cartesian
product or nested-loop join, and every window on fact data is partitioned."""

import re

from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.plans import checks, dimensions, enrollment, fields, home, reconcile, scoring, timeline, trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


def _jobs(spark, d):
    def t(name):
        return session.table(spark, d, name)

    return {
        "timeline": timeline.build_timeline(timeline.status_events(t("trip_summaries"), t("device_events")), session.DEFAULT_AS_OF),
        "uptime": timeline.device_uptime(timeline.build_timeline(timeline.status_events(t("trip_summaries"), t("device_events")), session.DEFAULT_AS_OF), session.DEFAULT_AS_OF),
        "harmonize_trips": trips.harmonize_trips(t("trip_summaries")),
        "harmonize_points": trips.harmonize_points(t("trip_points")),
        "trip_rollup": trips.trip_rollup(t("trip_points")),
        "inflated_mileage": reconcile.inflated_mileage(t("trip_points"), t("trip_summaries")),
        "integrated": enrollment.integrated_enrollment(t("auto_enrollment_events"), t("legacy_enrollment")),
        "asof": enrollment.trip_enrollment_asof(trips.harmonize_trips(t("trip_summaries")), t("auto_enrollment_events")),
        "history": enrollment.history_from_snapshots(t("legacy_enrollment")),
        "home_summary": home.home_device_summary(t("home_device_status")),
        "salted": dimensions.points_with_latest_connect(t("trip_points"), t("device_events")),
        "redelivery": checks.check_redelivery(t("trip_summaries")),
        "load_profile": checks.load_profile(t("trip_summaries")),
        "rates": fields.trip_rates(t("trip_summaries")),
        "score_extract": scoring.daily_score_extract(t("model_scores"), F.to_date(F.lit("2024-03-31"))),
    }


def test_plans_stay_in_the_jvm_and_partitioned(spark, small_dir):
    for name, df in _jobs(spark, small_dir).items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(n in plan for n in PYTHON_NODES), name
        assert not any(n in plan for n in PAIR_NODES), name
        assert not UNPARTITIONED_WINDOW.search(plan), name


def test_timeline_window_is_per_vehicle_and_day(spark, small_dir):
    def t(name):
        return session.table(spark, small_dir, name)

    df = timeline.build_timeline(timeline.status_events(t("trip_summaries"), t("device_events")), session.DEFAULT_AS_OF)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(vehicle_id#\d+, _bucket#\d+", plan)
