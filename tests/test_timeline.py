"""Device timeline jobs against their reference SQL, on generated and odd tables."""

import pytest

from fleetlake.plans import timeline
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_timeline_matches_reference(spark, request, which):
    d = request.getfixturevalue(which)
    df = timeline.device_status_timeline_job(spark, d)
    assert_same(df, duck(d, timeline.DEVICE_STATUS_TIMELINE_SQL))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_uptime_matches_reference(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(timeline.device_uptime_job(spark, d), duck(d, timeline.DEVICE_UPTIME_SQL))


def test_dedup_and_activity(spark, odd_dir):
    assert_same(timeline.dedup_device_events_job(spark, odd_dir), duck(odd_dir, timeline.DEDUP_DEVICE_EVENTS_SQL))
    assert_same(timeline.activity_span_job(spark, odd_dir), duck(odd_dir, timeline.ACTIVITY_SPAN_SQL))


def test_one_open_row_per_vehicle(spark, mid_dir):
    df = timeline.device_status_timeline_job(spark, mid_dir)
    opened = df.where("expiry_ts = timestamp'9999-01-01 00:00:00'").groupBy("vehicle_id").count()
    assert opened.where("count <> 1").count() == 0
    assert opened.count() == df.select("vehicle_id").distinct().count()


def test_hourly_split_gives_the_same_timeline(spark, odd_dir):
    from tests.conftest import normalize

    day = timeline.device_status_timeline_job(spark, odd_dir).collect()
    hour = timeline.device_status_timeline_job(spark, odd_dir, split="hour").collect()
    assert normalize(day) == normalize(hour)
