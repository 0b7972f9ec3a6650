"""Folding the feeds batch by batch gives the batch timeline, whatever the
batch boundaries or order, and replaying a batch changes nothing."""

import random

from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.plans import timeline
from fleetlake.streaming.device_status import DeviceStatusStore
from tests.conftest import normalize


def _batches(df, n, seed):
    days = sorted(r[0] for r in df.select(F.to_date("load_hr_ts").alias("d")).distinct().collect())
    rnd = random.Random(seed)
    groups = [[] for _ in range(n)]
    for d in days:
        groups[rnd.randrange(n)].append(d)
    return [df.where(F.to_date("load_hr_ts").isin(g)) for g in groups]


def test_fold_equals_batch_in_any_order(spark, odd_dir):
    at = session.DEFAULT_AS_OF
    trips = session.table(spark, odd_dir, "trip_summaries")
    events = session.table(spark, odd_dir, "device_events")
    expected = normalize(timeline.device_status_timeline_job(spark, odd_dir).collect())
    tb, eb = _batches(trips, 3, 1), _batches(events, 3, 2)
    order = [2, 0, 1]
    store = DeviceStatusStore(spark, session.fresh_path(spark, "store_test"), at)
    for i, k in enumerate(order):
        store.fold(tb[k], eb[k], i)
    assert normalize(store.timeline().collect()) == expected
    store.fold(tb[0], eb[0], 99)
    assert normalize(store.timeline().collect()) == expected
