"""The timeline against a plain Python computation on random events: one hot
vehicle, connect and disconnect at the same instant, long silences, and events
spread over many days so the per-day stitching is exercised."""

import random
from datetime import datetime, timedelta

import pytest

from fleetlake.plans.timeline import build_timeline
from tests.conftest import normalize

AS_OF = "2024-04-01 00:00:00"
TYPES = ["CONNECT_EVENT", "DISCONNECT_EVENT", "HEARTBEAT", "TRIP"]


def _expected(rows):
    by_vehicle = {}
    for r in rows:
        by_vehicle.setdefault(r[0], []).append(r)
    out = []
    as_of = datetime(2024, 4, 1)
    for v, rs in by_vehicle.items():
        rs.sort(key=lambda r: (r[5], 0 if r[4] == "DISCONNECT_EVENT" else 1, r[1], r[2] or "", r[3] or ""))
        for i, r in enumerate(rs):
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            expiry = nxt[5] if nxt else datetime(9999, 1, 1)
            horizon = nxt[6] if nxt else as_of
            out.append((v, r[1], r[2], r[3], r[4], "0" if r[4] == "DISCONNECT_EVENT" else "1", r[5], r[6], expiry,
                        "Y" if horizon - r[6] > timedelta(hours=192) else "N"))
    return out


@pytest.mark.parametrize("split", ["day", "hour"])
def test_timeline_equals_python(spark, split):
    rnd = random.Random(11)
    rows = []
    base = datetime(2024, 1, 1)
    for i in range(2500):
        v = "HOTVEHICLE0000001" if i % 3 == 0 else f"VEH{rnd.randrange(30):014d}"
        start = base + timedelta(minutes=rnd.randrange(0, 60 * 24 * 80, 7))
        kind = rnd.choice(TYPES)
        end = start + timedelta(minutes=rnd.randrange(1, 40)) if kind == "TRIP" else start
        rows.append((v, f"fp{i:05d}", rnd.choice(["D1", "D2", None]), rnd.choice(["CCAR_A", "MOBILE"]), kind, start, end))
    # A connect and a disconnect of one vehicle at the same instant, and a long silence.
    t = base + timedelta(days=3, hours=5)
    rows += [("VEH00000000000099", "fpz1", "D9", "CCAR_A", "CONNECT_EVENT", t, t),
             ("VEH00000000000099", "fpz2", "D9", "CCAR_A", "DISCONNECT_EVENT", t, t),
             ("VEH00000000000099", "fpz3", "D9", "CCAR_A", "HEARTBEAT", t + timedelta(days=20), t + timedelta(days=20))]
    df = spark.createDataFrame(rows, "vehicle_id string, fingerprint string, device_id string, source string, "
                                     "event_type string, start_ts timestamp, end_ts timestamp")
    got = build_timeline(df, AS_OF, split).collect()
    assert normalize(got) == normalize(_expected(rows))
    special = sorted((r["event_type"], r["connected_in"], r["unavailable_in"]) for r in got if r["vehicle_id"] == "VEH00000000000099")
    assert special == [("CONNECT_EVENT", "1", "Y"), ("DISCONNECT_EVENT", "0", "N"), ("HEARTBEAT", "1", "Y")]
