"""Plug-in archive jobs against a brute-force reading of the same archives with
zipfile and json, on the generated and the odd tables."""

import io
import json
import re
import zipfile
import zlib
from datetime import datetime, timezone

import duckdb
import pytest

from fleetlake.plans import plugin_replay
from tests.conftest import normalize


def _archives(d):
    return duckdb.sql(f"SELECT file_path, content FROM '{d}/trip_archives.parquet'").fetchall()


def _members(d):
    for path, content in _archives(d):
        try:
            with zipfile.ZipFile(io.BytesIO(content or b"")) as zf:
                items = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
        except Exception:
            continue
        for name, data in items:
            yield path, name, data


def _docs(d, prefix):
    for path, name, data in _members(d):
        if not name.split("/")[-1].startswith(prefix) or not name.endswith(".json"):
            continue
        try:
            doc = json.loads(data.decode("utf-8"))
        except Exception:
            continue
        if isinstance(doc, dict):
            yield path, name, doc


def _ms(v):
    return None if v is None else datetime.fromtimestamp(v / 1000, tz=timezone.utc).replace(tzinfo=None)


@pytest.fixture(params=["mid_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_replay_of_missing_records(spark, tables, tmp_path):
    def hour(path):
        found = re.search(r"(\d{4})/(\d{2})/(\d{2})/(\d{2})", path)
        return datetime(*map(int, found.groups())) if found else None

    rows = []
    for path, doc in ((p, d) for prefix in ("trip_", "events_") for p, _, d in _docs(tables, prefix)):
        trip, event_set = doc.get("tripId"), doc.get("eventSetId")
        rows += [("events", trip, hour(path)) for _ in doc.get("events") or [] if trip is not None]
        rows += [("scores", trip, hour(path)) for _ in (doc.get("scoring") or {}).get("components") or []]
        rows += [("histograms", trip, hour(path)) for _ in doc.get("histograms") or []]
        rows += [("non_trip_events", event_set, hour(path)) for _ in doc.get("events") or [] if event_set is not None]
        rows.append(("vehicles", (doc.get("vehicle") or {}).get("enrolledVin"), hour(path)))
        rows.append(("devices", (doc.get("device") or {}).get("serialNumber"), hour(path)))
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    arrived = {r[:2] for r in rows if datetime(2024, 3, 16) <= r[2] < datetime(2024, 3, 27)}
    missing = {}
    for table, key, at in rows:
        if datetime(2024, 3, 22) <= at < datetime(2024, 3, 31) and (table, key) not in arrived:
            newest, count = missing.get((table, key), (at, 0))
            missing[table, key] = max(newest, at), count + 1
    changelog = str(tmp_path / "queued")
    got = plugin_replay.replay_missing_plugin_records_job(spark, tables, changelog=changelog).collect()
    assert normalize(got) == normalize([(*k, *v) for k, v in missing.items()])
    assert plugin_replay.replay_missing_plugin_records_job(spark, tables, changelog=changelog).count() == 0
