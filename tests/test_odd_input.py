"""Input that is damaged, oversized, misshapen or empty, on small made-up rows."""

import io
import zipfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetlake.functions.columns import feed_time_or_sentinel
from fleetlake.operators.joins import interval_join
from fleetlake.operators.transforms import key_fields
from fleetlake.operators.windows import ranked_ids
from fleetlake.plans.dimensions import upsert_vehicle_dimension_job
from fleetlake.plans.reconcile import replay_missing_points_job
from fleetlake.plans.timeline import splice_timelines


def zipped(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return out.getvalue()


def test_feed_times_of_other_layouts(spark):
    texts = ["2024-01-10T07:56:43.000-05:00", "2024-01-10T07:56:43.000Z", "2024-01-10T07:56:43-05:00", "2024-01-10 07:56:43 -500", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(feed_time_or_sentinel(F.col("t")).cast("string"))
    none = "9999-12-31 00:00:00"
    assert [r[0] for r in df.collect()] == ["2024-01-10 12:56:43", none, none, "2024-01-10 12:56:43", none]


def test_hashes_tell_null_columns_apart(spark):
    df = spark.createDataFrame([("k", "a", None), ("k", None, "a")], "id string, x string, y string")
    assert len({r["row_hash"] for r in key_fields(df, ["id"], ["x", "y"]).collect()}) == 2


def test_interval_join_without_facts(spark):
    facts = spark.createDataFrame([], "k string, d date")
    terms = spark.sql("SELECT 'a' AS k2, DATE'2000-01-01' AS b, DATE'9999-12-31' AS e")
    assert interval_join(facts, terms, "k", "d", "k2", "b", "e").count() == 0


def test_ranked_ids_are_dense(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 500).alias("v"))
    rows = {r["v"]: r["seq"] for r in ranked_ids(df, "v", 1, partitions=5).collect()}
    assert rows == {v: v + 1 for v in range(500)}
    assert ranked_ids(df.where("v < 0"), "v", 1).count() == 0


def test_one_of_two_equal_rows_is_closed(spark):
    start, end = datetime(2024, 1, 1), datetime(2024, 2, 1)
    schema = "vehicle_id string, fingerprint string, effective_ts timestamp, expiry_ts timestamp"
    old = spark.createDataFrame([("v", "f", start, end), ("v", "f", start, start)], schema)
    new = spark.createDataFrame([("v", "g", start + timedelta(days=9), end)], schema)
    closed = splice_timelines(old, new).where("origin = 'old'").collect()
    assert sorted(r["expiry_ts"] for r in closed) == [start, start + timedelta(days=9)]


def test_new_vehicles_beside_one_stored(spark, tmp_path):
    hour = datetime(2024, 2, 1)
    rows = [("A0000000000000001", "d", "CCAR_A", hour)] + [(f"B000000000000000{i}", "d", "CCAR_A", datetime(2024, 3, 5)) for i in range(4)]
    events = spark.createDataFrame(rows, "vehicle_id string, device_id string, source string, load_hr_ts timestamp")
    events.write.parquet(f"{tmp_path}/device_events.parquet")
    got = upsert_vehicle_dimension_job(spark, str(tmp_path)).collect()
    assert {r["vehicle_id"] for r in got} == {r[0] for r in rows} and len(got) == 5


def test_second_replay_finds_nothing(spark, odd_dir, tmp_path):
    log = f"{tmp_path}/log"
    assert replay_missing_points_job(spark, odd_dir, changelog=log).count() > 0
    assert replay_missing_points_job(spark, odd_dir, changelog=log).count() == 0
    assert "speed" in spark.read.parquet(log).columns
