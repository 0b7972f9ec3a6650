"""Readers, writers and streams on small files the tests write themselves."""

import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.transforms import Conform, conform
from fleetlake.sources import  sinks
from fleetlake.streaming import registry


def _dir():
    return tempfile.mkdtemp(prefix="fleetlake-src-")


def test_append_with_schema(spark):
    path = os.path.join(_dir(), "t")
    sinks.append_with_schema(spark.createDataFrame([(1, "a")], "id INT, x STRING"), path, evolve=False)
    with pytest.raises(sinks.SchemaChangeError):
        sinks.append_with_schema(spark.createDataFrame([(2, "b", 1.0)], "id INT, x STRING, y DOUBLE"), path, evolve=False)
    sinks.append_with_schema(spark.createDataFrame([(3, "c", 2.0)], "id INT, x STRING, y DOUBLE"), path, evolve=True)
    sinks.append_with_schema(spark.createDataFrame([(4,)], "id INT"), path, evolve=True)
    got = sorted(map(tuple, spark.read.option("mergeSchema", True).parquet(path).select("id", "x", "y").collect()))
    assert got == [(1, "a", None), (3, "c", 2.0), (4, None, None)]


def test_conform_and_registry(spark):
    df = spark.createDataFrame([("12", "x"), ("bad", None)], "n STRING, s STRING")
    out = conform(df, [Conform("n", "int", "n", -1), Conform("s", "string", "upper(s)", "NOKEY"), Conform("z", "date")])
    assert [tuple(r) for r in out.collect()] == [(12, "X", None), (-1, "NOKEY", None)]
    registry.register("home", "events", "a INT", lambda d: d.withColumn("tag", F.lit("registered")))
    assert registry.apply_feed(df, "home", "events").columns[-1] == "tag"
    assert registry.apply_feed(df, "home", "events", lambda d: d.limit(1)).count() == 1
    assert registry.apply_feed(df, "home", "unknown").columns == df.columns
    assert registry.resolve("home", "events", schema="b INT").schema == "b INT"


def test_routed_ingestion(spark):
    from fleetlake.plans.landing import explode_records
    from fleetlake.streaming.routed import RoutedJob, ingest_routed

    root = _dir()
    os.makedirs(os.path.join(root, "home", "events"))
    # Made-up report envelopes for the test.
    env = {"number_of_records": 2, "records": [
        {"partner_member_id": "m1", "sensor_hardware_id": "h1", "timestamp_utc": "t", "task_name": "leak", "event": "alert", "alertable": "true"},
        {"partner_member_id": None, "sensor_hardware_id": "h2", "timestamp_utc": "t", "task_name": "leak", "event": "clear", "alertable": "false"},
    ], "report_date_created": "2024-01-01"}
    with open(os.path.join(root, "home", "events", "events_1_2024_01_01.json"), "w") as fh:
        json.dump(env, fh)
    with open(os.path.join(root, "home", "README.txt"), "w") as fh:
        fh.write("notes")
    target = os.path.join(_dir(), "routed")
    job = RoutedJob("home_events", r"home/events/[^/]*\.json", lambda f: explode_records(f, "events"), ["partner_member_id", "sensor_hardware_id"])
    ingest_routed(spark, root, [job], target, target + "_ckpt")
    raw = spark.read.parquet(f"{target}/home_events/raw")
    errors = spark.read.parquet(f"{target}/home_events/errors")
    quarantine = spark.read.parquet(f"{target}/quarantine")
    log = spark.read.parquet(f"{target}/batch_log").collect()
    assert raw.count() == 1 and errors.count() == 1
    assert [r["file_path"] for r in quarantine.collect()] == ["home/README.txt"]
    assert log[0]["files_read"] == 1 and log[0]["rows_loaded"] == 1 and log[0]["status"] == "partial"


def test_scale_settings():
    from fleetlake.session import scale_settings

    s = scale_settings(100 * 2**40, 8000)
    assert int(s["spark.sql.shuffle.partitions"]) == 409600
    assert scale_settings(1, 8)["spark.sql.shuffle.partitions"] == "16"
