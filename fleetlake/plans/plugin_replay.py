"""Replay of plug-in records that were uploaded but never reached their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import hour_from_path, is_json_object, ts_lit
from fleetlake.operators.joins import missing_rows
from fleetlake.plans.plugin import EVENT_SET_DDL, EVENT_SET_MEMBER, TRIP_DOC_DDL, TRIP_MEMBER
from fleetlake.plans.reconcile import TARGET_CUTOFF, queued_rows
from fleetlake.sources.archives import archive_members, member_text, readable_members
from fleetlake.sources.sinks import write_and_read, write_table

RECORDS = "array<struct<table_name: string, record_key: string, record: string>>"
KEYS = ["table_name", "record_key"]


def _records(table_name: str, key: Column, elements: Column) -> Column:
    """One record per element of an array, none for a null array."""
    one = F.transform(elements, lambda e: F.struct(F.lit(table_name), key, F.to_json(e)))
    return F.coalesce(one.cast(RECORDS), F.array().cast(RECORDS))


def plugin_records(archives: DataFrame) -> DataFrame:
    """(table_name, record_key, record, load_hr_ts) of all readable uploads; null keys give none.

    Trip documents hold events, component scores and histograms, event-set
    documents hold non-trip events, and both name a vehicle and a device.
    """
    is_trip, is_set = F.col("member_name").rlike(TRIP_MEMBER), F.col("member_name").rlike(EVENT_SET_MEMBER)
    members = readable_members(archive_members(archives)).where(is_trip | is_set)
    texts = members.withColumn("text", member_text(F.col("data"))).where(is_json_object(F.col("text")))
    docs = texts.select(
        hour_from_path(F.col("file_path")).alias("load_hr_ts"),
        F.from_json(F.when(is_trip, F.col("text")), TRIP_DOC_DDL).alias("trip"),
        F.from_json(F.when(is_set, F.col("text")), EVENT_SET_DDL).alias("events"),
    )
    trip, event_set = F.col("trip"), F.col("events")
    vehicle = F.coalesce(trip["vehicle"], event_set["vehicle"])
    device = F.coalesce(trip["device"], event_set["device"])
    records = F.concat(
        _records("events", trip["tripId"], trip["events"]),
        _records("scores", trip["tripId"], trip["scoring"]["components"]),
        _records("histograms", trip["tripId"], trip["histograms"]),
        _records("non_trip_events", event_set["eventSetId"], event_set["events"]),
        _records("vehicles", vehicle["enrolledVin"], F.array(vehicle)),
        _records("devices", device["serialNumber"], F.array(device)),
    )
    return docs.select("load_hr_ts", F.inline(records)).where("record_key is not null").select(*KEYS, "record", "load_hr_ts")


def replay_missing_plugin_records_job(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, changelog: str | None = None
) -> DataFrame:
    """Queue plug-in records of the last ten days whose key never reached their table.

    The missing records are appended whole to the change log, in one folder for
    each run and table, and the affected tables are reported beside it. Records
    of a key already queued there are not queued again.
    """
    at, hour = ts_lit(session.as_of(spark, as_of)), F.col("load_hr_ts")
    window = (hour >= at - F.expr("interval 10 days")) & (hour < at - F.expr("interval 1 day"))
    arrived = (hour >= at - F.expr("interval 16 days")) & (hour < ts_lit(TARGET_CUTOFF))
    uploads = session.table(spark, tables_dir, "trip_archives").withColumn("load_hr_ts", hour_from_path(F.col("file_path")))
    recent = plugin_records(uploads.where(window | arrived).drop("load_hr_ts"))
    records = write_and_read(recent, session.fresh_path(spark, "plugin_records"))

    path = changelog or session.fresh_path(spark, "plugin_records_chlg")
    found = records.where(arrived).select(*KEYS)
    queued = queued_rows(spark, changelog, records)
    if queued is not None:
        found = found.unionByName(queued.select(*KEYS))
    run = f"{path}/run={uuid.uuid4().hex}"
    write_table(missing_rows(records.where(window), found, KEYS), run, partition_by=["table_name"])
    missing = spark.read.schema(records.schema).parquet(run)
    missing.groupBy("table_name").agg(F.count("*").alias("rows")).write.mode("overwrite").parquet(f"{path}_report")
    return missing.groupBy(*KEYS).agg(F.max("load_hr_ts").alias("load_hr_ts"), F.count("*").alias("record_count"))
