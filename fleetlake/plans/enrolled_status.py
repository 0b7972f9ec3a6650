"""The device timeline with the programs its vehicles were enrolled in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import NOKEY
from fleetlake.plans import enrollment, timeline
from fleetlake.sources.sinks import write_and_read


def with_enrollment(status: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Timeline rows with ``collection_id`` and ``instance_id`` of the vehicle's enrollment.

    It applies to rows that take effect inside its term, the last day excluded.
    Where it does, it also names a device that the row lacks; elsewhere a
    missing device is NOKEY.
    """
    terms = enrolled.select(
        "vehicle_id", "collection_id", "instance_id", F.col("device_id").alias("_device"),
        F.col("term_begin").cast("timestamp").alias("_begin"), F.col("term_end").cast("timestamp").alias("_end"),
    )
    applies = F.coalesce((F.col("_begin") <= F.col("effective_ts")) & (F.col("effective_ts") < F.col("_end")), F.lit(False))
    known = F.coalesce(enrollment.valid_device(F.col("device_id")), F.lit(False))
    device = F.when(known, F.col("device_id")).when(applies, F.col("_device")).otherwise(NOKEY)
    return status.join(terms, "vehicle_id", "left").select(
        *[device.alias(c) if c == "device_id" else F.col(c) for c in status.columns],
        F.when(applies, F.col("collection_id")).alias("collection_id"),
        F.when(applies, F.col("instance_id")).alias("instance_id"),
    )


def enrolled_device_status_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Every vehicle's timeline with program ids, stored as the device status table."""
    status = timeline.device_status_timeline_job(spark, tables_dir, as_of)
    enrolled = enrollment.integrated_enrollment(
        session.table(spark, tables_dir, "auto_enrollment_events"), session.table(spark, tables_dir, "legacy_enrollment")
    )
    rows = with_enrollment(status, enrolled).withColumn("vehicle_bucket", timeline.vehicle_bucket(F.col("vehicle_id")))
    return write_and_read(rows, session.fresh_path(spark, "enrolled_device_status"), partition_by=["vehicle_bucket"]).drop("vehicle_bucket")


ENROLLED_DEVICE_STATUS_SQL = f"""
WITH s AS ({timeline.DEVICE_STATUS_TIMELINE_SQL}), i AS ({enrollment.INTEGRATED_ENROLLMENT_SQL}),
j AS (SELECT s.*, i.collection_id, i.instance_id, i.device_id AS enrolled_device,
    coalesce(i.term_begin <= s.effective_ts AND s.effective_ts < i.term_end, FALSE) AS applies
  FROM s LEFT JOIN i ON s.vehicle_id = i.vehicle_id)
SELECT vehicle_id, fingerprint,
  CASE WHEN device_id IS NOT NULL AND trim(device_id) NOT IN ('', '0') THEN device_id WHEN applies THEN enrolled_device ELSE 'NOKEY' END AS device_id,
  source, event_type, connected_in, effective_ts, last_activity_ts, expiry_ts, unavailable_in,
  CASE WHEN applies THEN collection_id END AS collection_id, CASE WHEN applies THEN instance_id END AS instance_id
FROM j
"""
