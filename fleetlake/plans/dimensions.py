"""Vehicle and device dimensions: dense and surrogate ids, newly seen
vehicles, the type-1 vehicle dimension upsert, trip bound backfill and the skew-safe join of points to connect events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import NOKEY, SENTINEL_TS, strict_vin, ts_lit, vehicle_key
from fleetlake.operators.joins import salted_join
from fleetlake.operators.tables import PartitionedTable, upsert
from fleetlake.operators.windows import latest_by_aggregate, ranked_ids
from fleetlake.plans import trips as trip_plans
from fleetlake.plans.sqlparts import duck_crc32
from fleetlake.plans.timeline import vehicle_bucket

# Vehicles seen before this instant are already in the dimension.
DIMENSION_CUTOFF = "2024-02-01 00:00:00"
# The vehicle dimension as of this instant; later loads are the upsert batch.
UPSERT_CUTOFF = "2024-03-01 00:00:00"
# Existing maximum surrogate id of the vehicle dimension.
MAX_VEHICLE_SK = 1000
# No task gets more than about one in so many points of the join.
POINT_SHARES = 64


def dense_trip_ids(trip_points: DataFrame, start: int = 2) -> DataFrame:
    """A consecutive number per distinct trip id, from ``start``, in binary string order."""
    return ranked_ids(trip_points, "trip_id", start).withColumnRenamed("seq", "trip_seq")


def surrogate_ids(harmonized: DataFrame, max_id: int = MAX_VEHICLE_SK) -> DataFrame:
    """Ids continuing from the dimension's maximum for each vehicle key."""
    keys = harmonized.where(F.col("vehicle_key") != NOKEY).select(F.col("vehicle_key").alias("vehicle_id"))
    return ranked_ids(keys, "vehicle_id", max_id + 1).withColumnRenamed("seq", "vehicle_sk")


def dimension_candidates(trip_summaries: DataFrame, device_events: DataFrame) -> DataFrame:
    """(vehicle_id, device_id, source, load_hr_ts, kind) from trip and event rows;
    trips rank above events on ties."""
    detected = strict_vin(F.col("vehicle_id"))
    trips = trip_summaries.select(
        F.coalesce(strict_vin(F.col("enrolled_vehicle_id")), detected, F.lit(NOKEY)).alias("vehicle_id"),
        F.coalesce(F.col("device_identifier"), F.col("device_serial"), F.crc32(F.encode(detected, "UTF-8")).cast("string"), F.lit(NOKEY)).alias("device_id"),
        F.col("device_serial").alias("serial"),
        "source", "load_hr_ts", F.lit(1).alias("kind"),
    )
    events = device_events.select(
        F.upper(F.trim("vehicle_id")).alias("vehicle_id"), "device_id", F.col("device_id").alias("serial"),
        "source", "load_hr_ts", F.lit(0).alias("kind"),
    )
    c = trips.unionByName(events)
    return c.where(F.col("vehicle_id").isNotNull() & (F.col("vehicle_id") != "") & (F.col("vehicle_id") != NOKEY))


def new_vehicles(candidates: DataFrame, cutoff: str) -> DataFrame:
    """Vehicles first seen at or after the cut-off, with their newest attributes."""
    known = candidates.where(F.col("load_hr_ts") < ts_lit(cutoff)).select("vehicle_id").distinct()
    fresh = candidates.join(known, "vehicle_id", "left_anti")
    out = latest_by_aggregate(
        fresh, ["vehicle_id"], [F.col("load_hr_ts"), F.col("kind"), F.col("device_id")], ["device_id", "source", "load_hr_ts"]
    )
    return out.withColumnRenamed("load_hr_ts", "last_load_hr_ts")


def new_devices(candidates: DataFrame, cutoff: str) -> DataFrame:
    """Devices (by serial) first seen at or after the cut-off, with their newest attributes."""
    d = candidates.where(F.col("serial").isNotNull() & (F.trim("serial") != ""))
    known = d.where(F.col("load_hr_ts") < ts_lit(cutoff)).select("serial").distinct()
    fresh = d.join(known, "serial", "left_anti")
    out = latest_by_aggregate(fresh, ["serial"], [F.col("load_hr_ts"), F.col("kind"), F.col("vehicle_id")], ["vehicle_id", "source", "load_hr_ts"])
    return out.withColumnRenamed("serial", "device_serial").withColumnRenamed("load_hr_ts", "last_load_hr_ts")


def reduce_vehicle_events(events: DataFrame) -> DataFrame:
    """One row per vehicle key: newest values, earliest and latest load."""
    e = events.select(vehicle_key(F.col("vehicle_id")).alias("vehicle_id"), "device_id", "source", "load_hr_ts").where(
        F.col("vehicle_id").isNotNull()
    )
    newest = latest_by_aggregate(e, ["vehicle_id"], [F.col("load_hr_ts"), F.col("device_id")], ["device_id", "source", "load_hr_ts"])
    first = e.groupBy("vehicle_id").agg(F.min("load_hr_ts").alias("first_effective_ts"))
    return newest.join(first, "vehicle_id").withColumnRenamed("load_hr_ts", "last_load_hr_ts")


def upsert_vehicle_dimension(target: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Type-1 upsert: a known vehicle keeps id, first effective time and source
    and takes device and last load from the batch; a new vehicle gets an id
    above every existing id."""
    batch = reduce_vehicle_events(batch_events)
    merged = upsert(target, batch.withColumn("dim_id", F.lit(None).cast("long")), ["vehicle_id"],
                    ["dim_id", "first_effective_ts", "source"], ["device_id", "last_load_hr_ts"])
    top = target.agg(F.max("dim_id")).first()[0] or 0
    fresh = merged.where(F.col("dim_id").isNull())
    ids = ranked_ids(fresh, "vehicle_id", top + 1)
    numbered = fresh.drop("dim_id").join(ids.withColumnRenamed("seq", "dim_id"), "vehicle_id")
    cols = ["vehicle_id", "dim_id", "device_id", "source", "first_effective_ts", "last_load_hr_ts"]
    return merged.where(F.col("dim_id").isNotNull()).select(*cols).unionByName(numbered.select(*cols))


def backfill_trip_bounds(harmonized: DataFrame, trip_points: DataFrame) -> DataFrame:
    """Sentinel trip bounds replaced by the first and last point time of the trip."""
    bounds = trip_points.groupBy("trip_id", "source").agg(F.min("utc_time").alias("p_start"), F.max("utc_time").alias("p_end"))
    j = harmonized.select("trip_id", "source", "start_ts", "end_ts").join(bounds, ["trip_id", "source"], "left")
    sentinel = ts_lit(SENTINEL_TS)
    s_bad, e_bad = F.col("start_ts") == sentinel, F.col("end_ts") == sentinel
    start = F.when(s_bad & F.col("p_start").isNotNull(), F.col("p_start")).otherwise(F.col("start_ts"))
    end = F.when(e_bad & F.col("p_end").isNotNull(), F.col("p_end")).otherwise(F.col("end_ts"))
    out = j.select("trip_id", "source", start.alias("start_ts"), end.alias("end_ts"), s_bad.alias("_sb"), e_bad.alias("_eb"))
    src = (
        F.when((F.col("start_ts") == sentinel) | (F.col("end_ts") == sentinel), F.lit("none"))
        .when(F.col("_sb") | F.col("_eb"), F.lit("points"))
        .otherwise(F.lit("summary"))
    )
    return out.select("trip_id", "source", "start_ts", "end_ts", src.alias("bounds_source"))


def latest_connects(device_events: DataFrame) -> DataFrame:
    """Per vehicle key, its latest connect event time and that event's device."""
    c = device_events.where(F.col("event_type") == "CONNECT_EVENT").select(
        F.upper(F.trim("vehicle_id")).alias("vehicle_id"), "start_ts", "device_id"
    ).where(F.col("vehicle_id").isNotNull())
    out = latest_by_aggregate(c, ["vehicle_id"], [F.col("start_ts"), F.col("device_id")], ["start_ts", "device_id"])
    return out.select(F.col("vehicle_id").alias("connect_vehicle_id"), F.col("start_ts").alias("connect_ts"),
                      F.col("device_id").alias("connect_device_id"))


def points_with_latest_connect(trip_points: DataFrame, device_events: DataFrame, shares: int = POINT_SHARES) -> DataFrame:
    """Every point joined to its vehicle's latest connect; the points of busy
    vehicles are spread over several tasks, as many as their number asks for."""
    p = trip_points.select("trip_id", "vehicle_id", "utc_time", "load_hr_ts")
    j = salted_join(p, latest_connects(device_events), "vehicle_id", "connect_vehicle_id", salts=shares)
    return j.select("trip_id", "vehicle_id", "utc_time", "load_hr_ts", "connect_ts", "connect_device_id")


# ---------------------------------------------------------------- jobs


def dense_trip_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A consecutive number per distinct trip id of the point table, from 2."""
    return dense_trip_ids(session.table(spark, tables_dir, "trip_points"))


def surrogate_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate ids for harmonized vehicle keys, continuing after the dimension's maximum."""
    return surrogate_ids(trip_plans.harmonize_trips(session.table(spark, tables_dir, "trip_summaries")))


def extract_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly seen vehicles (and devices, by serial), appended to their dimensions."""
    c = dimension_candidates(session.table(spark, tables_dir, "trip_summaries"), session.table(spark, tables_dir, "device_events"))
    vehicles = new_vehicles(c, DIMENSION_CUTOFF)
    vpath = session.fresh_path(spark, "vehicle_dimension")
    vehicles.write.mode("append").parquet(vpath)
    new_devices(c, DIMENSION_CUTOFF).write.mode("append").parquet(session.fresh_path(spark, "device_dimension"))
    return spark.read.schema(vehicles.schema).parquet(vpath)


def upsert_vehicle_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the events loaded since the cut-over into the dimension built from
    earlier loads; only the dimension's partitions holding batch vehicles are rewritten."""
    events = session.table(spark, tables_dir, "device_events")
    cut = ts_lit(UPSERT_CUTOFF)
    base = reduce_vehicle_events(events.where(F.col("load_hr_ts") < cut))
    ids = ranked_ids(base, "vehicle_id", 1).withColumnRenamed("seq", "dim_id")
    target = base.join(ids, "vehicle_id").select("vehicle_id", "dim_id", "device_id", "source", "first_effective_ts", "last_load_hr_ts")
    table = PartitionedTable.create(target.withColumn("bucket", vehicle_bucket(F.col("vehicle_id"))), session.fresh_path(spark, "vehicle_dim"), ["bucket"])
    batch = events.where(F.col("load_hr_ts") >= cut)
    batch_keys = reduce_vehicle_events(batch).select("vehicle_id").withColumn("bucket", vehicle_bucket(F.col("vehicle_id")))
    current = table.read().drop("bucket")
    merged = upsert_vehicle_dimension(current, batch).withColumn("bucket", vehicle_bucket(F.col("vehicle_id")))
    # A new vehicle's bucket may hold no stored vehicle yet, so the batch names the buckets.
    buckets = batch_keys.select("bucket").distinct()
    table.replace_touched(buckets, merged.join(buckets, "bucket", "left_semi").select(*table.read().columns))
    return table.read().drop("bucket")


def backfill_trip_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonized trips with unparsable bounds filled from their points' first and last times."""
    h = trip_plans.harmonize_trips(session.table(spark, tables_dir, "trip_summaries"))
    return backfill_trip_bounds(h, session.table(spark, tables_dir, "trip_points"))


def salted_vehicle_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip point with its vehicle's latest connect event, busy vehicles spread over tasks."""
    return points_with_latest_connect(session.table(spark, tables_dir, "trip_points"), session.table(spark, tables_dir, "device_events"))


# ---------------------------------------------------------------- reference SQL

DENSE_TRIP_IDS_SQL = """
SELECT trip_id, CAST(dense_rank() OVER (ORDER BY CAST(trip_id AS BLOB)) + 1 AS BIGINT) AS trip_seq
FROM (SELECT DISTINCT trip_id FROM trip_points WHERE trip_id IS NOT NULL)
"""

SURROGATE_IDS_SQL = f"""
SELECT vehicle_key AS vehicle_id, CAST({MAX_VEHICLE_SK} + row_number() OVER (ORDER BY CAST(vehicle_key AS BLOB)) AS BIGINT) AS vehicle_sk
FROM (SELECT DISTINCT vehicle_key FROM ({trip_plans.HARMONIZE_TRIPS_SQL}) WHERE vehicle_key <> 'NOKEY')
"""

BACKFILL_TRIP_BOUNDS_SQL = f"""
WITH h AS ({trip_plans.HARMONIZE_TRIPS_SQL}),
b AS (SELECT trip_id, source, min(timezone('UTC', utc_time)) AS ps, max(timezone('UTC', utc_time)) AS pe FROM trip_points GROUP BY 1, 2),
j AS (SELECT h.trip_id, h.source, h.start_ts AS s0, h.end_ts AS e0,
  CASE WHEN h.start_ts = TIMESTAMP '9999-12-31 00:00:00' AND b.ps IS NOT NULL THEN b.ps ELSE h.start_ts END AS s1,
  CASE WHEN h.end_ts = TIMESTAMP '9999-12-31 00:00:00' AND b.pe IS NOT NULL THEN b.pe ELSE h.end_ts END AS e1
  FROM h LEFT JOIN b ON h.trip_id = b.trip_id AND h.source = b.source)
SELECT trip_id, source, s1 AS start_ts, e1 AS end_ts,
  CASE WHEN s1 = TIMESTAMP '9999-12-31 00:00:00' OR e1 = TIMESTAMP '9999-12-31 00:00:00' THEN 'none'
       WHEN s0 = TIMESTAMP '9999-12-31 00:00:00' OR e0 = TIMESTAMP '9999-12-31 00:00:00' THEN 'points' ELSE 'summary' END AS bounds_source
FROM j
"""

SALTED_VEHICLE_JOIN_SQL = """
WITH c AS (SELECT upper(trim(vehicle_id)) AS v, start_ts, device_id FROM device_events WHERE event_type = 'CONNECT_EVENT' AND vehicle_id IS NOT NULL),
l AS (SELECT v, start_ts AS connect_ts, device_id AS connect_device_id FROM (SELECT *, row_number() OVER (PARTITION BY v
  ORDER BY start_ts DESC NULLS LAST, device_id DESC NULLS LAST) AS rn FROM c) WHERE rn = 1)
SELECT p.trip_id, p.vehicle_id, p.utc_time, p.load_hr_ts, l.connect_ts, l.connect_device_id
FROM trip_points p JOIN l ON p.vehicle_id = l.v
"""

_CANDIDATES = f"""
cand AS (
  SELECT coalesce({trip_plans._duck_vin('enrolled_vehicle_id')}, {trip_plans._duck_vin('vehicle_id')}, 'NOKEY') AS vehicle_id,
    coalesce(device_identifier, device_serial, {{crc}}, 'NOKEY') AS device_id, source, load_hr_ts, 1 AS kind FROM trip_summaries
  UNION ALL
  SELECT upper(trim(vehicle_id)), device_id, source, load_hr_ts, 0 FROM device_events),
c AS (SELECT * FROM cand WHERE vehicle_id IS NOT NULL AND vehicle_id <> '' AND vehicle_id <> 'NOKEY')
"""

EXTRACT_DIMENSIONS_SQL = f"""
WITH {_CANDIDATES},
f AS (SELECT * FROM c WHERE vehicle_id NOT IN (SELECT vehicle_id FROM c WHERE load_hr_ts < TIMESTAMPTZ '{DIMENSION_CUTOFF}+00'))
SELECT vehicle_id, device_id, source, load_hr_ts AS last_load_hr_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY load_hr_ts DESC NULLS LAST, kind DESC, device_id DESC NULLS LAST,
    source DESC NULLS LAST) AS rn FROM f) WHERE rn = 1
"""

EXTRACT_DIMENSIONS_SQL = EXTRACT_DIMENSIONS_SQL.replace("{crc}", duck_crc32(trip_plans._duck_vin("vehicle_id")))

_REDUCED = """
SELECT vehicle_id, device_id, source, first_effective_ts, last_load_hr_ts FROM (
  SELECT upper(trim(vehicle_id)) AS vehicle_id, device_id, source, load_hr_ts AS last_load_hr_ts,
    min(load_hr_ts) OVER (PARTITION BY upper(trim(vehicle_id))) AS first_effective_ts,
    row_number() OVER (PARTITION BY upper(trim(vehicle_id)) ORDER BY load_hr_ts DESC NULLS LAST,
      device_id DESC NULLS LAST, source DESC NULLS LAST) AS rn
  FROM device_events
  WHERE upper(trim(vehicle_id)) <> '' AND NOT regexp_matches(upper(trim(vehicle_id)), '^0+$') AND {cond})
WHERE rn = 1
"""

UPSERT_VEHICLE_DIMENSION_SQL = f"""
WITH t0 AS ({_REDUCED.format(cond=f"load_hr_ts < TIMESTAMPTZ '{UPSERT_CUTOFF}+00'")}),
t AS (SELECT *, row_number() OVER (ORDER BY CAST(vehicle_id AS BLOB)) AS dim_id FROM t0),
b AS ({_REDUCED.format(cond=f"load_hr_ts >= TIMESTAMPTZ '{UPSERT_CUTOFF}+00'")}),
fresh AS (SELECT b.*, (SELECT coalesce(max(dim_id), 0) FROM t) + row_number() OVER (ORDER BY CAST(b.vehicle_id AS BLOB)) AS dim_id
          FROM b WHERE b.vehicle_id NOT IN (SELECT vehicle_id FROM t))
SELECT t.vehicle_id, t.dim_id, CASE WHEN b.vehicle_id IS NULL THEN t.device_id ELSE b.device_id END AS device_id,
  t.source, t.first_effective_ts, CASE WHEN b.vehicle_id IS NULL THEN t.last_load_hr_ts ELSE b.last_load_hr_ts END AS last_load_hr_ts
FROM t LEFT JOIN b ON t.vehicle_id = b.vehicle_id
UNION ALL
SELECT vehicle_id, dim_id, device_id, source, first_effective_ts, last_load_hr_ts FROM fresh
"""
