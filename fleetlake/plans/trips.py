"""Trip harmonization: connected-car and mobile trip summaries and points in
one feed-neutral shape, plus the per-trip roll-up of points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import (
    NOKEY,
    crc32_text,
    feed_time_or_sentinel,
    indicator,
    strict_vin,
    utc_offset,
)
from fleetlake.plans.sqlparts import duck_crc32, duck_feed_time
from fleetlake.plans.timeline import newest_trip_rows
from fleetlake.sources.sinks import write_and_read

# A (trip, load hour) delivery with this many points or more is oversized.
OVERSIZED_POINTS = 43_200
# Trips lasting this many seconds or more are rejected.
MAX_TRIP_SECONDS = 43_200

POINT_FLAGS = ["hard_brake", "hard_accel", "night", "plausible", "too_gappy"]
ROLLUP_COUNTERS = ["hard_brake", "hard_accel", "driving", "idle", "stopped", "night", "plausible"]


def harmonize_trips(trip_summaries: DataFrame) -> DataFrame:
    """One row per (trip_id, source): the newest delivery, with resolved vehicle
    and device keys, UTC bounds (sentinel when unparsable) and decimal offset."""
    t = newest_trip_rows(trip_summaries, ["trip_id", "source"])
    detected = strict_vin(F.col("vehicle_id"))
    return t.select(
        "trip_id",
        "source",
        F.coalesce(strict_vin(F.col("enrolled_vehicle_id")), detected, F.lit(NOKEY)).alias("vehicle_key"),
        F.coalesce(
            F.col("device_identifier"), F.col("device_serial"), crc32_text(detected), F.lit(NOKEY)
        ).alias("device_key"),
        feed_time_or_sentinel(F.col("trip_start")).alias("start_ts"),
        feed_time_or_sentinel(F.col("trip_end")).alias("end_ts"),
        utc_offset(F.col("tzo")).alias("utc_offset"),
        F.col("distance").alias("miles"),
        F.col("duration").alias("duration_seconds"),
        "adjusted_miles",
        "plausible_miles",
        "state",
        "load_dt",
        "load_hr_ts",
    )


def harmonize_points(trip_points: DataFrame, limit: int = OVERSIZED_POINTS) -> DataFrame:
    """Distinct points with indicators and decimal offsets, without oversized deliveries.

    One shuffle: points are clustered by (trip_id, load_hr_ts), which also
    clusters exact repeats, so the distinct and the per-delivery count reuse it.
    """
    d = trip_points.repartition("trip_id", "load_hr_ts").distinct()
    w = Window.partitionBy("trip_id", "load_hr_ts")
    d = d.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") < limit)
    return d.select(
        "trip_id",
        "source",
        "vehicle_id",
        "device_id",
        "utc_time",
        "speed",
        "latitude",
        "longitude",
        "miles",
        utc_offset(F.col("tzo")).alias("utc_offset"),
        *[indicator(F.col(f)).alias(f"{f}_in") for f in POINT_FLAGS],
        "load_hr_ts",
    )


def trip_rollup(trip_points: DataFrame) -> DataFrame:
    """One row per trip from its points: gappy seconds dropped, the newest copy
    of each second kept, then bounds, exact distance and counter totals.

    Points are clustered once by trip; both the per-second choice and the
    per-trip totals run inside that clustering.
    """
    p = trip_points.where(F.col("too_gappy").isNull() | (F.col("too_gappy") != 1)).repartition("trip_id")
    tie = ["speed", "vehicle_id", "device_id", *ROLLUP_COUNTERS]
    w = Window.partitionBy("trip_id", "utc_time").orderBy(
        F.col("load_hr_ts").desc_nulls_last(),
        F.col("miles").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in tie],
    )
    kept = p.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return kept.groupBy("trip_id").agg(
        F.max("vehicle_id").alias("vehicle_id"),
        F.min("utc_time").alias("start_ts"),
        F.max("utc_time").alias("end_ts"),
        F.count(F.lit(1)).alias("point_count"),
        F.sum("miles").cast("decimal(38,10)").alias("miles"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in ROLLUP_COUNTERS],
    )


def oversized_trip_ids(trip_points: DataFrame, limit: int = OVERSIZED_POINTS) -> DataFrame:
    """Trip ids with a (trip, load hour) delivery of ``limit`` points or more."""
    return (
        trip_points.groupBy("trip_id", "load_hr_ts")
        .count()
        .where(F.col("count") >= limit)
        .select("trip_id")
        .distinct()
    )


def drop_oversized_trips(trip_summaries: DataFrame, trip_points: DataFrame) -> DataFrame:
    """Trip summaries lasting under twelve hours whose point deliveries are not oversized."""
    s = trip_summaries.where(F.col("duration") < MAX_TRIP_SECONDS)
    s = s.join(oversized_trip_ids(trip_points), on="trip_id", how="left_anti")
    return s.select("trip_id", "source", "vehicle_id", "duration", "load_hr_ts")


def enrich_points_from_trips(trip_points: DataFrame, trip_summaries: DataFrame) -> DataFrame:
    """Every point with its trip's vehicle, device serial and offset from the newest summary."""
    s = newest_trip_rows(trip_summaries, ["trip_id", "source"]).select(
        "trip_id",
        "source",
        F.col("vehicle_id").alias("trip_vehicle_id"),
        "device_serial",
        F.col("tzo").alias("trip_tzo"),
    )
    p = trip_points.select("trip_id", "source", "utc_time", "miles", "load_hr_ts")
    return p.join(s, on=["trip_id", "source"], how="inner")


# ---------------------------------------------------------------- jobs


def harmonize_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonized trips, written partitioned by source and load date."""
    df = harmonize_trips(session.table(spark, tables_dir, "trip_summaries"))
    return write_and_read(df, session.fresh_path(spark, "harmonized_trips"), ["source", "load_dt"])


def harmonize_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonized points, written partitioned by source and load hour."""
    df = harmonize_points(session.table(spark, tables_dir, "trip_points"))
    return write_and_read(df, session.fresh_path(spark, "harmonized_points"), ["source", "load_hr_ts"])


def trip_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated per-trip detail from points, written as a table."""
    df = trip_rollup(session.table(spark, tables_dir, "trip_points"))
    return write_and_read(df, session.fresh_path(spark, "trip_detail"))


def drop_oversized_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip summaries that are neither too long nor backed by oversized point loads."""
    return drop_oversized_trips(
        session.table(spark, tables_dir, "trip_summaries"), session.table(spark, tables_dir, "trip_points")
    )


def enrich_points_from_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points with their trip's vehicle, device and offset."""
    return enrich_points_from_trips(
        session.table(spark, tables_dir, "trip_points"), session.table(spark, tables_dir, "trip_summaries")
    )


# ---------------------------------------------------------------- reference SQL


def _duck_vin(x: str) -> str:
    v = f"upper(trim({x}))"
    return f"(CASE WHEN regexp_matches({v}, '^[A-Z0-9]{{17}}$') AND NOT regexp_matches({v}, '^0+$') THEN {v} END)"


def _duck_offset(x: str) -> str:
    body = f"regexp_replace(trim({x}), '^[+-]', '')"
    sign = f"(CASE WHEN starts_with(trim({x}), '-') THEN -1 ELSE 1 END)"
    hours = f"(CASE WHEN contains({body}, ':') THEN split_part({body}, ':', 1) ELSE substr(lpad({body}, 4, '0'), 1, 2) END)"
    mins = f"(CASE WHEN contains({body}, ':') THEN split_part({body}, ':', 2) ELSE substr(lpad({body}, 4, '0'), 3, 2) END)"
    return f"CAST({sign} * (TRY_CAST({hours} AS DECIMAL(10,2)) + TRY_CAST({mins} AS DECIMAL(10,2)) / 100) AS DECIMAL(10,2))"


_NEWEST_TRIP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id, source ORDER BY load_hr_ts DESC NULLS LAST,
    vehicle_id ASC NULLS LAST, device_serial ASC NULLS LAST, enrolled_vehicle_id ASC NULLS LAST,
    trip_start ASC NULLS LAST, trip_end ASC NULLS LAST) AS rn
  FROM trip_summaries) WHERE rn = 1
"""

HARMONIZE_TRIPS_SQL = f"""
SELECT trip_id, source,
  coalesce({_duck_vin('enrolled_vehicle_id')}, {_duck_vin('vehicle_id')}, 'NOKEY') AS vehicle_key,
  coalesce(device_identifier, device_serial, {duck_crc32(_duck_vin('vehicle_id'))}, 'NOKEY') AS device_key,
  coalesce({duck_feed_time('trip_start')}, TIMESTAMP '9999-12-31 00:00:00') AS start_ts,
  coalesce({duck_feed_time('trip_end')}, TIMESTAMP '9999-12-31 00:00:00') AS end_ts,
  {_duck_offset('tzo')} AS utc_offset,
  distance AS miles, duration AS duration_seconds, adjusted_miles, plausible_miles, state, load_dt, load_hr_ts
FROM ({_NEWEST_TRIP_SQL})
"""

_FLAG = "(CASE WHEN {c} IS NULL THEN ' ' WHEN {c} = 1 THEN 'Y' WHEN {c} = 0 THEN 'N' ELSE '@' END)"

HARMONIZE_POINTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM trip_points),
c AS (SELECT *, count(*) OVER (PARTITION BY trip_id, load_hr_ts) AS n FROM d)
SELECT trip_id, source, vehicle_id, device_id, utc_time, speed, latitude, longitude, miles,
  {_duck_offset('tzo')} AS utc_offset,
  {', '.join(_FLAG.format(c=f) + f' AS {f}_in' for f in POINT_FLAGS)},
  load_hr_ts
FROM c WHERE n < {OVERSIZED_POINTS}
"""

TRIP_ROLLUP_SQL = f"""
WITH k AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, utc_time ORDER BY load_hr_ts DESC NULLS LAST, miles DESC NULLS LAST,
      {', '.join(c + ' DESC NULLS LAST' for c in ['speed', 'vehicle_id', 'device_id', *ROLLUP_COUNTERS])}) AS rn
    FROM trip_points WHERE too_gappy IS NULL OR too_gappy <> 1) WHERE rn = 1)
SELECT trip_id, max(vehicle_id) AS vehicle_id, min(utc_time) AS start_ts, max(utc_time) AS end_ts,
  count(*) AS point_count, CAST(sum(miles) AS DECIMAL(38,10)) AS miles,
  {', '.join(f'sum(coalesce({c}, 0))::BIGINT AS {c}' for c in ROLLUP_COUNTERS)}
FROM k GROUP BY trip_id
"""

DROP_OVERSIZED_TRIPS_SQL = f"""
SELECT trip_id, source, vehicle_id, duration, load_hr_ts FROM trip_summaries s
WHERE duration < {MAX_TRIP_SECONDS}
  AND NOT EXISTS (SELECT 1 FROM (SELECT trip_id FROM trip_points GROUP BY trip_id, load_hr_ts
                  HAVING count(*) >= {OVERSIZED_POINTS}) o WHERE o.trip_id = s.trip_id)
"""

ENRICH_POINTS_FROM_TRIPS_SQL = f"""
SELECT p.trip_id, p.source, p.utc_time, p.miles, p.load_hr_ts,
       s.vehicle_id AS trip_vehicle_id, s.device_serial, s.tzo AS trip_tzo
FROM trip_points p JOIN ({_NEWEST_TRIP_SQL}) s ON p.trip_id = s.trip_id AND p.source = s.source
"""
