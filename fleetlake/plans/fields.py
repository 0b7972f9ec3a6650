"""Field-level jobs over the trip and event feeds: feed time parsing, calendar
fields, row keys, bounded rates, configured columns, source recoding, table
slices and event kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import (
    SOURCE_PROGRAMS,
    bounded_rate,
    feed_time_or_sentinel,
    month_index,
    month_label,
    recode,
    ts_lit,
    utc_offset,
    week_anchor,
)
from fleetlake.operators.setops import union_distinct
from fleetlake.operators.transforms import PartitionSpec, derive_columns, key_fields, scan_partitioned
from fleetlake.plans.sqlparts import duck_feed_time
from fleetlake.plans.trips import _duck_offset
from fleetlake.sources.sinks import write_and_read


def parse_feed_times(trip_summaries: DataFrame) -> DataFrame:
    """Trip bounds as UTC instants (sentinel when unparsable) and decimal offsets."""
    return trip_summaries.select(
        "trip_id",
        "source",
        "load_hr_ts",
        feed_time_or_sentinel(F.col("trip_start")).alias("start_utc"),
        feed_time_or_sentinel(F.col("trip_end")).alias("end_utc"),
        utc_offset(F.col("tzo")).alias("utc_offset"),
    )


def calendar_fields(trip_summaries: DataFrame, as_of: str) -> DataFrame:
    """Per distinct load date: Friday week anchor, month label and age in days and months."""
    today = F.to_date(ts_lit(as_of))
    d = trip_summaries.select("load_dt").distinct()
    return d.select(
        "load_dt",
        week_anchor(F.col("load_dt")).alias("week_anchor"),
        month_label(F.col("load_dt")).alias("month_label"),
        F.datediff(today, F.col("load_dt")).alias("age_days"),
        (month_index(today) - month_index(F.col("load_dt"))).alias("age_months"),
    )


def trip_key_fields(trip_summaries: DataFrame) -> DataFrame:
    """Key text, key id, row hash and row id of trip summaries."""
    row_cols = [c for c in trip_summaries.columns if c not in ("load_dt", "load_hr_ts")]
    return key_fields(trip_summaries, ["trip_id", "source"], row_cols).select(
        "trip_id", "source", "load_hr_ts", "_key", "_key_id", "row_hash", "_id"
    )


def trip_rates(trip_summaries: DataFrame) -> DataFrame:
    """Brakes and stops per kilometre of each trip summary, clamped."""
    return trip_summaries.select(
        "trip_id",
        "source",
        "load_hr_ts",
        bounded_rate(F.col("brake_count"), F.col("distance")).alias("brakes_per_km"),
        bounded_rate(F.col("stop_count"), F.col("distance")).alias("stops_per_km"),
    )


# Configured columns for the trip summaries: distance in km, and trip year.
TRIP_DERIVED_COLUMNS = {
    "DISTANCE": "round(distance * 1.60934, 3)",
    "trip_year": "year(load_dt)",
}


def recode_sources(tables: dict[str, DataFrame]) -> DataFrame:
    """Canonical program of each distinct (table, source) pair."""
    parts = [df.select(F.lit(name).alias("table_name"), "source") for name, df in tables.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.distinct().withColumn("program", recode(F.col("source"), SOURCE_PROGRAMS, "UNKNOWN"))


def split_event_kinds(device_events: DataFrame) -> DataFrame:
    """Non-trip when vehicle, position and reference value are all missing, else trip."""
    non_trip = (
        F.col("vehicle_id").isNull()
        & F.col("latitude").isNull()
        & F.col("longitude").isNull()
        & F.col("reference_value").isNull()
    )
    return device_events.withColumn("kind", F.when(non_trip, F.lit("non_trip")).otherwise(F.lit("trip")))


# Slice of the trip summaries: two feeds, yesterday's load.
TRIP_SLICE = PartitionSpec(within={"source": ["CCAR_A", "MOBILE"]}, date_offsets={"load_dt": -1})


# ---------------------------------------------------------------- jobs


def parse_feed_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip bounds as UTC instants (sentinel when unparsable) and decimal UTC offsets."""
    return parse_feed_times(session.table(spark, tables_dir, "trip_summaries"))


def calendar_fields_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Week anchor, month label and age in days and months per load date."""
    return calendar_fields(session.table(spark, tables_dir, "trip_summaries"), session.as_of(spark, as_of))


def key_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key text, key id, row hash and row id of every trip summary."""
    return trip_key_fields(session.table(spark, tables_dir, "trip_summaries"))


def bounded_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brakes and stops per kilometre of every trip summary, clamped."""
    return trip_rates(session.table(spark, tables_dir, "trip_summaries"))


def derive_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip summaries with the configured columns added or replaced (distance in km, trip year)."""
    df = derive_columns(session.table(spark, tables_dir, "trip_summaries"), TRIP_DERIVED_COLUMNS)
    return df.select("trip_id", "source", "distance", "load_dt", "trip_year")


def recode_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical program of every feed source code seen in the trip and event feeds."""
    return recode_sources({t: session.table(spark, tables_dir, t) for t in ("trip_summaries", "device_events")})


def union_distinct_ignoring_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered trip summaries collapsed to distinct business rows with first load and copies."""
    return union_distinct(
        [session.table(spark, tables_dir, "trip_summaries")], ignore=("load_dt", "load_hr_ts"), load_col="load_hr_ts"
    )


def scan_partitioned_slice_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Yesterday's connected-car and mobile trip summaries, read as a table slice."""
    session.prepare(spark)
    return scan_partitioned(spark, f"{tables_dir.rstrip('/')}/trip_summaries.parquet", TRIP_SLICE, session.as_of(spark, as_of))


def split_event_kinds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify events and write each kind to its own table."""
    df = split_event_kinds(session.table(spark, tables_dir, "device_events")).select(
        "event_set_id", "event_type", "start_ts", "load_hr_ts", "kind"
    )
    base = session.fresh_path(spark, "device_events_by_kind")
    parts = [
        write_and_read(df.where(F.col("kind") == k), f"{base}/{k}") for k in ("trip", "non_trip")
    ]
    return parts[0].unionByName(parts[1])


def fewest_point_trips(trip_points: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` trips with the fewest distinct points (ties by trip id)."""
    counts = trip_points.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count_distinct("utc_time").alias("point_count")
    )
    top = counts.orderBy("point_count", "trip_id").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("point_count", "trip_id")).cast("int").alias("rank_no"),
        "trip_id",
        "point_count",
    )


def fewest_point_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten trips with the fewest distinct points."""
    return fewest_point_trips(session.table(spark, tables_dir, "trip_points"))


# ---------------------------------------------------------------- reference SQL

_AS_OF = session.DEFAULT_AS_OF

PARSE_FEED_TIME_SQL = f"""
SELECT trip_id, source, load_hr_ts,
  coalesce({duck_feed_time('trip_start')}, TIMESTAMP '9999-12-31 00:00:00') AS start_utc,
  coalesce({duck_feed_time('trip_end')}, TIMESTAMP '9999-12-31 00:00:00') AS end_utc,
  {_duck_offset('tzo')} AS utc_offset
FROM trip_summaries
"""

CALENDAR_FIELDS_SQL = f"""
SELECT load_dt,
  CAST(load_dt - CAST((dayofweek(load_dt) + 2) % 7 AS INTEGER) AS DATE) AS week_anchor,
  strftime(load_dt, '%Y-%m') || ' ' || upper(strftime(load_dt, '%b')) AS month_label,
  CAST(DATE '{_AS_OF[:10]}' - load_dt AS INTEGER) AS age_days,
  CAST((year(DATE '{_AS_OF[:10]}') * 12 + month(DATE '{_AS_OF[:10]}')) - (year(load_dt) * 12 + month(load_dt)) AS INTEGER) AS age_months
FROM (SELECT DISTINCT load_dt FROM trip_summaries)
"""

_RATE = "greatest(least(coalesce({c} / (distance * 1.60934), 2.0), 2.0), 1e-9)"

BOUNDED_RATE_SQL = f"""
SELECT trip_id, source, load_hr_ts,
  CASE WHEN distance = 0 THEN 2.0 ELSE {_RATE.format(c='brake_count')} END AS brakes_per_km,
  CASE WHEN distance = 0 THEN 2.0 ELSE {_RATE.format(c='stop_count')} END AS stops_per_km
FROM trip_summaries
"""

DERIVE_COLUMNS_SQL = """
SELECT trip_id, source, round(distance * 1.60934, 3) AS distance, load_dt, year(load_dt) AS trip_year FROM trip_summaries
"""

RECODE_SOURCES_SQL = """
SELECT table_name, source, CASE upper(trim(source))
  WHEN 'CCAR_A' THEN 'CONNECTED_CAR' WHEN 'CCAR_B' THEN 'CONNECTED_CAR' WHEN 'MOBILE' THEN 'MOBILE_APP'
  WHEN 'PLUGIN' THEN 'PLUG_IN_DEVICE' WHEN 'ASSIST' THEN 'DRIVER_ASSIST' ELSE 'UNKNOWN' END AS program
FROM (SELECT DISTINCT 'trip_summaries' AS table_name, source FROM trip_summaries
      UNION SELECT DISTINCT 'device_events', source FROM device_events)
"""

UNION_DISTINCT_IGNORING_LOAD_SQL = """
SELECT * EXCLUDE (load_dt, load_hr_ts), min(load_hr_ts) AS first_load_hr_ts, count(*) AS copies
FROM trip_summaries GROUP BY ALL
"""

SCAN_PARTITIONED_SLICE_SQL = f"""
SELECT * FROM trip_summaries
WHERE source IN ('CCAR_A', 'MOBILE') AND load_dt = DATE '{_AS_OF[:10]}' - INTERVAL 1 DAY
"""

SPLIT_EVENT_KINDS_SQL = """
SELECT event_set_id, event_type, start_ts, load_hr_ts,
  CASE WHEN vehicle_id IS NULL AND latitude IS NULL AND longitude IS NULL AND reference_value IS NULL
       THEN 'non_trip' ELSE 'trip' END AS kind
FROM device_events
"""

FEWEST_POINT_TRIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY point_count, trip_id) AS INTEGER) AS rank_no, trip_id, point_count FROM (
  SELECT trip_id, count(DISTINCT utc_time) AS point_count FROM trip_points WHERE trip_id IS NOT NULL GROUP BY 1
  ORDER BY point_count, trip_id LIMIT 10)
"""
