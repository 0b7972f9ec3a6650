"""Quality checks on the trip feeds: time sanity, measures, references between
points and summaries, redelivery, duplicate keys, freshness and load profiles.

Each check returns the offending rows (or a profile) as a DataFrame; nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import parse_feed_time, ts_lit
from fleetlake.operators import aggregates
from fleetlake.plans.sqlparts import duck_feed_time
from fleetlake.sources.sinks import write_and_read

MAX_TRIP_HOURS = 14


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition holds (null conditions fail no rule)."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(arr, lambda x: x.isNotNull())


def check_trip_times(trip_summaries: DataFrame, as_of: str) -> DataFrame:
    """One row per (trip summary, failed time rule)."""
    s = parse_feed_time(F.col("trip_start"))
    e = parse_feed_time(F.col("trip_end"))
    now = ts_lit(as_of)
    bad = s.isNull() | e.isNull()
    rules = [
        ("bad_format", bad),
        ("start_after_end", ~bad & (s > e)),
        ("future", ~bad & ((s > now) | (e > now))),
        ("too_long", ~bad & (e > s + F.expr(f"INTERVAL {MAX_TRIP_HOURS} HOURS"))),
        ("too_old", ~bad & (s < now - F.expr("INTERVAL 2 MONTHS"))),
    ]
    return trip_summaries.select(
        "trip_id", "source", "load_hr_ts", "trip_start", "trip_end", F.explode(_reasons(rules)).alias("reason")
    )


def check_measures(trip_summaries: DataFrame) -> DataFrame:
    """One row per (trip summary, failed measure rule); nulls fail no rule."""
    rules = [
        ("negative_distance", F.col("distance") < 0),
        ("negative_duration", F.col("duration") < 0),
        ("negative_adjusted", (F.col("distance") > 0) & (F.col("adjusted_miles") < 0)),
    ]
    return trip_summaries.select(
        "trip_id", "source", "load_hr_ts", "distance", "duration", "adjusted_miles",
        F.explode(_reasons(rules)).alias("rule"),
    )


def check_point_references(trip_points: DataFrame, trip_summaries: DataFrame) -> DataFrame:
    """Per load date: trips with points but no summary, and summaries without points.

    Both feeds are tagged and grouped by (load date, trip) in one shuffle,
    with a partial aggregate on each side first; a key seen on one side only
    is an orphan in that direction.
    """
    p = trip_points.select(F.to_date("load_hr_ts").alias("load_date"), "trip_id", F.lit(1).alias("in_points"), F.lit(0).alias("in_summaries"))
    s = trip_summaries.select(F.col("load_dt").alias("load_date"), "trip_id", F.lit(0).alias("in_points"), F.lit(1).alias("in_summaries"))
    g = (
        p.unionByName(s)
        .where(F.col("trip_id").isNotNull())
        .groupBy("load_date", "trip_id")
        .agg(F.max("in_points").alias("in_points"), F.max("in_summaries").alias("in_summaries"))
    )
    direction = F.when(F.col("in_summaries") == 0, F.lit("points_without_summary")).when(
        F.col("in_points") == 0, F.lit("summary_without_points")
    )
    return g.select("load_date", direction.alias("direction"), "trip_id").where(F.col("direction").isNotNull())


def check_redelivery(trip_summaries: DataFrame) -> DataFrame:
    """Business rows of the newest load that an earlier load already held."""
    business = [c for c in trip_summaries.columns if c not in ("load_dt", "load_hr_ts")]
    newest = trip_summaries.agg(F.max("load_dt").alias("_cur"))
    g = trip_summaries.groupBy(*business).agg(
        F.min("load_dt").alias("first_load_dt"),
        F.max("load_dt").alias("_last"),
        F.count_distinct("load_dt").alias("load_count"),
    )
    g = g.join(F.broadcast(newest), F.col("_last") == F.col("_cur"))
    return g.where(F.col("first_load_dt") < F.col("_cur")).select("trip_id", "source", "first_load_dt", "load_count")


def duplicate_trip_keys(trip_summaries: DataFrame) -> DataFrame:
    """Trip keys (trip, source) delivered more than once."""
    return aggregates.duplicate_keys(trip_summaries, ["trip_id", "source"], "load_hr_ts")


FRESHNESS_TABLES = ["trip_points", "trip_summaries", "device_events"]


def source_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Newest real delivery time and row count per (table, source)."""
    parts = [df.select(F.lit(name).alias("table_name"), "source", "load_hr_ts") for name, df in tables.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    out = aggregates.source_freshness(u, ["table_name", "source"], "load_hr_ts", ts_lit("9999-01-01 00:00:00"))
    return out.select("table_name", "source", F.col("newest").alias("newest_load_hr_ts"), "rows")


def load_profile(trip_summaries: DataFrame) -> DataFrame:
    """Rows, distinct trips and vehicles, and distance statistics per source and load date."""
    out = aggregates.load_profile(
        trip_summaries,
        ["source", "load_dt"],
        {
            "distinct_trips": ["trip_id"],
            "distinct_vehicles": ["vehicle_id"],
            "distinct_trip_vehicle": ["trip_id", "vehicle_id"],
        },
        "distance",
    )
    return out


# ---------------------------------------------------------------- jobs


def check_trip_times_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Trip summaries failing time rules, written to an error table."""
    df = check_trip_times(session.table(spark, tables_dir, "trip_summaries"), session.as_of(spark, as_of))
    return write_and_read(df, session.fresh_path(spark, "trip_time_errors"))


def check_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip summaries with negative distance or duration, or positive distance with negative adjusted miles, one row per broken rule."""
    return check_measures(session.table(spark, tables_dir, "trip_summaries"))


def check_point_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date, trips with points but no summary and summaries without points."""
    return check_point_references(
        session.table(spark, tables_dir, "trip_points"), session.table(spark, tables_dir, "trip_summaries")
    )


def check_redelivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business rows of the newest load that an earlier load already delivered."""
    return check_redelivery(session.table(spark, tables_dir, "trip_summaries"))


def duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys delivered more than once, with counts, first and last delivery and days between."""
    return duplicate_trip_keys(session.table(spark, tables_dir, "trip_summaries"))


def source_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest real delivery time and row count per feed table and source."""
    return source_freshness({t: session.table(spark, tables_dir, t) for t in FRESHNESS_TABLES})


def load_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct trips and vehicles, and distance statistics per source and load date."""
    return load_profile(session.table(spark, tables_dir, "trip_summaries"))


# ---------------------------------------------------------------- reference SQL

_AS_OF = session.DEFAULT_AS_OF

CHECK_TRIP_TIMES_SQL = f"""
WITH p AS (SELECT trip_id, source, load_hr_ts, trip_start, trip_end,
  {duck_feed_time('trip_start')} AS s, {duck_feed_time('trip_end')} AS e FROM trip_summaries),
r AS (SELECT *, list_filter([
  CASE WHEN s IS NULL OR e IS NULL THEN 'bad_format' END,
  CASE WHEN s IS NOT NULL AND e IS NOT NULL AND s > e THEN 'start_after_end' END,
  CASE WHEN s IS NOT NULL AND e IS NOT NULL AND (s > TIMESTAMP '{_AS_OF}' OR e > TIMESTAMP '{_AS_OF}') THEN 'future' END,
  CASE WHEN s IS NOT NULL AND e IS NOT NULL AND e > s + INTERVAL {MAX_TRIP_HOURS} HOUR THEN 'too_long' END,
  CASE WHEN s IS NOT NULL AND e IS NOT NULL AND s < TIMESTAMP '{_AS_OF}' - INTERVAL 2 MONTH THEN 'too_old' END
  ], lambda x: x IS NOT NULL) AS reasons FROM p)
SELECT trip_id, source, load_hr_ts, trip_start, trip_end, unnest(reasons) AS reason FROM r
"""

CHECK_MEASURES_SQL = """
WITH r AS (SELECT *, list_filter([
  CASE WHEN distance < 0 THEN 'negative_distance' END,
  CASE WHEN duration < 0 THEN 'negative_duration' END,
  CASE WHEN distance > 0 AND adjusted_miles < 0 THEN 'negative_adjusted' END], lambda x: x IS NOT NULL) AS rules
  FROM trip_summaries)
SELECT trip_id, source, load_hr_ts, distance, duration, adjusted_miles, unnest(rules) AS rule FROM r
"""

CHECK_POINT_REFERENCES_SQL = """
WITH p AS (SELECT DISTINCT CAST(timezone('UTC', load_hr_ts) AS DATE) AS load_date, trip_id FROM trip_points WHERE trip_id IS NOT NULL),
s AS (SELECT DISTINCT load_dt AS load_date, trip_id FROM trip_summaries WHERE trip_id IS NOT NULL)
SELECT load_date, 'points_without_summary' AS direction, trip_id FROM (SELECT * FROM p EXCEPT SELECT * FROM s)
UNION ALL
SELECT load_date, 'summary_without_points', trip_id FROM (SELECT * FROM s EXCEPT SELECT * FROM p)
"""

_BUSINESS = (
    "trip_id, source, vehicle_id, enrolled_vehicle_id, device_serial, device_identifier, trip_start, trip_end, "
    "tzo, distance, duration, adjusted_miles, plausible_miles, driving_seconds, plausible_seconds, idle_seconds, "
    "plausible_idle_seconds, brake_count, accel_count, stop_count, max_speed, state"
)

CHECK_REDELIVERY_SQL = f"""
WITH g AS (
  SELECT trip_id, source, min(load_dt) AS first_load_dt, max(load_dt) AS last_dt, count(DISTINCT load_dt) AS load_count
  FROM trip_summaries GROUP BY {_BUSINESS})
SELECT trip_id, source, first_load_dt, load_count FROM g
WHERE last_dt = (SELECT max(load_dt) FROM trip_summaries) AND first_load_dt < last_dt
"""

DUPLICATE_KEYS_SQL = """
SELECT trip_id, source, count(*) AS row_count, min(load_hr_ts) AS first_load_hr_ts, max(load_hr_ts) AS last_load_hr_ts,
  CAST(CAST(timezone('UTC', max(load_hr_ts)) AS DATE) - CAST(timezone('UTC', min(load_hr_ts)) AS DATE) AS INTEGER) AS days_between
FROM trip_summaries GROUP BY trip_id, source HAVING count(*) > 1
"""

SOURCE_FRESHNESS_SQL = """
WITH u AS (
  SELECT 'trip_points' AS table_name, source, timezone('UTC', load_hr_ts) AS l FROM trip_points
  UNION ALL SELECT 'trip_summaries', source, timezone('UTC', load_hr_ts) FROM trip_summaries
  UNION ALL SELECT 'device_events', source, timezone('UTC', load_hr_ts) FROM device_events)
SELECT table_name, source, max(l) FILTER (WHERE l < TIMESTAMP '9999-01-01') AS newest_load_hr_ts, count(*) AS rows
FROM u GROUP BY table_name, source HAVING count(*) FILTER (WHERE l < TIMESTAMP '9999-01-01') > 0
"""

LOAD_PROFILE_SQL = """
SELECT source, load_dt, count(*) AS rows, count(DISTINCT trip_id) AS distinct_trips,
  count(DISTINCT vehicle_id) AS distinct_vehicles,
  count(DISTINCT (trip_id, vehicle_id)) FILTER (WHERE trip_id IS NOT NULL AND vehicle_id IS NOT NULL) AS distinct_trip_vehicle,
  sum(distance) AS total_distance, min(distance) AS min_distance, max(distance) AS max_distance, avg(distance) AS mean_distance
FROM trip_summaries GROUP BY source, load_dt
"""
