"""Reconciliation and replay: counts and distances that disagree between the
point and summary feeds, trips whose scores are stale, and rows that never
reached the harmonized tables and must be queued again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import NOKEY, SENTINEL_TS, ts_lit
from fleetlake.operators.joins import affected_rows, missing_rows
from fleetlake.plans import trips as trip_plans

# Tolerance, in miles, before a reported distance counts as inflated.
INFLATION_TOLERANCE = 0.01
# Daily drift, in miles, that is reported.
DRIFT_TOLERANCE = 10.0
# Replay window: loads from as_of - 10 days up to as_of - 1 day; the target is
# searched 6 further days back.
REPLAY_DAYS = 10
REPLAY_LAG_DAYS = 1
TARGET_LOOKBACK_DAYS = 6
# Harmonized-table stand-in: loads from this instant on never arrived.
TARGET_CUTOFF = "2024-03-27 00:00:00"


def compare_counts(trip_summaries: DataFrame, trip_points: DataFrame) -> DataFrame:
    """Load dates on which the two feeds disagree on the number of distinct trips.
    A date missing on one side counts 0 there (full join)."""
    s = trip_summaries.groupBy(F.col("load_dt").alias("load_date")).agg(
        F.count_distinct("trip_id").alias("summary_trips")
    )
    p = trip_points.groupBy(F.to_date("load_hr_ts").alias("load_date")).agg(
        F.count_distinct("trip_id").alias("point_trips")
    )
    j = s.join(p, "load_date", "full")
    j = j.select(
        "load_date",
        F.coalesce("summary_trips", F.lit(0)).alias("summary_trips"),
        F.coalesce("point_trips", F.lit(0)).alias("point_trips"),
    )
    return j.where(F.col("summary_trips") != F.col("point_trips"))


def point_miles(trip_points: DataFrame) -> DataFrame:
    """Per trip: correct miles (sum over distinct seconds of the mean of their
    copies), largest vehicle id and first point time.

    Points are clustered by trip once; the per-second and per-trip aggregates
    both run inside that clustering (copies of a point are few, so a map-side
    pre-aggregation before the shuffle would save little).
    """
    per_second = trip_points.repartition("trip_id").groupBy("trip_id", "utc_time").agg(
        F.avg("miles").alias("_m"), F.max("vehicle_id").alias("_v")
    )
    return per_second.groupBy("trip_id").agg(
        F.sum("_m").alias("correct_miles"),
        F.max("_v").alias("vehicle_id"),
        F.min("utc_time").alias("first_utc_time"),
    )


def reported_miles(trip_summaries: DataFrame) -> DataFrame:
    """Distance of each trip's newest summary (ties: larger distance)."""
    from fleetlake.operators.windows import latest_per_key

    return latest_per_key(
        trip_summaries.select("trip_id", "distance", "load_hr_ts"),
        ["trip_id"],
        [F.col("load_hr_ts").desc_nulls_last(), F.col("distance").desc_nulls_last()],
    ).select("trip_id", F.col("distance").alias("reported_miles"))


def inflated_mileage(trip_points: DataFrame, trip_summaries: DataFrame, tol: float = INFLATION_TOLERANCE) -> DataFrame:
    """Trips whose reported distance exceeds the points' distance by more than
    ``tol``, or that have no (or a null) reported distance."""
    pm = point_miles(trip_points).where(F.col("trip_id").isNotNull())
    j = pm.join(reported_miles(trip_summaries), "trip_id", "left")
    correct = F.col("correct_miles").cast("double")
    excess = F.col("reported_miles") - correct
    out = j.select(
        "trip_id", "vehicle_id", correct.alias("correct_miles"), "reported_miles", excess.alias("excess")
    )
    return out.where(F.col("reported_miles").isNull() | (F.col("excess") > tol))


def excess_by_vehicle(inflated: DataFrame) -> DataFrame:
    """Per vehicle: total excess miles and number of affected trips."""
    return inflated.groupBy("vehicle_id").agg(
        F.sum("excess").alias("excess_miles"), F.count(F.lit(1)).alias("affected_trips")
    )


def mileage_drift(trip_points: DataFrame, trip_summaries: DataFrame, tol: float = DRIFT_TOLERANCE) -> DataFrame:
    """Vehicle-days where miles computed from points exceed reported miles by more than ``tol``."""
    pm = point_miles(trip_points).where(F.col("trip_id").isNotNull())
    j = pm.join(reported_miles(trip_summaries), "trip_id", "left").where(F.col("vehicle_id").isNotNull())
    g = j.groupBy("vehicle_id", F.to_date("first_utc_time").alias("trip_date")).agg(
        F.round(F.sum("correct_miles"), 2).cast("double").alias("computed_miles"),
        F.round(F.sum(F.coalesce("reported_miles", F.lit(0.0))), 2).alias("reported_miles"),
    )
    return g.where(F.col("computed_miles") - F.col("reported_miles") > tol)


def affected_points(trip_points: DataFrame, trip_summaries: DataFrame, as_of: str) -> DataFrame:
    """Points of trips in yesterday's summary batch."""
    batch = trip_summaries.where(F.col("load_dt") == F.date_sub(F.to_date(ts_lit(as_of)), 1))
    return affected_rows(trip_points, batch, ["trip_id"]).select(
        "trip_id", "source", "utc_time", "miles", "load_hr_ts"
    )


def trips_without_points(trip_summaries: DataFrame, trip_points: DataFrame) -> DataFrame:
    """Summarized trips with no point at all."""
    s = trip_summaries.groupBy("trip_id", "source").agg(F.min("load_dt").alias("first_load_dt"))
    return missing_rows(s, trip_points.select("trip_id"), ["trip_id"])


def needs_rescore(harmonized_trips: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Vehicles whose newest trip ended after their last score, or never scored."""
    t = harmonized_trips.where((F.col("vehicle_key") != NOKEY) & (F.col("end_ts") != ts_lit(SENTINEL_TS)))
    last_trip = t.groupBy(F.col("vehicle_key").alias("vehicle_id")).agg(F.max("end_ts").alias("last_trip_end"))
    last_score = model_scores.groupBy("vehicle_id").agg(F.max("scored_ts").alias("last_scored_ts"))
    j = last_trip.join(last_score, "vehicle_id", "left")
    reason = F.when(F.col("last_scored_ts").isNull(), F.lit("never_scored")).when(
        F.col("last_trip_end") > F.col("last_scored_ts"), F.lit("new_trips")
    )
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull())


def replay_window(df: DataFrame, as_of: str, days: int = REPLAY_DAYS, lag: int = REPLAY_LAG_DAYS) -> DataFrame:
    """Rows loaded from as_of - days up to as_of - lag."""
    now = ts_lit(as_of)
    lo = now - F.expr(f"INTERVAL {days} DAYS")
    hi = now - F.expr(f"INTERVAL {lag} DAYS")
    return df.where((F.col("load_hr_ts") >= lo) & (F.col("load_hr_ts") < hi))


def target_window(target: DataFrame, as_of: str, days: int = REPLAY_DAYS, lookback: int = TARGET_LOOKBACK_DAYS) -> DataFrame:
    """Target rows loaded in the look-back window up to as_of."""
    now = ts_lit(as_of)
    lo = now - F.expr(f"INTERVAL {days + lookback} DAYS")
    return target.where((F.col("load_hr_ts") >= lo) & (F.col("load_hr_ts") < now))


def replay_missing(
    raw: DataFrame,
    target: DataFrame,
    keys: list[str],
    as_of: str,
    queued: DataFrame | None = None,
) -> DataFrame:
    """Raw rows of the replay window with non-null keys and no match in the
    target's look-back window, nor among rows already queued for replay."""
    w = replay_window(raw, as_of)
    for k in keys:
        w = w.where(F.col(k).isNotNull())
    found = target_window(target, as_of).select(*keys)
    if queued is not None:
        found = found.unionByName(queued.select(*keys))
    return missing_rows(w, found, keys)


def replay_report(queued: DataFrame, table_name: str) -> DataFrame:
    """Affected table and sources of a replay, with row counts."""
    return queued.groupBy(F.lit(table_name).alias("table_name"), "source").agg(F.count(F.lit(1)).alias("rows"))


def queued_rows(spark: SparkSession, path: str | None, like: DataFrame) -> DataFrame | None:
    """Rows that earlier runs queued in the change-log table at ``path``; None without one."""
    if path is None or session.folders(spark, path) is None:
        return None
    return spark.read.schema(like.schema).parquet(path)


# ---------------------------------------------------------------- jobs


def compare_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load dates on which summaries and points disagree on the number of trips."""
    return compare_counts(session.table(spark, tables_dir, "trip_summaries"), session.table(spark, tables_dir, "trip_points"))


def inflated_mileage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflated trips; the per-vehicle totals are written beside them."""
    from fleetlake.sources.sinks import write_and_read

    out = write_and_read(
        inflated_mileage(session.table(spark, tables_dir, "trip_points"), session.table(spark, tables_dir, "trip_summaries")),
        session.fresh_path(spark, "inflated_trips"),
    )
    excess_by_vehicle(out).write.mode("overwrite").parquet(session.fresh_path(spark, "inflated_by_vehicle"))
    return out


def mileage_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle-days where point mileage exceeds reported mileage by more than ten miles."""
    return mileage_drift(session.table(spark, tables_dir, "trip_points"), session.table(spark, tables_dir, "trip_summaries"))


def affected_points_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Trip points of the trips in yesterday's summary batch."""
    return affected_points(
        session.table(spark, tables_dir, "trip_points"),
        session.table(spark, tables_dir, "trip_summaries"),
        session.as_of(spark, as_of),
    )


def trips_without_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarized trips with no point at all."""
    return trips_without_points(session.table(spark, tables_dir, "trip_summaries"), session.table(spark, tables_dir, "trip_points"))


def needs_rescore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with trips ending after their last score, or never scored."""
    t = trip_plans.harmonize_trips(session.table(spark, tables_dir, "trip_summaries"))
    return needs_rescore(t, session.table(spark, tables_dir, "model_scores")).select(
        "vehicle_id", "last_trip_end", "last_scored_ts", "reason"
    )


def replay_missing_points_job(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, changelog: str | None = None
) -> DataFrame:
    """Queue raw points that never reached the harmonized point table.

    The missing rows are appended whole to the change-log table (a fresh one
    unless given), each run in a folder of its own; rows already queued there
    are not queued again.
    """
    at = session.as_of(spark, as_of)
    raw = session.table(spark, tables_dir, "trip_points")
    target = trip_plans.harmonize_points(raw.where(F.col("load_hr_ts") < ts_lit(TARGET_CUTOFF)))
    keys = ["source", "trip_id", "utc_time"]
    path = changelog or session.fresh_path(spark, "trip_points_chlg")
    cols = ["source", "trip_id", "utc_time", "miles", "load_hr_ts"]
    queued_before = queued_rows(spark, changelog, raw)
    missing = replay_missing(raw, target, keys, at, queued_before)
    run = f"{path}/run={uuid.uuid4().hex}"
    missing.write.parquet(run)
    out = spark.read.schema(missing.schema).parquet(run).select(*cols).distinct()
    replay_report(out, "trip_points").write.mode("overwrite").parquet(path + "_report")
    return out


def replay_missing_trips_job(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, changelog: str | None = None
) -> DataFrame:
    """Queue raw trip summaries whose trip never reached the harmonized trip table,
    matching on source and trip alone (a partly loaded trip is not replayed)."""
    at = session.as_of(spark, as_of)
    raw = session.table(spark, tables_dir, "trip_summaries")
    target = trip_plans.harmonize_trips(raw.where(F.col("load_hr_ts") < ts_lit(TARGET_CUTOFF)))
    keys = ["source", "trip_id"]
    path = changelog or session.fresh_path(spark, "trip_summaries_chlg")
    queued_before = queued_rows(spark, changelog, raw)
    missing = replay_missing(raw, target, keys, at, queued_before)
    missing.write.mode("append").parquet(path)
    replay_report(missing, "trip_summaries").write.mode("overwrite").parquet(path + "_report")
    return missing.groupBy("source", "trip_id").agg(
        F.max("load_hr_ts").alias("load_hr_ts"), F.count(F.lit(1)).alias("row_count")
    )


# ---------------------------------------------------------------- reference SQL

_AS_OF = session.DEFAULT_AS_OF

COMPARE_COUNTS_SQL = """
WITH s AS (SELECT load_dt AS load_date, count(DISTINCT trip_id) AS n FROM trip_summaries GROUP BY 1),
p AS (SELECT CAST(timezone('UTC', load_hr_ts) AS DATE) AS load_date, count(DISTINCT trip_id) AS n FROM trip_points GROUP BY 1)
SELECT coalesce(s.load_date, p.load_date) AS load_date, coalesce(s.n, 0) AS summary_trips, coalesce(p.n, 0) AS point_trips
FROM s FULL JOIN p ON s.load_date = p.load_date WHERE coalesce(s.n, 0) <> coalesce(p.n, 0)
"""

_POINT_MILES = """
pm AS (SELECT trip_id, sum(m) AS correct_miles, max(v) AS vehicle_id, min(utc_time) AS first_utc_time FROM (
  SELECT trip_id, utc_time, avg(miles) AS m, max(vehicle_id) AS v FROM trip_points GROUP BY 1, 2) GROUP BY 1),
rm AS (SELECT trip_id, distance AS reported_miles FROM (SELECT *, row_number() OVER (PARTITION BY trip_id
  ORDER BY load_hr_ts DESC NULLS LAST, distance DESC NULLS LAST) AS rn FROM trip_summaries) WHERE rn = 1)
"""

INFLATED_MILEAGE_SQL = f"""
WITH {_POINT_MILES}
SELECT pm.trip_id, vehicle_id, CAST(correct_miles AS DOUBLE) AS correct_miles, reported_miles,
  reported_miles - CAST(correct_miles AS DOUBLE) AS excess
FROM pm LEFT JOIN rm ON pm.trip_id = rm.trip_id
WHERE pm.trip_id IS NOT NULL AND (reported_miles IS NULL OR reported_miles - CAST(correct_miles AS DOUBLE) > {INFLATION_TOLERANCE})
"""

MILEAGE_DRIFT_SQL = f"""
WITH {_POINT_MILES},
j AS (SELECT pm.*, rm.reported_miles FROM pm LEFT JOIN rm ON pm.trip_id = rm.trip_id
      WHERE pm.trip_id IS NOT NULL AND vehicle_id IS NOT NULL),
g AS (SELECT vehicle_id, CAST(timezone('UTC', first_utc_time) AS DATE) AS trip_date,
  CAST(round(sum(correct_miles), 2) AS DOUBLE) AS computed_miles,
  round(sum(coalesce(reported_miles, 0.0)), 2) AS reported_miles FROM j GROUP BY 1, 2)
SELECT * FROM g WHERE computed_miles - reported_miles > {DRIFT_TOLERANCE}
"""

AFFECTED_POINTS_SQL = f"""
SELECT trip_id, source, utc_time, miles, load_hr_ts FROM trip_points
WHERE trip_id IN (SELECT trip_id FROM trip_summaries WHERE load_dt = DATE '{_AS_OF[:10]}' - INTERVAL 1 DAY AND trip_id IS NOT NULL)
"""

TRIPS_WITHOUT_POINTS_SQL = """
SELECT trip_id, source, min(load_dt) AS first_load_dt FROM trip_summaries s
WHERE NOT EXISTS (SELECT 1 FROM trip_points p WHERE p.trip_id = s.trip_id)
GROUP BY trip_id, source
"""

NEEDS_RESCORE_SQL_TEMPLATE = """
WITH t AS ({harmonized}),
lt AS (SELECT vehicle_key AS vehicle_id, max(end_ts) AS last_trip_end FROM t
       WHERE vehicle_key <> 'NOKEY' AND end_ts <> TIMESTAMP '9999-12-31 00:00:00' GROUP BY 1),
ls AS (SELECT vehicle_id, max(timezone('UTC', scored_ts)) AS last_scored_ts FROM model_scores GROUP BY 1)
SELECT lt.vehicle_id, last_trip_end, last_scored_ts,
  CASE WHEN last_scored_ts IS NULL THEN 'never_scored' ELSE 'new_trips' END AS reason
FROM lt LEFT JOIN ls ON lt.vehicle_id = ls.vehicle_id
WHERE last_scored_ts IS NULL OR last_trip_end > last_scored_ts
"""

NEEDS_RESCORE_SQL = NEEDS_RESCORE_SQL_TEMPLATE.format(harmonized=trip_plans.HARMONIZE_TRIPS_SQL)

_TARGET_TRIPS = trip_plans.HARMONIZE_TRIPS_SQL.replace(
    "FROM trip_summaries)", f"FROM trip_summaries WHERE load_hr_ts < TIMESTAMPTZ '{TARGET_CUTOFF}+00')"
)

REPLAY_MISSING_TRIPS_SQL = f"""
WITH w AS (SELECT * FROM trip_summaries WHERE trip_id IS NOT NULL
  AND timezone('UTC', load_hr_ts) >= TIMESTAMP '{_AS_OF}' - INTERVAL {REPLAY_DAYS} DAY
  AND timezone('UTC', load_hr_ts) < TIMESTAMP '{_AS_OF}' - INTERVAL {REPLAY_LAG_DAYS} DAY),
t AS (SELECT * FROM ({_TARGET_TRIPS}) WHERE timezone('UTC', load_hr_ts) >= TIMESTAMP '{_AS_OF}' - INTERVAL {REPLAY_DAYS + TARGET_LOOKBACK_DAYS} DAY
  AND timezone('UTC', load_hr_ts) < TIMESTAMP '{_AS_OF}')
SELECT source, trip_id, max(load_hr_ts) AS load_hr_ts, count(*) AS row_count FROM w
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.source = w.source AND t.trip_id = w.trip_id)
GROUP BY source, trip_id
"""

_TARGET_POINTS = trip_plans.HARMONIZE_POINTS_SQL.replace(
    "SELECT DISTINCT * FROM trip_points", f"SELECT DISTINCT * FROM trip_points WHERE load_hr_ts < TIMESTAMPTZ '{TARGET_CUTOFF}+00'"
)

REPLAY_MISSING_POINTS_SQL = f"""
WITH w AS (SELECT * FROM trip_points WHERE trip_id IS NOT NULL AND utc_time IS NOT NULL
  AND timezone('UTC', load_hr_ts) >= TIMESTAMP '{_AS_OF}' - INTERVAL {REPLAY_DAYS} DAY
  AND timezone('UTC', load_hr_ts) < TIMESTAMP '{_AS_OF}' - INTERVAL {REPLAY_LAG_DAYS} DAY),
t AS (SELECT * FROM ({_TARGET_POINTS}) WHERE timezone('UTC', load_hr_ts) >= TIMESTAMP '{_AS_OF}' - INTERVAL {REPLAY_DAYS + TARGET_LOOKBACK_DAYS} DAY
  AND timezone('UTC', load_hr_ts) < TIMESTAMP '{_AS_OF}')
SELECT DISTINCT source, trip_id, utc_time, miles, load_hr_ts FROM w
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.source = w.source AND t.trip_id = w.trip_id AND t.utc_time = w.utc_time)
"""
