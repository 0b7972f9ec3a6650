"""Scoring: rated model scores, the daily fixed-width score extract, the
per-vehicle driving report, score features for two programs, and the
participation report that flags stalled enrollments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import (
    CURRENT_REVISION_DATE,
    NOKEY,
    SENTINEL_TS,
    bounded_rate,
    date_lit,
    format_duration,
    rated_score,
    ts_lit,
)
from fleetlake.operators.windows import latest_by_aggregate
from fleetlake.plans import trips as trip_plans
from fleetlake.plans.enrollment import integrated_enrollment
from fleetlake.plans.timeline import DEVICE_UPTIME_SQL, activity_span, build_timeline, device_uptime, status_events
from fleetlake.sources.sinks import export_text

MODELS = ["DRV7", "DRV8"]
RECORD_WIDTH = 400
# Kilometres per mile in the driving report.
REPORT_KM_PER_MILE = 1.609


def score_rows(model_scores: DataFrame) -> DataFrame:
    """Distinct score rows with their rated score."""
    s = model_scores.distinct()
    return s.withColumn("rated_score", rated_score(F.col("score"), F.col("installed_pct"), F.col("plausible_pct")))


def _fixed(col: Column, width: int, pad: str = " ", left: bool = False) -> Column:
    text = F.coalesce(col.cast("string"), F.lit(""))
    return F.lpad(text, width, pad) if left else F.rpad(text, width, pad)


def _num(col: Column, width: int) -> Column:
    """A non-negative whole number zero-padded to ``width``; blanks when null."""
    v = F.greatest(F.round(col, 0).cast("long"), F.lit(0))
    return F.when(col.isNull(), F.lit(" " * width)).otherwise(F.lpad(v.cast("string"), width, "0"))


def score_record(row_date: Column) -> Column:
    """The 400-character fixed-width score record.

    Layout: device 25, filler 20, vehicle 17, enrollment id 36 (zero-padded on
    the left), three yyyyMMdd dates (extract, scored, load), score days 3; ten
    model slots of model 4, raw score 3, rated score 3, filler 10 (two used,
    the rest blanks and 000); disconnected % x 100 in 5, annual mileage 6,
    connect count 3 and disconnect count 4, disconnected time 12
    (DDD:HH:MM:SS), filler 45.
    """

    def slot(model: str | None) -> Column:
        if model is None:
            return F.concat(F.lit(" " * 4), F.lit("000"), F.lit("000"), F.lit(" " * 10))
        p = model.lower()
        return F.concat(
            _fixed(F.when(F.col(f"{p}_score").isNotNull() | F.col(f"{p}_rated").isNotNull(), F.lit(model)), 4),
            F.when(F.col(f"{p}_score").isNull(), F.lit("000")).otherwise(_num(F.col(f"{p}_score"), 3)),
            F.when(F.col(f"{p}_rated").isNull(), F.lit("000")).otherwise(_num(F.col(f"{p}_rated"), 3)),
            F.lit(" " * 10),
        )

    parts = [
        _fixed(F.col("device_id"), 25),
        F.lit(" " * 20),
        _fixed(F.col("vehicle_id"), 17),
        _fixed(F.col("enrollment_id"), 36, "0", left=True),
        F.coalesce(F.date_format(row_date, "yyyyMMdd"), F.lit(" " * 8)),
        F.coalesce(F.date_format(F.col("scored_ts"), "yyyyMMdd"), F.lit(" " * 8)),
        F.coalesce(F.date_format(F.col("load_dt"), "yyyyMMdd"), F.lit(" " * 8)),
        _num(F.datediff(row_date, F.col("load_dt")), 3),
        slot("DRV7"),
        slot("DRV8"),
        *[slot(None) for _ in range(8)],
        _num((F.lit(100.0) - F.col("installed_pct")) * 100, 5),
        _num(F.col("annual_miles"), 6),
        _num(F.col("connect_count"), 3),
        _num(F.col("disconnect_count"), 4),
        _fixed(format_duration(F.col("disconnected_seconds")), 12),
        F.lit(" " * 45),
    ]
    return F.rpad(F.concat(*parts), RECORD_WIDTH, " ")


def daily_score_extract(model_scores: DataFrame, day: Column) -> DataFrame:
    """Yesterday's newest request per vehicle, both models side by side, rated and rendered."""
    s = score_rows(model_scores.where(F.to_date("scored_ts") == day))
    per_request = s.groupBy("vehicle_id", "request_id").agg(F.max("scored_ts").alias("req_ts"))
    chosen = latest_by_aggregate(per_request, ["vehicle_id"], [F.col("req_ts"), F.col("request_id")], ["request_id"])
    picked = s.join(chosen, ["vehicle_id", "request_id"], "left_semi")
    aggs = []
    for m in MODELS:
        p = m.lower()
        is_m = F.col("model") == m
        aggs += [
            F.max(F.when(is_m, F.col("score"))).alias(f"{p}_score"),
            F.max(F.when(is_m, F.col("rated_score"))).alias(f"{p}_rated"),
            F.max(F.when(is_m, F.struct("enrollment_id", "device_id", "scored_ts", "installed_pct", "annual_miles",
                                        "connect_count", "disconnect_count", "disconnected_seconds", "load_dt"))).alias(f"_{p}"),
        ]
    g = picked.groupBy("vehicle_id", "request_id").agg(*aggs)
    info = F.coalesce(F.col("_drv7"), F.col("_drv8"))
    g = g.select("*", *[info[f].alias(f) for f in ("enrollment_id", "device_id", "scored_ts", "installed_pct",
                                                    "annual_miles", "connect_count", "disconnect_count",
                                                    "disconnected_seconds", "load_dt")])
    g = g.withColumn("record", score_record(day))
    return g.select(
        "vehicle_id", "request_id", "enrollment_id", "device_id",
        "drv7_score", "drv7_rated", "drv8_score", "drv8_rated", "record",
    )


def usable_trips(harmonized: DataFrame) -> DataFrame:
    """Harmonized trips with a vehicle key and a parsed start."""
    return harmonized.where((F.col("vehicle_key") != NOKEY) & (F.col("start_ts") != ts_lit(SENTINEL_TS)))


def latest_drv7_rated(model_scores: DataFrame) -> DataFrame:
    """Per vehicle, the rated score of its newest DRV7 row (ties: larger request id)."""
    s = score_rows(model_scores.where(F.col("model") == "DRV7"))
    return latest_by_aggregate(s, ["vehicle_id"], [F.col("scored_ts"), F.col("request_id")], ["rated_score"]).withColumnRenamed(
        "rated_score", "latest_rated_score"
    )


def driving_report(harmonized: DataFrame, uptime: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Per vehicle: trips, miles and km, hours, observed days, connected share and latest rated score."""
    t = usable_trips(harmonized)
    g = t.groupBy(F.col("vehicle_key").alias("vehicle_id")).agg(
        F.count_distinct("trip_id").alias("trip_count"),
        F.sum("miles").alias("total_miles"),
        (F.sum("duration_seconds") / 3600).alias("total_hours"),
        F.to_date(F.min("start_ts")).alias("first_trip_date"),
        F.to_date(F.max("start_ts")).alias("last_trip_date"),
    )
    g = g.withColumn("total_km", F.col("total_miles") * F.lit(REPORT_KM_PER_MILE)).withColumn(
        "assumed_days", F.datediff("last_trip_date", "first_trip_date")
    )
    g = g.join(uptime.select("vehicle_id", "connected_pct"), "vehicle_id", "left")
    g = g.join(latest_drv7_rated(model_scores), "vehicle_id", "left")
    return g.select(
        "vehicle_id", "trip_count", "total_miles", "total_km", "total_hours", "first_trip_date",
        "last_trip_date", "assumed_days", "connected_pct", F.col("latest_rated_score").cast("int").alias("latest_rated_score"),
    )


# Program rules of the score features: the excluded policy state, and the
# second program's term age limit.
EXCLUDED_STATES = ["CA"]
EXTENDED_TERM_MONTHS = 18


def score_features(
    trip_summaries: DataFrame, integrated: DataFrame, uptime: DataFrame, as_of: str, program: str = "STANDARD"
) -> DataFrame:
    """Driving features per enrolled vehicle for one program.

    A trip counts when it starts inside the vehicle's enrollment term and
    inside the device's observed span, and its policy state is not excluded.
    The EXTENDED program also needs a term begun within 18 months of as_of and
    a numeric device key. ``days`` is the connected time in days.
    """
    h = trip_plans.harmonize_trips(trip_summaries)
    raw = trip_plans.newest_trip_rows(trip_summaries, ["trip_id", "source"]).select(
        "trip_id", "source", "brake_count", "accel_count", "stop_count", "driving_seconds",
        "plausible_seconds", "idle_seconds", "plausible_idle_seconds",
    )
    t = usable_trips(h).join(raw, ["trip_id", "source"])
    t = t.where(~F.coalesce(F.trim("state").isin(*EXCLUDED_STATES), F.lit(False)))
    terms = integrated.select(F.col("vehicle_id").alias("vehicle_key"), "term_begin", "term_end", F.col("device_id").alias("enrolled_device"))
    span = uptime.select(F.col("vehicle_id").alias("vehicle_key"), "first_status_ts", "last_status_ts", "connected_seconds")
    t = t.join(terms, "vehicle_key").join(span, "vehicle_key")
    trip_date = F.to_date("start_ts")
    t = t.where(
        (trip_date >= F.col("term_begin")) & (trip_date <= F.col("term_end"))
        & F.col("start_ts").between(F.col("first_status_ts"), F.col("last_status_ts")) & (F.col("start_ts") <= ts_lit(as_of))
    )
    if program == "EXTENDED":
        t = t.where(
            (F.col("term_begin") >= F.add_months(F.to_date(ts_lit(as_of)), -EXTENDED_TERM_MONTHS))
            & F.col("device_key").rlike("^[0-9]+$")
        )
    g = t.groupBy("vehicle_key").agg(
        F.sum("miles").alias("miles"),
        F.sum("adjusted_miles").alias("adjusted_miles"),
        F.sum("plausible_miles").alias("plausible_miles"),
        F.sum("brake_count").alias("brakes"),
        F.sum("accel_count").alias("accels"),
        F.sum("stop_count").alias("stops"),
        F.sum("driving_seconds").alias("driving_seconds"),
        F.sum("plausible_seconds").alias("plausible_seconds"),
        F.sum("plausible_idle_seconds").alias("plausible_idle_seconds"),
        F.max("connected_seconds").alias("connected_seconds"),
        F.count(F.lit(1)).alias("trip_count"),
    )
    days = F.col("connected_seconds") / 86400.0
    zero_days = days.isNull() | (days == 0)
    return g.select(
        F.col("vehicle_key").alias("vehicle_id"),
        F.lit(program).alias("program"),
        "trip_count",
        F.round(days, 4).alias("connected_days"),
        F.least(F.try_divide(F.col("adjusted_miles"), F.col("miles")), F.lit(1.5)).alias("time_of_day_weight"),
        bounded_rate(F.col("stops"), F.col("miles")).alias("stops_per_km"),
        bounded_rate(F.col("brakes"), F.col("miles")).alias("brakes_per_km"),
        F.when(zero_days, F.lit(0.0)).otherwise(F.coalesce(F.col("adjusted_miles"), F.lit(0.0)) / days).alias("average_distance"),
        F.when(zero_days, F.lit(0.0)).otherwise(F.least(F.coalesce("brakes", F.lit(0)) / days, F.lit(7.0))).alias("brakes_per_day"),
        F.when(zero_days, F.lit(0.0)).otherwise(F.least(F.coalesce("accels", F.lit(0)) / days, F.lit(4.0))).alias("accels_per_day"),
        F.coalesce(F.try_divide(F.col("plausible_idle_seconds"), F.col("plausible_seconds")), F.lit(0.0)).alias("idle_share"),
        F.when(F.col("plausible_seconds").isNull() | F.col("driving_seconds").isNull(), F.lit(100.0))
        .when(F.col("driving_seconds") == 0, F.lit(0.0))
        .otherwise(F.round(F.lit(100.0) * F.col("plausible_seconds") / F.col("driving_seconds"), 2)).alias("plausible_pct"),
        F.when(zero_days, F.lit(0.0)).otherwise(F.coalesce(F.col("plausible_miles"), F.lit(0.0)) / days * 365).alias("annual_mileage"),
    )


# Days of data from which an enrollment is included in the report.
INCLUDE_DAYS = 46


def latest_installs(installs: DataFrame) -> DataFrame:
    """(instance_id, install_date, installed_days, cancel_date) of the newest delivery of each current revision."""
    current = installs.where(F.col("revision_end") == date_lit(CURRENT_REVISION_DATE))
    return latest_by_aggregate(
        current, ["instance_id"], ["load_dt", "install_date", "installed_days"], ["install_date", "installed_days", "cancel_date"]
    )


def latest_discounts(discounts: DataFrame) -> DataFrame:
    """(instance_id, discount_type, discount_pct) of each program's last calculation.

    A maximum is what a program could still earn, so it is dropped and not
    replaced by an older discount. Of several others the largest counts.
    """
    last = discounts.groupBy("instance_id").agg(F.max("calc_date").alias("calc_date"))
    rows = discounts.join(last, ["instance_id", "calc_date"]).where(F.col("discount_type") != "MAXIMUM")
    return latest_by_aggregate(rows, ["instance_id"], ["discount_pct", "discount_type"], ["discount_type", "discount_pct"])


def participation_report(
    legacy: DataFrame, installs: DataFrame, discounts: DataFrame, device_events: DataFrame, model_scores: DataFrame, as_of: str
) -> DataFrame:
    """Stalled-enrollment flags per program.

    Programs are the current revisions of the newest legacy snapshot (status E
    or C). Days of data run from enrollment to the cancellation of the
    installation or, without one, to as_of; 46 or more means 'Include'.
    Installed days are as the device's installation record reports them; 0
    means 'Not Installed'. Data is bad when installed days are null, negative or
    above days of data, or days of data are negative. The latest discount, the
    latest rated DRV7 score and the heartbeat span close the row.
    """
    today = F.to_date(ts_lit(as_of))
    newest = legacy.agg(F.max("load_dt").alias("_m"))
    programs = legacy.join(F.broadcast(newest), F.col("load_dt") == F.col("_m")).where(
        (F.col("active_end") == date_lit(CURRENT_REVISION_DATE)) & F.col("status").isin("E", "C")
    ).select(F.trim("vehicle_id").alias("vehicle_id"), "instance_id", "status", "enrolled_date", "active_begin").distinct()
    p = programs.join(latest_installs(installs), "instance_id", "left").join(latest_discounts(discounts), "instance_id", "left")
    p = p.join(latest_drv7_rated(model_scores), "vehicle_id", "left").join(activity_span(device_events), "vehicle_id", "left")
    p = p.withColumn("days_of_data", F.datediff(F.coalesce("cancel_date", today), F.col("enrolled_date")))
    bad = (
        F.col("installed_days").isNull() | (F.col("installed_days") < 0)
        | (F.col("installed_days") > F.col("days_of_data")) | (F.col("days_of_data") < 0)
    )
    return p.select(
        "vehicle_id", "instance_id", "status", "enrolled_date", "days_of_data", "install_date", "installed_days",
        F.when(F.col("days_of_data") >= INCLUDE_DAYS, F.lit("Include")).otherwise(F.lit("Exclude")).alias("include_flag"),
        F.when(F.col("installed_days") == 0, F.lit("Not Installed")).otherwise(F.lit("Installed")).alias("install_flag"),
        F.when(bad, F.lit("Y")).otherwise(F.lit("N")).alias("bad_data_flag"),
        "discount_type", F.col("discount_pct").alias("latest_discount"), "latest_rated_score",
        "first_heartbeat_ts", "last_heartbeat_ts",
    )


# ---------------------------------------------------------------- jobs


def rated_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model score with its rated score."""
    return score_rows(session.table(spark, tables_dir, "model_scores")).select(
        "request_id", "model", "score", "installed_pct", "plausible_pct", "rated_score"
    )


def format_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disconnected time of every score row as DDD:HH:MM:SS."""
    s = session.table(spark, tables_dir, "model_scores").select("request_id", "model", "disconnected_seconds").distinct()
    return s.withColumn("disconnected_text", format_duration(F.col("disconnected_seconds")))


def daily_score_extract_job(spark: SparkSession, tables_dir: str, as_of: str | None = None, day: str | None = None) -> DataFrame:
    """The day's score extract; the records are also written as one text file."""
    at = session.as_of(spark, as_of)
    d = F.to_date(F.lit(day)) if day else F.date_sub(F.to_date(ts_lit(at)), 1)
    from fleetlake.sources.sinks import write_and_read

    out = write_and_read(daily_score_extract(session.table(spark, tables_dir, "model_scores"), d), session.fresh_path(spark, "score_extract"))
    export_text(out, "record", session.fresh_path(spark, "score_extract_file"), order_by=["vehicle_id"])
    return out


def _uptime(spark: SparkSession, tables_dir: str, at: str) -> DataFrame:
    trips = session.table(spark, tables_dir, "trip_summaries")
    events = session.table(spark, tables_dir, "device_events")
    return device_uptime(build_timeline(status_events(trips, events), at), at)


def driving_report_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Per-vehicle trips, distance, hours, observed days, connected share and latest rated score."""
    at = session.as_of(spark, as_of)
    h = trip_plans.harmonize_trips(session.table(spark, tables_dir, "trip_summaries"))
    return driving_report(h, _uptime(spark, tables_dir, at), session.table(spark, tables_dir, "model_scores"))


def score_features_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Features for both programs; the per-vehicle enrollment and uptime tables
    they share are computed once and checkpointed."""
    at = session.as_of(spark, as_of)
    session.shared_dir(spark)
    trips = session.table(spark, tables_dir, "trip_summaries")
    integ = integrated_enrollment(
        session.table(spark, tables_dir, "auto_enrollment_events"), session.table(spark, tables_dir, "legacy_enrollment")
    )
    integ = integ.checkpoint()
    up = _uptime(spark, tables_dir, at).checkpoint()
    return score_features(trips, integ, up, at, "STANDARD").unionByName(score_features(trips, integ, up, at, "EXTENDED"))


def participation_report_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Stalled-enrollment flags per legacy program."""
    at = session.as_of(spark, as_of)
    return participation_report(
        *(session.table(spark, tables_dir, t) for t in ("legacy_enrollment", "program_installs", "policy_discounts", "device_events", "model_scores")),
        at,
    )


# ---------------------------------------------------------------- reference SQL

_RATED = """CAST(CASE WHEN score IS NULL THEN NULL WHEN installed_pct < 95 THEN 998
  WHEN plausible_pct IS NULL OR plausible_pct < 97 THEN 997 ELSE least(greatest(score, 1), 995) END AS INTEGER)"""

RATED_SCORE_SQL = f"SELECT DISTINCT request_id, model, score, installed_pct, plausible_pct, {_RATED} AS rated_score FROM model_scores"

FORMAT_DURATION_SQL = """
SELECT DISTINCT request_id, model, disconnected_seconds,
  CASE WHEN disconnected_seconds IS NULL THEN NULL ELSE
  lpad(CAST(disconnected_seconds // 86400 AS VARCHAR), CAST(greatest(3, length(CAST(disconnected_seconds // 86400 AS VARCHAR))) AS INTEGER), '0')
  || ':' || lpad(CAST((disconnected_seconds % 86400) // 3600 AS VARCHAR), 2, '0')
  || ':' || lpad(CAST((disconnected_seconds % 3600) // 60 AS VARCHAR), 2, '0')
  || ':' || lpad(CAST(disconnected_seconds % 60 AS VARCHAR), 2, '0') END AS disconnected_text
FROM model_scores
"""

DAILY_SCORE_EXTRACT_COLUMNS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE CAST(timezone('UTC', scored_ts) AS DATE) = DATE '{session.DEFAULT_AS_OF[:10]}' - INTERVAL 1 DAY),
r AS (SELECT vehicle_id, request_id, max(scored_ts) AS t FROM s GROUP BY 1, 2),
c AS (SELECT vehicle_id, request_id FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY t DESC, request_id DESC) AS rn FROM r) WHERE rn = 1),
p AS (SELECT s.*, {_RATED} AS rated FROM s JOIN c USING (vehicle_id, request_id))
SELECT vehicle_id, request_id,
  coalesce(max(enrollment_id) FILTER (WHERE model = 'DRV7'), max(enrollment_id) FILTER (WHERE model = 'DRV8')) AS enrollment_id,
  coalesce(max(device_id) FILTER (WHERE model = 'DRV7'), max(device_id) FILTER (WHERE model = 'DRV8')) AS device_id,
  max(score) FILTER (WHERE model = 'DRV7') AS drv7_score, max(rated) FILTER (WHERE model = 'DRV7') AS drv7_rated,
  max(score) FILTER (WHERE model = 'DRV8') AS drv8_score, max(rated) FILTER (WHERE model = 'DRV8') AS drv8_rated
FROM p GROUP BY 1, 2
"""

DRIVING_REPORT_SQL = f"""
WITH t AS (SELECT * FROM ({trip_plans.HARMONIZE_TRIPS_SQL}) WHERE vehicle_key <> 'NOKEY' AND start_ts <> TIMESTAMP '9999-12-31 00:00:00'),
g AS (SELECT vehicle_key AS vehicle_id, count(DISTINCT trip_id) AS trip_count, sum(miles) AS total_miles,
  sum(duration_seconds) / 3600 AS total_hours, CAST(min(start_ts) AS DATE) AS first_trip_date, CAST(max(start_ts) AS DATE) AS last_trip_date
  FROM t GROUP BY 1),
u AS ({{uptime}}),
s AS (SELECT vehicle_id, rated FROM (SELECT *, {_RATED} AS rated, row_number() OVER (PARTITION BY vehicle_id
  ORDER BY scored_ts DESC NULLS LAST, request_id DESC NULLS LAST) AS rn FROM (SELECT DISTINCT * FROM model_scores WHERE model = 'DRV7')) WHERE rn = 1)
SELECT g.vehicle_id, trip_count, total_miles, total_miles * {REPORT_KM_PER_MILE} AS total_km, total_hours, first_trip_date, last_trip_date,
  CAST(last_trip_date - first_trip_date AS INTEGER) AS assumed_days, u.connected_pct, s.rated AS latest_rated_score
FROM g LEFT JOIN u ON g.vehicle_id = u.vehicle_id LEFT JOIN s ON g.vehicle_id = s.vehicle_id
"""

DRIVING_REPORT_SQL = DRIVING_REPORT_SQL.replace("{uptime}", DEVICE_UPTIME_SQL)
