"""Device connection timelines.

A vehicle's timeline has one row per event - each trip, and each device event
(connect, disconnect, heartbeat, ...) - in time order. A row is valid until the
vehicle's next event starts; the device counts as disconnected after a
disconnect event, and a row is flagged unavailable when the device then stayed
silent for more than eight days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import (
    OPEN_EXPIRY_TS,
    event_fingerprint,
    parse_feed_time,
    ts_lit,
    ts_text,
    vehicle_key,
)
from fleetlake.operators.windows import latest_per_key, next_row_values
from fleetlake.plans.sqlparts import duck_feed_time, duck_utc, duck_vehicle_key
from fleetlake.sources.sinks import write_table

TIMELINE_COLUMNS = [
    "vehicle_id",
    "fingerprint",
    "device_id",
    "source",
    "event_type",
    "connected_in",
    "effective_ts",
    "last_activity_ts",
    "expiry_ts",
    "unavailable_in",
]

# What a timeline is built from.
STATUS_COLUMNS = ["vehicle_id", "fingerprint", "device_id", "source", "event_type", "start_ts", "end_ts", "event_set_id"]

# Silence after which a status row is flagged unavailable.
SILENCE_LIMIT = "INTERVAL 192 HOURS"

# Number of vehicle hash buckets the stored timeline is partitioned by.
TIMELINE_BUCKETS = 32

DEVICE_EVENT_COLUMNS = [
    "event_set_id",
    "event_type",
    "start_ts",
    "vehicle_id",
    "device_id",
    "source",
    "end_ts",
    "latitude",
    "longitude",
    "reference_value",
    "load_hr_ts",
]


def dedup_device_events(events: DataFrame) -> DataFrame:
    """One row per (event_set_id, event_type, start_ts): its newest delivery.

    Remaining ties go to the larger values of the other columns, nulls last.
    """
    keys = ["event_set_id", "event_type", "start_ts"]
    tie = [c for c in events.columns if c not in keys and c != "load_hr_ts"]
    order = [F.col("load_hr_ts").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie]
    return latest_per_key(events, keys, order).select(*DEVICE_EVENT_COLUMNS)


def newest_trip_rows(trips: DataFrame, keys: list[str]) -> DataFrame:
    """One trip summary per key: newest load_hr_ts, then smallest vehicle_id and serial."""
    order = [
        F.col("load_hr_ts").desc_nulls_last(),
        F.col("vehicle_id").asc_nulls_last(),
        F.col("device_serial").asc_nulls_last(),
        F.col("enrolled_vehicle_id").asc_nulls_last(),
        F.col("trip_start").asc_nulls_last(),
        F.col("trip_end").asc_nulls_last(),
    ]
    return latest_per_key(trips, keys, order)


def trip_status_events(trip_summaries: DataFrame) -> DataFrame:
    """Trips as status events: newest delivery per trip, parsed UTC bounds, valid order."""
    t = newest_trip_rows(trip_summaries, ["trip_id"])
    vid = vehicle_key(F.coalesce(F.col("enrolled_vehicle_id"), F.col("vehicle_id")))
    out = t.select(
        vid.alias("vehicle_id"),
        F.col("trip_id"),
        F.col("device_serial").alias("device_id"),
        F.col("source"),
        F.lit("TRIP").alias("event_type"),
        parse_feed_time(F.col("trip_start")).alias("start_ts"),
        parse_feed_time(F.col("trip_end")).alias("end_ts"),
    )
    out = out.where(
        F.col("vehicle_id").isNotNull()
        & F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull()
        & (F.col("start_ts") <= F.col("end_ts"))
    )
    return out.select(
        "vehicle_id",
        event_fingerprint(F.col("vehicle_id"), F.col("trip_id")).alias("fingerprint"),
        "device_id",
        "source",
        "event_type",
        "start_ts",
        "end_ts",
        F.lit(None).cast("string").alias("event_set_id"),
    )


def device_status_events(device_events: DataFrame) -> DataFrame:
    """Device events as status events: newest delivery per event, start = end = start_ts."""
    e = dedup_device_events(device_events)
    e = e.select(
        vehicle_key(F.col("vehicle_id")).alias("vehicle_id"),
        "device_id",
        "source",
        "event_type",
        F.col("start_ts"),
        "event_set_id",
    ).where(F.col("vehicle_id").isNotNull())
    return e.select(
        "vehicle_id",
        event_fingerprint(F.col("vehicle_id"), F.col("event_type"), ts_text(F.col("start_ts"))).alias(
            "fingerprint"
        ),
        "device_id",
        "source",
        "event_type",
        "start_ts",
        F.col("start_ts").alias("end_ts"),
        "event_set_id",
    )


def status_events(trip_summaries: DataFrame | None, device_events: DataFrame | None) -> DataFrame:
    """Trips and device events as one set of status events."""
    parts = []
    if trip_summaries is not None:
        parts.append(trip_status_events(trip_summaries))
    if device_events is not None:
        parts.append(device_status_events(device_events))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_timeline(events: DataFrame, as_of: str, split: str = "day", keep: Sequence[str] = ()) -> DataFrame:
    """Timeline rows from status events (vehicle_id, fingerprint, device_id, source,
    event_type, start_ts, end_ts and, for device events, event_set_id). Columns
    named in ``keep`` follow the timeline's own.

    Order per vehicle: start, a disconnect before other events at one instant,
    fingerprint, then event set, device and source. The next row's start and end come from
    ``next_row_values``, which windows per (vehicle, ``split``) - a day, or an
    hour for keys busy enough that one day is too much for a task - and
    stitches the pieces, so a busy vehicle is spread over many tasks.
    """
    e = events.withColumns(
        {
            "_disc_last": F.when(F.col("event_type") == "DISCONNECT_EVENT", 0).otherwise(1),
            "_set": F.coalesce(F.col("event_set_id"), F.lit("")) if "event_set_id" in events.columns else F.lit(""),
            "_dev": F.coalesce(F.col("device_id"), F.lit("")),
            "_src": F.coalesce(F.col("source"), F.lit("")),
        }
    )
    order = ["start_ts", "_disc_last", "fingerprint", "_set", "_dev", "_src"]
    e = next_row_values(
        e,
        key=["vehicle_id"],
        order=order,
        values=["start_ts", "end_ts"],
        bucket=F.date_trunc(split, F.col("start_ts")),
        prefix="_next_",
    )
    horizon = F.coalesce(F.col("_next_end_ts"), ts_lit(as_of))
    return e.select(
        "vehicle_id",
        "fingerprint",
        "device_id",
        "source",
        "event_type",
        F.when(F.col("event_type") == "DISCONNECT_EVENT", F.lit("0")).otherwise(F.lit("1")).alias("connected_in"),
        F.col("start_ts").alias("effective_ts"),
        F.col("end_ts").alias("last_activity_ts"),
        F.coalesce(F.col("_next_start_ts"), ts_lit(OPEN_EXPIRY_TS)).alias("expiry_ts"),
        F.when(horizon > F.col("end_ts") + F.expr(SILENCE_LIMIT), F.lit("Y"))
        .otherwise(F.lit("N"))
        .alias("unavailable_in"),
        *keep,
    )


def vehicle_bucket(col: Column, buckets: int = TIMELINE_BUCKETS) -> Column:
    """Stable hash bucket of a vehicle id, the stored timeline's partition column."""
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def write_timeline(timeline: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a timeline partitioned by vehicle hash bucket; large buckets are written by several tasks."""
    bucketed = timeline.withColumn("vehicle_bucket", vehicle_bucket(F.col("vehicle_id")))
    write_table(bucketed, path, mode=mode, partition_by=["vehicle_bucket"])


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    """A stored timeline, without its partition column."""
    return spark.read.parquet(path).select(*TIMELINE_COLUMNS)


def device_uptime(timeline: DataFrame, as_of: str) -> DataFrame:
    """Per vehicle: first/last status, lifetime, connected and disconnected seconds,
    shares and counts, with each row's span cut at ``as_of``."""
    cut = ts_lit(as_of)
    span_end = F.least(F.col("expiry_ts"), cut)
    span_exact = F.greatest(
        F.unix_micros(span_end) - F.unix_micros(F.col("effective_ts")), F.lit(0)
    )
    secs = F.floor(span_exact / F.lit(1_000_000)).cast("long")
    g = timeline.groupBy("vehicle_id").agg(
        F.min("effective_ts").alias("first_status_ts"),
        F.max("effective_ts").alias("last_status_ts"),
        F.sum(F.when(F.col("connected_in") == "1", secs).otherwise(0)).cast("long").alias("connected_seconds"),
        F.sum(F.when(F.col("connected_in") == "0", secs).otherwise(0)).cast("long").alias("disconnected_seconds"),
        F.count_if(F.col("event_type") == "CONNECT_EVENT").alias("connect_count"),
        F.count_if(F.col("event_type") == "DISCONNECT_EVENT").alias("disconnect_count"),
        F.count_if(F.col("unavailable_in") == "Y").alias("unavailable_count"),
    )
    life = F.greatest(
        F.floor((F.unix_micros(cut) - F.unix_micros(F.col("first_status_ts"))) / F.lit(1_000_000)),
        F.lit(0),
    ).cast("long")
    g = g.withColumn("lifetime_seconds", life)

    def pct(c: str) -> Column:
        return F.when(F.col("lifetime_seconds") == 0, F.lit(0.0)).otherwise(
            F.round(F.lit(100.0) * F.col(c) / F.col("lifetime_seconds"), 2)
        )

    return g.select(
        "vehicle_id",
        "first_status_ts",
        "last_status_ts",
        "lifetime_seconds",
        "connected_seconds",
        "disconnected_seconds",
        pct("connected_seconds").alias("connected_pct"),
        pct("disconnected_seconds").alias("disconnected_pct"),
        "connect_count",
        "disconnect_count",
        "unavailable_count",
    )


def splice_timelines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Splice a new timeline onto a stored one.

    For each vehicle of ``new`` with first new start F: stored rows starting
    after F are dropped and the latest survivor (ties: larger fingerprint) now
    expires at F. Vehicles only in the stored timeline are unchanged.
    """
    firsts = new.groupBy("vehicle_id").agg(F.min("effective_ts").alias("_first_new"))
    o = old.join(firsts, on="vehicle_id", how="left")
    o = o.where(F.col("_first_new").isNull() | (F.col("effective_ts") <= F.col("_first_new")))
    last = (
        o.where(F.col("_first_new").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.max(F.struct("effective_ts", "fingerprint")).alias("_l"))
        .select("vehicle_id", F.col("_l.effective_ts").alias("effective_ts"), F.col("_l.fingerprint").alias("fingerprint"), F.lit(True).alias("_is_last"))
    )
    # Of several rows with that start and fingerprint, only one is closed.
    same = Window.partitionBy("vehicle_id", "effective_ts", "fingerprint").orderBy(F.desc_nulls_first("expiry_ts"))
    o = o.withColumn("_copy", F.row_number().over(same))
    o = o.join(last, on=["vehicle_id", "effective_ts", "fingerprint"], how="left")
    old_out = o.select(
        "vehicle_id",
        "fingerprint",
        F.lit("old").alias("origin"),
        "effective_ts",
        F.when(F.col("_is_last") & (F.col("_copy") == 1), F.col("_first_new")).otherwise(F.col("expiry_ts")).alias("expiry_ts"),
    )
    new_out = new.select("vehicle_id", "fingerprint", F.lit("new").alias("origin"), "effective_ts", "expiry_ts")
    return old_out.unionByName(new_out)


# ---------------------------------------------------------------- jobs


def device_status_timeline_job(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, split: str = "day"
) -> DataFrame:
    """Build every vehicle's timeline from trips and device events, store it
    partitioned by vehicle hash bucket, and return the stored table.

    ``split`` ("day" or "hour") is how finely a vehicle's events are cut into
    pieces for the next-event window; "hour" suits fleets busy enough that a
    day of one vehicle is too much for one task.
    """
    at = session.as_of(spark, as_of)
    trips = session.table(spark, tables_dir, "trip_summaries")
    events = session.table(spark, tables_dir, "device_events")
    timeline = build_timeline(status_events(trips, events), at, split)
    path = session.fresh_path(spark, "device_status")
    write_timeline(timeline, path)
    return read_timeline(spark, path)


def dedup_device_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one row per device event: its newest delivery."""
    return dedup_device_events(session.table(spark, tables_dir, "device_events"))


def device_uptime_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Per-vehicle connected and disconnected time from the timeline, cut at as_of."""
    at = session.as_of(spark, as_of)
    trips = session.table(spark, tables_dir, "trip_summaries")
    events = session.table(spark, tables_dir, "device_events")
    return device_uptime(build_timeline(status_events(trips, events), at), at)


SPLICE_CUTOVER = "2024-03-01 00:00:00"


def splice_history_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Splice the timeline of events loaded since the cut-over onto the timeline
    built from earlier loads."""
    at = session.as_of(spark, as_of)
    events = session.table(spark, tables_dir, "device_events")
    cut = ts_lit(SPLICE_CUTOVER)
    old = build_timeline(device_status_events(events.where(F.col("load_hr_ts") < cut)), at)
    new = build_timeline(device_status_events(events.where(F.col("load_hr_ts") >= cut)), at)
    return splice_timelines(old, new)


def activity_span(device_events: DataFrame) -> DataFrame:
    """First and last heartbeat per vehicle, and the number of distinct heartbeat times."""
    hb = device_events.where(F.col("event_type") == "HEARTBEAT").select(
        F.upper(F.trim("vehicle_id")).alias("vehicle_id"), "start_ts"
    ).where(F.col("vehicle_id").isNotNull() & (F.col("vehicle_id") != ""))
    return hb.groupBy("vehicle_id").agg(
        F.min("start_ts").alias("first_heartbeat_ts"),
        F.max("start_ts").alias("last_heartbeat_ts"),
        F.count_distinct("start_ts").alias("heartbeat_count"),
    )


def activity_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last heartbeat per vehicle."""
    return activity_span(session.table(spark, tables_dir, "device_events"))


# ---------------------------------------------------------------- reference SQL

_DEDUP_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_set_id, event_type, start_ts
    ORDER BY load_hr_ts DESC NULLS LAST, vehicle_id DESC NULLS LAST, device_id DESC NULLS LAST,
             source DESC NULLS LAST, end_ts DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST, reference_value DESC NULLS LAST) AS rn
  FROM device_events) WHERE rn = 1
"""

DEDUP_DEVICE_EVENTS_SQL = f"""
SELECT event_set_id, event_type, start_ts, vehicle_id, device_id, source, end_ts,
       latitude, longitude, reference_value, load_hr_ts
FROM ({_DEDUP_EVENTS_SQL})
"""

def _events_timeline_sql(event_filter: str) -> str:
    """Timeline of device events only (no trips) matching a filter, as a query."""
    return f"""
SELECT vid AS vehicle_id, fp AS fingerprint, s AS effective_ts,
  coalesce(lead(s) OVER w, TIMESTAMP '9999-01-01 00:00:00') AS expiry_ts
FROM (
  SELECT {duck_vehicle_key('vehicle_id')} AS vid, event_set_id, device_id, source, event_type, {duck_utc('start_ts')} AS s,
    md5({duck_vehicle_key('vehicle_id')} || event_type || strftime({duck_utc('start_ts')}, '%Y-%m-%d %H:%M:%S.%f')) AS fp
  FROM ({_DEDUP_EVENTS_SQL.replace("FROM device_events)", f"FROM device_events WHERE {event_filter})")})
) WHERE vid IS NOT NULL
WINDOW w AS (PARTITION BY vid ORDER BY s, CASE WHEN event_type = 'DISCONNECT_EVENT' THEN 0 ELSE 1 END,
              fp, coalesce(event_set_id, ''), coalesce(device_id, ''), coalesce(source, ''))
"""


_TIMELINE_CTE = f"""
WITH tr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY load_hr_ts DESC NULLS LAST,
      vehicle_id ASC NULLS LAST, device_serial ASC NULLS LAST, enrolled_vehicle_id ASC NULLS LAST,
      trip_start ASC NULLS LAST, trip_end ASC NULLS LAST) AS rn
    FROM trip_summaries) WHERE rn = 1
), trips AS (
  SELECT {duck_vehicle_key('coalesce(enrolled_vehicle_id, vehicle_id)')} AS vid, trip_id,
         device_serial AS device_id, source, 'TRIP' AS event_type,
         {duck_feed_time('trip_start')} AS s, {duck_feed_time('trip_end')} AS e, NULL AS event_set_id
  FROM tr
), ev AS (
  SELECT {duck_vehicle_key('vehicle_id')} AS vid, device_id, source, event_type,
         {duck_utc('start_ts')} AS s, event_set_id
  FROM ({_DEDUP_EVENTS_SQL})
), u AS (
  SELECT vid, md5(vid || trip_id) AS fp, device_id, source, event_type, s, e, event_set_id
  FROM trips WHERE vid IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND s <= e
  UNION ALL
  SELECT vid, md5(vid || event_type || strftime(s, '%Y-%m-%d %H:%M:%S.%f')), device_id, source, event_type, s, s, event_set_id
  FROM ev WHERE vid IS NOT NULL
), tl AS (
  SELECT vid AS vehicle_id, fp AS fingerprint, device_id, source, event_type,
    CASE WHEN event_type = 'DISCONNECT_EVENT' THEN '0' ELSE '1' END AS connected_in,
    s AS effective_ts, e AS last_activity_ts,
    coalesce(lead(s) OVER w, TIMESTAMP '9999-01-01 00:00:00') AS expiry_ts,
    CASE WHEN coalesce(lead(e) OVER w, TIMESTAMP '{{as_of}}') > e + INTERVAL 192 HOUR THEN 'Y' ELSE 'N' END AS unavailable_in
  FROM u
  WINDOW w AS (PARTITION BY vid ORDER BY s, CASE WHEN event_type = 'DISCONNECT_EVENT' THEN 0 ELSE 1 END,
                fp, coalesce(event_set_id, ''), coalesce(device_id, ''), coalesce(source, ''))
)
"""

DEVICE_STATUS_TIMELINE_SQL = (_TIMELINE_CTE + "SELECT * FROM tl").replace("{as_of}", session.DEFAULT_AS_OF)

DEVICE_UPTIME_SQL = (
    _TIMELINE_CTE
    + """
, sp AS (
  SELECT *, greatest(floor((epoch_us(least(expiry_ts, TIMESTAMP '{as_of}')) - epoch_us(effective_ts)) / 1000000), 0)::BIGINT AS secs
  FROM tl
), g AS (
  SELECT vehicle_id, min(effective_ts) AS first_status_ts, max(effective_ts) AS last_status_ts,
    greatest(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(min(effective_ts))) / 1000000), 0)::BIGINT AS lifetime_seconds,
    sum(CASE WHEN connected_in = '1' THEN secs ELSE 0 END)::BIGINT AS connected_seconds,
    sum(CASE WHEN connected_in = '0' THEN secs ELSE 0 END)::BIGINT AS disconnected_seconds,
    count(*) FILTER (WHERE event_type = 'CONNECT_EVENT') AS connect_count,
    count(*) FILTER (WHERE event_type = 'DISCONNECT_EVENT') AS disconnect_count,
    count(*) FILTER (WHERE unavailable_in = 'Y') AS unavailable_count
  FROM sp GROUP BY vehicle_id
)
SELECT vehicle_id, first_status_ts, last_status_ts, lifetime_seconds, connected_seconds, disconnected_seconds,
  CASE WHEN lifetime_seconds = 0 THEN 0.0 ELSE round(100.0 * connected_seconds / lifetime_seconds, 2) END AS connected_pct,
  CASE WHEN lifetime_seconds = 0 THEN 0.0 ELSE round(100.0 * disconnected_seconds / lifetime_seconds, 2) END AS disconnected_pct,
  connect_count, disconnect_count, unavailable_count
FROM g
"""
).replace("{as_of}", session.DEFAULT_AS_OF)

ACTIVITY_SPAN_SQL = """
SELECT upper(trim(vehicle_id)) AS vehicle_id, min(start_ts) AS first_heartbeat_ts,
       max(start_ts) AS last_heartbeat_ts, count(DISTINCT start_ts) AS heartbeat_count
FROM device_events
WHERE event_type = 'HEARTBEAT' AND vehicle_id IS NOT NULL AND trim(vehicle_id) <> ''
GROUP BY 1
"""

_CUT = f"TIMESTAMPTZ '{SPLICE_CUTOVER}+00'"

SPLICE_HISTORY_SQL = f"""
WITH o AS ({_events_timeline_sql(f"load_hr_ts < {_CUT}")}),
n AS ({_events_timeline_sql(f"load_hr_ts >= {_CUT}")}),
f AS (SELECT vehicle_id, min(effective_ts) AS first_new FROM n GROUP BY 1),
kept AS (SELECT o.*, f.first_new FROM o LEFT JOIN f USING (vehicle_id) WHERE f.first_new IS NULL OR o.effective_ts <= f.first_new),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY effective_ts DESC, fingerprint DESC) AS rn FROM kept)
SELECT vehicle_id, fingerprint, 'old' AS origin, effective_ts,
  CASE WHEN first_new IS NOT NULL AND rn = 1 THEN first_new ELSE expiry_ts END AS expiry_ts FROM ranked
UNION ALL
SELECT vehicle_id, fingerprint, 'new', effective_ts, expiry_ts FROM n
"""
