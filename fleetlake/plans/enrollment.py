"""Vehicle enrollment: one view over the event-log system and the older weekly
snapshot system, trips matched to enrollment terms, daily mileage against the
term, snapshot comparisons and the type-2 history of program revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake import session
from fleetlake.functions.columns import CURRENT_REVISION_DATE, NOKEY, SENTINEL_TS, date_lit, ts_lit
from fleetlake.operators.buckets import Bucket, BucketTable
from fleetlake.operators.joins import asof_join, interval_join, latest_snapshot
from fleetlake.operators.windows import drop_unchanged, latest_by_aggregate, latest_with_ties
from fleetlake.plans import trips as trip_plans
from fleetlake.sources.sinks import write_table

EXCLUDED_VENDORS = ["QA_TEST_VENDOR"]
OPEN_HISTORY_DATE = "9999-12-31"
LEGACY_TRACKED = ["device_id", "state", "status", "enrolled_date", "active_begin", "active_end"]


def valid_device(col: Column) -> Column:
    """A device id that is set: not null, not blank, not '0'."""
    return col.isNotNull() & (F.trim(col) != "") & (F.trim(col) != "0")


def qualifying_events(events: DataFrame) -> DataFrame:
    """Event-log rows that define a term: both dates, active collection, active or
    cancelled program, vendor not excluded."""
    return events.where(
        F.col("term_begin").isNotNull()
        & F.col("term_end").isNotNull()
        & (F.col("collection_status") == "ACTIVE")
        & F.col("program_status").isin("ACTIVE", "CANCELLED")
        & ~F.col("vendor").isin(*EXCLUDED_VENDORS)
    ).withColumn("vehicle_id", F.trim("vehicle_id"))


def newest_legacy(legacy: DataFrame) -> DataFrame:
    """Rows of the newest legacy snapshot, vehicle ids trimmed."""
    return latest_snapshot(legacy, "load_dt").withColumn("vehicle_id", F.trim("vehicle_id"))


def integrated_enrollment(events: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row per vehicle over both systems, event log preferred.

    The event log is reduced in two partial aggregates - per (vehicle,
    collection): term bounds, best row and latest valid device; per vehicle:
    the collection with the best row - so a vehicle with many events is
    pre-reduced in every task and no join is needed before the legacy side.
    """
    q = qualifying_events(events)
    valid_dev = F.when(valid_device(F.col("device_id")), F.struct("event_time", "device_id"))
    per_collection = q.groupBy("vehicle_id", "collection_id").agg(
        F.min("term_begin").alias("term_begin"),
        F.max("term_end").alias("term_end"),
        F.max(F.struct("effective_date", "event_time", "collection_id", "device_id")).alias("best"),
        F.max(valid_dev).alias("valid_dev"),
    )
    per_vehicle = per_collection.groupBy("vehicle_id").agg(
        F.max(F.struct("best", "term_begin", "term_end")).alias("chosen"),
        F.max("valid_dev").alias("valid_dev"),
    )
    ev = per_vehicle.select(
        "vehicle_id",
        F.col("chosen.best.collection_id").alias("collection_id"),
        F.col("chosen.best.device_id").alias("ev_device"),
        F.col("chosen.term_begin").alias("term_begin"),
        F.col("chosen.term_end").alias("term_end"),
        F.col("valid_dev.device_id").alias("ev_valid_device"),
        F.lit(True).alias("_in_log"),
    )
    leg = newest_legacy(legacy).where(
        (F.col("status") == "E") & (F.col("active_end") == date_lit(CURRENT_REVISION_DATE))
    )
    leg = latest_by_aggregate(
        leg, ["vehicle_id"], [F.col("instance_id"), F.col("device_id")],
        ["instance_id", "device_id", "active_begin", "active_end"],
    ).withColumnRenamed("device_id", "leg_device")
    j = ev.join(leg, "vehicle_id", "full")
    in_log = F.col("_in_log").isNotNull()
    device = (
        F.when(valid_device(F.col("ev_device")), F.col("ev_device"))
        .when(F.col("ev_valid_device").isNotNull(), F.col("ev_valid_device"))
        .when(valid_device(F.col("leg_device")), F.col("leg_device"))
        .otherwise(F.lit(NOKEY))
    )
    return j.select(
        "vehicle_id",
        "collection_id",
        "instance_id",
        F.when(in_log, F.lit("EVENT")).otherwise(F.lit("LEGACY")).alias("source"),
        F.when(in_log, F.col("term_begin")).otherwise(F.col("active_begin")).alias("term_begin"),
        F.when(in_log, F.col("term_end")).otherwise(F.col("active_end")).alias("term_end"),
        device.alias("device_id"),
    )


def usable_trips(harmonized: DataFrame) -> DataFrame:
    """Harmonized trips with a vehicle and a parsed start, with their UTC trip date."""
    return harmonized.where(
        (F.col("vehicle_key") != NOKEY) & (F.col("start_ts") != ts_lit(SENTINEL_TS))
    ).withColumn("trip_date", F.to_date("start_ts"))


def trips_in_enrollment_terms(harmonized: DataFrame, events: DataFrame, legacy: DataFrame) -> DataFrame:
    """Each trip with the event-log terms containing its date; else the newest
    legacy terms containing it; else one row with null term fields."""
    t = usable_trips(harmonized).select("trip_id", "source", F.col("vehicle_key").alias("vehicle_id"), "trip_date")
    session.shared_dir(t.sparkSession)
    t = t.checkpoint()
    primary = events.where(F.col("term_begin").isNotNull() & F.col("term_end").isNotNull()).select(
        F.trim("vehicle_id").alias("t_vehicle"), F.col("collection_id").alias("term_id"), "term_begin", "term_end"
    ).distinct()
    fallback = newest_legacy(legacy).select(
        F.col("vehicle_id").alias("t_vehicle"),
        F.col("instance_id").cast("string").alias("term_id"),
        F.col("active_begin").alias("term_begin"),
        F.col("active_end").alias("term_end"),
    ).distinct()
    cols = ["trip_id", "source", "vehicle_id", "trip_date", "term_source", "term_id", "term_begin", "term_end"]
    hit1 = interval_join(t, primary, "vehicle_id", "trip_date", "t_vehicle", "term_begin", "term_end").withColumn(
        "term_source", F.lit("EVENT")
    ).select(*cols)
    rest = t.join(hit1.select("trip_id", "source").distinct(), ["trip_id", "source"], "left_anti")
    hit2 = interval_join(rest, fallback, "vehicle_id", "trip_date", "t_vehicle", "term_begin", "term_end").withColumn(
        "term_source", F.lit("LEGACY")
    ).select(*cols)
    none = rest.join(hit2.select("trip_id", "source").distinct(), ["trip_id", "source"], "left_anti").select(
        "trip_id", "source", "vehicle_id", "trip_date",
        F.lit(None).cast("string").alias("term_source"),
        F.lit(None).cast("string").alias("term_id"),
        F.lit(None).cast("date").alias("term_begin"),
        F.lit(None).cast("date").alias("term_end"),
    )
    return hit1.unionByName(hit2).unionByName(none)


def trip_enrollment_asof(harmonized: DataFrame, events: DataFrame) -> DataFrame:
    """Each trip with the latest enrollment event effective on or before its date."""
    t = usable_trips(harmonized).select("trip_id", "source", F.col("vehicle_key").alias("vehicle_id"), "trip_date")
    h = events.select(
        F.trim("vehicle_id").alias("h_vehicle"), "effective_date", "event_time", "collection_id",
        "program_status", "device_id",
    )
    h2 = h.withColumn("effective_date_v", F.col("effective_date"))
    out = asof_join(
        t, h2, "vehicle_id", "trip_date", "h_vehicle", "effective_date",
        [
            F.col("event_time").desc_nulls_last(),
            F.col("collection_id").desc_nulls_last(),
            F.col("program_status").asc_nulls_last(),
            F.col("device_id").asc_nulls_last(),
        ],
        ["collection_id", "program_status", "effective_date_v"],
    )
    return out.select(
        "trip_id", "source", "vehicle_id", "trip_date", "collection_id", "program_status",
        F.col("effective_date_v").alias("effective_date"),
    )


def daily_mileage(harmonized: DataFrame, integrated: DataFrame, day: Column) -> DataFrame:
    """For vehicle-days with trips loaded on ``day``: the day's miles, and the
    whole-term mileage of the term containing that date (not a running total)."""
    t = usable_trips(harmonized)
    daily = t.groupBy(F.col("vehicle_key").alias("vehicle_id"), "trip_date").agg(F.sum("miles").alias("day_miles"))
    updated = t.where(F.col("load_dt") == day).select(
        F.col("vehicle_key").alias("vehicle_id"), "trip_date"
    ).distinct()
    terms = integrated.select("vehicle_id", "term_begin", "term_end")
    in_term = (F.col("trip_date") >= F.col("term_begin")) & (F.col("trip_date") <= F.col("term_end"))
    term_miles = (
        daily.join(terms, "vehicle_id").where(in_term).groupBy("vehicle_id").agg(F.sum("day_miles").alias("term_miles"))
    )
    u = updated.join(daily, ["vehicle_id", "trip_date"]).join(terms, "vehicle_id", "left").join(
        term_miles, "vehicle_id", "left"
    )
    has = F.coalesce(in_term, F.lit(False))
    return u.select(
        "vehicle_id",
        "trip_date",
        "day_miles",
        F.when(has, F.col("term_begin")).alias("term_begin"),
        F.when(has, F.col("term_end")).alias("term_end"),
        F.when(has, F.col("term_miles")).alias("term_miles"),
    )


def two_newest_loads(df: DataFrame, load_col: str = "load_dt") -> tuple:
    """The newest and second newest load values (two scalars)."""
    rows = df.select(load_col).distinct().orderBy(F.col(load_col).desc()).limit(2).collect()
    newest = rows[0][0] if rows else None
    previous = rows[1][0] if len(rows) > 1 else None
    return newest, previous


def compare_values(legacy: DataFrame) -> DataFrame:
    """Revisions whose values changed between the last two snapshots, column by column."""
    newest, previous = two_newest_loads(legacy)
    base = legacy.withColumn("vehicle_id", F.trim("vehicle_id"))
    text = {c: F.date_format(c, "yyyy-MM-dd") if c in ("enrolled_date", "active_begin", "active_end") else F.col(c) for c in LEGACY_TRACKED}
    cols = ["vehicle_id", "instance_id", *LEGACY_TRACKED]
    old = base.where(F.col("load_dt") == F.lit(previous)).select(*cols).distinct()
    new = base.where(F.col("load_dt") == F.lit(newest)).select(*cols).distinct()
    o = old.select("vehicle_id", "instance_id", *[text[c].alias(f"o_{c}") for c in LEGACY_TRACKED])
    n = new.select("vehicle_id", "instance_id", *[text[c].alias(f"n_{c}") for c in LEGACY_TRACKED])
    j = o.join(n, ["vehicle_id", "instance_id"])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("old_value"), F.col(f"n_{c}").alias("new_value")) for c in LEGACY_TRACKED]
    )
    x = j.select("vehicle_id", "instance_id", F.inline(pairs))
    return x.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).distinct()


def set_difference_snapshots(legacy: DataFrame) -> DataFrame:
    """Distinct rows of the newest snapshot that the previous one did not hold."""
    newest, previous = two_newest_loads(legacy)
    cols = [c for c in legacy.columns if c != "load_dt"]
    a = legacy.where(F.col("load_dt") == F.lit(newest)).select(*cols)
    b = legacy.where(F.col("load_dt") == F.lit(previous)).select(*cols)
    return a.subtract(b)


def check_open_intervals(legacy: DataFrame) -> DataFrame:
    """Per snapshot, vehicles with more than one open program revision."""
    o = legacy.distinct().where(F.col("active_end") == date_lit(CURRENT_REVISION_DATE))
    g = o.groupBy("load_dt", F.trim("vehicle_id").alias("vehicle_id")).agg(
        F.count_distinct("instance_id").alias("open_count")
    )
    return g.where(F.col("open_count") > 1)


def history_from_snapshots(legacy: DataFrame) -> DataFrame:
    """Type-2 history of program revisions from all snapshots at once.

    Equivalent to merging the snapshots one by one in load order: unchanged
    versions are skipped (A, B, A gives three versions), keys missing from a
    snapshot are left as they are. Rows are clustered by revision key once;
    the de-duplication and both windows run inside that clustering.
    """
    keys = ["vehicle_id", "instance_id"]
    rows = (
        legacy.withColumn("vehicle_id", F.trim("vehicle_id"))
        .select(*keys, *LEGACY_TRACKED, "load_dt")
        .repartition(*keys)
        .distinct()
    )
    order = ["load_dt", *LEGACY_TRACKED]
    versions = drop_unchanged(rows, keys, order, LEGACY_TRACKED).withColumnRenamed("load_dt", "eff_date")
    w = Window.partitionBy(*keys).orderBy("eff_date", *LEGACY_TRACKED)
    nxt = F.lead("eff_date").over(w)
    return versions.select(
        *keys,
        "eff_date",
        *LEGACY_TRACKED,
        F.coalesce(nxt, date_lit(OPEN_HISTORY_DATE)).alias("exp_date"),
        F.when(nxt.isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("current_flag"),
    )


def merge_snapshot(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The new history of the keys of one snapshot.

    Versions are read as the snapshots in which they first appeared, so merging
    the same snapshot again gives the same versions.
    """
    columns = ["vehicle_id", "instance_id", *LEGACY_TRACKED, "load_dt"]
    rows = snapshot.withColumn("vehicle_id", F.trim("vehicle_id")).select(*columns)
    keys = rows.select(F.col("vehicle_id").alias("_v"), F.col("instance_id").alias("_i")).distinct()
    same = F.col("vehicle_id").eqNullSafe(F.col("_v")) & F.col("instance_id").eqNullSafe(F.col("_i"))
    versions = history.withColumnRenamed("eff_date", "load_dt").join(keys, same, "left_semi").select(*columns)
    return history_from_snapshots(versions.unionByName(rows))


class HistoryStore:
    """The stored type-2 history of program revisions, in small buckets by vehicle and instance."""

    KEY = ["vehicle_id", "instance_id"]

    def __init__(self, spark: SparkSession, path: str, bucket_rows: int = 1_000_000):
        schema = (
            "vehicle_id string, instance_id long, eff_date date, device_id string, state string, status string, "
            "enrolled_date date, active_begin date, active_end date, exp_date date, current_flag string"
        )
        self.table = BucketTable(spark, path, StructType.fromDDL(schema), self.KEY, bucket_rows)

    def read(self) -> DataFrame:
        return self.table.read()

    def load(self, snapshots: DataFrame) -> None:
        """Fill an empty history from any number of snapshots at once."""
        history = history_from_snapshots(snapshots)
        self.table.merge(0, history, lambda empty: history.select(*empty.columns))

    def merge(self, snapshot: DataFrame) -> list[Bucket]:
        """Merge one later snapshot; returns the buckets rewritten.

        Only buckets with a new or closed version are rewritten; a snapshot
        merged twice rewrites none.
        """
        held = self.table.read(snapshot.withColumn("vehicle_id", F.trim("vehicle_id")))
        merged = merge_snapshot(held, snapshot).checkpoint()
        changed = merged.subtract(held.select(*merged.columns)).select(*self.KEY).distinct().checkpoint()

        def of_changed(rows: DataFrame, how: str) -> DataFrame:
            return rows.join(changed, [rows[k].eqNullSafe(changed[k]) for k in self.KEY], how)

        def change(stored: DataFrame) -> DataFrame:
            return of_changed(stored, "left_anti").unionByName(of_changed(merged, "left_semi"))

        return self.table.merge(max(self.table.batches(), default=0) + 1, changed, change)


# ---------------------------------------------------------------- jobs


def integrated_enrollment_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Integrated enrollment, overwriting the day's snapshot partition."""
    at = session.as_of(spark, as_of)
    df = integrated_enrollment(
        session.table(spark, tables_dir, "auto_enrollment_events"), session.table(spark, tables_dir, "legacy_enrollment")
    )
    path = session.fresh_path(spark, "integrated_enrollment")
    snap = df.withColumn("snapshot_dt", F.to_date(ts_lit(at)))
    write_table(snap, path, mode="overwrite", partition_by=["snapshot_dt"], dynamic=True)
    return spark.read.schema(snap.schema).parquet(path).where(F.col("snapshot_dt") == F.to_date(ts_lit(at))).select(*df.columns)


def trips_in_enrollment_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonized trips with the enrollment terms containing their date, event log first, then the legacy system."""
    return trips_in_enrollment_terms(
        trip_plans.harmonize_trips(session.table(spark, tables_dir, "trip_summaries")),
        session.table(spark, tables_dir, "auto_enrollment_events"),
        session.table(spark, tables_dir, "legacy_enrollment"),
    )


def trip_enrollment_asof_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonized trips with the latest enrollment event effective on or before their date."""
    return trip_enrollment_asof(
        trip_plans.harmonize_trips(session.table(spark, tables_dir, "trip_summaries")),
        session.table(spark, tables_dir, "auto_enrollment_events"),
    )


def daily_mileage_job(spark: SparkSession, tables_dir: str, as_of: str | None = None, day: str | None = None) -> DataFrame:
    """Daily mileage for the day before as_of, overwriting that day's partition."""
    at = session.as_of(spark, as_of)
    d = F.to_date(F.lit(day)) if day else F.date_sub(F.to_date(ts_lit(at)), 1)
    h = trip_plans.harmonize_trips(session.table(spark, tables_dir, "trip_summaries"))
    integ = integrated_enrollment(
        session.table(spark, tables_dir, "auto_enrollment_events"), session.table(spark, tables_dir, "legacy_enrollment")
    )
    df = daily_mileage(h, integ, d)
    path = session.fresh_path(spark, "daily_mileage")
    out = df.withColumn("load_dt", d)
    write_table(out, path, mode="overwrite", partition_by=["load_dt"], dynamic=True)
    return spark.read.schema(out.schema).parquet(path).select(*df.columns)


def latest_legacy_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the newest legacy enrollment snapshot."""
    return latest_snapshot(session.table(spark, tables_dir, "legacy_enrollment"), "load_dt")


def latest_enrollment_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment events tied for the newest event time of their data collection."""
    return latest_with_ties(session.table(spark, tables_dir, "auto_enrollment_events"), ["collection_id"], "event_time")


def compare_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Program revisions whose values changed between the last two legacy snapshots, column by column."""
    return compare_values(session.table(spark, tables_dir, "legacy_enrollment"))


def set_difference_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the newest legacy snapshot the previous snapshot did not hold."""
    return set_difference_snapshots(session.table(spark, tables_dir, "legacy_enrollment"))


def check_open_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles holding more than one open program revision in a legacy snapshot."""
    return check_open_intervals(session.table(spark, tables_dir, "legacy_enrollment"))


def merge_vehicle_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of legacy program revisions: the newest snapshot is merged
    into the stored history of the earlier ones."""
    legacy = session.table(spark, tables_dir, "legacy_enrollment")
    newest = legacy.agg(F.max("load_dt")).first()[0]
    store = HistoryStore(spark, session.fresh_path(spark, "vehicle_program_history"))
    store.load(legacy.where(F.col("load_dt") < F.lit(newest)))
    store.merge(legacy.where(F.col("load_dt") == F.lit(newest)))
    return store.read()


# ---------------------------------------------------------------- reference SQL

_AS_OF = session.DEFAULT_AS_OF

_VALID = "({c} IS NOT NULL AND trim({c}) <> '' AND trim({c}) <> '0')"

_INTEGRATED = f"""
q AS (SELECT * REPLACE (trim(vehicle_id) AS vehicle_id) FROM auto_enrollment_events
      WHERE term_begin IS NOT NULL AND term_end IS NOT NULL AND collection_status = 'ACTIVE'
        AND program_status IN ('ACTIVE', 'CANCELLED') AND vendor <> 'QA_TEST_VENDOR'),
ch AS (SELECT vehicle_id, collection_id, device_id AS ev_device FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
        ORDER BY effective_date DESC NULLS LAST, event_time DESC NULLS LAST, collection_id DESC NULLS LAST, device_id DESC NULLS LAST) AS rn FROM q) WHERE rn = 1),
b AS (SELECT vehicle_id, collection_id, min(term_begin) AS term_begin, max(term_end) AS term_end FROM q GROUP BY 1, 2),
lv AS (SELECT vehicle_id, device_id AS ev_valid_device FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
        ORDER BY event_time DESC NULLS LAST, device_id DESC NULLS LAST) AS rn FROM q WHERE {_VALID.format(c='device_id')}) WHERE rn = 1),
lg AS (SELECT vehicle_id, instance_id, device_id AS leg_device, active_begin, active_end FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY instance_id DESC NULLS LAST, device_id DESC NULLS LAST) AS rn
        FROM (SELECT * REPLACE (trim(vehicle_id) AS vehicle_id) FROM legacy_enrollment
              WHERE load_dt = (SELECT max(load_dt) FROM legacy_enrollment) AND status = 'E' AND active_end = DATE '3500-01-01'))
      WHERE rn = 1),
ev AS (SELECT ch.*, b.term_begin, b.term_end, lv.ev_valid_device FROM ch LEFT JOIN b USING (vehicle_id, collection_id) LEFT JOIN lv USING (vehicle_id)),
ie AS (SELECT coalesce(ev.vehicle_id, lg.vehicle_id) AS vehicle_id, ev.collection_id, lg.instance_id,
  CASE WHEN ev.vehicle_id IS NOT NULL THEN 'EVENT' ELSE 'LEGACY' END AS source,
  CASE WHEN ev.vehicle_id IS NOT NULL THEN ev.term_begin ELSE lg.active_begin END AS term_begin,
  CASE WHEN ev.vehicle_id IS NOT NULL THEN ev.term_end ELSE lg.active_end END AS term_end,
  CASE WHEN {_VALID.format(c='ev.ev_device')} THEN ev.ev_device WHEN ev.ev_valid_device IS NOT NULL THEN ev.ev_valid_device
       WHEN {_VALID.format(c='lg.leg_device')} THEN lg.leg_device ELSE 'NOKEY' END AS device_id
  FROM ev FULL JOIN lg ON ev.vehicle_id = lg.vehicle_id)
"""

INTEGRATED_ENROLLMENT_SQL = f"WITH {_INTEGRATED} SELECT * FROM ie"

_TRIPS = f"""
ht AS ({trip_plans.HARMONIZE_TRIPS_SQL}),
t AS (SELECT trip_id, source, vehicle_key AS vehicle_id, CAST(start_ts AS DATE) AS trip_date, miles, load_dt FROM ht
      WHERE vehicle_key <> 'NOKEY' AND start_ts <> TIMESTAMP '9999-12-31 00:00:00')
"""

TRIPS_IN_ENROLLMENT_TERMS_SQL = f"""
WITH {_TRIPS},
p AS (SELECT DISTINCT trim(vehicle_id) AS v, collection_id AS term_id, term_begin, term_end FROM auto_enrollment_events
      WHERE term_begin IS NOT NULL AND term_end IS NOT NULL),
f AS (SELECT DISTINCT trim(vehicle_id) AS v, CAST(instance_id AS VARCHAR) AS term_id, active_begin AS term_begin, active_end AS term_end
      FROM legacy_enrollment WHERE load_dt = (SELECT max(load_dt) FROM legacy_enrollment)),
h1 AS (SELECT t.trip_id, t.source, t.vehicle_id, t.trip_date, 'EVENT' AS term_source, p.term_id, p.term_begin, p.term_end
       FROM t JOIN p ON t.vehicle_id = p.v AND p.term_begin <= t.trip_date AND t.trip_date <= p.term_end),
r1 AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM h1 WHERE h1.trip_id = t.trip_id AND h1.source = t.source)),
h2 AS (SELECT r1.trip_id, r1.source, r1.vehicle_id, r1.trip_date, 'LEGACY' AS term_source, f.term_id, f.term_begin, f.term_end
       FROM r1 JOIN f ON r1.vehicle_id = f.v AND f.term_begin <= r1.trip_date AND r1.trip_date <= f.term_end),
r2 AS (SELECT * FROM r1 WHERE NOT EXISTS (SELECT 1 FROM h2 WHERE h2.trip_id = r1.trip_id AND h2.source = r1.source))
SELECT * FROM h1 UNION ALL SELECT * FROM h2
UNION ALL SELECT trip_id, source, vehicle_id, trip_date, NULL, NULL, NULL, NULL FROM r2
"""

TRIP_ENROLLMENT_ASOF_SQL = f"""
WITH {_TRIPS},
e AS (SELECT trim(vehicle_id) AS v, * FROM auto_enrollment_events),
m AS (SELECT t.*, e.collection_id, e.program_status, e.effective_date, row_number() OVER (PARTITION BY t.trip_id, t.source
        ORDER BY e.effective_date DESC NULLS LAST, e.event_time DESC NULLS LAST, e.collection_id DESC NULLS LAST,
                 e.program_status ASC NULLS LAST, e.device_id ASC NULLS LAST) AS rn
      FROM t LEFT JOIN e ON e.v = t.vehicle_id AND e.effective_date <= t.trip_date)
SELECT trip_id, source, vehicle_id, trip_date, collection_id, program_status, effective_date FROM m WHERE rn = 1
"""

DAILY_MILEAGE_SQL = f"""
WITH {_INTEGRATED}, {_TRIPS},
d AS (SELECT vehicle_id, trip_date, sum(miles) AS day_miles FROM t GROUP BY 1, 2),
u AS (SELECT DISTINCT vehicle_id, trip_date FROM t WHERE load_dt = DATE '{_AS_OF[:10]}' - INTERVAL 1 DAY),
tm AS (SELECT d.vehicle_id, sum(d.day_miles) AS term_miles FROM d JOIN ie ON d.vehicle_id = ie.vehicle_id
       WHERE d.trip_date BETWEEN ie.term_begin AND ie.term_end GROUP BY 1)
SELECT u.vehicle_id, u.trip_date, d.day_miles,
  CASE WHEN u.trip_date BETWEEN ie.term_begin AND ie.term_end THEN ie.term_begin END AS term_begin,
  CASE WHEN u.trip_date BETWEEN ie.term_begin AND ie.term_end THEN ie.term_end END AS term_end,
  CASE WHEN u.trip_date BETWEEN ie.term_begin AND ie.term_end THEN tm.term_miles END AS term_miles
FROM u JOIN d USING (vehicle_id, trip_date) LEFT JOIN ie ON u.vehicle_id = ie.vehicle_id LEFT JOIN tm ON u.vehicle_id = tm.vehicle_id
"""

LATEST_LEGACY_SNAPSHOT_SQL = "SELECT * FROM legacy_enrollment WHERE load_dt = (SELECT max(load_dt) FROM legacy_enrollment)"

LATEST_ENROLLMENT_EVENTS_SQL = """
SELECT e.* FROM auto_enrollment_events e JOIN (SELECT collection_id, max(event_time) AS m FROM auto_enrollment_events GROUP BY 1) x
ON e.collection_id = x.collection_id AND e.event_time = x.m
"""

_SNAPS = """
ld AS (SELECT load_dt, row_number() OVER (ORDER BY load_dt DESC) AS k FROM (SELECT DISTINCT load_dt FROM legacy_enrollment)),
nw AS (SELECT DISTINCT * EXCLUDE (load_dt) FROM legacy_enrollment WHERE load_dt = (SELECT load_dt FROM ld WHERE k = 1)),
od AS (SELECT DISTINCT * EXCLUDE (load_dt) FROM legacy_enrollment WHERE load_dt = (SELECT load_dt FROM ld WHERE k = 2))
"""

SET_DIFFERENCE_SNAPSHOTS_SQL = f"WITH {_SNAPS} SELECT * FROM nw EXCEPT SELECT * FROM od"

_TXT = {c: (f"strftime({{p}}.{c}, '%Y-%m-%d')" if c in ("enrolled_date", "active_begin", "active_end") else f"{{p}}.{c}") for c in LEGACY_TRACKED}

COMPARE_VALUES_SQL = f"""
WITH {_SNAPS},
o AS (SELECT DISTINCT * REPLACE (trim(vehicle_id) AS vehicle_id) FROM od),
n AS (SELECT DISTINCT * REPLACE (trim(vehicle_id) AS vehicle_id) FROM nw),
j AS (SELECT o.vehicle_id, o.instance_id,
  {', '.join(_TXT[c].format(p='o') + f' AS o_{c}, ' + _TXT[c].format(p='n') + f' AS n_{c}' for c in LEGACY_TRACKED)}
  FROM o JOIN n ON o.vehicle_id = n.vehicle_id AND o.instance_id = n.instance_id)
SELECT DISTINCT * FROM (
  {' UNION ALL '.join(f"SELECT vehicle_id, instance_id, '{c}' AS column_name, o_{c} AS old_value, n_{c} AS new_value FROM j WHERE o_{c} IS DISTINCT FROM n_{c}" for c in LEGACY_TRACKED)})
"""

CHECK_OPEN_INTERVALS_SQL = """
SELECT load_dt, trim(vehicle_id) AS vehicle_id, count(DISTINCT instance_id) AS open_count
FROM (SELECT DISTINCT * FROM legacy_enrollment) WHERE active_end = DATE '3500-01-01'
GROUP BY 1, 2 HAVING count(DISTINCT instance_id) > 1
"""

_NF = ", ".join(c + " NULLS FIRST" for c in LEGACY_TRACKED)

MERGE_VEHICLE_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT trim(vehicle_id) AS vehicle_id, instance_id, {', '.join(LEGACY_TRACKED)}, load_dt FROM legacy_enrollment),
l AS (SELECT *, lag(({', '.join(LEGACY_TRACKED)})) OVER (PARTITION BY vehicle_id, instance_id ORDER BY load_dt, {_NF}) AS prev FROM r),
v AS (SELECT * EXCLUDE (prev) FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM ({', '.join(LEGACY_TRACKED)}))
SELECT vehicle_id, instance_id, load_dt AS eff_date, {', '.join(LEGACY_TRACKED)},
  coalesce(lead(load_dt) OVER w, DATE '9999-12-31') AS exp_date,
  CASE WHEN lead(load_dt) OVER w IS NULL THEN 'Y' ELSE 'N' END AS current_flag
FROM v WINDOW w AS (PARTITION BY vehicle_id, instance_id ORDER BY load_dt, {_NF})
"""


# ---------------------------------------------------------------- nested enrollment messages

AUTO_ENROLLMENT_DDL = (
    "vehicle STRUCT<vin: STRING>, device STRUCT<id: STRING>, vendor STRING, state STRING, eventTime BIGINT, "
    "programs ARRAY<STRUCT<collectionId: STRING, programStatus: STRING, collectionStatus: STRING, programType: STRING, "
    "effectiveDate: STRING, term: STRUCT<begin: STRING, end: STRING>>>"
)
UNBOUNDED_BEGIN = "1000-01-01"


def flatten_auto_enrollment(messages: DataFrame) -> DataFrame:
    """Vehicle enrollment messages to one row per program. Absent term dates
    become sentinels (1000-01-01, 9999-12-31); a term beginning after it ends
    is dropped. A message without programs keeps one row of null program fields."""
    from fleetlake.functions.columns import from_epoch_millis, unwrap_payload

    doc = F.from_json(unwrap_payload(F.col("value")), AUTO_ENROLLMENT_DDL)
    m = messages.select("topic", "partition", "offset", doc.alias("d"))
    p = m.select("topic", "partition", "offset", "d", F.explode_outer("d.programs").alias("p"))
    begin = F.coalesce(F.try_to_date(F.col("p.term.begin")), date_lit(UNBOUNDED_BEGIN))
    end = F.coalesce(F.try_to_date(F.col("p.term.end")), date_lit(OPEN_HISTORY_DATE))
    out = p.select(
        "topic", "partition", "offset",
        F.trim("d.vehicle.vin").alias("vehicle_id"),
        F.col("d.device.id").alias("device_id"),
        F.col("d.vendor").alias("vendor"),
        F.col("d.state").alias("state"),
        from_epoch_millis(F.col("d.eventTime")).alias("event_ts"),
        F.col("p.collectionId").alias("collection_id"),
        F.col("p.programStatus").alias("program_status"),
        F.col("p.collectionStatus").alias("collection_status"),
        F.col("p.programType").alias("program_type"),
        F.try_to_date(F.col("p.effectiveDate")).alias("effective_date"),
        begin.alias("term_begin"),
        end.alias("term_end"),
    )
    return out.where(F.col("term_begin") <= F.col("term_end"))
