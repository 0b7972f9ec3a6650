"""Table maintenance: conditional updates and deletes that rewrite only the
partitions they touch, partition-scoped de-duplication, re-partitioning,
compaction of small files and Z-order clustering.

The jobs work on stand-in copies of the feed tables that they write
themselves, partitioned the way the production tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import ts_lit
from fleetlake.operators.tables import (
    PartitionedTable,
    cluster,
    compact,
    delete_matching,
    equal_depth,
    purge_duplicates,
    update_where,
)
from fleetlake.operators.windows import ranked_ids

POINT_COLUMNS = ["trip_id", "source", "utc_time", "miles", "load_hr_ts"]
# Scope of the point de-duplication: March 2024 loads.
PURGE_SCOPE = ("2024-03-01 00:00:00", "2024-04-01 00:00:00")
# Copies of a point that agree in load, miles and speed are told apart by these.
POINT_TIES = ["vehicle_id", "device_id", "source", "tzo", "latitude", "longitude", "too_gappy", "hard_brake", "hard_accel",
              "driving", "idle", "stopped", "night", "plausible"]
SNAPSHOT_RETENTION_DAYS = 7
# Size of a file of a clustered table. One task sorts the rows of a file, which
# take many times the file's size in memory.
FILE_BYTES = 32 * 1024 * 1024


def _points_by_day(
    spark: SparkSession, tables_dir: str, name: str, files_per_partition: int | None = None, by_source: bool = True
) -> PartitionedTable:
    points = session.table(spark, tables_dir, "trip_points").withColumn("load_date", F.to_date("load_hr_ts"))
    cols = ["source", "load_date"] if by_source else ["load_date"]
    return PartitionedTable.create(points, session.fresh_path(spark, name), cols, files_per_partition)


def fill_missing_event_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events without an end time end at their start; only partitions holding such rows are rewritten."""
    events = session.table(spark, tables_dir, "device_events")
    cols = events.columns
    t = PartitionedTable.create(events.withColumn("load_date", F.to_date("load_hr_ts")), session.fresh_path(spark, "device_events"), ["load_date"])
    changed = t.read().where(F.col("end_ts").isNull())
    t.rewrite(changed, lambda part: update_where(part, F.col("end_ts").isNull(), {"end_ts": F.col("start_ts")}))
    return t.read().select(*cols)


def delete_orphan_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points whose trip has no summary from the same source are deleted; only
    partitions holding such points are rewritten."""
    t = _points_by_day(spark, tables_dir, "trip_points_orphans", by_source=False)
    summaries = session.table(spark, tables_dir, "trip_summaries").select("trip_id", "source")
    orphans = delete_matching(t.read(), summaries, ["trip_id", "source"])
    t.rewrite(orphans, lambda part: delete_matching(part, summaries, ["trip_id", "source"], keep_matching=True))
    return t.read().select(*POINT_COLUMNS)


def delete_old_snapshots_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Drop whole legacy snapshot partitions seven or more days older than as_of."""
    at = session.as_of(spark, as_of)
    legacy = session.table(spark, tables_dir, "legacy_enrollment")
    t = PartitionedTable.create(legacy, session.fresh_path(spark, "legacy_enrollment"), ["load_dt"])
    old = t.read().select("load_dt").distinct().where(
        F.datediff(F.to_date(ts_lit(at)), F.col("load_dt")) >= SNAPSHOT_RETENTION_DAYS
    )
    t.drop_partitions(old)
    return t.read().select(*legacy.columns)


def purge_duplicate_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the newest copy of each point within March loads; other loads are untouched."""
    t = _points_by_day(spark, tables_dir, "trip_points_purge", by_source=False)
    lo, hi = (ts_lit(v) for v in PURGE_SCOPE)
    scope = (F.col("load_hr_ts") >= lo) & (F.col("load_hr_ts") < hi)
    order = [F.col("load_hr_ts").desc_nulls_last(), F.col("miles").desc_nulls_last(), F.col("speed").desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in POINT_TIES]
    t.rewrite(t.read().where(scope), lambda part: purge_duplicates(part, ["trip_id", "utc_time"], order, scope))
    return t.read().drop("load_date")


def repartition_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy of the point table partitioned by source and load date."""
    t = _points_by_day(spark, tables_dir, "trip_points_by_day")
    return t.read().select(*POINT_COLUMNS, "load_date")


def compact_partitions_job(spark: SparkSession, tables_dir: str, as_of: str | None = None, expression: str | None = None) -> DataFrame:
    """Compact yesterday's partitions (or those an expression selects) of a
    point table written with many small files; other partitions keep their files."""
    at = session.as_of(spark, as_of)
    t = _points_by_day(spark, tables_dir, "trip_points_small_files", files_per_partition=3)
    selected = F.expr(expression) if expression else F.col("load_date") == F.date_sub(F.to_date(ts_lit(at)), 1)
    compact(t, selected)
    return t.read().select(*POINT_COLUMNS)


def files_for(df: DataFrame, file_bytes: int = FILE_BYTES, least: int = 8) -> int:
    """How many files of about ``file_bytes`` a table read from storage fills, ``least`` at least."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(least, -(-size // file_bytes))


def z_order_points(points: DataFrame, path: str, files: int) -> None:
    """Write points in Z-order on (vehicle, time), both by their share of rows.

    Quantiles of both columns turn values into equally filled steps, so a busy
    vehicle or a busy week takes as much of the order as it has rows.
    """
    ranks = ranked_ids(points, "vehicle_id", 0).withColumnRenamed("seq", "_vrank")
    ranked = points.join(ranks, "vehicle_id", "left").withColumn("_second", F.unix_seconds("utc_time"))
    vehicle = equal_depth(ranked, "_vrank")
    keyed = ranked.withColumns({"_v": vehicle, "_t": equal_depth(ranked, "_second")}).drop("_vrank", "_second")
    cluster(keyed, path, [F.col("_v"), F.col("_t")], files)


def cluster_points_job(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    """Point table rewritten in Z-order on vehicle and time."""
    points = session.table(spark, tables_dir, "trip_points")
    path = session.fresh_path(spark, "trip_points_zorder")
    z_order_points(points, path, files or files_for(points))
    return spark.read.parquet(path).select("trip_id", "vehicle_id", "utc_time", "miles", "load_hr_ts")


# ---------------------------------------------------------------- reference SQL

FILL_MISSING_EVENT_END_SQL = "SELECT * REPLACE (coalesce(end_ts, start_ts) AS end_ts) FROM device_events"

DELETE_ORPHAN_POINTS_SQL = """
SELECT trip_id, source, utc_time, miles, load_hr_ts FROM trip_points p
WHERE EXISTS (SELECT 1 FROM trip_summaries s WHERE s.trip_id = p.trip_id AND s.source = p.source)
"""

DELETE_OLD_SNAPSHOTS_SQL = f"""
SELECT * FROM legacy_enrollment WHERE load_dt IS NULL OR DATE '{session.DEFAULT_AS_OF[:10]}' - load_dt < {SNAPSHOT_RETENTION_DAYS}
"""

PURGE_DUPLICATE_POINTS_SQL = f"""
SELECT * FROM (
WITH s AS (SELECT * FROM trip_points WHERE timezone('UTC', load_hr_ts) >= TIMESTAMP '{PURGE_SCOPE[0]}' AND timezone('UTC', load_hr_ts) < TIMESTAMP '{PURGE_SCOPE[1]}'),
k AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, utc_time ORDER BY load_hr_ts DESC NULLS LAST,
  miles DESC NULLS LAST, speed DESC NULLS LAST, {', '.join(c + ' DESC NULLS LAST' for c in POINT_TIES)}) AS rn FROM s) WHERE rn = 1)
SELECT * FROM k
UNION ALL
SELECT * FROM trip_points WHERE NOT (timezone('UTC', load_hr_ts) >= TIMESTAMP '{PURGE_SCOPE[0]}' AND timezone('UTC', load_hr_ts) < TIMESTAMP '{PURGE_SCOPE[1]}'))
"""

REPARTITION_POINTS_SQL = "SELECT trip_id, source, utc_time, miles, load_hr_ts, CAST(timezone('UTC', load_hr_ts) AS DATE) AS load_date FROM trip_points"

COMPACT_PARTITIONS_SQL = "SELECT trip_id, source, utc_time, miles, load_hr_ts FROM trip_points"

CLUSTER_POINTS_SQL = "SELECT trip_id, vehicle_id, utc_time, miles, load_hr_ts FROM trip_points"
