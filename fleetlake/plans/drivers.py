"""Driver profiles, badges and anomalies from the phone app's daily files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.operators.tables import PartitionedTable

FEEDS = ["profile", "badge", "anomaly"]
GENERIC_SOURCE = "MOBILE"
TIMES = {"awarded_at": "awarded_ts", "device_time": "device_ts", "server_time": "server_ts"}
COLUMNS = [
    "feed", "driver_id", "email", "user_name", "state", "badge_name", "badge_progress", "awarded_ts", "device_id",
    "anomaly_type", "device_ts", "server_ts", "program_id", "source", "load_dt",
]
BUSINESS = COLUMNS[:-1]


def harmonize_driver_feeds(reports: DataFrame) -> DataFrame:
    """Each distinct row of the three feeds once, with the date of the delivery that brought it first.

    An unknown source becomes the generic one; unreadable times become null.
    """
    known = reports.where(F.col("feed").isin(FEEDS))
    source = F.when(F.col("source").isNull() | (F.col("source") == "@"), GENERIC_SOURCE).otherwise(F.col("source"))
    rows = known.withColumns({"source": source, **{new: F.try_to_timestamp(F.col(old)) for old, new in TIMES.items()}})
    return rows.groupBy(*BUSINESS).agg(F.min("load_dt").alias("load_dt"))


def replace_generic_sources(rows: DataFrame) -> DataFrame:
    """Rows of the generic source take their driver's first specific source and program.

    Rows that this makes equal but for the load date become one with the newest date.
    """
    generic = F.col("source") == GENERIC_SOURCE
    order = F.struct("load_dt", "source", F.isnull("program_id").alias("last"), "program_id")
    # Rows without a load date come last.
    first = rows.where(~generic).groupBy("feed", "driver_id").agg(
        F.coalesce(F.min(F.when(F.col("load_dt").isNotNull(), order)), F.min(order)).alias("first")
    )
    joined = rows.join(first, ["feed", "driver_id"], "left")
    found = generic & F.col("first").isNotNull()
    updated = joined.withColumns(
        {
            "source": F.when(found, F.col("first.source")).otherwise(F.col("source")),
            "program_id": F.when(found, F.col("first.program_id")).otherwise(F.col("program_id")),
        }
    )
    return updated.groupBy(*BUSINESS).agg(F.max("load_dt").alias("load_dt"))


def _stored(spark: SparkSession, tables_dir: str) -> PartitionedTable:
    rows = harmonize_driver_feeds(session.table(spark, tables_dir, "driver_reports"))
    return PartitionedTable.create(rows, session.fresh_path(spark, "driver_feeds"), ["feed", "source", "load_dt"])


def harmonize_driver_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct driver rows, stored in one folder for each feed, by source and load date."""
    return _stored(spark, tables_dir).read().select(*COLUMNS)


def replace_generic_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored driver rows with specific sources; only partitions that change are rewritten."""
    table = _stored(spark, tables_dir)
    before = table.read().select(*COLUMNS)
    after = replace_generic_sources(before).select(*COLUMNS).checkpoint()
    changed = table.touched(before.subtract(after).unionByName(after.subtract(before))).checkpoint()
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"c.{c}")) for c in table.partition_by]
    table.replace_touched(changed, after.alias("a").join(changed.alias("c"), same, "left_semi"))
    return table.read().select(*COLUMNS)


# ---------------------------------------------------------------- reference SQL

_BUSINESS = ", ".join(BUSINESS)

HARMONIZE_DRIVER_FEEDS_SQL = f"""
SELECT {_BUSINESS}, min(load_dt) AS load_dt FROM (
  SELECT * REPLACE (CASE WHEN source IS NULL OR source = '@' THEN 'MOBILE' ELSE source END AS source),
    try_cast(awarded_at AS TIMESTAMPTZ) AS awarded_ts, try_cast(device_time AS TIMESTAMPTZ) AS device_ts,
    try_cast(server_time AS TIMESTAMPTZ) AS server_ts
  FROM driver_reports WHERE feed IN ('profile', 'badge', 'anomaly')) GROUP BY ALL
"""

REPLACE_GENERIC_SOURCES_SQL = f"""
WITH h AS ({HARMONIZE_DRIVER_FEEDS_SQL}),
s AS (SELECT feed, driver_id, source AS new_source, program_id AS new_program FROM h WHERE source <> 'MOBILE'
  QUALIFY row_number() OVER (PARTITION BY feed, driver_id ORDER BY load_dt NULLS LAST, source, program_id NULLS LAST) = 1)
SELECT {_BUSINESS}, max(load_dt) AS load_dt FROM (
  SELECT h.* REPLACE (CASE WHEN source = 'MOBILE' AND new_source IS NOT NULL THEN new_source ELSE source END AS source,
    CASE WHEN source = 'MOBILE' AND new_source IS NOT NULL THEN new_program ELSE program_id END AS program_id)
  FROM h LEFT JOIN s USING (feed, driver_id)) GROUP BY ALL
"""
