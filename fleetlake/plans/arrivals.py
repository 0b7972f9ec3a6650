"""Daily arrival check: on which dates a feed delivered nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import date_lit, ts_lit
from fleetlake.sources.sinks import write_and_read

# The column of each table that names its feeds.
FEEDS = {
    "trip_points": "source",
    "trip_summaries": "source",
    "device_events": "source",
    "fleet_trips": "source",
    "home_device_status": "src_sys_cd",
    "driver_reports": "feed",
}
FIRST_DAY = "2024-01-01"


def arrival_dates(table: DataFrame, name: str, feed: str) -> DataFrame:
    """Distinct (table_name, feed, load_date); a feed without any date has a null one."""
    day = F.col("load_dt") if "load_dt" in table.columns else F.to_date("load_hr_ts")
    rows = table.where(F.col(feed).isNotNull())
    return rows.select(F.lit(name).alias("table_name"), F.col(feed).alias("feed"), day.alias("load_date")).distinct()


def missing_deliveries(arrivals: DataFrame, first: str, as_of: str) -> DataFrame:
    """One row per feed and date from ``first`` to the day before ``as_of`` without an arrival.

    ``last_load_date`` is the feed's newest arrival before it.
    """
    feed = ["table_name", "feed"]
    days = F.explode(F.sequence(date_lit(first), F.date_sub(F.to_date(ts_lit(as_of)), 1))).alias("load_date")
    expected = arrivals.select(*feed).distinct().select(*feed, days, F.lit(False).alias("arrived"))
    both = expected.unionByName(arrivals.where(F.col("load_date").isNotNull()).withColumn("arrived", F.lit(True)))
    dates = both.groupBy(*feed, "load_date").agg(F.max("arrived").alias("arrived"), F.count_if(~F.col("arrived")).alias("due"))
    before = Window.partitionBy(*feed).orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.withColumn("last_load_date", F.max(F.when(F.col("arrived"), F.col("load_date"))).over(before))
    return dates.where((F.col("due") > 0) & ~F.col("arrived")).select(*feed, "load_date", "last_load_date")


def missing_deliveries_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Dates without a delivery for every feed of six tables, appended to the exception table."""
    arrivals = reduce(DataFrame.unionByName, (arrival_dates(session.table(spark, tables_dir, t), t, c) for t, c in FEEDS.items()))
    found = missing_deliveries(arrivals, FIRST_DAY, session.as_of(spark, as_of))
    return write_and_read(found, session.fresh_path(spark, "arrival_exceptions"), mode="append")


def _feed_sql(table: str, feed: str) -> str:
    day = "CAST(timezone('UTC', load_hr_ts) AS DATE)" if table in ("trip_points", "device_events") else "load_dt"
    return f"SELECT DISTINCT '{table}' AS table_name, {feed} AS feed, {day} AS d FROM {table} WHERE {feed} IS NOT NULL"


MISSING_DELIVERIES_SQL = f"""
WITH a AS ({" UNION ALL ".join(_feed_sql(t, c) for t, c in FEEDS.items())}),
e AS (SELECT table_name, feed, CAST(d AS DATE) AS load_date FROM (SELECT DISTINCT table_name, feed FROM a),
      generate_series(DATE '{FIRST_DAY}', DATE '{session.DEFAULT_AS_OF[:10]}' - 1, INTERVAL 1 DAY) AS s(d))
SELECT table_name, feed, load_date,
  (SELECT max(d) FROM a WHERE a.table_name = e.table_name AND a.feed = e.feed AND a.d < e.load_date) AS last_load_date
FROM e WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.table_name = e.table_name AND a.feed = e.feed AND a.d = e.load_date)
"""
