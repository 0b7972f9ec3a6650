"""Ingestion of the landing area: every delivered file goes through the jobs its
path routes it to, into stage, raw, error and log tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlake import session
from fleetlake.plans.landing import ASSIST_SOURCE, HOME_REQUIRED, LANDING_ROUTES, assist_rows, explode_records, leak_events
from fleetlake.sources.files import table_stream
from fleetlake.streaming.routed import RoutedJob, ingest_file_rows

ASSIST_REQUIRED = {
    "totals": ["vin"],
    "trips": ["vin", "trip_id"],
    "events": ["vin", "event_id"],
    "points": ["vin", "trip_id"],
    "odometer": ["vin", "trip_id"],
}


def landing_jobs() -> list[RoutedJob]:
    """The jobs of all landing feeds: home-sensor reports, leak events and driver-assistance files."""
    home = [
        RoutedJob(f"home_{report}", LANDING_ROUTES[f"home_{report}"], partial(explode_records, report=report), required, "HOME")
        for report, required in HOME_REQUIRED.items()
    ]
    leak = RoutedJob("leak_events", LANDING_ROUTES["leak_events"], leak_events, ["partner_reference", "device_id"], "LEAK")
    assist = [
        RoutedJob(f"assist_{kind}", LANDING_ROUTES[f"assist_{kind}"], partial(assist_rows, kind=kind), required, ASSIST_SOURCE)
        for kind, required in ASSIST_REQUIRED.items()
    ]
    return [*home, leak, *assist]


def ingest_landing_files_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Files read and processed and rows loaded by each job, one row per job and batch.

    Below ``target``, every job has a stage, a raw and an error table, and files
    that no job takes are listed in ``quarantine``. A later run with the same
    ``target`` takes new files only.
    """
    target = target or session.fresh_path(spark, "landing_tables")
    schema = session.table(spark, tables_dir, "landing_files").schema
    files = table_stream(spark, f"{tables_dir.rstrip('/')}/landing_files.parquet", schema)
    ingest_file_rows(files, landing_jobs(), target, f"{target}_checkpoint")
    return spark.read.parquet(f"{target}/batch_log").drop("load")
