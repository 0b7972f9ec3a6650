"""Incremental device timelines, folded micro-batch by micro-batch.

Three stored tables lie below one folder, each in small buckets by key:

* ``trips`` and ``events`` - the newest delivery of every trip and device event;
* ``timeline`` - the timeline, with the item that each of its rows comes from.

A batch first finds which of its trips and events change at all. Only their
vehicles, old and new, get a new timeline, and only the buckets that hold them
are rewritten. A stored row depends on the set of deliveries and not on their
order, so the final timeline equals the batch timeline over all input whatever
the batch boundaries, and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.columns import ts_text, vehicle_key
from fleetlake.operators.buckets import BucketTable
from fleetlake.plans.timeline import (
    DEVICE_EVENT_COLUMNS,
    STATUS_COLUMNS,
    TIMELINE_COLUMNS,
    build_timeline,
    dedup_device_events,
    device_status_events,
    newest_trip_rows,
    trip_status_events,
)

TRIP_COLUMNS = ["trip_id", "source", "vehicle_id", "enrolled_vehicle_id", "device_serial", "trip_start", "trip_end", "load_hr_ts"]
EVENT_KEY = ["event_set_id", "event_type", "start_ts"]
BUCKET_ROWS = 1_000_000

TRIPS = (
    "trip_id STRING, source STRING, vehicle_id STRING, enrolled_vehicle_id STRING, device_serial STRING, "
    "trip_start STRING, trip_end STRING, load_hr_ts TIMESTAMP"
)
EVENTS = (
    "event_set_id STRING, event_type STRING, start_ts TIMESTAMP, vehicle_id STRING, device_id STRING, source STRING, "
    "end_ts TIMESTAMP, latitude DOUBLE, longitude DOUBLE, reference_value DOUBLE, load_hr_ts TIMESTAMP"
)
TIMELINE = (
    "vehicle_id STRING, fingerprint STRING, device_id STRING, source STRING, event_type STRING, connected_in STRING, "
    "effective_ts TIMESTAMP, last_activity_ts TIMESTAMP, expiry_ts TIMESTAMP, unavailable_in STRING, "
    "event_set_id STRING, item STRING"
)


def trip_items(trips: DataFrame) -> DataFrame:
    """Status events of distinct trips, each with its ``item``."""
    vehicle = vehicle_key(F.coalesce("enrolled_vehicle_id", "vehicle_id"))
    named = trips.select(F.md5(F.concat(vehicle, "trip_id")).alias("fingerprint"), F.concat(F.lit("T|"), "trip_id").alias("item"))
    return trip_status_events(trips).join(named, "fingerprint").select(*STATUS_COLUMNS, "item")


def event_items(events: DataFrame) -> DataFrame:
    """Status events of distinct device events, each with its ``item``."""
    item = F.concat_ws("|", F.lit("E"), "event_set_id", "event_type", ts_text(F.col("start_ts")))
    return device_status_events(events).withColumn("item", item).select(*STATUS_COLUMNS, "item")


def unlike(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that ``b`` does not hold."""
    return a.subtract(b.select(*a.columns))


class DeviceStatusStore:
    """The stored state of incremental device timelines."""

    def __init__(self, spark: SparkSession, root: str, as_of: str, bucket_rows: int = BUCKET_ROWS):
        self.spark, self.as_of = spark, as_of
        tables = {"trips": (TRIPS, ["trip_id"]), "events": (EVENTS, EVENT_KEY), "timeline": (TIMELINE, ["vehicle_id"])}
        self.tables = {
            name: BucketTable(spark, f"{root.rstrip('/')}/{name}", StructType.fromDDL(ddl), key, bucket_rows)
            for name, (ddl, key) in tables.items()
        }

    def fold(self, trips: DataFrame | None, events: DataFrame | None, batch_id: int) -> None:
        """Fold one batch of trip summary rows and device event rows into the store."""
        changes = []
        if trips is not None:
            rows = trips.select(*TRIP_COLUMNS).where(F.col("trip_id").isNotNull())
            changes.append(self._newest("trips", rows, lambda df: newest_trip_rows(df, ["trip_id"]), trip_items, batch_id))
        if events is not None:
            rows = events.select(*DEVICE_EVENT_COLUMNS)
            changes.append(self._newest("events", rows, dedup_device_events, event_items, batch_id))
        if not changes:
            return
        gone, new = changes[0]
        for more_gone, more_new in changes[1:]:
            gone, new = gone.unionByName(more_gone), new.unionByName(more_new)
        gone, new = gone.checkpoint(), new.checkpoint()
        vehicles = gone.select("vehicle_id").union(new.select("vehicle_id")).distinct()

        def change(stored: DataFrame) -> DataFrame:
            others = stored.join(vehicles, "vehicle_id", "left_anti")
            status = stored.join(vehicles, "vehicle_id", "left_semi").join(gone.select("item"), "item", "left_anti")
            status = status.withColumnsRenamed({"effective_ts": "start_ts", "last_activity_ts": "end_ts"})
            status = status.select(*STATUS_COLUMNS, "item").unionByName(new)
            return others.unionByName(build_timeline(status, self.as_of, keep=["event_set_id", "item"]))

        self.tables["timeline"].merge(batch_id, vehicles, change)

    def _newest(
        self, name: str, rows: DataFrame, newest: Callable[[DataFrame], DataFrame], items: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Store the newest delivery of each key; returns the status events that this removes and adds."""
        table = self.tables[name]
        stored = table.read(rows, batch_id).select(*rows.columns).checkpoint()
        after = newest(stored.unionByName(rows)).select(*rows.columns)
        changed = unlike(after, stored).checkpoint()
        same = [stored[k].eqNullSafe(changed[k]) for k in table.key]
        replaced = stored.join(changed, same, "left_semi")

        def change(held: DataFrame) -> DataFrame:
            return held.join(changed, [held[k].eqNullSafe(changed[k]) for k in table.key], "left_anti").unionByName(changed.select(*held.columns))

        table.merge(batch_id, changed, change)
        return items(replaced), items(changed)

    def timeline(self) -> DataFrame:
        return self.tables["timeline"].read().select(*TIMELINE_COLUMNS)


# -- streaming driver ----------------------------------------------------

def run_device_status_stream(
    spark: SparkSession, trips_dir: str, events_dir: str, store_root: str, checkpoint: str, as_of: str,
    files_per_batch: int = 4,
) -> DeviceStatusStore:
    """Fold the trip and device-event change logs (Parquet folders) into the
    store, a few files per micro-batch, until everything available is in."""
    store = DeviceStatusStore(spark, store_root, as_of)
    t = spark.readStream.schema(TRIPS).option("maxFilesPerTrigger", files_per_batch).parquet(trips_dir)
    e = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", files_per_batch).parquet(events_dir)
    u = t.withColumn("_kind", F.lit("trip")).unionByName(e.withColumn("_kind", F.lit("event")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            trips = b.where(F.col("_kind") == "trip")
            events = b.where(F.col("_kind") == "event")
            store.fold(trips if trips.limit(1).count() else None, events if events.limit(1).count() else None, batch_id)
        finally:
            b.unpersist()

    q = u.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return store
