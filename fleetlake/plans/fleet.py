"""Fleet trips, known only by account and car, and the vehicles behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import NOKEY, OPEN_EXPIRY_TS, strict_vin, ts_lit
from fleetlake.operators.windows import drop_unchanged, latest_by_aggregate, validity_intervals

PAIR = ["account_key", "car_key"]


def fleet_mappings(xref: DataFrame) -> DataFrame:
    """Which vehicle an account and car stood for, and from when to when.

    The cross-reference is delivered again and again. Of several mappings of a
    pair in one load hour, one with an enrolled vehicle wins, then the larger
    ids. A delivery that repeats the vehicle before it changes nothing. Rows
    without an account or a car map nothing.
    """
    rows = xref.where(F.col("account_key").isNotNull() & F.col("car_key").isNotNull()).select(
        *PAIR, "load_hr_ts", strict_vin(F.col("enrolled_vin")).alias("enrolled"), strict_vin(F.col("reported_vin")).alias("detected")
    )
    hourly = latest_by_aggregate(rows, [*PAIR, "load_hr_ts"], ["enrolled", "detected"], ["enrolled", "detected"])
    named = hourly.select(*PAIR, F.col("load_hr_ts").alias("valid_from"), F.coalesce("enrolled", "detected", F.lit(NOKEY)).alias("vehicle_id"))
    changes = drop_unchanged(named, PAIR, ["valid_from"], ["vehicle_id"])
    return validity_intervals(changes, PAIR, "valid_from", "valid_to", ts_lit(OPEN_EXPIRY_TS), "current_flag")


def resolve_fleet_vehicles(trips: DataFrame, xref: DataFrame) -> DataFrame:
    """Every fleet trip row with the vehicle of its pair's newest mapping.

    ``vehicle_id`` is NOKEY where the pair has no mapping or none with a usable
    id. ``vehicle_id_then`` is the vehicle mapped when the trip was loaded, or
    null before the first mapping; it tells trips whose car has changed hands.
    """
    mappings = fleet_mappings(xref)
    newest = mappings.where("current_flag = 'Y'").select(*PAIR, "vehicle_id")
    then = mappings.select(*[F.col(c).alias(f"_{c}") for c in PAIR], F.col("vehicle_id").alias("vehicle_id_then"), "valid_from", "valid_to")
    rows = trips.select("trip_id", "source", *PAIR, "start_ts", "load_hr_ts").join(newest, PAIR, "left")
    loaded = (
        (F.col("account_key") == F.col("_account_key"))
        & (F.col("car_key") == F.col("_car_key"))
        & (F.col("load_hr_ts") >= F.col("valid_from"))
        & (F.col("load_hr_ts") < F.col("valid_to"))
    )
    return rows.join(then, loaded, "left").select(
        "trip_id", "source", *PAIR, "start_ts", "load_hr_ts", F.coalesce("vehicle_id", F.lit(NOKEY)).alias("vehicle_id"), "vehicle_id_then"
    )


def resolve_fleet_vehicles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet trips with the vehicle of the newest account-and-car mapping."""
    return resolve_fleet_vehicles(session.table(spark, tables_dir, "fleet_trips"), session.table(spark, tables_dir, "fleet_xref"))


RESOLVE_FLEET_VEHICLES_SQL = """
WITH x AS (SELECT account_key, car_key, load_hr_ts,
    CASE WHEN regexp_full_match(upper(trim(enrolled_vin)), '[A-Z0-9]{17}') AND NOT regexp_full_match(trim(enrolled_vin), '0+') THEN upper(trim(enrolled_vin)) END AS e,
    CASE WHEN regexp_full_match(upper(trim(reported_vin)), '[A-Z0-9]{17}') AND NOT regexp_full_match(trim(reported_vin), '0+') THEN upper(trim(reported_vin)) END AS d
  FROM fleet_xref WHERE account_key IS NOT NULL AND car_key IS NOT NULL),
h AS (SELECT account_key, car_key, load_hr_ts, coalesce(e, d, 'NOKEY') AS v FROM (SELECT *, row_number() OVER (
    PARTITION BY account_key, car_key, load_hr_ts ORDER BY e DESC NULLS LAST, d DESC NULLS LAST) AS rn FROM x) WHERE rn = 1)
SELECT trip_id, source, account_key, car_key, start_ts, load_hr_ts,
  coalesce((SELECT arg_max(v, h.load_hr_ts) FROM h WHERE h.account_key = t.account_key AND h.car_key = t.car_key), 'NOKEY') AS vehicle_id,
  (SELECT arg_max(v, h.load_hr_ts) FROM h WHERE h.account_key = t.account_key AND h.car_key = t.car_key AND h.load_hr_ts <= t.load_hr_ts) AS vehicle_id_then
FROM fleet_trips t
"""
