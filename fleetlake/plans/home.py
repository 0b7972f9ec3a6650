"""Home sensor devices: the newest status of each device with its milestone
dates, and the same summary under the legacy consumer column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.operators.aggregates import first_milestones
from fleetlake.sources.sinks import write_and_read

GROUP = ["device_id", "policy_id", "member_id", "collection_id"]
# Status order of a device's life, used to break same-day ties (later wins).
STATUS_ORDER = ["SHIPPED", "INSTALLED", "ACTIVE", "INACTIVE", "RETURNED"]
PAYLOAD = ["status", "first_status_date", "last_status_date", "quote_user_id", "src_sys_cd", "load_dt"]


def status_rank(col: F.Column) -> F.Column:
    """Position of a status in a device's life (0 when unknown)."""
    expr = F.lit(0)
    for i, s in enumerate(STATUS_ORDER, start=1):
        expr = F.when(col == s, F.lit(i)).otherwise(expr)
    return expr


def home_device_summary(status: DataFrame) -> DataFrame:
    """One row per device group (nulls match nulls) in a single aggregation pass:
    the newest status row and the first shipped, installed and active dates."""
    newest = F.max(
        F.struct(
            F.col("last_status_date"), F.col("load_dt").alias("_load"), status_rank(F.col("status")).alias("_rank"),
            F.col("first_status_date").alias("_first"), F.col("quote_user_id").alias("_quote"),
            F.col("src_sys_cd").alias("_src"), *[F.col(c) for c in PAYLOAD if c != "last_status_date"],
        )
    ).alias("_n")
    g = status.groupBy(*GROUP).agg(
        newest,
        *first_milestones("last_status_date", "status", {"SHIPPED": "shipped_date", "INSTALLED": "installed_date", "ACTIVE": "activation_date"}),
    )
    return g.select(
        *GROUP,
        *[F.col(f"_n.{c}").alias(c) for c in PAYLOAD],
        "shipped_date",
        "installed_date",
        "activation_date",
        F.when(F.col("_n.status") == "ACTIVE", F.lit("1")).otherwise(F.lit("0")).alias("connected_in"),
        F.when(F.col("_n.status") == "INACTIVE", F.lit("1")).otherwise(F.lit("0")).alias("unavailable_in"),
    )


def home_device_view(summary: DataFrame, view_name: str | None = None) -> DataFrame:
    """The summary under legacy names; the member id is whichever of the two
    ids is set, and null when both or neither are."""
    member = F.when(F.col("member_id").isNull() & F.col("collection_id").isNotNull(), F.col("collection_id")).when(
        F.col("collection_id").isNull() & F.col("member_id").isNotNull(), F.col("member_id")
    )
    out = summary.select(
        F.col("policy_id").alias("policyNumber"),
        F.col("device_id").alias("deviceId"),
        member.alias("partnerMemberId"),
        F.col("status").alias("deviceStatus"),
        "shipped_date",
        F.col("activation_date").alias("Activation_date"),
        "installed_date",
        F.col("load_dt").alias("load_date"),
        "quote_user_id",
    )
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def home_device_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device summary, overwriting the summary table."""
    df = home_device_summary(session.table(spark, tables_dir, "home_device_status"))
    return write_and_read(df, session.fresh_path(spark, "home_device_summary"))


def home_device_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home device summary under the legacy consumer column names, as a temporary view."""
    return home_device_view(home_device_summary(session.table(spark, tables_dir, "home_device_status")), "home_device_view")


_RANK = "CASE status " + " ".join(f"WHEN '{s}' THEN {i}" for i, s in enumerate(STATUS_ORDER, start=1)) + " ELSE 0 END"

HOME_DEVICE_SUMMARY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY device_id, policy_id, member_id, collection_id
  ORDER BY last_status_date DESC NULLS LAST, load_dt DESC NULLS LAST, {_RANK} DESC, first_status_date DESC NULLS LAST,
           quote_user_id DESC NULLS LAST, src_sys_cd DESC NULLS LAST) AS rn FROM home_device_status),
m AS (SELECT device_id, policy_id, member_id, collection_id,
  min(last_status_date) FILTER (WHERE status = 'SHIPPED') AS shipped_date,
  min(last_status_date) FILTER (WHERE status = 'INSTALLED') AS installed_date,
  min(last_status_date) FILTER (WHERE status = 'ACTIVE') AS activation_date
  FROM home_device_status GROUP BY ALL)
SELECT r.device_id, r.policy_id, r.member_id, r.collection_id, r.status, r.first_status_date, r.last_status_date,
  r.quote_user_id, r.src_sys_cd, r.load_dt, m.shipped_date, m.installed_date, m.activation_date,
  CASE WHEN r.status = 'ACTIVE' THEN '1' ELSE '0' END AS connected_in,
  CASE WHEN r.status = 'INACTIVE' THEN '1' ELSE '0' END AS unavailable_in
FROM r JOIN m ON r.device_id IS NOT DISTINCT FROM m.device_id AND r.policy_id IS NOT DISTINCT FROM m.policy_id
  AND r.member_id IS NOT DISTINCT FROM m.member_id AND r.collection_id IS NOT DISTINCT FROM m.collection_id
WHERE rn = 1
"""

HOME_DEVICE_VIEW_SQL = f"""
SELECT policy_id AS policyNumber, device_id AS deviceId,
  CASE WHEN member_id IS NULL AND collection_id IS NOT NULL THEN collection_id
       WHEN collection_id IS NULL AND member_id IS NOT NULL THEN member_id END AS partnerMemberId,
  status AS deviceStatus, shipped_date, activation_date AS Activation_date, installed_date, load_dt AS load_date, quote_user_id
FROM ({HOME_DEVICE_SUMMARY_SQL})
"""
