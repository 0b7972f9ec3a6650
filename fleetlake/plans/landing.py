"""Landing-area feeds: routing delivered files to jobs, home-sensor report
envelopes, leak-detector events and the weekly driver-assistance CSV files
with their audit.

The jobs work on file rows (file_path, modified_ts, length, content) - the
shape ``spark.read.text(..., wholetext=True)`` gives with the file metadata -
so the same code runs on a landing folder or on a table of landed files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.columns import ts_lit, week_anchor
from fleetlake.operators import quality
from fleetlake.operators.windows import latest_per_key
from fleetlake.sources.files import delimited_records
from fleetlake.sources.sinks import export_csv, write_and_read

# Job routes: a case-insensitive pattern anchored at the end of the path; a
# leading '~' negates it. A file may match several jobs.
LANDING_ROUTES = {
    "home_shipments": r"home/shipments/[^/]*\.json",
    "home_events": r"home/events/[^/]*\.json",
    "home_sensors": r"home/sensors/[^/]*\.json",
    "home_health": r"home/health/[^/]*\.json",
    "home_live_systems": r"home/live_systems/[^/]*\.json",
    "leak_events": r"leak/load_date=[0-9-]+/[0-9]{4}/[^/]*\.json",
    "assist_totals": r"assist/totals/[^/]*\.csv",
    "assist_trips": r"assist/trips/[^/]*\.csv",
    "assist_events": r"assist/events/[^/]*\.csv",
    "assist_points": r"assist/points/[^/]*\.csv",
    "assist_odometer": r"assist/odometer/[^/]*\.csv",
}

# Record fields of the five home-sensor reports; the first two of each are required.
HOME_REPORTS = {
    "shipments": ["order_number", "partner_member_id", "shipping_status", "shipped_date", "activation_date", "carrier", "tracking_code", "changed_flag"],
    "events": ["partner_member_id", "sensor_hardware_id", "timestamp_utc", "task_name", "event", "alertable"],
    "sensors": ["partner_member_id", "sensor_hardware_id", "task_names", "location", "installed_at"],
    "health": ["partner_member_id", "hardware_id", "hardware_type", "uptime", "current_status", "battery_level", "disconnect_count"],
    "live_systems": ["partner_member_id", "live_status", "subscriptions"],
}
HOME_REQUIRED = {name: fields[:2] for name, fields in HOME_REPORTS.items()}

LEAK_FIELDS = ["sent_ts", "partner_reference", "user_id", "event_id", "event_ts", "event_type", "device_id", "message_type"]

# Driver-assistance CSV layouts.
ASSIST_DDL = {
    "totals": "vin STRING, av_optin_date STRING, last_av_optout_date STRING, av_elapsed_days INT, pol_eff_date STRING, "
              "pol_exp_date STRING, total_distance DOUBLE, total_duration DOUBLE, av_total_distance DOUBLE, "
              "av_total_duration DOUBLE, av_score DOUBLE, av_discount STRING",
    "events": "vin STRING, event_id STRING, event_name STRING, event_timestamp STRING, tzo INT",
    "points": "vin STRING, trip_id STRING, utc_time STRING, tzo INT, speed DOUBLE",
    "odometer": "vin STRING, trip_id STRING, utc_time STRING, tzo INT, mileage_delta STRING",
    "trips": "vin STRING, trip_id STRING, trip_start STRING, trip_end STRING, tzo INT, distance DOUBLE, duration DOUBLE, "
             "av_distance DOUBLE, av_duration DOUBLE",
}
ASSIST_SOURCE = "ASSIST"


def matching_jobs(routes: dict[str, str] = LANDING_ROUTES) -> Column:
    """Names of all jobs whose pattern ``file_path`` matches."""
    hits = []
    for job, pattern in routes.items():
        negate = pattern.startswith("~")
        rx = "(?i)" + (pattern[1:] if negate else pattern) + "$"
        m = F.col("file_path").rlike(rx)
        hits.append(F.when(~m if negate else m, F.lit(job)))
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def route_files(files: DataFrame, routes: dict[str, str] = LANDING_ROUTES) -> DataFrame:
    """One row per (file, matching job); files matching no job get job null (quarantine)."""
    return files.select("file_path", "length", F.explode_outer(matching_jobs(routes)).alias("job"))


def load_date_from_path(path: Column, pattern: str = r"(?i)(\d{4})_(\d{2})_(\d{2})\.json$") -> tuple[Column, Column]:
    """(load_dt, load_hr_ts) from three date groups of the path; the hour is midnight."""
    d = F.try_to_date(F.concat_ws("-", *[F.regexp_extract(path, pattern, i) for i in (1, 2, 3)]))
    return d, F.to_timestamp(d)


def load_hour_from_path(path: Column, pattern: str = r"load_date=(\d{4})-(\d{2})-(\d{2})/(\d{4})/") -> tuple[Column, Column]:
    """(load_dt, load_hr_ts): date groups plus an hour from the first two digits of group 4."""
    d = F.try_to_date(F.concat_ws("-", *[F.regexp_extract(path, pattern, i) for i in (1, 2, 3)]))
    hour = F.substring(F.regexp_extract(path, pattern, 4), 1, 2)
    return d, F.try_to_timestamp(F.concat(d.cast("string"), F.lit(" "), hour, F.lit(":00:00")))


def explode_records(files: DataFrame, report: str) -> DataFrame:
    """One row per element of a report's ``records`` array (an empty array gives
    none), with the file and its load date; the envelope is dropped."""
    fields = HOME_REPORTS[report]
    ddl = "number_of_records BIGINT, records ARRAY<STRUCT<" + ", ".join(f"{f}: STRING" for f in fields) + ">>, report_date_created STRING"
    mine = files.where(F.col("file_path").rlike("(?i)" + LANDING_ROUTES[f"home_{report}"] + "$"))
    load_dt, load_hr_ts = load_date_from_path(F.col("file_path"))
    parsed = mine.select("file_path", load_dt.alias("load_dt"), load_hr_ts.alias("load_hr_ts"), F.from_json("content", ddl).alias("env"))
    return parsed.select("file_path", "load_dt", "load_hr_ts", F.inline("env.records"))


def home_report_records(files: DataFrame) -> DataFrame:
    """Records of all five reports as (report, file, load date, record JSON)."""
    parts = []
    for report, fields in HOME_REPORTS.items():
        r = explode_records(files, report)
        parts.append(r.select(F.lit(report).alias("report"), "file_path", "load_dt", F.to_json(F.struct(*fields)).alias("record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def home_report_exceptions(files: DataFrame, as_of: str) -> DataFrame:
    """Exception summaries of the required fields of all five reports."""
    parts = [
        quality.exception_summary(explode_records(files, r), f"home_{r}", req, "load_dt", as_of)
        for r, req in HOME_REQUIRED.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leak_events(files: DataFrame) -> DataFrame:
    """Leak events from pretty-printed JSON arrays, with load date and hour from the path."""
    ddl = "ARRAY<STRUCT<" + ", ".join(f"{f}: STRING" for f in LEAK_FIELDS) + ">>"
    mine = files.where(F.col("file_path").rlike("(?i)" + LANDING_ROUTES["leak_events"] + "$"))
    load_dt, load_hr_ts = load_hour_from_path(F.col("file_path"))
    return mine.select("file_path", load_dt.alias("load_dt"), load_hr_ts.alias("load_hr_ts"), F.explode(F.from_json("content", ddl)).alias("e")).select(
        "file_path", "load_dt", "load_hr_ts", "e.*"
    )


def leak_event_checks(files: DataFrame) -> DataFrame:
    """Leak events violating 'message type is null exactly when the device was
    removed', and events missing their reference or device id."""
    ev = leak_events(files)
    iff = quality.check_iff(
        ev, F.col("message_type").isNull(), F.col("event_type") == "DEVICE_REMOVED",
        ["file_path", "load_hr_ts", "event_id", "event_type", "message_type"],
    ).withColumn("rule", F.lit("message_type null iff DEVICE_REMOVED"))
    _acc, bad, _counts = quality.quarantine_blank(ev, ["partner_reference", "device_id"])
    missing = bad.select("file_path", "load_hr_ts", "event_id", "event_type", "message_type").withColumn(
        "rule", F.lit("missing partner_reference or device_id")
    )
    return iff.unionByName(missing)


def assist_records(files: DataFrame, kind: str) -> DataFrame:
    """Parsed records ``r`` of one kind of weekly assist CSV file, header and empty ones skipped.

    A record that doesn't fit its columns stands in ``r.bad_record`` as delivered.
    """
    mine = files.where(F.col("file_path").rlike("(?i)" + LANDING_ROUTES[f"assist_{kind}"] + "$"))
    load_dt = F.try_to_date(F.regexp_extract("file_path", r"(?i)_(\d{8})\.csv$", 1), "yyyyMMdd")
    records = mine.select("file_path", load_dt.alias("load_dt"), F.posexplode(delimited_records(F.col("content"))).alias("record_no", "record"))
    records = records.where((F.col("record_no") > 0) & (F.trim("record") != ""))
    options = {"columnNameOfCorruptRecord": "bad_record", "escape": '"'}
    return records.withColumn("r", F.from_csv("record", f"{ASSIST_DDL[kind]}, bad_record STRING", options))


def assist_rows(files: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind of weekly assist CSV file, with load date from the name and lineage."""
    cols = [c.split()[0] for c in ASSIST_DDL[kind].split(", ")]
    return assist_records(files, kind).where("r.bad_record IS NULL").select(
        *[F.col(f"r.{c}").alias(c) for c in cols], F.lit(ASSIST_SOURCE).alias("src_sys_cd"), "load_dt",
        F.to_timestamp("load_dt").alias("load_hr_ts"), "file_path",
    )


def assist_bad_records(files: DataFrame) -> DataFrame:
    """Records of all weekly assist CSV files that don't fit their columns, as delivered."""
    parts = [
        assist_records(files, kind).where("r.bad_record IS NOT NULL").select(F.lit(kind).alias("kind"), "file_path", "load_dt", "record_no", "record")
        for kind in ASSIST_DDL
    ]
    return reduce(DataFrame.unionByName, parts)


def assist_control_totals(files: DataFrame) -> DataFrame:
    """Per vehicle and load: trip sums against the declared totals (3 places)
    and the assisted share of distance against the declared score (2 places)."""
    trips = assist_rows(files, "trips").groupBy("vin", "load_dt").agg(
        F.round(F.sum("distance"), 3).alias("trip_distance"),
        F.round(F.sum("duration"), 3).alias("trip_duration"),
        F.round(F.sum("av_distance"), 3).alias("trip_av_distance"),
        F.round(F.sum("av_duration"), 3).alias("trip_av_duration"),
    )
    totals = assist_rows(files, "totals").select(
        "vin", "load_dt", F.round("total_distance", 3).alias("total_distance"), F.round("total_duration", 3).alias("total_duration"),
        F.round("av_total_distance", 3).alias("av_total_distance"), F.round("av_total_duration", 3).alias("av_total_duration"), "av_score",
    )
    j = totals.join(trips, ["vin", "load_dt"], "full")
    score = F.round(F.try_divide(F.col("av_total_distance"), F.col("total_distance")), 2)
    checks = {
        "distance": ~F.coalesce(F.col("total_distance"), F.lit(0.0)).eqNullSafe(F.coalesce(F.col("trip_distance"), F.lit(0.0))),
        "duration": ~F.coalesce(F.col("total_duration"), F.lit(0.0)).eqNullSafe(F.coalesce(F.col("trip_duration"), F.lit(0.0))),
        "av_distance": ~F.coalesce(F.col("av_total_distance"), F.lit(0.0)).eqNullSafe(F.coalesce(F.col("trip_av_distance"), F.lit(0.0))),
        "av_duration": ~F.coalesce(F.col("av_total_duration"), F.lit(0.0)).eqNullSafe(F.coalesce(F.col("trip_av_duration"), F.lit(0.0))),
        "score": F.coalesce(score != F.round("av_score", 2), F.lit(False)),
    }
    failed = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]), lambda x: x.isNotNull())
    return j.withColumn("failed_checks", failed).where(F.size("failed_checks") > 0)


def loads_repeating_rows(df: DataFrame, load_col: str) -> DataFrame:
    """The loads with a row that an earlier load already held."""
    business = [c for c in df.columns if c != load_col]
    loads = df.groupBy(*business).agg(F.array_sort(F.collect_set(load_col)).alias("_loads"))
    return loads.select(F.explode(F.expr("slice(_loads, 2, size(_loads))")).alias(load_col)).distinct()


def assist_audit_scorecard(files: DataFrame, as_of: str) -> DataFrame:
    """Four rows (arrival, references, redelivery, nulls) with the number of
    tables failing each check for this week's and last week's Friday loads."""
    today = F.to_date(ts_lit(as_of))
    this_week = week_anchor(today)
    kinds = list(ASSIST_DDL)
    spark = files.sparkSession
    observed = files.where(F.col("length") > 0).select(
        F.regexp_extract("file_path", r"(?i)assist/([a-z]+)/", 1).alias("kind"),
        F.try_to_date(F.regexp_extract("file_path", r"(?i)_(\d{8})\.csv$", 1), "yyyyMMdd").alias("load_dt"),
    )
    expected = spark.createDataFrame([(k,) for k in kinds], "kind STRING").select(
        "kind", F.explode(F.array(this_week, F.date_sub(this_week, 7))).alias("load_dt")
    )
    missing = quality.check_arrivals(observed, expected, ["kind", "load_dt"])
    trips, points = assist_rows(files, "trips"), assist_rows(files, "points")
    refs = quality.check_references(points, trips, "trip_id", ["load_dt"])
    redelivered = loads_repeating_rows(trips.drop("file_path", "load_hr_ts", "src_sys_cd"), "load_dt")
    nulls = trips.where(F.col("vin").isNull() | F.col("trip_id").isNull()).select("load_dt")

    def row(check: str, tables: DataFrame, current: Column, previous: Column) -> DataFrame:
        return tables.agg(
            F.count_distinct(F.when(current, F.col("t"))).alias("no_of_errortables"),
            F.count_distinct(F.when(previous, F.col("t"))).alias("previous_week_error_tables"),
        ).select(F.lit(check).alias("audit_check"), "no_of_errortables", "previous_week_error_tables", this_week.alias("load_dt"))

    cur = F.col("load_dt") == this_week
    prev = F.col("load_dt") == F.date_sub(this_week, 7)
    parts = [
        row("arrival", missing.withColumn("t", F.col("kind")), cur, prev),
        row("references", refs.withColumn("t", F.col("direction")), cur, prev),
        row("redelivery", redelivered.withColumn("t", F.lit("trips")), cur, prev),
        row("nulls", nulls.withColumn("t", F.lit("trips")), cur, prev),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assist_report(files: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """(newest totals row per vehicle - ties: earliest policy expiry -, newest
    row per trip), each with the as-of date."""
    at = F.to_date(ts_lit(as_of))
    totals = latest_per_key(
        assist_rows(files, "totals"), ["vin"], [F.col("load_dt").desc_nulls_last(), F.col("pol_exp_date").asc_nulls_last(), F.col("file_path").desc()]
    ).withColumn("as_of_date", at)
    trips = latest_per_key(
        assist_rows(files, "trips"), ["trip_id"], [F.col("load_dt").desc_nulls_last(), F.col("file_path").desc()]
    ).withColumn("as_of_date", at)
    return totals, trips


def landing_file_checks(files: DataFrame, min_files: int = 5) -> DataFrame:
    """Zero-byte files, and weekly assist deliveries with fewer than ``min_files`` files."""
    empty = files.where(F.col("length") == 0).select(F.col("file_path").alias("subject"), F.lit("zero_byte_file").alias("finding"), F.lit(0).cast("long").alias("files"))
    assist = files.where(F.col("file_path").rlike(r"(?i)assist/[a-z]+/[^/]*_\d{8}\.csv$")).select(
        F.regexp_extract("file_path", r"(?i)_(\d{8})\.csv$", 1).alias("delivery"), "file_path"
    )
    short = assist.groupBy("delivery").agg(F.count_distinct("file_path").alias("files")).where(F.col("files") < min_files).select(
        F.concat(F.lit("assist delivery "), F.col("delivery")).alias("subject"), F.lit("too_few_files").alias("finding"), "files"
    )
    return empty.unionByName(short)


# ---------------------------------------------------------------- jobs


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.table(spark, tables_dir, "landing_files")


def route_landing_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with each job that takes it; unmatched files have no job (quarantine)."""
    return route_files(_files(spark, tables_dir))


def home_report_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of the five home-sensor reports."""
    return home_report_records(_files(spark, tables_dir))


def home_report_exceptions_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Failing required fields of the home-sensor reports, with counts and affected dates."""
    return home_report_exceptions(_files(spark, tables_dir), session.as_of(spark, as_of))


def leak_event_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak events breaking the message-type rule or missing their reference or device."""
    return leak_event_checks(_files(spark, tables_dir))


def assist_control_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver-assistance trip sums that disagree with the declared weekly totals."""
    return assist_control_totals(_files(spark, tables_dir))


def assist_bad_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the weekly CSV deliveries that don't fit their columns, kept in a table of their own."""
    bad = assist_bad_records(session.table(spark, tables_dir, "landing_files"))
    return write_and_read(bad, session.fresh_path(spark, "assist_bad_records"))


def assist_audit_scorecard_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The four-row weekly audit of the driver-assistance files."""
    return assist_audit_scorecard(_files(spark, tables_dir), session.as_of(spark, as_of))


def assist_report_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Newest totals per vehicle; both reports are exported as CSV files
    without lineage columns."""
    totals, trips = assist_report(_files(spark, tables_dir), session.as_of(spark, as_of))
    drop = ["src_sys_cd", "load_hr_ts", "file_path"]
    export_csv(totals, session.fresh_path(spark, "assist_totals_report"), drop)
    export_csv(trips, session.fresh_path(spark, "assist_trips_report"), drop)
    return totals.drop(*drop)


def landing_file_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-byte landed files and weekly deliveries with too few files."""
    return landing_file_checks(_files(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL


def _route_sql() -> str:
    hits = ", ".join(
        f"CASE WHEN regexp_matches(file_path, '{pattern}$', 'i') THEN '{job}' END" for job, pattern in LANDING_ROUTES.items()
    )
    return f"""
WITH h AS (SELECT file_path, length, list_filter([{hits}], lambda x: x IS NOT NULL) AS jobs FROM landing_files)
SELECT file_path, length, unnest(CASE WHEN len(jobs) = 0 THEN [NULL] ELSE jobs END) AS job FROM h
"""


ROUTE_LANDING_FILES_SQL = _route_sql()

LANDING_FILE_CHECKS_SQL = """
SELECT file_path AS subject, 'zero_byte_file' AS finding, CAST(0 AS BIGINT) AS files FROM landing_files WHERE length = 0
UNION ALL
SELECT 'assist delivery ' || delivery, 'too_few_files', count(DISTINCT file_path) FROM (
  SELECT regexp_extract(file_path, '_(\\d{8})\\.csv$', 1, 'i') AS delivery, file_path FROM landing_files
  WHERE regexp_matches(file_path, 'assist/[a-z]+/[^/]*_\\d{8}\\.csv$', 'i'))
GROUP BY delivery HAVING count(DISTINCT file_path) < 5
"""

_LEAK_JSON = "[{" + ", ".join(f'"{f}": "VARCHAR"' for f in LEAK_FIELDS) + "}]"

LEAK_EVENT_CHECKS_SQL = f"""
WITH f AS (SELECT file_path, content FROM landing_files
           WHERE regexp_matches(file_path, '{LANDING_ROUTES["leak_events"]}$', 'i') AND json_valid(content)),
e AS (SELECT file_path,
        strptime(regexp_extract(file_path, 'load_date=(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) || ' '
                 || substr(regexp_extract(file_path, 'load_date=[0-9-]+/(\\d{{4}})/', 1), 1, 2), '%Y-%m-%d %H') AS load_hr_ts,
        unnest(from_json(content, '{_LEAK_JSON}')) AS ev FROM f)
SELECT file_path, load_hr_ts, ev.event_id, ev.event_type, ev.message_type, 'message_type null iff DEVICE_REMOVED' AS rule
FROM e WHERE (ev.message_type IS NULL) <> coalesce(ev.event_type = 'DEVICE_REMOVED', false)
UNION ALL
SELECT file_path, load_hr_ts, ev.event_id, ev.event_type, ev.message_type, 'missing partner_reference or device_id'
FROM e WHERE coalesce(trim(ev.partner_reference), '') = '' OR coalesce(trim(ev.device_id), '') = ''
"""


def _home_exceptions_sql(as_of: str) -> str:
    parts = []
    for report, fields in HOME_REPORTS.items():
        shape = '{"records": [{' + ", ".join(f'"{f}": "VARCHAR"' for f in fields) + "}]}"
        recs = (
            f"SELECT CAST(strptime(regexp_extract(file_path, '(\\d{{4}}_\\d{{2}}_\\d{{2}})\\.json$', 1, 'i'), '%Y_%m_%d') AS DATE) AS load_dt, "
            f"unnest(from_json(content, '{shape}').records) AS rec FROM landing_files "
            f"WHERE regexp_matches(file_path, '{LANDING_ROUTES['home_' + report]}$', 'i') AND json_valid(content)"
        )
        for col in HOME_REQUIRED[report]:
            parts.append(
                f"SELECT 'home_{report}' AS \"table\", "
                f"'{col} IS NULL AND load_dt IN (''' || array_to_string(list_sort(list_distinct(list(CAST(load_dt AS VARCHAR)) "
                f"FILTER (WHERE rec.{col} IS NULL))), ''', ''') || ''')' AS where_clause, "
                f"CAST(count(*) FILTER (WHERE rec.{col} IS NULL) AS INTEGER) AS record_count, "
                f"'{col}: null check failed' AS exception_reason, TIMESTAMP '{as_of}' AS exception_timestamp "
                f"FROM ({recs}) HAVING count(*) FILTER (WHERE rec.{col} IS NULL) > 0"
            )
    return "\nUNION ALL\n".join(parts)


HOME_REPORT_EXCEPTIONS_SQL = _home_exceptions_sql(session.DEFAULT_AS_OF)
