"""Scalar column functions.

Every function returns a ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation. None of them reads the clock: times
such as ``as_of`` are passed in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "SENTINEL_TS",
    "OPEN_EXPIRY_TS",
    "CURRENT_REVISION_DATE",
    "NOKEY",
    "MILES_TO_KM",
    "ts_lit",
    "date_lit",
    "blank_to_null",
    "vehicle_key",
    "strict_vin",
    "indicator",
    "parse_feed_time",
    "feed_time_or_sentinel",
    "utc_offset",
    "event_fingerprint",
    "crc32_text",
    "from_epoch_millis",
    "week_anchor",
    "month_label",
    "month_index",
    "format_duration",
    "bounded_rate",
    "rated_score",
    "recode",
    "SOURCE_PROGRAMS",
    "unwrap_payload",
    "is_json_object",
    "hour_from_path",
    "ts_text",
    "strip_leading_zeros",
    "reorder_policy_number",
    "fixed_width",
]

# Sentinels of the warehouse: an unknown time, the open end of a device status
# interval, the open end of a legacy program revision, and a missing key.
SENTINEL_TS = "9999-12-31 00:00:00"
OPEN_EXPIRY_TS = "9999-01-01 00:00:00"
CURRENT_REVISION_DATE = "3500-01-01"
NOKEY = "NOKEY"

# Statute miles to kilometres.
MILES_TO_KM = 1.60934

# Feed source codes and the canonical program each belongs to.
SOURCE_PROGRAMS = {
    "CCAR_A": "CONNECTED_CAR",
    "CCAR_B": "CONNECTED_CAR",
    "MOBILE": "MOBILE_APP",
    "PLUGIN": "PLUG_IN_DEVICE",
    "ASSIST": "DRIVER_ASSIST",
}


def ts_lit(value: str) -> Column:
    """A timestamp literal (interpreted in the session time zone, UTC)."""
    return F.to_timestamp(F.lit(value))


def date_lit(value: str) -> Column:
    """A date literal."""
    return F.to_date(F.lit(value))


def blank_to_null(col: Column) -> Column:
    """Null when the text is null or blank after trimming, else the text."""
    return F.when(F.trim(col) != "", col)


def vehicle_key(col: Column) -> Column:
    """Trimmed, upper-cased vehicle id; null when null, empty or all zeros."""
    v = F.upper(F.trim(col))
    return F.when((v != "") & ~v.rlike("^0+$"), v)


def strict_vin(col: Column) -> Column:
    """Cleaned VIN: trimmed and upper-cased, null unless 17 letters and digits and not all zeros."""
    v = F.upper(F.trim(col))
    return F.when(v.rlike("^[A-Z0-9]{17}$") & ~v.rlike("^0+$"), v)


def indicator(col: Column) -> Column:
    """Flag to indicator: 1 -> 'Y', 0 -> 'N', null -> ' ', anything else -> '@'."""
    return (
        F.when(col.isNull(), F.lit(" "))
        .when(col == 1, F.lit("Y"))
        .when(col == 0, F.lit("N"))
        .otherwise(F.lit("@"))
    )


# Feed time layouts: ISO-8601 with fraction and a +-HH:mm offset (or Z), and the
# mobile layout 'yyyy-MM-dd HH:mm:ss +-HMM' with a three- or four-digit offset.
_ISO_TIME = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,9})?([+-]\d{2}:\d{2}|Z)$"
# Trip feeds always write milliseconds and a numeric offset.
_FEED_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}$"
_MOBILE_TIME = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}) ([+-])(\d{3,4})$"


def parse_feed_time(col: Column) -> Column:
    """Feed time text to a UTC instant; null when the text matches neither layout."""
    digits = F.lpad(F.regexp_extract(col, _MOBILE_TIME, 4), 4, "0")
    mobile_iso = F.concat(
        F.regexp_extract(col, _MOBILE_TIME, 1),
        F.lit("T"),
        F.regexp_extract(col, _MOBILE_TIME, 2),
        F.regexp_extract(col, _MOBILE_TIME, 3),
        F.substring(digits, 1, 2),
        F.lit(":"),
        F.substring(digits, 3, 2),
    )
    text = F.when(col.rlike(_ISO_TIME), col).when(col.rlike(_MOBILE_TIME), mobile_iso)
    return F.try_to_timestamp(text)


def feed_time_or_sentinel(col: Column) -> Column:
    """A trip feed's time text to a UTC instant: ISO-8601 with milliseconds and a
    numeric offset, or the mobile layout. Anything else gives 9999-12-31 00:00:00."""
    known = F.when(col.rlike(_FEED_TIME) | col.rlike(_MOBILE_TIME), parse_feed_time(col))
    return F.coalesce(known, ts_lit(SENTINEL_TS))


def utc_offset(col: Column) -> Column:
    """Offset text to decimal hours.minutes: '-05:30:00' and '-530' both give -5.30.

    The value is sign x (hours + minutes / 100), not fractional hours.
    """
    t = F.trim(col)
    sign = F.when(t.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    body = F.regexp_replace(t, r"^[+-]", "")
    colon = body.contains(":")
    hours = F.when(colon, F.split(body, ":").getItem(0)).otherwise(
        F.substring(F.lpad(body, 4, "0"), 1, 2)
    )
    minutes = F.when(colon, F.split(body, ":").getItem(1)).otherwise(
        F.substring(F.lpad(body, 4, "0"), 3, 2)
    )
    value = sign * (
        hours.try_cast("decimal(10,2)") + minutes.try_cast("decimal(10,2)") / F.lit(100)
    )
    return value.try_cast("decimal(10,2)")


def ts_text(col: Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS' text."""
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def event_fingerprint(*cols: Column) -> Column:
    """Lower-case MD5 hex of the concatenated parts."""
    return F.md5(F.concat(*cols))


def crc32_text(col: Column) -> Column:
    """Decimal text of the CRC-32 of the text's UTF-8 bytes; null stays null."""
    return F.crc32(F.encode(col, "UTF-8")).cast("string")


def from_epoch_millis(col: Column) -> Column:
    """Epoch milliseconds to an exact timestamp."""
    return F.timestamp_millis(col)


def week_anchor(date_col: Column, weekday: str = "Fri") -> Column:
    """The latest given weekday on or before the date."""
    return F.next_day(F.date_sub(date_col, 7), weekday)


def month_label(date_col: Column) -> Column:
    """'2024-01 JAN' style label."""
    return F.concat(
        F.date_format(date_col, "yyyy-MM"), F.lit(" "), F.upper(F.date_format(date_col, "MMM"))
    )


def month_index(date_col: Column) -> Column:
    """year x 12 + month, for whole-month differences."""
    return F.year(date_col) * 12 + F.month(date_col)


def format_duration(seconds: Column) -> Column:
    """Seconds as DDD:HH:MM:SS (days zero-padded to at least three digits)."""
    s = seconds.cast("long")
    return F.when(
        s.isNotNull(),
        F.format_string(
            "%03d:%02d:%02d:%02d",
            F.floor(s / 86400).cast("long"),
            F.floor(F.pmod(s, F.lit(86400)) / 3600).cast("long"),
            F.floor(F.pmod(s, F.lit(3600)) / 60).cast("long"),
            F.pmod(s, F.lit(60)).cast("long"),
        ),
    )


def bounded_rate(count: Column, miles: Column, lo: float = 1e-9, hi: float = 2.0) -> Column:
    """Events per kilometre, clamped to [lo, hi]; an undefined quotient is the upper cap."""
    rate = F.try_divide(count.cast("double"), miles.cast("double") * F.lit(MILES_TO_KM))
    return F.greatest(F.least(F.coalesce(rate, F.lit(hi)), F.lit(hi)), F.lit(lo))


def rated_score(score: Column, installed_pct: Column, plausible_pct: Column) -> Column:
    """Rated score: 998 for low installation, 997 for low plausibility, else 1..995.

    A null score stays null; a null installed share is not low; a null
    plausible share is low.
    """
    return (
        F.when(score.isNull(), F.lit(None).cast("int"))
        .when(installed_pct < 95, F.lit(998))
        .when(plausible_pct.isNull() | (plausible_pct < 97), F.lit(997))
        .otherwise(F.least(F.greatest(score, F.lit(1)), F.lit(995)))
        .cast("int")
    )


def recode(col: Column, mapping: dict[str, str], default: str | None = None) -> Column:
    """Map codes (compared after trimming and upper-casing) to names, else a default."""
    key = F.upper(F.trim(col))
    expr = None
    for code, name in mapping.items():
        cond = key == F.lit(code.upper())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def unwrap_payload(value: Column) -> Column:
    """Message bytes to the JSON text from the first '{' to the last '}'; null if none."""
    text = F.make_valid_utf8(value.cast("string"))
    body = F.regexp_extract(text, r"(?s)(\{.*\})", 1)
    return F.when(body != "", body)


def is_json_object(text: Column) -> Column:
    """True when the text is a complete, valid JSON object."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


_HOUR_FOLDERS = r"/(\d{4})/(\d{2})/(\d{2})/(\d{2})/"


def hour_from_path(path: Column) -> Column:
    """The UTC hour named by .../yyyy/MM/dd/HH/... folders of a path."""
    parts = [F.regexp_extract(path, _HOUR_FOLDERS, i) for i in range(1, 5)]
    text = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "), parts[3], F.lit(":00:00"))
    return F.when(path.rlike(_HOUR_FOLDERS), F.try_to_timestamp(text))


def strip_leading_zeros(col: Column) -> Column:
    """Trimmed text without leading zeros (device ids compared across systems)."""
    return F.regexp_replace(F.trim(col), "^0+", "")


def reorder_policy_number(col: Column) -> Column:
    """Policy numbers in the short layout (12th character blank) are rebuilt as
    characters 1-4, 11, a blank, 8-10 and 5-7; others are trimmed."""
    short = F.substring(col, 12, 1) == " "
    rebuilt = F.concat(
        F.substring(col, 1, 4), F.substring(col, 11, 1), F.lit(" "), F.substring(col, 8, 3), F.substring(col, 5, 3)
    )
    return F.when(short, rebuilt).otherwise(F.trim(col))


def fixed_width(fields: list[tuple[Column, int, str, str]]) -> Column:
    """A fixed-width record from (value, width, pad character, 'left' or 'right'
    alignment) fields; nulls become padding and long values are cut to width."""
    parts = []
    for value, width, pad, align in fields:
        text = F.coalesce(value.cast("string"), F.lit(""))
        parts.append(F.lpad(text, width, pad) if align == "right" else F.rpad(text, width, pad))
    return F.concat(*parts)
