"""Fragments shared by the reference SQL (DuckDB dialect) of the jobs.

The reference SQL states each job's result independently of Spark, for tests.
"""

# Feed time text to a UTC timestamp (null when neither layout matches).
def duck_feed_time(x: str) -> str:
    """Reference SQL for feed time text to a UTC timestamp."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?([+-]\\d{{2}}:\\d{{2}}|Z)$') "
        f"THEN timezone('UTC', TRY_CAST({x} AS TIMESTAMPTZ)) "
        f"WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{3,4}}$') "
        f"THEN timezone('UTC', TRY_CAST(substr({x}, 1, 10) || 'T' || substr({x}, 12, 8) || regexp_extract({x}, '([+-])\\d{{3,4}}$', 1) "
        f"|| substr(lpad(regexp_extract({x}, '[+-](\\d{{3,4}})$', 1), 4, '0'), 1, 2) || ':' "
        f"|| substr(lpad(regexp_extract({x}, '[+-](\\d{{3,4}})$', 1), 4, '0'), 3, 2) AS TIMESTAMPTZ)) END)"
    )


def duck_vehicle_key(x: str) -> str:
    """Reference SQL for the trimmed, upper-cased vehicle key."""
    v = f"upper(trim({x}))"
    return f"(CASE WHEN {v} <> '' AND NOT regexp_matches({v}, '^0+$') THEN {v} END)"


def duck_utc(x: str) -> str:
    """Reference SQL for an instant as UTC wall time."""
    return f"timezone('UTC', {x})"


def duck_crc32(x: str) -> str:
    """CRC-32 (IEEE, reflected polynomial 0xEDB88320) of ASCII text, as decimal text."""
    step = "xor((c >> 1), (CASE WHEN (c & 1) = 1 THEN 3988292384 ELSE 0 END))"
    return (
        f"CAST(xor(list_reduce(list_prepend(4294967295::BIGINT, list_transform(string_split({x}, ''), "
        f"lambda ch: ord(ch)::BIGINT)), lambda acc, x: list_reduce(list_prepend(xor(acc, x), "
        f"[0,0,0,0,0,0,0,0]::BIGINT[]), lambda c, z: {step})), 4294967295) AS VARCHAR)"
    )
