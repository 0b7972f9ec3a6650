"""Column functions on small made-up rows, including odd values."""

from datetime import date, datetime

from pyspark.sql import functions as F

from fleetlake.functions import columns as c


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_identifiers(spark):
    assert _one(spark, c.strict_vin, " 5yv000k0000000001 ", "string") == "5YV000K0000000001"
    assert _one(spark, c.strict_vin, "00000000000000000", "string") is None
    assert _one(spark, c.strict_vin, "5YV-00K0000000001", "string") is None
    assert _one(spark, c.vehicle_key, "  ", "string") is None
    assert _one(spark, c.strip_leading_zeros, " 000123 ", "string") == "123"
    # Made-up policy numbers in the short and the normal layout.
    assert _one(spark, c.reorder_policy_number, "ABCD567890X ", "string") == "ABCDX 890567"
    assert _one(spark, c.reorder_policy_number, " AB1234567890 ", "string") == "AB1234567890"
    assert _one(spark, c.crc32_text, "ABC", "string") == "2743272264"


def test_times_and_offsets(spark):
    assert _one(spark, c.parse_feed_time, "2024-01-10 07:56:43 -500", "string") == datetime(2024, 1, 10, 12, 56, 43)
    assert _one(spark, c.parse_feed_time, "2024-02-11T11:02:20.000-06:00", "string") == datetime(2024, 2, 11, 17, 2, 20)
    assert _one(spark, c.parse_feed_time, "2024-01-15T14:07:44Z", "string") == datetime(2024, 1, 15, 14, 7, 44)
    assert _one(spark, c.parse_feed_time, "02/09/2024 04:49", "string") is None
    assert _one(spark, c.feed_time_or_sentinel, "2024-13-01 00:00:00 -500", "string") == datetime(9999, 12, 31)
    assert float(_one(spark, c.utc_offset, "-05:30:00", "string")) == -5.30
    assert float(_one(spark, c.utc_offset, "-530", "string")) == -5.30
    assert float(_one(spark, c.utc_offset, "+0930", "string")) == 9.30
    assert _one(spark, c.utc_offset, None, "string") is None
    assert _one(spark, c.week_anchor, date(2024, 1, 26), "date") == date(2024, 1, 26)
    assert _one(spark, c.week_anchor, date(2024, 1, 25), "date") == date(2024, 1, 19)
    assert _one(spark, c.month_label, date(2024, 1, 3), "date") == "2024-01 JAN"
    assert _one(spark, c.format_duration, 90061, "bigint") == "001:01:01:01"
    assert _one(spark, c.format_duration, 86400 * 1234, "bigint") == "1234:00:00:00"
    assert _one(spark, c.from_epoch_millis, 1705327664005, "bigint") == datetime(2024, 1, 15, 14, 7, 44, 5000)


def test_rates_indicators_and_records(spark):
    df = spark.createDataFrame([(3, 1.0), (3, 0.0), (None, 5.0), (3, -1.0), (0, 10.0)], "n int, miles double")
    got = [r[0] for r in df.select(c.bounded_rate(F.col("n"), F.col("miles"))).collect()]
    assert abs(got[0] - 3 / 1.60934) < 1e-12 and got[1] == 2.0 and got[2] == 2.0 and got[3] == 1e-9 and got[4] == 1e-9
    flags = spark.createDataFrame([(1,), (0,), (None,), (7,)], "f int").select(c.indicator(F.col("f"))).collect()
    assert [r[0] for r in flags] == ["Y", "N", " ", "@"]
    rec = spark.range(1).select(
        c.fixed_width([(F.lit("AB"), 5, " ", "left"), (F.lit(7), 3, "0", "right"), (F.lit(None), 2, "*", "left"), (F.lit("TOOLONG"), 3, " ", "left")])
    ).first()[0]
    assert rec == "AB   007**TOO"
    m = spark.createDataFrame([(" ccar_a ",), ("x",), (None,)], "s string").select(c.recode(F.col("s"), c.SOURCE_PROGRAMS, "UNKNOWN")).collect()
    assert [r[0] for r in m] == ["CONNECTED_CAR", "UNKNOWN", "UNKNOWN"]


def test_feed_time_round_trip(spark):
    import random
    from datetime import timedelta

    rnd = random.Random(5)
    rows, expected = [], []
    for _ in range(400):
        utc = datetime(2024, 1, 1) + timedelta(seconds=rnd.randrange(0, 90 * 86400))
        minutes = rnd.choice([-1, 1]) * rnd.randrange(0, 14 * 60 + 1, 15)
        local = utc + timedelta(minutes=minutes)
        sign = "-" if minutes < 0 else "+"
        hh, mm = divmod(abs(minutes), 60)
        iso = local.strftime("%Y-%m-%dT%H:%M:%S") + f".{rnd.randrange(1000):03d}{sign}{hh:02d}:{mm:02d}"
        mobile = local.strftime("%Y-%m-%d %H:%M:%S") + f" {sign}{hh}{mm:02d}"
        tzo = f"{sign}{hh:02d}:{mm:02d}:00" if rnd.random() < 0.5 else f"{sign}{hh}{mm:02d}"
        rows.append((iso, mobile, tzo))
        expected.append((utc, round((-1 if sign == "-" else 1) * (hh + mm / 100), 2)))
    df = spark.createDataFrame(rows, "iso string, mobile string, tzo string")
    got = df.select(
        c.parse_feed_time(F.col("iso")).alias("a"), c.parse_feed_time(F.col("mobile")).alias("b"), c.utc_offset(F.col("tzo")).alias("o")
    ).collect()
    for (utc, off), r in zip(expected, got):
        assert r["a"].replace(microsecond=0) == utc and r["b"] == utc
        assert float(r["o"]) == off
