"""Generic operators against brute-force Python versions, on generated rows
with one hot key (a third of all rows), ties and nulls."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from fleetlake.operators import joins, tables, windows
from tests.conftest import normalize


def _events(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else f"K{rnd.randrange(40)}"
        ts = datetime(2024, 1, 1) + timedelta(minutes=rnd.randrange(60 * 24 * 20))
        rows.append((key, ts, f"f{i:05d}", rnd.choice([None, 1.0, 2.5])))
    return spark.createDataFrame(rows, "k string, ts timestamp, fp string, v double"), rows


def test_next_row_values_equals_lead(spark):
    df, rows = _events(spark)
    got = windows.next_row_values(df, ["k"], ["ts", "fp"], ["ts", "v"], F.to_date("ts"), prefix="n_")
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    exp = []
    for k, rs in by_key.items():
        for a, b in zip(rs, rs[1:] + [None]):
            exp.append((*a, b[1] if b else None, b[3] if b else None))
    assert normalize(got.select("k", "ts", "fp", "v", "n_ts", "n_v").collect()) == normalize(exp)


def test_latest_by_aggregate_and_ties(spark):
    df, rows = _events(spark)
    got = windows.latest_by_aggregate(df, ["k"], [F.col("ts"), F.col("fp")], ["fp", "v"])
    exp = {}
    for r in rows:
        if r[0] not in exp or (r[1], r[2]) > (exp[r[0]][1], exp[r[0]][2]):
            exp[r[0]] = r
    assert normalize(got.collect()) == normalize([(k, r[2], r[3]) for k, r in exp.items()])
    day = df.withColumn("d", F.to_date("ts"))
    tied = windows.latest_with_ties(day, ["k"], "d")
    newest = {}
    for r in rows:
        newest[r[0]] = max(newest.get(r[0], r[1].date()), r[1].date())
    assert tied.count() == sum(1 for r in rows if r[1].date() == newest[r[0]])


def test_ranked_ids_dense_and_ordered(spark):
    df = spark.createDataFrame([(f"t{i % 997:04d}",) for i in range(5000)] + [(None,)], "t string")
    got = sorted((r["t"], r["seq"]) for r in windows.ranked_ids(df, "t", 2, partitions=13).collect())
    assert [s for _t, s in got] == list(range(2, 2 + 997))
    assert [t for t, _s in got] == sorted(t for t, _s in got)


def test_asof_join_equals_brute_force(spark):
    rnd = random.Random(3)
    hist = [("HOT" if i % 3 == 0 else f"V{i % 9}", date(2024, 1, 1) + timedelta(days=rnd.randrange(60)), rnd.randrange(5), f"c{i}") for i in range(400)]
    hist.append(("V1", None, 1, "nodate"))
    facts = [(f"t{i}", "HOT" if i % 2 else f"V{i % 11}", date(2024, 1, 1) + timedelta(days=rnd.randrange(70))) for i in range(600)]
    facts.append(("tnull", None, date(2024, 2, 1)))
    h = spark.createDataFrame(hist, "hk string, d date, et int, c string")
    f = spark.createDataFrame(facts, "trip string, k string, fd date")
    got = joins.asof_join(f, h, "k", "fd", "hk", "d", [F.col("et").desc(), F.col("c").desc()], ["c"])
    exp = []
    for trip, k, fd in facts:
        cands = [r for r in hist if r[0] == k and r[1] is not None and r[1] <= fd]
        best = max(cands, key=lambda r: (r[1], r[2], r[3])) if cands else None
        exp.append((trip, k, fd, best[3] if best else None))
    assert normalize(got.select("trip", "k", "fd", "c").collect()) == normalize(exp)


def test_interval_join_equals_brute_force(spark):
    terms = [("HOT", date(2024, 1, 1), date(2024, 1, 31), "a"), ("HOT", date(2024, 1, 15), date(2024, 3, 1), "b"),
             ("V1", date(1000, 1, 1), date(9999, 12, 31), "open"), ("V2", date(2024, 2, 1), date(2024, 1, 1), "backwards")]
    facts = [(f"t{i}", ["HOT", "V1", "V2", "V3"][i % 4], date(2024, 1, 1) + timedelta(days=i % 70)) for i in range(300)]
    t = spark.createDataFrame(terms, "tk string, b date, e date, id string")
    f = spark.createDataFrame(facts, "trip string, k string, fd date")
    got = joins.interval_join(f, t, "k", "fd", "tk", "b", "e").select("trip", "id")
    exp = [(tr, i) for tr, k, fd in facts for tk, b, e, i in terms if tk == k and b <= fd <= e]
    assert normalize(got.collect()) == normalize(exp)


def test_salted_join_equals_plain_join(spark):
    df, _rows = _events(spark)
    small = spark.createDataFrame([("HOT", "h"), ("K1", "one"), ("MISSING", "m")], "sk string, label string")
    plain = df.join(small, df.k == small.sk).select("k", "fp", "label")
    salted = joins.salted_join(df, small, "k", "sk", salts=8).select("k", "fp", "label")
    assert normalize(salted.collect()) == normalize(plain.collect())


def test_small_joins_and_updates(spark):
    a = spark.createDataFrame([("x", None, 1), ("y", "p", None)], "k string, k2 string, v int")
    b = spark.createDataFrame([("x", None, 9), ("z", "q", 7)], "k string, k2 string, v int")
    assert joins.null_safe_join(a, b, ["k", "k2"]).count() == 1
    co = joins.coalescing_outer_join(a.drop("k2"), b.drop("k2"), ["k"], ["v"]).collect()
    assert sorted((r["k"], r["v"]) for r in co) == [("x", 1), ("y", None), ("z", 7)]
    up = tables.upsert(a, b, ["k", "k2"], kept=[], taken=["v"]).collect()
    assert sorted((r["k"], r["v"]) for r in up) == [("x", 9), ("y", None), ("z", 7)]
    kept = tables.delete_where(a, F.col("v") > 0).collect()
    assert [r["k"] for r in kept] == ["y"]
    upd = tables.update_from(a, b.withColumnRenamed("v", "w"), ["k"], {"v": F.coalesce(F.col("src_w"), F.col("v"))}).collect()
    assert sorted((r["k"], r["v"]) for r in upd) == [("x", 9), ("y", None)]
    hist = spark.createDataFrame([("k", d, s) for d, s in [(1, "A"), (2, "A"), (3, "B"), (4, "A")]], "k string, d int, s string")
    versions = windows.drop_unchanged(hist, ["k"], ["d"], ["s"])
    assert [r["d"] for r in versions.orderBy("d").collect()] == [1, 3, 4]
    iv = windows.validity_intervals(versions, ["k"], "d", "exp", F.lit(99), "cur").orderBy("d").collect()
    assert [(r["exp"], r["cur"]) for r in iv] == [(3, "N"), (4, "N"), (99, "Y")]


def test_new_distinct_rows(spark):
    from fleetlake.operators.setops import new_distinct_rows

    batch = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("b", "x", 1), ("c", "y", 1)], "k string, v string, load int")
    stored = spark.createDataFrame([("a", None, 9), ("c", "z", 9)], "k string, v string, load int")
    got = sorted(tuple(r) for r in new_distinct_rows(batch, stored, ["load"]).collect())
    assert got == [("b", "x"), ("c", "y")]


def test_only_busy_keys_are_salted(spark):
    from pyspark.sql import functions as F

    from fleetlake.operators import joins

    # Key 0 has half of the rows, key 1 a tenth; the others have a few each.
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 == 1, 1).otherwise(F.col("id") % 997 + 2)
    big = spark.range(20_000).select("id", key.alias("k")).unionByName(spark.range(5).select("id", F.lit(None).cast("long").alias("k")))
    small = spark.range(1, 1500).select(F.col("id").alias("sk"), F.col("id").alias("v")).unionByName(
        spark.createDataFrame([(0, 7), (0, 8), (None, 9)], "sk long, v long"))
    busy = joins.busy_keys(big, "k", 20)
    assert set(busy) == {0, 1} and 10 <= busy[0] <= 12 and 2 <= busy[1] <= 3
    got = joins.salted_join(big, small, "k", "sk", salts=20).select("id", "k", "v")
    want = big.join(small, big["k"] == small["sk"]).select("id", "k", "v")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert joins.salted_join(big.limit(0), small, "k", "sk").count() == 0
