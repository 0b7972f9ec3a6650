"""Tables in buckets: the content of any sequence of batches, small buckets, and files that stay."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake import session
from fleetlake.operators.buckets import BucketTable


def put(table, batch, rows):
    """Insert or replace rows by key."""
    keys = rows.select("id")
    return table.merge(batch, keys, lambda held: held.join(keys, held["id"].eqNullSafe(keys["id"]), "left_anti").unionByName(rows))


def test_batches_touch_only_their_buckets(spark):
    schema = StructType.fromDDL("id long, v string")
    table = BucketTable(spark, session.fresh_path(spark, "buckets"), schema, ["id"], rows=100)
    assert table.read().count() == 0
    frame = lambda rows: spark.createDataFrame(rows, schema)  # noqa
    want = {i: "a" for i in range(3000)} | {None: "n"}
    put(table, 1, frame(list(want.items())))
    assert {r["id"]: r["v"] for r in table.read().collect()} == want
    buckets = table.directory()
    assert 30 < len(buckets) < 120
    files = {f: os.path.getmtime(f) for f in session.list_files(f"{table.path}/rows")}

    new = frame([(5, "b"), (9000, "b"), (None, "b")])
    touched = put(table, 2, new)
    want |= {5: "b", 9000: "b", None: "b"}
    assert {r["id"]: r["v"] for r in table.read().collect()} == want and len(touched) <= 3
    assert all(os.path.getmtime(f) == t for f, t in files.items())
    written = spark.read.parquet(f"{table.path}/rows/batch=2").count()
    assert written <= 3 * 101
    assert sorted(r["v"] for r in table.read(frame([(5, ""), (6, "")])).collect()) == ["a", "b"]

    put(table, 2, new)  # a repeated batch starts from the state before it
    assert {r["id"]: r["v"] for r in table.read().collect()} == want


def test_one_busy_key_stays_whole(spark):
    schema = StructType.fromDDL("id long, v string")
    table = BucketTable(spark, session.fresh_path(spark, "buckets"), schema, ["id"], rows=50)
    rows = spark.range(1000).select(F.when(F.col("id") < 700, 7).otherwise(F.col("id")).alias("id"), F.lit("x").alias("v"))
    table.merge(0, rows, lambda held: held.unionByName(rows))
    assert table.read().count() == 1000
    assert len(table.directory()) < 40
    table.merge(1, rows.where("id = 7"), lambda held: held.where("id <> 7"))
    assert table.read().count() == 300
