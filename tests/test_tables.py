"""Table maintenance and dimension jobs: reference SQL, layout and upsert laws."""

import os

import pytest

from fleetlake import session
from fleetlake.plans import dimensions, maintenance
from tests.conftest import assert_same, duck, normalize

CASES = [
    (maintenance, "fill_missing_event_end"),
    (maintenance, "delete_orphan_points"),
    (maintenance, "delete_old_snapshots"),
    (maintenance, "purge_duplicate_points"),
    (maintenance, "repartition_points"),
    (maintenance, "compact_partitions"),
    (maintenance, "cluster_points"),
    (dimensions, "dense_trip_ids"),
    (dimensions, "surrogate_ids"),
    (dimensions, "backfill_trip_bounds"),
    (dimensions, "salted_vehicle_join"),
    (dimensions, "extract_dimensions"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, which, module, name):
    d = request.getfixturevalue(which)
    assert_same(getattr(module, f"{name}_job")(spark, d), duck(d, getattr(module, f"{name.upper()}_SQL")))


def test_compaction_touches_only_selected(spark, small_dir):
    from pyspark.sql import functions as F

    from fleetlake.operators.tables import PartitionedTable, compact

    points = session.table(spark, small_dir, "trip_points").withColumn("load_date", F.to_date("load_hr_ts"))
    t = PartitionedTable.create(points, session.fresh_path(spark, "compact_test"), ["source", "load_date"], files_per_partition=4)
    before = {f: os.path.getmtime(f) for f in session.list_files(t.path)}
    day = sorted(r[0] for r in points.select("load_date").distinct().collect())[-1]
    compact(t, F.col("load_date") == F.lit(day))
    after = session.list_files(t.path)
    chosen = [f for f in after if f"load_date={day}" in f]
    others = [f for f in after if f"load_date={day}" not in f]
    assert all(f in before and before[f] == os.path.getmtime(f) for f in others)
    per_part = {}
    for f in chosen:
        per_part.setdefault(os.path.dirname(f), []).append(f)
    assert all(len(v) == 1 for v in per_part.values())
    assert normalize(t.read().collect()) == normalize(points.collect())


def test_upsert_laws(spark, small_dir):
    from pyspark.sql import functions as F

    events = session.table(spark, small_dir, "device_events")
    cut = F.to_timestamp(F.lit(dimensions.UPSERT_CUTOFF))
    base = dimensions.reduce_vehicle_events(events.where(F.col("load_hr_ts") < cut))
    ids = dimensions.ranked_ids(base, "vehicle_id", 1).withColumnRenamed("seq", "dim_id")
    target = base.join(ids, "vehicle_id").select("vehicle_id", "dim_id", "device_id", "source", "first_effective_ts", "last_load_hr_ts")
    batch = events.where(F.col("load_hr_ts") >= cut)
    once = dimensions.upsert_vehicle_dimension(target, batch).checkpoint()
    twice = dimensions.upsert_vehicle_dimension(once, batch)
    assert normalize(once.collect()) == normalize(twice.collect())
    t = {r["vehicle_id"]: r for r in target.collect()}
    top = max(r["dim_id"] for r in t.values())
    new_ids = [r["dim_id"] for r in once.collect() if r["vehicle_id"] not in t]
    assert all(i > top for i in new_ids) and len(set(new_ids)) == len(new_ids)
    for r in once.collect():
        if r["vehicle_id"] in t:
            assert r["dim_id"] == t[r["vehicle_id"]]["dim_id"]
            assert r["first_effective_ts"] == t[r["vehicle_id"]]["first_effective_ts"]
    job = dimensions.upsert_vehicle_dimension_job(spark, small_dir)
    assert normalize(job.collect()) == normalize(once.select(*job.columns).collect())


def test_emptied_partitions_of_a_given_table(spark, small_dir):
    from pyspark.sql import functions as F

    from fleetlake.operators.tables import PartitionedTable

    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id INT, part STRING")
    path = session.fresh_path(spark, "given_table")
    df.write.partitionBy("part").parquet(path)
    t = PartitionedTable(spark, path, ["part"], owned=False, schema=df.schema)
    t.rewrite(df.where("part = 'a'"), lambda part: part.where(F.lit(False)))
    assert sorted(r["id"] for r in t.read().collect()) == [3]
    assert os.path.isdir(os.path.join(session.local_path(path), "part=a"))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_upsert_and_splice_match_reference(spark, request, which):
    from fleetlake.plans import timeline

    d = request.getfixturevalue(which)
    assert_same(dimensions.upsert_vehicle_dimension_job(spark, d), duck(d, dimensions.UPSERT_VEHICLE_DIMENSION_SQL))
    assert_same(timeline.splice_history_job(spark, d), duck(d, timeline.SPLICE_HISTORY_SQL))


def test_z_order_files_cover_narrow_ranges(spark, mid_dir):
    import pyarrow.parquet as pq

    from fleetlake.plans import maintenance

    points = session.table(spark, mid_dir, "trip_points")
    path = session.fresh_path(spark, "zorder_test")
    maintenance.z_order_points(points, path, files=8)
    files = session.list_files(path)
    assert len(files) > 1
    total = points.select("vehicle_id").distinct().count()
    spans = []
    for f in files:
        t = pq.read_table(f, columns=["vehicle_id", "utc_time"]).to_pandas()
        spans.append((t["vehicle_id"].nunique(), t["utc_time"].max() - t["utc_time"].min()))
    full_span = points.agg({"utc_time": "max"}).first()[0] - points.agg({"utc_time": "min"}).first()[0]
    assert sum(n for n, _s in spans) / len(spans) < total
    assert sum((s.total_seconds() for _n, s in spans)) / len(spans) < full_span.total_seconds()


@pytest.mark.parametrize("owned", [True, False])
def test_rewrites_keep_rows_with_a_null_partition_value(spark, owned):
    from pyspark.sql import functions as F

    from fleetlake.operators import tables

    rows = [(1, "a", "x"), (2, None, "x"), (3, None, "x"), (4, "b", None), (5, None, None), (5, None, None)]
    df = spark.createDataFrame(rows, "id INT, part STRING, kind STRING")
    t = tables.PartitionedTable.create(df, session.fresh_path(spark, "null_partitions"), ["part", "kind"])
    t.owned = owned
    t.rewrite(df.where("id = 2"), lambda part: tables.update_where(part, F.col("id") == 2, {"id": F.lit(20)}))
    t.rewrite(df.where("id = 4"), lambda part: tables.delete_where(part, F.col("id") == 4))
    t.rewrite(df.where("id = 5"), lambda part: tables.purge_duplicates(part, ["id"], [F.col("id")], F.lit(True)))
    assert sorted(r["id"] for r in t.read().collect()) == [1, 3, 5, 20]


def test_clustered_files_skip_on_both_columns_with_skewed_rows(spark):
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    # One vehicle has half of all rows, and half of all rows fall into one of a hundred days.
    day = F.when(F.rand(1) < 0.5, 50).otherwise(F.floor(F.rand(2) * 100))
    vehicle = F.when(F.rand(3) < 0.5, F.lit("V050")).otherwise(F.format_string("V%03d", F.floor(F.rand(4) * 100)))
    second = (day * 86400 + F.floor(F.rand(5) * 86400)).cast("long")
    points = spark.range(40_000).select("id", vehicle.alias("vehicle_id"), F.timestamp_seconds(second).alias("utc_time")).checkpoint()
    path = session.fresh_path(spark, "zorder_skew")
    maintenance.z_order_points(points, path, 64)
    files = [pq.read_table(f).to_pandas() for f in session.list_files(path)]
    assert sum(map(len, files)) == 40_000 and len(files) > 40 and max(map(len, files)) < 4 * 40_000 / len(files)

    def read(column, value):
        """Share of the files whose smallest and largest value leave room for one value."""
        return sum(f[column].min() <= value <= f[column].max() for f in files) / len(files)

    assert read("vehicle_id", "V020") < 0.35 and read("vehicle_id", "V080") < 0.35
    middle = files[0]["utc_time"].min().normalize()
    days = [middle.replace(month=1, day=20), middle.replace(month=3, day=20)]
    assert all(read("utc_time", d) < 0.35 for d in days)


def test_file_count_follows_table_size(spark, small_dir, mid_dir):
    small, mid = (session.table(spark, d, "trip_points") for d in (small_dir, mid_dir))
    assert maintenance.files_for(mid, 20_000, 1) > 4 * maintenance.files_for(small, 20_000, 1)
    assert maintenance.files_for(small) == 8


def test_no_task_sorts_a_large_file(spark):
    two_gigabytes = spark.range(2**28)
    assert maintenance.files_for(two_gigabytes) == 64
