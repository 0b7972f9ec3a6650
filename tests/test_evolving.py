"""Deliveries with added, missing and retyped columns."""

import pytest
from pyspark.sql.types import StructType

from fleetlake import session
from fleetlake.sources.evolving import EvolvingTable


def test_stage_takes_new_columns_and_raw_rejects_them(spark):
    frames = [
        spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (4, "d", 4.0)], "day int, id string, miles double"),
        spark.createDataFrame([(2, "b", 2.0, "x"), (5, "e", 5.0, "y")], "day int, ID string, miles double, extra string"),
        spark.createDataFrame([(3, "c", "3")], "day int, id string, miles string"),
        spark.createDataFrame([(6, "f")], "day int, id string"),
    ]
    schema = StructType.fromDDL("day int, id string, miles double")
    got = {}
    for name, accepts_new in (("stage", True), ("raw", False)):
        table = EvolvingTable(spark, session.fresh_path(spark, name), schema, accepts_new)
        assert table.read().count() == 0
        table.load(frames, "day")
        log = spark.read.parquet(f"{table.path}/log").orderBy("delivery").collect()
        got[name] = [(r["status"], r["delivered_rows"], r["table_rows"], r["table_columns"]) for r in log]
        rows = sorted(tuple(r) for r in table.read().fillna("-").fillna(-1.0).collect())
        assert "miles is string, not double" in log[2]["reason"]
        ledger = spark.read.parquet(f"{table.path}/ledger").where("delivery is not null").collect()
        if accepts_new:
            assert rows[2] == (2, "b", 2.0, "x") and rows[-1] == (6, "f", -1.0, "-") and len(rows) == 6
            assert [tuple(r) for r in ledger] == [("2", "extra", "string")]
        else:
            assert rows == [(1, "a", 1.0), (1, "a", 1.0), (4, "d", 4.0), (6, "f", -1.0)] and ledger == []
    assert len(schema) == 3
    no = "rejected"
    assert got["stage"] == [("loaded", 2, 2, 3), ("loaded", 1, 3, 4), (no, 1, 3, 4), ("loaded", 1, 4, 4), ("loaded", 1, 5, 4), ("loaded", 1, 6, 4)]
    assert got["raw"] == [("loaded", 2, 2, 3), (no, 1, 2, 3), (no, 1, 2, 3), ("loaded", 1, 3, 3), (no, 1, 3, 3), ("loaded", 1, 4, 3)]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_status_arrivals_and_fleet_match_reference(spark, request, which):
    from fleetlake.plans import arrivals, enrolled_status, fleet
    from tests.conftest import assert_same, duck

    d = request.getfixturevalue(which)
    assert_same(arrivals.missing_deliveries_job(spark, d), duck(d, arrivals.MISSING_DELIVERIES_SQL))
    assert_same(fleet.resolve_fleet_vehicles_job(spark, d), duck(d, fleet.RESOLVE_FLEET_VEHICLES_SQL))
    assert_same(enrolled_status.enrolled_device_status_job(spark, d), duck(d, enrolled_status.ENROLLED_DEVICE_STATUS_SQL))
