"""Jobs whose inputs are empty at the smaller scales (no load on the day before
as_of, no defects of a kind), compared with their reference SQL at sf0.1."""

import os

import pytest

from fleetlake.plans import checks, enrollment, fields, reconcile
from tests.conftest import assert_same, data_root, duck

CASES = [
    (enrollment, "daily_mileage"),
    (reconcile, "mileage_drift"),
    (reconcile, "affected_points"),
    (reconcile, "trips_without_points"),
    (checks, "check_redelivery"),
    (checks, "check_measures"),
    (fields, "scan_partitioned_slice"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_at_sf01(spark, module, name):
    d = os.path.join(data_root(), "sf0.1")
    rows = duck(d, getattr(module, f"{name.upper()}_SQL"))
    assert_same(getattr(module, f"{name}_job")(spark, d), rows)
