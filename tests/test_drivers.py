"""Driver feeds against reference SQL, and a second run that changes nothing."""

import pytest

from fleetlake.plans import drivers
from tests import conftest


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_driver_feeds(spark, request, folder, monkeypatch):
    monkeypatch.setattr(conftest, "TABLES", ["driver_reports"])
    tables_dir = request.getfixturevalue(folder)
    stored = drivers.harmonize_driver_feeds_job(spark, tables_dir)
    conftest.assert_same(stored, conftest.duck(tables_dir, drivers.HARMONIZE_DRIVER_FEEDS_SQL))
    replaced = drivers.replace_generic_sources_job(spark, tables_dir)
    conftest.assert_same(replaced, conftest.duck(tables_dir, drivers.REPLACE_GENERIC_SOURCES_SQL))
    again = drivers.replace_generic_sources(replaced).select(*drivers.COLUMNS)
    assert again.exceptAll(replaced).count() == 0 == replaced.exceptAll(again).count()
