"""Tests for the relational database export, using Derby embedded in the Spark process."""

import pytest

from tests.support.rows import day, table, values
from tillhouse.plans.export import warehouse_database_export

COLUMNS = {
    "id": "bigint",
    "label": "varchar(8)",
    "story": "varchar(65535)",
    "price": "double",
    "placed": "date",
    "ended": "timestamp_ntz",
}
SCHEMA = "id bigint, label string, story string, price double, placed date, ended timestamp_ntz"


def test_exports_full_warehouse_with_oversized_values(spark, awkward_shop):
    counts = values(warehouse_database_export(spark, awkward_shop.data_dir))
    assert len(counts) == 5
    assert all(stored == exported > 0 for _, stored, exported, _ in counts)
    assert [oversized > 0 for *_, oversized in counts] == [
        True,
        True,
        True,
        True,
        False,
    ]
