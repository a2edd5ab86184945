"""Tests for the SQL definitions that specify each job's expected output, where one exists."""

import pytest
from tillhouse.definitions import get_sql_definition
from tillhouse.jobs import all_jobs

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_sql_definition(job)
}


def test_definition_includes_only_referenced_ctes():
    sql = get_sql_definition("reorder_gaps")
    assert "first_orders AS (" in sql
    assert "bronze_products" not in sql
    assert get_sql_definition("no_such_job") is None
