"""Helpers for comparing a job's output with the result of its SQL definition."""

import math
from collections.abc import Callable
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa

from tillhouse.definitions import get_sql_definition
from tillhouse.sources.shop import Shop


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, shop: Shop) -> list[dict]:
    """Run the named SQL definition and return its rows as dicts."""
    return run_sql(get_sql_definition(name), shop.data_dir).to_pylist()


def assert_matches_sql(actual: pa.Table, job: Callable | str, data_dir: str) -> None:
    """Assert that a job's result matches its SQL definition run on the same tables."""
    assert_same_table(actual, run_sql(get_sql_definition(job), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for got, wanted in zip_longest(_sorted_rows(actual), _sorted_rows(expected)):
        rows_match = got and wanted and all(map(_values_match, got, wanted))
        assert (
            rows_match
        ), f"{len(actual)} rows for {len(expected)}, and {got} for {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
