"""End-to-end tests for the CLI, the daily job and the initial load."""

import shutil
from pathlib import Path

import pytest

from tests.support.rows import at, day, values
from tillhouse.cli import main
from tillhouse.sources.feeds import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS

LATER_LOAD = {"process_date": day(3)}
ROWS = {
    CUSTOMERS: [
        {"customerid": "c", "city": "x"},
        {"customerid": "c", "op": "U", **LATER_LOAD},
    ],
    PRODUCTS: [
        {"productid": "p", "price": 100.0},
        {"productid": "p", "price": 120.0, "op": "U", **LATER_LOAD},
    ],
    ORDERS: [{"orderid": "o", "customerid": "c", "orderdate": at("09:00")}],
    ORDER_DETAILS: [
        {"orderdetailid": "l", "orderid": "o", "productid": "p", "quantity": 2},
        {"orderdetailid": "orphan", "orderid": "unknown", **LATER_LOAD},
    ],
}


def list_paths_recursively(root: str) -> set[Path]:
    return set(Path(root).rglob("*"))


def test_cli_lists_and_runs_jobs(spark, sample_dir, root, capsys):
    main(["jobs"])
    assert "price_profile" in capsys.readouterr().out
    data_args = ["--data", str(sample_dir / "sf0.001")]
    main(["run", "price_profile", *data_args, "--output", f"{root}/profile"])
    assert "all" in values(spark.read.parquet(f"{root}/profile"), "scope")
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", *data_args])
