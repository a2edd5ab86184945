"""Tests for loading fact tables and joining them to dimension versions."""

import pytest

from tests.support.compare import assert_same_table
from tests.support.rows import day, table, values
from tillhouse.plans.marts import build_star_schema
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.mart import Star, refresh_mart, build_sales_rows
from tillhouse.warehouse.tables import SALES_MART

LINES_SCHEMA = (
    "order_details_id string, product_quantity int, ingestion_date date, seq int"
)


def test_incremental_mart_refresh_matches_full_rebuild(spark, awkward_shop, root):
    shop = Shop(spark, awkward_shop.data_dir)
    star = Star(*map(materialize, build_star_schema(shop)))
    load_dates = shop.load_days()
    mart = SALES_MART.stored_in(spark, root)
    for batch_dates in (load_dates[:3], load_dates[2:5], load_dates, load_dates[-1:]):
        refresh_mart(mart, star, batch_dates)
    assert len(mart.folders()) == 3
    assert_same_table(mart.read().toArrow(), build_sales_rows(star).toArrow())
