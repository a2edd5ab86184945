"""Restate the fact tables and the mart with the corrections that daily loads leave unapplied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import blanks_to_null
from tillhouse.operators.joins import might_match
from tillhouse.plans.facts import load_extracts
from tillhouse.runtime.scratch import scratch_folder
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.feeds import ORDER_DETAILS, ORDERS, Feed
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.mart import restate_mart, build_sales_rows
from tillhouse.warehouse.namespace import Warehouse
from tillhouse.warehouse.silver import SILVER_TABLES

_JOURNAL_COLUMNS = (
    "order_details_id",
    "order_id",
    "order_date",
    "payment_method",
    "order_platform",
    "customer_id",
    "product_name",
    "product_quantity",
    "total_revenue",
)


def apply_corrections(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    raw_lines: DataFrame,
    current: bool = False,
) -> DataFrame:
    """Apply raw CDC updates (operation U) and return the retracted and inserted mart rows.

    Set ``current`` if the mart joins order lines to current dimension versions only. Each table is
    updated atomically. The operation is idempotent, and a rerun completes an interrupted run.
    """
    corrections = {
        feed: SILVER_TABLES[feed].transform(
            blanks_to_null(raw_df.filter(F.col("op") == "U"))
        )
        for feed, raw_df in {ORDERS: raw_orders, ORDER_DETAILS: raw_lines}.items()
    }

    def correct_fact_table(feed: Feed) -> DataFrame:
        warehouse.facts[feed].correct(corrections[feed])
        return corrections[feed].select(feed.id_field.standard)

    order_ids, line_ids = run_concurrently(
        warehouse.spark, correct_fact_table, corrections
    )
    star = warehouse.star().current() if current else warehouse.star()
    if load_dates := warehouse.mart.days():
        star = star.through(load_dates[-1])
    candidate_lines = star.lines.filter(might_match(order_ids) | might_match(line_ids))
    change_log = restate_mart(warehouse.mart, star, candidate_lines)
    warehouse.refresh_schema()
    return change_log


def fact_corrections_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original facts, build the mart, apply corrections and return the changed sales rows."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, scratch_folder(spark, "lake"))
    load_extracts(shop, warehouse, shop.load_days())
    warehouse.mart.overwrite(build_sales_rows(warehouse.star().current()))
    change_log = apply_corrections(
        warehouse, shop.raw(ORDERS), shop.raw(ORDER_DETAILS), current=True
    )
    # If only unreported columns changed, a line's retraction and insertion match and cancel out.
    changes = change_log.groupBy(*_JOURNAL_COLUMNS).agg(
        F.collect_set("change_type").alias("types")
    )
    return changes.filter(F.size("types") == 1).select(
        F.col("types")[0].alias("change_type"), *_JOURNAL_COLUMNS
    )
