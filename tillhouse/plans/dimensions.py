"""Build the customer and product SCD Type 2 dimensions from their CDC feeds.

Each job backfills a new table with all but the feed's last load date, then applies that date
incrementally to the stored table, as a scheduled run would.
"""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import scheduled_load_time
from tillhouse.functions.money import round_price
from tillhouse.operators import scd2
from tillhouse.operators.changes import is_change, get_row_images
from tillhouse.operators.columns import create_empty_df, union_by_name
from tillhouse.runtime.scratch import materialize, scratch_folder
from tillhouse.sources.feeds import CUSTOMERS, PRODUCTS, Feed
from tillhouse.sources.shop import Shop
from tillhouse.sources.stored import StoredTable
from tillhouse.warehouse.dimension import RETIRED, Dimension, StrictDimension
from tillhouse.warehouse.history import HistoryTable
from tillhouse.warehouse.silver import build_silver_rows
from tillhouse.warehouse.tables import (
    CDC_METADATA_COLUMNS,
    CUSTOMER_TRACKED_COLUMNS,
    DIM_CUSTOMER,
    DIM_CUSTOMER_STRICT,
    DIMENSIONS,
)

_MERGE_LOG_SCHEMA = (
    "week_start date, staged_rows bigint, superseded_rows bigint, ignored_winners bigint, "
    "versions_closed bigint, versions_added bigint, active_after bigint"
)


def build_dimension_versions(shop: Shop, feed: Feed) -> DataFrame:
    """Compute the versions daily merges of a feed would produce, without surrogate keys or writes."""
    key = feed.id_field.standard
    return scd2.open_versions(
        scd2.get_latest_changes_per_batch(build_silver_rows(shop, feed), key), key
    )


def merge_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and merge every load date, then return the stored customer dimension."""
    return _merge_feed(Shop(spark, data_dir), CUSTOMERS)


def merge_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and merge every load date, then return the stored product dimension."""
    return _merge_feed(Shop(spark, data_dir), PRODUCTS)


def dim_customer_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customer versions with the count of active versions per customer ID."""
    active_versions = build_dimension_versions(Shop(spark, data_dir), CUSTOMERS).filter(
        scd2.is_active()
    )
    return active_versions.select(
        "customer_id",
        "record_start_ts",
        "cdc_operation",
        "cust_email",
        "cust_phone",
        "cust_address",
        "cust_city",
        "cust_country",
        F.count("*").over(Window.partitionBy("customer_id")).alias("active_versions"),
    )


def merge_dim_customer_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict customer dimension: one active version per key, with no-op changes skipped."""
    shop = Shop(spark, data_dir)
    warehouse_dir = scratch_folder(spark, "warehouse")
    dimension = StrictDimension(
        spark, warehouse_dir, DIM_CUSTOMER_STRICT, CUSTOMER_TRACKED_COLUMNS
    )
    for load_dates in shop.backfill_and_last_day(CUSTOMERS):
        dimension.load(shop.sent(CUSTOMERS), load_dates)
    return scd2.with_end_as_text(
        dimension.versions().drop(*CDC_METADATA_COLUMNS), micros=True
    )


def product_history_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history table in event-time order, including late-arriving changes."""
    shop = Shop(spark, data_dir)
    attributes = {
        "product_name": "string",
        "product_category": "string",
        "product_price": "double",
    }
    history = HistoryTable(
        spark, scratch_folder(spark, "history"), "product_id", attributes
    )
    changes = shop.sent(PRODUCTS).withColumn(
        "product_price", round_price(F.col("product_price"))
    )
    for load_dates in shop.backfill_and_last_day(PRODUCTS):
        history.apply(
            changes.filter(F.col("process_date").isin(load_dates)), load_dates
        )
    return scd2.with_end_as_text(history.versions(), micros=True)


def merge_as_one_batch(
    dimension: Dimension, silver_df: DataFrame, load_dates: list[date]
) -> DataFrame:
    """Stage the given load dates, merge them as a single batch and return one row of merge metrics."""
    for day in load_dates:
        dimension.fill_stage(silver_df, [day])
    staged_df = dimension.stage.read()
    dimension.merge(day_by_day=False)
    dimension.empty_stage()
    latest_changes = scd2.get_latest_changes_per_batch(
        staged_df, dimension.spec.key, batch=[]
    )
    metric_flags = union_by_name(
        staged_df.select(F.lit(True).alias("staged")),
        latest_changes.select(F.coalesce(~is_change(), F.lit(True)).alias("ignored")),
        dimension.table.read_batch(load_dates[-1], RETIRED).select(
            F.lit(True).alias("closed")
        ),
        dimension.active().select(
            F.to_date(scd2.START).isin(load_dates).alias("added")
        ),
    )
    return metric_flags.agg(
        F.count("staged").alias("staged_rows"),
        (F.count("staged") - F.count("ignored")).alias("superseded_rows"),
        F.count_if("ignored").alias("ignored_winners"),
        F.count("closed").alias("versions_closed"),
        F.count_if("added").alias("versions_added"),
        F.count("added").alias("active_after"),
    )


def stage_weekly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate customer changes in staging, merge them weekly and return metrics for each merge."""
    shop = Shop(spark, data_dir)
    dimension = Dimension(spark, scratch_folder(spark, "warehouse"), DIM_CUSTOMER)
    silver_df = build_silver_rows(shop, CUSTOMERS)
    merge_log = [create_empty_df(spark, _MERGE_LOG_SCHEMA)]
    for week_start, load_dates in groupby(shop.load_days(CUSTOMERS), _week_start):
        metrics = merge_as_one_batch(dimension, silver_df, list(load_dates))
        merge_log.append(metrics.withColumn("week_start", F.lit(week_start)))
    return union_by_name(*merge_log).filter(F.col("staged_rows") > 0)


def find_late_arriving_customers(
    orders: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Find customers whose orders loaded before their first customer record, with the delay in days."""
    records_by_customer = get_row_images(customer_feed, "customer_id").groupBy(
        "customer_id"
    )
    resolved_dates = records_by_customer.agg(
        F.min("process_date").alias("resolved_date")
    )
    customer_id = F.col("order_customer_id")
    grouped_orders = orders.filter(customer_id.isNotNull()).groupBy(
        customer_id.alias("customer_id"), "process_date"
    )
    is_early = F.col("resolved_date").isNull() | (
        F.col("resolved_date") > F.col("process_date")
    )
    early_order_counts = (
        grouped_orders.count()
        .join(resolved_dates, "customer_id", "left")
        .filter(is_early)
    )
    return early_order_counts.groupBy("customer_id").agg(
        F.min("process_date").alias("placeholder_date"),
        F.min("resolved_date").alias("resolved_date"),
        F.sum("count").alias("early_orders"),
        F.datediff(F.min("resolved_date"), F.min("process_date")).alias("days_waiting"),
    )


def store_placeholders(late_customers: DataFrame, warehouse_dir: str) -> StoredTable:
    """Overwrite the placeholder table with one inferred member per unresolved customer.

    Placeholders share the dimension's schema, so a union with it keeps these customers' orders in
    the mart. Their surrogate keys are negative to avoid collisions with real versions.
    """
    placeholders = late_customers.filter(F.col("resolved_date").isNull()).withColumns(
        {
            scd2.START: scheduled_load_time(F.col("placeholder_date")),
            **scd2.validity_columns(closed_at=F.lit(None).cast("timestamp_ntz")),
        }
    )
    path = f"{warehouse_dir}/{DIM_CUSTOMER.name}_placeholder"
    table = StoredTable(late_customers.sparkSession, path, DIM_CUSTOMER.schema)
    surrogate_key = -scd2.surrogate_key("customer_id", "placeholder_date")
    table.overwrite(placeholders.withColumn(DIM_CUSTOMER.surrogate_key, surrogate_key))
    return table


def early_facts_placeholder_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving customers and write placeholders for those still unresolved."""
    shop = Shop(spark, data_dir)
    late_customers = materialize(
        find_late_arriving_customers(shop.orders(), shop.sent(CUSTOMERS))
    )
    store_placeholders(late_customers, scratch_folder(spark, "warehouse"))
    return late_customers


def _merge_feed(shop: Shop, feed: Feed) -> DataFrame:
    dimension = Dimension(
        shop.spark, scratch_folder(shop.spark, "warehouse"), DIMENSIONS[feed]
    )
    silver_df = build_silver_rows(shop, feed)
    for load_dates in shop.backfill_and_last_day(feed):
        dimension.load(silver_df, load_dates)
    return scd2.with_end_as_text(dimension.versions())


def _week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())
