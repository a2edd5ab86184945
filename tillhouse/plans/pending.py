"""Merge pending price changes and profile edits into the dimensions as incremental loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog.pricing import build_price_updates
from tillhouse.customers.profiles import apply_edits
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.scd2 import START, with_end_as_text
from tillhouse.plans.silver import run_silver
from tillhouse.runtime.scratch import scratch_folder
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.feeds import CUSTOMERS, PRODUCTS, Feed
from tillhouse.sources.shop import Shop
from tillhouse.sources.silver import Silver
from tillhouse.warehouse.namespace import Warehouse
from tillhouse.warehouse.silver import SILVER_TABLES, build_silver_rows

# The weekday on which each feed's updates are loaded. Unlisted feeds are loaded daily.
_LOAD_WEEKDAYS = {PRODUCTS: "Saturday"}
_UPDATED_COLUMNS = {
    PRODUCTS: ("product_price",),
    CUSTOMERS: ("cust_email", "cust_phone", "cust_address", "cust_city"),
}


def merge_updates(
    root: str, feed: Feed, updates: DataFrame, watermark: date | None
) -> list[date]:
    """Ingest raw updates, merge them into their dimension day by day and return the load dates.

    Each row is assigned to the feed's first load after both its update date and ``watermark``. Its
    ``seq`` must be the request ID, which breaks timestamp ties. Reruns are idempotent.
    """
    spark = updates.sparkSession
    cutoff_date = F.greatest(F.to_date("updated_at"), F.lit(watermark).cast("date"))
    weekday = _LOAD_WEEKDAYS.get(feed)
    load_date = (
        F.next_day(cutoff_date, weekday) if weekday else F.date_add(cutoff_date, 1)
    )
    scheduled_updates = updates.withColumn("process_date", load_date)
    bronze = Bronze(spark, root)
    bronze.land(feed, scheduled_updates, batch=F.col("source"))
    load_dates = [day for day in bronze.days(feed) if day > (watermark or date.min)]
    run_silver(spark, root, *load_dates, feeds=[feed])
    Warehouse(spark, root).dimensions[feed].load(
        Silver(spark, root).read(SILVER_TABLES[feed], load_dates), load_dates
    )
    return load_dates


def pending_changes_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both dimensions, merge pending price and profile changes and return the new versions."""
    shop = Shop(spark, data_dir)
    root = scratch_folder(spark, "lake")
    backfill_dates = shop.load_days(CUSTOMERS, PRODUCTS)
    price_updates = build_price_updates(shop.live_products(), shop.price_requests())
    profile_updates = apply_edits(shop.live_customers(), shop.profile_edits())
    updates = {
        PRODUCTS: price_updates.withColumnRenamed("change_id", "seq"),
        CUSTOMERS: profile_updates.withColumnRenamed("edit_id", "seq"),
    }

    def backfill_and_merge(feed: Feed) -> DataFrame:
        dimension = Warehouse(spark, root).dimensions[feed]
        dimension.load(build_silver_rows(shop, feed), backfill_dates)
        load_dates = merge_updates(
            root, feed, updates[feed], max(backfill_dates, default=None)
        )
        new_versions = dimension.versions().filter(F.to_date(START).isin(load_dates))
        return with_end_as_text(new_versions).select(
            F.lit(dimension.spec.name).alias("table_name"),
            F.col(dimension.spec.key).alias("record_id"),
            START,
            "record_end_ts",
            "active_flag",
            F.col(dimension.spec.surrogate_key).alias("surrogate_key"),
            *_UPDATED_COLUMNS[feed],
        )

    return union_by_name(*run_concurrently(spark, backfill_and_merge, updates))
