"""Build and write each variant of the sales mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import drop_repeats
from tillhouse.plans.dimensions import build_dimension_versions
from tillhouse.runtime.filesystem import HIGH_COMPRESSION_CODEC
from tillhouse.runtime.scratch import materialize, scratch_folder
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.feeds import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, Feed
from tillhouse.sources.shop import Shop
from tillhouse.sources.stored import StoredTable
from tillhouse.warehouse.mart import (
    Star,
    refresh_mart,
    build_sales_rows,
    build_point_in_time_sales_rows,
)
from tillhouse.warehouse.silver import build_silver_rows
from tillhouse.warehouse.tables import SALES_MART


def build_star_schema(shop: Shop) -> Star:
    """Compute the facts and dimensions that daily extract loads would produce, without writing them."""

    def build_fact(feed: Feed) -> DataFrame:
        key = feed.id_field.standard
        non_null_df = build_silver_rows(shop, feed).filter(F.col(key).isNotNull())
        return drop_repeats(non_null_df, [key], ["ingestion_date", "seq"])

    return Star(
        *run_concurrently(shop.spark, build_fact, [ORDERS, ORDER_DETAILS]),
        products=build_dimension_versions(shop, PRODUCTS),
        customers=build_dimension_versions(shop, CUSTOMERS),
    )


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart that joins each order line to all its product and customer versions."""
    return _store_mart(build_sales_rows(build_star_schema(Shop(spark, data_dir))))


def sales_mart_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart using current dimension versions, so no order line is duplicated."""
    return _store_mart(
        build_sales_rows(build_star_schema(Shop(spark, data_dir)).current())
    )


def sales_mart_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the point-in-time mart, with prices and addresses as of each order date."""
    shop = Shop(spark, data_dir)
    orders = shop.orders(drop_repeats)
    lines = shop.lines(drop_repeats)
    return _store_mart(
        build_point_in_time_sales_rows(
            orders, lines, shop.sent(PRODUCTS), shop.sent(CUSTOMERS)
        )
    )


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mart, apply the last load date incrementally and return the rows it adds."""
    shop = Shop(spark, data_dir)
    tables = build_star_schema(shop).trimmed()
    star = Star(
        *run_concurrently(
            spark, lambda df: materialize(df, HIGH_COMPRESSION_CODEC), tables
        )
    )
    mart = _create_scratch_mart(spark)
    backfill_dates, incremental_dates = shop.backfill_and_last_day()
    refresh_mart(mart, star, backfill_dates)
    refresh_mart(mart, star, incremental_dates)
    return mart.read_batch(incremental_dates[0]) if incremental_dates else mart.read()


def _create_scratch_mart(spark: SparkSession) -> StoredTable:
    return SALES_MART.stored_in(spark, scratch_folder(spark, "warehouse"))


def _store_mart(df: DataFrame) -> DataFrame:
    mart = _create_scratch_mart(df.sparkSession)
    mart.overwrite(df)
    return mart.read()
