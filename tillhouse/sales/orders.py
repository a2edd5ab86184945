"""Order and line exports, keys and labels, plus order time and basket size distributions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.calendar import calendar_columns
from tillhouse.functions.hashing import uuid5
from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.columns import explode_values, union_by_name
from tillhouse.operators.sampling import weighted_label
from tillhouse.runtime.scratch import scratch_folder
from tillhouse.sources.feeds import ORDER_DETAILS, ORDERS
from tillhouse.sources.shop import Shop
from tillhouse.sources.sorted_files import read_with_position, write_sorted


def export_newest_first(orders: DataFrame, path: str) -> DataFrame:
    """Write orders sorted by date descending, then ID, and return them with their sort position."""
    columns = [
        "order_id",
        "order_date",
        "order_customer_id",
        "payment_method",
        "order_platform",
    ]
    write_sorted(
        orders.select(columns), [F.desc_nulls_last("order_date"), "order_id"], path
    )
    return read_with_position(orders.sparkSession, path, "sort_position")


def count_orders_by_basket_size(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count orders by platform and number of lines, including orders with no lines."""
    baskets = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("product_quantity").alias("units")
    )
    counts = (
        orders.join(baskets, "order_id", "left")
        .groupBy("order_platform", F.coalesce("lines", F.lit(0)).alias("basket_size"))
        .agg(F.count("*").alias("orders"), total("units").alias("units"))
    )
    share = safe_divide(
        F.col("orders"), F.sum("orders").over(Window.partitionBy("order_platform"))
    )
    return counts.select(
        "order_platform", "basket_size", "orders", share.alias("share"), "units"
    )


def count_orders_by_hour_of_week(orders: DataFrame) -> DataFrame:
    """Count orders for each of the 168 hours of the week and find each hour's peak date."""
    dated_orders = orders.filter(F.col("order_ts").isNotNull())
    hourly_counts = dated_orders.groupBy(
        "order_date", F.hour("order_ts").alias("hour_of_day")
    ).count()
    hour_spine = (
        orders.sparkSession.range(1)
        .select(explode_values(range(1, 8), "int").alias("weekday"))
        .withColumn("hour_of_day", explode_values(range(24), "int"))
    )
    peak_sort_key = F.when(F.col("count") > 0, F.struct(-F.col("count"), "order_date"))
    profile = (
        union_by_name(
            hour_spine, hourly_counts.withColumn("weekday", F.weekday("order_date") + 1)
        )
        .groupBy("weekday", "hour_of_day")
        .agg(
            total("count").alias("orders"),
            F.coalesce(F.max("count"), F.lit(0)).alias("peak_orders"),
            F.min_by("order_date", peak_sort_key).alias("peak_date"),
        )
    )
    share = safe_divide(
        F.col("orders"), hourly_counts.agg(F.sum("count")).scalar()
    ).alias("share")
    return profile.select(
        "weekday", "hour_of_day", "orders", share, "peak_orders", "peak_date"
    )


def orders_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders to globally sorted files, newest first, and return the exported rows."""
    export_dir = scratch_folder(spark, "export")
    return export_newest_first(Shop(spark, data_dir).orders(), f"{export_dir}/orders")


def business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the calendar attributes of its order date."""
    orders = Shop(spark, data_dir).orders().select("order_id", "order_date")
    return orders.withColumns(calendar_columns(F.col("order_date")))


def deterministic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line record's key from its order and product IDs, stable across reloads."""
    lines = Shop(spark, data_dir).sent(ORDER_DETAILS)
    line_key = uuid5(F.concat("order_id", F.lit("|"), "product_id"))
    return lines.select(
        "seq", "order_id", "product_id", line_key.alias("line_key")
    ).distinct()


def assign_orders_weighted(
    spark: SparkSession, data_dir: str, seed: int = policy.DEFAULT_SEED
) -> DataFrame:
    """Assign each order a platform label from its ID and the seed, weighted by planned share."""
    label = weighted_label(F.col("order_id"), policy.PLATFORM_SHARES, seed)
    order_ids = Shop(spark, data_dir).sent(ORDERS).select("order_id").dropna()
    return order_ids.withColumn("label", label).distinct()


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of lines per order on each platform."""
    shop = Shop(spark, data_dir)
    return count_orders_by_basket_size(shop.orders(), shop.lines())


def order_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order volume and peak load by weekday and hour."""
    return count_orders_by_hour_of_week(Shop(spark, data_dir).orders())
