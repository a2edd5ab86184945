"""Audits of the basic SCD2 merge's history and the mart fan-out from joining all versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.clock import scheduled_load_time
from tillhouse.functions.money import to_decimal_amount, safe_divide, total
from tillhouse.operators import scd2
from tillhouse.operators.changes import (
    CHANGE_ORDER,
    closes_version,
    is_change,
    opens_version,
)
from tillhouse.operators.columns import blanks_to_null, union_by_name
from tillhouse.operators.joins import join_skewed
from tillhouse.sources.feeds import CUSTOMERS, PRODUCTS, Feed
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.mart import Star
from tillhouse.warehouse.tables import CUSTOMER_TRACKED_COLUMNS


def find_suspect_histories(versions: DataFrame) -> DataFrame:
    """Return customers with multiple active versions, or any unchanged or stale version.

    A version is stale if it superseded a more recent update. Windows hold one row per load date.
    """
    history_window = Window.partitionBy("customer_id").orderBy(scd2.START)
    tracked_values = F.struct(*CUSTOMER_TRACKED_COLUMNS)
    flagged = versions.withColumns(
        {
            "unchanged": tracked_values == F.lag(tracked_values).over(history_window),
            "stale": F.col("updated_at") < F.max("updated_at").over(history_window),
        }
    )
    counts = flagged.groupBy("customer_id").agg(
        F.count("*").alias("versions"),
        F.count_if(scd2.is_active()).alias("active_versions"),
        F.count_if("unchanged").alias("unchanged_versions"),
        F.count_if("stale").alias("stale_versions"),
    )
    return counts.filter(
        "active_versions > 1 OR unchanged_versions > 0 OR stale_versions > 0"
    )


def measure_fanout(star: Star) -> DataFrame:
    """Compare monthly mart rows and revenue across all versions with counting each line once.

    Avoids building the mart by weighting each line by product versions times customer versions.
    """
    price = to_decimal_amount(F.col("product_price"))
    products = star.products.groupBy("product_id").agg(
        F.count("*").alias("versions"),
        F.sum(price).alias("all_prices"),
        F.max_by(price, scd2.START).alias("last_price"),
    )
    by_customer = star.customers.groupBy(
        F.col("customer_id").alias("order_customer_id")
    )
    orders = join_skewed(
        star.orders, by_customer.agg(F.count("*").alias("copies")), "order_customer_id"
    )
    month = month_start(F.col("order_date")).alias("month_start")
    quantity = F.col("product_quantity")
    sales = (
        join_skewed(star.lines, orders.select("order_id", month, "copies"), "order_id")
        .groupBy("month_start", "product_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(quantity).alias("units"),
            F.sum("copies").alias("copied_lines"),
            F.sum(quantity * F.col("copies")).alias("copied_units"),
        )
    )
    single_revenue = total(F.col("last_price") * F.col("units"))
    mart_revenue = total(F.col("all_prices") * F.col("copied_units"))
    return (
        sales.join(products, "product_id")
        .groupBy("month_start")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.col("copied_lines") * F.col("versions")).alias("mart_rows"),
            single_revenue.cast("double").alias("single_revenue"),
            mart_revenue.cast("double").alias("mart_revenue"),
            safe_divide(mart_revenue, single_revenue).alias("inflation"),
        )
    )


def classify_changes(changes: DataFrame, key: str) -> DataFrame:
    """Count each day's CDC rows by merge action: skipped (by reason), closing or opening."""
    daily_changes = changes.groupBy("process_date", key).agg(
        F.count("*").alias("sent"),
        F.max_by("cdc_operation", F.struct(*CHANGE_ORDER)).alias("cdc_operation"),
    )
    has_key = F.col(key).isNotNull()
    return daily_changes.groupBy("process_date").agg(
        F.sum("sent").alias("row_count"),
        total(F.when(~has_key, F.col("sent"))).alias("without_id"),
        total(F.when(has_key, F.col("sent") - 1)).alias("superseded"),
        (F.count(key) - F.count_if(has_key & is_change())).alias("ignored"),
        F.count_if(has_key & closes_version()).alias("closing"),
        F.count_if(has_key & opens_version()).alias("opening"),
    )


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CDC row counts by merge action for every customer and product load."""
    shop = Shop(spark, data_dir)

    def classify_feed(feed: Feed) -> DataFrame:
        counts = classify_changes(
            blanks_to_null(shop.sent(feed)), feed.id_field.standard
        )
        return counts.select(F.lit(feed.name).alias("table_name"), "*")

    return union_by_name(classify_feed(CUSTOMERS), classify_feed(PRODUCTS))


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose SCD2 history fails an integrity check."""
    changes = blanks_to_null(Shop(spark, data_dir).sent(CUSTOMERS))
    return find_suspect_histories(_build_daily_versions(changes, "customer_id"))


def mart_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly mart fan-out caused by joining every dimension version."""
    shop = Shop(spark, data_dir)
    sources = shop.orders(), shop.lines(), shop.sent(PRODUCTS), shop.sent(CUSTOMERS)
    orders, lines, products, customers = map(blanks_to_null, sources)
    versions = _build_daily_versions(products, "product_id"), _build_daily_versions(
        customers, "customer_id"
    )
    return measure_fanout(
        Star(orders, lines.dropna(subset="order_details_id"), *versions)
    )


def _build_daily_versions(changes: DataFrame, key: str) -> DataFrame:
    """Build the SCD2 versions daily merges produce, keeping source columns the dimension drops."""
    timestamped = changes.withColumn(
        scd2.START, scheduled_load_time(F.col("process_date"))
    )
    return scd2.open_versions(scd2.get_latest_changes_per_batch(timestamped, key), key)
