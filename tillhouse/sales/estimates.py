"""Sketch-based approximate metrics that avoid shuffling every buyer or order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators.columns import explode_values
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.sketches import (
    SKETCH,
    build_hll_sketches,
    find_heavy_hitters,
    build_theta_sketches,
)
from tillhouse.runtime.scratch import materialize, scratch_folder
from tillhouse.sales.basis import join_lines_to_orders, compute_order_values
from tillhouse.sources.feeds import ORDER_DETAILS, ORDERS
from tillhouse.sources.shop import Shop
from tillhouse.sources.stored import StoredTable

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def store_buyer_sketches(orders: DataFrame, path: str) -> StoredTable:
    """Append one HyperLogLog (HLL) sketch of buyers per day, each at most 16 KB.

    Sketches merge without double counting, so late or duplicate orders can safely be appended.
    """
    valid_orders = orders.dropna(subset=["order_customer_id", "order_ts"])
    dated_orders = valid_orders.withColumn("order_date", F.to_date("order_ts"))
    table = StoredTable(orders.sparkSession, path, f"order_date date, {SKETCH} binary")
    table.publish(build_hll_sketches(dated_orders, "order_date", "order_customer_id"))
    return table


def estimate_active_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and monthly distinct buyers from HLL sketches alone."""
    buyers = F.hll_sketch_estimate(F.hll_union_agg(SKETCH))
    month = month_start(F.col("order_date"))
    daily = sketches.groupBy("order_date").agg(
        buyers.alias("buyers_day"), month.alias("month")
    )
    monthly = sketches.groupBy(month.alias("month")).agg(buyers.alias("buyers_month"))
    trailing = (
        sketches.withColumn("ahead", explode_values(range(30), "int"))
        .groupBy(F.date_add("order_date", "ahead").alias("order_date"))
        .agg(buyers.alias("buyers_30d"))
    )
    joined = daily.join(trailing, "order_date").join(monthly, "month")
    return joined.select("order_date", "buyers_day", "buyers_30d", "buyers_month")


def estimate_order_value_quantiles(order_values: DataFrame) -> DataFrame:
    """Return the exact count, min and max and approximate quantiles of order values by month."""
    value = F.col("revenue").cast("double")
    dated_orders = order_values.filter(F.col("order_date").isNotNull())
    quantiles = F.percentile_approx(
        value, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return dated_orders.groupBy(
        month_start(F.col("order_date")).alias("month_start")
    ).agg(
        F.count("*").alias("orders"),
        F.min(value).alias("min_value"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        F.max(value).alias("max_value"),
    )


def estimate_buyer_overlap(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """For each category pair, estimate the distinct buyers of each category and of both.

    To avoid a self-join on buyers, each category is reduced to one Theta sketch of at most 256 KB,
    and each output row intersects two sketches.
    """
    categories = products.select("product_id", "product_category").dropna()
    order_lines = join_lines_to_orders(orders.dropna(subset="order_customer_id"), lines)
    categorized = join_skewed(order_lines, categories, "product_id")
    sketches = materialize(
        build_theta_sketches(categorized, "product_category", "order_customer_id")
    )
    numbered = with_running_totals(sketches, ["product_category"], number=F.lit(1)).rows
    lower_number = F.explode(F.sequence(F.lit(1), F.col("number") - 1))
    pairs = (
        numbered.filter("number > 1")
        .select(lower_number, "number")
        .toDF("number_a", "number_b")
    )
    for side in "ab":
        join_key = f"number_{side}"
        lookup = numbered.select("number", "product_category", SKETCH)
        pairs = pairs.join(lookup.toDF(join_key, f"category_{side}", side), join_key)
    return pairs.select(
        "category_a",
        "category_b",
        F.theta_sketch_estimate("a").alias("buyers_a"),
        F.theta_sketch_estimate("b").alias("buyers_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("buyers_both"),
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 30-day and monthly active buyers from stored daily sketches."""
    orders = Shop(spark, data_dir).sent(ORDERS)
    return estimate_active_buyers(
        store_buyer_sketches(orders, scratch_folder(spark, "sketches")).read()
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each month."""
    shop = Shop(spark, data_dir)
    return estimate_order_value_quantiles(
        compute_order_values(shop.orders(), shop.lines(), shop.products())
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find products that account for at least ``share`` of raw order lines (0.1% by default)."""
    return find_heavy_hitters(
        Shop(spark, data_dir).sent(ORDER_DETAILS), "product_id", share
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    shop = Shop(spark, data_dir)
    return estimate_buyer_overlap(shop.orders(), shop.lines(), shop.products())
