"""Current and historical views of the product catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import round_price
from tillhouse.operators.changes import (
    CHANGE_ORDER,
    get_states_by_period,
    filter_valid_changes,
)
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.dedupe import latest_per_key
from tillhouse.operators.sampling import sample_per_group
from tillhouse.sources.feeds import PRODUCTS
from tillhouse.sources.shop import Shop

# Sampling weights are inversely proportional to price; this floor caps the weight of cheap products.
_WEIGHT_PRICE_FLOOR = 100.0


def get_latest_changes(feed: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key, including deletes, with a deduplicated ``change_count``."""
    keyed_changes = feed.filter(F.col(key).isNotNull())
    change_counts = keyed_changes.groupBy(key).agg(
        F.count_distinct("seq").alias("change_count")
    )
    return latest_per_key(keyed_changes, [key], CHANGE_ORDER).join(change_counts, key)


def summarize_prices(products: DataFrame) -> DataFrame:
    """Compute product counts and min, max and mean prices, per category and overall."""
    measures = (
        F.count("*").alias("products"),
        F.count("product_price").alias("priced"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
        F.avg("product_price").alias("mean_price"),
    )
    return union_by_name(
        products.groupBy(F.lit("category").alias("scope"), "product_category").agg(
            *measures
        ),
        products.agg(F.lit("all").alias("scope"), *measures),
    )


def build_month_end_snapshots(feed: DataFrame) -> DataFrame:
    """Build month-end snapshots of each product through the month of the feed's latest change."""
    month = month_start(F.to_date("updated_at"))
    last_month = filter_valid_changes(feed, "product_id").agg(F.max(month)).scalar()
    last_valid_month = F.coalesce(F.add_months("valid_until", -1), last_month)
    states = get_states_by_period(feed, "product_id", month).withColumn(
        "last_month", last_valid_month
    )
    months = F.sequence("valid_from", "last_month", F.expr("INTERVAL 1 MONTH"))
    return states.withColumn("month", F.explode(months)).select(
        F.last_day("month").alias("month_end"),
        "product_id",
        "product_name",
        "product_category",
        round_price(F.col("product_price")).alias("product_price"),
        F.datediff(F.last_day("month"), F.to_date("updated_at")).alias(
            "days_unchanged"
        ),
    )


def latest_product_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product feed to the latest raw row per product."""
    latest = get_latest_changes(Shop(spark, data_dir).raw(PRODUCTS), "productid")
    attributes = [field.raw for field in PRODUCTS.own_fields[1:]]
    return latest.select(
        "productid", "seq", "op", *attributes, "updated_at", "change_count"
    )


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the prices of active products."""
    return summarize_prices(Shop(spark, data_dir).live_products())


def catalog_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end catalog snapshots based on the event time of each change."""
    return build_month_end_snapshots(Shop(spark, data_dir).sent(PRODUCTS))


def sample_products_per_brand(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = policy.DEFAULT_SEED
) -> DataFrame:
    """Sample active products per brand without replacement, weighted by inverse price."""
    active_products = (
        Shop(spark, data_dir)
        .live_products()
        .withColumnRenamed("product_price", "price")
    )
    weight = 1 / F.greatest("price", F.lit(_WEIGHT_PRICE_FLOOR))
    candidates = active_products.filter(F.col("price").isNotNull()).withColumn(
        "weight", weight
    )
    sampled = sample_per_group(
        candidates, "brand_name", "product_id", "weight", size, seed
    )
    return sampled.select("brand_name", "pick_no", "product_id", "price", "weight")
