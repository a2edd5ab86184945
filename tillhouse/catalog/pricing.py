"""Product pricing: price points and percentage changes clamped to category bounds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.money import (
    price_change_bounds,
    category_bounds,
    clamp,
    moved_price,
    price_point,
)
from tillhouse.operators.columns import union_by_name, with_audit_columns
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.sequences import with_window_columns, running_count
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feeds import PRODUCTS
from tillhouse.sources.shop import Shop

STEPS_PER_CHUNK = 100_000


def normalize_prices(
    products: DataFrame, bands: Mapping[str, policy.Bounds] = policy.PRICE_BANDS
) -> DataFrame:
    """Clamp each price to its category's band, then map it to a price point ending in 9."""
    clamped_price = clamp(
        F.col("product_price"), category_bounds(F.col("product_category"), bands)
    )
    return products.select(
        "product_id",
        "product_category",
        F.col("product_price").alias("price"),
        clamped_price.alias("clamped_price"),
    ).withColumn("price_point", price_point(F.col("clamped_price")))


def build_price_updates(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a raw update row per request, applying each independently to the current price."""
    updates = _clamp_request_rates(products, requests).withColumns(
        {
            "old_price": F.col("product_price"),
            "product_price": moved_price(F.col("product_price"), F.col("applied_rate")),
        }
    )
    raw_updates = with_audit_columns(
        PRODUCTS.as_raw(updates), "U", F.col("requested_at"), "repricing"
    )
    feed_columns = [field.raw for field in PRODUCTS.sent_fields]
    return raw_updates.select("change_id", *feed_columns, "old_price", "applied_rate")


def compound_prices(
    products: DataFrame, requests: DataFrame, steps_per_leg: int = STEPS_PER_CHUNK
) -> DataFrame:
    """Apply each product's price requests in order, rounding after every step.

    Rounding makes each step depend on the previous one. To bound task memory, a product's steps
    are split into chunks of at most ``steps_per_leg``, numbered by the ``leg`` column. Each
    iteration applies the next chunk for every product. One iteration is almost always enough.
    """
    priced_products = products.filter(F.col("product_price").isNotNull())
    start_prices = materialize(
        priced_products.select("product_id", "product_category", "product_price")
    )
    chunks = materialize(
        _chunk_rates(_clamp_request_rates(start_prices, requests), steps_per_leg)
    )
    results = [
        start_prices.select("product_id", F.lit(0).alias("leg"), "product_price")
    ]
    for chunk_number in range(1, (chunks.agg(F.max("leg")).first()[0] or 0) + 1):
        previous_prices = results[-1].select("product_id", "product_price")
        current_chunk = chunks.filter(F.col("leg") == chunk_number).join(
            previous_prices, "product_id"
        )
        price = F.aggregate("rates", F.col("product_price"), moved_price)
        results.append(
            materialize(current_chunk.withColumn("product_price", price).drop("rates"))
        )
    baseline = results[0].withColumns({"steps": F.lit(0), "clamped": F.lit(0)})
    return (
        union_by_name(baseline, *results[1:])
        .groupBy("product_id")
        .agg(
            F.min_by("product_price", "leg").alias("start_price"),
            F.max_by("product_price", "leg").alias("final_price"),
            F.sum("steps").alias("changes_applied"),
            F.sum("clamped").alias("changes_clamped"),
        )
    )


def price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price point of every active product."""
    return normalize_prices(Shop(spark, data_dir).live_products())


def reprice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product feed update rows from the pending price requests."""
    shop = Shop(spark, data_dir)
    return build_price_updates(shop.live_products(), shop.price_requests())


def reprice_compounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list after applying all pending price requests."""
    shop = Shop(spark, data_dir)
    return compound_prices(shop.live_products(), shop.price_requests())


def _clamp_request_rates(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate requests, join them to products and clamp their rates to category bounds.

    Requests with a null rate or no matching product are dropped.
    """
    matched = join_skewed(
        requests.dropna(subset="change_rate").distinct(), products, "product_id"
    )
    bounds = price_change_bounds(F.col("product_category"))
    return matched.withColumn("applied_rate", clamp(F.col("change_rate"), bounds))


def _chunk_rates(requests: DataFrame, chunk_size: int) -> DataFrame:
    """Split each product's ordered rates into arrays of at most ``chunk_size``, numbered from 1."""
    order_by = ["requested_at", "change_id"]
    numbered = with_window_columns(
        requests, "product_id", order_by, step=running_count(F.lit(True))
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("step", "applied_rate")))
    return numbered.groupBy(
        "product_id", F.ceil(F.col("step") / chunk_size).alias("leg")
    ).agg(
        sorted_steps["applied_rate"].alias("rates"),
        F.count("*").alias("steps"),
        F.count_if(F.col("applied_rate") != F.col("change_rate")).alias("clamped"),
    )
