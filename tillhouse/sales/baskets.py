"""Market basket analysis: product pair affinity and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.itemsets import find_frequent_itemsets, find_frequent_pairs
from tillhouse.operators.joins import join_skewed
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.shop import Shop


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Materialize the distinct products (``item``) in each order (``basket``)."""
    items = lines.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
    return materialize(items.dropna().distinct())


def compute_pair_affinity(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute lift and two-way confidence for pairs in at least ``min_baskets`` baskets."""
    pairs = find_frequent_pairs(items, min_baskets).toDF(
        "product_a", "product_b", "baskets_both"
    )
    item_support = items.groupBy("item").count()
    for side in "ab":
        product_col = f"product_{side}"
        pairs = join_skewed(
            pairs, item_support.toDF(product_col, f"baskets_{side}"), product_col
        )
    total_baskets = items.agg(F.count_distinct("basket")).scalar()
    pair_support = F.col("baskets_both")
    return pairs.select(
        "product_a", "product_b", pair_support, "baskets_a", "baskets_b"
    ).withColumns(
        {
            "confidence_ab": pair_support / F.col("baskets_a"),
            "confidence_ba": pair_support / F.col("baskets_b"),
            "lift": pair_support
            / F.col("baskets_a")
            * total_baskets
            / F.col("baskets_b"),
        }
    )


def find_bundle_candidates(items: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Return itemsets of two or more products that appear in at least ``min_baskets`` baskets."""
    return find_frequent_itemsets(items, min_baskets).select(
        F.array_join("itemset", ",").alias("products"),
        F.size("itemset").alias("set_size"),
        "baskets",
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report affinity metrics for product pairs that appear in at least three orders."""
    return compute_pair_affinity(get_basket_items(Shop(spark, data_dir).lines()))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report itemsets of two or more products that appear in at least ten orders."""
    return find_bundle_candidates(get_basket_items(Shop(spark, data_dir).lines()))
