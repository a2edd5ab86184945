"""Recommend products using association rules and recent popularity.

A product's score for a buyer is its share of recent sales plus a boost from rules triggered by the
buyer's purchases. Products with no matching rule are ranked by popularity alone, so the exact top-k
over the whole catalog can be found without a cross join of buyers and products.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.money import total
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.dedupe import drop_repeats
from tillhouse.operators.joins import join_skewed, find_missing_keys, anti_join_keys
from tillhouse.operators.ranking import with_running_totals
from tillhouse.runtime.filesystem import HIGH_COMPRESSION_CODEC
from tillhouse.runtime.scratch import materialize
from tillhouse.sales.basis import join_lines_to_orders
from tillhouse.sales.baskets import get_basket_items, compute_pair_affinity
from tillhouse.sources.shop import Shop

_HALF_LIFE_DAYS = 45
# Pseudo-counts of baskets and purchased products that shrink low-support estimates toward zero.
_SHRINKAGE_BASKETS = 10
_SHRINKAGE_PRODUCTS = 2
_PAGE_SIZE = 16


def get_purchases_before(
    orders: DataFrame, lines: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Materialize pre-cutoff order lines that have a known product and a non-null customer id.

    ``order_seq`` is the order's arrival sequence number, a more compact key than the order id.
    """
    prior_orders = orders.filter(
        F.col("order_customer_id").isNotNull() & (F.col("order_date") < cutoff)
    )
    non_null_lines = lines.select("order_id", "product_id").dropna()
    unknown_products = find_missing_keys(
        non_null_lines.select("product_id"), products.select("product_id")
    )
    valid_lines = join_lines_to_orders(
        prior_orders,
        anti_join_keys(non_null_lines, unknown_products),
        F.col("seq").alias("order_seq"),
    )
    customer_id = F.col("order_customer_id").alias("customer_id")
    days_ago = F.datediff(F.lit(cutoff), "order_date").alias("days_ago")
    purchases = valid_lines.select(
        customer_id, "order_id", "product_id", days_ago, "order_seq"
    )
    return materialize(purchases, HIGH_COMPRESSION_CODEC)


def compute_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's time-decayed ``share`` of sales and its ``rank`` by that share."""
    # Integer sums don't depend on row order, so ranks are deterministic across runs.
    weight = F.ceil(F.pow(0.5, F.col("days_ago") / _HALF_LIFE_DAYS) * 1000)
    weights = materialize(
        purchases.groupBy("product_id").agg(F.sum(weight).alias("weight"))
    )
    order_by = [F.desc("weight"), "product_id"]
    ranked, totals = with_running_totals(
        weights, order_by, rank=F.lit(1), so_far=F.col("weight")
    )
    share = F.col("weight") / max(1, totals["so_far"])
    return materialize(ranked.select("product_id", "rank", share.alias("share")))


def mine_association_rules(
    purchases: DataFrame, min_baskets: int, min_strength: float
) -> DataFrame:
    """Mine pairwise association rules from ``owned`` (antecedent) to ``product_id`` (consequent).

    ``strength`` is the consequent's probability in baskets with the antecedent minus its overall
    probability, shrunk toward zero.
    """
    pairs = compute_pair_affinity(get_basket_items(purchases), min_baskets)
    excess_count = F.col("baskets_both") * (1 - 1 / F.col("lift"))
    directed_rules = [
        F.struct(
            F.col(f"product_{source}").alias("owned"),
            F.col(f"product_{target}").alias("product_id"),
            (excess_count / (F.col(f"baskets_{source}") + _SHRINKAGE_BASKETS)).alias(
                "strength"
            ),
        )
        for source, target in ("ab", "ba")
    ]
    return pairs.select(F.inline(F.array(directed_rules))).filter(
        F.col("strength") >= min_strength
    )


def recommend(
    purchases: DataFrame,
    top_k: int = 10,
    min_baskets: int = 3,
    min_strength: float = 0.05,
    basket: str = "order_id",
) -> DataFrame:
    """Return each buyer's ``top_k`` products among those that only other buyers have purchased.

    A rule requires at least ``min_baskets`` baskets with both products and a strength of at least
    ``min_strength``. These thresholds filter out chance co-occurrences; set them to 1 and 0 to keep
    every positive association. ``basket`` names the basket key column. Pair counting and candidate
    generation use popularity ranks for products and integer surrogate keys for buyers, which are
    much more compact than the original ids.
    """
    popularity = compute_popularity(purchases)
    customers = purchases.select("customer_id").distinct()
    buyer_keys = materialize(
        customers.withColumn("buyer", F.monotonically_increasing_id())
    )
    keyed_purchases = join_skewed(purchases, buyer_keys, "customer_id", "left")
    sales = keyed_purchases.select(
        "buyer", F.col(basket).alias("order_id"), "product_id"
    )
    ranked = join_skewed(sales, popularity, "product_id").select(
        "buyer", "order_id", "rank"
    )
    ranked = materialize(ranked, HIGH_COMPRESSION_CODEC)
    purchased = materialize(ranked.select("buyer", "rank").distinct())
    buyers = purchased.groupBy("buyer").agg(F.count("*").alias("products"))
    keyed_by_rank = ranked.withColumnRenamed("rank", "product_id")
    rules = mine_association_rules(keyed_by_rank, min_baskets, min_strength).toDF(
        "owned", "rank", "strength"
    )
    candidates = union_by_name(
        _get_rule_candidates(purchased, buyers, join_skewed(rules, popularity, "rank")),
        _get_popular_candidates(buyers, popularity, top_k),
        purchased.withColumn("has", F.lit(True)),
    )
    # Sum rule contributions as decimals so that scores don't depend on row order.
    score = F.max("share") + total(F.col("pull").cast("decimal(8,7)")).cast("double")
    scored = candidates.groupBy("buyer", "rank").agg(
        score.alias("score"), F.count("has").alias("has")
    )
    position = F.row_number().over(
        Window.partitionBy("buyer").orderBy(F.desc("score"), "rank")
    )
    top_products = (
        scored.filter("has = 0")
        .withColumn("place", position)
        .filter(F.col("place") <= top_k)
    )
    with_ids = join_skewed(top_products, popularity, "rank").join(
        buyer_keys, "buyer", "left"
    )
    return with_ids.select("customer_id", "place", "product_id", "score")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per buyer, based on orders before the launch date."""
    shop = Shop(spark, data_dir)
    orders = shop.orders(drop_repeats)
    lines = shop.lines(drop_repeats)
    purchases = get_purchases_before(orders, lines, shop.products(), policy.LAUNCH_DATE)
    return recommend(purchases, basket="order_seq")


def _get_rule_candidates(
    purchased: DataFrame, buyers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Match rules to each buyer's purchases, with each rule's score contribution in ``pull``."""
    antecedents = purchased.select("buyer", F.col("rank").alias("owned"))
    matched = join_skewed(join_skewed(antecedents, buyers, "buyer"), rules, "owned")
    return matched.withColumn(
        "pull", F.col("strength") / (F.col("products") + _SHRINKAGE_PRODUCTS)
    )


def _get_popular_candidates(
    buyers: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return enough popular products per buyer to leave ``top_k`` after excluding purchases."""
    max_rank = F.col("products") + top_k
    pages = F.explode(
        F.sequence(F.lit(1).cast("bigint"), F.ceil(max_rank / _PAGE_SIZE))
    )
    paged_products = popularity.withColumn("page", F.ceil(F.col("rank") / _PAGE_SIZE))
    candidates = join_skewed(buyers.withColumn("page", pages), paged_products, "page")
    return candidates.filter(F.col("rank") <= max_rank)
