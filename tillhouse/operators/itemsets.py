"""Exact frequent itemset mining for baskets of any size.

The input has one row per distinct ``basket`` and ``item``. It is scanned several times, so it
should be materialized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import join_skewed
from tillhouse.runtime.scratch import materialize

NARROW_BASKET_ITEMS = 256
_PAIR = ["item_a", "item_b"]


def find_frequent_pairs(
    items: DataFrame, min_support: int, narrow_items: int = NARROW_BASKET_ITEMS
) -> DataFrame:
    """Find pairs ``item_a < item_b`` whose support count, ``baskets``, is at least ``min_support``.

    Pairs are enumerated only for baskets of up to ``narrow_items`` items, which bounds the work per
    item. Wider baskets are still counted exactly, by probing them for each candidate pair.
    """
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("width"))
    wide_baskets = materialize(basket_sizes.filter(F.col("width") > narrow_items))
    if wide_baskets.isEmpty():
        return _count_narrow_pairs(items).filter(F.col("baskets") >= min_support)
    narrow_counts = materialize(
        _count_narrow_pairs(join_skewed(items, wide_baskets, "basket", "left_anti"))
    )
    wide_items = materialize(join_skewed(items, wide_baskets, "basket"))
    candidates = union_by_name(
        narrow_counts.select(_PAIR),
        _find_wide_only_candidates(wide_items, min_support, narrow_items),
    )
    counts = union_by_name(
        narrow_counts, _count_wide_pairs(candidates.distinct(), wide_items)
    )
    totals = counts.groupBy(_PAIR).agg(F.sum("baskets").alias("baskets"))
    return totals.filter(F.col("baskets") >= min_support)


def find_frequent_itemsets(
    items: DataFrame, min_support: int, narrow_items: int = NARROW_BASKET_ITEMS
) -> DataFrame:
    """Find every sorted ``itemset`` of two or more items in at least ``min_support`` baskets.

    Itemsets grow by one item per iteration, with no size limit. For the baskets that contain it,
    each itemset tracks a ``tail`` of candidate extensions. Only frequent itemsets are extended.
    """
    pairs = materialize(find_frequent_pairs(items, min_support, narrow_items))
    results = [pairs.select(F.array(*_PAIR).alias("itemset"), "baskets")]
    frontier = _extend_itemsets(materialize(_build_tails(items, pairs)))
    while not frontier.filter(F.size("tail") > 0).isEmpty():
        candidates = _extend_itemsets(frontier)
        counts = candidates.groupBy("itemset").agg(F.sum("copies").alias("baskets"))
        frequent = counts.filter(F.col("baskets") >= min_support)
        frontier = materialize(join_skewed(candidates, frequent, "itemset"))
        results.append(
            frontier.select(F.sort_array("itemset").alias("itemset"), "baskets")
        )
    return union_by_name(*results).distinct()


def _count_narrow_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    later_item = F.explode(F.slice("items", F.col("at") + 2, F.size("items")))
    pairs = exploded.select("item_a", later_item.alias("item_b"))
    return pairs.groupBy(_PAIR).agg(F.count("*").alias("baskets"))


def _find_wide_only_candidates(
    wide_items: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Find candidate pairs that could reach ``min_support`` in wide baskets alone.

    For both items of such a pair, the smallest shared basket ranks below at least
    ``min_support - 1`` others by size. Each item can therefore skip that many of its largest
    baskets (prefix filtering, Bayardo et al., 2007), so a single huge basket yields no candidates.
    The remaining rows are self-joined in blocks.
    """
    size_key = F.struct("width", "basket")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(size_key.desc()))
    cutoffs = wide_items.withColumn("place", rank).filter(F.col("place") == min_support)
    prefixes = join_skewed(
        wide_items, cutoffs.select("item", size_key.alias("cutoff")), "item"
    )
    prefixes = prefixes.filter(size_key <= F.col("cutoff"))
    n_blocks = F.ceil(F.col("width") / block_size)
    all_blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), n_blocks - 1))
    left = prefixes.select(
        "basket", F.col("item").alias("item_a"), all_blocks.alias("block")
    )
    item_block = F.pmod(F.xxhash64("item"), n_blocks)
    right = prefixes.select(
        "basket", F.col("item").alias("item_b"), item_block.alias("block")
    )
    joined = left.repartition("basket", "block").join(right, ["basket", "block"])
    return joined.filter(F.col("item_a") < F.col("item_b")).select(_PAIR)


def _count_wide_pairs(candidates: DataFrame, wide_items: DataFrame) -> DataFrame:
    """Count each pair's wide baskets by probing the rarer item's baskets for the other item."""
    degrees = wide_items.groupBy("item").count()
    for item_col in _PAIR:
        candidates = join_skewed(
            candidates, degrees.toDF(item_col, f"{item_col}_degree"), item_col
        )
    probes = join_skewed(_orient_by_degree(candidates), wide_items, "item")
    basket_items = wide_items.select("basket", F.col("item").alias("partner"))
    matches = probes.join(basket_items, ["basket", "partner"], "left_semi")
    return matches.groupBy(_PAIR).agg(F.count("*").alias("baskets"))


def _build_tails(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build each item's ``tail`` of frequent partners per basket, and count identical tails.

    Each pair is assigned to its lower-degree item. This bounds the tail length by the square root
    of twice the number of pairs, regardless of basket size or item frequency.
    """
    degrees = (
        pairs.select(F.explode(F.array(*_PAIR)).alias("item")).groupBy("item").count()
    )
    for item_col in _PAIR:
        pairs = join_skewed(
            pairs, degrees.toDF(item_col, f"{item_col}_degree"), item_col
        )
    probes = join_skewed(
        items, _orient_by_degree(pairs).select("item", "partner"), "item"
    )
    basket_items = items.select("basket", F.col("item").alias("partner"))
    matches = probes.join(basket_items, ["basket", "partner"], "left_semi")
    tail = F.sort_array(F.collect_list("partner")).alias("tail")
    tails = matches.groupBy("basket", "item").agg(tail)
    grouped = tails.filter(F.size("tail") > 1).groupBy(
        F.array("item").alias("itemset"), "tail"
    )
    return grouped.agg(F.count("*").alias("copies"))


def _orient_by_degree(pairs: DataFrame) -> DataFrame:
    """Set ``item`` to each pair's lower-degree member and ``partner`` to the other."""
    is_a_first = F.col("item_a_degree") <= F.col("item_b_degree")
    return pairs.withColumns(
        {
            "item": F.when(is_a_first, F.col("item_a")).otherwise(F.col("item_b")),
            "partner": F.when(is_a_first, F.col("item_b")).otherwise(F.col("item_a")),
        }
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Emit one extended itemset per tail item, with the items after it as the new tail."""
    return itemsets.select("*", F.posexplode("tail").alias("at", "item")).select(
        F.array_append("itemset", F.col("item")).alias("itemset"),
        F.slice("tail", F.col("at") + 2, F.size("tail")).alias("tail"),
        "copies",
    )
