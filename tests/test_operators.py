"""Test DataFrame operators against brute-force results on multi-partition inputs."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.rows import table, values
from tillhouse.catalog.pricing import compound_prices
from tillhouse.operators import sequences
from tillhouse.operators.columns import conform_to_schema, union_by_name
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.itemsets import find_frequent_itemsets, find_frequent_pairs
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.ranking import with_running_totals
from tillhouse.runtime.session import setting


def test_union_by_name_and_conform_to_schema_align_columns(spark):
    union_df = union_by_name(
        table(spark, "a int, b int", [(1, 2)]), table(spark, "c int, a int", [(3, 1)])
    )
    assert values(union_df) == [(1, 2, None), (1, None, 3)]
    assert values(conform_to_schema(union_df, "c string, d date")) == [
        ("3", None),
        (None, None),
    ]


def test_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        join_skewed(
            table(spark, "k int", [(1,)]), table(spark, "k bigint", [(1,)]), "k"
        )


def test_running_totals_follow_sort_order_across_partitions(spread_spark):
    rng = Random(0)
    amounts = [rng.choice([None, -3, 0, 8]) for _ in range(200)]
    df = table(
        spread_spark, "id int, amount int", list(enumerate(amounts))
    ).repartition(5)
    result, totals = with_running_totals(
        df, [F.desc("id")], n=F.lit(1), so_far=F.col("amount")
    )
    expected = list(accumulate(amount or 0 for amount in reversed(amounts)))
    assert values(result, "n", "so_far") == list(enumerate(expected, start=1))
    assert totals == {"n": 200, "so_far": expected[-1]}


@pytest.mark.parametrize("hot_key_rows", ["10", "1000"], ids=["sliced", "whole"])
def test_window_columns_span_partitions_and_drop_duplicates(spread_spark, hot_key_rows):
    series = {
        "a": [None, 1],
        "hot": [None, 5] + [None] * 150 + [6, None, 7],
        "z": [None],
    }
    rows = [
        (key, position, value)
        for key, key_values in series.items()
        for position, value in enumerate(key_values)
    ]
    expected = []
    for key, position, _ in rows:
        non_null = [value for value in series[key][: position + 1] if value is not None]
        lag_value, _, lead_value = [None, *series[key], None][position : position + 3]
        expected.append(
            (
                key,
                position,
                lag_value,
                lead_value,
                non_null[-1] if non_null else None,
                len(non_null),
            )
        )
    value = F.col("value")
    with setting(spread_spark, sequences.HOT_KEY_SETTING, hot_key_rows):
        result = sequences.with_window_columns(
            table(spread_spark, "key string, at int, value int", rows + rows[::3]),
            "key",
            ["at"],
            before=sequences.lag(value),
            after=sequences.lead(value),
            known=sequences.forward_fill(value),
            counted=sequences.running_count(value > 0),
        )
    assert values(result.drop("value")) == expected


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(0).sample(range(100), 100)
    star = [(300, leaf) for leaf in range(200, 300)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (401, 402),
        (402, 400),
        (400, 401),
        (400, 401),
        (9, 9),
    ]
    roots = dict(values(find_connected_components(table(spark, "a int, b int", edges))))
    members = {0: range(1, 100), 200: range(201, 301), 400: range(401, 403)}
    assert roots == {node: root for root, nodes in members.items() for node in nodes}


@pytest.fixture(scope="module")
def baskets():
    rng = Random(3)
    sizes = [rng.choice([1, 2, 3, 3, 4, 7]) for _ in range(60)]
    small_baskets = [rng.sample(range(12), size) for size in sizes]
    return [
        *small_baskets,
        *[[0, 1, 2, 20, 21, 22, 23 + n] for n in range(3)],
        list(range(15)),
    ]


def basket_table(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return table(spark, "basket int, item int", rows)


def count_subsets(baskets, sizes, min_support):
    subsets = (
        s for basket in baskets for n in sizes for s in combinations(sorted(basket), n)
    )
    return {
        subset: count
        for subset, count in Counter(subsets).items()
        if count >= min_support
    }


@pytest.mark.parametrize("narrow_items", [1, 3, 256])
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, baskets, narrow_items
):
    pairs = find_frequent_pairs(basket_table(spark, baskets), 3, narrow_items)
    assert {(a, b): count for a, b, count in values(pairs)} == count_subsets(
        baskets, [2], 3
    )


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    large_baskets = spark.range(200_000).selectExpr(
        "int(id % 2 + 10) AS basket", "int(id / 2) AS item"
    )
    items = union_by_name(large_baskets, basket_table(spark, [[5, 7], [8, 100_001]]))
    assert values(find_frequent_pairs(items, 3)) == [(5, 7, 3)]


def test_finds_frequent_itemsets_of_all_sizes(spark, baskets):
    actual = values(
        find_frequent_itemsets(basket_table(spark, baskets), 3, narrow_items=4)
    )
    expected = count_subsets(baskets, range(2, 16), 3)
    assert max(map(len, expected)) >= 6
    assert [(tuple(itemset), count) for itemset, count in actual] == sorted(
        expected.items()
    )


def test_chunked_price_compounding_matches_single_pass(spark):
    products = table(
        spark,
        "product_id string, product_category string, product_price double",
        [("hot", "Electronics", 99.995), ("cold", None, 5.0), ("unpriced", None, None)],
    )
    rng = Random(0)
    changes = [(n, "hot", rng.uniform(-0.2, 0.2), rng.randrange(9)) for n in range(50)]
    schema = "change_id int, product_id string, change_rate double, requested_at int"
    requests = table(spark, schema, [*changes, *changes[:9], (99, "unpriced", 0.1, 0)])
    single_pass = values(compound_prices(products, requests))
    assert values(compound_prices(products, requests, steps_per_leg=17)) == single_pass
    assert [(row[0], row[3]) for row in single_pass] == [("cold", 0), ("hot", 50)]
