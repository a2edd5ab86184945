"""Test sample sizes and probabilities, and that samples depend only on the keys and seed."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.compare import run_sql_definition
from tests.support.rows import table, values
from tillhouse.customers.segments import sample_customers_weighted
from tillhouse.operators import sampling


def assert_plausible(count: int, expected: float) -> None:
    assert abs(count - expected) <= 4 * math.sqrt(expected) + 2


@pytest.mark.parametrize(
    ("count", "rate", "size"), [(0, 0.5, 0), (7, 0.02, 1), (100, 0.29, 29)]
)
def test_exact_sample_has_expected_size(spark, count, rate, size):
    sample = values(sampling.sample_exact(spark.range(count), "id", rate, seed=1))
    assert len(sample) == len(set(sample)) == size


def test_exact_sample_is_uniform_and_deterministic_per_seed(spark, spread_spark):
    df = spark.range(20_000)
    sample = values(sampling.sample_exact(df, "id", 0.1, seed=1))
    assert sample == values(
        sampling.sample_exact(spread_spark.range(20_000), "id", 0.1, seed=1)
    )
    assert sample != values(sampling.sample_exact(df, "id", 0.1, seed=2))
    for count in Counter(key // 2_000 for key in sample).values():
        assert_plausible(count, 200)


def test_weighted_sample_is_proportional_to_skewed_weights(spark, spread_spark):
    weights = {"heavy": 90.0, "light": 9.0, "faint": 1.0, "zero": 0.0, "unknown": None}
    df = table(spark, "key string, weight double", list(weights.items()))
    draws = values(sampling.sample_weighted(df, "key", "weight", seed=1, draws=5_000))
    assert [draw[0] for draw in draws] == list(range(1, 5_001))
    counts = Counter(draw[1] for draw in draws)
    assert counts.keys() == {"heavy", "light", "faint"}
    for key, count in counts.items():
        assert_plausible(count, 50 * weights[key])
    reversed_df = table(
        spread_spark, "key string, weight double", list(weights.items())[::-1]
    )
    assert draws == values(
        sampling.sample_weighted(reversed_df, "key", "weight", 1, 5_000)
    )


def test_customers_are_sampled_by_segment_weight_with_replacement(sample_shop):
    customers = {
        row["customer_id"]: row
        for row in run_sql_definition("tenure_segments", sample_shop)
    }
    draws = sample_customers_weighted(sample_shop.spark, sample_shop.data_dir).collect()
    assert sorted(draw.draw_no for draw in draws) == list(range(1, len(customers) + 1))
    assert all(draw.weight == customers[draw.customer_id]["weight"] for draw in draws)
    total_weight = sum(row["weight"] for row in customers.values())
    for segment, count in Counter(draw.segment for draw in draws).items():
        segment_weight = sum(
            row["weight"] for row in customers.values() if row["segment"] == segment
        )
        assert_plausible(count, len(customers) * segment_weight / total_weight)
    expected_distinct = sum(
        1 - (1 - row["weight"] / total_weight) ** len(customers)
        for row in customers.values()
    )
    assert_plausible(len({draw.customer_id for draw in draws}), expected_distinct)


def test_first_draw_per_group_is_proportional_to_weight(spark):
    df = spark.range(9_000).selectExpr("id", "id div 3 AS team", "id % 3 + 1 AS weight")
    draws = values(
        sampling.sample_per_group(df, "team", "id", "weight", size=2, seed=1)
    )
    assert len({draw[0] for draw in draws}) == len(draws) == 6_000
    for weight, count in Counter(
        weight for *_, weight, draw_no in draws if draw_no == 1
    ).items():
        assert_plausible(count, 3_000 * weight / 6)


def test_labels_are_proportional_to_unnormalized_weights(spark):
    label = sampling.weighted_label(
        F.col("id"), {"a": 6, "never": 0, "b": 3, "c": 1}, seed=1
    )
    counts = Counter(values(spark.range(10_000).select(label.alias("label"))))
    assert counts.keys() == {"a", "b", "c"}
    for name, expected in (("a", 6_000), ("b", 3_000), ("c", 1_000)):
        assert_plausible(counts[name], expected)
