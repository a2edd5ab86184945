"""Test the query plan properties that jobs rely on to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.dedupe import first_per_key, latest_per_key
from tillhouse.operators.joins import join_skewed, prefilter_by_keys, anti_join_keys
from tillhouse.operators.ranking import SLICE, slice_by_range
from tillhouse.plans.marts import build_star_schema
from tillhouse.sales.revenue import revenue_rollup
from tillhouse.sources.feeds import FEEDS
from tillhouse.warehouse.mart import build_sales_rows
from tillhouse.warehouse.silver import build_silver_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("pick", [first_per_key, latest_per_key])
def test_deduplication_applies_partial_group_limit_before_shuffle(spark, pick):
    df = spark.range(1_000).selectExpr("id % 3 AS key", "id AS seq")
    plan = get_executed_plan(pick(df, ["key"], ["seq"]).filter("seq > 0"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .*Partial", plan)


def test_join_skewed_splits_hot_key_when_plain_join_does_not(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    facts = session.range(200_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "id"
    )
    dimension = latest_per_key(facts.toDF("key", "seq"), ["key"], ["seq"])
    plain_join = facts.join(dimension, "key")
    skew_join = join_skewed(facts, dimension, "key")
    totals = [
        joined.agg(F.count("*"), F.sum("id"), F.sum("seq"))
        for joined in (plain_join, skew_join)
    ]
    assert totals[0].collect() == totals[1].collect()
    assert ["skew=true" in get_executed_plan(total) for total in totals] == [
        False,
        True,
    ]


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    df = spark.range(105_000)
    keys = spark.range(5_000)
    candidates = prefilter_by_keys(df, keys)
    assert candidates.filter("id < 5000").count() == 5_000 < candidates.count() < 6_000
    assert (
        keys.filter(BloomFilter.of(keys, max_blocks=3).might_contain("id")).count()
        == 5_000
    )
    assert prefilter_by_keys(df, keys.limit(0)).count() == 0
    assert anti_join_keys(df, keys).agg(F.min("id"), F.count("*")).first() == (
        5_000,
        100_000,
    )


def test_range_partitioning_splits_hot_key(spread_spark):
    df = spread_spark.range(9_000).selectExpr("if(id % 10 = 0, id, 0) AS key", "id")
    sizes = slice_by_range(df, ["key", "id"]).groupBy(SLICE).count().collect()
    assert max(size["count"] for size in sizes) < 4_500


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_silver_transforms_avoid_shuffles_and_python_udfs(sample_shop, feed):
    assert not re.search(
        "Exchange|Python", get_executed_plan(build_silver_rows(sample_shop, feed))
    )


def test_mart_uses_only_equi_joins_and_prunes_free_text_columns(sample_shop):
    plan = get_executed_plan(build_sales_rows(build_star_schema(sample_shop)))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)
    assert "productdescription" not in plan
    assert "address" not in plan


def test_reports_push_filters_down_and_prune_columns(sample_shop):
    plan = get_executed_plan(revenue_rollup(sample_shop.spark, sample_shop.data_dir))
    assert "In(op, [I,U])" in plan
    assert plan.count("FileScan") == 3
    assert not re.search("productdescription|paymentmethod|batch_id", plan)
