"""Validate feeds against warehouse constraints before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_by_name
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.tables import DIMENSIONS, FACTS


def count_violations(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count the raw rows that violate each constraint of the feed's target table, in a single scan."""
    max_lengths = {**DIMENSIONS, **FACTS}[feed].limits
    key = feed.id_field.raw
    rules = {("not_null", key): F.count_if(F.col(key).isNull())}
    if feed in FACTS:
        rules["primary_key", key] = F.count(key) - F.count_distinct(key)
    for field in feed.sent_fields:
        if field.standard in max_lengths:
            exceeds_max_length = F.length(field.raw) > max_lengths[field.standard]
            rules["max_length", field.raw] = F.count_if(exceeds_max_length)
    rule_results = [
        F.struct(
            F.lit(f"bronze_{feed.name}").alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            violation_count.alias("violations"),
        )
        for (rule, column), violation_count in rules.items()
    ]
    return raw_df.agg(F.array(*rule_results).alias("findings")).select(
        F.inline("findings")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and string length violations across all four feeds."""
    shop = Shop(spark, data_dir)
    return union_by_name(*[count_violations(feed, shop.raw(feed)) for feed in FEEDS])
