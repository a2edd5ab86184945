"""Fixed-size sketches for approximate distinct counts and heavy-hitter detection.

Each task builds its own partial sketches. These are first merged within groups of partitions,
because merging the sketches of a million tasks would overload a single reducer.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize

SKETCH = "sketch"
# 2 ** 14 registers or retained hashes give a standard error of about 0.8%.
_LOG_SIZE = 14
_TASKS_PER_TEAM = 1_000


def build_hll_sketches(df: DataFrame, key: str, value: str) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the non-null values for each key."""
    partial_sketches = _group_with_salt(df, key).agg(
        F.hll_sketch_agg(_hashed(value), _LOG_SIZE).alias(SKETCH)
    )
    return partial_sketches.groupBy(key).agg(F.hll_union_agg(SKETCH).alias(SKETCH))


def build_theta_sketches(df: DataFrame, key: str, value: str) -> DataFrame:
    """Build a theta ``sketch`` of the non-null values for each key, for use in set intersections."""
    partial_sketches = _group_with_salt(df, key).agg(
        F.theta_sketch_agg(_hashed(value), _LOG_SIZE).alias(SKETCH)
    )
    return partial_sketches.groupBy(key).agg(
        F.theta_union_agg(SKETCH, _LOG_SIZE).alias(SKETCH)
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find keys that account for at least ``min_share`` of rows with a non-null key, in one pass.

    Keys below half that share are never reported. The error in ``estimated_rows`` is less than
    ``min_share * total_rows / 4``: a sketch with ``n`` counters has an error of at most ``3.5 / n``,
    and top-``k`` truncation adds at most ``1 / k``. Memory depends on ``min_share``, not cardinality.
    """
    num_counters = F.lit(math.ceil(32 / min_share))
    k = F.lit(math.ceil(8 / min_share))
    top_k = F.call_function("approx_top_k", F.col(key), k, num_counters)
    non_null_df = df.filter(F.col(key).isNotNull())
    partial_counts = materialize(
        _group_with_salt(non_null_df).agg(
            top_k.alias("top"), F.count("*").alias("rows")
        )
    )
    key_counts = (
        partial_counts.select(F.inline("top"))
        .groupBy("item")
        .sum("count")
        .toDF(key, "estimated_rows")
    )
    candidates = key_counts.withColumn(
        "total_rows", partial_counts.agg(F.sum("rows")).scalar()
    )
    return candidates.filter(
        F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows")
    )


def _group_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    salt = F.floor(F.spark_partition_id() / _TASKS_PER_TEAM)
    return df.withColumn("_team", salt).groupBy(*keys, "_team")


def _hashed(value: str) -> Column:
    """Hash non-null values so that empty strings, which sketches ignore, are still counted."""
    return F.when(F.col(value).isNotNull(), F.xxhash64(value))
