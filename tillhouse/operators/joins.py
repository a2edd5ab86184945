"""Join strategies for skewed keys and for tables of very different sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.columns import unique_column_name
from tillhouse.operators.sequences import find_hot_keys
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import shuffle_partitions

TASK_ROWS_SETTING = "spark.tillhouse.joinTaskRows"
TASK_ROWS = 400_000
# Rows sampled per task to estimate a join's fan-out.
_SAMPLED_ROWS = 1_000
_SALT = "_route"


def join_skewed(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys in ``left``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A side that was just reduced to one row
    per key is already partitioned, so a plain join would send all rows of a hot key to one task.
    Adding the key's hash to the join keys forces dedicated shuffles. Spark still broadcasts a side
    that is below the broadcast threshold.

    The join keys must have the same types on both sides. Drop exact duplicates from ``left`` first,
    since they compress so well that Spark would not detect their partition as skewed.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(f"The join keys {keys} must have the same types on both sides")
    hash_col = unique_column_name(_SALT, left, right)
    key_hash = F.xxhash64(*keys)
    hashed_left = left.withColumn(hash_col, key_hash)
    return hashed_left.join(
        right.withColumn(hash_col, key_hash), [hash_col, *keys], how
    ).drop(hash_col)


def join_salted(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    by: str,
    like: DataFrame | None = None,
    tasks: int | None = None,
    strategy: str = "shuffle_hash",
) -> DataFrame:
    """Inner join with a dimension, salting hot keys with a hash of the ``by`` column.

    AQE detects skew from compressed sizes, so it misses keys with a high join fan-out. Hot keys are
    instead detected up front, in ``df`` or in ``like``, a cheaper table with a similar key
    distribution. With the default ``strategy``, each task builds a hash table from its dimension
    partition and streams ``df`` through it, avoiding a sort. If ``tasks`` is omitted, Spark chooses
    the partition count.
    """
    hot_keys = find_hot_keys(df if like is None else like, key).dropna().toArrow()
    if not hot_keys.num_rows and not tasks:
        return join_skewed(df, dim_df.hint(strategy), key)
    salt_col = unique_column_name(_SALT, df, dim_df)
    salt_counts = F.broadcast(
        df.sparkSession.createDataFrame(hot_keys).toDF(key, salt_col)
    )
    n_salts = F.coalesce(salt_col, F.lit(1))
    salted = df.join(salt_counts, key, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(by), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    replicated = dim_df.join(salt_counts, key, "left").withColumn(salt_col, all_salts)
    if tasks:
        salted = salted.repartition(tasks, key, salt_col)
        replicated = replicated.repartition(tasks, key, salt_col)
    return salted.join(replicated.hint(strategy), [key, salt_col]).drop(salt_col)


def join_repartitioned(
    left: DataFrame,
    right: DataFrame,
    key: str,
    by: str,
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Inner join two large tables in ``tasks`` partitions, or with :func:`join_skewed` if unset.

    AQE doesn't split partitions when their count is explicit, so :func:`join_salted` salts the hot
    keys. A sort-merge join is used because a sort can spill to disk and a hash table can't.
    """
    if not tasks:
        return join_skewed(left, right, key)
    return join_salted(left, right, key, by, like, tasks, strategy="merge")


def estimate_join_tasks(
    df: DataFrame, *joins: tuple[DataFrame, DataFrame, str]
) -> int | None:
    """Estimate the task count that gives about ``spark.tillhouse.joinTaskRows`` output rows each.

    ``joins`` holds a ``(left, right, key)`` tuple for each join that fans out the rows. AQE never
    increases the session's shuffle partition count, and it coalesces partitions by a join's input
    size rather than its output size. Returns ``None`` if the data is small enough to leave to AQE.
    """
    spark = df.sparkSession
    tasks = df.count() / _get_rows_per_task(spark)
    if tasks <= 1:
        return None
    tasks *= math.prod(_estimate_fanout(*join) for join in joins)
    n_partitions = shuffle_partitions(spark)
    if tasks <= min(n_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(math.ceil(tasks), n_partitions)


def might_match(keys_df: DataFrame) -> Column:
    """Return a predicate for rows that might match ``keys_df``, using a size-bounded Bloom filter.

    Key column names and types must match. There are a few false positives but no false negatives.
    """
    return BloomFilter.of(keys_df).might_contain(*keys_df.columns)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply a Bloom filter to a large table at scan time, before joining it with a batch's keys."""
    return df.filter(might_match(keys_df))


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Perform an exact anti-join, shuffling only the rows that might match."""
    is_candidate = might_match(keys_df)
    false_positives = join_skewed(
        df.filter(is_candidate), keys_df, keys_df.columns, "left_anti"
    )
    return df.filter(~is_candidate).unionByName(false_positives)


def find_missing_keys(keys_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Materialize the distinct keys that aren't in ``existing_df``, matching columns by position."""
    existing_keys = existing_df.toDF(*keys_df.columns).distinct()
    return materialize(
        keys_df.distinct().join(existing_keys, keys_df.columns, "left_anti")
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def _estimate_fanout(left: DataFrame, right: DataFrame, key: str) -> float:
    """Estimate the mean matches per ``left`` row from a sample. Unmatched rows count as one."""
    fraction = _SAMPLED_ROWS / max(_get_rows_per_task(left.sparkSession), _SAMPLED_ROWS)
    left_counts = (
        left.select(key).toDF("key").sample(fraction, seed=0).groupBy("key").count()
    )
    right_counts = right.groupBy(key).count().toDF("key", "matches")
    output_rows = F.col("count") * F.coalesce("matches", F.lit(1))
    return (
        left_counts.join(right_counts, "key", "left")
        .agg(F.sum(output_rows) / F.sum("count"))
        .first()[0]
        or 1
    )
