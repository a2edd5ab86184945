"""Deduplicate rows by key.

Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle. Each task
keeps only its top-ranked row per key before shuffling, so even a key with a billion duplicates
shuffles one row per task and causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.columns import unique_column_name
from tillhouse.operators.sequences import hot_key_rows
from tillhouse.runtime.scratch import materialize


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` values for each key. Nulls sort lowest."""
    return _keep_first_per_key(rows, keys, [f"`{name}` ASC" for name in order])


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order`` values for each key. Nulls sort lowest."""
    return _keep_first_per_key(rows, keys, [f"`{name}` DESC" for name in order])


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows known to have a unique key and duplicate candidates. No key is in both.

    Only key hashes are shuffled; a collision just makes a row a candidate. If the input is small
    enough for one task, every row is a candidate. The input is scanned several times, so it must
    be deterministic and should be cheap to read.
    """
    if rows.count() <= hot_key_rows(rows.sparkSession):
        return rows.limit(0), rows
    key_hash = F.xxhash64(*[f"`{key}`" for key in keys])
    hash_counts = rows.groupBy(key_hash.alias("hash")).count()
    duplicate_hashes = materialize(
        hash_counts.filter(F.col("count") > 1).select("hash")
    )
    is_candidate = BloomFilter.of(duplicate_hashes).might_contain(key_hash)
    return rows.filter(~is_candidate), rows.filter(is_candidate)


def drop_repeats(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply :func:`first_per_key` to materialized rows, shuffling only duplicate candidates."""
    unique_rows, candidates = split_duplicate_candidates(rows, keys)
    return unique_rows.union(first_per_key(candidates, keys, order))


def drop_exact_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicates from materialized rows, shuffling only those that may share a key."""
    unique_rows, candidates = split_duplicate_candidates(rows, keys)
    return unique_rows.union(candidates.distinct())


def _keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = f"PARTITION BY `{'`, `'.join(keys)}` ORDER BY {', '.join(order)}"
    rank_col = unique_column_name("_place", rows)
    ranked = rows.withColumn(rank_col, F.expr(f"row_number() OVER ({window})"))
    return ranked.filter(f"{rank_col} = 1").drop(rank_col)
