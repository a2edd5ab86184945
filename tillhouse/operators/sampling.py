"""Deterministic sampling.

All randomness comes from a hash of the seed and a row's key, so the same seed gives the same
sample regardless of row order, partitioning or task retries.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.hashing import uniform
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.ranking import SLICE, with_running_totals, with_slice_offsets
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import shuffle_partitions

_SLICES_PER_PARTITION = 8
# Integer weights sum to roughly the number of distinct random values a draw can take.
_WEIGHT_SCALE = 2.0**51


def sample_exact(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Uniformly sample exactly ``max(1, floor(row_count * fraction))`` rows. Keys must be unique.

    The rows with the smallest hashes are selected. Rows are counted per hash range first, so only
    the ranges that overlap the sample are shuffled and ranked.
    """
    rand = uniform(F.col(key), seed)
    sliced_df = df.withColumn(SLICE, F.floor(rand * _slice_count(df)))
    offset_df, totals = with_slice_offsets(sliced_df, _before=F.lit(1))
    size = max(1, math.floor(totals["_before"] * Fraction(str(fraction))))
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(SLICE).orderBy(rand, key)
    )
    ranked = offset_df.filter(F.col("_before") < size).withColumn("_rank", rank)
    return ranked.filter(F.col("_rank") <= size).select(df.columns)


def sample_weighted(
    df: DataFrame, key: str, weight_col: str, seed: int, draws: int | None = None
) -> DataFrame:
    """Take a weighted sample with replacement, numbering the independent draws in ``draw_no``.

    ``draws`` defaults to the number of rows with positive weight. Each such row, however small its
    weight, covers an interval of the cumulative integer weights, and each draw picks a position in
    that range. Intervals and draws are sorted together within slices of the range, and each draw
    is matched to the preceding interval start. A heavily weighted row spans many slices, so its
    draws are distributed across tasks. Weights must have a finite sum.
    """
    population = materialize(df.filter(F.col(weight_col) > 0))
    int_weight = _integer_weight(population, F.col(weight_col).cast("double"))
    rand = uniform(F.col(key), seed)
    n_slices = _slice_count(df)
    intervals, totals = with_running_totals(
        population, [rand, key], F.floor(rand * n_slices), _end=int_weight
    )
    total_weight = totals["_end"]
    width = max(1, math.ceil(total_weight / n_slices))
    interval_starts = intervals.withColumn(
        "_ticket", F.col("_end") - int_weight
    ).select(
        F.struct(*df.columns).alias("_row"),
        "_ticket",
        F.explode(
            F.expr(f"sequence(_ticket div {width}, (_end - 1) div {width})")
        ).alias(SLICE),
    )
    n_draws = population.count() if draws is None or total_weight == 0 else draws
    position = F.least(
        F.floor(uniform(F.col("id"), f"{seed}:draw") * total_weight),
        F.lit(total_weight - 1),
    )
    draws_df = (
        df.sparkSession.range(1, n_draws + 1)
        .select(F.col("id").alias("draw_no"), position.alias("_ticket"))
        .withColumn(SLICE, F.expr(f"_ticket div {width}"))
    )
    window = Window.partitionBy(SLICE).orderBy("_ticket", F.asc_nulls_first("draw_no"))
    sampled_row = F.last("_row", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = union_by_name(interval_starts, draws_df).withColumn("_row", sampled_row)
    return matched.filter(F.col("draw_no").isNotNull()).select("draw_no", "_row.*")


def sample_per_group(
    df: DataFrame, group_col: str, key: str, weight_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per group by weight, without replacement, numbered in ``pick_no``.

    Rows are ranked by exponential waiting times with their weights as rates (Efraimidis and
    Spirakis, 2006). Spark keeps only each task's top rows per group before the shuffle.
    """
    waiting_time = -F.log(uniform(F.col(key), seed)) / F.col(weight_col)
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(waiting_time, key))
    ranked = df.filter(F.col(weight_col) > 0).withColumn("pick_no", rank)
    return ranked.filter(F.col("pick_no") <= size)


def weighted_label(key: Column, weights: Mapping[str, float], seed: int) -> Column:
    """Assign a label with probability proportional to its weight, independently of other rows."""
    total_weight = sum(weights.values())
    thresholds = [
        cumulative / total_weight for cumulative in accumulate(weights.values())
    ]
    rand = uniform(key, seed)
    label_index = sum(
        ((rand >= threshold).cast("int") for threshold in thresholds[:-1]), F.lit(0)
    )
    return F.get(F.lit(list(weights)), label_index)


def _integer_weight(population: DataFrame, weight: Column) -> Column:
    """Scale a weight to a positive integer.

    The total is rounded to a power of two so that summation order doesn't affect the result.
    """
    total_weight = population.agg(F.sum(weight)).first()[0] or 1.0
    if not math.isfinite(total_weight):
        raise ValueError("The weights must have a finite sum")
    return F.greatest(
        F.ceil(weight / 2.0 ** round(math.log2(total_weight)) * _WEIGHT_SCALE), F.lit(1)
    )


def _slice_count(df: DataFrame) -> int:
    """Return the hash range count, which scales with the cluster and never affects the sample."""
    return _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
