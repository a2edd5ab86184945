"""Skew-tolerant window functions over each key's ordered rows.

A window sends all rows of a key to one task, so :func:`with_window_columns` first checks for hot
keys. If it finds any, the rows are range-partitioned into slices, the window is evaluated per
slice, and one summary row per key and slice carries state across slice boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.ranking import SLICE, slice_by_range

HOT_KEY_SETTING = "spark.tillhouse.hotKeyRows"
HOT_KEY_ROWS = 100_000
# Expected number of sampled rows for a key at the hot key threshold.
_HOT_KEY_SAMPLE_ROWS = 100


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> SlicedWindowFunction:
    """Return the value from the key's previous row, or null for its first row."""
    return _build_offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Return the value from the key's next row, or null for its last row."""
    return _build_offset_function(value, F.lead, F.min_by)


def forward_fill(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        combine=F.coalesce,
    )


def running_count(condition: Column) -> SlicedWindowFunction:
    """Count the key's rows that satisfy ``condition``, up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.count_if(condition).over(_cumulative_frame(window, 0)),
        summarize=lambda sort_key: F.count_if(condition),
        carry=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
    )


def with_window_columns(
    df: DataFrame, key: str, order: Sequence[str], **window_fns: SlicedWindowFunction
) -> DataFrame:
    """Add or replace a column for each window function, evaluated per key in ascending ``order``.

    Keys must be non-null. Rows are deduplicated on the ``key`` and ``order`` columns.
    """
    if has_hot_key(df, key):
        return _with_sliced_window_columns(
            df.dropDuplicates([key, *order]), key, order, window_fns
        )
    window = Window.partitionBy(key).orderBy(*order)
    is_first = F.rank().over(window) == F.row_number().over(window)
    deduplicated = (
        df.withColumn("_first_copy", is_first).filter("_first_copy").drop("_first_copy")
    )
    return deduplicated.withColumns(
        {
            name: fn.combine(fn.within(window), F.lit(None))
            for name, fn in window_fns.items()
        }
    )


def hot_key_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a single key, set by ``spark.tillhouse.hotKeyRows``."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` estimated to exceed the hot key threshold, with the ``tasks`` it needs.

    The result only selects between exact plans, so an estimate from a small sample is enough.
    """
    threshold = hot_key_rows(df.sparkSession)
    fraction = _HOT_KEY_SAMPLE_ROWS / max(threshold, _HOT_KEY_SAMPLE_ROWS)
    counts = df.select(key).toDF("key").sample(fraction, seed=0).groupBy("key").count()
    tasks = F.ceil(F.col("count") / max(1, threshold * fraction))
    return counts.filter(F.col("count") > threshold * fraction).select(
        "key", tasks.alias("tasks")
    )


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether any key is estimated to exceed the hot key threshold."""
    return not find_hot_keys(df, key).isEmpty()


def _with_sliced_window_columns(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    window_fns: dict[str, SlicedWindowFunction],
) -> DataFrame:
    sliced_df = slice_by_range(df, [key, *order])
    summaries = sliced_df.groupBy(key, SLICE).agg(
        *[fn.summarize(F.struct(*order)).alias(name) for name, fn in window_fns.items()]
    )
    carry_window = Window.partitionBy(key).orderBy(SLICE)
    carry_df = summaries.select(
        key,
        SLICE,
        *[
            fn.carry(F.col(name), carry_window).alias(f"_{name}")
            for name, fn in window_fns.items()
        ],
    )
    window = Window.partitionBy(key, SLICE).orderBy(*order)
    results = {
        name: fn.combine(fn.within(window), F.col(f"_{name}"))
        for name, fn in window_fns.items()
    }
    return (
        sliced_df.join(carry_df, [key, SLICE])
        .withColumns(results)
        .drop(*carry_df.columns[1:])
    )


def _build_offset_function(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from no adjacent row.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summarize=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carried: F.coalesce(local, carried)["value"],
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
