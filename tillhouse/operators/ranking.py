"""Global running totals and row numbers without a single-partition window.

The data is range-partitioned into ordered slices, and a subtotal is computed for each. A row's
running total is the sum of all earlier subtotals plus the running total within its own slice.
"""

from collections.abc import Sequence
from decimal import Decimal, localcontext
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.runtime.scratch import materialize

SLICE = "_slice"
_DECIMAL_DIGITS = 38


class RunningTotals(NamedTuple):
    """Rows with running total columns, and the grand totals keyed by column name."""

    rows: DataFrame
    totals: dict[str, int | Decimal]


def slice_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` into evenly sized slices, numbered in a ``SLICE`` column.

    Range bounds are sampled, so the result is materialized to give every reader the same slices.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id())
    )


def with_slice_offsets(sliced_df: DataFrame, **measures: Column) -> RunningTotals:
    """Add a column for each integer or decimal measure with its sum over all earlier slices.

    Only one row per slice is collected and broadcast, regardless of slice size.
    """
    sum_exprs = [total(measure).alias(name) for name, measure in measures.items()]
    subtotals = sliced_df.groupBy(SLICE).agg(*sum_exprs).toArrow().sort_by(SLICE)
    with localcontext(prec=_DECIMAL_DIGITS):
        prefix_sums = {
            name: list(accumulate(subtotals[name].to_pylist(), initial=0))
            for name in measures
        }
    offsets = pa.table(
        [subtotals[SLICE], *[sums[:-1] for sums in prefix_sums.values()]],
        schema=subtotals.schema,
    )
    offset_df = sliced_df.join(
        F.broadcast(sliced_df.sparkSession.createDataFrame(offsets)), SLICE
    )
    return RunningTotals(
        offset_df, {name: sums[-1] for name, sums in prefix_sums.items()}
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    slice_id: Column | None = None,
    **measures: Column
) -> RunningTotals:
    """Add a running total column for each measure. A constant measure of 1 yields row numbers.

    ``order`` must have no ties. If it starts with a uniformly distributed value such as a hash,
    pass that value's leading digits as ``slice_id`` to avoid sampling and materializing the rows.
    """
    sliced_df = (
        slice_by_range(df, order)
        if slice_id is None
        else df.withColumn(SLICE, slice_id)
    )
    offset_df, totals = with_slice_offsets(sliced_df, **measures)
    window = (
        Window.partitionBy(SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.coalesce(F.sum(measure).over(window), F.lit(0))
        for name, measure in measures.items()
    }
    return RunningTotals(offset_df.withColumns(running_totals).drop(SLICE), totals)
