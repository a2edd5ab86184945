"""Parquet exports that are globally sorted when read in file name order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ranking import SLICE, with_slice_offsets


def write_sorted(df: DataFrame, order_by: Sequence[Column | str], path: str) -> None:
    """Write ``df`` to a new folder, with one sorted, numbered file per range partition."""
    df.orderBy(*order_by).write.option("maxRecordsPerFile", 0).parquet(path)


def read_with_position(spark: SparkSession, path: str, position_col: str) -> DataFrame:
    """Read a sorted export, adding each row's 1-based position as the first column.

    Adding the row count of preceding files to the row's index within its file avoids a shuffle.
    """
    df = spark.read.parquet(path)
    file_number = F.split_part("_metadata.file_name", F.lit("-"), F.lit(2)).cast("int")
    indexed = df.withColumns(
        {SLICE: file_number, "_index": F.col("_metadata.row_index")}
    )
    with_offsets = with_slice_offsets(indexed, _before=F.lit(1)).rows
    return with_offsets.select(
        (F.col("_before") + F.col("_index") + 1).alias(position_col), *df.columns
    )
