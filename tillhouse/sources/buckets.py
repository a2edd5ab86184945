"""Bucketed Parquet files, which avoid a shuffle in joins and aggregations on the bucket key.

Spark only reads bucketing metadata from its catalog, so each call registers a table and drops it
afterwards. The tables are external, so dropping them leaves the data files in place.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import to_sql_literal
from tillhouse.runtime.filesystem import HIGH_COMPRESSION_CODEC, Folder, escape_glob


class BucketSpec(NamedTuple):
    """A layout of ``count`` buckets sorted by ``key``. Reads must use the same spec as writes."""

    key: str
    count: int

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a new folder. Spark's catalog doesn't support glob characters in paths."""
        spark = df.sparkSession
        writer = df.repartition(self.count, self.key).write.partitionBy(*partition_by)
        writer = (
            writer.bucketBy(self.count, self.key).sortBy(self.key).format("parquet")
        )
        with _temporary_table_name(spark) as table_name:
            location = Folder(spark, path).qualified_path
            writer.saveAsTable(
                table_name, path=location, compression=HIGH_COMPRESSION_CODEC
            )

    def read(
        self, spark: SparkSession, schema: str, root: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read folders under ``root`` as one table. Each task reads one bucket across all folders."""
        pattern = (
            f"{escape_glob(Folder(spark, root).qualified_path)}/{{{','.join(folders)}}}"
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({self.key}) "
                f"SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {to_sql_literal(pattern)}"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.tillhouse_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
