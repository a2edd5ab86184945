"""The Silver layer: one plain, partitioned Parquet table per feed, at ``<root>/Silver/<feed>``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import as_ddl, conform_to_schema, create_empty_df
from tillhouse.runtime.filesystem import HIGH_COMPRESSION_CODEC, Folder
from tillhouse.sources.feeds import Feed


@dataclass(frozen=True)
class SilverTable:
    """A Silver table definition: source feed, transform, partitioning and sort order."""

    feed: Feed
    transform: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ("ingestion_date",)
    descending: tuple[str, ...] = ()


@dataclass(frozen=True)
class Silver:
    """Reader and writer for the tables under ``<root>/Silver``."""

    spark: SparkSession
    root: str

    def path(self, table: SilverTable) -> str:
        """Return the path of the table's folder."""
        return f"{self.root}/Silver/{table.feed.name}"

    def write_days(
        self, table: SilverTable, df: DataFrame, dates: Sequence[date]
    ) -> list[date]:
        """Overwrite partitions only for the ``dates`` present in ``df``, and return those dates."""
        if df.isEmpty():
            return []
        folder = Folder(self.spark, self.path(table))
        pattern = _partition_glob(table, dates)
        previous_files = {
            name: folder.find_last(f"{name}/*.parquet") for name in folder.find(pattern)
        }
        sorted_df = df.sortWithinPartitions(
            *table.partition_by, *map(F.desc, table.descending)
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*table.partition_by).parquet(
            folder.path, compression=HIGH_COMPRESSION_CODEC
        )
        unchanged = {
            name
            for name, file in previous_files.items()
            if file and folder.exists(file)
        }
        written_dates = {
            _parse_partition_date(name)
            for name in folder.find(pattern)
            if name not in unchanged
        }
        # Clear stale partitions: one ingestion date's orders can span several year partitions,
        # and a rerun may have no rows left for one of them.
        for name in unchanged:
            if _parse_partition_date(name) in written_dates:
                empty_df = df.drop(*table.partition_by).limit(0)
                empty_df.write.mode("overwrite").parquet(f"{folder.path}/{name}")
        return sorted(written_dates)

    def read(
        self, table: SilverTable, dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the table. If ``dates`` is given, only those partitions are listed and read."""
        folder = Folder(self.spark, self.path(table))
        schema = _derive_schema(self.spark, table)
        partitions = folder.find(
            "*=*" if dates is None else _partition_glob(table, dates)
        )
        if not partitions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", folder.path)
        return conform_to_schema(
            reader.parquet(*[f"{folder.path}/{name}" for name in partitions]), schema
        )


@lru_cache(maxsize=16)
def _derive_schema(spark: SparkSession, table: SilverTable) -> str:
    """Derive the output schema by transforming an empty DataFrame, to avoid opening any files."""
    empty_df = table.transform(
        create_empty_df(spark, f"{table.feed.schema}, process_date date")
    )
    return as_ddl(dict(empty_df.dtypes))


def _partition_glob(table: SilverTable, dates: Sequence[date]) -> str:
    """Build a glob pattern for the given ingestion dates, the innermost partition level."""
    parent_globs = [f"{column}=*" for column in table.partition_by[:-1]]
    return "/".join([*parent_globs, f"ingestion_date={{{','.join(map(str, dates))}}}"])


def _parse_partition_date(partition_name: str) -> date:
    return date.fromisoformat(partition_name.rpartition("=")[2])
