"""Stored tables with a bucketed key index, so key lookups don't shuffle or sort the table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime.session import shuffle_partitions
from tillhouse.sources.buckets import BucketSpec
from tillhouse.sources.stored import ROWS, Batch, StoredTable, Version, section_folder

_KEY_SECTION_PREFIX = "keys-in-"


class IndexedTable(StoredTable):
    """A table whose main section has a unique string ``key``, indexed in a bucketed section.

    The bucket count equals the shuffle partition count of the session that first writes the table
    or later rewrites it. Compact the table to rebucket it when it outgrows that count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.key = key

    def with_stored(self, df: DataFrame, key: Column) -> DataFrame:
        """Add a ``stored`` flag indicating whether each row's ``key`` exists in the table.

        ``key`` must not be skewed. ``df`` is repartitioned to match the buckets and used as the
        build side of a shuffle hash join, with the stored keys as the streamed side.
        """
        version = self.version()
        if not (section := _find_key_section(version)):
            return df.withColumn("stored", F.lit(False))
        bucket_spec = self._buckets(section)
        folders = [section_folder(load, section) for load in version.sections[section]]
        keys = bucket_spec.read(self.spark, f"{self.key} string", self.path, folders)
        stored_keys = keys.select(
            F.col(self.key).alias("_probe"), F.lit(True).alias("stored")
        )
        repartitioned = df.withColumn("_probe", key).repartition(
            bucket_spec.count, "_probe"
        )
        joined = repartitioned.hint("shuffle_hash").join(stored_keys, "_probe", "left")
        return joined.withColumn("stored", F.col("stored").isNotNull()).drop("_probe")

    def overwrite_values(self, df: DataFrame) -> None:
        """Overwrite the main section, reusing the index. ``df`` must have exactly the same keys."""
        self.commit(super().draft(df, replace=[ROWS]))

    def data_sections(self) -> list[str]:
        return [
            name
            for name in super().data_sections()
            if not name.startswith(_KEY_SECTION_PREFIX)
        ]

    def draft(
        self, df: DataFrame, batches: Iterable[Batch] = (), replace: Sequence[str] = ()
    ) -> Version:
        stale_sections = [_find_key_section(self.version())] if ROWS in replace else []
        version = super().draft(df, batches, [*replace, *stale_sections])
        if version.load not in version.sections.get(ROWS, []):
            return version
        section = (
            _find_key_section(version)
            or f"{_KEY_SECTION_PREFIX}{shuffle_partitions(self.spark)}"
        )
        keys = self._scan([f"{self.path}/{section_folder(version.load, ROWS)}"]).select(
            self.key
        )
        self._buckets(section).write(
            keys, f"{self.path}/{section_folder(version.load, section)}"
        )
        return version.with_sections([section])

    def _buckets(self, section: str) -> BucketSpec:
        return BucketSpec(self.key, int(section.removeprefix(_KEY_SECTION_PREFIX)))


def _find_key_section(version: Version) -> str | None:
    return next(
        (name for name in version.sections if name.startswith(_KEY_SECTION_PREFIX)),
        None,
    )
