"""Document counts by line hash, stored as LSM-style levels of sorted Parquet runs.

Each batch adds a run to the lowest level. When a level reaches ``fanout`` runs, it is compacted
into one run on the next level. All runs use the same bucketing, so neither compaction nor lookups
shuffle them. The manifest lists the active runs and is written last, so a job that fails before
committing it has no visible effect.
"""

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import conform_to_schema, create_empty_df
from tillhouse.runtime.filesystem import Folder
from tillhouse.sources.buckets import BucketSpec

_RUN_SCHEMA = "line_hash binary, n_docs bigint"


@dataclass(frozen=True)
class Manifest:
    """The active runs per level, the committed batches, and the settings used to write them."""

    buckets: int
    settings: dict[str, int]
    levels: list[list[str]] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)


class SortedRuns:
    """A single-writer store of sorted runs in a folder. The first batch fixes ``buckets``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int,
        fanout: int,
        settings: dict[str, int],
    ) -> None:
        if fanout < 2:
            raise ValueError("A merge takes at least two runs")
        self._spark = spark
        self._folder = Folder(spark, root)
        self._fanout = fanout
        manifest_path = self._folder.find_last("manifests/*.json")
        manifest_data = (
            json.loads(self._folder.read_text(manifest_path)) if manifest_path else None
        )
        self.manifest = (
            Manifest(**manifest_data) if manifest_data else Manifest(buckets, settings)
        )
        if self.manifest.settings != settings:
            raise ValueError(
                f"The runs in {root} were made with {self.manifest.settings}"
            )
        self._buckets = BucketSpec("line_hash", self.manifest.buckets)

    def totals(self) -> DataFrame:
        """Return total ``n_docs`` per ``line_hash`` over all runs, valid until the next compaction."""
        return self._merged([run for level in self.manifest.levels for run in level])

    def add(self, batch_id: str, counts: DataFrame) -> None:
        """Commit a batch's counts and compact full levels. Re-adding a committed batch is a no-op.

        Superseded runs are deleted if this application wrote them. Otherwise they are only removed
        from the manifest.
        """
        if batch_id in self.manifest.batches:
            return
        levels = [[*level] for level in self.manifest.levels] + [[]]
        superseded = []
        for level_index, level in enumerate(levels):
            level.append(self._write(counts, level_index))
            if len(level) < self._fanout:
                break
            counts = self._merged(level)
            superseded += level
            level.clear()
        self._publish(levels if levels[-1] else levels[:-1], batch_id)
        for run in superseded:
            self._folder.remove_if_claimed(run)

    def _merged(self, runs: list[str]) -> DataFrame:
        if not runs:
            return create_empty_df(self._spark, _RUN_SCHEMA)
        df = self._buckets.read(self._spark, _RUN_SCHEMA, self._folder.path, runs)
        return df.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))

    def _write(self, counts: DataFrame, level_index: int) -> str:
        run = self._folder.claim(f"level{level_index}")
        self._buckets.write(
            conform_to_schema(counts, _RUN_SCHEMA), f"{self._folder.path}/{run}"
        )
        return run

    def _publish(self, levels: list[list[str]], batch_id: str) -> None:
        manifest = replace(
            self.manifest, levels=levels, batches=[*self.manifest.batches, batch_id]
        )
        manifest_path = f"manifests/{len(manifest.batches):08d}.json"
        self._folder.create_text(manifest_path, json.dumps(asdict(manifest)))
        self.manifest = manifest
