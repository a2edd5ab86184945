"""Versioned Parquet tables with atomic commits.

Data is first written to a new folder. A small manifest file, created last, then lists the folders
that make up the table and the batches it contains::

    <table>/_published/00000002.json
    <table>/load=v00000001-<id>/section=rows/part-*.parquet
    <table>/load=v00000002-<id>/section=null_key/part-*.parquet

A job that fails before writing its manifest leaves the table unchanged, and a DataFrame keeps
reading the snapshot it was created from. Sections separate rows that must be committed together,
such as valid and quarantined records. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import column_types, conform_to_schema, create_empty_df
from tillhouse.operators.dedupe import latest_per_key
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.runtime.filesystem import HIGH_COMPRESSION_CODEC, Folder

SECTION = "section"
ROWS = "rows"
_LOAD = "load"
_COMPACTED_BYTES = 64 << 20

# A unit of work that must be applied only once: a daily load or a named streaming micro-batch.
Batch = TypeVar("Batch", date, str)


@dataclass(frozen=True)
class Version:
    """The contents of a manifest: the loads in each section and the load that wrote each batch.

    ``load`` is the load added by this version, if any.
    """

    number: int = 0
    schema: str = ""
    sections: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, str] = field(default_factory=dict)
    load: str | None = None

    def sections_without(self, excluded: Sequence[str]) -> dict[str, list[str]]:
        """Return the section-to-loads mapping without the ``excluded`` sections."""
        return {
            name: loads for name, loads in self.sections.items() if name not in excluded
        }

    def with_sections(self, sections: Iterable[str]) -> "Version":
        """Return a copy of this version with its load appended to the given sections."""
        updated = {name: [*self.sections.get(name, []), self.load] for name in sections}
        return Version(
            self.number, self.schema, self.sections | updated, self.batches, self.load
        )


def section_folder(load: str, section: str) -> str:
    """Return the path of a section within a load, relative to the table's folder."""
    return f"{_LOAD}={load}/{SECTION}={section}"


class StoredTable:
    """A versioned Parquet table with a declared schema. Its folder doesn't need to exist yet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = tuple(partition_by)
        self._folder = Folder(spark, path)

    @property
    def columns(self) -> list[str]:
        """The names of the table's columns."""
        return list(column_types(self.schema))

    def version(self) -> Version:
        """Return the latest committed version, or version 0 if there is none."""
        manifest_path = self._folder.find_last("_published/*.json")
        return (
            Version(**json.loads(self._folder.read_text(manifest_path)))
            if manifest_path
            else Version()
        )

    def batches(self) -> set[str]:
        """Return the names of all committed batches."""
        return set(self.version().batches)

    def days(self) -> list[date]:
        """Return the committed batches as sorted dates, for a table that is loaded by day."""
        return sorted(map(date.fromisoformat, self.batches()))

    def lacks(self, batches: Iterable[Batch]) -> list[Batch]:
        """Return the given batches that haven't been committed yet."""
        committed = self.batches()
        return [batch for batch in batches if str(batch) not in committed]

    def create(self) -> None:
        """Create an empty table if it doesn't already exist."""
        if self.version().number == 0:
            self.commit(Version(1, self.schema))

    def read(self, *sections: str) -> DataFrame:
        """Read the committed rows of the given sections (the main section by default)."""
        return self.read_with_section(*sections).drop(SECTION)

    def read_with_section(self, *sections: str) -> DataFrame:
        """Like :meth:`read`, but include the ``section`` column."""
        return self._scan(self.folders(*sections)).drop(_LOAD)

    def read_batch(self, batch: Batch, section: str = ROWS) -> DataFrame:
        """Read the rows written by the load that committed ``batch``."""
        return self.read_load(self.version().batches[str(batch)], section)

    def read_load(self, load: str, section: str = ROWS) -> DataFrame:
        """Read the rows written by one load, whether it is committed or only staged."""
        relative_path = section_folder(load, section)
        folders = (
            [f"{self.path}/{relative_path}"]
            if self._folder.exists(relative_path)
            else []
        )
        return self._scan(folders).drop(_LOAD, SECTION)

    def as_sql(self, *sections: str) -> str:
        """Build a Spark SQL query equivalent to :meth:`read` at the current version."""
        dtypes = column_types(self.schema).items()
        casts = ", ".join(f"CAST({name} AS {data_type})" for name, data_type in dtypes)
        nulls = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in dtypes
        )
        folders = [Folder(self.spark, path) for path in self.folders(*sections)]
        scans = [
            f"SELECT {casts} FROM parquet.`{folder.qualified_path}`"
            for folder in folders
            if folder.has("[!._]*")
        ]
        return " UNION ALL ".join([f"SELECT {nulls} WHERE false", *scans])

    def data_sections(self) -> list[str]:
        """Return the names of the committed sections that contain table data."""
        return list(self.version().sections)

    def folders(self, *sections: str) -> list[str]:
        """Return the folders containing the committed rows of the given sections."""
        loads_by_section = self.version().sections
        return [
            f"{self.path}/{section_folder(load, section)}"
            for section in sections or (ROWS,)
            for load in loads_by_section.get(section, [])
        ]

    def publish(
        self, df: DataFrame, batches: Iterable[Batch] = (), replace: Sequence[str] = ()
    ) -> None:
        """Append ``df``, drop the existing rows of the ``replace`` sections and record ``batches``.

        The operation is atomic. If ``df`` has a ``section`` column, each row is written to that
        section; otherwise all rows are written to the main section.
        """
        self.commit(self.draft(df, batches, replace))

    def draft(
        self, df: DataFrame, batches: Iterable[Batch] = (), replace: Sequence[str] = ()
    ) -> Version:
        """Stage the files for :meth:`publish`. The new version isn't visible until committed."""
        current = self.version()
        next_number = current.number + 1
        retained_sections = current.sections_without(replace)
        load = self._folder.claim(f"{_LOAD}=v{next_number:08d}").removeprefix(
            f"{_LOAD}="
        )
        batch_loads = current.batches | dict.fromkeys(map(str, batches), load)
        written_sections = self._write(df, load)
        return Version(
            next_number, self.schema, retained_sections, batch_loads, load
        ).with_sections(written_sections)

    def commit(self, version: Version) -> None:
        """Make a version visible. Raises ``FileExistsError`` if another writer committed first."""
        manifest_path = f"_published/{version.number:08d}.json"
        self._folder.create_text(manifest_path, json.dumps(asdict(version)))

    def overwrite(self, df: DataFrame, batches: Iterable[Batch] = ()) -> None:
        """Replace the main section."""
        self.publish(df, batches, replace=[ROWS])

    def record(self, batch: Batch) -> None:
        """Mark an empty batch as committed."""
        current = self.version()
        batch_loads = current.batches | {str(batch): ""}
        self.commit(
            Version(current.number + 1, self.schema, current.sections, batch_loads)
        )

    def clear(self, section: str = ROWS) -> None:
        """Truncate a section, preserving the table's batch history."""
        current = self.version()
        if section in current.sections:
            retained_sections = current.sections_without([section])
            self.commit(
                Version(
                    current.number + 1, self.schema, retained_sections, current.batches
                )
            )

    def forget_loads_without(self, condition: Column) -> None:
        """Drop loads from the main section that have no rows matching ``condition``."""
        current = self.version()
        matching_loads = (
            self._scan(self.folders())
            .filter(condition)
            .agg(F.collect_set(_LOAD))
            .first()[0]
        )
        if len(matching_loads) < len(current.sections.get(ROWS, [])):
            retained_sections = current.sections | {ROWS: sorted(matching_loads)}
            self.commit(
                Version(
                    current.number + 1, self.schema, retained_sections, current.batches
                )
            )

    def compact(self) -> None:
        """Rewrite all sections as one load to merge the small files left by many batches.

        Uses ``coalesce`` to avoid a shuffle.
        """
        if sections := self.data_sections():
            total_bytes = sum(
                Folder(self.spark, path).size() for path in self.folders(*sections)
            )
            num_files = len(self.read().inputFiles())
            num_partitions = 1 + total_bytes // _COMPACTED_BYTES
            df = self.read_with_section(*sections).coalesce(
                min(num_partitions, num_files or num_partitions)
            )
            self.publish(df, replace=sections)

    def rewrite(self, df: DataFrame) -> None:
        """Replace all sections with ``df``, which must have a ``section`` column.

        Rows are rebalanced to produce a small number of evenly sized files.
        """
        if sections := self.data_sections():
            self.publish(
                df.hint("rebalance", SECTION, *self._partition_by), replace=sections
            )

    def expire(self) -> list[str]:
        """Delete unreferenced folders written by this application and return those left by others.

        The returned folders are safe to delete, but that is left to the storage owner. Call this
        only when no staged version is awaiting commit and no reader is using an older version.
        """
        committed = set(self.folders(*self.version().sections))
        return [
            f"{self.path}/{name}"
            for name in self._folder.find(section_folder("*", "*"))
            if f"{self.path}/{name}" not in committed
            and not self._folder.remove_if_claimed(name)
        ]

    def _write(self, df: DataFrame, load: str) -> list[str]:
        """Write a load's data files and return the names of the sections written."""
        folder = f"{self.path}/{_LOAD}={load}"
        if SECTION in df.columns:
            conformed = conform_to_schema(df, f"{self.schema}, {SECTION} string")
            writer = conformed.write.partitionBy(SECTION, *self._partition_by)
            writer.parquet(folder, compression=HIGH_COMPRESSION_CODEC)
        else:
            writer = conform_to_schema(df, self.schema).write.partitionBy(
                *self._partition_by
            )
            writer.parquet(
                f"{folder}/{SECTION}={ROWS}", compression=HIGH_COMPRESSION_CODEC
            )
        written_folders = self._folder.find(section_folder(load, "*"))
        return [name.rpartition("=")[2] for name in written_folders]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {_LOAD} string, {SECTION} string"
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*column_types(schema))


class KeyedTable(StoredTable):
    """A merge-on-read table that supports upserts by key.

    An upsert writes only the changed rows, and readers select the latest row for each key. Once
    ``max_loads`` loads have accumulated, they are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_loads: int = 32,
    ) -> None:
        super().__init__(spark, path, schema)
        self._key = list(key)
        self._max_loads = max_loads

    def current(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key.

        ``near`` is an optional DataFrame with a subset of the key columns to prefilter on. The
        result then includes all rows matching its values, plus all rows for a few false-positive
        values. The filter runs in the scan, so a hot key doesn't skew a single task.
        """
        folders = self.folders()
        df = self._scan(folders)
        if near is not None and folders:
            df = prefilter_by_keys(df, near)
        if len(folders) > 1:
            df = latest_per_key(df, self._key, [_LOAD])
        return df.selectExpr(*self.columns)

    def current_among(self, row_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``row_filter`` to the scan and return the latest remaining row for each key.

        The filter may emit duplicates. The results are the current rows as long as, for every row
        it selects, the filter also selects the row that supersedes it.
        """
        folders = self.folders()
        df = self._scan(folders)
        if folders:
            df = latest_per_key(row_filter(df), self._key, [_LOAD])
        return df.selectExpr(*self.columns)

    def upsert(self, df: DataFrame, batches: Iterable[Batch] = ()) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        self.publish(df, batches)
        if len(self.folders()) >= self._max_loads:
            self.overwrite(self.current())
