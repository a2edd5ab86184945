"""Persisted type 2 slowly changing dimensions (SCD2).

A merge writes only the changed rows, in a single commit. New versions are appended to the
``opened`` section, or to ``closed`` if the same merge closes them. An existing version closed by
the merge is appended to ``retired``, which masks its row in ``opened``. Periodic compaction moves
the retired rows to ``closed``, whose files are never touched by later merges.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import scd2
from tillhouse.operators.changes import filter_valid_changes
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import might_match
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.stored import ROWS, SECTION, StoredTable
from tillhouse.warehouse.tables import TableSpec, build_staging_spec

OPENED = "opened"
RETIRED = "retired"
CLOSED = "closed"
LATE = "late"
_SEEN = "seen"
_KEY_SLICE_COLUMN = "_key_slice"
_MERGES_PER_COMPACTION = 32


class _VersionedTable:
    def __init__(self, spark: SparkSession, base_dir: str, spec: TableSpec) -> None:
        self.spec = spec
        self.table: StoredTable = spec.stored_in(spark, base_dir)

    def versions(self) -> DataFrame:
        """Return all versions, both active and closed."""
        stored_df = self.table.read_with_section(OPENED, RETIRED, CLOSED)
        return union_by_name(
            self._active_in(stored_df), stored_df.filter(F.col(SECTION) != OPENED)
        ).drop(SECTION)

    def active(self) -> DataFrame:
        """Return the active versions without scanning the ``closed`` section."""
        return self._active_in(self.table.read_with_section(OPENED, RETIRED)).drop(
            SECTION
        )

    def as_added(self) -> DataFrame:
        """Return all versions without end time or active flag, avoiding the ``retired`` anti join."""
        return self.table.read(OPENED, CLOSED).drop("record_end_ts", "active_flag")

    def closed(self) -> DataFrame:
        """Return the closed versions."""
        return self.table.read(RETIRED, CLOSED)

    def as_sql(self) -> str:
        """Return a Spark SQL query equivalent to :meth:`versions` for the current snapshot."""
        opened_sql, retired_sql = (
            self.table.as_sql(section) for section in (OPENED, RETIRED)
        )
        return (
            f"SELECT {', '.join(self.table.columns)} FROM ({opened_sql}) ANTI JOIN ({retired_sql}) "
            f"USING ({self.spec.surrogate_key}) UNION ALL {self.table.as_sql(RETIRED, CLOSED)}"
        )

    def fold(self) -> None:
        """Rewrite ``opened`` without the retired versions, and move those to ``closed``."""
        versions_df = union_by_name(self.active(), self.table.read(RETIRED))
        self.table.publish(_add_section_column(versions_df), replace=[OPENED, RETIRED])

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Rewrite the table as one load with one row per version, applying an optional transform."""
        auxiliary_df = self.table.read_with_section(LATE, _SEEN)
        self.table.rewrite(
            transform(union_by_name(_add_section_column(self.versions()), auxiliary_df))
        )

    def _active_in(self, stored_df: DataFrame) -> DataFrame:
        opened_df, retired_df = (
            stored_df.filter(F.col(SECTION) == section) for section in (OPENED, RETIRED)
        )
        if not self.table.folders(RETIRED):
            return opened_df
        return opened_df.join(retired_df, self.spec.surrogate_key, "left_anti").select(
            stored_df.columns
        )

    def _near(self, changes_df: DataFrame) -> Column:
        """Return a predicate for stored rows whose key might appear in ``changes_df``."""
        return (
            might_match(changes_df.select(self.spec.key))
            if self.table.batches()
            else F.lit(True)
        )

    def _merged(
        self, changes_df: DataFrame, active_df: DataFrame, load_date_col: str
    ) -> DataFrame:
        """Return the rows to write: the versions inserted or closed by the deduplicated changes."""
        key = self.spec.key
        partitioned_df = changes_df.withColumn(
            _KEY_SLICE_COLUMN, scd2.key_slice(key)
        ).repartition(_KEY_SLICE_COLUMN)
        surrogate_key = scd2.surrogate_key(key, load_date_col, slices=_KEY_SLICE_COLUMN)
        new_versions_df = scd2.open_versions(partitioned_df, key, _KEY_SLICE_COLUMN)
        inserts_df = new_versions_df.withColumn(self.spec.surrogate_key, surrogate_key)
        retired_df = scd2.close_versions(active_df, changes_df, key).filter(
            ~scd2.is_active()
        )
        return union_by_name(
            _add_section_column(inserts_df),
            retired_df.withColumn(SECTION, F.lit(RETIRED)),
        )

    def _publish(self, df: DataFrame, load_dates: Sequence[date]) -> None:
        self.table.publish(df, load_dates)
        if len(self.table.folders(RETIRED)) >= _MERGES_PER_COMPACTION:
            self.fold()


class Dimension(_VersionedTable):
    """An SCD2 dimension with a staging table for incoming Silver changes.

    Both tables track their processed load dates, so every step is safe to retry after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        spec: TableSpec,
        check_lengths: bool = False,
    ) -> None:
        super().__init__(spark, base_dir, spec)
        self.stage: StoredTable = build_staging_spec(spec).stored_in(spark, base_dir)
        self._check_lengths = check_lengths

    def load(self, silver_df: DataFrame, load_dates: Sequence[date]) -> None:
        """Stage the given dates' changes, merge them day by day and truncate the staging table."""
        self.fill_stage(silver_df, load_dates)
        self.merge()
        self.empty_stage()

    def fill_stage(self, silver_df: DataFrame, load_dates: Sequence[date]) -> None:
        """Append rows for dates not yet staged, quarantining those that violate a constraint."""
        if pending_dates := self.stage.lacks(load_dates):
            changes_df = silver_df.filter(F.col("ingestion_date").isin(pending_dates))
            section = F.coalesce(self.spec.fault(self._check_lengths), F.lit(ROWS))
            self.stage.publish(changes_df.withColumn(SECTION, section), pending_dates)

    def merge(self, day_by_day: bool = True) -> None:
        """Merge pending staged changes into the dimension, day by day or as a single batch."""
        if pending_dates := self._unmerged_days():
            staged_df = self.stage.read().filter(
                F.col("ingestion_date").isin(pending_dates)
            )
            active_df = self.active().filter(self._near(staged_df))
            batch_cols = [scd2.START] if day_by_day else []
            # Use a content hash to break ties between different rows with the same sequence number.
            staged_df = staged_df.withColumn("content", F.xxhash64(*staged_df.columns))
            latest_df = scd2.get_latest_changes_per_batch(
                staged_df, self.spec.key, batch_cols, tie_breaks=["content"]
            )
            self._publish(
                self._merged(latest_df, active_df, "ingestion_date"), pending_dates
            )

    def empty_stage(self) -> None:
        """Truncate the staging table, or raise ``RuntimeError`` if it has unmerged load dates."""
        if pending_dates := self._unmerged_days():
            raise RuntimeError(
                f"{self.spec.name} hasn't merged the day {pending_dates[0]} of its stage"
            )
        self.stage.clear()

    def _unmerged_days(self) -> list[date]:
        return self.table.lacks(self.stage.days())


class StrictDimension(_VersionedTable):
    """An SCD2 dimension versioned by event time, with at most one active version per key.

    A change that modifies no tracked column adds no version. A change that is no newer than one
    from an earlier load date is late and goes to a side table. Lateness is checked against a stored
    high-water mark per key, because deletes and no-op updates leave no version to compare with.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        spec: TableSpec,
        tracked_cols: Sequence[str],
    ) -> None:
        super().__init__(spark, base_dir, spec)
        self._tracked = tracked_cols

    def load(self, cdc_df: DataFrame, load_dates: Sequence[date]) -> None:
        """Apply the changes for the given dates in order, skipping dates already loaded."""
        pending_dates = self.table.lacks(load_dates)
        if not pending_dates:
            return
        key = self.spec.key
        changes_df = filter_valid_changes(cdc_df, key).filter(
            F.col("process_date").isin(pending_dates)
        )
        timestamped_df = changes_df.withColumn(scd2.START, F.col("updated_at"))
        key_filter = self._near(changes_df)
        active_df = self.active().filter(key_filter)
        high_water_marks_df = _get_latest_start_per_key(
            self.table.read(_SEEN).filter(key_filter), key
        )
        latest_df = scd2.get_latest_changes_per_batch(
            timestamped_df, key, ["process_date"]
        )
        latest_df = materialize(
            scd2.flag_late(latest_df, high_water_marks_df, key, "process_date")
        )
        on_time_df = latest_df.filter(~F.col("late"))
        effective_df = scd2.filter_effective_changes(
            on_time_df, active_df, key, self._tracked
        )
        output_df = union_by_name(
            self._merged(effective_df, active_df, "process_date"),
            latest_df.filter("late").withColumn(SECTION, F.lit(LATE)),
            _get_latest_start_per_key(on_time_df, key).withColumn(
                SECTION, F.lit(_SEEN)
            ),
        )
        self._publish(output_df, pending_dates)

    def late_changes(self) -> DataFrame:
        """Return the late-arriving changes that were not applied."""
        return self.table.read(LATE).drop(
            self.spec.surrogate_key, "record_end_ts", "active_flag"
        )


def _add_section_column(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumn(
        SECTION, F.when(scd2.is_active(), OPENED).otherwise(CLOSED)
    )


def _get_latest_start_per_key(changes_df: DataFrame, key: str) -> DataFrame:
    return changes_df.groupBy(key).agg(F.max(scd2.START).alias(scd2.START))
