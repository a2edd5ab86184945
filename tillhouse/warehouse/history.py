"""SCD2 history ordered by event time, regardless of how late changes arrive."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.changes import opens_version, filter_valid_changes
from tillhouse.operators.columns import as_ddl, conform_to_schema, union_by_name
from tillhouse.operators.dedupe import latest_per_key
from tillhouse.operators.scd2 import START, validity_columns
from tillhouse.operators.sequences import with_window_columns, running_count, lead
from tillhouse.sources.stored import Batch, KeyedTable


class HistoryTable:
    """Stores every change per key, each valid from its ``updated_at`` until the key's next change.

    Deletes are stored as tombstones, so an older change that arrives after a delete can't
    reactivate the key. The result is therefore independent of how the changes are batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        attribute_types: Mapping[str, str],
    ) -> None:
        schema = (
            f"{key} string, version_no int, {as_ddl(attribute_types)}, {START} timestamp_ntz, "
            "record_end_ts timestamp_ntz, active_flag int, cdc_operation string, seq bigint"
        )
        self.table = KeyedTable(spark, path, schema, [key, START])
        self._key = key

    def versions(self) -> DataFrame:
        """Return one row per insert or update, numbered from 1 within each key."""
        return self.table.current().filter(opens_version()).drop("cdc_operation", "seq")

    def apply(self, cdc_df: DataFrame, batch_ids: Iterable[Batch] = ()) -> None:
        """Merge changes into the history by event time, upserting only new and modified rows."""
        key = self._key
        changes_df = filter_valid_changes(cdc_df, key).withColumn(
            START, F.col("updated_at")
        )
        unversioned_df = changes_df.drop("version_no", "record_end_ts", "active_flag")
        incoming_df = conform_to_schema(unversioned_df, self.table.schema)
        combined_df = union_by_name(
            self.table.current(near=incoming_df.select(key)), incoming_df
        )
        # Break timestamp ties by latest arrival, then prefer a stored row over its duplicate.
        deduped_df = latest_per_key(combined_df, [key, START], ["seq", "version_no"])
        version_metadata = F.struct(
            F.col("version_no").cast("bigint"), "record_end_ts", "active_flag"
        )
        versioned_df = with_window_columns(
            deduped_df.withColumn("stored_place", version_metadata),
            key,
            [START],
            next_change=lead(F.col(START)),
            version_no=running_count(opens_version()),
        ).withColumns(validity_columns(F.col("next_change")))
        self.table.upsert(
            versioned_df.filter(version_metadata != F.col("stored_place")), batch_ids
        )
