"""Type 2 slowly changing dimensions (SCD2) as DataFrame transformations.

A dimension has one row per version of a business key, with ``record_start_ts``, ``record_end_ts``
and ``active_flag``. Only the latest change per key and batch is applied, whatever its operation.
A U or D closes the key's active versions one second before the change's start time. An I or U then
adds a version. An insert on an active key therefore leaves two active versions, and a no-op update
still creates a version; :func:`filter_effective_changes` prevents both.

All batches are applied in one pass, so a backfill runs no more jobs than a single daily load.
The windows process at most one row per key and batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import end_of_time, second_before, format_timestamp
from tillhouse.operators.changes import CHANGE_ORDER, closes_version, opens_version
from tillhouse.operators.dedupe import latest_per_key

START = "record_start_ts"
# Daily surrogate key blocks of this size fit in 64 bits until the year 2222.
_KEYS_PER_DAY = 10**14
_SLICE_HEX_DIGITS = 4


def is_active() -> Column:
    """Return whether a version is active."""
    return F.col("active_flag") == 1


def validity_columns(closed_at: Column) -> dict[str, Column]:
    """Return a version's end timestamp and active flag. A null ``closed_at`` leaves it active."""
    return {
        "record_end_ts": F.coalesce(second_before(closed_at), end_of_time()),
        "active_flag": closed_at.isNull().cast("int"),
    }


def with_end_as_text(versions: DataFrame, micros: bool = False) -> DataFrame:
    """Format ``record_end_ts`` as a string, as pandas and many clients can't handle year 9999."""
    return versions.withColumn(
        "record_end_ts", format_timestamp(F.col("record_end_ts"), micros)
    )


def get_latest_changes_per_batch(
    changes: DataFrame,
    key: str,
    batch: Sequence[str] = (START,),
    tie_breaks: Sequence[str] = (),
) -> DataFrame:
    """Return the latest change per key and batch. An empty ``batch`` means a single batch."""
    keyed_changes = changes.where(F.col(key).isNotNull())
    return latest_per_key(
        keyed_changes, [key, *batch], [START, *CHANGE_ORDER, *tie_breaks]
    )


def open_versions(
    latest_changes: DataFrame, key: str, *partition_cols: str
) -> DataFrame:
    """Build versions from inserts and updates, closing any followed by an update or delete.

    Input already partitioned by ``partition_cols``, which derive from the key, isn't reshuffled.
    """
    window = Window.partitionBy(*partition_cols, key).orderBy(F.desc(START))
    closing_ts = F.when(closes_version(), F.col(START))
    closed_at = F.min(closing_ts).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return latest_changes.withColumns(validity_columns(closed_at)).where(
        opens_version()
    )


def close_versions(
    versions: DataFrame, latest_changes: DataFrame, key: str
) -> DataFrame:
    """Return all existing versions, closing active ones at their key's first update or delete."""
    close_times = (
        latest_changes.where(closes_version())
        .groupBy(key)
        .agg(F.min(START).alias("closed_at"))
    )
    should_close = is_active() & (F.col("record_end_ts") > F.col("closed_at"))
    updates = {
        name: F.when(should_close, value).otherwise(F.col(name))
        for name, value in validity_columns(F.col("closed_at")).items()
    }
    return (
        versions.join(close_times, key, "left").withColumns(updates).drop("closed_at")
    )


def key_slice(key: str) -> Column:
    """Return the hash slice used to assign surrogate keys to a business key's versions."""
    return F.conv(F.md5(key).substr(1, _SLICE_HEX_DIGITS), 16, 10).cast("bigint")


def surrogate_key(
    key: str,
    load_date_col: str,
    keys_per_day: int = _KEYS_PER_DAY,
    slices: str | None = None,
) -> Column:
    """Generate a unique surrogate key per new version, greater than those of earlier load dates.

    Each load date has a block of keys, interleaved across 65,536 hash slices. Keys have gaps, but
    need neither a read of the existing dimension nor a single-partition window, and a rebuild
    reproduces them. A load that overflows its block raises an error.
    ``slices`` names a column with a precomputed :func:`key_slice`.
    """
    slice_id = F.col(slices) if slices else key_slice(key)
    row_num = F.row_number().over(
        Window.partitionBy(load_date_col, slice_id).orderBy(key, START)
    )
    offset = row_num.cast("bigint") * 16**_SLICE_HEX_DIGITS + slice_id
    overflow_error = F.raise_error(
        "A load has more versions than its day has surrogate keys"
    )
    block_start = F.unix_date(load_date_col).cast("bigint") * keys_per_day
    return block_start + F.when(offset < keys_per_day, offset).otherwise(overflow_error)


def flag_late(
    latest_changes: DataFrame, watermarks: DataFrame, key: str, batch: str
) -> DataFrame:
    """Flag a change as ``late`` if it starts at or before an earlier batch's change to its key.

    ``watermarks`` holds each key's maximum start time across previously merged batches.
    """
    prior_batches = (
        Window.partitionBy(key)
        .orderBy(batch)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = latest_changes.join(
        watermarks.select(key, F.col(START).alias("seen_until")), key, "left"
    )
    high_watermark = F.greatest(F.col("seen_until"), F.max(START).over(prior_batches))
    is_late = F.coalesce(F.col(START) <= high_watermark, F.lit(False))
    return joined.withColumn("late", is_late).drop("seen_until")


def filter_effective_changes(
    latest_changes: DataFrame,
    active_versions: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Keep changes that alter tracked values or delete an active key, rewriting inserts as updates.

    ``active_versions`` must have at most one row per key, and no change may be late-arriving.
    """
    tracked_values = F.struct(*tracked_cols)
    state = F.when(opens_version(), tracked_values)
    window = Window.partitionBy(key).orderBy(START)
    joined = latest_changes.join(
        active_versions.select(key, tracked_values.alias("held")), key, "left"
    )
    initial_state = F.when(F.row_number().over(window) == 1, F.col("held"))
    has_changed = ~state.eqNullSafe(initial_state.otherwise(F.lag(state).over(window)))
    changed_df = (
        joined.withColumn("differs", has_changed)
        .where("differs")
        .drop("differs", "held")
    )
    return changed_df.withColumn(
        "cdc_operation", F.when(opens_version(), "U").otherwise("D")
    )
