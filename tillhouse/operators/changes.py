"""Derive the latest or point-in-time state of each key from a CDC feed.

A change is a full row image with a ``cdc_operation``. Only the exact values I, U and D are
recognized. Changes are ordered by event time, then by arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import latest_per_key

CHANGE_ORDER = ("updated_at", "seq")


def is_change() -> Column:
    """Return whether a row is an insert, update or delete, or null if its operation is null."""
    return F.col("cdc_operation").isin("I", "U", "D")


def opens_version() -> Column:
    """Return whether a row opens a new version (an insert or update)."""
    return F.col("cdc_operation").isin("I", "U")


def closes_version() -> Column:
    """Return whether a row closes the previous version (an update or delete)."""
    return F.col("cdc_operation").isin("U", "D")


def filter_valid_changes(cdc_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes with a non-null key."""
    return cdc_df.filter(F.col(key).isNotNull() & is_change())


def get_row_images(cdc_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts and updates with a non-null key."""
    return cdc_df.filter(F.col(key).isNotNull() & opens_version())


def get_latest_images(cdc_df: DataFrame, key: str) -> DataFrame:
    """Return the latest row image for each key, including keys that were later deleted."""
    return latest_per_key(get_row_images(cdc_df, key), [key], CHANGE_ORDER)


def get_active_images(cdc_df: DataFrame, key: str) -> DataFrame:
    """Return the current row image for each key whose latest change isn't a delete."""
    return latest_per_key(
        filter_valid_changes(cdc_df, key), [key], CHANGE_ORDER
    ).filter(opens_version())


def get_states_by_period(
    cdc_df: DataFrame, key: str, effective_date: Column
) -> DataFrame:
    """Return each key's state history at a daily, weekly or monthly grain.

    The latest change per key and ``effective_date`` is kept. A state is valid from ``valid_from``
    (inclusive) to ``valid_until`` (exclusive, null if open-ended). A deleted key has no state.
    The window processes at most one row per key and date.
    """
    changes = filter_valid_changes(cdc_df, key).withColumn("valid_from", effective_date)
    states = latest_per_key(changes, [key, "valid_from"], CHANGE_ORDER)
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    return states.withColumn("valid_until", next_valid_from).filter(opens_version())
