"""Stream deduplication across micro-batches, with no limit on how late a duplicate may arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import first_per_key
from tillhouse.sources.indexed import IndexedTable


def deduplicate_across_batches(
    state_table: IndexedTable, batch_df: DataFrame, batch_id: str
) -> DataFrame:
    """Return the first row for each previously unseen key, with the columns of ``state_table``.

    The rows are committed to ``state_table`` under ``batch_id`` before they are returned, so a job
    that fails before processing them gets the same rows when the batch is retried.
    """
    if state_table.lacks([batch_id]):
        key_col = F.col(state_table.key)
        deduped_df = first_per_key(
            batch_df.filter(key_col.isNotNull()), [state_table.key], ["seq"]
        )
        state_table.publish(
            state_table.with_stored(deduped_df, key_col).filter("NOT stored"),
            [batch_id],
        )
    return state_table.read_batch(batch_id)
