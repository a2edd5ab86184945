"""Stream-stream join of orders and order lines, where either stream may lag the other by days."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import epoch_micros
from tillhouse.operators.columns import conform_to_schema, union_by_name
from tillhouse.operators.dedupe import drop_exact_duplicates
from tillhouse.operators.joins import join_skewed, prefilter_by_keys
from tillhouse.runtime.scratch import scratch_folder
from tillhouse.sources.feeds import ORDER_DETAILS, ORDERS
from tillhouse.sources.shop import Shop
from tillhouse.sources.stored import ROWS, SECTION, StoredTable
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runner import CATCH_UP, MergingJob, Trigger

_ORDER_VALUES_SCHEMA = "order_customer_id string, order_ts timestamp_ntz"
_LINE_VALUES_SCHEMA = "product_id string, product_quantity bigint"
_IDS_SCHEMA = "order_id string, order_details_id string"
_BUFFER_SCHEMA = f"is_order boolean, seq bigint, stamp bigint, {_IDS_SCHEMA}, {_ORDER_VALUES_SCHEMA}, {_LINE_VALUES_SCHEMA}"
_MATCHES_SCHEMA = f"order_seq bigint, line_seq bigint, {_IDS_SCHEMA}, {_ORDER_VALUES_SCHEMA}, {_LINE_VALUES_SCHEMA}"
_RECORD_KEY = ["is_order", "seq"]
_LATE = "late"
_MICROSECOND = timedelta(microseconds=1)


class OrderLineJoinStream(MergingJob):
    """Appends matching order and line records with event times at most ``join_window`` apart.

    Records are buffered in a state table, and each micro-batch runs a batch join against it that
    splits skewed order keys. A batch's records are evicted once none of them can still match. To
    allow eviction, records older than the watermark (the slower stream's latest event time minus
    ``watermark_delay``) are routed to :meth:`late_records` instead of being joined.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        join_window: timedelta = timedelta(days=7),
        watermark_delay: timedelta = timedelta(days=1),
    ) -> None:
        super().__init__(spark, base_dir)
        self._reach = join_window // _MICROSECOND
        self._disorder = watermark_delay // _MICROSECOND
        self._matches = StoredTable(spark, f"{base_dir}/order_lines", _MATCHES_SCHEMA)
        self.table = StoredTable(spark, f"{base_dir}/held_records", _BUFFER_SCHEMA)

    def start_both(
        self, orders_df: DataFrame, lines_df: DataFrame, trigger: Trigger = CATCH_UP
    ) -> StreamingQuery:
        """Start or resume the streaming query. Both inputs must use standardized column names."""
        is_order = F.lit(True)
        tagged_dfs = orders_df.withColumn("is_order", is_order), lines_df.withColumn(
            "is_order", ~is_order
        )
        events_df = union_by_name(*tagged_dfs).withColumn(
            "stamp", epoch_micros(F.col("updated_at"))
        )
        return self.start(
            conform_to_schema(events_df, _BUFFER_SCHEMA).filter(
                F.col("order_id").isNotNull()
            ),
            trigger,
        )

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        buffered_df = prefilter_by_keys(self.table.read(), batch_df.select("order_id"))
        deduped_df = drop_exact_duplicates(batch_df, _RECORD_KEY).join(
            buffered_df, _RECORD_KEY, "left_anti"
        )
        section = F.when(F.col("stamp") < F.lit(self._horizon()), _LATE).otherwise(ROWS)
        draft = self.table.draft(deduped_df.withColumn(SECTION, section), [batch_id])
        new_df = self.table.read_load(draft.load)
        if self._matches.lacks([batch_id]):
            matches_df = union_by_name(
                self._pairs(new_df, union_by_name(new_df, buffered_df)),
                self._pairs(buffered_df, new_df),
            )
            self._matches.publish(matches_df, [batch_id])
        self.table.commit(draft)
        if (watermark := self._horizon()) is not None:
            self.table.forget_loads_without(F.col("stamp") >= watermark - self._reach)
            self.table.expire()

    def result(self) -> DataFrame:
        return self._matches.read()

    def late_records(self) -> DataFrame:
        """Return the records that arrived behind the watermark and were not joined."""
        return self.table.read(_LATE)

    def _horizon(self) -> int | None:
        """Return the watermark in epoch microseconds, or None until both streams have data."""
        max_event_times = (
            self.table.read().groupBy("is_order").agg(F.max("stamp")).dropna().collect()
        )
        return (
            min(ts for _, ts in max_event_times) - self._disorder
            if len(max_event_times) == 2
            else None
        )

    def _pairs(self, order_side_df: DataFrame, line_side_df: DataFrame) -> DataFrame:
        orders_df = order_side_df.filter("is_order").selectExpr(
            "order_id",
            "seq AS order_seq",
            "stamp AS order_stamp",
            "order_customer_id",
            "order_ts",
        )
        lines_df = line_side_df.filter("NOT is_order").drop(
            "order_customer_id", "order_ts"
        )
        joined_df = join_skewed(
            lines_df.withColumnRenamed("seq", "line_seq"), orders_df, "order_id"
        )
        return joined_df.filter(
            F.abs(F.col("stamp") - F.col("order_stamp")) <= self._reach
        )


def stream_order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full order and line feeds in event-time order and return the joined records."""
    shop = Shop(spark, data_dir)
    job = OrderLineJoinStream(spark, scratch_folder(spark, "stream"))
    feed_dfs = shop.sent(ORDERS), shop.sent(ORDER_DETAILS)
    replay(job.start_both, *feed_dfs, position=epoch_micros(F.col("updated_at")))
    return job.result()
