"""Sessionization of customer orders, to find double submissions or orders that can ship together."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import epoch_micros
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.runtime.scratch import scratch_folder
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.indexed import IndexedTable
from tillhouse.sources.shop import Shop
from tillhouse.sources.stored import KeyedTable
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runner import MergingJob
from tillhouse.streaming.seen import deduplicate_across_batches

SESSION_GAP = timedelta(minutes=30)
_SEEN_ORDERS_SCHEMA = (
    "order_id string, order_customer_id string, order_ts timestamp_ntz"
)
_SESSIONS_SCHEMA = "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz, orders bigint"


def build_order_spans(orders_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate each customer's orders into one span per time bucket of length ``gap``.

    Orders in the same bucket always belong to the same session. Bucketing bounds the number of
    spans per customer per day, regardless of order volume.
    """
    time_bucket = F.floor(
        epoch_micros(F.col("order_ts")) / (gap / timedelta(microseconds=1))
    )
    valid_df = orders_df.dropna(subset=["order_customer_id", "order_ts"])
    grouped = valid_df.groupBy(
        F.col("order_customer_id").alias("customer_id"), time_bucket.alias("slot")
    )
    return grouped.agg(
        F.min("order_ts").alias("session_start"),
        F.max("order_ts").alias("session_end"),
        F.count("*").alias("orders"),
    ).drop("slot")


def merge_spans(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's spans into sessions where they overlap or are at most ``gap`` apart.

    A start time that no longer begins a session is emitted with zero orders, as a tombstone for any
    stored session. A row is flagged ``changed`` unless it comes from a single unflagged span.
    """
    span_start = F.col("session_start")
    customer_window = Window.partitionBy("customer_id").orderBy(
        span_start, "session_end"
    )
    prev_max_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (span_start > prev_max_end + F.lit(gap))
    boundaries_df = spans_df.withColumn("opened", F.when(is_new_session, span_start))
    sessionized_df = boundaries_df.withColumn(
        "opened", F.max("opened").over(customer_window)
    )
    exploded_df = sessionized_df.withColumn(
        "entry", F.explode(F.array_distinct(F.array(span_start, "opened")))
    )
    is_session_entry = F.col("entry") == F.col("opened")
    return exploded_df.groupBy(
        "customer_id", F.col("entry").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum(F.when(is_session_entry, F.col("orders")).otherwise(0)).alias("orders"),
        F.bool_or(F.col("changed") | (span_start != F.col("opened"))).alias("changed"),
    )


def find_nearby_sessions(
    sessions_df: DataFrame, spans_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions that overlap a day within ``gap`` of one of their customer's spans.

    The filter avoids a shuffle but may include false positives, and returns a session once per
    matching day. Sessions only grow, so a stale row is always returned together with the row that
    replaced or retracted it.
    """

    def explode_by_day(df: DataFrame, padding: timedelta) -> DataFrame:
        start = F.col("session_start") - F.lit(padding)
        end = F.col("session_end") + F.lit(padding)
        return df.withColumn(
            "day", F.explode(F.sequence(start.cast("date"), end.cast("date")))
        )

    return prefilter_by_keys(
        explode_by_day(sessions_df, timedelta()),
        explode_by_day(spans_df, gap).select("customer_id", "day"),
    )


class OrderSessionsStream(MergingJob):
    """Maintains order sessions per customer. A late order may extend a session or merge two."""

    table: KeyedTable

    def __init__(
        self, spark: SparkSession, base_dir: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, base_dir)
        self._gap = gap
        self._seen = IndexedTable(
            spark, f"{base_dir}/seen_orders", _SEEN_ORDERS_SCHEMA, "order_id"
        )
        key_cols = ["customer_id", "session_start"]
        self.table = KeyedTable(
            spark, f"{base_dir}/sessions", _SESSIONS_SCHEMA, key_cols
        )

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        new_spans_df = build_order_spans(
            deduplicate_across_batches(self._seen, batch_df, batch_id), self._gap
        )
        existing_df = self.table.current_among(
            lambda df: find_nearby_sessions(df, new_spans_df, self._gap)
        )
        spans_df = union_by_name(
            existing_df.filter(F.col("orders") > 0),
            new_spans_df.withColumn("changed", F.lit(True)),
        )
        self.table.upsert(
            merge_spans(spans_df, self._gap).filter("changed"), [batch_id]
        )

    def result(self) -> DataFrame:
        return self.table.current().filter(F.col("orders") >= 2)


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full order feed as a stream and return the sessions with at least two orders."""
    job = OrderSessionsStream(spark, scratch_folder(spark, "stream"))
    replay(job.start, Shop(spark, data_dir).sent(ORDERS))
    return job.result()
