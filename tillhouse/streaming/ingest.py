"""Streaming ingestion into Silver, a fact and a dimension, as an alternative to daily loads."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.columns import as_ddl
from tillhouse.operators.scd2 import with_end_as_text
from tillhouse.runtime.scratch import scratch_folder
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.feeds import AUDIT_FIELDS, CUSTOMERS, ORDER_DETAILS, ORDERS, Feed
from tillhouse.sources.shop import Shop
from tillhouse.sources.stored import SECTION, StoredTable
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runner import CATCH_UP, MergingJob, Trigger
from tillhouse.warehouse.fact import Fact
from tillhouse.warehouse.history import HistoryTable
from tillhouse.warehouse.silver import SILVER_TABLES
from tillhouse.warehouse.tables import FACT_ORDER_DETAILS

_CONTACT_COLUMNS = (
    "cust_email",
    "cust_phone",
    "cust_address",
    "cust_city",
    "cust_country",
)


class SilverStream(MergingJob):
    """Appends each Bronze file of a feed to a Silver table exactly once, whenever it lands.

    Each delivery of a Bronze batch is stored as a table section, and a redelivery replaces the
    previous one, as it does in Bronze. The table serves consumers that need lower latency than the
    daily job, which maintains a separate Silver table.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed) -> None:
        super().__init__(spark, f"{root}/SilverStream/{feed.name}")
        self._rows = SILVER_TABLES[feed].transform(Bronze(spark, root).stream(feed))
        schema = as_ddl(dict(self._rows.drop("delivery").dtypes))
        partition_by = SILVER_TABLES[feed].partition_by[:1]
        self.table = StoredTable(spark, f"{self.folder}/rows", schema, partition_by)

    def follow_bronze(self, trigger: Trigger = CATCH_UP) -> StreamingQuery:
        """Start or resume the streaming query."""
        return self.start(self._rows, trigger)

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        draft = self.table.draft(
            batch_df.withColumnRenamed("delivery", SECTION), [batch_id]
        )
        oldest_first = sorted(draft.sections, key=draft.sections.get)
        latest_by_batch = {
            delivery.partition("-")[0]: delivery for delivery in oldest_first
        }
        latest_sections = {
            delivery: draft.sections[delivery] for delivery in latest_by_batch.values()
        }
        self.table.commit(replace(draft, sections=latest_sections))

    def result(self) -> DataFrame:
        return self.table.read(*self.table.data_sections())


class LineFactStream(MergingJob):
    """Loads the order-line fact table. Duplicate lines are quarantined, however late they arrive."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._fact = Fact(spark, base_dir, FACT_ORDER_DETAILS)
        self.table = self._fact.table

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        self._fact.append(
            batch_df.withColumnRenamed("process_date", "ingestion_date"), batch_id
        )

    def result(self) -> DataFrame:
        return self._fact.rows()


class CustomerHistoryStream(MergingJob):
    """Maintains SCD2 history of customer contact details, ordering late changes by event time."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        attribute_types = dict.fromkeys(_CONTACT_COLUMNS, "string")
        self._history = HistoryTable(
            spark, f"{base_dir}/customer_history", "customer_id", attribute_types
        )
        self.table = self._history.table

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        self._history.apply(batch_df, [batch_id])

    def result(self) -> DataFrame:
        validity_cols = ("record_start_ts", "record_end_ts", "active_flag")
        return self._history.versions().select(
            "customer_id", *validity_cols, *_CONTACT_COLUMNS
        )


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver orders from a file stream, simulating late batches and one redelivery."""
    raw_df = Shop(spark, data_dir).raw(ORDERS)
    root = scratch_folder(spark, "lake")
    job = SilverStream(spark, root, ORDERS)
    first_batches_df = raw_df.groupBy("process_date").agg(
        F.min("batch_id").alias("batch_id")
    )
    first_batch_ids = first_batches_df.agg(F.collect_list("batch_id")).first()[0]
    is_on_time = F.col("batch_id").isin(first_batch_ids)
    is_redelivered = F.col("batch_id") == max(first_batch_ids, default=None)
    for delivery_df in (
        raw_df.filter(is_on_time),
        raw_df.filter(~is_on_time | is_redelivered),
    ):
        Bronze(spark, root).land(ORDERS, delivery_df)
        job.follow_bronze().awaitTermination()
    return job.result().drop(
        *[field.standard for field in AUDIT_FIELDS + ORDERS.optional_fields]
    )


def stream_fact_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full order-line feed as a stream and return the fact table."""
    job = LineFactStream(spark, scratch_folder(spark, "stream"))
    replay(job.start, Shop(spark, data_dir).sent(ORDER_DETAILS))
    return job.result()


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full customer CDC feed as a stream and return the customer history."""
    job = CustomerHistoryStream(spark, scratch_folder(spark, "stream"))
    replay(job.start, Shop(spark, data_dir).sent(CUSTOMERS))
    return with_end_as_text(job.result(), micros=True)
