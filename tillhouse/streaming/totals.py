"""Running aggregates that include late data. Only the first record of each order or line counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.clock import hour_start
from tillhouse.functions.money import total
from tillhouse.operators.columns import union_by_name
from tillhouse.runtime.scratch import materialize, scratch_folder
from tillhouse.sales.basis import aggregate_product_sales
from tillhouse.sources.feeds import ORDER_DETAILS, ORDERS
from tillhouse.sources.indexed import IndexedTable
from tillhouse.sources.shop import Shop
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runner import MergingJob
from tillhouse.streaming.seen import deduplicate_across_batches

_ORDERS_STATE_SCHEMA = "order_id string, order_ts timestamp_ntz, order_platform string"
_HOURLY_ORDERS_SCHEMA = (
    "window_start timestamp_ntz, order_platform string, orders bigint, "
    "first_order_at timestamp_ntz, last_order_at timestamp_ntz"
)
_ORDER_LINES_STATE_SCHEMA = "order_details_id string, product_id string, product_quantity bigint, process_date date"
_CATEGORY_REVENUE_SCHEMA = (
    "process_date date, product_category string, line_count bigint, units bigint, "
    "revenue decimal(38,2)"
)


class HourlyOrdersStream(MergingJob):
    """Counts orders per platform in hourly tumbling windows on the order timestamp."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._seen = IndexedTable(
            spark, f"{base_dir}/seen_orders", _ORDERS_STATE_SCHEMA, "order_id"
        )
        self.table = StoredTable(
            spark, f"{base_dir}/hourly_orders", _HOURLY_ORDERS_SCHEMA
        )

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        order_ts = F.col("order_ts")
        orders_df = deduplicate_across_batches(self._seen, batch_df, batch_id)
        increments_df = orders_df.filter(order_ts.isNotNull()).select(
            hour_start(order_ts).alias("window_start"),
            "order_platform",
            F.lit(1).alias("orders"),
            order_ts.alias("first_order_at"),
            order_ts.alias("last_order_at"),
        )
        grouped = union_by_name(self.table.read(), increments_df).groupBy(
            "window_start", "order_platform"
        )
        totals_df = grouped.agg(
            F.sum("orders").alias("orders"),
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
        )
        self.table.overwrite(totals_df, [batch_id])


class CategoryRevenueStream(MergingJob):
    """Prices order lines from a static catalog and aggregates them by load date and category."""

    def __init__(self, spark: SparkSession, base_dir: str, products: DataFrame) -> None:
        super().__init__(spark, base_dir)
        self._products = products
        self._seen = IndexedTable(
            spark,
            f"{base_dir}/seen_lines",
            _ORDER_LINES_STATE_SCHEMA,
            "order_details_id",
        )
        self.table = StoredTable(
            spark, f"{base_dir}/category_revenue", _CATEGORY_REVENUE_SCHEMA
        )

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        lines_df = deduplicate_across_batches(self._seen, batch_df, batch_id)
        sales_df = aggregate_product_sales(lines_df, self._products, "process_date")
        increments_df = sales_df.withColumnRenamed("lines", "line_count")
        grouped = union_by_name(self.table.read(), increments_df).groupBy(
            "process_date", "product_category"
        )
        totals_df = grouped.agg(
            *[
                total(metric).alias(metric)
                for metric in ("line_count", "units", "revenue")
            ]
        )
        self.table.overwrite(totals_df, [batch_id])

    def result(self) -> DataFrame:
        return self.table.read().withColumn("revenue", F.col("revenue").cast("double"))


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full order feed as a stream and return order counts by hour and platform."""
    job = HourlyOrdersStream(spark, scratch_folder(spark, "stream"))
    replay(job.start, Shop(spark, data_dir).sent(ORDERS))
    return job.result()


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full order-line feed as a stream and return revenue by load date and category."""
    shop = Shop(spark, data_dir)
    products_df = materialize(shop.products().drop("product_description"))
    job = CategoryRevenueStream(spark, scratch_folder(spark, "stream"), products_df)
    replay(job.start, shop.sent(ORDER_DETAILS))
    return job.result()
