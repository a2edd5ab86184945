"""Check feed deliveries for conflicting duplicates and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import join_skewed, prefilter_by_keys
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feeds import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, Feed
from tillhouse.sources.shop import Shop

# Each load contains the previous day's data, so only longer delays count as late.
_EXPECTED_DELAY_DAYS = 1


def find_conflicts(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Find fact keys delivered with conflicting values and report which columns differ.

    A first pass over the key and ``seq`` finds the few duplicate keys; only their rows are compared.
    """
    key = feed.id_field.raw
    value_columns = [field.raw for field in feed.own_fields[1:]]
    duplicate_flags = raw_df.groupBy(key).agg(
        (F.min("seq") < F.max("seq")).alias("resent")
    )
    duplicate_keys = materialize(duplicate_flags.filter("resent").select(key).dropna())
    candidates = (
        prefilter_by_keys(raw_df, duplicate_keys)
        .select(key, "seq", "process_date", *value_columns)
        .distinct()
    )
    duplicates = join_skewed(candidates, duplicate_keys, key, "left_semi")
    # Wrap values in a struct so that min and max include nulls in the comparison.
    conflict_flags = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in value_columns
    }
    duplicates_by_key = duplicates.groupBy(
        F.lit(feed.name).alias("table_name"), F.col(key).alias("record_id")
    )
    return duplicates_by_key.agg(
        F.count("*").alias("sendings"),
        F.count_distinct(F.struct(*value_columns)).alias("variants"),
        concat_matching_names(conflict_flags).alias("differing_columns"),
        F.min("process_date").alias("first_process_date"),
        F.max("process_date").alias("last_process_date"),
    ).filter(F.col("variants") > 1)


def count_records_by_delay(shop: Shop) -> DataFrame:
    """Count ``records`` by feed, load date and ``delay`` (days since the event, or null if unknown)."""
    event_time_columns = {
        CUSTOMERS: "updated_at",
        PRODUCTS: "updated_at",
        ORDERS: "order_ts",
    }
    events = {
        feed: shop.sent(feed)
        .select(
            "seq",
            "process_date",
            F.to_date(time_column).alias("event_date"),
            F.lit(1).alias("count"),
        )
        .distinct()
        for feed, time_column in event_time_columns.items()
    }
    lines = (
        shop.sent(ORDER_DETAILS).select("seq", "process_date", "order_id").distinct()
    )
    order_dates = shop.orders().select(
        "order_id", F.col("order_date").alias("event_date")
    )
    line_counts = lines.groupBy("order_id", "process_date").count()
    events[ORDER_DETAILS] = line_counts.join(order_dates, "order_id", "left")
    event_dfs = [
        df.withColumn("table_name", F.lit(feed.name)) for feed, df in events.items()
    ]
    delay = F.datediff("process_date", "event_date").alias("delay")
    events_by_delay = union_by_name(*event_dfs).groupBy(
        "table_name", "process_date", delay
    )
    return events_by_delay.agg(F.sum("count").alias("records"))


def summarize_delays(delay_counts: DataFrame) -> DataFrame:
    """Compute each load's late and early record counts and exact quantiles from its delay histogram."""
    delay = F.col("delay")
    record_count = F.col("records")
    window = Window.partitionBy("table_name", "process_date")
    dated_count = F.sum(F.when(delay.isNotNull(), record_count))
    cumulative_df = delay_counts.withColumns(
        {
            "up_to": dated_count.over(window.orderBy(delay)),
            "all": dated_count.over(window),
        }
    )
    quantiles = [
        F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percentile, delay)).alias(
            name
        )
        for name, percentile in (("median_delay", 50), ("p95_delay", 95))
    ]
    return cumulative_df.groupBy("table_name", "process_date").agg(
        F.sum(record_count).alias("records"),
        total(F.when(delay.isNull(), record_count)).alias("undated"),
        total(F.when(delay > _EXPECTED_DELAY_DAYS, record_count)).alias("late"),
        total(F.when(delay < 0, record_count)).alias("early"),
        *quantiles,
        F.max(delay).alias("max_delay"),
    )


def conflicting_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and order lines whose corrections an append-only fact load would drop."""
    shop = Shop(spark, data_dir)
    return union_by_name(
        *[find_conflicts(feed, shop.raw(feed)) for feed in (ORDERS, ORDER_DETAILS)]
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays per load, to help size the lookback window for reruns."""
    return summarize_delays(count_records_by_delay(Shop(spark, data_dir)))
