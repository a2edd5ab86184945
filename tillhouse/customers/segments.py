"""Customer lifecycle segmentation by tenure (days since signup)."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.sampling import sample_weighted
from tillhouse.policy import TenureBand
from tillhouse.sales.basis import count_daily_buyer_orders
from tillhouse.sources.shop import Shop

TenureBands = Sequence[TenureBand]


def lookup_band_attribute(
    tenure_days: Column, bands: TenureBands, attribute: str
) -> Column:
    """Return the ``segment`` or ``weight`` of the matching tenure band, or null if none matches."""
    values = [
        F.when(
            tenure_days.between(band.first_day, band.last_day), getattr(band, attribute)
        )
        for band in bands
    ]
    return F.coalesce(*values)


def segment_customers(
    customers: DataFrame,
    as_of: date = policy.REPORT_DATE,
    bands: TenureBands = policy.TENURE_BANDS,
) -> DataFrame:
    """Return each customer's tenure, segment and order weight as of the given date."""
    tenure_days = F.datediff(F.lit(as_of), "signup_date")
    weight = F.coalesce(
        lookup_band_attribute(tenure_days, bands, "weight"),
        F.lit(policy.UNSEGMENTED_WEIGHT),
    )
    return customers.select(
        "customer_id",
        "signup_date",
        tenure_days.alias("tenure_days"),
        lookup_band_attribute(tenure_days, bands, "segment").alias("segment"),
        weight.alias("weight"),
    )


def compute_order_rates(
    customers: DataFrame,
    orders: DataFrame,
    start_date: date = policy.HISTORY_START,
    end_date: date = policy.REPORT_DATE - timedelta(days=1),
    bands: TenureBands = policy.TENURE_BANDS,
) -> DataFrame:
    """Compute orders per customer-day for each segment.

    Customers change segments as their tenure grows. Days in a segment are the overlap between the
    reporting period and the tenure band, which avoids exploding customers into one row per day.
    """

    def aggregate_exposure(band: TenureBand) -> Column:
        min_tenure = F.greatest(
            F.datediff(F.lit(start_date), "signup_date"), F.lit(band.first_day)
        )
        max_tenure = F.least(
            F.datediff(F.lit(end_date), "signup_date"), F.lit(band.last_day)
        )
        return F.struct(
            F.lit(band.segment).alias("segment"),
            F.lit(band.weight).alias("weight"),
            total(F.greatest(max_tenure - min_tenure + 1, F.lit(0))).alias(
                "customer_days"
            ),
        )

    signups = customers.select("customer_id", "signup_date").dropna()
    segments = signups.agg(
        F.array(*map(aggregate_exposure, bands)).alias("bands")
    ).select(F.inline("bands"))
    daily_orders = count_daily_buyer_orders(
        orders.filter(F.col("order_date").between(start_date, end_date))
    )
    segment = lookup_band_attribute(
        F.datediff("order_date", "signup_date"), bands, "segment"
    )
    activity = (
        daily_orders.join(signups, "customer_id")
        .groupBy(segment.alias("segment"))
        .agg(
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    rates = segments.join(activity, "segment", "left").fillna(0, ["orders", "buyers"])
    return rates.withColumn(
        "daily_rate", safe_divide(F.col("orders"), F.col("customer_days"))
    )


def tenure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment of every active customer on the report date."""
    return segment_customers(Shop(spark, data_dir).live_customers())


def segment_order_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's observed order rate alongside its configured weight."""
    shop = Shop(spark, data_dir)
    return compute_order_rates(shop.customers(), shop.orders())


def sample_customers_weighted(
    spark: SparkSession, data_dir: str, seed: int = policy.DEFAULT_SEED
) -> DataFrame:
    """Sample active customers with replacement, weighted by segment.

    The number of draws equals the number of active customers.
    """
    segments = tenure_segments(spark, data_dir).select(
        "customer_id", "segment", "weight"
    )
    return sample_weighted(segments, "customer_id", "weight", seed)
