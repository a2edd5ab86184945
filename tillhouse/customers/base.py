"""The size of the customer base over time."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.calendar import explode_date_range
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.sampling import sample_exact
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.sources.shop import Shop


def summarize_signups_by_load(feed: DataFrame) -> DataFrame:
    """Summarize row counts, customer counts and the signup date range for each load.

    An additional row with a null ``process_date`` covers all loads.
    """
    measures = (
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("signup_date").isNull()).alias("missing_signups"),
        F.min("signup_date").alias("first_signup"),
        F.max("signup_date").alias("last_signup"),
    )
    return union_by_name(
        feed.groupBy("process_date").agg(*measures), feed.agg(*measures)
    )


def count_cumulative_signups(
    customers: DataFrame, start_date: date, end_date: date, min_customers: int
) -> DataFrame:
    """Count daily and cumulative signups for dates with at least ``min_customers`` in total.

    Signups before ``start_date`` are grouped under a single date, so the array of daily counts
    that each row sums over is bounded by the length of the period.
    """
    signup_day = F.greatest("signup_date", F.lit(start_date - timedelta(days=1))).alias(
        "day"
    )
    daily_counts = (
        customers.filter(F.col("signup_date") <= end_date).groupBy(signup_day).count()
    )
    collected_counts = daily_counts.agg(
        F.collect_list(F.struct("day", "count")).alias("signups")
    )
    calendar = collected_counts.withColumn(
        "calendar_date", explode_date_range(start_date, end_date)
    )
    calendar_date = F.col("calendar_date")

    def sum_signups(predicate: Callable[[Column], Column]) -> Column:
        matching = F.filter("signups", lambda entry: predicate(entry["day"]))
        return F.aggregate(
            matching["count"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    return calendar.select(
        calendar_date,
        sum_signups(lambda day: day == calendar_date).alias("new_customers"),
        sum_signups(lambda day: day <= calendar_date).alias("eligible_customers"),
    ).filter(F.col("eligible_customers") >= min_customers)


def signup_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest signup dates per customer load and overall."""
    return summarize_signups_by_load(Shop(spark, data_dir).sent(CUSTOMERS))


def eligible_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers eligible to order on each day of the planning period."""
    period = (policy.HISTORY_START, policy.PLANNING_END)
    return count_cumulative_signups(
        Shop(spark, data_dir).customers(), *period, policy.MIN_CUSTOMER_BASE
    )


def sample_customers_exact(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.02,
    seed: int = policy.DEFAULT_SEED,
) -> DataFrame:
    """Return a deterministic, exact-size uniform sample of active customers (2% by default)."""
    active_customers = Shop(spark, data_dir).live_customers()
    contact_columns = [
        F.col("cust_name").alias("name"),
        F.col("cust_email").alias("email"),
    ]
    candidates = active_customers.select("customer_id", *contact_columns, "signup_date")
    return sample_exact(candidates, "customer_id", fraction, seed)
