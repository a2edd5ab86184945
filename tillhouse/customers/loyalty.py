"""Customer loyalty metrics: RFM scores, cohort retention and reorder gaps."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.calendar import month_start
from tillhouse.operators.ranking import with_running_totals
from tillhouse.runtime.scratch import materialize
from tillhouse.sales.basis import count_daily_buyer_orders, compute_order_values
from tillhouse.sources.shop import Shop


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], max_score: int = 5
) -> DataFrame:
    """Add a quantile score from 1 to ``max_score`` for each metric.

    Scores are based on the exact fraction of rows with a strictly lower value. Metrics must be
    counts or amounts with cent precision. Their histograms are ranked together to find the minimum
    value for each score. Only these thresholds are collected to the driver, and the input rows
    are never sorted or joined.
    """
    decimal_metrics = {
        name: metric.cast("decimal(38,2)") for name, metric in metrics.items()
    }
    values = df.select(
        F.posexplode(F.array(*decimal_metrics.values())).alias("merit", "value")
    )
    histogram = values.groupBy("merit", "value").count()
    ranked, totals = with_running_totals(
        histogram, ["merit", "value"], so_far=F.col("count")
    )
    row_count = max(1, totals["so_far"] // len(metrics))
    lower_count = (
        F.col("so_far") - F.col("count") - F.col("merit").cast("bigint") * row_count
    )
    score = 1 + F.call_function("div", lower_count * max_score, F.lit(row_count))
    thresholds = (
        ranked.groupBy("merit", score.alias("score")).agg(F.min("value")).collect()
    )
    scores = {}
    for metric_index, (name, metric) in enumerate(decimal_metrics.items()):
        candidate_scores = [
            F.when(metric >= min_value, score)
            for index, score, min_value in thresholds
            if index == metric_index
        ]
        scores[name] = F.array_max(F.array(F.lit(1), *candidate_scores))
    return df.withColumns(scores)


def compute_rfm_scores(
    order_values: DataFrame, as_of: date = policy.REPORT_DATE
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value before ``as_of`` from 1 to 5."""
    buyer_id = F.col("order_customer_id")
    prior_orders = order_values.filter(
        buyer_id.isNotNull() & (F.col("order_date") < as_of)
    )
    buyers = prior_orders.groupBy(buyer_id.alias("customer_id")).agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count("*").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("revenue"),
    }
    scored = with_quantile_scores(materialize(buyers), metrics)
    return scored.withColumn("revenue", F.col("revenue").cast("double"))


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly signup cohort that orders in each month since signup."""
    cohort = month_start(F.col("signup_date")).alias("cohort_month")
    members = customers.select("customer_id", cohort).dropna()
    cohort_sizes = members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    buyer_months = orders.groupBy(
        F.col("order_customer_id").alias("customer_id"),
        month_start(F.col("order_date")).alias("month"),
    ).count()
    months_since = F.months_between("month", "cohort_month").cast("int")
    activity = (
        buyer_months.join(members, "customer_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("buyers"), F.sum("count").alias("orders"))
    )
    retention = (F.col("buyers") / F.col("cohort_size")).alias("retention")
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "buyers", "orders", retention
    )


def compute_order_gaps(
    orders: DataFrame, as_of: date = policy.REPORT_DATE
) -> DataFrame:
    """Compute the median and maximum gap between order dates for each repeat buyer.

    A buyer is overdue when the time since their last order exceeds their maximum gap.
    """
    daily_orders = count_daily_buyer_orders(orders.filter(F.col("order_date") < as_of))
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    days_since_last = F.datediff(F.lit(as_of), F.max("order_date"))
    return (
        daily_orders.withColumn("gap", F.datediff("order_date", previous_order_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            days_since_last.alias("days_since_last"),
            (days_since_last > F.max("gap")).alias("overdue"),
        )
        .filter(F.col("order_days") >= 2)
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency, frequency and monetary (RFM) scores of every buyer."""
    shop = Shop(spark, data_dir)
    return compute_rfm_scores(
        compute_order_values(shop.orders(), shop.lines(), shop.products())
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention by signup cohort."""
    shop = Shop(spark, data_dir)
    return compute_cohort_retention(shop.customers(), shop.orders())


def reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat buyer's typical gap between orders and whether the next is overdue."""
    return compute_order_gaps(Shop(spark, data_dir).orders())
