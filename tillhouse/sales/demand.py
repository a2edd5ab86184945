"""Calendar-based demand analysis: baseline order forecasts and sale-day uplift."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.customers.base import count_cumulative_signups
from tillhouse.functions import calendar
from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.columns import explode_values
from tillhouse.runtime.scratch import materialize
from tillhouse.sales.basis import join_lines_to_orders, aggregate_product_sales
from tillhouse.sources.shop import Shop

# A sale day is compared with the same weekday in the four weeks on either side.
_COMPARISON_OFFSETS = (-28, -21, -14, -7, 7, 14, 21, 28)


def baseline_orders(
    customers: Column, day: Column, rate: float = policy.DAILY_ORDER_RATE
) -> Column:
    """Return a day's expected order count (at least 1), rounding down after each factor."""
    factors = (
        F.lit(rate),
        F.when(calendar.is_weekend(day), policy.WEEKEND_FACTOR),
        F.when(calendar.is_month_end(day), policy.MONTH_END_FACTOR),
        F.when(calendar.is_holiday_season(day), policy.HOLIDAY_FACTOR),
        calendar.sale_factor(day),
    )
    expected_orders = customers
    for factor in factors:
        expected_orders = F.floor(expected_orders * F.coalesce(factor, F.lit(1.0)))
    return F.greatest(expected_orders, F.lit(1))


def compare_orders_to_customer_base(
    customers: DataFrame,
    orders: DataFrame,
    start_date: date,
    end_date: date,
    min_customers: int,
) -> DataFrame:
    """Return ``eligible_customers`` and ``actual_orders`` for days that meet ``min_customers``."""
    customer_base = count_cumulative_signups(
        customers, start_date, end_date, min_customers
    )
    daily_orders = orders.groupBy(F.col("order_date").alias("calendar_date")).count()
    return customer_base.join(daily_orders, "calendar_date", "left").select(
        "calendar_date",
        "eligible_customers",
        F.coalesce("count", F.lit(0)).alias("actual_orders"),
    )


def count_daily_category_lines(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Materialize the count of ``lines`` per category and day, omitting days without sales."""
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    sales = aggregate_product_sales(
        join_lines_to_orders(dated_orders, lines), products, "order_date"
    )
    grouped = sales.groupBy("order_date", "product_category")
    return materialize(grouped.agg(F.sum("lines").alias("lines")))


def compute_sale_uplift(daily_lines: DataFrame) -> DataFrame:
    """Compare each category's sale-day line count with its mean on nearby non-sale days.

    Days with no sales at all are excluded from the baseline, since the shop was probably closed.
    """
    is_sale_day = calendar.is_sale_day(F.col("order_date"))
    # Wrap the category in a struct to make the join key null-safe.
    daily = daily_lines.withColumn("category", F.struct("product_category"))
    sale_days = daily.filter(is_sale_day).select(
        F.col("order_date").alias("sale_date"),
        "category",
        F.col("lines").alias("line_count"),
        explode_values(_COMPARISON_OFFSETS, "int").alias("offset"),
    )
    open_days = (
        daily.filter(~is_sale_day)
        .select("order_date", F.lit(True).alias("open"))
        .distinct()
    )
    comparisons = (
        sale_days.withColumn("order_date", F.date_add("sale_date", "offset"))
        .join(open_days, "order_date", "left")
        .join(daily.filter(~is_sale_day), ["order_date", "category"], "left")
    )
    baseline = safe_divide(total("lines"), F.count("open"))
    category = F.col("category.product_category").alias("product_category")
    return comparisons.groupBy("sale_date", category, "line_count").agg(
        F.count("open").cast("int").alias("comparison_days"),
        baseline.alias("baseline_lines"),
        safe_divide(F.col("line_count"), baseline).alias("uplift"),
    )


def expected_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected and actual order counts for each day."""
    shop = Shop(spark, data_dir)
    date_range = (policy.HISTORY_START, policy.PLANNING_END)
    daily_counts = compare_orders_to_customer_base(
        shop.customers(), shop.orders(), *date_range, policy.MIN_CUSTOMER_BASE
    )
    expected = baseline_orders(F.col("eligible_customers"), F.col("calendar_date"))
    return daily_counts.select(
        "calendar_date",
        "eligible_customers",
        expected.alias("expected_orders"),
        "actual_orders",
    )


def sale_day_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the uplift in order lines for each sale day and category."""
    shop = Shop(spark, data_dir)
    return compute_sale_uplift(
        count_daily_category_lines(shop.orders(), shop.lines(), shop.products())
    )
