"""Estimate the price elasticity of weekly demand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.operators.changes import get_states_by_period
from tillhouse.sales.basis import join_lines_to_orders
from tillhouse.sources.feeds import PRODUCTS
from tillhouse.sources.shop import Shop


def get_weekly_prices(
    feed: DataFrame, first_monday: date, last_monday: date
) -> DataFrame:
    """Return each product's price and category as of the start of each ``week``.

    Rows are included only if the price is positive and the category is non-null.
    """
    next_monday = F.greatest(
        F.next_day(F.to_date("updated_at"), "Mon"), F.lit(first_monday)
    )
    states = get_states_by_period(
        feed.filter(next_monday <= last_monday), "product_id", next_monday
    )
    valid = states.filter(
        (F.col("product_price") > 0) & F.col("product_category").isNotNull()
    )
    last_week = F.coalesce(F.date_sub("valid_until", 7), F.lit(last_monday))
    weeks = F.explode(F.sequence("valid_from", last_week, F.expr("INTERVAL 7 DAYS")))
    return valid.select(
        "product_id", "product_category", "product_price", weeks.alias("week")
    )


def fit_elasticity(prices: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Fit the least-squares slope of ``ln(1 + lines)`` on ``ln(price)`` for each category.

    Each product has its own intercept (fixed effect), so only within-product price changes affect
    the slope. It equals the sum of per-product covariances divided by the sum of their variances.
    """
    week = F.trunc("order_date", "week").alias("week")
    weekly_sales = (
        join_lines_to_orders(orders, lines).groupBy("product_id", week).count()
    )
    x = F.log("product_price")
    y = F.log1p(F.coalesce("count", F.lit(0)))
    has_price_variation = F.min(x) < F.max(x)
    product_stats = (
        prices.join(weekly_sales, ["product_id", "week"], "left")
        .groupBy("product_category", "product_id")
        .agg(
            F.count("*").alias("weeks"),
            F.when(has_price_variation, F.regr_sxy(y, x)).alias("sxy"),
            F.when(has_price_variation, F.regr_sxx(y, x)).alias("sxx"),
        )
    )
    return product_stats.groupBy("product_category").agg(
        F.count("*").alias("products"),
        F.sum("weeks").alias("observations"),
        F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category over the complete weeks of the order history."""
    shop = Shop(spark, data_dir)
    first_monday = policy.HISTORY_START + timedelta(
        days=-policy.HISTORY_START.weekday() % 7
    )
    last_monday = policy.REPORT_DATE - timedelta(days=policy.REPORT_DATE.weekday() + 7)
    prices = get_weekly_prices(shop.sent(PRODUCTS), first_monday, last_monday)
    return fit_elasticity(prices, shop.orders(), shop.lines())
