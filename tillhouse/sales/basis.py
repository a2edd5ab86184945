"""Shared joins and aggregations of orders, lines and products for the sales reports.

Inputs must have one row per order, line or product. Revenue is an exact decimal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_decimal_amount, exact_revenue, total
from tillhouse.operators.joins import join_skewed


def join_lines_to_orders(
    orders: DataFrame, lines: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Inner join lines to orders, adding the order date, customer ID and any ``extra_cols``."""
    order_headers = orders.select(
        "order_id", "order_date", "order_customer_id", *extra_cols
    )
    return join_skewed(lines, order_headers, "order_id")


def join_lines_to_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join lines to products, adding product attributes and line ``revenue``."""
    priced_lines = join_skewed(lines, _get_price_list(products), "product_id")
    revenue = exact_revenue(F.col("product_price"), F.col("product_quantity"))
    return priced_lines.withColumn("revenue", revenue)


def compute_order_values(
    orders: DataFrame, lines: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each order's ``revenue`` and ``units`` from its priced lines; "left" keeps all orders."""
    by_order = join_lines_to_products(lines, products).groupBy("order_id")
    totals = by_order.agg(
        F.sum("revenue").alias("revenue"), total("product_quantity").alias("units")
    )
    return orders.join(totals, "order_id", how)


def aggregate_daily_product_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` and ``units`` by ``product_id`` and ``order_date``."""
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    return _aggregate_by_product(
        join_lines_to_orders(dated_orders, lines), "order_date"
    )


def aggregate_product_sales(
    lines: DataFrame, products: DataFrame, *period_cols: Column | str
) -> DataFrame:
    """Aggregate ``lines``, ``units`` and ``revenue`` per catalog product, overall or by period.

    Lines are pre-aggregated, so a hot product contributes only one row per period to the join.
    """
    sales = _aggregate_by_product(lines, *period_cols).join(
        _get_price_list(products), "product_id"
    )
    return sales.withColumn(
        "revenue", exact_revenue(F.col("product_price"), F.col("units"))
    )


def count_daily_buyer_orders(orders: DataFrame) -> DataFrame:
    """Count ``orders`` by ``customer_id`` and ``order_date``.

    This limits skew: even a high-volume partner account has at most one row per day.
    """
    customer_id = F.col("order_customer_id")
    valid_orders = orders.filter(
        customer_id.isNotNull() & F.col("order_date").isNotNull()
    )
    return valid_orders.groupBy(customer_id.alias("customer_id"), "order_date").agg(
        F.count("*").alias("orders")
    )


def _aggregate_by_product(lines: DataFrame, *period_cols: Column | str) -> DataFrame:
    grouped = lines.groupBy("product_id", *period_cols)
    return grouped.agg(
        F.count("*").alias("lines"), total("product_quantity").alias("units")
    )


def _get_price_list(products: DataFrame) -> DataFrame:
    price = to_decimal_amount(F.col("product_price")).alias("product_price")
    return products.select(
        "product_id", "product_name", "brand_name", "product_category", price
    )
