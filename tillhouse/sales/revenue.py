"""Revenue by time, channel and location. Order lines use their product's latest price."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.text import normalize_label
from tillhouse.runtime.scratch import materialize
from tillhouse.sales.basis import (
    join_lines_to_orders,
    compute_order_values,
    join_lines_to_products,
    aggregate_product_sales,
)
from tillhouse.sources.shop import Shop


def roll_up_revenue(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up lines, orders, units and revenue by year, month and category, with a grand total.

    An order can span categories but belongs to a single month. Flagging its first category makes
    the order count additive like the other measures, so the subtotals need no distinct count.
    """
    order_categories = (
        join_lines_to_products(lines, products)
        .groupBy("order_id", "product_category")
        .agg(
            F.count("*").alias("line_count"),
            total("product_quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    row_num = F.row_number().over(
        Window.partitionBy("order_id").orderBy("product_category")
    )
    periods = {"order_year": F.year("order_date"), "order_month": F.month("order_date")}
    group_cols = [*periods, "product_category"]
    line_count, units, revenue = [
        F.sum(name).alias(name) for name in ("line_count", "units", "revenue")
    ]
    joined = order_categories.join(orders, "order_id").withColumns(
        {**periods, "first": row_num == 1}
    )
    category_totals = joined.groupBy(group_cols).agg(
        line_count,
        units,
        revenue,
        F.count("*").alias("parts"),
        F.count_if("first").alias("firsts"),
    )
    rollup_level = F.bit_count(F.grouping_id())
    rolled_up = category_totals.rollup(*group_cols).agg(
        F.get(F.lit(["category", "month", "year", "total"]), rollup_level).alias(
            "group_level"
        ),
        line_count,
        F.when(rollup_level == 0, F.sum("parts"))
        .otherwise(F.sum("firsts"))
        .alias("orders"),
        units,
        F.sum("revenue").cast("double").alias("revenue"),
    )
    return rolled_up.select(
        "group_level", *group_cols, "line_count", "orders", "units", "revenue"
    )


def cube_channels(order_values: DataFrame) -> DataFrame:
    """Build a cube of orders, buyers and revenue over platform and payment method.

    Labels that differ only in case or padding are treated as the same channel.
    """
    channel_cols = ["order_platform", "payment_method"]
    normalized = order_values.withColumns(
        {name: normalize_label(F.col(name)) for name in channel_cols}
    )
    per_buyer = normalized.groupBy(*channel_cols, "order_customer_id").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    level = F.get(
        F.lit(["both", "platform", "payment", "total"]), F.grouping_id().cast("int")
    )
    cube = materialize(
        per_buyer.cube(*channel_cols).agg(
            level.alias("group_level"),
            F.sum("orders").alias("orders"),
            F.count_distinct("order_customer_id").alias("buyers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    total_orders = cube.agg(F.max("orders")).scalar()
    return cube.select(
        "group_level", *channel_cols, "orders", "buyers", "revenue"
    ).withColumns(
        {
            "mean_order_value": safe_divide(F.col("revenue"), F.col("orders")),
            "order_share": safe_divide(F.col("orders"), total_orders),
        }
    )


def rank_cities(order_values: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue by city, with revenue share and rank per country."""
    per_buyer = order_values.groupBy(
        F.col("order_customer_id").alias("customer_id")
    ).agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    location_cols = [
        normalize_label(F.col(name)).alias(name)
        for name in ("cust_country", "cust_city")
    ]
    city_totals = (
        per_buyer.join(customers, "customer_id")
        .groupBy(*location_cols)
        .agg(
            F.count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    country_window = Window.partitionBy("cust_country")
    return city_totals.withColumns(
        {
            "revenue": F.col("revenue").cast("double"),
            "country_share": safe_divide(
                F.col("revenue"), F.sum("revenue").over(country_window)
            ),
            "city_rank": F.rank().over(country_window.orderBy(F.desc("revenue"))),
        }
    )


def compute_brand_trends(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute daily revenue per brand, with rolling calendar-day and year-to-date totals."""
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    sales = aggregate_product_sales(
        join_lines_to_orders(dated_orders, lines), products, "order_date"
    )
    daily_revenue = sales.groupBy("brand_name", "order_date").agg(
        F.sum("revenue").alias("amount")
    )
    brand_window = Window.partitionBy("brand_name").orderBy("day")
    windows = {
        "revenue_7d": brand_window.rangeBetween(-6, 0),
        "revenue_28d": brand_window.rangeBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("brand_name", F.year("order_date")).orderBy(
            "day"
        ),
        "revenue_week_ago": brand_window.rangeBetween(-7, -7),
    }
    return daily_revenue.withColumn("day", F.unix_date("order_date")).select(
        "brand_name",
        "order_date",
        F.col("amount").cast("double").alias("revenue"),
        *[
            F.coalesce(F.sum("amount").over(window).cast("double"), F.lit(0.0)).alias(
                name
            )
            for name, window in windows.items()
        ],
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year, month and category."""
    shop = Shop(spark, data_dir)
    return roll_up_revenue(shop.orders(), shop.lines(), shop.products())


def channel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by platform and payment method."""
    shop = Shop(spark, data_dir)
    return cube_channels(
        compute_order_values(shop.orders(), shop.lines(), shop.products())
    )


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by the buyer's last known city."""
    shop = Shop(spark, data_dir)
    return rank_cities(
        compute_order_values(shop.orders(), shop.lines(), shop.products()),
        shop.customers(),
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by brand and day."""
    shop = Shop(spark, data_dir)
    return compute_brand_trends(shop.orders(), shop.lines(), shop.products())
