"""Product sales activity: idle products and the sales impact of price changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.operators.changes import CHANGE_ORDER, get_row_images
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.sequences import with_window_columns, lag
from tillhouse.sales.basis import aggregate_daily_product_sales, join_lines_to_orders
from tillhouse.sources.feeds import PRODUCTS
from tillhouse.sources.shop import Shop


def find_idle_products(
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: date = policy.REPORT_DATE,
    idle_days: int = 90,
) -> DataFrame:
    """Find products with no sales in the ``idle_days`` before ``as_of``, ignoring returns."""
    sale_lines = lines.filter(F.col("product_quantity") > 0)
    sales_by_product = join_lines_to_orders(
        orders.filter(F.col("order_date") < as_of), sale_lines
    ).groupBy("product_id")
    sales_history = sales_by_product.agg(
        F.max("order_date").alias("last_sold"), F.sum("product_quantity").alias("units")
    )
    return (
        products.join(sales_history, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "product_category",
            "last_sold",
            F.datediff(F.lit(as_of), "last_sold").alias("idle_days"),
            F.coalesce("units", F.lit(0)).alias("lifetime_units"),
        )
        .filter(F.col("last_sold").isNull() | (F.col("idle_days") > idle_days))
    )


def find_price_changes(feed: DataFrame) -> DataFrame:
    """Return feed rows that change a product's price, ignoring null and non-positive prices."""
    priced_images = get_row_images(feed, "product_id").filter(
        F.col("product_price") > 0
    )
    new_price = F.col("product_price").alias("new_price")
    prices = priced_images.select("product_id", *CHANGE_ORDER, new_price)
    with_old_price = with_window_columns(
        prices, "product_id", CHANGE_ORDER, old_price=lag(F.col("new_price"))
    )
    return with_old_price.filter(F.col("old_price") != F.col("new_price")).select(
        "seq",
        "product_id",
        F.to_date("updated_at").alias("change_date"),
        "old_price",
        "new_price",
    )


def add_sales_around_changes(
    price_changes: DataFrame, daily_sales: DataFrame, window_days: int = 14
) -> DataFrame:
    """Add line and unit totals for the ``window_days`` before and after each price change.

    The change date itself is excluded. Change dates and daily sales are unioned into one timeline
    per product and summed with range windows. Each window partition has at most two rows per day,
    regardless of sales volume or the number of price changes.
    """
    join_keys = ["product_id", "change_date"]
    epoch_day = F.unix_date(F.coalesce("change_date", "order_date"))
    window = Window.partitionBy("product_id").orderBy(epoch_day)
    frames = {
        "before": window.rangeBetween(-window_days, -1),
        "after": window.rangeBetween(1, window_days),
    }
    window_sums = {
        f"{measure}_{period}": F.zeroifnull(F.sum(measure).over(frame))
        for period, frame in frames.items()
        for measure in ("lines", "units")
    }
    timeline = union_by_name(
        price_changes.select(join_keys).distinct(), daily_sales
    ).withColumns(window_sums)
    return join_skewed(price_changes, timeline, join_keys).select(
        *price_changes.columns, *window_sums
    )


def idle_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active products with no sales in the last 90 days."""
    shop = Shop(spark, data_dir)
    return find_idle_products(shop.live_products(), shop.orders(), shop.lines())


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price change with the product's sales in the two weeks before and after it."""
    shop = Shop(spark, data_dir)
    daily_sales = aggregate_daily_product_sales(shop.orders(), shop.lines())
    return add_sales_around_changes(
        find_price_changes(shop.sent(PRODUCTS)), daily_sales
    )
