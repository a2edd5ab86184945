"""Product revenue rankings and ABC classification."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import safe_divide
from tillhouse.operators.ranking import with_running_totals
from tillhouse.runtime.scratch import materialize
from tillhouse.sales.basis import join_lines_to_orders, aggregate_product_sales
from tillhouse.sources.shop import Shop

# A product gets the first class whose limit exceeds the revenue percentage of those ranked above it.
ABC_LIMITS = {"A": 80, "B": 95, "C": 100}


def rank_monthly_best_sellers(
    orders: DataFrame, lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue per month and category, breaking ties by lowest ID."""
    month = month_start(F.col("order_date")).alias("month_start")
    dated_orders = orders.filter(F.col("order_date").isNotNull())
    sales = aggregate_product_sales(
        join_lines_to_orders(dated_orders, lines), products, month
    )
    window = Window.partitionBy("month_start", "product_category")
    rank = F.row_number().over(window.orderBy(F.desc("revenue"), "product_id"))
    top_products = sales.withColumn("place", rank).filter(F.col("place") <= top_n)
    revenue = F.col("revenue").cast("double")
    return top_products.select(
        "month_start",
        "product_category",
        "place",
        "product_id",
        "product_name",
        "units",
        revenue,
    )


def classify_by_revenue(
    sales: DataFrame, limits: Mapping[str, int] = ABC_LIMITS
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = F.col("revenue")
    product_revenue = materialize(
        sales.filter(revenue > 0).select("product_id", "revenue")
    )
    sort_cols = [revenue.desc(), "product_id"]
    ranked, totals = with_running_totals(
        product_revenue, sort_cols, revenue_rank=F.lit(1), so_far=revenue
    )
    total_revenue = F.lit(totals["so_far"])
    scaled_prior_revenue = (F.col("so_far") - revenue) * 100
    classes = [
        F.when(scaled_prior_revenue < total_revenue * limit, name)
        for name, limit in limits.items()
    ]
    return ranked.select(
        "product_id",
        "revenue_rank",
        revenue.cast("double"),
        safe_divide(F.col("so_far"), total_revenue).alias("cumulative_share"),
        F.coalesce(*classes).alias("abc_class"),
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue for each category and month."""
    shop = Shop(spark, data_dir)
    return rank_monthly_best_sellers(shop.orders(), shop.lines(), shop.products())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's ABC class based on its all-time revenue."""
    shop = Shop(spark, data_dir)
    order_lines = join_lines_to_orders(shop.orders(), shop.lines())
    return classify_by_revenue(aggregate_product_sales(order_lines, shop.products()))
