"""Comparison of the actual and planned order mix."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.text import normalize_label
from tillhouse.operators.columns import union_by_name
from tillhouse.sources.shop import Shop

# Maps each order or line attribute to the planned weight of each of its values.
Plan = Mapping[str, Mapping[str | int, float]]
PLANNED_MIX: Plan = {
    "platform": policy.PLATFORM_SHARES,
    "payment_method": policy.PAYMENT_SHARES,
    "hour": dict(enumerate(policy.HOUR_WEIGHTS)),
    "basket_size": dict(enumerate(policy.BASKET_SIZE_WEIGHTS, start=1)),
    "quantity": dict(enumerate(policy.QUANTITY_WEIGHTS, start=1)),
}


def compare_mix(
    orders: DataFrame, lines: DataFrame, plan: Plan = PLANNED_MIX
) -> DataFrame:
    """Return the actual and planned share of each attribute value, ignoring case and padding.

    Quantity is counted per line and all other attributes per order. Values missing from the plan
    are grouped under null.
    """
    basket_sizes = lines.groupBy("order_id").count()
    observed = union_by_name(
        _unpivot_attributes(
            orders.join(basket_sizes, "order_id", "left"),
            plan,
            platform=F.col("order_platform"),
            payment_method=F.col("payment_method"),
            hour=F.hour("order_ts"),
            basket_size=F.col("count"),
        ),
        _unpivot_attributes(lines, plan, quantity=F.col("product_quantity")),
    )
    plan_entries = [
        F.struct(
            F.lit(attribute),
            F.lit(str(value).lower()),
            F.lit(weight / sum(weights.values())),
        )
        for attribute, weights in plan.items()
        for value, weight in weights.items()
    ]
    planned = orders.sparkSession.range(1).select(F.inline(F.array(plan_entries)))
    counts = (
        union_by_name(observed, planned.toDF("trait", "value", "planned"))
        .groupBy("trait", "value")
        .agg(F.count("seen").alias("observed"), total("planned").alias("planned_share"))
    )
    attribute_total = F.sum("observed").over(Window.partitionBy("trait"))
    return counts.withColumn(
        "actual_share", safe_divide(F.col("observed"), attribute_total)
    )


def order_mix_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the platform, payment method, hour, basket size and quantity mix with the plan."""
    shop = Shop(spark, data_dir)
    return compare_mix(shop.orders(), shop.lines())


def _unpivot_attributes(df: DataFrame, plan: Plan, **attributes: Column) -> DataFrame:
    pairs = []
    for attribute, column in attributes.items():
        label = normalize_label(column.cast("string"))
        in_plan = label.isin([str(value).lower() for value in plan[attribute]])
        pairs.append(
            F.struct(
                F.lit(attribute).alias("trait"), F.when(in_plan, label).alias("value")
            )
        )
    return df.select(F.inline(F.array(pairs)), F.lit(True).alias("seen"))
