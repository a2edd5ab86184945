"""Score how far each order deviates from its buyer's usual behaviour.

Each order is compared with the buyer's other orders (leave-one-out), so an outlier can't mask
itself by shifting the mean. Shop-wide statistics act as a prior worth a few orders, which gives
first orders a baseline. Each feature's score is a surprisal in nats, so the four can be summed.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_label
from tillhouse.operators.joins import join_skewed
from tillhouse.runtime.scratch import materialize
from tillhouse.sales.basis import compute_order_values
from tillhouse.sources.shop import Shop

_PRIOR_ORDERS = 5
_HOURS_PER_DAY_PART = 3
_NUMERIC_FEATURES = ("value", "quantity")
_CATEGORICAL_FEATURES = ("hour", "channel")


def score_orders(valued_orders: DataFrame) -> DataFrame:
    """Compute anomaly scores for orders with a non-null customer id.

    Returns the four feature scores, their sum as ``score`` and the top-scoring feature as
    ``reason``. An order with no value or units is scored on hour and channel only.
    """
    orders = materialize(_extract_features(valued_orders))
    global_stats = orders.agg(
        F.count("*").alias("orders"),
        *[
            F.struct(F.avg(name), F.var_pop(name)).alias(name)
            for name in _NUMERIC_FEATURES
        ],
    ).first()
    with_stats = join_skewed(
        orders, _aggregate_buyer_stats(orders), ["customer_id", *_CATEGORICAL_FEATURES]
    )
    score_exprs = {
        name: _numeric_anomaly_score(name, global_stats[name])
        for name in _NUMERIC_FEATURES
    }
    score_exprs |= {
        name: _categorical_anomaly_score(name, global_stats["orders"])
        for name in _CATEGORICAL_FEATURES
    }
    scores = {name: F.col(f"{name}_score") for name in score_exprs}
    max_score = F.greatest(*scores.values())
    return with_stats.select(
        "order_id",
        "customer_id",
        "order_ts",
        "order_value",
        "units",
        *[expr.alias(f"{name}_score") for name, expr in score_exprs.items()],
    ).select(
        "*",
        sum(scores.values(), F.lit(0.0)).alias("score"),
        F.coalesce(
            *[F.when(score == max_score, name) for name, score in scores.items()]
        ).alias("reason"),
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order that has a buyer. The highest-scoring orders are candidates for review."""
    shop = Shop(spark, data_dir)
    return score_orders(
        compute_order_values(shop.orders(), shop.lines(), shop.products(), "left")
    )


def _extract_features(valued_orders: DataFrame) -> DataFrame:
    def signed_log(amount: Column) -> Column:
        return F.signum(amount) * F.log1p(F.abs(amount))

    value = F.col("revenue").cast("double")
    labels = [
        normalize_label(F.col(name)) for name in ("order_platform", "payment_method")
    ]
    return valued_orders.filter(F.col("order_customer_id").isNotNull()).select(
        "order_id",
        F.col("order_customer_id").alias("customer_id"),
        "order_ts",
        value.alias("order_value"),
        "units",
        signed_log(value).alias("value"),
        signed_log(F.col("units")).alias("quantity"),
        F.coalesce(F.floor(F.hour("order_ts") / _HOURS_PER_DAY_PART), F.lit(-1)).alias(
            "hour"
        ),
        F.array_join(F.array(labels), "|", "").alias("channel"),
    )


def _aggregate_buyer_stats(orders: DataFrame) -> DataFrame:
    """Compute buyer and shop-wide totals for each observed (buyer, hour bucket, channel) group.

    The window functions run over these few pre-aggregated groups rather than individual orders.
    """
    sum_exprs = {"orders": F.lit(1)}
    for name in _NUMERIC_FEATURES:
        sum_exprs |= {
            f"{name}_sum": F.col(name),
            f"{name}_squares": F.col(name) * F.col(name),
        }
        sum_exprs[f"{name}_orders"] = F.col(name).isNotNull().cast("int")
    group_totals = orders.groupBy("customer_id", *_CATEGORICAL_FEATURES).agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    totals = {
        name: F.sum(name).over(Window.partitionBy("customer_id")) for name in sum_exprs
    }
    for name in _CATEGORICAL_FEATURES:
        totals[f"{name}_by_buyer"] = F.sum("orders").over(
            Window.partitionBy("customer_id", name)
        )
    buyer_stats = group_totals.withColumns(totals)
    for name in _CATEGORICAL_FEATURES:
        global_counts = orders.groupBy(name).agg(F.count("*").alias(f"{name}_in_shop"))
        buyer_stats = join_skewed(buyer_stats, global_counts, name)
    return buyer_stats


def _leave_one_out_weight(count_col: str = "orders") -> Column:
    return F.col(count_col) - 1 + _PRIOR_ORDERS


def _numeric_anomaly_score(feature: str, global_stats: Row) -> Column:
    """Return half the squared z-score of a log-scaled feature, or zero if it is null."""
    global_mean, global_variance = (moment or 0.0 for moment in global_stats)
    value = F.col(feature)
    weight = _leave_one_out_weight(f"{feature}_orders")
    mean = (F.col(f"{feature}_sum") - value + _PRIOR_ORDERS * global_mean) / weight
    sum_squares = (
        F.col(f"{feature}_squares")
        - value * value
        + _PRIOR_ORDERS * (global_variance + global_mean**2)
    )
    variance = F.greatest(sum_squares / weight - mean * mean, F.lit(0.01))
    return F.zeroifnull((value - mean) * (value - mean) / (2 * variance))


def _categorical_anomaly_score(feature: str, total_orders: int) -> Column:
    """Return the negative log of the buyer's smoothed frequency for this feature value."""
    global_frequency = F.col(f"{feature}_in_shop") / max(1, total_orders)
    smoothed_count = F.col(f"{feature}_by_buyer") - 1 + _PRIOR_ORDERS * global_frequency
    return -F.log(smoothed_count / _leave_one_out_weight())
