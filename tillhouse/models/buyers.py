"""MLlib models for repeat purchase prediction and behavioural clustering of buyers."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.money import total
from tillhouse.runtime.scratch import materialize, scratch_folder
from tillhouse.sales.basis import count_daily_buyer_orders
from tillhouse.sources.shop import Shop

RETURN_WINDOW_DAYS = 60
_RETURN_FEATURES = (
    "orders",
    "recency_days",
    "age_days",
    "order_days",
    "recent_order_days",
)
_CLUSTER_FEATURES = ("orders", "recency_days", "age_days")


def build_buyer_features(
    daily_orders: DataFrame, cutoff: date, window_days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Build each buyer's pre-cutoff features and a label for ordering in the following window."""
    days_ago = F.datediff(F.lit(cutoff), "order_date")
    is_before_cutoff = days_ago > 0
    features = daily_orders.groupBy("customer_id").agg(
        total(F.when(is_before_cutoff, F.col("orders"))).alias("orders"),
        F.min(F.when(is_before_cutoff, days_ago)).alias("recency_days"),
        F.max(days_ago).alias("age_days"),
        F.count_if(is_before_cutoff).alias("order_days"),
        F.count_if(days_ago.between(1, 2 * window_days)).alias("recent_order_days"),
        F.bool_or(days_ago.between(1 - window_days, 0)).alias("ordered_again"),
    )
    return features.filter(F.col("orders") > 0)


def predict_repeat_purchases(
    orders: DataFrame,
    cutoff: date,
    model_path: str,
    window_days: int = RETURN_WINDOW_DAYS,
) -> DataFrame:
    """Predict each buyer's probability of ordering within ``window_days`` of the cutoff.

    A logistic regression is trained with the cutoff shifted back one window, so no data from the
    cutoff onward leaks in, and is saved to ``model_path``, which must not exist. If there are no
    training examples, no model is fitted and every probability is 0.5. The result also includes
    the actual outcome.
    """
    daily_orders = materialize(count_daily_buyer_orders(orders))
    examples = materialize(
        build_buyer_features(
            daily_orders, cutoff - timedelta(days=window_days), window_days
        )
    )
    log_odds = F.lit(0.0)
    if not examples.isEmpty():
        label = F.col("ordered_again").cast("double").alias("label")
        training = examples.select(_log_feature_vector(_RETURN_FEATURES), label)
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training)
        model.save(model_path)
        weights = zip(_RETURN_FEATURES, map(float, model.coefficients))
        log_odds = sum(
            (F.log1p(name) * weight for name, weight in weights), F.lit(model.intercept)
        )
    scored = build_buyer_features(daily_orders, cutoff, window_days).withColumn(
        "probability", _logistic(log_odds)
    )
    report = scored.select(
        "customer_id", "orders", "recency_days", "probability", "ordered_again"
    )
    return report.withColumnRenamed("orders", "prior_orders")


def cluster_buyers(
    orders: DataFrame,
    model_path: str,
    as_of: date = policy.REPORT_DATE,
    n_clusters: int = 5,
    seed: int = policy.DEFAULT_SEED,
) -> DataFrame:
    """Cluster buyers with k-means on standardised log order count, recency and age.

    The scaler and cluster centres are saved to ``model_path``, which must not exist. If all buyers
    have identical features, no model is fitted and all are assigned to cluster 0.
    """
    features = build_buyer_features(count_daily_buyer_orders(orders), as_of)
    buyers = materialize(features.select("customer_id", *_CLUSTER_FEATURES))
    feature_struct = F.struct(*_CLUSTER_FEATURES)
    if not buyers.agg(F.min(feature_struct) < F.max(feature_struct)).first()[0]:
        return buyers.withColumn("cluster", F.lit(0))
    training = buyers.select("*", _log_feature_vector(_CLUSTER_FEATURES))
    stages = [
        StandardScaler(inputCol="features", outputCol="point", withMean=True),
        KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=n_clusters,
            seed=seed,
            tol=0.01,
        ),
    ]
    model = Pipeline(stages=stages).fit(training)
    model.save(model_path)
    return model.transform(training).select(*buyers.columns, "cluster")


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest repeat purchase predictions on the 60 days before the report date."""
    cutoff = policy.REPORT_DATE - timedelta(days=RETURN_WINDOW_DAYS)
    model_path = f"{scratch_folder(spark, 'models')}/repeat_purchase"
    return predict_repeat_purchases(Shop(spark, data_dir).orders(), cutoff, model_path)


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five behavioural segments."""
    model_path = f"{scratch_folder(spark, 'models')}/buyer_clusters"
    return cluster_buyers(Shop(spark, data_dir).orders(), model_path)


def _log_feature_vector(feature_cols: tuple[str, ...]) -> Column:
    return array_to_vector(F.array(*map(F.log1p, feature_cols))).alias("features")


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
