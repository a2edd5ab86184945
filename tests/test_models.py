"""Test that models outperform baselines on holdout data and have no data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.support.compare import run_sql_definition
from tests.support.rows import at, day, table, values
from tillhouse.models.anomalies import score_orders, unusual_order_scores
from tillhouse.models.buyers import cluster_buyers, predict_repeat_purchases
from tillhouse.models.forecast import category_demand_forecast, forecast_lines
from tillhouse.models.recommendations import product_recommendations

CUTOFF = date(2024, 11, 26)


def order_days(shop) -> dict[str, list[date]]:
    dates_by_customer = defaultdict(list)
    for order in run_sql_definition("first_orders", shop):
        if None not in (order["customerid"], order["order_date"]):
            dates_by_customer[order["customerid"]].append(order["order_date"])
    return dates_by_customer


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_repeat_purchase_model_outperforms_recency_baseline(large_shop, root):
    result = predict_repeat_purchases(
        large_shop.orders(), CUTOFF, f"{root}/model"
    ).toPandas()
    assert result.probability.between(0, 1).all()
    baseline_auc = roc_auc(-result.recency_days, result.ordered_again)
    assert roc_auc(result.probability, result.ordered_again) > baseline_auc
    assert LogisticRegressionModel.load(f"{root}/model").numFeatures == 5


def test_repeat_purchase_model_uses_only_data_before_cutoff(awkward_shop, root):
    orders = awkward_shop.orders()
    result = values(predict_repeat_purchases(orders, CUTOFF, f"{root}/all"))
    pre_cutoff = values(
        predict_repeat_purchases(
            orders.where(F.col("order_date") < CUTOFF), CUTOFF, f"{root}/x"
        )
    )
    assert [row[3] for row in result] == pytest.approx([row[3] for row in pre_cutoff])
    expected = [
        (
            customer_id,
            len(history),
            (CUTOFF - max(history)).days,
            any(CUTOFF <= d <= day(24) for d in dates),
        )
        for customer_id, dates in sorted(order_days(awkward_shop).items())
        if (history := [order_date for order_date in dates if order_date < CUTOFF])
    ]
    assert [(*row[:3], row[4]) for row in result] == expected


def test_clusters_have_lower_inertia_than_recency_quintiles(sample_shop, root):
    result = cluster_buyers(sample_shop.orders(), f"{root}/model").toPandas()
    result = result.sort_values(["recency_days", "customer_id"], ignore_index=True)
    log_features = np.log1p(result[["orders", "recency_days", "age_days"]])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(result.cluster).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_cluster == result.cluster).mean() > 0.95
    assert compute_inertia(result.cluster) < 0.65 * compute_inertia(
        result.index * 5 // len(result)
    )
    assert (
        len(PipelineModel.load(f"{root}/model").stages[-1].clusterCenters())
        == len(centroids)
        == 5
    )


def test_buyers_with_identical_features_share_one_cluster(spark, root):
    rows = [("a", day(5)), ("b", day(5)), (None, day(5)), ("c", None), ("d", day(25))]
    orders = table(spark, "order_customer_id string, order_date date", rows)
    clusters = values(cluster_buyers(orders, f"{root}/model"))
    assert clusters == [("a", 1, 20, 20, 0), ("b", 1, 20, 20, 0)]


def test_forecast_outperforms_four_week_mean_baseline(large_shop):
    result = category_demand_forecast(large_shop.spark, large_shop.data_dir).toPandas()
    sold_lines = run_sql_definition("sold_lines", large_shop)
    line_counts = Counter(
        (line["productcategory"], line["order_date"]) for line in sold_lines
    )
    for row in result.itertuples():
        history = [
            line_counts[row.product_category, day(10) - timedelta(days=n)]
            for n in range(28)
        ]
        assert row.actual_lines == line_counts[row.product_category, row.forecast_date]
        assert row.baseline_lines == pytest.approx(np.mean(history))
    errors = (
        result[["forecast_lines", "baseline_lines"]]
        .sub(result.actual_lines, axis=0)
        .abs()
    )
    assert errors.forecast_lines.sum() < 0.6 * errors.baseline_lines.sum()


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    dates = [day(11) + timedelta(days=offset) for offset in range(-200, 14)]
    rows = [
        (d, "a", 10**6 if d >= day(11) else 2000 if d.weekday() > 4 else 1000)
        for d in dates
    ]
    rows[120] = (dates[120], "a", 500_000)
    daily_df = table(spark, "order_date date, product_category string, lines int", rows)
    forecast = values(
        forecast_lines(daily_df, day(11), horizon=3), "forecast_date", "forecast_lines"
    )
    assert [lines for _, lines in forecast] == pytest.approx(
        [2000, 2000, 1000], rel=0.01
    )


def split_purchases(shop) -> tuple[dict[str, set], dict[str, set]]:
    """Split each customer's purchased products into train (before 2025) and holdout sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for line in run_sql_definition("sold_lines", shop):
        if None not in (line["customerid"], line["order_date"]):
            split = train if line["order_date"].year < 2025 else holdout
            split[line["customerid"]].add(line["productid"])
    return train, holdout


def validate_recommendations(shop, purchased: dict[str, set]) -> dict[str, set]:
    rankings = defaultdict(list)
    for customer_id, *entry in values(
        product_recommendations(shop.spark, shop.data_dir)
    ):
        rankings[customer_id].append(entry)
    catalog = set().union(*purchased.values())
    recommended = {
        customer_id: {product for _, product, _ in rankings[customer_id]}
        for customer_id in purchased
    }
    for customer_id, entries in rankings.items():
        expected_count = min(10, len(catalog) - len(purchased[customer_id]))
        assert [rank for rank, *_ in entries] == list(range(1, expected_count + 1))
        assert entries == sorted(entries, key=lambda entry: -entry[2])
        assert (
            len((recommended[customer_id] & catalog) - purchased[customer_id])
            == expected_count
        )
    return recommended


def test_recommends_available_unpurchased_products_up_to_limit(awkward_shop):
    assert any(
        validate_recommendations(
            awkward_shop, split_purchases(awkward_shop)[0]
        ).values()
    )


def test_recommendation_hit_rate_exceeds_popularity_baseline(large_shop):
    train, holdout = split_purchases(large_shop)
    recommended = validate_recommendations(large_shop, train)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer_id in train.keys() & holdout.keys():
        best_sellers = [
            product for product in by_popularity if product not in train[customer_id]
        ][:10]
        hits += not holdout[customer_id].isdisjoint(recommended[customer_id])
        baseline_hits += not holdout[customer_id].isdisjoint(best_sellers)
    assert hits > 1.1 * baseline_hits


def test_anomalous_orders_score_highest_with_correct_reason(spark):
    defaults = {
        "order_ts": at("20:00"),
        "order_platform": "app",
        "revenue": 100.0,
        "units": 2,
    }
    deviations = {
        "value": {"revenue": 9000.0},
        "quantity": {"units": 300},
        "hour": {"order_ts": at("04:00")},
        "channel": {"order_platform": "partner"},
    }
    normal = [
        {"order_id": f"{n}", "order_customer_id": f"{n % 5}", **defaults}
        for n in range(100)
    ]
    wholesale = [
        {**row, "order_customer_id": "big", "revenue": 9000.0} for row in normal[:30]
    ]
    anomalous = [
        {"order_id": reason, "order_customer_id": f"{n}", **defaults, **overrides}
        for n, (reason, overrides) in enumerate(deviations.items())
    ]
    schema = (
        "order_id string, order_customer_id string, order_ts timestamp_ntz, order_platform string, "
        "payment_method string, revenue double, units int"
    )
    scores = score_orders(table(spark, schema, normal + wholesale + anomalous))
    top_anomalies = values(
        scores.orderBy(F.desc("score")).limit(4), "order_id", "reason"
    )
    assert top_anomalies == [(reason, reason) for reason in sorted(deviations)]


def test_every_order_with_customer_id_has_finite_anomaly_score(awkward_shop):
    result = unusual_order_scores(awkward_shop.spark, awkward_shop.data_dir).toPandas()
    orders = run_sql_definition("first_orders", awkward_shop)
    expected = {order["orderid"] for order in orders if order["customerid"] is not None}
    assert sorted(result.order_id) == sorted(expected)
    assert np.isfinite(result.score).all()
