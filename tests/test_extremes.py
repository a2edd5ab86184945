"""Tests for extreme inputs: very small and very large values, and very old dates."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.rows import at, day, table, values
from tillhouse.functions.money import to_decimal_amount, exact_revenue, total
from tillhouse.models.anomalies import score_orders
from tillhouse.models.forecast import forecast_lines
from tillhouse.models.recommendations import mine_association_rules
from tillhouse.operators.sampling import sample_weighted
from tillhouse.plans.export import get_configured_database


@pytest.mark.parametrize("unit", [1e-6, 1e-200, 1e200])
def test_weighted_sampling_is_proportional_at_any_scale(spark, unit):
    df = table(
        spark, "id string, weight double", [("a", 0.6 * unit), ("b", 1.4 * unit)]
    )
    sample_counts = Counter(
        values(sample_weighted(df, "id", "weight", seed=1, draws=5_000), "id")
    )
    assert sample_counts == pytest.approx({"a": 1_500, "b": 3_500}, abs=100)


def test_decimal_amount_raises_on_overflow_and_is_null_if_non_finite(spark):
    def to_decimal(amount: float) -> Decimal | None:
        return (
            table(spark, "x double", [(amount,)])
            .select(to_decimal_amount(F.col("x")))
            .first()[0]
        )

    assert [to_decimal(float(text)) for text in ("nan", "-inf")] == [None, None]
    with pytest.raises(Exception, match="too large to sum exactly"):
        to_decimal(-1e40)


def test_forecast_uses_two_year_old_sale_day_and_is_robust_to_outlier_date(spark):
    def forecast_sale_day(**overrides: int) -> float:
        start = date(2025, 2, 14)
        line_counts = {
            start - timedelta(days=offset): 1_000 for offset in range(1, 800)
        }
        line_counts |= {
            date.fromisoformat(iso_date): count for iso_date, count in overrides.items()
        }
        rows = [("Toys", *entry) for entry in line_counts.items()]
        daily_df = table(
            spark, "product_category string, order_date date, lines bigint", rows
        )
        return forecast_lines(daily_df, start, horizon=1).first().forecast_lines

    baseline = forecast_sale_day()
    assert forecast_sale_day(**{"2023-02-14": 1_400}) > baseline + 10
    assert forecast_sale_day(**{"1970-01-05": 5}) == pytest.approx(baseline, rel=0.01)


def test_order_without_priced_lines_is_scored_on_hour_and_channel(spark):
    schema = (
        "order_id string, order_customer_id string, order_ts timestamp_ntz, order_platform string, "
        "payment_method string, revenue double, units bigint"
    )
    rows = [(str(n), "c", at("20:00"), "Website", "UPI", 50.0, 1) for n in range(9)]
    rows.append(("odd", "c", at("03:00"), "Website", "UPI"))
    scores_df = score_orders(table(spark, schema, rows))
    top_order = scores_df.orderBy(F.desc("score")).first()
    assert (top_order.order_id, top_order.reason, top_order.value_score) == (
        "odd",
        "hour",
        0,
    )


def test_association_rule_min_support_can_be_one_basket(spark):
    purchases_df = table(
        spark, "order_id string, product_id string", [*zip("112", "abc")]
    )
    assert values(mine_association_rules(purchases_df, 3, 0.05)) == []
    assert values(mine_association_rules(purchases_df, 1, 0).drop("strength")) == [
        ("a", "b"),
        ("b", "a"),
    ]


def test_default_database_is_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_configured_database(spark).url.startswith(
        f"jdbc:derby:{checkpoint_dir}/tillhouse-database-"
    )
