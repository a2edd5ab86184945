"""Estimate calendar effects on demand and use them for forecasting.

Spark aggregates orders to daily counts. The regression then runs on the driver over that small
series, regardless of order volume.
"""

from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions import calendar
from tillhouse.functions.money import total
from tillhouse.sales.demand import (
    count_daily_category_lines,
    compare_orders_to_customer_base,
)
from tillhouse.sources.shop import Shop

FACTORS = {
    "weekend": calendar.is_weekend,
    "month_end": calendar.is_month_end,
    "holiday_season": calendar.is_holiday_season,
    "sale_day": calendar.is_sale_day,
}
_BASELINE_DAYS = 28
_LEVEL_HALF_LIFE_DAYS = 7


def fit_poisson(
    design: np.ndarray,
    counts: np.ndarray,
    exposure: np.ndarray | float = 1.0,
    ridge: float = 0.0,
) -> np.ndarray:
    """Fit the coefficients of a Poisson regression, mean ``exposure * exp(design @ coefficients)``.

    Uses Newton's method with a bounded step size. Coefficients of uninformative columns stay 0.
    """
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        means = exposure * np.exp(design @ coefficients)
        gradient = design.T @ (counts - means) - ridge * coefficients
        neg_hessian = design.T * means @ design + ridge * np.eye(len(coefficients))
        step = np.linalg.lstsq(neg_hessian, gradient, rcond=None)[0]
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-12:
            break
    return coefficients


def fit_calendar(daily_orders: DataFrame) -> DataFrame:
    """Estimate the per-customer order rate and calendar multipliers, with a day count for each."""
    observed, design = _collect_design_matrix(daily_orders, "calendar_date")
    orders, exposure = (
        observed[name].to_numpy() for name in ("actual_orders", "eligible_customers")
    )
    fitted = {
        "factor": ["base_rate", *FACTORS],
        "estimate": np.exp(fit_poisson(design, orders, exposure)),
        "days": np.count_nonzero(design, axis=0),
    }
    return daily_orders.sparkSession.createDataFrame(pa.table(fitted))


def forecast_lines(
    daily_lines: DataFrame, start_date: date, horizon: int = 14, max_gap_days: int = 90
) -> DataFrame:
    """Forecast order lines per category for ``horizon`` days using all data before ``start_date``.

    All categories share one demand index of trend and calendar effects. A category's level is its
    recent line count divided by the index for the same days, so a December peak doesn't inflate
    January. The trailing four-week mean and actual counts are included for comparison. Gaps between
    sales longer than ``max_gap_days`` are treated as closures rather than zero demand.
    """
    days_ago = F.datediff(F.lit(start_date), "order_date")
    categorized = daily_lines.filter(F.col("product_category").isNotNull())
    history = categorized.filter(days_ago > 0)
    demand_index = _build_demand_index(history, start_date, horizon, max_gap_days)
    levels = (
        history.join(demand_index, "order_date", "left")
        .groupBy("product_category")
        .agg(
            total(F.col("weight") * F.col("lines")).alias("level"),
            total(F.when(days_ago <= _BASELINE_DAYS, F.col("lines"))).alias(
                "recent_lines"
            ),
        )
    )
    forecast_dates = calendar.explode_date_range(
        start_date, start_date + timedelta(days=horizon - 1)
    )
    return (
        levels.withColumn("order_date", forecast_dates)
        .join(demand_index, "order_date")
        .join(categorized, ["product_category", "order_date"], "left")
        .select(
            "product_category",
            F.col("order_date").alias("forecast_date"),
            (F.col("level") * F.col("index")).alias("forecast_lines"),
            (F.col("recent_lines") / _BASELINE_DAYS).alias("baseline_lines"),
            F.coalesce("lines", F.lit(0)).alias("actual_lines"),
        )
    )


def calendar_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the demand baseline's rate and multipliers from actual orders."""
    shop = Shop(spark, data_dir)
    period = (policy.HISTORY_START, policy.REPORT_DATE - timedelta(days=1))
    return fit_calendar(
        compare_orders_to_customer_base(shop.customers(), shop.orders(), *period, 1)
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the category demand forecast on the two weeks before the report date."""
    shop = Shop(spark, data_dir)
    daily_lines = count_daily_category_lines(
        shop.orders(), shop.lines(), shop.products()
    )
    return forecast_lines(daily_lines, policy.REPORT_DATE - timedelta(days=14))


def _get_trading_days(
    history: DataFrame, start_date: date, horizon: int, max_gap_days: int
) -> DataFrame:
    """Return each day the shop is open, with its ``lines`` and ``offset`` from ``start_date``."""
    offset = F.datediff("order_date", F.lit(start_date))
    line_counts = dict(history.groupBy(offset).agg(total("lines")).collect())
    gaps = [range(start, stop) for start, stop in pairwise([*sorted(line_counts), 0])]
    offsets = sorted(
        set(line_counts).union(
            range(horizon), *[gap for gap in gaps if len(gap) <= max_gap_days]
        )
    )
    table = pa.table(
        {"offset": offsets, "lines": [line_counts.get(day, 0) for day in offsets]}
    )
    day = F.date_add(F.lit(start_date), F.col("offset").cast("int"))
    return history.sparkSession.createDataFrame(table).withColumn("order_date", day)


def _build_demand_index(
    history: DataFrame, start_date: date, horizon: int, max_gap_days: int
) -> DataFrame:
    """Compute expected shop-wide lines per day, and each past day's ``weight`` in a category level.

    The trend is measured in trading days, so an outlier date decades ago adds only one early day.
    Counts far above their expected value, such as on a day with a wholesale order, are clipped and
    the model is refitted.
    """
    spark = history.sparkSession
    days, design = _collect_design_matrix(
        _get_trading_days(history, start_date, horizon, max_gap_days), "order_date"
    )
    offsets = days["offset"].to_numpy()
    is_past = offsets < 0
    design = np.column_stack([design, (np.arange(len(days)) - is_past.sum()) / 365])
    lines = clipped = days["lines"].to_numpy()
    for _ in range(20):
        demand_index = np.exp(
            design @ fit_poisson(design[is_past], clipped[is_past], ridge=1.0)
        )
        clipped = np.minimum(lines, 1.5 * demand_index + 3 * np.sqrt(demand_index))

    decay = is_past * 0.5 ** (-offsets / _LEVEL_HALF_LIFE_DAYS)
    weight = decay * clipped / np.maximum(lines, 1) / (decay @ demand_index or 1.0)
    fitted = {"order_date": days["order_date"], "index": demand_index, "weight": weight}
    return spark.createDataFrame(pa.table(fitted))


def _collect_design_matrix(df: DataFrame, date_col: str) -> tuple[pa.Table, np.ndarray]:
    """Collect rows in date order and build a design matrix of intercept and calendar factors."""
    flagged = df.withColumns(
        {name: predicate(F.col(date_col)) for name, predicate in FACTORS.items()}
    )
    rows = flagged.toArrow().sort_by(date_col)
    return rows, np.column_stack(
        [np.ones(len(rows)), *[rows[name].to_numpy() for name in FACTORS]]
    )
