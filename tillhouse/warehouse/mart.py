"""The sales mart: order lines denormalized with their order, product, customer and revenue.

Facts reference dimensions by natural key, and a line missing its order, product or customer is
dropped. The dimension versions used in the join determine how the mart can be used:

* :func:`build_sales_rows` joins all versions it is given. With full history, a line repeats for
  each pair of versions, which shows every price and address it could have had but inflates sums.
* :meth:`Star.current` keeps one version per key, so revenue sums correctly at current prices.
* :func:`build_point_in_time_sales_rows` uses the versions valid on the order date.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import round_price
from tillhouse.operators.changes import get_states_by_period
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.dedupe import latest_per_key
from tillhouse.operators.joins import (
    join_repartitioned,
    join_salted,
    might_match,
    prefilter_by_keys,
    estimate_join_tasks,
    anti_join_keys,
)
from tillhouse.operators.scd2 import START, is_active
from tillhouse.runtime.filesystem import HIGH_COMPRESSION_CODEC
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.stored import StoredTable
from tillhouse.warehouse.tables import SALES_MART


class Star(NamedTuple):
    """The two facts and the two dimensions from which the mart is built."""

    orders: DataFrame
    lines: DataFrame
    products: DataFrame
    customers: DataFrame

    def current(self) -> "Star":
        """Return the star with only the latest active version of each product and customer."""
        return self._replace(
            products=latest_per_key(
                self.products.filter(is_active()), ["product_id"], [START]
            ),
            customers=latest_per_key(
                self.customers.filter(is_active()), ["customer_id"], [START]
            ),
        )

    def through(self, end_date: date) -> "Star":
        """Return the facts and dimension versions loaded on or before ``end_date``."""
        return Star(*[df.filter(get_load_date(df) <= end_date) for df in self])

    def trimmed(self) -> "Star":
        """Prune each table to the columns needed to build or refresh the mart."""
        helper_cols = (
            "order_customer_id",
            "product_id",
            "product_price",
            "ingestion_date",
            START,
        )
        required_cols = {*SALES_MART.columns, *helper_cols}
        return Star(*[df.drop(*set(df.columns) - required_cols) for df in self])

    def around(self, lines_df: DataFrame) -> "Star":
        """Return a star of the given lines and the rows they reference, allowing false positives."""
        lines_df = materialize(lines_df, HIGH_COMPRESSION_CODEC)
        orders_df = materialize(
            prefilter_by_keys(self.orders, lines_df.select("order_id")),
            HIGH_COMPRESSION_CODEC,
        )
        customer_keys_df = orders_df.select(
            F.col("order_customer_id").alias("customer_id")
        )
        products_df = prefilter_by_keys(self.products, lines_df.select("product_id"))
        return Star(
            orders_df,
            lines_df,
            products_df,
            prefilter_by_keys(self.customers, customer_keys_df),
        )


def get_load_date(df: DataFrame) -> Column:
    """Return the load date expression for a fact or dimension table."""
    return F.to_date(START) if START in df.columns else F.col("ingestion_date")


def build_sales_rows(star: Star) -> DataFrame:
    """Return one row per matching line, order, product version and customer version."""
    return _select_mart_columns(_join_star_schema(star))


def build_incremental_sales_rows(star: Star, start_date: date) -> DataFrame:
    """Return :func:`build_sales_rows` rows with a fact or version loaded on or after ``start_date``.

    The mart has no version end timestamps, so loads are append-only. New keys are propagated
    between tables as Bloom filters, so history is scanned but not shuffled: the join receives only
    the affected rows, plus a few false positives that the final filter removes.
    """
    flag_cols = [f"new_{name}" for name in Star._fields]
    star = Star(
        *[
            df.withColumn(flag_col, get_load_date(df) >= start_date)
            for df, flag_col in zip(star, flag_cols)
        ]
    )
    customer_keys_df = (
        star.customers.filter("new_customers")
        .select("customer_id")
        .toDF("order_customer_id")
    )
    affected_orders_df = star.orders.filter(
        F.col("new_orders") | might_match(customer_keys_df)
    )
    order_keys_df = materialize(affected_orders_df.select("order_id"))
    product_keys_df = star.products.filter("new_products").select("product_id")
    affected_lines_df = star.lines.filter(
        F.col("new_lines") | might_match(order_keys_df) | might_match(product_keys_df)
    )
    return _select_mart_columns(
        _join_star_schema(star.around(affected_lines_df)).filter(F.greatest(*flag_cols))
    )


def build_point_in_time_sales_rows(
    orders_df: DataFrame,
    lines_df: DataFrame,
    product_cdc_df: DataFrame,
    customer_cdc_df: DataFrame,
) -> DataFrame:
    """Return one row per line, with its product and customer as of the end of the order date.

    The CDC feeds are first reduced to one state per key and day, which bounds the join fan-out by
    the number of days. Products are joined last, once the order date is available to select a state.
    """
    rounded_products_df = product_cdc_df.withColumn(
        "product_price", round_price(F.col("product_price"))
    )
    order_date = F.col("order_date")
    dated_orders_df = orders_df.withColumns(
        {"order_year": F.year(order_date), "order_month": F.month(order_date)}
    )
    product_states_df = _build_daily_states(rounded_products_df, "product_id")
    customer_states_df = _build_daily_states(customer_cdc_df, "customer_id")
    num_tasks = estimate_join_tasks(lines_df)
    customer_orders_df = join_repartitioned(
        _by_buyer(dated_orders_df),
        customer_states_df,
        "customer_id",
        "order_id",
        tasks=num_tasks,
    )
    order_lines_df = join_repartitioned(
        lines_df, customer_orders_df, "order_id", "order_details_id", tasks=num_tasks
    )
    joined_df = join_salted(
        order_lines_df,
        product_states_df,
        "product_id",
        "order_details_id",
        lines_df,
        num_tasks,
    )
    for validity in (F.col("product_id_span"), F.col("customer_id_span")):
        not_expired = validity["valid_until"].isNull() | (
            order_date < validity["valid_until"]
        )
        joined_df = joined_df.filter(
            (validity["valid_from"] <= order_date) & not_expired
        )
    return _select_mart_columns(joined_df)


def refresh_mart(mart: StoredTable, star: Star, load_dates: Sequence[date]) -> None:
    """Incrementally load the given dates into the mart, skipping dates already loaded.

    The dates must follow the mart's existing loads without a gap.
    """
    if pending_dates := mart.lacks(load_dates):
        snapshot = star.through(max(pending_dates))
        if mart.batches():
            mart.publish(
                build_incremental_sales_rows(snapshot, min(pending_dates)),
                pending_dates,
            )
        else:
            mart.overwrite(build_sales_rows(snapshot), pending_dates)


def rebuild_mart(mart: StoredTable, star: Star) -> None:
    """Overwrite the mart with a full rebuild covering the same load dates."""
    load_dates = mart.days()
    mart.overwrite(
        build_sales_rows(star.through(load_dates[-1]) if load_dates else star)
    )


def restate_mart(mart: StoredTable, star: Star, lines_df: DataFrame) -> DataFrame:
    """Recompute the mart rows for the given lines and return the differences as a changelog.

    Each row's ``change_type`` is ``withdrawn`` or ``added``. Nothing is written if no rows differ.
    """
    filtered_star = star.around(lines_df)
    keys_df = filtered_star.lines.select("order_details_id")
    before_df = (
        prefilter_by_keys(mart.read(), keys_df)
        .join(keys_df, keys_df.columns, "left_semi")
        .select(mart.columns)
    )
    before_df = materialize(before_df)
    after_df = materialize(build_sales_rows(filtered_star))
    changes = {
        "withdrawn": before_df.exceptAll(after_df),
        "added": after_df.exceptAll(before_df),
    }
    tagged_dfs = [
        changes[change_type].select(F.lit(change_type).alias("change_type"), "*")
        for change_type in changes
    ]
    changelog_df = materialize(union_by_name(*tagged_dfs))
    if not changelog_df.isEmpty():
        mart.overwrite(union_by_name(anti_join_keys(mart.read(), keys_df), after_df))
    return changelog_df


def _join_star_schema(star: Star) -> DataFrame:
    """Join the star, with orders last so their columns skip a shuffle and the output is balanced.

    Each task sorts its rows for the join and again to write them partitioned by year, so the task
    count scales with the mart's row count.
    """
    lines_df = star.lines
    orders_df = _by_buyer(star.orders)
    product_join = (lines_df, star.products, "product_id")
    customer_join = (orders_df, star.customers, "customer_id")
    num_tasks = estimate_join_tasks(lines_df, product_join, customer_join)
    priced_lines_df = join_salted(*product_join, by="order_details_id", tasks=num_tasks)
    customer_orders_df = join_repartitioned(
        *customer_join, by="order_id", tasks=num_tasks
    )
    return join_repartitioned(
        priced_lines_df,
        customer_orders_df,
        "order_id",
        by="order_details_id",
        like=lines_df,
        tasks=num_tasks,
    )


def _by_buyer(orders_df: DataFrame) -> DataFrame:
    return orders_df.withColumnRenamed("order_customer_id", "customer_id")


def _select_mart_columns(joined_df: DataFrame) -> DataFrame:
    revenue = F.col("product_price") * F.col("product_quantity")
    return joined_df.withColumn("total_revenue", revenue).select(*SALES_MART.columns)


def _build_daily_states(cdc_df: DataFrame, key: str) -> DataFrame:
    states_df = get_states_by_period(cdc_df, key, F.to_date("updated_at"))
    return states_df.withColumn(f"{key}_span", F.struct("valid_from", "valid_until"))
