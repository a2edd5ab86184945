"""Data quality checks for orders and order lines that are dropped before the mart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.dedupe import drop_repeats
from tillhouse.operators.joins import join_skewed, find_missing_keys, prefilter_by_keys
from tillhouse.runtime.filesystem import HIGH_COMPRESSION_CODEC
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.feeds import ORDER_DETAILS
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.mart import Star


def find_orphans(star: Star) -> DataFrame:
    """Return lines and orders dropped by the mart's inner joins, one row per broken reference.

    Only distinct IDs are shuffled to find missing keys; a scan then selects the affected rows.
    """
    spark = star.lines.sparkSession
    facts = (
        star.lines.select("order_details_id", "order_id", "product_id", "process_date"),
        star.orders.select("order_id", "order_customer_id", "process_date"),
    )
    lines, orders = run_concurrently(
        spark, lambda df: materialize(df, HIGH_COMPRESSION_CODEC), facts
    )
    products = star.products.select("product_id")
    customers = star.customers.select("customer_id")
    checks = (
        (
            "line_without_order",
            lines,
            "order_details_id",
            "order_id",
            orders.select("order_id"),
        ),
        ("line_without_product", lines, "order_details_id", "product_id", products),
        ("order_without_customer", orders, "order_id", "order_customer_id", customers),
        (
            "order_without_lines",
            orders,
            "order_id",
            "order_id",
            lines.select("order_id"),
        ),
    )
    return union_by_name(
        *run_concurrently(spark, lambda check: _find_broken_references(*check), checks)
    )


def reconcile_lines(raw_lines: DataFrame, star: Star) -> DataFrame:
    """Count each load date's raw lines by outcome: matched in the mart, or the reason dropped.

    Counts use offsetting entries. Every row starts as an exact duplicate ("copy"). Each distinct
    record is then reclassified, and each line's first delivery is reclassified again to its final
    outcome. This avoids ranking duplicates or shuffling all duplicates of a line to one task.
    """
    is_null_key = F.col("order_details_id").isNull()
    records = raw_lines.select(
        "seq", "process_date", "product_quantity", is_null_key.alias("no_key")
    )
    orders = _with_customer_flag(star).select("order_id", "has_customer")
    order_lines = join_skewed(star.lines, orders, "order_id", "left")
    line_counts = _count_rows_and_units(order_lines, "has_customer", "product_id")
    line_counts = _with_match_flag(
        line_counts, "product_id", star.products.select("product_id"), "has_product"
    )
    line_outcome = (
        F.when(F.col("has_customer").isNull(), "no_order")
        .when(~F.col("has_product"), "no_product")
        .when(~F.col("has_customer"), "no_customer")
        .otherwise("matched")
    )
    record_outcome = F.when(F.col("no_key"), "null_key").otherwise("resent")
    entries = union_by_name(
        _count_rows_and_units(records).withColumn("fate", F.lit("copy")),
        _reclassify_counts(
            _count_rows_and_units(records.distinct(), "no_key"), "copy", record_outcome
        ),
        _reclassify_counts(line_counts, "resent", line_outcome),
    )
    net_counts = entries.groupBy("process_date", "fate").agg(
        F.sum("row_count").alias("row_count"), F.sum("units").alias("units")
    )
    return net_counts.filter(F.col("row_count") > 0)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and lines with unmatched foreign keys, and orders without lines."""
    return find_orphans(_known(Shop(spark, data_dir)))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order lines with the mart, by load date and outcome."""
    shop = Shop(spark, data_dir)
    return reconcile_lines(shop.sent(ORDER_DETAILS), _known(shop))


def _known(shop: Shop) -> Star:
    orders = shop.orders(drop_repeats)
    lines = shop.lines(drop_repeats)
    return Star(orders, lines, shop.products(), shop.customers())


def _with_customer_flag(star: Star) -> DataFrame:
    customer_ids = star.customers.select("customer_id")
    return _with_match_flag(
        star.orders, "order_customer_id", customer_ids, "has_customer"
    )


def _with_match_flag(
    df: DataFrame, join_key: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose ``join_key`` is in the single-column table ``ids``. Nulls never match."""
    lookup = ids.toDF(join_key).distinct().withColumn(flag_col, F.lit(True))
    return join_skewed(df, lookup, join_key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def _find_broken_references(
    finding: str, df: DataFrame, id_col: str, join_key: str, ids: DataFrame
) -> DataFrame:
    """Report each row whose ``join_key`` is null or not in the single-column table ``ids``."""
    missing_keys = find_missing_keys(df.select(join_key), ids)
    orphans = join_skewed(
        prefilter_by_keys(df, missing_keys), missing_keys, join_key, "left_semi"
    )
    missing_id = F.lit(None).cast("string") if join_key == id_col else F.col(join_key)
    return union_by_name(orphans, df.filter(F.col(join_key).isNull())).select(
        F.lit(finding).alias("finding"),
        F.col(id_col).alias("record_id"),
        missing_id.alias("missing_id"),
        "process_date",
    )


def _count_rows_and_units(df: DataFrame, *group_cols: str) -> DataFrame:
    grouped = df.groupBy("process_date", *group_cols)
    return grouped.agg(
        F.count("*").alias("row_count"), total("product_quantity").alias("units")
    )


def _reclassify_counts(
    counts: DataFrame, old_outcome: str, new_outcome: Column
) -> DataFrame:
    """Emit two entries per count: positive for the new outcome and negative for the old one."""
    signed_counts = counts.withColumn("sign", F.explode(F.lit([1, -1])))
    return signed_counts.select(
        "process_date",
        F.when(F.col("sign") > 0, new_outcome).otherwise(old_outcome).alias("fate"),
        *[(F.col(name) * F.col("sign")).alias(name) for name in ("row_count", "units")],
    )
