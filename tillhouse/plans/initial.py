"""Initialize the warehouse with a one-time backfill of the shop's full history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.clock import scheduled_load_time
from tillhouse.operators.changes import get_latest_images
from tillhouse.operators.columns import (
    blanks_to_null,
    union_by_name,
    with_audit_columns,
)
from tillhouse.operators.dedupe import drop_repeats
from tillhouse.plans.daily import run_daily, table_counts
from tillhouse.runtime.scratch import scratch_folder
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.namespace import Warehouse
from tillhouse.warehouse.tables import DIMENSIONS

logger = logging.getLogger(__name__)


def build_initial_batch(feed: Feed, raw_df: DataFrame, load_date: date) -> DataFrame:
    """Build one insert batch with the latest row per key for a dimension, or the first for a fact.

    Rows with a null key are retained so that the warehouse quarantines them as in any daily load.
    """
    key = feed.id_field.standard
    df = feed.standardize(blanks_to_null(raw_df))
    if feed in DIMENSIONS:
        deduplicated_df = get_latest_images(df, key)
    else:
        deduplicated_df = drop_repeats(
            df.filter(F.col(key).isNotNull()), [key], ["seq"]
        )
    batch = feed.as_raw(union_by_name(deduplicated_df, df.filter(F.col(key).isNull())))
    batch_with_audit = with_audit_columns(
        batch, "I", scheduled_load_time(F.lit(load_date)), "initial_load"
    )
    return batch_with_audit.withColumn("process_date", F.lit(load_date))


def run_initial_load(
    shop: Shop,
    root: str,
    load_date: date = policy.LAUNCH_DATE,
    check_lengths: bool = False,
) -> DataFrame:
    """Ingest the full history under one load date, build every layer and return table row counts.

    Rerunning a completed load is a no-op.
    """
    spark = shop.spark
    if Warehouse(spark, root).mart.lacks([load_date]):

        def ingest_feed(feed: Feed) -> None:
            batch = build_initial_batch(feed, shop.raw(feed), load_date)
            Bronze(spark, root).land_batch(feed, batch, load_date, "initial_load")

        run_concurrently(spark, ingest_feed, FEEDS)
        run_daily(spark, root, load_date, check_lengths=check_lengths)
    return table_counts(spark, root)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new warehouse and return its stored sales mart."""
    root = scratch_folder(spark, "lake")
    for row in run_initial_load(Shop(spark, data_dir), root).collect():
        logger.info("%s holds %d rows", row.table_name, row.row_count)
    return Warehouse(spark, root).mart.read()
