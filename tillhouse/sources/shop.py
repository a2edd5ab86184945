"""Read the shop's extracts (one Parquet table per feed) and the entities derived from them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.changes import get_latest_images, get_active_images
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.dedupe import first_per_key
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    Feed,
)

PRICE_CHANGES_SCHEMA = (
    "change_id bigint, productid string, change_rate double, requested_at timestamp_ntz"
)
PROFILE_EDITS_SCHEMA = (
    "edit_id bigint, customerid string, email string, phone string, address string, "
    "city string, state string, zipcode string, edited_at timestamp_ntz"
)
LANDED_FILES_SCHEMA = "file_path string, landed_at timestamp_ntz, file_text string"

# Strategy for keeping the first row per key: ``first_per_key`` is lazy, while ``drop_repeats``
# scans the feed eagerly but then shuffles far less data.
DedupeFunction = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Shop:
    """Reader for ``<data_dir>/<table>.parquet``. Uses standard column names except in :meth:`raw`."""

    spark: SparkSession
    data_dir: str

    def raw(self, feed: Feed) -> DataFrame:
        """Return all rows of a feed as received, with the ``process_date`` of their load."""
        return self._read(f"bronze_{feed.name}", f"{feed.schema}, process_date date")

    def sent(self, feed: Feed) -> DataFrame:
        """Return all rows of a feed, including duplicates."""
        return feed.standardize(self.raw(feed))

    def load_days(self, *feeds: Feed) -> list[date]:
        """Return the sorted, distinct load dates of the given feeds (all four by default)."""
        dates = union_by_name(
            *[self.raw(feed).select("process_date") for feed in feeds or FEEDS]
        )
        return sorted(dates.agg(F.collect_set("process_date")).first()[0])

    def backfill_and_last_day(self, *feeds: Feed) -> tuple[list[date], list[date]]:
        """Split the load dates into two runs: a historical backfill and the latest date."""
        dates = self.load_days(*feeds)
        return dates[:-1], dates[-1:]

    def orders(self, dedupe: DedupeFunction = first_per_key) -> DataFrame:
        """Return the first record received for each order, with its ``order_date``."""
        return self._first_sendings(ORDERS, dedupe).withColumn(
            "order_date", F.to_date("order_ts")
        )

    def lines(self, dedupe: DedupeFunction = first_per_key) -> DataFrame:
        """Return the first record received for each order line."""
        return self._first_sendings(ORDER_DETAILS, dedupe)

    def customers(self) -> DataFrame:
        """Return the latest record for each customer, including deleted customers."""
        return get_latest_images(self.sent(CUSTOMERS), "customer_id")

    def live_customers(self) -> DataFrame:
        """Return the current record for each customer, excluding deleted customers."""
        return get_active_images(self.sent(CUSTOMERS), "customer_id")

    def products(self) -> DataFrame:
        """Return the latest record for each product, including deleted products."""
        return get_latest_images(self.sent(PRODUCTS), "product_id")

    def live_products(self) -> DataFrame:
        """Return the current record for each product, excluding deleted products."""
        return get_active_images(self.sent(PRODUCTS), "product_id")

    def price_requests(self) -> DataFrame:
        """Return price change requests. Rows with the same ``change_id`` are duplicates."""
        return PRODUCTS.standardize(self._read("price_changes", PRICE_CHANGES_SCHEMA))

    def profile_edits(self) -> DataFrame:
        """Return partial customer profile updates. Rows with the same ``edit_id`` are duplicates."""
        return CUSTOMERS.standardize(self._read("profile_edits", PROFILE_EDITS_SCHEMA))

    def landed_files(self) -> DataFrame:
        """Return the path and full text of each landed file that hasn't been ingested yet."""
        return self._read("landed_files", LANDED_FILES_SCHEMA)

    def _first_sendings(self, feed: Feed, dedupe: DedupeFunction) -> DataFrame:
        key = feed.id_field.standard
        return dedupe(self.sent(feed).filter(F.col(key).isNotNull()), [key], ["seq"])

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.data_dir}/{table}.parquet"
        )
