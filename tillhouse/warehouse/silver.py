"""Raw-to-Silver transforms: standardized column names, row hashes, date parts and SCD2 metadata.

Each transform maps rows one-to-one without a shuffle, so it works for both batch and streaming.
Duplicates, null keys and unknown CDC operations are passed through for the warehouse to handle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import end_of_time, scheduled_load_time
from tillhouse.functions.hashing import row_hash
from tillhouse.functions.money import round_price
from tillhouse.functions.text import name_part
from tillhouse.operators.columns import blanks_to_null
from tillhouse.sources.feeds import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS, Feed
from tillhouse.sources.shop import Shop
from tillhouse.sources.silver import SilverTable

# Input columns for each dimension's row hash, in order. Customer email is not included.
CUSTOMER_HASH_COLUMNS = (
    "cust_phone",
    "cust_address",
    "cust_country",
    "cust_city",
    "cust_name",
)
PRODUCT_HASH_COLUMNS = (
    "product_name",
    "brand_name",
    "product_description",
    "product_category",
    "product_price",
)


def transform_customers(raw: DataFrame) -> DataFrame:
    """Convert customer changes to active versions, replacing the name with its first two parts."""
    versions_df = _to_active_versions(CUSTOMERS.standardize(raw), CUSTOMER_HASH_COLUMNS)
    full_name = F.col("cust_name")
    name_cols = {
        "cust_first_name": name_part(full_name, 1),
        "cust_last_name": name_part(full_name, 2),
    }
    return versions_df.withColumns(name_cols).drop("cust_name")


def transform_products(raw: DataFrame) -> DataFrame:
    """Convert product changes to active versions, rounding the price to cents after hashing."""
    versions_df = _to_active_versions(PRODUCTS.standardize(raw), PRODUCT_HASH_COLUMNS)
    return versions_df.withColumn("product_price", round_price(F.col("product_price")))


def transform_orders(raw: DataFrame) -> DataFrame:
    """Standardize orders, replacing the order timestamp with its date, year and month."""
    orders_df = ORDERS.standardize(raw).withColumnRenamed("order_ts", "order_date")
    order_date = F.to_date("order_date")
    date_cols = {
        "order_date": order_date,
        "order_year": F.year(order_date),
        "order_month": F.month(order_date),
        "ingestion_date": F.col("process_date"),
    }
    return orders_df.withColumns(date_cols).drop("cdc_operation", "process_date")


def transform_order_details(raw: DataFrame) -> DataFrame:
    """Standardize the column names of order lines."""
    lines_df = ORDER_DETAILS.standardize(raw).drop("cdc_operation")
    return lines_df.withColumnRenamed("process_date", "ingestion_date")


SILVER_TABLES = {
    CUSTOMERS: SilverTable(CUSTOMERS, transform_customers),
    PRODUCTS: SilverTable(PRODUCTS, transform_products),
    ORDERS: SilverTable(
        ORDERS,
        transform_orders,
        ("order_year", "ingestion_date"),
        descending=("order_date",),
    ),
    ORDER_DETAILS: SilverTable(ORDER_DETAILS, transform_order_details),
}


def build_silver_rows(shop: Shop, feed: Feed) -> DataFrame:
    """Build Silver rows directly from a feed's extract, skipping the CSV round trip."""
    return SILVER_TABLES[feed].transform(blanks_to_null(shop.raw(feed)))


def _to_active_versions(changes_df: DataFrame, hash_cols: tuple[str, ...]) -> DataFrame:
    metadata_cols = {
        "hash_value": row_hash(*hash_cols),
        "record_start_ts": scheduled_load_time(F.col("process_date")),
        "record_end_ts": end_of_time(),
        "ingestion_date": F.col("process_date"),
        "active_flag": F.lit(1),
    }
    return changes_df.withColumns(metadata_cols).drop("process_date")
