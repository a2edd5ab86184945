"""Warehouse table definitions: columns, types, keys and length limits."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import as_ddl, varchar_limits
from tillhouse.sources.feeds import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS
from tillhouse.sources.stored import StoredTable

# Rejection reasons for quarantined rows. Each reason names a section of the target table.
NULL_KEY = "null_key"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"
REJECTION_REASONS = (NULL_KEY, TOO_LONG, DUPLICATE_KEY)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``key`` is the non-null business key, unique only in fact tables."""

    name: str
    key: str
    columns: Mapping[str, str]
    surrogate_key: str | None = None
    partition_by: tuple[str, ...] = ()

    @property
    def limits(self) -> dict[str, int]:
        """The maximum length of each ``varchar`` column, in characters."""
        return varchar_limits(self.columns)

    @property
    def schema(self) -> str:
        """The Spark DDL schema. Parquet has no length limits, so ``varchar`` maps to ``string``."""
        return as_ddl({**self.columns, **dict.fromkeys(self.limits, "string")})

    def fault(self, check_lengths: bool) -> Column:
        """Return a column naming the first violated row-level constraint, or null if valid."""
        rejection_reason = F.when(F.col(self.key).isNull(), NULL_KEY)
        if check_lengths:
            for name, limit in self.limits.items():
                rejection_reason = rejection_reason.when(
                    F.length(name) > limit, TOO_LONG
                )
        return rejection_reason

    def stored_in(self, spark: SparkSession, base_path: str) -> StoredTable:
        """Return the ``StoredTable`` for this spec under the warehouse's base path."""
        return StoredTable(
            spark, f"{base_path}/{self.name}", self.schema, self.partition_by
        )


def build_staging_spec(dimension: TableSpec) -> TableSpec:
    """Build a dimension's staging spec: drop the surrogate key and add CDC ordering columns."""
    base_columns = {
        name: dtype
        for name, dtype in dimension.columns.items()
        if name != dimension.surrogate_key
    }
    columns = {
        **base_columns,
        "ingestion_date": "date",
        "updated_at": "timestamp_ntz",
        "seq": "bigint",
    }
    return replace(
        dimension, name=f"stage_{dimension.name}", columns=columns, surrogate_key=None
    )


DIM_CUSTOMER = TableSpec(
    name="dim_customer",
    key="customer_id",
    surrogate_key="customer_sk",
    columns={
        "customer_sk": "bigint",
        "cdc_operation": "varchar(50)",
        "customer_id": "varchar(64)",
        "cust_email": "varchar(64)",
        "cust_phone": "varchar(64)",
        "cust_address": "varchar(65535)",
        "cust_country": "varchar(64)",
        "cust_city": "varchar(64)",
        "hash_value": "varchar(64)",
        "record_start_ts": "timestamp_ntz",
        "record_end_ts": "timestamp_ntz",
        "active_flag": "int",
        "cust_first_name": "varchar(64)",
        "cust_last_name": "varchar(64)",
    },
)
DIM_PRODUCT = TableSpec(
    name="dim_product",
    key="product_id",
    surrogate_key="product_sk",
    columns={
        "product_sk": "bigint",
        "cdc_operation": "varchar(50)",
        "product_id": "varchar(64)",
        "product_name": "varchar(64)",
        "brand_name": "varchar(64)",
        "product_description": "string",
        "product_price": "double",
        "product_category": "varchar(64)",
        "hash_value": "varchar(64)",
        "record_start_ts": "timestamp_ntz",
        "record_end_ts": "timestamp_ntz",
        "active_flag": "int",
    },
)
FACT_ORDERS = TableSpec(
    name="fact_orders",
    key="order_id",
    partition_by=("order_year",),
    columns={
        "order_id": "varchar(64)",
        "order_customer_id": "varchar(64)",
        "order_date": "date",
        "order_status": "varchar(64)",
        "payment_method": "varchar(64)",
        "order_platform": "varchar(64)",
        "order_year": "int",
        "order_month": "int",
        "ingestion_date": "date",
        "seq": "bigint",
    },
)
FACT_ORDER_DETAILS = TableSpec(
    name="fact_order_details",
    key="order_details_id",
    columns={
        "order_details_id": "varchar(64)",
        "order_id": "varchar(64)",
        "product_id": "varchar(64)",
        "product_quantity": "bigint",
        "ingestion_date": "date",
        "seq": "bigint",
    },
)
SALES_MART = TableSpec(
    name="sales_mart",
    key="order_details_id",
    partition_by=("order_year",),
    columns={
        "order_id": "varchar(64)",
        "order_date": "date",
        "payment_method": "varchar(64)",
        "order_platform": "varchar(64)",
        "order_month": "int",
        "order_year": "int",
        "order_details_id": "varchar(64)",
        "product_quantity": "bigint",
        "product_name": "varchar(64)",
        "brand_name": "varchar(64)",
        "product_category": "varchar(64)",
        "total_revenue": "double",
        "customer_id": "varchar(64)",
        "cust_city": "varchar(64)",
        "cust_country": "varchar(64)",
    },
)

# SCD Type 2 columns: a change to any of these creates a new version in the strict dimension.
CUSTOMER_TRACKED_COLUMNS = (
    "cust_name",
    "cust_email",
    "cust_phone",
    "cust_address",
    "cust_city",
    "cust_country",
)
# Lineage columns that trace each change in the strict dimension back to its source feed.
CDC_METADATA_COLUMNS = {
    "cdc_operation": "string",
    "seq": "bigint",
    "process_date": "date",
}
DIM_CUSTOMER_STRICT = TableSpec(
    name="dim_customer_strict",
    key="customer_id",
    surrogate_key="customer_sk",
    columns={
        "customer_sk": "bigint",
        "customer_id": "string",
        **dict.fromkeys(CUSTOMER_TRACKED_COLUMNS, "string"),
        "record_start_ts": "timestamp_ntz",
        "record_end_ts": "timestamp_ntz",
        "active_flag": "int",
        **CDC_METADATA_COLUMNS,
    },
)

# Target table for each source feed.
DIMENSIONS = {CUSTOMERS: DIM_CUSTOMER, PRODUCTS: DIM_PRODUCT}
FACTS = {ORDERS: FACT_ORDERS, ORDER_DETAILS: FACT_ORDER_DETAILS}
