"""Definitions of the shop's four source feeds: CSV headers, types and standard column names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.columns import as_ddl


@dataclass(frozen=True)
class Field:
    """A feed column: its CSV header name, data type and standard name from Silver onward."""

    header: str
    data_type: str
    standard: str
    other_header: str | None = None

    @property
    def raw(self) -> str:
        """The column's name in a raw DataFrame."""
        return self.header.lower()

    @property
    def spellings(self) -> list[str]:
        """The accepted header names for this column, in lowercase."""
        return [name.lower() for name in (self.header, self.other_header) if name]


# A record's ingestion sequence number. Rows with the same value are exact duplicates.
SEQ = Field("seq", "bigint", "seq")

# Audit columns at the end of every record.
AUDIT_FIELDS = (
    Field("op", "string", "cdc_operation"),
    Field("created_at", "timestamp_ntz", "created_at"),
    Field("updated_at", "timestamp_ntz", "updated_at"),
    Field("batch_id", "string", "batch_id"),
    Field("source", "string", "source"),
)


@dataclass(frozen=True)
class Feed:
    """A source feed. ``name`` matches its folder, and the first of ``own_fields`` is its ID.

    Only some source systems send the optional fields.
    """

    name: str
    own_fields: tuple[Field, ...]
    optional_fields: tuple[Field, ...] = ()

    @property
    def id_field(self) -> Field:
        """The field that identifies the customer, product, order or order line."""
        return self.own_fields[0]

    @property
    def sent_fields(self) -> tuple[Field, ...]:
        """The columns of a source file: the feed's own fields, then the audit fields."""
        return (*self.own_fields, *AUDIT_FIELDS)

    @property
    def fields(self) -> tuple[Field, ...]:
        """The columns of a Bronze file."""
        return (SEQ, *self.sent_fields, *self.optional_fields)

    @property
    def schema(self) -> str:
        """The raw names and types of :attr:`fields`, as DDL."""
        return as_ddl({field.raw: field.data_type for field in self.fields})

    @property
    def id_demands(self) -> dict[Field, str]:
        """The required join keys, each mapped to the error message used when it is missing."""
        keys = [field for field in self.own_fields if field.standard.endswith("_id")]
        names = [
            " or ".join(filter(None, (field.header, field.other_header)))
            for field in keys
        ]
        return dict(
            zip(keys, [f"The {self.name} feed needs a column {name}" for name in names])
        )

    def require_ids(self, header: Sequence[str]) -> None:
        """Raise ``ValueError`` if the lowercase header is missing a required join key."""
        for field, error_message in self.id_demands.items():
            if set(header).isdisjoint(field.spellings):
                raise ValueError(f"{error_message}, but has {header}")

    def standardize(self, df: DataFrame) -> DataFrame:
        """Rename raw columns to their standard names. Other columns are unchanged."""
        renames = {
            name: field.standard for field in self.fields for name in field.spellings
        }
        return df.toDF(*[renames.get(column.lower(), column) for column in df.columns])

    def as_raw(self, df: DataFrame) -> DataFrame:
        """Rename columns from their standard or CSV header names to their raw names."""
        renames = {field.standard: field.raw for field in self.fields}
        return df.toDF(
            *[renames.get(column, column) for column in self.standardize(df).columns]
        )


CUSTOMERS = Feed(
    "customers",
    (
        Field("customerId", "string", "customer_id"),
        Field("name", "string", "cust_name"),
        Field("email", "string", "cust_email"),
        Field("phone", "string", "cust_phone"),
        Field("address", "string", "cust_address"),
        Field("city", "string", "cust_city"),
        Field("state", "string", "state"),
        Field("zipcode", "string", "zipcode"),
        Field("country", "string", "cust_country"),
        Field("signup_date", "date", "signup_date"),
    ),
)
PRODUCTS = Feed(
    "products",
    (
        Field("productId", "string", "product_id"),
        Field("productName", "string", "product_name"),
        Field("brandName", "string", "brand_name"),
        Field("productDescription", "string", "product_description"),
        Field("price", "double", "product_price"),
        Field("productCategory", "string", "product_category"),
    ),
)
ORDERS = Feed(
    "orders",
    (
        Field("orderId", "string", "order_id"),
        Field(
            "customerId", "string", "order_customer_id", other_header="orderCustomerId"
        ),
        Field("orderDate", "timestamp_ntz", "order_ts"),
        Field("paymentMethod", "string", "payment_method"),
        Field("orderPlatform", "string", "order_platform"),
    ),
    optional_fields=(Field("order_status", "string", "order_status"),),
)
ORDER_DETAILS = Feed(
    "order_details",
    (
        Field(
            "orderDetailId", "string", "order_details_id", other_header="orderDetailsId"
        ),
        Field("orderId", "string", "order_id"),
        Field("productId", "string", "product_id"),
        Field("Quantity", "bigint", "product_quantity"),
    ),
)
FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS)
