"""Helpers for building small test tables and collecting results as plain tuples."""

from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.feeds import Feed

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

END_OF_TIME = datetime(9999, 12, 31)


def day(day_of_month: int) -> date:
    """Return the given day of January 2025 as a date."""
    return date(2025, 1, day_of_month)


def at(time: str, on: int = 1) -> datetime:
    """Return the timestamp for ``time`` on day ``on`` of January 2025."""
    return datetime.fromisoformat(f"{day(on)} {time}")


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a DDL schema. Omitted values are null."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_raw_feed(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    """Build a raw feed. Rows default to inserts on 1 January, with ``seq`` in input order."""
    defaults = {
        "op": "I",
        "updated_at": at("01:00"),
        "batch_id": "first",
        "process_date": day(1),
    }
    records = [{"seq": seq, **defaults, **row} for seq, row in enumerate(rows)]
    return table(spark, f"{feed.schema}, process_date date", records)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, sorted with nulls last."""
    collected = [tuple(row) for row in rows.select(*columns or rows.columns).collect()]
    collected.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in collected]
