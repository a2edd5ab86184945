"""Column and schema transformations that don't require a shuffle."""

import re
from collections.abc import Mapping, Sequence
from functools import cache
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.clock import batch_name
from tillhouse.functions.text import empty_to_null


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as a CSV round trip does."""
    string_cols = [name for name, data_type in rows.dtypes if data_type == "string"]
    return rows.withColumns({name: empty_to_null(F.col(name)) for name in string_cols})


@cache
def column_types(schema: str) -> Mapping[str, str]:
    """Parse a DDL string such as ``"id string, n int"`` into a mapping of column name to type."""
    fields = StructType.fromDDL(schema)
    return MappingProxyType(
        {field.name: field.dataType.simpleString() for field in fields}
    )


def as_ddl(types: Mapping[str, str]) -> str:
    """Format a mapping of column name to type as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def varchar_limits(types: Mapping[str, str]) -> dict[str, int]:
    """Return the declared maximum length of each ``varchar`` column."""
    matches = {
        name: re.fullmatch(r"varchar\((\d+)\)", dtype) for name, dtype in types.items()
    }
    return {name: int(match[1]) for name, match in matches.items() if match}


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Cast to a DDL schema, filling missing columns with null and dropping extra columns."""
    quoted_names = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *[
            f"CAST({quoted_names.get(name, 'NULL')} AS {data_type}) AS `{name}`"
            for name, data_type in column_types(schema).items()
        ]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(*dfs[:mid]).unionByName(
        union_by_name(*dfs[mid:]), allowMissingColumns=True
    )


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_audit_columns(
    df: DataFrame, operation: str, timestamp: Column, source: str
) -> DataFrame:
    """Set the audit columns on raw rows: operation, timestamps, batch ID and source system."""
    return df.withColumns(
        {
            "op": F.lit(operation),
            "created_at": timestamp,
            "updated_at": timestamp,
            "batch_id": batch_name(timestamp),
            "source": F.lit(source),
        }
    )


def explode_values(values: Sequence, data_type: str) -> Column:
    """Explode a short list of literals, such as the dates of a run, into one row per value."""
    return F.explode(F.lit(list(values)).cast(f"array<{data_type}>"))
