"""Detect schema drift and infer column types in landed files before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import parsing
from tillhouse.functions.text import empty_to_null
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.landed import is_csv, split_records, table_name
from tillhouse.sources.shop import Shop


def compare_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with its feed's schema and report missing or extra columns."""
    expected_columns = F.coalesce(
        *[
            F.when(
                table_name() == feed.name,
                F.lit([field.raw for field in feed.sent_fields]),
            )
            for feed in FEEDS
        ]
    )
    headers = files.select(
        "file_path",
        table_name().alias("table_name"),
        F.when(is_csv(), expected_columns).alias("expected"),
        parsing.csv_header(F.col("file_text")).alias("actual"),
    )
    missing = F.array_except("expected", "actual")
    extra = F.array_except("actual", "expected")
    status = (
        F.when(F.col("expected").isNull(), "ignored")
        .when(F.col("actual").isNull(), "empty")
        .when(F.col("actual") == F.col("expected"), "ok")
        .when(F.array_size(F.concat(missing, extra)) == 0, "reordered")
        .otherwise("drifted")
    )

    def format_column_list(names: Column) -> Column:
        return F.when(F.array_size(names) > 0, F.array_join(F.sort_array(names), ","))

    return headers.select(
        "file_path",
        "table_name",
        status.alias("status"),
        format_column_list(missing).alias("missing_columns"),
        format_column_list(extra).alias("extra_columns"),
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Count the values matching each type per column, and infer the narrowest type that fits all.

    Every value is checked, without sampling. Values with a redundant leading zero are treated as
    non-numeric, so phone numbers and postal codes remain strings.
    """
    value = F.col("value")
    type_checks = {
        "bigint": parsing.is_full_match(value, "-?(0|[1-9][0-9]{0,17})"),
        "double": parsing.is_full_match(value, r"-?(0|[1-9][0-9]*)(\.[0-9]+)?"),
        "date": parsing.parse_strict(value, "date").isNotNull(),
        "timestamp": parsing.parse_strict(value, "timestamp_ntz").isNotNull(),
    }
    counts = (
        _explode_fields(files.filter(is_csv()))
        .groupBy("table_name", "column_name")
        .agg(
            F.count(value).alias("value_count"),
            *[
                F.count_if(condition).alias(f"fits_{name}")
                for name, condition in type_checks.items()
            ],
        )
    )
    candidate_types = [
        F.when(F.col(f"fits_{name}") == F.col("value_count"), name)
        for name in type_checks
    ]
    inferred_type = F.coalesce(*candidate_types, F.lit("string"))
    return counts.filter(F.col("value_count") > 0).withColumn(
        "inferred_type", inferred_type
    )


def landed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each landed file's header and its feed's expected columns."""
    return compare_headers(Shop(spark, data_dir).landed_files())


def landed_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in the landed files."""
    return infer_types(Shop(spark, data_dir).landed_files())


def _explode_fields(files: DataFrame) -> DataFrame:
    """Return one row per field, skipping records whose field count differs from the header's."""
    header = parsing.csv_header(F.col("file_text")).alias("header")
    records = split_records(
        files.select(table_name().alias("table_name"), header, "file_text")
    )
    is_well_formed = F.array_size("fields") == F.array_size("header")
    named_fields = F.when(is_well_formed, F.arrays_zip("header", "fields"))
    exploded_df = records.select("table_name", F.inline(named_fields))
    value = empty_to_null(parsing.csv_unquote(F.col("fields")))
    return exploded_df.select(
        "table_name", F.col("header").alias("column_name"), value.alias("value")
    )
