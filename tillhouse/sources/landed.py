"""Read landed CSV files that may have inconsistent headers or malformed records.

Spark's CSV source applies one schema to every file in a read. Here each file is loaded as a row of
``file_path`` and ``file_text``, and column expressions map its header to the feed's fields, so any
number of layouts can be read in a single pass.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    csv_fields,
    csv_header,
    split_csv_records,
    csv_unquote,
    parse_strict,
)
from tillhouse.functions.text import empty_to_null
from tillhouse.operators.columns import as_ddl
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.feeds import Feed, Field
from tillhouse.sources.stored import ROWS, SECTION, StoredTable

# Upper bound on records per file: a file is read as a single value, which must be under 2 GiB.
_RECORDS_PER_FILE = 1 << 31


def scan_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Read every non-empty file under ``<root>/Bronze``, with its path relative to ``root``."""
    return scan_files(spark, [f"{root}/Bronze"])


def scan_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read Bronze folders recursively. Filters on ``file_path`` prune files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return reader.load(list(folders)).select(
        F.concat(F.lit("Bronze/"), F.substring_index(path, "/Bronze/", -1)).alias(
            "file_path"
        ),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("content").cast("string").alias("file_text"),
    )


def is_csv() -> Column:
    """Check for the ``.csv`` extension, which excludes files that are still being uploaded."""
    return F.col("file_path").endswith(".csv")


def table_name() -> Column:
    """Extract the feed name from the file path."""
    return F.try_element_at(F.split("file_path", "/"), F.lit(2))


def folder_date() -> Column:
    """Parse the date from the file's ``date=`` partition folder, or return null if invalid."""
    return parse_strict(F.regexp_extract("file_path", "/date=([^/]*)/", 1), "date")


def filter_feed_files(files: DataFrame, *feeds: Feed) -> DataFrame:
    """Keep only the CSV files that belong to the given feeds."""
    path_filters = [
        F.col("file_path").startswith(f"Bronze/{feed.name}/") for feed in feeds
    ]
    return files.filter(reduce(operator.or_, path_filters) & is_csv())


def with_file_seq(files: DataFrame, seq_offset: int) -> DataFrame:
    """Add a ``file_seq`` greater than ``seq_offset``, ordered by landing time and then path.

    A record's ingestion sequence number is ``file_seq + record_no``.
    """
    ranked = with_running_totals(
        files, ["landed_at", "file_path"], file_seq=F.lit(1)
    ).rows
    return ranked.withColumn(
        "file_seq", seq_offset + F.col("file_seq") * _RECORDS_PER_FILE
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per ``record`` after the header, with its raw ``fields``.

    Splitting is cheap but parsing is expensive, so records are rebalanced between the two steps.
    This prevents a very large file from causing a straggler task.
    """
    records = files.select(
        "*", F.posexplode(split_csv_records(F.col("file_text"))).alias("at", "record")
    )
    rebalanced = records.drop("file_text").hint("rebalance", "record")
    record_cols = {"record_no": F.col("at") + 1, "fields": csv_fields(F.col("record"))}
    return rebalanced.withColumns(record_cols).drop("at")


def align_records(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per record, with each field as a string under its standard name.

    Fields are resolved by name against each file's header; missing or empty ones are null. Rows
    also include the file's metadata columns, a 1-based ``record_no``, the raw ``record``, and a
    ``malformed`` flag that is set when the field count differs from the header's.
    """
    with_header = files.withColumn("header", csv_header(F.col("file_text")))
    metadata_cols = [name for name in files.columns if name != "file_text"]
    with_positions = with_header.select(
        *metadata_cols,
        "file_text",
        F.array_size("header").alias("width"),
        *[_header_position(field).alias(field.standard) for field in fields],
    )
    return split_records(with_positions).select(
        *metadata_cols,
        "record_no",
        "record",
        (F.array_size("fields") != F.col("width")).alias("malformed"),
        *[
            empty_to_null(csv_unquote(F.try_element_at("fields", name))).alias(name)
            for name in (field.standard for field in fields)
        ],
    )


def cast_fields(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast aligned fields to their declared types. Values that fail to parse become null."""
    return records.withColumns(
        {
            field.standard: parse_strict(F.col(field.standard), field.data_type)
            for field in fields
        }
    )


def classify_records(
    records: DataFrame, reject_rules: Mapping[str, Column]
) -> DataFrame:
    """Set ``section`` to ``malformed``, the first matching reject rule, or else the main section.

    Expects aligned records. The raw ``record`` text is retained only for rejected ones.
    """
    rules = {"malformed": F.col("malformed"), **reject_rules}
    section = F.coalesce(
        *[F.when(condition, reason) for reason, condition in rules.items()], F.lit(ROWS)
    )
    classified = records.withColumn(SECTION, section)
    return classified.withColumn(
        "record", F.when(F.col(SECTION) != ROWS, F.col("record"))
    )


def load_records(
    files: DataFrame, feed: Feed, path: str, **reject_rules: Column
) -> StoredTable:
    """Load a feed's valid records into a typed table and quarantine the rest in the same write.

    A record is quarantined as ``malformed``, or else under the name of the first of the
    ``reject_rules`` that matches its fields before casting. Each reject reason is a section of the
    table, where rows retain their file path and original text.
    """
    records = align_records(filter_feed_files(files, feed), feed.sent_fields)
    classified = classify_records(records, reject_rules).withColumn(
        "process_date", folder_date()
    )
    columns_ddl = as_ddl(
        {field.standard: field.data_type for field in feed.sent_fields}
    )
    schema = f"file_path string, process_date date, {columns_ddl}, record string"
    table = StoredTable(files.sparkSession, path, schema)
    table.publish(
        cast_fields(classified, feed.sent_fields), replace=table.data_sections()
    )
    return table


def _header_position(field: Field) -> Column:
    """Return the field's first 1-based position in the header, or null if it is missing."""
    positions = [
        F.nullif(F.array_position("header", name), F.lit(0)) for name in field.spellings
    ]
    return F.array_min(F.array(*positions)).cast("int")
