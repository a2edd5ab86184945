"""Crawl payload deduplication that replaces later captures with WARC revisit records.

Only headers are shuffled by payload digest. They are reduced to one original per digest before
the shuffle, and the join back splits skewed keys, such as the digest of an error page that makes
up a third of the crawl.
"""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.hashing import uuid5
from tillhouse.llm.frames import let, read_table
from tillhouse.llm.warc import RECORDS_SCHEMA, read_archives, write_archives
from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import join_skewed
from tillhouse.runtime.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_folder,
)

_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_BASE32_ALPHABET = string.digits + string.ascii_uppercase[:22]
_RFC_BASE32_ALPHABET = string.ascii_uppercase + "234567"


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``.

    ``captured_at`` must be in UTC. Null HTML becomes an empty payload and a null URL becomes
    ``about:blank``. Rows that match on all three columns produce duplicate records. Other columns
    are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        "page_id",
        F.lit("response").alias("record_type"),
        F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        let(F.sha1(payload), _hex_to_base32).alias("payload_digest"),
        F.length(payload).alias("payload_bytes"),
        F.format_string(_HTTP_HEADERS, F.length(payload)).alias("http_headers"),
        payload.alias("payload"),
    )
    record_uuid = uuid5(
        F.concat_ws(" ", "captured_at", "payload_digest", "page_id", "url")
    )
    record_id = F.format_string("<urn:uuid:%s>", record_uuid)
    return conform_to_schema(records.withColumn("record_id", record_id), RECORDS_SCHEMA)


def deduplicate_records(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Replace duplicate payloads of at least ``min_bytes`` with revisits of the original record.

    The original is the earliest response, with ties broken by lowest ``page_id`` and then
    ``record_id``. Existing revisits are updated to refer to it too, or left unchanged if no
    response has their payload. No rows are added or dropped, and empty input produces empty output.
    """
    records = conform_to_schema(records, RECORDS_SCHEMA)

    def find_duplicates() -> DataFrame:
        headers = materialize(records.drop("http_headers", "payload"))
        eligible = headers.filter("record_type = 'response'").filter(
            F.col("payload_bytes") >= min_bytes
        )
        originals = first_per_key(
            eligible, ["payload_digest"], ["captured_at", "page_id", "record_id"]
        )
        original = F.struct("record_id", "url", "captured_at").alias("original")
        joined = join_skewed(
            headers, originals.select("payload_digest", original), "payload_digest"
        )
        duplicates = joined.filter("record_id <> original.record_id")
        return duplicates.select("record_id", "payload_digest", "original").distinct()

    revisits = materialize_and_clean_up(records.sparkSession, find_duplicates)
    revisit_columns = {
        "record_type": F.lit("revisit"),
        "payload": F.lit(None),
        "refers_to_id": F.col("original.record_id"),
        "refers_to_url": F.col("original.url"),
        "refers_to_date": F.col("original.captured_at"),
    }
    is_unchanged = F.col("original").isNull()
    with_originals = join_skewed(
        records, revisits, ["record_id", "payload_digest"], "left"
    )
    updates = {
        name: F.when(is_unchanged, F.col(name)).otherwise(value)
        for name, value in revisit_columns.items()
    }
    return conform_to_schema(with_originals.withColumns(updates), RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its response's payload, size and ``page_id`` (as ``refers_to``).

    These columns are null if the referenced response is missing from ``records``.
    """
    records = conform_to_schema(records, RECORDS_SCHEMA)
    responses = records.filter("record_type = 'response'")
    originals = first_per_key(responses, ["record_id"], ["page_id"]).selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", "payload_bytes", "payload"
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload"
    )
    resolved = join_skewed(revisits, originals, "refers_to_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> DataFrame:
    """Copy a folder of archives to a new folder, deduplicating payloads."""
    return write_archives(
        deduplicate_records(read_archives(spark, source), min_bytes), target
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, and list the archived records."""
    folder = scratch_folder(spark, "archives")
    records = build_response_records(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    write_archives(deduplicate_records(records), folder)
    stored = resolve_revisits(materialize(read_archives(spark, folder, payloads=False)))
    return stored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to base32, 40 bits at a time."""
    parts = [
        F.lpad(F.conv(hex_digest.substr(pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    ]
    return F.translate(F.concat(*parts), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET)
