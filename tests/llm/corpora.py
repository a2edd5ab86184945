"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support.rows import table

DOCS_SCHEMA = "doc_id bigint, text string"


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, DOCS_SCHEMA, list(enumerate(texts)))


def words(prefix: str, count: int, first: int = 0) -> str:
    """Return a string of numbered words, such as ``a0 a1 a2``."""
    return " ".join(f"{prefix}{number}" for number in range(first, first + count))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample corpus table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
