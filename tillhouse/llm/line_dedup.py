"""Line-level deduplication to remove boilerplate such as menus, footers and licence notices.

Text is split on line feeds. Lines are compared by a normalised key: the line ASCII-lowercased and
stripped of leading and trailing ASCII whitespace. Keys are shuffled as 128-bit hashes.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import as_bytes, iter_text_chunks
from tillhouse.llm.frames import (
    limit_arrow_batch_size,
    let,
    read_table,
    with_struct_fields,
)
from tillhouse.llm.sorted_runs import SortedRuns
from tillhouse.operators.columns import unique_column_name
from tillhouse.operators.joins import join_skewed
from tillhouse.runtime.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_folder,
)
from tillhouse.runtime.session import shuffle_partitions

_LINES_SCHEMA = (
    "row_key string, position int, line_hash binary, first_in_document boolean"
)


class LineIndex:
    """A persistent, incremental index of the lines in a corpus, stored under ``root``.

    A line is frequent once its key, of at least ``min_length`` characters, has been seen in
    ``min_documents`` documents. Call :meth:`add` and then :meth:`clean` for each new batch. To keep
    only lines not seen in earlier batches, set ``min_documents`` to 1 and call :meth:`clean` first.

    Choose ``buckets`` based on the expected final size of the index. It defaults to the session's
    number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_documents: int = 10,
        min_length: int = 1,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        self._min_documents = min_documents
        self._min_length = min_length
        settings = {"min_documents": min_documents, "min_length": min_length}
        self.runs = SortedRuns(
            spark, root, buckets or shuffle_partitions(spark), fanout, settings
        )

    def add(self, batch_id: str, docs: DataFrame) -> None:
        """Add the line counts of a batch of documents to the index. Idempotent per ``batch_id``."""
        self.add_lines(batch_id, hashed_lines(docs, self._min_length))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove lines that are currently frequent in the index; see ``remove_repeated_lines``."""
        positions_df = self.locate_frequent(hashed_lines(docs, self._min_length))
        return _drop_lines(docs, materialize(positions_df))

    def add_lines(self, batch_id: str, lines: DataFrame) -> None:
        """Count a batch's ``hashed_lines``, anti-join with frequent lines, and append a new run.

        Lines that are already frequent need no further counting. The batch is pre-aggregated, so
        even a hot key is a single row in the merge join, and the runs are joined without a shuffle.
        """
        counts = lines.where("first_in_document").groupBy("line_hash").count()
        new_counts = counts.join(
            self._frequent().hint("merge"), "line_hash", "left_anti"
        )
        self.runs.add(batch_id, new_counts.withColumnRenamed("count", "n_docs"))

    def locate_frequent(self, lines: DataFrame) -> DataFrame:
        """Return the positions of frequent lines in ``hashed_lines``, grouped by ``row_key``."""
        matched_df = join_skewed(lines, self._frequent(), "line_hash", "left_semi")
        return matched_df.groupBy("row_key").agg(
            F.collect_set("position").alias("positions")
        )

    def _frequent(self) -> DataFrame:
        return (
            self.runs.totals()
            .where(F.col("n_docs") >= self._min_documents)
            .select("line_hash")
        )


def hashed_lines(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return the position and hash of lines whose key has at least ``min_length`` characters."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_LINES_SCHEMA)))

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = zip(chunk["row_key"].to_pylist(), as_bytes(chunk["text"]))
            rows = [
                (key, *line)
                for key, text in texts
                for line in _hash_text(text, min_length)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    keyed_df = docs.select(_row_key().alias("row_key"), F.col("text").cast("string"))
    return limit_arrow_batch_size(keyed_df).mapInArrow(hash_lines, _LINES_SCHEMA)


def remove_repeated_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1, batches: int = 4
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    The corpus is loaded into a temporary ``LineIndex`` in ``batches`` batches; the batch count does
    not affect the result. Each row is returned with its cleaned ``text``, original line count
    ``n_lines`` and ``n_dropped``. These overwrite columns of the same name; others pass through.

    Null or empty text counts as one empty line and is returned as an empty string. Every row counts
    as a document, even with a null or duplicate id. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession

    def find_frequent_lines() -> DataFrame:
        lines = materialize(hashed_lines(docs, min_length))
        index = LineIndex(
            spark, scratch_folder(spark, "lines"), min_documents, min_length
        )
        shard = F.pmod(F.xxhash64("row_key"), F.lit(batches))
        for batch_index in range(batches):
            index.add_lines(f"part-{batch_index}", lines.where(shard == batch_index))
        return index.locate_frequent(lines)

    return _drop_lines(docs, materialize_and_clean_up(spark, find_frequent_lines))


def strip_boilerplate(docs: DataFrame, **options) -> DataFrame:
    """Apply :func:`remove_repeated_lines` to ``text`` only, dropping rows that become blank."""
    aliases = [
        name if name in ("doc_id", "text") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    cleaned_df = remove_repeated_lines(docs.toDF(*aliases), **options)
    filtered_df = cleaned_df.where(
        F.col("text").rlike(r"\S") | (F.col("n_dropped") == 0)
    )
    return filtered_df.select(*aliases).toDF(*docs.columns)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and a cleaned-text hash."""
    cleaned_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def _row_key() -> Column:
    """Build a join key that tolerates null or duplicate ids and avoids skew from duplicate text."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def _hash_text(text: bytes, min_length: int) -> Iterator[tuple[int, bytes, bool]]:
    seen = set()
    for position, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ):
            line_hash = xxhash.xxh3_128_digest(key)
            yield position, line_hash, line_hash not in seen
            seen.add(line_hash)


def _drop_lines(docs: DataFrame, positions_df: DataFrame) -> DataFrame:
    key_col = unique_column_name("_row_key", docs)
    positions_col = unique_column_name("_positions", docs)
    joined_df = join_skewed(
        docs.withColumn(key_col, _row_key()),
        positions_df.toDF(key_col, positions_col),
        key_col,
        "left",
    )
    drop_positions = F.coalesce(positions_col, F.array().cast("array<int>"))

    def filter_lines(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        return F.struct(
            F.array_join(
                F.transform(keep_positions, lambda pos: lines[pos]), "\n"
            ).alias("text"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.size(drop_positions).cast("bigint").alias("n_dropped"),
        )

    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return with_struct_fields(joined_df, let(lines, filter_lines)).drop(
        key_col, positions_col
    )
