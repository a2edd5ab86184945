"""Packing tokenized documents into training sequences with best-fit decreasing bin packing.

Documents are split only if they exceed the context window (Ding et al., 2024). Each task packs its
own partition in bounded-size pools, so neither text nor tokens are shuffled.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import iter_text_chunks
from tillhouse.llm.frames import select_id_and_text, read_table
from tillhouse.llm.tokenizing import (
    TOKEN_DTYPE,
    DocumentEncoder,
    Vocabulary,
    token_ids_to_bytes,
)

SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_ID_BYTES = TOKEN_DTYPE.itemsize
_SEQUENCES_PER_TASK = 1 << 32
_TOKENS_PER_BATCH = 1 << 20


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class WindowCapacityTree:
    """A segment tree of open windows, with one leaf per remaining capacity.

    Each node stores the maximum remaining capacity of any window in its subtree.
    """

    def __init__(self, window_size: int) -> None:
        self._leaves = 1 << window_size.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._numbers: dict[int, list[int]] = defaultdict(list)

    def put(self, window_id: int, capacity: int) -> None:
        """Insert a window, keyed by its remaining capacity."""
        self._numbers[capacity].append(window_id)
        self._refresh(capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``size``; return its id and capacity, or ``None``."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= size else 2 * node + 1
        capacity = node - self._leaves
        window_id = self._numbers[capacity].pop()
        self._refresh(capacity)
        return window_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._greatest[node] = capacity if self._numbers[capacity] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], window_size: int) -> list[list[int]]:
    """Pack items into windows and return the item indices assigned to each window.

    Sizes must be between 1 and ``window_size``. Ties keep their input order.
    """
    windows: list[list[int]] = []
    open_windows = WindowCapacityTree(window_size)
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        window_id, capacity = open_windows.take_tightest(sizes[index]) or (
            len(windows),
            window_size,
        )
        if window_id == len(windows):
            windows.append([])
        windows[window_id].append(index)
        open_windows.put(window_id, capacity - sizes[index])
    return windows


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window_size: int = 2048,
    pad_id: int = 0,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Pack documents into one row per training sequence, with its ``token_ids`` and ``pieces``.

    Every token belongs to exactly one piece. Sequences are padded to ``window_size`` unless their
    length is a power of two, which is already a valid batch shape. Each task buffers about
    ``pool_tokens`` tokens at a time. Sequence ids are not consecutive, and output is deterministic
    across task retries.

    Null or empty text yields only the end token. Every row is packed, even with a null or duplicate
    id. Other columns are ignored, and empty input produces no sequences.
    """
    if window_size < 1:
        raise ValueError("The window must hold at least one token")
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_into_pieces(batches, DocumentEncoder(vocabulary), window_size)
        windows = (
            [pool[index] for index in indices]
            for pool in _iter_pools(pieces, pool_tokens)
            for indices in best_fit_decreasing(
                [piece.length for piece in pool], window_size
            )
        )
        indexed = enumerate(
            windows, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        )
        rows = (
            _build_sequence(sequence_id, window, window_size, pad_id)
            for sequence_id, window in indexed
        )
        while batch := list(islice(rows, 1 + _TOKENS_PER_BATCH // window_size)):
            yield pa.RecordBatch.from_pylist(batch, schema)

    return (
        select_id_and_text(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, SEQUENCES_SCHEMA)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its source span, sequence offset, token ids and checksum."""
    start_byte = F.col("offset") * _ID_BYTES + 1
    n_bytes = F.col("length") * _ID_BYTES
    ids = F.col("token_ids").substr(start_byte.cast("int"), n_bytes.cast("int"))
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("token_ids"),
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the uncased BPE vocabulary used for training, by default from ``TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary.from_file(path, end_id=1, by_word=True)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the placement of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return explode_sequence_pieces(pack_sequences(docs, load_vocabulary())).drop(
        "token_ids"
    )


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, window_size: int
) -> Iterator[_Piece]:
    """Tokenize each document and split it into window-sized pieces plus any remainder."""
    for chunk in iter_text_chunks(batches):
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            n_tokens = len(ids) // _ID_BYTES
            for start in range(0, n_tokens, window_size):
                piece_bytes = ids[start * _ID_BYTES : (start + window_size) * _ID_BYTES]
                yield _Piece(
                    doc_id,
                    start,
                    min(window_size, n_tokens - start),
                    n_tokens,
                    piece_bytes,
                )


def _iter_pools(pieces: Iterable[_Piece], pool_tokens: int) -> Iterator[list[_Piece]]:
    pool, buffered_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        buffered_tokens += piece.length
        if buffered_tokens >= pool_tokens:
            yield pool
            pool, buffered_tokens = [], 0
    yield pool


def _build_sequence(
    sequence_id: int, pieces: list[_Piece], window_size: int, pad_id: int
) -> dict:
    placements, length = [], 0
    for piece in pieces:
        placements.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, length)
        )
        length += piece.length
    padding = 0 if length.bit_count() == 1 else window_size - length
    ids = (
        b"".join(piece.ids for piece in pieces) + token_ids_to_bytes([pad_id]) * padding
    )
    return {
        "sequence_id": sequence_id,
        "n_tokens": length,
        "token_ids": ids,
        "pieces": placements,
    }
