"""Sparse document-by-n-gram incidence matrix, pruned for a similarity threshold.

Most n-grams occur in only one document and contribute to no overlap. The matrix is shuffled once
by column block to find and drop them, and the remaining entries are shuffled once by row block.
Entries are shuffled as tiles: a tile is one row of arrays holding all the entries that a few
megabytes of text contribute to a block.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.runtime.session import shuffle_partitions

_PROFILE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, repeats array<bigint>"
)
_ENTRIES_SCHEMA = "block bigint, owners array<bigint>, shingles array<bigint>"
_COUNTED_ENTRIES_SCHEMA = f"{_ENTRIES_SCHEMA}, counts array<bigint>"
_SIZES_SCHEMA = "block bigint, ids array<bigint>, sizes array<bigint>"
_ROWS_SCHEMA = "doc_id bigint, n_shingles bigint, shared array<bigint>"
_MAX_HOT_SHINGLES = 1 << 20
# Filter each block in this many slices to keep temporary arrays small relative to the block.
_NUM_SLICES = 8


class _Counts(NamedTuple):
    """Lookup table of occurrence counts, sorted by shingle."""

    shingles: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_repeats(cls, shingles: np.ndarray) -> "_Counts":
        """Count the shingles that occur more than once."""
        sorted_shingles = np.sort(shingles)
        duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        starts, lengths = arrays.runs(duplicates)
        return cls(duplicates[starts], lengths + 1)

    def count_of(self, shingles: np.ndarray) -> np.ndarray:
        """Look up each shingle's count, returning 0 if it isn't in the table."""
        return np.append(self.counts, 0)[
            arrays.find_sorted_indices(self.shingles, shingles)
        ]


def compute_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams as sorted 64-bit hashes.

    A text with at least one but fewer than ``n`` words yields a single shingle.
    """
    words, counts = arrays.split_words(pc.ascii_lower(texts))
    hashes = np.concatenate([arrays.hash_strings(words), np.zeros(n, np.uint64)]).view(
        np.int64
    )
    factors = (arrays.hash_strings(pa.array(map(str, range(n)))) | 1).view(np.int64)
    ngram_hashes = sum(
        factor * hashes[offset : offset + len(words)]
        for offset, factor in enumerate(factors)
    )
    shingle_sets = []
    for start, stop in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        word_hashes = hashes[start : stop - 1]
        if len(word_hashes) >= n:
            shingle_sets.append(arrays.sorted_distinct(ngram_hashes[start : stop - n]))
        else:
            shingle_sets.append(
                np.cumsum(word_hashes * factors[: len(word_hashes)])[-1:]
            )
    return shingle_sets


def profile_documents(docs: DataFrame, n: int) -> DataFrame:
    """Compute each document's ``n_shingles`` and shingle set ``fingerprint`` (null if empty).

    ``repeats`` holds the shingles shared with other documents in the same chunk. Shingles that are
    frequent in the corpus appear there often, while the long tail of rare shingles doesn't.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            shingle_sets = compute_shingle_sets(chunk["text"], n)
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            shingles = np.concatenate(shingle_sets)
            is_repeated = _Counts.of_repeats(shingles).count_of(shingles) > 0
            repeats_per_doc = np.diff(
                arrays.lengths_to_offsets(is_repeated)[arrays.lengths_to_offsets(sizes)]
            )
            fingerprints = [
                xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
                for shingle_set in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "repeats": arrays.to_list_array(
                        shingles[is_repeated], repeats_per_doc
                    ),
                }
            )

    return docs.mapInArrow(profile_batches, _PROFILE_SCHEMA)


def find_shared_shingles(
    docs: DataFrame,
    profiles: DataFrame,
    target_profiles: DataFrame,
    n: int,
    threshold: Fraction,
    block_entries: int,
) -> DataFrame:
    """For each of ``target_profiles``, return the shingles ``shared`` with any other document.

    Shingles are sorted rarest first, in the same global order for all rows. Documents whose shared
    fraction of shingles is below ``threshold`` can't match any other document and are dropped.
    """
    spark = docs.sparkSession
    n_entries = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    n_blocks = max(shuffle_partitions(spark), n_entries // block_entries + 1)
    hot = _find_hot_shingles(profiles, n_entries)

    def partition_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            shingle_sets = compute_shingle_sets(chunk["text"], n)
            shingles = np.concatenate(shingle_sets)
            owners = np.repeat(
                chunk["doc_id"].to_numpy(),
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            salts = np.where(hot.count_of(shingles) > 0, owners, 0)
            yield _pack_tiles(
                _hash_to_block(shingles + salts, n_blocks),
                owners=owners,
                shingles=shingles,
            )

    def partition_shared_by_doc(tiles: pa.Table) -> pa.Table:
        owners, shingles, counts = _find_shared_entries(*_unpack_tiles(tiles), hot)
        block_ids = _hash_to_block(owners, n_blocks)
        return pa.table(
            _pack_tiles(block_ids, owners=owners, shingles=shingles, counts=counts)
        )

    def partition_sizes_by_doc(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = (column.to_numpy() for column in batch.columns)
            yield _pack_tiles(_hash_to_block(ids, n_blocks), ids=ids, sizes=sizes)

    def assemble_block(size_tiles: pa.Table, entry_tiles: pa.Table) -> pa.Table:
        return _assemble_rows(size_tiles, entry_tiles, threshold)

    column_blocks = docs.mapInArrow(partition_by_shingle, _ENTRIES_SCHEMA).groupBy(
        "block"
    )
    shared_blocks = column_blocks.applyInArrow(
        partition_shared_by_doc, _COUNTED_ENTRIES_SCHEMA
    ).groupBy("block")
    size_blocks = (
        target_profiles.select("doc_id", "n_shingles")
        .mapInArrow(partition_sizes_by_doc, _SIZES_SCHEMA)
        .groupBy("block")
    )
    return size_blocks.cogroup(shared_blocks).applyInArrow(assemble_block, _ROWS_SCHEMA)


def _find_hot_shingles(profiles: DataFrame, n_entries: int) -> _Counts:
    """Find shingles with over ``1 / _MAX_HOT_SHINGLES`` of all entries, which bounds their number."""
    counts = (
        profiles.select(F.explode("repeats").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot = (
        counts.filter(F.col("count") > n_entries / _MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return _Counts(hot["shingle"].to_numpy(), hot["count"].to_numpy())


def _find_shared_entries(
    owners: np.ndarray, shingles: np.ndarray, hot: _Counts
) -> np.ndarray:
    """Return a block's entries for shared shingles, with a count that is consistent per shingle.

    Hot shingles are salted across all blocks, so they use the precomputed count sent to every task.
    """
    local_counts = _Counts.of_repeats(shingles)
    shared_entries = []
    for id_slice, shingle_slice in zip(
        np.array_split(owners, _NUM_SLICES), np.array_split(shingles, _NUM_SLICES)
    ):
        counts = hot.count_of(shingle_slice)
        counts = np.where(counts > 0, counts, local_counts.count_of(shingle_slice))
        shared_entries.append(
            np.stack([id_slice, shingle_slice, counts])[:, counts > 0]
        )
    return np.hstack(shared_entries)


def _assemble_rows(
    size_tiles: pa.Table, entry_tiles: pa.Table, threshold: Fraction
) -> pa.Table:
    ids, sizes = _unpack_tiles(size_tiles)
    owners, shingles, counts = _unpack_tiles(entry_tiles)
    order = np.argsort(owners)
    starts, stops = (
        owners.searchsorted(ids, side, order) for side in ("left", "right")
    )
    is_candidate = (
        stops - starts
    ) * threshold.denominator >= sizes * threshold.numerator
    indices_per_doc = (
        order[start:stop]
        for start, stop in zip(starts[is_candidate], stops[is_candidate])
    )
    shared = [
        shingles[indices][np.lexsort((shingles[indices], counts[indices]))]
        for indices in indices_per_doc
    ]
    shared_array = pa.array(shared, pa.list_(pa.int64()))
    return pa.table(
        {
            "doc_id": ids[is_candidate],
            "n_shingles": sizes[is_candidate],
            "shared": shared_array,
        }
    )


def _hash_to_block(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    """Assign keys to blocks with Fibonacci hashing, which avoids skew on regularly spaced ids."""
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32
    return (hashes * np.uint64(n_blocks) >> 32).view(np.int64)


def _pack_tiles(block_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group entries into one row per block, with an array of values for each column.

    The sort is stable, so each document's id forms a run that compresses well in the shuffle.
    """
    sort_keys = np.sort(block_ids << 32 | np.arange(len(block_ids)))
    block_ids = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    starts, lengths = arrays.runs(block_ids)
    list_columns = {
        name: arrays.to_list_array(values[order], lengths)
        for name, values in columns.items()
    }
    return pa.record_batch({"block": block_ids[starts], **list_columns})


def _unpack_tiles(tiles: pa.Table) -> list[np.ndarray]:
    """Flatten tiles into one NumPy array per column, excluding ``block``."""
    return [
        pc.list_flatten(column).to_numpy()
        for column in tiles.drop_columns("block").columns
    ]
