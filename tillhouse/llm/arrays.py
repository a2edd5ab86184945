"""Vectorized Arrow and NumPy helpers for processing text within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
END_TOKEN = b""


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices of whole texts, each at most ``CHUNK_BYTES`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts, _ = runs(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by ``text`` size to bound a task's working memory."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a ``bytes`` object, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and the count per text.

    Each text ends with ``END_TOKEN``, which is included in its count. Null yields only that token.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return words.flatten().cast(pa.binary()), pc.list_value_length(words).to_numpy()


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    hashes = [
        xxhash.xxh3_64_intdigest(value, seed) for value in as_bytes(encoded.dictionary)
    ]
    return np.array(hashes, np.uint64)[encoded.indices.to_numpy()]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(_differs_from_previous(values))
    return starts, np.diff(starts, append=len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique`` for widely spread integers."""
    sorted_values = np.sort(values)
    return sorted_values[_differs_from_previous(sorted_values)]


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in a sorted array, or the array's length if it isn't found."""
    indices = sorted_array.searchsorted(values)
    return np.where(
        np.append(sorted_array, 0)[indices] == values, indices, len(sorted_array)
    )


def isin_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Check whether each value is in a sorted array, without sorting the values as ``np.isin`` does."""
    return find_sorted_indices(sorted_array, values) < len(sorted_array)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs
