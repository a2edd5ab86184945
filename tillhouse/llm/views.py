"""Two document views for classifiers, each a set of hashed binary features.

The content view is based on the document's words. The metadata view ignores them and uses page
attributes, such as source and language, along with page size and layout.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays

_ID_BITS = 32
_NUM_LEVELS = 20
_SENTENCE_PUNCTUATION = ".,;:'\"()-"
# Character classes whose relative frequencies describe a page's layout.
_CHARACTER_CLASSES = (
    "\n",
    " \t",
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION),
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)]
)


class Features(NamedTuple):
    """Sparse binary matrix: row ``rows[i]`` has feature ``ids[i]``. Pairs are unique and sorted."""

    n_rows: int
    rows: np.ndarray
    ids: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ChunkedArray) -> "Features":
        """Build features from per-row lists of ids. Inverse of :meth:`to_lists`."""
        lengths = pc.list_value_length(lists).to_numpy()
        rows = np.repeat(np.arange(len(lists), dtype=np.int32), lengths)
        return cls(len(lists), rows, pc.list_flatten(lists).to_numpy())

    def to_lists(self) -> pa.ListArray:
        """Return the list of feature ids for each row."""
        return arrays.to_list_array(
            self.ids, np.bincount(self.rows, minlength=self.n_rows)
        )


def extract_content_features(
    texts: pa.Array, selected_ids: np.ndarray | None = None
) -> Features:
    """Extract word, prefix, raw suffix and repetition features from each text.

    If ``selected_ids`` is given, it must be sorted, and word features not in it are skipped.
    """
    words, counts = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    doc_ids = np.repeat(np.arange(len(texts)), counts)
    codes = encoded.indices.to_numpy()
    _, rows, distinct_codes = _assemble_features(len(texts), [(doc_ids, codes)])
    lowercased = pc.ascii_lower(encoded.dictionary.view(pa.string()))
    normalized = pc.ascii_trim(lowercased, string.punctuation).view(pa.binary())
    suffixes = pc.binary_slice(pc.binary_reverse(encoded.dictionary), 0, 2)
    forms = normalized, pc.binary_slice(normalized, 0, 4), suffixes
    adjacent_repeats = np.bincount(
        doc_ids[1:][codes[1:] == codes[:-1]], minlength=len(texts)
    ) * (counts > 1)
    distinct_counts = np.bincount(rows, minlength=len(texts))
    parts = [
        _thermometer_encode(
            2
            * _log_scale_ratios(
                np.stack([adjacent_repeats, distinct_counts], axis=1), counts
            )
        )
    ]
    for seed, form in enumerate(forms):
        ids = arrays.hash_strings(form, seed).astype(np.int32)
        mask = (
            slice(None)
            if selected_ids is None
            else arrays.isin_sorted(selected_ids, ids)[distinct_codes]
        )
        parts.append((rows[mask], ids[distinct_codes[mask]]))
    return _assemble_features(len(texts), parts)


def extract_metadata_features(texts: pa.Array, attributes: pa.ListArray) -> Features:
    """Extract features from each page's hashed ``attributes``, size and character class ratios."""
    contents = [np.frombuffer(text, np.uint8) for text in arrays.as_bytes(texts)]
    histograms = np.array(
        [np.bincount(content, minlength=256) for content in contents], float
    )
    sizes = histograms.sum(axis=1)
    metrics = [
        2 * _log_scale_ratios(histograms @ _BYTE_CLASS_MASKS, sizes),
        np.log2(sizes[:, None] + 1),
    ]
    attribute_pairs = (
        pc.list_parent_indices(attributes).to_numpy(),
        attributes.flatten().to_numpy(),
    )
    return _assemble_features(
        len(texts), [_thermometer_encode(np.hstack(metrics)), attribute_pairs]
    )


def _log_scale_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Map ``counts / totals`` from [0, 1] to [0, 10] on a log scale."""
    return np.log2(1 + 1023 * counts / np.maximum(totals, 1)[:, None])


def _thermometer_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Emit one feature per integer level reached, so a linear model can learn thresholds."""
    level_mask = values[:, :, None] >= np.arange(1, _NUM_LEVELS + 1)
    return np.nonzero(level_mask.reshape(len(values), -1))


def _assemble_features(
    n_rows: int, parts: list[tuple[np.ndarray, np.ndarray]]
) -> Features:
    keys = [
        rows.astype(np.int64) << _ID_BITS | ids.astype(np.uint32) for rows, ids in parts
    ]
    pairs = arrays.sorted_distinct(np.concatenate(keys))
    return Features(n_rows, pairs >> _ID_BITS, pairs.astype(np.int32))
