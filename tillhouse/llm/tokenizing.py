"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import END_TOKEN, as_bytes, lengths_to_offsets, split_words

TOKEN_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 700_000
_WORDS_PER_CALL = 256
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[.,;:!?#$%&*](?<=[a-z].)")
# UTF-8 lead bytes of combining accents, whose composition with a letter can depend on its case.
_ACCENT_LEAD_BYTES = (b"\xcc", b"\xcd")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id.

    Set ``by_word`` only for a tokenizer that lowercases, drops whitespace, splits punctuation
    from letters and passes plain words to its model unchanged. Each distinct word is then encoded
    once per task, which produces the same ids in a fraction of the time.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer definition on the driver. Executors don't need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class DocumentEncoder:
    """A per-task tokenizer with a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_only = Tokenizer(self._tokenizer.model)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._delicate = [
            *_ACCENT_LEAD_BYTES,
            *(token.content.encode().lower() for token in added_tokens),
        ]
        self._by_word = vocabulary.by_word
        self._end = token_ids_to_bytes([vocabulary.end_id])
        self._known = {END_TOKEN: self._end}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as ``TOKEN_DTYPE`` bytes ending in the end id. Nulls count as empty."""
        if self._by_word:
            return self._encode_by_word(texts)
        decoded = [text.decode(errors="replace") for text in as_bytes(texts)]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [token_ids_to_bytes(encoding.ids) + self._end for encoding in encodings]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        normalized = pa.array(map(self._simplified, as_bytes(texts)), pa.binary())
        words, counts = split_words(normalized.view(pa.string()))
        dict_encoded = words.dictionary_encode()
        distinct_words = as_bytes(dict_encoded.dictionary)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known = {END_TOKEN: self._end}
        uncached = [word for word in distinct_words if word not in self._known]
        self._learn(
            [word for word in uncached if _is_lowercase_alpha(word)], self._model_only
        )
        self._learn(
            [word for word in uncached if not _is_lowercase_alpha(word)],
            self._tokenizer,
        )
        ids = np.array([self._known[word] for word in distinct_words], object)[
            dict_encoded.indices.to_numpy()
        ]
        return [
            b"".join(ids[start:stop].tolist())
            for start, stop in pairwise(lengths_to_offsets(counts))
        ]

    def _simplified(self, text: bytes) -> bytes:
        """Lowercase and split off punctuation to reduce distinct words without changing the ids."""
        lowercased = text.lower()
        if any(substring in lowercased for substring in self._delicate):
            return text
        return _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", lowercased)

    def _learn(self, uncached: list[bytes], tokenizer: Tokenizer) -> None:
        for batch_start in range(0, len(uncached), _WORDS_PER_CALL):
            words = uncached[batch_start : batch_start + _WORDS_PER_CALL]
            decoded = [word.decode(errors="replace") for word in words]
            encoding = tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            ids = token_ids_to_bytes(encoding.ids)
            offsets = (
                np.searchsorted(encoding.word_ids, range(len(words) + 1))
                * TOKEN_DTYPE.itemsize
            )
            for word, (start, stop) in zip(words, pairwise(offsets.tolist())):
                self._known[word] = ids[start:stop]


def _is_lowercase_alpha(word: bytes) -> bool:
    return word.isalpha() and word.islower()


def token_ids_to_bytes(ids: list[int]) -> bytes:
    """Serialize ids as little-endian uint32, which a training loader can memory-map directly."""
    return np.array(ids, TOKEN_DTYPE).tobytes()
