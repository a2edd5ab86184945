"""Test that packing keeps all tokens, splits only oversized documents and adds little padding."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import DOCS_SCHEMA, make_corpus, read_sample_rows, words
from tests.support.rows import table, values
from tillhouse.llm import packing
from tillhouse.llm.tokenizing import DocumentEncoder, Vocabulary, token_ids_to_bytes

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\xa0\u0301\u030cΣİéJa7!.,",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return packing.load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary) -> DocumentEncoder:
    return DocumentEncoder(vocabulary)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@given(st.lists(st.integers(1, 12), max_size=60))
def test_best_fit_decreasing_matches_linear_search(sizes):
    free_space = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (remaining for remaining in free_space if remaining >= size), default=12
        )
        if best_fit < 12:
            free_space.remove(best_fit)
        free_space.append(best_fit - size)
    windows = packing.best_fit_decreasing(sizes, 12)
    assert sorted(index for window in windows for index in window) == list(
        range(len(sizes))
    )
    assert sorted(
        12 - sum(sizes[index] for index in window) for window in windows
    ) == sorted(free_space)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    expected = [token_ids_to_bytes(plain_ids(text)) for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())) == expected


def test_documents_can_be_reconstructed_from_sequences(spark, vocabulary, plain_ids):
    texts = [
        None,
        "",
        " \n",
        words("long", 5_000),
        *[words("w", size) for size in range(30)],
    ]
    docs = make_corpus(spark, texts)
    sequences = packing.pack_sequences(docs, vocabulary, 24, pad_id=7, pool_tokens=99)
    pieces_by_doc = defaultdict(dict)
    for row in sequences.collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == (row.n_tokens if row.n_tokens in (1, 2, 4, 8, 16) else 24)
        assert set(ids[row.n_tokens :]) <= {7}
        for piece in row.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, ids in enumerate(map(plain_ids, texts)):
        assert pieces_by_doc[doc_id] == {
            start: ids[start : start + 24] for start in range(0, len(ids), 24)
        }


def test_sample_corpus_packs_all_tokens_with_little_padding(
    spark, corpus_dir, plain_ids
):
    ids_by_doc = {
        row["doc_id"]: plain_ids(row["text"])
        for row in read_sample_rows(corpus_dir, "documents")
    }
    seq_lengths = defaultdict(int)
    for piece in packing.packed_documents(spark, corpus_dir).collect():
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.offset, piece.doc_tokens) == (
            seq_lengths[piece.sequence_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_to_bytes(token_ids[piece.start :][: piece.length])
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 2048
    assert (
        sum(seq_lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 2048 * len(seq_lengths)
    )


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces,\nand a line."
    row = packing.pack_sequences(
        make_corpus(spark, [text]), Vocabulary.from_file(path, 50256)
    ).first()
    ids = np.frombuffer(row.token_ids, "<u4")[: row.n_tokens].tolist()
    assert ids == [*Tokenizer.from_file(str(path)).encode(text).ids, 50256]


def test_packing_is_independent_of_row_order_within_partition(spark, vocabulary):
    rows = [(doc_id, words("w", doc_id % 4)) for doc_id in range(20)]
    packed = [
        packing.pack_sequences(
            table(spark, DOCS_SCHEMA, ordered_rows).coalesce(1), vocabulary, 16
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    ]
    assert packed[0] == packed[1]


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary):
    docs = table(
        spark,
        f"{DOCS_SCHEMA}, pieces int, offset int",
        [(1, "a"), (1, "a"), (None, None)],
    )
    pieces = packing.explode_sequence_pieces(packing.pack_sequences(docs, vocabulary))
    assert values(pieces, "doc_id", "length") == [(1, 2), (1, 2), (None, 1)]
    assert packing.pack_sequences(docs.limit(0), vocabulary).count() == 0
