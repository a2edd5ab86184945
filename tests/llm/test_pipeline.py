"""Test that each pipeline stage removes the documents it targets and retains clean documents."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import DOCS_SCHEMA
from tests.support.rows import arrow_table, values
from tillhouse.llm.frames import read_table
from tillhouse.llm.packing import load_vocabulary
from tillhouse.runtime.scratch import materialize

DOCUMENTS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint, n_dropped int, keep int"
FOOTER = "Shared footer of many pages."


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate a random sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubdklmnst", k=5)) for _ in range(n_words))


def write_corpus(root: str, texts: list[str | None], labels: list[tuple]) -> None:
    rows = [
        (n, text, "en", "web", len(text or ""), 7, 7) for n, text in enumerate(texts)
    ]
    tables = {
        "documents": arrow_table(DOCUMENTS_SCHEMA, rows + rows[:1]),
        "labels": arrow_table("doc_id bigint, quality int, toxic int", labels),
        "benchmark": arrow_table(
            "item_id bigint, text string", [(1, generate_text(999, 12))]
        ),
    }
    for name, rows in tables.items():
        pq.write_table(rows, f"{root}/{name}.parquet")


def test_each_stage_removes_expected_documents(spark, root):
    # Synthetic pages: clean, all-caps spam, toxic, duplicate, contaminated and footer-only.
    clean = [f"{generate_text(seed)}\n{FOOTER}" for seed in range(60)]
    spam = [generate_text(seed).upper().replace(" ", "!! ") for seed in range(60, 90)]
    toxic = [f"{generate_text(seed)} rude\n{FOOTER}" for seed in range(90, 120)]
    later_stage_cases = [
        clean[1],
        f"{generate_text(2)} extra",
        f"{generate_text(120)} {generate_text(999, 10)}",
        FOOTER,
    ]
    labels = [(n, int(not 60 <= n < 90), int(n >= 90)) for n in range(120) if n % 10]
    write_corpus(root, clean + spam + toxic + later_stage_cases, labels)

    docs = read_table(spark, root, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, root))
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            set(values(docs, "doc_id")) - set(values(output_df, "doc_id"))
        )
        docs = output_df
    assert removed_ids == [set(range(60, 120)), {123}, {120, 121}, {122}]
    assert values(docs) == [
        (n, generate_text(n), "en", "web", len(generate_text(n)), 7, 7)
        for n in range(60)
    ]

    tokenizer = Tokenizer.from_str(load_vocabulary().definition)
    pieces = values(corpus_pipeline.pack(spark, docs, root), "doc_id", "token_ids")
    expected = [[*tokenizer.encode(generate_text(n)).ids, 1] for n in range(60)]
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in pieces] == expected


@pytest.mark.parametrize(
    "texts", [[], [None, "", None]], ids=["no documents", "no text"]
)
def test_corpus_without_text_yields_one_eos_token_per_document(spark, root, texts):
    write_corpus(root, texts, labels=[])
    pieces = corpus_pipeline.run(spark, root)
    assert values(pieces, "doc_id", "length") == [
        (doc_id, 1) for doc_id in range(len(texts))
    ]
