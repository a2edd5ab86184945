"""Test full and incremental removal of lines that are repeated across many documents."""

from pathlib import Path

import pytest

from tests.llm.corpora import DOCS_SCHEMA, make_corpus
from tests.support.compare import assert_matches_sql
from tests.support.rows import table, values
from tillhouse.llm.line_dedup import (
    LineIndex,
    deduplicated_lines,
    remove_repeated_lines,
)


def test_sample_corpus_matches_reference_sql(spread_spark, corpus_dir):
    result = deduplicated_lines(spread_spark, corpus_dir).toArrow()
    assert sum(result["n_dropped"].to_pylist()) > 0
    assert_matches_sql(result, deduplicated_lines, corpus_dir)


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace(spark):
    texts = [
        "Menu\nÉté\n\nown\nown",
        " \tMENU\x0b\r\nété\n\nab",
        "menu\xa0\nab\nmenu\n",
        None,
        "",
    ]
    cleaned_df = remove_repeated_lines(
        make_corpus(spark, texts), min_documents=2, min_length=3, batches=2
    )
    assert values(cleaned_df) == [
        (0, "Été\n\nown\nown", 5, 1),
        (1, "été\n\nab", 4, 1),
        (2, "menu\xa0\nab\n", 4, 1),
        (3, "", 1, 0),
        (4, "", 1, 0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "\n".join(f"x\nline {number}" for number in range(30_000))
    rows = [(1, "x\na", 5, 6, 7), (1, "b\nx"), (None, "y"), (None, "y"), (2, long_text)]
    docs = table(spark, f"{DOCS_SCHEMA}, n_lines int, _row_key int, _route int", rows)
    cleaned_df = remove_repeated_lines(docs, min_documents=2, batches=1)
    assert values(cleaned_df) == [
        (1, "a", 2, 6, 7, 1),
        (1, "b", 2, None, None, 1),
        (2, long_text.replace("x\n", ""), 60_000, None, None, 30_000),
        *[(None, "", 1, None, None, 1)] * 2,
    ]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_runs_are_compacted_by_level_and_persist_across_index_instances(spark, root):
    for batch_id in (0, 1, 2, 2):
        index = LineIndex(spark, root, min_documents=2, fanout=2, buckets=2)
        index.add(
            f"crawl-{batch_id}", make_corpus(spark, [f"footer\nstory {batch_id}"])
        )
    assert [len(level) for level in index.runs.manifest.levels] == [1, 1]
    assert len(list(Path(root).glob("level*"))) == 2
    totals = index.runs.totals()
    assert values(totals, "n_docs") == [1, 1, 1, 2]
    assert "Exchange" not in totals._jdf.queryExecution().executedPlan().toString()
    assert values(index.clean(make_corpus(spark, ["story 2\nFooter"])), "text") == [
        "story 2"
    ]
    with pytest.raises(ValueError, match="min_documents"):
        LineIndex(spark, root, min_documents=3)


def test_clean_before_add_keeps_only_unseen_lines(spark, root):
    index = LineIndex(spark, root, min_documents=1, fanout=2, buckets=2)
    cleaned_batches = []
    for text in ("a\nb", "b\nc"):
        cleaned_batches.append(index.clean(make_corpus(spark, [text])))
        index.add(text, make_corpus(spark, [text]))
    assert [values(batch, "text") for batch in cleaned_batches] == [["a\nb"], ["c"]]
