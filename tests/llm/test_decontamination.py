"""Test that benchmark matching ignores case and punctuation and reports original text offsets."""

import pytest

from tests.llm.corpora import DOCS_SCHEMA, index_by_id, make_corpus, words
from tests.support.compare import assert_matches_sql
from tests.support.rows import table, values
from tillhouse.llm.decontamination import (
    benchmark_contamination,
    find_contamination,
    remove_contaminated,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    result = benchmark_contamination(spark, corpus_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_matches_sql(result, benchmark_contamination, corpus_dir)


@pytest.mark.parametrize("max_states", [1_000, 25], ids=["one automaton", "several"])
def test_span_offsets_refer_to_original_text(spark, max_states):
    # The questions and answers are synthetic.
    rows = [
        (2, "one two three four", "Très bien"),
        (10, "three four five", None),
        (3, "?!", ""),
    ]
    benchmark = table(spark, "item_id bigint, question string, answer string", rows)
    contaminated_text = "é😀: ONE, two...\nThree-four five six; très  bien!"
    texts = [contaminated_text, "one two threes", "TRÈS bien", None]
    result_df = find_contamination(
        make_corpus(spark, texts), benchmark, ["question", "answer"], 3, max_states
    )
    rows_by_id = index_by_id(result_df)
    assert [texts[0][span.start : span.end] for span in rows_by_id[0].spans] == [
        "ONE, two...\nThree-four five",
        "très  bien",
    ]
    assert [
        (row.n_words, row.n_hit, row.item_ids) for _, row in sorted(rows_by_id.items())
    ] == [
        (9, 7, ["10", "2"]),
        (3, 0, []),
        (2, 0, []),
        (0, 0, []),
    ]


def test_matches_ten_words_but_not_nine_at_end_of_long_text(spark):
    benchmark = table(
        spark, ITEMS_SCHEMA, [(None, words("q", 30)), (None, words("q", 30))]
    )
    texts = [f"{words('w', 100_000)} {words('q', size, first=7)}" for size in (10, 9)]
    result_df = find_contamination(make_corpus(spark, texts), benchmark)
    assert values(result_df, "doc_id", "n_hit", "item_ids") == [
        (0, 10, [""]),
        (1, 0, []),
    ]


def test_removal_scans_once_and_preserves_uncontaminated_rows(spark):
    rows = [
        (1, "leak", 1, 2),
        (2, "fine", 3, 4),
        (2, "fine", 3, 4),
        (None, None, None, None),
    ]
    docs = table(spark, f"{DOCS_SCHEMA}, spans int, row int", rows)
    benchmark = table(spark, ITEMS_SCHEMA, [(1, "Leak")])
    decontaminated_df = remove_contaminated(docs, benchmark)
    assert values(decontaminated_df) == rows[1:]
    plan = decontaminated_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert values(remove_contaminated(docs, benchmark.limit(0))) == rows
    assert find_contamination(docs.limit(0), benchmark).count() == 0
