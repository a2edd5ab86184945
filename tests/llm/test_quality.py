"""Test the co-trained classifiers' held-out accuracy and exchange of pseudo-labels."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCS_SCHEMA, words
from tests.support.rows import table, values
from tillhouse.llm import quality
from tillhouse.llm.frames import read_table
from tillhouse.llm.quality import CoTrainingConfig

PAGES_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_rejects_held_out_low_quality_and_toxic_docs_and_keeps_clean_docs(
    spark, sample_dir
):
    data_dir = str(sample_dir / "sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    classified_df = quality.classify_quality(
        docs.repartition(4), labels.filter(~is_held_out)
    )
    label_groups = classified_df.join(labels.filter(is_held_out), "doc_id").groupBy(
        "quality", "toxic"
    )
    keep_rates = {
        row[:2]: row[2] for row in values(label_groups.agg(F.expr("avg(int(keep))")))
    }
    assert keep_rates[1, 0] > 0.99
    assert keep_rates[0, 0] < 0.03
    assert keep_rates[1, 1] < 0.15


@pytest.mark.parametrize(("exchanges", "learnt"), [(0, False), (1, True)])
def test_co_training_learns_unlabelled_pattern_from_pseudo_labels(
    spark, exchanges, learnt
):
    # Synthetic test data: a spam source whose second keyword appears only in unlabelled pages.
    rng = random.Random(0)
    page_specs = [("fine", "press")] * 100 + [("sale", "spam")] * 100
    page_specs += (
        [("fine", "press")] * 50 + [("deal", "spam")] * 100 + [("deal", "unheard of")]
    )
    texts = [f"{word} {rng.randrange(10**5, 10**6)}" for word, _ in page_specs]
    rows = [
        (doc_id, texts[doc_id], "en", source)
        for doc_id, (_, source) in enumerate(page_specs)
    ]
    docs = table(spark, PAGES_SCHEMA, rows)
    labels = table(spark, LABELS_SCHEMA, [(n, int(n < 100)) for n in range(200)])
    config = CoTrainingConfig(exchanges=exchanges, confidence=0.9)
    model = quality.co_train(docs, labels, ["quality"], config)
    scored_df = quality.with_scores(docs.filter("source = 'unheard of'"), model, config)
    assert (model["quality"].n_pseudo_labels > 0) == learnt
    assert (scored_df.first().quality_score < 0.1) == learnt


def test_preserves_all_rows_when_no_labels_are_usable(spark):
    rows = [(1, ""), (1, ""), (2, words("w", 300_000), "en", "a", 5, 6), (None, None)]
    docs = table(spark, f"{PAGES_SCHEMA}, quality_score int, _scores int", rows)
    labels = table(spark, LABELS_SCHEMA, [(1, None, None), (99, 0, 1), (None, 0, 1)])
    config = CoTrainingConfig(exchanges=1)
    assert values(quality.remove_rejected(docs, labels, config)) == values(docs)
    assert quality.classify_quality(docs.limit(0), labels, config).count() == 0
