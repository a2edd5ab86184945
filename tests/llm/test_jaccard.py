"""Test that the blocked Jaccard join finds the same pairs and clusters as brute force."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import DOCS_SCHEMA, make_corpus, read_sample_rows, words
from tests.support.rows import table, values
from tillhouse.llm import incidence, jaccard
from tillhouse.llm.jaccard import SimilarityConfig

SMALL_BLOCK_CONFIG = SimilarityConfig(
    n=2, threshold=Fraction(7, 10), block_entries=500, block_rows=3
)


def shingles(text: str | None, n: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + n]) for i in range(max(bool(tokens), len(tokens) - n + 1))
    )


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: Fraction
) -> list[tuple[int, int, int]]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n and n >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]


def brute_force_clusters(
    texts: dict[int, str | None], config: SimilarityConfig
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, config.n) for doc_id, text in texts.items()}
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, config.threshold):
        low, high = sorted((cluster_ids[a], cluster_ids[b]))
        cluster_ids = {
            doc_id: low if root == high else root
            for doc_id, root in cluster_ids.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_ids[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


@pytest.fixture(scope="module")
def drifting_texts() -> list[str]:
    """Texts generated by repeated random edits, so many pairs are near the similarity threshold."""
    rng = random.Random(3)
    texts = [words("w", 24, start).split() for start in (0, 8, 40)]
    for _ in range(250):
        tokens = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randrange(3)] = [f"w{rng.randrange(12)}"]
        texts.append(tokens)
    rng.shuffle(texts)
    return [" ".join(tokens) for tokens in texts]


def test_clusters_match_brute_force_with_small_blocks(
    spread_spark, drifting_texts, monkeypatch
):
    monkeypatch.setattr(incidence, "_MAX_HOT_SHINGLES", 100)
    clusters = jaccard.cluster_similar_documents(
        make_corpus(spread_spark, drifting_texts), SMALL_BLOCK_CONFIG
    )
    expected = brute_force_clusters(dict(enumerate(drifting_texts)), SMALL_BLOCK_CONFIG)
    assert 3 < len({root for _, _, root in expected}) < 150
    assert values(clusters.drop("copy_of")) == expected


def test_pairs_match_brute_force_over_distinct_shingle_sets(spark, drifting_texts):
    first_ids = {
        shingles(text, 2): doc_id
        for doc_id, text in reversed([*enumerate(drifting_texts)])
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in first_ids.items()},
        SMALL_BLOCK_CONFIG.threshold,
    )
    pairs = jaccard.find_similar_pairs(
        make_corpus(spark, drifting_texts), SMALL_BLOCK_CONFIG._replace(block_rows=9)
    )
    assert values(pairs.drop("jaccard")) == expected


def test_sample_corpus_matches_brute_force(spark, small_corpus_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(small_corpus_dir, "documents")
    }
    clusters = jaccard.near_duplicate_classes(spark, small_corpus_dir)
    assert values(clusters.drop("copy_of")) == brute_force_clusters(
        texts, SimilarityConfig()
    )


def test_deduplication_handles_threshold_boundary_and_edge_cases(spark):
    retained_rows = [
        (1, None),
        (2, " "),
        (3, " "),
        (4, "Two words"),
        (5, "two words more"),
    ]
    retained_rows += [
        (6, words("a", 7)),
        (7, words("b", 6)),
        (8, words("b", 7)),
        (9, words("c", 50_000)),
    ]
    dropped_rows = [
        (10, "two\x0bWORDS"),
        (11, words("a", 8)),
        (12, words("c", 50_000, first=7_000)),
    ]
    dropped_rows += [(4, "Two words"), (5, "a lesser text"), (None, "no id")]
    docs = table(
        spark,
        f"{DOCS_SCHEMA}, component_id int, pivot int",
        retained_rows + dropped_rows,
    )
    assert values(jaccard.remove_near_duplicates(docs)) == [
        (*row, None, None) for row in retained_rows
    ]


def test_spanning_edges_are_independent_of_row_order():
    rows = [
        dict(doc_id=n, node=n, n_shingles=8, shared=[*range(n, n + 8)])
        for n in (1, 2, 3, 9)
    ]
    for ordered_rows in (rows, rows[::-1]):
        edges = jaccard._find_spanning_edges(
            Fraction(3, 4), pa.Table.from_pylist(ordered_rows)
        )
        assert edges.to_pydict() == {"node": [2, 3], "other": [1, 1]}


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_similar_documents(make_corpus(spark, [])).count() == 0
