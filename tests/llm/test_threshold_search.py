"""Test that the threshold algorithm matches brute-force search and stops early when possible."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support.compare import assert_matches_sql
from tests.support.rows import values
from tillhouse.llm.__main__ import main
from tillhouse.llm.threshold_search import (
    SortedLists,
    nearest_embeddings,
    quantize,
    top_k,
)

SMALL_INTS = st.integers(-2, 2)


def test_cli_output_matches_reference_sql(spark, corpus_dir, root):
    main(["nearest_embeddings", "--data", corpus_dir, "--output", f"{root}/found"])
    result = spark.read.parquet(f"{root}/found").toArrow()
    assert len(result) == 50
    assert_matches_sql(result, nearest_embeddings, corpus_dir)


@given(
    arrays(int, (25, 2), elements=SMALL_INTS),
    arrays(int, 2, elements=SMALL_INTS),
    st.integers(1, 30),
)
def test_tie_breaking_matches_full_sort(vectors, query, k):
    indices, _ = SortedLists(vectors).top(query, k, np.arange(25) == 3)
    ranked = sorted(set(range(25)) - {3}, key=lambda i: (-vectors[i] @ query, i))
    assert indices.tolist() == ranked[:k]


def test_search_stops_early_on_low_dimensional_vectors():
    index = SortedLists(np.random.default_rng(0).normal(0, 100, (10_000, 3)).round())
    index.top(np.array([3.0, -2.0, 1.0]), 5, np.zeros(10_000, bool))
    assert index.scored < 2_500


def test_sharding_and_blocking_do_not_change_result(spread_spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (40, 3))
    vectors[::3] = vectors[0]
    schema = "vec_id long, vector array<int>"
    vectors_df = spread_spark.createDataFrame(enumerate(vectors.tolist()), schema)
    result_df = top_k(vectors_df, vectors_df, 4, shard_rows=9, block_rows=15)
    ranked = np.argsort(-vectors @ vectors.T, kind="stable")[:, :4]
    assert [vec_id for _, _, vec_id, _ in values(result_df)] == ranked.ravel().tolist()


def test_handles_edge_case_vectors_and_empty_input(spark):
    large_value = 2**30 + 1
    valid_vectors = [[large_value, 1.5], [large_value], [], [-0.5, 0.0, 7.0]]
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")]]
    rows = [*enumerate(valid_vectors + invalid_vectors), (3, [-9.0]), (None, [5.0])]
    float_rows = [
        (vec_id, vector and [x and float(x) for x in vector], 0)
        for vec_id, vector in rows
    ]
    embeddings = spark.createDataFrame(
        float_rows, "vec_id int, embedding array<double>, vector int"
    )
    vectors = quantize(embeddings, scale=1)
    result_df = top_k(vectors.filter("vec_id = 0"), vectors, 9, exclude_own_id=True)
    assert values(result_df) == [
        (0, 1, 1, large_value * large_value),
        (0, 2, 2, 0),
        (0, 3, 3, -large_value),
    ]
    assert top_k(vectors, vectors.limit(0), 1).count() == 0
    assert top_k(vectors.limit(0), vectors, 1).count() == 0
