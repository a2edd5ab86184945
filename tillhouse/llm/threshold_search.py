"""Exact top-k inner product search using the threshold algorithm (Fagin et al., 2001).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
sorts one shard by every dimension and scans those lists for each query in one block, emitting at
most k rows per query and shard. Vectors are integers, so scores, bounds and ties are exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import deduplicate_by_id, read_table

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_MAX_EXACT_DOUBLE_INT = 2**53


class SortedLists:
    """A vector index that holds row indices sorted in descending order by each dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._dimensions = np.arange(vectors.shape[1])
        descending = np.argsort(-vectors.T, axis=1)
        self._from_either_end = np.stack([descending, descending[:, ::-1]])
        self.scored = 0

    def top(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k row indices and scores, skipping ``excluded``. Lower indices win ties.

        Each list is scanned in the direction given by the sign of the query component, doubling
        the stride at each step. A vector is scored when first seen. The values at the current depth
        give an upper bound on unseen scores, so the scan stops once the k-th score exceeds it.
        """
        directions = (query < 0).astype(int)
        seen = excluded.copy()
        rows = np.empty(0, int)
        scores = np.empty(0, query.dtype)
        depth, stride = 0, k
        while not seen.all():
            scanned_rows = self._from_either_end[
                directions, self._dimensions, depth : depth + stride
            ]
            previously_seen = seen.copy()
            seen[scanned_rows] = True
            new_rows = np.flatnonzero(seen != previously_seen)
            self.scored += len(new_rows)
            new_scores = self._vectors.take(new_rows, axis=0) @ query
            rows, scores = _best(
                np.append(rows, new_rows), np.append(scores, new_scores), k
            )
            upper_bound = self._vectors[scanned_rows[:, -1], self._dimensions] @ query
            if len(rows) == k and scores[-1] > upper_bound:
                break
            depth, stride = depth + stride, 2 * stride
        return rows, scores


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` using floor(scale * component).

    Returns ``vec_id`` and ``vector``. Embeddings that are null, or contain a null or non-finite
    component, are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda value: F.abs(value) < float("inf"))
    vector = F.transform(components, lambda value: F.floor(value * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top-k matches: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by lowest id. If there are fewer than k candidates, all are returned, and empty input
    produces no rows. Rows with a null id, vector or component are dropped. Duplicate ids keep the
    greatest vector, and shorter vectors are zero-padded. A score that overflows 64 bits raises an
    error. Shard and block sizes do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    n_blocks = queries.count() // block_rows + 1
    n_shards = candidates.count() // shard_rows + 1

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k, exclude_own_id)

    query_groups = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    candidate_groups = _partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    shard_results = query_groups.cogroup(candidate_groups).applyInArrow(
        search, _SCORES_SCHEMA
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the five others with the highest quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5, exclude_own_id=True)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return deduplicate_by_id(
        typed.filter(F.forall("vector", F.isnotnull)), "vec_id", "vector"
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each vector a hash partition and replicate it for every partition of the other side."""
    return vectors.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    queries, vectors = _to_matrices(block["vector"], shard["vector"])
    index = SortedLists(vectors)
    ids = shard["vec_id"].to_numpy()
    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query in zip(block["vec_id"].to_pylist(), queries):
        rows, scores = index.top(query, k, (ids == query_id) & exclude_own_id)
        results["query_id"] += [query_id] * len(rows)
        results["vec_id"] += ids[rows].tolist()
        results["score"] += map(int, scores)
    return pa.table(
        {name: pa.array(column, pa.int64()) for name, column in results.items()}
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Pad vectors into equal-width matrices: doubles if products stay exact, else Python ints."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(int(row_lengths.max(initial=1)) for row_lengths in lengths)
    matrices, score_bound = [], float(width)
    for column, row_lengths in zip(columns, lengths):
        matrix = np.zeros((len(row_lengths), width), np.int64)
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        score_bound *= np.abs(matrix.astype(float)).max(initial=1)
        matrices.append(matrix)
    dtype = float if score_bound < _MAX_EXACT_DOUBLE_INT else object
    return [matrix.astype(dtype) for matrix in matrices]


def _best(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.argsort(rows)
    order = order[np.argsort(-scores[order], kind="stable")][:k]
    return rows[order], scores[order]
