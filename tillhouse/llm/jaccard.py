"""Exact Jaccard self-join on word n-grams, computed as a blocked product of the incidence matrix.

Candidates come from prefix filtering (Bayardo et al., 2007): two sets can meet the threshold only
if their prefixes of rarest n-grams overlap, with the prefix length determined by set size. Rows
with overlapping prefixes form a candidate group. Each group is split into blocks of bounded size,
and a task multiplies a tile of blocks by its transpose to count the overlaps. The rest of the
product is known to be below the threshold and is never computed.

Words are split on ASCII whitespace, with A-Z lowercased. N-grams are stored as 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.frames import select_id_and_text, deduplicate_by_id, read_table
from tillhouse.llm.incidence import profile_documents, find_shared_shingles
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import join_skewed
from tillhouse.runtime.scratch import materialize, materialize_and_clean_up

# Rows longer than this are weighted as multiple rows, which also bounds the entries per block.
_ROW_ENTRIES = 4096
_PANEL_COLUMNS = 4096
_SIZE_BAND_RATIO = 1.1


class SimilarityConfig(NamedTuple):
    """Settings for the Jaccard similarity join.

    Documents match if the similarity of their ``n``-word shingle sets is at least ``threshold``.

    The other two fields only affect performance. A task holds either about ``block_entries`` matrix
    entries, at roughly 50 bytes of working memory each, or two blocks of ``block_rows`` rows.
    """

    n: int = 5
    threshold: Fraction = Fraction(3, 4)
    block_entries: int = 1 << 21
    block_rows: int = 100


def cluster_similar_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its cluster's minimum id.

    ``copy_of`` is the minimum id with an identical shingle set. The cost of a large cluster of near
    duplicates is linear in its size, since rows known to be connected aren't compared again.

    A text shorter than ``n`` words is a single shingle. Null or blank texts have no shingles and
    match nothing. Rows with a null id are dropped, and duplicate ids keep the greatest text.
    Other columns are ignored, and empty input returns no rows.
    """

    def build_clusters() -> DataFrame:
        canonical_ids, matrix_rows = _find_copies_and_matrix_rows(docs, config)
        roots = _find_connected_components(matrix_rows, config).toDF("copy_of", "root")
        return join_skewed(canonical_ids, roots, "copy_of", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "copy_of").alias("component_id"),
            "copy_of",
        )

    return materialize_and_clean_up(docs.sparkSession, build_clusters)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs of distinct sets: ``left_id`` < ``right_id``, ``overlap``, ``jaccard``.

    Each shingle set is identified by its ``copy_of`` id from :func:`cluster_similar_documents`,
    which also documents the edge cases. Prefer that function when a cluster of near duplicates
    could produce too many pairs.
    """

    def build_pairs() -> DataFrame:
        _, matrix_rows = _find_copies_and_matrix_rows(docs, config)
        members = _build_candidate_groups(matrix_rows, config).withColumn(
            "settled", F.lit(False)
        )
        tiles = _build_remaining_tiles(members, config)
        schema = "left_id bigint, right_id bigint, overlap bigint, jaccard double"
        return _multiply_tiles(
            tiles, matrix_rows, partial(_pairs, config.threshold), schema
        ).distinct()

    return materialize_and_clean_up(docs.sparkSession, build_pairs)


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the minimum-id row, unchanged, of each cluster from :func:`cluster_similar_documents`."""
    clusters = cluster_similar_documents(docs, config)
    duplicate_ids = materialize(
        clusters.filter("doc_id <> component_id").select("doc_id")
    )
    return deduplicate_by_id(docs, "doc_id", "text").join(
        duplicate_ids, "doc_id", "left_anti"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def _find_copies_and_matrix_rows(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``copy_of`` id and the matrix rows of distinct sets that may match."""
    n, threshold, block_entries, _ = config
    texts = deduplicate_by_id(select_id_and_text(docs), "doc_id", "text")
    profiles = materialize(profile_documents(texts, n))
    min_ids = profiles.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    canonical_ids = materialize(
        join_skewed(profiles, min_ids, "fingerprint", "left").select(
            "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("copy_of")
        )
    )
    distinct_sets = canonical_ids.filter("doc_id = copy_of AND n_shingles > 0")
    return canonical_ids, materialize(
        find_shared_shingles(
            texts, profiles, distinct_sets, n, threshold, block_entries
        )
    )


def _build_candidate_groups(
    matrix_rows: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign rows to candidate groups so that every similar pair shares at least one group.

    Rows are grouped by each shingle in their prefix. Groups with the same minimum id, the
    ``pivot``, are merged, so near duplicates are compared a few times rather than once per shingle.
    A member's ``reach`` is an upper bound on its overlap with any row whose first shingle in common
    with it belongs to that group.
    """
    threshold = config.threshold
    size = F.col("n_shingles")
    n_shared = F.col("n_shared")
    min_overlap = F.ceil(size * threshold.numerator / threshold.denominator)
    prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
    prefix_entries = (
        matrix_rows.withColumn("n_shared", F.size("shared").cast("bigint"))
        .select(
            "doc_id", size, n_shared, F.posexplode(prefix).alias("place", "shingle")
        )
        .withColumn("reach", n_shared - F.col("place"))
    )
    can_be_smaller_set = _meets_threshold(F.col("reach"), 2 * size, threshold)
    has_pair = ((F.count("*") > 1) & F.bool_or(can_be_smaller_set)).alias("has_pair")
    shingle_pivots = prefix_entries.groupBy("shingle").agg(
        F.min("doc_id").alias("pivot"), has_pair
    )
    candidate_entries = join_skewed(
        prefix_entries, shingle_pivots.filter("has_pair"), "shingle"
    )
    members = candidate_entries.groupBy("pivot", "doc_id", size)
    weight = F.greatest(F.lit(1.0), F.max(n_shared) / _ROW_ENTRIES) / config.block_rows
    return materialize(
        members.agg(F.max("reach").alias("reach"), weight.alias("weight"))
    )


def _find_connected_components(
    matrix_rows: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each non-root ``node`` in the similarity graph.

    The first pass fully covers single-block candidate groups and connects most of each larger
    group. The second covers the pairs in larger groups that aren't both in the group's largest
    component after the first pass.
    """
    find_edges = partial(_find_spanning_edges, config.threshold)
    members = _build_candidate_groups(matrix_rows, config)
    members = materialize(
        join_skewed(members, members.groupBy("pivot").agg(_block_count()), "pivot")
    )
    roots = find_connected_components(
        _multiply_tiles(_build_diagonal_tiles(members), matrix_rows, find_edges)
    )
    large_groups = members.filter("blocks > 1").drop("blocks")
    if large_groups.isEmpty():
        return roots
    large_groups = materialize(
        _replace_node_with_root(large_groups.withColumn("node", F.col("doc_id")), roots)
    )
    tiles = _build_remaining_tiles(
        materialize(_flag_largest_component(large_groups)), config
    )
    cross_edges = materialize(_multiply_tiles(tiles, matrix_rows, find_edges))
    if cross_edges.isEmpty():
        return roots
    merged_roots = find_connected_components(cross_edges)
    return (
        _replace_node_with_root(roots.toDF("member", "node"), merged_roots)
        .select("member", "node")
        .union(merged_roots)
    )


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Assign members to single-block tiles, hashing with two salts so a group's blocks overlap."""
    blocks = [F.pmod(F.xxhash64("doc_id", F.lit(salt)), "blocks") for salt in range(2)]
    tiles = F.array_distinct(F.array(*[F.xxhash64("pivot", block) for block in blocks]))
    return members.select(
        "doc_id", F.col("doc_id").alias("node"), F.explode(tiles).alias("tile")
    )


def _build_remaining_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each member a ``tile`` for every block in its group it must still be compared with.

    Blocks are formed within strata of similar set size. A pair of strata is skipped if both are
    ``settled``, or if their maximum ``reach`` is below the overlap required by their minimum sizes.
    """
    size_band = F.floor(F.log(_SIZE_BAND_RATIO, "n_shingles"))
    members = members.withColumn("stratum", F.xxhash64(size_band, "settled"))
    strata = members.groupBy("pivot", "stratum", "settled").agg(
        _block_count(), F.min("n_shingles").alias("size"), F.max("reach").alias("reach")
    )
    max_overlap = F.least("reach", "other.reach")
    summed_sizes = F.col("size") + F.col("other.size")
    stratum_pairs = (
        strata.join(strata.select("pivot", F.struct("*").alias("other")), "pivot")
        .filter("NOT (settled AND other.settled)")
        .filter(_meets_threshold(max_overlap, summed_sizes, config.threshold))
        .select("pivot", "stratum", "blocks", "other")
    )
    block_key = F.xxhash64("stratum", F.pmod(F.xxhash64("doc_id"), "blocks"))
    other_block_key = F.xxhash64("other.stratum", "other_block")
    return (
        join_skewed(members, stratum_pairs, ["pivot", "stratum"])
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1))
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "pivot",
                F.least(block_key, other_block_key),
                F.greatest(block_key, other_block_key),
            ),
        )
        .drop("other", "other_block", "blocks", "n_shingles")
    )


def _replace_node_with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``node`` with its component root, if it has one."""
    joined = join_skewed(df, roots, "node", "left")
    return joined.withColumn("node", F.coalesce("root", "node")).drop("root")


def _flag_largest_component(members: DataFrame) -> DataFrame:
    """Flag members as ``settled`` if their ``node`` is the most frequent in their candidate group."""
    largest = members.groupBy("pivot", "node").count().groupBy("pivot")
    largest = largest.agg(F.max(F.struct("count", "node"))["node"].alias("main"))
    return join_skewed(members, largest, "pivot").withColumn(
        "settled", F.col("node") == F.col("main")
    )


def _block_count() -> Column:
    """Aggregate member weights into a block count. Decimals make the sum order-independent."""
    return (
        F.ceil(F.sum(F.col("weight").cast("decimal(18,9)")))
        .cast("bigint")
        .alias("blocks")
    )


def _meets_threshold(
    overlap: Column | np.ndarray, summed_sizes: Column | np.ndarray, threshold: Fraction
):
    """Check whether two sets with this overlap meet the threshold, using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (denominator + numerator) >= summed_sizes * numerator


def _multiply_tiles(
    tiles: DataFrame,
    matrix_rows: DataFrame,
    process_tile: Callable[[pa.Table], pa.Table],
    schema: str = "node bigint, other bigint",
) -> DataFrame:
    rows_by_tile = tiles.join(matrix_rows, "doc_id").groupBy("tile")
    return rows_by_tile.applyInArrow(lambda tile: process_tile(tile), schema)


def _compute_overlap_matrix(tile: pa.Table) -> np.ndarray:
    """Multiply a tile's incidence matrix by its transpose, summing over panels of shared columns."""
    shingles = pc.list_flatten(tile["shared"]).to_numpy()
    row_indices = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["shared"]).to_numpy()
    )
    order = np.argsort(shingles)
    _, doc_freqs = arrays.runs(shingles[order])
    row_indices = row_indices[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    overlaps = np.zeros((len(tile), len(tile)), np.int64)
    offset = 0
    for start in range(0, len(doc_freqs), _PANEL_COLUMNS):
        panel_freqs = doc_freqs[start : start + _PANEL_COLUMNS]
        column_indices = np.repeat(np.arange(len(panel_freqs)), panel_freqs)
        panel = np.zeros((len(tile), len(panel_freqs)), np.float32)
        panel[row_indices[offset : offset + len(column_indices)], column_indices] = 1
        overlaps += (panel @ panel.T).astype(np.int64)
        offset += len(column_indices)
    return overlaps


def _find_spanning_edges(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return at most one edge per row, preserving the connectivity of the tile's similarity graph.

    Rows are sorted first so that a retried task produces the same edges.
    """
    tile = tile.sort_by("doc_id")
    sizes = tile["n_shingles"].to_numpy()
    nodes = tile["node"].to_numpy()
    adjacency = _meets_threshold(
        _compute_overlap_matrix(tile), sizes[:, None] + sizes, threshold
    )
    labels, prev_labels = np.arange(len(tile)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = prev_labels[
            np.where(adjacency, prev_labels, prev_labels[:, None]).min(axis=1)
        ]
    is_relabeled = nodes != nodes[labels]
    return pa.table({"node": nodes[is_relabeled], "other": nodes[labels][is_relabeled]})


def _pairs(threshold: Fraction, tile: pa.Table) -> pa.Table:
    sizes = tile["n_shingles"].to_numpy()
    ids = tile["doc_id"].to_numpy()
    overlaps = _compute_overlap_matrix(tile)
    adjacency = _meets_threshold(overlaps, sizes[:, None] + sizes, threshold)
    left, right = np.nonzero(adjacency & (ids[:, None] < ids))
    overlap = overlaps[left, right]
    jaccard = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table(
        dict(left_id=ids[left], right_id=ids[right], overlap=overlap, jaccard=jaccard)
    )
