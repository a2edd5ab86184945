"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_skewed
from tillhouse.runtime.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves are omitted. Large-star and small-star steps alternate (Kiveris et al., 2014)
    until every component is a star. The edge count never grows, no node's neighbours are collected
    in one place, and each iteration roughly halves the length of a chain.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return join_skewed(edges, min_neighbours, "root", "left").select(
        "node",
        F.coalesce("least", "root").alias("root"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    needs_relink = F.col("root") != F.col("least")
    node = F.when(needs_relink, F.col("root")).otherwise(F.col("node"))
    return (
        join_skewed(edges, min_neighbours, "node")
        .groupBy(node.alias("node"), F.col("least").alias("root"))
        .agg(F.bool_or(F.col("moved") | needs_relink).alias("moved"))
    )
