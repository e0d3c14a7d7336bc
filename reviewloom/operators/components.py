"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.joins import lookup_join
from reviewloom.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest node it is connected to. These root nodes are omitted.

    `edges` has two columns of the same type. The large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), alternate until every component is a star. The number of
    iterations is logarithmic in the length of the longest path, and the number of edges never grows.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("lower")
    )
    directed_edges = checkpoint(directed_edges.where(F.col("node") != F.col("lower")))
    while True:
        directed_edges = checkpoint(
            _large_star(checkpoint(_small_star(directed_edges)))
        )
        if _is_star_forest(directed_edges):
            return directed_edges.withColumnRenamed("lower", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("lower")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    joined = lookup_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "lower"),
        ["lower"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "lower").alias("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "lower"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.count_if(F.col("end") == "node").alias("down")
    )
    return degrees.where((F.col("down") > 0) & (F.col("links") > 1)).isEmpty()
