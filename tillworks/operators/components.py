"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillworks.operators.joins import lookup
from tillworks.sources.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` has two columns of node ids. Large-star and small-star steps alternate until every component is a star
    around its root (Kiveris et al., "Connected components in MapReduce and beyond", 2014). Long chains converge in few
    iterations, the edge count never grows, and no task holds a node's full adjacency list.
    """
    src, dst = (col(name) for name in edges.columns)
    graph = ScratchTable(_orient_edges(edges, src, dst))
    while not _is_star_forest(graph.rows):
        large_star_graph = ScratchTable(_large_star(graph.rows))
        graph.discard()
        graph = ScratchTable(_small_star(large_star_graph.rows))
        large_star_graph.discard()
    return graph.rows.toDF("node", "root")


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from the ``high`` to the ``low`` node id, dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    low, min_neighbour = col("low"), col("least")
    joined = lookup(edges, _min_neighbours(edges), "high")
    return _orient_edges(
        joined, when(low == min_neighbour, col("high")).otherwise(low), min_neighbour
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
