"""Connected-component labeling for near-duplicate graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize


def with_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's component ``root``, and the smallest ``least_id`` in that component as ``component_id``.

    ``nodes`` is a materialized table, and ``roots`` is the output of ``connected_components`` for its edges.
    """
    membership = roots.unionByName(
        roots.select(col("root").alias("node"), "root").distinct()
    )
    linked_nodes = materialize(
        membership.join(nodes.select("node", "least_id"), "node")
    )
    component_ids = materialize(
        linked_nodes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    labeled_nodes = nodes.join(
        lookup(linked_nodes, component_ids, "root").drop("least_id"), "node", "left"
    )
    singleton_defaults = {
        "root": coalesce("root", "node"),
        "component_id": coalesce("component_id", "least_id"),
    }
    return labeled_nodes.withColumns(singleton_defaults)


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given undirected edges (``src``, ``dst``)."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        needs_merge = roots[src] != roots[dst]
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
    return roots
