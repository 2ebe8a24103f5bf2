"""Build connected components from star-shaped candidate edges without missing links between members of a star.

Comparing each member with its star's centre takes ``n`` comparisons for ``n`` members and resolves nearly all
components. However, two members can be similar without both being similar to the centre, so stars that still span
multiple components get an exact search. That search only needs each member's symmetric difference from the centre:
two sets differ in exactly those shingles that appear in one of their differences but not the other.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.arrays import concat_ranges
from tillworks.llm.link_groups import find_component_roots
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import materialize

# Each task compares two blocks of a star's members. The block size is half the per-task workload, clamped to these
# limits. A fixed overhead is added to each member's shingle count to limit blocks to about a thousand members.
MIN_BLOCK_SHINGLES = 1 << 15
MAX_BLOCK_SHINGLES = 1 << 18
_MEMBER_OVERHEAD_SHINGLES = 256


def connect_stars(
    edges: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the component ``root`` of each linked ``node``, equivalent to an all-pairs comparison within each star.

    ``edges`` has ``centre`` and ``node`` columns, and ``shingle_sets`` has the ``shingles`` of each ``node``. Both must
    be materialized.
    """
    pairs = lookup(
        edges.join(shingle_sets, "node"),
        shingle_sets.toDF("centre", "central"),
        "centre",
        keys_from=edges,
    )
    difference = concat(
        array_except("shingles", "central"), array_except("central", "shingles")
    )
    compared = pairs.select(
        "*", size("shingles").cast("long").alias("size"), difference.alias("difference")
    )
    distance = size("difference").cast("long")
    scored_edges = materialize(
        compared.select(
            "centre",
            "node",
            "size",
            "difference",
            distance.alias("distance"),
            (
                _similarity_margin(col("size") + size("central"), distance, threshold)
                >= 0
            ).alias("is_link"),
        )
    )
    roots = connected_components(
        scored_edges.filter("is_link").select("node", "centre")
    )

    task_workload = scored_edges.agg(zeroifnull(_estimate_workload(lit(True)))).first()[
        0
    ] // shuffle_partitions(edges.sparkSession)
    block_size = min(max(task_workload // 2, MIN_BLOCK_SHINGLES), MAX_BLOCK_SHINGLES)
    members = _unresolved_star_members(scored_edges, roots, block_size)
    tiles = _tiles(members, threshold, block_size).groupBy(
        "centre", "asking_block", "block"
    )
    missed_edges = materialize(
        tiles.applyInArrow(
            lambda tile: _search_tile(tile, threshold), "node long, root long"
        )
    )
    return (
        roots
        if missed_edges.isEmpty()
        else connected_components(roots.union(missed_edges))
    )


def _similarity_margin(sizes, distance, threshold: Fraction):
    """Return a margin that is non-negative if and only if two sets meet the Jaccard similarity threshold.

    ``sizes`` is the sum of the two set sizes, and ``distance`` is the size of their symmetric difference.
    """
    numerator, denominator = threshold.as_integer_ratio()
    return sizes * (denominator - numerator) - distance * (denominator + numerator)


def _unresolved_star_members(
    scored_edges: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Return members of stars that span multiple components. ``stray`` flags those outside the centre's component."""
    members = scored_edges.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    stars = members.groupBy("centre").agg(
        (F.min("root") < F.max("root")).alias("is_open"),
        coalesce(F.max(when(col("is_link"), col("root"))), F.min("root")).alias("home"),
        _n_blocks(lit(True), block_size).alias("n_blocks"),
    )
    unresolved = lookup(
        members, materialize(stars.filter("is_open")), "centre", keys_from=scored_edges
    )
    return materialize(
        unresolved.withColumn("stray", col("root") != col("home")).drop(
            "is_open", "is_link", "home"
        )
    )


def _estimate_workload(condition: Column) -> Column:
    return F.sum(
        when(condition, col("distance") + _MEMBER_OVERHEAD_SHINGLES).otherwise(0)
    )


def _n_blocks(condition: Column, block_size: int) -> Column:
    return least(ceil(_estimate_workload(condition) / block_size), count_if(condition))


def _tiles(members: DataFrame, threshold: Fraction, block_size: int) -> DataFrame:
    """Replicate each star's members to every (query block, index block) tile they belong to.

    Every missed link has a ``stray`` endpoint. It also has a ``roomy`` endpoint: differences from the centre that are
    unique to a member add to its distance from every other member, and for at least one endpoint they must leave a
    non-negative similarity margin. All members are indexed, but only the smaller of these two subsets is used as the
    query side. This keeps the search cheap for near-duplicates (few ``stray`` members) and for texts that only share
    a passage (few ``roomy`` members).
    """
    differences = members.filter("n_blocks > 1").select(
        "centre", "node", explode("difference").alias("shingle")
    )
    shingle_counts = differences.groupBy("centre", "shingle").agg(
        count("*").alias("n_holders"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter("n_holders = 1")
        .groupBy("centre", "node")
        .agg(count("*").alias("n_own"))
    )
    has_margin = _similarity_margin(col("size"), zeroifnull("n_own"), threshold) >= 0
    flagged = members.join(
        materialize(unique_counts), ["centre", "node"], "left"
    ).withColumn("roomy", has_margin)

    n_unlinked_blocks, n_margin_blocks = (
        _n_blocks(col(flag), block_size) for flag in ("stray", "roomy")
    )
    plans = flagged.groupBy("centre").agg(
        (n_unlinked_blocks <= n_margin_blocks).alias("strays_ask"),
        least(n_unlinked_blocks, n_margin_blocks).alias("n_asking"),
    )
    planned = lookup(
        flagged, materialize(plans.filter("n_asking > 0")), "centre", keys_from=members
    )

    def assign_tiles(is_query_side: bool) -> Column:
        own_count_col, other_count_col = (
            ("n_asking", "n_blocks") if is_query_side else ("n_blocks", "n_asking")
        )
        own_block = pmod(xxhash64("node"), own_count_col)
        return transform(
            sequence(lit(0), col(other_count_col) - 1),
            lambda other_block: struct(
                lit(is_query_side).alias("asks"),
                (own_block if is_query_side else other_block).alias("asking_block"),
                (other_block if is_query_side else own_block).alias("block"),
            ),
        )

    is_query = when(col("strays_ask"), col("stray")).otherwise(col("roomy"))
    assignments = when(
        is_query, concat(assign_tiles(True), assign_tiles(False))
    ).otherwise(assign_tiles(False))
    return planned.select(
        "centre", "root", "size", "difference", "distance", inline(assignments)
    )


def _search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges that merge the components linked within a tile. Overlaps are counted with an inverted index."""
    is_query, sizes, distances = (
        tile[name].to_numpy() for name in ("asks", "size", "distance")
    )
    roots, components = np.unique(tile["root"].to_numpy(), return_inverse=True)
    differences = tile["difference"].combine_chunks()
    indexed = differences.filter(~is_query)
    order = np.argsort(indexed.flatten().to_numpy())
    shingles = indexed.flatten().to_numpy()[order]
    postings = pc.list_parent_indices(indexed).to_numpy()[order]
    indexed_sizes = sizes[~is_query]
    indexed_distances = distances[~is_query]
    indexed_components = components[~is_query]

    edges = [np.empty((2, 0), np.int64)]
    for row in np.flatnonzero(is_query):
        query_shingles = differences[row].values.to_numpy()
        starts = shingles.searchsorted(query_shingles)
        matches = concat_ranges(
            starts, shingles.searchsorted(query_shingles, "right") - starts
        )
        pair_distances = (
            distances[row]
            + indexed_distances
            - 2 * np.bincount(postings[matches], minlength=len(indexed))
        )
        neighbours = indexed_components[
            _similarity_margin(sizes[row] + indexed_sizes, pair_distances, threshold)
            >= 0
        ]
        edges.append(np.stack([neighbours, np.full_like(neighbours, components[row])]))
    merged_roots = roots[
        find_component_roots(len(roots), *np.concatenate(edges, axis=1))
    ]
    return pa.table({"node": roots, "root": merged_roots}).filter(merged_roots < roots)
