"""Near-duplicate vectors, found through a pivot-permutation index.

Close vectors see the same reference points, the pivots, as their nearest. Each vector is described by its nearest
pivots in order and entered in the inverted lists of the first few. Vectors that meet in a list and share enough pivots
are candidates, and their cosine decides. See Amato and Savino, "Approximate similarity search in metric spaces using
inverted files", 2008, and Tellez, Chávez and Navarro, "Succinct nearest neighbor search", 2013.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.arrays import to_list_array, to_padded_matrix
from tillworks.llm.link_groups import find_component_roots, with_component_ids
from tillworks.llm.shipping import ship_library
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.session import shuffle_partitions
from tillworks.sources.scratch import frees_scratch, materialize

# Long inverted lists are cut into blocks, and a task compares two blocks at a time. Within these limits, a block has
# half a task's share of all entries.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 256, 1024
_PIVOT_ASSIGNMENT_BATCH_SIZE = 256
_INVERTED_LIST_KEYS = ["label", "width", "pivot"]


@dataclass(frozen=True)
class PivotSettings:
    """The shape of the index.

    The pivots come from a sample of distinct vectors, chosen by hash: four times the square root of their number, and
    never more than ``max_pivots``. A vector is described by its ``n_nearest`` pivots and listed under the first
    ``n_lists``. Two vectors are candidates if they share a list and at least ``min_shared`` pivots. More lists and
    fewer shared pivots find more, at a higher cost; thresholds well below 0.9 need that.
    """

    max_pivots: int = 16_384
    n_nearest: int = 16
    n_lists: int = 6
    min_shared: int = 4


@frees_scratch
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """For each row (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their labels are equal, the index brings them together, and their cosine in double precision
    is at least ``threshold``. ``n_links`` counts a row's direct links, ``component_id`` is the smallest id that links
    lead to, and the row with that id is ``kept``. Equal vectors are indexed once and always linked. Tasks return link
    counts and spanning edges, never the pairs of a dense group.

    - A row links with nothing if its label is null, or if its vector is null, empty, zero, or has a component that is
      null or not finite. Vectors of different lengths never link.
    - Repeated rows are linked with each other and get the same result. A row with a null id is linked like any other,
      but is kept only if its group has no id at all.
    - An empty table gives no rows. Further columns are ignored.
    """
    ship_library(vectors.sparkSession)
    digest = struct(
        xxhash64("label", "embedding").alias("hash"),
        xxhash64("embedding", "label").alias("check"),
    )
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    rows = rows.withColumn("digest", when(_is_valid_embedding(), digest))
    distinct = (
        rows.filter(col("digest").isNotNull())
        .groupBy("digest", "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    )
    points = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    tiles = _tiles(_with_nearest_pivots(points, threshold, settings), settings.n_lists)
    links = materialize(
        tiles.groupBy(*_INVERTED_LIST_KEYS, "low", "high").applyInArrow(
            lambda tile: _link_tile(tile, threshold, settings),
            "node long, root long, n_others long",
        )
    )
    named = with_component_ids(
        points.drop("label", "embedding"),
        connected_components(links.select("node", "root")),
    )
    counted = named.join(
        links.groupBy("node").agg(F.sum("n_others").alias("n_others")), "node", "left"
    )
    n_links = col("copies") - 1 + zeroifnull("n_others")
    related = materialize(
        counted.select("digest", n_links.alias("n_links"), "component_id").filter(
            "n_links > 0"
        )
    )

    component_id = coalesce("component_id", "vec_id")
    return lookup(rows.select("vec_id", "digest"), related, "digest", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    # NaN counts as larger than infinity.
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _normalize_vectors(lists: pa.ListArray, width: int) -> np.ndarray:
    matrix = to_padded_matrix(lists, width).astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares of huge and tiny components in range.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _choose_pivots(points: DataFrame, threshold: float, max_pivots: int) -> np.ndarray:
    """Sampled vectors that lie well apart. Several pivots within one group of near copies would tear that group up."""
    size = min(math.ceil(4 * math.sqrt(points.count())), max_pivots)
    sample = (
        points.orderBy("digest")
        .limit(size)
        .select("embedding")
        .toArrow()[0]
        .combine_chunks()
    )
    if not len(sample):
        return np.ones((1, 1), np.float32)
    candidates = _normalize_vectors(
        sample, int(np.median(pc.list_value_length(sample)))
    ).astype(np.float32)
    too_close = math.cos(2 * math.acos(min(max(threshold, 0), 1)))
    pivots, count = np.empty_like(candidates), 0
    for candidate in candidates:
        if not (pivots[:count] @ candidate >= too_close).any():
            pivots[count], count = candidate, count + 1
    return pivots[:count]


def _with_nearest_pivots(
    points: DataFrame, threshold: float, settings: PivotSettings
) -> DataFrame:
    """The points with their ``nearest`` pivots in order."""
    shared = points.sparkSession.sparkContext.broadcast(
        _choose_pivots(points, threshold, settings.max_pivots)
    )

    @arrow_udf("array<int>")
    def nearest(embeddings: pa.Array) -> pa.Array:
        pivots = shared.value
        count = min(settings.n_nearest, len(pivots))
        ranked = np.empty((len(embeddings), count), np.int32)
        for first in range(0, len(embeddings), _PIVOT_ASSIGNMENT_BATCH_SIZE):
            part = slice(first, first + _PIVOT_ASSIGNMENT_BATCH_SIZE)
            distances = (
                -_normalize_vectors(embeddings[part], pivots.shape[1]).astype(
                    np.float32
                )
                @ pivots.T
            )
            best = np.argpartition(distances, count - 1, axis=1)[:, :count]
            ranked[part] = np.take_along_axis(
                best, np.take_along_axis(distances, best, 1).argsort(axis=1), 1
            )
        return to_list_array(ranked.ravel(), count * np.arange(len(embeddings) + 1))

    return materialize(
        points.select(
            "node",
            "copies",
            "label",
            "embedding",
            F.size("embedding").alias("width"),
            nearest("embedding").alias("nearest"),
        )
    )


def _tiles(described: DataFrame, n_lists: int) -> DataFrame:
    """The entries of the inverted lists, once for each pair of blocks, ``low`` and ``high``, that their own is in."""
    entries = described.withColumn("pivot", explode(F.slice("nearest", 1, n_lists)))
    share = described.count() * n_lists // shuffle_partitions(described.sparkSession)
    block_rows = min(max(share // 2, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    sizes = entries.groupBy(*_INVERTED_LIST_KEYS).agg(
        ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    sized = lookup(
        entries, materialize(sizes.filter("n_blocks > 1")), _INVERTED_LIST_KEYS, "left"
    )
    n_blocks = coalesce("n_blocks", lit(1))
    dealt = sized.withColumn("block", pmod(xxhash64("node"), n_blocks))
    paired = dealt.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    return paired.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("n_blocks")


def _link_tile(tile: pa.Table, threshold: float, settings: PivotSettings) -> pa.Table:
    """For each node with links in a tile: the rows linked to it, and the smallest node that it reaches there."""
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    pivot, width, low, high = (
        tile[name][0].as_py() for name in ("pivot", "width", "low", "high")
    )
    nearest = (
        tile["nearest"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    is_candidate = _count_shared_pivots(nearest[left], nearest[right]) >= min(
        settings.min_shared, nearest.shape[1]
    )
    # A pair that meets in several lists is counted in that of the smallest pivot.
    lists = nearest[:, : settings.n_lists]
    is_candidate &= (
        _count_shared_pivots(
            np.where(lists[left] < pivot, lists[left], -1), lists[right]
        )
        == 0
    )
    if low == high:
        is_candidate &= left[:, None] < right
    asking = is_candidate.any(axis=1)
    asked = is_candidate.any(axis=0)
    left = left[asking]
    right = right[asked]
    is_candidate = is_candidate[asking][:, asked]
    units = _normalize_vectors(tile["embedding"].combine_chunks(), width)
    is_link = is_candidate & (units[left] @ units[right].T >= threshold)

    n_others = np.zeros(len(nodes), np.int64)
    n_others[left] += is_link @ copies[right]
    n_others[right] += copies[left] @ is_link
    one, other = np.nonzero(is_link)
    roots = find_component_roots(len(nodes), left[one], right[other])
    return pa.table({"node": nodes, "root": nodes[roots], "n_others": n_others}).filter(
        n_others > 0
    )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many pivots each row on the left shares with each on the right, by adding up the right's inverted lists."""
    pivots, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    codes = codes.reshape(-1, left.shape[1])
    inverted = np.zeros((len(pivots), len(right)), np.uint8)
    inverted[codes[len(left) :], np.arange(len(right))[:, None]] = 1
    return inverted[codes[: len(left)].T].sum(axis=0, dtype=np.uint16)
