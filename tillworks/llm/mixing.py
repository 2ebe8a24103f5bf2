"""Mix corpus sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

1. Split the word budget across sources by weight, subject to each source's epoch limit.
2. Divide the budget into equal blocks and allocate them by highest quotient, first to sources and then to their shards.
3. Arrange each shard's documents in a ring in seeded order. Read the shard's quota of consecutive blocks from a seeded
   starting block, wrapping around if the quota exceeds one epoch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.documents import WORD_PATTERN, select_sampled_rows, row_key
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import add_window_columns
from tillworks.sources.scratch import frees_scratch, materialize

# Documents per shard, raised to the square root of the source's document count if that is larger. This keeps both a
# single shard and a source's list of shards small enough for one task.
MIN_SHARD_DOCS = 1024
# The block size is reduced as needed so that rounding to whole blocks changes each target by at most 0.1%.
MIN_BLOCKS_PER_SOURCE = 1000


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus word count, sampling each word at most ``max_epochs`` times."""

    volume: float = 1.0
    max_epochs: int = 2
    max_block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs < 1 or self.max_block_words < 1:
            raise ValueError(
                "the volume is not negative, and epochs and block size are at least 1"
            )


@frees_scratch
def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many words to sample from each row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` has a ``weight`` for each ``source``. The result has ``doc_id``, the document's ``size`` in words, its
    source's ``source_size`` and ``target``, ``taken`` (words sampled, including repeats), ``source`` and ``shard``.
    Documents are sampled in full, except for the two at the ends of a shard's block range. The plan depends only on the
    rows and the seed, not on row order or partitioning.

    - Null, empty or blank text has size 0 and is not sampled. A long text may span many blocks.
    - Null is treated as a regular source. Sources without a positive weight are skipped; duplicate weights are summed.
    - Quotient ties go to the first source or shard. Null ids and duplicate rows are treated as regular documents.
    - Empty input returns no rows. Extra columns are ignored.
    """
    plan = _build_mix_plan(docs, weights, settings)
    return plan.select(
        "key.doc_id", "size", "source_size", "target", "taken", "origin.source", "shard"
    )


@frees_scratch
def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Sample full rows of ``docs`` according to ``plan_mix``, rounding to the nearest whole number of copies."""
    sample_counts = (
        _build_mix_plan(docs, weights, settings)
        .filter(col("size") > 0)
        .groupBy("key")
        .agg(
            count("*").alias("n_rows"),
            F.round(F.sum("taken") / F.max("size")).cast("long").alias("copies"),
        )
    )
    return select_sampled_rows(docs, row_key(docs, "source"), sample_counts)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    rank = row_number().over(_all_sources_window().orderBy(asc_nulls_last("source")))
    weight = array(*[lit(float(value)) for value in cycle])[(rank - 1) % len(cycle)]
    return (
        docs.select("source", lit(0).alias("recipe"))
        .distinct()
        .select("source", weight.alias("weight"))
    )


def allocate_sainte_lague(
    parties: DataFrame, group_col: str, party_col: str
) -> DataFrame:
    """Add ``seats`` by allocating each group's ``house_size`` to the highest quotients ``votes / (2 * seats + 1)``.

    ``votes`` must be positive, and ties go to the lowest ``party_col`` value. The result equals the vote shares scaled
    and rounded, using a multiplier that differs from ``house_size`` by at most half the party count. Most seats are
    therefore guaranteed, and only about four quotients per party need ranking, regardless of the number of seats.
    """
    group_window = Window.partitionBy(group_col)
    share = col("votes") / F.sum("votes").over(group_window)
    slack = count("*").over(group_window) / 2
    seat_bounds = parties.withColumns(
        {
            "certain": greatest(floor((col("house_size") - slack) * share) - 1, lit(0)),
            "possible": ceil((col("house_size") + slack) * share),
        }
    ).withColumn("open", col("house_size") - F.sum("certain").over(group_window))
    candidate_seats = seat_bounds.withColumn(
        "held", explode(sequence("certain", "possible"))
    )
    rank = row_number().over(
        group_window.orderBy(desc(col("votes") / (2 * col("held") + 1)), party_col)
    )
    by_party = candidate_seats.withColumn("wins", rank <= col("open")).groupBy(
        *parties.columns
    )
    return by_party.agg((F.max("certain") + count_if("wins")).alias("seats"))


def _all_sources_window() -> WindowSpec:
    """Return a window over all sources, for DataFrames with one row per source rather than per document."""
    return Window.partitionBy("recipe")


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    doc_sizes = materialize(
        docs.select(
            row_key(docs, "source").alias("key"),
            source_key,
            monotonically_increasing_id().alias("row"),
            zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
            .cast("long")
            .alias("size"),
        )
    )
    n_shards = ceil(count("*") / greatest(sqrt(count("*")), lit(MIN_SHARD_DOCS)))
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), n_shards.alias("n_shards")
    )
    weighted = source_totals.join(
        weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
        "origin",
        "left",
    )
    sources = materialize(
        _with_targets(weighted.withColumn("recipe", lit(0)), settings)
    )

    sharded = lookup(doc_sizes, sources, "origin").withColumns(
        {
            "shard": pmod(xxhash64(lit(settings.seed), "key"), "n_shards"),
            "lot": xxhash64("key", lit(settings.seed)),
        }
    )
    shards = sharded.groupBy("origin", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = materialize(_allocate_shard_quotas(sources, shards, settings))
    with_offsets = add_window_columns(
        sharded, ["origin", "shard"], ["lot", "key", "row"], totals={"end": col("size")}
    )
    with_quotas = lookup(
        with_offsets, quotas, ["origin", "shard"], "left", keys_from=sharded
    )
    return with_quotas.withColumn(
        "taken",
        zeroifnull(
            _words_before_position(col("stop")) - _words_before_position(col("start"))
        ),
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` word count: its weight times a shared scale factor, capped at its epoch limit."""
    size = col("source_size")
    weight = when((col("weight") > 0) & ~isnan("weight"), col("weight").cast("double"))
    cap = when(weight.isNotNull(), settings.max_epochs * size).otherwise(0)
    # Water-filling: sources reach their caps in this order. Each row computes the scale factor (level) assuming only
    # the preceding sources are capped. Every such level is feasible, so the maximum is the solution.
    cap_window = _all_sources_window().orderBy(cap / weight, "origin")
    capped_words = zeroifnull(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum(weight).over(
        _all_sources_window().orderBy(desc(cap / weight), desc("origin"))
    )
    with_levels = sources.withColumn(
        "level",
        (settings.volume * F.sum(size).over(_all_sources_window()) - capped_words)
        / remaining_weight,
    )
    target = least(
        zeroifnull(weight * F.max("level").over(_all_sources_window())),
        cap.cast("double"),
    )
    return with_levels.select(
        "recipe", "origin", "source_size", "n_shards", target.alias("target")
    )


def _allocate_shard_quotas(
    sources: DataFrame, shards: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return the ``start`` and ``stop`` word offsets of the blocks allocated to each eligible shard."""
    block_size_limit = floor(
        F.min("target").over(_all_sources_window()) / MIN_BLOCKS_PER_SOURCE
    )
    block_size = greatest(
        least(block_size_limit, lit(settings.max_block_words)), lit(1)
    )
    # Sum the targets as decimals so the block count does not depend on summation order.
    n_blocks = F.round(
        F.sum(col("target").cast("decimal(28,3)")).over(_all_sources_window())
        / block_size
    ).cast("long")
    eligible_sources = sources.filter(col("target") > 0).select(
        "recipe",
        "origin",
        col("target").alias("votes"),
        block_size.alias("block"),
        n_blocks.alias("house_size"),
    )
    source_quotas = allocate_sainte_lague(eligible_sources, "recipe", "origin").select(
        "origin", "block", col("seats").alias("house_size")
    )
    eligible_shards = (
        shards.filter(col("shard_size") > 0)
        .withColumn("votes", col("shard_size"))
        .join(source_quotas, "origin")
    )
    first_block = pmod(
        xxhash64(lit(settings.seed), "origin", "shard"),
        ceil(col("votes") / col("block")),
    )
    return allocate_sainte_lague(eligible_shards, "origin", "shard").select(
        "origin",
        "shard",
        "shard_size",
        (first_block * col("block")).alias("start"),
        (
            first_block * col("block")
            + least(
                col("seats") * col("block"), settings.max_epochs * col("shard_size")
            )
        ).alias("stop"),
    )


def _words_before_position(position: Column) -> Column:
    """Count a document's words between the start of its shard and ``position``, including repeats from wraparound."""
    size = col("size")
    remainder = position % col("shard_size")
    full_epochs = call_function("div", position, col("shard_size"))
    return full_epochs * size + least(
        greatest(remainder - (col("end") - size), lit(0)), size
    )
