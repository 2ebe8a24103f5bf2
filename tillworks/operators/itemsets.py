"""Exact frequent itemset mining with bounded itemset size, for baskets of any size.

Itemsets grow one item at a time. A frequent itemset is a *prefix*; its *extensions* in a basket are the later items
that extend it to another frequent itemset. Two extensions that frequently co-occur form an itemset one item larger, so
every level reduces to counting pairs on fewer rows (Zaki, "Scalable algorithms for association mining", 2000).
MLlib's FP-growth cannot bound the itemset size, so it becomes intractable once a few long baskets overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.operators.joins import lookup, lookup_aggregate, union_all
from tillworks.operators.ordered import top_k_per_group, add_window_columns
from tillworks.sources.scratch import materialize

# Maximum number of items collected into one row. Longer baskets are handled by ``_count_with_long_baskets``.
MAX_BASKET_SIZE = 256
# Infrequent items are pruned before pair generation if they account for at least this fraction of the lines.
MIN_RARE_SHARE = 0.1

_BASKET_KEYS = ["prefix", "basket"]
_PAIR_KEYS = ["prefix", "first", "second"]


def find_frequent_itemsets(
    lines: DataFrame,
    min_support: int,
    sizes: Sequence[int],
    max_basket_size: int = MAX_BASKET_SIZE,
) -> DataFrame:
    """Return the itemsets of the given sizes (two or more) that occur in at least ``min_support`` baskets.

    ``lines`` has the non-null columns ``basket`` and ``item`` and may contain duplicates. The result has each
    itemset's ``items`` in ascending order and its ``support``.
    """
    empty_prefix = array().cast(
        f"array<{lines.schema['item'].dataType.simpleString()}>"
    )
    basket_items = _prune_infrequent_items(lines, min_support).select(
        empty_prefix.alias("prefix"), "basket", "item"
    )
    # Baskets only shrink from level to level, so the length check can be skipped once no long baskets remain.
    may_have_long_baskets = True
    itemsets = []
    for size in range(2, max(sizes) + 1):
        if may_have_long_baskets:
            lengths = basket_items.groupBy(*_BASKET_KEYS).agg(
                count("*").alias("length")
            )
            long_baskets = materialize(lengths.filter(col("length") > max_basket_size))
            may_have_long_baskets = not long_baskets.isEmpty()
        if may_have_long_baskets:
            occurrences, frequent = _count_with_long_baskets(
                basket_items, long_baskets, min_support, max_basket_size
            )
        else:
            baskets = _collect_baskets(basket_items)
            occurrences = _explode_pairs(
                baskets if size == max(sizes) else materialize(baskets)
            )
            frequent = _filter_by_support(occurrences, min_support)
        if size in sizes:
            itemsets.append(
                frequent.select(
                    concat("prefix", array("first", "second")).alias("items"), "support"
                )
            )
        if size < max(sizes):
            basket_items = lookup(
                occurrences, frequent.select(*_PAIR_KEYS), _PAIR_KEYS, "left_semi"
            ).select(
                array_append("prefix", col("first")).alias("prefix"),
                "basket",
                col("second").alias("item"),
            )
            basket_items = (
                materialize(basket_items) if may_have_long_baskets else basket_items
            )
    return union_all(itemsets)


def find_weighted_pairs(
    lines: DataFrame,
    weight_fn: Callable[[Column], Column],
    threshold: int,
    max_basket_size: int = MAX_BASKET_SIZE,
) -> DataFrame:
    """Return item pairs (``first`` < ``second``) whose shared baskets have a total ``weight`` above ``threshold``.

    ``lines`` is as for ``find_frequent_itemsets``. ``weight_fn`` maps a basket's item count to a positive integer
    weight. Prefix filtering excludes each item from its longest baskets, up to a cumulative weight of ``threshold``.
    A qualifying pair is still generated from its shortest basket, and its excluded occurrences are recovered by a join.
    """
    # Embed the length in the basket key. Pairs have no prefix, so that column holds a placeholder.
    basket_key = struct("length", col("basket").alias("id")).alias("basket")
    basket_items = lines.select(lit(0).alias("prefix"), "basket", "item")
    weight = weight_fn(col("basket.length"))
    long_baskets = materialize(
        lines.groupBy("basket")
        .count()
        .filter(col("count") > max_basket_size)
        .select("basket")
    )
    short_baskets = _collect_baskets(
        lookup(basket_items, long_baskets, "basket", "left_anti")
    )
    occurrences = _explode_pairs(
        short_baskets.withColumn("length", F.size("items").cast("long")).select(
            "prefix", basket_key, "items"
        )
    )
    if not long_baskets.isEmpty():
        distinct_items = materialize(
            lookup(basket_items, long_baskets, "basket", "left_semi").distinct()
        )
        lengths = distinct_items.groupBy("basket").agg(count("*").alias("length"))
        long_basket_items = materialize(
            lookup(distinct_items, lengths, "basket").select(
                "prefix", basket_key, "item"
            )
        )
        longest_first = [(-col("basket.length")).alias("shortness"), "basket"]
        cumulative_weights = materialize(
            add_window_columns(
                long_basket_items, ["item"], longest_first, totals={"so_far": weight}
            )
        )
        is_excluded = col("so_far") <= threshold
        occurrences = occurrences.unionByName(
            _generate_pairs_by_chunk(
                cumulative_weights.filter(~is_excluded), max_basket_size
            )
        )
        candidates = materialize(occurrences.select(*_PAIR_KEYS).distinct())
        occurrences = occurrences.unionByName(
            _withheld_occurrences(
                candidates, cumulative_weights.filter(is_excluded), long_basket_items
            )
        )
    return (
        occurrences.groupBy("first", "second")
        .agg(F.sum(weight).alias("weight"))
        .filter(col("weight") > threshold)
    )


def _prune_infrequent_items(lines: DataFrame, min_support: int) -> DataFrame:
    """Drop items with fewer than ``min_support`` lines, if that removes enough lines to justify the join."""
    counts = lines.groupBy("item").count()
    is_rare = col("count") < min_support
    rare_line_count, total_line_count = counts.agg(
        F.sum(when(is_rare, col("count"))), F.sum("count")
    ).first()
    if not rare_line_count or rare_line_count < MIN_RARE_SHARE * total_line_count:
        return lines
    return materialize(
        lookup_aggregate(
            lines, counts.filter(~is_rare).select("item"), "item", "left_semi"
        )
    )


def _collect_baskets(basket_items: DataFrame) -> DataFrame:
    """Collect each basket with two or more items into one row. The caller must ensure that no basket is long."""
    baskets = basket_items.groupBy(*_BASKET_KEYS).agg(
        sort_array(collect_set("item")).alias("items")
    )
    return baskets.filter(F.size("items") > 1)


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    first_items = baskets.select(
        *_BASKET_KEYS, "items", posexplode("items").alias("index", "first")
    )
    later_items = F.slice("items", col("index") + 2, F.size("items"))
    return first_items.select(
        *_BASKET_KEYS, "first", explode(later_items).alias("second")
    )


def _filter_by_support(occurrences: DataFrame, min_support: int) -> DataFrame:
    counts = occurrences.groupBy(*_PAIR_KEYS).agg(count("*").alias("support"))
    return materialize(counts.filter(col("support") >= min_support))


def _count_with_long_baskets(
    basket_items: DataFrame,
    long_baskets: DataFrame,
    min_support: int,
    max_basket_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return pair occurrences and the frequent pairs, without enumerating every pair in long baskets.

    The occurrences are a superset of those of the frequent pairs.

    Each item is excluded from its ``min_support - 1`` longest baskets. A frequent pair is still generated from its
    shortest shared basket (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), and its excluded occurrences
    are recovered by a join. A single very large basket therefore generates no candidate pairs of its own.
    """
    short_basket_items = lookup(basket_items, long_baskets, _BASKET_KEYS, "left_anti")
    long_basket_items = materialize(
        lookup(basket_items, long_baskets, _BASKET_KEYS).distinct()
    )
    longest_first = [desc("length"), "basket"]
    excluded = materialize(
        top_k_per_group(
            long_basket_items,
            ["prefix", "item"],
            longest_first,
            min_support - 1,
            "rank",
        )
    )
    retained = materialize(
        long_basket_items.join(excluded, [*_BASKET_KEYS, "item"], "left_anti")
    )
    occurrences = _explode_pairs(_collect_baskets(short_basket_items)).unionByName(
        _generate_pairs_by_chunk(retained, max_basket_size)
    )

    # One item's exclusions cover all of a pair's missed baskets, so the maximum rank bounds the undercount.
    max_undercount = excluded.agg(F.max("rank")).first()[0] or 0
    candidates = _filter_by_support(occurrences, min_support - max_undercount)
    recovered = _withheld_occurrences(candidates, excluded, long_basket_items)
    totals = (
        candidates.union(recovered.select(*_PAIR_KEYS, lit(1)))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("support").alias("support"))
    )
    return occurrences.unionByName(recovered), materialize(
        totals.filter(col("support") >= min_support)
    )


def _withheld_occurrences(
    candidates: DataFrame, excluded: DataFrame, long_basket_items: DataFrame
) -> DataFrame:
    """Recover the occurrences of candidate pairs in baskets where the prefix filter excluded one of their items."""
    recovered = []
    for excluded_side, other_side in (("first", "second"), ("second", "first")):
        probes = lookup(
            candidates,
            excluded.withColumnRenamed("item", excluded_side),
            ["prefix", excluded_side],
        ).select(*_PAIR_KEYS, "basket")
        recovered.append(
            lookup(
                probes,
                long_basket_items.withColumnRenamed("item", other_side),
                [*_BASKET_KEYS, other_side],
                "left_semi",
            )
        )
    return materialize(union_all(recovered).distinct())


def _generate_pairs_by_chunk(
    basket_items: DataFrame, max_basket_size: int
) -> DataFrame:
    """Generate item pairs from possibly long baskets by hashing items into chunks and processing each chunk pair."""
    chunk_counts = basket_items.groupBy(*_BASKET_KEYS).agg(
        ceil(count("*") / max_basket_size).alias("chunks")
    )
    chunks = (
        lookup(basket_items, chunk_counts, _BASKET_KEYS)
        .groupBy(
            *_BASKET_KEYS,
            "chunks",
            pmod(xxhash64("item"), col("chunks")).alias("chunk"),
        )
        .agg(collect_list("item").alias("items"))
    )
    chunk = col("chunk")
    lower = chunks.select(
        *_BASKET_KEYS, "items", chunk, explode(sequence(chunk, col("chunks") - 1))
    )
    upper = chunks.select(
        *_BASKET_KEYS, "items", explode(sequence(lit(0), chunk)), chunk
    )
    chunk_pairs = lower.toDF(*_BASKET_KEYS, "these", "lower", "upper").join(
        upper.toDF(*_BASKET_KEYS, "those", "lower", "upper"),
        [*_BASKET_KEYS, "lower", "upper"],
    )
    return (
        chunk_pairs.withColumn("this", explode("these"))
        .withColumn("that", explode("those"))
        .filter((col("lower") < col("upper")) | (col("this") < col("that")))
        .select(
            *_BASKET_KEYS,
            least("this", "that").alias("first"),
            greatest("this", "that").alias("second"),
        )
    )
