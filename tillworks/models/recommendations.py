"""Item-to-item product recommendations based on co-occurrence in orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillworks.operators.itemsets import find_weighted_pairs
from tillworks.operators.joins import lookup, lookup_aggregate
from tillworks.operators.ordered import top_k_per_group, add_window_columns
from tillworks.session import run_concurrently
from tillworks.sources.scratch import frees_scratch, materialize
from tillworks.sources.tables import Tables

CUTOFF_DATE = date(2025, 1, 1)
# Larger orders are a weaker signal for any one product pair. An order with this many products gets half weight.
HALF_WEIGHT_PRODUCTS = 20
# Smoothing pseudo-count: rule strength is shrunk as if each product had this many extra buyers with no co-purchases.
PRIOR_BUYERS = 1
# Number of a product's association rules per page. Each page is shuffled as one row.
PAGE_SIZE = 256
# Approximate maximum number of candidates aggregated per task, used to choose the partition count.
CANDIDATES_PER_TASK = 2_000_000
# Number of aggregation tasks per reader task, which only forwards candidates.
TASKS_PER_READER = 4
# Weights are fixed-point integers with this scale, so that their sums do not depend on row order.
_FIXED_POINT_SCALE = 10**9


@frees_scratch
def recommend_products(
    shop: Tables, k: int = 5, cut_off: date = CUTOFF_DATE, chance_orders: float = 1.0
) -> DataFrame:
    """Return the top ``k`` unpurchased products, by ``position``, for each customer who bought before the cutoff.

    Each purchased product contributes its most frequently co-purchased products as candidates, enough for ``k`` to be
    new to the customer. Strengths are summed per candidate. A noise floor of ``chance_orders`` is subtracted from each
    pair's co-occurrence weight, so strength grows from zero as support increases. If there are too few candidates,
    the remaining positions fall back to the products with the most buyers.
    """
    orders = (
        shop["orders"]
        .filter(col("order_date") < cut_off)
        .select("order_id", "customer_id")
    )
    orders = lookup(
        orders, shop["customers"].select("customer_id"), "customer_id", "left_semi"
    )
    order_items = shop["order_items"].select("order_id", "product_id")
    valid_items = lookup(
        order_items, shop["products"].select("product_id"), "product_id", "left_semi"
    )
    purchases = materialize(
        lookup(valid_items, orders, "order_id", keys_from=order_items)
    )
    interactions = materialize(purchases.select("customer_id", "product_id").distinct())
    buyer_counts = materialize(
        interactions.groupBy("product_id").agg(count("*").alias("buyers"))
    )
    history_sizes = materialize(
        interactions.groupBy("customer_id").agg(count("*").alias("size"))
    )
    # This many rules per purchased product are guaranteed to include k products that are new to the customer.
    depth = col("size") - 1 + k
    history = materialize(
        lookup(
            interactions,
            history_sizes.select("customer_id", depth.alias("depth")),
            "customer_id",
        )
    )

    spark = history.sparkSession
    pages, popular = run_concurrently(
        spark,
        [
            lambda: _paginate_rules(
                _build_association_rules(purchases, buyer_counts, chance_orders)
            ),
            lambda: _rank_popular_products(buyer_counts, history, k),
        ],
    )
    n_rules = pages.agg(F.sum(size("companions"))).first()[0] or 0
    max_candidates = (
        history_sizes.agg(
            F.sum(least(col("size") * depth, lit(n_rules)) + depth)
        ).first()[0]
        or 0
    )
    tasks = max(
        spark.sparkContext.defaultParallelism, 1 + max_candidates // CANDIDATES_PER_TASK
    )
    base_df = popular.unionByName(
        history.withColumn("owned", lit(True)), allowMissingColumns=True
    )
    candidates = (
        _union_with_candidates(base_df, pages, history, tasks)
        .groupBy("customer_id", "part", "product_id")
        .agg(
            F.sum("strength").alias("strength"),
            F.min("rank").alias("rank"),
            count("owned").alias("owned"),
        )
        .filter(col("owned") == 0)
    )
    sort_order = [desc("strength"), asc_nulls_last("rank"), "product_id"]
    top_k = top_k_per_group(candidates, ["customer_id"], sort_order, k, "position")
    return top_k.select("customer_id", "position", "product_id")


def _build_association_rules(
    purchases: DataFrame, buyer_counts: DataFrame, chance_orders: float
) -> DataFrame:
    """Build product-to-``companion`` rules, each with its ``strength`` and its rank within the product as ``place``."""

    def basket_weight(n_products: Column) -> Column:
        return ceil(_FIXED_POINT_SCALE / (1 + n_products / HALF_WEIGHT_PRODUCTS))

    baskets = purchases.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    noise_floor = round(chance_orders * _FIXED_POINT_SCALE)
    pairs = materialize(find_weighted_pairs(baskets, basket_weight, noise_floor))
    directed_pairs = pairs.union(pairs.select("second", "first", "weight")).toDF(
        "product_id", "companion", "weight"
    )
    strength = ceil((col("weight") - noise_floor) / (col("buyers") + PRIOR_BUYERS))
    rules = lookup(directed_pairs, buyer_counts, "product_id").select(
        "product_id", "companion", strength.alias("strength")
    )
    sort_order = [-col("strength"), "companion"]
    return add_window_columns(
        rules, ["product_id"], sort_order, {"place": lit(1)}, keys_from=directed_pairs
    )


def _paginate_rules(rules: DataFrame) -> DataFrame:
    """Collect rules into ``companions`` and ``strengths`` arrays per product and 0-based ``page``, strongest first."""
    sorted_rules = sort_array(
        collect_list(struct("place", "companion", "strength"))
    ).alias("rules")
    pages = rules.groupBy("product_id", _page_of(col("place")).alias("page")).agg(
        sorted_rules
    )
    array_cols = col("rules.companion").alias("companions"), col(
        "rules.strength"
    ).alias("strengths")
    return materialize(pages.select("product_id", "page", *array_cols))


def _union_with_candidates(
    base_df: DataFrame, pages: DataFrame, history: DataFrame, tasks: int
) -> DataFrame:
    """Union ``base_df`` with each rule-based candidate and its ``strength``, partitioned by customer and ``part``.

    A product's rules are read in rank order up to the customer's ``depth``, so a best seller yields a few candidates
    per buyer rather than one per co-purchased product. Candidates still far outnumber purchases, so they are shuffled
    as arrays and exploded only in the task that aggregates them. A customer who needs more than one page could
    overload that task, so their rows are spread across all tasks by salting ``part`` with the candidate's product id.
    """
    is_multi_page = col("depth") > PAGE_SIZE
    first_page = history.filter(~is_multi_page).withColumn(
        "page", _page_of(col("depth"))
    )
    last_pages = pages.groupBy("product_id").agg(F.max("page").alias("last"))
    page = explode(sequence(lit(0), least("last", _page_of(col("depth")))))
    all_pages = lookup_aggregate(
        history.filter(is_multi_page), last_pages, "product_id"
    ).withColumn("page", page)
    n_readers = max(
        history.sparkSession.sparkContext.defaultParallelism, tasks // TASKS_PER_READER
    )
    single_page_df = _read_pages(first_page, pages, n_readers)
    multi_page_df = _read_pages(all_pages, pages, n_readers)

    exploded_rules = inline_outer(arrays_zip("companions", "strengths"))
    flat_df = multi_page_df.select(
        "customer_id", "depth", exploded_rules.alias("product_id", "strength")
    )
    flat_df = flat_df.unionByName(base_df, allowMissingColumns=True)
    salted_df = flat_df.withColumn("part", when(is_multi_page, col("product_id")))
    partitioned_df = (
        salted_df.unionByName(single_page_df, allowMissingColumns=True)
        .drop("depth")
        .repartition(tasks, "customer_id", "part")
    )
    return partitioned_df.select(
        "*", exploded_rules.alias("companion", "listed_strength")
    ).select(
        "customer_id",
        "part",
        coalesce("companion", "product_id").alias("product_id"),
        coalesce("listed_strength", "strength").alias("strength"),
        "rank",
        "owned",
    )


def _read_pages(page_requests: DataFrame, pages: DataFrame, tasks: int) -> DataFrame:
    """Look up the rule arrays for each requested product and ``page``, truncated to the customer's ``depth``."""
    length = least(col("depth") - col("page") * PAGE_SIZE, lit(PAGE_SIZE)).cast("int")
    array_cols = [
        F.slice(name, 1, length).alias(name) for name in ("companions", "strengths")
    ]
    return lookup(page_requests, pages, ["product_id", "page"], tasks=tasks).select(
        "customer_id", "depth", *array_cols
    )


def _page_of(place: Column) -> Column:
    return floor((place - 1) / PAGE_SIZE)


def _rank_popular_products(
    buyer_counts: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    """Return fallback candidates with a popularity ``rank``, covering each customer's top ``k`` unpurchased products."""
    ranked = add_window_columns(
        buyer_counts, [], [-col("buyers"), "product_id"], totals={"rank": lit(1)}
    )
    ranks = materialize(ranked.drop("buyers"))
    # A customer's first k unpurchased ranks are in the overall top k, or within k ranks after a top-ranked purchase.
    top_purchased = lookup(history, ranks, "product_id").filter(
        col("rank") <= col("depth")
    )
    start_ranks = top_purchased.select("customer_id", "depth", "rank")
    start_ranks = start_ranks.union(
        history.select("customer_id", "depth", lit(0)).distinct()
    )
    candidate_ranks = start_ranks.withColumn(
        "rank", explode(sequence(col("rank") + 1, col("rank") + k))
    )
    return lookup(candidate_ranks, ranks, "rank")
