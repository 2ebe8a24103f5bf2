"""Tests that force the large-input and data-skew code paths on small inputs and compare results with brute force."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, make_df, get_plan_metrics, collect_rows
from tillworks.operators import admission, joins, skew
from tillworks.operators.admission import find_losing_batches, validate_batches
from tillworks.operators.clipping import sigma_clip
from tillworks.operators.components import connected_components
from tillworks.operators.constraints import apply_defaults
from tillworks.operators.duplicates import find_conflicting_versions
from tillworks.operators.itemsets import find_frequent_itemsets, find_weighted_pairs
from tillworks.operators.ordered import add_window_columns
from tillworks.schema import PRODUCTS
from tillworks.sources.scratch import materialize


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session that simulates large tables by disabling auto-broadcast joins and AQE partition coalescing."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_distributes_hot_and_null_keys_and_matches_plain_join(cluster, how):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    df = cluster.range(6000, numPartitions=32).select(
        key.alias("key"), (col("id") % 2).alias("value")
    )
    lookup_df = cluster.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    joined = joins.lookup(df, lookup_df, "key", how)
    assert_same_rows(joined, collect_rows(df.join(lookup_df, "key", how)))
    assert largest_task_share(joined) < 0.3


@pytest.mark.parametrize("hot_rows", [0, 1000])
def test_lookup_uses_requested_partition_count(cluster, hot_rows):
    df = cluster.range(3000, numPartitions=8).select(
        greatest("id", lit(hot_rows)).alias("id")
    )
    joined = joins.lookup(df, cluster.range(2000), "id", tasks=20)
    partition_ids = collect_rows(joined.select(spark_partition_id()))
    assert len(partition_ids) == 2000 and len(set(partition_ids)) == 20


def test_lookup_matches_hot_key_with_narrower_type(cluster):
    df = cluster.range(600, numPartitions=8).select(lit(7).alias("id"))
    assert joins.lookup(df, cluster.range(10), "id").count() == 600


def test_lookup_pushes_key_range_of_small_input_down_to_large_table(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    df = materialize(
        make_df(session, [(99_990,), (99_990,), (100_005,), (None,)], "id bigint")
    )
    unmatched_df = joins.lookup(
        df, materialize(session.range(100_000)), "id", "left_anti"
    )
    assert_same_rows(unmatched_df, [(100_005,), (None,)])
    unmatched_df.explain("formatted")
    assert "GreaterThanOrEqual(id,99990)" in capsys.readouterr().out


def test_key_range_filter_uses_separate_range_for_outlier_key(cluster):
    ids = make_df(
        cluster,
        [(key,) for key in (17, *range(99_000, 99_500), 2**60, None)],
        "id bigint",
    )
    assert joins.filter_by_key_ranges(ids, cluster.range(100_000), "id").count() == 501


@pytest.mark.parametrize("keys", [["key"], []])
def test_add_window_columns_matches_native_window_and_splits_skewed_groups(
    cluster, keys
):
    rng = random.Random(1)
    start = datetime(2025, 1, 1)
    data = [
        (
            rng.choice([None, 5, rng.randrange(300)]),
            start + timedelta(microseconds=rng.randrange(40)),
            row_id,
        )
        + (rng.choice([None, 1, -2]),)
        for row_id in range(6000)
    ]
    df = materialize(
        make_df(cluster, data, "key bigint, at timestamp_ntz, id bigint, value int")
    )
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("at", "id")
    amount = coalesce(value, lit(0))
    result = add_window_columns(
        df, keys, ["at", "id"], {"total": amount}, {"before": value}, {"after": value}
    )
    expected = df.select(
        "*",
        F.sum(amount).over(window),
        lag(value).over(window),
        lead(value).over(window),
    )
    assert_same_rows(result, collect_rows(expected))
    assert largest_task_share(result) < 0.3


@pytest.mark.parametrize("max_basket, min_support", [(256, 3), (4, 3), (4, 1)])
def test_frequent_itemsets_match_brute_force(spark, max_basket, min_support):
    rng = random.Random(2)
    baskets = [
        rng.choices(range(22), k=rng.choice([1, 2, 3, 3, 4, 9, 20])) for _ in range(40)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(sorted(set(basket)), size)
    )
    basket_items = make_df(
        spark,
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        "basket int, item bigint",
    )
    result = find_frequent_itemsets(basket_items, min_support, [2, 3], max_basket)
    assert_same_rows(
        result,
        [
            (list(items), count)
            for items, count in counts.items()
            if count >= min_support
        ],
    )


@pytest.mark.parametrize("max_basket, floor", [(256, 30), (4, 30), (4, 0)])
def test_weighted_pairs_match_brute_force(spark, max_basket, floor):
    rng, weights = random.Random(2), Counter()
    baskets = [
        rng.choices(range(22), k=rng.choice([1, 2, 3, 4, 9, 20])) for _ in range(40)
    ]
    for items in map(set, baskets):
        weights.update(dict.fromkeys(combinations(sorted(items), 2), 100 // len(items)))
    basket_items = make_df(
        spark,
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        "basket int, item bigint",
    )
    result = find_weighted_pairs(
        basket_items, lambda basket_size: F.floor(100 / basket_size), floor, max_basket
    )
    assert_same_rows(
        result, [(*pair, weight) for pair, weight in weights.items() if weight > floor]
    )


@pytest.mark.parametrize("also_sold_alone", [False, True])
def test_oversized_baskets_count_toward_support_without_pair_explosion(
    spark, also_sold_alone
):
    items = spark.range(50_000).withColumnRenamed("id", "item")
    basket_ids = [*map(lit, range(-4, 0)), *([col("item")] if also_sold_alone else [])]
    df = items.select(explode(array(*basket_ids)).alias("basket"), "item")
    df = df.union(
        make_df(
            spark,
            [(-9, item) for item in (3, 30, 300, 3000)],
            "basket bigint, item bigint",
        )
    )
    assert collect_rows(find_frequent_itemsets(df, 5, [4])) == [([3, 30, 300, 3000], 5)]


def test_connected_components_of_chain_star_and_cycle(cluster):
    chain = random.Random(3).sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(300, 400)],
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (8, 8),
    ]
    expected = [(node, 1000) for node in chain if node != 1000] + [
        (node, 300) for node in (*range(301, 400), 500)
    ]
    assert_same_rows(
        connected_components(make_df(cluster, edges, "a bigint, b bigint")),
        [*expected, (2, 1), (3, 1)],
    )


@pytest.mark.parametrize("shape", ["chain", "tangle", "early_giant", "late_giant"])
def test_batch_conflict_resolution_matches_sequential_processing(
    cluster, shape, monkeypatch
):
    monkeypatch.setattr(admission, "RANGE_ROWS", 200)
    rng = random.Random(4)
    batches = {
        i: {i, i + 1} if shape == "chain" else set(rng.sample(range(500), 2))
        for i in range(300)
    }
    if shape.endswith("giant"):
        batches[2 if shape == "early_giant" else 200] = (
            set(range(500)) - batches[0] - batches[1]
        )
    accepted_keys, rejected_batches = set(), []
    for batch_id, batch_keys in batches.items():
        if accepted_keys.isdisjoint(batch_keys):
            accepted_keys |= batch_keys
        else:
            rejected_batches.append((batch_id,))
    cluster.conf.set("spark.sql.shuffle.partitions", "4")
    batch_keys = make_df(
        cluster,
        [(batch_id, key) for batch_id in batches for key in batches[batch_id]],
        "batch_id bigint, claim bigint",
    )
    assert_same_rows(find_losing_batches(batch_keys), rejected_batches)


@pytest.mark.parametrize(
    "shape, partitions, walks",
    [("chain", 4, 1), ("chain", 200, 1), ("sent_twice", 4, 0)],
)
def test_batch_conflict_resolution_passes_do_not_grow_with_partition_count(
    cluster, shape, partitions, walks
):
    cluster.conf.set("spark.sql.shuffle.partitions", partitions)
    key = col("id") if shape == "chain" else col("id") % 150 * 2
    incoming = (
        cluster.range(300)
        .select("id", explode(array(key, key + 1)))
        .toDF("batch_id", "product_id")
    )
    existing_tables = {"products": make_df(cluster, [], PRODUCTS.schema)}
    with (
        patch.object(
            admission, "_settle_ranges", wraps=admission._settle_ranges
        ) as resolve_spy,
        patch.object(skew, "_hot_hashes", wraps=skew._hot_hashes) as hot_key_spy,
    ):
        result = validate_batches(
            apply_defaults(incoming, PRODUCTS), PRODUCTS, existing_tables
        )
    assert (
        result.filter("accepted").count(),
        resolve_spy.call_count,
        hot_key_spy.call_count,
    ) == (150, walks, 1)


@pytest.mark.parametrize("max_values", [10_000, 20, 0])
def test_sigma_clip_single_task_and_distributed_paths_agree(spark, max_values):
    rng = random.Random(5)
    groups = {
        "tailed": [round(rng.lognormvariate(3, 1), 1) for _ in range(300)],
        None: [1e12 + rng.randrange(8) for _ in range(60)] + [1e12 + 90],
        "equal": [0.1] * 7,
        "on_the_limit": [0.0] * 9 + [10.0],
    }
    expected = []
    for group, values in groups.items():
        inliers, previous = values, []
        while len(inliers) != len(previous):
            previous, mean, threshold = (
                inliers,
                statistics.mean(inliers),
                3 * statistics.pstdev(inliers) * (1 + 1e-9),
            )
            inliers = [value for value in previous if abs(value - mean) <= threshold]
        expected.append(
            (
                group,
                len(inliers),
                len(values) - len(inliers),
                statistics.mean(inliers),
                min(inliers),
                max(inliers),
            )
        )
    ignored = [("equal", None), ("equal", float("nan")), ("endless", float("-inf"))]
    df = make_df(
        spark,
        [(group, value) for group in groups for value in groups[group]] + ignored,
        "kind string, price double",
    )
    assert_same_rows(sigma_clip(df, "kind", "price", 3, max_values), expected)


@pytest.mark.parametrize("hot_copies", [0, 1000])
def test_conflict_detection_shuffles_unskewed_rows_once_and_preaggregates_hot_duplicates(
    cluster, hot_copies
):
    row_id = least("id", lit(2000))
    df = cluster.range(2000 + hot_copies, numPartitions=8).select(
        (row_id % 1999).alias("key"), row_id.alias("value")
    )
    conflicts = find_conflicting_versions(df, "key")
    assert_same_rows(
        conflicts,
        [(0, 2, 2, "value")]
        + ([(1, hot_copies + 1, 2, "value")] if hot_copies else []),
    )
    assert sum(get_plan_metrics(conflicts, "Exchange", "shuffleRecordsWritten")) < 2020


def test_conflict_detection_avoids_single_task_sort_for_hot_key(cluster):
    key = when(col("id") % 5 == 0, 0).otherwise(col("id"))
    conflicts = find_conflicting_versions(
        cluster.range(5000, numPartitions=8).withColumn("key", key), "key"
    )
    assert_same_rows(conflicts, [(0, 1000, 1000, "id")])
    assert max(get_plan_metrics(conflicts, "Exchange", "shuffleRecordsWritten")) == 4000


def test_conflict_detection_deduplicates_before_shuffle_when_most_rows_are_duplicates(
    cluster,
):
    key = F.floor(col("id") / 10)
    df = cluster.range(5000, numPartitions=4).select(
        key.alias("key"), (key % 7).alias("value")
    )
    conflicts = find_conflicting_versions(df, "key")
    assert_same_rows(conflicts, [])
    assert (
        sum(get_plan_metrics(conflicts, "Exchange", "shuffleRecordsWritten")) == 2 * 500
    )


@pytest.mark.parametrize(
    ("copies", "lone_keys"), [(0, 0), (1, 1000), (30, 1000), (30, 0)]
)
def test_conflict_detection_handles_edge_cases_consistently_across_code_paths(
    cluster, copies, lone_keys
):
    long_text = "x" * 100
    versions_by_key = {
        None: [("a", 1.0), ("b", 2.0)],
        "copied": [(long_text, 1.0), (long_text, 1.0)],
        "zero": [("a", 0.0), ("a", -0.0)],
        "missing": [(None, None), (None, float("nan"))],
        "": [(None, 1.0), ("", 1.0)],
        "long": [
            (long_text + "a", 1.0),
            (long_text + "b", None),
            (long_text + "a", 1.0),
        ],
        "case": [("a", 0.0), ("A", 0.0), ("a ", 0.0), ("a", -0.0)],
    }
    rows = copies * [
        (key, *version)
        for key, versions in versions_by_key.items()
        for version in versions
    ]
    rows += [(str(i), "a", 1.0) for i in range(lone_keys)]
    conflicts = find_conflicting_versions(
        make_df(cluster, rows, "`the.code` string, `a.text` string, n double"),
        "the.code",
    )
    expected = [
        ("", 2 * copies, 2, "a.text"),
        ("long", 3 * copies, 2, "a.text,n"),
        ("case", 4 * copies, 3, "a.text"),
    ]
    assert_same_rows(conflicts, expected if copies else [])
    assert [dtype for _, dtype in conflicts.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "string",
    ]


def test_conflict_detection_respects_collation_of_hot_key(cluster):
    unique_rows = [(str(i), 1) for i in range(500)]
    df = make_df(
        cluster, 100 * [("a", 1)] + [("A", 2), *unique_rows], "key string, value int"
    )
    conflicts = find_conflicting_versions(
        df.withColumn("key", collate("key", "UNICODE_CI_AI")), "key"
    )
    assert_same_rows(conflicts.drop("key"), [(101, 2, "value")])
