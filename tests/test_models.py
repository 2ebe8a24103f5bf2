"""Tests for model accuracy on held-out data, recovery of synthetic patterns, and data leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, length, when

from tests.support import (
    assert_same_rows,
    make_df,
    get_plan_metrics,
    collect_rows,
    run_sql,
    write_data_folder,
)
from tillworks.models import (
    anomalies,
    cancellation,
    demand,
    gap_fillers,
    matching,
    queries,
    recommendations,
    segments,
)
from tillworks.schema import CUSTOMERS, LISTINGS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.tables import read_stored, read_table


@pytest.fixture(scope="module")
def shop(sample_data):
    return str(sample_data / "sf0.01")


def customer(key: int) -> dict:
    return {"customer_id": key, "state": "Goa", "join_date": date(2022, 1, 1)}


def test_rating_predictions_beat_mean_baseline_on_holdout(spark, shop):
    result = queries.learn_missing_ratings(spark, shop).toPandas()
    assert len(result) == read_table(spark, shop, "listings").count()
    assert result.predicted_rating.between(1, 5).all()
    labeled = result.dropna(subset="known_rating")
    test = labeled[labeled.held_out]
    mean = labeled[~labeled.held_out].known_rating.mean()
    assert np.linalg.norm(
        test.known_rating - test.predicted_rating
    ) < 0.85 * np.linalg.norm(test.known_rating - mean)


def test_category_predictions_are_accurate_on_holdout(spark, shop):
    result = queries.learn_missing_categories(spark, shop).toPandas()
    assert (result.predicted_category.isna() == result.title.isna()).all()
    assert result.groupby("title").predicted_category.nunique().max() == 1
    test = result[result.held_out].dropna(subset=["title", "known_category"])
    assert (test.predicted_category == test.known_category).mean() > 0.85


@pytest.mark.parametrize(
    "model, label, value",
    [
        (gap_fillers.predict_ratings, "rating", 1.0),
        (gap_fillers.predict_categories, "category", "other"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_data, model, label, value
):
    listings = read_table(spark, str(sample_data / "sf0.001"), "listings")
    relabeled = listings.withColumn(
        label, when(gap_fillers.is_held_out(), value).otherwise(col(label))
    )
    original_predictions, relabeled_predictions = (
        collect_rows(model(df).select("listing_code", f"predicted_{label}"))
        for df in (listings, relabeled)
    )
    assert_same_rows(original_predictions, relabeled_predictions)


def test_category_model_separates_classes_with_shared_tokens(spark):
    rows = [
        {"listing_code": f"L{copy}", "title": f"a{i} b{j}", "category": f"c{i}_{j}"}
        for i in range(25)
        for j in range(25)
        for copy in range(3)
    ]
    held_out = (
        gap_fillers.predict_categories(make_df(spark, rows, LISTINGS))
        .where("held_out")
        .collect()
    )
    assert len(held_out) == 625 and all(
        row.predicted_category == row.known_category for row in held_out
    )


def test_rating_model_uses_mid_title_tokens(spark):
    rows = [
        {
            "listing_code": f"L{i}",
            "title": f"acme {word[0]}{i} {word} lamp",
            "rating": rating,
        }
        for i in range(100)
        for word, rating in (("superb", 5.0), ("flimsy", 2.0))
    ]
    held_out = (
        gap_fillers.predict_ratings(make_df(spark, rows, LISTINGS))
        .where("held_out")
        .collect()
    )
    assert all(
        row.predicted_rating == pytest.approx(row.known_rating, abs=0.3)
        for row in held_out
    )


def test_imputation_models_handle_one_or_zero_training_examples(spark):
    rows = [
        {
            "listing_code": "L1",
            "title": "red lamp",
            "category": " Home ",
            "rating": 3.5,
        },
        {
            "listing_code": "L5",
            "title": "?!",
            "category": "Toys",
            "rating": 2.0,
            "initial_price": float("inf"),
        },
        {"rating": 9.0},
    ]
    one_example_df = make_df(spark, rows, LISTINGS)
    no_examples_df = make_df(spark, rows[1:], LISTINGS)
    assert {
        row.predicted_rating
        for row in gap_fillers.predict_ratings(one_example_df).collect()
    } == {3.5}
    assert {
        row.predicted_rating
        for row in gap_fillers.predict_ratings(no_examples_df).collect()
    } == {None}
    predicted = gap_fillers.predict_categories(one_example_df).select(
        "title", "predicted_category"
    )
    assert_same_rows(predicted, [("red lamp", "home"), ("?!", "home"), (None, None)])
    assert {
        row.predicted_category
        for row in gap_fillers.predict_categories(no_examples_df).collect()
    } == {None}


def test_cancellation_model_ranks_cancelled_orders_higher_without_label_leakage(
    spark, shop
):
    customers, orders = read_stored(spark, shop, "customers", "orders")
    is_held_out = col("order_date") >= cancellation.TRAINING_CUTOFF_DATE
    result = (
        cancellation.predict_cancellations(customers, orders)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    assert len(result) == orders.where(is_held_out).count()
    assert result.cancel_probability.between(0, 1).all()
    cancelled, delivered = (
        result.cancel_probability[result.was_cancelled == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert (cancelled[:, None] > delivered).mean() > 0.7

    relabeled = orders.withColumn(
        "status", when(is_held_out, "Cancelled").otherwise(col("status"))
    )
    rescored = (
        cancellation.predict_cancellations(customers, relabeled)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    assert np.allclose(
        rescored.cancel_probability, result.cancel_probability, atol=1e-5
    )


def test_cancellation_model_learns_synthetic_rule_and_scores_edge_cases(spark):
    train = [
        (
            key,
            key % 20,
            date(2024, 1, 1),
            "Cancelled" if key % 3 == 0 else "Delivered",
            Decimal(9 if key % 3 else 900),
        )
        for key in range(300)
    ]
    cutoff = cancellation.TRAINING_CUTOFF_DATE
    test = [
        (-1, 1, cutoff, None, Decimal(900)),
        (-2, 1, cutoff, "", Decimal(9)),
        (-3, 99, cutoff, None, Decimal(-1)),
    ]
    orders = make_df(
        spark,
        [
            *train,
            *test,
            (-4, None, cutoff, "cancelled", None),
            (-5, 1, None, None, None),
        ],
        ORDERS.schema,
    )
    result = cancellation.predict_cancellations(
        make_df(spark, map(customer, range(20)), CUSTOMERS.schema), orders
    )
    probabilities = dict(result.select("order_id", "cancel_probability").collect())
    assert probabilities.keys() == {-1, -2, -3, -4} and all(
        0 <= p <= 1 for p in probabilities.values()
    )
    assert probabilities[-1] > 0.9 and probabilities[-2] < 0.1


def test_cancellation_model_handles_single_class_training_data(spark):
    orders = make_df(
        spark,
        [
            (1, 1, date(2024, 1, 1), "Delivered", None),
            (2, None, date(2025, 1, 1), None, None),
        ],
        ORDERS.schema,
    )
    customers = make_df(spark, [customer(1)], CUSTOMERS.schema)
    assert collect_rows(cancellation.predict_cancellations(customers, orders)) == [
        (2, None, 0.0)
    ]


def test_forecast_beats_training_mean_baseline(spark, shop):
    _, units = run_sql(
        shop,
        """SELECT category, strftime(order_date, '%Y-%m'), sum(quantity) FROM shop_order_items
           JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
           WHERE quantity > 0 AND category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    )
    actual = {(category, month): total for category, month, total in units}
    training_months = {month for _, month in actual if month < "2025-04"}
    means = Counter()
    for (category, month), total in actual.items():
        means[category] += (
            total / len(training_months) if month in training_months else 0
        )
    result = queries.forecast_category_demand(spark, shop).collect()
    assert len(result) == 3 * len(+means)
    assert all(
        row.actual_units == actual.get((row.category, row.month), 0)
        and row.forecast_units >= 0
        for row in result
    )
    error = sum(abs(row.actual_units - row.forecast_units) for row in result)
    assert error < 0.8 * sum(
        abs(row.actual_units - means[row.category]) for row in result
    )


@pytest.mark.parametrize(
    "history, expected",
    [(36, [4000, 2010, 2020]), (5, [2000, 2010, 2020]), (1, [1990] * 3)],
)
def test_forecast_recovers_synthetic_trend_and_seasonality(spark, history, expected):
    months = {
        offset: date(2025 + (3 + offset) // 12, (3 + offset) % 12 + 1, 15)
        for offset in range(-history, 1)
    }
    orders = make_df(
        spark,
        [{"order_id": offset, "order_date": day} for offset, day in months.items()],
        ORDERS.schema,
    )
    units = {
        offset: (2000 + 10 * offset) * (2 if day.month == 4 else 1)
        for offset, day in months.items()
    } | {0: 7}
    order_items = make_df(
        spark,
        [
            (offset, offset, 1, quantity, None, None)
            for offset, quantity in units.items()
        ],
        ORDER_ITEMS.schema,
    )
    products = make_df(spark, [{"product_id": 1, "category": "Toys"}], PRODUCTS.schema)
    result = (
        demand.forecast_category_demand(products, orders, order_items)
        .orderBy("month")
        .collect()
    )
    assert [row.actual_units for row in result] == [7, 0, 0]
    assert [row.forecast_units for row in result] == pytest.approx(expected, rel=0.005)


def test_seasonal_amplitude_grows_gradually_with_history_length():
    def units_at(t: int) -> int:
        return round(1000 + 300 * math.cos(t * math.pi / 2 + 0.7))

    amplitudes = [
        np.ptp(demand._fit_seasonality({t: units_at(t) for t in range(-n, 0)})[0])
        for n in range(10, 30)
    ]
    assert amplitudes[:3] == [0, 0, 0] and amplitudes[-1] == pytest.approx(
        0.46, abs=0.01
    )
    assert np.abs(np.diff(amplitudes)).max() < 0.1


def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, shop):
    result = queries.segment_customers(spark, shop).toPandas()
    log_features = np.log1p(
        result[list(segments.RFM_FEATURES)].astype(float).to_numpy()
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centers = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.95
    assert (
        distances[np.arange(len(points)), result.segment].sum()
        < 0.35 * (points**2).sum()
    )
    assert list(centers[:, 2]) == sorted(centers[:, 2])


@pytest.mark.parametrize(
    "amounts, expected", [([5, 5, 5], [0, 0, 0]), ([900, 5, 5], [1, 0, 0])]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, amounts, expected
):
    customers = make_df(spark, map(customer, range(3)), CUSTOMERS.schema)
    orders = make_df(
        spark,
        [
            (key, key, date(2024, 1, 1), None, Decimal(amount))
            for key, amount in enumerate(amounts)
        ],
        ORDERS.schema,
    )
    result = segments.segment_customers(customers, orders)
    assert_same_rows(result.select("customer_id", "segment"), enumerate(expected))


def test_recommendations_beat_popularity_baseline(spark, shop):
    _, purchases = run_sql(
        shop,
        """SELECT DISTINCT customer_id, product_id, order_date < DATE '2025-01-01' FROM shop_order_items
           JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
           JOIN shop_customers USING (customer_id) WHERE order_date IS NOT NULL""",
    )
    train = defaultdict(set)
    test = defaultdict(set)
    recommended = defaultdict(dict)
    for buyer, product, is_train in purchases:
        (train if is_train else test)[buyer].add(product)
    for buyer, position, product in queries.recommend_products(spark, shop).collect():
        recommended[buyer][product] = position
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommended.keys() == train.keys()
    for buyer, positions in recommended.items():
        assert sorted(positions.values()) == list(
            range(1, min(5, len(buyer_counts) - len(train[buyer])) + 1)
        )
        assert positions.keys() <= buyer_counts.keys() - train[buyer]
    hits = sum(not test[buyer].isdisjoint(recommended[buyer]) for buyer in train)
    baseline_hits = sum(
        not test[buyer].isdisjoint(
            islice((p for p in popular if p not in train[buyer]), 5)
        )
        for buyer in train
    )
    assert hits > 1.3 * baseline_hits


def test_recommendations_fall_back_to_popularity_until_candidates_are_exhausted(
    spark, tmp_path
):
    purchases = {1: range(1, 10), 2: [1, 2, 4, 5, 6, 7], 3: [2]}
    data_dir = write_data_folder(
        tmp_path,
        shop_customers=map(customer, purchases),
        shop_products=[{"product_id": key} for key in range(1, 12)],
        shop_orders=[
            (buyer, buyer, date(2024, 1, 1), None, None) for buyer in purchases
        ],
        shop_order_items=[
            (100 * buyer + key, buyer, key, 1, None, None)
            for buyer in purchases
            for key in purchases[buyer]
        ],
    )
    expected = {2: [3, 8, 9], 3: [1, 4, 5, 6, 7]}
    rows = [
        (buyer, position, key)
        for buyer, keys in expected.items()
        for position, key in enumerate(keys, start=1)
    ]
    assert_same_rows(queries.recommend_products(spark, data_dir), rows)


def write_shop_with_orders(data_dir, orders: list[tuple[int, Sequence[int]]]) -> str:
    """Write the shop tables from (customer_id, product_ids) pairs, one per order, and return the data directory."""
    order_items = [
        (order_id, product)
        for order_id, (_, products) in enumerate(orders)
        for product in products
    ]
    return write_data_folder(
        data_dir,
        shop_customers=map(customer, {buyer for buyer, _ in orders}),
        shop_products=[
            {"product_id": product}
            for product in {product for _, product in order_items}
        ],
        shop_orders=[
            (order_id, buyer, date(2024, 1, 1), None, None)
            for order_id, (buyer, _) in enumerate(orders)
        ],
        shop_order_items=[
            (item_id, *item, 1, None, None) for item_id, item in enumerate(order_items)
        ],
    )


def test_recommends_co_purchased_products_despite_many_ties(spark, tmp_path):
    co_purchases = [(1, [0, product]) for product in range(1, 61)] * 3
    best_sellers = [
        (buyer, [product]) for buyer in range(10, 15) for product in range(100, 105)
    ]
    data_dir = write_shop_with_orders(
        tmp_path, [*co_purchases, *best_sellers, (2, [0]), (2, [2])]
    )
    result = (
        queries.recommend_products(spark, data_dir)
        .where("customer_id = 2")
        .orderBy("position")
    )
    assert [row.product_id for row in result.collect()] == [1, 3, 4, 5, 6]


def test_recommendations_avoid_pair_explosion_on_large_overlapping_orders(
    spark, tmp_path
):
    data_dir = write_shop_with_orders(
        tmp_path,
        [
            *[(buyer, range(50_000)) for buyer in (1, 2, 3)],
            *[(4, [70, 900])] * 2,
            (5, [70]),
        ],
    )
    result = (
        queries.recommend_products(spark, data_dir)
        .where("customer_id <> 4")
        .orderBy("position")
    )
    assert collect_rows(result.select("customer_id", "product_id")) == [
        (5, key) for key in (900, 0, 1, 2, 3)
    ]


def test_recommendations_do_not_shuffle_one_row_per_candidate(spark, tmp_path):
    orders = [
        (buyer, random.Random(buyer).sample(range(80), 40)) for buyer in range(100)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = queries.recommend_products(
        session, write_shop_with_orders(tmp_path, orders)
    )
    assert len(result.collect()) == 500
    # Each of the 4,000 purchases generates 44 candidates.
    assert (
        0
        < sum(get_plan_metrics(result, "Exchange", "shuffleRecordsWritten"))
        < 15 * 4000
    )


@pytest.mark.parametrize("page_size", [8, 256])
def test_recommendations_match_brute_force(spark, tmp_path, monkeypatch, page_size):
    monkeypatch.setattr(recommendations, "PAGE_SIZE", page_size)
    rng = random.Random(3)
    orders = [
        (int(90 * rng.random() ** 2), rng.choices(range(40), k=rng.randint(1, 7)))
        for _ in range(200)
    ]
    purchases = defaultdict(set)
    weights = Counter()
    rules = defaultdict(list)
    for buyer, keys in orders:
        purchases[buyer].update(keys)
        weights.update(
            dict.fromkeys(
                permutations(set(keys), 2), math.ceil(10**9 / (1 + len(set(keys)) / 20))
            )
        )
    buyer_counts = Counter(key for keys in purchases.values() for key in keys)
    ranks = {
        key: rank
        for rank, key in enumerate(
            sorted(buyer_counts, key=lambda k: (-buyer_counts[k], k)), start=1
        )
    }
    for (antecedent, consequent), weight in weights.items():
        if weight > 10**9:
            rules[antecedent].append(
                (
                    -math.ceil((weight - 10**9) / (buyer_counts[antecedent] + 1)),
                    consequent,
                )
            )

    expected = []
    for buyer, keys in purchases.items():
        top_k, negated_scores = len(keys) + 4, Counter()
        for key in keys:
            negated_scores.update(
                {consequent: value for value, consequent in sorted(rules[key])[:top_k]}
            )
        start_ranks = [0, *[ranks[key] for key in keys if ranks[key] <= top_k]]
        fallback_ranks = {
            key: rank
            for key, rank in ranks.items()
            if any(0 < rank - start <= 5 for start in start_ranks)
        }
        ranked = sorted(
            (negated_scores[key], fallback_ranks.get(key, math.inf), key)
            for key in buyer_counts.keys() - keys
        )
        expected += [
            (buyer, position, key)
            for position, (_, _, key) in enumerate(ranked[:5], start=1)
        ]
    assert_same_rows(
        queries.recommend_products(spark, write_shop_with_orders(tmp_path, orders)),
        expected,
    )


def test_matching_corrects_typo_in_very_long_token(spark):
    name = "".join(random.Random(1).choices("abcdef", k=20_000))
    products = make_df(
        spark, [{"product_id": 1, "product_name": name}], PRODUCTS.schema
    )
    listings = make_df(
        spark, [{"title": name[:9000] + name[9001:]}, {"title": name[2:]}], LISTINGS
    )
    assert collect_rows(
        matching.match_listings(listings, products).select(
            length("title"), "product_id"
        )
    ) == [(19_999, 1)]


def test_matching_handles_typos_and_duplicate_product_names(spark):
    products = [
        (1, "Voralda Amber Kettle", None, "Brimco", Decimal(100), 1),
        (2, "Voralda Amber Kettle", None, "Zentor Home", Decimal(120), 1),
        (3, "Voralda Amber Kettle", None, "Zentor Home", Decimal(150), 1),
        (4, "Quillon Desk", None, None, Decimal(70), 1),
        (5, None, None, "Halbrook", None, None),
        (6, "Mistral Lamp", None, "Brimco", None, None),
    ]
    cases = {
        '  BRIMCO voralda  Ámber Kettle, 12" wide': (
            100.0,
            (1, "brand_and_name", False, 1),
        ),
        "Kettle Amber Voralda - Brimco": (None, (1, "brand_and_name", False, 1)),
        "Brimco Vorlada Amber Kettle": (1.0, (1, "brand_and_name", True, 1)),
        "Zentor Home Voralda Amber Kettle": (150.0, (3, "brand_and_name", False, 2)),
        "Zentor Home Voralda Amber Kettle!": (
            float("nan"),
            (2, "brand_and_name", False, 2),
        ),
        "Halbrook Quillon Desk": (70.0, (4, "name", False, 1)),
        "New: Mistral Lamp": (5.0, (6, "name", False, 1)),
        "Halbrook Mistral Lamp": (5.0, None),
        "Brimco Amber Kettle": (100.0, None),
        "": (1.0, None),
        None: (1.0, None),
    }
    rows = [
        {"title": title, "initial_price": price, "final_price": "Rs. 90"}
        for title, (price, _) in cases.items()
    ]
    result = matching.match_listings(
        make_df(spark, rows * 2, LISTINGS), make_df(spark, products, PRODUCTS.schema)
    ).collect()
    actual = [
        (
            row.title,
            row.product_id,
            row.matched_on,
            row.spelling_corrected,
            row.namesakes,
        )
        for row in result
    ]
    assert_same_rows(
        actual,
        [(title, *expected) for title, (_, expected) in cases.items() if expected],
    )
    assert {row.price_gap for row in result if row.product_id == 1} == {Decimal(-10)}


def test_text_only_matches_on_sample_data_agree_with_catalog_prices(spark, shop):
    result = queries.match_listings_to_products(spark, shop).toPandas()
    distinct_listings = (
        read_table(spark, shop, "listings")
        .select("listing_code", "title", "initial_price", "final_price")
        .distinct()
    )
    assert 0.25 < len(result) / distinct_listings.count() < 0.4
    priced_matches = result[result.namesakes == 1].dropna(
        subset=["list_price", "catalog_price"]
    )
    assert (
        priced_matches.list_price == priced_matches.catalog_price.astype(float)
    ).mean() > 0.9


def test_flags_exactly_the_injected_anomalies(spark):
    rng = random.Random(3)
    products = [
        (1, "pen", "Bulk", None, Decimal(10), 1),
        (2, "sofa", "Furniture", None, Decimal(500), 1),
    ]
    item_by_order = {
        key: [
            1 + key % 2,
            rng.randint(1, 3) if key % 2 else rng.randint(20, 60),
            rng.choice([0, 5, 10]),
        ]
        for key in range(600)
    }
    item_by_order[1][1], item_by_order[3][2] = 40, 90
    prices = {
        key: products[product - 1][4] * (3 if key == 5 else 1)
        for key, (product, _, _) in item_by_order.items()
    }
    totals = {
        key: quantity * prices[key] * (100 - discount) / 100 * (100 if key == 7 else 1)
        for key, (_, quantity, discount) in item_by_order.items()
    }
    order_items = [
        (key, key, product, quantity, prices[key], Decimal(discount))
        for key, (product, quantity, discount) in item_by_order.items()
    ]
    result = anomalies.flag_unusual_orders(
        make_df(spark, products, PRODUCTS.schema),
        make_df(
            spark,
            [{"order_id": key, "total_amount": totals.get(key)} for key in range(602)],
            ORDERS.schema,
        ),
        make_df(
            spark,
            [*order_items, (600, 600, None, None, None, None)],
            ORDER_ITEMS.schema,
        ),
    )
    reasons = {row.order_id: row.reasons.split(",") for row in result.collect()}
    expected_reasons = {
        1: "quantity",
        3: "discount",
        5: "price_against_catalog",
        7: "amount_against_lines",
    }
    assert reasons.keys() == expected_reasons.keys()
    assert all(reason in reasons[key] for key, reason in expected_reasons.items())


def test_anomaly_scoring_varies_smoothly_with_category_size_and_retains_one_scratch_table(
    spark,
):
    sizes = {1: 100, 2: 199, 3: 200, 4: 400}
    inliers = [
        (0, product, 2) for product, size in sizes.items() for _ in range(size - 1)
    ] + [(0, 9, 20)] * 300
    order_items = [
        (i, *item, None, None)
        for i, item in enumerate(inliers + [(key, key, 90) for key in sizes])
    ]
    with scratch_scope() as scratch_tables:
        flagged = anomalies.flag_unusual_orders(
            make_df(
                spark,
                [{"product_id": key, "category": str(key)} for key in (*sizes, 9)],
                PRODUCTS.schema,
            ),
            make_df(spark, [{"order_id": key} for key in sizes], ORDERS.schema),
            make_df(spark, order_items, ORDER_ITEMS.schema),
        )
        scores = [row.score for row in flagged.orderBy("order_id").collect()]
        assert len(scratch_tables) == 1
    assert scores == sorted(set(scores)) and scores[2] < 1.01 * scores[1]
