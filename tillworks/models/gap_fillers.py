"""Models that impute a listing's missing values from its other columns, rather than with one table-wide value."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asinh,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    md5,
    posexplode,
    right,
    rint,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from tillworks.functions.text import normalize_text, compact_text_key, words
from tillworks.listings.cleaning import HIGHEST_RATING, LOWEST_RATING, valid_rating
from tillworks.operators.imputation import column_modes
from tillworks.operators.joins import lookup, lookup_aggregate
from tillworks.sources.scratch import frees_scratch, materialize

# Smoothing pseudo-count: a feature's effect on the rating is shrunk as if this many extra listings had zero effect.
RATING_PRIOR_LISTINGS = 3.0
# L2 penalty on the weights that combine the feature groups.
RIDGE_PENALTY = 0.1


def is_held_out() -> Column:
    """Return whether a listing is in the 20% evaluation holdout, i.e. its code ends in 0 or 5."""
    return coalesce(right("listing_code", lit(1)).isin("0", "5"), lit(False))


@frees_scratch
def predict_ratings(listings: DataFrame) -> DataFrame:
    """Return each listing's ``known_rating`` and ``predicted_rating``. Predictions are null without training data.

    Each seller, category, title word and other feature value is target encoded: its effect is the smoothed difference
    between its listings' ratings and the global mean. Effects are stored in a DataFrame, so cardinality is unlimited.
    A small ridge regression, solved in closed form, then weights the feature groups.
    """
    features = _listing_features()
    features_df = listings.select(
        "listing_code",
        valid_rating().alias("known_rating"),
        is_held_out().alias("held_out"),
        array(*features.values()).alias("traits"),
    ).withColumn("profile", unhex(md5(to_json("traits"))))
    train_label = when(~col("held_out"), col("known_rating"))
    mean = features_df.agg(avg(train_label)).first()[0]
    if mean is None:
        return features_df.drop("traits", "profile").withColumn(
            "predicted_rating", lit(None).cast("double")
        )

    profiles = features_df.groupBy("profile", "traits").agg(
        count(train_label).alias("examples"),
        zeroifnull(F.sum(train_label - mean)).alias("excess"),
    )
    effects = materialize(
        _effects_by_feature_group(materialize(profiles), len(features))
    )
    weights = _fit_feature_group_weights(effects, len(features))
    prediction = sum(
        (col("effects")[i] * weight for i, weight in enumerate(weights)), lit(mean)
    )
    clamped = F.round(
        least(greatest(prediction, lit(LOWEST_RATING)), lit(HIGHEST_RATING)), 3
    )
    predictions = lookup(
        features_df,
        effects.select("profile", clamped.alias("predicted_rating")),
        "profile",
    )
    return predictions.select(
        "listing_code", "known_rating", "held_out", "predicted_rating"
    )


@frees_scratch
def predict_categories(listings: DataFrame) -> DataFrame:
    """Return each listing's lowercased ``known_category`` and, if it has a title, its ``predicted_category``.

    Uses a noisy-OR model: each title word votes for the categories it appears in, weighted by how strongly it predicts
    them. Titles with no known words fall back to the most frequent category. Votes are stored in a DataFrame rather
    than a matrix, so the number of words and categories is unlimited.
    """
    label = normalize_text(col("category"))
    df = listings.select(
        "listing_code",
        "title",
        label.alias("known_category"),
        is_held_out().alias("held_out"),
    )
    train_df = df.filter(
        col("title").isNotNull() & col("known_category").isNotNull() & ~col("held_out")
    )
    word = explode(array_distinct(words(col("title")))).alias("word")
    # The title key is shuffled with every vote, so hash long titles to keep rows small.
    keyed_df = df.withColumn("title_key", compact_text_key(col("title")))
    title_words = (
        keyed_df.select("title_key", "title").distinct().select("title_key", word)
    )
    votes = _word_votes(train_df.select(word, "known_category"))
    top_categories = (
        lookup_aggregate(title_words, votes, "word", keys_from=df.select(word))
        .groupBy("title_key", "category")
        .agg((-F.sum("votes")).alias("doubt"))
        .groupBy("title_key")
        .agg(F.min(struct("doubt", "category"))["category"].alias("winner"))
    )
    most_frequent = lit(column_modes(train_df, ["known_category"])["known_category"])
    prediction = when(col("title").isNotNull(), coalesce("winner", most_frequent))
    return lookup(keyed_df, top_categories, "title_key", "left").select(
        *df.columns, prediction.alias("predicted_category")
    )


def _listing_features() -> dict[str, Column]:
    """Return an array column of categorical values for each feature group. Nulls are treated as their own value."""

    def log_bucket(name: str) -> Column:
        return rint(asinh(name))

    title_words = words(coalesce("title", lit("")))
    scalars = {
        "category": normalize_text(col("category")),
        "seller": normalize_text(col("seller")),
        # Titles start with the brand.
        "brand": get(title_words, 0),
        "images": col("image_count"),
        "in_stock": col("in_stock"),
        "price": log_bucket("initial_price"),
        "ratings": log_bucket("ratings_count"),
    }
    arrays = {
        group: array(coalesce(value.cast("string"), lit("")))
        for group, value in scalars.items()
    }
    return {**arrays, "word": array_distinct(title_words)}


def _effects_by_feature_group(profiles: DataFrame, n_groups: int) -> DataFrame:
    """Return each profile's mean ``effects`` per feature group, and their leave-one-profile-out form as ``others``."""
    by_group = profiles.select("*", posexplode("traits").alias("kind", "values"))
    features = by_group.select(
        "profile", "examples", "excess", "kind", explode("values").alias("value")
    )
    totals = features.groupBy("kind", "value").agg(
        F.sum("examples").alias("seen"), F.sum("excess").alias("total")
    )
    smoothed_count = col("seen") + RATING_PRIOR_LISTINGS

    def average_by_group(effect: Column) -> Column:
        return array(
            *[zeroifnull(avg(when(col("kind") == i, effect))) for i in range(n_groups)]
        )

    return (
        lookup_aggregate(features, totals, ["kind", "value"])
        .groupBy("profile", "examples", "excess")
        .agg(
            average_by_group(col("total") / smoothed_count).alias("effects"),
            average_by_group(
                (col("total") - col("excess")) / (smoothed_count - col("examples"))
            ).alias("others"),
        )
    )


def _fit_feature_group_weights(effects: DataFrame, n_groups: int) -> list[float]:
    """Fit a ridge regression of ratings on the leave-one-profile-out effects, to avoid overfitting rare features."""
    grouped = effects.select("*", posexplode("others").alias("kind", "effect")).groupBy(
        "kind"
    )
    gram_terms = [
        F.sum(col("examples") * col("effect") * col("others")[i])
        for i in range(n_groups)
    ]
    equations = np.array(
        sorted(grouped.agg(*gram_terms, F.sum(col("effect") * col("excess"))).collect())
    )
    return np.linalg.solve(
        equations[:, 1:-1] + RIDGE_PENALTY * np.eye(n_groups), equations[:, -1]
    ).tolist()


def _word_votes(labeled_words: DataFrame) -> DataFrame:
    """Return each word's ``votes`` per ``category``. Votes are integers, so their sums do not depend on row order."""
    counts = materialize(
        labeled_words.groupBy("word", col("known_category").alias("category")).count()
    )
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    probability = col("count") / (col("total") + 1)
    votes = ceil(-1e9 * log1p(-probability)).alias("votes")
    return lookup(counts, totals, "word").select("word", "category", votes)
