"""Fuzzy matching of collected listings to catalog products.

To avoid pairwise comparison, titles and products are joined on normalized phrase keys that ignore case, accents,
punctuation, word order and single-character typos.
Both sides are deduplicated first, so a very common name or title is a single row and does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    nanvl,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.money import parse_display_price
from tillworks.functions.text import compact_text_key, tidy, strip_accents, words
from tillworks.operators.joins import lookup, lookup_aggregate
from tillworks.sources.scratch import frees_scratch, materialize

# Shorter words are too ambiguous for spelling correction.
MIN_CORRECTED_LETTERS = 5


@frees_scratch
def match_listings(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per distinct offer whose title matches a catalog product, with listing and catalog prices.

    ``matched_on`` is ``brand_and_name`` or ``name``; a branded product never matches on name alone if the title
    mentions another brand. ``namesakes`` counts the products that match equally well. Ties go to a product with the
    listing's list price, then to the smallest id. ``price_gap`` is the asking price minus the catalog price.
    """
    catalog_phrases = materialize(_build_catalog_phrases(products))
    # The title key is shuffled with every n-gram, so hash long titles to keep rows small.
    keyed_df = listings.withColumn("title_key", compact_text_key(col("title")))
    titles = keyed_df.select("title_key", "title").dropna().distinct()
    titles = materialize(titles.select("title_key", _tokenize("title").alias("words")))
    phrase_index = catalog_phrases.groupBy("phrase", "kind").agg(
        count("*").alias("namesakes"), F.min("product_id").alias("first_id")
    )
    lengths = catalog_phrases.agg(collect_set("length")).first()[0]
    variants = materialize(
        _build_title_variants(titles, catalog_phrases, max(lengths, default=1))
    )
    best_matches = _select_best_matches(
        lookup(_extract_ngrams(variants, lengths), phrase_index, "phrase")
    )

    price = col("unit_price").cast("double").alias("initial_price")
    price_index = catalog_phrases.groupBy("phrase", "kind", price).agg(
        F.min("product_id").alias("priced_id")
    )
    offers = keyed_df.select(
        "listing_code", "title", "title_key", "initial_price", "final_price"
    ).distinct()
    matched_df = materialize(
        lookup(offers, best_matches, "title_key", keys_from=keyed_df)
    )
    resolved_df = lookup(
        matched_df, price_index, ["phrase", "kind", "initial_price"], "left"
    )
    resolved_df = resolved_df.withColumn(
        "product_id", coalesce("priced_id", "first_id")
    )
    asked_price = parse_display_price(tidy(col("final_price")))
    return lookup(resolved_df, products, "product_id").select(
        "listing_code",
        "title",
        "product_id",
        "brand",
        "product_name",
        when(col("kind") == "brand_and_name", col("kind"))
        .otherwise("name")
        .alias("matched_on"),
        "spelling_corrected",
        "namesakes",
        nanvl("initial_price", lit(None)).alias("list_price"),
        asked_price.alias("asked_price"),
        col("unit_price").alias("catalog_price"),
        (asked_price - col("unit_price")).alias("price_gap"),
    )


def _tokenize(column_name: str) -> Column:
    return words(strip_accents(col(column_name)))


def _phrase_key(tokens: Column) -> Column:
    return array_join(sort_array(tokens), " ")


def _build_catalog_phrases(products: DataFrame) -> DataFrame:
    """Build the phrase keys on which a title can match each product or its brand."""
    tokenized = products.withColumns(
        {"brand": _tokenize("brand"), "name": _tokenize("product_name")}
    )
    has_brand, has_name = (
        coalesce(array_size(column), lit(0)) > 0 for column in ("brand", "name")
    )
    tokens_by_kind = {
        "brand_and_name": when(has_brand & has_name, concat("brand", "name")),
        "branded_name": when(has_brand, col("name")),
        "unbranded_name": when(~has_brand, col("name")),
        "brand": col("brand"),
    }
    token_cols = [tokens.alias(kind) for kind, tokens in tokens_by_kind.items()]
    unpivoted = tokenized.unpivot(
        ["product_id", "unit_price"], token_cols, "kind", "run"
    )
    phrases = unpivoted.withColumns(
        {"phrase": _phrase_key(col("run")), "length": array_size("run")}
    )
    return phrases.filter(col("length") > 0).drop("run")


def _build_title_variants(
    titles: DataFrame, catalog_phrases: DataFrame, max_phrase_length: int
) -> DataFrame:
    """Return each title's original tokens, plus a spell-corrected context window around each misspelled word."""
    index = col("index")
    radius = max_phrase_length - 1
    tokens = titles.select("*", posexplode("words").alias("index", "word")).filter(
        _is_correctable()
    )
    contexts = tokens.select(
        "title_key",
        "word",
        F.slice(
            "words", greatest(index - radius, lit(0)) + 1, least(index, lit(radius))
        ).alias("before"),
        F.slice("words", index + 2, lit(radius)).alias("after"),
    )
    typos = lookup_aggregate(
        contexts,
        _find_spelling_corrections(tokens.select("word").distinct(), catalog_phrases),
        "word",
    )
    corrected = typos.select(
        "title_key", concat("before", array("corrected"), "after"), lit(True)
    )
    return titles.withColumn("spelling_corrected", lit(False)).union(corrected)


def _find_spelling_corrections(
    title_words: DataFrame, catalog_phrases: DataFrame
) -> DataFrame:
    """Map each out-of-vocabulary ``word`` to the most frequent catalog word one typo away, as ``corrected``."""
    word_key = compact_text_key(col("word")).alias("identity")
    catalog_words = catalog_phrases.select(explode(split("phrase", " ")).alias("word"))
    vocabulary = (
        catalog_words.filter(_is_correctable())
        .groupBy("word")
        .count()
        .select("*", word_key)
    )
    unknown = title_words.join(vocabulary, "word", "left_anti").select("word", word_key)
    # Symmetric delete matching: words one typo apart are equal after deleting at most one character from each.
    candidates = (
        _deletion_hashes(vocabulary.filter(length("word") >= MIN_CORRECTED_LETTERS))
        .groupBy("stem")
        .agg(F.max(struct("count", "identity")).alias("known"))
    )
    matches = (
        _deletion_hashes(unknown)
        .join(candidates, "stem")
        .groupBy("identity")
        .agg(F.max("known")["identity"].alias("meant"))
    )
    word_lookup = vocabulary.select(
        col("identity").alias("meant"), col("word").alias("corrected")
    )
    return (
        matches.join(unknown, "identity")
        .join(word_lookup, "meant")
        .select("word", "corrected")
    )


def _deletion_hashes(vocabulary: DataFrame) -> DataFrame:
    """Replace each ``word`` with ``stem`` hashes: one row for the word and one per single-character deletion.

    A hash is the XOR of the word's (character, position) hashes. A deletion shifts the suffix left by one position,
    so all hashes can be derived from two cumulative XORs, in time linear in the word's length.
    """
    other_cols = [name for name in vocabulary.columns if name != "word"]
    letters = vocabulary.select(
        *other_cols, posexplode(split("word", "")).alias("place", "letter")
    )
    letter_hash = xxhash64("letter", "place")
    shifted_hash = xxhash64("letter", col("place") - 1)
    running_window = Window.partitionBy("identity").orderBy("place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor(letter_hash).over(running_window).bitwiseXOR(letter_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    word_hash = when(col("place") == 0, bit_xor(letter_hash).over(full_window))
    hashed = letters.withColumn(
        "stems", array_compact(array(prefix_hash.bitwiseXOR(suffix_hash), word_hash))
    )
    return hashed.select(*other_cols, explode("stems").alias("stem"))


def _is_correctable() -> Column:
    """Return whether ``word`` is long enough to correct, allowing for a missing letter, and is not a model number."""
    return (length("word") >= MIN_CORRECTED_LETTERS - 1) & ~col("word").rlike(r"\p{N}")


def _extract_ngrams(variants: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the phrase key of every word n-gram with the same length as some catalog phrase."""
    last_start = size("words") - col("length") + 1
    by_length = variants.withColumn(
        "length", explode(lit(lengths).cast("array<int>"))
    ).filter(last_start >= 1)
    spans = by_length.withColumn("start", explode(sequence(lit(1), last_start)))
    return spans.withColumn(
        "phrase", _phrase_key(F.slice("words", "start", "length"))
    ).drop("words", "start")


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select each title's longest matching product phrase, preferring exact over spell-corrected matches on ties."""
    is_exact = (~col("spelling_corrected")).alias("as_written")
    candidate = struct("length", is_exact, "kind", "phrase", "namesakes", "first_id")
    kind = col("kind")
    titles = matches.groupBy("title_key").agg(
        F.max(when(kind.isin("brand_and_name", "unbranded_name"), candidate)).alias(
            "sure"
        ),
        F.max(when(kind == "branded_name", candidate)).alias("without_brand"),
        bool_or((kind == "brand") & ~col("spelling_corrected")).alias("names_a_brand"),
    )
    best = greatest("sure", when(~col("names_a_brand"), col("without_brand")))
    best_matches = (
        titles.select("title_key", best.alias("best"))
        .dropna()
        .select("title_key", "best.*")
    )
    return best_matches.withColumn("spelling_corrected", ~col("as_written")).drop(
        "as_written", "length"
    )
