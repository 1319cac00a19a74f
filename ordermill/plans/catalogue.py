"""Fuzzy deduplication of products listed under multiple ids and spellings.

Entries are reduced to their distinct names. Blocking keys generate candidate pairs that may differ
by a single edit in one word, and each pair is evaluated independently of all other rows. Within a
brand, each connected component of exact and confirmed fuzzy matches is one product.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    md5,
    overlay,
    posexplode,
    regexp_replace,
    right,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ordermill.functions.text import normalize_words, classify_typo
from ordermill.functions.trade_words import APPAREL_TERMS
from ordermill.operators.components import with_connected_components
from ordermill.operators.evaluation import with_computed
from ordermill.operators.joins import prepare_for_skew_join
from ordermill.plans.marts import ORDER_SUMMARY_INPUTS
from ordermill.plans.sold_units import (
    build_inventory_lookup,
    join_item_counts_to_inventory,
)
from ordermill.sources.tables import read_exports
from ordermill.storage import materialize

# Sizes and numbers distinguish products, so only alphabetic words at least this long are
# fuzzy-matched.
MIN_WORD_LETTERS = 4
# Below this length, two unknown words one substitution apart may be distinct model names.
CONFIDENT_WORD_LETTERS = 6
# A match on any of these columns confirms such a pair, or an ambiguous typo that is close to several
# known words, like "sirt". A mismatch never rejects a pair.
SOFT_MATCH_COLUMNS = ("category", "retail_price")

# Words up to this length are blocked on single-character deletions; words of this length or longer
# are blocked on their prefix and suffix halves.
_LONG_WORD_LETTERS = 40


def product_duplicate_matching(
    products: DataFrame, known_words: Collection[str] = APPAREL_TERMS
) -> DataFrame:
    """Return one row per product id, with the ``canonical_id`` and name of its duplicate group.

    Name matching ignores case, accents, whitespace and punctuation, and allows one deletion,
    insertion, substitution or adjacent transposition. Two distinct ``known_words``, such as shirt
    and skirt, never match, nor do entries of different brands.
    """
    columns = [name.lower() for name in products.columns]
    soft_match_cols = [
        col(name) if name in columns else lit(None) for name in SOFT_MATCH_COLUMNS
    ]
    entries = products.filter(isnotnull("id")).select(
        "id",
        "name",
        normalize_words("name").alias("words"),
        concat_ws("", normalize_words("brand")).alias("brand"),
        array(*(column.cast("string") for column in soft_match_cols)).alias("hints"),
    )
    entries = materialize(entries.withColumn("key", _name_key()), "catalogue")
    names = entries.groupBy("id").agg(F.min("name").alias("product_name"))
    canonical_names = prepare_for_skew_join(
        names.toDF("component", "canonical_name"), "component"
    )
    named_entries = entries.filter(F.size("words") > 0)
    return (
        with_connected_components(
            names, "id", _find_duplicate_edges(named_entries, known_words)
        )
        .join(canonical_names, "component")
        .select(
            col("id").alias("product_id"),
            "product_name",
            col("component").alias("canonical_id"),
            "canonical_name",
            col("component_size").alias("group_size"),
        )
    )


def merged_best_sellers(
    order_items: DataFrame, inventory_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum units sold per canonical product and count its product ids with sales."""
    lookup = build_inventory_lookup(inventory_items, "product_id")
    return (
        join_item_counts_to_inventory(order_items, lookup)
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"))
        .join(product_duplicate_matching(products), "product_id")
        .groupBy("canonical_id", "canonical_name")
        .agg(
            F.sum("units").alias("total_quantity_sold"), count("*").alias("selling_ids")
        )
    )


def _name_key() -> Column:
    """Hash the normalized name with spaces removed, except those between two numbers."""
    return md5(regexp_replace(array_join("words", " "), r"(?<!\p{N}) | (?!\p{N})", ""))


def _find_duplicate_edges(
    entries: DataFrame, known_words: Collection[str]
) -> DataFrame:
    """Return edges between ids of the same brand whose names are equal or one typo apart."""
    spellings = entries.groupBy("key", "brand", "words").agg(
        F.min("id").alias("id"), F.min(struct("id", "hints"))["hints"].alias("hints")
    )
    spellings = materialize(spellings, "spellings")
    min_ids = spellings.groupBy("key", "brand").agg(F.min("id").alias("first"))
    exact_edges = entries.join(
        prepare_for_skew_join(min_ids, "key"), ["key", "brand"]
    ).select("id", "first")

    # Unbranded entries are compared against all brands. Blocking on the full name key also yields
    # their exact matches, as pairs with a null `word`.
    exact_blocks = spellings.select(
        "id", "brand", "hints", xxhash64("key").alias("block")
    )
    blocks = materialize(
        _typo_blocking_keys(spellings).unionByName(exact_blocks, True), "blocks"
    )
    other_blocks = blocks.toDF(
        *(name if name == "block" else f"other_{name}" for name in blocks.columns)
    )
    brand = col("brand")
    other_brand = col("other_brand")
    pairs = blocks.join(other_blocks, "block").filter(
        isnull("word") | _is_typo(known_words)
    )
    same_brand_pairs = pairs.filter(
        (brand == other_brand) & (col("id") < col("other_id"))
    )
    unbranded_edges = (
        pairs.filter((brand == "") & (other_brand != ""))
        .groupBy("id")
        .agg(
            F.min("other_id"),
            (F.min(other_brand) == F.max(other_brand)).alias("is_sole"),
        )
        .filter("is_sole")
    )
    typo_edges = same_brand_pairs.select("id", "other_id").distinct()
    return exact_edges.union(typo_edges).union(unbranded_edges.drop("is_sole"))


def _typo_blocking_keys(spellings: DataFrame) -> DataFrame:
    """Generate ``block`` keys per ``word``, shared by names that differ by one edit in that word.

    Each key combines a fragment of the word with a hash of all other words, which avoids copying
    the full name for every word.
    """
    word, length = col("word"), F.length("word")
    word_hashes = transform("words", lambda token, i: xxhash64(i, token))
    name_hash = aggregate(
        word_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    deletion_variants = transform(
        sequence(lit(1), length + 1), lambda pos: overlay(word, lit(""), pos, 1)
    )
    # A single edit leaves the prefix or suffix intact. Their lengths depend on the shorter word of
    # the pair, which may be either one, so generate both cases.
    affixes = [left(word, floor(size / 2)) for size in (length, length - 1)]
    affixes += [right(word, ceil(size / 2) - 1) for size in (length, length - 1)]
    fragments = concat(
        when(length <= _LONG_WORD_LETTERS, deletion_variants).otherwise(array()),
        when(length >= _LONG_WORD_LETTERS, array(*affixes)).otherwise(array()),
    )
    other_words_hash = col("whole").bitwiseXOR(xxhash64("no", word))
    return (
        with_computed(spellings, "whole", name_hash)
        .select(
            "id", "brand", "hints", "whole", posexplode("words").alias("no", "word")
        )
        .filter((length >= MIN_WORD_LETTERS - 1) & word.rlike(r"\A\p{L}"))
        .withColumn("piece", explode(array_distinct(fragments)))
        .select(
            "id",
            "brand",
            "hints",
            "word",
            xxhash64(other_words_hash, "piece").alias("block"),
        )
    )


def _is_typo(known_words: Collection[str]) -> Column:
    """Check whether ``word`` and ``other_word``, in otherwise equal names, differ by a typo."""
    word = col("word")
    other_word = col("other_word")
    min_length, max_length = (
        fn(F.length(word), F.length(other_word)) for fn in (least, greatest)
    )
    lexicon = split(lit(" ".join(sorted(known_words))), " ")
    known_count = F.size(array_intersect(array(word, other_word), lexicon))
    unknown_word = when(array_contains(lexicon, word), other_word).otherwise(word)
    corrections = F.filter(
        lexicon, lambda term: isnotnull(classify_typo(term, unknown_word))
    )
    has_soft_match = array_contains(
        zip_with("hints", "other_hints", lambda a, b: a == b), True
    )

    def is_likely_typo(edit_type: Column) -> Column:
        threshold = when(edit_type == "changed", CONFIDENT_WORD_LETTERS).otherwise(
            MIN_WORD_LETTERS
        )
        is_confident = when(known_count == 1, F.size(corrections) == 1).otherwise(
            min_length >= threshold
        )
        return isnotnull(edit_type) & (
            (edit_type == "swapped") | has_soft_match | is_confident
        )

    is_candidate = (max_length >= MIN_WORD_LETTERS) & (known_count < 2)
    return when(
        is_candidate, exists(array(classify_typo(word, other_word)), is_likely_typo)
    )


def run_product_duplicate_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`product_duplicate_matching` on the exports in ``folder``."""
    return product_duplicate_matching(*read_exports(spark, folder, "products"))


def run_merged_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`merged_best_sellers` on the exports in ``folder``."""
    return merged_best_sellers(*read_exports(spark, folder, *ORDER_SUMMARY_INPUTS))
