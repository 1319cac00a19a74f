"""Exact mining of frequent pairs and larger itemsets, for baskets of any size.

The input has one row per ``basket`` and ``item``. Small baskets are self-joined at a bounded cost
per row. Large baskets use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): each item's
``n - 1`` largest baskets form its suffix and the rest its prefix, so two items that share ``n``
baskets must share one in their prefixes. Candidates are generated from prefixes only, and suffixes
are used just to verify them. An order containing the whole catalogue is never expanded into pairs.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ordermill.operators.joins import prepare_for_skew_join
from ordermill.operators.ordered import top_per_group
from ordermill.storage import materialize

# Maximum number of items from one basket that share a join key.
SMALL_BASKET_MAX_ITEMS = 128


def frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    narrow_items: int = SMALL_BASKET_MAX_ITEMS,
) -> DataFrame:
    """Return all item pairs that occur in at least ``min_support`` baskets.

    The columns are ``first``, ``second`` and ``basket_count``, with ``first < second``.
    ``basket_items`` is scanned several times and should be materialized.
    """
    basket_items = _drop_infrequent_items(basket_items, min_support)
    return _filter_by_min_support(
        _candidate_pair_baskets(basket_items, [], min_support, narrow_items),
        [],
        min_support,
    )


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    names: Sequence[str],
    narrow_items: int = SMALL_BASKET_MAX_ITEMS,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of frequent itemsets and ``basket_count`` per size, 2 to ``len(names)``.

    Items fill the leading ``names`` columns in ascending order. Frequent itemsets that differ only
    in their last item become the items of the next pass, whose frequent pairs are one item larger.
    """
    basket_items = _drop_infrequent_items(basket_items, min_support)
    for size in range(2, len(names) + 1):
        itemset_cols = list(names[: size - 2])
        next_item_col = names[size - 2]
        pair_baskets = _candidate_pair_baskets(
            basket_items, itemset_cols, min_support, narrow_items
        )
        itemsets = _filter_by_min_support(pair_baskets, itemset_cols, min_support)
        if size < len(names):
            itemsets = materialize(itemsets, "item-sets")
            next_items = pair_baskets.join(
                itemsets, [*itemset_cols, "first", "second"], "left_semi"
            )
            next_items = next_items.withColumnsRenamed(
                {"first": next_item_col, "second": "item"}
            )
            basket_items = materialize(next_items, "members")
        yield itemsets.toDF(*names[:size], "basket_count")


def _drop_infrequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Drop items that occur in too few baskets to be part of a frequent pair."""
    if min_support <= 1:
        return basket_items
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    filtered = basket_items.join(
        prepare_for_skew_join(frequent_items, "item"), "item", "left_semi"
    )
    return materialize(filtered, "frequent-members")


def _filter_by_min_support(
    pair_baskets: DataFrame, itemset_cols: list[str], min_support: int
) -> DataFrame:
    pair_counts = pair_baskets.groupBy(*itemset_cols, "first", "second").agg(
        count("*").alias("basket_count")
    )
    return pair_counts.filter(col("basket_count") >= min_support)


def _candidate_pair_baskets(
    basket_items: DataFrame,
    itemset_cols: list[str],
    min_support: int,
    narrow_items: int,
) -> DataFrame:
    """Return one row per candidate pair and basket containing it. No frequent pair is missed."""
    basket_keys = [*itemset_cols, "basket"]
    large_baskets = (
        basket_items.groupBy(*basket_keys).count().filter(col("count") > narrow_items)
    )
    if large_baskets.isEmpty():
        return _pairs(basket_items, basket_items, basket_keys)

    large_baskets = materialize(large_baskets, "wide-baskets")
    small_basket_items = basket_items.join(large_baskets, basket_keys, "left_anti")
    large_basket_items = materialize(
        basket_items.join(large_baskets, basket_keys), "wide-members"
    )
    largest_per_item = top_per_group(
        large_basket_items,
        [*itemset_cols, "item"],
        [desc("count"), "basket"],
        min_support - 1,
    )
    suffix_rows = materialize(
        largest_per_item.select(*basket_keys, "item"), "set-aside"
    )
    large_basket_items = large_basket_items.drop("count")
    prefix_rows = large_basket_items.join(
        suffix_rows, [*basket_keys, "item"], "left_anti"
    )
    pair_baskets = _pairs(small_basket_items, small_basket_items, basket_keys)
    pair_baskets = materialize(
        pair_baskets.unionByName(_tiled_pairs(prefix_rows, basket_keys, narrow_items)),
        "pairs",
    )

    candidates = pair_baskets.select(*itemset_cols, "first", "second").distinct()

    def find_suffix_matches(item_col: str, other_item_col: str) -> DataFrame:
        candidate_baskets = candidates.join(
            suffix_rows.withColumnRenamed("item", item_col), [*itemset_cols, item_col]
        )
        return candidate_baskets.join(
            large_basket_items.withColumnRenamed("item", other_item_col),
            [*basket_keys, other_item_col],
        )

    suffix_matches = find_suffix_matches("first", "second").unionByName(
        find_suffix_matches("second", "first")
    )
    return pair_baskets.unionByName(suffix_matches.distinct())


def _pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    left_items = left.select(*keys, col("item").alias("first"))
    right_items = right.select(*keys, col("item").alias("second"))
    return left_items.join(right_items, keys).filter(col("first") < col("second"))


def _tiled_pairs(
    basket_items: DataFrame, basket_keys: list[str], narrow_items: int
) -> DataFrame:
    """Self-join the prefix-filtered rows in bounded-size tiles to spread the work across tasks."""
    block_counts = basket_items.groupBy(*basket_keys).agg(
        ceil(count("*") / narrow_items).alias("blocks")
    )
    with_block_counts = basket_items.join(
        prepare_for_skew_join(block_counts, "basket"), basket_keys
    )
    item_block = pmod(xxhash64("item"), col("blocks"))
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    left_tiles = with_block_counts.select(
        "*", item_block.alias("row"), all_blocks.alias("column")
    )
    right_tiles = with_block_counts.select(
        "*", item_block.alias("column"), all_blocks.alias("row")
    )
    return _pairs(
        left_tiles.hint("merge"), right_tiles, [*basket_keys, "row", "column"]
    ).drop("row", "column")
