"""Market basket analysis. A basket is the set of distinct products in one order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, greatest, isnotnull

from ordermill.operators.components import with_connected_components
from ordermill.operators.itemsets import frequent_pairs, frequent_itemsets
from ordermill.operators.joins import prepare_for_skew_join
from ordermill.plans.sold_units import sold_units
from ordermill.sources.tables import read_exports
from ordermill.storage import materialize

PAIR_MIN_BASKETS = 3
SET_MIN_BASKETS = 5

# Two products are in the same family if they co-occur in at least 1/N of each product's baskets.
FAMILY_SHARE_DENOMINATOR = 10


def build_basket_items(units: DataFrame) -> DataFrame:
    """Materialize a table with one row per order (``basket``) and product (``item``)."""
    valid_units = units.filter(isnotnull("order_id") & isnotnull("product_id"))
    basket_items = (
        valid_units.select("order_id", "product_id").toDF("basket", "item").distinct()
    )
    return materialize(basket_items, "baskets")


def count_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent pairs with per-product counts in ``first_baskets`` and ``second_baskets``."""
    pairs = frequent_pairs(basket_items, min_baskets)
    item_counts = basket_items.groupBy("item").count()
    for side in ("first", "second"):
        pairs = pairs.join(
            prepare_for_skew_join(item_counts.toDF(side, f"{side}_baskets"), side), side
        )
    return pairs


def product_pairs(
    order_items: DataFrame,
    inventory_items: DataFrame,
    min_baskets: int = PAIR_MIN_BASKETS,
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items = build_basket_items(
        sold_units(order_items, inventory_items, "product_id")
    )
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    confidence_a_to_b = col("basket_count") / col("first_baskets")
    return count_frequent_pairs(basket_items, min_baskets).select(
        col("first").alias("product_a"),
        col("second").alias("product_b"),
        "basket_count",
        confidence_a_to_b.alias("confidence_a_to_b"),
        (col("basket_count") / col("second_baskets")).alias("confidence_b_to_a"),
        (confidence_a_to_b * total_baskets / col("second_baskets")).alias("lift"),
    )


def product_families(order_items: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Find connected components of frequent co-purchases, as candidates to stock at one center."""
    basket_items = build_basket_items(
        sold_units(order_items, inventory_items, "product_id")
    )
    is_related = col("basket_count") * FAMILY_SHARE_DENOMINATOR >= greatest(
        "first_baskets", "second_baskets"
    )
    edges = (
        count_frequent_pairs(basket_items, PAIR_MIN_BASKETS)
        .filter(is_related)
        .select("first", "second")
    )
    families = with_connected_components(
        basket_items.select("item").distinct(), "item", edges
    )
    return families.select(
        col("item").alias("product_id"),
        col("component").alias("family_id"),
        col("component_size").alias("family_size"),
    )


def frequent_product_sets(
    order_items: DataFrame,
    inventory_items: DataFrame,
    min_baskets: int = SET_MIN_BASKETS,
) -> DataFrame:
    """Return frequent itemsets of three or four products, as candidates for bundles."""
    basket_items = build_basket_items(
        sold_units(order_items, inventory_items, "product_id")
    )
    product_cols = ["product_a", "product_b", "product_c", "product_d"]
    _, triples, quadruples = frequent_itemsets(basket_items, min_baskets, product_cols)
    return quadruples.unionByName(triples, allowMissingColumns=True)


def run_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`product_pairs` on the exports in ``folder``."""
    return product_pairs(*read_exports(spark, folder, "order_items", "inventory_items"))


def run_product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`product_families` on the exports in ``folder``."""
    return product_families(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )


def run_frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`frequent_product_sets` on the exports in ``folder``."""
    return frequent_product_sets(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )
