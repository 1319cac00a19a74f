"""Joins from order items to inventory, products and distribution centers, shared by most plans.

Null join keys never match, and a key that matches several rows fans out the item. The result
records that multiplicity in ``units``, so plans sum ``units`` instead of counting rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ordermill.operators.joins import Lookup


def select_inventory(inventory_items: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``inventory_item_id`` and ``columns``, aliasing the center's id as ``center_id``."""
    aliases = {
        "inventory_item_id": col("id"),
        "center_id": col("product_distribution_center_id"),
    }
    return inventory_items.withColumns(aliases).select("inventory_item_id", *columns)


def select_products(products: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``product_id`` and ``columns``, aliasing ``name`` as ``product_name``."""
    aliases = {"product_id": col("id"), "product_name": col("name")}
    return products.withColumns(aliases).select("product_id", *columns)


def select_centers(
    distribution_centers: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``center_id`` and ``columns``, aliasing ``name`` as ``distribution_center``."""
    aliases = {"center_id": col("id"), "distribution_center": col("name")}
    return distribution_centers.withColumns(aliases).select("center_id", *columns)


def build_inventory_lookup(
    inventory_items: DataFrame, *columns: Column | str
) -> Lookup:
    """Build a lookup from :func:`select_inventory` for use in :func:`join_items_to_inventory`."""
    return Lookup.of(select_inventory(inventory_items, *columns), "inventory_item_id")


def join_items_to_inventory(
    order_items: DataFrame, lookup: Lookup, how: str = "inner"
) -> DataFrame:
    """Join order items to an inventory lookup, counting each item as one unit."""
    items = order_items.withColumn("units", lit(1).cast("bigint"))
    # An export may have columns whose names collide with the inventory columns.
    items = items.drop(*(name for name in lookup.rows.columns if name != lookup.key))
    return lookup.match(items, how)


def sold_units(
    order_items: DataFrame,
    inventory_items: DataFrame,
    *columns: Column | str,
    how: str = "inner"
) -> DataFrame:
    """Return order items enriched with the given inventory columns and ``units``."""
    return join_items_to_inventory(
        order_items, build_inventory_lookup(inventory_items, *columns), how
    )


def units_per_inventory_item(order_items: DataFrame) -> DataFrame:
    """Count ``units`` per ``inventory_item_id``, for plans that need no other order item column."""
    return order_items.groupBy("inventory_item_id").agg(count("*").alias("units"))


def join_item_counts_to_inventory(
    order_items: DataFrame, lookup: Lookup, how: str = "inner"
) -> DataFrame:
    """Like :func:`join_items_to_inventory`, but count items first so a hot key becomes one row."""
    return lookup.match(units_per_inventory_item(order_items), how)


def with_products(
    units: DataFrame, products: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Join units to products on ``product_id``, adding the given product columns."""
    return Lookup.folded(select_products(products, *columns), "product_id", how).match(
        units, how
    )


def with_centers(
    units: DataFrame,
    distribution_centers: DataFrame,
    *columns: Column | str,
    how: str = "inner"
) -> DataFrame:
    """Join units to distribution centers on ``center_id``, adding the given center columns."""
    centers = select_centers(distribution_centers, *columns)
    return Lookup.folded(centers, "center_id", how).match(units, how)


def line_amount() -> Column:
    """Return the amount paid for a row's units, as an exact decimal."""
    return col("sale_price") * col("units")


def sum_money(value: Column | str) -> Column:
    """Sum decimals exactly, then cast to double, so the result does not depend on row order."""
    return F.sum(value).cast("double")
