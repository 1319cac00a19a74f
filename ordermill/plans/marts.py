"""The most sold products and order summary marts, and their underlying detail table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from ordermill.functions.calendar import utc_month
from ordermill.operators.joins import deduplicate_with_counts, skew_aware_left_join
from ordermill.operators.ordered import top_per_group
from ordermill.plans.sold_units import (
    line_amount,
    select_centers,
    build_inventory_lookup,
    select_inventory,
    join_item_counts_to_inventory,
    select_products,
    sold_units,
    with_centers,
    with_products,
)
from ordermill.sources.tables import read_exports

MOST_SOLD_INPUTS = (
    "order_items",
    "inventory_items",
    "products",
    "distribution_centers",
)
MOST_SOLD_KEYS = ("product_id", "product_name", "distribution_center")
ORDER_SUMMARY_INPUTS = ("order_items", "inventory_items", "products")


def most_sold_products(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    distribution_centers: DataFrame,
) -> DataFrame:
    """Compute units sold per product and distribution center.

    All order items are counted, regardless of status. Items with no matching inventory row, product
    or center are kept, with nulls in those columns. Centers that share a name are grouped together.
    """
    lookup = build_inventory_lookup(inventory_items, "product_id", "center_id")
    units = join_item_counts_to_inventory(order_items, lookup, "left")
    return sum_quantities_by_name(units, products, distribution_centers)


def sum_quantities_by_name(
    units: DataFrame, products: DataFrame, distribution_centers: DataFrame
) -> DataFrame:
    """Build the most sold products mart from ``units`` with product and center ids.

    Units are pre-aggregated by both ids, so names are joined to totals instead of individual items.
    """
    totals = units.groupBy("product_id", "center_id").agg(F.sum("units").alias("units"))
    matched_id = col("product_id").alias("known_id")
    joined = with_products(totals, products, matched_id, "product_name", how="left")
    joined = with_centers(
        joined, distribution_centers, "distribution_center", how="left"
    )
    joined = joined.withColumns(
        {"product_id": col("known_id"), "total_quantity_sold": joined.units}
    )
    return add_quantities(joined)


def add_quantities(rows: DataFrame) -> DataFrame:
    """Sum the quantities of most sold products rows that share a key."""
    quantity = F.sum("total_quantity_sold").alias("total_quantity_sold")
    return rows.groupBy(*MOST_SOLD_KEYS).agg(quantity)


def most_sold_order() -> list[Column | str]:
    """Return the mart's sort order: quantity descending, with ties broken by key (nulls first)."""
    return [desc("total_quantity_sold"), *MOST_SOLD_KEYS]


def most_sold_top_five(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    distribution_centers: DataFrame,
) -> DataFrame:
    """Return the top five rows of the most sold products mart, ranked deterministically."""
    mart = most_sold_products(
        order_items, inventory_items, products, distribution_centers
    )
    return top_per_group(mart, [], most_sold_order(), 5).select("place", *mart.columns)


def order_summary(
    order_items: DataFrame, inventory_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each order's item count, amount, distinct product count and first and last date.

    Items with no matching inventory row or product are excluded, which can drop an entire order.
    """
    partial_summaries = build_partial_summaries(
        sold_units(order_items, inventory_items, "product_id"), products
    )
    return with_double_amount(merge_summaries(partial_summaries))


def order_summary_first_five(
    order_items: DataFrame, inventory_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the first five rows of the order summary by order id (nulls first)."""
    summary = order_summary(order_items, inventory_items, products)
    return top_per_group(summary, [], ["order_id"], 5).select("place", *summary.columns)


def build_partial_summaries(units: DataFrame, products: DataFrame) -> DataFrame:
    """Build a partial summary per order and matched product, with the amount as an exact decimal.

    Grouping by both keys distributes a large order across tasks and counts each product once.
    Products are joined after the aggregation instead of to individual items.
    """
    order_lines = units.groupBy("order_id", "product_id").agg(
        F.sum("units").alias("units"),
        F.sum(line_amount()).alias("amount"),
        F.min("created_at").alias("first_order_date"),
        F.max("created_at").alias("last_order_date"),
    )
    return order_lines.join(
        deduplicate_with_counts(select_products(products), "product_id"), "product_id"
    ).select(
        "order_id",
        "product_id",
        (col("units") * col("copies")).alias("total_items"),
        (col("amount") * col("copies")).alias("total_amount"),
        lit(1).cast("bigint").alias("unique_products"),
        "first_order_date",
        "last_order_date",
    )


def merge_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge each order's partial summaries into one row. They must cover disjoint products."""
    return partial_summaries.groupBy("order_id").agg(
        F.sum("total_items").alias("total_items"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("unique_products").alias("unique_products"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def with_double_amount(summary: DataFrame) -> DataFrame:
    """Cast a final summary's ``total_amount`` to double to match the published schema."""
    return summary.withColumn("total_amount", col("total_amount").cast("double"))


def order_item_detail(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    distribution_centers: DataFrame,
) -> DataFrame:
    """Return every sold unit with its product and distribution center, for ad hoc analysis.

    These are the rows that the most sold products mart counts.
    """
    items = order_items.select(
        col("id").alias("item_id"),
        "order_id",
        "inventory_item_id",
        "sale_price",
        "created_at",
        utc_month("created_at").alias("order_month"),
    )
    inventory_lookup = select_inventory(inventory_items, "product_id", "center_id")
    inventory_lookup = inventory_lookup.toDF("unit", "product_key", "center_key")
    product_lookup = select_products(products, "product_name", "category")
    center_lookup = select_centers(distribution_centers, "distribution_center")
    detail = items
    for lookup, lookup_key, foreign_key in (
        (inventory_lookup, "unit", "inventory_item_id"),
        (product_lookup, "product_id", "product_key"),
        (center_lookup, "center_id", "center_key"),
    ):
        detail = skew_aware_left_join(
            detail, lookup, lookup_key, col(foreign_key) == col(lookup_key)
        )
    return detail.select(
        *items.columns, *product_lookup.columns, *center_lookup.columns
    )


def run_most_sold_top_five(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`most_sold_top_five` on the exports in ``folder``."""
    return most_sold_top_five(*read_exports(spark, folder, *MOST_SOLD_INPUTS))


def run_order_summary_first_five(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`order_summary_first_five` on the exports in ``folder``."""
    return order_summary_first_five(*read_exports(spark, folder, *ORDER_SUMMARY_INPUTS))
