"""Sales aggregated by product hierarchy and by date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    grouping_id,
    isnotnull,
    lag,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from ordermill.functions.calendar import utc_day
from ordermill.plans.marts import ORDER_SUMMARY_INPUTS
from ordermill.plans.sold_units import line_amount, sum_money, sold_units, with_products
from ordermill.sources.tables import read_exports

HIERARCHY = ("department", "category", "brand")


def sales_margin_rollup(
    order_items: DataFrame, inventory_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up units, orders, revenue and margin by department, category and brand.

    ``depth`` is the number of levels that a row is grouped by; it distinguishes a subtotal from a
    group with a null key. Items with no matching inventory row or product fall in the null groups.

    Each order is counted only on its first line in each group. This makes all subtotals additive
    over brands, so no task has to hold the distinct order ids for every depth.
    """
    order_lines = _with_new_depth(
        _order_lines_with_hierarchy(order_items, inventory_items, products)
    )
    count_columns = {level: f"orders_{level}" for level in range(len(HIERARCHY) + 1)}
    brand_totals = order_lines.groupBy(*HIERARCHY).agg(
        *(F.sum(name).alias(name) for name in ("units", "revenue", "margin")),
        *(
            count_if(col("new_depth") <= level).alias(name)
            for level, name in count_columns.items()
        ),
    )
    depth = len(HIERARCHY) - bit_count(grouping_id())
    order_counts = (
        when(depth == level, F.sum(name)) for level, name in count_columns.items()
    )
    return (
        brand_totals.rollup(*HIERARCHY)
        .agg(
            depth.alias("depth"),
            F.sum("units").alias("units"),
            coalesce(*order_counts).alias("order_count"),
            sum_money("revenue").alias("revenue"),
            sum_money("margin").alias("margin"),
        )
        .select("depth", *HIERARCHY, "units", "order_count", "revenue", "margin")
    )


def _order_lines_with_hierarchy(
    order_items: DataFrame, inventory_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units, revenue and margin per order and product, and add the hierarchy columns."""
    units = sold_units(order_items, inventory_items, "product_id", "cost", how="left")
    order_lines = units.groupBy("order_id", "product_id").agg(
        F.sum("units").alias("sold"),
        F.sum(line_amount()).alias("revenue"),
        F.sum((col("sale_price") - col("cost")) * col("units")).alias("margin"),
    )
    # Set ``units`` to 1, so that after the join it holds the product row's duplicate count.
    joined = with_products(
        order_lines.withColumn("units", lit(1)), products, *HIERARCHY, how="left"
    )
    multiplicity = col("units")
    return joined.select(
        "order_id",
        "product_id",
        *HIERARCHY,
        (col("sold") * multiplicity).alias("units"),
        (col("revenue") * multiplicity).alias("revenue"),
        (col("margin") * multiplicity).alias("margin"),
    )


def _with_new_depth(order_lines: DataFrame) -> DataFrame:
    """Add ``new_depth``: the minimum depth where a line is first in its order and group, if any."""
    has_order = isnotnull("order_id")
    # Lines with a null order id never count as orders, so partition them by product to avoid skew.
    order_window = Window.partitionBy("order_id", when(~has_order, col("product_id")))
    change_depths = (
        when(
            ~col(name).eqNullSafe(lag(name).over(order_window.orderBy(*HIERARCHY))),
            depth,
        )
        for depth, name in enumerate(("order_id", *HIERARCHY))
    )
    return order_lines.withColumn(
        "new_depth", when(has_order, coalesce(*change_depths))
    )


def daily_center_sales(order_items: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Compute each center's daily units, revenue, rolling 7-day units and week-over-week change.

    Items with no matching inventory row are grouped under a null center.
    """
    dated_items = order_items.filter(isnotnull("created_at"))
    # Each window partition has at most one row per day, regardless of the center's volume.
    center_window = Window.partitionBy("center_id").orderBy(unix_date("sale_date"))
    units_week_ago = zeroifnull(F.sum("units").over(center_window.rangeBetween(-7, -7)))
    return (
        sold_units(dated_items, inventory_items, "center_id", how="left")
        .groupBy("center_id", utc_day("created_at").alias("sale_date"))
        .agg(F.sum("units").alias("units"), sum_money(line_amount()).alias("revenue"))
        .withColumn("units_7d", F.sum("units").over(center_window.rangeBetween(-6, 0)))
        .withColumn("week_change", col("units") - units_week_ago)
    )


def run_sales_margin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`sales_margin_rollup` on the exports in ``folder``."""
    return sales_margin_rollup(*read_exports(spark, folder, *ORDER_SUMMARY_INPUTS))


def run_daily_center_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`daily_center_sales` on the exports in ``folder``."""
    return daily_center_sales(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )
