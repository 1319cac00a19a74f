"""Order fulfilment metrics: split orders and delivery times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct

from ordermill.functions.calendar import hours_between, utc_month
from ordermill.operators.quantiles import exact_percentiles
from ordermill.plans.sold_units import sold_units
from ordermill.sources.tables import read_exports


def split_orders(order_items: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Return orders fulfilled by multiple centers, with the center that shipped the most units."""
    center_sort_key = struct(-col("units"), "center_id")
    return (
        sold_units(order_items, inventory_items, "center_id")
        .filter(isnotnull("order_id") & isnotnull("center_id"))
        .groupBy("order_id", "center_id")
        .agg(F.sum("units").alias("units"))
        .groupBy("order_id")
        .agg(
            count("*").alias("center_count"),
            F.sum("units").alias("total_items"),
            min_by("center_id", center_sort_key).alias("main_center_id"),
            F.max("units").alias("main_center_items"),
        )
        .filter(col("center_count") > 1)
    )


def center_delivery_times(
    order_items: DataFrame, inventory_items: DataFrame
) -> DataFrame:
    """Compute the mean, exact median and p95 of order-to-delivery hours per center and month."""
    delivered = order_items.filter(col("delivered_at") >= col("created_at")).select(
        "inventory_item_id",
        utc_month("created_at").alias("order_month"),
        hours_between("created_at", "delivered_at").alias("hours"),
    )
    units = sold_units(delivered, inventory_items, "center_id")
    delivery_stats = exact_percentiles(
        units,
        ["center_id", "order_month"],
        "hours",
        "units",
        median_hours=50,
        p95_hours=95,
    )
    return delivery_stats.withColumnsRenamed(
        {"count": "delivered_items", "mean": "mean_hours"}
    )


def run_split_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`split_orders` on the exports in ``folder``."""
    return split_orders(*read_exports(spark, folder, "order_items", "inventory_items"))


def run_center_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`center_delivery_times` on the exports in ``folder``."""
    return center_delivery_times(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )
