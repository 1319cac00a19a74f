"""Product rankings by center, month and revenue, and units sold net of returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
    when,
)

from ordermill.functions.calendar import utc_month
from ordermill.functions.text import plain_label
from ordermill.operators.ordered import top_per_group, with_running_aggregates
from ordermill.plans.marts import MOST_SOLD_INPUTS, most_sold_order, most_sold_products
from ordermill.plans.sold_units import line_amount, sold_units
from ordermill.sources.tables import read_exports
from ordermill.storage import materialize

TOP_N = 10

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of all
# higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def top_products_per_center(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    distribution_centers: DataFrame,
    places: int = TOP_N,
) -> DataFrame:
    """Return each center's top ``places`` products and their share of its units sold.

    Rows with a null product id or center name are excluded.
    """
    mart = most_sold_products(
        order_items, inventory_items, products, distribution_centers
    )
    valid_sales = mart.filter(
        isnotnull("product_id") & isnotnull("distribution_center")
    )
    totals = valid_sales.groupBy("distribution_center").agg(
        F.sum("total_quantity_sold").alias("total")
    )
    top_products = top_per_group(
        valid_sales, ["distribution_center"], most_sold_order(), places
    )
    return top_products.join(totals, "distribution_center").select(
        "distribution_center",
        "place",
        "product_id",
        "product_name",
        "total_quantity_sold",
        (col("total_quantity_sold") / col("total")).alias("center_share"),
    )


def monthly_best_sellers(
    order_items: DataFrame, inventory_items: DataFrame, places: int = TOP_N
) -> DataFrame:
    """Return each month's top products by units sold, with their previous month's rank and units.

    To avoid ranking every product, the previous rank is computed by counting the products ranked
    at or above a given one in that month. This is needed for at most ``places`` products per month.
    """
    units = sold_units(order_items, inventory_items, "product_id")
    monthly = materialize(
        units.filter(isnotnull("product_id") & isnotnull("created_at"))
        .groupBy(utc_month("created_at").alias("order_month"), "product_id")
        .agg(F.sum("units").alias("units")),
        "monthly-units",
    )
    top_products = (
        top_per_group(monthly, ["order_month"], [desc("units"), "product_id"], places)
        .withColumn("place", col("place").cast("bigint"))
        .select("order_month", "place", "product_id", "units")
    )
    previous_month = monthly.withColumn("order_month", add_months("order_month", 1))
    join_keys = ["order_month", "product_id"]
    # Both broadcast tables have at most `places` rows per calendar month.
    previous_sales = previous_month.join(
        broadcast(top_products), join_keys, "left_semi"
    )
    competitors = previous_month.toDF("order_month", "rival_id", "rival_units")
    ranks_at_or_above = (col("rival_units") > col("units")) | (
        (col("rival_units") == col("units")) & (col("rival_id") <= col("product_id"))
    )
    previous_ranks = (
        competitors.join(broadcast(previous_sales), "order_month")
        .filter(ranks_at_or_above)
        .groupBy(*join_keys)
        .agg(count("*").alias("previous_place"), F.max("units").alias("previous_units"))
    )
    return top_products.join(previous_ranks, join_keys, "left").select(
        *top_products.columns, "previous_place", "previous_units"
    )


def net_units_by_status(
    order_items: DataFrame, inventory_items: DataFrame
) -> DataFrame:
    """Compute each product's units sold net of cancellations and returns.

    Order items are deduplicated by id, and a return takes precedence over a cancellation.
    """
    status = plain_label("status")
    items = order_items.filter(isnotnull("id")).select(
        "id",
        "inventory_item_id",
        status.eqNullSafe("returned").alias("returned"),
        status.eqNullSafe("cancelled").alias("cancelled"),
    )
    returned = col("returned")
    cancelled = col("cancelled") & ~col("returned")
    return (
        sold_units(items, inventory_items, "product_id")
        .filter(isnotnull("product_id"))
        .groupBy("product_id", "id")
        .agg(
            bool_or("returned").alias("returned"),
            bool_or("cancelled").alias("cancelled"),
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("gross_units"),
            count_if(cancelled).alias("cancelled_units"),
            count_if(returned).alias("returned_units"),
            count_if(~cancelled & ~returned).alias("net_units"),
            try_divide(count_if(returned), count_if(~cancelled)).alias("return_rate"),
        )
    )


def product_abc_classes(
    order_items: DataFrame, inventory_items: DataFrame
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenues = (
        sold_units(order_items, inventory_items, "product_id")
        .filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.sum(line_amount()).alias("revenue"))
        .filter(col("revenue") > 0)
    )
    revenues = materialize(revenues, "revenues")
    order_by = [desc("revenue"), "product_id"]
    ranked = with_running_aggregates(
        revenues, [], order_by, place=(F.sum, lit(1)), running=(F.sum, "revenue")
    )
    total = col("total")
    preceding_revenue = col("running") - col("revenue")
    classes = [
        when(preceding_revenue * 100 < total * pct, name)
        for name, pct in ABC_PERCENTAGES.items()
    ]
    return ranked.withColumn("total", revenues.agg(F.sum("revenue")).scalar()).select(
        "product_id",
        col("revenue").cast("double"),
        "place",
        (col("running").cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def run_top_products_per_center(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`top_products_per_center` on the exports in ``folder``."""
    return top_products_per_center(*read_exports(spark, folder, *MOST_SOLD_INPUTS))


def run_monthly_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`monthly_best_sellers` on the exports in ``folder``."""
    return monthly_best_sellers(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )


def run_net_units_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`net_units_by_status` on the exports in ``folder``."""
    return net_units_by_status(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )


def run_product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`product_abc_classes` on the exports in ``folder``."""
    return product_abc_classes(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )
