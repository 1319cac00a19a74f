"""Approximate dashboard metrics with bounded error."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from ordermill.functions.calendar import utc_month
from ordermill.plans.marts import ORDER_SUMMARY_INPUTS
from ordermill.plans.sold_units import (
    line_amount,
    build_inventory_lookup,
    join_item_counts_to_inventory,
    sum_money,
    sold_units,
    with_products,
)
from ordermill.sources.tables import read_exports

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
SKETCH_BITS = 14
# A percentile's rank error is at most the number of values divided by this accuracy.
RANK_ACCURACY = 1_000
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
BEST_SELLER_SHARE = Fraction(5, 1000)


def approx_distinct_counts(
    order_items: DataFrame, inventory_items: DataFrame
) -> DataFrame:
    """Estimate distinct orders and customers per center, by month and all-time (null month).

    HyperLogLog sketches are built per month and merged to produce the all-time row.
    """
    monthly_sketches = (
        sold_units(
            order_items.filter(isnotnull("created_at")), inventory_items, "center_id"
        )
        .groupBy("center_id", utc_month("created_at").alias("month"))
        .agg(
            F.sum("units").alias("units"),
            hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )
    return (
        monthly_sketches.withColumn("order_month", explode(array("month", lit(None))))
        .groupBy("center_id", "order_month")
        .agg(
            F.sum("units").alias("units"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_order_amount_quantiles(
    order_items: DataFrame, inventory_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the median and upper percentiles of order value, by month of the earliest item."""
    orders = (
        with_products(sold_units(order_items, inventory_items, "product_id"), products)
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            sum_money(line_amount()).alias("amount"),
            utc_month(F.min("created_at")).alias("order_month"),
        )
        .dropna()
    )
    quantiles = percentile_approx(
        "amount", list(AMOUNT_QUANTILES.values()), RANK_ACCURACY
    )
    return orders.groupBy("order_month").agg(
        count("*").alias("order_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(AMOUNT_QUANTILES)),
    )


def approx_best_sellers(
    order_items: DataFrame,
    inventory_items: DataFrame,
    share: Fraction = BEST_SELLER_SHARE,
) -> DataFrame:
    """Return the products that account for at least ``share`` of all units sold.

    The counts are exact. Partial sums per product shuffle far less data than the preceding join,
    so a frequent-items sketch would introduce error for negligible savings.
    """
    lookup = build_inventory_lookup(
        inventory_items.filter(isnotnull("product_id")), "product_id"
    )
    product_units = (
        join_item_counts_to_inventory(order_items, lookup)
        .groupBy("product_id")
        .agg(F.sum("units").alias("approx_units"))
    )
    total = product_units.agg(F.sum("approx_units")).scalar()
    meets_threshold = (
        col("approx_units") * share.denominator >= col("total_units") * share.numerator
    )
    return product_units.withColumn("total_units", total).filter(meets_threshold)


def run_approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`approx_distinct_counts` on the exports in ``folder``."""
    return approx_distinct_counts(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )


def run_approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`approx_order_amount_quantiles` on the exports in ``folder``."""
    return approx_order_amount_quantiles(
        *read_exports(spark, folder, *ORDER_SUMMARY_INPUTS)
    )


def run_approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`approx_best_sellers` on the exports in ``folder``."""
    return approx_best_sellers(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )
