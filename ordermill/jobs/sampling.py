"""Sample complete orders for a small warehouse. Unlike a row limit, this never splits an order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, pmod, xxhash64, zeroifnull

from ordermill.jobs.common import Job
from ordermill.operators.joins import prepare_for_skew_join
from ordermill.plans.marts import ORDER_SUMMARY_INPUTS
from ordermill.plans.sold_units import sold_units, with_products
from ordermill.sources.csv_folder import ColumnSelection

_HASH_BUCKETS = 2**32


def extract_sample(job: Job) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish a sample of complete orders with the inventory rows and products they reference.

    Orders are bucketed by a hash of the seed and order id, so selection needs no shuffle, is
    independent of row order, and remains stable when other orders are added.
    """
    order_items, inventory_items, products = job.read_all(
        ORDER_SUMMARY_INPUTS, ColumnSelection.ALL
    )
    bucket = pmod(
        xxhash64(lit(job.settings.sample_seed), "order_id"), lit(_HASH_BUCKETS)
    )
    is_sampled = isnotnull("order_id") & (
        bucket < job.settings.sample_share * _HASH_BUCKETS
    )
    items = job.publish("SAMPLE_ORDER_ITEMS", order_items.filter(is_sampled))
    referenced_stock = _filter_referenced(inventory_items, items, "inventory_item_id")
    stock = job.publish("SAMPLE_INVENTORY_ITEMS", referenced_stock)
    return (
        items,
        stock,
        job.publish(
            "SAMPLE_PRODUCTS", _filter_referenced(products, stock, "product_id")
        ),
    )


def count_related_rows(
    items: DataFrame, stock: DataFrame, products: DataFrame
) -> DataFrame:
    """Count item rows and referenced inventory and product rows, each once per order."""
    item_counts = items.groupBy("order_id", "inventory_item_id").agg(
        count("*").alias("items")
    )
    matched_stock = sold_units(item_counts, stock, "product_id")
    stock_counts = matched_stock.groupBy("order_id", "product_id").agg(
        F.sum("units").alias("stock"), lit(1).alias("units")
    )
    joined_df = with_products(
        stock_counts, products, lit(1).alias("is_known"), how="left"
    )
    return (
        item_counts.unionByName(joined_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.sum("items").alias("item_rows"),
            zeroifnull(F.sum("stock")).alias("inventory_rows"),
            zeroifnull(F.sum(col("units") * col("is_known"))).alias("product_rows"),
        )
    )


def _filter_referenced(
    parent_df: DataFrame, child_df: DataFrame, foreign_key: str
) -> DataFrame:
    ids = prepare_for_skew_join(
        child_df.select(col(foreign_key).alias("id")).distinct(), "id"
    )
    return parent_df.join(ids, "id", "left_semi").select(*parent_df.columns)


def run_order_sample_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the orders in ``folder`` and return the related row counts for each sampled order."""
    return count_related_rows(*extract_sample(Job.trial(spark, folder)))
