"""Incrementally update the two marts from streaming order items. The other exports are static.

The inventory is as large as the full sales history, so each batch first filters it to its own ids.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.entities import ORDER_ITEMS
from ordermill.jobs.common import Job
from ordermill.jobs.maintained import StoredQuantities, StoredSummaries
from ordermill.operators.batch_keys import BatchKeyFilter
from ordermill.operators.joins import Lookup
from ordermill.plans.marts import sum_quantities_by_name
from ordermill.plans.sold_units import (
    build_inventory_lookup,
    join_item_counts_to_inventory,
    join_items_to_inventory,
)
from ordermill.streaming.runner import run_stream, stream_export


def stream_most_sold_products(job: Job) -> StoredQuantities:
    """Add each batch's units sold to the most sold products mart."""
    inventory, products, centers = job.read_all(
        ["inventory_items", "products", "distribution_centers"]
    )
    lookup = build_inventory_lookup(inventory, "product_id", "center_id")
    folder = job.state_path("streams/most_sold_products")
    mart = StoredQuantities(job.spark, folder)

    def apply_batch(batch_id: int, items: DataFrame) -> None:
        units = join_item_counts_to_inventory(
            items, _filter_lookup_to_batch(items, lookup), "left"
        )
        mart.add(batch_id, sum_quantities_by_name(units, products, centers))

    items = stream_export(job, "order_items").select("inventory_item_id")
    run_stream(job, items, folder, apply_batch)
    return mart


def stream_order_summary(job: Job) -> StoredSummaries:
    """Upsert each batch's orders into the stored order summary."""
    inventory, products = job.read_all(["inventory_items", "products"])
    lookup = build_inventory_lookup(inventory, "product_id")
    folder = job.state_path("streams/order_summary")
    summary = StoredSummaries(job.spark, folder)

    def apply_batch(batch_id: int, items: DataFrame) -> None:
        summary.add(
            batch_id,
            join_items_to_inventory(items, _filter_lookup_to_batch(items, lookup)),
            products,
        )

    items = stream_export(job, "order_items").select(*ORDER_ITEMS.required)
    run_stream(job, items, folder, apply_batch)
    return summary


def _filter_lookup_to_batch(items: DataFrame, lookup: Lookup) -> Lookup:
    return lookup.with_rows(BatchKeyFilter(items, [lookup.key]).narrow(lookup.rows))


def run_stream_most_sold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`stream_most_sold_products` on the exports in ``folder`` and return the mart."""
    return stream_most_sold_products(Job.trial(spark, folder)).read()


def run_stream_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`stream_order_summary` on the exports in ``folder`` and return the summary."""
    return stream_order_summary(Job.trial(spark, folder)).read().drop("last_load_no")
