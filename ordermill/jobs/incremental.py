"""Incrementally update the maintained tables by applying pending loads in order.

:mod:`ordermill.jobs.loads` defines which rows belong to each load. Completed loads are skipped.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.jobs.common import FILE_ID, Job
from ordermill.jobs.loads import LoadEnds, pending_loads
from ordermill.jobs.maintained import (
    DailySales,
    IncrementalMostSold,
    IncrementalOrderSummary,
    LatestOrderItems,
)

THREE_LOAD_ENDS = (date(2024, 7, 1), date(2024, 12, 1), None)
TWO_LOAD_ENDS = (date(2024, 12, 1), None)


def upsert_order_items(job: Job, load_ends: LoadEnds) -> LatestOrderItems:
    """Merge each load into the table of latest order item versions."""
    exports = _read_exports_with_file_ids(job, "order_items")
    folder = job.state_path("latest_order_items")
    table = LatestOrderItems(
        job.spark, folder, exports["order_items"].drop(FILE_ID).schema
    )
    for load_no, load_dfs in pending_loads(job, folder, exports, load_ends, table.has):
        table.apply(load_no, *load_dfs)
    return table


def update_most_sold(job: Job, load_ends: LoadEnds) -> IncrementalMostSold:
    """Merge each load's changes into the most sold products mart."""
    dimension_dfs = job.read_all(["products", "distribution_centers"])
    exports = _read_exports_with_file_ids(job, "order_items", "inventory_items")
    folder = job.state_path("most_sold_products")
    mart = IncrementalMostSold(job.spark, folder)
    for load_no, load_dfs in pending_loads(job, folder, exports, load_ends, mart.has):
        mart.apply(load_no, *load_dfs, *dimension_dfs)
    return mart


def update_order_summary(job: Job, load_ends: LoadEnds) -> IncrementalOrderSummary:
    """Upsert the orders affected by each load into the order summary."""
    products = job.read("products")
    folder = job.state_path("order_summary")
    exports = _read_exports_with_file_ids(job, "order_items", "inventory_items")
    summary = IncrementalOrderSummary(job.spark, folder)
    for load_no, load_dfs in pending_loads(
        job, folder, exports, load_ends, summary.has
    ):
        summary.apply(load_no, *load_dfs, products)
    return summary


def backfill_daily_sales(job: Job, load_ends: LoadEnds) -> DailySales:
    """Rewrite daily sales for the dates affected by each load."""
    exports = _read_exports_with_file_ids(job, "order_items")
    folder = job.state_path("daily_sales")
    table = DailySales(job.spark, folder)
    for load_no, load_dfs in pending_loads(job, folder, exports, load_ends, table.has):
        table.apply(load_no, *load_dfs)
    return table


def _read_exports_with_file_ids(job: Job, *names: str) -> dict[str, DataFrame]:
    return dict(zip(names, job.in_parallel(job.read_with_file_ids, names)))


def run_order_items_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the order items in ``folder`` in three loads and return their latest versions."""
    latest = upsert_order_items(Job.trial(spark, folder), THREE_LOAD_ENDS).read()
    return latest.select(
        "id",
        "order_id",
        "inventory_item_id",
        "status",
        "sale_price",
        "created_at",
        "exported_at",
    )


def run_most_sold_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return snapshots of the most sold products in ``folder`` after each of three loads."""
    mart = update_most_sold(Job.trial(spark, folder), THREE_LOAD_ENDS)
    snapshots = [
        mart.read(after=load_no).select(lit(load_no).alias("load_no"), "*")
        for load_no in range(1, len(THREE_LOAD_ENDS) + 1)
    ]
    return reduce(DataFrame.unionByName, snapshots)


def run_order_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order summary for ``folder`` in three incremental loads."""
    return update_order_summary(Job.trial(spark, folder), THREE_LOAD_ENDS).read()


def run_daily_sales_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load and backfill daily sales from ``folder``, flagging backfilled days as ``rewritten``."""
    daily_sales = backfill_daily_sales(Job.trial(spark, folder), TWO_LOAD_ENDS).read()
    return daily_sales.withColumn("rewritten", col("last_load_no") > 1).drop(
        "last_load_no"
    )
