"""Publish marts to the warehouse and export them as CSV files for the shared drive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from ordermill.entities import ENTITIES
from ordermill.jobs.common import Job
from ordermill.jobs.landing import FetchedJob
from ordermill.operators.ordered import sort_and_limit
from ordermill.plans import marts
from ordermill.plans.sold_units import sold_units
from ordermill.sinks.csv_export import read_numbered_csv, write_sorted_csv
from ordermill.sources.csv_folder import ColumnSelection
from ordermill.sources.tables import required_columns


@dataclass(frozen=True)
class Mart:
    """Definition of a warehouse table derived from exports, including its preview sort order."""

    table: str
    inputs: Sequence[str]
    plan: Callable[..., DataFrame]
    preview_order: Callable[[], list[Column | str]] = list
    columns: ColumnSelection = ColumnSelection.REQUIRED


MOST_SOLD_PRODUCTS = Mart(
    "MOST_SOLD_PRODUCTS",
    marts.MOST_SOLD_INPUTS,
    marts.most_sold_products,
    marts.most_sold_order,
)
ORDER_SUMMARY = Mart(
    "ORDER_SUMMARY",
    marts.ORDER_SUMMARY_INPUTS,
    marts.order_summary,
    lambda: ["order_id"],
)
ORDER_ITEM_DETAIL = Mart(
    "ORDER_ITEM_DETAIL",
    marts.MOST_SOLD_INPUTS,
    marts.order_item_detail,
    columns=ColumnSelection.DECLARED,
)


def publish_mart(
    job: Job, mart: Mart, exports: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Overwrite the mart's table using ``exports``, or the configured sources by default.

    Fails before modifying the warehouse if an input or a required column is missing.
    """
    limited_inputs = [
        sort_and_limit(
            export, list(ENTITIES[name].required), job.settings.mart_caps.get(name)
        )
        for name, export in zip(
            mart.inputs, exports or job.read_all(mart.inputs, mart.columns)
        )
    ]
    with required_columns(mart.table):
        mart_df = mart.plan(*limited_inputs)
    return job.publish(mart.table, mart_df, mart.preview_order())


def publish_most_sold_products(job: Job) -> DataFrame:
    """Overwrite MOST_SOLD_PRODUCTS: units sold per product and distribution center."""
    return publish_mart(job, MOST_SOLD_PRODUCTS)


def publish_order_summary(job: Job) -> DataFrame:
    """Overwrite ORDER_SUMMARY: item count, amount, distinct products and dates per order."""
    return publish_mart(job, ORDER_SUMMARY)


def publish_order_item_detail(job: Job) -> DataFrame:
    """Overwrite ORDER_ITEM_DETAIL: every sold unit with its product and distribution center."""
    return publish_mart(job, ORDER_ITEM_DETAIL)


def export_order_summary(job: Job) -> DataFrame:
    """Overwrite the order summary export with CSV files sorted by ``order_id``.

    Returns the exported records with their positions.
    """
    folder = f"{job.settings.required('outgoing_folder')}/order_summary"
    items, stock, products = job.read_all(ORDER_SUMMARY.inputs, ORDER_SUMMARY.columns)
    # Keep the amount as a decimal: a large double would be written in scientific notation.
    partials = marts.build_partial_summaries(
        sold_units(items, stock, "product_id"), products
    )
    summary = marts.merge_summaries(partials)
    write_sorted_csv(summary, "order_id", folder)
    return marts.with_double_amount(
        read_numbered_csv(job.spark, folder, summary.schema)
    )


def run_most_sold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the most sold products from the exports in ``folder``."""
    return publish_most_sold_products(Job.trial(spark, folder))


def run_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order summary from the exports in ``folder``."""
    return publish_order_summary(Job.trial(spark, folder))


def run_landed_most_sold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the most sold products from the CSV files on the drive listed in ``folder``."""
    return publish_most_sold_products(FetchedJob(Job.trial(spark, folder)))


def run_landed_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order summary from the CSV files on the drive listed in ``folder``."""
    return publish_order_summary(FetchedJob(Job.trial(spark, folder)))


def run_order_item_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order item detail from the exports in ``folder``."""
    return publish_order_item_detail(Job.trial(spark, folder))


def run_order_summary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order summary from the exports in ``folder`` and write it as CSV."""
    return export_order_summary(Job.trial(spark, folder))
