"""Publish an audit, report or model output to the warehouse table of the same name."""

from collections.abc import Callable
from inspect import signature

from pyspark.sql import DataFrame

from ordermill.entities import ENTITIES
from ordermill.jobs.common import Job
from ordermill.jobs.landing import landed_files
from ordermill.plans import (
    audits,
    baskets,
    best_sellers,
    capacity,
    catalogue,
    customers,
    estimates,
    file_checks,
    forecast,
    fulfilment,
    geography,
    marts,
    recommendations,
    returns,
    sales,
    stock,
)
from ordermill.sources.tables import required_columns

Report = Callable[..., DataFrame]

REPORTS: tuple[Report, ...] = (
    file_checks.csv_header_check,
    file_checks.csv_type_inference,
    file_checks.resent_file_audit,
    audits.orphan_audit,
    audits.broken_reference_report,
    audits.duplicate_key_audit,
    audits.mart_reconciliation,
    audits.cap_loss_audit,
    audits.oversold_inventory,
    audits.export_lag_report,
    audits.order_summary_changes,
    capacity.warehouse_size_estimate,
    catalogue.product_duplicate_matching,
    catalogue.merged_best_sellers,
    marts.most_sold_top_five,
    marts.order_summary_first_five,
    best_sellers.top_products_per_center,
    best_sellers.monthly_best_sellers,
    best_sellers.net_units_by_status,
    best_sellers.product_abc_classes,
    sales.sales_margin_rollup,
    sales.daily_center_sales,
    estimates.approx_distinct_counts,
    estimates.approx_order_amount_quantiles,
    estimates.approx_best_sellers,
    baskets.product_pairs,
    baskets.product_families,
    baskets.frequent_product_sets,
    customers.customer_summary,
    customers.cohort_retention,
    customers.customer_segments,
    stock.stock_sell_through,
    stock.stock_aging,
    stock.daily_stock_level,
    stock.stockout_periods,
    fulfilment.split_orders,
    fulfilment.center_delivery_times,
    geography.nearest_center,
    geography.shipping_distance,
    geography.center_relocation,
    geography.stock_transfer_plan,
    forecast.demand_forecast,
    returns.return_risk,
    recommendations.product_recommendations,
)


def publish_report(job: Job, report: Report, **options: object) -> DataFrame:
    """Overwrite the report's table.

    Inputs are resolved from the report's parameter names; ``options`` supplies the other arguments.
    """
    parameters = signature(report).parameters
    entity_names = [name for name in parameters if name in ENTITIES]
    inputs = dict(zip(entity_names, job.read_all(entity_names)))
    if "landed_files" in parameters:
        inputs["landed_files"] = landed_files(job)
    table = report.__name__.upper()
    with required_columns(table):
        report_df = report(**inputs, **options)
    return job.publish(table, report_df)
