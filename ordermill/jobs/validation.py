"""Validate order items and split them into clean and quarantined rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, find_in_set, lit

from ordermill.entities import ORDER_ITEMS
from ordermill.jobs.common import Job
from ordermill.plans.validation import order_item_rules, with_rejection_reasons
from ordermill.sources.csv_folder import ColumnSelection

log = logging.getLogger(__name__)

CLEAN_TABLE = "CLEAN_ORDER_ITEMS"
QUARANTINE_TABLE = "order_items_rows"


def validate_order_items(job: Job) -> DataFrame:
    """Write valid order items to CLEAN_ORDER_ITEMS and quarantine the rest.

    Returns the quarantined rows, with the rules each one failed.
    """
    rules = order_item_rules()
    validated = with_rejection_reasons(
        job.read(ORDER_ITEMS.name, ColumnSelection.ALL), rules
    )
    job.publish(CLEAN_TABLE, validated.filter(col("reasons") == "").drop("reasons"))
    failed = job.quarantine.replace(
        QUARANTINE_TABLE, validated.filter(col("reasons") != "")
    )
    failure_counts = [
        count_if(find_in_set(lit(name), "reasons") > 0).alias(name) for name in rules
    ]
    log.info(
        "quarantined order items by rule: %s",
        failed.agg(*failure_counts).first().asDict(),
    )
    return failed


def run_order_items_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the order items in ``folder`` and return those that failed."""
    failed = validate_order_items(Job.trial(spark, folder))
    return failed.select("id", *ORDER_ITEMS.required, "reasons")
