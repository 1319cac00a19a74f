"""SCD Type 2 history of order item status and price, for point-in-time reporting."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
)

from ordermill.functions.text import plain_label
from ordermill.jobs.common import Job
from ordermill.operators.joins import hot_keys
from ordermill.operators.ordered import (
    first_per_group,
    materialize_range_slices,
    with_running_aggregates,
)
from ordermill.sources.tables import required_columns
from ordermill.storage import materialize

log = logging.getLogger(__name__)

HISTORY_TABLE = "ORDER_ITEM_HISTORY"


def order_item_history(order_items: DataFrame) -> DataFrame:
    """Return one row per item version, valid from its export time until the next version starts.

    A new version starts when status or price differs from the previous export. Ties on export time
    are broken by lowest price, then status. Hot keys are split into range slices so no single task
    sorts a frequently exported item's entire history. All other rows are shuffled only once, and
    every window reuses that partitioning.
    """
    exports = order_items.dropna(subset=["id", "exported_at"]).select(
        col("id").alias("item_id"),
        plain_label("status").alias("status"),
        "sale_price",
        col("exported_at").alias("valid_from"),
    )
    tiebreakers = list(map(asc_nulls_last, ("sale_price", "status")))
    window_keys = (["item_id"], ["valid_from"])
    state = struct("status", "sale_price")

    hot_ids = hot_keys(exports, "item_id")
    skewed, non_skewed = (
        exports.join(hot_ids, "item_id", how) for how in ("left_semi", "left_anti")
    )
    # Deduplicate first, since rows with the same export time would all end up in one slice.
    skewed = materialize_range_slices(
        first_per_group(skewed, ["item_id", "valid_from"], tiebreakers), *window_keys
    )
    partition_cols = ["item_id", "_slice"]
    sliced = non_skewed.unionByName(skewed, allowMissingColumns=True).repartition(
        *partition_cols
    )

    deduplicated = first_per_group(sliced, [*partition_cols, "valid_from"], tiebreakers)
    latest_state = (F.max, struct("valid_from", state.alias("state")))
    with_previous = with_running_aggregates(
        deduplicated,
        *window_keys,
        inclusive=False,
        reuse_slices=True,
        before=latest_state
    )
    changes = with_previous.filter(~state.eqNullSafe(col("before.state"))).drop(
        "before"
    )
    next_change = lead("valid_from").over(
        Window.partitionBy(*partition_cols).orderBy("valid_from")
    )
    changes = changes.withColumn("valid_until", next_change)
    numbered = with_running_aggregates(
        changes, *window_keys, reuse_slices=True, version_no=(F.sum, lit(1))
    )
    versions = materialize(
        numbered.withColumn("version_no", expr("int(version_no)")), "versions"
    )
    return _close_slice_boundaries(versions)


def _close_slice_boundaries(versions: DataFrame) -> DataFrame:
    """Set ``valid_until`` on each slice's last version to the start of the item's next version."""
    boundaries = (
        versions.filter(isnotnull("_slice"))
        .groupBy("item_id", "_slice")
        .agg(
            (F.min("version_no") - 1).alias("version_no"),
            F.min("valid_from").alias("end"),
        )
        .filter("version_no > 0")
        .drop("_slice")
    )
    # Safe to broadcast: only a slice's first item can start earlier, so at most one row per partition.
    joined = versions.join(broadcast(boundaries), ["item_id", "version_no"], "left")
    return joined.withColumn("valid_until", coalesce("valid_until", "end")).drop(
        "_slice", "end"
    )


def publish_order_item_history(job: Job) -> DataFrame:
    """Overwrite ORDER_ITEM_HISTORY with each item's status and price history (SCD Type 2)."""
    items = job.read("order_items")
    with required_columns(HISTORY_TABLE):
        skipped_count = items.filter(isnull("id") | isnull("exported_at")).count()
        history = order_item_history(items)
    level = logging.WARNING if skipped_count else logging.INFO
    log.log(
        level,
        "%d order item rows have no id or no export time, and so no history",
        skipped_count,
    )
    return job.publish(HISTORY_TABLE, history, ["item_id", "version_no"])


def run_order_item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the history of the order items in ``folder``."""
    return publish_order_item_history(Job.trial(spark, folder))
