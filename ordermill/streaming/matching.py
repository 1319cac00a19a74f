"""Stream-stream interval join of order items and inventory rows, in either arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from ordermill.functions.calendar import MICROS_PER_HOUR
from ordermill.jobs.common import Job
from ordermill.operators.batch_keys import BatchKeyFilter
from ordermill.operators.joins import prepare_for_skew_join
from ordermill.sinks.batches import AppendTable, KeyedTable
from ordermill.streaming.runner import run_stream, stream_export

MATCH_WITHIN_HOURS = 30 * 24

# Schema shared by both streams. `unit` is the inventory id, `moment` the export time in microseconds.
_ARRIVAL_SCHEMA = """is_item boolean, unit bigint, moment bigint,
    item_id bigint, order_id bigint, product_id bigint, center_id bigint"""
_ITEM_SCHEMA = (
    "item_id bigint, order_id bigint, inventory_item_id bigint, exported_at timestamp"
)
# Whether an item matches depends only on these two columns.
_MATCH_COLUMNS = ["inventory_item_id", "exported_at"]


class ItemMatches:
    """Order items joined by inventory id to inventory rows exported at most ``within_hours`` apart.

    A match is appended to ``settled`` in the batch in which its second row arrives. Unmatched items
    are buffered in a table of open items, since their inventory rows may arrive later.
    """

    def __init__(self, spark: SparkSession, folder: str, within_hours: int) -> None:
        match_schema = f"{_ITEM_SCHEMA}, product_id bigint, center_id bigint"
        item_key = ["item_id", "order_id"]
        self._arrivals = AppendTable(
            spark, f"{folder}/arrivals", _ARRIVAL_SCHEMA, ["unit"]
        )
        self.settled = AppendTable(spark, f"{folder}/results", match_schema)
        self._open = KeyedTable(
            spark,
            f"{folder}/open",
            f"{_ITEM_SCHEMA}, count bigint",
            [*_MATCH_COLUMNS, *item_key],
        )
        self._reach = within_hours * MICROS_PER_HOUR

    def apply(self, batch_id: int, arrivals: DataFrame) -> None:
        """Process a batch in which each row is either an order item or an inventory row."""
        new_rows = self._arrivals.write(batch_id, arrivals)
        old_rows = self._arrivals.read(
            batch_id, lambda history: self._within_reach(history, new_rows)
        )
        (new_items, new_inventory), (old_items, old_inventory) = _split_arrivals(
            new_rows
        ), _split_arrivals(old_rows)
        new_item_matches = self._match(
            new_items, old_inventory.unionByName(new_inventory)
        )
        matches = self.settled.write(
            batch_id, new_item_matches.union(self._match(old_items, new_inventory))
        )

        matched_keys = prepare_for_skew_join(
            matches.select(*_MATCH_COLUMNS).distinct(), "inventory_item_id"
        )
        unmatched = new_items.join(
            matched_keys, _MATCH_COLUMNS, "left_anti"
        ).withColumn("count", lit(1))
        inventory_ids = new_rows.select(col("unit").alias("inventory_item_id"))
        pending = self._open.read(
            batch_id, BatchKeyFilter(inventory_ids, inventory_ids.columns).narrow
        )
        retractions = pending.join(
            matched_keys, _MATCH_COLUMNS, "left_semi"
        ).withColumn("count", -col("count"))

        def sum_counts(df: DataFrame) -> DataFrame:
            return df.groupBy(*new_items.columns).agg(F.sum("count").alias("count"))

        self._open.merge(
            batch_id, sum_counts(unmatched.unionByName(retractions)), sum_counts
        )

    def open_items(self) -> DataFrame:
        """Return the item rows that are still unmatched."""
        item_counts = self._open.read().filter(col("count") > 0)
        exploded = item_counts.withColumn("count", explode(sequence(lit(1), "count")))
        return exploded.drop("count")

    def read(self) -> DataFrame:
        """Return one row per match and per open item, as of the last batch in both tables."""
        matched = self.settled.read(self._open.end).withColumn("matched", lit(True))
        unmatched = self.open_items().withColumn("matched", lit(False))
        return matched.unionByName(unmatched, allowMissingColumns=True)

    def _match(self, items: DataFrame, inventory: DataFrame) -> DataFrame:
        """Join on inventory id and time bucket, so keys hot on both sides pair only nearby rows."""

        def time_bucket(micros_expr: str) -> Column:
            return expr(f"({micros_expr}) div {2 * self._reach + 1}")

        buckets = sequence(
            time_bucket(f"moment - {self._reach}"),
            time_bucket(f"moment + {self._reach}"),
        )
        inventory = inventory.withColumn("period", explode(buckets))
        join_conditions = [
            col("inventory_item_id") == col("unit"),
            time_bucket("unix_micros(exported_at)") == col("period"),
            F.abs(unix_micros("exported_at") - col("moment")) <= self._reach,
        ]
        return items.join(inventory, join_conditions)

    def _within_reach(self, history: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Filter ``history`` by time range and inventory id to rows that could match a new row."""
        start, end = new_rows.agg(
            F.min("moment") - self._reach, F.max("moment") + self._reach
        ).first()
        return BatchKeyFilter(new_rows, ["unit"]).narrow(
            history.filter(col("moment").between(start, end))
        )


def _split_arrivals(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    items = arrivals.filter("is_item").select(
        "item_id",
        "order_id",
        col("unit").alias("inventory_item_id"),
        timestamp_micros("moment").alias("exported_at"),
    )
    return items, arrivals.filter("NOT is_item").select(
        "unit", "moment", "product_id", "center_id"
    )


def stream_item_inventory_match(
    job: Job, within_hours: int = MATCH_WITHIN_HOURS
) -> ItemMatches:
    """Enrich streaming order items with product and center ids, even if inventory arrives late."""

    def stream_arrivals(name: str, *columns: str) -> DataFrame:
        timestamped = stream_export(job, name).filter(isnotnull("exported_at"))
        return timestamped.selectExpr("unix_micros(exported_at) AS moment", *columns)

    items = stream_arrivals(
        "order_items",
        "true AS is_item",
        "inventory_item_id AS unit",
        "id AS item_id",
        "order_id",
    )
    center_expr = "product_distribution_center_id AS center_id"
    inventory = stream_arrivals(
        "inventory_items", "false AS is_item", "id AS unit", "product_id", center_expr
    )
    folder = job.state_path("streams/item_matches")
    matches = ItemMatches(job.spark, folder, within_hours)
    run_stream(
        job,
        items.unionByName(inventory, allowMissingColumns=True),
        folder,
        matches.apply,
    )
    return matches


def run_stream_item_inventory_match(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`stream_item_inventory_match` on the exports in ``folder`` and return its rows."""
    return stream_item_inventory_match(Job.trial(spark, folder)).read()
