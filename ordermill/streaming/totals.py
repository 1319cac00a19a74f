"""Streaming aggregates over resent rows, where a new version of a row replaces the previous one."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    when,
)

from ordermill.functions.calendar import add_hours, utc_hour
from ordermill.functions.text import plain_label
from ordermill.jobs.common import Job
from ordermill.operators.ordered import first_per_group
from ordermill.sinks.batches import KeyedTable
from ordermill.storage import materialize
from ordermill.streaming.runner import run_stream, stream_export


class VersionedTotals(ABC):
    """Row count and ``sale_price`` sum per group, over the current version of each key.

    Totals are updated incrementally: for the keys in a micro-batch only, the new current versions
    are added and the previous ones are retracted.
    """

    KEYS: tuple[str, ...]

    def __init__(self, folder: str, versions: DataFrame) -> None:
        """Open the state tables in ``folder`` for batches with the schema of ``versions``."""
        spark = versions.sparkSession
        totals = _sum_by_group(self._shares(versions, 1))
        self._current = KeyedTable(
            spark, f"{folder}/current", versions.schema, self.KEYS
        )
        self._totals = KeyedTable(spark, f"{folder}/totals", totals.schema, ["group"])

    def apply(self, batch_id: int, versions: DataFrame) -> None:
        """Upsert a micro-batch and update the totals. Versions may arrive out of order."""
        previous = materialize(self._current.lookup(versions, batch_id), "replaced")
        current = self._current.write(
            batch_id, self._choose(previous.unionByName(versions))
        )
        deltas = self._shares(current, 1).unionByName(self._shares(previous, -1))
        self._totals.merge(batch_id, _sum_by_group(deltas), _sum_by_group)

    @abstractmethod
    def _choose(self, versions: DataFrame) -> DataFrame:
        """Return the current version of each key."""

    @abstractmethod
    def _group(self) -> Column:
        """Return the grouping key expression."""

    def _groups(self) -> DataFrame:
        """Return ``rows`` and ``amount`` for each ``group`` with at least one current version."""
        amount = when(col("prices") > 0, col("amount").cast("double"))
        return self._totals.read().filter(col("rows") > 0).withColumn("amount", amount)

    def _shares(self, versions: DataFrame, sign: int) -> DataFrame:
        return versions.select(
            self._group().alias("group"),
            lit(sign).alias("rows"),
            when(isnotnull("sale_price"), sign).alias("prices"),
            (col("sale_price") * sign).alias("amount"),
        )


class HourlySales(VersionedTotals):
    """Hourly units and revenue, deduplicated by id and timestamp, keeping the lowest price."""

    KEYS = ("id", "created_at")

    def read(self) -> DataFrame:
        """Return the current hourly totals."""
        hourly_totals = self._groups().select(
            "group", add_hours("group", 1), "rows", "amount"
        )
        return hourly_totals.toDF("window_start", "window_end", "units", "revenue")

    def _choose(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(*self.KEYS).agg(F.min("sale_price").alias("sale_price"))

    def _group(self) -> Column:
        return utc_hour("created_at")


class StatusCounts(VersionedTotals):
    """Order item count and total amount, grouped by each item's latest status."""

    KEYS = ("id",)

    def read(self) -> DataFrame:
        """Return the current totals per status."""
        status_totals = self._groups().select("group", "rows", "amount")
        return status_totals.toDF("status", "item_count", "total_amount")

    def _choose(self, versions: DataFrame) -> DataFrame:
        tiebreaks = map(asc_nulls_last, ("sale_price", "status"))
        return first_per_group(
            versions, self.KEYS, [desc_nulls_last("exported_at"), *tiebreaks]
        )

    def _group(self) -> Column:
        return col("status")


def _sum_by_group(shares: DataFrame) -> DataFrame:
    agg_exprs = [F.sum(name).alias(name) for name in ("rows", "prices", "amount")]
    return shares.groupBy("group").agg(*agg_exprs)


def stream_hourly_sales(job: Job) -> HourlySales:
    """Maintain units and revenue per order hour, updating past hours with late-arriving rows."""
    sales = stream_export(job, "order_items").dropna(subset=HourlySales.KEYS)
    sales = sales.select(*HourlySales.KEYS, "sale_price")
    state_dir = job.state_path("streams/hourly_sales")
    hourly_sales = HourlySales(state_dir, sales)
    run_stream(job, sales, state_dir, hourly_sales.apply)
    return hourly_sales


def stream_status_counts(job: Job) -> StatusCounts:
    """Maintain order item totals by status, reassigning an item when a newer version arrives."""
    items = stream_export(job, "order_items").filter(isnotnull("id"))
    items = items.select(
        "id", "exported_at", "sale_price", plain_label("status").alias("status")
    )
    state_dir = job.state_path("streams/status_counts")
    status_counts = StatusCounts(state_dir, items)
    run_stream(job, items, state_dir, status_counts.apply)
    return status_counts


def run_stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`stream_hourly_sales` on the exports in ``folder`` and return the totals."""
    return stream_hourly_sales(Job.trial(spark, folder)).read()


def run_stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`stream_status_counts` on the exports in ``folder`` and return the totals."""
    return stream_status_counts(Job.trial(spark, folder)).read()
