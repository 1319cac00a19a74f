"""Incrementally maintained tables, updated on each load rather than rebuilt.

Each ``apply`` takes a load number and its new rows, and writes only the affected keys.
Loads are idempotent: reapplying a finished load is a no-op, and an interrupted load resumes
from its first unfinished step. Load numbers must be increasing.
"""

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.types import StructType

from ordermill.entities import ORDER_ITEMS
from ordermill.functions.calendar import utc_day
from ordermill.operators.batch_keys import BatchKeyFilter
from ordermill.operators.ordered import first_per_group
from ordermill.plans import marts
from ordermill.plans.sold_units import (
    build_inventory_lookup,
    join_items_to_inventory,
    sum_money,
    units_per_inventory_item,
)
from ordermill.session import tasks_for_rows
from ordermill.sinks.batches import AppendTable, KeyedTable

_INVENTORY_JOIN_KEY = ["inventory_item_id"]


class LatestOrderItems:
    """The latest version of each order item. Rows with a null id are quarantined."""

    # Ties on export time are broken by these columns, in ascending order.
    TIE_BREAKERS = (
        "sale_price",
        "status",
        "order_id",
        "inventory_item_id",
        "created_at",
    )

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._items = KeyedTable(spark, f"{folder}/items", schema, ["id"])
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", schema)

    def apply(self, load_no: int, order_items: DataFrame) -> None:
        """Upsert order items by id, keeping the existing version if it is newer."""
        if self._items.has(load_no):
            return
        self.quarantine.write(load_no, order_items.filter(isnull("id")))
        incoming = order_items.filter(isnotnull("id"))
        existing = self._items.lookup(incoming, load_no)
        self._items.write(load_no, self._latest(existing.unionByName(incoming)))

    def has(self, load_no: int) -> bool:
        """Return whether the load has finished."""
        return self._items.has(load_no)

    def read(self) -> DataFrame:
        """Read the table as of the last finished load."""
        return self._items.read()

    def _latest(self, versions: DataFrame) -> DataFrame:
        tie_breakers = dict.fromkeys([*self.TIE_BREAKERS, *sorted(versions.columns)])
        sort_order = [
            desc_nulls_last("exported_at"),
            *map(asc_nulls_last, tie_breakers),
        ]
        return first_per_group(versions, ["id"], sort_order)


class StoredQuantities:
    """A most sold products mart updated by batches of positive or negative quantity deltas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = """product_id bigint, product_name string, distribution_center string,
            total_quantity_sold bigint"""
        self._mart = KeyedTable(spark, f"{folder}/mart", schema, marts.MOST_SOLD_KEYS)

    def add(self, batch_no: int, quantities: DataFrame) -> None:
        """Merge a batch of quantity deltas into the stored totals."""
        self._mart.merge(batch_no, quantities, marts.add_quantities)

    def has(self, load_no: int) -> bool:
        """Return whether the load has finished."""
        return self._mart.has(load_no)

    def read(self, after: float = float("inf")) -> DataFrame:
        """Read the mart as of batch ``after`` (inclusive), defaulting to the latest batch."""
        return self._mart.read(after + 1).filter(col("total_quantity_sold") != 0)


class IncrementalMostSold(StoredQuantities):
    """The most sold products mart, built from incremental loads of order items and inventory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        items_schema = "inventory_item_id bigint, units bigint"
        stock_schema = "inventory_item_id bigint, product_id bigint, center_id bigint, copies bigint"
        self._items = AppendTable(
            spark, f"{folder}/items", items_schema, _INVENTORY_JOIN_KEY
        )
        self._stock = AppendTable(
            spark, f"{folder}/stock", stock_schema, _INVENTORY_JOIN_KEY
        )

    def apply(
        self,
        load_no: int,
        order_items: DataFrame,
        inventory_items: DataFrame,
        products: DataFrame,
        distribution_centers: DataFrame,
    ) -> None:
        """Merge the load's join results, retracting late-matched items from the all-null group."""
        if self._mart.has(load_no):
            return
        lookup = build_inventory_lookup(inventory_items, "product_id", "center_id")
        with _size_tasks_for_tables(order_items, inventory_items):
            new_items = self._items.write(
                load_no, units_per_inventory_item(order_items)
            )
            # Repartition: batches are sorted on write and an input split can have millions of rows.
            new_stock = self._stock.write(
                load_no, lookup.rows.repartition(*lookup.rows.columns)
            )
        key_filter = BatchKeyFilter(
            new_items.select(_INVENTORY_JOIN_KEY).union(
                new_stock.select(_INVENTORY_JOIN_KEY)
            ),
            _INVENTORY_JOIN_KEY,
        )
        old_items = self._items.read(load_no, key_filter.narrow)
        old_stock = self._stock.read(load_no, key_filter.narrow)

        new_units = lookup.with_rows(old_stock.unionByName(new_stock)).match(
            new_items, "left"
        )
        late_matches = lookup.with_rows(new_stock).match(old_items)
        retractions = (
            old_items.join(new_stock, _INVENTORY_JOIN_KEY, "left_semi")
            .join(old_stock, _INVENTORY_JOIN_KEY, "left_anti")
            .withColumn("units", -col("units"))
        )
        deltas = new_units.unionByName(late_matches).unionByName(retractions, True)
        with _size_tasks_for_tables(new_items, new_stock, old_items, old_stock):
            self.add(
                load_no,
                marts.sum_quantities_by_name(deltas, products, distribution_centers),
            )


class StoredSummaries:
    """An order summary updated by batches of matched items.

    Each order's products are also stored, to avoid double-counting a product across batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        summary_schema = """order_id bigint, total_items bigint, total_amount decimal(38,2),
            unique_products bigint, first_order_date timestamp, last_order_date timestamp"""
        lines_schema = f"{summary_schema}, product_id bigint"
        self._lines = AppendTable(
            spark, f"{folder}/lines", lines_schema, ["order_id", "product_id"]
        )
        self._orders = KeyedTable(
            spark,
            f"{folder}/orders",
            f"{summary_schema}, last_load_no int",
            ["order_id"],
        )

    def add(self, batch_no: int, units: DataFrame, products: DataFrame) -> None:
        """Upsert the summaries of the orders in ``units``."""
        line_keys = ["order_id", "product_id"]
        lines = marts.build_partial_summaries(units, products)

        def summarise(partials: DataFrame) -> DataFrame:
            return marts.merge_summaries(partials).withColumn(
                "last_load_no", lit(batch_no)
            )

        lines = self._lines.write(batch_no, lines)
        old_lines = self._lines.read(batch_no, BatchKeyFilter(lines, line_keys).select)
        retractions = (
            old_lines.select(*line_keys)
            .distinct()
            .withColumn("unique_products", lit(-1))
        )
        deltas = summarise(lines.unionByName(retractions, allowMissingColumns=True))
        self._orders.merge(batch_no, deltas, summarise)

    def has(self, load_no: int) -> bool:
        """Return whether the load has finished."""
        return self._orders.has(load_no)

    def read(self) -> DataFrame:
        """Read the current summary. ``last_load_no`` is the last batch that updated each order."""
        return marts.with_double_amount(self._orders.read())


class IncrementalOrderSummary(StoredSummaries):
    """The order summary, built from incremental loads of order items and inventory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        stock_schema = "inventory_item_id bigint, product_id bigint, copies bigint"
        self._items = AppendTable(
            spark, f"{folder}/items", ORDER_ITEMS.required_ddl, _INVENTORY_JOIN_KEY
        )
        self._stock = AppendTable(
            spark, f"{folder}/stock", stock_schema, _INVENTORY_JOIN_KEY
        )

    def apply(
        self,
        load_no: int,
        order_items: DataFrame,
        inventory_items: DataFrame,
        products: DataFrame,
    ) -> None:
        """Merge the join results where the item, the inventory row or both are new in this load."""
        if self._orders.has(load_no):
            return
        lookup = build_inventory_lookup(inventory_items, "product_id")
        new_items = self._items.write(load_no, order_items)
        new_stock = self._stock.write(load_no, lookup.rows)
        key_filter = BatchKeyFilter(
            new_items.select(_INVENTORY_JOIN_KEY).union(
                new_stock.select(_INVENTORY_JOIN_KEY)
            ),
            _INVENTORY_JOIN_KEY,
        )
        old_items = self._items.read(load_no, key_filter.narrow)
        old_stock = self._stock.read(load_no, key_filter.narrow)

        new_units = join_items_to_inventory(
            new_items, lookup.with_rows(old_stock.unionByName(new_stock))
        )
        late_matches = join_items_to_inventory(old_items, lookup.with_rows(new_stock))
        self.add(load_no, new_units.unionByName(late_matches), products)


class DailySales:
    """Units, order count and revenue by order date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        orders_schema = (
            "sale_date date, order_id bigint, units bigint, revenue decimal(38,2)"
        )
        daily_schema = "sale_date date, units bigint, order_count bigint, revenue double, last_load_no int"
        self._orders = AppendTable(
            spark, f"{folder}/orders", orders_schema, ["sale_date", "order_id"]
        )
        self._days = KeyedTable(spark, f"{folder}/days", daily_schema, ["sale_date"])

    def apply(self, load_no: int, order_items: DataFrame) -> None:
        """Recompute and overwrite only the dates affected by this load."""
        per_order = order_items.groupBy(
            utc_day("created_at").alias("sale_date"), "order_id"
        ).agg(count("*").alias("units"), F.sum("sale_price").alias("revenue"))
        new_orders = self._orders.write(load_no, per_order)
        key_filter = BatchKeyFilter(
            new_orders.select("sale_date").distinct(), ["sale_date"]
        )
        orders = self._orders.read(load_no, key_filter.select).unionByName(new_orders)
        daily_totals = orders.groupBy("sale_date").agg(
            F.sum("units").alias("units"),
            count_distinct("order_id").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            lit(load_no).alias("last_load_no"),
        )
        self._days.write(load_no, daily_totals)

    def has(self, load_no: int) -> bool:
        """Return whether the load has finished."""
        return self._days.has(load_no)

    def read(self) -> DataFrame:
        """Read the current table. ``last_load_no`` is the last load that updated each date."""
        return self._days.read()


def _size_tasks_for_tables(*tables: DataFrame) -> AbstractContextManager[None]:
    combined_df = reduce(DataFrame.union, (table.select(lit(1)) for table in tables))
    return tasks_for_rows(combined_df.sparkSession, combined_df.count())
