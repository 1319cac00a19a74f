"""Data quality audits for dropped or duplicated rows in the marts and for export latency."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from ordermill.entities import INVENTORY_ITEMS
from ordermill.functions.calendar import (
    exported_between,
    hours_between,
    utc_day,
    utc_month,
)
from ordermill.operators.joins import (
    materialize_and_broadcast_if_small,
    prepare_for_skew_join,
)
from ordermill.operators.ordered import sort_and_limit
from ordermill.plans.marts import MOST_SOLD_INPUTS, ORDER_SUMMARY_INPUTS
from ordermill.plans.sold_units import (
    line_amount,
    build_inventory_lookup,
    select_inventory,
    sum_money,
    sold_units,
    with_centers,
    with_products,
)
from ordermill.sources.tables import read_exports

# Row caps that keep both marts within a 200 MB warehouse.
SMALL_MART_CAPS = {"order_items": 50_000, "inventory_items": 20_000}

LATE_AFTER_HOURS = 24
LAST_PUBLISHED = date(2024, 12, 1)


def orphan_audit(order_items: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Count the items per order that have no inventory row and are dropped from the summary."""
    inventory_ids = build_inventory_lookup(inventory_items).rows
    orphans = order_items.join(inventory_ids, "inventory_item_id", "left_anti")
    return orphans.groupBy("order_id").agg(count("*").alias("orphan_items"))


def broken_reference_report(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    distribution_centers: DataFrame,
    shop_users: DataFrame,
) -> DataFrame:
    """Report foreign keys with no matching row, so that the missing rows can be requested again.

    Rows with a null foreign key form one group per target table.
    """

    def find_missing_ids(
        name: str, target: DataFrame, source: DataFrame, key: str
    ) -> DataFrame:
        references = source.groupBy(col(key).alias("missing_id")).agg(
            count("*").alias("referring_rows"),
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("last_seen"),
        )
        target_ids = target.select(col("id").alias("missing_id")).distinct()
        # An anti join would be pushed below the aggregation, where the key is still skewed.
        joined = references.join(
            target_ids.withColumn("known", lit(True)), "missing_id", "left"
        )
        unmatched = joined.filter(isnull("known"))
        return unmatched.select(lit(name).alias("target_table"), *references.columns)

    center_key = "product_distribution_center_id"
    reports = [
        find_missing_ids(
            "inventory_items", inventory_items, order_items, "inventory_item_id"
        ),
        find_missing_ids("shop_users", shop_users, order_items, "user_id"),
        find_missing_ids("products", products, inventory_items, "product_id"),
        find_missing_ids(
            "distribution_centers", distribution_centers, inventory_items, center_key
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def duplicate_key_audit(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    distribution_centers: DataFrame,
) -> DataFrame:
    """Report the duplicate ids that inflate both marts; ``versions`` is 1 for exact duplicates."""

    def find_duplicate_ids(name: str, df: DataFrame) -> DataFrame:
        # Find duplicate ids first so that only their rows are compared across all columns.
        duplicate_ids = (
            df.groupBy("id").count().filter(isnotnull("id") & (col("count") > 1))
        )
        return (
            df.join(
                materialize_and_broadcast_if_small(
                    duplicate_ids.select("id"), "repeated-ids"
                ),
                "id",
                "left_semi",
            )
            .groupBy(*df.columns)
            .agg(count("*").alias("_rows"))
            .groupBy(lit(name).alias("table_name"), "id")
            .agg(F.sum("_rows").alias("row_count"), count("*").alias("versions"))
        )

    tables = (order_items, inventory_items, products, distribution_centers)
    return reduce(
        DataFrame.unionByName, map(find_duplicate_ids, MOST_SOLD_INPUTS, tables)
    )


def mart_reconciliation(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    distribution_centers: DataFrame,
) -> DataFrame:
    """Reconcile the two marts against the source order items and each other, by month.

    ``summary_items = source_rows - no_inventory_rows - no_product_rows + multiplied_rows``.
    """
    # An item's join fan-out in each mart depends only on its inventory id.
    stock = select_inventory(
        inventory_items, "product_id", "center_id", lit(1).alias("units")
    )
    stock = with_products(stock, products, lit(1).alias("has_product"), how="left")
    stock = stock.withColumn("summary_units", col("units") * zeroifnull("has_product"))
    fan_out = (
        with_centers(stock, distribution_centers, how="left")
        .groupBy("inventory_item_id")
        .agg(
            F.sum("summary_units").alias("in_summary"),
            F.sum("units").alias("in_most_sold"),
        )
    )

    summary_count = zeroifnull("in_summary")
    price = zeroifnull("sale_price")
    return (
        order_items.join(
            prepare_for_skew_join(fan_out, "inventory_item_id"),
            "inventory_item_id",
            "left",
        )
        .groupBy(utc_month("created_at").alias("order_month"))
        .agg(
            count("*").alias("source_rows"),
            count_if(isnull("in_summary")).alias("no_inventory_rows"),
            count_if(col("in_summary") == 0).alias("no_product_rows"),
            F.sum(greatest(summary_count - 1, lit(0))).alias("multiplied_rows"),
            F.sum(summary_count).alias("summary_items"),
            F.sum(coalesce("in_most_sold", lit(1))).alias("most_sold_units"),
            sum_money(price).alias("source_amount"),
            sum_money(price * summary_count).alias("summary_amount"),
        )
    )


def cap_loss_audit(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    caps: Mapping[str, int | None] = SMALL_MART_CAPS,
) -> DataFrame:
    """Count the orders in the summary that would be complete, partial or lost under ``caps``."""

    def select_order_units(items: DataFrame, stock: DataFrame, alias: str) -> DataFrame:
        units = with_products(sold_units(items, stock, "product_id"), products)
        return units.select("order_id", col("units").alias(alias))

    items = order_items.select("order_id", "inventory_item_id")
    stock = inventory_items.select(*INVENTORY_ITEMS.required)
    capped_items = sort_and_limit(items, items.columns, caps.get("order_items"))
    capped_stock = sort_and_limit(stock, stock.columns, caps.get("inventory_items"))
    orders = (
        select_order_units(items, stock, "full")
        .unionByName(
            select_order_units(capped_items, capped_stock, "capped"),
            allowMissingColumns=True,
        )
        .groupBy("order_id")
        .agg(F.sum("full").alias("full"), zeroifnull(F.sum("capped")).alias("capped"))
    )
    outcome = (
        when(col("capped") == col("full"), "complete")
        .when(col("capped") == 0, "lost")
        .otherwise("partial")
    )
    return orders.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("order_count"),
        F.sum("full").alias("full_items"),
        F.sum("capped").alias("capped_items"),
    )


def oversold_inventory(order_items: DataFrame) -> DataFrame:
    """Find inventory units referenced by multiple order items, ignoring resent duplicates."""
    valid_items = order_items.dropna(subset=["id", "inventory_item_id"])
    # Comparing min and max ids finds the few oversold units, so only they need distinct counts.
    flags = valid_items.groupBy("inventory_item_id").agg(
        (F.min("id") < F.max("id")).alias("oversold")
    )
    oversold = prepare_for_skew_join(flags.filter("oversold"), "inventory_item_id")
    return (
        valid_items.join(oversold, "inventory_item_id", "left_semi")
        .groupBy("inventory_item_id")
        .agg(
            count_distinct("id").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            F.min("created_at").alias("first_claimed_at"),
            F.max("created_at").alias("last_claimed_at"),
        )
    )


def export_lag_report(order_items: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Report row counts, lag since the latest event and the oldest creation time per export day."""

    def summarize_lag(name: str, df: DataFrame, *event_cols: str) -> DataFrame:
        lag = hours_between(greatest("created_at", *event_cols), "exported_at")
        export_date = utc_day("exported_at").alias("export_date")
        return df.groupBy(lit(name).alias("table_name"), export_date).agg(
            count("*").alias("row_count"),
            count_if(lag > LATE_AFTER_HOURS).alias("late_rows"),
            F.max(lag).alias("max_lag_hours"),
            F.min("created_at").alias("oldest_created_at"),
        )

    items = summarize_lag(
        "order_items", order_items, "shipped_at", "delivered_at", "returned_at"
    )
    return items.unionByName(
        summarize_lag("inventory_items", inventory_items, "sold_at")
    )


def order_summary_changes(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    published: date = LAST_PUBLISHED,
) -> DataFrame:
    """Return the orders that a full reload adds or changes versus the summary as of ``published``.

    A unit was in the old summary if its order item and inventory rows had both been exported,
    so a single join yields both versions of the summary.
    """
    was_exported = exported_between(None, published)
    units = sold_units(
        order_items, inventory_items, "product_id", was_exported.alias("was_stocked")
    )
    was_published = was_exported & col("was_stocked")
    orders = (
        with_products(units, products)
        .groupBy("order_id")
        .agg(
            F.sum(when(was_published, col("units"))).alias("old_items"),
            F.sum("units").alias("new_items"),
            sum_money(when(was_published, line_amount())).alias("old_amount"),
            sum_money(line_amount()).alias("new_amount"),
        )
    )
    change_type = when(isnull("old_items"), "added").otherwise("changed")
    changed = orders.filter(~col("old_items").eqNullSafe(col("new_items")))
    return changed.select(
        "order_id", change_type.alias("change_type"), *orders.columns[1:]
    )


def run_orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`orphan_audit` on the exports in ``folder``."""
    return orphan_audit(*read_exports(spark, folder, "order_items", "inventory_items"))


def run_broken_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`broken_reference_report` on the exports in ``folder``."""
    return broken_reference_report(
        *read_exports(spark, folder, *MOST_SOLD_INPUTS, "shop_users")
    )


def run_duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`duplicate_key_audit` on the exports in ``folder``."""
    return duplicate_key_audit(*read_exports(spark, folder, *MOST_SOLD_INPUTS))


def run_mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`mart_reconciliation` on the exports in ``folder``."""
    return mart_reconciliation(*read_exports(spark, folder, *MOST_SOLD_INPUTS))


def run_cap_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`cap_loss_audit` on the exports in ``folder``."""
    return cap_loss_audit(*read_exports(spark, folder, *ORDER_SUMMARY_INPUTS))


def run_oversold_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`oversold_inventory` on the exports in ``folder``."""
    return oversold_inventory(*read_exports(spark, folder, "order_items"))


def run_export_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`export_lag_report` on the exports in ``folder``."""
    return export_lag_report(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )


def run_order_summary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`order_summary_changes` on the exports in ``folder``."""
    return order_summary_changes(*read_exports(spark, folder, *ORDER_SUMMARY_INPUTS))
