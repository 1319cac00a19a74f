"""Inventory metrics: sell-through, aging, daily stock levels and stockouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    timestamp_micros,
    unix_micros,
    when,
)

from ordermill.functions.calendar import hours_between, utc_midnight, utc_day
from ordermill.operators.joins import prepare_for_skew_join
from ordermill.operators.ordered import with_running_aggregates
from ordermill.plans.sold_units import (
    build_inventory_lookup,
    select_inventory,
    sum_money,
    units_per_inventory_item,
)
from ordermill.sources.tables import read_exports

YEAR_END = date(2025, 1, 1)

# Age band labels by inclusive upper bound in days, and the label for anything older.
AGE_BANDS = {30: "0-30", 90: "31-90", 180: "91-180", 365: "181-365"}
OLDEST_BAND = "366+"

# Sentinel in epoch microseconds that sorts after every real timestamp.
_NEVER_SENTINEL = 2**63 - 1


def stock_sell_through(inventory_items: DataFrame, order_items: DataFrame) -> DataFrame:
    """Count received and ordered units per product and center, including stock that never sold."""
    lookup = build_inventory_lookup(inventory_items, "product_id", "center_id")
    item_counts = units_per_inventory_item(order_items)
    if lookup.is_heavy:
        # The lookup is already deduplicated, but a hot key may still have many distinct rows.
        joined = lookup.rows.join(
            prepare_for_skew_join(item_counts, lookup.key), lookup.key, "left"
        )
    else:
        # The join co-locates rows with the same key, so deduplication needs no extra shuffle.
        joined = (
            lookup.rows.join(item_counts, lookup.key, "left").drop("copies").distinct()
        )
    received, ordered = count("*"), count("units")
    return joined.groupBy("product_id", "center_id").agg(
        received.alias("received_units"),
        ordered.alias("ordered_units"),
        (received - ordered).alias("unordered_units"),
        (ordered / received).alias("sell_through"),
    )


def stock_aging(inventory_items: DataFrame, as_of: date = YEAR_END) -> DataFrame:
    """Summarize each center's unsold stock by age band at the start of ``as_of``."""
    cutoff = utc_midnight(as_of)
    in_stock = (col("created_at") < cutoff) & (
        isnull("sold_at") | (col("sold_at") >= cutoff)
    )
    age_days = datediff(lit(as_of), utc_day("created_at"))
    bands = [when(age_days <= max_days, label) for max_days, label in AGE_BANDS.items()]
    center_units = F.sum("units").over(Window.partitionBy("center_id"))
    return (
        select_inventory(
            inventory_items, "center_id", "product_id", "cost", "created_at", "sold_at"
        )
        .filter(in_stock)
        .groupBy("center_id", coalesce(*bands, lit(OLDEST_BAND)).alias("age_band"))
        .agg(
            count("*").alias("units"),
            count_distinct("product_id").alias("product_count"),
            sum_money("cost").alias("stock_cost"),
        )
        .withColumn("center_share", col("units") / center_units)
    )


def daily_stock_level(inventory_items: DataFrame) -> DataFrame:
    """Compute each product's receipts, sales and closing stock for every day with a stock movement.

    Units sold before they were received are excluded.
    """
    has_valid_timestamps = coalesce("sold_at", "created_at") >= col("created_at")
    movements = posexplode(array(utc_day("created_at"), utc_day("sold_at")))
    # Each window partition has at most one row per day, regardless of the product's unit count.
    cumulative_window = Window.partitionBy("product_id").orderBy("stock_date")
    return (
        inventory_items.filter(isnotnull("product_id") & has_valid_timestamps)
        .select("product_id", movements.alias("is_sale", "stock_date"))
        .filter(isnotnull("stock_date"))
        .groupBy("product_id", "stock_date")
        .agg(
            F.sum(1 - col("is_sale")).alias("received_units"),
            F.sum("is_sale").alias("sold_units"),
        )
        .withColumn(
            "closing_units",
            F.sum(col("received_units") - col("sold_units")).over(cumulative_window),
        )
    )


def stockout_periods(inventory_items: DataFrame) -> DataFrame:
    """Find the periods in which a previously stocked product was out of stock at a center.

    In receipt order, a unit ends a stockout if all earlier units were sold before it arrived.
    A final sentinel receipt captures any stockout that is still ongoing.
    """
    group_keys = ["product_id", "center_id"]
    units = select_inventory(
        inventory_items,
        *group_keys,
        unix_micros("created_at").alias("received"),
        coalesce(unix_micros("sold_at"), lit(_NEVER_SENTINEL)).alias("sold"),
    )
    receipts = (
        units.dropna(subset=group_keys)
        .filter(col("sold") > col("received"))
        .withColumn("received", explode(array("received", lit(_NEVER_SENTINEL))))
        .groupBy(*group_keys, "received")
        .agg(F.max("sold").alias("sold"))
    )
    return (
        with_running_aggregates(
            receipts, group_keys, ["received"], inclusive=False, emptied=(F.max, "sold")
        )
        .filter(col("emptied") < col("received"))
        .select(
            *group_keys,
            timestamp_micros("emptied").alias("out_from"),
            timestamp_micros(nullif("received", lit(_NEVER_SENTINEL))).alias(
                "out_until"
            ),
        )
        .withColumn("out_hours", hours_between("out_from", "out_until"))
    )


def run_stock_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`stock_sell_through` on the exports in ``folder``."""
    return stock_sell_through(
        *read_exports(spark, folder, "inventory_items", "order_items")
    )


def run_stock_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`stock_aging` on the exports in ``folder``."""
    return stock_aging(*read_exports(spark, folder, "inventory_items"))


def run_daily_stock_level(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`daily_stock_level` on the exports in ``folder``."""
    return daily_stock_level(*read_exports(spark, folder, "inventory_items"))


def run_stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`stockout_periods` on the exports in ``folder``."""
    return stockout_periods(*read_exports(spark, folder, "inventory_items"))
