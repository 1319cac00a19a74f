"""Archive old orders to free warehouse storage without data loss."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, every, isnotnull, lit, some

from ordermill.errors import SettingsError
from ordermill.functions.calendar import utc_midnight, utc_month
from ordermill.jobs.common import Job
from ordermill.operators.joins import prepare_for_skew_join
from ordermill.plans.sold_units import sum_money
from ordermill.settings import Lake
from ordermill.sinks.lake import LakeWarehouse
from ordermill.sources.csv_folder import ColumnSelection
from ordermill.storage import configured, is_within_folder, materialize

# Exports to split into tiers, mapped to their monetary amount columns.
AMOUNT_COLUMNS = {"order_items": "sale_price", "inventory_items": "cost"}
TABLES = [name.upper() for name in AMOUNT_COLUMNS]

# Each task has up to three files open: archive, live and both. Below the writer limit, Spark skips
# sorting rows by output partition. The three row groups together fit within the default 128 MB.
_TIER_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": 4,
    "parquet.block.size": 32 * 2**20,
}


def archive_orders(job: Job) -> DataFrame:
    """Move the orders that were last exported before archive_before to the archive folder.

    An order is never split across tiers. Inventory rows go to every tier that references them, or
    stay live if unreferenced, so order summaries are preserved within each tier. Both tiers are
    rebuilt from the exports, archive first, so reruns and interrupted runs neither lose nor
    duplicate rows.

    Returns the stored row count and total amount per table, tier and month.
    """
    cutoff = utc_midnight(job.settings.required("archive_before"))
    lake = Lake(job.settings.required("archive_folder"), job.settings.warehouse.schema)
    archive = LakeWarehouse(job.spark, lake)
    job.check_sources_survive(AMOUNT_COLUMNS, TABLES)
    job.check_sources_survive(AMOUNT_COLUMNS, TABLES, lake)
    if isinstance(job.warehouse, LakeWarehouse) and is_within_folder(
        job.spark, archive.address, job.warehouse.address
    ):
        raise SettingsError("the archive must not lie in the warehouse")
    items, inventory = job.read_all(list(AMOUNT_COLUMNS), ColumnSelection.ALL)

    is_old = every((col("exported_at") < cutoff).eqNullSafe(True)).alias("is_old")
    old_orders = items.groupBy("order_id").agg(is_old).filter("is_old")
    items = _with_tier_flags(
        items, "order_id", old_orders.select("order_id", lit(False))
    )
    units = items.groupBy("inventory_item_id").agg(
        some("_live"), some("_archive").alias("old")
    )
    inventory = _with_tier_flags(inventory, "id", units.filter("old").drop("old"))

    stored = {}
    for tier, write_table in (("archive", archive.replace), ("live", job.publish)):
        for name, df in zip(AMOUNT_COLUMNS, (items, inventory)):
            tier_df = df.filter(col(f"_{tier}")).drop("_archive", "_live")
            stored[name, tier] = write_table(name.upper(), tier_df)
    return reduce(
        DataFrame.unionByName, (_monthly_totals(df, *key) for key, df in stored.items())
    )


def _with_tier_flags(
    df: DataFrame, join_key: str, archived_keys: DataFrame
) -> DataFrame:
    """Add ``_archive`` and ``_live`` flags and materialize, so both tiers reuse a single join.

    ``archived_keys`` has one row per archived key, with a flag for whether it also stays live. The
    output is partitioned by the flags, so each tier scans only its own rows.
    """
    keys = prepare_for_skew_join(archived_keys.toDF("_key", "_live"), "_key")
    flags = {"_archive": isnotnull("_key"), "_live": coalesce("_live", lit(True))}
    flagged = df.join(keys, col(join_key) == col("_key"), "left").withColumns(flags)
    with configured(df.sparkSession, _TIER_WRITER_CONF):
        return materialize(flagged.drop("_key"), "tiers", by=list(flags))


def _monthly_totals(df: DataFrame, name: str, tier: str) -> DataFrame:
    labels = lit(name).alias("table_name"), lit(tier).alias("tier")
    by_month = df.groupBy(*labels, utc_month("created_at").alias("created_month"))
    return by_month.agg(
        count("*").alias("row_count"), sum_money(AMOUNT_COLUMNS[name]).alias("amount")
    )


def run_order_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the orders in ``folder`` that were last exported before 2024."""
    return archive_orders(Job.trial(spark, folder, archive_before=date(2024, 1, 1)))
