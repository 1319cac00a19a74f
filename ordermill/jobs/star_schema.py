"""Sales star schema: a fact table and two dimensions, joined without duplicating or losing rows."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last, lit

from ordermill.jobs.common import Job
from ordermill.jobs.maintained import LatestOrderItems
from ordermill.operators.ordered import first_per_group, with_running_aggregates
from ordermill.sources.tables import required_columns
from ordermill.storage import materialize

log = logging.getLogger(__name__)

# Surrogate key of the unknown member, for null or unmatched foreign keys. Other keys start at 1.
UNKNOWN_KEY = 0

# Sort order for deduplicating each export by id: latest export time, then the rest ascending.
DEDUP_ORDER_COLUMNS = {
    "order_items": ("exported_at", *LatestOrderItems.TIE_BREAKERS),
    "inventory_items": (
        "exported_at",
        "product_id",
        "product_distribution_center_id",
        "cost",
    ),
    "products": ("name",),
    "distribution_centers": ("name",),
}


def load_star_schema(job: Job) -> DataFrame:
    """Overwrite DIM_PRODUCT, DIM_CENTER and FACT_SALES, with one row per source id.

    Surrogate keys are the rank of the source id, so they are deterministic. Each order item becomes
    one fact row, regardless of status. Returns the stored facts with their dimension ids and names.
    """
    exports = dict(zip(DEDUP_ORDER_COLUMNS, job.read_all(list(DEDUP_ORDER_COLUMNS))))
    with required_columns("the star schema"):
        deduped = job.in_parallel(
            lambda name: _deduplicate_by_id(name, exports[name]), list(exports)
        )
    items, inventory, *dim_sources = deduped
    products, centers = job.in_parallel(
        lambda pair: _publish_dimension(job, *pair),
        list(zip(("product", "center"), dim_sources)),
    )

    inventory_lookup = inventory.drop("exported_at").toDF(
        "inventory_item_id", "product_id", "center_id", "cost"
    )
    facts = (
        items.join(inventory_lookup, "inventory_item_id", "left")
        .join(products, "product_id", "left")
        .join(centers, "center_id", "left")
        .fillna(UNKNOWN_KEY, ["product_key", "center_key"])
    )
    fact_cols = ["item_id", "order_id", "sale_price", "created_at", "cost"]
    facts = facts.withColumnRenamed("id", "item_id").select(
        *fact_cols, "product_key", "center_key"
    )
    published = job.publish("FACT_SALES", facts, ["item_id"])
    joined = published.join(products, "product_key").join(centers, "center_key")
    return joined.select(*fact_cols, *products.columns, *centers.columns)


def _deduplicate_by_id(name: str, export: DataFrame) -> DataFrame:
    def sort_order(column: str) -> Column:
        return (
            desc_nulls_last(column)
            if column == "exported_at"
            else asc_nulls_last(column)
        )

    df = export.select("id", *DEDUP_ORDER_COLUMNS[name]).dropna(subset="id")
    deduped = materialize(
        first_per_group(df, ["id"], list(map(sort_order, DEDUP_ORDER_COLUMNS[name]))),
        name,
    )
    total_count, non_null_count = export.agg(count("*"), count("id")).first()
    dropped_counts = total_count - non_null_count, non_null_count - deduped.count()
    log.info(
        "%s: dropped %d rows for a null id and %d for a repeated id",
        name,
        *dropped_counts,
    )
    return deduped


def _publish_dimension(job: Job, dimension: str, source_df: DataFrame) -> DataFrame:
    ranked = with_running_aggregates(source_df, [], ["id"], key=(F.sum, lit(1))).select(
        "key", "id", "name"
    )
    unknown_member = job.spark.range(UNKNOWN_KEY, UNKNOWN_KEY + 1, 1, 1).toDF("key")
    column_names = [f"{dimension}_{column}" for column in ranked.columns]
    dim_df = ranked.unionByName(unknown_member, allowMissingColumns=True).toDF(
        *column_names
    )
    return job.publish(f"DIM_{dimension.upper()}", dim_df, column_names[:1])


def run_star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from the exports in ``folder``."""
    return load_star_schema(Job.trial(spark, folder))
