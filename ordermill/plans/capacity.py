"""Table size estimates for checking a warehouse storage quota before loading."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from ordermill.functions.sizes import row_bytes
from ordermill.plans.marts import MOST_SOLD_INPUTS, most_sold_products, order_summary
from ordermill.sources.tables import read_exports

SMALL_QUOTA_MB = 200


def warehouse_size_estimate(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    distribution_centers: DataFrame,
    quota_mb: int = SMALL_QUOTA_MB,
) -> DataFrame:
    """Estimate the row count, size and quota share of each raw table and mart, without row limits.

    Sizes are for uncompressed rows and exclude database indexes and logs. If the shares sum to
    more than 1, the largest ones indicate which exports to limit or sample.
    """
    exports = (order_items, inventory_items, products, distribution_centers)
    tables = {name.upper(): export for name, export in zip(MOST_SOLD_INPUTS, exports)}
    tables["MOST_SOLD_PRODUCTS"] = most_sold_products(*exports)
    tables["ORDER_SUMMARY"] = order_summary(order_items, inventory_items, products)
    sizes = [
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(row_bytes(table))).alias("size_bytes"),
        )
        for name, table in tables.items()
    ]
    quota_share = col("size_bytes") / (quota_mb * 2**20)
    return reduce(DataFrame.unionByName, sizes).withColumn("quota_share", quota_share)


def run_warehouse_size_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`warehouse_size_estimate` on the exports in ``folder``."""
    return warehouse_size_estimate(*read_exports(spark, folder, *MOST_SOLD_INPUTS))
