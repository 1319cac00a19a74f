"""Customer analytics: purchase summaries, cohort retention and RFM segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    months_between,
    sort_array,
    stddev_pop,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from ordermill.functions.calendar import utc_day, utc_month
from ordermill.plans.marts import ORDER_SUMMARY_INPUTS
from ordermill.plans.sold_units import line_amount, sum_money, sold_units, with_products
from ordermill.sources.tables import read_exports
from ordermill.storage import materialize

NUM_SEGMENTS = 5
SEGMENT_FEATURES = ("recency_days", "order_count", "total_amount")


def customer_summary(
    order_items: DataFrame, inventory_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize orders per customer, including the longest gap between purchases.

    Uses a two-stage aggregation to avoid skew: group by customer and each distinct order, product
    or day, then count the groups. This spreads a hot key, such as a guest account with a third of
    all rows, across tasks.
    """
    units = with_products(
        sold_units(order_items, inventory_items, "product_id"), products
    )
    # Expand each row into three grouping sets: by order, by product and by day. Only the last
    # carries the additive measures.
    grouping_sets = expr(
        "stack(3, order_id, NULL, false, NULL, product_id, false, NULL, NULL, true)"
    ).alias("order", "product", "by_day")
    by_day = F.col("by_day")
    order_ts = when(by_day, F.col("created_at"))
    partial_aggregates = (
        units.select("*", grouping_sets)
        .groupBy(
            "user_id", "order", "product", unix_date(utc_day(order_ts)).alias("day")
        )
        .agg(
            F.sum(when(by_day, F.col("units"))).alias("units"),
            F.sum(when(by_day, line_amount())).alias("amount"),
            F.min(order_ts).alias("earliest"),
            F.max(order_ts).alias("latest"),
        )
    )
    return (
        partial_aggregates.groupBy("user_id")
        .agg(
            count("order").alias("total_orders"),
            F.sum("units").alias("total_items"),
            sum_money("amount").alias("total_amount"),
            count("product").alias("unique_products"),
            F.min("earliest").alias("first_order_date"),
            F.max("latest").alias("last_order_date"),
            # The array is bounded: at most one element per calendar day.
            sort_array(collect_list("day")).alias("days"),
        )
        .withColumn("longest_gap_days", _max_gap(F.col("days")))
        .drop("days")
    )


def _max_gap(sorted_values: Column) -> Column:
    return array_max(
        transform(sorted_values, lambda x, i: get(sorted_values, i + 1) - x)
    )


def cohort_retention(order_items: DataFrame) -> DataFrame:
    """Compute monthly active users, retention and revenue for cohorts by first order month."""
    user_months = (
        order_items.filter(isnotnull("user_id") & isnotnull("created_at"))
        .groupBy("user_id", utc_month("created_at").alias("month"))
        .agg(F.sum("sale_price").alias("revenue"))
    )
    # In both windows, each partition has at most one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy("user_id"))
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        user_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"), sum_money("revenue").alias("revenue"))
        .withColumn("retention", F.col("active_users") / cohort_size)
        .select("cohort_month", "months_since", "active_users", "retention", "revenue")
    )


def customer_segments(
    order_items: DataFrame, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM).

    Features are log-transformed and standardized before K-means so that a few outliers do not
    dominate the segments.
    """
    users = materialize(
        order_items.filter(isnotnull("user_id") & isnotnull("created_at"))
        .groupBy("user_id")
        .agg(
            utc_day(F.max("created_at")).alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            zeroifnull(sum_money("sale_price")).alias("total_amount"),
        ),
        "customers",
    )
    (as_of_date,) = users.agg(F.max("last_day")).first()
    users = users.withColumn(
        "recency_days", datediff(lit(as_of_date).cast("date"), "last_day")
    )
    log_features = {
        f"scaled_{name}": log1p(greatest(name, lit(0))) for name in SEGMENT_FEATURES
    }
    stats = users.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features.values())
    ).first()
    # Drop zero-variance features, since they cannot separate customers.
    scaled_features = {
        name: (col - mean) / stddev
        for (name, col), (mean, stddev) in zip(log_features.items(), stats)
        if stddev and stddev > 1e-12
    }
    if not scaled_features:
        return users.select("user_id", *SEGMENT_FEATURES, lit(0).alias("segment"))
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    features = assembler.transform(users.withColumns(scaled_features))
    model = KMeans(
        k=segments, seed=0, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features)
    return model.transform(features).select("user_id", *SEGMENT_FEATURES, "segment")


def run_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`customer_summary` on the exports in ``folder``."""
    return customer_summary(*read_exports(spark, folder, *ORDER_SUMMARY_INPUTS))


def run_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`cohort_retention` on the exports in ``folder``."""
    return cohort_retention(*read_exports(spark, folder, "order_items"))


def run_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`customer_segments` on the exports in ``folder``."""
    return customer_segments(*read_exports(spark, folder, "order_items"))
