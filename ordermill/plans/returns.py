"""Logistic regression model of the probability that a delivered item is returned."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, least, lit, log

from ordermill.functions.calendar import hours_between, utc_midnight
from ordermill.operators.joins import prepare_for_skew_join
from ordermill.plans.marts import ORDER_SUMMARY_INPUTS
from ordermill.plans.sold_units import select_inventory, select_products
from ordermill.sources.tables import read_exports
from ordermill.storage import materialize

SCORE_FROM = date(2024, 7, 1)

_FEATURES = ["category", "department", "delivery_days", "log_price", "has_price"]
_NUM_HASH_FEATURES = 2**12
# Delivery times and prices are clipped to these limits, so a corrupt row cannot distort the model.
_MAX_DELIVERY_DAYS = 21
_MAX_LOG_PRICE = 7


def return_risk(
    order_items: DataFrame,
    inventory_items: DataFrame,
    products: DataFrame,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Train on delivered items ordered before ``score_from`` and score those ordered from then on.

    All features are available at delivery: category, department, price and days to deliver. Their
    low cardinality lets one aggregation reduce the history to a small weighted training set.
    """
    items = materialize(
        _delivered_items(order_items, inventory_items, products), "delivered"
    )
    is_training = col("created_at") < utc_midnight(score_from)
    training_data = items.filter(is_training).groupBy(*_FEATURES, "returned").count()
    # One dummy row per class keeps the fit defined if the history lacks one or both classes.
    dummy_rows = items.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1 AS returned", "1L AS count"
    )
    training_data = training_data.unionByName(
        dummy_rows, allowMissingColumns=True
    ).fillna(0)

    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=25, tol=1e-4
    )
    model = estimator.fit(
        hasher.transform(training_data.withColumn("label", col("returned").cast("int")))
    )
    return model.transform(hasher.transform(items.filter(~is_training))).select(
        "item_id",
        "returned",
        vector_to_array(col("probability"))[1].alias("return_probability"),
    )


def _delivered_items(
    order_items: DataFrame, inventory_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per delivered item, taking the minimum if duplicates or matches conflict."""

    def build_min_aggregates(*names: str) -> list[Column]:
        return [F.min(name).alias(name) for name in names]

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        key, *value_columns = df.columns
        return prepare_for_skew_join(
            df.groupBy(key).agg(*build_min_aggregates(*value_columns)), key
        )

    def clip(value: Column, upper_bound: int) -> Column:
        return least(greatest(value, lit(0.0)), lit(upper_bound))

    delivery_days = F.round(hours_between("created_at", "delivered_at") / 24)
    log_price = F.round(log("sale_price") * 4) / 4
    inventory_lookup = deduplicate_by_key(
        select_inventory(inventory_items, "product_id")
    )
    product_lookup = deduplicate_by_key(
        select_products(products, "category", "department")
    )
    return (
        order_items.dropna(subset=["id", "created_at", "delivered_at"])
        .groupBy(col("id").alias("item_id"))
        .agg(
            bool_or(isnotnull("returned_at")).alias("returned"),
            *build_min_aggregates(
                "created_at", "delivered_at", "sale_price", "inventory_item_id"
            ),
        )
        .join(inventory_lookup, "inventory_item_id", "left")
        .join(product_lookup, "product_id", "left")
        .withColumn("delivery_days", clip(delivery_days, _MAX_DELIVERY_DAYS))
        .withColumn("log_price", clip(log_price, _MAX_LOG_PRICE))
        .withColumn("has_price", isnotnull(log_price).cast("double"))
        .select("item_id", "created_at", "returned", *_FEATURES)
    )


def run_return_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`return_risk` on the exports in ``folder``."""
    return return_risk(*read_exports(spark, folder, *ORDER_SUMMARY_INPUTS))
