"""Product recommendations from association rules, with popular products as a fallback."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    ceil,
    col,
    count_distinct,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    stack,
)

from ordermill.functions.calendar import utc_midnight
from ordermill.operators.ordered import top_per_group, with_running_aggregates
from ordermill.plans.baskets import (
    PAIR_MIN_BASKETS,
    build_basket_items,
    count_frequent_pairs,
)
from ordermill.plans.sold_units import sold_units
from ordermill.sources.tables import read_exports
from ordermill.storage import materialize

HISTORY_END = date(2024, 10, 1)
NUM_RECOMMENDATIONS = 10

# An association rule A -> B is kept if at least this fraction of A's baskets also contain B.
MIN_CONFIDENCE = 0.02
# Added to A's basket count to down-weight rules based on only a few orders.
_SMOOTHING_BASKETS = 10
# Votes are summed as scaled integers, so scores and ties do not depend on row order.
_VOTE_SCALE = 10**12
# Maximum number of popularity ranks that a single row is exploded into.
RANKS_PER_ROW = 10_000


def product_recommendations(
    order_items: DataFrame,
    inventory_items: DataFrame,
    history_end: date = HISTORY_END,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each customer's top-scoring products that they did not buy before ``history_end``.

    A product's score sums the confidence of every association rule that leads to it from one of the
    customer's purchases. For the most popular products, their share of all customers is added.
    """
    history = order_items.filter(col("created_at") < utc_midnight(history_end))
    purchases = materialize(
        sold_units(history, inventory_items, "product_id")
        .filter(isnotnull("user_id") & isnotnull("product_id"))
        .select("user_id", "order_id", "product_id"),
        "purchases",
    )
    user_products = materialize(
        purchases.select("user_id", "product_id").distinct(), "bought"
    )
    votes = (
        _rule_votes(purchases, user_products)
        .unionByName(_popularity_votes(user_products, count))
        .unionByName(user_products, allowMissingColumns=True)
    )
    # A null vote marks a product that the customer has already bought.
    scores = (
        votes.groupBy("user_id", "product_id")
        .agg(F.sum("vote").alias("score"), bool_and(isnotnull("vote")).alias("is_new"))
        .filter("is_new")
    )
    top_products = top_per_group(
        scores, ["user_id"], [desc("score"), "product_id"], count
    )
    score = col("score") / _VOTE_SCALE
    return top_products.select("user_id", "place", "product_id", score.alias("score"))


def _rule_votes(purchases: DataFrame, user_products: DataFrame) -> DataFrame:
    directed_pairs = stack(
        lit(2), "first", "second", "first_baskets", "second", "first", "second_baskets"
    )
    pair_count = col("basket_count")
    antecedent_count = col("baskets")
    rules = (
        count_frequent_pairs(build_basket_items(purchases), PAIR_MIN_BASKETS)
        .select("basket_count", directed_pairs.alias("owned", "product_id", "baskets"))
        .filter(pair_count >= antecedent_count * MIN_CONFIDENCE)
        .withColumn(
            "vote",
            ceil(pair_count / (antecedent_count + _SMOOTHING_BASKETS) * _VOTE_SCALE),
        )
    )
    antecedents = user_products.withColumnRenamed("product_id", "owned")
    return antecedents.join(rules, "owned").select("user_id", "product_id", "vote")


def _popularity_votes(user_products: DataFrame, count: int) -> DataFrame:
    """Return votes for enough popular products to leave each customer ``count`` not yet bought."""
    buyer_counts = user_products.groupBy("product_id").count()
    num_customers = user_products.agg(count_distinct("user_id")).scalar()
    ranked = with_running_aggregates(
        buyer_counts, [], [desc("count"), "product_id"], rank=(F.sum, lit(1))
    )
    ranked = ranked.withColumn("vote", ceil(col("count") / num_customers * _VOTE_SCALE))
    rank_limits = user_products.groupBy("user_id").agg(
        (F.count("*") + count).alias("depth")
    )
    ranks = explode(sequence("start", least("depth", col("start") + RANKS_PER_ROW - 1)))

    # Every customer needs the first chunk of ranks, so broadcast it. A guest account also needs
    # nearly all remaining chunks. Repartition those across tasks and hint a sort-merge join, since
    # Spark could otherwise broadcast them based on their estimated size before the explode.
    top_ranked = broadcast(ranked.filter(col("rank") <= RANKS_PER_ROW))
    first_chunk = (
        rank_limits.withColumn("start", lit(1))
        .withColumn("rank", ranks)
        .join(top_ranked, "rank")
    )
    chunk_starts = sequence(lit(RANKS_PER_ROW + 1), "depth", lit(RANKS_PER_ROW))
    remaining_chunks = (
        rank_limits.filter(col("depth") > RANKS_PER_ROW)
        .withColumn("start", explode(chunk_starts))
        .repartition(
            user_products.sparkSession.sparkContext.defaultParallelism,
            "user_id",
            "start",
        )
        .withColumn("rank", ranks)
        .hint("merge")
        .join(ranked, "rank")
    )
    return first_chunk.unionByName(remaining_chunks).select(
        "user_id", "product_id", "vote"
    )


def run_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`product_recommendations` on the exports in ``folder``."""
    return product_recommendations(
        *read_exports(spark, folder, "order_items", "inventory_items")
    )
