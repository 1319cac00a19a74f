"""Scalability tests: column pruning, skew join splitting and avoiding row explosion on hot keys."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from ordermill import session
from ordermill.operators import itemsets
from ordermill.operators.itemsets import frequent_pairs
from ordermill.operators.ordered import first_per_group
from ordermill.operators.profile import profile_columns
from ordermill.plans.audits import mart_reconciliation
from ordermill.plans.marts import (
    MOST_SOLD_INPUTS,
    most_sold_products,
    order_item_detail,
    order_summary,
)
from ordermill.plans.stock import stock_sell_through
from ordermill.sources.tables import read_exports
from tests.support import (
    assert_rows_equal,
    final_plan,
    make_df,
    max_stage_tasks,
    collect_rows,
)

ROW_COUNT = 300_000


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto broadcast joins and lowering AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )


def create_skewed_exports(spark, hot_stock_id: bool) -> list:
    """Build exports where a third of the order item and inventory rows share foreign key 0."""
    skewed_key_expr = "if(id % 3 = 0, 0, id)"
    items = spark.range(ROW_COUNT).selectExpr(
        "id AS order_id",
        f"{skewed_key_expr} AS inventory_item_id",
        "CAST(0.1 AS decimal(18,2)) AS sale_price",
        "timestamp_seconds(hash(id)) AS created_at",
    )
    inventory = spark.range(ROW_COUNT).selectExpr(
        f"{skewed_key_expr} AS product_id",
        "1L AS product_distribution_center_id",
        f"{skewed_key_expr if hot_stock_id else 'id'} AS id",
    )
    products = spark.range(ROW_COUNT).withColumn("name", lit("Coat"))
    return [
        items,
        inventory,
        products,
        make_df(spark, "id bigint, name string", [(1, "Port")]),
    ]


def test_marts_prune_unused_columns(spark, shop):
    def get_scanned_columns(df) -> set[frozenset]:
        schemas = re.findall(r"FileScan parquet \[(.*?)\]", final_plan(df))
        return {frozenset(re.findall(r"(\w+)#", schema)) for schema in schemas}

    exports = read_exports(spark, shop, *MOST_SOLD_INPUTS)
    assert get_scanned_columns(most_sold_products(*exports)) == {
        frozenset({"inventory_item_id"}),
        frozenset({"id", "product_id", "product_distribution_center_id"}),
        frozenset({"id", "name"}),
    }
    assert get_scanned_columns(order_summary(*exports[:3])) == {
        frozenset({"order_id", "inventory_item_id", "sale_price", "created_at"}),
        frozenset({"id", "product_id"}),
        frozenset({"id"}),
    }


def test_hot_inventory_and_product_keys_use_skew_joins(spark, as_if_large):
    exports = create_skewed_exports(spark, hot_stock_id=False)
    summary = order_summary(*exports[:3]).agg(F.max(struct("*")))
    assert final_plan(summary).count("Join(skew=true)") == 2
    assert re.search(
        r"skew=true\) \[inventory_item_id", final_plan(mart_reconciliation(*exports))
    )


def test_many_to_many_matches_are_counted_without_row_explosion(spark, as_if_large):
    exports = create_skewed_exports(spark, hot_stock_id=True)
    hot_key_count = ROW_COUNT // 3
    top_products = most_sold_products(*exports).filter("total_quantity_sold > 1")
    assert_rows_equal(top_products, [(0, "Coat", "Port", hot_key_count**2)])
    totals = order_summary(*exports[:3]).agg(
        F.sum("total_items"), F.max("total_amount")
    )
    assert_rows_equal(
        totals, [(hot_key_count**2 + 2 * hot_key_count, hot_key_count / 10)]
    )


def test_inventory_id_shared_by_many_products_uses_skew_join(spark, as_if_large):
    items, inventory, *dimensions = create_skewed_exports(spark, hot_stock_id=False)
    inventory = inventory.withColumns(
        {"id": col("product_id"), "product_id": col("id")}
    )
    hot_key_count = ROW_COUNT // 3
    skew_join_pattern = r"skew=true\) \[inventory_item_id"
    total_sold = most_sold_products(items, inventory, *dimensions).agg(
        F.sum("total_quantity_sold")
    )
    assert re.search(skew_join_pattern + ".*Inner", final_plan(total_sold))
    assert_rows_equal(total_sold, [(hot_key_count**2 + 2 * hot_key_count,)])
    total_ordered = stock_sell_through(inventory, items).agg(F.sum("ordered_units"))
    assert re.search(skew_join_pattern, final_plan(total_ordered))
    assert_rows_equal(total_ordered, [(ROW_COUNT,)])


def test_product_id_with_many_names_uses_skew_join(spark, as_if_large):
    items, inventory, products, centers = create_skewed_exports(
        spark, hot_stock_id=False
    )
    items = items.withColumns(
        {"id": col("order_id"), "inventory_item_id": col("order_id")}
    )
    inventory = inventory.withColumn("product_id", col("id"))
    names = ["md5(string(id)) AS name", "'Coats' AS category"]
    products = products.selectExpr("if(id % 3 = 0, 0, id) AS id", *names)
    for build_mart in (order_item_detail, most_sold_products):
        names = build_mart(items, inventory, products, centers).agg(
            count("product_name")
        )
        assert re.search(r"skew=true\) \[product_(key|id).*Inner", final_plan(names))
        assert_rows_equal(names, [(ROW_COUNT,)])


def test_frequent_pairs_prunes_items_below_min_support(spark, monkeypatch):
    original_pairs = itemsets._pairs
    paired_items = set()

    def spy_pairs(left, right, keys):
        paired_items.update(collect_rows(left.select("item")))
        return original_pairs(left, right, keys)

    monkeypatch.setattr(itemsets, "_pairs", spy_pairs)
    baskets = make_df(
        spark, "basket bigint, item bigint", [(1, 5), (1, 6), (1, 7), (2, 5), (2, 6)]
    )
    assert_rows_equal(frequent_pairs(baskets, 2), [(5, 6, 2)])
    assert paired_items == {(5,), (6,)}


def test_frequent_pairs_avoids_pair_explosion_on_large_basket(spark, as_if_large):
    large_basket = spark.range(ROW_COUNT // 3).selectExpr("0L AS basket", "id AS item")
    small_baskets = make_df(
        spark, "basket bigint, item bigint", [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)]
    )
    assert_rows_equal(frequent_pairs(large_basket.union(small_baskets), 3), [(5, 6, 3)])


def test_first_per_group_applies_window_group_limit_before_shuffle(spark):
    versions = spark.range(ROW_COUNT).withColumn("key", col("id") % 2)
    plan = final_plan(first_per_group(versions, ["key"], [desc("id")]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_profile_parallelism_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id", "nullif(id % 4, 0) AS few", "'a' AS one"
    )
    expected = [
        ("id", 20_000, 0, 20_000),
        ("few", 20_000, 5000, 3),
        ("one", 20_000, 0, 1),
    ]
    assert (
        max_stage_tasks(spark, lambda: assert_rows_equal(profile_columns(df), expected))
        >= 60
    )
    assert spark.conf.get(session.COALESCE_PARTITIONS) == "true"
