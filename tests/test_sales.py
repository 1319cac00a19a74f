"""Tests for the sales rollup: hand-computed edge cases, query plan shape and data skew."""

import re

from pyspark.sql.functions import col, expr, lit

from ordermill.plans.sales import run_sales_margin_rollup, sales_margin_rollup
from tests.support import assert_rows_equal, export, final_plan, write_exports


def test_rollup_counts_distinct_orders_per_group_with_nulls_and_duplicates(
    spark, tmp_path
):
    items = [
        (1, 10, "5.00"),
        (1, 10, "5.00"),
        (1, 11, "7.00"),
        (1, 12, None),
        (2, 13, "3.00"),
        (2, None, "1.00"),
        (2, 99, "1.00"),
        (None, 10, "4.00"),
        (None, 14, "2.00"),
    ]
    inventory = [
        (10, 1, "2.00"),
        (11, 2, None),
        (12, 3, "1.00"),
        (13, 4, "1.00"),
        (13, 1, "2.00"),
    ]
    products = [
        (1, "Men", "Coats", "Alp"),
        (2, "Men", "Coats", "Alp"),
        (2, "Men", "Coats", "Alp"),
        (3, "Men", "Coats", None),
        (4, "Men", None, "Alp"),
        (4, None, None, "Alp"),
        (5, "Women", "Hats", "Bay"),
    ]
    input_dir = write_exports(
        tmp_path,
        order_items=export(
            "order_items", "order_id inventory_item_id sale_price", items
        ),
        inventory_items=export(
            "inventory_items", "id product_id cost", [*inventory, (14, 5, "1.00")]
        ),
        products=export("products", "id department category brand", products),
    )
    expected = [
        (0, None, None, None, 12, 2, 41.0, 14.0),
        (1, "Men", None, None, 8, 2, 34.0, 11.0),
        (2, "Men", "Coats", None, 7, 2, 31.0, 9.0),
        (3, "Men", "Coats", "Alp", 6, 2, 31.0, 9.0),
        (3, "Men", "Coats", None, 1, 1, None, None),
        (2, "Men", None, None, 1, 1, 3.0, 2.0),
        (3, "Men", None, "Alp", 1, 1, 3.0, 2.0),
        (1, "Women", None, None, 1, 0, 2.0, 1.0),
        (2, "Women", "Hats", None, 1, 0, 2.0, 1.0),
        (3, "Women", "Hats", "Bay", 1, 0, 2.0, 1.0),
        (1, None, None, None, 3, 1, 5.0, 2.0),
        (2, None, None, None, 3, 1, 5.0, 2.0),
        (3, None, None, "Alp", 1, 1, 3.0, 2.0),
        (3, None, None, None, 2, 1, 2.0, None),
    ]
    assert_rows_equal(run_sales_margin_rollup(spark, input_dir), expected)


def test_rollup_preaggregates_by_brand_before_expand(spark, awkward_shop):
    plan = final_plan(run_sales_margin_rollup(spark, awkward_shop))
    (grouping_keys,) = re.findall(r"(?s)Expand .*?HashAggregate\(keys=\[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", grouping_keys) == ["department", "category", "brand"]
    assert "count(distinct" not in plan


def test_rollup_counts_skewed_order_once_and_ignores_null_order_ids(spark):
    price = lit(1).cast("decimal(18,2)")
    items = spark.range(30_000).select(
        expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS order_id"),
        col("id").alias("inventory_item_id"),
        price.alias("sale_price"),
    )
    key_exprs = ["id", "id % 100 AS product_id", "1L AS product_distribution_center_id"]
    inventory = spark.range(30_000).selectExpr(*key_exprs).withColumn("cost", price)
    attribute_exprs = ["'Coat' AS name", "'Men' AS department", "'Coats' AS category"]
    products = spark.range(100).selectExpr(
        "id", *attribute_exprs, "string(id % 2) AS brand"
    )
    counts = sales_margin_rollup(items, inventory, products).select(
        "depth", "units", "order_count"
    )
    assert_rows_equal(
        counts,
        [(depth, 30_000, 10_001) for depth in range(3)] + [(3, 15_000, 5001)] * 2,
    )
