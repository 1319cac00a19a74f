"""Tests for the raw load, order item validation and quarantine, and order sampling."""

import logging
import math
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import count_distinct

from ordermill.errors import IncompleteRunError, SettingsError
from ordermill.jobs.common import Job, TableStatus
from ordermill.jobs.raw_load import load_raw_tables
from ordermill.jobs.sampling import extract_sample, count_related_rows
from ordermill.jobs.validation import validate_order_items
from ordermill.settings import Lake, Route, Source, build_sources
from ordermill.sinks.csv_export import write_sorted_csv
from ordermill.sinks.lake import LakeWarehouse
from tests.support import (
    assert_tables_equal,
    collect_rows,
    run_duckdb_query,
    write_exports,
)


def test_missing_or_corrupt_source_does_not_block_other_loads(
    spark, awkward_shop, tmp_path
):
    # Deliberately not Parquet.
    (tmp_path / "broken.parquet").write_text("made up for the test")
    sources = build_sources(
        Source("parquet", awkward_shop), ["absent", "products", "order_items"]
    )
    sources["broken"] = Source("parquet", str(tmp_path / "broken.parquet"))
    routes = [Route(name, name.upper()) for name in ("absent", "broken", "products")]
    routes.append(Route("order_items", "NO_ITEMS", cap=0))
    job = Job.trial(spark, awkward_shop, sources=sources, routes=routes)

    with pytest.raises(IncompleteRunError, match="ABSENT") as exc_info:
        load_raw_tables(job)

    statuses = [outcome.status for outcome in exc_info.value.outcomes]
    assert statuses == [
        TableStatus.MISSING_INPUT,
        TableStatus.FAILED,
        TableStatus.WRITTEN,
        TableStatus.WRITTEN,
    ]
    assert_tables_equal(job.warehouse.read("PRODUCTS"), job.read("products"))
    assert_tables_equal(
        job.warehouse.read("NO_ITEMS"), job.read("order_items").limit(0)
    )
    assert job.warehouse.row_count("ABSENT") is None


def test_raw_load_rejects_target_as_source(spark, awkward_shop, tmp_path):
    settings = {
        "warehouse": Lake(str(tmp_path), "SHOP"),
        "routes": [Route("products", "PRODUCTS")],
    }
    job = Job.trial(spark, awkward_shop, **settings)
    load_raw_tables(job)
    sources = {
        "products": Source("parquet", f"file://{tmp_path}/SHOP/../SHOP/PRODUCTS/")
    }
    with pytest.raises(SettingsError, match="would delete"):
        load_raw_tables(Job.trial(spark, "unused", sources=sources, **settings))
    assert_tables_equal(job.warehouse.read("PRODUCTS"), job.read("products"))


def test_raw_csv_load_preserves_malformed_records_decimals_and_column_case(
    spark, tmp_path
):
    header = "ID,product_id,product_distribution_center_id, Cost ,Product_SKU,É,é"
    lines = [header, "1,7,3,12.3456,A-1,x,y", "2,seven,3,0.00000001,,,", "2, ,3.0,5"]
    (tmp_path / "cleaned_inventory_items.csv").write_text("\n".join(lines))
    settings = {"routes": [Route("inventory_items", "STOCK")]}
    job = Job.trial(
        spark, "unused", sources=build_sources(Source("csv", str(tmp_path))), **settings
    )

    load_raw_tables(job)

    loaded = job.warehouse.read("STOCK")
    assert loaded.columns == [*header.replace(" ", "").split(",")[:-1], "é_"]
    assert collect_rows(loaded) == [
        (1, "7", 3, Decimal("12.3456"), "A-1", "x", "y"),
        (2, "seven", 3, Decimal("0.00000001"), None, None, None),
        (2, None, 3, Decimal(5), None, None, None),
    ]


def test_replace_preserves_data_on_failure_and_archives_it_on_success(spark, tmp_path):
    warehouse = LakeWarehouse(spark, Lake(str(tmp_path), "SHOP"))
    csv_dir = str(tmp_path / "export")
    failing_df = spark.range(9).selectExpr("1 div (id - 8) AS id")
    warehouse.replace("T", spark.range(2))
    write_sorted_csv(spark.range(2), "id", csv_dir)
    with pytest.raises(ArithmeticException):
        warehouse.replace("T", failing_df)
    with pytest.raises(ArithmeticException):
        write_sorted_csv(failing_df, "id", csv_dir)
    assert warehouse.row_count("T") == spark.read.csv(csv_dir, header=True).count() == 2
    assert [path.name for path in (tmp_path / "SHOP").iterdir()] == ["T"]

    assert (
        warehouse.replace("T", spark.range(5)).count() == warehouse.row_count("T") == 5
    )
    (archive_dir,) = (tmp_path / "SHOP/_replaced/T").iterdir()
    assert spark.read.parquet(str(archive_dir)).count() == 2


def test_union_of_clean_and_quarantined_items_equals_input(spark, awkward_shop, caplog):
    caplog.set_level(logging.INFO, "ordermill")
    job = Job.trial(spark, awkward_shop)
    quarantined = validate_order_items(job)
    combined = job.warehouse.read("CLEAN_ORDER_ITEMS").union(
        quarantined.drop("reasons")
    )
    assert_tables_equal(combined, job.read("order_items"))
    counts = Counter(
        rule for row in collect_rows(quarantined) for rule in row[-1].split(",")
    )
    assert len(counts) == 6
    assert all(f"'{rule}': {count}" in caplog.text for rule, count in counts.items())


def test_sample_contains_complete_orders_and_only_referenced_rows(spark, awkward_shop):
    items, inventory, products = extract_sample(
        Job.trial(spark, awkward_shop, sample_share=0.3)
    )
    order_ids = sorted(
        {order_id for (order_id,) in collect_rows(items.select("order_id"))}
    )
    ctes = f"""
        WITH items AS (FROM order_items WHERE order_id IN {order_ids}),
        stock AS (FROM inventory_items WHERE id IN (SELECT inventory_item_id FROM items)),
        catalogue AS (FROM products WHERE id IN (SELECT product_id FROM stock))"""
    for name, df in {"items": items, "stock": inventory, "catalogue": products}.items():
        assert_tables_equal(df, run_duckdb_query(f"{ctes} FROM {name}", awkward_shop))
    inventory_sql = "FROM stock WHERE id IN (SELECT inventory_item_id FROM items WHERE order_id = o)"
    counts_sql = f"""{ctes}
        SELECT o AS order_id, item_rows, (SELECT count(*) {inventory_sql}) AS inventory_rows,
            (SELECT count(*) FROM products WHERE id IN (SELECT product_id {inventory_sql})) product_rows
        FROM (SELECT order_id AS o, count(*) AS item_rows FROM items GROUP BY o)"""
    assert_tables_equal(
        count_related_rows(items, inventory, products),
        run_duckdb_query(counts_sql, awkward_shop),
    )


def test_sample_depends_on_fraction_and_seed_but_not_row_order(spark, shop, tmp_path):
    def sample_order_ids(**settings) -> set:
        items, _, _ = extract_sample(Job.trial(spark, shop, **settings))
        return set(collect_rows(items.select("order_id")))

    reversed_items = pq.read_table(f"{shop}/order_items.parquet")[::-1]
    reordered = Source("parquet", write_exports(tmp_path, order_items=reversed_items))
    sources = build_sources(Source("parquet", shop)) | build_sources(
        reordered, ["order_items"]
    )
    (order_count,) = (
        spark.createDataFrame(reversed_items).agg(count_distinct("order_id")).first()
    )
    baseline = sample_order_ids()
    assert abs(len(baseline) - 0.05 * order_count) <= math.sqrt(order_count)
    assert sample_order_ids(sources=sources) == baseline
    assert len(sample_order_ids(sample_seed=1) & baseline) < len(baseline) / 5
