"""Hand-computed test cases for archiving, SCD Type 2 history, the star schema and minor reports."""

import logging
from datetime import date
from decimal import Decimal

import pytest

from ordermill.errors import SettingsError
from ordermill.jobs.archive import archive_orders
from ordermill.jobs.common import Job
from ordermill.jobs.history import publish_order_item_history
from ordermill.jobs.star_schema import load_star_schema
from ordermill.plans.capacity import warehouse_size_estimate
from ordermill.plans.file_checks import run_resent_file_audit
from ordermill.plans.marts import order_summary, order_summary_first_five
from ordermill.settings import Lake
from ordermill.sinks.lake import LakeWarehouse
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_drive_listing,
    export,
    make_df,
    count_scanned_rows,
    utc,
    write_exports,
)


def test_archive_retry_keeps_each_order_summary_in_exactly_one_tier(
    spark, awkward_shop, tmp_path, monkeypatch
):
    settings = {"archive_folder": str(tmp_path), "archive_before": date(2024, 12, 15)}
    job = Job.trial(spark, awkward_shop, **settings)
    with monkeypatch.context() as patch:
        patch.setattr(job, "publish", None)
        with pytest.raises(TypeError):
            archive_orders(job)
    archive_orders(job)

    tables = ("ORDER_ITEMS", "INVENTORY_ITEMS")
    products = job.read("products")
    archived = order_summary(
        *(spark.read.parquet(f"{tmp_path}/SHOP/{t}") for t in tables), products
    )
    live = order_summary(*map(job.warehouse.read, tables), products)
    assert not (archived.isEmpty() or live.isEmpty())
    assert_tables_equal(
        archived.union(live),
        order_summary(*(job.read(t.lower()) for t in tables), products),
    )


def test_tier_writes_do_not_recompute_joins(spark, awkward_shop, monkeypatch):
    job = Job.trial(spark, awkward_shop, archive_before=date(2024, 12, 15))
    original_replace = LakeWarehouse.replace
    join_counts = []

    def spy_replace(warehouse, table, df, *options):
        assert df.dtypes == job.read(table.lower()).dtypes
        join_counts.append(
            df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
        )
        return original_replace(warehouse, table, df, *options)

    monkeypatch.setattr(LakeWarehouse, "replace", spy_replace)
    archive_orders(job)
    assert join_counts == [0] * 4


def test_each_tier_scans_only_its_own_rows(spark, awkward_shop, monkeypatch):
    original_replace = LakeWarehouse.replace
    extra_rows_scanned = []

    def spy_replace(warehouse, table, df, *options):
        extra_rows_scanned.append(count_scanned_rows(df) - df.count())
        return original_replace(warehouse, table, df, *options)

    monkeypatch.setattr(LakeWarehouse, "replace", spy_replace)
    archive_orders(Job.trial(spark, awkward_shop, archive_before=date(2024, 12, 15)))
    assert extra_rows_scanned == [0] * 4


def test_archive_keeps_null_keys_in_live_tier_and_preserves_duplicates(spark, tmp_path):
    old, new = "2023-12-31", "2024-01-01"
    archived = [(1, 10, old), (1, 10, old), (1, 11, old), (1, None, old)]
    live = [(2, 11, old), (2, 12, new), (3, 13, old), (3, 13, None), (None, 14, old)]
    inventory = [(inventory_id,) for inventory_id in (10, 11, 11, 12, 13, 14, 15, None)]
    columns = "order_id inventory_item_id exported_at"
    input_dir = write_exports(
        tmp_path,
        order_items=export("order_items", columns, archived + live),
        inventory_items=export("inventory_items", "id", inventory),
    )
    job = Job.trial(spark, input_dir, archive_before=date(2024, 1, 1))
    archive_orders(job)
    archive = LakeWarehouse(spark, Lake(job.settings.archive_folder, "SHOP"))
    for tier, items, tier_inventory in (
        (archive, archived, inventory[:3]),
        (job.warehouse, live, inventory[1:]),
    ):
        keys = tier.read("ORDER_ITEMS").select("order_id", "inventory_item_id")
        assert_rows_equal(keys, [item[:2] for item in items])
        assert_rows_equal(tier.read("INVENTORY_ITEMS").select("id"), tier_inventory)


def test_archive_path_must_differ_from_warehouse_path(spark, empty_shop, tmp_path):
    settings = {
        "warehouse": Lake(str(tmp_path), "SHOP"),
        "archive_folder": f"{tmp_path}/",
    }
    with pytest.raises(SettingsError, match="must not lie"):
        archive_orders(
            Job.trial(spark, empty_shop, archive_before=date(2024, 1, 1), **settings)
        )


def test_history_adds_version_when_status_or_price_changes(spark, tmp_path, caplog):
    rows = [
        (1, "Shipped", "5.00", "2024-01-01"),
        (1, " SHIPPED", "5.00", "2024-01-02"),
        (1, None, "5.00", "2024-01-03"),
        (1, "Returned", None, "2024-01-03"),
        (1, "Shipped", "5.00", "2024-01-04"),
        (1, "Lost", "5.00", None),
    ]
    items = export("order_items", "id status sale_price exported_at", rows)
    job = Job.trial(spark, write_exports(tmp_path, order_items=items))
    history = publish_order_item_history(job)
    jan_1, jan_3, jan_4 = (utc(f"2024-01-0{day}") for day in (1, 3, 4))
    expected = [
        (1, "shipped", jan_1, jan_3),
        (2, None, jan_3, jan_4),
        (3, "shipped", jan_4, None),
    ]
    assert_rows_equal(history.drop("item_id", "sale_price"), expected)
    assert "1 order item rows have no id or no export time" in caplog.text


def test_star_schema_has_one_fact_per_item_and_all_dimension_members(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "ordermill")
    items = [(1, 5), (1, 6), (2, 9), (None, 5)]
    input_dir = write_exports(
        tmp_path,
        order_items=export("order_items", "id inventory_item_id", items),
        inventory_items=export(
            "inventory_items", "id product_id", [(5, 30), (5, None)]
        ),
        products=export(
            "products", "id name", [(30, "Coat"), (30, "Cape"), (20, "Unsold")]
        ),
        distribution_centers=export("distribution_centers"),
    )
    job = Job.trial(spark, input_dir)
    facts = load_star_schema(job).select("item_id", "product_key", "center_key")
    assert_rows_equal(facts, [(1, 2, 0), (2, 0, 0)])
    expected_products = [(0, None, None), (1, 20, "Unsold"), (2, 30, "Cape")]
    assert_rows_equal(job.warehouse.read("DIM_PRODUCT"), expected_products)
    assert (
        "order_items: dropped 1 rows for a null id and 1 for a repeated id"
        in caplog.text
    )


def test_resent_file_audit_maps_duplicates_to_first_file_per_entity(spark, tmp_path):
    text = "id,name,latitude,longitude\n1,a\n\n2,b\n"
    files = {f"cleaned_products_{letter}.csv": text for letter in "cab"}
    files |= {
        "cleaned_products_d.csv": f"{text}\n",
        "cleaned_distribution_centers.csv": text,
    }
    files |= {f"cleaned_products_bare_{i}.csv": "id,name\n" for i in range(2)}
    input_dir = write_exports(tmp_path, landing_files=make_drive_listing(files))
    original_file = "cleaned_products_a.csv"
    expected = [
        (f"cleaned_products_{letter}.csv", "products", original_file, 2)
        for letter in "bc"
    ]
    assert_rows_equal(run_resent_file_audit(spark, input_dir), expected)


@pytest.fixture
def small_shop(spark):
    items = [
        (order_id, 1 + (order_id == 2), Decimal(1), None)
        for order_id in (9, 9, 7, 5, 3, 2, 1, None)
    ]
    items_schema = "order_id long, inventory_item_id long, sale_price decimal(18,2), created_at timestamp"
    return (
        make_df(spark, items_schema, items),
        make_df(
            spark,
            "id long, product_id long, product_distribution_center_id long",
            [(1, 4, 6)],
        ),
        make_df(spark, "id long, name string", [(4, "Crêpe")]),
        make_df(spark, "id long, name string", [(6, None)]),
    )


def test_first_five_orders_sort_nulls_first_and_exclude_unmatched(small_shop):
    actual = order_summary_first_five(*small_shop[:3]).select("place", "order_id")
    assert_rows_equal(actual, enumerate([None, 1, 3, 5, 7], start=1))


def test_size_estimate_counts_eight_bytes_per_row_and_field_plus_string_bytes(
    small_shop,
):
    sizes = {
        "ORDER_ITEMS": (8, 8 * 40),
        "INVENTORY_ITEMS": (1, 32),
        "PRODUCTS": (1, 24 + 6),
        "DISTRIBUTION_CENTERS": (1, 24),
        "MOST_SOLD_PRODUCTS": (2, 2 * 40 + 6),
        "ORDER_SUMMARY": (6, 6 * 56),
    }
    expected = [
        (name, row_count, size, size / 2**20)
        for name, (row_count, size) in sizes.items()
    ]
    assert_rows_equal(warehouse_size_estimate(*small_shop, quota_mb=1), expected)
