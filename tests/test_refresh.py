"""Tests for warehouse refresh: failure isolation, error reporting and selective rebuilds."""

import pytest

from ordermill.errors import IncompleteRunError
from ordermill.jobs.common import Job, TableStatus
from ordermill.jobs.refresh import control_totals, refresh_warehouse
from ordermill.settings import Route
from tests.support import (
    assert_rows_equal,
    make_drive_listing,
    collect_records,
    write_exports,
)

DISTRIBUTION_CENTER_FILES = {
    "cleaned_distribution_centers.csv": "id,name,latitude,longitude\n7,Port,1,2\n"
}
EXPORT_FILES = {
    "cleaned_order_items.csv": (
        "order_id,inventory_item_id,sale_price,created_at\n1,10,2.50,\n1,11,1,\n2,x,9,\n"
    ),
    "cleaned_inventory_items.csv": "id,product_id,product_distribution_center_id\n10,100,7\n",
    "cleaned_products.csv": "id,name\n100,Coat\n",
}


@pytest.fixture
def refresh(tmp_path):
    """Return a helper that stages drive files, runs a refresh and groups table names by status."""

    def run_refresh(job: Job, files: dict[str, str]) -> dict[TableStatus, set[str]]:
        write_exports(tmp_path, landing_files=make_drive_listing(files))
        try:
            outcomes = refresh_warehouse(job)
            assert not any(outcome.error for outcome in outcomes)
        except IncompleteRunError as error:
            outcomes = error.outcomes
            assert any(outcome.error for outcome in outcomes)
        tables_by_status = {}
        for outcome in outcomes:
            tables_by_status.setdefault(outcome.status, set()).add(outcome.table)
        return tables_by_status

    return run_refresh


def test_rerun_writes_only_incomplete_or_stale_tables(spark, tmp_path, refresh):
    job = Job.trial(spark, str(tmp_path))
    center_tables = {"DISTRIBUTION_CENTERS", "MOST_SOLD_PRODUCTS"}
    other_tables = {"PRODUCTS", "INVENTORY_ITEMS", "ORDER_ITEMS", "ORDER_SUMMARY"}

    assert refresh(job, EXPORT_FILES) == {
        TableStatus.MISSING_INPUT: center_tables,
        TableStatus.WRITTEN: other_tables,
    }
    assert refresh(job, EXPORT_FILES | DISTRIBUTION_CENTER_FILES) == {
        TableStatus.WRITTEN: center_tables,
        TableStatus.KEPT: other_tables,
    }
    changed_files = {"cleaned_products.csv": "id,name\n100,Cape\n"}
    written = refresh(job, EXPORT_FILES | DISTRIBUTION_CENTER_FILES | changed_files)[
        TableStatus.WRITTEN
    ]

    assert written == {"PRODUCTS", "MOST_SOLD_PRODUCTS", "ORDER_SUMMARY"}
    mart = job.warehouse.read("MOST_SOLD_PRODUCTS")
    assert_rows_equal(mart, [(100, "Cape", "Port", 1), (None, None, None, 1)])
    totals = [
        ("ORDER_ITEMS", 2, 1, 3.5),
        ("ORDER_SUMMARY", 1, 0, 2.5),
        ("PRODUCTS", 1, 0, None),
    ]
    assert_rows_equal(control_totals(job, [table for table, *_ in totals]), totals)


def test_partial_write_failure_does_not_block_marts_and_is_retried(
    spark, tmp_path, refresh, monkeypatch
):
    job = Job.trial(spark, str(tmp_path), routes=[Route("order_items", "ITEMS")])
    original_replace = job.warehouse.replace

    def fail_after_partial_write(table, df, batch_size):
        if table != "ITEMS":
            return original_replace(table, df, batch_size)
        original_replace(table, df.limit(1), batch_size)
        raise ConnectionError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(job.warehouse, "replace", fail_after_partial_write)
        first_run = refresh(job, EXPORT_FILES)
    second_run = refresh(job, EXPORT_FILES)

    assert (first_run[TableStatus.FAILED], first_run[TableStatus.WRITTEN]) == (
        {"ITEMS"},
        {"ORDER_SUMMARY"},
    )
    assert (second_run[TableStatus.WRITTEN], second_run[TableStatus.KEPT]) == (
        {"ITEMS"},
        {"ORDER_SUMMARY"},
    )
    assert job.warehouse.row_count("ITEMS") == 2


def test_raw_table_preserves_over_1000_columns(spark, tmp_path, refresh):
    job = Job.trial(spark, str(tmp_path), routes=[Route("products", "PRODUCTS")])
    row = {"id": 100, "name": "Coat"} | {f"more_{i}": i for i in range(999)}
    csv_text = ",".join(row) + "\n" + ",".join(map(str, row.values()))
    tables_by_status = refresh(job, EXPORT_FILES | {"cleaned_products.csv": csv_text})
    assert tables_by_status[TableStatus.WRITTEN] == {"PRODUCTS", "ORDER_SUMMARY"}
    assert collect_records(job.warehouse.read("PRODUCTS")) == [row]


def test_custom_route_reloads_when_source_files_or_target_table_change(
    spark, tmp_path, refresh
):
    job = Job.trial(spark, str(tmp_path), routes=[Route("users", "USERS")])
    retained_files = {"cleaned_users.csv": "id,Age\n1,30.5\n"}
    refresh(job, retained_files | {"cleaned_users_withdrawn.csv": "id\n2\n"})
    assert job.warehouse.row_count("USERS") == 2

    assert refresh(job, retained_files)[TableStatus.WRITTEN] == {"USERS"}
    job.warehouse.replace("USERS", spark.range(0))
    assert refresh(job, retained_files)[TableStatus.WRITTEN] == {"USERS"}
    assert_rows_equal(job.warehouse.read("USERS"), [(1, 30.5)])
