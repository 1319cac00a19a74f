"""Tests for the two marts and their publish and export jobs, using hand-computed results."""

import csv
import json
import logging
from dataclasses import replace

import pyarrow as pa
import pytest

from ordermill.errors import MissingInputError, SettingsError
from ordermill.jobs import marts
from ordermill.jobs.common import Job
from ordermill.plans.audits import orphan_audit
from ordermill.plans.marts import most_sold_products, order_summary
from ordermill.settings import Source
from ordermill.sinks import csv_export
from tests.support import assert_rows_equal, export, utc, write_exports

ITEM_COLUMNS = "order_id inventory_item_id sale_price created_at"
STOCK_COLUMNS = "id product_id product_distribution_center_id"
ITEMS = [
    (1, 10, "5.00", "2024-01-01 10:00"),
    (1, None, "2.00", "2024-01-02"),
    (2, 99, "1.00", "2024-01-03"),
    (None, 10, "7.00", None),
    (3, 11, None, "2024-01-05"),
    (3, 12, "4.00", "2024-01-06"),
    (4, 10, "1.10", "2024-02-02"),
    (4, 13, "2.20", "2024-02-01"),
]
STOCK = [(10, 100, 7), (11, 101, None), (12, 999, 8), (13, 100, 9), (None, 100, 7)]
EXPORTS = {
    "order_items": export("order_items", ITEM_COLUMNS, ITEMS),
    "inventory_items": export("inventory_items", STOCK_COLUMNS, STOCK),
    "products": export("products", "id name", [(100, "A"), (101, "B")]),
    "distribution_centers": export(
        "distribution_centers", "id name", [(7, "D7"), (8, "D8"), (9, "D7")]
    ),
}
EXPECTED_MOST_SOLD = [
    (100, "A", "D7", 4),
    (None, None, None, 2),
    (None, None, "D8", 1),
    (101, "B", None, 1),
]
EXPECTED_SUMMARY = [
    (None, 1, 7.0, 1, None, None),
    (1, 1, 5.0, 1, utc("2024-01-01 10:00"), utc("2024-01-01 10:00")),
    (3, 1, None, 1, utc("2024-01-05"), utc("2024-01-05")),
    (4, 2, 3.3, 1, utc("2024-02-01"), utc("2024-02-02")),
]


@pytest.fixture
def job(spark, tmp_path) -> Job:
    folder = write_exports(tmp_path / "exports", **EXPORTS)
    return Job.trial(spark, folder, outgoing_folder=str(tmp_path / "outgoing"))


def with_settings(job: Job, **overrides) -> Job:
    return Job(job.spark, replace(job.settings, **overrides))


def test_most_sold_keeps_unmatched_items_and_groups_centers_by_name(job, caplog):
    caplog.set_level(logging.INFO, "ordermill")
    marts.publish_most_sold_products(job)
    assert_rows_equal(job.warehouse.read("MOST_SOLD_PRODUCTS"), EXPECTED_MOST_SOLD)
    schema, top_row, *_ = caplog.messages[-1].splitlines()
    assert "total_quantity_sold BIGINT" in schema
    assert '"total_quantity_sold":4' in top_row


def test_order_summary_drops_items_without_a_product(job, caplog):
    caplog.set_level(logging.INFO, "ordermill")
    marts.publish_order_summary(job)
    assert_rows_equal(job.warehouse.read("ORDER_SUMMARY"), EXPECTED_SUMMARY)
    _, *preview_lines = caplog.messages[-1].splitlines()
    assert [json.loads(line)["order_id"] for line in preview_lines] == [None, 1, 3, 4]


def test_orphan_audit_reports_items_without_matching_inventory(job):
    assert_rows_equal(
        orphan_audit(*job.read_all(["order_items", "inventory_items"])),
        [(1, 1), (2, 1)],
    )


def test_duplicate_inventory_id_causes_join_fan_out(spark):
    inventory = export("inventory_items", STOCK_COLUMNS, [*STOCK, (11, 101, 7)])
    tables = list(
        map(spark.createDataFrame, (EXPORTS | {"inventory_items": inventory}).values())
    )
    assert_rows_equal(
        most_sold_products(*tables), [*EXPECTED_MOST_SOLD, (101, "B", "D7", 1)]
    )
    expected = [(3, 2, *row[2:]) if row[0] == 3 else row for row in EXPECTED_SUMMARY]
    assert_rows_equal(order_summary(*tables[:3]), expected)


def test_marts_ignore_extra_columns_with_conflicting_names(spark):
    def add_conflicting_columns(table: pa.Table):
        for name in (
            "product_id",
            "product_name",
            "inventory_item_id",
            "center_id",
            "units",
        ):
            if name not in table.column_names:
                table = table.append_column(name, pa.array([-1] * len(table)))
        return spark.createDataFrame(table)

    tables = list(map(add_conflicting_columns, EXPORTS.values()))
    assert_rows_equal(most_sold_products(*tables), EXPECTED_MOST_SOLD)
    assert_rows_equal(order_summary(*tables[:3]), EXPECTED_SUMMARY)


def test_row_limits_keep_first_rows_of_each_input(job):
    limited_job = with_settings(job, mart_caps={"order_items": 6, "inventory_items": 2})
    expected = [(100, "A", "D7", 2), (None, None, None, 4)]
    assert_rows_equal(marts.publish_most_sold_products(limited_job), expected)


def test_missing_input_or_column_leaves_table_unchanged(job, tmp_path):
    marts.publish_order_item_detail(job)
    without_ids = write_exports(
        tmp_path, order_items=EXPORTS["order_items"].drop_columns("id")
    )
    for location in (str(tmp_path / "absent"), f"{without_ids}/order_items.parquet"):
        sources = {**job.settings.sources, "order_items": Source("parquet", location)}
        with pytest.raises(MissingInputError):
            marts.publish_order_item_detail(with_settings(job, sources=sources))
    with pytest.raises(SettingsError, match="no source"):
        marts.publish_order_item_detail(with_settings(job, sources={}))
    assert job.warehouse.row_count("ORDER_ITEM_DETAIL") == len(ITEMS)


def test_export_is_sorted_across_files_and_overwrites_previous_output(
    job, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_export, "ROWS_PER_FILE", 3)
    marts.export_order_summary(job)
    numbered = marts.export_order_summary(job)

    assert_rows_equal(
        numbered, [(i, *row) for i, row in enumerate(EXPECTED_SUMMARY, start=1)]
    )
    files = sorted((tmp_path / "outgoing/order_summary").glob("*.csv"))
    records = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [record["order_id"] for record in records] == ["", "1", "3", "4"]
    assert [record["total_amount"] for record in records] == [
        "7.00",
        "5.00",
        "",
        "3.30",
    ]
