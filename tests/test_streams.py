"""Tests that streaming jobs produce correct results across micro-batches and restarts."""

import pytest
from ordermill.jobs.common import Job
from ordermill.settings import Drive
from ordermill.streaming.ingest import stream_landing_ingest
from ordermill.streaming.matching import stream_item_inventory_match
from ordermill.streaming.totals import stream_hourly_sales, stream_status_counts
from tests.support import assert_rows_equal, append_export_file, export

NUM_PARTITIONS = 3


def test_status_counts_drop_statuses_with_no_remaining_items(spark, tmp_path):
    job = Job.trial(spark, str(tmp_path))
    columns = "id status sale_price exported_at"
    initial_rows = [
        (1, "Shipped", "5.00", "2024-01-02"),
        (2, " RETURNED", "3.00", "2024-01-02"),
    ]
    append_export_file(
        tmp_path, "order_items", export("order_items", columns, initial_rows)
    )
    assert_rows_equal(
        stream_status_counts(job).read(), [("shipped", 1, 5.0), ("returned", 1, 3.0)]
    )

    updates = [(1, "Returned", None, "2024-01-03"), (2, "Returned", None, "2024-01-03")]
    late_rows = [(2, "Processing", "3.00", "2024-01-01")]
    append_export_file(
        tmp_path, "order_items", export("order_items", columns, updates + late_rows)
    )
    assert_rows_equal(stream_status_counts(job).read(), [("returned", 2, None)])


def test_item_matches_late_inventory_only_within_time_bound(spark, tmp_path):
    def run_matching():
        matches = stream_item_inventory_match(job, within_hours=24).read()
        return matches.select("inventory_item_id", "product_id", "matched")

    job = Job.trial(spark, str(tmp_path))
    items = [(1, "2024-01-01"), (2, "2024-01-01")]
    append_export_file(
        tmp_path,
        "order_items",
        export("order_items", "inventory_item_id exported_at", items),
    )
    append_export_file(tmp_path, "inventory_items", export("inventory_items"))
    assert_rows_equal(run_matching(), [(1, None, False), (2, None, False)])

    rows = [(1, 100, "2024-01-02"), (2, 200, "2024-01-02 00:00:00.000001")]
    inventory = export("inventory_items", "id product_id exported_at", rows)
    append_export_file(tmp_path, "inventory_items", inventory)
    assert_rows_equal(run_matching(), [(1, 100, True), (2, None, False)])
    state = stream_item_inventory_match(job, within_hours=24)
    assert_rows_equal(
        state.settled.read().select("inventory_item_id", "product_id"), [(1, 100)]
    )
    assert_rows_equal(state.open_items().select("inventory_item_id"), [(2,)])


def test_mounted_drive_files_are_ingested_exactly_once(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = Job.trial(spark, "unused", drive=Drive("mounted", str(tmp_path), "unused"))
    expected = []
    for name in ("cleaned_order_items.csv", "cleaned_order_items (1).csv"):
        text = "order_id,inventory_item_id,sale_price,created_at\n1,2,3,\n"
        (tmp_path / "inbox" / name).write_text(text)
        expected.append((name, 1))
        assert_rows_equal(
            stream_landing_ingest(job).read().select("file_name", "order_id"), expected
        )
