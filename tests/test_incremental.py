"""Tests that incrementally maintained tables match a full rebuild despite reruns and failures."""

from datetime import date
from pathlib import Path

import pytest

from ordermill import session
from ordermill.definitions import load_sql
from ordermill.errors import OrdermillError, SettingsError
from ordermill.functions.calendar import exported_between
from ordermill.jobs import incremental
from ordermill.jobs.common import Job
from ordermill.jobs.maintained import IncrementalMostSold, LatestOrderItems
from ordermill.settings import Source
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    export,
    max_stage_tasks,
    run_duckdb_query,
    write_exports,
)

OCTOBER = date(2024, 10, 1)
DECEMBER = date(2024, 12, 1)


def parquet_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_upsert_ignores_late_arriving_older_versions(spark, awkward_shop, tmp_path):
    items = Job.trial(spark, awkward_shop).read("order_items")
    table = LatestOrderItems(spark, str(tmp_path), items.schema)
    table.apply(1, items.filter(exported_between(OCTOBER, None)))
    table.apply(2, items.filter(exported_between(None, OCTOBER)))
    expected = run_duckdb_query(load_sql("jobs", "order_items_upsert"), awkward_shop)
    assert_tables_equal(table.read().select(*expected.column_names), expected)
    assert_tables_equal(table.quarantine.read(), items.filter("id IS NULL"))


def test_backfill_writes_only_affected_days(spark, tmp_path):
    rows = [
        (1, "1.00", "2024-05-01", "2024-05-01"),
        (2, "2.00", "2024-05-02", None),
        (2, "4.00", "2024-05-02 23:59:59", "2024-12-01"),
        (3, None, None, "2024-12-24"),
    ]
    items = export("order_items", "order_id sale_price created_at exported_at", rows)
    state_dir = tmp_path / "state"
    job = Job.trial(
        spark, write_exports(tmp_path, order_items=items), state_folder=str(state_dir)
    )
    incremental.backfill_daily_sales(job, [DECEMBER])
    initial_mtimes = parquet_file_mtimes(state_dir)

    daily_sales = incremental.backfill_daily_sales(job, [DECEMBER, None])

    assert initial_mtimes.items() < parquet_file_mtimes(state_dir).items()
    unchanged = (date(2024, 5, 1), 1, 1, 1.0, 1)
    rewritten = (date(2024, 5, 2), 2, 1, 6.0, 2)
    assert_rows_equal(daily_sales.read(), [unchanged, rewritten, (None, 1, 1, None, 2)])


def test_backfill_rejects_descending_or_changed_cutoffs(spark, empty_shop):
    job = Job.trial(spark, empty_shop)
    with pytest.raises(SettingsError, match="ascend"):
        incremental.backfill_daily_sales(job, [DECEMBER, OCTOBER])
    incremental.backfill_daily_sales(job, [OCTOBER])
    with pytest.raises(SettingsError, match="2024-10-01"):
        incremental.backfill_daily_sales(job, [date(2024, 9, 1), DECEMBER])


UPDATES = [
    (incremental.upsert_order_items, ("jobs", "order_items_upsert")),
    (incremental.update_most_sold, ("plans", "most_sold_products")),
    (incremental.update_order_summary, ("plans", "order_summary")),
    (incremental.backfill_daily_sales, ("jobs", "daily_sales_backfill")),
]


def test_file_arriving_between_crash_and_retry_is_counted_once(
    spark, tmp_path, crash_once
):
    def write_csv(name: str, order_id: int) -> None:
        header = "order_id,inventory_item_id,sale_price,created_at,exported_at"
        (tmp_path / f"cleaned_order_items_{name}.csv").write_text(
            f"{header}\n{order_id},,1,,"
        )

    job = Job.trial(
        spark, "unused", sources={"order_items": Source("csv", str(tmp_path))}
    )
    write_csv("first", 1)
    crash_once("days/batch-0000000001")
    with pytest.raises(ConnectionError):
        incremental.backfill_daily_sales(job, [None])
    write_csv("second", 2)
    assert_rows_equal(
        incremental.backfill_daily_sales(job, [None]).read(), [(None, 2, 2, 2.0, 2)]
    )


@pytest.mark.parametrize("kind", ["parquet", "table"])
def test_rejects_source_rewrite_that_changes_completed_loads(spark, tmp_path, kind):
    location = (
        str(tmp_path / "order_items.parquet")
        if kind == "parquet"
        else "rewritten_items"
    )
    job = Job.trial(spark, "unused", sources={"order_items": Source(kind, location)})

    def rewrite_and_backfill(cutoffs: list, *export_times: str | None):
        items = export("order_items", "exported_at", zip(export_times))
        write_exports(tmp_path, order_items=items)
        spark.createDataFrame(items).createOrReplaceTempView("rewritten_items")
        return incremental.backfill_daily_sales(job, cutoffs).read().select("units")

    rewrite_and_backfill([OCTOBER], "2024-01-01")
    assert_rows_equal(
        rewrite_and_backfill([OCTOBER, DECEMBER], "2024-11-01", "2024-01-01"), [(2,)]
    )
    with pytest.raises(OrdermillError, match="3 rows for loads that took 2"):
        rewrite_and_backfill(
            [OCTOBER, DECEMBER, None], "2024-11-01", "2024-01-01", None
        )


def test_small_batch_parallelism_scales_with_matched_history(
    spark, tmp_path, monkeypatch
):
    mart = IncrementalMostSold(spark, str(tmp_path))
    ids = spark.range(30_000)
    items = ids.toDF("inventory_item_id")
    inventory = ids.selectExpr(
        "id", "1L AS product_id", "1L AS product_distribution_center_id"
    )
    dimensions = [
        spark.sql(f"SELECT 1L AS id, '{name}' AS name") for name in ("Coat", "Port")
    ]
    mart.apply(1, items, inventory.limit(0), *dimensions)
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    late_batch = items.limit(0), inventory.filter("id < 20000")
    assert max_stage_tasks(spark, lambda: mart.apply(2, *late_batch, *dimensions)) >= 40
    assert_rows_equal(
        mart.read(), [(1, "Coat", "Port", 20_000), (None, None, None, 10_000)]
    )
