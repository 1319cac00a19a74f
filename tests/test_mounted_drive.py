"""Tests for parity between a mounted drive and its listing. Malformed inputs are synthetic."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from ordermill.entities import ORDER_ITEMS
from ordermill.jobs import landing
from ordermill.jobs.common import Job, TableStatus
from ordermill.jobs.marts import publish_most_sold_products, publish_order_summary
from ordermill.jobs.refresh import control_totals, refresh_warehouse
from ordermill.plans import file_checks
from ordermill.settings import Drive, Source, build_sources
from ordermill.sinks import parsed_files
from ordermill.sources import folders
from ordermill.sources.csv_folder import CsvFiles
from ordermill.streaming.ingest import stream_landing_ingest
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_drive_listing,
    collect_rows,
    write_exports,
)

ITEMS = "order_id,inventory_item_id,sale_price,created_at\r\n" + "".join(
    f"{i % 7},{'é' * i if i % 13 == 0 else 10},1.5,\r\n" + "\n" * (i % 3)
    for i in range(1, 80)
)
FILES = {
    "cleaned_order_items.csv": ITEMS,
    "cleaned_order_items [resent 12:30].csv": ITEMS,
    "cleaned_order_items_empty.csv": "",
    "cleaned_order_items_other.csv": "a;b\n" * 99,
    "cleaned_inventory_items.csv": "id,product_id,product_distribution_center_id\n10,100,7",
    "cleaned_products.csv": "﻿id,name\n100,Coat\n",
    "cleaned_distribution_centers.csv": "id,name,latitude,longitude\n7,Port,1,2\n",
    "_x": "hidden",
    ".y": "",
}
ARCHIVED = {
    "cleaned_products_old.csv": "id,name\n100,Old\n",
    "cleaned_order_items_old.csv": ITEMS,
}


def refreshed(job: Job):
    return control_totals(job, [outcome.table for outcome in refresh_warehouse(job)])


def without_prefix(job: Job) -> Job:
    return Job(
        job.spark, replace(job.settings, drive=replace(job.settings.drive, prefix=""))
    )


DRIVE_OPERATIONS = {
    "fetch": landing.fetch_files,
    "fetch all": lambda job: landing.fetch_files(without_prefix(job)),
    "listing": landing.account_for_drive,
    "headers": lambda job: file_checks.csv_header_check(landing.landed_files(job)),
    "types": lambda job: file_checks.csv_type_inference(landing.landed_files(job)),
    "resent": lambda job: file_checks.resent_file_audit(landing.landed_files(job)),
    "read": lambda job: landing.read_landed(job, ORDER_ITEMS),
    "quarantine": landing.quarantine_landed,
    "ingest": lambda job: stream_landing_ingest(job).quarantine.read(),
    "refresh": refreshed,
    "most sold": lambda job: publish_most_sold_products(landing.FetchedJob(job)),
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    folder = tmp_path / "my drive" / "inbox"
    (folder / "year=2023").mkdir(parents=True)
    archived = {f"year=2023/{name}": text for name, text in ARCHIVED.items()}
    for name, text in (FILES | archived).items():
        (folder / name).write_bytes(text.encode())
    return folder


@pytest.fixture
def mounted(spark, tmp_path, inbox) -> Job:
    drive = Drive("mounted", str(inbox.parent), str(tmp_path / "source"))
    sources = build_sources(Source("csv", str(inbox), skip_unusable=True))
    return Job.trial(spark, "unused", drive=drive, sources=sources)


@pytest.fixture
def listed(spark, tmp_path) -> Job:
    archived = [
        ("inbox/year=2023", name, "file", text) for name, text in ARCHIVED.items()
    ]
    listing = make_drive_listing(
        FILES, ("inbox", "year=2023", "folder", None), *archived
    )
    return Job.trial(spark, write_exports(tmp_path, landing_files=listing))


@pytest.mark.parametrize("use", DRIVE_OPERATIONS)
def test_matches_listing_for_edge_case_and_large_files(
    mounted, listed, monkeypatch, configure, use
):
    monkeypatch.setattr(folders, "PIECE_BYTES", 37)
    configure({"spark.sql.sources.binaryFile.maxLength": 64})
    expected = DRIVE_OPERATIONS[use](listed).toArrow()
    assert expected.num_rows
    assert_tables_equal(DRIVE_OPERATIONS[use](mounted), expected)


@pytest.mark.parametrize("publish", [publish_most_sold_products, publish_order_summary])
def test_csv_source_ignores_subfolders(mounted, listed, publish):
    assert_tables_equal(publish(mounted), publish(landing.FetchedJob(listed)))


def test_emptied_or_removed_files_yield_no_rows(mounted, inbox, tmp_path):
    assert landing.FetchedJob(mounted).read("order_items").count() == 2 * 73
    (inbox / "cleaned_order_items.csv").write_text("")
    (inbox / "cleaned_order_items [resent 12:30].csv").rename(inbox / "withdrawn")
    (inbox / "cleaned_order_items_new.csv").write_text(ITEMS.partition("\n")[0])
    assert landing.FetchedJob(mounted).read("order_items").count() == 0
    assert (tmp_path / "source/cleaned_order_items.csv").read_bytes() == b""


def test_refresh_copies_and_parses_incrementally(mounted, inbox, tmp_path, monkeypatch):
    original_parse, parsed = CsvFiles.parse, []

    def spy_parse(files: CsvFiles):
        parsed.extend(
            name for (name,) in collect_rows(files.usable.select("file_name"))
        )
        return original_parse(files)

    def run_refresh() -> tuple[set[str], set[TableStatus]]:
        """Refresh the warehouse and return the copied file names and the table statuses."""
        before = {
            (path.name, path.stat().st_ino) for path in (tmp_path / "source").iterdir()
        }
        parsed.clear()
        statuses = {outcome.status for outcome in refresh_warehouse(mounted)}
        after = {
            (path.name, path.stat().st_ino) for path in (tmp_path / "source").iterdir()
        }
        return {name for name, _ in after - before}, statuses

    refresh_warehouse(mounted)
    monkeypatch.setattr(CsvFiles, "parse", spy_parse)
    monkeypatch.setattr(parsed_files, "MOST_PARTS", 2)
    assert (run_refresh(), parsed) == ((set(), {TableStatus.KEPT}), [])

    added = "cleaned_products_2.csv"
    touched = "cleaned_inventory_items.csv"
    (inbox / added).write_text("name,id,size\nCape,101,8\n")
    os.utime(tmp_path / "source" / touched, (0, 0))
    assert (run_refresh()[0], parsed) == ({added, touched}, [added])
    products = mounted.warehouse.read("PRODUCTS").select("id", "name", "size")
    assert_rows_equal(products, [(100, "Coat", None), (101, "Cape", 8)])

    (inbox / added).write_text("id,name\n102,Hat\n")
    assert (run_refresh()[0], sorted(parsed)) == (
        {added},
        ["cleaned_products.csv", added],
    )
    assert_rows_equal(mounted.warehouse.read("PRODUCTS"), [(100, "Coat"), (102, "Hat")])
