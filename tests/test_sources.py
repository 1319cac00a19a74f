"""Tests for reading table and CSV exports and fetching files. Malformed inputs are synthetic."""

from decimal import Decimal
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import input_file_name

from ordermill.errors import MissingInputError
from ordermill.jobs.common import Job
from ordermill.jobs.landing import fetch_files, quarantine_landed
from ordermill.settings import Drive, Source, build_sources
from ordermill.sinks import file_copy
from ordermill.sources import csv_records, folders
from ordermill.sources.csv_folder import ColumnSelection
from ordermill.sources.drive import read_drive, select_files
from tests.support import (
    assert_rows_equal,
    make_drive_listing,
    make_df,
    collect_records,
    utc,
    write_exports,
)


@pytest.fixture
def csv_job(spark, tmp_path):
    def build_job(files: dict[str, str], **source_options) -> Job:
        for name, text in files.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(text.encode())
        sources = build_sources(Source("csv", str(tmp_path), **source_options))
        return Job.trial(spark, str(tmp_path), sources=sources)

    return build_job


def test_each_csv_is_parsed_with_its_own_header(csv_job):
    job = csv_job(
        {
            "cleaned_products.csv": '\ufeffid,name\n1,"a, ""b"" \\"\n\n2\n3,c,surplus',
            "cleaned_products 50%+[2].csv": " NAME ,extra,Id\r\né,x,4.0\r\nbad,x,4.5\r\n",
            "cleaned_products_joined.csv": "id,name\n5,e\nid,name\n",
            "raw_products.csv": "id,name\n6,other prefix\n",
            "archive/cleaned_products.csv": "id,name\n7,other folder\n",
            "year=2023/cleaned_products.csv": "id,name\n8,no partition\n",
        }
    )
    expected = [(1, 'a, "b" \\'), (2, None), (3, "c"), (4, "é"), (5, "e")]
    assert_rows_equal(job.read("products").select("id", "name"), expected)
    rejected = [
        ("cleaned_products 50%+[2].csv", "id", "bad,x,4.5"),
        ("cleaned_products_joined.csv", "(header)", "id,name"),
    ]
    assert_rows_equal(job.quarantine.read("products_records"), rejected)


def test_csv_header_applies_to_all_file_splits(csv_job, monkeypatch):
    monkeypatch.setattr(folders, "PIECE_BYTES", 2048)
    rows = [(i, f"name {i}") for i in range(2000)]
    text = "name,id\n" + "".join(f"{name},{i}\n" for i, name in rows)
    job = csv_job({"cleaned_products.csv": text})
    assert_rows_equal(job.read("products").select("id", "name"), rows)
    assert job.quarantine.row_count("products_records") == 0


def test_large_file_among_small_files_is_split_across_tasks(
    spark, csv_job, monkeypatch
):
    monkeypatch.setattr(folders, "_LEAST_TASK_BYTES", 100)
    files = {f"cleaned_products_{i}.csv": "id,name\n1,a\n" for i in range(20)}
    df = csv_job(files | {"cleaned_products.csv": "id,name\n" + "2,b\n" * 5000}).read(
        "products"
    )
    rows_per_task = [
        count for _, count in df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 5020
    assert max(rows_per_task) < 2 * 5020 / spark.sparkContext.defaultParallelism


def test_only_selected_columns_are_parsed(csv_job):
    job = csv_job({"cleaned_products.csv": "id,sku,name,retail_price\n1,007,a,soon\n"})
    required = {"id": 1, "name": "a"}
    assert collect_records(job.read("products", ColumnSelection.REQUIRED)) == [required]
    assert collect_records(job.read("products", ColumnSelection.ALL)) == [
        required | {"sku": "007", "retail_price": None}
    ]


def test_read_raw_infers_types_without_data_loss(csv_job):
    header = (
        "id,product_id,product_distribution_center_id,cost,sold_at,lot.no,gift,,gift"
    )
    records = [
        "1,2,3,1.5,yesterday,3000000000,true,2024-01-02,",
        "4,5,6,2,2024-01-02,7,FALSE",
    ]
    text = "\n".join([header, *records])
    df = csv_job({"cleaned_inventory_items.csv": text}).read_raw("inventory_items")
    assert df.dtypes[3:] == [
        ("cost", "decimal(18,2)"),
        ("sold_at", "string"),
        ("lot.no", "bigint"),
        ("gift", "boolean"),
        ("_c7", "date"),
        ("gift_c8", "string"),
    ]
    assert df.filter("id = 1").first()[3:7] == (
        Decimal("1.5"),
        "yesterday",
        3 * 10**9,
        True,
    )
    assert df.filter("id = 4").first()[3:7] == (Decimal(2), "2024-01-02", 7, False)


def test_single_file_source_accepts_any_file_name(spark, tmp_path):
    (tmp_path / "_catalogue.txt").write_text("id,name\n1,a\n")
    sources = {"products": Source("csv", str(tmp_path / "_catalogue.txt"))}
    assert_rows_equal(
        Job.trial(spark, "unused", sources=sources).read("products"), [(1, "a")]
    )


def test_invalid_file_raises_unless_skip_unusable_is_set(csv_job, caplog):
    files = {
        "cleaned_products.csv": "id,name\n1,a\n",
        "cleaned_products_2.csv": "id;name\n2;b\n",
    }
    with pytest.raises(MissingInputError, match="1 files of products"):
        csv_job(files).read("products")
    assert_rows_equal(csv_job(files, skip_unusable=True).read("products"), [(1, "a")])
    assert "cleaned_products_2.csv (missing_columns)" in caplog.text


@pytest.mark.parametrize("files", [{}, {"cleaned_products.csv": ""}])
def test_missing_or_empty_file_raises_missing_input_error(csv_job, files):
    with pytest.raises(MissingInputError):
        csv_job(files).read("products")


@pytest.mark.parametrize("kind", ["csv", "parquet", "table"])
def test_nonexistent_source_raises_missing_input_error(spark, kind):
    job = Job.trial(spark, "unused", sources={"products": Source(kind, "nowhere")})
    with pytest.raises(MissingInputError, match="nowhere"):
        job.read("products")


def test_table_missing_required_columns_raises(spark):
    make_df(spark, "id int", [(1,)]).createOrReplaceTempView("nameless_products")
    job = Job.trial(
        spark, "unused", sources={"products": Source("table", "nameless_products")}
    )
    with pytest.raises(MissingInputError, match="lacks the columns name"):
        job.read("products")


def test_table_is_cast_to_declared_schema_with_naive_timestamps_as_utc(spark, tmp_path):
    created_at = utc("2024-01-02 12:00:00.000001")
    source_data = {
        "created_at": [created_at.replace(tzinfo=None)],
        "ORDER_ID": pa.array([1], pa.int32()),
        "inventory_item_id": ["2"],
        "sale_price": [0.1],
    }
    job = Job.trial(spark, write_exports(tmp_path, order_items=pa.table(source_data)))
    assert_rows_equal(job.read("order_items"), [(created_at, 1, 2, Decimal("0.10"))])


def test_fetch_copies_exact_bytes_and_continues_after_failure(spark, tmp_path, caplog):
    valid_files = {"cleaned_a.csv": "é\r\nb\n", "cleaned_empty.gz": ""}
    failing_files = {
        "cleaned_lost.csv": None,
        "cleaned_/../../up.csv": "x",
        "cleaned_blocked": "x",
    }
    listing = make_drive_listing(
        valid_files | failing_files | {"raw.csv": "x"},
        ("inbox/archive", "cleaned_old.csv", "file", "x"),
        ("inbox", "cleaned_link", "web_link", "x"),
    )
    target_dir = tmp_path / "source"
    (target_dir / "cleaned_blocked").mkdir(parents=True)
    (target_dir / "cleaned_a.csv").write_text("an older and longer file")
    (target_dir / "mine.txt").write_text("kept")
    input_dir = write_exports(tmp_path / "drive", landing_files=listing)
    drive = Drive("parquet", f"{input_dir}/landing_files.parquet", str(target_dir))

    manifest = fetch_files(Job.trial(spark, input_dir, drive=drive))

    expected_files = {name: text.encode() for name, text in valid_files.items()}
    actual_files = {
        path.name: path.read_bytes() for path in target_dir.iterdir() if path.is_file()
    }
    assert actual_files == expected_files | {"mine.txt": b"kept"}
    expected_rows = [
        (name, len(data), sha256(data).hexdigest())
        for name, data in expected_files.items()
    ]
    assert_rows_equal(
        manifest.filter("error IS NULL").select("file_name", "size_bytes", "sha256"),
        expected_rows,
    )
    assert all(name in caplog.text for name in failing_files)


def test_fetch_without_prefix_copies_all_top_level_mounted_files(spark, tmp_path):
    files = {"a [1].csv": b"\xff\x00not text", "b.txt": b"b"}
    (tmp_path / "drive/inbox/archive").mkdir(parents=True)
    for name, data in (files | {"archive/c.txt": b"c"}).items():
        (tmp_path / "drive/inbox" / name).write_bytes(data)
    target_dir = tmp_path / "new folder" / "source"
    drive = Drive("mounted", str(tmp_path / "drive"), str(target_dir), prefix="")
    fetch_files(Job.trial(spark, "unused", drive=drive))
    assert {path.name: path.read_bytes() for path in target_dir.iterdir()} == files


def test_mounted_file_is_copied_in_chunks_without_loading_whole_file(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(file_copy, "CHUNK_BYTES", 64)
    configure({"spark.sql.sources.binaryFile.maxLength": 64})
    header = "id,name" + ",further" * 20
    data = f"{header}\r\n".encode() + b"1,Coat\r\n" * 1000
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/cleaned_products.csv").write_bytes(data)
    drive = Drive("mounted", str(tmp_path), str(tmp_path / "source"))

    manifest = fetch_files(Job.trial(spark, "unused", drive=drive))

    assert (tmp_path / "source/cleaned_products.csv").read_bytes() == data
    metadata = manifest.select("entity", "header", "size_bytes", "sha256")
    assert_rows_equal(
        metadata, [("products", header, len(data), sha256(data).hexdigest())]
    )


def test_copy_continues_after_deleted_or_unreadable_mounted_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    deleted, unreadable, readable = (
        tmp_path / "inbox" / f"cleaned_{i}.csv" for i in range(3)
    )
    for path in (deleted, unreadable, readable):
        path.write_text("id\n")
    drive = Drive("mounted", str(tmp_path), str(tmp_path / "source"))
    listing = select_files(read_drive(spark, drive))
    deleted.unlink()
    unreadable.unlink()
    unreadable.mkdir()

    copy_results = file_copy.copy_files(listing, drive)

    error_flags = copy_results.selectExpr("file_name", "error IS NOT NULL")
    assert_rows_equal(
        error_flags,
        [(deleted.name, True), (unreadable.name, True), (readable.name, False)],
    )
    assert [path.name for path in (tmp_path / "source").iterdir()] == [readable.name]


def test_file_name_may_contain_colon(csv_job):
    job = csv_job({"cleaned_products_2025-01-01T12:30.csv": "id,name\n1,a\n"})
    assert_rows_equal(job.read("products"), [(1, "a")])


def test_quarantine_records_line_numbers_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "BLOCK_LINES", 2)
    name = "cleaned_order_items.csv"
    lines = [
        "order_id,inventory_item_id,sale_price,created_at",
        "1,2,3,",
        "",
        "",
        '" x",2,$3,',
    ]
    listing = make_drive_listing({name: "\r\n".join(lines)})
    job = Job.trial(spark, write_exports(tmp_path, landing_files=listing))
    quarantine_landed(job)
    invalid_cells = [("order_id", " x"), ("sale_price", "$3")]
    assert_rows_equal(
        quarantine_landed(job),
        [("order_items", name, 5, *cell) for cell in invalid_cells],
    )
    quarantined = job.quarantine.read("order_items_lines").drop("invalid_cells")
    assert_rows_equal(quarantined, [(name, 5, "order_id,sale_price", lines[-1])])
