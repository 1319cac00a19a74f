"""Tests for WARC round trips, byte-for-byte reproducibility and recovery from failed writes."""

import gzip
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from ordermill.errors import MissingInputError
from ordermill.llm.warc import (
    ArchiveLayout,
    read_warc,
    resolve_revisits,
    run_warc_round_trip,
    write_warc,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus_folder,
    run_reference_query,
    random_text,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    collect_records,
    write_exports,
)

SMALL_LAYOUT = ArchiveLayout(fewest_shards=4, file_bytes=6000)
PAGES = [
    (i, f"http://example.org/{i * 7 % 100:02}", random_text(i % 90, 150))
    for i in range(100)
]


def make_pages(spark, rows):
    return make_df(spark, "page_id bigint, url string, html string", rows)


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(folder.iterdir())
        if path.is_file()
    }


def test_corpus_round_trip_matches_reference_query(spark):
    folder = corpus_folder()
    assert_tables_equal(
        run_warc_round_trip(spark, folder),
        run_reference_query("archived_pages", folder),
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(spark, tmp_path):
    payloads = ["x" * 99, "x" * 100, "é" * 50, *EDGE_CASE_TEXTS] * 3
    urls = [f"http://example.org/{i % 4}" for i in range(len(payloads))]
    table = pa.table(
        {"page_id": range(20, 20 - len(payloads), -1), "url": urls, "html": payloads}
    )
    folder = write_exports(tmp_path, pages=table)
    assert_tables_equal(
        run_warc_round_trip(spark, folder),
        run_reference_query("archived_pages", folder),
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic page whose body mimics a record boundary and whose URL mimics a header.
    boundary_text = "\r\n\r\nWARC/1.1\r\n" * 10
    long_text = random_text(0, 400_000)
    rows = [
        (1, "http://a/é \r\nPage-ID: 9", boundary_text),
        (None, None, boundary_text),
        (2, "", None),
    ]
    rows += [(3, "http://b", long_text)] * 2 + [(4, "http://c", "small")] * 2
    write_warc(
        make_pages(spark, rows).selectExpr("*", "0 AS payload", "1 AS key"),
        str(tmp_path),
    )
    records = resolve_revisits(read_warc(spark, str(tmp_path)), "payload")
    assert_rows_equal(
        records.selectExpr(
            "page_id", "url", "record_type", "refers_to", "string(payload)"
        ),
        [
            (
                1,
                "http://a/%C3%A9%20%0D%0APage-ID:%209",
                "response",
                None,
                boundary_text,
            ),
            (None, "urn:page:unknown", "revisit", 1, boundary_text),
            (2, "urn:page:2", "response", None, ""),
            (3, "http://b", "response", None, long_text),
            (3, "http://b", "revisit", 3, long_text),
            *[(4, "http://c", "response", None, "small")] * 2,
        ],
    )
    assert records.select("record_id").distinct().count() == len(rows)


def test_files_are_sorted_size_limited_deterministic_and_listed_in_manifest(
    spark, tmp_path
):
    manifest = write_warc(make_pages(spark, PAGES), str(tmp_path / "one"), SMALL_LAYOUT)
    write_warc(
        make_pages(spark, PAGES[::-1]).repartition(3),
        str(tmp_path / "two"),
        SMALL_LAYOUT,
    )

    files = read_files(tmp_path / "one")
    assert files == read_files(tmp_path / "two")
    expected_entries = [
        (name, len(data), sha256(data).hexdigest()) for name, data in files.items()
    ]
    assert_rows_equal(manifest.select("file", "bytes", "sha256"), expected_entries)
    lines = gzip.decompress(b"".join(files.values())).decode().split("\r\n")
    urls = [line.split()[1] for line in lines if line.startswith("WARC-Target-URI:")]
    assert urls == sorted(url for _, url, _ in PAGES)
    sizes_by_shard = defaultdict(list)
    for row in collect_records(manifest.orderBy("file")):
        sizes_by_shard[row["shard"]].append(row["bytes"])
    assert len(sizes_by_shard) == 4 < len(files)
    assert all(
        max(sizes) <= 6000 and min(sizes[:-1]) > 4500
        for sizes in sizes_by_shard.values()
    )


def test_skewed_url_is_distributed_across_shards(spark, tmp_path):
    rows = [(i, "http://example.org/hot", "same " * 50) for i in range(2000)]
    manifest = write_warc(
        make_pages(spark, rows), str(tmp_path), ArchiveLayout(fewest_shards=4)
    )
    assert max(row["records"] for row in collect_records(manifest)) < 900


def test_archive_requires_manifest_and_is_not_overwritten_once_committed(
    spark, tmp_path
):
    # Simulate partial output from a write attempt that lost its executor.
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(b"older")
    (tmp_path / "pages-00099-00000.warc.gz").write_bytes(b"unlisted")
    with pytest.raises(MissingInputError):
        read_warc(spark, str(tmp_path))
    write_warc(make_pages(spark, PAGES), str(tmp_path), SMALL_LAYOUT)
    assert read_warc(spark, str(tmp_path)).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_warc(make_pages(spark, PAGES), str(tmp_path), SMALL_LAYOUT)


@pytest.mark.parametrize(
    ("kept", "complaint"), [(True, "is damaged"), (False, "manifest lists 1")]
)
def test_read_fails_on_corrupt_file(spark, tmp_path, kept, complaint):
    write_warc(make_pages(spark, [(1, "http://a", "some words")]), str(tmp_path))
    ((name, data),) = read_files(tmp_path).items()
    # Simulate corruption by changing one character or dropping the record.
    corrupted = gzip.decompress(data).replace(b"words", b"wards") * kept
    (tmp_path / name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match=complaint):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(make_pages(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
