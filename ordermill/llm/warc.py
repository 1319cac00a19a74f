"""Read and write web pages as sharded, byte-for-byte reproducible WARC archives.

Pages are range-partitioned and sorted by URL, and one task writes each shard as files of bounded
compressed size. Each file is written under a temporary name and renamed once complete. Writes are
idempotent: a retried task produces the same bytes and file names, so executor loss is safe. The
manifest commits the archive, and readers open only the files it lists.
"""

import gzip
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from ordermill.errors import MissingInputError
from ordermill.llm.frames import read_corpus
from ordermill.llm.tasks import map_partition_rows, apply_row_udf, utf8
from ordermill.llm.warc_records import (
    Capture,
    read_records,
    build_response_record,
    build_revisit_record,
)
from ordermill.operators.joins import materialize_and_broadcast_if_small
from ordermill.storage import (
    arrow_uri,
    is_file,
    make_folder,
    materialize,
    new_scratch_path,
)

MANIFEST_SCHEMA = "file string, shard int, records bigint, bytes bigint, sha256 string, first_url string"
RECORD_SCHEMA = """file string, record_id string, record_type string, refers_to_record string,
    page_id bigint, url string, payload binary"""

# Number of keys sampled per shard, and length of the URL prefix used for range partitioning.
_SAMPLES_PER_SHARD = 16
_RANGE_KEY_PREFIX_LENGTH = 100


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive sharding and metadata settings. The same pages and layout give identical files.

    Each shard targets ``shard_bytes`` of payload, with the shard count clamped between
    ``fewest_shards`` and ``most_shards``. A file holds at most ``file_bytes`` compressed, or a
    single oversized record. Identical payloads of at least ``revisit_bytes`` are deduplicated.
    Pages have no timestamp, so every record uses ``date``.
    """

    shard_bytes: int = 4 * 2**30
    fewest_shards: int = 16
    most_shards: int = 50_000
    file_bytes: int = 10**9
    revisit_bytes: int = 100
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, archive_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    The payload is the UTF-8 HTML, or empty for null. Among duplicate payloads that meet the size
    threshold, the smallest id (nulls last) gets a response record and the rest get revisit records.
    Duplicate rows each get a record, a missing URL becomes ``urn:page:<id>``, and other columns are
    ignored. Each record is a separate gzip member. Empty input produces an empty manifest.

    Raises ``FileExistsError`` if a committed archive already exists. Safe to retry after a failure.
    """
    spark = pages.sparkSession
    if _has_success_marker(spark, archive_dir):
        raise FileExistsError(f"{archive_dir} holds an archive already")
    url = make_valid_utf8(col("url").cast("string"))
    captures = pages.select(col("page_id").cast("bigint"), url, utf8("html"))
    captures = captures.toDF("page_id", "url", "payload").withColumns(
        {
            "digest": sha2("payload", 256),
            "size": octet_length("payload"),
            "key": _range_key(),
        }
    )
    index = materialize(captures.drop("payload"), "captures")
    bounds = _shard_bounds(index, layout)

    originals = (
        index.filter(col("size") >= layout.revisit_bytes)
        .groupBy("digest")
        .agg(F.min(_dedup_order()).alias("original"), count("*").alias("count"))
        .filter(col("count") > 1)
        .drop("count")
    )
    needs_payload = isnull("original") | (col("original") == _dedup_order())
    records = captures.join(
        materialize_and_broadcast_if_small(originals, "originals"), "digest", "left"
    ).withColumns(
        {
            "shard": apply_row_udf(partial(bisect_right, bounds), "int", col("key")),
            "payload": when(needs_payload, col("payload")),
        }
    )
    sorted_records = (
        records.repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("key", "url", "page_id", "digest")
        .select("shard", "page_id", "url", "digest", "size", "original", "payload")
    )
    make_folder(spark, archive_dir)
    files = map_partition_rows(
        sorted_records,
        partial(_write_shards, arrow_uri(spark, archive_dir), layout),
        MANIFEST_SCHEMA,
    )
    write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
    files.write.options(**write_options).json(f"{archive_dir}/manifest", mode="append")
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a committed archive's manifest as ``MANIFEST_SCHEMA`` rows, one per file."""
    if not _has_success_marker(spark, archive_dir):
        raise MissingInputError(f"no finished archive at {archive_dir}")
    # Deduplicate, since an attempt that failed mid-commit may have listed some of the same files.
    return spark.read.json(
        f"{archive_dir}/manifest", MANIFEST_SCHEMA, mode="FAILFAST"
    ).distinct()


def read_warc(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's records as ``RECORD_SCHEMA`` rows. Each file is streamed by one task.

    The read fails on a digest mismatch or if a file's record count differs from the manifest.
    """
    files = read_manifest(spark, archive_dir).select("file", "records")
    repartitioned = files.repartition(max(files.count(), 1))
    return map_partition_rows(
        repartitioned,
        partial(_read_files, arrow_uri(spark, archive_dir)),
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id becomes ``refers_to``."""
    responses = records.filter(col("record_type") == "response").select(
        col("record_id").alias("holder"), col("page_id").alias("refers_to"), *columns
    )
    revisits = records.filter(col("record_type") == "revisit").drop(*columns)
    resolved = revisits.join(
        responses, col("refers_to_record") == col("holder"), "left"
    )
    non_revisits = records.filter(col("record_type") != "revisit")
    return non_revisits.unionByName(resolved.drop("holder"), allowMissingColumns=True)


def run_warc_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive all pages to shared scratch storage, read them back and summarize each record."""
    archive_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus(spark, input_dir, "pages"), archive_dir)
    summaries = read_warc(spark, archive_dir).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    )
    materialized = materialize(summaries, "records")
    resolved = resolve_revisits(materialized, "payload_bytes", "payload_digest")
    return resolved.drop("record_id", "refers_to_record")


def _has_success_marker(spark: SparkSession, archive_dir: str) -> bool:
    return is_file(spark, f"{archive_dir}/manifest/_SUCCESS")


def _dedup_order() -> Column:
    return struct(isnull("page_id").alias("unnamed"), "page_id", "url")


def _range_key() -> Column:
    """Build a short partition key in URL order. The id suffix spreads a hot URL across shards."""
    url_prefix = substring("url", 1, _RANGE_KEY_PREFIX_LENGTH)
    return concat_ws(" ", url_prefix, lpad(F.hex("page_id"), 16, "0"))


def _shard_bounds(index: DataFrame, layout: ArchiveLayout) -> list[str]:
    """Return the lower-bound key of every shard after the first.

    Spark's range partitioner resamples on every run. Here keys are sampled by hash, with
    probability proportional to their size in bytes, so the bounds are deterministic.
    """
    weight = col("size") + length("key") + 1
    total_bytes = index.agg(F.sum(weight)).first()[0] or 0
    num_shards = min(
        max(-(-total_bytes // layout.shard_bytes), layout.fewest_shards),
        layout.most_shards,
    )
    stride = max(total_bytes // (num_shards * _SAMPLES_PER_SHARD), 1)
    is_sampled = pmod(xxhash64("key"), lit(stride)) < weight
    sampled = index.filter(is_sampled).select("key").distinct()
    keys = sorted(key for (key,) in sampled.collect())
    return sorted(
        {
            keys[len(keys) * shard // num_shards]
            for shard in range(1, num_shards)
            if keys
        }
    )


def _write_shards(
    uri: str, layout: ArchiveLayout, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Write sorted rows to WARC files and yield one manifest row per file."""
    file_system, archive_dir = FileSystem.from_uri(uri)
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        members = _gzip_members((row[1:] for row in shard_rows), layout)
        for file_index, file_members in groupby(members, itemgetter(0)):
            file_name = f"pages-{shard:05}-{file_index:05}.warc.gz"
            yield file_name, shard, *_commit_file(
                file_system, archive_dir, file_name, file_members
            )


def _gzip_members(
    rows: Iterator[tuple], layout: ArchiveLayout
) -> Iterator[tuple[int, str, bytes]]:
    """Yield the file index, URL and gzip-compressed record for each row."""
    file_index, file_size = 0, 0
    for (page_id, url, digest), copies in groupby(rows, itemgetter(0, 1, 2)):
        for copy_index, (*_, size, original_ref, payload) in enumerate(copies):
            page = Capture(page_id, url, digest, copy_index)
            original = (
                Capture(original_ref["page_id"], original_ref["url"], digest)
                if original_ref
                else page
            )
            if original == page:
                record = build_response_record(page, layout.date, payload)
            else:
                record = build_revisit_record(page, layout.date, size, original)
            member = zlib.compress(record, layout.compression_level, wbits=31)
            if file_size and file_size + len(member) > layout.file_bytes:
                file_index, file_size = file_index + 1, 0
            file_size += len(member)
            yield file_index, url, member


def _commit_file(
    file_system: FileSystem,
    archive_dir: str,
    file_name: str,
    members: Iterator[tuple[int, str, bytes]],
) -> tuple[int, int, str, str | None]:
    """Commit gzip members as one file and return its record count, size, SHA-256 and first URL."""
    temp_path = f"{archive_dir}/.{file_name}.{uuid4().hex}.open"
    num_records = 0
    size = 0
    digest = sha256()
    first_url = None
    try:
        with file_system.open_output_stream(
            temp_path, None, buffer_size=2**20
        ) as stream:
            for _, url, member in members:
                num_records, first_url = num_records + 1, first_url or url
                size += stream.write(member)
                digest.update(member)
        file_system.move(temp_path, f"{archive_dir}/{file_name}")
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    return num_records, size, digest.hexdigest(), first_url


def _read_files(uri: str, files: Iterator[tuple[str, int]]) -> Iterator[tuple]:
    file_system, archive_dir = FileSystem.from_uri(uri)
    for file_name, expected_count in files:
        actual_count = 0
        compressed = file_system.open_input_stream(
            f"{archive_dir}/{file_name}", compression=None
        )
        with compressed, gzip.open(compressed) as stream:
            for actual_count, (headers, payload) in enumerate(read_records(stream), 1):
                header_values = map(
                    headers.get, ("warc-record-id", "warc-type", "warc-refers-to")
                )
                page_id = int(headers["page-id"]) if "page-id" in headers else None
                yield file_name, *header_values, page_id, headers.get(
                    "warc-target-uri"
                ), payload
        if actual_count != expected_count:
            raise ValueError(
                f"{file_name} has {actual_count} records, but the manifest lists {expected_count}"
            )
