"""Landing jobs that fetch files from the shared drive and read or quarantine their records."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from ordermill.entities import LANDED, ORDER_ITEMS, PRODUCTS, Entity, get_entity
from ordermill.functions.cells import is_invalid
from ordermill.jobs.common import Job, log_file_problems
from ordermill.operators.joins import materialize_and_broadcast_if_small
from ordermill.settings import Drive, Source
from ordermill.sinks.batches import AppendTable
from ordermill.sinks.file_copy import copy_files, file_version, copy_result_schema
from ordermill.sources import csv_records
from ordermill.sources.csv_folder import ColumnSelection, CsvFiles
from ordermill.sources.drive import read_drive, select_files
from ordermill.sources.folders import list_folder
from ordermill.storage import make_folder, materialize

log = logging.getLogger(__name__)


def fetch_files(job: Job) -> DataFrame:
    """Copy the selected drive files to the source folder, logging and skipping failures.

    A file is not copied again unless the original or its copy has changed. Returns a manifest with
    one row per selected file: ``file_name``, ``size_bytes``, ``sha256`` and ``error``, plus
    ``entity`` and ``header`` for entity CSV files.
    """
    spark = job.spark
    drive = job.settings.required("drive")
    files = select_files(read_drive(spark, drive), drive.folder, drive.prefix)
    receipts_table = AppendTable(
        spark, job.state_path("fetch/receipts"), copy_result_schema()
    )
    if receipts_table.end:
        unchanged = materialize_and_broadcast_if_small(
            _valid_receipts(receipts_table.batch(receipts_table.end - 1), files, drive),
            "receipts",
        )
        receipts = copy_files(
            files.join(unchanged, "file_name", "left_anti"), drive
        ).unionByName(unchanged)
    else:
        receipts = copy_files(files, drive)
    metadata_columns = {
        "entity": csv_records.entity_of_file(
            job.settings.landed_entities, drive.prefix
        ),
        "header": csv_records.extract_header(col("first_line").cast("string")),
    }
    manifest = receipts_table.write(receipts_table.end, receipts).withColumns(
        metadata_columns
    )
    log_file_problems(manifest, "error")
    return manifest.drop("first_line", "stored_at", "version")


def account_for_drive(job: Job) -> DataFrame:
    """Fetch files and publish DRIVE_LISTING, with one row per top-level entry in the drive folder.

    ``outcome`` is ``taken``, ``failed``, ``skipped`` (excluded by name or kind) or ``sub_folder``.
    """
    drive = job.settings.required("drive")
    outcome = when(isnull("error"), "taken").otherwise("failed")
    manifest = fetch_files(job).select(
        col("file_name").alias("name"), outcome.alias("outcome")
    )
    default_outcome = when(col("kind") == "folder", "sub_folder").otherwise("skipped")
    entries = read_drive(job.spark, drive).filter(col("folder") == drive.folder)
    listing = entries.join(manifest, "name", "left").select(
        col("name").alias("entry_name"),
        coalesce("outcome", default_outcome).alias("outcome"),
        "size_bytes",
    )
    return job.publish("DRIVE_LISTING", listing, ["entry_name"])


class FetchedJob(Job):
    """A job that fetches files on initialization and reads its exports from the usable ones.

    Stale files left in the source folder by previous fetches are ignored.
    """

    def __init__(self, job: Job) -> None:
        entities = job.settings.landed_entities
        csv_source = Source("csv", job.settings.required("drive").source_folder)
        sources = {entity.name: csv_source for entity in entities}
        super().__init__(job.spark, replace(job.settings, sources=sources))
        self.files = fetch_entity_files(job)

    def csv_files(self, name: str, columns: ColumnSelection) -> CsvFiles:
        folder = self.settings.drive.source_folder
        return CsvFiles.among(self.files, folder, get_entity(name), columns)


def fetch_entity_files(job: Job) -> DataFrame:
    """Fetch and return entity files with header checks and a ``file_id``, logging unusable ones."""
    manifest = fetch_files(job).filter(isnotnull("entity"))
    files = csv_records.check_headers(
        manifest, job.settings.landed_entities
    ).withColumns(
        {
            "unusable": coalesce("unusable", "error"),
            "file_id": xxhash64("file_name", "sha256"),
        }
    )
    log_file_problems(files, "unusable")
    return files


def landed_files(
    job: Job, entities: Sequence[Entity] = LANDED, numbered: bool = False
) -> DataFrame:
    """Read the given entities' files from the drive in chunks and validate their headers."""
    drive = job.settings.required("drive")
    return csv_records.read_entity_files(
        read_drive(job.spark, drive), drive, entities, numbered
    )


def read_landed(job: Job, entity: Entity, with_optional: bool = False) -> DataFrame:
    """Read an entity's valid records directly from the drive and log rejection counts."""
    column_types = entity.columns if with_optional else entity.required
    parsed = csv_records.parse_files(landed_files(job, [entity]), entity, column_types)
    parsed = materialize(parsed.drop("line_no", "line", "text"), entity.name)
    unusable, rejected = parsed.agg(count("unusable"), count("invalid_columns")).first()
    level = logging.WARNING if unusable or rejected else logging.INFO
    log.log(
        level,
        "%s: %d unusable files, %d rejected records",
        entity.name,
        unusable,
        rejected,
    )
    return csv_records.select_valid_records(parsed)


def quarantine_landed(job: Job) -> DataFrame:
    """Overwrite each entity's quarantine table with the drive records that have invalid cells.

    Returns one row per invalid cell, with its file, line and column.
    """

    def quarantine_entity(entity: Entity) -> DataFrame:
        files = landed_files(job, [entity], numbered=True)
        parsed = csv_records.parse_files(files, entity, entity.required)
        text, value = col("text"), col("value")
        cell_errors = [
            when(
                is_invalid(text[name], value[name]),
                struct(lit(name).alias("column_name"), text[name].alias("cell")),
            )
            for name in entity.required
        ]
        invalid_cells = array_compact(array(*cell_errors)).alias("invalid_cells")
        quarantined = job.set_aside(
            f"{entity.name}_lines", csv_records.rejected_records(parsed, invalid_cells)
        )
        entity_col = lit(entity.name).alias("entity")
        return quarantined.select(
            entity_col, "file_name", "line_no", inline("invalid_cells")
        )

    return reduce(DataFrame.unionByName, job.in_parallel(quarantine_entity, LANDED))


def _valid_receipts(receipts: DataFrame, files: DataFrame, drive: Drive) -> DataFrame:
    """Return the previous fetch's receipts whose original file and copy are both unchanged."""
    make_folder(files.sparkSession, drive.source_folder)
    copies = list_folder(files.sparkSession, drive.source_folder).drop("kind")
    copies = copies.toDF("file_name", "size_bytes", "stored_at")
    originals = files.select("file_name", file_version(drive))
    unchanged_copies = receipts.join(copies, copies.columns, "left_semi")
    return unchanged_copies.join(originals, originals.columns, "left_semi")


def run_landing_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch from the drive listed in ``folder`` and return the successfully copied files."""
    manifest = fetch_files(Job.trial(spark, folder))
    return manifest.filter(isnull("error")).select("file_name", "size_bytes", "sha256")


def run_csv_order_items_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed order items from the drive listed in ``folder``."""
    return read_landed(Job.trial(spark, folder), ORDER_ITEMS)


def run_csv_products_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union all product files from the drive listed in ``folder``."""
    return read_landed(Job.trial(spark, folder), PRODUCTS, with_optional=True)


def run_csv_reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`quarantine_landed` on the drive listed in ``folder``."""
    return quarantine_landed(Job.trial(spark, folder))
