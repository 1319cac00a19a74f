"""Shared job utilities for reading inputs, publishing tables and tracking run outcomes."""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from enum import StrEnum
from itertools import product
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    substring_index,
    to_json,
    xxhash64,
)

from ordermill.entities import get_entity
from ordermill.errors import IncompleteRunError, MissingInputError, SettingsError
from ordermill.settings import Catalog, Drive, Lake, Settings, Source, build_sources
from ordermill.sinks.warehouse import Warehouse, open_quarantine, open_warehouse
from ordermill.sources.csv_folder import (
    ColumnSelection,
    CsvExport,
    CsvFiles,
    find_files,
)
from ordermill.sources.tables import read_table
from ordermill.storage import is_within_folder, new_scratch_path

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
PARALLEL_TABLES = 4
FILE_ID = "_file_id"


class TableStatus(StrEnum):
    """Status of a table after a run."""

    WRITTEN = "written"
    KEPT = "kept"
    MISSING_INPUT = "missing_input"
    FAILED = "failed"


@dataclass(frozen=True)
class TableOutcome:
    """Result of processing one table in a run."""

    table: str
    status: TableStatus
    error: Exception | None = None


class Job:
    """Job context: the Spark session, settings, and configured warehouse and quarantine."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.warehouse: Warehouse = open_warehouse(spark, settings)
        self.quarantine: Warehouse = open_quarantine(spark, settings)

    @classmethod
    def trial(cls, spark: SparkSession, folder: str, **settings: object) -> Self:
        """Create a job that reads Parquet exports and writes only to a new scratch folder."""
        root = new_scratch_path(spark, "trial")
        defaults = {
            "warehouse": Lake(f"{root}/warehouse", "SHOP"),
            "state_folder": f"{root}/state",
            "outgoing_folder": f"{root}/outgoing",
            "archive_folder": f"{root}/archive",
            "sources": build_sources(Source("parquet", folder)),
            "drive": Drive.listed_in(folder, f"{root}/source"),
        }
        return cls(spark, Settings(**defaults | settings))

    def state_path(self, name: str) -> str:
        """Return the path where the named job persists state between runs."""
        return f"{self.settings.state_folder}/{name}"

    def check_sources_survive(
        self, names: Iterable[str], tables: Sequence[str], warehouse: Lake | None = None
    ) -> None:
        """Check that each export has a source that overwriting ``tables`` would not delete."""
        warehouse = warehouse or self.settings.warehouse
        for source, table in product(map(self.settings.source, names), tables):
            if source.format == "table":
                source_parts = source.location.lower().split(".")[-2:]
                target_parts = [warehouse.schema.lower(), table.lower()]
                overwrites_source = (
                    isinstance(warehouse, Catalog) and source_parts == target_parts
                )
            else:
                overwrites_source = isinstance(warehouse, Lake) and is_within_folder(
                    self.spark, source.location, f"{warehouse.schema_folder}/{table}"
                )
            if overwrites_source:
                raise SettingsError(
                    f"replacing {table} would delete the source {source.location}"
                )

    def read(
        self, name: str, columns: ColumnSelection = ColumnSelection.DECLARED
    ) -> DataFrame:
        """Read an export from its configured source, applying its declared types.

        ``columns`` only applies to CSV sources; Spark handles column pruning for tables.
        """
        source = self.settings.source(name)
        if source.format == "csv":
            return self._read_csv(name, columns).typed_rows()
        return read_table(self.spark, source, get_entity(name))

    def read_raw(self, name: str) -> DataFrame:
        """Read an export, keeping all rows, columns and values; see :meth:`CsvExport.raw_rows`."""
        if self.settings.source(name).format == "csv":
            return self.csv_files(name, ColumnSelection.ALL).export().raw_rows()
        return self.read(name)

    def read_with_file_ids(self, name: str) -> DataFrame:
        """Like :meth:`read`, but add ``FILE_ID`` to identify each row's source file and version.

        A catalog table is treated as a single immutable file.
        """
        source_format = self.settings.source(name).format
        if source_format == "csv":
            export = self._read_csv(name, ColumnSelection.DECLARED)
            return export.typed_rows(col("file_id").alias(FILE_ID))
        metadata = (
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        )
        file_id = lit(0) if source_format == "table" else xxhash64(*metadata)
        return self.read(name).withColumn(FILE_ID, file_id)

    def read_all(
        self, names: Sequence[str], columns: ColumnSelection = ColumnSelection.DECLARED
    ) -> list[DataFrame]:
        """Read several exports in parallel, validating all their source settings first."""
        for name in names:
            self.settings.source(name)
        return self.in_parallel(lambda name: self.read(name, columns), names)

    def csv_files(self, name: str, columns: ColumnSelection) -> CsvFiles:
        """Return the usable files of a CSV export and log the unusable ones."""
        source = self.settings.source(name)
        entity = get_entity(name)
        files, folder = find_files(self.spark, source, entity)
        unusable = log_file_problems(files, "unusable")
        if unusable and not source.skip_unusable:
            raise MissingInputError(
                f"{unusable} files of {name} lack or repeat a needed column"
            )
        return CsvFiles.among(files, folder, entity, columns)

    def screen(self, export: CsvExport) -> CsvExport:
        """Quarantine an export's rejected records and return the export."""
        self.set_aside(
            rejected_records_table(export.entity.name), export.rejected_records()
        )
        return export

    def publish(
        self, table: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Overwrite and return a warehouse table, logging its schema and a sorted preview."""
        stored_df = self.warehouse.replace(table, df, self.settings.batch_size(table))
        if log.isEnabledFor(logging.INFO):
            log.info(
                "stored %s (%s)\n%s",
                table,
                stored_df.schema.toDDL(),
                _format_preview(stored_df, order_by),
            )
        return stored_df

    def set_aside(self, table: str, rejected_df: DataFrame) -> DataFrame:
        """Overwrite and return a quarantine table, logging its row count if non-empty."""
        stored_df = self.quarantine.replace(table, rejected_df)
        if count := stored_df.count():
            log.warning(
                "%d rows quarantined in %s/%s", count, self.quarantine.address, table
            )
        return stored_df

    def in_parallel[T, R](self, func: Callable[[T], R], items: Sequence[T]) -> list[R]:
        """Process independent tables concurrently so small tables do not leave executors idle."""
        with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
            futures = [
                pool.submit(
                    copy_context().run,
                    inheritable_thread_target(self.spark)(func),
                    item,
                )
                for item in items
            ]
        return [future.result() for future in futures]

    def _read_csv(self, name: str, columns: ColumnSelection) -> CsvExport:
        return self.screen(self.csv_files(name, columns).export())


def _format_preview(df: DataFrame, order_by: Sequence[Column | str]) -> str:
    preview_df = (df.orderBy(*order_by) if order_by else df).limit(PREVIEW_ROWS)
    as_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return "\n".join(line for (line,) in preview_df.select(as_json).collect())


def rejected_records_table(name: str) -> str:
    """Return the quarantine table name for an export's rejected CSV records."""
    return f"{name}_records"


def log_file_problems(files: DataFrame, reason_col: str) -> int:
    """Log file counts for each problem type in ``reason_col`` and return the total."""
    by_reason = files.filter(isnotnull(reason_col)).groupBy(
        substring_index(reason_col, ":", 1)
    )
    summaries = by_reason.agg(
        F.count("*"), F.min(struct("file_name", reason_col))
    ).collect()
    for _, count, (file_name, reason) in summaries:
        log.warning("%d files left out, such as %s (%s)", count, file_name, reason)
    return sum(count for _, count, _ in summaries)


def try_store_table(table: str, write_table: Callable[[], TableStatus]) -> TableOutcome:
    """Write one table, recording any failure so the run can continue with the other tables."""
    try:
        return TableOutcome(table, write_table())
    except MissingInputError as error:
        log.error("skipped %s: %s", table, error)
        return TableOutcome(table, TableStatus.MISSING_INPUT, error)
    except Exception as error:
        log.exception("could not store %s", table)
        return TableOutcome(table, TableStatus.FAILED, error)


def require_complete_run(outcomes: list[TableOutcome]) -> list[TableOutcome]:
    """Return the outcomes, or raise :class:`IncompleteRunError` if any table had an error."""
    if failures := [outcome for outcome in outcomes if outcome.error]:
        summary = ", ".join(
            f"{outcome.table} ({outcome.status})" for outcome in failures
        )
        raise IncompleteRunError(f"not stored: {summary}", outcomes) from failures[
            0
        ].error
    return outcomes
