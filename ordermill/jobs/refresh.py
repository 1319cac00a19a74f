"""End-to-end warehouse refresh: fetch, raw tables, most sold products and order summary.

A ledger records the input files of each completed table, so a rerun rebuilds only incomplete
tables and those whose files or settings changed. Only new or modified files are copied and
parsed.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnull, lit

from ordermill.entities import get_entity
from ordermill.errors import IncompleteRunError, MissingInputError
from ordermill.jobs.common import (
    Job,
    TableOutcome,
    TableStatus,
    try_store_table,
    require_complete_run,
    rejected_records_table,
)
from ordermill.jobs.landing import fetch_entity_files
from ordermill.jobs.marts import MOST_SOLD_PRODUCTS, ORDER_SUMMARY, Mart, publish_mart
from ordermill.jobs.raw_load import copy_export
from ordermill.plans.sold_units import sum_money
from ordermill.settings import Route
from ordermill.sinks.lake import write_marked
from ordermill.sinks.parsed_files import parse_new_files
from ordermill.sources.csv_folder import ColumnSelection, CsvExport, CsvFiles
from ordermill.storage import read_text_file, scratch_scope, write_text_file

log = logging.getLogger(__name__)

MARTS = (MOST_SOLD_PRODUCTS, ORDER_SUMMARY)

# The column summed as a control total to verify each table's completeness.
CONTROL_COLUMNS = {
    "ORDER_ITEMS": "sale_price",
    MOST_SOLD_PRODUCTS.table: "total_quantity_sold",
    ORDER_SUMMARY.table: "total_amount",
}


def refresh_warehouse(job: Job) -> list[TableOutcome]:
    """Fetch the drive's files, then refresh the raw tables and both marts.

    Tables with unchanged inputs are skipped. If any table is left incomplete, the run fails
    after the remaining tables have been processed.
    """
    with scratch_scope(job.spark):
        run = _RefreshRun(job, fetch_entity_files(job))
        outcomes = job.in_parallel(run.raw_table, job.settings.routes)
        return require_complete_run(outcomes + [run.mart(mart) for mart in MARTS])


def refresh_available(job: Job) -> list[TableOutcome]:
    """Run :func:`refresh_warehouse` without treating missing inputs as failures."""
    try:
        return refresh_warehouse(job)
    except IncompleteRunError as error:
        if any(outcome.status is TableStatus.FAILED for outcome in error.outcomes):
            raise
        return error.outcomes


def control_totals(job: Job, tables: Sequence[str]) -> DataFrame:
    """Return the row count, rejected record count and control total for each given table."""
    null_col = lit(None)

    def tag_rows(
        df: DataFrame, name: Column, is_stored: bool | None, control: Column
    ) -> DataFrame:
        return df.select(
            name.alias("table_name"),
            lit(is_stored).cast("boolean").alias("stored"),
            control.cast("decimal(38,2)").alias("control"),
        )

    # Placeholder rows, counted as neither stored nor rejected, keep empty tables in the result.
    table_names = explode(lit(list(tables)).cast("array<string>"))
    tagged_dfs = [tag_rows(job.spark.range(0, 1, 1, 1), table_names, None, null_col)]
    for table in tables:
        control = col(CONTROL_COLUMNS[table]) if table in CONTROL_COLUMNS else null_col
        tagged_dfs.append(
            tag_rows(job.warehouse.read(table), lit(table), True, control)
        )
    for route in job.settings.routes:
        if route.table in tables:
            rejected = job.quarantine.read(rejected_records_table(route.source))
            tagged_dfs.append(tag_rows(rejected, lit(route.table), False, null_col))
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("table_name")
        .agg(
            count_if("stored").alias("row_count"),
            count_if(~col("stored")).alias("rejected_count"),
            sum_money("control").alias("control_total"),
        )
    )


class _RefreshRun:
    """A single refresh over the fetched files. Each entity is parsed once, on first use."""

    def __init__(self, job: Job, files: DataFrame) -> None:
        self._job = job
        self._files_path = job.state_path(f"refresh/files/{uuid4().hex}")
        self._files = write_marked(files, self._files_path)
        # Summing the hashes gives a fixed-size fingerprint of each entity's usable files.
        digest = F.sum(col("file_id").cast("decimal(38,0)")).cast("string")
        usable_files = self._files.filter(isnull("unusable"))
        self._digests = dict(usable_files.groupBy("entity").agg(digest).collect())
        self._exports: dict[str, CsvExport] = {}
        self._parsed_whole: set[str] = set()
        self._locks = {name: Lock() for name in self._digests}

    def raw_table(self, route: Route) -> TableOutcome:
        """Refresh a raw table."""

        def write_table() -> None:
            copy_export(
                self._job,
                route,
                self._export(route.source, ColumnSelection.ALL).sound_raw_rows(),
            )

        row_limits = {route.source: route.cap}
        outcome = try_store_table(
            route.table, lambda: self._update(route.table, row_limits, write_table)
        )
        if not outcome.error:
            self._parsed_whole.add(route.source)
        return outcome

    def mart(self, mart: Mart) -> TableOutcome:
        """Refresh a mart from the source files rather than the raw tables."""

        def write_table() -> None:
            parse = partial(self._export, columns=mart.columns)
            exports = self._job.in_parallel(parse, mart.inputs)
            publish_mart(self._job, mart, [export.typed_rows() for export in exports])

        row_limits = {
            name: self._job.settings.mart_caps.get(name) for name in mart.inputs
        }
        return try_store_table(
            mart.table, lambda: self._update(mart.table, row_limits, write_table)
        )

    def _update(
        self,
        table: str,
        row_limits: Mapping[str, int | None],
        write_table: Callable[[], None],
    ) -> TableStatus:
        """Write the table from the inputs in ``row_limits`` unless its ledger entry is current."""
        if missing := [name for name in row_limits if name not in self._digests]:
            raise MissingInputError(f"no usable file of {', '.join(missing)}")
        spark = self._job.spark
        warehouse = self._job.warehouse
        ledger_path = self._job.state_path(f"refresh/ledger/{table}.json")
        inputs = {
            name: {"files": self._digests[name], "cap": limit}
            for name, limit in row_limits.items()
        }

        def get_current_state() -> dict:
            row_count = warehouse.row_count(table)
            return {"inputs": inputs, "warehouse": warehouse.address, "rows": row_count}

        recorded_state = _parse_ledger_entry(read_text_file(spark, ledger_path)).get(
            "finished"
        )
        if recorded_state and recorded_state == get_current_state():
            log.info("kept %s: its files have not changed", table)
            return TableStatus.KEPT
        write_text_file(spark, ledger_path, json.dumps({"file_list": self._files_path}))
        write_table()
        write_text_file(
            spark,
            ledger_path,
            json.dumps(
                {"file_list": self._files_path, "finished": get_current_state()}
            ),
        )
        return TableStatus.WRITTEN

    def _export(self, name: str, columns: ColumnSelection) -> CsvExport:
        """Parse and cache an export. Raw tables parse all columns first, so marts can reuse it."""
        with self._locks[name]:
            if name not in self._exports:
                columns = ColumnSelection.ALL if name in self._parsed_whole else columns
                job = self._job
                folder = self._job.settings.drive.source_folder
                files = CsvFiles.among(self._files, folder, get_entity(name), columns)
                parsed_path = job.state_path(
                    f"refresh/parsed/{name}/{columns.name.lower()}"
                )
                self._exports[name] = job.screen(parse_new_files(files, parsed_path))
        return self._exports[name]


def _parse_ledger_entry(text: str | None) -> dict:
    """Parse a ledger entry, returning an empty dict if it is missing or partially written."""
    try:
        return json.loads(text or "")
    except json.JSONDecodeError:
        return {}


def run_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh from the drive listed in ``folder`` and return successful tables' control totals."""
    job = Job.trial(spark, folder)
    successful_tables = [
        outcome.table for outcome in refresh_available(job) if not outcome.error
    ]
    return control_totals(job, successful_tables)
