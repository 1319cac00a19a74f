"""Load exports into raw warehouse tables without transformation."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.entities import ORDER_ITEMS, get_entity
from ordermill.jobs.common import (
    Job,
    TableOutcome,
    TableStatus,
    try_store_table,
    require_complete_run,
)
from ordermill.jobs.landing import FetchedJob
from ordermill.operators.ordered import sort_and_limit
from ordermill.operators.profile import profile_columns, profile_declared_types
from ordermill.settings import Route
from ordermill.sources.csv_folder import ColumnSelection

# Row limits that keep the raw tables within a 200 MB warehouse.
SMALL_RAW_ROW_LIMITS = {"inventory_items": 500_000, "order_items": 100_000}

_LANDED_PROFILE_SCHEMA = """table_name string, column_name string,
    row_count bigint, null_count bigint, invalid_count bigint, sub_cent_count bigint"""


def load_raw_tables(job: Job) -> list[TableOutcome]:
    """Overwrite each route's raw table with a copy of its export.

    If a table fails, the remaining tables are still loaded before the run fails.
    """
    routes = job.settings.routes
    job.check_sources_survive(
        [route.source for route in routes], [route.table for route in routes]
    )

    def load_table(route: Route) -> TableOutcome:
        return try_store_table(
            route.table, lambda: copy_export(job, route, job.read_raw(route.source))
        )

    return require_complete_run(job.in_parallel(load_table, routes))


def copy_landed_exports(job: Job) -> DataFrame:
    """Fetch the drive's files and copy all records from the usable ones to the raw tables.

    Exports with no usable file are reported and skipped. Returns a profile of each named column in
    the written tables: counts of rows, nulls, type violations and prices with sub-cent precision.
    """
    fetched_job, profiles = FetchedJob(job), []

    def copy_and_profile(route: Route) -> TableStatus:
        export = fetched_job.csv_files(route.source, ColumnSelection.ALL).export()
        raw_df = job.publish(route.table, _apply_row_limit(route, export.raw_rows()))
        named_columns = [
            (column, name)
            for column, name in export.raw_names().items()
            if column.is_named
        ]
        declared_types = {
            name: export.entity.columns.get(column.label)
            for column, name in named_columns
        }
        profiles.append(
            profile_declared_types(raw_df, declared_types).select(lit(route.table), "*")
        )
        return TableStatus.WRITTEN

    routes = job.settings.routes
    outcomes = job.in_parallel(
        lambda route: try_store_table(route.table, partial(copy_and_profile, route)),
        routes,
    )
    require_complete_run(
        [
            outcome
            for outcome in outcomes
            if outcome.status is not TableStatus.MISSING_INPUT
        ]
    )
    empty_df = job.spark.createDataFrame([], _LANDED_PROFILE_SCHEMA).limit(0)
    return reduce(DataFrame.union, profiles, empty_df)


def copy_export(job: Job, route: Route, export: DataFrame) -> TableStatus:
    """Overwrite a route's table with the export, applying the route's row limit if set."""
    job.publish(route.table, _apply_row_limit(route, export))
    return TableStatus.WRITTEN


def _apply_row_limit(route: Route, export: DataFrame) -> DataFrame:
    sort_columns = list(get_entity(route.source).required) or export.columns
    return sort_and_limit(export, sort_columns, route.cap)


def profile_raw_tables(job: Job) -> DataFrame:
    """Return row, null and distinct counts for every column in the raw tables."""
    profiles = [
        profile_columns(job.warehouse.read(table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in (route.table for route in job.settings.routes)
    ]
    return reduce(DataFrame.unionByName, profiles)


def run_raw_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables from the exports in ``folder`` and profile them."""
    job = Job.trial(spark, folder)
    load_raw_tables(job)
    return profile_raw_tables(job)


def run_landed_raw_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`copy_landed_exports` on the drive listed in ``folder``."""
    return copy_landed_exports(Job.trial(spark, folder))


def run_capped_order_items_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order items in ``folder``, up to the row limit for a small warehouse."""
    route = Route(
        ORDER_ITEMS.name, "ORDER_ITEMS", SMALL_RAW_ROW_LIMITS[ORDER_ITEMS.name]
    )
    job = Job.trial(spark, folder, routes=[route])
    load_raw_tables(job)
    return job.warehouse.read(route.table).select(*ORDER_ITEMS.required)
