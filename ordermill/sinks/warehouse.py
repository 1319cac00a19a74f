"""Common warehouse interface for the JDBC, catalog and Parquet backends."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ordermill.settings import Catalog, Database, Lake, Settings
from ordermill.sinks.catalog import CatalogWarehouse
from ordermill.sinks.database import DatabaseWarehouse
from ordermill.sinks.lake import LakeWarehouse


class Warehouse(Protocol):
    """Access to the tables in one schema. ``address`` uniquely identifies the warehouse."""

    address: str

    def replace(self, table: str, rows: DataFrame, batch_size: int = ...) -> DataFrame:
        """Overwrite the table and return its rows as a materialized DataFrame, cheap to reread."""

    def append(
        self,
        table: str,
        rows: DataFrame,
        sql_types: Mapping[str, str],
        batch_size: int = ...,
    ) -> None:
        """Append rows to the table, creating it with ``sql_types`` if it does not exist."""

    def read(self, table: str) -> DataFrame:
        """Return the table as a DataFrame."""

    def row_count(self, table: str) -> int | None:
        """Return the row count, or None if the table does not exist."""


def open_warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    """Open the configured warehouse backend."""
    if isinstance(settings.warehouse, Database):
        return DatabaseWarehouse(spark, settings.warehouse)
    if isinstance(settings.warehouse, Catalog):
        return CatalogWarehouse(spark, settings.warehouse)
    return LakeWarehouse(spark, settings.warehouse)


def open_quarantine(spark: SparkSession, settings: Settings) -> Warehouse:
    """Open the quarantine, which stores rejected rows as Parquet tables in the state folder."""
    return LakeWarehouse(spark, Lake(settings.state_folder, "quarantine"))
