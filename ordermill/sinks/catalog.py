"""Warehouse backed by a Spark catalog, so other jobs can query its tables by name."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import SettingsError
from ordermill.settings import BATCH_SIZE, Catalog, check_identifier


class CatalogWarehouse:
    """See :class:`~ordermill.sinks.warehouse.Warehouse`. Batch sizes and SQL types are ignored."""

    def __init__(self, spark: SparkSession, catalog: Catalog) -> None:
        self._spark = spark
        self._format = catalog.format
        self.address = f"{catalog.catalog}.{catalog.schema}"
        try:
            spark.sql(f"DESCRIBE NAMESPACE {self.address}")
        except AnalysisException as error:
            raise SettingsError(
                f"cannot open the schema {self.address}: {error}"
            ) from error

    def replace(
        self, table: str, rows: DataFrame, batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        """Overwrite via a staging table, since Spark's overwrite drops the table before writing."""
        target = self._qualified(table)
        staging = self._qualified(f"staging_{uuid4().hex}")
        try:
            rows.write.saveAsTable(staging, self._format)
        except Exception:
            self._spark.sql(f"DROP TABLE IF EXISTS {staging}")
            raise
        self._spark.sql(f"DROP TABLE IF EXISTS {target}")
        self._spark.sql(f"ALTER TABLE {staging} RENAME TO {target.partition('.')[2]}")
        return self.read(table)

    def append(
        self,
        table: str,
        rows: DataFrame,
        sql_types: Mapping[str, str],
        batch_size: int = BATCH_SIZE,
    ) -> None:
        rows.write.saveAsTable(self._qualified(table), self._format, "append")

    def read(self, table: str) -> DataFrame:
        return self._spark.table(self._qualified(table))

    def row_count(self, table: str) -> int | None:
        if not self._spark.catalog.tableExists(self._qualified(table)):
            return None
        return self.read(table).count()

    def _qualified(self, table: str) -> str:
        return f"{self.address}.{check_identifier(table, 'a table name')}"
