"""Warehouse backed by Parquet folders on shared storage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.settings import BATCH_SIZE, Lake, check_identifier
from ordermill.storage import glob, replacing

# Spark writes this file last, so its absence indicates an incomplete write.
SUCCESS_MARKER = "_SUCCESS"


def write_marked(frame: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write Parquet with a success marker regardless of cluster defaults, and return the table."""
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(path, mode)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class LakeWarehouse:
    """See :class:`~ordermill.sinks.warehouse.Warehouse`. Batch sizes and SQL types are ignored."""

    def __init__(self, spark: SparkSession, lake: Lake) -> None:
        self._spark = spark
        self.address = lake.schema_folder

    def replace(
        self, table: str, rows: DataFrame, batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        with replacing(self._spark, self._path(table)) as staging:
            staged_df = write_marked(rows, staging, "error")
        return self._spark.read.schema(staged_df.schema).parquet(self._path(table))

    def append(
        self,
        table: str,
        rows: DataFrame,
        sql_types: Mapping[str, str],
        batch_size: int = BATCH_SIZE,
    ) -> None:
        write_marked(rows, self._path(table), "append")

    def read(self, table: str) -> DataFrame:
        return self._spark.read.parquet(self._path(table))

    def row_count(self, table: str) -> int | None:
        if not glob(self._spark, self._path(table), SUCCESS_MARKER):
            return None
        return self.read(table).count()

    def _path(self, table: str) -> str:
        return f"{self.address}/{check_identifier(table, 'a table name')}"
