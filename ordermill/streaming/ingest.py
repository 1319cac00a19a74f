"""Exactly-once ingestion of order item CSV files as they land on the drive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from ordermill.entities import ORDER_ITEMS
from ordermill.jobs.common import Job, log_file_problems
from ordermill.plans.sold_units import sum_money
from ordermill.sinks.batches import AppendTable
from ordermill.sources import csv_records
from ordermill.sources.drive import read_drive
from ordermill.storage import materialize
from ordermill.streaming.runner import run_stream


class LandedOrderItems:
    """The typed rows of the files loaded so far, and the ``quarantine`` of their rejected lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        row_schema = f"file_name string, {ORDER_ITEMS.required_ddl}"
        quarantine_schema = (
            "file_name string, line_no bigint, invalid_columns string, line string"
        )
        self._rows = AppendTable(spark, f"{folder}/rows", row_schema)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", quarantine_schema)

    def apply(self, batch_id: int, files: DataFrame) -> None:
        """Load a batch of files with checked headers, logging and skipping unusable ones."""
        parsed = csv_records.parse_files(files, ORDER_ITEMS, ORDER_ITEMS.required)
        line_if_rejected = when(isnotnull("invalid_columns"), col("line"))
        parsed = materialize(
            parsed.withColumn("line", line_if_rejected).drop("text"), "records"
        )
        log_file_problems(parsed, "unusable")
        self.quarantine.write(batch_id, csv_records.rejected_records(parsed))
        self._rows.write(batch_id, csv_records.select_valid_records(parsed))

    def read(self) -> DataFrame:
        """Return the stored rows, each with its source file name."""
        return self._rows.read()

    def per_file(self) -> DataFrame:
        """Summarize the loaded and rejected rows for each file."""
        records = self.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return records.groupBy("file_name").agg(
            count_if(isnull("line_no")).alias("loaded_rows"),
            count("line_no").alias("rejected_rows"),
            sum_money("sale_price").alias("loaded_amount"),
            F.max("created_at").alias("last_created_at"),
        )


def stream_landing_ingest(job: Job) -> LandedOrderItems:
    """Load the drive's order item files that have not been loaded yet."""
    drive = job.settings.required("drive")
    folder = job.state_path("streams/landed_order_items")
    table = LandedOrderItems(job.spark, folder)

    def apply_batch(batch_id: int, entries: DataFrame) -> None:
        files = csv_records.read_entity_files(
            entries, drive, [ORDER_ITEMS], numbered=True
        )
        table.apply(batch_id, files)

    run_stream(
        job, read_drive(job.spark, drive, job.settings.pace), folder, apply_batch
    )
    return table


def run_stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the drive listing in ``folder`` as a stream and return per-file load statistics."""
    return stream_landing_ingest(Job.trial(spark, folder)).per_file()
