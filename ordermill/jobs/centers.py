"""Initialize the distribution center table with a fixed schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length

from ordermill.jobs.common import Job
from ordermill.plans.validation import with_rejection_reasons

log = logging.getLogger(__name__)

TABLE = "DISTRIBUTION_CENTERS"
NAME_LENGTH = 100
SQL_TYPES = {
    "id": "INTEGER",
    "name": f"VARCHAR({NAME_LENGTH})",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
}


def append_centers(job: Job) -> int:
    """Create DISTRIBUTION_CENTERS with a fixed schema if needed, and append the export.

    This job is not idempotent: a rerun appends every center again. Rows that do not fit the schema
    are quarantined rather than truncated. Returns the number of inserted rows.
    """
    non_finite = [float("nan"), float("inf"), float("-inf")]
    latitude = col("latitude")
    longitude = col("longitude")
    rules = {
        "unfit_id": isnull(col("id").try_cast("int")),
        "missing_name": isnull("name"),
        "long_name": length("name") > NAME_LENGTH,
        "unfit_coordinate": latitude.isin(non_finite) | longitude.isin(non_finite),
    }
    checked_df = with_rejection_reasons(
        job.read("distribution_centers").select(*SQL_TYPES), rules
    )
    job.set_aside("distribution_centers_rows", checked_df.filter(col("reasons") != ""))
    valid_df = checked_df.filter(col("reasons") == "").drop("reasons")
    valid_df = valid_df.withColumn("id", col("id").cast("int"))
    job.warehouse.append(TABLE, valid_df, SQL_TYPES, job.settings.batch_size(TABLE))
    inserted_count = valid_df.count()
    log.info("inserted %d rows into %s", inserted_count, TABLE)
    return inserted_count


def run_distribution_centers_init(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job twice, first creating the table and then appending, and return the table."""
    job = Job.trial(spark, folder)
    append_centers(job)
    append_centers(job)
    return job.warehouse.read(TABLE)
