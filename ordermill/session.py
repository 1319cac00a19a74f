"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ordermill.storage import configured, stored_bytes

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads, batches and iterations repeat the same plans. These let them reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"

# On-disk input size per shuffle partition. At MAX_PARTITIONS, 100 TB is 1 GB per partition.
PARTITION_INPUT_BYTES = 64 * 2**20
MAX_PARTITIONS = 100_000
# This many narrow rows take about 100 MB in a task's hash table or sort buffer.
TASK_ROWS = 2**20


def session_builder(job_name: str) -> SparkSession.Builder:
    """Return a builder with ``SESSION_SETTINGS``; spark-submit sets master, resources and jars."""
    return SparkSession.builder.appName(f"ordermill {job_name}").config(
        map=SESSION_SETTINGS
    )


def tune_shuffle_partitions(spark: SparkSession, input_paths: Iterable[str]) -> None:
    """Scale the initial shuffle partition count up to the input size, unless the user set a count.

    AQE coalesces small partitions, but never increases the partition count of an aggregation.
    """
    if any(
        spark.conf.get(key, None) for key in (SHUFFLE_PARTITIONS, INITIAL_PARTITIONS)
    ):
        return
    num_partitions = (
        sum(stored_bytes(spark, path) for path in input_paths) // PARTITION_INPUT_BYTES
    )
    if num_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS)):
        spark.conf.set(INITIAL_PARTITIONS, min(num_partitions, MAX_PARTITIONS))


@contextmanager
def tasks_for_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Size shuffles run in this context for the given row count, at one task per ``TASK_ROWS``.

    AQE sizes tasks by compressed bytes. Narrow numeric rows are ten times larger in memory, so it
    would otherwise assign many millions of them to a single task.
    """
    num_tasks = max(
        min(rows // TASK_ROWS + 1, MAX_PARTITIONS),
        spark.sparkContext.defaultParallelism,
    )
    settings = {SHUFFLE_PARTITIONS: num_tasks, COALESCE_PARTITIONS: False}
    with configured(spark, settings if rows > TASK_ROWS else {}):
        yield


@contextmanager
def job_session(
    job_name: str, input_paths: Iterable[str] = ()
) -> Iterator[SparkSession]:
    """Yield the active session if there is one; otherwise create a session and stop it on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
    else:
        with session_builder(job_name).getOrCreate() as spark:
            tune_shuffle_partitions(spark, input_paths)
            yield spark
