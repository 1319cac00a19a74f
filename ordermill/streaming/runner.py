"""Run streams as micro-batches that are merged into stored tables by batch id.

Export rows can arrive up to a year late, and a watermark would drop them. State is therefore kept
in tables on shared storage instead of an unbounded state store. This also keeps adaptive query
execution enabled to handle skewed keys. After a restart, Spark replays the unfinished batch with
the same id, and table writes are idempotent per batch id.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.entities import ENTITIES
from ordermill.jobs.common import Job
from ordermill.sources.tables import stream_table
from ordermill.storage import scratch_scope


def stream_export(job: Job, name: str) -> DataFrame:
    """Stream an export from its configured source."""
    return stream_table(
        job.spark, job.settings.source(name), ENTITIES[name], job.settings.pace
    )


def run_stream(
    job: Job,
    stream: DataFrame,
    folder: str,
    apply_batch: Callable[[int, DataFrame], None],
) -> None:
    """Run ``apply_batch`` per micro-batch until caught up, or indefinitely at a set interval."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(job.spark):
            apply_batch(batch_id, batch_df)

    interval = job.settings.pace.interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.start(checkpointLocation=f"{folder}/offsets").awaitTermination()
