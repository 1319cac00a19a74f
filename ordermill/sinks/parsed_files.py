"""Cache an entity's parsed records between runs to avoid reparsing unchanged files."""

from functools import reduce

from pyspark.sql import DataFrame

from ordermill.operators.joins import materialize_and_broadcast_if_small
from ordermill.sinks.lake import SUCCESS_MARKER, write_marked
from ordermill.sources.csv_folder import CsvExport, CsvFiles
from ordermill.storage import glob

# After this many runs with new files, all files are reparsed into a single part.
MOST_PARTS = 32


def parse_new_files(files: CsvFiles, folder: str) -> CsvExport:
    """Return the export for ``files``, parsing only those not yet cached in ``folder``.

    Each run adds at most one numbered part. A modified file gets a new ``file_id``, so its stale
    records are filtered out like those of a deleted file.
    """
    spark = files.usable.sparkSession
    success_markers = glob(spark, folder, f"*/files/{SUCCESS_MARKER}")
    next_id = max(
        (int(marker.split("/")[-3]) + 1 for marker in success_markers), default=0
    )
    first_id = max(next_id - 1, 0) // MOST_PARTS * MOST_PARTS
    parts, pending_files = [
        f"{folder}/{part_id}" for part_id in range(first_id, next_id)
    ], files
    if parts:
        pending_files = files.without(
            spark.read.parquet(*(f"{part}/files" for part in parts))
        )
    if pending_files.size_bytes:
        if next_id % MOST_PARTS == 0:
            parts, pending_files = [], files
        records = write_marked(pending_files.parse(), f"{folder}/{next_id}/records")
        write_marked(
            pending_files.usable.select("file_id"), f"{folder}/{next_id}/files"
        )
        if not parts:
            return files.export(records)
        parts.append(f"{folder}/{next_id}")
    current_ids = materialize_and_broadcast_if_small(
        files.usable.select("file_id"), "file-ids"
    )
    cached_df = reduce(
        _union_by_name, (spark.read.parquet(f"{part}/records") for part in parts)
    )
    return files.export(cached_df.join(current_ids, "file_id", "left_semi"))


def _union_by_name(earlier: DataFrame, later: DataFrame) -> DataFrame:
    return earlier.unionByName(later, allowMissingColumns=True)
