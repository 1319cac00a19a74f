"""Copy files from the drive to the source folder, preserving their names and exact contents.

Spark's writers generate their own file names, so tasks write through Arrow file systems instead.
"""

import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ordermill.settings import Drive
from ordermill.storage import arrow_uri, make_folder

# Serialize this module with the tasks so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Read buffer size per task for files on a mounted drive.
CHUNK_BYTES = 8 * 2**20

# Mounted files vary widely in size; running several tasks per core mitigates the skew.
_TASKS_PER_CORE = 4

_COPY_RESULT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_line": pa.binary(),
        "stored_at": pa.timestamp("us", "UTC"),
        "error": pa.string(),
    }
)


def copy_files(files: DataFrame, drive: Drive) -> DataFrame:
    """Copy the given files to the drive's source folder each time the result is evaluated.

    Each result row has ``file_name`` and ``version``. Successful copies also have ``size_bytes``,
    ``sha256``, ``stored_at`` and, for CSV files, ``first_line``; failed copies have ``error``.
    A file gets its final name only once fully written, so task retries and failures are safe.
    """
    spark = files.sparkSession
    make_folder(spark, drive.source_folder)
    if drive.format == "mounted":
        files = files.select("file_name", file_version(drive))
        files = files.repartition(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        get_chunks = partial(_mounted_chunks, arrow_uri(spark, drive.mounted_folder))
    else:
        files = files.select(
            "file_name", file_version(drive), col("content").cast("binary")
        )
        get_chunks = _listed_chunks
    target_uri = arrow_uri(spark, drive.source_folder)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_file = partial(_store_file, *FileSystem.from_uri(target_uri))
        for batch in batches:
            copy_results = map(
                write_file, batch["file_name"].to_pylist(), get_chunks(batch)
            )
            result_batch = pa.RecordBatch.from_pylist(
                list(copy_results), _COPY_RESULT_SCHEMA
            )
            yield result_batch.append_column("version", batch["version"])

    return files.mapInArrow(copy_partition, copy_result_schema())


def copy_result_schema() -> StructType:
    """Return the output schema of :func:`copy_files`."""
    return from_arrow_schema(_COPY_RESULT_SCHEMA).add("version", "long")


def file_version(drive: Drive) -> Column:
    """Return a ``version`` hash for change detection, using only metadata for mounted files."""
    if drive.format == "mounted":
        return xxhash64(lit(drive.mounted_folder), "size_bytes", "modified_at").alias(
            "version"
        )
    return xxhash64("content").alias("version")


def _listed_chunks(batch: pa.RecordBatch) -> Iterator[list[bytes] | None]:
    """Yield each file's content as a single chunk, or None if it is null in the listing."""
    return (
        [content.as_py()] if content.is_valid else None for content in batch["content"]
    )


def _mounted_chunks(
    folder_uri: str, batch: pa.RecordBatch
) -> Iterator[Iterator[bytes]]:
    """Return a lazy chunk iterator for each mounted file in the batch."""
    file_system, folder = FileSystem.from_uri(folder_uri)

    def read_chunks(name: str) -> Iterator[bytes]:
        with file_system.open_input_stream(
            f"{folder}/{name}", compression=None
        ) as stream:
            yield from iter(partial(stream.read, CHUNK_BYTES), b"")

    return map(read_chunks, batch["file_name"].to_pylist())


def _store_file(
    file_system: FileSystem, folder: str, name: str, chunks: Iterable[bytes] | None
) -> dict[str, object]:
    """Write one file and return its copy result: file metadata or an error message."""
    if chunks is None:
        return {"file_name": name, "error": "could not be downloaded"}
    if "/" in name or name in ("", ".", ".."):
        return {"file_name": name, "error": "is not a plain file name"}
    temp_path = f"{folder}/.{uuid4().hex}.part"
    digest, size, first_line = sha256(), 0, b""
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                if size == len(first_line) and name.endswith(".csv"):
                    first_line += chunk.partition(b"\n")[0]
                size += stream.write(chunk)
                digest.update(chunk)
        file_system.move(temp_path, f"{folder}/{name}")
    except (OSError, ValueError) as error:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        return {"file_name": name, "error": f"could not be copied: {error}"}
    return {
        "file_name": name,
        "size_bytes": size,
        "sha256": digest.hexdigest(),
        "first_line": first_line,
        "stored_at": file_system.get_file_info(f"{folder}/{name}").mtime,
    }
