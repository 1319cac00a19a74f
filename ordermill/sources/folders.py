"""List the files directly in a folder, read their first lines, and read their content in splits.

Spark's file readers skip empty files and names starting with ``_`` or ``.``, read ``key=value``
subfolders as partitions instead of the top-level files, and provide no line numbers. None of this
is acceptable when auditing landed files, so this module lists the folder itself and has Spark tasks
read their assigned byte ranges directly.
"""

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    sequence,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from ordermill.errors import MissingInputError
from ordermill.storage import arrow_uri

# Pickle the readers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 4 * 2**20

# Bounds on the target input size per task. Below the minimum, a task is not worth its overhead.
_LEAST_TASK_BYTES = 2**19
_MAX_TASK_BYTES = 2**27
_SPLITS_PER_TASK = 4
_LINE_SEARCH_BYTES = 2**14

_SPLIT_COLUMNS = ["file_name", "size_bytes", "piece_no"]
_KINDS = {FileType.File: "file", FileType.Directory: "folder"}
_LISTING_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "kind": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_folder(spark: SparkSession, location: str) -> DataFrame:
    """List a folder's direct children, or a single file.

    Returns the columns ``name``, ``kind``, ``size_bytes`` and ``modified_at``.
    """
    file_system, path = FileSystem.from_uri(arrow_uri(spark, location))
    path_info = file_system.get_file_info(path)
    if path_info.type == FileType.NotFound:
        raise MissingInputError(f"nothing found at {location}")
    children = (
        [path_info]
        if path_info.is_file
        else file_system.get_file_info(FileSelector(path))
    )
    rows = [
        dict(
            zip(
                _LISTING_SCHEMA.names,
                (child.base_name, _KINDS[child.type], child.size, child.mtime),
            )
        )
        for child in children
        if child.type in _KINDS
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _LISTING_SCHEMA))


def first_line(spark: SparkSession, folder: str) -> Column:
    """Return the first line of each ``file_name`` in ``folder``; null if the file is unreadable."""
    uri = arrow_uri(spark, folder)
    read_udf = arrow_udf(lambda names: _read_first_lines(uri, names), "binary")
    # Nondeterministic because it reads files. This also stops Spark re-evaluating it in filters.
    return read_udf.asNondeterministic()("file_name").cast("string")


def read_splits(
    files: DataFrame, folder: str, total_bytes: int, numbered: bool = False
) -> DataFrame:
    """Divide files, given by ``file_name`` and ``size_bytes``, into splits read in parallel.

    Adds ``piece_no`` (the split index) and ``content``. Splits contain whole lines; all but the
    first start with the previous line's line feed. A file with a null size has one split with null
    content. If ``numbered`` is true, an extra pass over the multi-split files adds
    ``lines_before``, the number of line feeds in the preceding splits.
    """
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    task_bytes = min(max(total_bytes // cores, _LEAST_TASK_BYTES), _MAX_TASK_BYTES)
    piece_bytes = min(PIECE_BYTES, task_bytes // _SPLITS_PER_TASK)
    add_content = partial(_with_content, arrow_uri(spark, folder), piece_bytes)

    def read_content(df: DataFrame) -> DataFrame:
        schema = StructType([*df.schema, StructField("content", BinaryType())])
        repartitioned = df.repartition(max(total_bytes // task_bytes, 1))
        return repartitioned.mapInArrow(add_content, schema).withColumn(
            "content", expr("string(content)")
        )

    last_split_no = greatest(ceil(col("size_bytes") / piece_bytes) - 1, lit(0))
    splits = files.withColumn("piece_no", explode(sequence(lit(0), last_split_no)))
    if numbered:
        non_final_splits = splits.select(*_SPLIT_COLUMNS).filter(
            col("piece_no") < last_split_no
        )
        line_feeds = regexp_count("content", lit("\n")).alias("line_feeds")
        running_total = F.sum("line_feeds").over(
            Window.partitionBy("file_name").orderBy("piece_no")
        )
        line_offsets = (
            read_content(non_final_splits)
            .select("file_name", (col("piece_no") + 1).alias("piece_no"), line_feeds)
            .select("file_name", "piece_no", running_total.alias("lines_before"))
        )
        splits = splits.join(line_offsets, ["file_name", "piece_no"], "left").fillna(
            0, "lines_before"
        )
    return read_content(splits)


def _read_first_lines(uri: str, names: pa.Array) -> pa.Array:
    file_system, folder = FileSystem.from_uri(uri)

    def read_first_line(name: str) -> bytes | None:
        try:
            with file_system.open_input_file(f"{folder}/{name}") as file:
                return _read_rest_of_line(file)
        except OSError:
            return None

    return pa.array(map(read_first_line, names.to_pylist()), pa.binary())


def _with_content(
    uri: str, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)

    def read_split(
        file_name: str, size_bytes: int | None, piece_no: int
    ) -> bytes | None:
        if size_bytes is None:
            return None
        with file_system.open_input_file(f"{folder}/{file_name}") as file:
            if file.size() != size_bytes:
                raise OSError(f"{file_name} has changed since it was listed")
            file.seek(piece_no * piece_bytes)
            data = file.read(piece_bytes)
            start = data.find(b"\n") if piece_no else 0
            return data[start:] + _read_rest_of_line(file) if start >= 0 else b""

    for batch in batches:
        splits = batch.select(_SPLIT_COLUMNS).to_pylist()
        for i, split in enumerate(splits):
            content = pa.array([read_split(**split)], pa.binary())
            yield batch.slice(i, 1).append_column("content", content)


def _read_rest_of_line(file: pa.NativeFile) -> bytes:
    """Read from the current position up to, but not including, the next line feed."""
    parts = []
    while block := file.read(_LINE_SEARCH_BYTES):
        part, line_feed, _ = block.partition(b"\n")
        parts.append(part)
        if line_feed:
            break
    return b"".join(parts)
