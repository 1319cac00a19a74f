"""Helpers that run Python functions on small slices of Arrow batches to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise, starmap
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Approximate number of bytes of a batch converted to Python objects at a time.
SLICE_BYTES = 2**20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def utf8(column: str = "text") -> Column:
    """Cast a string column to UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def apply_batch_udf(
    func: Callable[..., Sequence], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF with the DDL type ``return_type``.

    ``func`` takes one list per input column and returns one value per row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type, is_new_task = to_arrow_type(spark_type), True

    def compute(*arrays: pa.Array) -> pa.Array:
        nonlocal is_new_task
        if is_new_task:
            is_new_task = False
            _release_unused_memory()
        return pa.concat_arrays(
            [pa.array(func(*chunk), arrow_type) for chunk in _iter_slices(arrays)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(compute, spark_type)(*columns)


def apply_row_udf(
    func: Callable[..., object], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to each row via :func:`apply_batch_udf`. It returns structs as tuples."""
    return apply_batch_udf(
        lambda *values: list(map(func, *values)), return_type, *columns
    )


def map_slices(
    df: DataFrame,
    func: Callable[..., Iterable[Sequence]],
    schema: str,
    as_numpy: bool = False,
) -> DataFrame:
    """Apply ``func`` to each slice. It takes one list per column and yields columnar batches.

    With ``as_numpy``, numeric array values are passed as NumPy arrays.
    """
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        for batch in batches:
            for chunk in _iter_slices(batch.columns, as_numpy):
                for output_columns in func(*chunk):
                    yield pa.record_batch(list(output_columns), schema=arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(compute, spark_schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, streaming input and output rows as tuples."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        input_rows = (
            row
            for batch in batches
            for chunk in _iter_slices(batch.columns)
            for row in zip(*chunk)
        )
        for output_rows in _batch_rows(func(input_rows)):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(compute, spark_schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the tuples it yields into rows."""
    return map_partition_rows(
        df, lambda rows: chain.from_iterable(starmap(func, rows)), schema
    )


def flat_map_arrays(
    df: DataFrame,
    func: Callable[..., Sequence[np.ndarray]],
    schema: str,
    num_passthrough: int,
) -> DataFrame:
    """Explode the parallel arrays that ``func`` returns for each row.

    The first ``num_passthrough`` columns are repeated on each output row; ``func`` gets the rest.
    """

    def explode_slice(*columns: list) -> Iterator[Sequence]:
        results = list(map(func, *columns[num_passthrough:]))
        if any(lengths := [len(arrays[0]) for arrays in results]):
            row_indices = np.repeat(np.arange(len(results)), lengths)
            repeated = [
                pa.array(column).take(row_indices)
                for column in columns[:num_passthrough]
            ]
            yield [*repeated, *map(np.concatenate, zip(*results))]

    return map_slices(df, explode_slice, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice ``SLICE_BYTES``, unless the user configured a size.

    Each task holds several copies of a batch (64 MB by default) outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def _release_unused_memory() -> None:
    """Release memory freed by earlier tasks, or the worker's allocators stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_slices(
    arrays: Sequence[pa.Array], as_numpy: bool = False
) -> Iterator[list[list]]:
    """Yield slices of the arrays as lists, halving until each fits ``SLICE_BYTES`` or is one row."""
    num_rows = len(arrays[0])
    if num_rows > 1 and sum(array.nbytes for array in arrays) > SLICE_BYTES:
        for start, end in pairwise((0, num_rows // 2, num_rows)):
            yield from _iter_slices([array[start:end] for array in arrays], as_numpy)
    else:
        yield [_array_to_list(array, as_numpy) for array in arrays]


def _array_to_list(array: pa.Array, as_numpy: bool) -> list:
    if (
        as_numpy
        and pa.types.is_list(array.type)
        and pa.types.is_primitive(array.type.value_type)
    ):
        return list(array.to_numpy(zero_copy_only=False))
    return array.to_pylist()


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into batches of roughly ``SLICE_BYTES``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(map(getsizeof, row))
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
