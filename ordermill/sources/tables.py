"""Batch and streaming readers for exports stored as Parquet or catalog tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.streaming import DataStreamReader

from ordermill.entities import Entity, get_entity
from ordermill.errors import MissingInputError, SettingsError
from ordermill.settings import StreamTrigger, Source, build_sources
from ordermill.storage import escape_glob, is_file

# Spark error conditions that indicate a missing or empty input.
_NOT_FOUND_ERRORS = {
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
}


@contextmanager
def required_input(name: str, location: str) -> Iterator[None]:
    """Convert Spark's errors for a missing path or table to :class:`MissingInputError`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() not in _NOT_FOUND_ERRORS:
            raise
        raise MissingInputError(f"{name}: nothing found at {location}") from error


@contextmanager
def required_columns(name: str) -> Iterator[None]:
    """Convert Spark's unresolved column error to :class:`MissingInputError`."""
    try:
        yield
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        column = error.getMessageParameters()["objectName"]
        raise MissingInputError(f"{name} needs the column {column}") from error


def read_table(spark: SparkSession, source: Source, entity: Entity) -> DataFrame:
    """Read all columns of a Parquet or catalog source, casting declared columns to their types."""
    read = spark.table if source.format == "table" else spark.read.parquet
    with required_input(entity.name, source.location):
        return _cast_to_declared_types(read(source.location), entity)


def read_exports(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named exports, each stored in ``folder`` as ``<name>.parquet``."""
    sources = build_sources(Source("parquet", folder), names)
    return [read_table(spark, sources[name], get_entity(name)) for name in names]


def stream_reader(spark: SparkSession, trigger: StreamTrigger) -> DataStreamReader:
    """Create a stream reader with the trigger's files-per-batch limit, if any."""
    options = (
        {"maxFilesPerTrigger": trigger.files_per_batch}
        if trigger.files_per_batch
        else {}
    )
    return spark.readStream.options(**options)


def stream_table(
    spark: SparkSession, source: Source, entity: Entity, trigger: StreamTrigger
) -> DataFrame:
    """Read a source like :func:`read_table`, but as a stream that delivers each file once."""
    if source.format == "csv":
        raise SettingsError(
            f"the stream of {entity.name} needs a Parquet or table source"
        )
    reader = stream_reader(spark, trigger)
    with required_input(entity.name, source.location):
        if source.format == "table":
            return _cast_to_declared_types(reader.table(source.location), entity)
        path = source.location
        reader = reader.schema(spark.read.parquet(path).schema)
    if is_file(spark, path):
        # A file stream needs a folder or a glob, so build a glob that matches only this file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{escape_glob(name)}}}"
    return _cast_to_declared_types(reader.parquet(path), entity)


def _cast_to_declared_types(df: DataFrame, entity: Entity) -> DataFrame:
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    if missing := [name for name in entity.required if name not in actual_types]:
        raise MissingInputError(f"{entity.name} lacks the columns {', '.join(missing)}")
    casts = {
        name: _cast(col(name), actual_types[name], declared_type)
        for name, declared_type in entity.columns.items()
        if actual_types.get(name, declared_type) != declared_type
    }
    return df.withColumns(casts) if casts else df


def _cast(value: Column, actual_type: str, declared_type: str) -> Column:
    """Cast to the declared type, treating zoneless times as UTC regardless of session time zone."""
    if declared_type == "timestamp" and actual_type in ("date", "timestamp_ntz"):
        value = concat(value.cast("timestamp_ntz").cast("string"), lit("Z"))
    return value.cast(declared_type)
