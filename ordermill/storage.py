"""Shared scratch storage, and file operations that Spark's readers and writers lack.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from ordermill.errors import SettingsError

# Delete shuffle files as soon as the result is written instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch folder."""
    parent = _scratch_folder.get() or _shared_folder(spark)
    return f"{parent.rstrip('/')}/ordermill-{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, label: str, by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage.

    The copy is partitioned by the ``by`` columns, which move to the end of the schema. Filters on
    them benefit from partition pruning.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int, label: str
) -> DataFrame:
    """:func:`materialize` a large DataFrame, compressed with zstd and bucketed by ``key``.

    A join on that key alone does not shuffle it, unless the other side has more partitions than
    there are buckets. Spark reads bucketing metadata only from the catalog, so the copy is
    registered as an external table in the default database until the DataFrame is resolved.
    """
    spark = df.sparkSession
    table = f"spark_catalog.default.ordermill_{uuid4().hex}"
    path = _qualified(spark, new_scratch_path(spark, label)).toString()
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table, "parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


class MaterializedParts:
    """A materialized DataFrame, ``rows``, whose ``part`` partitions can be deleted individually."""

    def __init__(self, df: DataFrame, part: Column, label: str) -> None:
        self._path = new_scratch_path(df.sparkSession, label)
        with_part = df.withColumn("part", part)
        with_part.write.partitionBy("part").parquet(self._path)
        self.rows = df.sparkSession.read.schema(with_part.schema).parquet(self._path)

    def free(self, part: int) -> None:
        """Delete one partition. Subsequent reads of ``rows`` must filter it out."""
        file_system, path = _resolve(
            self.rows.sparkSession, f"{self._path}/part={part:d}"
        )
        file_system.delete(path, True)


def ensure_materialized(df: DataFrame, label: str) -> DataFrame:
    """:func:`materialize` the DataFrame unless it is already a plain file scan."""
    is_scan = df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    return df if is_scan and df.inputFiles() else materialize(df, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a new scratch folder that is deleted on exit."""
    folder = new_scratch_path(spark, "scratch")
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        file_system.delete(path, True)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete its intermediate scratch files."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session settings for actions run in the block, and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, resolving bare paths against the default file system."""
    return _qualified(spark, location).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, location: str) -> str:
    """Return an Arrow-compatible URI, for tasks that open files directly."""
    return qualified_uri(spark, location).replace("s3a://", "s3://", 1)


def is_within_folder(spark: SparkSession, location: str, folder: str) -> bool:
    """Return whether ``location`` is at or under ``folder``, comparing fully qualified paths."""
    location_uri, folder_uri = (
        f"{_qualified(spark, path).toString()}/" for path in (location, folder)
    )
    return location_uri.startswith(folder_uri)


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in text)


def glob_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to an anchored regular expression."""
    regex = spark._jvm.org.apache.hadoop.fs.GlobPattern(pattern).compiled().pattern()
    return rf"(?s)\A(?:{regex})\z"


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match ``pattern``."""
    file_system, path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file or of all files under a folder; 0 if the path does not exist."""
    file_system, path = _resolve(spark, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting it if it exists."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, location: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a sibling staging path that replaces ``folder`` if the block succeeds.

    The folder is untouched until then. Its previous contents are backed up to
    ``_replaced/<name>/<time>`` in the parent folder, so they can be restored.
    """
    parent, _, name = folder.rstrip("/").rpartition("/")
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
    staging = f"{parent}/staging-{name}-{version}"
    backup = f"{parent}/_replaced/{name}/{version}"
    file_system, target = _resolve(spark, folder)
    try:
        yield staging
        if file_system.exists(target):
            _move(spark, folder, backup)
        _move(spark, staging, folder)
    finally:
        file_system.delete(_resolve(spark, staging)[1], True)


def _move(spark: SparkSession, location: str, destination: str) -> None:
    (file_system, path), (_, target) = _resolve(spark, location), _resolve(
        spark, destination
    )
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(path, target)
    ):
        raise OSError(f"could not move {location} to {destination}")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def _qualified(spark: SparkSession, location: str):
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
