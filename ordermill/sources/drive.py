"""List the shared drive's entries and filter its files by folder and prefix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, size, split, substring_index

from ordermill.entities import Entity
from ordermill.errors import SettingsError
from ordermill.settings import DRIVE_FOLDER, FILE_PREFIX, Drive, StreamTrigger, Source
from ordermill.sources.folders import list_folder
from ordermill.sources.tables import (
    read_table,
    required_input,
    stream_reader,
    stream_table,
)
from ordermill.storage import escape_glob, qualified_uri

DRIVE_ENTRIES = Entity(
    "the drive", {"folder": "string", "name": "string", "kind": "string"}
)

# Reader options for files written to a mounted file system by other programs. They disable Hadoop's
# checksum file lookup: checksums may be stale, and the lookup fails on names containing a colon.
_RAW_FILE_SYSTEM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_drive(
    spark: SparkSession, drive: Drive, trigger: StreamTrigger | None = None
) -> DataFrame:
    """Read the drive's entries, with ``folder``, ``name``, ``kind`` and ``size_bytes``.

    A listing includes each file's ``content``. A mounted drive returns the direct children of the
    configured folder, with ``modified_at``. If ``trigger`` is given, the result is a stream.
    """
    if drive.format == "mounted":
        folder = drive.mounted_folder
        entries = (
            _stream_mounted_files(spark, drive, trigger)
            if trigger
            else list_folder(spark, folder)
        )
        return entries.withColumn("folder", lit(drive.folder))
    read_args = (spark, Source(drive.format, drive.location), DRIVE_ENTRIES)
    entries = stream_table(*read_args, trigger) if trigger else read_table(*read_args)
    return entries.withColumn("size_bytes", octet_length("content").cast("bigint"))


def select_files(
    entries: DataFrame, folder: str = DRIVE_FOLDER, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Select files directly in ``folder`` by ``prefix``, renaming ``name`` to ``file_name``."""
    is_file_in_folder = (col("folder") == folder) & (col("kind") == "file")
    files = entries.filter(is_file_in_folder & col("name").startswith(prefix))
    extra_column = "content" if "content" in entries.columns else "modified_at"
    return files.select(col("name").alias("file_name"), "size_bytes", extra_column)


def _stream_mounted_files(
    spark: SparkSession, drive: Drive, trigger: StreamTrigger
) -> DataFrame:
    """Stream the metadata of files arriving in a mounted folder, without reading their content."""
    if drive.prefix.startswith(("_", ".")):
        raise SettingsError(
            "a stream of files cannot see names that begin with '_' or '.'"
        )
    folder = drive.mounted_folder
    pattern = f"{escape_glob(drive.prefix)}*"
    # Recursive lookup is the only way to stop Spark from inferring partitions from subfolders.
    reader = stream_reader(spark, trigger).options(
        recursiveFileLookup=True, **_RAW_FILE_SYSTEM_OPTIONS
    )
    with required_input(DRIVE_ENTRIES.name, folder):
        files = reader.load(
            folder, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=pattern
        )
    depth = sum(map(bool, qualified_uri(spark, folder).split("/")))
    return files.filter(size(split("path", "/+")) == depth + 1).select(
        substring_index("path", "/", -1).alias("name"),
        lit("file").alias("kind"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )
