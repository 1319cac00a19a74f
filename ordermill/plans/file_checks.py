"""Pre-load validation and profiling of landed CSV files.

``landed_files`` has one row per file chunk; see ``read_entity_files``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    bit_and,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    posexplode,
    regexp_count,
    sha2,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions import cells
from ordermill.operators.joins import prepare_for_skew_join
from ordermill.settings import Drive
from ordermill.sources.csv_records import read_entity_files, split_records
from ordermill.sources.drive import read_drive
from ordermill.storage import materialize


def csv_header_check(landed_files: DataFrame) -> DataFrame:
    """Report each entity file's ``status``, missing and extra columns, and record count."""

    def format_column_names(names: Column) -> Column:
        return array_join(sort_array(array_remove(names, "")), ",")

    usable_status = when(col("record_count") == 0, "no_records").otherwise("ok")
    files = landed_files.groupBy("file_name", "entity", "unusable", "required", "names")
    return files.agg(_record_count()).select(
        "file_name",
        "entity",
        coalesce("unusable", usable_status).alias("status"),
        format_column_names(array_except("required", "names")).alias("missing_columns"),
        format_column_names(array_except("names", "required")).alias("extra_columns"),
        "record_count",
    )


def csv_type_inference(landed_files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each entity file."""
    non_empty = landed_files.filter(col("size_bytes") > 0)
    records = split_records(
        non_empty, cells.split_cells(col("header")).alias("heads"), header=True
    )
    # Treat the header as a record with null cells so header-only files still report their columns.
    record_cells = when(col("line_no") > 1, cells.split_cells(col("line")))
    return (
        records.withColumn("cells", record_cells)
        .select(
            "file_name", "cells", posexplode("heads").alias("position", "column_name")
        )
        .withColumn("cell", cells.cell_at("cells", "position"))
        .withColumn("fits", cells.compatible_type_mask(col("cell")))
        .groupBy("file_name", "position", "column_name")
        .agg(cells.narrowest_type(bit_and("fits")).alias("inferred_type"))
        .select(
            "file_name",
            (col("position") + 1).alias("column_no"),
            "column_name",
            "inferred_type",
        )
    )


def resent_file_audit(landed_files: DataFrame) -> DataFrame:
    """Find usable files that exactly duplicate another, causing double counting in the marts.

    ``same_as`` is the first file, by name, with the same entity and content.
    """
    chunk_digest = struct("piece_no", sha2("content", 256).alias("digest"))
    file_digest = sha2(
        array_join(sort_array(collect_list(chunk_digest))["digest"], ""), 256
    )
    usable_files = landed_files.filter(isnull("unusable")).groupBy(
        "file_name", "entity"
    )
    digests = usable_files.agg(file_digest.alias("digest"), _record_count())
    files = materialize(digests, "digests").filter(col("record_count") > 0)
    canonical_files = files.groupBy("entity", "digest").agg(
        F.min("file_name").alias("same_as")
    )
    return (
        files.join(
            prepare_for_skew_join(canonical_files, "digest"), ["entity", "digest"]
        )
        .filter(col("file_name") != col("same_as"))
        .select("file_name", "entity", "same_as", "record_count")
    )


def _record_count() -> Column:
    """Count records as the number of newlines followed by a non-empty line."""
    records_per_chunk = regexp_count("content", lit(r"\n(?!\r?(?:\n|\z))"))
    return zeroifnull(F.sum(records_per_chunk)).alias("record_count")


def _read_entity_files(spark: SparkSession, folder: str) -> DataFrame:
    drive = Drive.listed_in(folder)
    return read_entity_files(read_drive(spark, drive), drive)


def run_csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`csv_header_check` on the drive listed in ``folder``."""
    return csv_header_check(_read_entity_files(spark, folder))


def run_csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`csv_type_inference` on the drive listed in ``folder``."""
    return csv_type_inference(_read_entity_files(spark, folder))


def run_resent_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`resent_file_audit` on the drive listed in ``folder``."""
    return resent_file_audit(_read_entity_files(spark, folder))
