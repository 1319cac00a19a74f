"""Parse CSV files using each file's own header.

Spark's CSV reader applies one file's column order to all files and silently converts invalid cells
to null. Landed files differ in column order, case and column set, so column positions are resolved
per file, and records with invalid cells are quarantined with their original line.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    nullif,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from ordermill.entities import LANDED, Entity
from ordermill.functions import cells
from ordermill.functions.text import plain_label
from ordermill.operators.evaluation import with_computed
from ordermill.settings import Drive
from ordermill.sources.drive import select_files
from ordermill.sources.folders import first_line, read_splits
from ordermill.storage import materialize

# Number of lines per block when distributing a file across tasks.
BLOCK_LINES = 2_000


def read_entity_files(
    entries: DataFrame,
    drive: Drive,
    entities: Sequence[Entity] = LANDED,
    numbered: bool = False,
) -> DataFrame:
    """Read the entities' CSV files from the drive, adding the columns of :func:`check_headers`.

    Returns one row per file split (see :func:`read_splits`). If the drive is a listing, each file
    is a single split.
    """
    files = select_files(entries, drive.folder, drive.prefix)
    files = files.withColumn("entity", entity_of_file(entities, drive.prefix))
    files = files.filter(isnotnull("entity"))
    if drive.format != "mounted":
        text = col("content").cast("string")
        single_split = {"piece_no": lit(0), "lines_before": lit(0), "content": text}
        files = files.withColumns(single_split).withColumn(
            "header", extract_header(col("content"))
        )
        return check_headers(files, entities)
    files = with_headers(files, drive.mounted_folder)
    files = files.withColumn("size_bytes", when(isnotnull("header"), col("size_bytes")))
    files = materialize(check_headers(files, entities), "headers")
    (total_bytes,) = files.agg(zeroifnull(F.sum("size_bytes"))).first()
    return read_splits(files, drive.mounted_folder, total_bytes, numbered)


def with_headers(files: DataFrame, folder: str) -> DataFrame:
    """Add each file's ``header``, read from ``folder``; null if the file is unreadable."""
    first_lines = files.withColumn("header", first_line(files.sparkSession, folder))
    return first_lines.withColumn("header", extract_header(col("header")))


def entity_of_file(entities: Sequence[Entity], prefix: str) -> Column:
    """Infer the entity from ``file_name``; null if no entity matches or the file is not a CSV."""
    file_name = col("file_name")
    longest_first = sorted((entity.name for entity in entities), key=len, reverse=True)
    prefix_matches = [
        when(file_name.startswith(prefix + name), name) for name in longest_first
    ]
    return when(file_name.endswith(".csv"), coalesce(*prefix_matches))


def extract_header(text: Column) -> Column:
    """Return the first line of ``text`` without its line ending or byte order mark."""
    first_line = cells.strip_carriage_return(substring_index(text, "\n", 1))
    return ltrim(first_line, lit("\N{BYTE ORDER MARK}"))


def check_headers(files: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Add the header's ``names``, the ``required`` names, and an ``unusable`` reason, if any."""
    required = coalesce(
        *(
            when(
                col("entity") == entity.name,
                lit(list(entity.required)).cast("array<string>"),
            )
            for entity in entities
        )
    )
    names = transform(cells.split_cells(col("header")), plain_label)
    required_in_header = F.filter(
        "names", lambda name: array_contains("required", name)
    )
    unusable_reason = (
        when(isnull("header"), "unreadable")
        .when(col("size_bytes") == 0, "empty")
        .when(size(array_except("required", "names")) > 0, "missing_columns")
        .when(size(required_in_header) > size("required"), "repeated_columns")
    )
    checked = files.withColumns(
        {"required": required, "names": coalesce(names, array())}
    )
    return checked.withColumn("unusable", unusable_reason)


def column_positions(columns: Sequence[str]) -> Column:
    """Return ``positions``: each column's first zero-based index in ``names``, or -1 if missing."""
    indexes = transform(
        lit(list(columns)), lambda name: array_position("names", name) - 1
    )
    return indexes.cast("array<int>").alias("positions")


def split_records(
    files: DataFrame, *extra_columns: Column | str, header: bool = False
) -> DataFrame:
    """Explode files into rows of ``file_name``, ``extra_columns``, ``line_no`` and ``line``.

    Lines are numbered within their split and repartitioned in blocks, so a large file from a
    listing is parsed in parallel. A split with null content yields one row with a null line. If
    ``header`` is true, line 1 of each split is included.
    """
    lines = files.select(
        "file_name", *extra_columns, split("content", "\n").alias("lines")
    )
    file_columns = lines.columns[:-1]
    block_starts = sequence(lit(1), array_size("lines"), lit(BLOCK_LINES))
    blocks = transform(block_starts, lambda start: F.slice("lines", start, BLOCK_LINES))
    line_no = col("block_no").cast("bigint") * BLOCK_LINES + col("offset") + 1
    include_line = when(line_no == 1, header).otherwise(~col("line").isin("", "\r"))
    return (
        lines.select(*file_columns, posexplode_outer(blocks).alias("block_no", "block"))
        .repartition("file_name", "block_no")
        .select(
            *file_columns, "block_no", posexplode_outer("block").alias("offset", "line")
        )
        .filter(isnull("line") | include_line)
        .select(
            *file_columns,
            line_no.alias("line_no"),
            cells.strip_carriage_return(col("line")).alias("line"),
        )
    )


def parse_records(
    records: DataFrame, entity: Entity, types: Mapping[str, str]
) -> DataFrame:
    """Parse each ``line`` using its ``positions``, which must follow the order of ``types``.

    Adds ``cells``, the structs ``text`` and ``value`` with one field per column, and
    ``invalid_columns``: the comma-separated required columns with invalid cells, or null if none.
    """
    text_fields = [
        cells.cell_at("cells", get("positions", i)).alias(name)
        for i, name in enumerate(types)
    ]
    text = {name: col("text")[name] for name in types}
    value_fields = [
        cells.cast_to_declared_type(text[name], types[name]).alias(name)
        for name in types
    ]
    invalid_names = [
        when(cells.is_invalid(text[name], col("value")[name]), name)
        for name in entity.required
    ]
    return (
        records.withColumn("cells", cells.split_cells(col("line")))
        .transform(with_computed, "text", struct(*text_fields))
        .transform(with_computed, "value", struct(*value_fields))
        .withColumn("invalid_columns", nullif(concat_ws(",", *invalid_names), lit("")))
    )


def parse_files(
    files: DataFrame, entity: Entity, types: Mapping[str, str]
) -> DataFrame:
    """Apply :func:`parse_records` to the output of :func:`read_entity_files`.

    An unusable file yields a single row with the reason. If the splits are numbered, ``line_no`` is
    relative to the start of the file.
    """
    is_usable = isnull("unusable")
    files = files.filter(
        (col("entity") == entity.name) & (is_usable | (col("piece_no") == 0))
    )
    files = files.withColumn("content", when(is_usable, col("content")))
    line_offset = col("lines_before") if "lines_before" in files.columns else lit(None)
    extra_columns = (
        "unusable",
        line_offset.cast("bigint").alias("before"),
        column_positions(list(types)),
    )
    records = split_records(files, *extra_columns)
    records = records.withColumn("line_no", col("before") + col("line_no")).drop(
        "before"
    )
    return parse_records(records, entity, types).drop("cells", "positions")


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Select ``file_name`` and the typed values of the valid rows from :func:`parse_files`."""
    is_valid = isnull("unusable") & isnull("invalid_columns")
    return parsed.filter(is_valid).select("file_name", "value.*")


def rejected_records(parsed: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the quarantine columns of the rows from :func:`parse_files` with invalid cells."""
    rejected = parsed.filter(isnotnull("invalid_columns"))
    return rejected.select(
        "file_name", "line_no", "invalid_columns", "line", *extra_columns
    )
