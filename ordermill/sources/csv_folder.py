"""Read an entity's CSV files (with headers) from a folder, in splits to support any file size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    bit_and,
    bool_or,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from ordermill.entities import MONEY, Entity
from ordermill.errors import MissingInputError
from ordermill.functions import cells
from ordermill.operators.evaluation import with_computed
from ordermill.settings import FILE_PREFIX, Source
from ordermill.sources import csv_records
from ordermill.sources.folders import list_folder, read_splits
from ordermill.storage import escape_glob, glob_regex, is_file, materialize

# Sentinel in ``invalid_columns`` for a line that is identical to its file's header.
REPEATED_HEADER = "(header)"

# Digits before the decimal point in a price, and the maximum precision of a decimal type.
_INTEGER_DIGITS = 16
_MAX_PRECISION = 38


class ColumnSelection(Enum):
    """Which columns to read from an entity's CSV files."""

    REQUIRED = auto()
    DECLARED = auto()
    ALL = auto()


class HeaderColumn(NamedTuple):
    """A column matched across files by ``label``, with the header ``spelling`` that sorts first.

    Labels of unnamed or duplicate columns are suffixed with a newline and the column position,
    so they cannot collide with a real column name.
    """

    label: str
    spelling: str

    @property
    def is_named(self) -> bool:
        """Whether the header name is non-empty and does not duplicate an earlier one."""
        return "\n" not in self.label


@dataclass(frozen=True)
class CsvFiles:
    """An entity's ``usable`` files in ``folder``, and the ``columns`` to read from them."""

    entity: Entity
    folder: str
    usable: DataFrame
    size_bytes: int
    columns: Sequence[HeaderColumn]
    keeps_text: bool

    @classmethod
    def among(
        cls, files: DataFrame, folder: str, entity: Entity, columns: ColumnSelection
    ) -> Self:
        """Select the entity's usable files, raising ``MissingInputError`` if there are none.

        ``files`` must include the header validation results and a ``file_id`` column.
        """
        usable = files.filter((col("entity") == entity.name) & isnull("unusable"))
        usable = with_computed(usable, "names", _disambiguate_names(col("names")))
        totals, *column_rows = _aggregate_headers(usable, entity, columns) or [None]
        if not totals:
            raise MissingInputError(f"{entity.name} has no usable CSV file")
        fields = [HeaderColumn(row["label"], row["spelling"]) for row in column_rows]
        return cls(
            entity,
            folder,
            usable,
            totals["size_bytes"],
            fields,
            columns is ColumnSelection.ALL,
        )

    def without(self, excluded_files: DataFrame) -> Self:
        """Return a copy without the files whose ``file_id`` appears in ``excluded_files``."""
        remaining_files = self.usable.join(excluded_files, "file_id", "left_anti")
        total_bytes = remaining_files.agg(zeroifnull(F.sum("size_bytes"))).first()[0]
        return replace(self, usable=remaining_files, size_bytes=total_bytes)

    def parse(self) -> DataFrame:
        """Parse the files into records with their source file, values and validation errors.

        If ``keeps_text`` is set, the raw strings of typed columns are retained in ``text``.
        """
        declared = self.entity.columns
        labels = [column.label for column in self.columns]
        types = {label: declared[label] for label in labels if label in declared}
        undeclared = [label for label in labels if label not in declared]
        positions = csv_records.column_positions([*types, *undeclared])
        layouts = self.usable.select(
            "file_name", "file_id", "size_bytes", "header", positions
        )
        lines = read_splits(layouts, self.folder, self.size_bytes).select(
            *layouts.columns, posexplode(split("content", "\n")).alias("no", "line")
        )
        records = lines.withColumn("line", cells.strip_carriage_return(col("line")))
        repeated_header = when(col("line") == col("header"), REPEATED_HEADER)
        invalid_columns = coalesce(repeated_header, "invalid_columns")
        raw_cols = [
            _raw_text(name).alias(name)
            for name, dtype in types.items()
            if dtype != "string"
        ]
        records = records.filter((col("no") > 0) & (col("line") != ""))
        parsed = csv_records.parse_records(records, self.entity, types)
        return parsed.select(
            "file_name",
            "file_id",
            invalid_columns.alias("invalid_columns"),
            when(isnotnull(invalid_columns), col("line")).alias("line"),
            *(col("value")[label].alias(_stored_name(label)) for label in types),
            *(
                cells.cell_at("cells", get("positions", index)).alias(
                    _stored_name(label)
                )
                for index, label in enumerate(undeclared, start=len(types))
            ),
            *(
                [struct(*raw_cols).alias("text")]
                if self.keeps_text and raw_cols
                else []
            ),
        )

    def export(self, parsed: DataFrame | None = None) -> "CsvExport":
        """Build an export from ``parsed``, or else parse and materialize the files for this run."""
        parsed = (
            materialize(self.parse(), self.entity.name) if parsed is None else parsed
        )
        return CsvExport(self.entity, self.columns, parsed)


@dataclass(frozen=True)
class CsvExport:
    """An entity's records, parsed once and materialized."""

    entity: Entity
    columns: Sequence[HeaderColumn]
    parsed: DataFrame

    def typed_rows(self, *extra_columns: Column) -> DataFrame:
        """Return valid records. Invalid optional values are null; undeclared columns are strings."""
        names = self._table_names(
            [column.label.partition("\n")[0] for column in self.columns]
        )
        values = [
            _parsed_value(column.label).alias(name) for column, name in names.items()
        ]
        return self._sound_records().select(*values, *extra_columns)

    def raw_rows(self) -> DataFrame:
        """Return all records with lossless types and the column names from :meth:`raw_names`.

        A declared column with any invalid value falls back to string, and prices keep sub-cent
        precision. Undeclared columns are inferred as the narrowest type that fits all values.
        """
        return self._without_loss(self.parsed, self.entity.columns)

    def sound_raw_rows(self) -> DataFrame:
        """Like :meth:`raw_rows`, but for valid records only; required columns keep their types."""
        return self._without_loss(self._sound_records(), self.entity.optional)

    def raw_names(self) -> dict[HeaderColumn, str]:
        """Map each column to its name in the raw table, preserving the header spelling."""
        return self._table_names([column.spelling for column in self.columns])

    def rejected_records(self) -> DataFrame:
        """Return ``file_name``, ``invalid_columns`` and ``line`` for each invalid record."""
        rejected = self.parsed.filter(isnotnull("invalid_columns"))
        return rejected.select("file_name", "invalid_columns", "line")

    def _sound_records(self) -> DataFrame:
        return self.parsed.filter(isnull("invalid_columns"))

    def _table_names(self, base_names: Sequence[str]) -> dict[HeaderColumn, str]:
        """Assign case-insensitively unique column names, using position suffixes like ``_c2``."""
        names, used_names = {}, set()
        named_first = sorted(
            zip(self.columns, base_names), key=lambda pair: not pair[0].is_named
        )
        for column, name in named_first:
            if not column.is_named:
                name += "_c" + column.label.rpartition("\n")[2]
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            names[column] = name
        return {column: names[column] for column in self.columns}

    def _without_loss(
        self, records: DataFrame, widenable: Mapping[str, str]
    ) -> DataFrame:
        values = {name: _parsed_value(name) for name in self.entity.columns}
        values |= self._widened(records, widenable) | self._inferred(records)
        names = self.raw_names()
        return records.select(
            *(values[column.label].alias(names[column]) for column in names)
        )

    def _widened(
        self, records: DataFrame, widenable: Mapping[str, str]
    ) -> dict[str, Column]:
        """Widen the columns in ``widenable`` whose values do not fit their declared type."""
        names = [
            c.label
            for c in self.columns
            if widenable.get(c.label, "string") != "string"
        ]
        if not names:
            return {}
        agg_exprs = [
            struct(
                bool_or(cells.is_invalid(_raw_text(name), _parsed_value(name))),
                F.max(
                    cells.decimal_places(_raw_text(name))
                    if widenable[name] == MONEY
                    else lit(0)
                ),
            )
            for name in names
        ]
        values = {}
        for name, (has_invalid, scale) in zip(names, records.agg(*agg_exprs).first()):
            text = when(trim(_raw_text(name)) != "", _raw_text(name))
            precision = _INTEGER_DIGITS + (scale or 0)
            if has_invalid or precision > _MAX_PRECISION:
                values[name] = text
            elif precision > _INTEGER_DIGITS + 2:
                values[name] = text.cast(f"decimal({precision},{scale})")
        return values

    def _inferred(self, records: DataFrame) -> dict[str, Column]:
        """Cast each undeclared column to the narrowest type that fits its values."""
        names = [
            column.label
            for column in self.columns
            if column.label not in self.entity.columns
        ]
        if not names:
            return {}
        inferred_types = (
            records.select(
                posexplode(array(*map(_parsed_value, names))).alias("no", "cell")
            )
            .withColumn("fits", cells.compatible_type_mask(col("cell")))
            .groupBy("no")
            .agg(cells.narrowest_type(bit_and("fits")))
        )
        return {
            names[index]: cells.cast_to_inferred_type(
                _parsed_value(names[index]), type_name
            )
            for index, type_name in inferred_types.collect()
        }


def find_files(
    spark: SparkSession, source: Source, entity: Entity
) -> tuple[DataFrame, str]:
    """Return a CSV source's files with header validation results, and their folder.

    Only the first line of each file is read.
    """
    files = list_folder(spark, source.location)
    folder = source.location
    pattern = source.pattern or f"{escape_glob(FILE_PREFIX)}{entity.name}*.csv"
    if is_file(spark, folder):
        pattern = source.pattern or "*"
        folder = f"{folder}/.."
    is_matching_file = (col("kind") == "file") & col("name").rlike(
        glob_regex(spark, pattern)
    )
    # Empty files are safe to skip: they have no header to validate and no records to lose.
    files = files.filter(is_matching_file & (col("size_bytes") > 0)).select(
        col("name").alias("file_name"),
        xxhash64("name", "size_bytes", "modified_at").alias("file_id"),
        lit(entity.name).alias("entity"),
        "size_bytes",
    )
    checked_files = csv_records.check_headers(
        csv_records.with_headers(files, folder), [entity]
    )
    return materialize(checked_files, "headers"), folder


def _raw_text(name: str) -> Column:
    return col("text")[name]


def _parsed_value(label: str) -> Column:
    return col(_stored_name(label))


def _stored_name(label: str) -> str:
    """Encode a label as an unambiguous, Spark-safe column name for the parsed records."""
    is_identifier = label.isascii() and label.isidentifier()
    return f"value_{label}" if is_identifier else f"coded_{label.encode().hex()}"


def _disambiguate_names(names: Column) -> Column:
    """Convert header names to unique labels; see :class:`HeaderColumn`."""

    def to_unique_label(name: Column, index: Column) -> Column:
        is_first_occurrence = (name != "") & (array_position(names, name) > index)
        return when(is_first_occurrence, name).otherwise(concat(name, lit("\n"), index))

    return transform(names, to_unique_label)


def _aggregate_headers(
    usable_files: DataFrame, entity: Entity, columns: ColumnSelection
) -> list:
    """Return a row with the total file size, then one row per selected column in schema order."""
    selected = {
        ColumnSelection.REQUIRED: entity.required,
        ColumnSelection.DECLARED: entity.columns,
    }.get(columns)
    label = col("label")
    return (
        usable_files.withColumn("spellings", cells.split_cells(col("header")))
        .select(
            "*", posexplode(array_prepend("names", None)).alias("position", "label")
        )
        .filter(label.isNull() | label.isin(*selected) if selected else lit(True))
        .groupBy("label")
        .agg(
            F.min("position").alias("first_position"),
            F.min(trim(get("spellings", col("position") - 1))).alias("spelling"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        .coalesce(1)
        .sortWithinPartitions("first_position", "label")
        .collect()
    )
