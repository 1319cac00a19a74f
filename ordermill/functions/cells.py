"""CSV cell parsing, format validation and type inference.

Spark's casts are too lenient to detect records that should be quarantined: they accept ``2024`` as
a timestamp and ``1e3`` as a price. Each cell is matched against its type's pattern before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    concat,
    elt,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

# A cell and its trailing comma. Possessive quantifiers avoid a regex stack overflow on long cells.
_CELL = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?0*[0-9]{1,38}"
_WHOLE_NUMBER = _INTEGER + r"(?:\.0+)?"
_PLAIN_NUMBER = _INTEGER + r"(?:\.[0-9]+)?"
_ANY_NUMBER = r" *(?:[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN) *"
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?: UTC|Z|[+-]\d\d:\d\d)"
_TIMESTAMP = f"{_DATE}(?:{_TIME}{_ZONE}?)?"

# Candidate types for schema inference, narrowest first, mapped to their Spark types.
TYPE_PRECEDENCE = {
    "int": "int",
    "bigint": "bigint",
    "decimal": "decimal(38,0)",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp",
    "boolean": "boolean",
    "string": "string",
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(TYPE_PRECEDENCE)}


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells. Backslashes are not treated as escape characters."""
    quoted = regexp_extract_all(concat(line, lit(",")), lit(_CELL), 1)
    return when(line.contains('"'), transform(quoted, _unquote)).otherwise(
        split(line, ",")
    )


def cell_at(cells: Column | str, index: Column | str) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or out of bounds."""
    return nullif(get(cells, index), lit(""))


def cast_to_declared_type(cell: Column, data_type: str) -> Column:
    """Cast a cell to its declared type, returning null if it is blank or invalid."""
    if data_type == "string":
        return cell
    text = trim(cell)
    if data_type == "timestamp":
        return _parse_timestamp(text)
    if data_type == "bigint":
        digits = substring_index(text, ".", 1)
        return when(_matches_pattern(text, _WHOLE_NUMBER), digits).try_cast(data_type)
    return when(_matches_pattern(text, _PLAIN_NUMBER), text).try_cast(data_type)


def is_invalid(cell: Column, parsed_value: Column) -> Column:
    """Return true if a non-blank cell failed to parse."""
    return isnull(parsed_value) & (trim(cell) != "")


def decimal_places(cell: Column) -> Column:
    """Count the digits after the decimal point, ignoring trailing zeros."""
    return length(regexp_extract(cell, r"\.([0-9]*[1-9])", 1))


def compatible_type_mask(cell: Column) -> Column:
    """Return a bitmask of a cell's compatible types; aggregate with ``bit_and`` for a column."""

    def mask(*names: str) -> int:
        return sum(_TYPE_BITS[name] for name in (*names, "string"))

    as_bigint = cell.try_cast("bigint")
    integer_mask = (
        when(
            as_bigint.between(-(2**31), 2**31 - 1),
            mask("int", "bigint", "decimal", "double"),
        )
        .when(isnotnull(as_bigint), mask("bigint", "decimal", "double"))
        .when(_matches_pattern(cell, _DECIMAL), mask("decimal", "double"))
        .otherwise(mask("double"))
    )
    time_mask = when(_is_date_only(cell), mask("date", "timestamp")).otherwise(
        mask("timestamp")
    )
    return (
        when(_matches_pattern(cell, _INTEGER), integer_mask)
        .when(_matches_pattern(cell, _ANY_NUMBER), mask("double"))
        .when(isnotnull(_parse_timestamp(cell)), time_mask)
        .when(_matches_pattern(cell, "(?i)true|false"), mask("boolean"))
        .when(isnotnull(cell), mask())
    )


def narrowest_type(mask: Column) -> Column:
    """Return the narrowest type name in ``mask``, or ``string`` for an all-null column."""
    lowest_set_bit = bit_count(mask.bitwiseXOR(mask - 1))
    return coalesce(elt(lowest_set_bit, *map(lit, TYPE_PRECEDENCE)), lit("string"))


def cast_to_inferred_type(cell: Column, type_name: str) -> Column:
    """Cast a cell to the type inferred for its column."""
    return (
        _parse_timestamp(cell)
        if type_name == "timestamp"
        else cell.cast(TYPE_PRECEDENCE[type_name])
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def _parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, defaulting to UTC rather than the session time zone."""
    has_zone = (
        text.endswith("Z") | text.endswith("C") | substring(text, -6, 1).isin("+", "-")
    )
    suffix = when(_is_date_only(text), "T00:00:00Z").when(has_zone, "").otherwise("Z")
    with_zone = when(_matches_pattern(text, _TIMESTAMP), concat(text, suffix))
    return with_zone.try_cast("timestamp")


def _is_date_only(text: Column) -> Column:
    return octet_length(text) == len("YYYY-MM-DD")
